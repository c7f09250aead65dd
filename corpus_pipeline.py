"""Training corpus preparation: from raw documents to token ids.

Each stage takes the documents that the one before it kept. Stages are joined by
written tables, so a lost executor or a stopped run repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstream.llm import fluency, phrase_index, piece_bpe, queries, similar_sets, toxic_spans
from haulstream.workspace import work_dir


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added while a column has it."""
    while name.lower() in [column.lower() for column in docs.columns]:
        name += "_"
    return name


def keep_where(judged: DataFrame, docs: DataFrame, added: list[str], condition: str) -> DataFrame:
    """Rows of ``judged`` that meet a condition on ``verdict``, one of the columns ``added`` after those of ``docs``; only these are returned."""
    places = [f"c{k}" for k in range(len(docs.columns))]
    named = judged.toDF(*places, *added)
    return named.where(condition).select(*places).toDF(*docs.columns)


def keep_fluent(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like those labelled as good in their language.

    Null and empty texts are kept, and so are all documents if none is labelled.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    known = unused_name(docs, "trusted")
    judged = fluency.classify(queries.with_label(docs, labels, "quality", "left", known), known, keep=docs.columns)
    return keep_where(judged, docs, ["perplexity", "limit", "verdict"], "verdict")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose chance of being toxic is below 0.7; null and empty texts are kept."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~queries.held_out())
    field = toxic_spans.train(queries.with_label(docs.select("doc_id", "text"), labels, "toxic", "inner"))
    return keep_where(toxic_spans.score(docs, field), docs, ["verdict", "spans"], "verdict < 0.7")


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each class of near duplicates.

    Texts without words have no duplicates and are all kept; of rows that are equal
    in every column one is kept.
    """
    key = unused_name(docs, "duplicate_key")
    keyed = docs.withColumn(key, F.struct("doc_id", F.xxhash64(*docs.columns).alias("row")))
    classes = similar_sets.near_duplicate_classes(keyed, key=key)
    first = classes.where("key = component").select(F.col("key").alias(key)).distinct()
    return keyed.join(first, key).dropDuplicates([key]).select(*docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages of benchmark items in their texts; ``n_chars`` follows the text."""
    clean = phrase_index.remove_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, and whether they decode to it; a null text has the end id alone."""
    columns = ["doc_id", "lang", "source", "text"]
    decoded = piece_bpe.encode(docs, queries.piece_model_file(), keep=columns, read_back=True)
    exact = F.col("decoded") == F.translate(F.coalesce("text", F.lit("")), chr(piece_bpe.SPACE), " ")
    return decoded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), exact.alias("exact"))


STAGES = [
    ("quality classifier", keep_fluent),
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", keep_one_of_each_class),
    ("benchmark decontamination", cut_benchmark_passages),
    ("piece encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
