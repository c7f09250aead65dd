"""The corpus jobs: each applies one operator to a whole table, as ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstream.llm import (
    collocations,
    fluency,
    licences,
    page_templates,
    phrase_index,
    piece_bpe,
    rule_forest,
    similar_sets,
    term_match,
    token_lengths,
    toxic_spans,
    whitening,
)
from haulstream.llm.ranges import map_with_following
from haulstream.llm.sides import sent_if_small


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def piece_model_file() -> str:
    """The BPE model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def with_label(docs: DataFrame, labels: DataFrame, label: str, how: str, name: str | None = None) -> DataFrame:
    """``docs`` with a last column ``name`` that holds the ``label`` of the same id in ``labels``, the highest if there are several."""
    known = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("_id")).agg(F.max(label).alias("_label"))
    joined = docs.join(sent_if_small(known), docs["doc_id"] == F.col("_id"), how)
    return joined.select(*[docs[name] for name in docs.columns], F.col("_label").alias(name or label))


def held_out() -> Column:
    """Whether a document is kept from training: a third of all, by the checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's chance of being toxic, and its offending words, learnt from labels outside the held-out third."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    known = with_label(docs.select("doc_id", "text"), labels.where(~held_out()), "toxic", "inner")
    scored = toxic_spans.score(docs, toxic_spans.train(known), keep=["doc_id"])
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "toxic_spans"
    )


def edit_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How alike a document's fingerprint is to that of an edited copy, and to that of the next document.

    The edit replaces the last quarter of a text by the beginning of the next one.
    """
    docs = _table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lexicon = spark.sparkContext.broadcast(term_match.lexicon(docs))

    def compare(rows: pa.RecordBatch) -> list[pa.Array]:
        texts = rows["text"].to_pylist()
        edited = [a[: len(a) - len(a) // 4] + b[: len(a) // 4] for a, b in zip(texts, texts[1:])]
        marks = term_match.fingerprints(rows["text"], lexicon.value)
        edited_marks = term_match.fingerprints(pa.array(edited, pa.string()), lexicon.value)
        return [
            rows["doc_id"].slice(0, len(edited)),
            pa.array([len(a) for a in texts[:-1]], pa.int64()),
            pa.array([hashlib.sha256(a.encode()).hexdigest() for a in edited]),
            pa.array(marks[:-1]),
            pa.array(edited_marks),
            pa.array(map(term_match.likeness, marks, edited_marks), pa.float64()),
            pa.array(map(term_match.likeness, marks, marks[1:]), pa.float64()),
        ]

    columns = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return map_with_following(docs, "doc_id", compare, columns, int(spark.conf.get("spark.sql.shuffle.partitions")))


def fluent_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's perplexity under a model of the documents labelled as good, its language's limit and the verdict."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    known = with_label(docs.select("doc_id", "lang", "text"), labels, "quality", "left")
    return fluency.classify(known, "quality", keep=["doc_id", "lang"])


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's class of near duplicates: 80 per cent of five-word shingles in common, directly or by steps."""
    classes = similar_sets.near_duplicate_classes(_table(spark, tables_dir, "documents"))
    return classes.select(F.col("key").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    encoded = piece_bpe.encode(_table(spark, tables_dir, "documents"), piece_model_file(), keep=["doc_id"], read_back=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that repeat ten consecutive words of a benchmark item, and the items found."""
    found = phrase_index.find_passages(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), keep=["doc_id"]
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = page_templates.main_text(_table(spark, tables_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def context_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document length in tokens, how much of the corpus fits a context of that size."""
    return token_lengths.limit_table(token_lengths.token_lengths(_table(spark, tables_dir, "documents"), piece_model_file(), keep=[]))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document states."""
    return licences.scan_licences(_table(spark, tables_dir, "documents"), keep=["doc_id"])


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What quality rules measure in each document, and whether it passes them and is no anomaly beside labelled ones."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    forest = rule_forest.fit(with_label(docs.select("doc_id", "text"), labels, "quality", "inner"), "quality")
    return rule_forest.judge(docs, forest, keep=["doc_id"])


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's place along the four leading components, in units of the spread there."""
    return whitening.whiten(_table(spark, tables_dir, "embeddings"), keep=["vec_id"])


def frequent_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrases of each language whose words occur together far more often than by chance."""
    return collocations.collocations(_table(spark, tables_dir, "documents"))
