"""Exact token length histogram, and what it says about every context limit."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulstream.llm import piece_bpe, text
from haulstream.workspace import checkpoint_root

# Lengths that are summed together before the sums of longer ones are added.
SPAN = 4096


def token_lengths(docs: DataFrame, model_file: str, column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``tokens``, the encoded length of each whole text; a null or empty text has none."""
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def compute(texts: pa.Array) -> list[pa.Array]:
        known = piece_bpe.loaded(model.value)
        counts = [piece_bpe.encode_slice(known, data, offsets)[1] - 1 for _, _, data, offsets in text.text_slices(texts)]
        return [pa.chunked_array([pa.array(n, pa.int64()) for n in counts], pa.int64()).combine_chunks()]

    return text.map_text(docs, column, compute, "tokens long", keep)


def limit_table(lengths: DataFrame, tokens: str = "tokens") -> DataFrame:
    """One row for each length that occurs, read as a context limit.

    ``documents`` have exactly this length and ``longer`` ones exceed it.
    ``share_fitting`` of all documents fit, so the table is also the quantile function.
    ``kept_tokens`` remain if every document is cut at the limit, and
    ``total_tokens`` without a cut. Between two rows, ``kept_tokens`` grows by the
    lower row's ``longer`` with each token of the limit. Null lengths are left out,
    and an empty table gives no rows.
    """
    rows = lengths.where(F.col(tokens).isNotNull()).groupBy(F.col(tokens).alias("context_limit")).agg(F.count("*").alias("documents"))
    rows = rows.withColumn("span", F.expr(f"context_limit div {SPAN}")).withColumn("tokens", F.expr("context_limit * documents"))
    # Two sums read the histogram; without this each would encode all texts.
    checkpoint_root(lengths.sparkSession)
    rows = rows.checkpoint()
    spans = rows.groupBy("span").agg(F.sum("documents").alias("span_documents"), F.sum("tokens").alias("span_tokens"))
    # One row for each span of lengths: few, however many documents there are.
    above = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    spans = spans.select(
        "span",
        F.coalesce(F.sum("span_documents").over(above), F.lit(0)).alias("above_documents"),
        F.coalesce(F.sum("span_tokens").over(above), F.lit(0)).alias("above_tokens"),
        F.sum("span_documents").over(every).alias("all_documents"),
        F.sum("span_tokens").over(every).alias("total_tokens"),
    )
    within = Window.partitionBy("span").orderBy(F.desc("context_limit")).rowsBetween(Window.unboundedPreceding, -1)
    summed = rows.join(spans, "span").select(
        "context_limit",
        "documents",
        (F.coalesce(F.sum("documents").over(within), F.lit(0)) + F.col("above_documents")).alias("longer"),
        (F.coalesce(F.sum("tokens").over(within), F.lit(0)) + F.col("above_tokens")).alias("longer_tokens"),
        "all_documents",
        "total_tokens",
    )
    return summed.select(
        "context_limit",
        "documents",
        "longer",
        (1 - F.col("longer") / F.col("all_documents")).alias("share_fitting"),
        F.expr("total_tokens - longer_tokens + longer * context_limit").alias("kept_tokens"),
        "total_tokens",
    )
