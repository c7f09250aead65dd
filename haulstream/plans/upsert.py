"""Keyed upserts into Parquet tables with dynamic partition overwrite.

Without a table format that supports MERGE, a merge reads only the table
partitions an update touches (partition pruning), combines them with the
update, checkpoints the result (so the job never reads and overwrites the same
files in one plan) and overwrites just those partitions. Reruns of the same
update leave the table unchanged.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstream.workspace import checkpoint_root


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _write(df: DataFrame, path: str, partition_col: str, first: bool) -> None:
    writer = df.write.partitionBy(partition_col)
    if first:
        writer.mode("errorifexists").parquet(path)
    else:
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def replace_partitions(rows: DataFrame, path: str, partition_col: str, parts: list) -> None:
    """Replace the named partitions of a table by ``rows``, which may be made from it; those without rows become empty."""
    rows = rows.checkpoint(eager=True)
    _write(rows, path, partition_col, first=False)
    # Dynamic overwrite leaves partitions alone that have no rows any more.
    filled = {r[0] for r in rows.select(partition_col).distinct().collect()}
    blank = rows.sparkSession.createDataFrame([], rows.drop(partition_col).schema)
    for part in set(parts) - filled:
        blank.write.mode("overwrite").parquet(f"{path}/{partition_col}={part}")


def _touched(existing: DataFrame, updates: DataFrame, partition_col: str) -> DataFrame:
    parts = [r[0] for r in updates.select(partition_col).distinct().collect()]
    return existing.filter(F.col(partition_col).isin(parts))


def upsert_replacing_windows(
    spark: SparkSession, path: str, updates: DataFrame, key: list[str], window_col: str, partition_col: str,
    windows: DataFrame | None = None,
) -> None:
    """Replace every processed window and every row sharing a key with ``updates``.

    ``windows`` holds the processed windows (``window_col`` and ``partition_col``), which
    may have no rows in ``updates``; by default they are those present in it.

    ``partition_col`` must be a function of ``window_col`` (e.g. the hour of
    the window), so a window lives in exactly one partition.
    """
    checkpoint_root(spark)
    existing = read_table(spark, path)
    if existing is None:
        _write(updates, path, partition_col, first=True)
        return
    updates = updates.checkpoint(eager=True)
    present = updates.select(window_col, partition_col)
    windows = (present if windows is None else present.unionByName(windows)).distinct().checkpoint(eager=True)
    touched = _touched(existing, windows, partition_col).select(*updates.columns)
    kept = touched.join(windows.select(window_col), [window_col], "left_anti").join(
        updates.select(*key), key, "left_anti"
    )
    parts = [r[0] for r in windows.select(partition_col).distinct().collect()]
    replace_partitions(kept.unionByName(updates), path, partition_col, parts)


def upsert_newest(
    spark: SparkSession, path: str, updates: DataFrame, key: list[str], order: list[str], buckets: int = 16
) -> None:
    """Keep one row per key: the one largest by ``order``; an older row never wins.

    Rows are spread over ``buckets`` partitions by a hash of the key, so an
    update rewrites only the buckets its keys fall in.
    """
    checkpoint_root(spark)
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(buckets)).cast("int")
    updates = updates.withColumn("_bucket", bucket)
    rest = [c for c in updates.columns if c not in key and c != "_bucket" and c not in order]

    def newest(df: DataFrame) -> DataFrame:
        best = df.groupBy(*key, "_bucket").agg(F.max(F.struct(*order, *rest)).alias("_b"))
        return best.select(*key, *[F.col(f"_b.{c}").alias(c) for c in order + rest], "_bucket")

    existing = read_table(spark, path)
    if existing is None:
        _write(newest(updates), path, "_bucket", first=True)
        return
    touched = _touched(existing, updates, "_bucket").select(*updates.columns)
    merged = newest(touched.unionByName(updates)).checkpoint(eager=True)
    _write(merged, path, "_bucket", first=False)
