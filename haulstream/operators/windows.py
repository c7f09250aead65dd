"""Tumbling arrival windows and distributed row numbering.

``ordinal`` numbers rows 1..N in a total order (optionally within a key)
without moving a key's rows into one task: rows are range-partitioned on the
full order, so even a key holding a third of the data spreads over many
partitions. The sorted partitions are checkpointed, which fixes their contents,
then each partition's row count is prefix-summed. Only one number per
partition (and per key crossing it) reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from haulstream.functions.timecols import ms_to_timestamp, window_index
from haulstream.workspace import checkpoint_root

# Bits of monotonically_increasing_id() that hold the row index in a partition.
_ROW_BITS = 33


def assign_window(df: DataFrame, length_ms: int, time_col: str = "arrival_ms", out: str = "win") -> DataFrame:
    """Add the epoch-aligned, half-open tumbling window number of ``time_col``."""
    return df.withColumn(out, window_index(F.col(time_col), length_ms))


def window_bounds(win: str, length_ms: int) -> list:
    """``window_start`` and ``window_end`` of a window number, as timestamps."""
    return [
        ms_to_timestamp(F.col(win) * F.lit(length_ms)).alias("window_start"),
        ms_to_timestamp((F.col(win) + F.lit(1)) * F.lit(length_ms)).alias("window_end"),
    ]


# Rows for one task to sort in memory.
TASK_ROWS = 500_000


def task_count(spark: SparkSession, rows: int = 0) -> int:
    """Partitions of a shuffle: those of the session, and more if so many ``rows`` would make them too large to sort in memory."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // TASK_ROWS))


def ordinal(
    df: DataFrame,
    order: list[str],
    keys: list[str] | None = None,
    out: str = "n",
    partitions: int | None = None,
) -> DataFrame:
    """Number rows 1..N by ``order`` (which must be unique), restarting per ``keys``.

    Plan: one range exchange on ``keys + order``, a sort within partitions, a
    reliable checkpoint, a per-(partition, key) count, and a broadcast join of
    the prefix offsets. No window function sees a whole key.
    """
    keys = list(keys or [])
    checkpoint_root(df.sparkSession)
    nparts = partitions or task_count(df.sparkSession)
    sort_cols = keys + order
    ranged = df.repartitionByRange(nparts, *sort_cols).sortWithinPartitions(*sort_cols)
    pinned = ranged.checkpoint(eager=True)

    mid = F.monotonically_increasing_id()
    located = pinned.withColumn("_mid", mid).select(
        "*",
        F.shiftright(F.col("_mid"), _ROW_BITS).alias("_pid"),
        (F.col("_mid") - F.shiftleft(F.shiftright(F.col("_mid"), _ROW_BITS), _ROW_BITS)).alias("_idx"),
    )
    # Rows of one key are contiguous within a partition (it is sorted on keys
    # first), so the key's first row index in each partition locates its block.
    blocks = located.groupBy("_pid", *keys).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_idx").alias("_first")
    )
    w = Window.partitionBy(*keys).orderBy("_pid") if keys else Window.orderBy("_pid")
    # One row per (partition, key-block); bounded by partitions + distinct keys.
    offsets = blocks.withColumn(
        "_before", F.coalesce(F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_pid", *keys, "_before", "_first")
    if not keys:
        # Exactly one row per partition: a size bound known before running.
        offsets = F.broadcast(offsets)
    numbered = located.join(offsets, ["_pid", *keys], "inner").withColumn(
        out, (F.col("_before") + F.col("_idx") - F.col("_first") + F.lit(1)).cast("bigint")
    )
    return numbered.drop("_mid", "_pid", "_idx", "_before", "_first")


def running_total(df: DataFrame, order: list[str], amount: Column, out: str) -> DataFrame:
    """Add the sum of ``amount`` over all rows before a row in ``order``, which must be unique.

    Like ``ordinal``, it sums within ranges of rows and then over one number per range.
    """
    checkpoint_root(df.sparkSession)
    ranged = df.withColumn("_amount", amount).repartitionByRange(task_count(df.sparkSession), *order)
    pinned = ranged.withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)

    def before(value: str, earlier: WindowSpec) -> Column:
        return F.coalesce(F.sum(value).over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    ranges = pinned.groupBy("_pid").agg(F.sum("_amount").alias("_sum"))
    ranges = F.broadcast(ranges.select("_pid", before("_sum", Window.orderBy("_pid")).alias("_before")))
    inside = pinned.withColumn(out, before("_amount", Window.partitionBy("_pid").orderBy(*order)))
    return inside.join(ranges, "_pid").withColumn(out, F.col(out) + F.col("_before")).drop("_pid", "_amount", "_before")
