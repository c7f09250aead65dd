"""Driver statistics: totals, sliding count frames, per-driver rolling frames.

All statistics share one definition: the speed sum divided by the row count,
truncated toward zero (integer division on a BIGINT sum, so no overflow), and
the totals of fog, rain, wind and violations.

Sliding frames are the latest ``size`` rows of the whole joined stream, cut
before grouping by driver, so one driver's rows push another's out. Rows are
numbered with the distributed ``ordinal``. A row changes its driver's totals only
when it enters the frames and when it leaves them, so totals are summed over these
changes, and a row isn't copied to its frames; see ``frame_stats``. Per-driver frames
use running windows over blocks of each driver's rows, so a hot driver spreads
over many tasks; see ``per_driver_rolling_stats``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulstream.functions.flags import violation
from haulstream.functions.timecols import floor_div
from haulstream.operators.windows import ordinal, running_total, task_count
from haulstream.schemas import ARRIVAL_ORDER
from haulstream.settings import DEFAULT, JobSettings

# Output order of the joined stream: window, route, then arrival.
JOINED_ORDER = ["win", "route_id", *ARRIVAL_ORDER]
POOLED_ORDER = ["win", "emit_route", *ARRIVAL_ORDER]
# What the statistics of a joined row are made from.
STAT_COLUMNS = ["driver_id", "speed", "foggy", "rainy", "windy", "event_type"]
STATISTICS = ["average_speed", "total_fog", "total_rain", "total_wind", "total_violations"]


def _stat_aggs(settings: JobSettings) -> list[Column]:
    return [
        F.sum(F.col("speed").cast("bigint")).alias("_speed_sum"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.col("foggy").cast("bigint")).alias("total_fog"),
        F.sum(F.col("rainy").cast("bigint")).alias("total_rain"),
        F.sum(F.col("windy").cast("bigint")).alias("total_wind"),
        F.sum(violation(F.col("event_type"), settings.normal).cast("bigint")).alias("total_violations"),
    ]


def _finish(df: DataFrame, keep_rows_as: str | None = None) -> DataFrame:
    out = df.withColumn("average_speed", F.expr("CAST(_speed_sum div _rows AS INT)"))
    if keep_rows_as:
        out = out.withColumnRenamed("_rows", keep_rows_as)
    return out.drop("_speed_sum", "_rows")


def driver_stats(joined: DataFrame, by: list[str] | None = None, settings: JobSettings = DEFAULT,
                 events_col: str | None = None) -> DataFrame:
    """Statistics per ``by`` (driver by default) over all given rows."""
    by = by or ["driver_id"]
    stats = _finish(joined.groupBy(*by).agg(*_stat_aggs(settings)), events_col)
    return stats.select(*by, *([events_col] if events_col else []), *STATISTICS)


def number_rows(joined: DataFrame, order: list[str] | None = None, keys: list[str] | None = None,
                out: str = "n", count: int = 0) -> DataFrame:
    """Number joined rows 1..N in output order (per ``keys`` when given); ``count``, if known, is about how many there are."""
    return ordinal(joined, order or JOINED_ORDER, keys=keys, out=out, partitions=task_count(joined.sparkSession, count))


def sliding_count_frames(joined: DataFrame, settings: JobSettings = DEFAULT, order: list[str] | None = None) -> DataFrame:
    """(trigger_n, member_n, topic_partition, record_offset) for every frame member."""
    order = order or JOINED_ORDER
    numbered = number_rows(joined.select(*order), order).select("n", "topic_partition", "record_offset")
    total = numbered.agg(F.max("n")).first()[0] or 0
    triggers = F.sequence(F.col("n"), F.least(F.col("n") + F.lit(settings.frame_size - 1), F.lit(total)))
    frames = numbered.withColumn("trigger_n", F.explode(triggers))
    return frames.select("trigger_n", F.col("n").alias("member_n"), "topic_partition", "record_offset")


def sliding_driver_stats(joined: DataFrame, settings: JobSettings = DEFAULT, order: list[str] | None = None,
                         numbered: DataFrame | None = None, count: int = 0) -> DataFrame:
    """For every joined row (trigger), statistics of each driver in the latest ``frame_size`` rows.

    ``count``, if known, is about how many joined rows there are.
    """
    if numbered is None:
        order = order or JOINED_ORDER
        numbered = number_rows(joined.select(*dict.fromkeys([*order, *STAT_COLUMNS])), order, count=count)
    return frame_stats(numbered, settings)


# Rows per block of the per-driver frame computation; a block, plus the last
# rows of the block before it, is one window partition.
FRAME_BLOCK_ROWS = 200_000


# Frames per block of the sliding statistics; a block is computed in one task.
BLOCK_FRAMES = 10_000
MOST_TASKS = 10_000


def _stretches(members: DataFrame, group: list[str], settings: JobSettings) -> DataFrame:
    """Each driver's statistics with the stretch of frames, ``since`` to ``until``, in which they stay the same.

    ``members`` are rows with the ``first`` and ``last`` frame of their ``group`` that hold them.
    """
    def change(at: Column, sign: int) -> Column:
        violations = violation(F.col("event_type"), settings.normal)
        values = {"_speed_sum": F.col("speed"), "_rows": F.lit(1), "total_fog": F.col("foggy"), "total_rain": F.col("rainy"),
                  "total_wind": F.col("windy"), "total_violations": violations}
        return F.struct(at.alias("since"), *[(value.cast("bigint") * F.lit(sign)).alias(name) for name, value in values.items()])

    changes = members.select(*group, "driver_id", F.inline(F.array(change(F.col("first"), 1), change(F.col("last") + 1, -1))))
    # Changes in the same frame are peers: each gets the sum of all, and the last of them begins the stretch.
    in_order = Window.partitionBy(*group, "driver_id").orderBy("since")
    sums = [F.sum(name).over(in_order).alias(name) for name in changes.columns[len(group) + 2:]]
    stretches = changes.select(*group, "driver_id", "since", (F.lead("since").over(in_order) - 1).alias("until"), *sums)
    return _finish(stretches.where("_rows > 0 and until >= since"))


def frame_stretches(numbered: DataFrame, settings: JobSettings = DEFAULT, last_n: int | None = None,
                    first_trigger: int = 1) -> DataFrame:
    """Sliding statistics over rows numbered densely in ``n``, by ``block`` and stretch of frames.

    ``last_n`` defaults to the largest ``n``; ``first_trigger`` drops frames before it, which
    lets a stream feed carried rows of an earlier batch without re-emitting their frames.
    """
    if last_n is None:
        last_n = numbered.agg(F.max("n")).first()[0] or 0
    rows = numbered.select(*STAT_COLUMNS, F.greatest("n", F.lit(first_trigger)).alias("first"),
                           F.least(F.col("n") + F.lit(settings.frame_size - 1), F.lit(last_n)).alias("last"))
    rows = rows.where("first <= last")
    first, last = F.col("first"), F.col("last")
    rows = rows.withColumn("block", F.explode(F.sequence(floor_div(first, BLOCK_FRAMES), floor_div(last, BLOCK_FRAMES))))
    start = F.col("block") * F.lit(BLOCK_FRAMES)
    rows = rows.withColumn("first", F.greatest(first, start)).withColumn("last", F.least(last, start + F.lit(BLOCK_FRAMES - 1)))
    blocks = (last_n - first_trigger) // BLOCK_FRAMES + 2
    return _stretches(rows.repartition(max(1, min(blocks, MOST_TASKS)), "block"), ["block"], settings)


def stretched_stats(stretches: DataFrame, *also: str) -> DataFrame:
    """One row for each frame of the stretches."""
    return stretches.select(*also, F.explode(F.sequence("since", "until")).alias("trigger_n"), "driver_id", *STATISTICS)


def frame_stats(numbered: DataFrame, settings: JobSettings = DEFAULT) -> DataFrame:
    """Sliding statistics over rows numbered densely in ``n``: a row for each frame and each driver in it."""
    return stretched_stats(frame_stretches(numbered, settings))


def numbered_stats(stretches: DataFrame, out: str = "line_no", count: int = 0) -> DataFrame:
    """The rows of ``frame_stretches``, one for each frame, numbered from 1 by frame and driver.

    Only the number of rows of each block is summed over all blocks. ``count``, if known, is
    about how many rows there are.
    """
    counts = stretches.groupBy("block").agg(F.sum(F.col("until") - F.col("since") + 1).alias("_count"))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("block", F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("block").orderBy("trigger_n", "driver_id"))
    # A stretch is moved to its block before it is spread over its frames, which are several times as many.
    moved = stretches.repartition(task_count(stretches.sparkSession, count), "block")
    rows = stretched_stats(moved, "block").withColumn("_place", place).join(F.broadcast(before), "block")
    return rows.withColumn(out, F.col("_before") + F.col("_place")).drop("block", "_before", "_place")


def pooled_driver_stats(matched: DataFrame, shared: DataFrame, settings: JobSettings = DEFAULT) -> DataFrame:
    """Sliding statistics over the rows of the pooled join, in the order of ``POOLED_ORDER``.

    ``matched`` has each truck row once and ``shared`` the routes for which its window repeats it.
    Every repeat of a window has the same rows in the same order. Once a frame lies within the
    window, its statistics therefore come again with each further repeat. They are computed for the
    first repeats and copied to the others, so the pooled rows themselves are never made.
    """
    reach = settings.frame_size - 1
    rows = ordinal(matched.select("win", *ARRIVAL_ORDER, *STAT_COLUMNS), ["win", *ARRIVAL_ORDER], out="k")
    windows = rows.groupBy("win").agg(F.count("*").alias("length"), F.min("k").alias("first_k")).join(
        shared.groupBy("win").agg(F.count("*").alias("repeats")), "win")
    windows = running_total(windows, ["win"], F.col("length") * F.col("repeats"), "start")
    # So many repeats are computed: in the last of them no frame reaches back before the window.
    windows = windows.withColumn("computed", F.least("repeats", F.expr(f"1 + ({reach} + length - 1) div length")))
    windows = windows.select(
        "*", F.expr("start + computed * length").alias("end"), (F.col("repeats") - F.col("computed")).alias("copies"))

    placed = rows.join(windows, "win").withColumn("k", F.col("k") - F.col("first_k"))
    number = F.expr("start + repeat * length + k + 1")
    group = ["win", "end", "length", "copies"]
    own = placed.withColumn("repeat", F.explode(F.expr("sequence(0, computed - 1)"))).withColumn("first", number)
    own = own.select(*group, *STAT_COLUMNS, "first", F.least(F.col("first") + F.lit(reach), F.col("end")).alias("last"))
    # The last rows of a window are also in the first frames of the windows after it.
    ending = placed.withColumn("back", F.expr(f"least(repeats, ({reach} + k) div length)")).where("back > 0")
    ending = ending.withColumn("repeat", F.explode(F.expr("sequence(repeats - back, repeats - 1)"))).select(*STAT_COLUMNS, number.alias("n"))
    ending = ending.withColumn("start", F.explode(F.expr(f"sequence(n, n + {max(reach, 1) - 1})"))).join(windows, "start")
    carried = ending.select(*group, *STAT_COLUMNS, (F.col("start") + 1).alias("first"), F.least(F.col("n") + F.lit(reach), F.col("end")).alias("last"))

    stats = stretched_stats(_stretches(own.unionByName(carried).repartition("win", "driver_id"), group, settings), *group[1:])
    again = F.expr("CASE WHEN trigger_n > end - length THEN sequence(trigger_n, trigger_n + copies * length, length) ELSE array(trigger_n) END")
    return stats.select(F.explode(again).alias("trigger_n"), "driver_id", *STATISTICS)


def per_driver_rolling_stats(joined: DataFrame, settings: JobSettings = DEFAULT,
                             block_rows: int = FRAME_BLOCK_ROWS) -> DataFrame:
    """For each joined row, statistics over its driver's own latest ``frame_size`` rows.

    Rows are numbered per driver with the distributed ``ordinal`` (a hot driver
    spreads over partitions). Each driver's numbers are cut into blocks of
    ``block_rows``, each block gets a copy of the last ``size - 1`` rows of
    the block before, and running sums over ``size`` rows are taken per
    (driver, block): a hot driver is spread over many window partitions.
    """
    size = settings.frame_size
    block_rows = max(block_rows, size)
    needed = joined.select(*dict.fromkeys([*JOINED_ORDER, *STAT_COLUMNS]))
    ranked = ordinal(needed, JOINED_ORDER, keys=["driver_id"], out="r").select(
        "driver_id", "r", "topic_partition", "record_offset",
        F.col("speed").cast("bigint").alias("speed"),
        F.col("foggy").cast("bigint").alias("foggy"),
        F.col("rainy").cast("bigint").alias("rainy"),
        F.col("windy").cast("bigint").alias("windy"),
        violation(F.col("event_type"), settings.normal).cast("bigint").alias("violation"),
    )
    block = F.floor((F.col("r") - 1) / F.lit(block_rows)).cast("bigint")
    own = ranked.withColumn("_block", block).withColumn("_own", F.lit(True))
    halo = ranked.filter(F.pmod(F.col("r") - 1, F.lit(block_rows)) >= F.lit(block_rows - (size - 1))).withColumn(
        "_block", block + 1).withColumn("_own", F.lit(False))
    w = Window.partitionBy("driver_id", "_block").orderBy("r").rowsBetween(-(size - 1), Window.currentRow)
    rolled = own.unionByName(halo).select(
        "topic_partition", "record_offset", "driver_id", "_own",
        F.count(F.lit(1)).over(w).alias("events"),
        F.sum("speed").over(w).alias("_speed"),
        F.sum("foggy").over(w).alias("total_fog"),
        F.sum("rainy").over(w).alias("total_rain"),
        F.sum("windy").over(w).alias("total_wind"),
        F.sum("violation").over(w).alias("total_violations"),
    ).filter(F.col("_own"))
    return rolled.select(
        "topic_partition", "record_offset", "driver_id",
        F.col("events").cast("int").alias("events"),
        F.expr("CAST(_speed div events AS INT)").alias("average_speed"),
        "total_fog", "total_rain", "total_wind", "total_violations",
    )
