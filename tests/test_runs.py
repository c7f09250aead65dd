"""Tables that several runs maintain: statistics that continue, and windows that are processed again."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from haulstream import jobs
from haulstream.operators.stats import sliding_driver_stats
from haulstream.settings import DEFAULT
from haulstream.workspace import work_dir


def same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("frame_size", [1, 10])
def test_statistics_continue_across_runs(spark, sf0001, frame_size):
    settings = replace(DEFAULT, frame_size=frame_size)
    joined = jobs._joined(spark, sf0001).checkpoint()
    first, last = joined.agg(F.min("win"), F.max("win")).first()
    cuts = [first, first + (last - first) // 3, first + (last - first) // 2, last + 1]
    table, kept = work_dir(spark, "test_runs"), work_dir(spark, "test_runs_kept")
    for run in (0, 1, 1, 2):        # the second run is repeated
        part = joined.filter(F.col("win").between(cuts[run], cuts[run + 1] - 1))
        jobs.continue_driver_stats(spark, table, kept, part, run, settings)
    whole = work_dir(spark, "test_runs_whole")
    jobs.upsert_driver_stats(spark, whole, sliding_driver_stats(joined, settings))
    assert same(spark.read.parquet(table), spark.read.parquet(whole))


def test_processed_windows_are_replaced(spark, sf0001):
    joined = jobs._joined(spark, sf0001).select(*jobs.JOINED_TABLE_COLUMNS).checkpoint()
    windows = [r[0] for r in joined.select("win").distinct().orderBy("win").limit(3).collect()]
    table = work_dir(spark, "test_windows")
    jobs.upsert_joined_windows(spark, table, joined)
    # The first window comes back changed, the second with fewer rows, the third without any.
    changed = joined.filter(F.col("win") == windows[0]).withColumn("congestion_level", F.lit(-1))
    fewer = joined.filter(F.col("win") == windows[1]).limit(1).checkpoint()
    processed = spark.createDataFrame([(w,) for w in windows], "win bigint")
    jobs.upsert_joined_windows(spark, table, changed.unionByName(fewer), processed)
    expected = joined.filter(~F.col("win").isin(windows)).unionByName(changed).unionByName(fewer)
    assert same(spark.read.parquet(table).drop("win_block"), expected)
    # All windows come back empty.
    jobs.upsert_joined_windows(spark, table, joined.limit(0), joined.select("win").distinct())
    assert spark.read.parquet(table).count() == 0


def test_older_positions_never_win(spark, sf0001):
    rows = jobs.accepted_trucks(jobs.read_truck_feed(spark, sf0001)).checkpoint()
    middle = rows.agg(F.expr("percentile(event_time, 0.5)")).first()[0]
    table = work_dir(spark, "test_positions")
    jobs.upsert_positions(spark, table, rows.filter(F.col("event_time") >= middle))
    jobs.upsert_positions(spark, table, rows.filter(F.col("event_time") < middle))
    assert same(jobs.latest_truck_position(spark, sf0001), spark.read.parquet(table).select(*jobs.POSITION_COLUMNS))
