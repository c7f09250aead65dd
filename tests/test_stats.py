"""Golden statistics, the distributed ordinal, and sliding-frame laws."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from haulstream import jobs
from haulstream.operators import stats
from haulstream.operators.stats import numbered_stats, per_driver_rolling_stats, pooled_driver_stats, sliding_driver_stats
from haulstream.operators.windows import ordinal
from haulstream.plans.fleet import encode_driver_stats, encode_stretches
from haulstream.settings import JobSettings

SCHEMA = ("win bigint, route_id int, arrival_ms bigint, topic_partition int, record_offset bigint, driver_id int, "
          "speed int, foggy int, rainy int, windy int, event_type string")


def golden_rows(spark):
    # Made-up joined rows in output order n = 1..12.
    rows = [(0, 1, 1, 0, 1, 1, 61, 1, 0, 0, "Speeding"), (0, 1, 2, 0, 2, 1, 60, 0, 1, 0, "Normal")]
    rows += [(0, 1, 2 + k, 0, 2 + k, 2, 50, 0, 0, 1, "Normal") for k in range(1, 11)]
    return spark.createDataFrame(rows, SCHEMA)


def test_golden_sliding_stats(spark):
    got = {(r["trigger_n"], r["driver_id"]): tuple(r[2:]) for r in sliding_driver_stats(golden_rows(spark)).collect()}
    assert len(got) == 21
    assert got[(1, 1)] == (61, 1, 0, 0, 1)
    for t in range(2, 11):
        assert got[(t, 1)] == (60, 1, 1, 0, 1)
    assert got[(11, 1)] == (60, 0, 1, 0, 0)
    assert (12, 1) not in got
    for t in range(3, 13):
        assert got[(t, 2)] == (50, 0, 0, t - 2, 0)


def test_lines_of_stretches_are_those_of_their_frames(spark):
    numbered = golden_rows(spark).withColumn("n", F.col("record_offset"))
    lines = encode_stretches(stats.frame_stretches(numbered)).collect()
    assert sorted(lines) == sorted(encode_driver_stats(stats.frame_stats(numbered)).collect())
    # Driver 1 stays the same from the second frame to the tenth.
    assert len(lines) == 21 and [r["value"] for r in lines].count("1|60|1|1|0|1") == 9


def frames_by_hand(rows, size):
    """``(trigger, driver) -> statistics`` of rows in order, frame by frame."""
    out = {}
    for n in range(1, len(rows) + 1):
        frame = [r[5:] for r in rows[max(0, n - size):n]]
        for driver in {r[0] for r in frame}:
            own = [r for r in frame if r[0] == driver]
            out[(n, driver)] = (int(sum(r[1] for r in own) / len(own)), *[sum(r[k] for r in own) for k in (2, 3, 4)],
                                sum(r[5] != "Normal" for r in own))
    return out


@pytest.mark.parametrize("size", [1, 2, 4, 10])
def test_pooled_frames_cross_short_windows(spark, size):
    # Made-up joined rows: windows of 1 to 12 rows, each repeated for 1 to 6 routes.
    rows, pooled, shared = [], [], []
    for win, (length, repeats) in enumerate([(1, 1), (1, 6), (2, 1), (1, 2), (12, 3), (3, 6), (1, 1), (10, 1), (9, 4)]):
        window = [(win, 7, k, 0, 100 * win + k, (k * k + win) % 4, 40 + 3 * k - win, k % 2, 0, 1, "Normal" if k % 3 else "Speeding")
                  for k in range(length)]
        rows += window
        shared += [(win, route) for route in range(repeats)]
        pooled += window * repeats
    got = pooled_driver_stats(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(shared, "win bigint, emit_route int"),
                              JobSettings(frame_size=size)).collect()
    expected = frames_by_hand(pooled, size)
    assert len(got) == len(expected) and {(r[0], r[1]): tuple(r[2:]) for r in got} == expected


def test_frames_cross_blocks_and_keep_their_numbers(spark, monkeypatch):
    monkeypatch.setattr(stats, "BLOCK_FRAMES", 7)
    rows = [(0, 1, k, 0, k, (k * k) % 5, k, 1, 0, 0, "Normal") for k in range(60)]
    numbered = ordinal(spark.createDataFrame(rows, SCHEMA), ["record_offset"])
    got = numbered_stats(stats.frame_stretches(numbered)).collect()
    expected = frames_by_hand(rows, 10)
    assert {(r["trigger_n"], r["driver_id"]): tuple(r[2:7]) for r in got} == expected
    assert [r["line_no"] for r in sorted(got, key=lambda r: (r["trigger_n"], r["driver_id"]))] == list(range(1, len(expected) + 1))


def test_truncation_toward_zero(spark):
    rows = [(0, 1, k, 0, k, 9, s, 0, 0, 0, "Normal") for k, s in enumerate([-3, -4, 1])]
    got = sliding_driver_stats(spark.createDataFrame(rows, SCHEMA)).filter("trigger_n = 3").collect()
    # (-3 - 4 + 1) / 3 = -2 exactly; (-3 - 4) / 2 = -3.5 truncates to -3.
    assert got[0]["average_speed"] == -2
    two = sliding_driver_stats(spark.createDataFrame(rows[:2], SCHEMA)).filter("trigger_n = 2").collect()
    assert two[0]["average_speed"] == -3


def test_per_driver_frames_are_not_pushed_by_others(spark):
    got = {r["record_offset"]: r for r in per_driver_rolling_stats(golden_rows(spark)).collect()}
    assert got[2]["events"] == 2 and got[2]["average_speed"] == 60 and got[2]["total_violations"] == 1
    assert got[12]["events"] == 10 and got[12]["total_wind"] == 10


def test_ordinal_matches_row_number(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 7).alias("k"), (F.col("id") * 7919 % 5000).alias("v"), F.col("id").alias("u"))
    got = ordinal(df, ["v", "u"], keys=["k"], out="n", partitions=6)
    expected = df.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy("v", "u")))
    assert got.select("k", "v", "u", "n").exceptAll(expected).count() == 0
    total = ordinal(df, ["v", "u"], out="n", partitions=5)
    expected_total = df.withColumn("n", F.row_number().over(Window.orderBy("v", "u")))
    assert total.select("k", "v", "u", "n").exceptAll(expected_total).count() == 0


def test_ordinal_with_one_hot_key(spark):
    # Nine in ten rows share one key; the numbering still runs 1..N without gaps per key.
    df = spark.range(0, 4000).select(
        F.when(F.col("id") % 10 == 0, F.col("id") % 3 + 1).otherwise(0).alias("k"), F.col("id").alias("u"))
    got = ordinal(df, ["u"], keys=["k"], out="n", partitions=8)
    summary = got.groupBy("k").agg(F.count("*").alias("c"), F.min("n").alias("lo"), F.max("n").alias("hi"),
                                    F.countDistinct("n").alias("d")).collect()
    for r in summary:
        assert r["lo"] == 1 and r["hi"] == r["c"] == r["d"]


def test_window_stats_add_up_to_driver_stats(spark, sf001):
    per_window = jobs.driver_window_stats(spark, sf001).groupBy("driver_id").agg(F.sum("events").alias("e"))
    joined = jobs.nearest_traffic_join_job(spark, sf001).groupBy("driver_id").agg(F.count("*").alias("e"))
    assert per_window.exceptAll(joined).count() == 0


def test_stats_upsert_keeps_newest_frame(spark, sf001):
    from haulstream.workspace import work_dir

    stats = sliding_driver_stats(jobs._joined(spark, sf001))
    table = work_dir(spark, "test_stats_upsert")
    middle = stats.agg(F.max("trigger_n")).first()[0] // 2
    jobs.upsert_driver_stats(spark, table, stats.filter(F.col("trigger_n") > middle))
    jobs.upsert_driver_stats(spark, table, stats.filter(F.col("trigger_n") <= middle))
    got = spark.read.parquet(table).drop("_bucket")
    expected = jobs.driver_stats_upsert(spark, sf001)
    cols = expected.columns
    assert got.select(*cols).exceptAll(expected).count() == 0
    assert expected.exceptAll(got.select(*cols)).count() == 0


def test_frame_blocks_do_not_change_results(spark, sf0001):
    joined = jobs._joined(spark, sf0001)
    a = per_driver_rolling_stats(joined, block_rows=11)
    b = per_driver_rolling_stats(joined, block_rows=1_000_000)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
