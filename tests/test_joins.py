"""Golden cases of the nearest-reading joins and their laws."""

from __future__ import annotations

from pyspark.sql import functions as F

from haulstream import jobs
from haulstream.operators.joins import (
    match_readings,
    nearest_traffic_join,
    nearest_traffic_join_pooled,
    trucks_with_traffic,
    trucks_without_traffic,
)
from haulstream.operators.windows import assign_window

# Readings: (offset, arrival_ms, event_time, route_id, congestion_level); made-up values.
READINGS = [(11, 4000, 110, 1, 10), (12, 5000, 90, 1, 20), (13, 6000, 101, 2, 30), (14, 7000, 290, 4, 40),
            (15, 21000, 400, 1, 50)]
# Trucks: (offset, arrival_ms, event_time, route_id).
TRUCKS = [(1, 1000, 100, 1), (2, 2000, 200, 2), (3, 3000, 300, 3), (4, 19999, 400, 1), (5, 20000, 100, 1),
          (6, 40000, 100, 1)]


def frames(spark):
    trucks = spark.createDataFrame(
        [(0, o, a, e, 100 + o, 1000 + o, f"d{o}", r, f"r{r}", 1.5, -2.5, 60, "Normal", 0, 0, 0)
         for o, a, e, r in TRUCKS],
        "topic_partition int, record_offset bigint, arrival_ms bigint, event_time bigint, truck_id int, "
        "driver_id int, driver_name string, route_id int, route_name string, latitude double, longitude double, "
        "speed int, event_type string, foggy int, rainy int, windy int",
    )
    readings = spark.createDataFrame(
        [(0, o, a, e, r, c) for o, a, e, r, c in READINGS],
        "topic_partition int, record_offset bigint, arrival_ms bigint, event_time bigint, route_id int, "
        "congestion_level int",
    )
    return assign_window(trucks, 20000), assign_window(readings, 20000)


def by_truck(rows):
    out = {}
    for r in rows:
        out.setdefault(r["record_offset"], []).append(r["congestion_level"])
    return {k: sorted(v) for k, v in out.items()}


def test_golden_intended(spark):
    trucks, readings = frames(spark)
    got = by_truck(nearest_traffic_join(trucks, readings).collect())
    assert got == {1: [10], 2: [30], 4: [10], 5: [50]}


def test_golden_pooled(spark):
    trucks, readings = frames(spark)
    got = by_truck(nearest_traffic_join_pooled(trucks, readings).collect())
    assert got == {1: [30, 30], 2: [10, 10], 3: [40, 40], 4: [40, 40], 5: [50]}


def test_semi_and_anti_partition_trucks(spark):
    trucks, readings = frames(spark)
    kept = {r["record_offset"] for r in trucks_with_traffic(trucks, readings).collect()}
    dropped = {r["record_offset"] for r in trucks_without_traffic(trucks, readings).collect()}
    assert kept == {1, 2, 4, 5}
    assert dropped == {3, 6}


def test_tie_goes_to_first_arrival_not_earlier_time(spark):
    trucks, _ = frames(spark)
    readings = spark.createDataFrame(
        [(0, 21, 500, 90, 1, 77), (0, 22, 400, 110, 1, 88)],
        "topic_partition int, record_offset bigint, arrival_ms bigint, event_time bigint, route_id int, "
        "congestion_level int",
    )
    got = by_truck(nearest_traffic_join(trucks.filter("record_offset = 1"), assign_window(readings, 20000)).collect())
    assert got == {1: [88]}


def test_duplicate_event_times_and_skewed_route(spark):
    """Many trucks at the same time on one route, compared with a brute-force pairing."""
    trucks = spark.range(0, 3000).select(
        F.lit(0).alias("topic_partition"), F.col("id").alias("record_offset"),
        (F.col("id") % 50 * 300).alias("arrival_ms"), (F.col("id") % 17 * 7).alias("event_time"),
        F.when(F.col("id") % 10 < 7, 1).otherwise(F.col("id") % 5).cast("int").alias("route_id"),
    )
    readings = spark.range(0, 400).select(
        F.lit(1).alias("topic_partition"), F.col("id").alias("record_offset"),
        (F.col("id") * 37 % 15000).alias("arrival_ms"), (F.col("id") * 13 % 120).alias("event_time"),
        (F.col("id") % 5).cast("int").alias("route_id"), (F.col("id") % 101).cast("int").alias("congestion_level"),
    )
    trucks, readings = assign_window(trucks, 20000), assign_window(readings, 20000)
    fast = match_readings(trucks, readings, ["win", "route_id"], ["congestion_level"]).select(
        "record_offset", F.col("_match.record_offset").alias("chosen"))
    t, r = trucks.alias("t"), readings.alias("r")
    pairs = t.join(r, ["win", "route_id"]).select(
        F.col("t.record_offset").alias("record_offset"),
        F.struct(F.abs(F.col("r.event_time") - F.col("t.event_time")), F.col("r.arrival_ms"),
                 F.col("r.topic_partition"), F.col("r.record_offset")).alias("k"),
    )
    brute = pairs.groupBy("record_offset").agg(F.min("k").alias("k")).select(
        "record_offset", F.col("k.record_offset").alias("chosen"))
    assert fast.exceptAll(brute).count() == 0 and brute.exceptAll(fast).count() == 0


def test_intended_rows_are_the_semi_join_rows(spark, sf001):
    joined = jobs.nearest_traffic_join_job(spark, sf001).select("topic_partition", "record_offset")
    kept = jobs.trucks_with_traffic_job(spark, sf001).select("topic_partition", "record_offset")
    assert joined.exceptAll(kept).count() == 0 and kept.exceptAll(joined).count() == 0


def test_modes_agree_on_single_route_windows(spark, sf001):
    intended = jobs.nearest_traffic_join_job(spark, sf001)
    pooled = jobs.nearest_traffic_join_pooled_job(spark, sf001)
    trucks = jobs._trucks(spark, sf001)
    traffic = jobs._traffic(spark, sf001)
    both = trucks.select("win", "route_id").unionByName(traffic.select("win", "route_id"))
    single = both.groupBy("win").agg(F.countDistinct("route_id").alias("k")).filter("k = 1").select("win")
    a = intended.join(single, ["win"], "left_semi").select("topic_partition", "record_offset", "congestion_level")
    b = pooled.join(single, ["win"], "left_semi").filter(F.col("emit_route") == F.col("route_id")).select(
        "topic_partition", "record_offset", "congestion_level")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_input_partitioning_does_not_change_the_join(spark, sf001):
    base = jobs.nearest_traffic_join_job(spark, sf001)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = jobs.nearest_traffic_join_job(spark, sf001)
        assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_extreme_event_times_are_matched(spark):
    from haulstream.operators.joins import match_readings

    ends = [-(1 << 63), 0, (1 << 63) - 1]
    trucks = spark.createDataFrame([(0, k, t, 1) for k, t in enumerate(ends)], "topic_partition int, record_offset long, event_time long, win long")
    readings = spark.createDataFrame([(5, 0, k, t, 1, k) for k, t in ((1, ends[2] - 5), (2, 40))],
                                     "arrival_ms long, topic_partition int, record_offset long, event_time long, win long, congestion_level int")
    matched = match_readings(trucks, readings, ["win"], ["congestion_level"])
    assert {r["record_offset"]: r["_match"]["congestion_level"] for r in matched.collect()} == {0: 2, 1: 2, 2: 1}
