"""The streaming job on a small made-up feed: restarts, replays and retried batches."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from haulstream.operators.stats import driver_stats, sliding_driver_stats
from haulstream.plans.fleet import encode_joined, joined_rows
from haulstream.schemas import FEED_SCHEMA
from haulstream.settings import DEFAULT, JobSettings
from haulstream.streaming.fleet_stream import StreamPaths, both_topics, end_fleet_stream, process_batch, read_output
from haulstream.streaming.runs import run_fleet_stream
from haulstream.workspace import work_dir
from made_up import T0, made_up_feeds

def test_stream_with_restarts_equals_batch(spark):
    trucks, traffic = made_up_feeds(spark)
    base = work_dir(spark, "test_stream")
    truck_dir, traffic_dir = f"{base}/in/truck", f"{base}/in/traffic"
    paths = StreamPaths(checkpoint=f"{base}/chk", output=f"{base}/out")
    cut = T0 + dt.timedelta(minutes=4)
    for part in (F.col("arrival_ts") < F.lit(cut), F.col("arrival_ts") >= F.lit(cut)):
        trucks.filter(part).write.mode("append").parquet(truck_dir)
        traffic.filter(part).write.mode("append").parquet(traffic_dir)
        run_fleet_stream(spark, truck_dir, traffic_dir, paths)
    # Replaying the first part again adds nothing: its windows are closed and its records seen.
    trucks.filter(F.col("arrival_ts") < F.lit(cut)).write.mode("append").parquet(truck_dir)
    assert run_fleet_stream(spark, truck_dir, traffic_dir, paths) == 0
    end_fleet_stream(spark, paths)

    batch = joined_rows(trucks, traffic)
    got = read_output(spark, paths, "joined_rows")
    cols = ["win", "topic_partition", "record_offset", "driver_id", "congestion_level"]
    assert got.select(*cols).exceptAll(batch.select(*cols)).count() == 0
    assert batch.select(*cols).exceptAll(got.select(*cols)).count() == 0

    stats = sliding_driver_stats(batch)
    got_stats = read_output(spark, paths, "driverstats_rows")
    assert got_stats.exceptAll(stats).count() == 0 and stats.exceptAll(got_stats).count() == 0
    by_window = driver_stats(batch, ["win", "driver_id"], events_col="events")
    assert sorted(map(tuple, read_output(spark, paths, "window_stats").collect())) == sorted(map(tuple, by_window.collect()))
    with pytest.raises(ValueError):
        run_fleet_stream(spark, truck_dir, traffic_dir, paths)


def test_lagging_partition_loses_nothing(spark):
    """Partition 2 of the truck topic is read ten minutes behind the others."""
    trucks, traffic = made_up_feeds(spark, seed=11)
    base = work_dir(spark, "test_lag")
    paths = StreamPaths(checkpoint=f"{base}/chk", output=f"{base}/out")
    behind = F.col("topic_partition") == 2
    first = F.col("arrival_ts") < F.lit(T0 + dt.timedelta(seconds=15))
    for part in (~behind | first, behind & ~first):
        trucks.where(part).write.mode("append").parquet(f"{base}/truck")
        traffic.where(part).write.mode("append").parquet(f"{base}/traffic")
        assert run_fleet_stream(spark, f"{base}/truck", f"{base}/traffic", paths) == 0
    assert read_output(spark, paths, "joined_rows").count() > 0
    end_fleet_stream(spark, paths)
    cols = ["win", "topic_partition", "record_offset", "congestion_level"]
    got, batch = read_output(spark, paths, "joined_rows").select(*cols), joined_rows(trucks, traffic).select(*cols)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, batch.collect()))


def test_late_records_are_counted_once(spark):
    trucks, traffic = made_up_feeds(spark, seed=12)
    base = work_dir(spark, "test_late")
    paths = StreamPaths(checkpoint=f"{base}/chk", output=f"{base}/out")
    early = F.col("arrival_ts") < F.lit(T0 + dt.timedelta(seconds=60))
    # A fourth partition turns up when its first windows have closed; some of its records come twice.
    late = trucks.where(early & (F.col("topic_partition") == 1)).distinct().limit(11).withColumn("topic_partition", F.lit(3))
    for rows in (trucks, late.unionByName(late.limit(4)), late.limit(5)):
        rows.write.mode("append").parquet(f"{base}/truck")
        traffic.write.mode("append").parquet(f"{base}/traffic")
        found = run_fleet_stream(spark, f"{base}/truck", f"{base}/traffic", paths)
        assert found == (0 if rows is trucks else 11)
    # With the number of partitions known, windows wait for it.
    waiting = StreamPaths(checkpoint=f"{base}/chk2", output=f"{base}/out2")
    assert run_fleet_stream(spark, f"{base}/truck", f"{base}/traffic", waiting, JobSettings(truck_partitions=5)) == 0
    assert not os.path.exists(waiting.out("joined_rows").removeprefix("file:"))


def test_stream_state_stays_small(spark):
    trucks, traffic = made_up_feeds(spark, n_trucks=60, n_readings=60, seed=13)
    base = work_dir(spark, "test_state")
    paths = StreamPaths(checkpoint=f"{base}/chk", output=f"{base}/out")
    both = both_topics(trucks, traffic)
    for batch_id in range(7):
        at = F.unix_timestamp(F.lit(T0)) * 1000 + batch_id * 90_000
        process_batch(both.where(F.col("arrival_ms").between(at, at + 89_999)), batch_id, paths)
    for kept in (paths.frames, paths.windows()._progress):
        slots = spark.read.parquet(kept.path).select("slot").distinct().count()
        assert slots == 4


def test_retried_batches_rewrite_the_same_rows(spark):
    trucks, traffic = made_up_feeds(spark, seed=5)
    base = work_dir(spark, "test_retry")
    paths = StreamPaths(checkpoint=f"{base}/chk", output=f"{base}/out")
    both = both_topics(trucks, traffic)
    cut = F.unix_timestamp(F.lit(T0)) * 1000 + 250_000
    results = []
    for batch_id, part in ((0, F.col("arrival_ms") < cut), (1, F.col("arrival_ms") >= cut)):
        for _ in range(2):
            published = {}
            process_batch(both.where(part), batch_id, paths,
                          publish=lambda lines, topic: published.update({topic: lines.count()}))
            results.append([published, *[sorted(map(tuple, read_output(spark, paths, name).collect()))
                                         for name in ("joined_rows", "joined", "driverstats", "driverstats_rows", "window_stats")]])
        assert results[-1] == results[-2]
    assert results[1][0] == {DEFAULT.joined_topic: len(results[1][1]), DEFAULT.stats_topic: len(results[1][3])}


def test_joined_rows_are_made_once(spark):
    """The outputs of a batch are made from its written rows, so nothing is left of the join but these."""
    trucks, traffic = made_up_feeds(spark, seed=6)
    base = work_dir(spark, "test_once")
    paths = StreamPaths(checkpoint=f"{base}/chk", output=f"{base}/out")
    names = ("joined_rows", "joined")
    process_batch(both_topics(trucks, traffic), 0, paths, outputs=names)
    folder = paths.out("joined_rows")
    assert "arrival_ms" in spark.read.parquet(folder).columns and "arrival_ms" not in read_output(spark, paths, "joined_rows").columns
    lines = encode_joined(spark.read.parquet(folder))
    assert sorted(map(tuple, lines.collect())) == sorted(map(tuple, read_output(spark, paths, "joined").collect()))
    # Without that output the others are the same.
    alone = StreamPaths(checkpoint=f"{base}/chk", output=f"{base}/alone")
    process_batch(both_topics(trucks, traffic), 0, alone, outputs=("joined",))
    assert sorted(map(tuple, lines.collect())) == sorted(map(tuple, read_output(spark, alone, "joined").collect()))


def test_landed_files_count_once_over_restarts(spark):
    from haulstream.schemas import DROPS_SCHEMA
    from haulstream.sources.feeds import stream_drop_files
    from haulstream.streaming.drops import start_drop_ingest

    later, reading = T0 + dt.timedelta(hours=1), "1772436600000|1|50"
    # Made-up landings: file a goes on in the second batch, and both files land again in the third.
    batches = [
        [("a", 1, T0, "TrafficData", reading), ("a", 2, T0, "Odd", None), ("a", 2, T0, "Odd", None)],
        [("a", 2, T0, "Odd", None), ("a", 3, T0, "TrafficData", reading), ("b", 1, later, "TrafficData", "1|x|2")],
        [("a", 1, later, "TrafficData", reading), ("b", 1, later + dt.timedelta(hours=1), "TrafficData", "1|x|2")],
    ]
    base = work_dir(spark, "test_drops")
    for rows in batches:
        spark.createDataFrame(rows, DROPS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/in")
        start_drop_ingest(stream_drop_files(spark, f"{base}/in"), f"{base}/out", f"{base}/chk").awaitTermination()
    found = {name: sorted((r["file_name"], r["line_no"]) for r in spark.read.parquet(f"{base}/out/{name}").collect())
             for name in ("trucks", "traffic", "rejects")}
    assert found == {"trucks": [], "traffic": [("a", 1), ("a", 3)], "rejects": [("a", 2), ("b", 1)]}


def test_stream_ingest_resumes_without_loss_or_repeats(spark):
    from haulstream.operators.ingest import accepted_trucks
    from haulstream.schemas import TRUCK_FIELDS
    from haulstream.sources.feeds import stream_feed_files
    from haulstream.streaming.monitors import start_feed_ingest

    trucks, _ = made_up_feeds(spark, seed=9)
    # Made-up broken lines for the quarantine.
    broken = spark.createDataFrame([(5, 900, T0, None, "1|2|3|d|4|r|1.5|2.5|sixty|Normal|0|0|0"), (5, 901, T0, None, None)], FEED_SCHEMA)
    feed = trucks.unionByName(broken)
    base = work_dir(spark, "test_ingest")
    landing, out, rejects, chk = f"{base}/in", f"{base}/typed", f"{base}/rejects", f"{base}/chk"
    cut = T0 + dt.timedelta(minutes=5)
    for part in (F.col("arrival_ts") < F.lit(cut), F.col("arrival_ts") >= F.lit(cut)):
        feed.filter(part).write.mode("append").parquet(landing)
        query = start_feed_ingest(stream_feed_files(spark, landing), TRUCK_FIELDS, out, rejects, chk)
        query.awaitTermination()
    got = spark.read.parquet(out).drop("batch_id")
    expected = accepted_trucks(feed)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert sorted(r["reason"] for r in spark.read.parquet(rejects).collect()) == ["bad_number", "null_value"]
