"""Numbers and times at the ends of their ranges, and partitions that lag behind."""

from __future__ import annotations

import datetime as dt
import random
import struct

from pyspark.sql import functions as F

from haulstream.functions.codec import format_double
from haulstream.functions.timecols import floor_div, utc_day, utc_hour_start
from haulstream.schemas import TRAFFIC_FIELDS
from haulstream.sources.feeds import stream_feed_files
from haulstream.streaming.monitors import start_feed_ingest
from haulstream.workspace import work_dir


def test_doubles_read_back_without_exponent(spark):
    draw = random.Random(5)
    values = [struct.unpack("d", struct.pack("Q", draw.getrandbits(64)))[0] for _ in range(2000)]
    values = [v for v in values if v == v and abs(v) != float("inf")]
    values += [1.2345678901234567e-4, 1e-19, 1e21, -1e7, 12345678.9, 0.0, 1e-3, -5e-324, 1.7976931348623157e308]
    rows = spark.createDataFrame([(v,) for v in values], "x double").select("x", format_double(F.col("x"))).collect()
    assert all("E" not in text and "." in text and float(text) == x for x, text in rows)


def test_floor_division_over_the_whole_range(spark):
    draw = random.Random(6)
    values = [draw.randint(-(1 << 63), (1 << 63) - 1) for _ in range(2000)] + [-(1 << 63), (1 << 63) - 1, -1, 0, -20000]
    rows = spark.createDataFrame([(v,) for v in values], "x bigint").select("x", floor_div(F.col("x"), 20_000)).collect()
    assert all(found == x // 20_000 for x, found in rows)


def test_times_beyond_the_calendar_have_no_day(spark):
    frame = spark.createDataFrame([(1_772_436_600_000_000_000,), (0,), (-(1 << 63),)], "x bigint")
    rows = frame.select(utc_day(F.col("x")), utc_hour_start(F.col("x")).isNull()).collect()
    assert [tuple(r) for r in rows] == [(None, True), (dt.date(1970, 1, 1), False), (None, True)]


def test_ingest_keeps_records_of_a_lagging_partition(spark):
    base = work_dir(spark, "test_lagging")
    start = dt.datetime(2026, 3, 2, 8, 0)
    new = [(0, k, start + dt.timedelta(seconds=k), "1", f"{k}|1|10") for k in range(5)]
    old = [(1, k, start - dt.timedelta(minutes=10), "1", f"{k}|1|10" if k else "junk") for k in range(7)]
    schema = "topic_partition int, record_offset bigint, arrival_ts timestamp, record_key string, value string"
    # The third landing replays records of both partitions.
    for part in (new, old, new[2:] + old[:3] + old[:3]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{base}/in")
        query = start_feed_ingest(stream_feed_files(spark, f"{base}/in"), TRAFFIC_FIELDS, f"{base}/rows", f"{base}/rejects", f"{base}/chk")
        query.awaitTermination()
    rows = spark.read.parquet(f"{base}/rows").select("topic_partition", "record_offset").collect()
    assert sorted(map(tuple, rows)) == [(0, k) for k in range(5)] + [(1, k) for k in range(1, 7)]
    assert [r["record_offset"] for r in spark.read.parquet(f"{base}/rejects").collect()] == [0]
