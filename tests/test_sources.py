"""Source and sink shapes: Kafka records map onto the feed shape; text sinks round-trip."""

from __future__ import annotations

import datetime as dt

from haulstream.schemas import FEED_SCHEMA
from haulstream.sources.feeds import kafka_to_feed


def test_kafka_records_map_to_feed_shape(spark):
    # Made-up records with the columns Spark's Kafka source produces.
    at = dt.datetime(2026, 3, 2, 7, 30, 0)
    records = spark.createDataFrame(
        [(b"7", b"1772436671575|7|1001|A|873|R|40.5|-90.25|85|Normal|0|1|0", "trucks", 3, 42, at, 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )
    feed = kafka_to_feed(records)
    assert feed.schema == FEED_SCHEMA
    row = feed.collect()[0]
    assert (row["topic_partition"], row["record_offset"], row["record_key"]) == (3, 42, "7")
    assert row["value"].startswith("1772436671575|7|1001")
