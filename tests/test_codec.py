"""Strict line decoding, reject reasons, and the delimited line encoding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from haulstream.functions.codec import decode_fields, encode_fields, format_double
from haulstream.operators.ingest import accepted_traffic, accepted_trucks, feed_rejects
from haulstream.plans.fleet import encode_joined
from haulstream.schemas import FEED_SCHEMA, JOINED_FIELDS, TRAFFIC_FIELDS, TRUCK_FIELDS

T0 = dt.datetime(2026, 3, 2, 7, 30, 0)


def feed(spark, values):
    rows = [(0, i, T0 + dt.timedelta(seconds=i), None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def reasons(spark, values, fields):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = df.select("value", decode_fields(F.col("value"), fields).alias("d")).collect()
    return {r["value"]: r["d"]["reason"] for r in got}


def test_traffic_line_outcomes(spark):
    lines = ["1|2|3", "1|2", "1|2|3|4", "1|x|3", "1||3", "", None, "1|2|3\r", " 1|2|3", "1|2|3.0",
             "1|2|1e3", "1|2147483648|3", "-5|-0|250", "9223372036854775808|1|1", "1|2|３"]
    got = reasons(spark, lines, TRAFFIC_FIELDS)
    assert got["1|2|3"] is None
    assert got["1|2"] == "field_count"
    assert got["1|2|3|4"] == "field_count"
    assert got["1|x|3"] == "bad_number"
    assert got["1||3"] == "empty_field"
    assert got[""] == "field_count"
    assert got[None] == "null_value"
    assert got["1|2|3\r"] == "bad_number"
    assert got[" 1|2|3"] == "bad_number"
    assert got["1|2|3.0"] == "bad_number"
    assert got["1|2|1e3"] == "bad_number"
    assert got["1|2147483648|3"] == "bad_number"
    assert got["-5|-0|250"] is None
    assert got["9223372036854775808|1|1"] == "bad_number"
    # A full-width digit is not an ASCII digit.
    assert got["1|2|３"] == "bad_number"


def test_truck_text_is_kept_byte_for_byte(spark):
    name = "Ren Rozeo\u0301 "  # decomposed accent and a trailing space, made up for the test
    line = f"1772436671575|7|1001|{name}|873| Hal Springs |40.14233|-109.61954|85| Normal |0|1|0"
    rows = accepted_trucks(feed(spark, [line])).collect()
    assert len(rows) == 1
    assert rows[0]["driver_name"] == name
    assert rows[0]["route_name"] == " Hal Springs "
    assert rows[0]["event_type"] == " Normal "
    assert rows[0]["latitude"] == 40.14233


def test_decimals_and_rejects(spark):
    good = "1|7|1001|A|873|R|40|-109.5|85|Normal|0|1|0"
    bad = ["1|7|1001|A|873|R|40.|-109.5|85|Normal|0|1|0", "1|7|1001|A|873|R|NaN|-109.5|85|Normal|0|1|0",
           "1|7|1001|A|873|R|40|-109.5|65.0|Normal|0|1|0", "1|7|1001|A|873|R|40|-109.5|85|Normal|0|1|0\r",
           "event_time|truck_id|driver_id|driver_name|route_id|route_name|latitude|longitude|speed|event_type|foggy|rainy|windy"]
    df = feed(spark, [good, *bad])
    assert accepted_trucks(df).count() == 1
    rejected = feed_rejects(df, feed(spark, [])).collect()
    assert sorted(r["reason"] for r in rejected) == ["bad_number"] * len(bad)


def test_replayed_copies_count_once(spark):
    rows = [(3, 10, T0, "7", "5|1|20")] * 3 + [(3, 11, T0, "7", "5|1|20")]
    df = spark.createDataFrame(rows, FEED_SCHEMA)
    got = accepted_traffic(df).collect()
    # The copies of offset 10 collapse; the producer retry at offset 11 stays.
    assert sorted(r["record_offset"] for r in got) == [10, 11]


def test_format_double(spark):
    values = [41.5, -87.12345, 40.0, 0.0001, 1e7, 123456789.123, -0.5, 1e-5]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(format_double(F.col("x"))).collect()]
    assert got == ["41.5", "-87.12345", "40.0", "0.0001", "10000000.0", "123456789.123", "-0.5", "0.00001"]
    assert all(float(s) == v for s, v in zip(got, values))


def test_joined_line_round_trip(spark, sf0001):
    from haulstream import jobs

    joined = jobs.nearest_traffic_join_job(spark, sf0001)
    lines = encode_joined(joined)
    decoded = lines.select(decode_fields(F.col("value"), JOINED_FIELDS).alias("d")).select("d.*")
    assert decoded.filter(F.col("reason").isNotNull()).count() == 0
    cols = [n for n, _ in JOINED_FIELDS]
    assert decoded.select(*cols).exceptAll(joined.select(*cols)).count() == 0
    assert joined.select(*cols).exceptAll(decoded.select(*cols)).count() == 0


def test_stats_line_format(spark):
    df = spark.createDataFrame([(1001, 72, 1, 0, 3, 2), (5, -3, 0, 0, 0, 0)],
                               "driver_id int, average_speed int, total_fog bigint, total_rain bigint, "
                               "total_wind bigint, total_violations bigint")
    from haulstream.schemas import STATS_FIELDS

    got = [r[0] for r in df.select(encode_fields(STATS_FIELDS)).collect()]
    assert got == ["1001|72|1|0|3|2", "5|-3|0|0|0|0"]


def test_truck_fields_order():
    assert [n for n, _ in TRUCK_FIELDS][:3] == ["event_time", "truck_id", "driver_id"]


def test_drop_outputs_partition_the_first_landing_lines(spark, sf001):
    from haulstream import jobs
    from haulstream.operators.ingest import decode_drops, drop_rejects, drop_traffic, drop_trucks
    from haulstream.sources.feeds import read_packet_drops

    drops = read_packet_drops(spark, sf001)
    outcomes = jobs.packet_drop_ingest(spark, sf001)
    accepted = outcomes.filter("accepted").count()
    lines = decode_drops(drops)
    assert drop_trucks(lines).count() + drop_traffic(lines).count() == accepted
    assert drop_rejects(lines).count() == outcomes.count() - accepted
