"""Record layouts of the feeds and of the job's outputs."""

from __future__ import annotations

from pyspark.sql import types as T

# Captured topic records: one row per delivered message.
FEED_SCHEMA = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("record_offset", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("record_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

# Tagged lines landed as files by an upstream flow.
DROPS_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("landed_ts", T.TimestampType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("data", T.StringType()),
])

# Wire field order of a truck event line, with Spark types.
TRUCK_FIELDS = [
    ("event_time", "bigint"),
    ("truck_id", "int"),
    ("driver_id", "int"),
    ("driver_name", "string"),
    ("route_id", "int"),
    ("route_name", "string"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("speed", "int"),
    ("event_type", "string"),
    ("foggy", "int"),
    ("rainy", "int"),
    ("windy", "int"),
]

# Wire field order of a traffic reading line.
TRAFFIC_FIELDS = [
    ("event_time", "bigint"),
    ("route_id", "int"),
    ("congestion_level", "int"),
]

TRUCK_COLUMNS = [name for name, _ in TRUCK_FIELDS]
TRAFFIC_COLUMNS = [name for name, _ in TRAFFIC_FIELDS]

# Position of a record in its topic; unique per record, shared by replayed copies.
RECORD_KEY = ["topic_partition", "record_offset"]

# Arrival order of records: broker time, then position.
ARRIVAL_ORDER = ["arrival_ms", "topic_partition", "record_offset"]

# Fields of a joined line: the truck fields, then the reading's congestion.
JOINED_FIELDS = TRUCK_FIELDS + [("congestion_level", "int")]
JOINED_COLUMNS = [name for name, _ in JOINED_FIELDS]

# Fields of a driver statistics line.
STATS_FIELDS = [
    ("driver_id", "int"),
    ("average_speed", "int"),
    ("total_fog", "bigint"),
    ("total_rain", "bigint"),
    ("total_wind", "bigint"),
    ("total_violations", "bigint"),
]
STATS_COLUMNS = [name for name, _ in STATS_FIELDS]
