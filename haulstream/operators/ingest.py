"""Ingest: replayed copies out, lines decoded, rejects quarantined.

A topic capture can hold the same record several times (a consumer replaying
a run of offsets); copies are identical rows, so each
``(topic_partition, record_offset)`` is kept once by a ``distinct`` over the decoded
columns. That is a hash aggregation with no buffers, so Spark combines copies
map-side before the shuffle even when one record is replayed very often.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstream.functions.codec import accepts, reject_reason, typed_fields
from haulstream.functions.timecols import epoch_ms
from haulstream.schemas import RECORD_KEY, TRAFFIC_FIELDS, TRUCK_FIELDS
from haulstream.settings import DEFAULT, JobSettings


def decode_feed(feed: DataFrame, fields: list[tuple[str, str]], sep: str = "|") -> DataFrame:
    """Every row with its reject reason (null when accepted):
    ``(topic_partition, record_offset, arrival_ms, value, reason)``."""
    return feed.select(
        "topic_partition",
        "record_offset",
        epoch_ms(F.col("arrival_ts")).alias("arrival_ms"),
        "value",
        reject_reason(F.col("value"), fields, sep).alias("reason"),
    )


def decode_accepted(feed: DataFrame, fields: list[tuple[str, str]], sep: str = "|") -> DataFrame:
    """Typed rows of the lines that decode.

    Acceptance is one whole-line pattern plus range checks on the numbers, so
    the common path evaluates a single regular expression per line.
    """
    value = F.col("value")
    return feed.filter(accepts(value, fields, sep)).select(
        *RECORD_KEY, epoch_ms(F.col("arrival_ts")).alias("arrival_ms"), *typed_fields(value, fields, sep)
    )


def _rejected(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("reason").isNotNull()).select(*RECORD_KEY, "arrival_ms", "reason", "value")


def accepted_trucks(truck_feed: DataFrame, settings: JobSettings = DEFAULT, columns: list[str] | None = None) -> DataFrame:
    """Typed truck events, one per distinct accepted topic record.

    With ``columns``, only the record's position and these are kept. Copies are removed
    after decoding, so the text of the lines is not shuffled.
    """
    rows = decode_accepted(truck_feed, TRUCK_FIELDS, settings.sep)
    return (rows if columns is None else rows.select(*RECORD_KEY, *columns)).distinct()


def accepted_traffic(traffic_feed: DataFrame, settings: JobSettings = DEFAULT) -> DataFrame:
    """Typed traffic readings, one per distinct accepted topic record."""
    return decode_accepted(traffic_feed, TRAFFIC_FIELDS, settings.sep).distinct()


def rejected_trucks(truck_feed: DataFrame, settings: JobSettings = DEFAULT) -> DataFrame:
    return _rejected(decode_feed(truck_feed, TRUCK_FIELDS, settings.sep)).distinct()


def rejected_traffic(traffic_feed: DataFrame, settings: JobSettings = DEFAULT) -> DataFrame:
    return _rejected(decode_feed(traffic_feed, TRAFFIC_FIELDS, settings.sep)).distinct()


def feed_rejects(truck_feed: DataFrame, traffic_feed: DataFrame, settings: JobSettings = DEFAULT) -> DataFrame:
    """Every distinct record of either topic that fails decoding, with its first failing check."""
    trucks = rejected_trucks(truck_feed, settings).withColumn("source", F.lit("truck_feed"))
    traffic = rejected_traffic(traffic_feed, settings).withColumn("source", F.lit("traffic_feed"))
    return trucks.unionByName(traffic).select("source", *RECORD_KEY, "reason", "value")


def first_landings(drops: DataFrame) -> DataFrame:
    """Landed lines of each file's earliest landing only, identical rows once.

    A file that landed twice carries the same lines again under a later
    ``landed_ts``; the earliest landing per file is found by a small
    aggregation and joined back.
    """
    earliest = drops.groupBy("file_name").agg(F.min("landed_ts").alias("landed_ts"))
    return drops.join(earliest, ["file_name", "landed_ts"], "left_semi").distinct()


def tag_kind(data_type, settings: JobSettings = DEFAULT):
    """'truck' or 'traffic' for an exact tag, null for anything else."""
    return (
        F.when(data_type == F.lit(settings.truck_tag), F.lit("truck"))
        .when(data_type == F.lit(settings.traffic_tag), F.lit("traffic"))
    )


def decode_drops(drops: DataFrame, settings: JobSettings = DEFAULT) -> DataFrame:
    """Each first-landing line with its kind and reject reason (null when it decodes).

    Columns: file_name, line_no, landed_ts, data_type, data, kind, reason.
    """
    lines = first_landings(drops).withColumn("kind", tag_kind(F.col("data_type"), settings))
    data = F.col("data")
    reason = (
        F.when(F.col("kind").isNull(), F.lit("unknown_tag"))
        .when(F.col("kind") == "truck", reject_reason(data, TRUCK_FIELDS, settings.sep))
        .otherwise(reject_reason(data, TRAFFIC_FIELDS, settings.sep))
    )
    return lines.select("file_name", "line_no", "landed_ts", "data_type", "data", "kind", reason.alias("reason"))


def drop_line_outcomes(lines: DataFrame) -> DataFrame:
    """One row per decoded line of ``decode_drops``: its kind and whether it decodes."""
    return lines.select("file_name", "line_no", "landed_ts", "kind", F.col("reason").isNull().alias("accepted"))


def _typed_drops(lines: DataFrame, kind: str, fields: list[tuple[str, str]], settings: JobSettings) -> DataFrame:
    accepted = lines.filter((F.col("kind") == kind) & F.col("reason").isNull())
    return accepted.select("file_name", "line_no", "landed_ts", *typed_fields(F.col("data"), fields, settings.sep))


def drop_trucks(lines: DataFrame, settings: JobSettings = DEFAULT) -> DataFrame:
    """Truck rows of the lines of ``decode_drops``, with file_name and line_no."""
    return _typed_drops(lines, "truck", TRUCK_FIELDS, settings)


def drop_traffic(lines: DataFrame, settings: JobSettings = DEFAULT) -> DataFrame:
    """Traffic rows of the lines of ``decode_drops``, with file_name and line_no."""
    return _typed_drops(lines, "traffic", TRAFFIC_FIELDS, settings)


def drop_rejects(lines: DataFrame) -> DataFrame:
    """The lines of ``decode_drops`` that do not decode, with tag, data and reason."""
    return lines.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "landed_ts", "data_type", "data", "reason")
