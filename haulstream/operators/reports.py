"""Feed health reports: replays, offset gaps, producer retries, lag, relandings.

Every report is an aggregation with map-side combining; counts of distinct
offsets are computed as two-level aggregations (per record, then per
partition), so a record replayed very often collapses before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstream.functions.timecols import epoch_ms, utc_day, utc_hour_start
from haulstream.operators.ingest import decode_feed
from haulstream.schemas import ARRIVAL_ORDER, RECORD_KEY, TRAFFIC_FIELDS, TRUCK_FIELDS
from haulstream.settings import DEFAULT, JobSettings

LATE_AFTER_MS = 300_000


def replayed_records(feed: DataFrame, source: str) -> DataFrame:
    """Per topic partition: rows, distinct records, replayed copies and replayed records."""
    per_record = feed.groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("_copies"))
    return per_record.groupBy("topic_partition").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_records"),
        F.sum(F.when(F.col("_copies") > 1, 1).otherwise(0)).cast("bigint").alias("replayed_records"),
    ).select(
        F.lit(source).alias("source"), "topic_partition", "rows", "distinct_records",
        (F.col("rows") - F.col("distinct_records")).alias("replayed_copies"), "replayed_records",
    )


def offset_gaps(feed: DataFrame, source: str) -> DataFrame:
    """Per topic partition: offset range read and offsets missing inside it."""
    offsets = feed.select(*RECORD_KEY).distinct()
    return offsets.groupBy("topic_partition").agg(
        F.min("record_offset").alias("min_offset"),
        F.max("record_offset").alias("max_offset"),
        F.count(F.lit(1)).alias("distinct_offsets"),
    ).select(
        F.lit(source).alias("source"), "topic_partition", "min_offset", "max_offset", "distinct_offsets",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")).alias("missing_offsets"),
    )


def producer_retries(accepted: DataFrame, content: list[str], source: str) -> DataFrame:
    """Records repeating an earlier record's decoded content under another offset.

    Contents are compared by a 256-bit digest of their fields, so that no text is
    shuffled. Only contents seen more than once are joined back to their records.
    """
    # Adding zero makes -0.0 the same as 0.0; no field can hold the separator of the digest.
    kinds = dict(accepted.dtypes)
    fields = [(F.col(c) + F.lit(0.0) if kinds[c] == "double" else F.col(c)).cast("string") for c in content]
    digest = F.unhex(F.sha2(F.concat_ws("|", *fields), 256)).alias("_content")
    records = accepted.select(digest, *ARRIVAL_ORDER)
    first = records.groupBy("_content").agg(
        F.min(F.struct(*ARRIVAL_ORDER)).alias("_first"), F.count(F.lit(1)).alias("_records")
    ).where("_records > 1")
    joined = records.join(first, "_content")
    later = joined.filter(F.struct(*ARRIVAL_ORDER) != F.col("_first"))
    return later.select(
        F.lit(source).alias("source"), *RECORD_KEY,
        F.col("_first.topic_partition").alias("first_partition"),
        F.col("_first.record_offset").alias("first_offset"),
    )


def rejects_by_day(truck_feed: DataFrame, traffic_feed: DataFrame, lines: DataFrame, match_rates: DataFrame,
                   settings: JobSettings = DEFAULT) -> DataFrame:
    """Per day and reason: rejects of both topics and of the landed files, and the day's share of matched trucks.

    ``lines`` are decoded landed lines, ``match_rates`` the result of ``match_rate_by_route``.
    """
    def topic(feed: DataFrame, fields: list[tuple[str, str]], name: str) -> DataFrame:
        rejected = decode_feed(feed, fields, settings.sep).where("reason is not null")
        # Copies are removed without their text.
        return rejected.select(*RECORD_KEY, "arrival_ms", "reason").distinct().select("arrival_ms", "reason", F.lit(name).alias("_feed"))

    landed = lines.where("reason is not null").select(
        epoch_ms(F.col("landed_ts")).alias("arrival_ms"), "reason", F.lit("landed").alias("_feed"))
    rejects = topic(truck_feed, TRUCK_FIELDS, "truck").unionByName(topic(traffic_feed, TRAFFIC_FIELDS, "traffic")).unionByName(landed)
    counts = rejects.groupBy(utc_day(F.col("arrival_ms")).alias("day"), "reason").agg(
        *[F.count(F.when(F.col("_feed") == name, 1)).alias(f"{name}_rejects") for name in ("truck", "traffic", "landed")])
    rates = match_rates.groupBy("day").agg((F.sum("matched_rows") / F.sum("truck_rows")).alias("match_rate"))
    return counts.join(rates, "day", "left")


def lag_rows(accepted: DataFrame, source: str) -> DataFrame:
    """Each record's delay on its way, the largest BIGINT if it is beyond that."""
    return accepted.select(
        F.lit(source).alias("source"), *RECORD_KEY, "route_id", "event_time", "arrival_ms",
        F.coalesce(F.try_subtract("arrival_ms", "event_time"), F.lit((1 << 63) - 1)).alias("lag_ms"),
    )


def arrival_lag_by_hour(lags: DataFrame, late_after_ms: int = LATE_AFTER_MS) -> DataFrame:
    """Per source and arrival hour: records, late and early records, largest lag."""
    return lags.groupBy("source", utc_hour_start(F.col("arrival_ms")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.when(F.col("lag_ms") > late_after_ms, 1).otherwise(0)).cast("bigint").alias("late_records"),
        F.sum(F.when(F.col("lag_ms") < 0, 1).otherwise(0)).cast("bigint").alias("early_records"),
        F.max("lag_ms").alias("max_lag_ms"),
    )


def late_records(lags: DataFrame, late_after_ms: int = LATE_AFTER_MS) -> DataFrame:
    return lags.filter(F.col("lag_ms") > late_after_ms)


def daily_quality(feed: DataFrame, fields: list[tuple[str, str]], source: str,
                  settings: JobSettings = DEFAULT) -> DataFrame:
    """Per source and arrival day: rows in, distinct records, accepted, rejected, null values."""
    rows = feed.groupBy(utc_day(epoch_ms(F.col("arrival_ts"))).alias("day")).agg(F.count(F.lit(1)).alias("rows"))
    decoded = decode_feed(feed, fields, settings.sep)
    # Copies are told by position; the lines themselves need not move.
    decoded = decoded.select(*RECORD_KEY, "arrival_ms", "reason", F.col("value").isNull().alias("no_value")).distinct()
    records = decoded.groupBy(utc_day(F.col("arrival_ms")).alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.when(F.col("reason").isNull(), 1).otherwise(0)).cast("bigint").alias("accepted"),
        F.sum(F.when(F.col("reason").isNotNull(), 1).otherwise(0)).cast("bigint").alias("rejected"),
        F.sum(F.when(F.col("no_value"), 1).otherwise(0)).cast("bigint").alias("null_values"),
    )
    return rows.join(records, ["day"], "inner").select(
        F.lit(source).alias("source"), "day", "rows", "records", "accepted", "rejected", "null_values"
    )


def file_landings(drops: DataFrame) -> DataFrame:
    """Per landed file: how many landings and lines, rows in all, first and last landing."""
    return drops.groupBy("file_name").agg(
        F.countDistinct("landed_ts").alias("landings"),
        F.countDistinct("line_no").alias("lines"),
        F.count(F.lit(1)).alias("rows"),
        F.min("landed_ts").alias("first_landed_ts"),
        F.max("landed_ts").alias("last_landed_ts"),
    )


def route_load_skew(trucks: DataFrame) -> DataFrame:
    """Per arrival window: rows, distinct routes, and the busiest route (ties to the smaller id)."""
    per_route = trucks.groupBy("win", "route_id").agg(F.count(F.lit(1)).alias("_rows"))
    return per_route.groupBy("win").agg(
        F.sum("_rows").alias("truck_rows"),
        F.count(F.lit(1)).alias("routes"),
        F.min(F.struct((-F.col("_rows")).alias("neg"), F.col("route_id").alias("route_id"))).alias("_top"),
    ).select(
        "win", "truck_rows", "routes",
        F.col("_top.route_id").alias("top_route"), (-F.col("_top.neg")).alias("top_rows"),
    )
