"""Named jobs: each takes ``(spark, tables_dir)`` and returns its result DataFrame.

``tables_dir`` holds the captured topics ``truck_feed.parquet`` and
``traffic_feed.parquet`` and the landed lines ``packet_drops.parquet``. Jobs
that write (exports, upserts, streams) put their output under a fresh folder
in the session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstream.functions.timecols import floor_div
from haulstream.operators import approx, models, profiles, reports, spells
from haulstream.operators.ingest import (
    accepted_traffic,
    accepted_trucks,
    decode_drops,
    drop_line_outcomes,
    drop_traffic,
    drop_trucks,
    feed_rejects,
)
from haulstream.operators.joins import (
    cogroup_by_route,
    match_readings,
    nearest_landed_join,
    nearest_traffic_join,
    nearest_traffic_join_pooled,
    trucks_with_traffic,
    trucks_without_traffic,
)
from haulstream.operators.stats import (
    JOINED_ORDER,
    STAT_COLUMNS,
    driver_stats,
    per_driver_rolling_stats,
    sliding_count_frames,
    sliding_driver_stats,
)
from haulstream.operators.tagging import split_by_type, tag_both_feeds, tag_records, union_tagged
from haulstream.operators.windows import assign_window, window_bounds
from haulstream.plans import upsert
from haulstream.plans.backfill import WINDOWS_PER_PARTITION, FleetTables
from haulstream.plans.frames import continue_frames
from haulstream.plans.schedule import FleetRuns
from haulstream.plans.snapshots import Snapshots
from haulstream.plans.fleet import (
    encode_driver_stats,
    encode_joined,
    decoded_traffic,
    decoded_trucks,
    fleet_batch,
    joined_rows,
    pooled_rows,
    pooled_stats,
    publish_batch,
    windowed_traffic,
    windowed_trucks,
)
from haulstream.schemas import JOINED_COLUMNS, TRAFFIC_FIELDS, TRUCK_COLUMNS, TRUCK_FIELDS
from haulstream.settings import DEFAULT, JobSettings
from haulstream.sources.feeds import (
    read_packet_drops,
    read_traffic_feed,
    read_truck_feed,
    stream_drop_files,
    stream_feed_files,
)
from haulstream.sources.sinks import folder_publisher, publish_numbered, read_published, write_lines
from haulstream.streaming.drops import start_drop_ingest
from haulstream.streaming.monitors import start_feed_ingest
from haulstream.workspace import checkpoint_root, work_dir

S = DEFAULT


def _trucks(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Accepted truck events in their window: position, arrival and the named columns, or all if none are named."""
    return windowed_trucks(read_truck_feed(spark, tables_dir), S, list(columns) or None)


def _traffic(spark: SparkSession, tables_dir: str, settings: JobSettings = S) -> DataFrame:
    return windowed_traffic(read_traffic_feed(spark, tables_dir), settings)


def _joined(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Joined rows; with ``columns``, only these truck columns beside position, arrival, route and event time."""
    return joined_rows(read_truck_feed(spark, tables_dir), read_traffic_feed(spark, tables_dir), S, columns)


def _pooled(spark: SparkSession, tables_dir: str, settings: JobSettings = S) -> DataFrame:
    return pooled_rows(read_truck_feed(spark, tables_dir), read_traffic_feed(spark, tables_dir), settings)


def _events(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Accepted truck events, each record once: its position in the topic and the named columns."""
    return accepted_trucks(read_truck_feed(spark, tables_dir), S, list(columns))


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accepted_traffic(read_traffic_feed(spark, tables_dir), S)


# ---------------------------------------------------------------- ingest

def _one_file(path: str) -> str:
    """A pattern for exactly this name, since Spark streams no path that names a single file."""
    return f"{path[:-1]}[{path[-1]}]"


def _ingested(spark: SparkSession, feed: str, fields: list[tuple[str, str]], name: str) -> DataFrame:
    base = work_dir(spark, name)
    query = start_feed_ingest(stream_feed_files(spark, _one_file(feed)), fields, f"{base}/rows", f"{base}/rejects", f"{base}/checkpoint", S)
    query.awaitTermination()
    return spark.read.parquet(f"{base}/rows").drop("batch_id")


def truck_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the truck topic: typed events, each record once, with rejected records in quarantine."""
    return _ingested(spark, f"{tables_dir}/truck_feed.parquet", TRUCK_FIELDS, "truck_feed_ingest")


def traffic_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the traffic topic: typed readings, each record once, with rejected records in quarantine."""
    return _ingested(spark, f"{tables_dir}/traffic_feed.parquet", TRAFFIC_FIELDS, "traffic_feed_ingest")


def _ingested_drops(spark: SparkSession, tables_dir: str, name: str) -> str:
    base = work_dir(spark, name)
    files = stream_drop_files(spark, _one_file(f"{tables_dir}/packet_drops.parquet"))
    start_drop_ingest(files, f"{base}/tables", f"{base}/checkpoint", S).awaitTermination()
    return f"{base}/tables"


def packet_drop_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest landed files: write the three outputs, return each first-landing line's kind and outcome."""
    tables = _ingested_drops(spark, tables_dir, "packet_drop_ingest")
    return drop_line_outcomes(spark.read.parquet(f"{tables}/lines"))


def stream_packet_drop_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest landed files as a stream; returns the truck, traffic and reject tables together."""
    tables = _ingested_drops(spark, tables_dir, "stream_packet_drop_ingest")
    written = [
        spark.read.parquet(f"{tables}/{folder}").withColumn("written_to", F.lit(kind))
        for folder, kind in (("trucks", "truck"), ("traffic", "traffic"), ("rejects", "rejects"))
    ]
    together = written[0].unionByName(written[1], True).unionByName(written[2], True)
    return together.select("written_to", "file_name", "line_no", "landed_ts", *JOINED_COLUMNS, "reason", "data_type", "data")


def feed_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct topic records that fail decoding, with the first failing check."""
    return feed_rejects(read_truck_feed(spark, tables_dir), read_traffic_feed(spark, tables_dir), S)


# ---------------------------------------------------------------- tags

def tag_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_both_feeds(read_truck_feed(spark, tables_dir), read_traffic_feed(spark, tables_dir), S)


def union_tagged_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    drops = read_packet_drops(spark, tables_dir)
    return union_tagged(
        ("truck_feed", tag_records(read_truck_feed(spark, tables_dir), S.truck_tag)),
        ("traffic_feed", tag_records(read_traffic_feed(spark, tables_dir), S.traffic_tag)),
        ("packet_drops", drops),
    )


def split_drops_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = split_by_type(read_packet_drops(spark, tables_dir), S)
    return split.select("file_name", "line_no", "landed_ts", "branch", "data")


def flag_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.flag_violations(_events(spark, tables_dir, "driver_id", "event_type"), S)


# ---------------------------------------------------------------- windows and joins

def tumbling_window_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["topic_partition", "record_offset", "arrival_ms", "win"]
    both = _trucks(spark, tables_dir, "arrival_ms").select(F.lit("truck").alias("source"), *cols).unionByName(
        _traffic(spark, tables_dir).select(F.lit("traffic").alias("source"), *cols)
    )
    return both.select("source", *cols, *window_bounds("win", S.window_ms))


def route_window_cogroup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cogroup_by_route(_trucks(spark, tables_dir, "route_id", "event_time", "driver_id"), _traffic(spark, tables_dir))


def trucks_with_traffic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = trucks_with_traffic(_trucks(spark, tables_dir, "route_id", "driver_id", "event_time"), _traffic(spark, tables_dir))
    return kept.select("win", "topic_partition", "record_offset", "route_id", "driver_id", "event_time")


def trucks_without_traffic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    dropped = trucks_without_traffic(_trucks(spark, tables_dir, "route_id", "driver_id", "event_time"), _traffic(spark, tables_dir))
    return dropped.select("win", "topic_partition", "record_offset", "route_id", "driver_id", "event_time")


def nearest_traffic_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _joined(spark, tables_dir).select("win", "topic_partition", "record_offset", *JOINED_COLUMNS)


def nearest_traffic_join_pooled_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pooled(spark, tables_dir).select(
        "win", "emit_route", "topic_partition", "record_offset", *JOINED_COLUMNS
    )


def event_time_window_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest-reading join with windows cut by event time, so reruns and backfills agree."""
    needed = ["arrival_ms", "event_time", "truck_id", "driver_id", "route_id", "speed", "event_type"]
    trucks = assign_window(_events(spark, tables_dir, *needed), S.window_ms, "event_time", "ewin")
    traffic = assign_window(_readings(spark, tables_dir), S.window_ms, "event_time", "ewin")
    joined = nearest_traffic_join(trucks, traffic, S, window_col="ewin")
    return joined.select("ewin", "topic_partition", "record_offset", "event_time", "truck_id", "driver_id",
                         "route_id", "speed", "event_type", "congestion_level")


def packet_drop_join(spark: SparkSession, tables_dir: str, window_time: str = "landed_ms") -> DataFrame:
    """The nearest-reading join over landed files, in windows of landing or (``event_time``) of event time."""
    lines = decode_drops(read_packet_drops(spark, tables_dir), S)
    joined = nearest_landed_join(drop_trucks(lines, S), drop_traffic(lines, S), S, window_time)
    return joined.select("win", "file_name", "line_no", *JOINED_COLUMNS)


NEAREST_MAX_GAP_MS = 60_000
ASOF_TOLERANCE_MS = 600_000


def nearest_reading_any_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest reading on the route from any window, within a minute; nulls without one."""
    trucks = _events(spark, tables_dir, "route_id", "event_time")
    matched = match_readings(trucks, _readings(spark, tables_dir), ["route_id"], ["congestion_level"],
                             max_gap=NEAREST_MAX_GAP_MS, keep_unmatched=True,
                             salt_buckets=S.join_salt_buckets)
    return matched.select(
        "topic_partition", "record_offset", "route_id", "event_time",
        F.col("_match.congestion_level").alias("congestion_level"),
        F.abs(F.col("_match.time") - F.col("event_time")).alias("gap_ms"),
    )


def asof_traffic_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest reading on the route at or before the event, within ten minutes."""
    trucks = _events(spark, tables_dir, "route_id", "event_time")
    matched = match_readings(trucks, _readings(spark, tables_dir), ["route_id"], ["congestion_level"],
                             direction="backward", max_gap=ASOF_TOLERANCE_MS, keep_unmatched=True,
                             salt_buckets=S.join_salt_buckets)
    return matched.select(
        "topic_partition", "record_offset", "route_id", "event_time",
        F.col("_match.time").alias("reading_time"), F.col("_match.congestion_level").alias("congestion_level"),
    )


def join_mode_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window: truck rows, shared routes K, intended and pooled row counts, congestion disagreements."""
    checkpoint_root(spark)
    # Four parts read these few columns, so the lines are decoded once.
    trucks = assign_window(_events(spark, tables_dir, "arrival_ms", "event_time", "route_id"), S.window_ms).checkpoint()
    traffic = _traffic(spark, tables_dir).checkpoint()
    per_window =trucks.groupBy("win").agg(F.count(F.lit(1)).alias("truck_rows"))
    shared = (
        trucks.select("win", "route_id").distinct().intersect(traffic.select("win", "route_id").distinct())
        .groupBy("win").agg(F.count(F.lit(1)).alias("shared_routes"))
    )
    intended = nearest_traffic_join(trucks, traffic, S).select("win", "topic_partition", "record_offset",
                                                                F.col("congestion_level").alias("_ci"))
    any_route = match_readings(trucks, traffic, ["win"], ["congestion_level"], salt_buckets=S.join_salt_buckets).select(
        "topic_partition", "record_offset", F.col("_match.congestion_level").alias("_cp"))
    compared = intended.join(any_route, ["topic_partition", "record_offset"], "left")
    per_intended = compared.groupBy("win").agg(
        F.count(F.lit(1)).alias("intended_rows"),
        F.sum(F.when(~F.col("_ci").eqNullSafe(F.col("_cp")), 1).otherwise(0)).cast("bigint").alias("differing"),
    )
    out = per_window.join(shared, ["win"], "left").join(per_intended, ["win"], "left")
    k = F.coalesce(F.col("shared_routes"), F.lit(0)).cast("bigint")
    return out.select(
        "win", "truck_rows", k.alias("shared_routes"),
        F.coalesce(F.col("intended_rows"), F.lit(0)).cast("bigint").alias("intended_rows"),
        (F.col("truck_rows") * k).alias("pooled_rows"),
        F.coalesce(F.col("differing"), F.lit(0)).cast("bigint").alias("differing"),
    )


# ---------------------------------------------------------------- statistics

def driver_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return driver_stats(_joined(spark, tables_dir, STAT_COLUMNS), settings=S)


def driver_route_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return driver_stats(_joined(spark, tables_dir, STAT_COLUMNS), by=["driver_id", "route_id"], settings=S, events_col="events")


def driver_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return driver_stats(_joined(spark, tables_dir, STAT_COLUMNS), by=["win", "driver_id"], settings=S, events_col="events")


def driver_hourly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.driver_hourly_stats(_joined(spark, tables_dir), S)


def sliding_count_frames_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sliding_count_frames(_joined(spark, tables_dir, []), S)


def sliding_driver_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sliding_driver_stats(_joined(spark, tables_dir, STAT_COLUMNS), S)


def sliding_driver_stats_pooled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pooled_stats(read_truck_feed(spark, tables_dir), read_traffic_feed(spark, tables_dir), S)


def per_driver_rolling_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return per_driver_rolling_stats(_joined(spark, tables_dir, STAT_COLUMNS), S)


# ---------------------------------------------------------------- profiles

def match_rate_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    trucks = assign_window(_events(spark, tables_dir, "arrival_ms", "route_id"), S.window_ms)
    return profiles.match_rate_by_route(trucks, decoded_traffic(read_traffic_feed(spark, tables_dir), S))


def driver_expected_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.expected_violations(_joined(spark, tables_dir), S)


def truck_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each truck's trips, with route, duration, distance and violations."""
    events = _events(spark, tables_dir, "arrival_ms", "truck_id", "event_time", "route_id", "driver_id", "event_type", "speed",
                     "latitude", "longitude")
    return spells.truck_trips(events, settings=S)


def route_congestion_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each route's spells of heavy congestion, and the trucks caught in them."""
    events = _events(spark, tables_dir, "event_time", "route_id", "truck_id", "speed", "event_type")
    return spells.congestion_episodes(_readings(spark, tables_dir), events, settings=S)


def driver_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.driver_daily_summary(_events(spark, tables_dir, "event_time", "truck_id", "route_id", *STAT_COLUMNS), S)


def route_congestion_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.route_congestion_windows(_traffic(spark, tables_dir), S.window_ms)


def weather_exposure_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.weather_exposure_by_route(_events(spark, tables_dir, "event_time", "route_id", "foggy", "rainy", "windy"))


def violation_rate_by_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.violation_rate_by_weather(_events(spark, tables_dir, "event_type", "foggy", "rainy", "windy"), S)


def congestion_band_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.congestion_band_profile(_joined(spark, tables_dir), S)


def top_violating_drivers_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.top_violating_drivers_daily(_events(spark, tables_dir, "event_time", "driver_id", "event_type"), S)


SPEEDING_AT = 75
HEAVY_CONGESTION_AT = 60


def congested_speeding_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    joined = _joined(spark, tables_dir)
    return joined.filter(
        (F.col("speed") >= SPEEDING_AT) & (F.col("congestion_level") >= HEAVY_CONGESTION_AT)
    ).select("topic_partition", "record_offset", "event_time", "driver_id", "route_id", "speed",
             "congestion_level", "event_type")


def driver_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.driver_name_variants(_events(spark, tables_dir, "driver_id", "driver_name"))


def route_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.route_name_variants(_events(spark, tables_dir, "route_id", "route_name"))


def truck_driver_handovers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.truck_driver_handovers(_events(spark, tables_dir, "truck_id", "driver_id", "event_time", "arrival_ms"))


# ---------------------------------------------------------------- feed health

def _lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    trucks = reports.lag_rows(_events(spark, tables_dir, "route_id", "event_time", "arrival_ms"), "truck")
    traffic = reports.lag_rows(_readings(spark, tables_dir), "traffic")
    return trucks.unionByName(traffic)


def arrival_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.arrival_lag_by_hour(_lags(spark, tables_dir))


def late_record_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.late_records(_lags(spark, tables_dir))


def replayed_record_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.replayed_records(read_truck_feed(spark, tables_dir), "truck_feed").unionByName(
        reports.replayed_records(read_traffic_feed(spark, tables_dir), "traffic_feed"))


def producer_retry_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    trucks = reports.producer_retries(accepted_trucks(read_truck_feed(spark, tables_dir), S), TRUCK_COLUMNS, "truck")
    traffic = reports.producer_retries(_readings(spark, tables_dir),
                                       [n for n, _ in TRAFFIC_FIELDS], "traffic")
    return trucks.unionByName(traffic)


def joined_rejects_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and reason, rejects of the topics and of the landed files, next to the join's match rate."""
    lines = decode_drops(read_packet_drops(spark, tables_dir), S)
    return reports.rejects_by_day(read_truck_feed(spark, tables_dir), read_traffic_feed(spark, tables_dir), lines,
                                  match_rate_by_route(spark, tables_dir), S)


def offset_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.offset_gaps(read_truck_feed(spark, tables_dir), "truck_feed").unionByName(
        reports.offset_gaps(read_traffic_feed(spark, tables_dir), "traffic_feed"))


def drop_file_relanding_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.file_landings(read_packet_drops(spark, tables_dir))


def route_load_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.route_load_skew(_trucks(spark, tables_dir, "route_id"))


def feed_daily_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_quality(read_truck_feed(spark, tables_dir), TRUCK_FIELDS, "truck_feed", S).unionByName(
        reports.daily_quality(read_traffic_feed(spark, tables_dir), TRAFFIC_FIELDS, "traffic_feed", S))


# ---------------------------------------------------------------- approximations

def approx_distinct_drivers_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.distinct_drivers_daily(_events(spark, tables_dir, "event_time", "driver_id"))


def approx_arrival_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.lag_quantiles(_lags(spark, tables_dir))


def approx_speed_quantiles_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.speed_quantiles_by_route(_events(spark, tables_dir, "route_id", "speed"))


def approx_heavy_trucks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.heavy_trucks(_events(spark, tables_dir, "truck_id"))


# ---------------------------------------------------------------- models

def violation_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the violation model on training rows, save it, and score held-out rows."""
    return models.violation_risk(_joined(spark, tables_dir), work_dir(spark, "violation_risk_model"), S)


def congestion_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.congestion_forecast(_readings(spark, tables_dir))


def driver_risk_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.driver_clusters(_events(spark, tables_dir, *STAT_COLUMNS), settings=S)


# ---------------------------------------------------------------- publishing and tables

def fleet_join_and_stats_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job over stored topics; both outputs are written, then returned as (output, value)."""
    outputs = fleet_batch(read_truck_feed(spark, tables_dir), read_traffic_feed(spark, tables_dir), S)
    base = work_dir(spark, "fleet_join_and_stats_batch")
    publish_batch(outputs, f"{base}/joined", f"{base}/driverstats", f"{base}/rejects")
    joined = spark.read.text(f"{base}/joined").select(F.lit("joined").alias("output"), "value")
    stats = spark.read.text(f"{base}/driverstats").select(F.lit("driverstats").alias("output"), "value")
    return joined.unionByName(stats)


def reject_repair_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair rejects with stray white space; returns the truck records whose match is new or has changed."""
    tables = FleetTables(work_dir(spark, "fleet_tables"), S)
    tables.create(read_truck_feed(spark, tables_dir), read_traffic_feed(spark, tables_dir))
    return tables.repair(spark)


def _all_runs(spark: SparkSession, tables_dir: str, name: str) -> FleetRuns:
    """Run all periods of the stored topics, in two passes, the second of which goes on where the first stopped."""
    feeds = read_truck_feed(spark, tables_dir), read_traffic_feed(spark, tables_dir)
    runs = FleetRuns(work_dir(spark, name), S)
    due = runs.due(*feeds)
    for part in (due[: len(due) // 2], due[len(due) // 2 :] or [0]):
        if part:
            runs.run(*feeds, part[0], part[-1])
    return runs


def scheduled_fleet_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job every six hours on what arrived since; returns the ledger of runs."""
    return _all_runs(spark, tables_dir, "scheduled_fleet_runs").ledger(spark)


def retry_safe_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both outputs published as numbered lines; returns what a reader holds who keeps each number once."""
    runs, base = _all_runs(spark, tables_dir, "publish_runs"), work_dir(spark, "retry_safe_publish")
    held = []
    for output, topic in (("joined", S.joined_topic), ("driverstats", S.stats_topic)):
        publish_numbered(runs.lines(spark, output), topic, folder_publisher(f"{base}/topics"), f"{base}/progress/{output}")
        held.append(read_published(spark, f"{base}/topics", topic).select(F.lit(output).alias("output"), "line_no", "value"))
    return held[0].unionByName(held[1])


def joined_lines_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = work_dir(spark, "joined_lines_export")
    write_lines(encode_joined(_joined(spark, tables_dir), S), path)
    return spark.read.text(path)


def driver_stats_lines_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = work_dir(spark, "driver_stats_lines_export")
    stats = sliding_driver_stats(_joined(spark, tables_dir, STAT_COLUMNS), S, count=read_truck_feed(spark, tables_dir).count())
    write_lines(encode_driver_stats(stats, S), path)
    return spark.read.text(path)


JOINED_TABLE_COLUMNS = ["win", "topic_partition", "record_offset", *JOINED_COLUMNS]


def upsert_joined_windows(spark: SparkSession, table: str, joined: DataFrame, windows: DataFrame | None = None) -> None:
    """Merge joined rows into the table, replacing all processed windows.

    ``windows`` names them in ``win``, also those without joined rows; by default
    they are the windows present in ``joined``.
    """
    block = floor_div(F.col("win"), WINDOWS_PER_PARTITION).alias("win_block")
    rows = joined.select(*JOINED_TABLE_COLUMNS, block)
    upsert.upsert_replacing_windows(spark, table, rows, ["topic_partition", "record_offset"], "win", "win_block",
                                    None if windows is None else windows.select("win", block))


def joined_table_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = work_dir(spark, "joined_table")
    upsert_joined_windows(spark, table, _joined(spark, tables_dir))
    return spark.read.parquet(table).select(*JOINED_TABLE_COLUMNS)


def upsert_driver_stats(spark: SparkSession, table: str, stats: DataFrame) -> None:
    """Merge sliding statistics: per driver, the row of the newest frame wins."""
    newest = stats.withColumnRenamed("trigger_n", "last_trigger_n")
    upsert.upsert_newest(spark, table, newest, ["driver_id"], ["last_trigger_n"])


def continue_driver_stats(spark: SparkSession, table: str, kept: str, joined: DataFrame, run: int,
                          settings: JobSettings = S) -> None:
    """Merge the statistics of the next joined rows; ``kept`` holds what the frames of the next run need.

    Runs are numbered upwards and follow each other in order of windows. Repeating
    the last run changes nothing.
    """
    checkpoint_root(spark)
    joined = joined.select(*dict.fromkeys([*JOINED_ORDER, *STAT_COLUMNS])).checkpoint(eager=True)
    count = joined.count()
    if count:
        left = Snapshots(kept)
        frames = continue_frames(joined, count, left.before(spark, run), settings)
        upsert_driver_stats(spark, table, frames.stats)
        left.keep(frames.kept, run)


def driver_stats_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = work_dir(spark, "driver_stats_table")
    continue_driver_stats(spark, table, work_dir(spark, "driver_stats_frames"), _joined(spark, tables_dir, STAT_COLUMNS), run=0)
    return spark.read.parquet(table).select(
        "driver_id", "last_trigger_n", "average_speed", "total_fog", "total_rain", "total_wind", "total_violations")


POSITION_ORDER = ["event_time", "arrival_ms", "topic_partition", "record_offset"]
POSITION_COLUMNS = ["truck_id", "event_time", "driver_id", "route_id", "latitude", "longitude", "speed", "event_type"]


def upsert_positions(spark: SparkSession, table: str, trucks: DataFrame) -> None:
    """Merge truck rows into the position table; a row older by event time never wins."""
    rows = trucks.select(*POSITION_COLUMNS, "arrival_ms", "topic_partition", "record_offset")
    upsert.upsert_newest(spark, table, rows, ["truck_id"], POSITION_ORDER)


def latest_truck_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = work_dir(spark, "truck_positions")
    upsert_positions(spark, table, _events(spark, tables_dir, "arrival_ms", *POSITION_COLUMNS))
    return spark.read.parquet(table).select(*POSITION_COLUMNS)
