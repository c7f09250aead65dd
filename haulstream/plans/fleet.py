"""The fleet job in batch: decode both topics, join, compute statistics, publish.

The join is computed once and feeds both outputs; it is checkpointed to the
shared checkpoint folder so the two consumers (joined lines, statistics) and
the numbering inside the statistics do not recompute it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstream.functions.codec import encode_fields
from haulstream.operators.ingest import accepted_traffic, accepted_trucks, decode_accepted, feed_rejects
from haulstream.operators.joins import nearest_traffic_join, nearest_traffic_join_pooled, pooled_matches, shared_routes
from haulstream.operators.stats import STAT_COLUMNS, pooled_driver_stats, sliding_driver_stats
from haulstream.operators.windows import assign_window
from haulstream.schemas import JOINED_COLUMNS, JOINED_FIELDS, RECORD_KEY, STATS_FIELDS, TRAFFIC_FIELDS, TRUCK_FIELDS
from haulstream.settings import DEFAULT, JobSettings
from haulstream.sources.sinks import Publisher, write_lines


def windowed_trucks(truck_feed: DataFrame, settings: JobSettings = DEFAULT, columns: list[str] | None = None) -> DataFrame:
    """Accepted truck events with their window; with ``columns``, only these beside position and arrival."""
    needed = None if columns is None else ["arrival_ms", *columns]
    return assign_window(accepted_trucks(truck_feed, settings, needed), settings.window_ms)


def windowed_traffic(traffic_feed: DataFrame, settings: JobSettings = DEFAULT) -> DataFrame:
    return assign_window(accepted_traffic(traffic_feed, settings), settings.window_ms)


def decoded_trucks(truck_feed: DataFrame, settings: JobSettings = DEFAULT, columns: list[str] | None = None) -> DataFrame:
    """Accepted truck rows with their window, replayed copies still present.

    The join removes copies inside its own partitioning, which saves the
    separate de-duplication shuffle of the largest table. With ``columns``, only these are
    kept beside position and arrival, so that the join moves no others.
    """
    rows = decode_accepted(truck_feed, TRUCK_FIELDS, settings.sep)
    if columns is not None:
        rows = rows.select(*dict.fromkeys([*RECORD_KEY, "arrival_ms", "event_time", "route_id", *columns]))
    return assign_window(rows, settings.window_ms)


def decoded_traffic(traffic_feed: DataFrame, settings: JobSettings = DEFAULT) -> DataFrame:
    """Accepted readings with their window, copies present (the join's per-time collapse ignores them)."""
    return assign_window(decode_accepted(traffic_feed, TRAFFIC_FIELDS, settings.sep), settings.window_ms)


def joined_rows(truck_feed: DataFrame, traffic_feed: DataFrame, settings: JobSettings = DEFAULT,
                columns: list[str] | None = None) -> DataFrame:
    """Nearest-reading join of the decoded feeds, with ``win`` and arrival columns."""
    return nearest_traffic_join(
        decoded_trucks(truck_feed, settings, columns), decoded_traffic(traffic_feed, settings), settings, distinct_trucks=True,
        truck_count=truck_feed.count(),
    )


def match_all_trucks(truck_feed: DataFrame, traffic: DataFrame, settings: JobSettings = DEFAULT) -> DataFrame:
    """Each accepted truck record once, with the congestion of its nearest reading or null; checkpointed.

    ``traffic`` holds readings with their window.
    """
    matched = nearest_traffic_join(decoded_trucks(truck_feed, settings), traffic, settings, distinct_trucks=True,
                                   truck_count=truck_feed.count(), keep_unmatched=True)
    return matched.select("win", "arrival_ms", *RECORD_KEY, *JOINED_COLUMNS).checkpoint(eager=True)


def pooled_rows(truck_feed: DataFrame, traffic_feed: DataFrame, settings: JobSettings = DEFAULT) -> DataFrame:
    return nearest_traffic_join_pooled(
        decoded_trucks(truck_feed, settings), decoded_traffic(traffic_feed, settings), settings, distinct_trucks=True
    )


def pooled_stats(truck_feed: DataFrame, traffic_feed: DataFrame, settings: JobSettings = DEFAULT) -> DataFrame:
    """Sliding driver statistics over the pooled join."""
    trucks, traffic = decoded_trucks(truck_feed, settings, STAT_COLUMNS), decoded_traffic(traffic_feed, settings)
    return pooled_driver_stats(pooled_matches(trucks, traffic, settings, distinct_trucks=True), shared_routes(trucks, traffic), settings)


def encode_joined(joined: DataFrame, settings: JobSettings = DEFAULT) -> DataFrame:
    """Joined rows as delimited lines: the 13 truck fields, then congestion."""
    return joined.select(encode_fields(JOINED_FIELDS, settings.sep).alias("value"))


def encode_driver_stats(stats: DataFrame, settings: JobSettings = DEFAULT) -> DataFrame:
    """Statistics rows as delimited lines of six integers (the frame number is not written)."""
    return stats.select(encode_fields(STATS_FIELDS, settings.sep).alias("value"))


def encode_stretches(stretches: DataFrame, settings: JobSettings = DEFAULT) -> DataFrame:
    """The lines of all frames of some stretches (``frame_stretches``): a stretch is encoded once and repeated for its frames."""
    frames = (F.col("until") - F.col("since") + 1).cast("int")
    return stretches.select(F.explode(F.array_repeat(encode_fields(STATS_FIELDS, settings.sep), frames)).alias("value"))


@dataclass
class FleetOutputs:
    joined: DataFrame
    stats: DataFrame
    joined_lines: DataFrame
    stats_lines: DataFrame
    rejects: DataFrame


def fleet_batch(truck_feed: DataFrame, traffic_feed: DataFrame, settings: JobSettings = DEFAULT) -> FleetOutputs:
    """Plan the whole job over stored topics; nothing runs until an output is used."""
    joined = joined_rows(truck_feed, traffic_feed, settings).select(
        "win", "arrival_ms", "topic_partition", "record_offset", *JOINED_COLUMNS
    )
    joined = joined.checkpoint(eager=True)
    stats = sliding_driver_stats(joined, settings, count=joined.count())
    return FleetOutputs(
        joined=joined,
        stats=stats,
        joined_lines=encode_joined(joined, settings),
        stats_lines=encode_driver_stats(stats, settings),
        rejects=feed_rejects(truck_feed, traffic_feed, settings),
    )


def publish_topics(outputs: FleetOutputs, publish: Publisher, settings: JobSettings = DEFAULT) -> None:
    """Publish both outputs under the topic names of the settings."""
    publish(outputs.joined_lines, settings.joined_topic)
    publish(outputs.stats_lines, settings.stats_topic)


def publish_batch(outputs: FleetOutputs, joined_path: str, stats_path: str, rejects_path: str | None = None) -> None:
    """Write both outputs as text folders (overwrite, so a rerun gives the same lines)."""
    write_lines(outputs.joined_lines, joined_path)
    write_lines(outputs.stats_lines, stats_path)
    if rejects_path:
        outputs.rejects.write.mode("overwrite").parquet(rejects_path)
