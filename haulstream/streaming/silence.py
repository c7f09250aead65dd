"""Alerts for trucks that stop sending, raised while they are silent.

Arrival minutes are looked at once no topic partition can add to them, so a partition
that lags behind raises no false alert. One row for each truck is carried from batch to
batch: its last event, and whether its silence has been reported.

Two events that are further apart than the limit lie in different periods of that length.
Each truck's first and last event of a period are therefore enough, and a truck that sends
a large part of all events is added up before its events meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulstream.functions.timecols import MS_PER_HOUR, MS_PER_MINUTE, floor_div
from haulstream.plans.snapshots import Snapshots
from haulstream.plans.upsert import read_table
from haulstream.schemas import ARRIVAL_ORDER, TRUCK_FIELDS
from haulstream.settings import DEFAULT, JobSettings
from haulstream.streaming.fleet_stream import StreamPaths, decoded_stream
from haulstream.streaming.open_windows import SLOTS, OpenWindows

LIMIT_MS = MS_PER_HOUR
PLACE = ["driver_id", "route_id", "latitude", "longitude"]


def _minutes(paths: StreamPaths, settings: JobSettings) -> OpenWindows:
    return OpenWindows(f"{paths.output}/_minutes", MS_PER_MINUTE, {"truck": settings.truck_partitions})


def _watch(events: DataFrame | None, batch_id: int, paths: StreamPaths, limit_ms: int) -> None:
    """Write the silences that begin to count, or end, with these events."""
    if events is None:
        return
    spark, state = events.sparkSession, Snapshots(f"{paths.output}/_last_events", SLOTS)
    now = events.agg(F.max("arrival_ms")).first()[0]
    if now is None:
        return
    last = F.max(F.struct(*ARRIVAL_ORDER, *PLACE)).alias("last")
    spells = events.groupBy("truck_id", floor_div(F.col("arrival_ms"), limit_ms)).agg(F.min("arrival_ms").alias("first"), last)
    spells = spells.select("truck_id", "first", "last", F.lit(False).alias("reported"))
    before = state.before(spark, batch_id)
    if before is not None:
        spells = spells.unionByName(before)
    following = F.lead("first").over(Window.partitionBy("truck_id").orderBy("first", "last"))
    spells = spells.withColumn("resumed_at", following)
    silent = F.coalesce("resumed_at", F.lit(now)) - F.col("last.arrival_ms") > limit_ms
    spells = spells.withColumn("silent", silent).checkpoint()

    silences = spells.where("silent").select("truck_id", F.col("last.arrival_ms").alias("silent_from"), "resumed_at", "reported",
                                             *[F.col(f"last.{name}") for name in PLACE])
    silences.where("not reported").drop("reported", "resumed_at").write.mode("overwrite").parquet(f"{paths.out('alerts')}/batch_id={batch_id}")
    silences.where("resumed_at is not null").select("truck_id", "silent_from", "resumed_at").write.mode("overwrite").parquet(
        f"{paths.out('returns')}/batch_id={batch_id}")
    state.keep(spells.where("resumed_at is null").select("truck_id", "first", "last", F.col("silent").alias("reported")), batch_id)


def start_silence_watch(truck_feed: DataFrame, paths: StreamPaths, settings: JobSettings = DEFAULT, limit_ms: int = LIMIT_MS,
                        trigger: dict | None = None) -> StreamingQuery:
    """Write an alert for each truck that sends nothing for over ``limit_ms``, and later when it came back."""
    def process(batch: DataFrame, batch_id: int) -> None:
        _watch(_minutes(paths, settings).add(batch, batch_id), batch_id, paths, limit_ms)

    events = decoded_stream(truck_feed, "truck", TRUCK_FIELDS, settings)
    needed = events.select("source", "topic_partition", "record_offset", "arrival_ms", "accepted", "truck_id", *PLACE)
    return (
        needed.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(process)
        .trigger(**(trigger or {"availableNow": True})).start()
    )


def end_silence_watch(spark: SparkSession, paths: StreamPaths, settings: JobSettings = DEFAULT, limit_ms: int = LIMIT_MS) -> None:
    """Look at the minutes that are still open, once the topic has ended."""
    last = 1 << 40
    _watch(_minutes(paths, settings).close_all(spark, last), last, paths, limit_ms)


def silences(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """All alerts so far, with the truck's return if it came back."""
    alerts, returns = (read_table(spark, paths.out(name)).drop("batch_id") for name in ("alerts", "returns"))
    return alerts.join(returns, ["truck_id", "silent_from"], "left").select("truck_id", "silent_from", "resumed_at", *PLACE)
