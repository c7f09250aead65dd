"""The fleet job as a continuous stream.

Both topics are read as one stream of records, decoded as they arrive. ``OpenWindows``
keeps them until no partition of either topic can add to their arrival window. The windows
that a micro-batch completes then go through the same distributed join and sliding
statistics as in the batch job, which also removes replayed copies. The last
``frame_size - 1`` joined rows and the row count are carried on for the next frames.

Every write of batch ``b`` overwrites a folder named for ``b``, and ``b`` only reads state
that batches below ``b`` left. A retried batch thus gives the same rows, and a restart from
the checkpoint neither skips nor repeats output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulstream.functions.codec import accepts, typed_fields
from haulstream.functions.flags import violation
from haulstream.functions.timecols import epoch_ms
from haulstream.operators.joins import nearest_traffic_join
from haulstream.operators.stats import JOINED_ORDER, STAT_COLUMNS, driver_stats
from haulstream.plans.fleet import encode_joined, encode_stretches
from haulstream.plans.frames import continue_frames
from haulstream.plans.snapshots import Snapshots
from haulstream.plans.upsert import read_table
from haulstream.schemas import JOINED_COLUMNS, RECORD_KEY, TRAFFIC_FIELDS, TRUCK_FIELDS
from haulstream.settings import DEFAULT, JobSettings
from haulstream.sources.sinks import Publisher, write_lines
from haulstream.streaming.open_windows import SLOTS, OpenWindows

ALERT_CONGESTION = 60
OUTPUTS = ("joined_rows", "joined", "driverstats", "driverstats_rows", "window_stats", "alerts")


def decoded_stream(feed: DataFrame, source: str, fields: list[tuple[str, str]], settings: JobSettings = DEFAULT) -> DataFrame:
    """All records of one topic with whether they decode, and their fields if so."""
    good = accepts(F.col("value"), fields, settings.sep)
    # Fields are read from accepted lines only.
    rows = feed.select(*RECORD_KEY, epoch_ms(F.col("arrival_ts")).alias("arrival_ms"), good.alias("accepted"), F.when(good, F.col("value")).alias("line"))
    return rows.select(F.lit(source).alias("source"), *RECORD_KEY, "arrival_ms", "accepted", *typed_fields(F.col("line"), fields, settings.sep))


def both_topics(truck_feed: DataFrame, traffic_feed: DataFrame, settings: JobSettings = DEFAULT) -> DataFrame:
    trucks = decoded_stream(truck_feed, "truck", TRUCK_FIELDS, settings)
    return trucks.unionByName(decoded_stream(traffic_feed, "traffic", TRAFFIC_FIELDS, settings), allowMissingColumns=True)


@dataclass(frozen=True)
class StreamPaths:
    """Folders of one streaming deployment; all must be on shared storage."""
    checkpoint: str
    output: str

    @property
    def frames(self) -> Snapshots:
        return Snapshots(f"{self.output}/_frames", SLOTS)

    def windows(self, settings: JobSettings = DEFAULT) -> OpenWindows:
        partitions = {"truck": settings.truck_partitions, "traffic": settings.traffic_partitions}
        return OpenWindows(f"{self.output}/_windows", settings.window_ms, partitions)

    def out(self, name: str) -> str:
        return f"{self.output}/{name}"


def _batch_folder(path: str, batch_id: int) -> str:
    return f"{path}/batch_id={batch_id}"


def _written(rows: DataFrame, folder: str) -> DataFrame:
    """``rows``, read back from ``folder``, which they replace."""
    rows.write.mode("overwrite").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def process_closed_windows(records: DataFrame, batch_id: int, paths: StreamPaths, settings: JobSettings = DEFAULT,
                           outputs: tuple[str, ...] = OUTPUTS, publish: Publisher | None = None) -> None:
    """Join the records of complete windows and write every output for ``batch_id``.

    ``publish`` also receives the lines of both outputs, with the topic names of the
    settings. A retried batch publishes its lines again.
    """
    trucks = records.where("source = 'truck'").drop("source", "congestion_level")
    readings = records.where("source = 'traffic'").select(*RECORD_KEY, "arrival_ms", "win", "event_time", "route_id", "congestion_level")
    joined = nearest_traffic_join(trucks, readings, settings, distinct_trucks=True, truck_count=trucks.count()).select(
        "win", "arrival_ms", "topic_partition", "record_offset", *JOINED_COLUMNS
    )
    # The other outputs are made from these rows, so that the join is computed once.
    joined = _written(joined, _batch_folder(paths.out("joined_rows"), batch_id)) if "joined_rows" in outputs else joined.checkpoint()
    count = joined.count()

    if "joined" in outputs:
        write_lines(encode_joined(joined, settings), _batch_folder(paths.out("joined"), batch_id))
    if "alerts" in outputs:
        alerts = joined.filter(
            (violation(F.col("event_type"), settings.normal) == 1)
            & (F.col("congestion_level") >= F.lit(ALERT_CONGESTION))
        ).select("topic_partition", "record_offset", "win", "driver_id", "truck_id", "route_id", "event_type",
                 "speed", "congestion_level")
        alerts.write.mode("overwrite").parquet(_batch_folder(paths.out("alerts"), batch_id))
    if "window_stats" in outputs:
        driver_stats(joined, ["win", "driver_id"], settings, "events").write.mode("overwrite").parquet(
            _batch_folder(paths.out("window_stats"), batch_id))
    if not count:
        return
    needed = joined.select(*dict.fromkeys([*JOINED_ORDER, *STAT_COLUMNS]))
    frames = continue_frames(needed, count, paths.frames.before(joined.sparkSession, batch_id), settings)
    # Statistics stay the same for several frames, so they are kept and encoded once for each stretch of frames.
    frames.stretches = frames.stretches.checkpoint()
    if "driverstats_rows" in outputs:
        frames.stats.write.mode("overwrite").parquet(_batch_folder(paths.out("driverstats_rows"), batch_id))
    stats_lines = encode_stretches(frames.stretches, settings)
    if publish:
        publish(encode_joined(joined, settings), settings.joined_topic)
        publish(stats_lines, settings.stats_topic)
    if "driverstats" in outputs:
        write_lines(stats_lines, _batch_folder(paths.out("driverstats"), batch_id))
    paths.frames.keep(frames.kept, batch_id)


def process_batch(batch: DataFrame, batch_id: int, paths: StreamPaths, settings: JobSettings = DEFAULT,
                  outputs: tuple[str, ...] = OUTPUTS, publish: Publisher | None = None) -> None:
    """Store the records of one micro-batch and process the windows that they complete."""
    records = paths.windows(settings).add(batch, batch_id)
    if records is not None:
        process_closed_windows(records, batch_id, paths, settings, outputs, publish)


def start_fleet_stream(
    truck_feed: DataFrame,
    traffic_feed: DataFrame,
    paths: StreamPaths,
    settings: JobSettings = DEFAULT,
    trigger: dict | None = None,
    outputs: tuple[str, ...] = OUTPUTS,
    query_name: str | None = None,
    publish: Publisher | None = None,
) -> StreamingQuery:
    """Start the streaming job over two feed-shaped streams (Kafka or files)."""
    if read_table(truck_feed.sparkSession, paths.out("_ended")) is not None:
        raise ValueError("this stream has been ended; start one with new folders")
    writer = both_topics(truck_feed, traffic_feed, settings).writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(
        lambda df, batch_id: process_batch(df, batch_id, paths, settings, outputs, publish)
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def end_fleet_stream(spark: SparkSession, paths: StreamPaths, settings: JobSettings = DEFAULT,
                     outputs: tuple[str, ...] = OUTPUTS, publish: Publisher | None = None) -> None:
    """Process the windows that are still open, once both topics have ended; the stream can't go on afterwards."""
    last = 1 << 40
    records = paths.windows(settings).close_all(spark, last)
    if records is not None:
        process_closed_windows(records, last, paths, settings, outputs, publish)
    spark.range(1).write.mode("overwrite").parquet(paths.out("_ended"))


def late_records(spark: SparkSession, paths: StreamPaths, settings: JobSettings = DEFAULT) -> int:
    """Records that arrived for a window that had closed, copies counted once."""
    return paths.windows(settings).late_rows(spark)


def read_output(spark: SparkSession, paths: StreamPaths, name: str) -> DataFrame:
    """Everything a stream has written to one output, without the batch folder column."""
    path = paths.out(name)
    if name in ("joined", "driverstats"):
        return spark.read.text(path).select("value")
    # The time of arrival is only written for the outputs that are made from the joined rows.
    return spark.read.parquet(path).drop("batch_id", "arrival_ms")
