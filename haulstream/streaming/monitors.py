"""Smaller streaming jobs: per-minute route congestion, and ingest of one topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulstream.functions.timecols import MS_PER_MINUTE, ms_to_timestamp
from haulstream.operators.ingest import decode_accepted, decode_feed
from haulstream.schemas import RECORD_KEY, TRAFFIC_FIELDS
from haulstream.settings import DEFAULT, JobSettings
from haulstream.streaming.fleet_stream import StreamPaths, decoded_stream
from haulstream.streaming.open_windows import OpenWindows


def _minutes(paths: StreamPaths, settings: JobSettings) -> OpenWindows:
    return OpenWindows(f"{paths.output}/_minutes", MS_PER_MINUTE, {"traffic": settings.traffic_partitions})


def _write_congestion(readings: DataFrame | None, batch_id: int, paths: StreamPaths) -> None:
    """Per route and complete arrival minute: readings, mean and maximum congestion."""
    if readings is None:
        return
    unique = readings.select(*RECORD_KEY, "win", "route_id", "congestion_level").distinct()
    minutes = unique.groupBy("route_id", "win").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("congestion_level").alias("avg_congestion"),
        F.max("congestion_level").alias("max_congestion"),
    )
    start = ms_to_timestamp(F.col("win") * F.lit(MS_PER_MINUTE)).alias("minute_start")
    minutes.select("route_id", start, "readings", "avg_congestion", "max_congestion").write.mode("overwrite").parquet(
        f"{paths.out('route_congestion')}/batch_id={batch_id}")


def start_route_congestion(traffic_feed: DataFrame, paths: StreamPaths, settings: JobSettings = DEFAULT,
                           trigger: dict | None = None) -> StreamingQuery:
    """Write each arrival minute's congestion once no topic partition can add to it."""
    def process(batch: DataFrame, batch_id: int) -> None:
        _write_congestion(_minutes(paths, settings).add(batch, batch_id), batch_id, paths)

    readings = decoded_stream(traffic_feed, "traffic", TRAFFIC_FIELDS, settings)
    return (
        readings.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(process)
        .trigger(**(trigger or {"availableNow": True})).start()
    )


def end_route_congestion(spark: SparkSession, paths: StreamPaths, settings: JobSettings = DEFAULT) -> None:
    """Write the minutes that are still open, once the topic has ended."""
    last = 1 << 40
    _write_congestion(_minutes(paths, settings).close_all(spark, last), last, paths)


def start_feed_ingest(feed: DataFrame, fields: list[tuple[str, str]], output: str, rejects: str, checkpoint: str,
                      settings: JobSettings = DEFAULT, trigger: dict | None = None) -> StreamingQuery:
    """Ingest one topic continuously: typed rows to ``output``, rejected records to ``rejects``.

    Records are read from the earliest offset with a fixed schema, and each is
    written once, however late its partition is. A replayed copy is recognised by its
    topic partition and offset, within the batch and among the rows of earlier
    batches. Each micro-batch overwrites the folders named for its batch id, so a
    retried batch or a restart from the checkpoint neither loses nor repeats records.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.distinct().persist()
        spans = fresh.groupBy("topic_partition").agg(F.min("record_offset"), F.max("record_offset")).collect()
        if batch_id and spans:
            # Only the offsets that this batch touches are read back.
            touched = F.lit(False)
            for partition, first, last in spans:
                touched = touched | ((F.col("topic_partition") == partition) & F.col("record_offset").between(first, last))
            for folder in (output, rejects):
                known = spark.read.schema("topic_partition int, record_offset bigint, batch_id bigint").parquet(folder)
                known = known.filter((F.col("batch_id") < batch_id) & touched).select(*RECORD_KEY)
                batch = fresh if folder == output else batch
                batch = batch.join(known, RECORD_KEY, "left_anti")
        else:
            batch = fresh
        decode_accepted(batch, fields, settings.sep).write.mode("overwrite").parquet(
            f"{output}/batch_id={batch_id}")
        decode_feed(batch, fields, settings.sep).filter(F.col("reason").isNotNull()).select(
            *RECORD_KEY, "arrival_ms", "reason", "value"
        ).write.mode("overwrite").parquet(f"{rejects}/batch_id={batch_id}")
        fresh.unpersist()

    return (
        feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
        .trigger(**(trigger or {"availableNow": True})).start()
    )
