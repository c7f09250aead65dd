"""Landed files of tagged lines, ingested as a stream.

A file counts at its first landing only. Which files have landed, and when, is kept
in a small table with one row per file and batch. Every write of a batch overwrites
the folders named for it, so a retried batch or a restart from the checkpoint
neither loses nor repeats lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulstream.operators.ingest import decode_drops, drop_rejects, drop_traffic, drop_trucks
from haulstream.plans.upsert import read_table
from haulstream.schemas import DROPS_SCHEMA
from haulstream.settings import DEFAULT, JobSettings


def _new_lines(batch: DataFrame, batch_id: int, output: str) -> DataFrame:
    """Lines of files that had not landed before this batch, or whose first landing goes on in it."""
    spark = batch.sparkSession
    landings = read_table(spark, f"{output}/landings")
    if landings is None:
        return batch
    landings = landings.where(F.col("batch_id") < batch_id)
    seen = landings.groupBy("file_name").agg(F.min("landed_ts").alias("_seen"))
    lines = batch.join(seen, "file_name", "left").where("_seen is null or landed_ts = _seen").select(*DROPS_SCHEMA.names)
    # Lines that an earlier batch wrote are only looked for in the batches that hold the same files.
    going_on = landings.join(lines.select("file_name").distinct(), "file_name", "left_semi")
    written_in = [r["batch_id"] for r in going_on.select("batch_id").distinct().collect()]
    if not written_in:
        return lines
    written = spark.read.parquet(f"{output}/lines").where(F.col("batch_id").isin(written_in))
    return lines.subtract(written.select(*DROPS_SCHEMA.names))


def start_drop_ingest(drops: DataFrame, output: str, checkpoint: str, settings: JobSettings = DEFAULT,
                      trigger: dict | None = None) -> StreamingQuery:
    """Write each landed line once, to ``trucks``, ``traffic`` or ``rejects`` below ``output``.

    Files must reach the stream in order of landing. ``lines`` holds all of them with
    their kind and reject reason.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        decoded = decode_drops(_new_lines(batch, batch_id, output), settings)
        path = f"{output}/lines/batch_id={batch_id}"
        decoded.write.mode("overwrite").parquet(path)
        lines = spark.read.schema(decoded.schema).parquet(path)
        tables = {
            "trucks": drop_trucks(lines, settings),
            "traffic": drop_traffic(lines, settings),
            "rejects": drop_rejects(lines),
            "landings": lines.select("file_name", "landed_ts").distinct(),
        }
        for name, rows in tables.items():
            rows.write.mode("overwrite").parquet(f"{output}/{name}/batch_id={batch_id}")

    return (
        drops.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
        .trigger(**(trigger or {"availableNow": True})).start()
    )
