"""Arrival windows of a stream that can still change.

Within a topic partition records arrive in order of their broker time. A window is
therefore complete once every partition has sent a record of a later window; the slowest
partition decides, however far the others are ahead. The newest window of each
partition is stored with every batch.

Records wait in an append-only table with a folder for each batch. A batch writes its rows
as they come, once and without sorting them. It reads back only the batches that hold rows of
the windows that it closes, and of these only the parts of files with such windows, since
records arrive nearly in order.

Records for a window that has closed are not lost: they are marked as late in the table. That
happens when a partition appears that was not expected, or sends records out of order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstream.functions.timecols import window_index
from haulstream.plans.snapshots import Snapshots
from haulstream.schemas import RECORD_KEY

SLOTS = 4
NEVER = -(1 << 62)


@dataclass(frozen=True)
class OpenWindows:
    """Records of ``sources`` by window of ``window_ms``, under a folder of shared storage.

    ``sources`` gives the number of partitions of each topic, 1 if unknown. No window closes
    before so many have sent a record.
    """

    path: str
    window_ms: int
    sources: dict[str, int]

    @property
    def _progress(self) -> Snapshots:
        return Snapshots(f"{self.path}/progress", SLOTS)

    def _known(self, spark: SparkSession, batch_id: int) -> tuple[dict[tuple[str, int], int], int, dict[int, int]]:
        """The newest window of each partition, the first window that is open, and the last window of each batch with open ones."""
        before = self._progress.before(spark, batch_id)
        rows = before.collect() if before is not None else []
        newest = {(r["source"], r["topic_partition"]): r["newest"] for r in rows if r["source"] is not None}
        return newest, (rows[0]["closed"] if rows else NEVER), dict(rows[0]["batches"]) if rows else {}

    def _complete_before(self, newest: dict[tuple[str, int], int]) -> int:
        heard = [source for source, _ in newest]
        if any(heard.count(source) < partitions for source, partitions in self.sources.items()):
            return NEVER
        return min(newest.values())

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame | None:
        """Store a batch; returns all records of the windows that it completes, with ``win``, or None.

        ``batch`` has ``source``, the record's position, ``arrival_ms`` and ``accepted``. Rejected
        records only tell how far their partition is. Copies of a record are all returned.
        """
        spark = batch.sparkSession
        newest, closed, batches = self._known(spark, batch_id)
        win = window_index(F.col("arrival_ms"), self.window_ms)
        stored = batch.withColumn("win", win).withColumn("late", F.col("win") < F.lit(closed))
        folder = f"{self.path}/records/batch_id={batch_id}"
        stored.write.mode("overwrite").parquet(folder)
        in_time = F.when(F.col("accepted") & ~F.col("late"), F.col("win"))
        seen = spark.read.schema(stored.schema).parquet(folder).groupBy("source", "topic_partition").agg(
            F.max("win").alias("newest"), F.max(in_time).alias("last")).collect()
        for r in seen:
            place = (r["source"], r["topic_partition"])
            newest[place] = max(newest.get(place, r["newest"]), r["newest"])
        last = [r["last"] for r in seen if r["last"] is not None]
        if last:
            batches[batch_id] = max(last)
        return self._close(spark, batch_id, newest, closed, max(closed, self._complete_before(newest)), batches)

    def close_all(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """The records of all windows that are still open, for a stream that has ended."""
        newest, closed, batches = self._known(spark, batch_id)
        if not batches:
            return None
        return self._close(spark, batch_id, newest, closed, max(newest.values()) + 1, batches)

    def _close(self, spark, batch_id, newest, closed, until, batches) -> DataFrame | None:
        still_open = {batch: last for batch, last in batches.items() if last >= until}
        table = [(source, partition, window, until, still_open) for (source, partition), window in newest.items()]
        if table:
            self._progress.keep(spark.createDataFrame(
                table, "source string, topic_partition int, newest long, closed long, batches map<long, long>").coalesce(1), batch_id)
        if not batches or until <= closed:
            return None
        records = spark.read.parquet(*[f"{self.path}/records/batch_id={batch}" for batch in sorted(batches)])
        return records.where(F.col("accepted") & ~F.col("late") & F.col("win").between(closed, until - 1)).drop("accepted", "late")

    def _records(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.path}/records").where("accepted")

    def late_rows(self, spark: SparkSession) -> int:
        """Records that came too late for their window, copies once."""
        position, records = ["source", *RECORD_KEY], self._records(spark)
        late = records.where("late").select(*position).distinct()
        # A copy of a record that came in time is not late. Few are late, so that the others needn't be moved to find these.
        return late.join(records.where("not late").select(*position).join(late, position, "left_semi"), position, "left_anti").count()

    def counts(self, spark: SparkSession) -> DataFrame:
        """``source, win, rows, late_rows``: records that came in time for their window, and those that didn't, copies once."""
        # A copy of a record that came in time is not late.
        records = self._records(spark).groupBy("source", "win", *RECORD_KEY).agg(F.min("late").alias("late"))
        return records.groupBy("source", "win").agg(F.count("*").alias("rows"), F.sum(F.col("late").cast("int")).alias("late_rows"))
