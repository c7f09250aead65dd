"""Readers for the two topics and the landed files.

Every reader returns the same feed shape, ``(topic_partition, record_offset,
arrival_ts, record_key, value)``, whether the records come from a stored
capture in Parquet, from files landing in a folder, or from Kafka. Schemas are
fixed; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstream.schemas import DROPS_SCHEMA, FEED_SCHEMA


def _table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """A stored capture of one topic (Parquet), in the feed shape."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def read_truck_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed(spark, _table_path(tables_dir, "truck_feed"))


def read_traffic_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed(spark, _table_path(tables_dir, "traffic_feed"))


def read_packet_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(DROPS_SCHEMA).parquet(_table_path(tables_dir, "packet_drops"))


def stream_feed_files(
    spark: SparkSession,
    folder: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Records landing as Parquet files in ``folder``, read as a stream.

    Each file is picked up once; the file source keeps the list of files it
    has read in the query's checkpoint, so a restart resumes after them.
    """
    reader = spark.readStream.schema(FEED_SCHEMA).format("parquet")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def stream_drop_files(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Landed tagged files as a stream of lines, each file picked up once."""
    reader = spark.readStream.schema(DROPS_SCHEMA).format("parquet")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(folder)


def kafka_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    streaming: bool = True,
    starting_offsets: str = "earliest",
    extra_options: dict[str, str] | None = None,
) -> DataFrame:
    """A Kafka topic in the feed shape, from its earliest offset by default.

    Needs the ``spark-sql-kafka`` connector on the classpath. Offsets are kept
    in the streaming checkpoint, so no consumer group is set.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if not streaming:
        reader = reader.option("endingOffsets", "latest")
    for key, value in (extra_options or {}).items():
        reader = reader.option(key, value)
    return kafka_to_feed(reader.load())


def kafka_to_feed(records: DataFrame) -> DataFrame:
    """Map Kafka's record columns onto the feed shape."""
    return records.select(
        F.col("partition").cast("int").alias("topic_partition"),
        F.col("offset").cast("bigint").alias("record_offset"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("value"),
    )
