"""Record-type tags: label, merge and split mixed streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstream.functions.timecols import epoch_ms
from haulstream.operators.ingest import tag_kind
from haulstream.settings import DEFAULT, JobSettings


def tag_records(feed: DataFrame, tag: str) -> DataFrame:
    """Label each topic record with its record type; value unchanged, copies kept."""
    return feed.select(
        F.lit(tag).alias("data_type"),
        F.col("value").alias("data"),
        "topic_partition",
        "record_offset",
        epoch_ms(F.col("arrival_ts")).alias("arrival_ms"),
    )


def tag_both_feeds(truck_feed: DataFrame, traffic_feed: DataFrame, settings: JobSettings = DEFAULT) -> DataFrame:
    return tag_records(truck_feed, settings.truck_tag).unionByName(
        tag_records(traffic_feed, settings.traffic_tag)
    )


def union_tagged(*parts: tuple[str, DataFrame]) -> DataFrame:
    """Multiset union of tagged parts, each labelled with its source name."""
    frames = [df.select(F.lit(name).alias("source"), "data_type", "data") for name, df in parts]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def split_by_type(tagged: DataFrame, settings: JobSettings = DEFAULT) -> DataFrame:
    """Add ``branch``: 'truck', 'traffic' for exact tags, 'rejected' for any other tag."""
    return tagged.withColumn("branch", F.coalesce(tag_kind(F.col("data_type"), settings), F.lit("rejected")))
