"""Run the streaming jobs over feed folders until the input available now is processed.

Each call starts the query from its checkpoint, so calling again after more
files have landed resumes exactly where the last run stopped.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from haulstream.settings import DEFAULT, JobSettings
from haulstream.sources.feeds import stream_feed_files
from haulstream.streaming.fleet_stream import StreamPaths, late_records, start_fleet_stream
from haulstream.streaming.monitors import start_route_congestion


def finish(query: StreamingQuery) -> None:
    """Wait until a query has processed what is there; its errors are raised."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def run_fleet_stream(spark: SparkSession, truck_dir: str, traffic_dir: str, paths: StreamPaths,
                     settings: JobSettings = DEFAULT) -> int:
    """Process all landed feed files; returns how many records have come too late for their window so far."""
    finish(start_fleet_stream(stream_feed_files(spark, truck_dir), stream_feed_files(spark, traffic_dir), paths, settings))
    return late_records(spark, paths, settings)


def run_route_congestion(spark: SparkSession, traffic_dir: str, paths: StreamPaths, settings: JobSettings = DEFAULT) -> None:
    finish(start_route_congestion(stream_feed_files(spark, traffic_dir), paths, settings))
