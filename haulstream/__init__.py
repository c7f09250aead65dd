"""Fleet telemetry on Spark.

Decodes truck and route-traffic records from message topics or landed files,
matches each truck event to the nearest-in-time traffic reading on its route
within an arrival window, computes sliding driver statistics, and publishes
both results as delimited lines, in batch or as a stream.

Layout:

- ``sources``   -- readers for the feeds (stored topic captures, Kafka, files)
- ``functions`` -- column expressions: decoding, encoding, flags, time helpers
- ``operators`` -- DataFrame -> DataFrame building blocks (ingest, windows,
  joins, statistics, reports, approximations, models)
- ``plans``     -- whole batch jobs composed from operators, and table upserts
- ``streaming`` -- Structured Streaming jobs
- ``jobs``      -- one function per named job, taking ``(spark, tables_dir)``
"""

from haulstream.settings import JobSettings

__all__ = ["JobSettings"]
