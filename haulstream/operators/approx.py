"""Approximate summaries with bounded error, computed with Spark's sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstream.functions.timecols import utc_day

# Relative standard deviation of the HyperLogLog++ distinct count.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most N / accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_drivers_daily(trucks: DataFrame) -> DataFrame:
    return trucks.groupBy(utc_day(F.col("event_time")).alias("day")).agg(
        F.approx_count_distinct("driver_id", DISTINCT_RSD).cast("bigint").alias("drivers_estimate"),
        F.count(F.lit(1)).alias("events"),
    )


def lag_quantiles(lags: DataFrame) -> DataFrame:
    q = F.percentile_approx("lag_ms", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return lags.groupBy("source").agg(F.count(F.lit(1)).alias("records"), q.alias("_q")).select(
        "source", "records",
        F.col("_q")[0].cast("bigint").alias("p50_lag_ms"),
        F.col("_q")[1].cast("bigint").alias("p90_lag_ms"),
        F.col("_q")[2].cast("bigint").alias("p99_lag_ms"),
    )


def speed_quantiles_by_route(trucks: DataFrame) -> DataFrame:
    q = F.percentile_approx("speed", [0.5, 0.95], QUANTILE_ACCURACY)
    return trucks.groupBy("route_id").agg(F.count(F.lit(1)).alias("events"), q.alias("_q")).select(
        "route_id", "events",
        F.col("_q")[0].cast("int").alias("p50_speed"),
        F.col("_q")[1].cast("int").alias("p95_speed"),
    )


def heavy_trucks(trucks: DataFrame, min_share: float = 0.01, slack: float = 0.0005) -> DataFrame:
    """Trucks sending at least ``min_share`` of all events, with their shares.

    Counts per truck are exact (a combining aggregation, one row per truck);
    trucks within ``slack`` below the threshold are also reported.
    """
    per_truck = trucks.groupBy("truck_id").agg(F.count(F.lit(1)).alias("_rows"))
    total = trucks.count()
    if total == 0:
        return per_truck.select("truck_id", F.lit(0.0).alias("share_estimate")).filter(F.lit(False))
    shares = per_truck.select("truck_id", (F.col("_rows") / F.lit(float(total))).alias("share_estimate"))
    return shares.filter(F.col("share_estimate") >= F.lit(min_share - slack))
