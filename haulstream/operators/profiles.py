"""Behaviour profiles of drivers, routes and weather over truck and joined rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulstream.functions.flags import violation
from haulstream.functions.timecols import floor_div, utc_day, utc_hour_start
from haulstream.operators.windows import ordinal
from haulstream.settings import DEFAULT, JobSettings
from haulstream.workspace import checkpoint_root


def _violations(settings: JobSettings):
    return F.sum(violation(F.col("event_type"), settings.normal)).cast("bigint")


def match_rate_by_route(trucks: DataFrame, readings: DataFrame) -> DataFrame:
    """Per route and arrival day: truck rows, rows with a reading in their window, and the rate.

    Trucks are counted per window, route and day first, so that only counts meet the readings.
    """
    counts = trucks.groupBy("win", "route_id", utc_day(F.col("arrival_ms")).alias("day")).agg(F.count(F.lit(1)).alias("_rows"))
    present = readings.select("win", "route_id").distinct().withColumn("_present", F.lit(True))
    flagged = counts.join(present, ["win", "route_id"], "left")
    return flagged.groupBy("route_id", "day").agg(
        F.sum("_rows").alias("truck_rows"),
        F.sum(F.when(F.col("_present"), F.col("_rows")).otherwise(0)).alias("matched_rows"),
    ).withColumn("match_rate", F.col("matched_rows") / F.col("truck_rows"))


def expected_violations(joined: DataFrame, settings: JobSettings = DEFAULT, band: int = 10) -> DataFrame:
    """Per driver: violations, and how many to expect on the same routes in the same weather and congestion.

    A condition is a route, the three weather flags and a band of congestion; its
    rate is taken over all drivers. Only counts per driver and condition are joined.
    """
    checkpoint_root(joined.sparkSession)
    condition = ["route_id", "foggy", "rainy", "windy", "band"]
    counts = joined.withColumn("band", floor_div(F.col("congestion_level"), band)).groupBy("driver_id", *condition).agg(
        F.count(F.lit(1)).alias("events"), _violations(settings).alias("violations")
    ).checkpoint()
    rates = counts.groupBy(*condition).agg((F.sum("violations") / F.sum("events")).alias("rate"))
    per_driver = counts.join(rates, condition).groupBy("driver_id").agg(
        F.sum("events").alias("events"), F.sum("violations").alias("violations"),
        F.sum(F.col("events") * F.col("rate")).alias("expected"),
    )
    return per_driver.withColumn("ratio", F.when(F.col("expected") > 0, F.col("violations") / F.col("expected")))


def driver_hourly_stats(joined: DataFrame, settings: JobSettings = DEFAULT) -> DataFrame:
    grouped = joined.groupBy("driver_id", utc_hour_start(F.col("event_time")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.col("speed").cast("bigint")).alias("_speed_sum"),
        _violations(settings).alias("total_violations"),
        F.avg("congestion_level").alias("avg_congestion"),
    )
    return grouped.select(
        "driver_id", "hour_start", "events", F.expr("CAST(_speed_sum div events AS INT)").alias("average_speed"),
        "total_violations", "avg_congestion",
    )


def driver_daily_summary(trucks: DataFrame, settings: JobSettings = DEFAULT) -> DataFrame:
    return trucks.groupBy("driver_id", utc_day(F.col("event_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("truck_id").alias("trucks"),
        F.countDistinct("route_id").alias("routes"),
        F.avg("speed").alias("mean_speed"),
        F.max("speed").alias("max_speed"),
        _violations(settings).alias("violations"),
        F.sum(F.col("foggy").cast("bigint")).alias("fog_events"),
        F.sum(F.col("rainy").cast("bigint")).alias("rain_events"),
        F.sum(F.col("windy").cast("bigint")).alias("wind_events"),
    )


def route_congestion_windows(traffic: DataFrame, window_ms: int) -> DataFrame:
    return traffic.groupBy("win", "route_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("congestion_level").alias("min_congestion"),
        F.max("congestion_level").alias("max_congestion"),
        F.avg("congestion_level").alias("avg_congestion"),
    ).select(
        "win", "route_id", F.timestamp_millis(F.col("win") * F.lit(window_ms)).alias("window_start"),
        "readings", "min_congestion", "max_congestion", "avg_congestion",
    )


def weather_exposure_by_route(trucks: DataFrame) -> DataFrame:
    any_weather = (F.col("foggy") != 0) | (F.col("rainy") != 0) | (F.col("windy") != 0)
    return trucks.groupBy("route_id", utc_day(F.col("event_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.col("foggy").cast("bigint")).alias("fog"),
        F.sum(F.col("rainy").cast("bigint")).alias("rain"),
        F.sum(F.col("windy").cast("bigint")).alias("wind"),
        F.sum(F.when(any_weather, 1).otherwise(0)).cast("bigint").alias("any_weather"),
    )


def violation_rate_by_weather(trucks: DataFrame, settings: JobSettings = DEFAULT) -> DataFrame:
    return trucks.groupBy("foggy", "rainy", "windy").agg(
        F.count(F.lit(1)).alias("events"), _violations(settings).alias("violations")
    ).withColumn("violation_rate", F.col("violations") / F.col("events"))


def congestion_band_profile(joined: DataFrame, settings: JobSettings = DEFAULT, band: int = 10) -> DataFrame:
    band_start = (F.floor(F.col("congestion_level") / F.lit(band)) * F.lit(band)).cast("int")
    return joined.groupBy(band_start.alias("band_start")).agg(
        F.count(F.lit(1)).alias("events"),
        F.avg("speed").alias("mean_speed"),
        _violations(settings).alias("violations"),
    ).withColumn("violation_rate", F.col("violations") / F.col("events"))


def top_violating_drivers_daily(trucks: DataFrame, settings: JobSettings = DEFAULT, top: int = 10) -> DataFrame:
    """Per event day, the ``top`` drivers by violations (ties to the smaller id).

    The rank filter on ``row_number`` lets Spark keep only the top rows of each
    day within every partition before the window's shuffle.
    """
    per_driver = trucks.groupBy(utc_day(F.col("event_time")).alias("day"), "driver_id").agg(
        _violations(settings).alias("violations"), F.count(F.lit(1)).alias("events")
    ).filter(F.col("violations") > 0)
    w = Window.partitionBy("day").orderBy(F.col("violations").desc(), F.col("driver_id").asc())
    ranked = per_driver.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "driver_id", "violations", "events")


def name_variants(trucks: DataFrame, key: str, name: str) -> DataFrame:
    """Per key with two or more byte-distinct names: counts and the most common name.

    Ties for the most common name go to the smallest value; Spark orders
    strings by their UTF-8 bytes, which is code-point order.
    """
    per_name = trucks.groupBy(key, name).agg(F.count(F.lit(1)).alias("_rows"))
    per_key = per_name.groupBy(key).agg(
        F.count(F.lit(1)).alias("names"),
        F.sum("_rows").alias("events"),
        F.min(F.struct((-F.col("_rows")).alias("neg"), F.col(name).alias("name"))).alias("_top"),
    ).filter(F.col("names") >= 2)
    return per_key.select(
        key, "names", "events", F.col("_top.name").alias("top_name"), (-F.col("_top.neg")).alias("_top_rows")
    )


def driver_name_variants(trucks: DataFrame) -> DataFrame:
    v = name_variants(trucks, "driver_id", "driver_name")
    return v.select("driver_id", "names", "events", "top_name",
                    (F.col("_top_rows") / F.col("events")).alias("top_share"))


def route_name_variants(trucks: DataFrame) -> DataFrame:
    v = name_variants(trucks, "route_id", "route_name")
    return v.select("route_id", "names", "events", "top_name",
                    (F.col("events") - F.col("_top_rows")).alias("other_rows"))


def truck_driver_handovers(trucks: DataFrame) -> DataFrame:
    """Rows where a truck's driver differs from the truck's previous row in event-time order.

    Rows are numbered per truck with the distributed ``ordinal`` (the busiest
    truck sends a large share of all events), then each row meets its
    predecessor through an equi-join on (truck_id, number).
    """
    order = ["event_time", "arrival_ms", "topic_partition", "record_offset"]
    numbered = ordinal(
        trucks.select("truck_id", "driver_id", *order), order, keys=["truck_id"], out="_k"
    )
    previous = numbered.select(
        "truck_id", (F.col("_k") + 1).alias("_k"), F.col("driver_id").alias("from_driver")
    )
    pairs = numbered.join(previous, ["truck_id", "_k"], "inner")
    return pairs.filter(~F.col("driver_id").eqNullSafe(F.col("from_driver"))).select(
        "truck_id", "topic_partition", "record_offset", "event_time", "from_driver",
        F.col("driver_id").alias("to_driver"),
    )


def flag_violations(trucks: DataFrame, settings: JobSettings = DEFAULT) -> DataFrame:
    return trucks.select(
        "topic_partition", "record_offset", "driver_id", "event_type",
        violation(F.col("event_type"), settings.normal).alias("violation"),
    )
