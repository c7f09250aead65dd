"""Spells in time: the trips of a truck and the congestion episodes of a route.

Neither sends all rows of a truck or route to one task. Trips are numbered
within blocks of a truck's rows, and the blocks' totals are added up afterwards.
Readings collapse to cells of time before the episodes are found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulstream.functions.flags import violation
from haulstream.functions.timecols import floor_div
from haulstream.operators.windows import ordinal
from haulstream.schemas import ARRIVAL_ORDER
from haulstream.settings import DEFAULT, JobSettings
from haulstream.workspace import checkpoint_root

EARTH_RADIUS_KM = 6371.0
# Rows of one truck that a task handles together.
BLOCK_ROWS = 100_000


def _later_than(time: Column, before: Column, gap_ms: int) -> Column:
    """Whether ``time`` is more than ``gap_ms`` after ``before``; a difference beyond BIGINT is."""
    return F.coalesce(F.try_subtract(time, before) > gap_ms, F.lit(True))


def distance_km(a: Column, b: Column) -> Column:
    """Great-circle distance of two structs with latitude and longitude; 0 if one is not on the globe."""
    on_globe = F.lit(True)
    for place in (a, b):
        on_globe = on_globe & (F.abs(place["latitude"]) <= 90) & (F.abs(place["longitude"]) <= 180)
    lat_a, lat_b = F.radians(a["latitude"]), F.radians(b["latitude"])
    across = F.radians(b["longitude"] - a["longitude"])
    half = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin(across / 2), 2)
    return F.when(on_globe, 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))).otherwise(0.0)


def truck_trips(trucks: DataFrame, gap_ms: int = 3_600_000, settings: JobSettings = DEFAULT,
                block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per truck, its trips in order of event time; a new route or a pause over ``gap_ms`` starts one."""
    order = ["event_time", *ARRIVAL_ORDER]
    used = trucks.select("truck_id", *order, "route_id", "driver_id", "event_type", "speed", "latitude", "longitude")
    numbered = ordinal(used, order, keys=["truck_id"], out="_k")
    own = floor_div(F.col("_k") - 1, block_rows)
    # The last row of a block also goes ahead of the next one, whose first row looks back at it.
    blocks = F.when(F.col("_k") % block_rows == 0, F.array(own, own + 1)).otherwise(F.array(own))
    along = Window.partitionBy("truck_id", "_block").orderBy("_k")
    place = F.struct("route_id", "event_time", "latitude", "longitude")
    rows = numbered.withColumn("_block", F.explode(blocks)).withColumn("_before", F.lag(place).over(along))
    before = F.col("_before")
    starts = (
        before.isNull() | (before["route_id"] != F.col("route_id"))
        | _later_than(F.col("event_time"), before["event_time"], gap_ms)
    )
    rows = rows.where(F.col("_block") == own).withColumn("_starts", starts.cast("bigint"))
    rows = rows.withColumn("_trip", F.sum("_starts").over(along))

    checkpoint_root(trucks.sparkSession)
    step = F.when(F.col("_starts") == 0, distance_km(before, place)).otherwise(0.0)
    parts = rows.groupBy("truck_id", "_block", "_trip", "driver_id").agg(
        F.first("route_id").alias("route_id"), F.min("event_time").alias("start_time"), F.max("event_time").alias("end_time"),
        F.count(F.lit(1)).alias("events"), F.sum(violation(F.col("event_type"), settings.normal)).alias("violations"),
        F.max("speed").alias("max_speed"), F.sum(step).alias("distance_km"), F.sum("_starts").alias("_starts"),
    ).checkpoint()
    earlier = Window.partitionBy("truck_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    trips_before = parts.groupBy("truck_id", "_block").agg(F.sum("_starts").alias("_starts")).select(
        "truck_id", "_block", F.coalesce(F.sum("_starts").over(earlier), F.lit(0)).alias("_earlier"))
    parts = parts.join(trips_before, ["truck_id", "_block"]).withColumn("trip_no", F.col("_earlier") + F.col("_trip"))

    def combined() -> list[Column]:
        return [
            F.first("route_id").alias("route_id"), F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"),
            F.sum("events").alias("events"), F.sum("violations").cast("bigint").alias("violations"),
            F.max("max_speed").alias("max_speed"), F.sum("distance_km").alias("distance_km"),
        ]

    per_driver = parts.groupBy("truck_id", "trip_no", "driver_id").agg(*combined())
    trips = per_driver.groupBy("truck_id", "trip_no").agg(*combined(), F.count(F.lit(1)).alias("drivers"))
    return trips.select("truck_id", "trip_no", "route_id", "start_time", "end_time", "events", "drivers", "violations",
                        "max_speed", "distance_km")


def congestion_episodes(readings: DataFrame, trucks: DataFrame, heavy: int = 60, gap_ms: int = 600_000,
                        settings: JobSettings = DEFAULT) -> DataFrame:
    """Per route, spells of heavy readings at most ``gap_ms`` apart, and the truck events within them.

    Heavy readings of one cell of ``gap_ms`` always share an episode, so the episodes are
    found among cells, whose number depends on the time covered and not on the rows.
    An episode has readings in every cell that it touches, so that a truck event finds
    its episode by the cell of its own time.
    """
    checkpoint_root(readings.sparkSession)
    cell = floor_div(F.col("event_time"), gap_ms).alias("_cell")
    cells = readings.where(F.col("congestion_level") >= heavy).groupBy("route_id", cell).agg(
        F.min("event_time").alias("_from"), F.max("event_time").alias("_to"),
        F.count(F.lit(1)).alias("readings"), F.max("congestion_level").alias("peak_congestion"),
    )
    along = Window.partitionBy("route_id").orderBy("_cell")
    previous = F.lag("_to").over(along)
    cells = cells.withColumn("_starts", F.when(previous.isNull() | _later_than(F.col("_from"), previous, gap_ms), F.col("_from")))
    cells = cells.withColumn("start_time", F.last("_starts", ignorenulls=True).over(along)).checkpoint()
    episodes = cells.groupBy("route_id", "start_time").agg(
        F.max("_to").alias("end_time"), F.sum("readings").alias("readings"), F.max("peak_congestion").alias("peak_congestion"))

    # Only the first and the last cell of an episode can hold truck events outside it.
    spans = cells.join(episodes.select("route_id", "start_time", "end_time"), ["route_id", "start_time"]).select(
        "route_id", "_cell", "start_time", "end_time")
    caught = trucks.select("route_id", cell, "event_time", "truck_id", "speed", "event_type").join(spans, ["route_id", "_cell"])
    caught = caught.where("event_time between start_time and end_time").groupBy("route_id", "start_time", "truck_id").agg(
        F.count(F.lit(1)).alias("events"), F.sum(F.col("speed").cast("bigint")).alias("speeds"),
        F.sum(violation(F.col("event_type"), settings.normal)).alias("violations"),
    ).groupBy("route_id", "start_time").agg(
        F.sum("events").alias("truck_events"), F.count(F.lit(1)).alias("trucks"),
        F.sum("violations").cast("bigint").alias("violations"), (F.sum("speeds") / F.sum("events")).alias("mean_speed"),
    )
    none = F.lit(0).cast("bigint")
    return episodes.join(caught, ["route_id", "start_time"], "left").select(
        "route_id", "start_time", "end_time", "readings", "peak_congestion",
        *[F.coalesce(c, none).alias(c) for c in ("truck_events", "trucks", "violations")], "mean_speed",
    )
