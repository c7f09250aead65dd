"""Nearest-in-time matching of truck events to traffic readings.

Spark has no nearest-neighbour join, and an equi-join on (window, route)
followed by a minimum would form every truck-by-reading pair of a group.
``match_readings`` forms no pairs and moves the truck rows through a single
exchange and a single sort:

1. readings collapse to one per (keys, event_time): the first arrival for a
   nearest match, the last for a backward (as-of) match. On this small table
   each reading learns from which time on it is the best match. For a nearest
   match that is the middle between it and the reading before it, where a tie
   goes to the earlier arrival; for a backward match it is its own time. A
   reading is then only its keys, that time and what is asked of it, and is
   copied to every salt bucket;
2. truck rows get a salt, a hash of the record position, and are unioned with
   the readings; one window partitioned by (keys, salt) and ordered by time
   (readings ahead of trucks at equal times) carries the latest reading forward
   with a running ``last(ignorenulls)``. Running frames are linear, and the salt
   spreads a hot (window, route) group over several tasks;
3. replayed copies of a truck record follow each other in that order, so a row
   with the position of the row before it is dropped in passing.

Time-unbounded matches (any window, as-of) add a band of the maximum gap to
the key and copy each reading into the neighbouring bands it can serve, so no
group spans more than a few bands of time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulstream.functions.timecols import epoch_ms, floor_div
from haulstream.operators.windows import assign_window
from haulstream.schemas import ARRIVAL_ORDER, RECORD_KEY
from haulstream.settings import DEFAULT, JobSettings

# Truck rows and readings for one task to sort in memory; truck rows are wide.
JOINED_TASK_ROWS = 250_000


def _salt(position: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*position), F.lit(buckets)).cast("int")


def match_readings(
    trucks: DataFrame,
    readings: DataFrame,
    keys: list[str],
    payload: list[str],
    time_col: str = "event_time",
    direction: str = "nearest",
    max_gap: int | None = None,
    keep_unmatched: bool = False,
    salt_buckets: int = DEFAULT.join_salt_buckets,
    distinct_trucks: bool = False,
    arrival: list[str] = ARRIVAL_ORDER,
    position: list[str] = RECORD_KEY,
    wanted: list[str] | None = None,
    truck_count: int = 0,
) -> DataFrame:
    """Attach to every truck row the best reading sharing ``keys``.

    ``arrival`` names the readings' columns that give their order of arrival,
    ``position`` the columns that tell truck rows apart.

    ``direction="nearest"``: smallest |reading.time - truck.time|, ties to the
    earliest arrival. ``direction="backward"``: latest reading at or before the
    truck's time, ties to the latest arrival. ``max_gap`` bounds the distance
    and, when set, bands time so groups stay small. Adds ``_match``, a struct
    (time, *arrival, *payload) or null; ``wanted`` names the fields that are
    needed of it, so that no others are moved.
    Unmatched trucks are dropped unless ``keep_unmatched``. With
    ``distinct_trucks``, replayed copies of a truck record (identical rows)
    are removed on the way. ``truck_count``, if known, is about how many truck
    rows there are; many are shared by so many tasks that each can sort its rows in memory.
    """
    if direction not in ("nearest", "backward"):
        raise ValueError(direction)
    nearest = direction == "nearest"
    group_keys = list(keys)
    truck_rows = trucks
    reading_rows = readings
    if max_gap is not None:
        group_keys = group_keys + ["_band"]
        own = floor_div(F.col(time_col), max_gap)
        truck_rows = trucks.withColumn("_band", own)
        # A reading serves trucks up to max_gap away: the bands it can reach.
        reach = F.array(own - 1, own, own + 1) if nearest else F.array(own, own + 1)
        reading_rows = readings.withColumn("_band", F.explode(reach))

    time, order = F.col(time_col), F.struct(*arrival)
    in_time = Window.partitionBy(*group_keys).orderBy(time.asc(), *[F.asc(c) if nearest else F.desc(c) for c in arrival])
    per_time = reading_rows.withColumn("_same", F.lag(time).over(in_time).eqNullSafe(time)).where(~F.col("_same"))
    since = time
    if nearest:
        per_time = per_time.withColumn("_before", F.lag(F.struct(time.alias("time"), order.alias("order"))).over(in_time))
        since = _best_from(time, order, F.col("_before.time"), F.col("_before.order"))
    fields = {"time": time, **{c: F.col(c) for c in [*arrival, *payload]}}
    reading = F.struct(*[fields[c].alias(c) for c in (fields if wanted is None else wanted)])
    reading_side = per_time.select(*group_keys, since.alias("_at"), F.lit(0).alias("_kind"), reading.alias("_match")).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    rest = [c for c in trucks.columns if c not in (*keys, time_col)]
    truck_side = truck_rows.select(*group_keys, time.alias("_at"), F.lit(1).alias("_kind"), F.struct(*rest).alias("_truck"),
                                   _salt(position, salt_buckets).alias("_salt"))
    both = truck_side.unionByName(reading_side, allowMissingColumns=True)
    if 2 * truck_count > JOINED_TASK_ROWS:
        # Left to itself, Spark merges partitions by their compressed size, until their rows no longer fit in memory.
        tasks = max(trucks.sparkSession.sparkContext.defaultParallelism, -(-2 * truck_count // JOINED_TASK_ROWS))
        both = both.repartition(tasks, *group_keys, "_salt")

    place = [F.col(f"_truck.{c}") if c in rest else F.col(c) for c in position]
    running = Window.partitionBy(*group_keys, "_salt").orderBy("_at", "_kind", *place)
    latest = F.last("_match", ignorenulls=True).over(running.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    scanned = both.withColumn("_latest", latest)
    if distinct_trucks:
        scanned = scanned.withColumn("_copy", F.lag(F.struct("_kind", *place)).over(running).eqNullSafe(F.struct("_kind", *place)))
        scanned = scanned.where(~F.col("_copy"))
    found = F.col("_latest")
    if max_gap is not None:
        # Times too far apart for BIGINT give null, which is no match.
        found = F.when(F.try_subtract(F.col("_at"), found["time"]).between(-max_gap, max_gap), found)
    held = {c: F.col("_at") if c == time_col else F.col(f"_truck.{c}") if c in rest else F.col(c) for c in trucks.columns}
    out = scanned.where("_kind = 1").select(*[value.alias(c) for c, value in held.items()], found.alias("_match"))
    return out if keep_unmatched else out.where(F.col("_match").isNotNull())


def _best_from(time: Column, order: Column, time_before: Column, order_before: Column) -> Column:
    """The first time that is nearer to a reading than to the one before it; ties go to the smaller order."""
    # Both times are whole numbers of any size, so their sum isn't taken.
    apart = time.bitwiseXOR(time_before)
    middle = time.bitwiseAND(time_before) + F.shiftright(apart, 1)
    tie_won = (apart.bitwiseAND(F.lit(1)) == 0) & (order < order_before)
    return F.when(time_before.isNull(), F.lit(-(1 << 63))).otherwise(middle + F.when(tie_won, 0).otherwise(1))


def nearest_traffic_join(
    trucks: DataFrame, traffic: DataFrame, settings: JobSettings = DEFAULT, window_col: str = "win",
    distinct_trucks: bool = False, truck_count: int = 0, keep_unmatched: bool = False,
) -> DataFrame:
    """Each truck row with the congestion of the closest reading on its route and window.

    Inputs carry ``window_col`` (see ``assign_window``). Trucks without a
    reading on their route in their window are dropped, or have no congestion with
    ``keep_unmatched``. ``distinct_trucks`` removes replayed copies of truck records inside
    the join's partitioning; see ``match_readings`` for ``truck_count``.
    """
    matched = match_readings(trucks, traffic, [window_col, "route_id"], ["congestion_level"],
                             salt_buckets=settings.join_salt_buckets, distinct_trucks=distinct_trucks,
                             truck_count=truck_count, keep_unmatched=keep_unmatched,
                             wanted=["congestion_level"])
    return matched.withColumn("congestion_level", F.col("_match.congestion_level")).drop("_match")


def nearest_landed_join(trucks: DataFrame, readings: DataFrame, settings: JobSettings = DEFAULT,
                        window_time: str = "landed_ms") -> DataFrame:
    """The nearest-reading join over decoded landed lines, within windows of ``window_time``.

    That is ``landed_ms``, or ``event_time`` for windows that don't depend on when files
    landed. Ties go to the first line by landing, file name and number, then to the
    smaller congestion. Adds ``win`` and ``congestion_level``.
    """
    def windowed(lines: DataFrame) -> DataFrame:
        return assign_window(lines.withColumn("landed_ms", epoch_ms(F.col("landed_ts"))), settings.window_ms, window_time)

    place = ["file_name", "line_no"]
    matched = match_readings(windowed(trucks), windowed(readings), ["win", "route_id"], [], salt_buckets=settings.join_salt_buckets,
                             arrival=["landed_ts", *place, "congestion_level"], position=place, wanted=["congestion_level"])
    return matched.withColumn("congestion_level", F.col("_match.congestion_level")).drop("_match")


def pooled_matches(trucks: DataFrame, traffic: DataFrame, settings: JobSettings = DEFAULT,
                   distinct_trucks: bool = False) -> DataFrame:
    """Each truck row once, with the congestion of the closest reading on any route of its window."""
    matched = match_readings(trucks, traffic, ["win"], ["congestion_level"],
                             salt_buckets=settings.join_salt_buckets, distinct_trucks=distinct_trucks,
                             wanted=["congestion_level"])
    return matched.withColumn("congestion_level", F.col("_match.congestion_level")).drop("_match")


def shared_routes(trucks: DataFrame, traffic: DataFrame) -> DataFrame:
    """``win, emit_route``: the routes present on both sides of each window.

    Per window at most one row per route id: small, and grows with routes, not rows.
    """
    both = trucks.select("win", "route_id").distinct().intersect(traffic.select("win", "route_id").distinct())
    return both.withColumnRenamed("route_id", "emit_route")


def nearest_traffic_join_pooled(trucks: DataFrame, traffic: DataFrame, settings: JobSettings = DEFAULT,
                                distinct_trucks: bool = False) -> DataFrame:
    """The pooled join: closest reading on any route of the window,
    each truck row repeated once per route present on both sides of the window.
    """
    return pooled_matches(trucks, traffic, settings, distinct_trucks).join(shared_routes(trucks, traffic), ["win"], "inner")


def trucks_with_traffic(trucks: DataFrame, traffic: DataFrame) -> DataFrame:
    """Truck rows whose route has a reading in the same window (semi join)."""
    return trucks.join(traffic.select("win", "route_id").distinct(), ["win", "route_id"], "left_semi")


def trucks_without_traffic(trucks: DataFrame, traffic: DataFrame) -> DataFrame:
    """Truck rows the join drops: no reading on their route in their window (anti join)."""
    return trucks.join(traffic.select("win", "route_id").distinct(), ["win", "route_id"], "left_anti")


def cogroup_by_route(trucks: DataFrame, traffic: DataFrame) -> DataFrame:
    """Per (win, route_id): both sides' rows as arrays in arrival order; an empty side is [].

    The arrays are the requested output, so each group is one row; lists are
    built with partial aggregation, and sorting uses the arrival fields that
    lead each struct.
    """
    truck_items = trucks.groupBy("win", "route_id").agg(
        F.sort_array(F.collect_list(F.struct(*ARRIVAL_ORDER, "event_time", "driver_id"))).alias("_t")
    )
    reading_items = traffic.groupBy("win", "route_id").agg(
        F.sort_array(F.collect_list(F.struct(*ARRIVAL_ORDER, "event_time", "congestion_level"))).alias("_r")
    )
    grouped = truck_items.join(reading_items, ["win", "route_id"], "full_outer")
    t_fields = "x -> named_struct('topic_partition', x.topic_partition, 'record_offset', x.record_offset, 'event_time', x.event_time, 'driver_id', x.driver_id)"
    r_fields = "x -> named_struct('topic_partition', x.topic_partition, 'record_offset', x.record_offset, 'event_time', x.event_time, 'congestion_level', x.congestion_level)"
    empty_t = "CAST(array() AS ARRAY<STRUCT<topic_partition: INT, record_offset: BIGINT, event_time: BIGINT, driver_id: INT>>)"
    empty_r = "CAST(array() AS ARRAY<STRUCT<topic_partition: INT, record_offset: BIGINT, event_time: BIGINT, congestion_level: INT>>)"
    return grouped.select(
        "win",
        "route_id",
        F.coalesce(F.expr(f"transform(_t, {t_fields})"), F.expr(empty_t)).alias("trucks"),
        F.coalesce(F.expr(f"transform(_r, {r_fields})"), F.expr(empty_r)).alias("readings"),
    )
