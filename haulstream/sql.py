"""DuckDB SQL stating what the batch jobs return, over the raw tables as views.

Each constant is a complete query over the views ``truck_feed``,
``traffic_feed`` and ``packet_drops``. They are deliberately naive (the
nearest join, for example, forms every truck-by-reading pair of a window and
route) and serve as an independent statement of each job's result in tests.
"""

from __future__ import annotations

from haulstream.schemas import TRAFFIC_FIELDS, TRUCK_FIELDS

_DUCK_TYPES = {"int": "INTEGER", "bigint": "BIGINT", "double": "DOUBLE", "string": "VARCHAR"}


def _accepts(fields: list[tuple[str, str]], parts: str = "p") -> str:
    """Boolean SQL: the split line ``parts`` decodes by the strict rules."""
    checks = [f"len({parts}) = {len(fields)}", f"NOT list_contains({parts}, '')"]
    for i, (_, kind) in enumerate(fields, start=1):
        token = f"{parts}[{i}]"
        if kind in ("int", "bigint"):
            checks.append(f"regexp_full_match({token}, '-?[0-9]+') AND TRY_CAST({token} AS {_DUCK_TYPES[kind]}) IS NOT NULL")
        elif kind == "double":
            checks.append(f"regexp_full_match({token}, '-?[0-9]+(\\.[0-9]+)?')")
    return " AND ".join(checks)


def _typed(fields: list[tuple[str, str]]) -> str:
    """The fields of the split line ``p``, cast to their types."""
    return ", ".join(
        f"p[{i}] AS {name}" if kind == "string" else f"CAST(p[{i}] AS {_DUCK_TYPES[kind]}) AS {name}"
        for i, (name, kind) in enumerate(fields, start=1))


def _decode(table: str, fields: list[tuple[str, str]]) -> str:
    """Accepted records of a topic table, decoded by the strict line rules."""
    return f"""SELECT topic_partition, record_offset, arrival_ms, {_typed(fields)}
FROM (SELECT topic_partition, record_offset, epoch_ms(arrival_ts) AS arrival_ms, value,
             string_split(value, '|') AS p
      FROM (SELECT DISTINCT ON (topic_partition, record_offset) * FROM {table}))
WHERE value IS NOT NULL AND {_accepts(fields)}"""


def _failure(fields: list[tuple[str, str]], value: str = "value") -> str:
    """The first check that the text ``value``, split into ``p``, fails; null if it decodes."""
    numeric = []
    for i, (_, kind) in enumerate(fields, start=1):
        token = f"p[{i}]"
        if kind in ("int", "bigint"):
            numeric.append(f"(regexp_full_match({token}, '-?[0-9]+') AND TRY_CAST({token} AS {_DUCK_TYPES[kind]}) IS NOT NULL)")
        elif kind == "double":
            numeric.append(f"regexp_full_match({token}, '-?[0-9]+(\\.[0-9]+)?')")
    return f"""CASE WHEN {value} IS NULL THEN 'null_value'
            WHEN len(p) <> {len(fields)} THEN 'field_count'
            WHEN list_contains(p, '') THEN 'empty_field'
            WHEN NOT ({' AND '.join(numeric)}) THEN 'bad_number' END"""


def _reason(table: str, fields: list[tuple[str, str]]) -> str:
    return f"""SELECT topic_partition, record_offset, arrival_ts, value, {_failure(fields)} AS reason
FROM (SELECT *, string_split(value, '|') AS p
      FROM (SELECT DISTINCT ON (topic_partition, record_offset) * FROM {table}))"""


TRUCKS = _decode("truck_feed", TRUCK_FIELDS)
TRAFFIC = _decode("traffic_feed", TRAFFIC_FIELDS)

_BASE = f"""trucks AS ({TRUCKS}),
traffic AS ({TRAFFIC}),
tw AS (SELECT *, arrival_ms // 20000 AS win FROM trucks),
rw AS (SELECT *, arrival_ms // 20000 AS win FROM traffic),
joined AS (
  SELECT t.*, r.congestion_level
  FROM tw t JOIN rw r ON t.win = r.win AND t.route_id = r.route_id
  QUALIFY row_number() OVER (PARTITION BY t.topic_partition, t.record_offset
          ORDER BY abs(r.event_time - t.event_time), r.arrival_ms, r.topic_partition, r.record_offset) = 1)"""

_JOINED_COLS = ("win, topic_partition, record_offset, event_time, truck_id, driver_id, driver_name, route_id, "
                "route_name, latitude, longitude, speed, event_type, foggy, rainy, windy, congestion_level")

_STATS = ("CAST(sum(speed) // count(*) AS INTEGER) AS average_speed, CAST(sum(foggy) AS BIGINT) AS total_fog, "
          "CAST(sum(rainy) AS BIGINT) AS total_rain, CAST(sum(windy) AS BIGINT) AS total_wind, "
          "CAST(count(*) FILTER (WHERE event_type IS DISTINCT FROM 'Normal') AS BIGINT) AS total_violations")


def _q(body: str) -> str:
    return f"WITH {_BASE}\n{body}"


TRUCK_FEED_INGEST_SQL = TRUCKS
TRAFFIC_FEED_INGEST_SQL = TRAFFIC

FEED_LINE_REJECTS_SQL = f"""
SELECT 'truck_feed' AS source, topic_partition, record_offset, reason, value
FROM ({_reason('truck_feed', TRUCK_FIELDS)}) WHERE reason IS NOT NULL
UNION ALL
SELECT 'traffic_feed', topic_partition, record_offset, reason, value
FROM ({_reason('traffic_feed', TRAFFIC_FIELDS)}) WHERE reason IS NOT NULL"""

NEAREST_TRAFFIC_JOIN_SQL = _q(f"SELECT {_JOINED_COLS} FROM joined")

TRUCKS_WITH_TRAFFIC_SQL = _q("""SELECT win, topic_partition, record_offset, route_id, driver_id, event_time FROM tw t
WHERE EXISTS (SELECT 1 FROM rw r WHERE r.win = t.win AND r.route_id = t.route_id)""")

TRUCKS_WITHOUT_TRAFFIC_SQL = _q("""SELECT win, topic_partition, record_offset, route_id, driver_id, event_time FROM tw t
WHERE NOT EXISTS (SELECT 1 FROM rw r WHERE r.win = t.win AND r.route_id = t.route_id)""")

_POOLED = """
, shared AS (SELECT win, route_id AS emit_route FROM tw INTERSECT SELECT win, route_id FROM rw),
nearest AS (
  SELECT t.*, r.congestion_level FROM tw t JOIN rw r ON t.win = r.win
  QUALIFY row_number() OVER (PARTITION BY t.topic_partition, t.record_offset
          ORDER BY abs(r.event_time - t.event_time), r.arrival_ms, r.topic_partition, r.record_offset) = 1),
pooled AS (SELECT n.*, s.emit_route FROM nearest n JOIN shared s USING (win))"""

NEAREST_TRAFFIC_JOIN_POOLED_SQL = _q(_POOLED + """
SELECT win, emit_route, topic_partition, record_offset, event_time, truck_id, driver_id, driver_name, route_id,
       route_name, latitude, longitude, speed, event_type, foggy, rainy, windy, congestion_level
FROM pooled""")

DRIVER_STATS_SQL = _q(f"SELECT driver_id, {_STATS} FROM joined GROUP BY driver_id")

DRIVER_ROUTE_STATS_SQL = _q(f"""SELECT driver_id, route_id, count(*) AS events, {_STATS}
FROM joined GROUP BY driver_id, route_id""")

DRIVER_WINDOW_STATS_SQL = _q(f"""SELECT win, driver_id, count(*) AS events, {_STATS}
FROM joined GROUP BY win, driver_id""")

SLIDING_DRIVER_STATS_SQL = _q(f"""
, numbered AS (SELECT *, row_number() OVER (ORDER BY win, route_id, arrival_ms, topic_partition, record_offset) AS n
               FROM joined)
SELECT a.n AS trigger_n, m.driver_id, {_STATS.replace('sum(', 'sum(m.').replace('event_type', 'm.event_type')}
FROM numbered a JOIN numbered m ON m.n BETWEEN a.n - 9 AND a.n
GROUP BY a.n, m.driver_id""")

SLIDING_COUNT_FRAMES_SQL = _q("""
, numbered AS (SELECT *, row_number() OVER (ORDER BY win, route_id, arrival_ms, topic_partition, record_offset) AS n
               FROM joined)
SELECT a.n AS trigger_n, m.n AS member_n, m.topic_partition, m.record_offset
FROM numbered a JOIN numbered m ON m.n BETWEEN a.n - 9 AND a.n""")

PER_DRIVER_ROLLING_STATS_SQL = _q("""
SELECT topic_partition, record_offset, driver_id,
       CAST(count(*) OVER w AS INTEGER) AS events,
       CAST(sum(speed) OVER w // count(*) OVER w AS INTEGER) AS average_speed,
       CAST(sum(foggy) OVER w AS BIGINT) AS total_fog, CAST(sum(rainy) OVER w AS BIGINT) AS total_rain,
       CAST(sum(windy) OVER w AS BIGINT) AS total_wind,
       CAST(sum(CASE WHEN event_type IS DISTINCT FROM 'Normal' THEN 1 ELSE 0 END) OVER w AS BIGINT)
         AS total_violations
FROM joined
WINDOW w AS (PARTITION BY driver_id ORDER BY win, route_id, arrival_ms, topic_partition, record_offset
             ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)""")

FLAG_VIOLATIONS_SQL = f"""SELECT topic_partition, record_offset, driver_id, event_type,
       CASE WHEN event_type IS NOT DISTINCT FROM 'Normal' THEN 0 ELSE 1 END AS violation
FROM ({TRUCKS})"""

TAG_FEED_RECORDS_SQL = """
SELECT 'EnrichedTruckData' AS data_type, value AS data, topic_partition, record_offset, epoch_ms(arrival_ts) AS arrival_ms
FROM truck_feed
UNION ALL
SELECT 'TrafficData', value, topic_partition, record_offset, epoch_ms(arrival_ts) FROM traffic_feed"""

UNION_TAGGED_STREAMS_SQL = """
SELECT 'truck_feed' AS source, 'EnrichedTruckData' AS data_type, value AS data FROM truck_feed
UNION ALL SELECT 'traffic_feed', 'TrafficData', value FROM traffic_feed
UNION ALL SELECT 'packet_drops', data_type, data FROM packet_drops"""

SPLIT_DROPS_BY_TYPE_SQL = """
SELECT file_name, line_no, landed_ts,
       CASE WHEN data_type = 'EnrichedTruckData' THEN 'truck' WHEN data_type = 'TrafficData' THEN 'traffic'
            ELSE 'rejected' END AS branch, data
FROM packet_drops"""

TUMBLING_WINDOW_ASSIGN_SQL = _q("""
SELECT 'truck' AS source, topic_partition, record_offset, arrival_ms, win,
       make_timestamp(win * 20000 * 1000) AS window_start, make_timestamp((win + 1) * 20000 * 1000) AS window_end
FROM tw
UNION ALL
SELECT 'traffic', topic_partition, record_offset, arrival_ms, win,
       make_timestamp(win * 20000 * 1000), make_timestamp((win + 1) * 20000 * 1000)
FROM rw""")

MATCH_RATE_BY_ROUTE_SQL = _q("""
SELECT route_id, CAST(make_timestamp(arrival_ms * 1000) AS DATE) AS day, count(*) AS truck_rows,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM rw r WHERE r.win = t.win AND r.route_id = t.route_id))
         AS matched_rows,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM rw r WHERE r.win = t.win AND r.route_id = t.route_id))
         / count(*) AS match_rate
FROM tw t GROUP BY ALL""")

ROUTE_CONGESTION_WINDOWS_SQL = _q("""
SELECT win, route_id, make_timestamp(win * 20000 * 1000) AS window_start, count(*) AS readings,
       min(congestion_level) AS min_congestion, max(congestion_level) AS max_congestion,
       avg(congestion_level) AS avg_congestion
FROM rw GROUP BY win, route_id""")

WEATHER_EXPOSURE_BY_ROUTE_SQL = f"""
SELECT route_id, CAST(make_timestamp(event_time * 1000) AS DATE) AS day, count(*) AS events,
       CAST(sum(foggy) AS BIGINT) AS fog, CAST(sum(rainy) AS BIGINT) AS rain, CAST(sum(windy) AS BIGINT) AS wind,
       count(*) FILTER (WHERE foggy <> 0 OR rainy <> 0 OR windy <> 0) AS any_weather
FROM ({TRUCKS}) GROUP BY ALL"""

VIOLATION_RATE_BY_WEATHER_SQL = f"""
SELECT foggy, rainy, windy, count(*) AS events,
       count(*) FILTER (WHERE event_type IS DISTINCT FROM 'Normal') AS violations,
       count(*) FILTER (WHERE event_type IS DISTINCT FROM 'Normal') / count(*) AS violation_rate
FROM ({TRUCKS}) GROUP BY ALL"""

CONGESTION_BAND_PROFILE_SQL = _q("""
SELECT CAST(floor(congestion_level / 10) * 10 AS INTEGER) AS band_start, count(*) AS events,
       avg(speed) AS mean_speed, count(*) FILTER (WHERE event_type IS DISTINCT FROM 'Normal') AS violations,
       count(*) FILTER (WHERE event_type IS DISTINCT FROM 'Normal') / count(*) AS violation_rate
FROM joined GROUP BY 1""")

DRIVER_DAILY_SUMMARY_SQL = f"""
SELECT driver_id, CAST(make_timestamp(event_time * 1000) AS DATE) AS day, count(*) AS events,
       count(DISTINCT truck_id) AS trucks, count(DISTINCT route_id) AS routes, avg(speed) AS mean_speed,
       max(speed) AS max_speed, count(*) FILTER (WHERE event_type IS DISTINCT FROM 'Normal') AS violations,
       CAST(sum(foggy) AS BIGINT) AS fog_events, CAST(sum(rainy) AS BIGINT) AS rain_events,
       CAST(sum(windy) AS BIGINT) AS wind_events
FROM ({TRUCKS}) GROUP BY ALL"""

DRIVER_HOURLY_STATS_SQL = _q("""
SELECT driver_id, make_timestamp((event_time // 3600000) * 3600000 * 1000) AS hour_start, count(*) AS events,
       CAST(sum(speed) // count(*) AS INTEGER) AS average_speed,
       count(*) FILTER (WHERE event_type IS DISTINCT FROM 'Normal') AS total_violations,
       avg(congestion_level) AS avg_congestion
FROM joined GROUP BY ALL""")

TOP_VIOLATING_DRIVERS_DAILY_SQL = f"""
SELECT day, CAST(rank AS INTEGER) AS rank, driver_id, violations, events FROM (
  SELECT day, driver_id, violations, events,
         row_number() OVER (PARTITION BY day ORDER BY violations DESC, driver_id) AS rank
  FROM (SELECT CAST(make_timestamp(event_time * 1000) AS DATE) AS day, driver_id,
               count(*) FILTER (WHERE event_type IS DISTINCT FROM 'Normal') AS violations, count(*) AS events
        FROM ({TRUCKS}) GROUP BY ALL) WHERE violations > 0)
WHERE rank <= 10"""

CONGESTED_SPEEDING_EVENTS_SQL = _q("""
SELECT topic_partition, record_offset, event_time, driver_id, route_id, speed, congestion_level, event_type
FROM joined WHERE speed >= 75 AND congestion_level >= 60""")

ROUTE_LOAD_SKEW_SQL = _q("""
SELECT win, sum(n) AS truck_rows, count(*) AS routes, arg_min(route_id, (-n, route_id)) AS top_route,
       max(n) AS top_rows
FROM (SELECT win, route_id, count(*) AS n FROM tw GROUP BY ALL) GROUP BY win""")

REPLAYED_RECORD_REPORT_SQL = """
SELECT source, topic_partition, sum(c) AS rows, count(*) AS distinct_records, sum(c) - count(*) AS replayed_copies,
       count(*) FILTER (WHERE c > 1) AS replayed_records
FROM (SELECT 'truck_feed' AS source, topic_partition, record_offset, count(*) AS c FROM truck_feed GROUP BY ALL
      UNION ALL
      SELECT 'traffic_feed', topic_partition, record_offset, count(*) FROM traffic_feed GROUP BY ALL)
GROUP BY ALL"""

OFFSET_GAP_REPORT_SQL = """
SELECT source, topic_partition, min(record_offset) AS min_offset, max(record_offset) AS max_offset,
       count(DISTINCT record_offset) AS distinct_offsets,
       max(record_offset) - min(record_offset) + 1 - count(DISTINCT record_offset) AS missing_offsets
FROM (SELECT 'truck_feed' AS source, topic_partition, record_offset FROM truck_feed
      UNION ALL SELECT 'traffic_feed', topic_partition, record_offset FROM traffic_feed)
GROUP BY ALL"""

DROP_FILE_RELANDING_REPORT_SQL = """
SELECT file_name, count(DISTINCT landed_ts) AS landings, count(DISTINCT line_no) AS lines, count(*) AS rows,
       min(landed_ts) AS first_landed_ts, max(landed_ts) AS last_landed_ts
FROM packet_drops GROUP BY file_name"""

_LAGS = f"""SELECT 'truck' AS source, topic_partition, record_offset, route_id, event_time, arrival_ms,
       arrival_ms - event_time AS lag_ms FROM ({TRUCKS})
UNION ALL
SELECT 'traffic', topic_partition, record_offset, route_id, event_time, arrival_ms, arrival_ms - event_time
FROM ({TRAFFIC})"""

LATE_RECORD_REPORT_SQL = f"SELECT * FROM ({_LAGS}) WHERE lag_ms > 300000"

ARRIVAL_LAG_REPORT_SQL = f"""
SELECT source, make_timestamp((arrival_ms // 3600000) * 3600000 * 1000) AS hour_start, count(*) AS records,
       count(*) FILTER (WHERE lag_ms > 300000) AS late_records, count(*) FILTER (WHERE lag_ms < 0) AS early_records,
       max(lag_ms) AS max_lag_ms
FROM ({_LAGS}) GROUP BY ALL"""

PRODUCER_RETRY_REPORT_SQL = f"""
SELECT 'truck' AS source, topic_partition, record_offset, first_partition, first_offset FROM (
  SELECT topic_partition, record_offset,
         first_value(topic_partition) OVER g AS first_partition, first_value(record_offset) OVER g AS first_offset,
         row_number() OVER g AS k
  FROM ({TRUCKS})
  WINDOW g AS (PARTITION BY {', '.join(n for n, _ in TRUCK_FIELDS)}
               ORDER BY arrival_ms, topic_partition, record_offset))
WHERE k > 1
UNION ALL
SELECT 'traffic', topic_partition, record_offset, first_partition, first_offset FROM (
  SELECT topic_partition, record_offset,
         first_value(topic_partition) OVER g AS first_partition, first_value(record_offset) OVER g AS first_offset,
         row_number() OVER g AS k
  FROM ({TRAFFIC})
  WINDOW g AS (PARTITION BY event_time, route_id, congestion_level ORDER BY arrival_ms, topic_partition, record_offset))
WHERE k > 1"""

DRIVER_NAME_VARIANTS_SQL = f"""
SELECT driver_id, count(*) AS names, sum(n) AS events, arg_min(driver_name, (-n, driver_name)) AS top_name,
       max(n) / sum(n) AS top_share
FROM (SELECT driver_id, driver_name, count(*) AS n FROM ({TRUCKS}) GROUP BY ALL)
GROUP BY driver_id HAVING count(*) >= 2"""

ROUTE_NAME_VARIANTS_SQL = f"""
SELECT route_id, count(*) AS names, sum(n) AS events, arg_min(route_name, (-n, route_name)) AS top_name,
       sum(n) - max(n) AS other_rows
FROM (SELECT route_id, route_name, count(*) AS n FROM ({TRUCKS}) GROUP BY ALL)
GROUP BY route_id HAVING count(*) >= 2"""

TRUCK_DRIVER_HANDOVERS_SQL = f"""
SELECT truck_id, topic_partition, record_offset, event_time, from_driver, driver_id AS to_driver FROM (
  SELECT *, lag(driver_id) OVER (PARTITION BY truck_id ORDER BY event_time, arrival_ms, topic_partition,
                                 record_offset) AS from_driver,
         row_number() OVER (PARTITION BY truck_id ORDER BY event_time, arrival_ms, topic_partition,
                            record_offset) AS k
  FROM ({TRUCKS}))
WHERE k > 1 AND from_driver IS DISTINCT FROM driver_id"""

LATEST_TRUCK_POSITION_SQL = f"""
SELECT truck_id, event_time, driver_id, route_id, latitude, longitude, speed, event_type FROM ({TRUCKS})
QUALIFY row_number() OVER (PARTITION BY truck_id ORDER BY event_time DESC, arrival_ms DESC,
                           topic_partition DESC, record_offset DESC) = 1"""

EVENT_TIME_WINDOW_JOIN_SQL = f"""
WITH t AS (SELECT *, event_time // 20000 AS ewin FROM ({TRUCKS})),
     r AS (SELECT *, event_time // 20000 AS ewin FROM ({TRAFFIC}))
SELECT t.ewin, t.topic_partition, t.record_offset, t.event_time, t.truck_id, t.driver_id, t.route_id, t.speed,
       t.event_type, r.congestion_level
FROM t JOIN r ON t.ewin = r.ewin AND t.route_id = r.route_id
QUALIFY row_number() OVER (PARTITION BY t.topic_partition, t.record_offset
        ORDER BY abs(r.event_time - t.event_time), r.arrival_ms, r.topic_partition, r.record_offset) = 1"""

NEAREST_READING_ANY_WINDOW_SQL = f"""
WITH t AS ({TRUCKS}), r AS ({TRAFFIC}),
m AS (SELECT t.topic_partition, t.record_offset, r.congestion_level, abs(r.event_time - t.event_time) AS gap_ms
      FROM t JOIN r ON t.route_id = r.route_id AND abs(r.event_time - t.event_time) <= 60000
      QUALIFY row_number() OVER (PARTITION BY t.topic_partition, t.record_offset
              ORDER BY abs(r.event_time - t.event_time), r.arrival_ms, r.topic_partition, r.record_offset) = 1)
SELECT t.topic_partition, t.record_offset, t.route_id, t.event_time, m.congestion_level, m.gap_ms
FROM t LEFT JOIN m USING (topic_partition, record_offset)"""

ASOF_TRAFFIC_JOIN_SQL = f"""
WITH t AS ({TRUCKS}), r AS ({TRAFFIC}),
m AS (SELECT t.topic_partition, t.record_offset, r.event_time AS reading_time, r.congestion_level
      FROM t JOIN r ON t.route_id = r.route_id AND r.event_time BETWEEN t.event_time - 600000 AND t.event_time
      QUALIFY row_number() OVER (PARTITION BY t.topic_partition, t.record_offset
              ORDER BY r.event_time DESC, r.arrival_ms DESC, r.topic_partition DESC, r.record_offset DESC) = 1)
SELECT t.topic_partition, t.record_offset, t.route_id, t.event_time, m.reading_time, m.congestion_level
FROM t LEFT JOIN m USING (topic_partition, record_offset)"""

JOIN_MODE_DIVERGENCE_SQL = _q("""
, shared AS (SELECT win, count(*) AS k FROM (SELECT win, route_id FROM tw INTERSECT SELECT win, route_id FROM rw)
             GROUP BY win),
anyroute AS (
  SELECT t.topic_partition, t.record_offset, r.congestion_level AS cp FROM tw t JOIN rw r ON t.win = r.win
  QUALIFY row_number() OVER (PARTITION BY t.topic_partition, t.record_offset
          ORDER BY abs(r.event_time - t.event_time), r.arrival_ms, r.topic_partition, r.record_offset) = 1),
intended AS (SELECT j.win, count(*) AS n,
                    count(*) FILTER (WHERE j.congestion_level IS DISTINCT FROM a.cp) AS differing
             FROM joined j LEFT JOIN anyroute a USING (topic_partition, record_offset) GROUP BY j.win),
per AS (SELECT win, count(*) AS truck_rows FROM tw GROUP BY win)
SELECT p.win, p.truck_rows, CAST(coalesce(s.k, 0) AS BIGINT) AS shared_routes,
       CAST(coalesce(i.n, 0) AS BIGINT) AS intended_rows, p.truck_rows * coalesce(s.k, 0) AS pooled_rows,
       CAST(coalesce(i.differing, 0) AS BIGINT) AS differing
FROM per p LEFT JOIN shared s USING (win) LEFT JOIN intended i USING (win)""")

FEED_DAILY_QUALITY_SQL = f"""
WITH r AS (SELECT 'truck_feed' AS source, CAST(arrival_ts AS DATE) AS day, count(*) AS rows FROM truck_feed GROUP BY ALL
           UNION ALL SELECT 'traffic_feed', CAST(arrival_ts AS DATE), count(*) FROM traffic_feed GROUP BY ALL),
d AS (SELECT 'truck_feed' AS source, x.topic_partition, x.record_offset, x.reason, x.value, f.arrival_ts
      FROM ({_reason('truck_feed', TRUCK_FIELDS)}) x
      JOIN (SELECT DISTINCT ON (topic_partition, record_offset) topic_partition, record_offset, arrival_ts
            FROM truck_feed) f USING (topic_partition, record_offset)
      UNION ALL
      SELECT 'traffic_feed', x.topic_partition, x.record_offset, x.reason, x.value, f.arrival_ts
      FROM ({_reason('traffic_feed', TRAFFIC_FIELDS)}) x
      JOIN (SELECT DISTINCT ON (topic_partition, record_offset) topic_partition, record_offset, arrival_ts
            FROM traffic_feed) f USING (topic_partition, record_offset))
SELECT r.source, r.day, r.rows, count(*) AS records, count(*) FILTER (WHERE d.reason IS NULL) AS accepted,
       count(*) FILTER (WHERE d.reason IS NOT NULL) AS rejected, count(*) FILTER (WHERE d.value IS NULL) AS null_values
FROM r JOIN d ON r.source = d.source AND r.day = CAST(d.arrival_ts AS DATE)
GROUP BY r.source, r.day, r.rows"""

PACKET_DROP_INGEST_SQL = f"""
WITH first AS (SELECT file_name, min(landed_ts) AS landed_ts FROM packet_drops GROUP BY file_name),
lines AS (SELECT DISTINCT ON (d.file_name, d.line_no) d.*
          FROM packet_drops d JOIN first f ON d.file_name = f.file_name AND d.landed_ts = f.landed_ts),
kinds AS (SELECT *, CASE WHEN data_type = 'EnrichedTruckData' THEN 'truck'
                         WHEN data_type = 'TrafficData' THEN 'traffic' END AS kind,
                 string_split(data, '|') AS p FROM lines)
SELECT file_name, line_no, landed_ts, kind,
       coalesce(data IS NOT NULL AND CASE kind WHEN 'truck' THEN {_accepts(TRUCK_FIELDS)}
                                          WHEN 'traffic' THEN {_accepts(TRAFFIC_FIELDS)} END, false) AS accepted
FROM kinds"""

ROUTE_WINDOW_COGROUP_SQL = _q("""
, t AS (SELECT win, route_id,
               list({'topic_partition': topic_partition, 'record_offset': record_offset, 'event_time': event_time,
                     'driver_id': driver_id} ORDER BY arrival_ms, topic_partition, record_offset) AS trucks
        FROM tw GROUP BY ALL),
r AS (SELECT win, route_id,
             list({'topic_partition': topic_partition, 'record_offset': record_offset, 'event_time': event_time,
                   'congestion_level': congestion_level} ORDER BY arrival_ms, topic_partition, record_offset)
               AS readings
      FROM rw GROUP BY ALL)
SELECT win, route_id, coalesce(trucks, []) AS trucks, coalesce(readings, []) AS readings
FROM t FULL OUTER JOIN r USING (win, route_id)""")

SLIDING_DRIVER_STATS_POOLED_SQL = _q(_POOLED + f"""
, numbered AS (SELECT *, row_number() OVER (ORDER BY win, emit_route, arrival_ms, topic_partition, record_offset)
                 AS n FROM pooled)
SELECT a.n AS trigger_n, m.driver_id, {_STATS.replace('sum(', 'sum(m.').replace('event_type', 'm.event_type')}
FROM numbered a JOIN numbered m ON m.n BETWEEN a.n - 9 AND a.n
GROUP BY a.n, m.driver_id""")

DRIVER_STATS_UPSERT_SQL = f"""
SELECT driver_id, trigger_n AS last_trigger_n, average_speed, total_fog, total_rain, total_wind, total_violations
FROM ({SLIDING_DRIVER_STATS_SQL})
QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY trigger_n DESC) = 1"""

_JOINED_LINE = ("concat_ws('|', event_time, truck_id, driver_id, driver_name, route_id, route_name, "
                "CAST(latitude AS VARCHAR), CAST(longitude AS VARCHAR), speed, event_type, foggy, rainy, windy, "
                "congestion_level)")
_STATS_LINE = ("concat_ws('|', driver_id, average_speed, total_fog, total_rain, total_wind, total_violations)")

JOINED_LINES_EXPORT_SQL = _q(f"SELECT {_JOINED_LINE} AS value FROM joined")

DRIVER_STATS_LINES_EXPORT_SQL = f"SELECT {_STATS_LINE} AS value FROM ({SLIDING_DRIVER_STATS_SQL})"

FLEET_JOIN_AND_STATS_BATCH_SQL = f"""
SELECT 'joined' AS output, value FROM ({JOINED_LINES_EXPORT_SQL})
UNION ALL
SELECT 'driverstats', value FROM ({DRIVER_STATS_LINES_EXPORT_SQL})"""

STREAM_VIOLATION_ALERTS_SQL = _q("""
SELECT topic_partition, record_offset, win, driver_id, truck_id, route_id, event_type, speed, congestion_level
FROM joined WHERE event_type IS DISTINCT FROM 'Normal' AND congestion_level >= 60""")

STREAM_ROUTE_CONGESTION_SQL = f"""
SELECT route_id, make_timestamp((arrival_ms // 60000) * 60000 * 1000) AS minute_start, count(*) AS readings,
       avg(congestion_level) AS avg_congestion, max(congestion_level) AS max_congestion
FROM ({TRAFFIC}) GROUP BY ALL"""


_LANDED = f"""first AS (SELECT file_name, min(landed_ts) AS landed_ts FROM packet_drops GROUP BY file_name),
lines AS (SELECT *, string_split(data, '|') AS p
          FROM (SELECT DISTINCT d.* FROM packet_drops d JOIN first f ON d.file_name = f.file_name AND d.landed_ts = f.landed_ts)),
judged AS (SELECT *, CASE data_type WHEN 'EnrichedTruckData' THEN {_failure(TRUCK_FIELDS, "data")}
                                    WHEN 'TrafficData' THEN {_failure(TRAFFIC_FIELDS, "data")}
                                    ELSE 'unknown_tag' END AS reason FROM lines),
landed_trucks AS (SELECT file_name, line_no, landed_ts, epoch_ms(landed_ts) // 20000 AS win, {_typed(TRUCK_FIELDS)}
                  FROM judged WHERE reason IS NULL AND data_type = 'EnrichedTruckData'),
landed_traffic AS (SELECT file_name, line_no, landed_ts, epoch_ms(landed_ts) // 20000 AS win, {_typed(TRAFFIC_FIELDS)}
                   FROM judged WHERE reason IS NULL AND data_type = 'TrafficData')"""

PACKET_DROP_JOIN_SQL = f"""WITH {_LANDED},
t AS (SELECT *, row_number() OVER () AS k FROM landed_trucks)
SELECT t.* EXCLUDE (k, landed_ts), r.congestion_level
FROM t JOIN landed_traffic r ON t.win = r.win AND t.route_id = r.route_id
QUALIFY row_number() OVER (PARTITION BY k ORDER BY abs(r.event_time - t.event_time), r.landed_ts, r.file_name, r.line_no,
                           r.congestion_level) = 1"""

STREAM_PACKET_DROP_INGEST_SQL = f"""WITH {_LANDED}
SELECT written_to, file_name, line_no, landed_ts, event_time, truck_id, driver_id, driver_name, route_id, route_name,
       latitude, longitude, speed, event_type, foggy, rainy, windy, congestion_level, reason, data_type, data
FROM (SELECT 'truck' AS written_to, * FROM landed_trucks UNION ALL BY NAME SELECT 'traffic' AS written_to, * FROM landed_traffic
      UNION ALL BY NAME SELECT 'rejects' AS written_to, file_name, line_no, landed_ts, reason, data_type, data
      FROM judged WHERE reason IS NOT NULL)"""

JOINED_REJECTS_SUMMARY_SQL = _q(f"""
, {_LANDED},
rejects AS (
  SELECT arrival_ts AS seen_at, reason, 'truck' AS feed FROM ({_reason('truck_feed', TRUCK_FIELDS)})
  UNION ALL SELECT arrival_ts, reason, 'traffic' FROM ({_reason('traffic_feed', TRAFFIC_FIELDS)})
  UNION ALL SELECT landed_ts, reason, 'landed' FROM judged),
rates AS (SELECT CAST(make_timestamp(arrival_ms * 1000) AS DATE) AS day,
                 count(*) FILTER (WHERE EXISTS (SELECT 1 FROM rw r WHERE r.win = t.win AND r.route_id = t.route_id))
                   / count(*) AS match_rate FROM tw t GROUP BY ALL)
SELECT c.*, match_rate FROM (
  SELECT CAST(seen_at AS DATE) AS day, reason, count(*) FILTER (WHERE feed = 'truck') AS truck_rejects,
         count(*) FILTER (WHERE feed = 'traffic') AS traffic_rejects, count(*) FILTER (WHERE feed = 'landed') AS landed_rejects
  FROM rejects WHERE reason IS NOT NULL GROUP BY ALL) c LEFT JOIN rates USING (day)""")

DRIVER_EXPECTED_VIOLATIONS_SQL = _q("""
, flagged AS (SELECT *, CAST(event_type IS DISTINCT FROM 'Normal' AS INTEGER) AS bad FROM joined),
rated AS (SELECT driver_id, bad,
                 avg(bad) OVER (PARTITION BY route_id, foggy, rainy, windy, floor(congestion_level / 10)) AS rate FROM flagged)
SELECT driver_id, count(*) AS events, CAST(sum(bad) AS BIGINT) AS violations, sum(rate) AS expected,
       CASE WHEN sum(rate) > 0 THEN sum(bad) / sum(rate) END AS ratio
FROM rated GROUP BY driver_id""")

TRUCK_TRIPS_SQL = f"""
WITH ordered AS (
  SELECT *, lag(route_id) OVER w AS route0, lag(event_time) OVER w AS time0, lag(latitude) OVER w AS lat0, lag(longitude) OVER w AS lon0
  FROM ({TRUCKS}) WINDOW w AS (PARTITION BY truck_id ORDER BY event_time, arrival_ms, topic_partition, record_offset)),
cut AS (SELECT *, CAST(time0 IS NULL OR route0 <> route_id OR event_time - time0 > 3600000 AS INTEGER) AS starts FROM ordered),
trips AS (SELECT *, sum(starts) OVER (PARTITION BY truck_id ORDER BY event_time, arrival_ms, topic_partition, record_offset) AS trip_no
          FROM cut)
SELECT truck_id, CAST(trip_no AS BIGINT) AS trip_no, min(route_id) AS route_id, min(event_time) AS start_time,
       max(event_time) AS end_time, count(*) AS events, count(DISTINCT driver_id) AS drivers,
       count(*) FILTER (WHERE event_type <> 'Normal') AS violations, max(speed) AS max_speed,
       sum(CASE WHEN starts = 1 OR greatest(abs(latitude), abs(lat0)) > 90 OR greatest(abs(longitude), abs(lon0)) > 180 THEN 0.0
           ELSE 2 * 6371 * asin(sqrt(least(1.0, sin(radians(latitude - lat0) / 2) ** 2
                + cos(radians(latitude)) * cos(radians(lat0)) * sin(radians(longitude - lon0) / 2) ** 2))) END) AS distance_km
FROM trips GROUP BY truck_id, trip_no"""

ROUTE_CONGESTION_EPISODES_SQL = _q("""
, heavy AS (SELECT *, lag(event_time) OVER (PARTITION BY route_id ORDER BY event_time) AS time0
            FROM traffic WHERE congestion_level >= 60),
numbered AS (SELECT *, count(*) FILTER (WHERE time0 IS NULL OR event_time - time0 > 600000)
                       OVER (PARTITION BY route_id ORDER BY event_time) AS k FROM heavy),
episodes AS (SELECT route_id, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS readings,
                    max(congestion_level) AS peak_congestion FROM numbered GROUP BY route_id, k)
SELECT e.*, count(truck_id) AS truck_events, count(DISTINCT truck_id) AS trucks,
       count(*) FILTER (WHERE event_type <> 'Normal') AS violations, avg(speed) AS mean_speed
FROM episodes e LEFT JOIN trucks t ON t.route_id = e.route_id AND t.event_time BETWEEN e.start_time AND e.end_time
GROUP BY ALL""")


def oracle_queries() -> dict[str, str]:
    """SQL per job name, for the jobs whose result SQL can state exactly."""
    return {
        "truck_feed_ingest": TRUCK_FEED_INGEST_SQL,
        "traffic_feed_ingest": TRAFFIC_FEED_INGEST_SQL,
        "feed_line_rejects": FEED_LINE_REJECTS_SQL,
        "tag_feed_records": TAG_FEED_RECORDS_SQL,
        "union_tagged_streams": UNION_TAGGED_STREAMS_SQL,
        "split_drops_by_type": SPLIT_DROPS_BY_TYPE_SQL,
        "flag_violations": FLAG_VIOLATIONS_SQL,
        "tumbling_window_assign": TUMBLING_WINDOW_ASSIGN_SQL,
        "trucks_with_traffic": TRUCKS_WITH_TRAFFIC_SQL,
        "trucks_without_traffic": TRUCKS_WITHOUT_TRAFFIC_SQL,
        "nearest_traffic_join": NEAREST_TRAFFIC_JOIN_SQL,
        "nearest_traffic_join_pooled": NEAREST_TRAFFIC_JOIN_POOLED_SQL,
        "event_time_window_join": EVENT_TIME_WINDOW_JOIN_SQL,
        "nearest_reading_any_window": NEAREST_READING_ANY_WINDOW_SQL,
        "asof_traffic_join": ASOF_TRAFFIC_JOIN_SQL,
        "join_mode_divergence": JOIN_MODE_DIVERGENCE_SQL,
        "driver_stats": DRIVER_STATS_SQL,
        "driver_route_stats": DRIVER_ROUTE_STATS_SQL,
        "driver_window_stats": DRIVER_WINDOW_STATS_SQL,
        "driver_hourly_stats": DRIVER_HOURLY_STATS_SQL,
        "sliding_count_frames": SLIDING_COUNT_FRAMES_SQL,
        "sliding_driver_stats": SLIDING_DRIVER_STATS_SQL,
        "per_driver_rolling_stats": PER_DRIVER_ROLLING_STATS_SQL,
        "match_rate_by_route": MATCH_RATE_BY_ROUTE_SQL,
        "driver_daily_summary": DRIVER_DAILY_SUMMARY_SQL,
        "route_congestion_windows": ROUTE_CONGESTION_WINDOWS_SQL,
        "weather_exposure_by_route": WEATHER_EXPOSURE_BY_ROUTE_SQL,
        "violation_rate_by_weather": VIOLATION_RATE_BY_WEATHER_SQL,
        "congestion_band_profile": CONGESTION_BAND_PROFILE_SQL,
        "top_violating_drivers_daily": TOP_VIOLATING_DRIVERS_DAILY_SQL,
        "congested_speeding_events": CONGESTED_SPEEDING_EVENTS_SQL,
        "driver_name_variants": DRIVER_NAME_VARIANTS_SQL,
        "route_name_variants": ROUTE_NAME_VARIANTS_SQL,
        "truck_driver_handovers": TRUCK_DRIVER_HANDOVERS_SQL,
        "arrival_lag_report": ARRIVAL_LAG_REPORT_SQL,
        "late_record_report": LATE_RECORD_REPORT_SQL,
        "replayed_record_report": REPLAYED_RECORD_REPORT_SQL,
        "producer_retry_report": PRODUCER_RETRY_REPORT_SQL,
        "offset_gap_report": OFFSET_GAP_REPORT_SQL,
        "drop_file_relanding_report": DROP_FILE_RELANDING_REPORT_SQL,
        "route_load_skew": ROUTE_LOAD_SKEW_SQL,
        "feed_daily_quality": FEED_DAILY_QUALITY_SQL,
        "latest_truck_position": LATEST_TRUCK_POSITION_SQL,
        "joined_table_upsert": NEAREST_TRAFFIC_JOIN_SQL,
        "stream_nearest_traffic_join": NEAREST_TRAFFIC_JOIN_SQL,
        "stream_sliding_driver_stats": SLIDING_DRIVER_STATS_SQL,
        "packet_drop_ingest": PACKET_DROP_INGEST_SQL,
        "route_window_cogroup": ROUTE_WINDOW_COGROUP_SQL,
        "sliding_driver_stats_pooled": SLIDING_DRIVER_STATS_POOLED_SQL,
        "driver_stats_upsert": DRIVER_STATS_UPSERT_SQL,
        "joined_lines_export": JOINED_LINES_EXPORT_SQL,
        "driver_stats_lines_export": DRIVER_STATS_LINES_EXPORT_SQL,
        "fleet_join_and_stats_batch": FLEET_JOIN_AND_STATS_BATCH_SQL,
        "fleet_join_and_stats_stream": FLEET_JOIN_AND_STATS_BATCH_SQL,
        "stream_violation_alerts": STREAM_VIOLATION_ALERTS_SQL,
        "stream_route_congestion": STREAM_ROUTE_CONGESTION_SQL,
        "packet_drop_join": PACKET_DROP_JOIN_SQL,
        "stream_packet_drop_ingest": STREAM_PACKET_DROP_INGEST_SQL,
        "joined_rejects_summary": JOINED_REJECTS_SUMMARY_SQL,
        "driver_expected_violations": DRIVER_EXPECTED_VIOLATIONS_SQL,
        "truck_trips": TRUCK_TRIPS_SQL,
        "route_congestion_episodes": ROUTE_CONGESTION_EPISODES_SQL,
    }
