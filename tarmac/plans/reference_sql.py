"""Reference SQL for the deterministic queries, written independently of the Spark plans as
plain relational DuckDB SQL over views named after the input tables. The tests compare each
query with its statement here.

Statements are composed from shared common table expressions (published lines, parsed flights,
the airport dimension, corrected flights), so each one is self-contained.
"""

from __future__ import annotations

from tarmac.functions.text import WHITE_SPACE
from tarmac.schema import EXPECTED_HEADER, FLIGHT_FIELDS


def _lit(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


_FIELDS = ",\n  ".join(f"NULLIF(parts[{i + 1}], '') AS {name}"
                       for i, name in enumerate(FLIGHT_FIELDS))

# Deliveries, their status and the published lines.
DELIVERY_CTES = f"""
lines AS (SELECT DISTINCT archive, landed_at, line_no, line_text FROM flight_lines),
cleaned AS (
  SELECT archive, landed_at, line_no,
         replace(rtrim(rtrim(line_text, {_lit(WHITE_SPACE)}), ','), '"', '') AS value
  FROM lines),
deliveries AS (
  SELECT archive, landed_at,
         max(CASE WHEN line_no = 1 THEN value END) AS header,
         count(DISTINCT CASE WHEN line_no > 1 THEN line_no END) AS data_lines
  FROM cleaned GROUP BY archive, landed_at),
status AS (
  SELECT *, CASE WHEN header IS NULL OR header <> {_lit(EXPECTED_HEADER)} THEN 'unexpected_format'
                 WHEN data_lines = 0 THEN 'data_unavailable' ELSE 'ok' END AS status
  FROM deliveries),
chosen AS (SELECT archive, max(landed_at) AS landed_at FROM status WHERE status = 'ok'
           GROUP BY archive),
published AS (
  SELECT CAST(substr(archive, 1, 4) AS INTEGER) AS year,
         CAST(substr(archive, 5, 2) AS INTEGER) AS month,
         archive, landed_at, line_no, value
  FROM cleaned JOIN chosen USING (archive, landed_at) WHERE line_no > 1)"""

# A comma in quoted text and a lost last field: 27 fields, but a flag where the cancellation code belongs.
_DISPLACED = "regexp_matches(value, ',[0-9.]+,[^0-9,]*,[^,]*$')"

PARSED_CTES = DELIVERY_CTES + f""",
split AS (SELECT archive, line_no, landed_at, value, string_split(value, ',') AS parts
          FROM published),
parsed AS (
  SELECT archive, line_no, landed_at,
  {_FIELDS}
  FROM split WHERE len(parts) = 27 AND parts[1] <> 'FL_DATE' AND NOT {_DISPLACED})"""

# The airport master list with zones, and the lookup unique by sequence id.
AIRPORT_CTES = """
airport_fields AS (
  SELECT line_no,
         list_transform(regexp_extract_all(line_text || ',', '("[^"]*"|[^,"]*),', 1),
                        lambda x: replace(x, '"', '')) AS f
  FROM airport_lines),
airports AS (
  SELECT line_no, f[1] AS seq_id, f[22] AS lat, f[27] AS lon, len(f) AS n_fields,
         TRY_CAST(f[22] AS DOUBLE) AS y, TRY_CAST(f[27] AS DOUBLE) AS x
  FROM airport_fields),
polys AS (SELECT DISTINCT ON (polygon_id) zone, polygon_id, rings FROM zone_polygons),
ring_points AS (
  SELECT zone, polygon_id, r.ring_no, unnest(r.ring) AS p,
         generate_subscripts(r.ring, 1) AS i
  FROM (SELECT zone, polygon_id, unnest(rings) AS ring,
               generate_subscripts(rings, 1) AS ring_no FROM polys) r),
edges AS (
  SELECT a.zone, a.polygon_id, a.p.lon AS x1, a.p.lat AS y1, b.p.lon AS x2, b.p.lat AS y2
  FROM ring_points a JOIN ring_points b
    ON a.polygon_id = b.polygon_id AND a.ring_no = b.ring_no AND b.i = a.i + 1),
inside AS (
  SELECT a.line_no, e.polygon_id, e.zone
  FROM airports a JOIN edges e
    ON (e.y1 > a.y) <> (e.y2 > a.y)
   AND e.x1 + (a.y - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) > a.x
  WHERE a.x IS NOT NULL AND a.y IS NOT NULL
  GROUP BY a.line_no, e.polygon_id, e.zone HAVING count(*) % 2 = 1),
zoned AS (
  SELECT a.*, CASE WHEN a.x IS NULL OR a.y IS NULL THEN 'TIMEZONE'
                   ELSE coalesce((SELECT min(zone) FROM inside i WHERE i.line_no = a.line_no),
                                 'UTC') END AS zone
  FROM airports a),
dim AS (
  SELECT seq_id, arg_max(lat, [lat, lon, zone]) AS lat, arg_max(lon, [lat, lon, zone]) AS lon,
         arg_max(zone, [lat, lon, zone]) AS zone
  FROM zoned GROUP BY seq_id)"""


def _clock(col: str, midnight: str) -> str:
    return (f"CASE WHEN {col} IS NOT NULL THEN {midnight} + to_hours(CAST(substr({col}, 1, 2) AS INT))"
            f" + to_minutes(CAST(substr({col}, 3) AS INT)) END")


def _roll(col: str) -> str:
    return (f"CASE WHEN {col} IS NOT NULL AND u_dep IS NOT NULL AND {col} < u_dep "
            f"THEN {col} + INTERVAL 24 HOUR ELSE {col} END")


# Corrected flights by the midnight-offset rule.
CORRECTED_CTES = PARSED_CTES + "," + AIRPORT_CTES + f""",
located AS (
  SELECT p.*, o.lat AS DEP_AIRPORT_LAT, o.lon AS DEP_AIRPORT_LON, o.zone AS DEP_AIRPORT_TZ,
         d.lat AS ARR_AIRPORT_LAT, d.lon AS ARR_AIRPORT_LON, d.zone AS ARR_AIRPORT_TZ,
         timezone(o.zone, CAST(strptime(p.FL_DATE, '%Y-%m-%d') AS TIMESTAMP)) AS dep_mid,
         timezone(d.zone, CAST(strptime(p.FL_DATE, '%Y-%m-%d') AS TIMESTAMP)) AS arr_mid
  FROM parsed p JOIN dim o ON p.ORIGIN_AIRPORT_SEQ_ID = o.seq_id
                JOIN dim d ON p.DEST_AIRPORT_SEQ_ID = d.seq_id),
utc AS (
  SELECT located.*,
         {_clock('CRS_DEP_TIME', 'dep_mid')} AS u_crs_dep,
         {_clock('DEP_TIME', 'dep_mid')} AS u_dep,
         {_clock('WHEELS_OFF', 'dep_mid')} AS u_wheels_off,
         {_clock('WHEELS_ON', 'arr_mid')} AS u_wheels_on,
         {_clock('CRS_ARR_TIME', 'arr_mid')} AS u_crs_arr,
         {_clock('ARR_TIME', 'arr_mid')} AS u_arr
  FROM located),
corrected AS (
  SELECT archive, line_no, landed_at,
         FL_DATE, UNIQUE_CARRIER, AIRLINE_ID, CARRIER, FL_NUM, ORIGIN_AIRPORT_ID,
         ORIGIN_AIRPORT_SEQ_ID, ORIGIN_CITY_MARKET_ID, ORIGIN, DEST_AIRPORT_ID,
         DEST_AIRPORT_SEQ_ID, DEST_CITY_MARKET_ID, DEST,
         u_crs_dep AS CRS_DEP_TIME, u_dep AS DEP_TIME, DEP_DELAY, TAXI_OUT,
         {_roll('u_wheels_off')} AS WHEELS_OFF, {_roll('u_wheels_on')} AS WHEELS_ON, TAXI_IN,
         {_roll('u_crs_arr')} AS CRS_ARR_TIME, {_roll('u_arr')} AS ARR_TIME,
         ARR_DELAY, CANCELLED, CANCELLATION_CODE, DIVERTED, DISTANCE,
         DEP_AIRPORT_LAT, DEP_AIRPORT_LON, DEP_AIRPORT_TZ,
         ARR_AIRPORT_LAT, ARR_AIRPORT_LON, ARR_AIRPORT_TZ
  FROM utc)"""

_CORRECTED_COLUMNS = ", ".join(
    ["archive", "line_no"] + FLIGHT_FIELDS
    + ["DEP_AIRPORT_LAT", "DEP_AIRPORT_LON", "DEP_AIRPORT_TZ",
       "ARR_AIRPORT_LAT", "ARR_AIRPORT_LON", "ARR_AIRPORT_TZ"])


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"


VALIDATE_DELIVERIES_SQL = _with(DELIVERY_CTES, """
SELECT s.archive, s.landed_at, CAST(substr(s.archive, 1, 4) AS INTEGER) AS year,
       CAST(substr(s.archive, 5, 2) AS INTEGER) AS month, s.header, s.status,
       s.data_lines, (c.landed_at IS NOT NULL) AS published
FROM status s LEFT JOIN chosen c ON s.archive = c.archive AND s.landed_at = c.landed_at""")

MONTHLY_INGEST_SQL = _with(DELIVERY_CTES, "SELECT * FROM published")

CLEAN_LANDING_LINES_SQL = _with(DELIVERY_CTES, """
SELECT archive, landed_at, line_no, value AS clean_value,
       CAST(len(string_split(value, ',')) AS INTEGER) AS field_count
FROM cleaned""")

SHELL_INGEST_SQL = """
WITH lines AS (SELECT DISTINCT archive, landed_at, line_no, line_text FROM flight_lines),
latest AS (SELECT archive, max(landed_at) AS landed_at FROM lines GROUP BY archive)
SELECT CAST(substr(archive, 1, 4) AS INTEGER) AS year,
       CAST(substr(archive, 5, 2) AS INTEGER) AS month, archive, landed_at, line_no,
       replace(CASE WHEN suffix(line_text, ',') THEN line_text[1:-2] ELSE line_text END,
               '"', '') AS value
FROM lines JOIN latest USING (archive, landed_at)"""

PARSE_FLIGHT_LINES_SQL = _with(PARSED_CTES, "SELECT * EXCLUDE (landed_at) FROM parsed")

QUARANTINE_BAD_LINES_SQL = _with(DELIVERY_CTES, f"""
SELECT archive, line_no, value,
       CASE WHEN value = '' THEN 'blank'
            WHEN string_split(value, ',')[1] = 'FL_DATE' THEN 'header'
            ELSE 'field_count' END AS reason,
       CAST(len(string_split(value, ',')) AS INTEGER) AS field_count
FROM published
WHERE NOT (len(string_split(value, ',')) = 27 AND string_split(value, ',')[1] <> 'FL_DATE')
   OR {_DISPLACED}""")

LATE_REPORTED_FLIGHTS_SQL = _with(PARSED_CTES, """
SELECT archive, line_no, FL_DATE, CAST(substr(archive, 1, 4) AS INTEGER) AS archive_year,
       CAST(substr(archive, 5, 2) AS INTEGER) AS archive_month,
       CAST((CAST(substr(archive, 1, 4) AS INTEGER) * 12 + CAST(substr(archive, 5, 2) AS INTEGER))
            - (year(d) * 12 + month(d)) AS INTEGER) AS months_late
FROM (SELECT *, CAST(try_strptime(FL_DATE, '%Y-%m-%d') AS DATE) AS d FROM parsed)
WHERE d IS NOT NULL
  AND year(d) * 12 + month(d) <> CAST(substr(archive, 1, 4) AS INTEGER) * 12
                                 + CAST(substr(archive, 5, 2) AS INTEGER)""")

DELIVERY_LATENCY_SQL = _with(DELIVERY_CTES, """
SELECT archive, landed_at, status,
       CAST(row_number() OVER (PARTITION BY archive ORDER BY landed_at) AS INTEGER)
         AS delivery_number,
       month_end,
       (epoch_us(landed_at) - epoch_us(month_end)) / 86400000000.0 AS latency_days
FROM (SELECT *, timezone('UTC', make_timestamp(CAST(substr(archive, 1, 4) AS INTEGER),
                                                 CAST(substr(archive, 5, 2) AS INTEGER), 1, 0, 0, 0)
                                  + INTERVAL 1 MONTH) AS month_end FROM status)""")

LATEST_STORED_MONTH_SQL = """
WITH named AS (
  SELECT name, regexp_extract(name, '[^/]*$') AS base,
         regexp_extract(name, '(^|/)year=([0-9]+)/month=([0-9]+)/', 2) AS dy,
         regexp_extract(name, '(^|/)year=([0-9]+)/month=([0-9]+)/', 3) AS dm
  FROM store_objects),
periods AS (
  SELECT CASE WHEN dy <> '' THEN TRY_CAST(dy AS INTEGER)
              WHEN contains(base, 'csv') AND regexp_matches(base, '^[0-9]{5}')
              THEN CAST(substr(base, 1, 4) AS INTEGER) END AS y,
         CASE WHEN dy <> '' THEN TRY_CAST(dm AS INTEGER)
              WHEN contains(base, 'csv') AND regexp_matches(base, '^[0-9]{6}')
              THEN CAST(substr(base, 5, 2) AS INTEGER)
              WHEN contains(base, 'csv') AND regexp_matches(base, '^[0-9]{5}')
              THEN CAST(substr(base, 5, 1) AS INTEGER) END AS m
  FROM named),
latest AS (SELECT max(y * 12 + m - 1) AS idx FROM periods WHERE m BETWEEN 1 AND 12)
SELECT CAST(idx // 12 AS INTEGER) AS latest_year, CAST(idx % 12 + 1 AS INTEGER) AS latest_month,
       CAST((idx + 1) // 12 AS INTEGER) AS next_year,
       CAST((idx + 1) % 12 + 1 AS INTEGER) AS next_month
FROM latest WHERE idx IS NOT NULL"""

AIRPORT_ZONE_DIMENSION_SQL = _with(AIRPORT_CTES, "SELECT seq_id, lat, lon, zone FROM dim")

AIRPORT_LINE_ISSUES_SQL = _with(AIRPORT_CTES, """
SELECT line_no, seq_id, issue FROM (
  SELECT line_no, seq_id, 'duplicate_seq_id' AS issue FROM zoned
  WHERE seq_id IN (SELECT seq_id FROM zoned GROUP BY seq_id HAVING count(*) > 1)
  UNION ALL SELECT line_no, seq_id, 'bad_coordinates' FROM zoned WHERE x IS NULL OR y IS NULL
  UNION ALL SELECT line_no, seq_id, 'no_zone' FROM zoned
            WHERE x IS NOT NULL AND y IS NOT NULL AND zone = 'UTC'
  UNION ALL SELECT line_no, seq_id, 'field_count' FROM zoned WHERE n_fields <> 33)""")

TIME_CORRECT_FLIGHTS_SQL = _with(CORRECTED_CTES, f"SELECT {_CORRECTED_COLUMNS} FROM corrected")

_EVENT_MASK = {"TAXI_OUT", "WHEELS_OFF", "WHEELS_ON", "TAXI_IN", "ARR_TIME", "ARR_DELAY",
               "DIVERTED"}
_DEPARTED_COLUMNS = ", ".join(
    (f"NULL AS {c}" if c in _EVENT_MASK else c) for c in _CORRECTED_COLUMNS.split(", "))

FLIGHT_EVENTS_SQL = _with(CORRECTED_CTES, f"""
SELECT {_DEPARTED_COLUMNS}, 'departed' AS EVENT, DEP_TIME AS NOTIFY_TIME
FROM corrected WHERE DEP_TIME IS NOT NULL
UNION ALL
SELECT {_CORRECTED_COLUMNS}, 'arrived' AS EVENT, ARR_TIME AS NOTIFY_TIME
FROM corrected WHERE ARR_TIME IS NOT NULL""")

ROLLED_CLOCK_COUNTS_SQL = _with(CORRECTED_CTES, """
SELECT cell.c AS clock_column, count(cell.v) AS non_null,
       count_if(cell.v IS NOT NULL AND u_dep IS NOT NULL AND cell.v < u_dep) AS rolled
FROM (SELECT u_dep, unnest([{'c': 'WHEELS_OFF', 'v': u_wheels_off},
                            {'c': 'WHEELS_ON', 'v': u_wheels_on},
                            {'c': 'CRS_ARR_TIME', 'v': u_crs_arr}, {'c': 'ARR_TIME', 'v': u_arr}])
             AS cell FROM utc)
GROUP BY 1""")

CARRIER_MONTH_DELAYS_SQL = _with(CORRECTED_CTES, """
SELECT UNIQUE_CARRIER AS carrier, year(d) AS year, month(d) AS month, count(*) AS flights,
       count(DEP_TIME) AS departed, avg(TRY_CAST(DEP_DELAY AS DOUBLE)) AS avg_dep_delay,
       avg(TRY_CAST(ARR_DELAY AS DOUBLE)) AS avg_arr_delay,
       count_if(TRY_CAST(CANCELLED AS DOUBLE) = 1) AS cancelled,
       count_if(TRY_CAST(DIVERTED AS DOUBLE) = 1) AS diverted
FROM (SELECT *, CAST(try_strptime(FL_DATE, '%Y-%m-%d') AS DATE) AS d FROM corrected)
GROUP BY ALL""")

ROUTE_ON_TIME_RATE_SQL = _with(CORRECTED_CTES, """
SELECT ORIGIN AS origin, DEST AS dest, count(*) AS flights, count(a) AS arrived,
       count(*) FILTER (WHERE a < 15) AS on_time,
       CASE WHEN count(a) > 0 THEN (count(*) FILTER (WHERE a < 15)) / count(a) END
         AS on_time_rate,
       avg(a) AS avg_arr_delay
FROM (SELECT *, TRY_CAST(ARR_DELAY AS DOUBLE) AS a FROM corrected) GROUP BY ALL""")

AIRPORT_HOURLY_DEPARTURES_SQL = _with(CORRECTED_CTES, """
SELECT ORIGIN_AIRPORT_SEQ_ID AS origin_seq_id,
       date_trunc('hour', timezone('UTC', DEP_TIME)) AS hour,
       count(*) AS departures, avg(TRY_CAST(DEP_DELAY AS DOUBLE)) AS avg_dep_delay,
       avg(TRY_CAST(TAXI_OUT AS DOUBLE)) AS avg_taxi_out
FROM corrected WHERE DEP_TIME IS NOT NULL GROUP BY ALL""")

CANCELLATION_BY_CARRIER_REASON_SQL = _with(CORRECTED_CTES, """
SELECT c.UNIQUE_CARRIER AS carrier, c.CANCELLATION_CODE AS code, count(*) AS cancelled,
       count(*) / any_value(t.n) AS share
FROM corrected c
JOIN (SELECT UNIQUE_CARRIER, count(*) AS n FROM corrected GROUP BY 1) t
  ON c.UNIQUE_CARRIER IS NOT DISTINCT FROM t.UNIQUE_CARRIER
WHERE TRY_CAST(c.CANCELLED AS DOUBLE) = 1
GROUP BY c.UNIQUE_CARRIER, c.CANCELLATION_CODE""")

DIVERSIONS_BY_ORIGIN_SQL = _with(CORRECTED_CTES, """
SELECT ORIGIN AS origin, count(*) AS flights, count(DEP_TIME) AS departed,
       count_if(TRY_CAST(DIVERTED AS DOUBLE) = 1) AS diverted,
       CASE WHEN count(DEP_TIME) > 0
            THEN count_if(TRY_CAST(DIVERTED AS DOUBLE) = 1) / count(DEP_TIME) END
         AS diversion_rate
FROM corrected GROUP BY ALL""")

TAXI_TIMES_BY_AIRPORT_SQL = _with(CORRECTED_CTES, """
SELECT airport, count(taxi_out) AS taxi_out_n, avg(taxi_out) AS avg_taxi_out,
       count(taxi_in) AS taxi_in_n, avg(taxi_in) AS avg_taxi_in
FROM (SELECT ORIGIN AS airport, TRY_CAST(TAXI_OUT AS DOUBLE) AS taxi_out,
             NULL::DOUBLE AS taxi_in FROM corrected
      UNION ALL
      SELECT DEST, NULL::DOUBLE, TRY_CAST(TAXI_IN AS DOUBLE) FROM corrected)
GROUP BY airport""")

TOP_DELAYED_ROUTES_SQL = _with(CORRECTED_CTES, """
SELECT year, month, CAST(rank AS INTEGER) AS rank, origin, dest, n, avg_arr_delay FROM (
  SELECT *, row_number() OVER (PARTITION BY year, month
                               ORDER BY avg_arr_delay DESC, origin, dest) AS rank
  FROM (SELECT year(d) AS year, month(d) AS month, ORIGIN AS origin, DEST AS dest,
               count(a) AS n, avg(a) AS avg_arr_delay
        FROM (SELECT *, CAST(try_strptime(FL_DATE, '%Y-%m-%d') AS DATE) AS d,
                     TRY_CAST(ARR_DELAY AS DOUBLE) AS a FROM corrected)
        GROUP BY ALL HAVING count(a) >= 30))
WHERE rank <= 10""")

AIRPORT_DAILY_TRAFFIC_SQL = _with(CORRECTED_CTES, """
SELECT airport, fl_date, count(*) AS scheduled, count_if(dep) AS departures,
       count_if(arr) AS arrivals
FROM (SELECT ORIGIN AS airport, FL_DATE AS fl_date, DEP_TIME IS NOT NULL AS dep, false AS arr
      FROM corrected
      UNION ALL
      SELECT DEST, FL_DATE, false, ARR_TIME IS NOT NULL FROM corrected)
GROUP BY ALL""")

DELAY_HISTOGRAM_BY_CARRIER_SQL = _with(CORRECTED_CTES, """
SELECT UNIQUE_CARRIER AS carrier,
       CAST(least(greatest(floor(d / 15) * 15, -15), 180) AS INTEGER) AS bucket_start,
       count(*) AS flights
FROM (SELECT *, TRY_CAST(DEP_DELAY AS DOUBLE) AS d FROM corrected) WHERE d IS NOT NULL
GROUP BY ALL""")

DISTANCE_BAND_DELAYS_SQL = _with(CORRECTED_CTES, """
SELECT CAST(least(floor(dist / 500) * 500, 3000) AS INTEGER) AS band_start, count(*) AS flights,
       count(TRY_CAST(ARR_DELAY AS DOUBLE)) AS arrived,
       avg(TRY_CAST(ARR_DELAY AS DOUBLE)) AS avg_arr_delay
FROM (SELECT *, TRY_CAST(DISTANCE AS DOUBLE) AS dist FROM corrected) WHERE dist IS NOT NULL
GROUP BY ALL""")

BUSIEST_HOUR_PER_AIRPORT_SQL = _with(PARSED_CTES, """
SELECT origin, CAST(arg_max(hour, [departures, -hour]) AS INTEGER) AS hour,
       max(departures) AS departures, CAST(sum(departures) AS BIGINT) AS total
FROM (SELECT ORIGIN AS origin, h AS hour, count(*) AS departures
      FROM (SELECT ORIGIN, CASE WHEN TRY_CAST(substr(CRS_DEP_TIME, 1, 2) AS INTEGER) = 24 THEN 0
                                ELSE TRY_CAST(substr(CRS_DEP_TIME, 1, 2) AS INTEGER) END AS h
            FROM parsed
            WHERE length(CRS_DEP_TIME) >= 4 AND regexp_matches(CRS_DEP_TIME, '^[0-9]{2}'))
      WHERE h BETWEEN 0 AND 23 GROUP BY ALL)
GROUP BY origin""")

CARRIER_CUMULATIVE_FLIGHTS_SQL = _with(CORRECTED_CTES, """
SELECT carrier, fl_date, flights,
       CAST(sum(flights) OVER (PARTITION BY carrier ORDER BY CAST(fl_date AS DATE), fl_date
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS cumulative
FROM (SELECT UNIQUE_CARRIER AS carrier, FL_DATE AS fl_date, count(*) AS flights
      FROM corrected GROUP BY ALL)""")

EVENT_COUNTS_BY_HOUR_SQL = _with(CORRECTED_CTES, """
SELECT date_trunc('hour', timezone('UTC', t)) AS hour, event, count(*) AS events
FROM (SELECT DEP_TIME AS t, 'departed' AS event FROM corrected WHERE DEP_TIME IS NOT NULL
      UNION ALL
      SELECT ARR_TIME, 'arrived' FROM corrected WHERE ARR_TIME IS NOT NULL)
GROUP BY ALL""")

AIRPORT_ROLLING_DELAY_SQL = _with(CORRECTED_CTES, """
SELECT archive, line_no, origin_seq_id, dep_time, dep_delay,
       count(dep_delay) OVER w AS n, avg(dep_delay) OVER w AS rolling_avg_dep_delay
FROM (SELECT archive, line_no, ORIGIN_AIRPORT_SEQ_ID AS origin_seq_id, DEP_TIME AS dep_time,
             TRY_CAST(DEP_DELAY AS DOUBLE) AS dep_delay FROM corrected
      WHERE DEP_TIME IS NOT NULL AND TRY_CAST(DEP_DELAY AS DOUBLE) IS NOT NULL)
WINDOW w AS (PARTITION BY origin_seq_id ORDER BY dep_time
             RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND CURRENT ROW)""")

DEPARTURE_GAPS_BY_AIRPORT_SQL = _with(CORRECTED_CTES, """
SELECT archive, line_no, ORIGIN_AIRPORT_SEQ_ID AS origin_seq_id, DEP_TIME AS dep_time,
       row_number() OVER w AS seq,
       CAST((epoch(DEP_TIME) - epoch(lag(DEP_TIME) OVER w)) // 60 AS BIGINT) AS gap_minutes
FROM corrected WHERE DEP_TIME IS NOT NULL
WINDOW w AS (PARTITION BY ORIGIN_AIRPORT_SEQ_ID ORDER BY DEP_TIME, archive, line_no)""")

DISTINCT_FLIGHTS_CTES = CORRECTED_CTES + """,
keyed AS (
  SELECT *, count(*) OVER (PARTITION BY FL_DATE, UNIQUE_CARRIER, FL_NUM, ORIGIN_AIRPORT_SEQ_ID,
                                        DEST_AIRPORT_SEQ_ID, CRS_DEP_TIME) AS copies,
         row_number() OVER (PARTITION BY FL_DATE, UNIQUE_CARRIER, FL_NUM, ORIGIN_AIRPORT_SEQ_ID,
                                         DEST_AIRPORT_SEQ_ID, CRS_DEP_TIME
                            ORDER BY landed_at DESC, archive DESC, line_no DESC) AS pick
  FROM corrected),
flights_once AS (SELECT * EXCLUDE (pick, landed_at) FROM keyed WHERE pick = 1)"""

DISTINCT_FLIGHTS_SQL = _with(DISTINCT_FLIGHTS_CTES,
                             "SELECT * EXCLUDE (archive, line_no, copies), archive, line_no, copies"
                             " FROM flights_once")

CONNECTION_COUNTS_SQL = _with(DISTINCT_FLIGHTS_CTES, """
SELECT a.DEST AS airport, CAST(timezone('UTC', a.ARR_TIME) AS DATE) AS date,
       count(*) AS connections,
       count(DISTINCT (a.archive, a.line_no)) AS arrivals_used,
       count(DISTINCT (b.archive, b.line_no)) AS departures_used
FROM flights_once a JOIN flights_once b
  ON a.DEST = b.ORIGIN
 AND b.DEP_TIME BETWEEN a.ARR_TIME + INTERVAL 30 MINUTE AND a.ARR_TIME + INTERVAL 180 MINUTE
 AND b.DEST <> a.ORIGIN
 AND NOT (a.archive = b.archive AND a.line_no = b.line_no)
GROUP BY ALL""")

FLIGHT_STATUS_UPSERT_SQL = _with(DISTINCT_FLIGHTS_CTES, """
SELECT FL_DATE, UNIQUE_CARRIER, FL_NUM, ORIGIN_AIRPORT_SEQ_ID, DEST_AIRPORT_SEQ_ID, CRS_DEP_TIME,
       CASE WHEN ARR_TIME IS NOT NULL THEN 'arrived' ELSE 'departed' END AS status,
       coalesce(ARR_TIME, DEP_TIME) AS status_time, DEP_TIME AS dep_time,
       ARR_TIME AS arr_time, TRY_CAST(DEP_DELAY AS DOUBLE) AS dep_delay,
       CASE WHEN ARR_TIME IS NOT NULL THEN TRY_CAST(ARR_DELAY AS DOUBLE) END AS arr_delay
FROM flights_once WHERE DEP_TIME IS NOT NULL OR ARR_TIME IS NOT NULL""")

CARRIER_MONTH_OVER_MONTH_SQL = _with(CORRECTED_CTES, """
, monthly AS (
  SELECT UNIQUE_CARRIER AS carrier, year(d) AS year, month(d) AS month,
         avg(TRY_CAST(DEP_DELAY AS DOUBLE)) AS avg_dep_delay
  FROM (SELECT *, CAST(try_strptime(FL_DATE, '%Y-%m-%d') AS DATE) AS d FROM corrected)
  GROUP BY ALL)
SELECT m.carrier, m.year, m.month, m.avg_dep_delay, p.avg_dep_delay AS prev_avg_dep_delay,
       m.avg_dep_delay - p.avg_dep_delay AS change
FROM monthly m LEFT JOIN monthly p
  ON m.carrier IS NOT DISTINCT FROM p.carrier AND m.year * 12 + m.month = p.year * 12 + p.month + 1
""")

CLOCK_ANOMALIES_SQL = _with(PARSED_CTES, """
SELECT archive, line_no, clock_column, value,
       CASE WHEN value = '2400' THEN 'midnight_2400'
            WHEN length(value) < 4 THEN 'short'
            WHEN regexp_matches(value, '^[0-9]{4}$') THEN 'out_of_range'
            ELSE 'malformed' END AS kind
FROM (SELECT archive, line_no, unnest(['CRS_DEP_TIME', 'DEP_TIME', 'WHEELS_OFF', 'WHEELS_ON',
                                       'CRS_ARR_TIME', 'ARR_TIME']) AS clock_column,
             unnest([CRS_DEP_TIME, DEP_TIME, WHEELS_OFF, WHEELS_ON, CRS_ARR_TIME, ARR_TIME])
               AS value
      FROM parsed)
WHERE value IS NOT NULL
  AND NOT (regexp_matches(value, '^[0-9]{4}$') AND CAST(substr(value, 1, 2) AS INT) <= 23
           AND CAST(substr(value, 3, 2) AS INT) <= 59)""")

MISSING_AIRPORT_FLIGHTS_SQL = _with(PARSED_CTES + "," + AIRPORT_CTES, """
SELECT archive, line_no, side, seq_id,
       CASE WHEN d.seq_id IS NULL THEN 'absent' ELSE 'no_zone' END AS problem
FROM (SELECT archive, line_no, 'origin' AS side, ORIGIN_AIRPORT_SEQ_ID AS s,
             coalesce(CRS_DEP_TIME, DEP_TIME, WHEELS_OFF) IS NOT NULL AS clocked FROM parsed
      UNION ALL
      SELECT archive, line_no, 'dest', DEST_AIRPORT_SEQ_ID,
             coalesce(WHEELS_ON, CRS_ARR_TIME, ARR_TIME) IS NOT NULL FROM parsed) f
LEFT JOIN dim d ON f.s = d.seq_id
WHERE d.seq_id IS NULL OR (d.zone = 'TIMEZONE' AND clocked)""".replace(
    "SELECT archive, line_no, side, seq_id,", "SELECT archive, line_no, side, f.s AS seq_id,"))

AIRPORT_VERSION_VALIDITY_SQL = _with(PARSED_CTES + "," + AIRPORT_CTES, """
, ranges AS (
  SELECT f[1] AS seq_id, TRY_CAST(f[29] AS DATE) AS valid_from,
         CASE WHEN f[30] = '' THEN NULL ELSE TRY_CAST(f[30] AS DATE) END AS valid_to
  FROM airport_fields),
sides AS (
  SELECT archive, line_no, 'origin' AS side, ORIGIN_AIRPORT_SEQ_ID AS seq_id, FL_DATE,
         CAST(try_strptime(FL_DATE, '%Y-%m-%d') AS DATE) AS d FROM parsed
  UNION ALL
  SELECT archive, line_no, 'dest', DEST_AIRPORT_SEQ_ID, FL_DATE,
         CAST(try_strptime(FL_DATE, '%Y-%m-%d') AS DATE) FROM parsed)
SELECT s.archive, s.line_no, s.side, s.seq_id, s.FL_DATE
FROM sides s JOIN ranges r ON s.seq_id = r.seq_id
GROUP BY ALL
HAVING NOT bool_or(coalesce(s.d >= r.valid_from AND (r.valid_to IS NULL OR s.d <= r.valid_to),
                            false))""")

# Statement per query name.
STATEMENTS = {
    "validate_deliveries": VALIDATE_DELIVERIES_SQL,
    "monthly_ingest": MONTHLY_INGEST_SQL,
    "clean_landing_lines": CLEAN_LANDING_LINES_SQL,
    "shell_ingest": SHELL_INGEST_SQL,
    "parse_flight_lines": PARSE_FLIGHT_LINES_SQL,
    "quarantine_bad_lines": QUARANTINE_BAD_LINES_SQL,
    "late_reported_flights": LATE_REPORTED_FLIGHTS_SQL,
    "delivery_latency": DELIVERY_LATENCY_SQL,
    "latest_stored_month": LATEST_STORED_MONTH_SQL,
    "airport_zone_dimension": AIRPORT_ZONE_DIMENSION_SQL,
    "airport_line_issues": AIRPORT_LINE_ISSUES_SQL,
    "time_correct_flights": TIME_CORRECT_FLIGHTS_SQL,
    "flight_events": FLIGHT_EVENTS_SQL,
    "rolled_clock_counts": ROLLED_CLOCK_COUNTS_SQL,
    "carrier_month_delays": CARRIER_MONTH_DELAYS_SQL,
    "route_on_time_rate": ROUTE_ON_TIME_RATE_SQL,
    "airport_hourly_departures": AIRPORT_HOURLY_DEPARTURES_SQL,
    "cancellation_by_carrier_reason": CANCELLATION_BY_CARRIER_REASON_SQL,
    "diversions_by_origin": DIVERSIONS_BY_ORIGIN_SQL,
    "taxi_times_by_airport": TAXI_TIMES_BY_AIRPORT_SQL,
    "top_delayed_routes": TOP_DELAYED_ROUTES_SQL,
    "airport_daily_traffic": AIRPORT_DAILY_TRAFFIC_SQL,
    "delay_histogram_by_carrier": DELAY_HISTOGRAM_BY_CARRIER_SQL,
    "distance_band_delays": DISTANCE_BAND_DELAYS_SQL,
    "busiest_hour_per_airport": BUSIEST_HOUR_PER_AIRPORT_SQL,
    "carrier_cumulative_flights": CARRIER_CUMULATIVE_FLIGHTS_SQL,
    "event_counts_by_hour": EVENT_COUNTS_BY_HOUR_SQL,
    "airport_rolling_delay": AIRPORT_ROLLING_DELAY_SQL,
    "departure_gaps_by_airport": DEPARTURE_GAPS_BY_AIRPORT_SQL,
    "distinct_flights": DISTINCT_FLIGHTS_SQL,
    "connection_counts": CONNECTION_COUNTS_SQL,
    "flight_status_upsert": FLIGHT_STATUS_UPSERT_SQL,
    "carrier_month_over_month": CARRIER_MONTH_OVER_MONTH_SQL,
    "clock_anomalies": CLOCK_ANOMALIES_SQL,
    "missing_airport_flights": MISSING_AIRPORT_FLIGHTS_SQL,
    "airport_version_validity": AIRPORT_VERSION_VALIDITY_SQL,
}
