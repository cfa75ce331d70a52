"""Reference SQL (DuckDB dialect) stating what several queries return, used to test them.

Each constant is a complete query over the raw tables registered as views
under their own names; the tests run it in DuckDB and compare the result
with the Spark query of the same name.
"""

from __future__ import annotations

# White space that Python's str.strip() removes, as an RE2 character class.
_WS = r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _parse(expr: str) -> str:
    pattern = r"^\s*(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*$"
    return f"try_cast(replace(regexp_extract({expr}, '{pattern}', 1), 'T', ' ') AS TIMESTAMP)"


_SEVERITY_CASE = """CASE issue
            WHEN 'CRASH' THEN 1.0 WHEN 'CRASH URGENT' THEN 1.0 WHEN 'COLLISION WITH INJURY' THEN 1.0
            WHEN 'AUTO/ PED' THEN 1.0 WHEN 'COLLISION' THEN 0.9 WHEN 'COLLISN/ LVNG SCN' THEN 0.8
            WHEN 'VEHICLE FIRE' THEN 0.8 WHEN 'CRASH SERVICE ROAD' THEN 0.7 WHEN 'HAZARD IN ROAD' THEN 0.5
            WHEN 'TRFC HAZD/ DEBRIS' THEN 0.4 WHEN 'LOOSE LIVESTOCK' THEN 0.4 WHEN 'STALL' THEN 0.3
            WHEN 'BLOCKED DRIV/ HWY' THEN 0.3 ELSE 0.5 END"""

_FLAGS = """CAST(contains(issue, 'CRASH') OR contains(issue, 'COLLISION') OR contains(issue, 'COLLISN') AS TINYINT) AS is_crash,
        CAST(contains(issue, 'HAZARD') OR contains(issue, 'DEBRIS') AS TINYINT) AS is_hazard,
        CAST(contains(issue, 'STALL') AS TINYINT) AS is_stall"""

SPLIT_CTE = """
split_rows AS (
    SELECT r.*, CASE WHEN rk < floor(0.7::DOUBLE * n) THEN 'train'
                     WHEN rk < floor(0.7::DOUBLE * n) + floor(0.15::DOUBLE * n) THEN 'validation'
                     ELSE 'test' END AS split
    FROM (SELECT *, row_number() OVER (ORDER BY published_date ASC NULLS FIRST, ingest_seq) - 1 AS rk
          FROM incident_reports) r, (SELECT count(*) AS n FROM incident_reports) c
)"""

CLEAN_CTE = SPLIT_CTE + f""",
first_copy AS (
    SELECT * FROM split_rows
    QUALIFY row_number() OVER (PARTITION BY split, traffic_report_id ORDER BY ingest_seq) = 1
),
typed AS (
    SELECT split, traffic_report_id, ingest_seq, {_parse('published_date')} AS published_date,
           coalesce(issue_reported, 'UNKNOWN') AS issue_reported_original,
           upper({_strip("coalesce(issue_reported, 'UNKNOWN')")}) AS issue,
           location, try_cast(latitude AS DOUBLE) AS latitude, try_cast(longitude AS DOUBLE) AS longitude,
           coalesce(address, 'UNKNOWN') AS address, traffic_report_status,
           {_parse('traffic_report_status_date_time')} AS traffic_report_status_date_time,
           coalesce(agency, 'UNKNOWN') AS agency
    FROM first_copy
    WHERE published_date IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
),
valid AS (
    SELECT * FROM typed
    WHERE published_date IS NOT NULL AND latitude BETWEEN 30.10 AND 30.62 AND longitude BETWEEN -98.10 AND -97.44
),
clean AS (
    SELECT split, traffic_report_id, ingest_seq, published_date, issue AS issue_reported, issue_reported_original,
           location, latitude, longitude, address, traffic_report_status, traffic_report_status_date_time,
           traffic_report_status_date_time AS status_date, agency,
           CAST({_SEVERITY_CASE} AS DOUBLE) AS severity,
           {_FLAGS}
    FROM valid
    QUALIFY published_date >= max(published_date) OVER (PARTITION BY split) - INTERVAL 730 DAY
)"""

SEGMENT_WINDOWS_CTE = CLEAN_CTE + f""",
keyed AS (
    SELECT *, CASE WHEN upper({_strip('address')}) = 'UNKNOWN'
                   THEN CAST(round_even(latitude, 3) AS VARCHAR) || '_' || CAST(round_even(longitude, 3) AS VARCHAR)
                   ELSE upper({_strip('address')}) END AS segment_id,
           date_trunc('hour', published_date) AS window_start
    FROM clean
),
windows AS (
    SELECT split, segment_id, window_start, count(traffic_report_id) AS incident_count,
           sum(CAST(severity AS DECIMAL(18, 2))) AS severity_sum
    FROM keyed GROUP BY ALL
),
led AS (
    SELECT *, lead(incident_count) OVER w AS next_count, lead(severity_sum) OVER w AS next_severity
    FROM windows WINDOW w AS (PARTITION BY split, segment_id ORDER BY window_start)
)"""

SPLIT_INCIDENTS_BY_TIME_SQL = "WITH" + SPLIT_CTE + """
SELECT ingest_seq, published_date, split FROM split_rows"""

CLEAN_INCIDENT_REPORTS_SQL = "WITH" + CLEAN_CTE + """
SELECT * FROM clean"""

TOP_HIGH_RISK_LEAD_SEGMENTS_SQL = "WITH" + SEGMENT_WINDOWS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY high_risk_leads DESC, segment_id) AS INTEGER) AS rank, segment_id,
       high_risk_leads, windows
FROM (SELECT segment_id, sum(CASE WHEN next_severity >= 0.7 THEN 1.0 ELSE 0.0 END) AS high_risk_leads,
             count(*) AS windows
      FROM led WHERE next_count IS NOT NULL GROUP BY segment_id)
ORDER BY high_risk_leads DESC, segment_id LIMIT 10"""

ISSUE_DISTRIBUTION_SQL = """
SELECT CAST(row_number() OVER (ORDER BY incident_count DESC, issue_reported) AS INTEGER) AS rank, issue_reported,
       incident_count, incident_count / (SELECT count(*) FROM incident_reports) AS share
FROM (SELECT coalesce(issue_reported, 'UNKNOWN') AS issue_reported, count(*) AS incident_count
      FROM incident_reports GROUP BY 1)
ORDER BY incident_count DESC, issue_reported LIMIT 15"""

HOURLY_DISTRIBUTION_SQL = f"""
WITH parsed AS (SELECT hour(ts) AS hour FROM (SELECT {_parse('published_date')} AS ts FROM incident_reports)
                WHERE ts IS NOT NULL),
counts AS (SELECT hour, count(*) AS c FROM parsed GROUP BY hour)
SELECT CAST(h.hour AS INTEGER) AS hour, coalesce(c.c, 0) AS incident_count,
       coalesce(c.c, 0) / (SELECT count(*) FROM parsed) AS share
FROM (SELECT range AS hour FROM range(24)) h LEFT JOIN counts c ON c.hour = h.hour"""

GEO_BOUNDS_SQL = """
WITH v AS (SELECT try_cast(latitude AS DOUBLE) AS lat, try_cast(longitude AS DOUBLE) AS lon FROM incident_reports)
SELECT min(lat) AS lat_min, max(lat) AS lat_max, avg(lat) AS lat_mean, count(lat) AS lat_n,
       min(lon) AS lon_min, max(lon) AS lon_max, avg(lon) AS lon_mean, count(lon) AS lon_n FROM v"""

FIELD_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS field,
       (SELECT {c} FROM incident_reports WHERE {c} IS NOT NULL AND {c} <> '' ORDER BY ingest_seq LIMIT 1) AS first_value,
       (SELECT count(*) FROM incident_reports WHERE {c} IS NULL) AS null_count"""
    for c in ["traffic_report_id", "published_date", "issue_reported", "latitude", "longitude", "address",
              "traffic_report_status", "traffic_report_status_date_time", "agency"])

BUILD_CALENDAR_FEED_SQL = """
SELECT window_start, CAST(max(is_weekend) AS INTEGER) AS is_weekend, CAST(max(is_holiday) AS INTEGER) AS is_holiday,
       CAST(max(is_school_day) AS INTEGER) AS is_school_day,
       CAST(max(is_special_event) AS INTEGER) AS is_special_event
FROM calendar_hours GROUP BY window_start"""

BUILD_LOOP_DETECTOR_FEED_SQL = f"""
WITH d AS (SELECT DISTINCT detector_id, address, window_start, avg_speed_kmh, vehicle_count FROM loop_readings),
g AS (SELECT upper({_strip('address')}) AS segment_id, window_start, avg(avg_speed_kmh) AS avg_speed_kmh,
             CAST(sum(vehicle_count) AS DOUBLE) AS vehicle_count
      FROM d GROUP BY ALL)
SELECT *, CASE WHEN avg_speed_kmh IS NULL THEN NULL
               ELSE greatest(0.0, least(1.0, 1.0 - avg_speed_kmh / 70.0)) END AS congestion_index FROM g"""

SNAP_UNITS_TO_GRID_SQL = """
WITH s AS (SELECT unit_id,
                  CAST(greatest(0, least(41, floor((latitude - 30.10) / 0.01))) AS INTEGER) AS grid_row,
                  CAST(greatest(0, least(39, floor((longitude + 97.95) / 0.01))) AS INTEGER) AS grid_col
           FROM response_units)
SELECT unit_id, grid_row, grid_col, grid_row * 40 + grid_col AS node FROM s"""

UPSERT_REPORT_STATUS_SQL = """
SELECT traffic_report_id, ingest_seq, published_date, issue_reported, latitude, longitude, address,
       traffic_report_status, traffic_report_status_date_time, agency
FROM incident_reports WHERE traffic_report_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY traffic_report_id ORDER BY ingest_seq DESC) = 1"""

STREAM_DEDUP_REPORTS_SQL = """
SELECT traffic_report_id, ingest_seq, published_date, issue_reported, address, traffic_report_status
FROM incident_reports WHERE traffic_report_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY traffic_report_id ORDER BY ingest_seq) = 1"""

CLEAN_INCIDENTS_LENIENT_SQL = f"""
WITH f AS (SELECT * FROM incident_reports
           QUALIFY row_number() OVER (PARTITION BY traffic_report_id ORDER BY ingest_seq) = 1),
t AS (SELECT *, try_cast(latitude AS DOUBLE) AS lat, try_cast(longitude AS DOUBLE) AS lon,
             coalesce(issue_reported, 'UNKNOWN') AS original,
             upper({_strip("coalesce(issue_reported, 'UNKNOWN')")}) AS issue
      FROM f WHERE coalesce(published_date, '') <> '' AND coalesce(latitude, '') <> ''
                   AND coalesce(longitude, '') <> '')
SELECT traffic_report_id, ingest_seq, published_date, issue AS issue_reported, original AS issue_reported_original,
       lat AS latitude, lon AS longitude, address, traffic_report_status, traffic_report_status_date_time, agency,
       CAST({_SEVERITY_CASE} AS DOUBLE) AS severity, {_FLAGS}
FROM t WHERE lat BETWEEN 30.10 AND 30.62 AND lon BETWEEN -98.10 AND -97.44"""

SEVERITY_ORDINAL_SQL = "WITH" + CLEAN_CTE + """
SELECT split, traffic_report_id, issue_reported,
       CASE WHEN contains(issue_reported, 'CRASH URGENT') THEN 5 WHEN contains(issue_reported, 'CRASH') THEN 4
            WHEN contains(issue_reported, 'CRASH SERVICE ROAD') THEN 3 WHEN contains(issue_reported, 'HAZARD IN ROAD') THEN 3
            WHEN contains(issue_reported, 'STALL') THEN 2 WHEN contains(issue_reported, 'HAZARD ROAD DEBRIS') THEN 2
            WHEN contains(issue_reported, 'TRAFFIC IMPEDIMENT') THEN 1 WHEN contains(issue_reported, 'BLOCKED DRIV') THEN 1
            WHEN contains(issue_reported, 'LOOSE LIVESTOCK') THEN 1 ELSE 1 END AS severity_level
FROM clean"""

GRID_CELLS_SQL = "WITH" + CLEAN_CTE + """,
g AS (SELECT split, traffic_report_id,
             CASE WHEN latitude BETWEEN 30.10 AND 30.52 AND longitude BETWEEN -97.95 AND -97.55
                  THEN CAST(least(41, floor((latitude - 30.10) / 0.01)) AS INTEGER) END AS grid_row,
             CASE WHEN latitude BETWEEN 30.10 AND 30.52 AND longitude BETWEEN -97.95 AND -97.55
                  THEN CAST(least(39, floor((longitude + 97.95) / 0.01)) AS INTEGER) END AS grid_col
      FROM clean)
SELECT split, traffic_report_id, grid_row, grid_col, grid_row * 40 + grid_col AS cell_id FROM g"""

INCIDENT_DURATION_SQL = "WITH" + CLEAN_CTE + """
SELECT split, traffic_report_id,
       CASE WHEN d > 480.0 THEN 480.0 ELSE d END AS duration_minutes
FROM (SELECT *, epoch_us(traffic_report_status_date_time - published_date) / 60000000.0 AS d FROM clean)"""

DAYPART_FLAGS_SQL = "WITH" + CLEAN_CTE + """
SELECT split, traffic_report_id,
       CAST(hour(published_date) BETWEEN 7 AND 9 OR hour(published_date) BETWEEN 16 AND 19 AS INTEGER) AS is_rush_hour,
       CAST(hour(published_date) >= 22 OR hour(published_date) <= 5 AS INTEGER) AS is_night,
       CAST(isodow(published_date) <= 5 AND (hour(published_date) BETWEEN 7 AND 8
            OR hour(published_date) BETWEEN 14 AND 16) AS INTEGER) AS is_school_hours
FROM clean"""

ORACLE_SQL: dict[str, str] = {
    "split_incidents_by_time": SPLIT_INCIDENTS_BY_TIME_SQL,
    "clean_incident_reports": CLEAN_INCIDENT_REPORTS_SQL,
    "top_high_risk_lead_segments": TOP_HIGH_RISK_LEAD_SEGMENTS_SQL,
    "issue_distribution": ISSUE_DISTRIBUTION_SQL,
    "hourly_distribution": HOURLY_DISTRIBUTION_SQL,
    "geo_bounds": GEO_BOUNDS_SQL,
    "field_profile": FIELD_PROFILE_SQL,
    "build_calendar_feed": BUILD_CALENDAR_FEED_SQL,
    "snap_units_to_grid": SNAP_UNITS_TO_GRID_SQL,
    "upsert_report_status": UPSERT_REPORT_STATUS_SQL,
    "clean_incidents_lenient": CLEAN_INCIDENTS_LENIENT_SQL,
    "severity_ordinal": SEVERITY_ORDINAL_SQL,
    "grid_cells": GRID_CELLS_SQL,
    "incident_duration": INCIDENT_DURATION_SQL,
    "daypart_flags": DAYPART_FLAGS_SQL,
}

_LEVEL_CASE = """CASE WHEN contains(issue_reported, 'CRASH URGENT') THEN 5 WHEN contains(issue_reported, 'CRASH') THEN 4
            WHEN contains(issue_reported, 'CRASH SERVICE ROAD') THEN 3 WHEN contains(issue_reported, 'HAZARD IN ROAD') THEN 3
            WHEN contains(issue_reported, 'STALL') THEN 2 WHEN contains(issue_reported, 'HAZARD ROAD DEBRIS') THEN 2
            ELSE 1 END"""

_CATEGORY_CASE = """CASE WHEN contains(issue_reported, 'CRASH') THEN 'CRASH' WHEN contains(issue_reported, 'STALL') THEN 'STALL'
            WHEN contains(issue_reported, 'HAZARD') THEN 'HAZARD' ELSE 'OTHER' END"""

CELLS_CTE = CLEAN_CTE + f""",
cells AS (
    SELECT *, CASE WHEN latitude BETWEEN 30.10 AND 30.52 AND longitude BETWEEN -97.95 AND -97.55
                   THEN CAST(least(41, floor((latitude - 30.10) / 0.01)) * 40
                             + least(39, floor((longitude + 97.95) / 0.01)) AS INTEGER) END AS cell_id,
           {_LEVEL_CASE} AS severity_level
    FROM clean
),
cell_stats AS (
    SELECT cell_id, count(*) AS cell_count, avg(severity_level) AS cell_severity
    FROM cells WHERE cell_id IS NOT NULL GROUP BY cell_id
)"""

ISSUE_CATEGORY_SQL = "WITH" + CLEAN_CTE + f"""
SELECT split, traffic_report_id, issue_reported, {_CATEGORY_CASE} AS category,
       CASE issue_reported WHEN 'CRASH' THEN 'collision' WHEN 'CRASH URGENT' THEN 'collision_urgent'
            WHEN 'CRASH SERVICE ROAD' THEN 'collision_service' WHEN 'STALL' THEN 'vehicle_disabled'
            WHEN 'BLOCKED DRIV' THEN 'blocked_driveway' WHEN 'HAZARD IN ROAD' THEN 'road_hazard'
            WHEN 'HAZARD ROAD DEBRIS' THEN 'debris' WHEN 'TRAFFIC IMPEDIMENT' THEN 'impediment'
            WHEN 'LOOSE LIVESTOCK' THEN 'animal' WHEN 'FLEET ACC/INJURY' THEN 'fleet_accident'
            WHEN 'TRFC HAZRD DEFCTV TRF SGNL' THEN 'signal_malfunction'
            WHEN 'TRAFFIC HAZARD SIGNAL LIGHT' THEN 'signal_light' END AS fine_category
FROM clean"""

INCIDENT_TIME_PARTS_SQL = "WITH" + CLEAN_CTE + """
SELECT split, traffic_report_id, CAST(year(published_date) AS INTEGER) AS year,
       CAST(month(published_date) AS INTEGER) AS month, CAST(day(published_date) AS INTEGER) AS day,
       CAST(hour(published_date) AS INTEGER) AS hour, CAST(minute(published_date) AS INTEGER) AS minute,
       CAST(isodow(published_date) - 1 AS INTEGER) AS weekday, CAST(isodow(published_date) >= 6 AS INTEGER) AS is_weekend,
       CASE WHEN hour(published_date) <= 6 THEN 'night' WHEN hour(published_date) <= 10 THEN 'morning_rush'
            WHEN hour(published_date) <= 15 THEN 'midday' WHEN hour(published_date) <= 19 THEN 'evening_rush'
            ELSE 'evening' END AS time_period
FROM clean"""

SEASON_WEEK_SQL = "WITH" + CLEAN_CTE + """
SELECT split, traffic_report_id,
       CASE WHEN month(published_date) IN (12, 1, 2) THEN 'winter' WHEN month(published_date) IN (3, 4, 5) THEN 'spring'
            WHEN month(published_date) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season,
       CAST(weekofyear(published_date) AS INTEGER) AS iso_week, CAST(isoyear(published_date) AS INTEGER) AS iso_year
FROM clean"""

GRID_RISK_SQL = "WITH" + CELLS_CTE + """
SELECT cell_id, 30.10 + 0.01 * (floor(cell_id / 40) + 0.5) AS center_lat,
       -97.95 + 0.01 * (cell_id - floor(cell_id / 40) * 40 + 0.5) AS center_lon,
       cell_count AS incidents, cell_severity AS mean_severity_level,
       cell_count / max(cell_count) OVER () AS risk,
       cell_count / max(cell_count) OVER () * cell_severity / 5.0 AS severity_risk
FROM cell_stats"""

CELL_HISTORY_SQL = "WITH" + CELLS_CTE + """
SELECT c.split, c.traffic_report_id, c.cell_id, s.cell_count, s.cell_severity,
       s.cell_count / (SELECT max(cell_count) FROM cell_stats) AS historical_risk
FROM cells c LEFT JOIN cell_stats s ON c.cell_id = s.cell_id"""

HOUR_HEATMAP_SQL = "WITH" + CELLS_CTE + """
SELECT cell_id, count(*) AS incidents, avg(latitude) AS mean_lat, avg(longitude) AS mean_lon,
       avg(severity) AS mean_severity
FROM cells WHERE hour(published_date) = 17 AND cell_id IS NOT NULL GROUP BY cell_id"""

CELL_TIME_PROFILE_SQL = "WITH" + CELLS_CTE + """
SELECT cell_id, CAST(hour(published_date) AS INTEGER) AS hour, CAST(isodow(published_date) - 1 AS INTEGER) AS weekday,
       count(*) AS incidents, avg(latitude) AS mean_lat, avg(longitude) AS mean_lon
FROM cells WHERE cell_id IS NOT NULL GROUP BY ALL"""

DATASET_STATS_SQL = "WITH" + SPLIT_CTE + f""",
p AS (SELECT split, {_parse('published_date')} AS ts FROM split_rows)
SELECT split, count(*) AS rows, min(ts) AS first_published, max(ts) AS last_published,
       count(*) / (SELECT count(*) FROM p) AS share FROM p GROUP BY split
UNION ALL
SELECT 'all', count(*), min(ts), max(ts), 1.0 FROM p"""

LATEST_INCIDENTS_SQL = "WITH" + CLEAN_CTE + """
SELECT CAST(row_number() OVER (ORDER BY published_date DESC, traffic_report_id ASC NULLS FIRST, split) AS INTEGER)
           AS rank, split, traffic_report_id, published_date, issue_reported, address, severity
FROM clean ORDER BY rank LIMIT 100"""

RECENT_ACTIVITY_SQL = "WITH" + CLEAN_CTE + f""",
r AS (SELECT {_CATEGORY_CASE} AS category, severity FROM clean
      WHERE published_date > (SELECT max(published_date) FROM clean) - INTERVAL 24 HOUR
        AND published_date <= (SELECT max(published_date) FROM clean))
SELECT category, count(*) AS incidents, avg(severity) AS mean_severity FROM r GROUP BY category
UNION ALL
SELECT 'ALL', count(*), avg(severity) FROM r"""

TRAIN_WINDOWS_CTE = SEGMENT_WINDOWS_CTE.replace(
    """           sum(CAST(severity AS DECIMAL(18, 2))) AS severity_sum
    FROM keyed GROUP BY ALL""",
    """           sum(CAST(severity AS DECIMAL(18, 2))) AS severity_sum,
           avg(latitude) AS segment_lat, avg(longitude) AS segment_lon
    FROM keyed GROUP BY ALL""") + """,
train AS (
    SELECT *, 2 * 6371.0 * atan2(sqrt(h), sqrt(1 - h)) AS segment_distance_from_center
    FROM (SELECT *, pow(sin(radians(30.2672 - segment_lat) / 2), 2)
                    + cos(radians(segment_lat)) * cos(radians(30.2672))
                      * pow(sin(radians(-97.7431 - segment_lon) / 2), 2) AS h
          FROM led WHERE split = 'train' AND next_count IS NOT NULL)
)"""

SEGMENT_DENSITY_SQL = "WITH" + TRAIN_WINDOWS_CTE + """
SELECT segment_id, avg(segment_lat) AS segment_lat, avg(segment_lon) AS segment_lon,
       avg(incident_count) AS incident_density, avg(CAST(severity_sum AS DOUBLE)) AS severity_density
FROM train GROUP BY segment_id"""

SEGMENT_GEO_STATS_SQL = "WITH" + TRAIN_WINDOWS_CTE + """
SELECT segment_id, avg(segment_lat) AS segment_lat, avg(segment_lon) AS segment_lon,
       avg(segment_distance_from_center) AS segment_distance_from_center, count(*) AS windows
FROM train GROUP BY segment_id"""

SAMPLE_WEIGHTS_SQL = "WITH" + TRAIN_WINDOWS_CTE + """,
t AS (SELECT segment_id, window_start, CASE WHEN next_count > 0 THEN 1.0 ELSE 0.0 END AS target_has_incident_next,
             CASE WHEN next_severity >= 0.7 THEN 1.0 ELSE 0.0 END AS target_high_risk_next FROM train),
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE target_has_incident_next = 1) AS pos,
             count(*) FILTER (WHERE target_has_incident_next <> 1) AS neg FROM t)
SELECT segment_id, window_start, target_has_incident_next, target_high_risk_next,
       CASE WHEN pos > 0 AND neg > 0 THEN
            n / (2.0 * CASE WHEN target_has_incident_next = 1 THEN pos ELSE neg END)
            * CASE WHEN target_high_risk_next = 1 THEN 1.5 ELSE 1.0 END
       ELSE 1.0 END AS weight
FROM t, c"""

CALENDAR_FLAGS_RULE_SQL = "WITH" + SEGMENT_WINDOWS_CTE + """
SELECT window_start, CAST(isodow(window_start) >= 6 AS INTEGER) AS is_weekend,
       CAST(month(window_start) IN (1, 7, 12) AS INTEGER) AS is_holiday,
       CAST(isodow(window_start) <= 5 AND month(window_start) NOT IN (6, 7, 8) AS INTEGER) AS is_school_day,
       CAST(day(window_start) % 5 = 0 AND hour(window_start) >= 18 AS INTEGER) AS is_special_event
FROM (SELECT DISTINCT window_start FROM windows)"""


def _measure(prop: str) -> str:
    return (f"coalesce(try_cast(json_extract(properties, '$.{prop}.value') AS DOUBLE), "
            f"try_cast(json_extract(properties, '$.{prop}') AS DOUBLE))")


FLAT_OBSERVATIONS_CTE = f"""
flat AS (
    SELECT observation_id, station_id,
           {_parse("json_extract_string(properties, '$.timestamp')")} AS observed_at,
           {_measure('temperature')} AS temperature_c, {_measure('dewpoint')} AS dewpoint_c,
           {_measure('relativeHumidity')} AS humidity_pct, {_measure('windSpeed')} AS wind_speed_kmh,
           {_measure('windDirection')} AS wind_direction_deg, {_measure('visibility')} AS visibility_m,
           {_measure('precipitationLastHour')} AS precip_last_hour_mm,
           {_measure('barometricPressure')} AS pressure_pa, {_measure('heatIndex')} AS heat_index_c,
           {_measure('windChill')} AS wind_chill_c,
           json_extract_string(properties, '$.textDescription') AS text_description, properties
    FROM weather_observations
)"""

WEATHER_FEED_CTE = FLAT_OBSERVATIONS_CTE + """,
distinct_obs AS (
    SELECT * FROM flat QUALIFY row_number() OVER (PARTITION BY station_id, properties ORDER BY observation_id) = 1
),
weather AS (
    SELECT date_trunc('hour', observed_at) AS window_start, avg(temperature_c) AS temperature_c,
           avg(humidity_pct) AS humidity_pct, avg(visibility_m) AS visibility_m,
           avg(wind_speed_kmh) AS wind_speed_kmh, avg(pressure_pa) AS pressure_pa,
           max(precip_last_hour_mm) AS precipitation_mm
    FROM distinct_obs WHERE observed_at IS NOT NULL GROUP BY 1
)"""

FLATTEN_WEATHER_OBSERVATIONS_SQL = "WITH" + FLAT_OBSERVATIONS_CTE + """
SELECT * EXCLUDE (properties) FROM flat"""

BUILD_WEATHER_FEED_SQL = "WITH" + WEATHER_FEED_CTE + """
SELECT *, CASE WHEN precipitation_mm > 1.0 THEN 1 ELSE 0 END AS is_raining,
       CASE WHEN precipitation_mm < 0.5 THEN 1 ELSE 0 END AS is_clear
FROM weather"""

WEATHER_CONDITION_SQL = "WITH" + FLAT_OBSERVATIONS_CTE + """
SELECT observation_id, condition,
       CASE condition WHEN 'FOG' THEN 3.2 WHEN 'ICE' THEN 4.5 WHEN 'FREEZING' THEN 1.5 WHEN 'HEAVY_RAIN' THEN 2.8
            WHEN 'RAIN' THEN 1.8 WHEN 'EXTREME_HEAT' THEN 1.3 WHEN 'LOW_VISIBILITY' THEN 2.5 ELSE 1.0 END
           ::DOUBLE AS risk_multiplier
FROM (SELECT observation_id,
             CASE WHEN abs(temperature_c - dewpoint_c) < 2.5 AND humidity_pct > 90 THEN 'FOG'
                  WHEN temperature_c <= 0 AND precip_last_hour_mm > 0 THEN 'ICE'
                  WHEN temperature_c <= 0 THEN 'FREEZING'
                  WHEN precip_last_hour_mm > 5 THEN 'HEAVY_RAIN'
                  WHEN precip_last_hour_mm > 0 THEN 'RAIN'
                  WHEN temperature_c > 38 THEN 'EXTREME_HEAT'
                  WHEN visibility_m < 1000 THEN 'LOW_VISIBILITY'
                  ELSE 'CLEAR' END AS condition
      FROM flat)"""

JOIN_INCIDENT_WEATHER_SQL = "WITH" + CLEAN_CTE + "," + WEATHER_FEED_CTE + """
SELECT c.split, c.traffic_report_id, date_trunc('hour', c.published_date) AS window_start, w.temperature_c,
       w.humidity_pct, w.visibility_m, w.wind_speed_kmh, w.precipitation_mm
FROM clean c LEFT JOIN weather w ON w.window_start = date_trunc('hour', c.published_date)"""

ORACLE_SQL.update({
    "issue_category": ISSUE_CATEGORY_SQL,
    "incident_time_parts": INCIDENT_TIME_PARTS_SQL,
    "season_week": SEASON_WEEK_SQL,
    "grid_risk": GRID_RISK_SQL,
    "cell_history": CELL_HISTORY_SQL,
    "hour_heatmap": HOUR_HEATMAP_SQL,
    "cell_time_profile": CELL_TIME_PROFILE_SQL,
    "dataset_stats": DATASET_STATS_SQL,
    "latest_incidents": LATEST_INCIDENTS_SQL,
    "recent_activity": RECENT_ACTIVITY_SQL,
    "segment_density": SEGMENT_DENSITY_SQL,
    "segment_geo_stats": SEGMENT_GEO_STATS_SQL,
    "calendar_flags_rule": CALENDAR_FLAGS_RULE_SQL,
    "flatten_weather_observations": FLATTEN_WEATHER_OBSERVATIONS_SQL,
    "weather_condition": WEATHER_CONDITION_SQL,
    "join_incident_weather": JOIN_INCIDENT_WEATHER_SQL,
})

CYCLIC_TIME_FEATURES_SQL = "WITH" + CLEAN_CTE + """
SELECT split, traffic_report_id,
       sin(2 * pi() * hour(published_date) / 24) AS hour_sin, cos(2 * pi() * hour(published_date) / 24) AS hour_cos,
       sin(2 * pi() * (isodow(published_date) - 1) / 7) AS weekday_sin,
       cos(2 * pi() * (isodow(published_date) - 1) / 7) AS weekday_cos,
       sin(2 * pi() * month(published_date) / 12) AS month_sin, cos(2 * pi() * month(published_date) / 12) AS month_cos
FROM clean"""

_DIST_TO_CENTER = "sqrt(pow(latitude - 30.2672, 2) + pow(longitude + 97.7431, 2))"

SPATIAL_FEATURES_SQL = "WITH" + CLEAN_CTE + f""",
n AS (SELECT *, (latitude - 30.10) / 0.52 AS lat_norm, (longitude + 98.10) / 0.66 AS lon_norm FROM clean)
SELECT split, traffic_report_id, lat_norm, lon_norm, {_DIST_TO_CENTER} AS dist_to_center,
       abs(longitude + 97.74) AS dist_to_corridor,
       CAST(2 * CAST(lat_norm > 0.5 AS INTEGER) + CAST(lon_norm > 0.5 AS INTEGER) AS INTEGER) AS quadrant
FROM n"""

HIGH_RISK_LABEL_SQL = "WITH" + CELLS_CTE + """,
h AS (SELECT c.split, c.traffic_report_id, s.cell_count / (SELECT max(cell_count) FROM cell_stats) AS historical_risk
      FROM cells c JOIN cell_stats s ON c.cell_id = s.cell_id),
p AS (SELECT quantile_cont(historical_risk, 0.75) AS p75 FROM h)
SELECT split, traffic_report_id, historical_risk, p75, CAST(historical_risk >= p75 AS INTEGER) AS high_risk
FROM h, p"""

INTERACTION_FEATURES_SQL = "WITH" + CELLS_CTE + f""",
h AS (SELECT c.split, c.traffic_report_id, s.cell_count / (SELECT max(cell_count) FROM cell_stats) AS historical_risk,
             CAST(hour(published_date) BETWEEN 7 AND 9 OR hour(published_date) BETWEEN 16 AND 19 AS INTEGER) AS rush,
             CAST(hour(published_date) >= 22 OR hour(published_date) <= 5 AS INTEGER) AS night,
             CAST(isodow(published_date) >= 6 AS INTEGER) AS weekend,
             {_DIST_TO_CENTER} AS dist_to_center
      FROM cells c LEFT JOIN cell_stats s ON c.cell_id = s.cell_id)
SELECT split, traffic_report_id, historical_risk * rush AS risk_rush, historical_risk * night AS risk_night,
       historical_risk * weekend AS risk_weekend, rush * (1 - least(dist_to_center, 0.1) / 0.1) AS downtown_rush
FROM h"""

WEATHER_RISK_FACTOR_SQL = "WITH" + CLEAN_CTE + "," + WEATHER_FEED_CTE + """,
j AS (SELECT c.split, c.traffic_report_id, coalesce(w.temperature_c, 25.0) AS t, coalesce(w.visibility_m, 16000.0) AS vis,
             coalesce(w.precipitation_mm, 0.0) AS p
      FROM clean c LEFT JOIN weather w ON w.window_start = date_trunc('hour', c.published_date)),
f AS (SELECT split, traffic_report_id, CAST(p > 0 AS INTEGER) AS is_rain, CAST(vis < 1000 AS INTEGER) AS is_low_visibility,
             CAST(t > 38 OR t < 0 AS INTEGER) AS is_extreme_temp FROM j)
SELECT *, CAST(CASE WHEN is_rain = 1 THEN 1.8 ELSE 1.0 END * CASE WHEN is_low_visibility = 1 THEN 2.5 ELSE 1.0 END
               * CASE WHEN is_extreme_temp = 1 THEN 1.5 ELSE 1.0 END AS DOUBLE) AS weather_risk
FROM f"""

NEARBY_INCIDENT_PAIRS_SQL = "WITH" + CLEAN_CTE + """,
one AS (
    SELECT traffic_report_id AS id, published_date AS ts, radians(latitude) AS phi, radians(longitude) AS lmb
    FROM clean WHERE traffic_report_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY traffic_report_id
                               ORDER BY CASE split WHEN 'train' THEN 0 WHEN 'validation' THEN 1 ELSE 2 END) = 1
),
pairs AS (
    SELECT a.id AS id_a, b.id AS id_b,
           pow(sin((b.phi - a.phi) / 2), 2) + cos(a.phi) * cos(b.phi) * pow(sin((b.lmb - a.lmb) / 2), 2) AS h,
           abs(epoch_us(b.ts - a.ts)) / 60000000.0 AS minutes_apart
    FROM one a JOIN one b ON a.id < b.id
        AND b.ts BETWEEN a.ts - INTERVAL 60 MINUTE AND a.ts + INTERVAL 60 MINUTE
)
SELECT id_a, id_b, 2 * 6371.0 * atan2(sqrt(h), sqrt(1 - h)) AS distance_km, minutes_apart
FROM pairs WHERE 2 * 6371.0 * atan2(sqrt(h), sqrt(1 - h)) <= 0.5"""

ORACLE_SQL.update({
    "cyclic_time_features": CYCLIC_TIME_FEATURES_SQL,
    "spatial_features": SPATIAL_FEATURES_SQL,
    "high_risk_label": HIGH_RISK_LABEL_SQL,
    "interaction_features": INTERACTION_FEATURES_SQL,
    "weather_risk_factor": WEATHER_RISK_FACTOR_SQL,
    "nearby_incident_pairs": NEARBY_INCIDENT_PAIRS_SQL,
})

RISK_CELLS_CTE = CELLS_CTE + """,
risk_cells AS (
    SELECT cell_id, 30.10 + 0.01 * (floor(cell_id / 40) + 0.5) AS center_lat,
           -97.95 + 0.01 * (cell_id - floor(cell_id / 40) * 40 + 0.5) AS center_lon,
           cell_count / max(cell_count) OVER () * cell_severity / 5.0 AS severity_risk
    FROM cell_stats
),
nearest AS (
    SELECT r.cell_id, u.unit_id,
           sqrt(pow(r.center_lat - u.latitude, 2) + pow(r.center_lon - u.longitude, 2)) AS distance_deg,
           r.severity_risk AS risk
    FROM risk_cells r JOIN response_units u
        ON u.in_service AND u.latitude IS NOT NULL AND u.longitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY r.cell_id ORDER BY distance_deg, u.unit_id) = 1
)"""

NEAREST_UNIT_SQL = "WITH" + RISK_CELLS_CTE + """
SELECT cell_id, unit_id, distance_deg, risk FROM nearest"""

COVERAGE_METRICS_SQL = "WITH" + RISK_CELLS_CTE + """,
m AS (SELECT *, 200 * distance_deg AS minutes FROM nearest)
SELECT avg(minutes) AS mean_minutes, max(minutes) AS max_minutes,
       100.0 * avg(CASE WHEN minutes < 10 THEN 1.0 ELSE 0.0 END) AS pct_under_10,
       100.0 * avg(CASE WHEN minutes < 15 THEN 1.0 ELSE 0.0 END) AS pct_under_15,
       sum(risk * minutes) / sum(risk) AS risk_weighted_minutes,
       (SELECT avg(minutes) FROM m WHERE risk > (SELECT quantile_cont(risk, 0.75) FROM m)) AS high_risk_mean_minutes
FROM m"""

UNIT_RISK_LEVELS_SQL = "WITH" + RISK_CELLS_CTE + """,
per_unit AS (
    SELECT u.unit_id, count(r.cell_id) AS nearby, coalesce(avg(r.severity_risk), 0.0) AS mean_risk
    FROM response_units u LEFT JOIN risk_cells r
        ON sqrt(pow(r.center_lat - u.latitude, 2) + pow(r.center_lon - u.longitude, 2)) < 0.03
    GROUP BY u.unit_id
)
SELECT unit_id, nearby, mean_risk,
       CASE WHEN mean_risk > 0.7 THEN 'HIGH' WHEN mean_risk > 0.4 THEN 'MEDIUM' ELSE 'LOW' END AS level
FROM per_unit"""

SEGMENT_KNN_EDGES_SQL = "WITH" + TRAIN_WINDOWS_CTE + """,
v AS (SELECT segment_id, avg(segment_lat) AS lat, avg(segment_lon) AS lon FROM train GROUP BY segment_id),
h AS (
    SELECT a.segment_id AS src, b.segment_id AS dst,
           pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2) AS h
    FROM v a JOIN v b ON a.segment_id <> b.segment_id
),
d AS (SELECT src, dst, 2 * 6371.0 * atan2(sqrt(h), sqrt(1 - h)) AS distance_km FROM h)
SELECT src, dst, distance_km, greatest(0.1, 1.0 / (distance_km + 0.05)) AS weight
FROM d WHERE distance_km <= 0.555
QUALIFY row_number() OVER (PARTITION BY src ORDER BY distance_km, dst) <= 10"""

EXPOSURE_KEYS_SQL = "WITH" + SEGMENT_WINDOWS_CTE + "," + WEATHER_FEED_CTE + f""",
loop_keys AS (SELECT DISTINCT upper({_strip('address')}) AS segment_id, window_start FROM loop_readings),
k AS (SELECT DISTINCT segment_id, window_start FROM windows)
SELECT k.segment_id, k.window_start,
       CAST(EXISTS (SELECT 1 FROM weather w WHERE w.window_start = k.window_start) AS INTEGER) AS has_weather,
       CAST(EXISTS (SELECT 1 FROM loop_keys l WHERE l.segment_id = k.segment_id AND l.window_start = k.window_start)
            AS INTEGER) AS has_loop,
       CAST(EXISTS (SELECT 1 FROM calendar_hours c WHERE c.window_start = k.window_start) AS INTEGER) AS has_calendar
FROM k"""

ORACLE_SQL.update({
    "nearest_unit": NEAREST_UNIT_SQL,
    "coverage_metrics": COVERAGE_METRICS_SQL,
    "unit_risk_levels": UNIT_RISK_LEVELS_SQL,
    "segment_knn_edges": SEGMENT_KNN_EDGES_SQL,
    "exposure_keys": EXPOSURE_KEYS_SQL,
})

FILTER_INCIDENTS_SQL = "WITH" + CLEAN_CTE + """
SELECT split, traffic_report_id, published_date, issue_reported, latitude, longitude, severity FROM clean
WHERE published_date BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-06-30 23:59:59'
  AND issue_reported IN ('CRASH', 'COLLISION', 'STALL')
  AND latitude BETWEEN 30.20 AND 30.45 AND longitude BETWEEN -97.90 AND -97.60"""

_ROLLING = ",\n           ".join(
    [f"avg(incident_count) OVER (w ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) AS rolling_incident_mean_{n}h"
     for n in (1, 4, 12, 24)]
    + [f"CAST(sum(sev_dec) OVER (w ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) AS DOUBLE) AS rolling_severity_sum_{n}h"
       for n in (1, 4, 12, 24)])

BUILD_SEGMENT_FEATURE_TABLE_SQL = "WITH" + SEGMENT_WINDOWS_CTE + "," + WEATHER_FEED_CTE + f""",
loop_distinct AS (SELECT DISTINCT detector_id, address, window_start, avg_speed_kmh, vehicle_count FROM loop_readings),
loop_feed AS (
    SELECT upper({_strip('address')}) AS segment_id, window_start, avg(avg_speed_kmh) AS avg_speed_kmh,
           CAST(sum(vehicle_count) AS DOUBLE) AS vehicle_count,
           CASE WHEN avg(avg_speed_kmh) IS NULL THEN NULL
                ELSE greatest(0.0, least(1.0, 1.0 - avg(avg_speed_kmh) / 70.0)) END AS congestion_index
    FROM loop_distinct GROUP BY ALL
),
calendar AS (
    SELECT window_start, CAST(max(is_weekend) AS INTEGER) AS is_weekend, CAST(max(is_holiday) AS INTEGER) AS is_holiday,
           CAST(max(is_school_day) AS INTEGER) AS is_school_day,
           CAST(max(is_special_event) AS INTEGER) AS is_special_event
    FROM calendar_hours GROUP BY window_start
),
fw AS (
    SELECT split, segment_id, window_start, count(traffic_report_id) AS incident_count,
           sum(CAST(severity AS DECIMAL(18, 2))) AS sev_dec,
           CAST(sum(CAST(severity AS DECIMAL(18, 2))) AS DOUBLE) / count(*) AS severity_mean,
           sum(is_crash) AS crash_count, sum(is_hazard) AS hazard_count, sum(is_stall) AS stall_count,
           avg(latitude) AS segment_lat, avg(longitude) AS segment_lon
    FROM keyed GROUP BY ALL
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY split, segment_id ORDER BY window_start) AS rn FROM fw),
ema AS (
    SELECT a.split, a.segment_id, a.window_start,
           sum(pow(0.7, a.rn - b.rn) * b.incident_count) / sum(pow(0.7, a.rn - b.rn)) AS ema_incident_count
    FROM numbered a JOIN numbered b ON a.split = b.split AND a.segment_id = b.segment_id AND b.rn <= a.rn
    GROUP BY ALL
),
hist AS (
    SELECT n.*, e.ema_incident_count,
           {_ROLLING},
           lead(incident_count) OVER w AS next_count, lead(sev_dec) OVER w AS next_sev,
           pow(sin(radians(30.2672 - segment_lat) / 2), 2)
           + cos(radians(segment_lat)) * cos(radians(30.2672)) * pow(sin(radians(-97.7431 - segment_lon) / 2), 2) AS h
    FROM numbered n JOIN ema e USING (split, segment_id, window_start)
    WINDOW w AS (PARTITION BY split, segment_id ORDER BY window_start)
)
SELECT x.split, x.segment_id, x.window_start, x.incident_count, CAST(x.sev_dec AS DOUBLE) AS severity_sum, x.severity_mean,
       x.crash_count, x.hazard_count, x.stall_count, x.segment_lat, x.segment_lon,
       2 * 6371.0 * atan2(sqrt(x.h), sqrt(1 - x.h)) AS segment_distance_from_center,
       wx.temperature_c, wx.humidity_pct, wx.visibility_m, wx.wind_speed_kmh, wx.pressure_pa,
       CASE WHEN wx.window_start IS NULL THEN NULL WHEN wx.precipitation_mm > 1.0 THEN 1 ELSE 0 END AS is_raining,
       CASE WHEN wx.window_start IS NULL THEN NULL WHEN wx.precipitation_mm < 0.5 THEN 1 ELSE 0 END AS is_clear,
       wx.precipitation_mm, lf.avg_speed_kmh, lf.vehicle_count, lf.congestion_index,
       cal.is_weekend, cal.is_holiday, cal.is_school_day, cal.is_special_event,
       x.rolling_incident_mean_1h, x.rolling_incident_mean_4h, x.rolling_incident_mean_12h,
       x.rolling_incident_mean_24h, x.rolling_severity_sum_1h, x.rolling_severity_sum_4h, x.rolling_severity_sum_12h,
       x.rolling_severity_sum_24h, x.ema_incident_count, CAST(x.next_count AS DOUBLE) AS target_incident_count_next,
       CAST(x.next_sev AS DOUBLE) AS target_severity_next,
       CASE WHEN x.next_count > 0 THEN 1.0 ELSE 0.0 END AS target_has_incident_next,
       CASE WHEN x.next_sev >= 0.7 THEN 1.0 ELSE 0.0 END AS target_high_risk_next
FROM hist x
LEFT JOIN weather wx ON wx.window_start = x.window_start
LEFT JOIN loop_feed lf ON lf.segment_id = x.segment_id AND lf.window_start = x.window_start
LEFT JOIN calendar cal ON cal.window_start = x.window_start
WHERE x.next_count IS NOT NULL"""

ORACLE_SQL.update({
    "filter_incidents": FILTER_INCIDENTS_SQL,
    "build_segment_feature_table": BUILD_SEGMENT_FEATURE_TABLE_SQL,
})

SEGMENT_RISK_TREND_SQL = "WITH" + SEGMENT_WINDOWS_CTE + """,
hourly AS (
    SELECT segment_id, window_start, count(traffic_report_id) AS n, sum(CAST(severity AS DECIMAL(18, 2))) AS sev
    FROM keyed GROUP BY ALL
),
occupied AS (
    SELECT segment_id, CAST(date_trunc('month', window_start) AS DATE) AS month, sum(n) AS incidents,
           count(*) AS windows, count(*) FILTER (WHERE sev >= 0.7) AS high_risk_windows,
           CAST(sum(sev) AS DOUBLE) AS severity_sum
    FROM hourly GROUP BY ALL
),
months AS (
    SELECT segment_id, month FROM occupied
    UNION
    SELECT segment_id, CAST(month + INTERVAL 1 MONTH AS DATE) FROM occupied
    WHERE month < (SELECT max(month) FROM occupied)
)
SELECT m.segment_id, m.month, coalesce(o.incidents, 0) AS incidents, coalesce(o.windows, 0) AS windows,
       coalesce(o.high_risk_windows, 0) AS high_risk_windows, coalesce(o.severity_sum, 0.0) AS severity_sum,
       coalesce(p.incidents, 0) AS prev_incidents, coalesce(o.incidents, 0) - coalesce(p.incidents, 0) AS incident_change,
       coalesce(p.high_risk_windows, 0) AS prev_high_risk_windows,
       coalesce(o.high_risk_windows, 0) - coalesce(p.high_risk_windows, 0) AS high_risk_change
FROM months m
LEFT JOIN occupied o ON o.segment_id = m.segment_id AND o.month = m.month
LEFT JOIN occupied p ON p.segment_id = m.segment_id AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)"""

ORACLE_SQL.update({
})

CLEANING_REPORT_SQL = "WITH" + SPLIT_CTE + f""",
firsts AS (
    SELECT *, count(*) OVER (PARTITION BY split, traffic_report_id) AS copies
    FROM split_rows
    QUALIFY row_number() OVER (PARTITION BY split, traffic_report_id ORDER BY ingest_seq) = 1
),
t AS (
    SELECT split, copies, {_parse('published_date')} AS pub,
           upper({_strip("coalesce(issue_reported, 'UNKNOWN')")}) AS issue,
           issue_reported IS NULL AS null_issue, agency IS NULL AS null_agency, address IS NULL AS null_address,
           traffic_report_status_date_time IS NOT NULL
               AND {_parse('traffic_report_status_date_time')} IS NULL AS bad_status,
           CASE WHEN published_date IS NULL OR latitude IS NULL OR longitude IS NULL THEN 'missing_critical'
                WHEN {_parse('published_date')} IS NULL THEN 'bad_published'
                WHEN NOT coalesce(try_cast(latitude AS DOUBLE) BETWEEN 30.10 AND 30.62
                                  AND try_cast(longitude AS DOUBLE) BETWEEN -98.10 AND -97.44, FALSE)
                    THEN 'bad_coordinates' END AS reason
    FROM firsts
),
s AS (
    SELECT *, reason IS NULL
              AND pub < max(CASE WHEN reason IS NULL THEN pub END) OVER (PARTITION BY split) - INTERVAL 730 DAY AS stale
    FROM t
)
SELECT split, sum(copies) AS rows_in, sum(copies) - count(*) AS duplicates,
       count(*) FILTER (WHERE reason = 'missing_critical') AS missing_critical,
       count(*) FILTER (WHERE reason IS DISTINCT FROM 'missing_critical' AND null_issue) AS filled_issue,
       count(*) FILTER (WHERE reason IS DISTINCT FROM 'missing_critical' AND null_agency) AS filled_agency,
       count(*) FILTER (WHERE reason IS DISTINCT FROM 'missing_critical' AND null_address) AS filled_address,
       count(*) FILTER (WHERE reason = 'bad_published') AS bad_published,
       count(*) FILTER (WHERE (reason IS NULL OR reason = 'bad_coordinates') AND bad_status) AS bad_status_time,
       count(*) FILTER (WHERE reason = 'bad_coordinates') AS bad_coordinates,
       count(DISTINCT CASE WHEN reason IS NULL THEN issue END) AS distinct_issues,
       count(*) FILTER (WHERE reason IS NULL AND stale) AS stale,
       count(*) FILTER (WHERE reason IS NULL AND NOT stale) AS rows_out,
       100.0 * count(*) FILTER (WHERE reason IS NULL AND NOT stale) / sum(copies) AS retention_pct
FROM s GROUP BY split"""

_SUMMARY_AGGS = ("count(*) AS incidents, avg(severity) AS mean_severity, min(published_date) AS first_published, "
                 "max(published_date) AS last_published")

DATA_SUMMARY_SQL = "WITH" + CELLS_CTE + f""",
d AS (
    SELECT severity, published_date, issue_reported AS issue, {_CATEGORY_CASE} AS category,
           CAST(isodow(published_date) - 1 AS VARCHAR) AS weekday, CAST(hour(published_date) AS VARCHAR) AS hour,
           CAST(cell_id AS VARCHAR) AS cell
    FROM cells
)
SELECT 'total' AS dimension, 'all' AS value, {_SUMMARY_AGGS} FROM d
UNION ALL SELECT 'issue', issue, {_SUMMARY_AGGS} FROM d GROUP BY issue
UNION ALL SELECT 'category', category, {_SUMMARY_AGGS} FROM d GROUP BY category
UNION ALL SELECT 'weekday', weekday, {_SUMMARY_AGGS} FROM d GROUP BY weekday
UNION ALL SELECT 'hour', hour, {_SUMMARY_AGGS} FROM d GROUP BY hour
UNION ALL SELECT 'cell', cell, {_SUMMARY_AGGS} FROM d WHERE cell IS NOT NULL GROUP BY cell"""

ORACLE_SQL.update({
    "cleaning_report": CLEANING_REPORT_SQL,
    "data_summary": DATA_SUMMARY_SQL,
})

FLATTEN_FORECAST_PERIODS_SQL = f"""
WITH periods AS (SELECT forecast_id, grid_point, issued_at, unnest(periods) AS p FROM forecast_documents)
SELECT forecast_id, p.number AS number, grid_point, issued_at, {_parse('p.start_time')} AS start_time,
       {_parse('p.end_time')} AS end_time, p.temperature_f AS temperature_f, p.wind_speed AS wind_speed,
       p.wind_direction AS wind_direction, p.short_forecast AS short_forecast,
       p.precip_probability.value AS precip_probability
FROM periods"""

ORACLE_SQL.update({
    "flatten_forecast_periods": FLATTEN_FORECAST_PERIODS_SQL,
})

STREAM_INCIDENT_WEATHER_SQL = "WITH" + WEATHER_FEED_CTE + f""",
firsts AS (
    SELECT * FROM incident_reports WHERE traffic_report_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY traffic_report_id ORDER BY ingest_seq) = 1
),
cleaned AS (
    SELECT traffic_report_id, {_parse('published_date')} AS published_date,
           upper({_strip("coalesce(issue_reported, 'UNKNOWN')")}) AS issue
    FROM firsts
    WHERE published_date IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
      AND {_parse('published_date')} IS NOT NULL
      AND try_cast(latitude AS DOUBLE) BETWEEN 30.10 AND 30.62 AND try_cast(longitude AS DOUBLE) BETWEEN -98.10 AND -97.44
)
SELECT c.traffic_report_id, c.published_date, c.issue AS issue_reported,
       CAST({_SEVERITY_CASE.replace('CASE issue', 'CASE c.issue')} AS DOUBLE) AS severity,
       w.temperature_c, w.precipitation_mm, w.visibility_m
FROM cleaned c LEFT JOIN weather w ON w.window_start = date_trunc('hour', c.published_date)"""

ORACLE_SQL.update({
})

SEGMENT_TREND_ALERTS_SQL = """
WITH trend AS (""" + SEGMENT_RISK_TREND_SQL + """),
last AS (SELECT max(month) AS m FROM trend WHERE windows > 0),
recent AS (SELECT t.* FROM trend t, last WHERE t.month BETWEEN CAST(last.m - INTERVAL 2 MONTH AS DATE) AND last.m)
SELECT segment_id, CAST((SELECT m FROM last) - INTERVAL 2 MONTH AS DATE) AS from_month, (SELECT m FROM last) AS to_month,
       sum(incidents) AS incidents, sum(high_risk_windows) AS high_risk_windows,
       arg_max(high_risk_windows, month) AS last_month_high_risk_windows, sum(high_risk_change) AS high_risk_rise
FROM recent GROUP BY segment_id
HAVING count(*) FILTER (WHERE high_risk_change > 0) = 3"""

ORACLE_SQL.update({
})

WEEKLY_CELL_RISK_DRIFT_SQL = "WITH" + CELLS_CTE + """,
weekly AS (
    SELECT cell_id, CAST(date_trunc('week', published_date) AS DATE) AS week_start, count(*) AS incidents
    FROM cells WHERE cell_id IS NOT NULL GROUP BY ALL
),
hist AS (
    SELECT *, coalesce(sum(incidents) OVER w, 0) AS s, coalesce(sum(incidents * incidents) OVER w, 0) AS ss,
           count(*) OVER w AS history_weeks
    FROM weekly
    WINDOW w AS (PARTITION BY cell_id ORDER BY (week_start - DATE '1970-01-05') // 7
                 RANGE BETWEEN 8 PRECEDING AND 1 PRECEDING)
)
SELECT cell_id, week_start, incidents, history_weeks, s / 8.0 AS trailing_mean,
       sqrt(greatest(ss / 8.0 - (s / 8.0) * (s / 8.0), 0.0)) AS trailing_std,
       CASE WHEN sqrt(greatest(ss / 8.0 - (s / 8.0) * (s / 8.0), 0.0)) > 0
            THEN (incidents - s / 8.0) / sqrt(greatest(ss / 8.0 - (s / 8.0) * (s / 8.0), 0.0)) END AS z_score
FROM hist"""

ORACLE_SQL.update({
})

STREAM_SEGMENT_WINDOW_COUNTS_SQL = f"""
WITH typed AS (
    SELECT traffic_report_id, ingest_seq, {_parse('published_date')} AS published_date,
           upper({_strip("coalesce(issue_reported, 'UNKNOWN')")}) AS issue,
           try_cast(latitude AS DOUBLE) AS latitude, try_cast(longitude AS DOUBLE) AS longitude,
           coalesce(address, 'UNKNOWN') AS address
    FROM incident_reports
    WHERE published_date IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
),
valid AS (
    SELECT * FROM typed
    WHERE published_date IS NOT NULL AND latitude BETWEEN 30.10 AND 30.62 AND longitude BETWEEN -98.10 AND -97.44
),
counted AS (
    SELECT * FROM valid WHERE traffic_report_id IS NULL
    UNION ALL
    SELECT * FROM valid WHERE traffic_report_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY traffic_report_id ORDER BY ingest_seq) = 1
),
keyed AS (
    SELECT traffic_report_id, CAST({_SEVERITY_CASE} AS DECIMAL(18, 2)) AS severity,
           CASE WHEN upper({_strip('address')}) = 'UNKNOWN'
                THEN CAST(round_even(latitude, 3) AS VARCHAR) || '_' || CAST(round_even(longitude, 3) AS VARCHAR)
                ELSE upper({_strip('address')}) END AS segment_id,
           date_trunc('hour', published_date) AS window_start
    FROM counted
)
SELECT segment_id, window_start, count(traffic_report_id) AS incident_count, CAST(sum(severity) AS DOUBLE) AS severity_sum
FROM keyed GROUP BY ALL"""

ORACLE_SQL.update({
})

UNIT_COVERAGE_BY_HOUR_SQL = "WITH" + RISK_CELLS_CTE + """,
hourly AS (
    SELECT CAST(hour(published_date) AS INTEGER) AS hour, cell_id, count(*) AS n, avg(severity_level) AS lvl
    FROM cells WHERE cell_id IS NOT NULL GROUP BY ALL
),
hour_risk AS (SELECT hour, cell_id, n / max(n) OVER (PARTITION BY hour) * lvl / 5.0 AS risk FROM hourly),
m AS (
    SELECT h.hour, h.risk, 200 * x.distance_deg AS minutes
    FROM hour_risk h LEFT JOIN nearest x ON x.cell_id = h.cell_id
),
cut AS (SELECT hour, quantile_cont(risk, 0.75) AS p75 FROM m GROUP BY hour)
SELECT m.hour, count(*) AS cells, avg(minutes) AS mean_minutes, max(minutes) AS max_minutes,
       100.0 * avg(CASE WHEN minutes < 10 THEN 1.0 WHEN minutes IS NOT NULL THEN 0.0 END) AS pct_under_10,
       100.0 * avg(CASE WHEN minutes < 15 THEN 1.0 WHEN minutes IS NOT NULL THEN 0.0 END) AS pct_under_15,
       sum(risk * minutes) / sum(CASE WHEN minutes IS NOT NULL THEN risk END) AS risk_weighted_minutes,
       avg(CASE WHEN risk > cut.p75 THEN minutes END) AS high_risk_mean_minutes
FROM m JOIN cut ON cut.hour = m.hour GROUP BY m.hour"""

ORACLE_SQL.update({
    "unit_coverage_by_hour": UNIT_COVERAGE_BY_HOUR_SQL,
})

# The same table in quarter hours: finer windows, the fourth following row as target, feeds by the hour that holds a window.
BUILD_QUARTER_HOUR_FEATURE_TABLE_SQL = (
    BUILD_SEGMENT_FEATURE_TABLE_SQL
    .replace("date_trunc('hour', published_date) AS window_start\n    FROM clean",
             "time_bucket(INTERVAL 15 MINUTE, published_date) AS window_start\n    FROM clean")
    .replace("lead(incident_count) OVER w AS next_count, lead(sev_dec)", "lead(incident_count, 4) OVER w AS next_count, lead(sev_dec, 4)")
    .replace(".window_start = x.window_start", ".window_start = date_trunc('hour', x.window_start)"))

BUILD_FORECAST_FEATURE_TABLE_SQL = f"""
WITH features AS ({BUILD_SEGMENT_FEATURE_TABLE_SQL}),
periods AS ({FLATTEN_FORECAST_PERIODS_SQL}),
known AS (SELECT *, date_trunc('hour', start_time) AS h FROM periods WHERE issued_at <= date_trunc('hour', start_time)),
newest AS (SELECT * FROM known
           QUALIFY rank() OVER (PARTITION BY grid_point, h ORDER BY issued_at DESC, forecast_id DESC) = 1),
ahead AS (SELECT h, avg(temperature_f) AS forecast_temperature_f, max(precip_probability) AS forecast_precip_probability,
                 max(issued_at) AS forecast_issued_at FROM newest GROUP BY h)
SELECT f.*, a.forecast_temperature_f, a.forecast_precip_probability, a.forecast_issued_at
FROM features f LEFT JOIN ahead a ON a.h = f.window_start + INTERVAL 1 HOUR"""

NEIGHBOUR_ACTIVITY_FEATURES_SQL = "WITH" + SEGMENT_WINDOWS_CTE + f""",
edges AS ({SEGMENT_KNN_EDGES_SQL}),
around AS (SELECT src AS segment_id, dst AS near FROM edges UNION SELECT dst, src FROM edges),
heard AS (
    SELECT l.split, l.segment_id, l.window_start, n.incident_count, n.severity_sum,
           date_diff('hour', n.window_start, l.window_start) AS ago
    FROM led l LEFT JOIN around a ON a.segment_id = l.segment_id
    LEFT JOIN windows n ON n.segment_id = a.near AND n.split = l.split
         AND n.window_start <= l.window_start AND n.window_start > l.window_start - INTERVAL 24 HOUR
    WHERE l.next_count IS NOT NULL
)
SELECT split, segment_id, window_start,
       """ + ",\n       ".join(
    [f"CAST(coalesce(sum(incident_count) FILTER (ago < {n}), 0) AS BIGINT) AS neighbour_incidents_{n}h" for n in (1, 4, 12, 24)]
    + [f"CAST(coalesce(sum(severity_sum) FILTER (ago < {n}), 0) AS DOUBLE) AS neighbour_severity_{n}h" for n in (1, 4, 12, 24)]) + """
FROM heard GROUP BY ALL"""

RAIN_CRASH_RATIO_SQL = "WITH" + SEGMENT_WINDOWS_CTE + "," + WEATHER_FEED_CTE + """,
hours AS (
    SELECT window_start, precipitation_mm > 1.0 AS rainy,
           CASE WHEN hour(window_start) <= 6 THEN 'night' WHEN hour(window_start) <= 10 THEN 'morning_rush'
                WHEN hour(window_start) <= 15 THEN 'midday' WHEN hour(window_start) <= 19 THEN 'evening_rush'
                ELSE 'evening' END AS time_period
    FROM weather
    WHERE precipitation_mm IS NOT NULL AND window_start BETWEEN (SELECT min(window_start) FROM keyed)
                                                            AND (SELECT max(window_start) FROM keyed)
),
exposure AS (SELECT time_period, count(*) FILTER (rainy) AS rain_hours, count(*) FILTER (NOT rainy) AS dry_hours
             FROM hours GROUP BY time_period),
counted AS (SELECT segment_id, time_period, count(*) FILTER (rainy) AS rain_crashes, count(*) FILTER (NOT rainy) AS dry_crashes
            FROM keyed JOIN hours USING (window_start) WHERE is_crash = 1
            GROUP BY GROUPING SETS ((segment_id, time_period), (time_period)))
SELECT segment_id, time_period, rain_hours, dry_hours, rain_crashes, dry_crashes,
       (rain_crashes / nullif(rain_hours, 0)) / nullif(dry_crashes / nullif(dry_hours, 0), 0) AS ratio
FROM counted JOIN exposure USING (time_period)"""

INCIDENT_CASCADES_SQL = "WITH RECURSIVE" + SEGMENT_WINDOWS_CTE + f""",
pairs AS ({NEARBY_INCIDENT_PAIRS_SQL}),
links AS (SELECT id_a AS a, id_b AS b FROM pairs UNION SELECT id_b, id_a FROM pairs),
reach AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b),
members AS (SELECT a AS id, min(b) AS cascade FROM reach GROUP BY a),
one AS (SELECT * FROM keyed WHERE traffic_report_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY traffic_report_id
                                   ORDER BY CASE split WHEN 'train' THEN 0 WHEN 'validation' THEN 1 ELSE 2 END) = 1),
placed AS (SELECT *, row_number() OVER (PARTITION BY cascade ORDER BY published_date, id) AS place
           FROM members JOIN one ON one.traffic_report_id = members.id)
SELECT max(id) FILTER (place = 1) AS cascade_id, count(*) AS incidents, CAST(sum(is_crash) AS BIGINT) AS crashes,
       CAST(coalesce(sum(is_crash) FILTER (place > 1), 0) AS BIGINT) AS secondary_crashes, count(DISTINCT segment_id) AS segments,
       CAST(sum(CAST(severity AS DECIMAL(18, 2))) AS DOUBLE) AS severity_sum, min(published_date) AS first_published,
       max(published_date) AS last_published
FROM placed GROUP BY cascade"""

ORACLE_SQL.update({
    "build_quarter_hour_feature_table": BUILD_QUARTER_HOUR_FEATURE_TABLE_SQL,
    "build_forecast_feature_table": BUILD_FORECAST_FEATURE_TABLE_SQL,
    "neighbour_activity_features": NEIGHBOUR_ACTIVITY_FEATURES_SQL,
    "rain_crash_ratio": RAIN_CRASH_RATIO_SQL,
    "incident_cascades": INCIDENT_CASCADES_SQL,
})

ONE_PER_REPORT_CTE = """
one AS (SELECT * FROM keyed WHERE traffic_report_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY traffic_report_id
                                   ORDER BY CASE split WHEN 'train' THEN 0 WHEN 'validation' THEN 1 ELSE 2 END) = 1)"""

INCIDENT_SPEED_IMPACT_SQL = "WITH" + SEGMENT_WINDOWS_CTE + "," + ONE_PER_REPORT_CTE + f""",
speeds AS (SELECT * FROM ({BUILD_LOOP_DETECTOR_FEED_SQL}) WHERE avg_speed_kmh IS NOT NULL),
kinds AS (SELECT segment_id, window_start, {_CATEGORY_CASE} AS category FROM one UNION SELECT segment_id, window_start, 'ALL' FROM one),
touched AS (SELECT DISTINCT segment_id, window_start + to_hours(h) AS window_start, category, h AS hours_after FROM kinds, range(4) t(h)),
usual AS (SELECT segment_id, hour(window_start) AS hour, avg(avg_speed_kmh) AS usual
          FROM speeds ANTI JOIN touched USING (segment_id, window_start) GROUP BY ALL)
SELECT category, CAST(hours_after AS INTEGER) AS hours_after, count(*) AS segment_hours, avg(avg_speed_kmh) AS speed_kmh,
       avg(usual) AS usual_speed_kmh, avg(avg_speed_kmh) / nullif(avg(usual), 0) AS speed_ratio, coalesce(sum(vehicle_count), 0.0) AS vehicles
FROM touched JOIN speeds s USING (segment_id, window_start) JOIN usual u ON u.segment_id = s.segment_id AND u.hour = hour(s.window_start)
GROUP BY ALL"""

OPEN_INCIDENT_LOAD_SQL = "WITH" + SEGMENT_WINDOWS_CTE + "," + ONE_PER_REPORT_CTE + """,
fleet AS (SELECT count(*) FILTER (in_service) AS units FROM response_units),
spans AS (SELECT published_date AS a, least(traffic_report_status_date_time, published_date + INTERVAL 480 MINUTE) AS b
          FROM one WHERE traffic_report_status_date_time > published_date),
parts AS (SELECT h AS window_start, greatest(a, h) AS a, least(b, h + INTERVAL 1 HOUR) AS b
          FROM spans, unnest(generate_series(date_trunc('hour', a), date_trunc('hour', b - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) t(h)),
moments AS (SELECT window_start, a AS p FROM parts UNION SELECT window_start, b FROM parts),
steps AS (SELECT window_start, p, date_diff('microsecond', p, lead(p) OVER (PARTITION BY window_start ORDER BY p)) AS micros FROM moments),
levels AS (SELECT s.window_start, s.p, s.micros, count(*) AS n FROM steps s JOIN parts x
           ON x.window_start = s.window_start AND x.a <= s.p AND x.b > s.p GROUP BY ALL),
busy AS (SELECT window_start, max(n) AS peak, sum(n * micros) / 60e6 AS minutes, sum(micros) FILTER (n > units) / 60e6 AS short
         FROM levels, fleet GROUP BY window_start),
landed AS (SELECT window_start, count(*) AS published FROM one GROUP BY window_start)
SELECT window_start, coalesce(published, 0) AS published, coalesce(peak, 0) AS peak_open, coalesce(minutes, 0.0) AS open_minutes, units,
       coalesce(short, 0.0) AS short_minutes
FROM busy FULL JOIN landed USING (window_start), fleet"""

FEATURE_DRIFT_REPORT_SQL = f"""
WITH features AS ({BUILD_SEGMENT_FEATURE_TABLE_SQL}),
typed AS (SELECT split, CAST(COLUMNS(* EXCLUDE (split, segment_id, window_start)) AS DOUBLE) FROM features),
long AS (SELECT split, feature, round(value, 9) AS value
         FROM typed UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (split))))),
sides AS (SELECT s.split AS side, l.*, l.split = 'train' AS old
          FROM (SELECT DISTINCT split FROM features WHERE split <> 'train') s JOIN long l ON l.split IN ('train', s.split)),
sums AS (SELECT side, feature, count(*) FILTER (NOT old) AS n, count(*) FILTER (old) AS old_n, count(value) FILTER (NOT old) AS k,
                count(value) FILTER (old) AS old_k, avg(value) FILTER (NOT old) AS mean, avg(value) FILTER (old) AS train_mean
         FROM sides GROUP BY ALL),
below AS (SELECT DISTINCT side, feature, value, count(*) FILTER (NOT old) OVER w AS c, count(*) FILTER (old) OVER w AS old_c
          FROM sides WHERE value IS NOT NULL WINDOW w AS (PARTITION BY side, feature ORDER BY value)),
gaps AS (SELECT side, feature, max(abs(c / nullif(k, 0) - old_c / nullif(old_k, 0))) AS distance
         FROM below JOIN sums USING (side, feature) GROUP BY ALL)
SELECT side AS split, feature, n, 1 - k / n AS null_share, 1 - old_k / nullif(old_n, 0) AS train_null_share, mean, train_mean, distance
FROM sums LEFT JOIN gaps USING (side, feature)"""

ORACLE_SQL.update({
    "incident_speed_impact": INCIDENT_SPEED_IMPACT_SQL,
    "open_incident_load": OPEN_INCIDENT_LOAD_SQL,
    "feature_drift_report": FEATURE_DRIFT_REPORT_SQL,
})
