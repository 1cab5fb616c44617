"""DuckDB SQL equivalents of the station reports."""

from linemill.plans.sql import timestamp_sql, fields, integer_sql

STATION_VERSIONS_SQL = f"""
SELECT line_id, f[1] AS station, f[2] AS station_name, f[3] AS region
FROM (SELECT *, {fields()} AS f FROM station_lines)
WHERE len(f) = 3
"""

REGISTER_SQL = f"""
SELECT station, station_name, region
FROM ({STATION_VERSIONS_SQL})
QUALIFY row_number() OVER (PARTITION BY station ORDER BY line_id DESC) = 1
"""

RAW_READINGS_SQL = f"""
SELECT line_id, received_at, f[1] AS station, f[2] AS reading_time, f[3] AS temperature
FROM (SELECT *, {fields()} AS f FROM reading_lines)
WHERE len(f) = 3
"""

MEASURED_READINGS_SQL = f"""
SELECT *
FROM (
    SELECT line_id, received_at, station,
           {timestamp_sql("reading_time", "%Y%m%d%H%M")} AS reading_time,
           {integer_sql("temperature")} AS temperature
    FROM ({RAW_READINGS_SQL})
)
WHERE reading_time IS NOT NULL AND temperature <> -9999
"""

TAGGED_SOURCE_UNION_SQL = f"""
SELECT 'station' AS source_tag, station, station_name AS field_2, region AS field_3
FROM ({STATION_VERSIONS_SQL})
UNION ALL
SELECT 'reading', station, reading_time, temperature FROM ({RAW_READINGS_SQL})
"""

REGISTERED_READINGS_SQL = f"""
SELECT line_id, station, reading_time, temperature
FROM ({RAW_READINGS_SQL})
WHERE station IN (SELECT station FROM ({STATION_VERSIONS_SQL}))
"""

FEED_COVERAGE_SQL = f"""
WITH readings AS (SELECT station, count(*) AS n FROM ({RAW_READINGS_SQL}) GROUP BY station),
weather AS (
    SELECT substring(file_name, 6, 5) AS station, count(*) AS n
    FROM weather_lines WHERE length(file_name) >= 10 GROUP BY station
)
SELECT station, station_name,
       coalesce(readings.n, 0) AS reading_rows, coalesce(weather.n, 0) AS weather_rows,
       CASE WHEN station_name IS NULL THEN 'unregistered'
            WHEN reading_rows + weather_rows = 0 THEN 'silent'
            ELSE 'active' END AS status
FROM ({REGISTER_SQL}) FULL JOIN readings USING (station) FULL JOIN weather USING (station)
"""

REGISTER_CHANGES_SQL = f"""
SELECT station, line_id, lag(station_name) OVER listings AS old_name, station_name AS new_name,
       lag(region) OVER listings AS old_region, region AS new_region
FROM ({STATION_VERSIONS_SQL})
WINDOW listings AS (PARTITION BY station ORDER BY line_id)
QUALIFY old_name <> new_name OR old_region <> new_region
"""

ARRIVAL_DELAYS_SQL = f"""
SELECT station, count(*) AS reading_count, count(*) FILTER (delay < 0) AS early_count,
       quantile_cont(delay, 0.5) AS delay_p50, quantile_cont(delay, 0.95) AS delay_p95,
       quantile_cont(delay, 0.99) AS delay_p99, max(delay) AS longest_delay
FROM (
    SELECT station, floor(epoch(received_at - reading_time) / 60)::BIGINT AS delay
    FROM ({MEASURED_READINGS_SQL})
    WHERE received_at IS NOT NULL
)
GROUP BY station
"""

READING_CONFLICTS_SQL = f"""
SELECT station, reading_time, count(*) AS reading_count, min(temperature) AS min_temp,
       max(temperature) AS max_temp, arg_max(temperature, line_id) AS latest_temp
FROM ({MEASURED_READINGS_SQL})
GROUP BY station, reading_time
HAVING count(DISTINCT temperature) > 1
"""
