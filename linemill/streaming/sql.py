"""DuckDB SQL for the expected contents of the streaming tables once all input is processed."""

from linemill.plans.people.sql import PROFILE_COUNTS_SQL, SEARCHES_SQL
from linemill.plans.stations.sql import MEASURED_READINGS_SQL, REGISTER_SQL
from linemill.plans.weather.sql import HOURLY_TEMPERATURES_SQL

ENRICHED_READINGS_SQL = f"""
SELECT line_id, station, reading_time, temperature, station_name, region,
       if(region IS NULL, 'unmatched', 'matched') AS route
FROM ({MEASURED_READINGS_SQL}) LEFT JOIN ({REGISTER_SQL}) USING (station)
"""

DISTINCT_READINGS_SQL = f"""
SELECT DISTINCT station, reading_time, temperature FROM ({MEASURED_READINGS_SQL})
"""

READING_WINDOWS_SQL = f"""
SELECT station, time_bucket(INTERVAL 6 HOURS, reading_time) AS window_start,
       count(on_time) AS on_time_count, count(*) - count(on_time) AS late_count,
       min(on_time) AS min_temp, max(on_time) AS max_temp, avg(on_time) AS mean_temp
FROM (
    SELECT *, if(received_at > reading_time + INTERVAL 24 HOURS, NULL, temperature) AS on_time
    FROM ({MEASURED_READINGS_SQL})
)
GROUP BY station, window_start
"""

STATION_SESSIONS_SQL = f"""
WITH paused AS (
    SELECT *, reading_time >= INTERVAL 90 MINUTES + lag(reading_time) OVER (
        PARTITION BY station ORDER BY reading_time) AS follows_pause
    FROM ({MEASURED_READINGS_SQL})
),
numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (
        PARTITION BY station ORDER BY reading_time) AS session_no
    FROM paused
)
SELECT station, min(reading_time) AS session_start, max(reading_time) AS session_end,
       count(*) AS reading_count, max(temperature) AS max_temp
FROM numbered
GROUP BY station, session_no
"""

LATEST_PROFILES_SQL = f"""
WITH snapshots AS (
    SELECT name, line_id, list(amount ORDER BY metric) AS amounts
    FROM ({PROFILE_COUNTS_SQL})
    GROUP BY name, line_id
    HAVING count(*) = 3
)
SELECT name, line_id, amounts[1] AS followers, amounts[2] AS friends, amounts[3] AS statuses,
       count(*) OVER (PARTITION BY name) AS snapshot_count
FROM snapshots
QUALIFY line_id = max(line_id) OVER (PARTITION BY name)
"""

SEARCH_LEADERS_SQL = f"""
SELECT gender,
       (row_number() OVER (PARTITION BY gender ORDER BY best_index DESC, name))::INTEGER AS place,
       name, best_index
FROM (SELECT gender, name, max(search_index) AS best_index FROM ({SEARCHES_SQL}) GROUP BY ALL)
QUALIFY place <= 3
"""

TEMPERATURE_ALERTS_SQL = f"""
WITH normals AS (
    SELECT station, month(obs_hour) AS month_no, avg(temperature) AS normal_temp,
           stddev_pop(temperature) AS spread
    FROM ({HOURLY_TEMPERATURES_SQL})
    GROUP BY station, month_no
    HAVING count(*) >= 30
)
SELECT DISTINCT line_id, station, reading_time, temperature, normal_temp, spread
FROM (SELECT *, month(reading_time) AS month_no FROM ({MEASURED_READINGS_SQL}))
JOIN normals USING (station, month_no)
WHERE abs(temperature - normal_temp) > 3 * spread
"""
