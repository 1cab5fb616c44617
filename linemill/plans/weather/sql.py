"""DuckDB SQL implementations of the weather reports."""

from linemill.plans.sql import timestamp_sql, integer_sql
from linemill.plans.stations.sql import REGISTER_SQL


def _measure_sql(start: int, width: int) -> str:
    return integer_sql(f"trim(substring(line, {start}, {width}), ' ')")


PARSED_LINES_SQL = f"""
SELECT *,
       if(length(file_name) >= 10, substring(file_name, 6, 5), NULL) AS station,
       {timestamp_sql("substring(line, 1, 13)", "%Y %m %d %H")} AS obs_hour,
       {_measure_sql(15, 5)} AS temperature
FROM weather_lines
WHERE length(line) >= 19
"""

STATION_TEMPERATURES_SQL = f"""
SELECT * FROM ({PARSED_LINES_SQL}) WHERE station IS NOT NULL AND temperature <> -9999
"""

STATION_TOTALS_SQL = f"""
SELECT station, count(*) AS temp_count, sum(temperature)::BIGINT AS temp_sum,
       (sum(temperature) // count(*))::BIGINT AS mean_temp
FROM ({STATION_TEMPERATURES_SQL})
GROUP BY station
"""

HOURLY_TEMPERATURES_SQL = f"""
SELECT station, obs_hour, arg_max(temperature, line_id) AS temperature
FROM ({STATION_TEMPERATURES_SQL})
WHERE obs_hour IS NOT NULL
GROUP BY station, obs_hour
"""

_VALID_LINES_SQL = f"""
SELECT line_id, station, obs_hour,
       nullif(m[1], -9999) AS temperature, nullif(m[2], -9999) AS dew_point,
       nullif(m[3], -9999) AS pressure, nullif(m[4], -9999) AS wind_direction,
       nullif(m[5], -9999) AS wind_speed, nullif(m[6], -9999) AS sky_cover,
       nullif(m[7], -9999) AS rain_1h, nullif(m[8], -9999) AS rain_6h
FROM (
    SELECT *, [temperature, {", ".join(_measure_sql(start, 6) for start in range(20, 61, 6))}] AS m
    FROM ({PARSED_LINES_SQL})
)
WHERE length(line) >= 61 AND station IS NOT NULL AND obs_hour IS NOT NULL AND list_count(m) = 8
"""

TYPED_OBSERVATIONS_SQL = f"SELECT DISTINCT * FROM ({_VALID_LINES_SQL})"

MEASURE_COMPLETENESS_SQL = f"""
SELECT station, year(obs_hour)::INTEGER AS obs_year, measure, count(*) AS line_count,
       count(amount) AS value_count, count(amount) / count(*) AS completeness
FROM ({_VALID_LINES_SQL})
UNPIVOT INCLUDE NULLS (amount FOR measure IN (COLUMNS(* EXCLUDE (line_id, station, obs_hour))))
GROUP BY station, obs_year, measure
"""

DAILY_SUMMARY_SQL = f"""
SELECT station, obs_hour::DATE AS obs_date, count(*) AS hour_count, min(temperature) AS min_temp,
       max(temperature) AS max_temp, avg(temperature) AS mean_temp
FROM ({HOURLY_TEMPERATURES_SQL})
GROUP BY station, obs_date
"""

CORRECTED_TEMPERATURES_SQL = f"""
WITH sides AS (
    SELECT station, obs_hour, ends_with(folder, 'corrections') AS is_change,
           arg_max(temperature, line_id) AS temperature
    FROM ({PARSED_LINES_SQL})
    WHERE station IS NOT NULL AND obs_hour IS NOT NULL AND temperature IS NOT NULL
    GROUP BY station, obs_hour, is_change
)
SELECT station, obs_hour, nullif(arg_max(temperature, is_change::INTEGER), -9999) AS temperature,
       CASE WHEN count(*) = 2 THEN 'updated' WHEN bool_or(is_change) THEN 'inserted'
            ELSE 'base' END AS origin
FROM sides
GROUP BY station, obs_hour
"""

WARMEST_STATIONS_SQL = f"""
SELECT region,
       (row_number() OVER (PARTITION BY region ORDER BY mean_temp DESC, station))::INTEGER AS place,
       station, station_name, mean_temp, temp_count
FROM ({STATION_TOTALS_SQL}) JOIN ({REGISTER_SQL}) USING (station)
QUALIFY place <= 3
"""

YEARLY_RECORDS_SQL = f"""
SELECT year(obs_hour)::INTEGER AS obs_year, record_kind, temperature, station, obs_hour
FROM (SELECT *, unnest(['high', 'low']) AS record_kind FROM ({HOURLY_TEMPERATURES_SQL}))
QUALIFY 1 = row_number() OVER (
    PARTITION BY obs_year, record_kind
    ORDER BY if(record_kind = 'high', -temperature, temperature), obs_hour, station
)
"""

MONTHLY_ANOMALIES_SQL = f"""
WITH hours AS (
    SELECT *, avg(temperature) OVER (PARTITION BY station, month(obs_hour)) AS normal_temp
    FROM ({HOURLY_TEMPERATURES_SQL})
)
SELECT station, year(obs_hour)::INTEGER AS obs_year, month(obs_hour)::INTEGER AS obs_month,
       count(*) AS hour_count, avg(temperature) AS mean_temp, normal_temp,
       avg(temperature) - normal_temp AS anomaly
FROM hours
GROUP BY station, obs_year, obs_month, normal_temp
"""

REGION_YEAR_TOTALS_SQL = f"""
WITH hours AS (
    SELECT station, temperature, year(obs_hour)::INTEGER AS obs_year,
           coalesce(region, 'unregistered') AS region
    FROM ({HOURLY_TEMPERATURES_SQL}) LEFT JOIN ({REGISTER_SQL}) USING (station)
)
SELECT ['region_year', 'region', 'year', 'all'][grouping(region, obs_year) + 1] AS total_level,
       region, obs_year, count(DISTINCT station) AS station_count, count(*) AS hour_count,
       avg(temperature) AS mean_temp
FROM hours
GROUP BY CUBE (region, obs_year)
HAVING count(*) > 0
"""

FROST_SPELLS_SQL = f"""
WITH cold AS (
    SELECT *, obs_hour - to_hours(row_number() OVER (PARTITION BY station ORDER BY obs_hour)) AS run
    FROM ({HOURLY_TEMPERATURES_SQL})
    WHERE temperature < 0
)
SELECT station, min(obs_hour) AS start_hour, max(obs_hour) AS end_hour, count(*) AS hour_count,
       min(temperature) AS min_temp
FROM cold
GROUP BY station, run
HAVING count(*) >= 6
"""

ROLLING_DAY_SQL = f"""
SELECT station, obs_hour, temperature, count(*) OVER last_day AS window_hours,
       avg(temperature) OVER last_day AS window_mean,
       max(temperature) OVER last_day - min(temperature) OVER last_day AS window_range
FROM ({HOURLY_TEMPERATURES_SQL})
WINDOW last_day AS (
    PARTITION BY station ORDER BY obs_hour RANGE BETWEEN INTERVAL 23 HOURS PRECEDING AND CURRENT ROW
)
"""

REPAIRED_SERIES_SQL = f"""
WITH hours AS ({HOURLY_TEMPERATURES_SQL}),
spikes AS (
    SELECT h.station, h.obs_hour
    FROM hours h
    JOIN hours a ON a.station = h.station AND a.obs_hour = h.obs_hour - INTERVAL 1 HOUR
    JOIN hours b ON b.station = h.station AND b.obs_hour = h.obs_hour + INTERVAL 1 HOUR
    WHERE (h.temperature - a.temperature > 100 AND h.temperature - b.temperature > 100)
       OR (a.temperature - h.temperature > 100 AND b.temperature - h.temperature > 100)
),
remaining AS (
    SELECT *, date_diff('hour', obs_hour, lead(obs_hour) OVER series) AS span,
           lead(temperature) OVER series - temperature AS rise
    FROM hours ANTI JOIN spikes USING (station, obs_hour)
    WINDOW series AS (PARTITION BY station ORDER BY obs_hour)
)
SELECT station, obs_hour, temperature, false AS is_filled FROM remaining
UNION ALL
SELECT station, obs_hour + to_hours(step), ((temperature * span + rise * step) // span)::INTEGER,
       true
FROM (SELECT *, unnest(range(1, span)) AS step FROM remaining WHERE span <= 7)
"""

WARMING_TRENDS_SQL = f"""
WITH points AS (
    SELECT station, obs_hour, temperature AS y,
           date_diff('hour', TIMESTAMP '2000-01-01', obs_hour) / 8766 AS t,
           sin(2 * pi() * t) AS s, cos(2 * pi() * t) AS c
    FROM ({HOURLY_TEMPERATURES_SQL})
),
moments AS (
    SELECT station, count(*) AS hour_count, var_pop(t) AS tt,
           covar_pop(t, s) AS ts, covar_pop(t, c) AS tc, covar_pop(t, y) AS ty,
           var_pop(s) - ts * ts / tt AS ss, var_pop(c) - tc * tc / tt AS cc,
           covar_pop(s, c) - ts * tc / tt AS sc,
           covar_pop(s, y) - ts * ty / tt AS sy, covar_pop(c, y) - tc * ty / tt AS cy,
           (sy * cc - sc * cy) / (ss * cc - sc * sc) AS sine,
           (ss * cy - sc * sy) / (ss * cc - sc * sc) AS cosine
    FROM points
    GROUP BY station
    HAVING count(DISTINCT year(obs_hour)) >= 5 AND count(DISTINCT month(obs_hour)) >= 6
)
SELECT station, hour_count, 10 * (ty - ts * sine - tc * cosine) / tt AS trend_per_decade,
       sqrt(sine * sine + cosine * cosine) AS season_amplitude
FROM moments
"""
