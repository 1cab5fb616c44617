"""DuckDB SQL equivalents of the file jobs' outputs, computed from the line tables."""

from linemill.plans.numbers.sql import (
    HITS_SQL,
    PAIRS_SQL,
    PAYROLL_SQL,
    RATINGS_SQL,
    SERIALS_SQL,
)
from linemill.plans.people.sql import (
    ADVERTS_SQL,
    BANDED_RESULTS_SQL,
    PROFILE_METRICS_SQL,
    SEARCHES_SQL,
)
from linemill.plans.sql import signature, tokens
from linemill.plans.stations.sql import (
    MEASURED_READINGS_SQL,
    RAW_READINGS_SQL,
    REGISTER_SQL,
    STATION_VERSIONS_SQL,
)
from linemill.plans.text.sql import TERM_FREQUENCIES_SQL
from linemill.plans.weather.sql import PARSED_LINES_SQL, STATION_TOTALS_SQL

POSTING_LISTS_SQL = f"""
SELECT word, count(*) AS file_count,
       string_agg(file_name || ':' || occurrences, ' ' ORDER BY file_name) AS postings
FROM ({TERM_FREQUENCIES_SQL})
GROUP BY word
"""

ANAGRAM_GROUPS_SQL = f"""
SELECT {signature("line")} AS signature, count(*) AS word_count,
       string_agg(line, ',' ORDER BY line) AS words
FROM word_lines
WHERE line IS NOT NULL
GROUP BY signature
"""

CITED_BY_LISTS_SQL = """
SELECT cited, count(*) AS citation_count, string_agg(citing, ',' ORDER BY citing) AS citing_list
FROM (
    SELECT split_part(line, ',', 1) AS citing, regexp_replace(line, '^[^,]*,?', '') AS cited
    FROM citation_lines
    WHERE line IS NOT NULL
)
GROUP BY cited
"""

WORD_LENGTH_PROFILE_SQL = f"""
SELECT length(word)::INTEGER AS word_length, count(*) AS occurrences, min(word) AS first_word,
       max(word) AS last_word
FROM (SELECT unnest({tokens()}) AS word FROM text_lines)
GROUP BY word_length
"""

INGESTED_FILES_SQL = """
SELECT file_name, folder, strlen(content) AS byte_length, sha256(content) AS content_sha256
FROM (
    SELECT folder, file_name, string_agg(line || chr(10), '' ORDER BY line_id) AS content
    FROM text_lines
    WHERE line IS NOT NULL AND ends_with(file_name, 'txt')
    GROUP BY folder, file_name
)
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY folder DESC) = 1
"""

INGESTED_LINES_SQL = f"""
SELECT row_number() OVER (ORDER BY file_name, text_lines.line_id) AS line_id,
       folder, file_name, line
FROM text_lines SEMI JOIN ({INGESTED_FILES_SQL}) USING (folder, file_name)
WHERE line IS NOT NULL
"""

STATION_MEANS_SQL = f"SELECT station, mean_temp FROM ({STATION_TOTALS_SQL})"

OVERALL_MEAN_SQL = f"""
SELECT 'weatherStationId' AS station, (sum(temperature) // count(*))::BIGINT AS mean_temp
FROM ({PARSED_LINES_SQL})
WHERE temperature <> -9999
HAVING count(*) > 0
"""

READINGS_WITH_LATEST_STATION_SQL = f"""
SELECT station, station_name, region, reading_time, temperature
FROM ({RAW_READINGS_SQL}) JOIN ({REGISTER_SQL}) USING (station)
"""

STATION_READING_PAIRS_SQL = f"""
SELECT station, station_name, region, reading_time, temperature
FROM ({RAW_READINGS_SQL}) JOIN ({STATION_VERSIONS_SQL}) USING (station)
"""

NAMED_READINGS_SQL = f"SELECT * EXCLUDE (region) FROM ({STATION_READING_PAIRS_SQL})"

KEY_MEANS_SQL = f"""
SELECT rating_key, avg(rating) AS mean_value FROM ({RATINGS_SQL}) GROUP BY rating_key
"""

DEPT_MAXIMA_SQL = f"""
SELECT dept, greatest(max(amount), 0) AS max_amount FROM ({PAYROLL_SQL}) GROUP BY dept
"""

TOP_CLICKS_SQL = f"""
SELECT click_count, arg_max(line, line_id) AS line
FROM ({HITS_SQL})
GROUP BY click_count
ORDER BY click_count DESC
LIMIT 3
"""

SORTED_SERIALS_SQL = f"""
SELECT row_number() OVER (ORDER BY num, line) AS sort_position, num, line FROM ({SERIALS_SQL})
"""

SORTED_PAIRS_SQL = f"""
SELECT abs(first_num % 2) AS bucket,
       row_number() OVER (PARTITION BY bucket ORDER BY first_num, second_num) AS sort_position,
       first_num, second_num
FROM ({PAIRS_SQL})
"""

SALARY_RANGES_SQL = f"""
SELECT experience, min(low) AS low, max(high) AS high, min(low) || '-' || max(high) || 'k' AS label
FROM ({ADVERTS_SQL})
GROUP BY experience
"""

ROUTED_METRICS_SQL = f"SELECT metric, name, metric_value FROM ({PROFILE_METRICS_SQL})"

TOP_SCORERS_SQL = f"""
SELECT age_band, gender, name, age, score
FROM ({BANDED_RESULTS_SQL})
QUALIFY row_number() OVER (PARTITION BY age_band, gender ORDER BY score DESC, name, age) = 1
"""

MOST_SEARCHED_SQL = f"""
SELECT gender, name, search_index, if(gender = 'female', 0, 1) AS bucket
FROM ({SEARCHES_SQL})
QUALIFY row_number() OVER (PARTITION BY gender ORDER BY search_index DESC, name) = 1
"""

STORED_BLOCKS_SQL = """
WITH files AS (
    SELECT folder, file_name,
           coalesce(string_agg(line || chr(10), '' ORDER BY line_id), '') AS content
    FROM text_lines
    WHERE ends_with(file_name, 'txt')
    GROUP BY folder, file_name
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY folder DESC) = 1
), cut AS (
    SELECT file_name, folder, sha256(content) AS restored_sha256, hex(content) AS digits,
           unnest(range(0, greatest(strlen(content), 1), 4096)) AS first_byte
    FROM files
)
SELECT file_name, first_byte // 4096 + 1 AS block_no, folder, octet_length(block) AS byte_length,
       sha256(block) AS block_sha256, restored_sha256
FROM (SELECT *, unhex(substring(digits, 2 * first_byte + 1, 2 * 4096)) AS block FROM cut)
"""

CHAINED_TOP_CLICKS_SQL = f"""
WITH leaders AS (
    SELECT row_number() OVER (ORDER BY folder, file_name, click_count) AS place, click_count, line
    FROM (
        SELECT folder, file_name, click_count, arg_max(line, line_id) AS line
        FROM ({HITS_SQL})
        GROUP BY folder, file_name, click_count
        QUALIFY row_number() OVER (PARTITION BY folder, file_name ORDER BY click_count DESC) <= 3
    )
), merged AS (
    SELECT click_count, arg_max(line, place) AS line
    FROM leaders GROUP BY click_count ORDER BY click_count DESC LIMIT 3
)
SELECT 1 AS step_no, place AS line_no, click_count, line FROM leaders
UNION ALL
SELECT 2, row_number() OVER (ORDER BY click_count), click_count, line FROM merged
"""

ARCHIVED_READINGS_SQL = f"""
SELECT 'hrly_' || station || '.txt' AS file_name,
       row_number() OVER (PARTITION BY station ORDER BY reading_time) AS line_no,
       strftime(reading_time, '%Y %m %d %H') || lpad(temperature::VARCHAR, 6, ' ')
           || repeat(' -9999', 7) AS line
FROM (
    SELECT * FROM ({MEASURED_READINGS_SQL})
    WHERE regexp_full_match(station, '[0-9]{{5}}') AND temperature BETWEEN -9998 AND 99999
    QUALIFY row_number() OVER (
        PARTITION BY station, date_trunc('hour', reading_time) ORDER BY reading_time, line_id DESC
    ) = 1
)
"""
