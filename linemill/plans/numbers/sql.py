"""DuckDB SQL for the numeric feed reports."""

from linemill.plans.sql import (
    WHITESPACE_PATTERN,
    double_sql,
    fields,
    integer_sql,
    tokens,
)

_SPLIT_LINES_SQL = f"(SELECT *, {fields()} AS f, {tokens()} AS t FROM number_lines)"

RATINGS_SQL = f"""
SELECT f[1] AS rating_key, {double_sql("f[2]")} AS rating
FROM {_SPLIT_LINES_SQL}
WHERE feed = 'ratings' AND rating IS NOT NULL
"""

HITS_SQL = f"""
SELECT line_id, folder, file_name, line, f[1] AS item, {integer_sql("f[2]")} AS click_count
FROM {_SPLIT_LINES_SQL}
WHERE feed = 'hits' AND click_count IS NOT NULL
"""

PAYROLL_SQL = f"""
SELECT line_id, f[1] AS dept, {integer_sql("f[2]", "BIGINT")} AS amount
FROM {_SPLIT_LINES_SQL}
WHERE feed = 'payroll' AND amount IS NOT NULL
"""

PAIRS_SQL = f"""
SELECT {integer_sql("t[1]")} AS first_num, if(len(t) = 1, 0, {integer_sql("t[2]")}) AS second_num
FROM {_SPLIT_LINES_SQL}
WHERE feed = 'pairs' AND first_num IS NOT NULL AND second_num IS NOT NULL
"""

SERIALS_SQL = f"""
SELECT {integer_sql("line")} AS num, line FROM number_lines WHERE feed = 'serials' AND num IS NOT NULL
"""

LINE_AUDIT_SQL = f"""
SELECT feed, folder, file_name,
       CASE WHEN line IS NULL OR regexp_full_match(line, '{WHITESPACE_PATTERN}*') THEN 'blank'
            WHEN feed IN ('ratings', 'hits', 'payroll') AND len(f) < 2 THEN 'short'
            WHEN feed = 'ratings' AND {double_sql("f[2]")} IS NULL
              OR feed = 'hits' AND {integer_sql("f[2]")} IS NULL
              OR feed = 'payroll' AND {integer_sql("f[2]", "BIGINT")} IS NULL
              OR feed = 'serials' AND {integer_sql("line")} IS NULL
              OR feed = 'pairs' AND {integer_sql("t[1]")} IS NULL
              OR feed = 'pairs' AND len(t) > 1 AND {integer_sql("t[2]")} IS NULL THEN 'bad_number'
            WHEN feed = 'pairs' AND len(t) = 1 THEN 'defaulted'
            ELSE 'ok' END AS status,
       count(*) AS line_count, min(line_id) AS first_line_id
FROM {_SPLIT_LINES_SQL}
GROUP BY feed, folder, file_name, status
"""

TOP_CLICKS_PER_FILE_SQL = f"""
SELECT folder, file_name,
       (row_number() OVER (PARTITION BY folder, file_name ORDER BY click_count DESC))::INTEGER
           AS place,
       click_count, line
FROM (
    SELECT folder, file_name, click_count, arg_max(line, line_id) AS line
    FROM ({HITS_SQL})
    GROUP BY folder, file_name, click_count
)
QUALIFY place <= 3
"""

AMOUNT_EXTREMES_SQL = f"""
SELECT dept, count(*) AS amount_count, min(amount) AS min_amount, max(amount) AS max_amount,
       first(line_id ORDER BY amount DESC, line_id) AS max_line_id
FROM ({PAYROLL_SQL})
GROUP BY dept
"""

ITEM_CLICK_RANKING_SQL = f"""
SELECT item, total_clicks, row_number() OVER ranking AS place,
       sum(total_clicks) OVER ranking / nullif(sum(total_clicks) OVER (), 0) AS running_share
FROM (
    SELECT item, sum(click_count)::BIGINT AS total_clicks
    FROM ({HITS_SQL}) WHERE click_count >= 0 GROUP BY item
)
WINDOW ranking AS (ORDER BY total_clicks DESC, item)
"""

GROUP_MEDIANS_AND_GAPS_SQL = f"""
WITH ordered AS (
    SELECT *, second_num::BIGINT - lag(second_num) OVER (
        PARTITION BY first_num ORDER BY second_num) AS gap
    FROM ({PAIRS_SQL})
)
SELECT first_num, count(*) AS value_count, min(second_num) AS lowest,
       list_sort(list(second_num))[(count(*) + 1) // 2] AS low_median,
       max(second_num) AS highest, coalesce(max(gap), 0) AS widest_gap
FROM ordered
GROUP BY first_num
"""
