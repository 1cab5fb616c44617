"""DuckDB SQL for the email, job advert, social account and exam reports."""

from linemill.plans.sql import fields, integer_sql


def _pay_bound_sql(position: int) -> str:
    return integer_sql(
        f"regexp_replace(string_split(f[3], '-')[{position}], '[^0-9]', '', 'g')"
    )


NORMALISED_ADDRESSES_SQL = r"""
SELECT lower(trim(line, ' ')) AS address, regexp_extract(address, '^[^@]*@([^.]*)\.', 1) AS provider
FROM mail_lines
WHERE provider <> ''
"""

ADDRESS_COUNTS_SQL = """
SELECT line AS address, line[instr(line, '@') + 1 : instr(line, '.') - 1] AS provider,
       count(*) AS occurrences
FROM mail_lines
WHERE instr(line, '@') < instr(line, '.')
GROUP BY line
"""

PROVIDER_SUMMARY_SQL = f"""
SELECT provider, sum(n)::BIGINT AS line_count, count(*) AS address_count,
       first(address ORDER BY n DESC, address) AS top_address, max(n) AS top_count
FROM (SELECT provider, address, count(*) AS n FROM ({NORMALISED_ADDRESSES_SQL}) GROUP BY ALL)
GROUP BY provider
"""

ADVERTS_SQL = f"""
SELECT *, (low::DOUBLE + high) / 2 AS pay
FROM (
    SELECT line_id, f[1] AS job_role, f[2] AS experience, {_pay_bound_sql(1)} AS low, {_pay_bound_sql(2)} AS high
    FROM (SELECT *, {fields()} AS f FROM salary_lines)
)
WHERE low IS NOT NULL AND high IS NOT NULL
"""

PAY_QUARTILES_SQL = f"""
SELECT experience, count(*) AS advert_count, quantile_cont(pay, 0.25) AS pay_p25,
       quantile_cont(pay, 0.5) AS pay_p50, quantile_cont(pay, 0.75) AS pay_p75
FROM ({ADVERTS_SQL})
GROUP BY experience
"""

PROFILE_METRICS_SQL = f"""
SELECT line_id, f[1] AS name, unnest(['follower', 'friend', 'statuses']) AS metric,
       unnest(f[3:5]) AS metric_value
FROM (SELECT *, {fields()} AS f FROM profile_lines)
WHERE len(f) >= 5
"""

PROFILE_COUNTS_SQL = f"""
SELECT line_id, name, metric, {integer_sql("metric_value", "BIGINT")} AS amount
FROM ({PROFILE_METRICS_SQL})
WHERE amount >= 0
"""

SEARCHES_SQL = f"""
SELECT line_id, f[1] AS name, f[2] AS gender, {integer_sql("f[3]")} AS search_index
FROM (SELECT *, {fields()} AS f FROM search_lines)
WHERE search_index IS NOT NULL
"""

LEADING_ACCOUNTS_SQL = f"""
SELECT metric,
       (row_number() OVER (PARTITION BY metric ORDER BY latest_value DESC, name))::INTEGER AS place,
       name, latest_value, latest_value - first_value AS growth
FROM (
    SELECT metric, name, arg_max(amount, line_id) AS latest_value,
           arg_min(amount, line_id) AS first_value
    FROM ({PROFILE_COUNTS_SQL})
    GROUP BY metric, name
)
QUALIFY place <= 10
"""

INTEREST_CORRELATION_SQL = f"""
WITH interest AS (
    SELECT name, arg_max(gender, line_id) AS gender, arg_max(search_index, line_id) AS x
    FROM ({SEARCHES_SQL}) WHERE search_index >= 0 GROUP BY name
),
audience AS (
    SELECT name, arg_max(amount, line_id) AS y
    FROM ({PROFILE_COUNTS_SQL}) WHERE metric = 'follower' GROUP BY name
)
SELECT gender, count(*) AS person_count,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1,
          corr(ln(1 + x::DOUBLE), ln(1 + y::DOUBLE)), NULL) AS correlation
FROM interest JOIN audience USING (name)
GROUP BY gender
"""

EXPORTED_RESULTS_SQL = f"""
SELECT line_id, p[1] AS name, {integer_sql("p[2]")} AS age, p[3] AS gender, {integer_sql("p[4]")} AS score
FROM (SELECT *, string_split(regexp_replace(line, '(<tab>)+$', ''), '<tab>') AS p FROM score_lines)
WHERE len(p) = 4
"""

BANDED_RESULTS_SQL = f"""
SELECT *, CASE WHEN age <= 20 THEN 0 WHEN age <= 50 THEN 1 ELSE 2 END AS age_band
FROM ({EXPORTED_RESULTS_SQL})
WHERE age IS NOT NULL AND score IS NOT NULL
"""

STANDINGS_SQL = f"""
SELECT line_id, name, age_band, gender, score,
       rank() OVER (PARTITION BY age_band, gender ORDER BY score DESC) AS place,
       cume_dist() OVER (PARTITION BY age_band, gender ORDER BY score) AS share_at_or_below
FROM ({BANDED_RESULTS_SQL})
"""
