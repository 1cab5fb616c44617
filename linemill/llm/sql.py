"""Naive DuckDB SQL reference implementations of the corpus reports."""

from string import ascii_lowercase, ascii_uppercase

from linemill.llm.corpus import WORD_PATTERN
from linemill.llm.url_filter import STANDARD_RULES

_LOWERCASE_TRANSLATE_ARGS = f"'{ascii_uppercase}', '{ascii_lowercase}'"

EXACT_COPY_GROUPS_SQL = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(folded) AS text_sha256
FROM (SELECT doc_id, translate(coalesce(text, ''), {_LOWERCASE_TRANSLATE_ARGS}) AS folded FROM documents)
WINDOW same AS (PARTITION BY folded)
"""

NEAR_DUPLICATE_COMPONENTS_SQL = f"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), {_LOWERCASE_TRANSLATE_ARGS}), '{WORD_PATTERN}') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]
    ) AS shingle
    FROM words WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS MATERIALIZED (
    SELECT a.doc_id AS source, b.doc_id AS target
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, target FROM reach JOIN links ON source = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""

PAGE_VERDICTS_SQL = f"""
WITH rules AS (
    SELECT rule, verdict, split_part(rule, '/', 1) AS ending, rule[instr(rule, '/'):] AS beginning
    FROM (VALUES {", ".join(map(str, STANDARD_RULES))}) listed(rule, verdict)
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWERCASE_TRANSLATE_ARGS}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, arg_max(rule, length(rule)) AS rule,
       coalesce(arg_max(verdict, length(rule)), 'allow') AS verdict
FROM parts LEFT JOIN rules
  ON ends_with('.' || host, '.' || ending) AND starts_with(path, beginning)
GROUP BY page_id, host, path
"""
