"""DuckDB SQL equivalents of the text reports."""

from linemill.plans.sql import signature, tokens

_LOWER_TOKENS_SQL = tokens("lower(line)")

_POSITIONS_SQL = f"""
SELECT line_id, folder, file_name, unnest(words) AS word, generate_subscripts(words, 1) AS word_no
FROM (SELECT *, {_LOWER_TOKENS_SQL} AS words FROM text_lines)
"""

WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS occurrences
FROM (SELECT unnest({tokens()}) AS word FROM text_lines)
GROUP BY word
"""

TERM_FREQUENCIES_SQL = f"""
SELECT word, file_name, count(*) AS occurrences FROM ({_POSITIONS_SQL}) GROUP BY word, file_name
"""

FILE_KEYWORDS_SQL = f"""
WITH counts AS ({TERM_FREQUENCIES_SQL}),
scored AS (
    SELECT *, occurrences * ln(
        (SELECT count(DISTINCT file_name) FROM counts) / count(*) OVER (PARTITION BY word)
    ) AS score
    FROM counts
)
SELECT file_name,
       (row_number() OVER (PARTITION BY file_name ORDER BY round(score, 9) DESC, word))::INTEGER
           AS place,
       word, occurrences, score
FROM scored
QUALIFY place <= 5
"""

RANKED_FILE_SEARCH_SQL = f"""
WITH counts AS ({TERM_FREQUENCIES_SQL}),
documents AS (SELECT file_name, sum(occurrences) AS length FROM counts GROUP BY file_name),
holders AS (SELECT word, count(*) AS files FROM counts GROUP BY word),
terms AS (
    SELECT search_text, unnest(string_split(search_text, ' ')) AS word
    FROM (VALUES ('velmar'), ('velmar toskin'), ('toskin ruvane')) AS searches(search_text)
),
scored AS (
    SELECT search_text, file_name, sum(
        ln(1 + ((SELECT count(*) FROM documents) - files + 0.5) / (files + 0.5))
        * 2.2 * occurrences
        / (occurrences + 1.2 * (0.25 + 0.75 * length / (SELECT avg(length) FROM documents)))
    ) AS score
    FROM terms JOIN counts USING (word) JOIN holders USING (word) JOIN documents USING (file_name)
    GROUP BY search_text, file_name
)
SELECT search_text,
       (row_number() OVER (
           PARTITION BY search_text ORDER BY round(score, 9) DESC, file_name))::INTEGER AS place,
       file_name, score
FROM scored
QUALIFY place <= 10
"""

PHRASE_OCCURRENCES_SQL = f"""
SELECT line_id, word_no::INTEGER AS word_no, folder, file_name
FROM ({_POSITIONS_SQL})
QUALIFY word = 'velmar' AND lead(word) OVER (PARTITION BY line_id ORDER BY word_no) = 'toskin'
"""

WORD_COOCCURRENCE_SQL = f"""
WITH positions AS ({_POSITIONS_SQL})
SELECT least(a.word, b.word) AS word_a, greatest(a.word, b.word) AS word_b, count(*) AS pair_count
FROM positions a JOIN positions b ON a.line_id = b.line_id AND b.word_no - a.word_no IN (1, 2)
WHERE a.word <> b.word
GROUP BY word_a, word_b
HAVING pair_count >= 5
"""

UNLISTED_WORD_ANAGRAMS_SQL = f"""
WITH used AS (
    SELECT rtrim(word, '.,:?') AS bare, count(*) AS occurrences FROM ({_POSITIONS_SQL}) GROUP BY bare
),
listed AS (SELECT DISTINCT lower(trim(line, ' ')) AS entry FROM word_lines WHERE line IS NOT NULL)
SELECT bare AS word, occurrences, count(entry) AS anagram_count, min(entry) AS suggestion
FROM used LEFT JOIN listed ON {signature("bare")} = {signature("entry")}
WHERE bare <> '' AND bare NOT IN (SELECT entry FROM listed)
GROUP BY bare, occurrences
"""
