"""DuckDB SQL for the file inventory."""

from linemill.sources.lines import LINE_TABLES

_ALL_LINES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, folder, file_name, line FROM {name}"
    for name in LINE_TABLES
)

FILE_INVENTORY_SQL = f"""
SELECT table_name, folder, file_name, count(*) AS line_count,
       count(*) - count(line) AS unreadable_lines,
       coalesce(sum(strlen(line) + 1), 0)::BIGINT AS byte_length,
       max(strlen(line))::INTEGER AS longest_line_bytes
FROM ({_ALL_LINES_SQL})
GROUP BY table_name, folder, file_name
"""
