"""DuckDB reference SQL for ``profiling``, including exact values for its approximate queries."""

from sparkintake.queries.export_sql import (
    CELLS,
    FINDINGS,
    LISTED_ROWS,
    parse_date_sql,
    parse_decimal_sql,
    parse_integer_sql,
    parse_timestamp_sql,
    with_ctes,
)
from sparkintake.queries.profiling import KEY_CANDIDATES

COLUMN_PROFILE = f"""{with_ctes(CELLS)}
SELECT client, file_type, slot, count(*) AS n_rows, count(*) - count(value) AS n_null,
       count(*) FILTER (value = '') AS n_empty, count(DISTINCT nullif(value, '')) AS n_distinct,
       CAST(min(length(nullif(value, ''))) AS INTEGER) AS min_length,
       CAST(max(length(nullif(value, ''))) AS INTEGER) AS max_length,
       count({parse_integer_sql("value")}) AS n_integer, count({parse_decimal_sql("value")}) AS n_decimal,
       count({parse_date_sql("value")}) AS n_date, count({parse_timestamp_sql("value")}) AS n_timestamp
FROM cells GROUP BY client, file_type, slot
"""

SUGGEST_RULES = f"""{with_ctes(CELLS)},
fits AS (
    SELECT client, file_type, slot, count(*) AS n_rows, count(nullif(value, '')) AS n_filled,
           count({parse_date_sql("value")}) AS n_date, count({parse_timestamp_sql("value")}) AS n_timestamp,
           count({parse_integer_sql("value")}) FILTER (value NOT LIKE '%,%') AS n_integer,
           count({parse_decimal_sql("value")}) AS n_decimal,
           list(length(value) ORDER BY length(value)) FILTER (value <> '') AS lengths
    FROM cells GROUP BY client, file_type, slot HAVING n_filled > 0),
choices AS (
    SELECT *, CASE WHEN 10 * n_date >= 9 * n_filled THEN {{'name': 'Data;dd/MM/yyyy', 'n': n_date}}
                   WHEN 10 * n_timestamp >= 9 * n_filled THEN {{'name': 'Data;yyyy-MM-dd HH:mm:ss', 'n': n_timestamp}}
                   WHEN 10 * n_integer >= 9 * n_filled THEN {{'name': 'Inteiro', 'n': n_integer}}
                   WHEN 10 * n_decimal >= 9 * n_filled THEN {{'name': 'Float', 'n': n_decimal}}
                   ELSE {{'name': 'Texto' || longest, 'n': len([n FOR n IN lengths IF n <= longest])}} END AS choice
    FROM (SELECT *, lengths[(99 * n_filled + 99) // 100] AS longest FROM fits))
SELECT client, file_type, slot, choice.name AS parameter, CAST(100 * n_filled >= 95 * n_rows AS INTEGER) AS required,
       n_filled, choice.n AS n_fitting
FROM choices
"""

_CANDIDATES = ", ".join(KEY_CANDIDATES)
_GROUPED_NAMES = ", ".join(
    f"IF(grouping({name}) = 0, '{name}', NULL)" for name in KEY_CANDIDATES
)

DISCOVER_FEED_KEYS = f"""{with_ctes(LISTED_ROWS)},
qualifying AS (
    SELECT client, file_type, left_out, key_columns, count(*) AS n_distinct, CAST(sum(n) AS BIGINT) AS n_rows
    FROM (SELECT client, file_type, grouping({_CANDIDATES}) AS left_out,
                 concat_ws(', ', {_GROUPED_NAMES}) AS key_columns, count(*) AS n
          FROM listed GROUP BY client, file_type, upload_id, CUBE ({_CANDIDATES}))
    WHERE key_columns <> '' GROUP BY ALL HAVING 100 * n_distinct >= 95 * n_rows)
SELECT client, file_type, key_columns, CAST(len(split(key_columns, ', ')) AS INTEGER) AS n_columns, n_distinct, n_rows
FROM qualifying k
WHERE NOT EXISTS (
    SELECT 1 FROM qualifying s
    WHERE s.client = k.client AND s.file_type IS NOT DISTINCT FROM k.file_type
      AND s.left_out <> k.left_out AND s.left_out & k.left_out = k.left_out)
"""

AMOUNTS_BY_FEED = f"""{with_ctes(LISTED_ROWS)}
SELECT client, file_type, list(value ORDER BY value) AS amounts
FROM (SELECT client, file_type, {parse_decimal_sql("amount")} AS value FROM listed) WHERE value IS NOT NULL GROUP BY ALL
"""

BAD_VALUE_COUNTS = f"""{with_ctes(FINDINGS)}
SELECT rule_id, value, client, file_type, column_name, sum(count(*)) OVER (PARTITION BY client, file_type) AS n_total,
       count(*) AS n
FROM findings WHERE code <> 'NULL_VALUE' GROUP BY rule_id, value, client, file_type, column_name
"""

BAD_ROW_SHARES = f"""{with_ctes(FINDINGS)}
SELECT client, file_type, count(*) AS n_rows, count(is_bad) / count(*) AS bad_share
FROM listed LEFT JOIN (SELECT DISTINCT upload_id, line_no, true AS is_bad FROM findings) USING (upload_id, line_no)
GROUP BY client, file_type
"""
