"""DuckDB reference SQL for the ``reporting`` queries."""

from sparkintake.queries.export_sql import (
    FINDINGS,
    LISTED_ROWS,
    DUPLICATE_KEY_CTES,
    with_ctes,
)

VIOLATION_COUNTS = f"""{with_ctes(FINDINGS)}
SELECT upload_id, rule_id, code, column_name, rule_name, count(*) AS n_rows FROM findings GROUP BY ALL
"""

VIOLATION_GROUPS = f"""{with_ctes(FINDINGS)}
SELECT upload_id, rule_id, first_line, chunk_no, column_name, code, value, n_rows,
       string_agg(line_no, ', ' ORDER BY line_no) AS lines
FROM (SELECT *, min(line_no) OVER alike AS first_line, count(*) OVER alike AS n_rows,
             CAST((row_number() OVER (alike ORDER BY line_no) + 999) // 1000 AS INTEGER) AS chunk_no
      FROM findings WINDOW alike AS (PARTITION BY upload_id, rule_id, code, value))
GROUP BY ALL
"""

VIOLATION_LINE_RANGES = f"""{with_ctes(FINDINGS)}
SELECT upload_id, rule_id, min(line_no) AS first_line, max(line_no) AS last_line, column_name, code, count(*) AS n_rows
FROM (SELECT *, line_no - row_number() OVER (PARTITION BY upload_id, rule_id, code ORDER BY line_no) AS run
      FROM findings)
GROUP BY upload_id, rule_id, column_name, code, run
"""

VIOLATION_SAMPLES = f"""{with_ctes(FINDINGS, DUPLICATE_KEY_CTES)},
value_groups AS (
    SELECT upload_id, rule_id, code, value, list(line_no ORDER BY line_no) AS line_list FROM findings GROUP BY ALL
    UNION ALL
    SELECT upload_id, key_rule_id, 'DUPLICATE_KEY', key_value, list(line_no ORDER BY line_no)
    FROM repeated_rows GROUP BY upload_id, key_rule_id, key_value, first_line)
SELECT upload_id, rule_id, line_list[1] AS first_line,
       CAST(row_number() OVER (PARTITION BY upload_id, rule_id, code = 'NULL_VALUE' ORDER BY line_list[1]) AS INTEGER)
           AS sample_no,
       code, IF(length(value) > 50, left(value, 50) || '...', value) AS value, len(line_list) AS n_rows,
       IF(length(listed_lines) > 50, left(listed_lines, 50) || '...', listed_lines) AS lines
FROM (SELECT *, array_to_string(line_list, ', ') AS listed_lines FROM value_groups)
QUALIFY sample_no <= 5
"""

DUPLICATE_KEYS = (
    with_ctes(LISTED_ROWS, DUPLICATE_KEY_CTES) + "SELECT * FROM repeated_keys"
)

DUPLICATE_ROWS = f"""{with_ctes(LISTED_ROWS, DUPLICATE_KEY_CTES)}
SELECT upload_id, line_no, key_value, n_rows, customer_name, product_code, amount FROM repeated_rows
"""

FILE_DIGEST = f"""{with_ctes(FINDINGS, DUPLICATE_KEY_CTES)},
checks AS (
    SELECT upload_id, rule_id, code <> 'NULL_VALUE' AS filled,
           coalesce(column_name, slot) || ':' || IF(code = 'NULL_VALUE', 'IsNull', rule_name) AS label, count(*) AS n
    FROM findings GROUP BY ALL),
cell_totals AS (
    SELECT upload_id, CAST(sum(n) AS BIGINT) AS n, string_agg(label || '=' || n, '; ' ORDER BY rule_id, filled) AS text
    FROM checks GROUP BY upload_id),
key_totals AS (SELECT upload_id, count(*) AS n FROM repeated_keys GROUP BY upload_id)
SELECT upload_id, client, file_type, stored_name, original_name,
       IF(c.n IS NULL AND k.n IS NULL, 'pass', 'fail') AS verdict, coalesce(k.n, 0) AS n_duplicate_keys,
       coalesce(c.n, 0) AS n_findings, concat_ws('; ', 'DUPLICATE_KEY=' || k.n, c.text) AS summary
FROM uploads LEFT JOIN cell_totals c USING (upload_id) LEFT JOIN key_totals k USING (upload_id)
"""

FEED_QUALITY_MONTHLY = f"""{with_ctes(FINDINGS)},
dated AS (
    SELECT upload_id, client, file_type, CAST(date_trunc('month', uploaded_at) AS DATE) AS upload_month, n_rows
    FROM uploads),
per_upload AS (SELECT upload_id, count(*) AS found, count(DISTINCT line_no) AS bad FROM findings GROUP BY upload_id),
per_code AS (
    SELECT d.client, d.file_type, upload_month, code, count(*) AS n
    FROM dated d JOIN findings USING (upload_id) GROUP BY ALL)
SELECT client, file_type, upload_month, count(*) AS n_uploads, count(*) - count(found) AS n_clean_uploads,
       CAST(sum(n_rows) AS BIGINT) AS n_rows, CAST(coalesce(sum(bad), 0) AS BIGINT) AS n_bad_rows,
       CAST(coalesce(sum(found), 0) AS BIGINT) AS n_findings, coalesce(sum(bad), 0) / sum(d.n_rows) AS bad_share,
       (SELECT code FROM per_code c
        WHERE c.client = d.client AND c.file_type IS NOT DISTINCT FROM d.file_type AND c.upload_month = d.upload_month
        ORDER BY n DESC, code LIMIT 1) AS top_code
FROM dated d LEFT JOIN per_upload USING (upload_id) GROUP BY client, file_type, upload_month
"""

# The ``report_export`` manifest, excluding the report paths because they differ between runs.
REPORT_ENTRY_COUNTS = f"""{with_ctes(FINDINGS, DUPLICATE_KEY_CTES)}
SELECT upload_id, report, '20250306_120000' AS run_stamp, n_entries FROM (
    SELECT upload_id, 'detail' AS report, count(code) AS n_entries
    FROM uploads LEFT JOIN findings USING (upload_id) GROUP BY ALL
    UNION ALL
    SELECT upload_id, 'grouped', count(code)
    FROM uploads LEFT JOIN (SELECT DISTINCT upload_id, rule_id, code, value FROM findings) USING (upload_id)
    GROUP BY ALL
    UNION ALL
    SELECT upload_id, 'duplicate_keys', count(*) FROM repeated_keys GROUP BY ALL)
"""
