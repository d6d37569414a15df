"""DuckDB SQL for the expected results of the ``history`` queries."""

from sparkintake.queries.export_sql import FINDINGS, LISTED_ROWS, TYPED_ROWS, with_ctes
from sparkintake.vocabulary import BILLING_COLUMNS

_RESEND_PAIRS = """pairs AS (
    SELECT upload_id AS later_id,
           lag(upload_id) OVER (PARTITION BY client, stored_name ORDER BY upload_id) AS earlier_id
    FROM uploads QUALIFY earlier_id IS NOT NULL)"""

_DIFFERING_COLUMNS = ", ".join(
    f"IF(a.{name} IS DISTINCT FROM b.{name}, '{name}', NULL)"
    for name in BILLING_COLUMNS
)

RESEND_ROW_CHANGES = f"""{with_ctes(LISTED_ROWS, _RESEND_PAIRS)},
firsts AS (SELECT * FROM listed QUALIFY line_no = min(line_no) OVER (PARTITION BY upload_id, invoice_no, item_no)),
later AS (SELECT * FROM pairs JOIN firsts ON upload_id = later_id),
earlier AS (SELECT * FROM pairs JOIN firsts ON upload_id = earlier_id)
SELECT coalesce(a.later_id, b.later_id) AS upload_id, coalesce(a.earlier_id, b.earlier_id) AS previous_upload_id,
       coalesce(a.invoice_no, b.invoice_no) AS invoice_no, coalesce(a.item_no, b.item_no) AS item_no,
       CASE WHEN b.line_no IS NULL THEN 'added' WHEN a.line_no IS NULL THEN 'removed' ELSE 'changed' END AS change,
       a.line_no, b.line_no AS previous_line_no,
       IF(change = 'changed', concat_ws(', ', {_DIFFERING_COLUMNS}), NULL) AS changed_columns
FROM later a FULL JOIN earlier b ON a.later_id = b.later_id
     AND a.invoice_no IS NOT DISTINCT FROM b.invoice_no AND a.item_no IS NOT DISTINCT FROM b.item_no
WHERE changed_columns IS DISTINCT FROM ''
"""

RESEND_FIX_REPORT = f"""{with_ctes(FINDINGS, _RESEND_PAIRS)},
problems AS (SELECT DISTINCT upload_id, to_json([invoice_no, item_no, rule_id || code]) AS problem FROM findings),
sizes AS (
    SELECT later_id, earlier_id,
           (SELECT count(*) FROM problems WHERE upload_id = earlier_id) AS n_before,
           (SELECT count(*) FROM problems WHERE upload_id = later_id) AS n_after,
           (SELECT count(*) FROM problems a JOIN problems b USING (problem)
            WHERE a.upload_id = later_id AND b.upload_id = earlier_id) AS n_remaining
    FROM pairs)
SELECT later_id AS upload_id, earlier_id AS previous_upload_id, n_before - n_remaining AS n_fixed, n_remaining,
       n_after - n_remaining AS n_new
FROM sizes
"""

CROSS_FILE_DUPLICATE_KEYS = f"""{with_ctes(TYPED_ROWS)}
SELECT * FROM (
    SELECT client, invoice_no, item_no, count(DISTINCT upload_id) AS n_uploads, count(*) AS n_rows,
           min(upload_id) AS first_upload_id, max(upload_id) AS last_upload_id,
           (SELECT count(*) FROM billing_final f
            WHERE f.client = i.client AND f.invoice_no = i.invoice_no AND f.item_no = i.item_no) AS n_loaded
    FROM incoming i WHERE invoice_no IS NOT NULL AND item_no IS NOT NULL GROUP BY client, invoice_no, item_no)
WHERE n_uploads >= 2 OR n_loaded >= 1
"""

IDENTICAL_DELIVERIES = """
SELECT upload_id, first(upload_id) OVER copies AS first_upload_id, octet_length(content) AS n_bytes,
       stored_name = first(stored_name) OVER copies AS same_name
FROM delivered_files JOIN import_queue USING (upload_id)
WHERE octet_length(content) > 0
WINDOW copies AS (PARTITION BY client, file_type, content ORDER BY upload_id)
QUALIFY upload_id > first_upload_id
"""

OVERLAPPING_UPLOAD_GROUPS = f"""{with_ctes(LISTED_ROWS)},
links AS (
    SELECT DISTINCT upload_id AS a, min(upload_id) OVER (PARTITION BY client, invoice_no, item_no) AS b
    FROM listed WHERE invoice_no <> '' AND item_no <> ''),
reached AS (
    SELECT upload_id, upload_id AS other FROM uploads
    UNION
    SELECT upload_id, b FROM reached JOIN (SELECT a, b FROM links UNION SELECT b, a FROM links) ON other = a)
SELECT upload_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       row_number() OVER (PARTITION BY group_id ORDER BY upload_id) AS load_order
FROM (SELECT upload_id, min(other) AS group_id FROM reached GROUP BY upload_id)
"""
