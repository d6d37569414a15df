"""DuckDB reference SQL for the final results of ``streams``, computed as a single batch over the full tables."""

from sparkintake.queries.export_sql import FINDINGS, LISTED_ROWS, TYPED_ROWS, with_ctes

STREAM_VIOLATION_COUNTS = f"""{with_ctes(FINDINGS)}
SELECT rule_id, code, client, file_type, column_name, count(*) AS n_findings, min(upload_id) AS first_upload_id,
       max(upload_id) AS last_upload_id
FROM findings GROUP BY ALL
"""

STREAM_DUPLICATE_KEYS = f"""{with_ctes(LISTED_ROWS)}
SELECT client, invoice_no, item_no, count(*) AS n_rows, min(upload_id) AS first_upload_id,
       max(upload_id) AS last_upload_id
FROM listed WHERE invoice_no <> '' AND item_no <> '' GROUP BY ALL HAVING count(*) > 1
"""

STREAM_FILE_STATUS = """
SELECT upload_id, status, changed_at, trigger_name, count(*) OVER history AS n_updates,
       count(*) FILTER (status = 'Erro') OVER history AS n_errors
FROM (SELECT DISTINCT * FROM status_updates)
WINDOW history AS (PARTITION BY upload_id)
QUALIFY row_number() OVER (history ORDER BY changed_at DESC, update_id DESC) = 1
"""

STREAM_STATUS_HOURLY = """
SELECT client, date_trunc('hour', changed_at) AS hour_start, count(*) AS n_updates,
       count(*) FILTER (u.status = 'Homologando') AS n_started, count(*) FILTER (u.status = 'Concluido') AS n_done,
       count(*) FILTER (u.status = 'Erro') AS n_failed,
       count(*) FILTER (received_at - changed_at > INTERVAL 1 HOUR) AS n_late
FROM (SELECT DISTINCT * FROM status_updates) u JOIN import_queue USING (upload_id) GROUP BY ALL
"""

STREAM_UPSERT_FINAL = f"""{with_ctes(TYPED_ROWS)}
SELECT * EXCLUDE (upload_id, line_no), upload_id, line_no
FROM typed WHERE invoice_no IS NOT NULL AND item_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY client, invoice_no, item_no ORDER BY upload_id DESC, line_no DESC) = 1
"""
