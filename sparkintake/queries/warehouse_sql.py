"""DuckDB reference SQL for the ``warehouse`` queries."""

from sparkintake.queries.export_sql import PENDING, TYPED_ROWS, with_ctes
from sparkintake.queries.preparation_sql import AUDIT_COLUMNS

STAGED_LOAD = f"""{with_ctes(TYPED_ROWS)}
SELECT client, source_file, count(*) - count(upload_id) AS n_before, count(upload_id) AS n_staged, count(*) AS n_after,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount
FROM (SELECT * FROM billing_final UNION ALL BY NAME SELECT * FROM incoming) GROUP BY client, source_file
"""

UPSERT_BY_UPDATE_KEY = f"""{with_ctes(TYPED_ROWS)},
winners AS (
    SELECT * EXCLUDE (upload_id, line_no) FROM incoming WHERE invoice_no IS NOT NULL AND item_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY client, invoice_no, item_no ORDER BY upload_id DESC, line_no DESC) = 1)
SELECT *, 'kept' AS action FROM billing_final ANTI JOIN winners USING (client, invoice_no, item_no)
UNION ALL SELECT *, 'updated' FROM winners SEMI JOIN billing_final USING (client, invoice_no, item_no)
UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN billing_final USING (client, invoice_no, item_no)
"""

REPLACE_RESENT_FILES = f"""{with_ctes(TYPED_ROWS)},
all_rows AS (
    SELECT *, upload_id IS NULL AND count(upload_id) OVER (PARTITION BY client, source_file) > 0 AS removed
    FROM (SELECT * FROM billing_final UNION ALL BY NAME SELECT * FROM incoming))
SELECT client, source_file, max(upload_id) AS upload_id, count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (NOT removed) AS n_rows, CAST(sum(amount) FILTER (NOT removed) AS DECIMAL(28, 2)) AS total_amount
FROM all_rows GROUP BY client, source_file
"""

RESUME_INTERRUPTED_LOAD = f"""{with_ctes(TYPED_ROWS)},
resumed AS (
    SELECT upload_id, client, stored_name AS source_file, uploaded_at
    FROM newest SEMI JOIN billing_rows USING (upload_id) WHERE status IN ('Homologando', 'Processando')),
all_rows AS (
    SELECT upload_id, client, source_file, amount, IF(loaded_at >= uploaded_at, 'removed', 'kept') AS fate
    FROM billing_final JOIN resumed USING (client, source_file)
    UNION ALL
    SELECT upload_id, client, source_file, amount, 'loaded' FROM typed SEMI JOIN resumed USING (upload_id))
SELECT upload_id, client, source_file, count(*) FILTER (fate = 'removed') AS n_removed,
       count(*) FILTER (fate = 'loaded') AS n_loaded, count(*) FILTER (fate <> 'removed') AS n_final,
       CAST(sum(amount) FILTER (fate <> 'removed') AS DECIMAL(28, 2)) AS total_amount, 'Concluido' AS status
FROM all_rows GROUP BY upload_id, client, source_file
"""

DEDUPLICATE_FINAL_TABLE = """
SELECT DISTINCT * FROM billing_final QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY client, source_file)
"""

SNAPSHOT_OVERWRITE = f"""{with_ctes(TYPED_ROWS)}
SELECT i.* EXCLUDE (upload_id, line_no) REPLACE (CAST(NULL AS VARCHAR) AS person_type), nullif(channel, '') AS channel
FROM incoming i JOIN billing_rows b ON i.upload_id = b.upload_id AND i.line_no = b.line_no
"""

SNAPSHOT_WRITE = f"""{with_ctes(TYPED_ROWS)}
SELECT upload_id, client, source_file, count(*) AS n_rows, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount
FROM incoming GROUP BY upload_id, client, source_file
"""

SNAPSHOT_SCAN = with_ctes(TYPED_ROWS) + "SELECT * FROM incoming"

CSV_WRITE = f"""
SELECT upload_id, line_no, customer_name, channel, product_name, amount, remarks, source_file, loaded_at
FROM ({AUDIT_COLUMNS})
"""

JDBC_APPEND = (
    with_ctes(TYPED_ROWS) + "SELECT * EXCLUDE (upload_id, line_no) FROM incoming"
)

JDBC_QUERY_SCAN = f"""{with_ctes(PENDING)}
SELECT upload_id, client, file_type, stored_name, original_name, status, active, uploaded_at, last_run_at FROM newest
"""
