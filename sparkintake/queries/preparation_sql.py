"""DuckDB reference SQL for the ``preparation`` queries that need neither stored SQL nor Spark's parsers."""

from sparkintake.queries.export_sql import LOAD_TIME, TYPED_ROWS, with_ctes
from sparkintake.vocabulary import BILLING_COLUMNS

_CELLS_OR_NULL = ", ".join(f"nullif({name}, '') AS {name}" for name in BILLING_COLUMNS)

AUDIT_COLUMNS = f"""
SELECT upload_id, line_no, {_CELLS_OR_NULL}, nullif(stored_name, '') AS source_file, {LOAD_TIME} AS loaded_at
FROM billing_rows LEFT JOIN import_queue USING (upload_id)
"""

WHOLE_FILE_TRANSFORM = f"""{with_ctes(TYPED_ROWS)},
kept AS (
    SELECT *, count(*) OVER (PARTITION BY upload_id) AS n_file_rows FROM typed
    QUALIFY line_no = max(line_no) OVER (PARTITION BY upload_id, invoice_no, item_no))
SELECT upload_id, invoice_no, count(*) AS n_items, count(DISTINCT product_code) AS n_products,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount,
       rank() OVER (PARTITION BY upload_id ORDER BY sum(amount) DESC NULLS LAST) AS amount_rank, n_file_rows
FROM kept GROUP BY upload_id, invoice_no, n_file_rows
"""
