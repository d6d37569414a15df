"""DuckDB SQL for the expected result of the ``destinations`` query that runs no stored SQL."""

from sparkintake.queries.export_sql import LOAD_TIME, TYPED_ROWS, with_ctes

LOAD_FEED_DESTINATIONS = f"""{with_ctes(TYPED_ROWS)},
served AS (SELECT * FROM pending SEMI JOIN (SELECT * FROM feeds WHERE active = 1) USING (client, file_type)),
loaded AS (
    SELECT upload_id, count(*) AS n, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount
    FROM incoming SEMI JOIN served USING (upload_id) GROUP BY upload_id)
SELECT upload_id, client, file_type, IF(n > 0, 'Concluido', status) AS status,
       IF(n > 0, {LOAD_TIME}, last_run_at) AS last_run_at, coalesce(n, 0) AS n_loaded, total_amount
FROM import_queue LEFT JOIN loaded USING (upload_id)
"""
