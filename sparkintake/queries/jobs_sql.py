"""DuckDB SQL for the expected results of the ``jobs`` queries that read no files and run no stored SQL."""

from sparkintake.queries.export_sql import (
    FINDINGS,
    DUPLICATE_KEY_CTES,
    TYPED_ROWS,
    with_ctes,
)

GATED_LOAD = f"""{with_ctes(FINDINGS, DUPLICATE_KEY_CTES, TYPED_ROWS)},
checked AS (
    SELECT upload_id FROM pending JOIN feed_rules USING (client, file_type)
    WHERE rule_name IN ('IsNull', 'IsTipo', 'ValoresIn', 'IsCNPJCliente')
      AND regexp_full_match(slot, '_c(0|[1-9][0-9]*)'))
SELECT * FROM incoming
SEMI JOIN checked USING (upload_id) ANTI JOIN findings USING (upload_id) ANTI JOIN repeated_keys USING (upload_id)
"""

QUARANTINE_BAD_ROWS = f"""{with_ctes(FINDINGS)},
refusals AS (
    SELECT upload_id, line_no, CAST(sum(n) AS BIGINT) AS n,
           string_agg(slot || ':' || code, ', ' ORDER BY slot_no, code) AS text
    FROM (SELECT upload_id, line_no, slot_no, slot, code, count(*) AS n FROM findings GROUP BY ALL)
    GROUP BY upload_id, line_no)
SELECT upload_id, line_no, invoice_no, IF(client IS NULL OR n > 0, 'quarantine', 'accepted') AS destination,
       coalesce(n, 0) AS n_findings, IF(client IS NULL, 'UNLISTED', text) AS reasons
FROM billing_rows LEFT JOIN import_queue USING (upload_id) LEFT JOIN refusals USING (upload_id, line_no)
"""
