"""DuckDB SQL for the expected result of the only ``files`` query that does not depend on file contents."""

from sparkintake.queries.control_sql import LAYOUT_LOOKUP

FILE_FORMAT_CHECK = rf"""
SELECT upload_id, stored_name, written AS extension, written IN ('csv', 'CSV', 'xlsx') AS accepted,
       l.extension AS expected_extension, lower(written) = lower(l.extension) AS matches_layout
FROM (SELECT *, regexp_extract(stored_name, '\.([^.]*)$', 1) AS written FROM import_queue)
SEMI JOIN delivered_files USING (upload_id)
LEFT JOIN (SELECT * FROM ({LAYOUT_LOOKUP}) WHERE n_active = 1) l USING (client, file_type)
"""
