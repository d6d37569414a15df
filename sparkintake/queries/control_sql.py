"""DuckDB SQL for the expected results of the ``control`` queries."""

from sparkintake.queries.export_sql import LOAD_TIME, PENDING, with_ctes

LAYOUT_LOOKUP = """
SELECT layout_id, c.name AS client, t.name AS file_type, e.name AS extension, encoding, has_header, header,
       key_columns, count(*) OVER (PARTITION BY c.name, t.name) AS n_active
FROM layouts
JOIN catalog_names c ON c.name_id = client_id
JOIN catalog_names t ON t.name_id = file_type_id
JOIN catalog_names e ON e.name_id = extension_id
WHERE active = 1
"""

RULE_LOOKUP = """
SELECT binding_id, layout_id, rule_type_id, rule_name, column_name, parameter, required
FROM layout_rules JOIN layouts l USING (layout_id) JOIN rule_types t USING (rule_type_id)
WHERE l.active = 1 AND t.active = 1
"""

ACTIVE_FEEDS = """
SELECT feed_id, client, file_type, count(setting_id) OVER (PARTITION BY feed_id) AS n_settings, setting_id,
       target_table, target_table || 'diaria' AS staging_table, transform_sql
FROM feeds LEFT JOIN load_settings USING (client, file_type)
WHERE active = 1
QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY setting_id) = 1
"""

RULE_SETTINGS_CHECK = """
SELECT client, file_type, rule_id,
       CASE WHEN rule_name NOT IN ('IsNull', 'IsTipo', 'ValoresIn', 'IsCNPJCliente', 'IsEncoding', 'IsEncode',
                                   'IsHeader', 'IsChaveMD5', 'ColunasObrigatoriasTabela') THEN 'UNKNOWN_RULE'
            WHEN rule_name IN ('IsNull', 'IsTipo', 'ValoresIn', 'IsCNPJCliente')
                 AND NOT regexp_full_match(coalesce(slot, ''), '_c(0|[1-9][0-9]*)') THEN 'BAD_SLOT'
            WHEN rule_name = 'IsTipo' AND NOT regexp_full_match(
                     given, 'Inteiro|Float|Data;dd/MM/yyyy|Data;yyyy-MM-dd HH:mm:ss|Texto[0-9]+')
                 OR rule_name = 'IsEncoding' AND given NOT IN ('utf-8', 'windows-1252')
                 OR rule_name = 'IsHeader' AND given NOT IN ('True', 'False')
                 OR rule_name IN ('ValoresIn', 'IsChaveMD5', 'ColunasObrigatoriasTabela') AND given = ''
                 THEN 'BAD_PARAMETER'
            WHEN rule_name IN ('IsTipo', 'ValoresIn', 'IsCNPJCliente') AND coalesce(required, -1) NOT IN (0, 1)
                 THEN 'BAD_FLAG'
       END AS problem
FROM (SELECT *, coalesce(parameter, '') AS given FROM feed_rules)
WHERE problem IS NOT NULL
UNION ALL
SELECT DISTINCT client, file_type, NULL, problem
FROM (SELECT client, file_type, unnest(['IsEncoding', 'IsHeader', 'ColunasObrigatoriasTabela']) AS rule_name,
             unnest(['NO_ENCODING', 'NO_HEADER', 'NO_MANDATORY']) AS problem
      FROM feeds WHERE active = 1)
ANTI JOIN feed_rules USING (client, file_type, rule_name)
"""

LATEST_PENDING_FILES = f"""{with_ctes(PENDING)}
SELECT upload_id, client, stored_name, original_name, folder, uploaded_at FROM pending WHERE file_type = 'billing'
"""

QUEUED_FILES = """
SELECT upload_id, client, stored_name, status, active, uploaded_at
FROM import_queue WHERE file_type = 'billing' AND status IN ('NaoIniciado', 'NaFila')
"""

_LATEST_UPDATES = """latest AS (
    SELECT * FROM status_updates
    QUALIFY row_number() OVER (PARTITION BY upload_id ORDER BY changed_at DESC, update_id DESC) = 1)"""

FILE_STATUS = f"""{with_ctes(_LATEST_UPDATES)},
taken AS (
    SELECT l.* FROM latest l JOIN import_queue q USING (upload_id)
    WHERE last_run_at IS NULL OR last_run_at <= changed_at)
SELECT upload_id, status, job_name, trigger_name, workspace, changed_at AS last_run_at, true AS applied FROM taken
UNION ALL
SELECT upload_id, status, job_name, trigger_name, workspace, last_run_at, false
FROM import_queue ANTI JOIN taken USING (upload_id)
"""

STAGE_DURATIONS = """
WITH steps AS (
    SELECT client, u.status AS from_status, lead(u.status) OVER history AS to_status,
           (epoch_us(lead(changed_at) OVER history) - epoch_us(changed_at)) // 1000000 AS seconds
    FROM (SELECT DISTINCT * FROM status_updates) u JOIN import_queue USING (upload_id)
    WINDOW history AS (PARTITION BY upload_id ORDER BY changed_at, update_id))
SELECT client, from_status, to_status, count(*) AS n_steps, avg(seconds) AS mean_seconds,
       list(seconds ORDER BY seconds)[(50 * count(*) + 99) // 100] AS p50_seconds,
       list(seconds ORDER BY seconds)[(95 * count(*) + 99) // 100] AS p95_seconds, max(seconds) AS max_seconds
FROM steps WHERE to_status IS NOT NULL GROUP BY client, from_status, to_status
"""

STUCK_UPLOADS = f"""{with_ctes(PENDING, _LATEST_UPDATES)}
SELECT upload_id, client, stored_name, l.status, changed_at AS stuck_since,
       (SELECT count(DISTINCT update_id) FROM status_updates u
        WHERE u.upload_id = l.upload_id AND u.status = 'Homologando') AS n_attempts,
       client IS NOT NULL AND upload_id NOT IN (SELECT upload_id FROM newest) AS superseded
FROM latest l LEFT JOIN import_queue USING (upload_id)
WHERE l.status IN ('Homologando', 'Processando') AND changed_at < {LOAD_TIME} - INTERVAL 2 HOUR
"""

LOAD_RECONCILIATION = """
WITH mentions AS (
    SELECT client, stored_name AS source_file, upload_id, status FROM import_queue WHERE file_type = 'billing'
    UNION ALL BY NAME
    SELECT client, source_file, loaded_at, amount FROM billing_final)
SELECT client, source_file, count(upload_id) AS n_uploads, count(*) FILTER (status = 'Concluido') AS n_done,
       count(loaded_at) AS n_rows, count(DISTINCT loaded_at) AS n_loads,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount,
       CASE WHEN n_uploads = 0 THEN 'UNKNOWN_FILE'
            WHEN n_done > 0 AND n_rows = 0 THEN 'NOT_LOADED'
            WHEN n_rows > 0 AND n_done = 0 THEN 'LEFTOVER'
            WHEN n_loads > n_done THEN 'RELOADED'
            ELSE 'OK' END AS verdict
FROM mentions GROUP BY client, source_file
"""
