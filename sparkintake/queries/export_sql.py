"""Shared DuckDB SQL fragments for the expected results of the query modules."""

from sparkintake.vocabulary import BILLING_COLUMNS


def with_ctes(*ctes: str) -> str:
    """Build a WITH clause from the given CTE definitions."""
    return "WITH RECURSIVE " + ",\n".join(ctes) + "\n"


def trim_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def normalize_number_sql(expr: str) -> str:
    return trim_sql(f"replace({expr}, '.', '')")


def parse_integer_sql(expr: str) -> str:
    normalized = normalize_number_sql(expr)
    return f"""CASE WHEN regexp_full_match({normalized}, '[+-]?([0-9]+,?[0-9]*|,[0-9]*)') THEN
        try_cast(regexp_extract({normalized}, '^-') || '0' || regexp_extract({normalized}, '^[+-]?([0-9]*)', 1) AS INTEGER) END"""


def parse_decimal_sql(expr: str) -> str:
    normalized = normalize_number_sql(expr)
    return f"""CASE WHEN regexp_full_match({normalized}, '[+-]?([0-9]+,?[0-9]*|,[0-9]+)([eE][+-]?[0-9]+)?') THEN
        try_cast(replace({normalized}, ',', '.') AS DECIMAL(18, 2)) END"""


def parse_date_sql(expr: str) -> str:
    year, month, day = (
        f"try_cast(split_part({expr}, '/', {part}) AS INTEGER)" for part in (3, 2, 1)
    )
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{1,5}}') THEN
        try(make_date({year}, {month}, {day})) END"""


def parse_timestamp_sql(expr: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS TIMESTAMP) END"


def findings_cte(rules_table: str, cte_name: str) -> str:
    """Build a CTE of the rule violations in ``cells``. ``rules_table`` must follow the ``feed_rules`` schema."""
    return f"""{cte_name} AS (
    SELECT * FROM (
        SELECT c.*, r.rule_id, r.rule_name, r.column_name, r.parameter,
               IF(r.parameter = 'Data;dd/MM/yyyy', {parse_date_sql("value")}, CAST({parse_timestamp_sql("value")} AS DATE)) AS day,
               length(regexp_replace(value, '[./-]', '', 'g')) AS id_length,
               CASE
                   WHEN coalesce(value, '') = '' THEN IF(rule_name = 'IsNull' OR required = 1, 'NULL_VALUE', NULL)
                   WHEN rule_name = 'ValoresIn' THEN
                       IF(parameter <> '' AND NOT list_contains(split(parameter, ', '), value), 'NOT_IN_DOMAIN', NULL)
                   WHEN rule_name = 'IsCNPJCliente' THEN
                       IF(id_length = 14 AND coalesce(person_type, 'PJ') = 'PJ'
                          OR id_length = 11 AND coalesce(person_type, 'PF') = 'PF', NULL, 'BAD_TAX_ID')
                   WHEN rule_name = 'IsNull' THEN NULL
                   WHEN parameter = 'Inteiro' THEN IF({parse_integer_sql("value")} IS NULL, 'NOT_INTEGER', NULL)
                   WHEN parameter = 'Float' THEN IF({parse_decimal_sql("value")} IS NULL, 'NOT_DECIMAL', NULL)
                   WHEN parameter IN ('Data;dd/MM/yyyy', 'Data;yyyy-MM-dd HH:mm:ss') THEN
                       CASE WHEN day IS NULL THEN 'DATE_FORMAT'
                            WHEN day <= DATE '2022-01-01' THEN 'DATE_TOO_OLD'
                            WHEN day >= DATE '2025-04-06' THEN 'DATE_IN_FUTURE' END
                   WHEN regexp_full_match(parameter, 'Texto[0-9]+') THEN
                       IF(length(value) > try_cast(substr(parameter, 6) AS DOUBLE), 'TEXT_TOO_LONG', NULL)
               END AS code
        FROM cells c JOIN {rules_table} r USING (client, file_type, slot)
        WHERE rule_name IN ('IsNull', 'IsTipo', 'ValoresIn', 'IsCNPJCliente'))
    WHERE code IS NOT NULL)"""


LISTED_ROWS = f"""listed AS (
    SELECT b.*, q.client, q.file_type, q.stored_name, [{", ".join(BILLING_COLUMNS)}] AS cell_list
    FROM billing_rows b JOIN import_queue q USING (upload_id)),
uploads AS (
    SELECT * FROM import_queue
    JOIN (SELECT upload_id, count(*) AS n_rows FROM billing_rows GROUP BY 1) USING (upload_id))"""

CELLS = f"""{LISTED_ROWS},
cells AS (
    SELECT *, '_c' || slot_no AS slot FROM (
        SELECT upload_id, line_no, client, file_type, invoice_no, item_no, person_type,
               unnest(range({len(BILLING_COLUMNS)})) AS slot_no, unnest(cell_list) AS value
        FROM listed))"""

FINDINGS = f"{CELLS},\n{findings_cte('feed_rules', 'findings')}"

# Depends on the LISTED_ROWS CTEs.
DUPLICATE_KEY_CTES = f"""feed_keys AS (
    SELECT client, file_type, rule_id AS key_rule_id, split(parameter, ', ') AS entries
    FROM feed_rules WHERE rule_name = 'IsChaveMD5'
    QUALIFY rule_id = min(rule_id) OVER (PARTITION BY client, file_type)),
keyed AS (
    SELECT *, [cell_list[try_cast(substr(entry, 3) AS INTEGER) + 1] FOR entry IN entries] AS key_cells
    FROM listed JOIN feed_keys USING (client, file_type)
    WHERE list_has_all(['_c' || n FOR n IN range({len(BILLING_COLUMNS)})], entries)),
repeated_rows AS (
    SELECT *, array_to_string([coalesce(cell, '<null>') FOR cell IN key_cells], '|') AS key_value,
           count(*) OVER same_key AS n_rows, min(line_no) OVER same_key AS first_line
    FROM keyed WINDOW same_key AS (PARTITION BY upload_id, key_cells) QUALIFY n_rows > 1),
repeated_keys AS (SELECT DISTINCT upload_id, first_line, key_value, n_rows FROM repeated_rows)"""

PENDING = """newest AS (
    SELECT * FROM import_queue QUALIFY upload_id = max(upload_id) OVER (PARTITION BY client, stored_name)),
pending AS (SELECT * FROM newest WHERE status = 'NaoIniciado' AND active = 1)"""

LOAD_TIME = "TIMESTAMP '2025-03-06 09:00:00'"

TYPED_ROWS = f"""{PENDING},
typed AS (
    SELECT upload_id, line_no, client, nullif(invoice_no, '') AS invoice_no, {parse_integer_sql("b.item_no")} AS item_no,
           IF(length(b.issue_date) = 10, {parse_date_sql("b.issue_date")}, NULL) AS issue_date,
           nullif(customer_name, '') AS customer_name, nullif(tax_id, '') AS tax_id,
           nullif(person_type, '') AS person_type, nullif(product_code, '') AS product_code,
           {parse_integer_sql("b.quantity")} AS quantity, {parse_decimal_sql("b.amount")} AS amount,
           stored_name AS source_file, {LOAD_TIME} AS loaded_at
    FROM billing_rows b JOIN import_queue USING (upload_id)),
incoming AS (SELECT * FROM typed SEMI JOIN pending USING (upload_id))"""
