"""DuckDB SQL for the expected results of the ``cell_rules`` queries."""

from sparkintake.queries.control_sql import LAYOUT_LOOKUP
from sparkintake.queries.export_sql import (
    CELLS,
    FINDINGS,
    parse_decimal_sql,
    findings_cte,
    parse_integer_sql,
    normalize_number_sql,
    trim_sql,
    with_ctes,
)

APPLY_RULESET = (
    with_ctes(FINDINGS)
    + "SELECT upload_id, line_no, rule_id, column_name, value, code FROM findings"
)

RULE_REQUIRED = APPLY_RULESET + " WHERE code = 'NULL_VALUE'"
RULE_INTEGER = APPLY_RULESET + " WHERE code = 'NOT_INTEGER'"
RULE_DECIMAL = APPLY_RULESET + " WHERE code = 'NOT_DECIMAL'"
RULE_DATE = APPLY_RULESET + " WHERE code LIKE 'DATE%' AND parameter = 'Data;dd/MM/yyyy'"
RULE_TIMESTAMP = (
    APPLY_RULESET
    + " WHERE code LIKE 'DATE%' AND parameter = 'Data;yyyy-MM-dd HH:mm:ss'"
)
RULE_MAX_LENGTH = APPLY_RULESET + " WHERE code = 'TEXT_TOO_LONG'"
RULE_DOMAIN = APPLY_RULESET + " WHERE code = 'NOT_IN_DOMAIN'"
RULE_TAX_ID = APPLY_RULESET + " WHERE code = 'BAD_TAX_ID'"

CUSTOM_RULE_CHECK_DIGITS = """
WITH ids AS (
    SELECT upload_id, line_no, tax_id AS value, regexp_replace(tax_id, '[./-]', '', 'g') AS id, length(id) AS size
    FROM billing_rows WHERE size IN (11, 14)),
sums AS (
    SELECT upload_id, line_no, value, id, size, place,
           sum((ascii(id[place - step]) - 48) * IF(size = 14, (step - 1) % 8 + 2, step + 1)) % 11 AS remainder
    FROM (SELECT *, unnest(range(1, place)) AS step FROM (SELECT *, unnest([size - 1, size]) AS place FROM ids))
    GROUP BY ALL)
SELECT upload_id, line_no, value,
       CASE WHEN NOT regexp_full_match(id, '[0-9]+') THEN 'NOT_DIGITS'
            WHEN id = repeat(id[1], size) THEN 'SAME_DIGITS'
            WHEN bool_or(ascii(id[place]) - 48 <> IF(remainder < 2, 0, 11 - remainder)) THEN 'BAD_CHECK_DIGIT'
       END AS code
FROM sums GROUP BY upload_id, line_no, value, id, size HAVING code IS NOT NULL
"""

SILENT_NUMBER_CHANGES = rf"""{with_ctes(CELLS)}
SELECT upload_id, line_no, rule_id, column_name, value,
       CAST(IF(parameter = 'Inteiro', {parse_integer_sql("value")}, {parse_decimal_sql("value")}) AS DECIMAL(18, 2)) AS read_as,
       CASE WHEN contains(value, '.') AND (contains(split_part(value, ',', 2), '.') OR NOT regexp_full_match(
                split_part({trim_sql("value")}, ',', 1), '[+-]?[0-9]{{1,3}}(\.[0-9]{{3}})+')) THEN 'MISPLACED_DOT'
            WHEN parameter = 'Inteiro' THEN IF(regexp_matches(split_part(value, ',', 2), '[1-9]'), 'FRACTION_CUT', NULL)
            WHEN try_cast(replace({normalize_number_sql("value")}, ',', '.') AS DECIMAL(38, 20)) <> read_as THEN 'ROUNDED'
       END AS reason
FROM cells JOIN feed_rules USING (client, file_type, slot)
WHERE rule_name = 'IsTipo' AND parameter IN ('Inteiro', 'Float') AND read_as IS NOT NULL AND reason IS NOT NULL
"""

RULE_CHANGE_IMPACT = f"""{with_ctes(FINDINGS)},
sole_layouts AS (SELECT * FROM ({LAYOUT_LOOKUP}) WHERE n_active = 1),
catalog_rules AS (
    SELECT client, file_type, binding_id AS rule_id, rule_name, column_name, parameter, required,
           '_c' || (list_position(split(nullif(header, ''), ','), column_name) - 1) AS slot
    FROM sole_layouts JOIN layout_rules USING (layout_id) JOIN rule_types USING (rule_type_id)
    WHERE active = 1),
{findings_cte("catalog_rules", "new_findings")},
hits AS (
    SELECT client, file_type, slot, code, upload_id, line_no, bool_or(is_new) AS by_new, bool_or(NOT is_new) AS by_old
    FROM (SELECT *, false AS is_new FROM findings UNION ALL SELECT *, true FROM new_findings)
    SEMI JOIN sole_layouts USING (client, file_type)
    GROUP BY ALL)
SELECT client, file_type, slot, code, count(*) FILTER (by_old AND by_new) AS n_both,
       count(*) FILTER (NOT by_new) AS n_old_only, count(*) FILTER (NOT by_old) AS n_new_only
FROM hits GROUP BY ALL
"""
