"""Tests for the main job with its source tables, destination and status updates in a relational database."""

from __future__ import annotations

from dataclasses import replace

import pytest
from sparkintake.connections import Connections

CONNECTIONS_TOML = '''
[[source]]
url = "${INTAKE_DATABASE}"
tables.import_queue = """SELECT id AS upload_id, 'Acme' AS client, 'billing' AS file_type, name AS stored_name,
                                '/from acme/' AS folder, state AS status, 1 AS active FROM uploads"""

[destination]
url = "${INTAKE_DATABASE}"
max_connections = 2

[status]
url = "${INTAKE_DATABASE}"
table = "changes"
script = """UPDATE uploads SET state = (SELECT status FROM changes WHERE upload_id = uploads.id
                                        ORDER BY update_id DESC FETCH FIRST ROW ONLY)
            WHERE id IN (SELECT upload_id FROM changes)"""
'''

SETUP_STATEMENTS = (
    "CREATE TABLE uploads (id INT, name VARCHAR(80), state VARCHAR(80))",
    """INSERT INTO uploads VALUES (1, 'good.csv', 'NaoIniciado'), (2, 'good.csv', 'NaoIniciado'),
                                  (3, 'ragged.csv', 'NaoIniciado'), (4, '../../outside.csv', 'NaoIniciado')""",
    """CREATE TABLE changes (update_id BIGINT, upload_id BIGINT, status VARCHAR(80), changed_at TIMESTAMP,
                             received_at TIMESTAMP, job_name VARCHAR(80), trigger_name VARCHAR(80),
                             workspace VARCHAR(80))""",
    "CREATE TABLE sales (client VARCHAR(80), n INT, source_file VARCHAR(80), loaded_at TIMESTAMP)",
    "CREATE TABLE salesdiaria AS SELECT * FROM sales WITH NO DATA",
)


def test_rejects_unknown_config_section(spark):
    with pytest.raises(ValueError, match="destinaton"):
        Connections(spark, {"destinaton": {}})
