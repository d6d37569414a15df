"""Schemas and readers for the intake tables, each stored in a folder as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sparkintake.schemas import conform_to_schema
from sparkintake.sources.database import Database
from sparkintake.storage import materialize
from sparkintake.vocabulary import BILLING_COLUMNS

_LAST_RUN_SCHEMA = "job_name string, trigger_name string, workspace string"

SCHEMAS = {
    "import_queue": "upload_id bigint, client string, file_type string, stored_name string, original_name string,"
    f" folder string, status string, active int, uploaded_at timestamp_ntz, {_LAST_RUN_SCHEMA}, last_run_at timestamp_ntz",
    "status_updates": "update_id bigint, upload_id bigint, status string, changed_at timestamp_ntz,"
    f" received_at timestamp_ntz, {_LAST_RUN_SCHEMA}",
    "delivered_files": "upload_id bigint, arrived_at timestamp_ntz, content binary",
    "billing_rows": "upload_id bigint, line_no bigint, "
    + ", ".join(f"{name} string" for name in BILLING_COLUMNS),
    "billing_final": "client string, invoice_no string, item_no int, issue_date date, customer_name string,"
    " tax_id string, person_type string, product_code string, quantity int, amount decimal(18,2),"
    " source_file string, loaded_at timestamp_ntz",
    "feeds": "feed_id bigint, client string, file_type string, active int",
    "feed_rules": "rule_id bigint, client string, file_type string, rule_name string, slot string,"
    " column_name string, parameter string, required int",
    # The last three columns are optional and are read as null if missing.
    "load_settings": "setting_id bigint, client string, file_type string, transform_sql string, target_table string,"
    " pre_load_sql string, promotion_sql string, lenient int",
    "load_scripts": "setting_id bigint, pre_load_sql string, promotion_sql string",
    "layouts": "layout_id bigint, client_id bigint, file_type_id bigint, extension_id bigint, encoding string,"
    " has_header int, header string, key_columns string, active int",
    "layout_rules": "binding_id bigint, layout_id bigint, rule_type_id bigint, column_name string, parameter string,"
    " required int",
    "rule_types": "rule_type_id bigint, rule_name string, active int",
    "catalog_names": "name_id bigint, kind string, name string",
}


class TableSource(Protocol):
    """Provides intake tables by name: either ``Tables`` or a dict of DataFrames from any source, such as a database."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


@dataclass(frozen=True)
class Tables:
    """Reads tables by name, e.g. ``tables["import_queue"]``, with explicit schemas to avoid a schema inference job."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.location(name))

    def location(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def read_from_database(database: Database, name: str, query: str) -> DataFrame:
    """Read an intake table from a database query, matching columns case-insensitively. Missing columns are null.

    The result is materialized, so the database is queried once and the whole run sees a consistent snapshot.
    """
    schema = StructType.fromDDL(SCHEMAS[name])
    source_df = database.read(
        query, split_by="upload_id" if "upload_id" in schema.names else None
    )
    return materialize(conform_to_schema(source_df, schema).select(*schema.names), name)
