"""Queries that profile each feed's billing rows, to help write and review its validation rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkintake.operators import profile, slot_model
from sparkintake.operators.key_search import find_minimal_keys
from sparkintake.operators.quality import sample_per_feed
from sparkintake.operators.rules import with_row_findings
from sparkintake.queries.export import Export
from sparkintake.session import run_concurrently
from sparkintake.sources.deliveries import CSV, build_expected_files, read_deliveries
from sparkintake.storage import materialize
from sparkintake.vocabulary import BILLING_COLUMNS, FEED_KEY

KEY_CANDIDATES = (
    "invoice_no",
    "series",
    "item_no",
    "issue_date",
    "order_no",
    "branch_code",
    "customer_code",
    "product_code",
)
AMOUNT_PERCENTILES = (1, 25, 50, 75, 99)
FREQUENT_VALUE_THRESHOLD = 0.0015
SAMPLE_ROWS = 2_000


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the blanks, distinct values, lengths and value types in every column of every feed."""
    return profile.profile_columns(Export(spark, folder).rows(), BILLING_COLUMNS)


def suggest_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest an initial rule for each column of each feed, and also save the suggestions in the rule table format."""
    export = Export(spark, folder)
    suggestions_df = materialize(
        profile.propose_rules(export.rows(), BILLING_COLUMNS), "proposals"
    )
    export.new_table("suggested_rules").append(
        profile.as_rule_rows(suggestions_df, BILLING_COLUMNS)
    )
    return suggestions_df


def discover_feed_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find each feed's minimal candidate keys: column sets that are at least 95% distinct within uploads."""
    export = Export(spark, folder)
    return find_minimal_keys(export.rows(), KEY_CANDIDATES)


def approx_column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct values in every column of every feed."""
    return profile.estimate_cardinality(Export(spark, folder).rows(), BILLING_COLUMNS)


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each feed's amount quantiles, to help detect outliers such as a misplaced decimal separator."""
    return profile.estimate_quantiles(
        Export(spark, folder).rows(), "amount", AMOUNT_PERCENTILES
    )


def approx_frequent_bad_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent invalid values in each feed's findings."""
    return profile.frequent_bad_values(
        Export(spark, folder).findings(*FEED_KEY), FREQUENT_VALUE_THRESHOLD
    )


def sampled_violation_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each feed's invalid row rate from a random sample, and save the sample with its findings."""
    export = Export(spark, folder)
    sample_df = sample_per_feed(export.rows(), SAMPLE_ROWS)
    checked_df = with_row_findings(sample_df, export.feeds(), export.rulebook)
    checked_df = checked_df.select(
        "upload_id", "line_no", *FEED_KEY, "n_rows", *BILLING_COLUMNS, "findings"
    )
    saved_df = export.new_reports().save("sample", checked_df)
    agg_exprs = F.count("*").alias("n_sampled"), F.expr(
        "avg(int(size(findings) > 0)) AS bad_share"
    )
    return saved_df.groupBy(*FEED_KEY, "n_rows").agg(*agg_exprs)


def learn_column_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a model on the billing rows, then classify the columns of billing CSV files by value alone."""
    export = Export(spark, folder)
    uploads_df = build_expected_files(export.queue, export.feeds()).where(
        f"file_type = 'billing' AND kind = '{CSV}'"
    )
    model = slot_model.train(export["billing_rows"], BILLING_COLUMNS)
    saved_model, cells_df = run_concurrently(
        spark,
        lambda: export.new_table("slot_model").overwrite(model),
        lambda: read_deliveries(uploads_df, export.land_files(uploads_df)).data_cells(),
    )
    return slot_model.predict(cells_df, saved_model, len(BILLING_COLUMNS))
