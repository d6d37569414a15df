"""Profile each feed's columns to help write and review its validation rules.

The profiling functions take rows with ``client`` and ``file_type``, and the names of their cell columns in slot order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkintake import vocabulary as words
from sparkintake.catalog.model import materialize_feed_summary
from sparkintake.functions import values
from sparkintake.operators.rules import NULL_VALUE
from sparkintake.operators.skew import percentile
from sparkintake.operators.slots import slot_label
from sparkintake.storage import materialize
from sparkintake.vocabulary import FEED_KEY

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%, and near-exact counts at low cardinality.
SKETCH_BITS = 14
# A KLL sketch of this size has a rank error of about 0.05%.
QUANTILE_SKETCH_SIZE = 8_192

_COLUMN_KEY = [*FEED_KEY, "slot"]


def _unpivot_cells(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.selectExpr(
        *FEED_KEY, f"posexplode(array({', '.join(columns)})) AS (slot, value)"
    )


def _with_length_and_type_flags(cells: DataFrame) -> DataFrame:
    """Add the ``length`` of each ``value`` (null if blank) and flags for the types it parses as."""
    value = F.col("value")
    return cells.withColumns(
        {
            "length": F.expr("nullif(length(value), 0)"),
            "is_integer": values.integer_value(value).isNotNull(),
            "is_decimal": values.decimal_value(value).isNotNull(),
            "is_date": values.date_value(value).isNotNull(),
            "is_timestamp": values.timestamp_day(value).isNotNull(),
        }
    )


def profile_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact null, empty, distinct and per-type counts, and its minimum and maximum length."""
    return (
        _with_length_and_type_flags(
            _unpivot_cells(rows, columns)
            .groupBy(*_COLUMN_KEY, "value")
            .agg(F.count("*").alias("n"))
        )
        .groupBy(*_COLUMN_KEY)
        .agg(
            F.sum("n").alias("n_rows"),
            F.expr("sum(IF(value IS NULL, n, 0)) AS n_null"),
            F.expr("sum(IF(value = '', n, 0)) AS n_empty"),
            F.count("length").alias("n_distinct"),
            F.min("length").alias("min_length"),
            F.max("length").alias("max_length"),
            *(
                F.expr(f"sum(IF(is_{type_name}, n, 0)) AS n_{type_name}")
                for type_name in ("integer", "decimal", "date", "timestamp")
            ),
        )
        .withColumn("slot", slot_label(F.col("slot")))
    )


def propose_rules(
    rows: DataFrame,
    columns: Sequence[str],
    type_percent: int = 90,
    length_percent: int = 99,
    filled_percent: int = 95,
) -> DataFrame:
    """Infer an initial rule for each column that has at least one non-blank value.

    The ``parameter`` is the first type that matches at least ``type_percent`` of the non-blank values. The fallback
    is text, with the smallest maximum length that covers ``length_percent`` of them. A column is ``required`` if at
    least ``filled_percent`` of its values are non-blank.
    """
    type_conditions = {
        words.DATE_TYPE: "is_date",
        words.TIMESTAMP_TYPE: "is_timestamp",
        words.INTEGER_TYPE: "is_integer AND NOT contains(value, ',')",
        words.DECIMAL_TYPE: "is_decimal",
    }
    match_counts = (
        F.expr(f"count_if({condition}) AS fit_{i}")
        for i, condition in enumerate(type_conditions.values())
    )
    # Pre-aggregate so that the shuffle and window handle only one row per length. Blank values have a null length.
    counts_by_length = (
        _with_length_and_type_flags(_unpivot_cells(rows, columns))
        .groupBy(*_COLUMN_KEY, "length")
        .agg(F.count("*").alias("n"), *match_counts)
    )
    non_blank_count = F.expr("sum(IF(length IS NULL, 0, n))")
    column_window = Window.partitionBy(*_COLUMN_KEY)
    type_structs = (
        f"('{name}' AS parameter, sum(fit_{i}) AS n_fitting)"
        for i, name in enumerate(type_conditions)
    )
    return (
        counts_by_length.withColumn(
            "running", non_blank_count.over(column_window.orderBy("length"))
        )
        .withColumn("total", non_blank_count.over(column_window))
        .where("total > 0")
        .groupBy(*_COLUMN_KEY)
        .agg(
            F.sum("n").alias("n_rows"),
            F.max("total").alias("n_filled"),
            F.expr(f"array({', '.join(type_structs)}) AS types"),
            percentile("struct(length, running)", length_percent).alias("text"),
        )
        .withColumn(
            "type",
            F.expr(
                f"get(filter(types, t -> 100 * t.n_fitting >= {type_percent} * n_filled), 0)"
            ),
        )
        .withColumn("slot", slot_label(F.col("slot")))
        .selectExpr(
            *_COLUMN_KEY,
            f"coalesce(type.parameter, '{words.TEXT_TYPE}' || text.length) AS parameter",
            f"int(100 * n_filled >= {filled_percent} * n_rows) AS required",
            "n_filled",
            "coalesce(type.n_fitting, text.running) AS n_fitting",
        )
    )


def as_rule_rows(proposals: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert proposals to the ``feed_rules`` schema. Each ``rule_id`` is a deterministic hash of the feed and slot."""
    return proposals.select(
        F.expr(
            "shiftrightunsigned(xxhash64(to_json(struct(client, file_type, slot))), 1) AS rule_id"
        ),
        *FEED_KEY,
        F.lit(words.TYPE_RULE).alias("rule_name"),
        "slot",
        F.get(F.lit(list(columns)), F.expr("int(substring(slot, 3))")).alias(
            "column_name"
        ),
        "parameter",
        "required",
    )


def estimate_cardinality(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-blank count and approximate distinct count. Only sketches are shuffled."""

    def build_metrics_sql(slot: int, name: str) -> str:
        sketch_sql = (
            f"hll_sketch_agg(IF({name} <> '', xxhash64({name}), NULL), {SKETCH_BITS})"
        )
        counts_sql = f"count_if({name} <> '') AS n_filled, hll_sketch_estimate({sketch_sql}) AS approx_distinct"
        return f"('_c{slot}' AS slot, {counts_sql})"

    metrics_sql = ", ".join(
        build_metrics_sql(slot, name) for slot, name in enumerate(columns)
    )
    return (
        rows.groupBy(*FEED_KEY)
        .agg(F.expr(f"array({metrics_sql}) AS measures"))
        .selectExpr(*FEED_KEY, "inline(measures)")
    )


def estimate_quantiles(
    rows: DataFrame, column: str, percents: Sequence[int]
) -> DataFrame:
    """Return approximate percentiles of the amounts in ``column``, one row per feed and percent.

    The sketch stores integer cents, so each estimate is an actual input amount, with no precision loss on large values.
    """
    cents = rows.select(
        *FEED_KEY,
        (values.decimal_value(F.col(column)) * 100).cast("bigint").alias("cents"),
    )
    probabilities_sql = ", ".join(f"{percent / 100}D" for percent in percents)
    sketches = cents.groupBy(*FEED_KEY).agg(
        F.count("cents").alias("n_values"),
        F.expr(f"kll_sketch_agg_bigint(cents, {QUANTILE_SKETCH_SIZE}) AS sketch"),
    )
    quantiles_sql = f"posexplode(kll_sketch_get_quantile_bigint(sketch, array({probabilities_sql}))) AS (place, cents)"
    amount = F.expr(f"CAST(cents * 0.01 AS {values.AMOUNT_TYPE}) AS approx_amount")
    estimates = sketches.where("n_values > 0").selectExpr(
        *FEED_KEY, "n_values", quantiles_sql
    )
    return estimates.select(
        *FEED_KEY,
        F.get(F.lit(list(percents)), "place").alias("pct"),
        "n_values",
        amount,
    )


def frequent_bad_values(findings: DataFrame, min_share: float) -> DataFrame:
    """Return, per rule, the values that account for at least ``min_share`` of their feed's non-blank findings.

    Counts are exact, because partial aggregation before the shuffle costs about the same as building a sketch.
    """
    group_columns = ["rule_id", "value", "feed", "column_name"]
    non_blank_findings = findings.where(F.col("code") != NULL_VALUE).withColumn(
        "feed", F.struct(*FEED_KEY)
    )
    counts = materialize(
        non_blank_findings.groupBy(*group_columns).count(), "bad-values"
    )
    totals = materialize_feed_summary(
        counts.groupBy("feed").agg(F.sum("count").alias("n_total"))
    )
    return (
        counts.join(totals, "feed")
        .where(F.col("count") >= F.col("n_total") * min_share)
        .selectExpr(
            "rule_id",
            "value",
            "feed.*",
            "column_name",
            "n_total",
            "count AS approx_count",
        )
    )
