"""Predict a column's slot from its values alone, using a naive Bayes classifier over character patterns.

Training is a single count aggregation, and the model is a plain DataFrame with one weight per feature and slot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkintake.operators.slots import slot_label

# Feature hashing bounds the model at a few megabytes, regardless of the size of the training set.
N_FEATURES = 2**16
# Weights are fixed-point integers (thousandths), so their sums do not depend on the order of addition.
_WEIGHT_UNIT = 1000
# Additive smoothing, as a fraction of a feature's mean count, so that a single outlier cannot rule out a slot.
_SMOOTHING = 0.01


def _count_features(cells_df: DataFrame, *group_cols: str) -> DataFrame:
    """Count feature occurrences per ``group_cols`` as ``n``. Each value yields two features, indexed by ``trait``.

    The first is its character pattern, e.g. 'Aa 99-A' for 'Rua 12-B'. The second combines its first character,
    punctuation and length. Blank cells also get a pattern, since some columns are blank more often than others.
    Values are pre-aggregated by mask and first character, so the regular expressions run only once per group.
    """
    value = F.coalesce("value", F.lit(""))
    masked_value = F.mask(value, F.lit("A"), F.lit("a"), F.lit("9")).alias("look")
    char_pattern = F.regexp_replace("look", "a+", "a")
    punct_pattern = F.regexp_replace("look", "[Aa ]+|(?<=9)9+", "")
    features = F.array(
        F.hash(char_pattern),
        F.hash("opening", punct_pattern, F.least(F.length("look"), F.lit(12))),
    )
    return (
        cells_df.groupBy(*group_cols, masked_value, F.ascii(value).alias("opening"))
        .agg(F.count("*").alias("n"))
        .select(
            *group_cols,
            "n",
            F.expr("look <> '' AS is_filled"),
            F.posexplode(features).alias("trait", "feature"),
        )
        .withColumn("feature", F.pmod("feature", N_FEATURES))
    )


def train(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Train a model on ``columns``, given in slot order. Classes are balanced, so counts need no normalization."""
    cells_df = df.selectExpr(
        f"posexplode(array({', '.join(columns)})) AS (slot, value)"
    )
    smoothed_count = f"coalesce(counts[slot], 0) + {_SMOOTHING / len(columns)}D * total"
    return (
        _count_features(cells_df, "slot")
        .groupBy("feature", "slot")
        .agg(F.sum("n").alias("n"))
        .groupBy("feature")
        .agg(
            F.expr("map_from_entries(collect_list((slot, n))) AS counts"),
            F.sum("n").alias("total"),
        )
        .selectExpr(
            "feature",
            f"transform(sequence(0, {len(columns) - 1}), slot -> int({_WEIGHT_UNIT} * ln({smoothed_count}))) AS weights",
        )
    )


def predict(
    cells_df: DataFrame, model_df: DataFrame, n_slots: int, min_filled: int = 5
) -> DataFrame:
    """Predict the slot from ``value`` for each ``upload_id`` and ``position`` with enough non-empty cells."""
    scores_sql = ", ".join(
        f"coalesce(sum(n * weights[{slot}]), 0)" for slot in range(n_slots)
    )
    scored_df = (
        _count_features(cells_df, "upload_id", "position")
        .join(F.broadcast(model_df), "feature", "left")
        .groupBy("upload_id", "position")
        .agg(
            F.expr("sum(IF(trait = 0 AND is_filled, n, 0)) AS n_filled"),
            F.expr(f"array({scores_sql}) AS scores"),
        )
        .where(f"n_filled >= {min_filled}")
        .withColumn("best", F.array_max("scores"))
    )

    # Values within a column are highly correlated, so scale the log-odds down by the square root of their count.
    def relative_odds(score: Column) -> Column:
        return F.exp((score - F.col("best")) / (F.sqrt("n_filled") * _WEIGHT_UNIT))

    total_odds = F.aggregate(
        "scores", F.lit(0.0), lambda acc, score: acc + relative_odds(score)
    )
    return scored_df.select(
        "upload_id",
        "position",
        "n_filled",
        slot_label(F.expr("array_position(scores, best) - 1")).alias("predicted_slot"),
        (1 / total_odds).alias("confidence"),
    )
