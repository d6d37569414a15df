"""Detect benchmark questions in documents, even with changed numbers, names and units. Uses only built-in functions.

Both sides are normalized to *templates*, in which numbers, names and units become typed placeholders, or *slots*. Token
windows of the templates are joined on their hashes. Aligned windows are merged into a passage, which matches if it
fills the slots consistently: "Ann ... Bob ... Ann" may become "Eva ... Tom ... Eva", but not "Eva ... Tom ... Tom".

A window that is mostly slots is too generic to match on its own. It counts only if it is copied verbatim, or is part of
a passage that has enough fixed (non-slot) words in total or spans the whole item.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkintake.llm import frames
from sparkintake.storage import materialize

# Matches a word, a number with its separators, or a unit symbol. Other punctuation is ignored.
TOKEN_PATTERN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++)*+|[%$€£¥°]"

# Units of money, length, mass, volume, time, speed, temperature and proportion.
UNITS = """
    $ € £ ¥ dollar dollars cent cents euro euros yen
    mm cm km inch inches foot feet yard yards mile miles meter meters metre metres
    centimeter centimeters centimetre centimetres kilometer kilometers kilometre kilometres
    mg kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons tonne tonnes
    ml liter liters litre litres gallon gallons pint pints cup cups
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph ° degree degrees celsius fahrenheit % percent
""".split()

NUMBER, NAME, UNIT = PLACEHOLDERS = "<number>", "<name>", "<unit>"

_PAIR = ("doc_id", "item_id", "wording", "length")


@dataclass(frozen=True)
class OverlapThresholds:
    """Minimum overlap for a document to match a benchmark item. Lengths are in tokens."""

    window: int = 8  # Window size. A shorter item forms a single window.
    min_fixed_words: int = (
        4  # A passage with fewer non-slot words matches only if it spans the whole item.
    )
    min_consistency: float = (
        0.75  # Consistency is 1 if item and passage slot values map one-to-one.
    )
    min_share: float = 0.5  # Consistent passages must cover this fraction of the item,
    enough_tokens: int = 13  # or this many of its tokens.


def to_template_tokens(tokens: Column, lowercase_tokens: Column) -> Column:
    """Return the lowercase tokens with placeholders for slots. A name is a capitalized word that is not all caps."""

    def normalize_token(token: Column, lowercase: Column) -> Column:
        return (
            F.when((token >= "0") & (token < ":"), NUMBER)
            .when(lowercase.isin(UNITS), UNIT)
            .when(lowercase == token, token)
            .when(F.upper(token) == token, lowercase)
            .otherwise(NAME)
        )

    return F.zip_with(tokens, lowercase_tokens, normalize_token)


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    thresholds: OverlapThresholds = OverlapThresholds(),
) -> DataFrame:
    """Return one row for each document and each item of ``benchmark_df`` (``item_id, text``) that it contains.

    The columns are ``doc_id``, ``item_id``, ``n_tokens`` and ``share`` (how much of the item is covered), and
    ``is_altered`` (some part of the item occurs only with different slot values).

    Null and empty texts never match, and neither do single-token items. An item that is all slots matches only
    verbatim. Rows with the same ``doc_id``, including null, are treated as one document. Items with the same id are
    matched independently and reported once. Other columns are ignored. If either input is empty, so is the result.
    """
    item_windows_df = materialize(
        _item_windows(benchmark_df, thresholds), "benchmark-windows"
    )
    widths = sorted(
        width
        for (width,) in item_windows_df.select(F.size("template")).distinct().collect()
    ) or [thresholds.window]
    doc_windows_df = frames.bloom_prefilter(
        _hash_windows(frames.select_id_and_text(docs_df), F.lit(widths)),
        item_windows_df,
        "window",
    )
    candidates_df = materialize(
        doc_windows_df.selectExpr(
            "doc_id",
            "window",
            "start AS doc_start",
            "slice(template, start, width) AS doc_template",
            "slice(tokens, start, width) AS doc_tokens",
        ),
        "matched-windows",
    )
    anchors_df = frames.join_salted(
        candidates_df, item_windows_df.where("n_fixed > 0"), "window", salt="doc_id"
    )
    matches_df = anchors_df.unionByName(
        _match_slot_only_windows(anchors_df, candidates_df, item_windows_df)
    ).where("template = doc_template")

    passages_df = _merge_consistent_passages(matches_df, thresholds).withColumn(
        "place", F.explode("covered")
    )
    positions_df = passages_df.groupBy(*_PAIR, "place").agg(
        F.every("is_altered").alias("is_altered")
    )
    coverage_df = positions_df.groupBy(*_PAIR).agg(
        F.count("*").alias("n_tokens"), F.some("is_altered").alias("is_altered")
    )
    leaks_df = coverage_df.withColumn("share", F.expr("n_tokens / length")).where(
        (F.col("share") >= thresholds.min_share)
        | (F.col("n_tokens") >= thresholds.enough_tokens)
    )
    return leaks_df.groupBy("doc_id", "item_id").agg(
        F.max("n_tokens").alias("n_tokens"),
        F.max("share").alias("share"),
        F.every("is_altered").alias("is_altered"),
    )


def flag_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    thresholds: OverlapThresholds = OverlapThresholds(),
) -> DataFrame:
    """Summarize the results of ``find_leaks`` for every row of ``docs_df``.

    The columns are ``doc_id``, ``contaminated``, ``n_items``, ``n_altered``, and the ``item_id`` and ``share`` of the
    item with the highest coverage, with ties broken by lowest id. The last two are null for a clean document.
    """
    leaks_by_doc = find_leaks(docs_df, benchmark_df, thresholds).groupBy(
        F.col("doc_id").alias("leaking")
    )
    summary_df = leaks_by_doc.agg(
        F.count("*").alias("n_items"),
        F.count_if("is_altered").alias("n_altered"),
        F.expr("min(struct(-share, item_id)).item_id AS item_id"),
        F.max("share").alias("share"),
    )
    flagged_df = frames.select_id_and_text(docs_df).join(
        summary_df, F.expr("doc_id <=> leaking"), "left"
    )
    return flagged_df.selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(n_altered, 0) AS n_altered",
        "item_id",
        "share",
    )


def _hash_windows(texts_df: DataFrame, widths: Column) -> DataFrame:
    """Return one row per ``start`` (1-based) and ``width``, with the hash of that template slice as ``window``.

    Each text also gets a second template, flagged ``is_literal``: its lowercase tokens without placeholders.
    """
    raw_tokens_df = texts_df.withColumn(
        "written", F.regexp_extract_all("text", F.lit(TOKEN_PATTERN), 0)
    )
    # Exploding here stops the optimizer from inlining the array expressions into each window.
    tokens_df = raw_tokens_df.withColumn(
        "tokens",
        F.explode(F.array(F.transform("written", lambda token: F.lower(token)))),
    )
    variants = F.posexplode(
        F.array(to_template_tokens(F.col("written"), F.col("tokens")), "tokens")
    ).alias("which", "template")
    templates_df = tokens_df.select("*", variants).withColumn(
        "is_literal", F.col("which") == 1
    )
    starts = F.expr(
        "IF(size(template) >= width, sequence(1, size(template) - width + 1), NULL)"
    )
    windows_df = templates_df.withColumn("width", F.explode(widths)).withColumn(
        "start", F.explode(starts)
    )
    return windows_df.withColumn(
        "window", F.expr("xxhash64(is_literal, slice(template, start, width))")
    )


def _item_windows(benchmark_df: DataFrame, thresholds: OverlapThresholds) -> DataFrame:
    """Return the windows of each item and of its lowercase form, which matches copies where names are undetectable."""
    text = frames.text_or_empty()
    case_variants = F.explode(F.array(text, F.lower(text)))
    items_df = benchmark_df.select(
        "item_id", F.xxhash64(text).alias("wording"), case_variants.alias("text")
    )
    windows_df = _hash_windows(
        items_df, F.array(F.least(F.size("template"), F.lit(thresholds.window)))
    ).selectExpr(
        "item_id",
        "wording",
        "size(template) AS length",
        "is_literal",
        "start",
        "width",
        "window",
        "slice(template, start, width) AS template",
        "slice(tokens, start, width) AS tokens",
    )
    n_fixed = F.size(F.filter("template", lambda token: ~token.isin(*PLACEHOLDERS)))
    return windows_df.where("length > 1").withColumn("n_fixed", n_fixed).distinct()


def _match_slot_only_windows(
    anchors_df: DataFrame, candidates_df: DataFrame, item_windows_df: DataFrame
) -> DataFrame:
    """Match slot-only windows, but only at the offsets where a fixed-word match in ``anchors_df`` aligns their item.

    Joining on the hash alone would pair every sequence of numbers in a document with every one in the benchmark.
    """
    alignments_df = anchors_df.selectExpr(
        "doc_id AS holder", "wording", "doc_start - start AS shift"
    ).distinct()
    expected_df = frames.join_salted(
        alignments_df, item_windows_df.where("n_fixed = 0"), "wording", salt="holder"
    )
    expected_df = expected_df.withColumn(
        "at", F.expr("struct(holder AS doc_id, start + shift AS doc_start, window)")
    )
    actual_df = candidates_df.withColumn(
        "at", F.struct("doc_id", "doc_start", "window")
    )
    return actual_df.join(expected_df.drop("holder", "shift", "window"), "at").drop(
        "at"
    )


def _merge_consistent_passages(
    matches_df: DataFrame, thresholds: OverlapThresholds
) -> DataFrame:
    """Merge aligned windows into passages and keep the consistent ones.

    A passage is no longer than its item, and lists the item's token positions in ``covered``. Consistency is the
    fraction of its distinct (old, new) slot value pairs that share neither value with another pair. Windows with enough
    fixed words also form a ``core`` passage, so that unrelated slots nearby cannot invalidate the match.
    """

    def filter_positions(predicate: Callable[[Column], Column]) -> Column:
        return F.filter(positions, lambda _, offset: predicate(offset))

    def is_slot(offset: Column) -> Column:
        return F.get("template", offset).isin(*PLACEHOLDERS)

    def is_renamed(offset: Column) -> Column:
        return (F.get("template", offset) == NAME) & (
            F.get("tokens", offset) != F.get("doc_tokens", offset)
        )

    positions = F.expr("sequence(start, start + width - 1)")
    token_pairs = F.expr(
        "zip_with(tokens, doc_tokens, (old, new) -> named_struct('old', old, 'new', new))"
    )
    windows_df = matches_df.select(
        *_PAIR,
        "is_literal",
        F.expr("doc_start - start AS shift"),
        positions.alias("covered"),
        filter_positions(lambda offset: ~is_slot(offset)).alias("fixed"),
        filter_positions(is_renamed).alias("renamed"),
        F.filter(token_pairs, lambda _, offset: is_slot(offset)).alias("slots"),
    ).distinct()
    has_enough_fixed_words = F.size("fixed") >= thresholds.min_fixed_words
    core_flags = F.when(
        has_enough_fixed_words & ~F.col("is_literal"), F.lit([False, True])
    ).otherwise(F.lit([False]))
    by_alignment = windows_df.withColumn("core", F.explode(core_flags)).groupBy(
        *_PAIR, "is_literal", "core", "shift"
    )
    passages_df = by_alignment.agg(
        *map(_collect_union, ("covered", "fixed", "renamed", "slots"))
    )

    # The first word is capitalized even if it is not a name: "This is New York" must not match "Who is Ann Lee?".
    is_full_match = F.expr(
        "size(covered) = length AND (NOT array_contains(renamed, 1) OR 2 * size(renamed) < length)"
    )
    one_to_one = F.expr(
        "filter(slots, own -> size(filter(slots, s -> s.old = own.old OR s.new = own.new)) = 1)"
    )
    is_consistent = F.size(one_to_one) >= thresholds.min_consistency * F.size("slots")
    consistent_df = passages_df.where(
        (has_enough_fixed_words | is_full_match) & is_consistent
    )
    return consistent_df.withColumn(
        "is_altered", F.exists("slots", lambda slot: slot.old != slot.new)
    )


def _collect_union(lists: str) -> Column:
    return F.array_distinct(F.flatten(F.collect_list(lists))).alias(lists)
