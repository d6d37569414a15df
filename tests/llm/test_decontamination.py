"""All questions in these tests are synthetic."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from sparkintake.llm import queries
from sparkintake.llm.decontamination import find_leaks, flag_contaminated
from tests.llm import corpus
from tests.support.helpers import (
    assert_same_rows,
    create_df,
    plan_of,
    collect_rows,
    settings,
)

ITEM_SCHEMA = "item_id bigint, text string"
QUESTION_TEMPLATE = "{} walks {} {} to meet {}, who then walks {} {} back with {}. How far has {} walked in all?"
QUESTION = QUESTION_TEMPLATE.format("Ann", 3, "miles", "Bob", 5, "miles", "Ann", "Bob")
SHORT_QUESTION = "What is the capital of Peru?"


def test_flags_reworded_questions_unless_substitutions_are_inconsistent(spark):
    filler = " ".join(corpus.generate_random_words(0, 30_000))
    cases = {
        QUESTION: (True, 0),
        QUESTION.lower(): (True, 0),
        QUESTION.upper().replace(" ", "!!\n"): (True, 0),
        f"{filler} {QUESTION} {filler} {QUESTION}": (True, 0),
        QUESTION.replace("then", "later"): (True, 0),
        QUESTION_TEMPLATE.format(
            "Éva", "1,200.5", "km", "Tom", 7, "km", "Éva", "Tom"
        ): (True, 1),
        QUESTION_TEMPLATE.format("Eva", 2, "km", "Tom", 7, "hours", "Tom", "Eva"): (
            False,
            0,
        ),
        QUESTION_TEMPLATE.format("Eva", 2, "km", "Tom", 7, "km", "Kim", "Lee"): (
            False,
            0,
        ),
        "So: what is the capital of peru": (True, 0),
        "She walks to meet him, who then walks back with her.": (False, 0),
        "1 2 3 4 5 6 7 8 9 Ann Bob": (False, 0),
        **dict.fromkeys([*corpus.EDGE_CASE_TEXTS, *corpus.LONG_TEXTS], (False, 0)),
    }
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (2, SHORT_QUESTION),
        (3, None),
        (4, ""),
        (5, "a"),
        (6, "9 8 7 6 5 4 3 2 1 Eva Tom"),
    ]
    docs_df = corpus.create_documents_df(spark, enumerate(cases)).withColumns(
        {"item_id": F.lit(0), "window": F.lit(0)}
    )
    flagged_df = flag_contaminated(
        docs_df, create_df(spark, items, ITEM_SCHEMA).withColumn("doc_id", F.lit(0))
    )
    expected = [(doc_id, *outcome) for doc_id, outcome in enumerate(cases.values())]
    assert_same_rows(flagged_df.select("doc_id", "contaminated", "n_altered"), expected)
    assert not any(
        operator in plan_of(flagged_df)
        for operator in ("Python", "Pandas", "ArrowEval", "InArrow", "Cartesian")
    )


@pytest.mark.parametrize("chosen", [{}, corpus.NO_BROADCAST_CONFIG])
def test_detects_questions_made_mostly_of_numbers_names_and_units(spark, chosen):
    items = [
        "Ann runs 5 km in 30 minutes. Bob runs 8 km in 50 minutes. Who is faster?",
        "What is 15% of 240 dollars?",
        "Who wrote Romeo and Juliet?",
        "Tom pays $12 for 3 kg and Eva pays $20 for 4 kg. Who pays more per kg?",
        "Sort these: 5 3 8 1 9 2 7 4 6 10",
        "11 12 13 14 15 16 17 18 19 Kim",
        "Define photosynthesis.",
    ]
    cases = {
        **{
            f"see here: {item} and so on": (item_id, 1.0, False)
            for item_id, item in enumerate(items)
        },
        "Eva runs 7 miles in 2 hours. Tom runs 9 miles in 3 hours. Who is faster?": (
            0,
            1.0,
            True,
        ),
        "Eva runs 7 miles in 2 hours. Tom runs 9 miles in 3 hours.": (0, 14 / 17, True),
        "What is 20% of 1,300 euros?": (1, 1.0, True),
        "Who wrote Pride and Prejudice?": (2, 1.0, True),
        "guess who Wrote Romeo And JULIET": (2, 1.0, False),
        "Kim pays €7 for 2 lbs and Lee pays €9 for 5 lbs. Who pays more per lbs?": (
            3,
            1.0,
            True,
        ),
        "Sort these: 21 22 23 24 25 26 27 28 29 30": (4, 1.0, True),
        "12 13 14 15 16 17 18 19": (5, 0.8, False),
        "Eva runs 7 km in 7 hours. Eva runs 7 miles in 7 days. Who is faster?": None,
        "Eva runs 7 miles in 2 hours. Tom runs 9 miles": None,
        "Austen wrote Emma and Persuasion.": None,
        "Sort these: 21 22 23 24 25 26 27 28": None,
        "21 22 23 24 25 26 27 28 29 Lee": None,
        "In photosynthesis, leaves make sugar.": None,
    }
    with settings(spark, chosen):
        docs_df = corpus.create_documents_df(
            spark,
            [*enumerate(cases), (None, "Sort these: 31 32 33 34 35 36 37 38 39 40")],
        )
        leaks_df = find_leaks(docs_df, create_df(spark, enumerate(items), ITEM_SCHEMA))
        expected = [
            (doc_id, *leak) for doc_id, leak in enumerate(cases.values()) if leak
        ]
        assert_same_rows(
            leaks_df.select("doc_id", "item_id", "share", "is_altered"),
            [*expected, (None, 4, 1.0, True)],
        )


def test_handles_null_ids_duplicate_ids_and_ties(spark):
    docs_df = corpus.create_documents_df(
        spark, [(1, QUESTION), (1, QUESTION), (None, SHORT_QUESTION), (2, "clean")]
    )
    flagged_df = flag_contaminated(
        docs_df,
        create_df(
            spark, [(8, QUESTION), (7, QUESTION), (None, SHORT_QUESTION)], ITEM_SCHEMA
        ),
    )
    expected = [
        *[(1, True, 2, 0, 7, 1.0)] * 2,
        (None, True, 1, 0, None, 1.0),
        (2, False, 0, 0, None, None),
    ]
    assert_same_rows(flagged_df, expected)


def test_empty_tables_have_no_leaks(spark):
    assert (
        collect_rows(
            find_leaks(
                corpus.create_documents_df(spark, [(1, QUESTION)]),
                create_df(spark, [], ITEM_SCHEMA),
            )
        )
        == []
    )
    assert (
        collect_rows(
            flag_contaminated(
                corpus.create_documents_df(spark, []),
                create_df(spark, [(1, QUESTION)], ITEM_SCHEMA),
            )
        )
        == []
    )


def test_query_flags_only_documents_with_benchmark_ngram_overlap(spark):
    def extract_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[start:] for start in range(13))))

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(text)
            for (text,) in corpus.read_test_data_rows("benchmark", "text")
        )
    )
    doc_rows = corpus.read_test_data_rows("documents", "doc_id", "text")
    expected = [
        (doc_id, not benchmark_ngrams.isdisjoint(extract_ngrams(text)))
        for doc_id, text in doc_rows
    ]
    flagged_df = queries.benchmark_contamination(spark, corpus.get_test_data_path())
    assert_same_rows(flagged_df.select("doc_id", "contaminated"), expected)
    assert any(is_contaminated for _, is_contaminated in expected)
