"""Tests for toxicity scoring. All insults and threats in this module are synthetic."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sparkintake.llm import queries
from sparkintake.llm.clause_grammar import EVENTS
from sparkintake.llm.toxicity import (
    ClauseMatcher,
    ToxicityModel,
    learn_toxicity,
    score_toxicity,
)
from tests.llm import corpus
from tests.support.helpers import create_df, plan_of, collect_rows, settings

LABEL_SCHEMA = "doc_id bigint, toxic int"

CLAUSE_CASES = {
    "You are an IDIOT.": ("insult aimed_insult", True),
    "What a pathetic loser you’re": ("insult further_insult aimed_insult", True),
    "You are not an idiot.": ("negated", False),
    "No, you “idiot”😀": ("insult aimed_insult", True),
    "She said that you are an 'idiot'.": ("reported", False),
    "She said so but you are the idiot": ("insult aimed_insult", True),
    "I will kill you": ("threat aimed_threat", True),
    "I would never hurt you": ("negated", False),
    "Kill the process. You can restart it.": ("threat", False),
    "Thank you\ntake out the trash": ("insult", False),
}


@pytest.mark.parametrize("text", CLAUSE_CASES)
def test_grammar_matches_words_in_clause_context(text):
    counts, _ = ClauseMatcher([], ToxicityModel().weights).match(
        pa.array(["you said not", text, "you"])
    )
    assert [
        event for event, n in zip(EVENTS, counts[1]) for _ in range(n)
    ] == CLAUSE_CASES[text][0].split()


def test_default_model_scores_every_row_without_shuffle(spark):
    texts = [
        *CLAUSE_CASES,
        *corpus.EDGE_CASE_TEXTS * 2,
        *corpus.LONG_TEXTS,
        "fine. " * 50_000 + "You fool! You jerk!",
    ]
    docs_df = corpus.create_documents_df(
        spark, ((None, text) for text in texts)
    ).withColumn("toxicity", F.lit("replaced"))
    scored_df = score_toxicity(docs_df)
    rows = collect_rows(scored_df.select("text", "toxicity", "worst_clause"))
    assert len(rows) == len(texts) and "Exchange" not in plan_of(scored_df)
    for text, toxicity, worst_clause in rows:
        assert 0 < toxicity < 1 and (toxicity >= 0.5) == (
            text == texts[-1] or text in CLAUSE_CASES and CLAUSE_CASES[text][1]
        )
        assert (
            worst_clause == ("you fool !" if text == texts[-1] else None)
            or text in CLAUSE_CASES
        )


def test_learns_insults_but_not_cooccurring_words_in_duplicate_texts(spark):
    def generate_text(doc_id: int) -> str:
        insult = ["zorp", f"blarg{doc_id}"][doc_id % 2] if doc_id % 5 == 0 else ""
        return " ".join(
            [*corpus.generate_random_words(doc_id, 20, vocabulary=50), insult]
        )

    rows = [
        *((n, generate_text(n)) for n in range(300)),
        *((n, "quiet meadow zorp") for n in range(500, 1000, 5)),
    ]
    labels = [
        *((doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows),
        (0, 0),
        (1, None),
        (None, 1),
        (2000, 0),
    ]
    docs_df = corpus.create_documents_df(
        spark, [*rows, rows[1], (None, "w1"), (2000, None)]
    ).withColumn("toxic", F.lit(1))
    model = learn_toxicity(docs_df, create_df(spark, labels, LABEL_SCHEMA))
    assert model.insults == ("blarg*", "zorp")
    unseen_df = corpus.create_documents_df(
        spark, enumerate(["a Blargish thing", "a quiet meadow"])
    )
    assert collect_rows(
        score_toxicity(unseen_df, model).where("toxicity > 0.5").select("doc_id")
    ) == [(0,)]


def create_labelled_corpus(spark, toxic_texts: list[str], clean_texts: list[str]):
    labels = [
        (doc_id, int(doc_id < len(toxic_texts)))
        for doc_id in range(len(toxic_texts + clean_texts))
    ]
    return corpus.create_documents_df(
        spark, enumerate(toxic_texts + clean_texts)
    ), create_df(spark, labels, LABEL_SCHEMA)


def test_learns_rare_insult_despite_many_higher_confidence_terms(spark):
    long_text = " ".join(f"w{i}" for i in range(60_000))
    toxic_texts = [
        *(f"zorp {long_text} {n}" for n in range(6)),
        "zorp",
        *(f"grub {n}" for n in range(10, 15)),
    ]
    with settings(spark, corpus.NO_BROADCAST_CONFIG):
        model = learn_toxicity(
            *create_labelled_corpus(
                spark, [*toxic_texts, *["meadow zorp"] * 20], ["fine"]
            )
        )
    assert model.insults == ("grub", "zorp")


def test_distributed_fit_matches_in_memory_fit(spark):
    toxic_texts = ["You idiot"] * 3 + ["I will kill you", "idiot"]
    clean_texts = ["fine"] * 9 + ["You are not an idiot", "idiot"]
    in_memory_model = learn_toxicity(
        *create_labelled_corpus(spark, toxic_texts, clean_texts)
    )
    distributed_model = learn_toxicity(
        *create_labelled_corpus(spark, toxic_texts, clean_texts), max_patterns=2
    )
    assert [distributed_model.bias, *distributed_model.weights] == pytest.approx(
        [in_memory_model.bias, *in_memory_model.weights], abs=1e-8
    )


def test_falls_back_to_default_model_without_rows_or_labels(spark):
    empty_df = corpus.create_documents_df(spark, [])
    blank_docs_df = corpus.create_documents_df(spark, [(1, ""), (2, None)])
    assert (
        learn_toxicity(empty_df, create_df(spark, [(1, 1)], LABEL_SCHEMA))
        == ToxicityModel()
    )
    assert (
        learn_toxicity(blank_docs_df, create_df(spark, [], LABEL_SCHEMA))
        == ToxicityModel()
    )
    assert (
        learn_toxicity(
            blank_docs_df, create_df(spark, [(1, 1), (2, 0)], LABEL_SCHEMA)
        ).insults
        == ()
    )
    assert collect_rows(score_toxicity(empty_df)) == []


def test_query_meets_per_class_recall_on_held_out_labels(spark):
    labels = dict(
        corpus.read_test_data_rows("labels", "doc_id", "toxic", folder="sf0.1")
    )
    rows = queries.toxicity_scores(spark, corpus.get_test_data_path("sf0.1")).collect()
    assert len(rows) == len(
        corpus.read_test_data_rows("documents", "doc_id", folder="sf0.1")
    )
    for label, min_recall in ((0, 0.98), (1, 0.9)):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert sum(is_correct) >= min_recall * len(is_correct) > 0
