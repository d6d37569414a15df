"""Tests for chat templates and reply examples. All conversations are synthetic."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from sparkintake.llm.chat import ChatTemplate, digest_examples, build_reply_examples
from tests.support.helpers import assert_same_rows, create_df, plan_of, collect_rows

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def format_turn(role: str, text: str) -> str:
    return f"<|im_start|>{role}<|im_sep|>{text}<|im_end|>"


def test_examples_include_prior_turns_and_loss_span_covers_only_the_reply(spark):
    messages = [
        ("system", "be brief"),
        *(
            (role, f"{role} 😀 {n}")
            for n in range(40)
            for role in ("user", "assistant")
        ),
    ]
    rows = [
        (1, turn, *message) for turn, message in enumerate([*messages, ("user", "bye")])
    ]
    examples = collect_rows(
        build_reply_examples(create_df(spark, reversed(rows), TURN_SCHEMA))
    )
    assert sorted(n_turns for _, n_turns, *_ in examples) == list(range(3, 82, 2))
    for _, n_turns, text, start, end in examples:
        assert text == "".join(format_turn(*message) for message in messages[:n_turns])
        assert (text[start:end], text[end:]) == (messages[n_turns - 1][1], "<|im_end|>")


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("[INST]", "[/INST]", "</s>", reserved=("$.",))],
)
def test_escapes_all_control_tokens_and_round_trips(spark, template):
    fragments = [
        *template.controls,
        *(control[1:] for control in template.controls),
        "<",
        "[",
        "$",
        "\\",
        "\\\\",
        "é\n",
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=8)) for seed in range(500)
    ]
    text = F.col("text")
    result_df = create_df(spark, zip([*texts, r"C:\new"]), "text string").select(
        text,
        template.escape(text).alias("escaped"),
        template.parse(template.render(text, text)).alias("parsed"),
    )
    for original, escaped, parsed in collect_rows(result_df):
        assert not any(control in escaped for control in template.controls)
        assert parsed == [{"role": original, "text": original}]
        assert escaped == original or original != r"C:\new"


def test_edge_case_conversations_round_trip(spark):
    long_text = "x" * 300_000
    rows = [
        *[
            (1, 0, "user", None),
            (1, 1, "assistant", ""),
            (1, None, None, "last"),
            (1, 2, "assistant", long_text),
        ],
        *[
            (2, 0, "assistant", "b</s>"),
            (2, 0, "assistant", "a"),
            (2, 0, "assistant", "a"),
        ],
        *[(3, 5, "user", "no reply"), (None, 0, "assistant", "nobody's")],
    ]
    expected = {
        1: [("user", ""), ("assistant", ""), ("assistant", long_text), ("", "last")],
        2: [("assistant", "a"), ("assistant", "a"), ("assistant", "b</s>")],
        3: [("user", "no reply")],
    }

    def compute_digest(conv_id: int, messages: list[tuple[str, str]]) -> tuple:
        full_text = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        return (
            conv_id,
            len(messages),
            sha256(full_text.encode()).hexdigest(),
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )

    turns_df = create_df(spark, rows, TURN_SCHEMA).withColumns(
        {name: F.lit(0) for name in ("turns", "run", "n_turns", "ends")}
    )
    digests_df = digest_examples(build_reply_examples(turns_df, keep_unanswered=True))
    assert_same_rows(
        digests_df.drop("formatted_chars"),
        (compute_digest(*item) for item in expected.items()),
    )
    assert not any(
        operator in plan_of(digests_df)
        for operator in ("Python", "Pandas", "ArrowEval", "InArrow")
    )


def test_empty_input_returns_no_examples(spark):
    assert digest_examples(
        build_reply_examples(create_df(spark, [], TURN_SCHEMA))
    ).isEmpty()


def test_rejects_template_that_cannot_be_escaped():
    with pytest.raises(ValueError):
        ChatTemplate(reserved=("<<SYS>>",))
