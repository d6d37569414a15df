"""Chat formatting: one training example per reply, with all earlier turns as context. Uses only built-in functions."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXAMPLES_PER_RUN = 16


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template that renders a turn as ``turn_start``, role, ``role_end``, text and ``turn_end``.

    These control tokens and the ``reserved`` strings are escaped inside a role or text by inserting a backslash after
    their first character, even if backslashes are already there. Escaping is reversible and leaves other backslashes
    unchanged.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "<unk>",
        "<|endoftext|>",
        "[INST]",
        "[/INST]",
    )
    reply_role: str = "assistant"

    def __post_init__(self):
        start_chars = {"\\", *(token[:1] for token in self.controls)}
        if any(
            len(token) < 2 or token[0] == "\\" or start_chars & set(token[1:])
            for token in self.controls
        ):
            raise ValueError(
                "a control string needs two characters, no backslash, and no start of another inside it"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        patterns = (
            rf"{re.escape(token[0])}(?=\\*+{re.escape(token[1:])})"
            for token in self.controls
        )
        return F.regexp_replace(text, "|".join(patterns), r"$0\\")

    def unescape(self, text: Column) -> Column:
        patterns = (
            rf"(?<={re.escape(token[0])}\\)(?=\\*+{re.escape(token[1:])})"
            for token in self.controls
        )
        return F.regexp_replace(text, rf"\\(?:{'|'.join(patterns)})", "")

    def heading(self, role: Column) -> Column:
        return F.concat(F.lit(self.turn_start), self.escape(role), F.lit(self.role_end))

    def render(self, role: Column, text: Column) -> Column:
        return F.concat(self.heading(role), self.escape(text), F.lit(self.turn_end))

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of structs with each turn's original ``role`` and ``text``."""

        def parse_turn(rendered: Column) -> Column:
            body = F.substring_index(rendered, self.turn_end, 1)
            role, text = (
                self.unescape(F.substring_index(body, self.role_end, side))
                for side in (1, -1)
            )
            return F.struct(role.alias("role"), text.alias("text"))

        return F.transform(
            F.filter(
                F.split(formatted, re.escape(self.turn_start)), lambda _, i: i > 0
            ),
            parse_turn,
        )


def build_reply_examples(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    keep_unanswered: bool = False,
) -> DataFrame:
    """Build one training example per reply from rows of ``conv_id, turn, role, text``.

    Each example has ``conv_id``, ``n_turns`` (the reply is the last turn), the formatted ``text``, and the loss mask
    ``loss_start, loss_end``: the zero-based, end-exclusive code point range of the reply text. With
    ``keep_unanswered``, a conversation that does not end in a reply produces one extra example with an empty mask.

    A null role or text is treated as empty. Turns are ordered by ``turn`` with nulls last, and ties are broken by the
    rendered text. Duplicate rows are kept as separate turns, and rows with a null ``conv_id`` are dropped. Empty input
    returns no rows. Other columns are ignored.

    A conversation must fit in one row, since its last example contains all of it. Its examples are much larger in
    total, so they are split into chunks, and all chunks after the first are repartitioned across tasks.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    turn_struct = F.struct(
        F.isnull("turn").alias("is_unnumbered"),
        "turn",
        template.render(role, text).alias("written"),
        (role == template.reply_role).alias("is_reply"),
    )
    example_ends = F.filter(
        F.sequence(F.lit(1), F.size("turns")),
        lambda n: F.element_at("turns", n)["is_reply"]
        | (F.lit(keep_unanswered) & (n == F.size("turns"))),
    )
    chunks_df = (
        turns_df.where("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(turn_struct)).alias("turns"))
        .withColumn("ends", example_ends)
        .withColumn(
            "run",
            F.expr(
                f"explode(sequence(1, greatest(1, size(ends)), {EXAMPLES_PER_RUN}))"
            ),
        )
    )
    examples_df = (
        chunks_df.where("run = 1")
        .unionByName(chunks_df.where("run > 1").repartition("conv_id", "run"))
        .withColumn(
            "n_turns", F.explode(F.slice("ends", F.col("run"), EXAMPLES_PER_RUN))
        )
        .withColumn("text", F.expr("concat_ws('', slice(turns.written, 1, n_turns))"))
    )
    last_turn = F.element_at("turns", F.col("n_turns"))
    length = F.length("text")
    loss_end = length - len(template.turn_end)
    reply_start = (
        length
        - F.length(last_turn["written"])
        + F.length(template.heading(F.lit(template.reply_role)))
    )
    loss_start = F.when(last_turn["is_reply"], reply_start).otherwise(loss_end)
    return examples_df.select(
        "conv_id",
        "n_turns",
        "text",
        loss_start.alias("loss_start"),
        loss_end.alias("loss_end"),
    )


def digest_examples(
    examples_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse examples back into one row of checksums per conversation, to verify that formatting round-trips.

    ``turns_sha256`` covers the role and text of every turn of the longest example, each followed by a line feed.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text within the loss masks of all examples, in order.
    """
    target = template.unescape(
        F.expr("substring(text, loss_start + 1, loss_end - loss_start)")
    )
    conversations_df = examples_df.groupBy("conv_id").agg(
        template.parse(F.max_by("text", "n_turns")).alias("turns"),
        F.concat_ws(
            "",
            F.sort_array(F.collect_list(F.struct("n_turns", target.alias("text"))))[
                "text"
            ],
        ).alias("loss"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    return conversations_df.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(concat_ws('', transform(turns, turn -> turn.role || '\n' || turn.text || '\n')), 256) AS turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "formatted_chars",
    )
