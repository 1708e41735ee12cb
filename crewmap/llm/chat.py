"""Format conversations as training examples: one per reply, with all preceding turns as context.

A turn is rendered as ``<|turn|>role<|says|>text<|end|>``. In roles and texts, anything resembling a control
token of this or another common chat template is escaped with a backslash after its first character:
``</s>`` becomes ``<\\/s>``. A token that already has backslashes there gets one more, which makes the
escaping reversible. All other text is unchanged.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    expr,
    isnull,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from crewmap.llm.columns import text_or_empty

TURN = "<|turn|>"
SAYS = "<|says|>"
END = "<|end|>"

_REPARTITION_STEPS = 3

# Matches the first character of <|, <s>, </s>, <<SYS>>, <</SYS>>, [INST] or [/INST], before any backslashes.
_CONTROL_TOKEN_START = r"(<(?=\\*+(?:\||/?s>|/?SYS>>))|\[(?=\\*+/?INST\]))"


def escape(text: Column) -> Column:
    """Escape all control tokens in the text."""
    return regexp_replace(text, _CONTROL_TOKEN_START, r"$1\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return regexp_replace(text, _CONTROL_TOKEN_START + r"\\", "$1")


def expand_replies(
    turns: DataFrame,
    reply_role: str = "assistant",
    keep_unanswered: bool = False,
    batch_size: int = 16,
) -> DataFrame:
    """Expand ``conv_id, turn, role, text`` rows into one training example per ``reply_role`` turn.

    Each example has ``conv_id``, ``n_turns``, the formatted ``text`` of the reply and all preceding turns,
    and a loss mask over the reply text, given as the code point offsets ``loss_start`` and ``loss_end``
    (exclusive). With ``keep_unanswered``, a conversation that does not end in a reply gets a final example
    with all its turns and an empty mask, so that every turn appears in the output.

    The last example contains the whole conversation, so a conversation must fit in one row. The total size of
    the others is quadratic in its length, so examples beyond the first ``batch_size`` are repartitioned across
    tasks. This takes three steps, which limits the copies of a conversation made by any task to roughly the
    cube root of its batch count.

    A null role or text is treated as empty, and long texts are not truncated. Turns are ordered by ``turn``
    (nulls last), then by role and text. Duplicate rows become duplicate turns. Rows with a null ``conv_id``
    form one conversation. Other columns are ignored, and empty input produces empty output.
    """
    turn = struct(
        isnull("turn"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    conversations = turns.groupBy("conv_id").agg(
        sort_array(collect_list(turn)).alias("turns")
    )

    def is_example_end(length: Column) -> Column:
        is_reply = element_at("turns", length)["role"] == reply_role
        return is_reply | (length == size("turns")) if keep_unanswered else is_reply

    def render_turn(turn: Column) -> Column:
        header = concat(lit(TURN), escape(turn["role"]), lit(SAYS))
        return struct(
            concat(header, escape(turn["text"]), lit(END)).alias("text"),
            when(turn["role"] == reply_role, F.length(header)).alias("reply_at"),
        )

    rendered = conversations.select(
        "conv_id",
        F.filter(sequence(lit(1), size("turns")), is_example_end).alias("lengths"),
        transform("turns", render_turn).alias("turns"),
    )
    batches = rendered.where(size("lengths") > batch_size)
    batches = batches.withColumn(
        "lengths", F.slice("lengths", batch_size + 1, size("lengths"))
    )
    for steps_left in range(_REPARTITION_STEPS, 0, -1):
        batches = _dealt_out(batches, batch_size, steps_left)
    return _build_examples(
        rendered.withColumn("lengths", F.slice("lengths", 1, batch_size)).unionByName(
            batches
        )
    )


def _dealt_out(batches: DataFrame, batch_size: int, steps_left: int) -> DataFrame:
    """Split and repartition each row's examples so that batches reach ``batch_size`` in ``steps_left`` steps."""
    num_splits = f"ceil(pow(size(lengths) / {batch_size}, 1 / {steps_left}))"
    return (
        batches.selectExpr("*", f"INT(ceil(size(lengths) / {num_splits})) AS share")
        .selectExpr("*", "explode(sequence(1, size(lengths), share)) AS first")
        .selectExpr("conv_id", "slice(lengths, first, share) AS lengths", "turns")
        .withColumn("turns", F.slice("turns", 1, array_max("lengths")))
        .repartition("conv_id", array_max("lengths"))
    )


def _build_examples(batches: DataFrame) -> DataFrame:
    prefixes = batches.select(
        "conv_id", "turns", explode("lengths").alias("n_turns")
    ).selectExpr(
        "conv_id",
        "n_turns",
        "array_join(slice(turns, 1, n_turns).text, '') AS text",
        "turns[n_turns - 1] AS last_turn",
    )
    loss_end = F.length("text") - len(END)
    loss_start = (
        F.length("text") - F.length("last_turn.text") + col("last_turn.reply_at")
    )
    mask_columns = coalesce(loss_start, loss_end).alias("loss_start"), loss_end.alias(
        "loss_end"
    )
    return prefixes.select("conv_id", "n_turns", "text", *mask_columns)


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted example back into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = substr(substring_index(turn, SAYS, 1), lit(len(TURN) + 1))
        text = substring_index(turn, SAYS, -1)
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return transform(array_remove(split(formatted, re.escape(END)), ""), parse_turn)


def extract_target_text() -> Column:
    """Return the original, unescaped text covered by an example's loss mask."""
    return unescape(expr("substring(text, loss_start + 1, loss_end - loss_start)"))
