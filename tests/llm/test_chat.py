"""Tests for chat formatting. All conversations are synthetic."""

import random
import re
from collections import defaultdict
from hashlib import sha256

from pyspark.sql.functions import col

from crewmap.llm import chat
from crewmap.llm.queries import build_chat_report
from tests.llm.corpus import assert_rows, with_extra_columns
from tests.support import make_df, values

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
TEXT_FRAGMENTS = [
    *"<|>[]\\/s$ \né𝔁",
    "INST",
    "SYS>>",
    "</s>",
    "[/INST]",
    chat.TURN,
    chat.SAYS,
    chat.END,
]


def edge_case_turns():
    rng = random.Random(5)
    roles = ["user", "assistant", "assistant", "system", None, chat.END]
    rows = [
        (
            conv_id,
            rng.choice([None, *range(8)]),
            rng.choice(roles),
            "".join(rng.choices(TEXT_FRAGMENTS, k=6)),
        )
        for conv_id in [None, *range(30)]
        for _ in range(rng.randint(1, 7))
    ]
    rows += [
        (40, turn, ["user", "assistant"][turn % 2], f"turn {turn}")
        for turn in range(81)
    ]
    return [
        *rows,
        *rows[:9],
        (41, 0, "user", "x" * 200_000),
        (41, 1, "assistant", None),
        (42, 0, "user", ""),
    ]


def sorted_turns_by_conversation(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in conversations.items()
    }


def test_each_reply_yields_one_example_with_full_history_and_reply_as_target(spark):
    rows = edge_case_turns()
    examples_df = chat.expand_replies(
        with_extra_columns(make_df(spark, TURNS_SCHEMA, *rows), "turns", "n_turns"),
        batch_size=3,
    )
    parsed_df = examples_df.select(
        "conv_id", chat.parse_turns(col("text")), chat.extract_target_text()
    )
    expected = [
        (
            conv_id,
            [{"role": role, "text": text} for role, text in turns[: index + 1]],
            reply,
        )
        for conv_id, turns in sorted_turns_by_conversation(rows).items()
        for index, (speaker, reply) in enumerate(turns)
        if speaker == "assistant"
    ]
    assert_rows(parsed_df.toDF("conv_id", "turns", "reply"), "*", expected)


def test_report_includes_unanswered_turns(spark):
    rows, expected = edge_case_turns(), []
    for conv_id, turns in sorted_turns_by_conversation(rows).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        target_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, target_text)
        ]
        expected.append((conv_id, len(turns), digests[0], len(target_text), digests[1]))
    report_df = build_chat_report(make_df(spark, TURNS_SCHEMA, *rows))
    assert_rows(report_df, report_df.columns[:5], expected)


def test_escaping_leaves_no_control_tokens_and_round_trips(spark):
    rng = random.Random(6)
    texts_df = make_df(
        spark,
        "text STRING",
        *(("".join(rng.choices(TEXT_FRAGMENTS, k=9)),) for _ in range(3000)),
    )
    escaped_df = texts_df.withColumn("escaped", chat.escape(col("text")))
    for text, escaped, restored in values(
        escaped_df.withColumn("restored", chat.unescape(col("escaped")))
    ):
        assert restored == text
        assert not re.search(r"<\||</?s>|<</?SYS>>|\[/?INST\]", escaped)


def test_renders_chat_template_with_target_offsets(spark):
    turns_df = make_df(
        spark, TURNS_SCHEMA, (1, 1, "assistant", "ok</s>"), (1, 0, "user", "a < b")
    )
    text = "<|turn|>user<|says|>a < b<|end|><|turn|>assistant<|says|>ok<\\/s><|end|>"
    assert values(chat.expand_replies(turns_df)) == [
        (1, 2, text, text.index("ok"), text.rindex("<|end|>"))
    ]


def test_empty_input_returns_no_rows(spark):
    assert not build_chat_report(make_df(spark, TURNS_SCHEMA)).collect()


def test_long_conversation_is_distributed_across_partitions(
    spark, settings, monkeypatch
):
    def fan_out_spy(*args):
        step_dfs.append(original_fan_out(*args))
        return step_dfs[-1]

    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    step_dfs, original_fan_out = [], chat._dealt_out
    monkeypatch.setattr(chat, "_dealt_out", fan_out_spy)
    rows = [(1, turn, ["user", "assistant"][turn % 2], "ok") for turn in range(5000)]
    report_df = build_chat_report(make_df(spark, TURNS_SCHEMA, *rows))
    chars_per_exchange = len(
        2 * f"{chat.TURN}{chat.SAYS}ok{chat.END}" + "user" + "assistant"
    )
    assert values(report_df, "n_examples", "formatted_chars") == [
        (2500, chars_per_exchange * sum(range(2501)))
    ]
    row_counts = [1, *(step_df.count() for step_df in step_dfs)]
    assert all(
        current <= 6 * previous for previous, current in zip(row_counts, row_counts[1:])
    )
    batches = values(step_dfs[-1].selectExpr("size(lengths)", "spark_partition_id()"))
    assert (
        max(size for size, _ in batches) <= 16
        and len({partition_id for _, partition_id in batches}) == 8
    )
