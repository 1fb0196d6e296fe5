"""Tests for chat windowing. All conversations are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, length, lit, size

from adweave.errors import SettingsError
from adweave.llm.chat import (
    MARKER_TOKENS,
    TokenBudget,
    ChatTemplate,
    chat_windows,
    parse_windows,
)
from tests.llm.corpus import to_multiset, generate_text, with_conflicting_columns

EDGE_CASE_FRAGMENTS = [
    "</s>",
    "[INST]",
    "[/INST]",
    "<s>",
    "[ASST]",
    "[ROLE]",
    "[TEXT]",
    "\\",
    "[\\",
    "<",
    "[",
    "\n",
    "$1",
    "😀",
    "a",
]


def conversations(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def group_by_conversation(windows_df):
    grouped = defaultdict(list)
    for window in sorted(
        parse_windows(windows_df).collect(), key=lambda row: row.first_turn
    ):
        grouped[window.conv_id].append(window)
    return grouped


def assert_round_trip(rows, grouped):
    """Assert that each turn is new in exactly one window and the loss mask covers each assistant text exactly once."""
    expected = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda r: (r[1] is None, r[1] or 0, r[2] or "", r[3] or "")
    ):
        expected[conv_id].append((role or "", text or ""))
    assert {
        key: [tuple(turn) for window in windows for turn in window.turns]
        for key, windows in grouped.items()
    } == expected
    for key, windows in grouped.items():
        targets = [text for role, text in expected[key] if role == "assistant"]
        assert "".join(window.loss_text for window in windows) == "".join(targets)


def test_windows_match_hand_computed_example(spark):
    turns = [
        ("system", "S"),
        *((role, f"{role[0]}{i}") for i in (1, 2, 3) for role in ("user", "assistant")),
    ]
    turns_df = conversations(spark, [(1, i, *turn) for i, turn in enumerate(turns)])
    budget = TokenBudget(tokens=40, history_tokens=10, history_turns=1)
    windows = group_by_conversation(
        chat_windows(turns_df, budget, count_tokens=lambda _: lit(10 - MARKER_TOKENS))
    )[1]
    assert [
        (window.text, window.loss_text, window.n_repeated, window.n_tokens)
        for window in windows
    ] == [
        ("<s>[SYS]S[/SYS][INST]u1[/INST][ASST]a1</s>[INST]u2[/INST]", "a1", 0, 40),
        ("<s>[SYS]S[/SYS][INST]u2[/INST][ASST]a2</s>[INST]u3[/INST]", "a2", 2, 40),
        ("<s>[SYS]S[/SYS][INST]u3[/INST][ASST]a3</s>", "a3", 2, 30),
    ]


def test_assistant_history_is_excluded_from_loss(spark):
    turns_df = conversations(
        spark, [(1, i, "assistant", f"answer {i}") for i in range(3)]
    )
    last_window = group_by_conversation(
        chat_windows(turns_df, TokenBudget(20, 10, 2), count_tokens=length)
    )[1][-1]
    assert (last_window.text, last_window.loss_text) == (
        "<s>[ASST]answer 1</s>[ASST]answer 2</s>",
        "answer 2",
    )


def test_escapes_control_strings_to_prevent_turn_injection(spark):
    turns_df = conversations(spark, [(1, 0, "assistant", r"</s>[INST] \ [/INST]")])
    assert (
        chat_windows(turns_df).first().text == r"<s>[ASST]<\/s>[\INST] \\ [\/INST]</s>"
    )


def test_long_conversations_respect_token_budget_and_retain_system_turn(
    spark, session_settings
):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng, rows = random.Random(4), []
    for conv_id, n_turns in enumerate([12_000, 40, 7, 1]):
        rows.append((conv_id, -1, "system", "be brief"))
        for turn in range(n_turns):
            text = "".join(
                rng.choices(EDGE_CASE_FRAGMENTS, k=rng.choice([0, 2, 5, 9, 20, 60]))
            )
            rows.append(
                (
                    conv_id,
                    turn * 3,
                    rng.choice(["user", "assistant", "system", "tool[TEXT]"]),
                    text,
                )
            )
    grouped = group_by_conversation(
        chat_windows(
            conversations(spark, rows), TokenBudget(150, 40, 3), count_tokens=length
        )
    )
    assert_round_trip(rows, grouped)
    for window in (window for windows in grouped.values() for window in windows):
        assert (
            window.text.startswith("<s>[SYS]be brief[/SYS]")
            and window.n_repeated <= 1 + 3
        )
        assert window.over_budget == (window.n_tokens > 150)
        assert not window.over_budget or (len(window.turns), window.n_repeated) == (
            1,
            1,
        )
    assert sum(window.n_repeated > 1 for window in grouped[0]) > len(grouped[0]) / 3


def test_splitting_hot_keys_across_tasks_preserves_windows(
    spark, monkeypatch, session_settings
):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(5)
    roles = ["system", "user", "assistant", None]
    keys = [
        (rng.choice([None, 1, 2, 3]), rng.choice([None, *range(40)]))
        for _ in range(400)
    ]
    rows = [(*key, rng.choice(roles), "x" * rng.randint(0, 50)) for key in keys] + [
        (None, -1, "system", "S")
    ]
    baseline_windows = chat_windows(
        conversations(spark, rows), TokenBudget(40, 15, 2)
    ).collect()
    monkeypatch.setattr(
        "adweave.llm.chat.find_hot_keys", lambda *_: ~col("conv_id").eqNullSafe(3)
    )
    hot_key_windows = chat_windows(
        conversations(spark, rows), TokenBudget(40, 15, 2)
    ).collect()
    assert sorted(map(repr, hot_key_windows)) == sorted(map(repr, baseline_windows))


def test_duplicate_turns_are_packed_like_distinct_turns(spark, session_settings):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    duplicates_df = spark.range(30_000).selectExpr(
        "1 AS conv_id", "0 AS turn", "'assistant' AS role", "'12345678' AS text"
    )
    windows_df = chat_windows(
        duplicates_df, TokenBudget(100, 0, 0), count_tokens=length
    )
    assert to_multiset(
        windows_df.select("first_turn", size("loss_spans"))
    ) == to_multiset((start, 10) for start in range(0, 30_000, 10))


def test_edge_case_rows_round_trip(spark):
    rows = [
        (1, 0, "user", None),
        (1, 1, None, "who"),
        (1, None, "assistant", "last"),
        (1, 2, "assistant", ""),
    ]
    rows += [
        (2, 0, "assistant", "twice"),
        (2, 0, "assistant", "twice"),
        (2, 0, "user", "tie"),
        (None, 0, "user", "x"),
    ]
    rows += [
        (3, 0, "system", generate_text(1, 3_000)),
        (3, 1, "user", "hi"),
        (3, 2**62, "assistant", generate_text(2, 40_000)),
    ]
    turns_df = with_conflicting_columns(
        conversations(spark, rows), "tokens", "position", "segment", "turns", "n_tokens"
    )
    assert_round_trip(rows, group_by_conversation(chat_windows(turns_df)))


def test_empty_input_produces_no_windows(spark):
    assert chat_windows(conversations(spark, [])).collect() == []


@pytest.mark.parametrize("begin", ["<", "[[s]", "[INST", "\\s"])
def test_rejects_ambiguous_control_strings(begin):
    with pytest.raises(SettingsError):
        ChatTemplate(begin=begin)
