"""Tests for deduplicating and rendering conversations. The turns defined here are synthetic."""

from __future__ import annotations

import random

from linkloom.llm import queries
from linkloom.llm.chat import ChatTemplate, format_conversations
from tests import brute_force as brute
from tests.llm.corpus import (
    LONG_TEXT,
    make_dataframe,
    read_rows,
    has_no_python_udfs,
    with_extra_columns,
    write_table,
)
from tests.support import collect_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def compute_expected_conversations(turns: list[tuple]) -> dict[int, tuple]:
    """Return each conversation's turn count, copy count, rendered text and loss span texts, excluding prefixes of others."""
    messages_by_id = brute.group_by_key(
        (conv_id, (role, text)) for conv_id, _, role, text in sorted(set(turns))
    )
    ids_by_messages = brute.group_by_key(
        (tuple(messages), conv_id) for conv_id, messages in messages_by_id.items()
    )
    prefixes = {
        messages[:length]
        for messages in ids_by_messages
        for length in range(len(messages))
    }
    return {
        min(ids): (
            len(messages),
            len(ids),
            "".join(
                f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages
            ),
            [f"{text}<|im_end|>\n" for role, text in messages if role == "assistant"],
        )
        for messages, ids in ids_by_messages.items()
        if messages not in prefixes
    }


def merge_conversation_parts(result) -> dict[int, tuple]:
    parts = brute.group_by_key(
        (row[0], row[2:])
        for row in sorted(collect_rows(result), key=lambda row: row[:2])
    )
    return {
        conv_id: (
            sum(row[0] for row in rows),
            rows[0][1],
            "".join(row[2] for row in rows),
            [
                text[span["start"] : span["stop"]]
                for _, _, text, spans in rows
                for span in spans
            ],
        )
        for conv_id, rows in parts.items()
    }


def test_collapses_prefix_snapshots_into_full_conversations(
    spark, data_folder, tmp_path
):
    turns = read_rows(data_folder / "sf0.01", "conversations")
    snapshots = [
        (-(10 * row[0] + length), *row[1:])
        for length in (1, 2, 3)
        for row in turns
        if row[1] < length
    ]
    result = queries.formatted_chats(
        spark, write_table(tmp_path, "conversations", turns + snapshots, TURNS_SCHEMA)
    )
    assert has_no_python_udfs(result) and merge_conversation_parts(
        result
    ) == compute_expected_conversations(turns + snapshots)


def test_multi_part_conversations_with_arbitrary_turn_numbers(spark, large_scale_plans):
    rng = random.Random(0)
    turn_number_lists = (
        sorted(rng.sample(range(-9, 20), rng.randint(1, 7))) for _ in range(300)
    )
    messages = [("user", "é\U0001f600"), ("assistant", "é\U0001f600")]
    turns = [
        (conv_id, turn, *rng.choice(messages))
        for conv_id, turn_numbers in enumerate(turn_number_lists)
        for turn in turn_numbers
    ]
    result = format_conversations(
        make_dataframe(spark, turns + turns[::5], TURNS_SCHEMA), turns_per_part=4
    )
    assert merge_conversation_parts(result) == compute_expected_conversations(turns)


def test_edge_case_turns(spark):
    turns = [
        (1, 0, "bot", None),
        (1, None, None, "first"),
        (None, 0, "bot", "lost"),
        (2, 0, "bot", LONG_TEXT),
    ]
    turns += [(3, 0, "a", "bc"), (4, 0, "ab", "c")]
    turns += [
        (5, 0, "me", "x"),
        (5, 0, "me", "y"),
        (6, 7, "me", "y"),
        (6, 7, "me", "x"),
    ]
    turns_df = with_extra_columns(
        make_dataframe(spark, turns, TURNS_SCHEMA), "digest", "span", "part", "turns"
    )
    result = merge_conversation_parts(
        format_conversations(turns_df, ChatTemplate("[", "]", ";", trained_role="bot"))
    )
    assert result.pop(5) in [(2, 2, "[me]x;[me]y;", []), (2, 2, "[me]y;[me]x;", [])]
    assert result == {
        1: (2, 1, "[unknown]first;[bot];", [";"]),
        2: (1, 1, f"[bot]{LONG_TEXT};", [f"{LONG_TEXT};"]),
        3: (1, 1, "[a]bc;", []),
        4: (1, 1, "[ab]c;", []),
    }


def test_empty_input(spark, tmp_path):
    assert (
        queries.formatted_chats(
            spark, write_table(tmp_path, "conversations", [], TURNS_SCHEMA)
        ).collect()
        == []
    )
