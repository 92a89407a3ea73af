"""Test conversation formatting and parsing. All turns are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import col

from sensorlake.llm import chat, queries
from sensorlake.llm.chat import INSTRUCT, START_STATE, Role, Template
from sensorlake.llm.corpus import read_table
from tests.compare import assert_same_frame, physical_plan, rows
from tests.llm.builders import EDGE_CASE_TEXTS, table, with_clashes


def conversations(*dialogues):
    turns = [
        (n, i, *turn)
        for n, dialogue in enumerate(dialogues)
        for i, turn in enumerate(dialogue)
    ]
    return with_clashes(table("conversations", reversed(turns)))


def round_trip_turns(turns_df):
    segments = col("segments")
    parsed_df = chat.join_parts(chat.format_conversations(turns_df)).select(
        "conv_id",
        chat.parse_conversation(chat.formatted_text(segments)).alias("turns"),
        chat.loss_text(segments).alias("loss"),
    )
    return [
        ([tuple(turn.values()) for turn in parsed_turns], loss)
        for _, parsed_turns, loss in rows(parsed_df)
    ]


def test_segments_and_loss_flags_match_template(spark):
    answer_role = Role(
        "<a>", "</a>", ("q",), may_end=True, loss_on_text=True, loss_on_closing=True
    )
    template = Template(
        "<go>", {"q": Role("<q>", "</q>", (START_STATE, "a")), "a": answer_role}
    )
    formatted_df = chat.format_conversations(
        conversations([("q", "1<a>"), ("a", "2")]), template
    )
    assert rows(formatted_df, "segments.text", "segments.loss") == [
        (
            ["<go>", "<q>", "1<\\a>", "</q>", "<a>", "2", "</a>"],
            [False] * 5 + [True] * 2,
        )
    ]


def test_texts_containing_markers_round_trip(spark):
    rng = random.Random(1)
    fragments = [*INSTRUCT.markers, *"\\\\[]<>/\n$", "INST]", "s>"]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *("".join(rng.choices(fragments, k=n % 9)) for n in range(300)),
    ]
    dialogues = [
        [("user", text), ("assistant", text), (text[:20], "\\")] for text in texts
    ]
    assert round_trip_turns(conversations(*dialogues)) == list(zip(dialogues, texts))


def test_state_machine_counts_misplaced_turns_within_and_across_parts(spark):
    expected_by_roles = {
        "system user assistant tool assistant user assistant": (0, False),
        "assistant": (1, False),
        "user user assistant system": (2, True),
        "user narrator user assistant": (2, False),
    }
    turns_df = conversations(
        *([(role, role) for role in roles.split()] for roles in expected_by_roles)
    )
    merged_df = chat.join_parts(chat.format_conversations(turns_df))
    actual = rows(merged_df, "conv_id", "n_misplaced", "unfinished")
    assert [row[1:] for row in actual] == list(expected_by_roles.values())
    parts_df = chat.format_conversations(turns_df, turns_per_part=2)
    assert max(rows(parts_df, "n_turns")) == (2,)
    assert_same_frame(chat.join_parts(parts_df), merged_df)


def test_handles_nulls_ties_and_duplicate_rows(spark):
    turns = [(1, None, "user", "z"), (1, 0, None, None), (1, 5, "assistant", "b")]
    turns += [(1, 5, "assistant", "a")] * 2 + [
        (None, 1, "user", "2"),
        (None, -300, "user", "1"),
    ]
    assert round_trip_turns(table("conversations", turns)) == [
        ([("", ""), *(("assistant", text) for text in "aab"), ("user", "z")], "aab"),
        ([("user", "1"), ("user", "2")], ""),
    ]


def test_preserves_heavily_duplicated_turns(spark):
    turns_df = table(
        "conversations", [(1, 0, "user", "?"), *[(1, 1, "assistant", "a")] * 50_000]
    )
    assert rows(
        queries.compute_chat_digests(turns_df), "n_turns", "loss_chars", "n_misplaced"
    ) == [(50_001, 50_000, 49_999)]


def test_is_whole_is_set_only_for_single_part_conversations(spark):
    turns_df = conversations(*([("user", "?")] * n_turns for n_turns in (2, 5)))
    parts_df = chat.format_conversations(turns_df, turns_per_part=2)
    assert rows(parts_df, "conv_id", "is_whole") == [(0, True), *[(1, False)] * 3]
    assert rows(chat.join_parts(parts_df), "conv_id", "n_turns") == [(0, 2), (1, 5)]


def test_empty_input_returns_no_rows(spark):
    assert rows(queries.compute_chat_digests(conversations())) == []


def test_rejects_overlapping_markers():
    with pytest.raises(ValueError, match="told apart"):
        Template("", {"user": Role("<u|", "|u>", (START_STATE,))})


def test_formatting_uses_no_python_udfs(spark, data_dir):
    report_df = queries.compute_chat_digests(
        read_table(spark, data_dir, "conversations")
    )
    assert not re.search("Python|Arrow|Pandas", physical_plan(report_df))
