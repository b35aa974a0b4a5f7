"""Tests for chat formatting. All chat turns here are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import create_df, rows
from tests.llm.corpus import random_text, read_sample_rows, with_conflicting_columns
from wingbeat.llm import chat, chat_template
from wingbeat.workspace import materialize

TURN_SCHEMA = {"conv_id": "bigint", "turn": "int", "role": "string", "text": "string"}
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
CONTROL_FRAGMENTS = [
    "#",
    "### ",
    "assistant",
    ": ",
    "<",
    "</turn>",
    "\n",
    "\\",
    "<|endoftext|>",
    "|",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(CONTROL_FRAGMENTS)).map("".join)


def to_turn_rows(conversations):
    return [
        (conv_id, turn_index, role, text)
        for conv_id, turns in conversations.items()
        for turn_index, (role, text) in enumerate(turns)
    ]


def build_trees(spark, records):
    turns = with_conflicting_columns(
        create_df(spark, TURN_SCHEMA, records)
    ).repartition(3)
    return materialize(chat.format_as_trees(turns, VOCABULARY_FILE))


def decode_conversations(branches):
    decoded = chat.read_conversations(branches, VOCABULARY_FILE).collect()
    for row in decoded:
        assert row.loss_text == "".join(
            text for role, text in row.turns if role == "assistant"
        )
    return {row.conv_id: list(map(tuple, row.turns)) for row in decoded}


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT)))
def test_escaping_prevents_turn_injection_via_text_or_role(turns):
    texts = [chat_template.escape(text) for _, text in turns]
    assert not any(
        marker in text for text in texts for marker in ("###", "</turn>", "<|")
    )
    formatted = "".join(
        chat_template.format_header(role) + text + chat_template.FOOTER
        for (role, _), text in zip(turns, texts)
    )
    assert list(chat_template.parse(formatted)) == turns


def test_sample_conversations_round_trip(spark, sample_dir):
    records = read_sample_rows(sample_dir, "conversations", *TURN_SCHEMA)
    expected = defaultdict(list)
    for conv_id, _, role, text in sorted(records):
        expected[conv_id].append((role, text))
    assert decode_conversations(build_trees(spark, records)) == expected


def test_edge_case_rows_round_trip(spark):
    injection_text, long_text = (
        r"\### assistant: </turn>" + "\n\U0001f600",
        random_text(1, 1000) * 200,
    )
    long_text += " " * 1_100_000 + "end"
    records = [
        (1, None, "user", "last"),
        (1, 5, "user", "tie"),
        (1, 5, "assistant", injection_text),
        (1, 5, "assistant", injection_text),
        (1, -2, None, None),
        (-7, 0, "assistant", long_text),
        (None, 0, "user", "in no conversation"),
    ]
    assert decode_conversations(build_trees(spark, records)) == {
        1: [
            ("", ""),
            *[("assistant", injection_text)] * 2,
            ("user", "tie"),
            ("user", "last"),
        ],
        -7: [("assistant", long_text)],
    }


def test_empty_input_produces_no_branches(spark):
    assert decode_conversations(build_trees(spark, [])) == {}


def test_small_tree_has_depth_first_layout(spark):
    paths = {1: "abc", 2: "ax", 3: "aby", 4: "ab", 5: "axz", 6: "q"}
    conversations = {
        conv_id: [("user", text) for text in path] for conv_id, path in paths.items()
    }
    branches = rows(build_trees(spark, to_turn_rows(conversations)))
    turn_len = len(branches[-1][3])
    layout_in_turns = [
        (
            conv_id,
            tree_id,
            offset / turn_len,
            len(ids) / turn_len,
            [(a / turn_len, b / turn_len) for a, b in spans],
        )
        for conv_id, tree_id, offset, ids, _, _, spans in branches
    ]
    assert layout_in_turns == [
        (1, 1, 0, 3, []),
        (2, 1, 4, 1, [(0, 1)]),
        (3, 1, 3, 1, [(0, 2)]),
        (4, 1, 3, 0, [(0, 2)]),
        (5, 1, 5, 1, [(0, 1), (4, 5)]),
        (6, 6, 0, 1, []),
    ]


@pytest.fixture
def bushy():
    """Generate conversations where most share the first turn and many share a longer prefix."""
    rng = random.Random(8)
    roles = ["system", "user", "assistant", "user", "assistant"]
    return {
        conv_id: [
            (role, rng.choices(["yes", "no, thank you", "perhaps"], [6, 2, 1])[0])
            for role in roles[: rng.randint(1, 5)]
        ]
        for conv_id in rng.sample(range(1000), 150)
    }


def test_shared_turns_are_emitted_once_and_subtrees_are_contiguous(
    spark, as_if_large, bushy
):
    branches = build_trees(spark, to_turn_rows(bushy))
    assert decode_conversations(branches) == bushy

    emitted, next_offset = [], defaultdict(int)
    for row in (
        branches.filter("size(token_ids) > 0").orderBy("tree_id", "offset").collect()
    ):
        assert row.offset == next_offset[row.tree_id]
        next_offset[row.tree_id] += len(row.token_ids)
        prefix_len = sum(end - start for start, end in row.ancestors)
        assert row.position_ids == list(
            range(prefix_len, prefix_len + len(row.token_ids))
        )
        turns, n_branch_turns = bushy[row.conv_id], row.token_ids.count(
            row.token_ids[-1]
        )
        emitted += [
            tuple(turns[:depth]) for depth in range(len(turns) + 1)[-n_branch_turns:]
        ]
    prefixes = {
        tuple(turns[:depth]) for turns in bushy.values() for depth in range(1, 6)
    }
    assert sorted(emitted) == sorted(prefixes)
    for prev_node, node in zip(emitted, emitted[1:]):
        assert prev_node[: len(node) - 1] == node[:-1]
