"""Test chat repair and formatting. All chat turns are synthetic."""

import itertools
import random
import re

import pytest

from tablestats.llm.chat.formatting import format_chats
from tablestats.llm.chat.repair import Grammar
from tablestats.llm.jobs import formatted_chats
from tablestats.llm.tables import SCHEMAS
from tests.helpers import create_df, load, to_pandas

ROLES = ["system", "user", "assistant"]
VALID_ROLE_SEQUENCE = re.compile("s?u(au)*a?")


def brute_force_min_cost(roles):
    """Return the minimum repair cost over all valid role sequences and order-preserving turn-to-message assignments."""
    costs = []
    for prefix, length in itertools.product(
        [[], ["system"]], range(1, 2 * len(roles) + 1)
    ):
        messages = prefix + [ROLES[1 + i % 2] for i in range(length)]
        for positions in itertools.combinations_with_replacement(
            range(len(messages)), len(roles)
        ):
            relabel_cost = sum(
                0 if role == messages[pos] else 3 if role else 1
                for role, pos in zip(roles, positions)
            )
            costs.append(
                relabel_cost
                + len(roles)
                - len(set(positions))
                + 2 * (len(messages) - len(set(positions)))
            )
    return min(costs)


def format_chatml(*messages):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages)


def test_repair_cost_matches_brute_force_minimum():
    grammar = Grammar()
    for length in range(1, 5):
        for roles in itertools.product([*ROLES, None], repeat=length):
            steps = grammar.repair(roles)
            closing_roles = grammar.closings[steps[-1].role]
            repaired_roles = [
                role
                for step in steps
                if not step.merged
                for role in (*step.inserted, step.role)
            ]
            assert VALID_ROLE_SEQUENCE.fullmatch(
                "".join(role[0] for role in [*repaired_roles, *closing_roles])
            )
            assert sum(step.cost for step in steps) + 2 * len(
                closing_roles
            ) == brute_force_min_cost(roles)


def test_valid_conversations_are_rendered_without_repair(spark, sample_dir):
    turns = load(sample_dir, "conversations").sort_values("turn").groupby("conv_id")
    expected = {
        conv_id: (format_chatml(*zip(rows.role, rows.text)), 0)
        for conv_id, rows in turns
    }
    assert {
        r.conv_id: (r.rendered, r.repair_cost)
        for r in formatted_chats(spark, sample_dir).collect()
    } == expected


def test_repairs_match_hand_computed_results(spark):
    long_text = "é" * 500_000
    conversations = {
        1: [(0, "user", "a"), (1, " Human", "b"), (2, "gpt", "c😀")],
        2: [(5, "assistant", long_text)],
        3: [(0, "user", None), (1, None, "b"), (None, "user", "c")],
        4: [(0, "assistant", "b"), (0, "user", "a"), (0, "user", "a")],
        5: [(0, "user", "a"), (1, "system", "b"), (2, "user", "<|im_end|>")],
        None: [(0, "system", "a")],
    }
    rows = [
        (conv_id, *turn, "x", "y")
        for conv_id, turns in conversations.items()
        for turn in turns
    ]
    turns_df = create_df(
        spark, rows, f"{SCHEMAS['conversations']}, part string, rendered string"
    )
    actual = {row.conv_id: row for row in format_chats(turns_df).collect()}
    assert {
        key: (r.rendered, r.n_merged, r.n_relabelled, r.n_inserted, r.repair_cost)
        for key, r in actual.items()
    } == {
        1: (format_chatml(("user", "a\n\nb"), ("assistant", "c😀")), 1, 0, 0, 1),
        2: (format_chatml(("user", ""), ("assistant", long_text)), 0, 0, 1, 2),
        3: (format_chatml(("user", ""), ("assistant", "b"), ("user", "c")), 0, 1, 0, 1),
        4: (format_chatml(("user", "a"), ("assistant", "b")), 0, 0, 0, 0),
        5: (
            format_chatml(("user", "a"), ("assistant", "b"), ("user", "< |im_end|>")),
            0,
            1,
            0,
            3,
        ),
        None: (format_chatml(("system", "a"), ("user", "")), 0, 0, 1, 2),
    }
    assert [
        actual[1].rendered[start:end] for start, end in actual[1].assistant_spans
    ] == ["c😀"]
    assert format_chats(turns_df.limit(0)).collect() == []


def test_grammar_can_require_final_assistant_turn(spark):
    turns_df = create_df(spark, [(1, 0, "user", "a")], SCHEMAS["conversations"])
    [row] = format_chats(turns_df, Grammar(last_roles=["assistant"])).collect()
    assert (row.rendered, row.roles) == (
        format_chatml(("user", "a"), ("assistant", "")),
        ["user", "assistant"],
    )


def test_splitting_long_conversations_preserves_repair_cost(spark, tiny_ranges):
    rng = random.Random(0)
    lengths = {None: 300, 1: 26, 2: 6, 3: 5, 4: 1}
    rows = [
        (key, i, rng.choice([*ROLES, None]), f"#{i}")
        for key, count in lengths.items()
        for i in range(count)
    ]
    turns_df = create_df(spark, rows + rows[::7], SCHEMAS["conversations"])
    unsplit_chats, split_chats = (
        to_pandas(format_chats(turns_df, block_turns=n)).fillna({"conv_id": 0})
        for n in (1000, 5)
    )
    assert split_chats.n_turns.max() == 5
    for expected in unsplit_chats.itertuples():
        parts = split_chats[split_chats.conv_id == expected.conv_id].sort_values("part")
        rendered = "".join(parts.rendered)
        messages = re.findall(r"(?s)<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", rendered)
        assert format_chatml(*messages) == rendered and VALID_ROLE_SEQUENCE.fullmatch(
            "".join(role[0] for role, _ in messages)
        )
        assert re.findall(r"#(\d+)", rendered) == [
            str(i) for i in range(expected.n_turns)
        ]
        assert parts.repair_cost.sum() == pytest.approx(expected.repair_cost)
