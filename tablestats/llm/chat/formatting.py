"""Render repaired conversations. Turns are shuffled once, and no task holds more than one block of a conversation.

Longer conversations are split into blocks. Their cost matrices are combined in a min-plus tree reduction, and the
minimum-cost path is propagated back down as each block's entry and exit states. This makes the repair optimal for the
whole conversation.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    isnull,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    xxhash64,
)

from tablestats.llm.chat.repair import START, Grammar, min_cost_path, min_plus_product
from tablestats.llm.expressions import null_to_empty
from tablestats.llm.groups import filter_by_keys
from tablestats.operators.joins import join_summary
from tablestats.operators.ordering import GroupOrdering, position
from tablestats.operators.tasks import map_rows
from tablestats.session import materialize

BLOCK_TURNS = 256

_RENDERED_SCHEMA = """rendered string, roles array<string>, assistant_spans array<struct<start: int, end: int>>,
    n_turns bigint, n_merged bigint, n_relabelled bigint, n_inserted bigint, repair_cost double"""


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters that wrap each message. Defaults to ChatML."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    separator: str = "\n\n"
    """Separator between turns that are merged into one message."""
    markers: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")

    def defused(self, text: str) -> str:
        """Escape each marker by inserting a space after its first character, to prevent message injection."""
        for marker in self.markers:
            text = text.replace(marker, f"{marker[0]} {marker[1:]}")
        return text


def _render_block(
    grammar: Grammar,
    template: ChatTemplate,
    turns: pa.RecordBatch,
    entry_state: int,
    exit_state: int | None,
) -> tuple:
    """Repair and render one block. A non-final block leaves its last message open, as the next may continue it."""
    steps = grammar.repair(
        [grammar.known_role(role) for role in turns["role"].to_pylist()],
        entry_state,
        exit_state,
    )
    is_open = grammar.states[entry_state] != START
    rendered = ""
    roles = []
    spans = []
    for step, text in zip(steps, turns["text"].to_pylist()):
        if step.merged:
            rendered += template.separator
        for role in () if step.merged else (*step.inserted, step.role):
            rendered += template.closing * is_open + template.opening.format(role=role)
            is_open = True
            roles.append(role)
        start = len(rendered)
        rendered += template.defused(text)
        if step.role == "assistant" and text:
            spans.append((start, len(rendered)))
    closing_roles = grammar.closings[steps[-1].role] if exit_state is None else ()
    rendered += "".join(
        template.closing + template.opening.format(role=role) for role in closing_roles
    )
    return (
        rendered + template.closing * (exit_state is None),
        [*roles, *closing_roles],
        spans,
        len(steps),
        sum(step.merged for step in steps),
        sum(step.relabelled for step in steps),
        sum(len(step.inserted) for step in steps) + len(closing_roles),
        sum(step.cost for step in steps) + grammar.insert_cost * len(closing_roles),
    )


def _with_default_boundary_states(df: DataFrame) -> DataFrame:
    return df.withColumns({"entry": lit(0), "leave": lit(None).cast("int")})


def _boundary_states(
    nodes_df: DataFrame, max_parts: int, fan_in: int, grammar: Grammar
) -> DataFrame:
    """Compute the `entry` and `leave` states of each `part` from its `costs` matrix.

    `max_parts` is an upper bound on the number of parts per conversation.
    """
    shape = (-1, len(grammar.states), len(grammar.states))

    def combine_costs(child_costs: list[np.ndarray]) -> list[tuple]:
        return [(min_plus_product(np.reshape(child_costs, shape)).ravel(),)]

    def propagate_states(
        parent: int,
        child_costs: list[np.ndarray],
        entry_state: int,
        exit_state: int | None,
    ) -> list[tuple]:
        path = min_cost_path(
            np.reshape(child_costs, shape), entry_state, grammar.exit_costs(exit_state)
        )
        return [
            (parent * fan_in + i, *states)
            for i, states in enumerate(zip(path, [*path[1:-1], exit_state]))
        ]

    parents_df = nodes_df.groupBy("conv_id", expr(f"part DIV {fan_in}").alias("parent"))
    parents_df = parents_df.agg(
        sort_array(collect_list(struct("part", "costs")))["costs"].alias("children")
    )
    parents_df = materialize(parents_df.withColumnRenamed("parent", "part"))
    if max_parts <= fan_in:
        parents_df = _with_default_boundary_states(parents_df)
    else:
        costs_df = map_rows(
            parents_df,
            combine_costs,
            ["children"],
            "costs array<double>",
            ["conv_id", "part"],
        )
        parents_df = join_summary(
            parents_df,
            _boundary_states(costs_df, -(-max_parts // fan_in), fan_in, grammar),
            ["conv_id", "part"],
        )
    input_cols = ["part", "children", "entry", "leave"]
    return materialize(
        map_rows(
            parents_df,
            propagate_states,
            input_cols,
            "part bigint, entry int, leave int",
            ["conv_id"],
        )
    )


def _split_into_blocks(
    turns_df: DataFrame, block_turns: int, grammar: Grammar
) -> DataFrame:
    """Split long conversations into numbered blocks, each with the entry and exit states for its repair."""

    def compute_block_costs(roles: list[str | None]) -> list[tuple]:
        return [
            (
                min_plus_product(
                    [grammar.matrices[grammar.known_role(role)] for role in roles]
                ).ravel(),
            )
        ]

    ordering = GroupOrdering(
        materialize(turns_df.distinct()), ["order"], by=["conv_id"]
    )
    numbered_df = ordering.add(position=position()).withColumn(
        "part", expr(f"(position - 1) DIV {block_turns}")
    )
    sorted_turns = sort_array(collect_list(struct("order", "role", "text"))).alias(
        "turns"
    )
    blocks_df = materialize(numbered_df.groupBy("conv_id", "part").agg(sorted_turns))
    roles_df = blocks_df.withColumn("roles", col("turns.role"))
    nodes_df = map_rows(
        roles_df,
        compute_block_costs,
        ["roles"],
        "costs array<double>",
        ["conv_id", "part"],
    )
    states_df = _boundary_states(
        nodes_df, -(-ordering.largest_group // block_turns), block_turns, grammar
    )
    return join_summary(blocks_df, states_df, ["conv_id", "part"])


def format_chats(
    turns_df: DataFrame,
    grammar: Grammar = Grammar(),
    template: ChatTemplate = ChatTemplate(),
    block_turns: int = BLOCK_TURNS,
) -> DataFrame:
    """Repair and render conversations from `conv_id`, `turn`, `role` and `text`. Other columns are ignored.

    Returns one row per conversation and `part` of up to `block_turns` turns. Concatenating the parts in order gives the
    full conversation. Each row has the `rendered` text, the `roles` of the messages it opens, the `assistant_spans` to
    train on, and the repair counts and cost.

    Rows are deduplicated on all four columns. Turns are sorted by `turn`, nulls last, with ties broken by the grammar's
    role order and then by a hash. Null text is treated as empty, null or unknown roles are inferred during repair, and
    rows with a null `conv_id` form a single conversation.
    """
    if block_turns < 2:
        raise ValueError("a block must hold at least two turns")
    text = make_valid_utf8(null_to_empty("text"))
    sort_key = struct(
        isnull("turn").alias("unnumbered"),
        "turn",
        coalesce(array_position(lit(grammar.states), col("role")), lit(0)).alias(
            "rank"
        ),
        xxhash64("role", text).alias("hash"),
    )
    turns_df = turns_df.select(
        "conv_id", sort_key.alias("order"), "role", text.alias("text")
    )
    long_conv_ids_df = materialize(
        turns_df.groupBy("conv_id")
        .count()
        .where(col("count") > block_turns)
        .select("conv_id")
    )

    short_convs = filter_by_keys(
        turns_df, [col("conv_id")], long_conv_ids_df, "anti"
    ).groupBy("conv_id")
    blocks_df = short_convs.agg(
        sort_array(collect_set(struct("order", "role", "text"))).alias("turns")
    )
    blocks_df = _with_default_boundary_states(blocks_df).withColumn(
        "part", lit(0).cast("long")
    )
    if not long_conv_ids_df.isEmpty():
        long_conv_turns_df = filter_by_keys(
            turns_df, [col("conv_id")], long_conv_ids_df, "semi"
        )
        blocks_df = blocks_df.unionByName(
            _split_into_blocks(long_conv_turns_df, block_turns, grammar)
        )

    def render(
        block: pa.RecordBatch, entry_state: int, exit_state: int | None
    ) -> list[tuple]:
        return [_render_block(grammar, template, block, entry_state, exit_state)]

    return map_rows(
        blocks_df,
        render,
        ["turns", "entry", "leave"],
        _RENDERED_SCHEMA,
        ["conv_id", "part"],
    )
