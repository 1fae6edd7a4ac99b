"""Repair conversation roles at minimum cost and render the conversations for training.

Dynamic programming over the automaton of valid turns decides, across the whole conversation, which
messages to merge or relabel and where to insert empty turns. A conversation too long for one task
is split into parts, whose cost matrices are combined by tree reduction so the repair stays optimal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    lit,
    sort_array,
    struct,
)

from taxaledger.llm.tasks import BATCH_BYTES, Batches, Columns, map_partitions
from taxaledger.llm.turn_automaton import START_STATE, TurnRules, compose_cost_matrices
from taxaledger.operators.joins import skew_aware_join
from taxaledger.operators.numbering import add_row_numbers
from taxaledger.workspace import materialize, materialize_and_count

_RENDERED_SCHEMA = (
    "conv_id long, position long, role string, text string, start long, end long, "
    "cost long, merged boolean, relabelled boolean, insertions long"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering turns. Defaults to ChatML."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    between_merged: str = "\n\n"
    # Markers that must be escaped in message text, where they could inject a fake turn.
    reserved: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")

    def defuse(self, text: str) -> str:
        """Escape each reserved marker by inserting a space after its first character."""
        for marker in self.reserved:
            text = text.replace(marker, f"{marker[0]} {marker[1:]}")
        return text


def format_conversations(
    messages: DataFrame,
    rules: TurnRules = TurnRules(),
    template: ChatTemplate = ChatTemplate(),
    part_messages: int = 1024,
) -> DataFrame:
    """Repair and render conversations given as rows of `conv_id`, `turn`, `role` and `text`.

    Returns one row per message, regardless of conversation length, with `conv_id`, a zero-based
    `position`, the repaired `role` and the rendered `text`. Concatenating the texts by position
    gives the full conversation. `start` and `end` are the code point offsets of the message content,
    for use in a loss mask. `merged`, `relabelled` and `insertions` (of empty turns) describe the
    repairs applied, and `cost` is their total cost.

    A task processes up to `part_messages` messages of a conversation at a time. Ties between repairs
    of equal cost are broken by role order in `rules`, comparing from the end of the conversation
    backwards and at part boundaries first.

    Messages are ordered by `turn` (nulls last), then by role and text. Null text is treated as
    empty, after which rows are deduplicated on all four columns. A null or unknown role is replaced
    with the best-fitting one. Rows with a null `conv_id` are dropped.
    """
    if part_messages < 2:
        raise ValueError("a part must hold at least two messages")
    message = struct(
        col("turn").isNull().alias("unplaced"),
        "turn",
        col("role").cast("string").alias("role"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    df = messages.select(
        col("conv_id").cast("long").alias("conv_id"), message.alias("message")
    )
    df = df.filter("conv_id IS NOT NULL")
    sizes = df.groupBy("conv_id").count().filter(col("count") > part_messages)
    long_convs, num_long_convs = materialize_and_count(sizes, "long-conversations")

    short_df = skew_aware_join(
        df, long_convs, "conv_id", "left_anti", frequency="count"
    )
    parts = _mark_as_complete(
        _collect_messages(short_df.withColumn("part", lit(0).cast("long")))
    )
    if num_long_convs:
        long_df = skew_aware_join(
            df, long_convs, "conv_id", "left_semi", frequency="count"
        )
        long_parts = materialize(
            _collect_messages(_split_into_parts(long_df, part_messages)),
            "conversation-parts",
        )
        states = _compute_boundary_states(
            _compute_part_costs(long_parts, rules), rules, part_messages
        )
        parts = parts.unionByName(long_parts.join(states, ["conv_id", "part"]))
    return _map_rows(
        parts,
        lambda row: _render_part(rules, template, part_messages, **row),
        _RENDERED_SCHEMA,
    )


def _collect_messages(df: DataFrame) -> DataFrame:
    sorted_messages = sort_array(collect_set("message"))
    return df.groupBy("conv_id", "part").agg(sorted_messages.alias("messages"))


def _mark_as_complete(parts: DataFrame) -> DataFrame:
    """Set the `entry` and `goal` states for parts that span an entire conversation."""
    return parts.withColumns({"entry": lit(START_STATE), "goal": lit(None).cast("int")})


def _split_into_parts(df: DataFrame, part_messages: int) -> DataFrame:
    """Assign each distinct message a `part`, without sorting a whole conversation in one task."""
    numbered = add_row_numbers(df.distinct(), ["conv_id", "message"], "position")
    first_positions = numbered.groupBy("conv_id").agg(F.min("position").alias("first"))
    part = expr(f"(position - first) DIV {part_messages}")
    return skew_aware_join(
        numbered, materialize(first_positions, "firsts"), "conv_id"
    ).withColumn("part", part)


def _compute_part_costs(parts: DataFrame, rules: TurnRules) -> DataFrame:
    def compute_costs(row: dict) -> list[tuple]:
        cost_matrices = [
            rules.message_costs[rules.state_of(role)] for role in row["roles"]
        ]
        return [
            (row["conv_id"], row["part"], compose_cost_matrices(cost_matrices).tolist())
        ]

    roles = parts.select("conv_id", "part", col("messages.role").alias("roles"))
    return _map_rows(
        roles, compute_costs, "conv_id long, part long, costs array<array<double>>"
    )


def _compute_boundary_states(
    nodes: DataFrame, rules: TurnRules, fan_in: int
) -> DataFrame:
    """Compute each part's `entry` and `goal` state on the minimum-cost path through its conversation.

    Consecutive parts are combined recursively until each conversation has a single root node. The
    states are then propagated back down the tree, one level at a time.
    """
    nodes, num_later_parts = materialize_and_count(nodes, "part-costs", col("part") > 0)
    if not num_later_parts:
        return _mark_as_complete(nodes.select("conv_id", "part"))
    parents = nodes.groupBy("conv_id", expr(f"part DIV {fan_in}").alias("parent")).agg(
        sort_array(collect_list(struct("part", "costs"))).costs.alias("children")
    )
    parents = parents.withColumnRenamed("parent", "part")

    def combine_costs(row: dict) -> list[tuple]:
        return [
            (
                row["conv_id"],
                row["part"],
                compose_cost_matrices(np.array(row["children"])).tolist(),
            )
        ]

    def propagate_states(row: dict) -> list[tuple]:
        *entries, _ = rules.cheapest_walk(
            np.array(row["children"]), row["entry"], row["goal"]
        )
        boundaries = enumerate(
            zip(entries, [*entries[1:], row["goal"]]), row["part"] * fan_in
        )
        return [
            (row["conv_id"], part, entry, goal) for part, (entry, goal) in boundaries
        ]

    parent_states = _compute_boundary_states(
        _map_rows(parents, combine_costs, nodes.schema.toDDL()), rules, fan_in
    )
    parents_with_states = parents.join(parent_states, ["conv_id", "part"])
    return _map_rows(
        parents_with_states,
        propagate_states,
        "conv_id long, part long, entry int, goal int",
    )


def _render_part(
    rules: TurnRules,
    template: ChatTemplate,
    part_messages: int,
    conv_id: int,
    part: int,
    messages: list[dict],
    entry: int,
    goal: int | None,
) -> Iterator[tuple]:
    """Repair and render one part. A turn is closed by the next turn's first message, or by the final message."""
    input_states = [rules.state_of(message["role"]) for message in messages]
    cost_matrices = [rules.message_costs[state] for state in input_states]
    path = rules.cheapest_walk(cost_matrices, entry, goal)

    def open_turns(states: tuple[int, ...], prev_state: int) -> str:
        openings = [
            template.opening.format(role=rules.states[state]) for state in states
        ]
        return template.closing.join(
            openings if prev_state == START_STATE else ["", *openings]
        )

    for i, (source, target) in enumerate(pairwise(path)):
        merged = rules.merges(source, target)
        cost = int(cost_matrices[i][source, target])
        inserted = () if merged else rules.bridges[source, target]
        prefix = (
            template.between_merged
            if merged
            else open_turns((*inserted, target), source)
        )
        text = prefix + template.defuse(messages[i]["text"])
        span = len(prefix), len(text)
        if goal is None and i == len(messages) - 1:
            trailing_turns = rules.ending(target)
            text += open_turns(trailing_turns, target) + template.closing
            inserted = inserted + trailing_turns
            cost = cost + len(trailing_turns) * rules.insert_cost
        repairs = cost, merged, input_states[i] != target, len(inserted)
        yield conv_id, part * part_messages + i, rules.states[
            target
        ], text, *span, *repairs


def _map_rows(
    df: DataFrame, func: Callable[[dict], Iterable[tuple]], schema: str
) -> DataFrame:
    def process_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            if batch.nbytes > BATCH_BYTES and len(batch) > 1:
                yield from process_batches(
                    iter([batch[: len(batch) // 2], batch[len(batch) // 2 :]])
                )
            else:
                results = (result for row in batch.to_pylist() for result in func(row))
                yield list(map(list, zip(*results)))

    return map_partitions(df, process_batches, schema)
