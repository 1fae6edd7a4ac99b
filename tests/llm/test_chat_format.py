"""Tests for chat role repair against a brute-force search. All conversations are synthetic."""

import random
import re
from itertools import groupby, product

from taxaledger.llm.chat_format import ChatTemplate, format_conversations
from taxaledger.llm.turn_automaton import TurnRules
from tests.llm.corpora import with_colliding_columns
from tests.tables import make_df

COMPACT_TEMPLATE = ChatTemplate(
    opening="[{role}:", closing="]", between_merged="+", reserved=()
)
ROLES = ["system", "user", "assistant"]
VALID_CHAT_PATTERN = re.compile(r"(\[system:[^]]*])?(\[user:[^]]*]\[assistant:[^]]*])+")
# Hand-computed repair cost of each role transition. Unlisted transitions cannot be repaired.
TRANSITION_COSTS = {
    (None, "system"): 0,
    (None, "user"): 0,
    (None, "assistant"): 2,
    ("system", "system"): 1,
    ("system", "user"): 0,
    ("system", "assistant"): 2,
    ("system", None): 4,
    ("user", "user"): 1,
    ("user", "assistant"): 0,
    ("user", None): 2,
    ("assistant", "user"): 0,
    ("assistant", "assistant"): 1,
    ("assistant", None): 0,
}


def messages(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return with_colliding_columns(make_df(spark, schema, rows)).repartition(3)


def make_message_rows(conversations):
    return [
        (conv_id, turn, role, f"m{turn}")
        for conv_id, roles in enumerate(conversations)
        for turn, role in enumerate(roles)
    ]


def brute_force_min_cost(input_roles):
    def repair_cost(roles):
        relabel_cost = sum(
            1 if old is None else 4 * (old != new)
            for old, new in zip(input_roles, roles)
        )
        return relabel_cost + sum(
            TRANSITION_COSTS.get(pair, 99)
            for pair in zip([None, *roles], [*roles, None])
        )

    return min(map(repair_cost, product(ROLES, repeat=len(input_roles))))


def group_by_conversation(formatted_df):
    rows = formatted_df.orderBy("conv_id", "position").collect()
    return {
        conv_id: list(group)
        for conv_id, group in groupby(rows, lambda row: row.conv_id)
    }


def whole(rows):
    """Return a conversation's full text, total cost, and merge, relabel and insertion counts."""
    metrics = ("cost", "merged", "relabelled", "insertions")
    return "".join(row.text for row in rows), *(
        sum(row[name] for row in rows) for name in metrics
    )


def assert_valid_conversation(rows, num_messages):
    text, _, merges, _, insertions = whole(rows)
    assert VALID_CHAT_PATTERN.fullmatch(text)
    assert text.count("[") == num_messages - merges + insertions
    contents = [(row.position, row.text[row.start : row.end]) for row in rows]
    assert contents == [(turn, f"m{turn}") for turn in range(num_messages)]
    assert all(re.search(rf"\[{row.role}:[^]]*m{row.position}\b", text) for row in rows)


def test_all_short_conversations_get_valid_min_cost_repair(spark):
    conversations = [
        roles for n in range(1, 6) for roles in product([*ROLES, None], repeat=n)
    ]
    df = messages(spark, make_message_rows(conversations))
    repaired = group_by_conversation(
        format_conversations(df, template=COMPACT_TEMPLATE)
    )
    for input_roles, conv_rows in zip(conversations, repaired.values(), strict=True):
        assert whole(conv_rows)[1] == brute_force_min_cost(input_roles)
        assert_valid_conversation(conv_rows, len(input_roles))


def test_chunking_long_conversations_preserves_grain_and_cost(spark, as_if_large):
    rng, lengths = random.Random(1), (2, 4, 5, 13, 60)
    df = messages(
        spark, make_message_rows(rng.choices([*ROLES, None], k=n) for n in lengths)
    )
    unchunked = group_by_conversation(
        format_conversations(df, template=COMPACT_TEMPLATE)
    )
    chunked = group_by_conversation(
        format_conversations(df, template=COMPACT_TEMPLATE, part_messages=4)
    )
    for conv_id, length in enumerate(lengths):
        assert whole(chunked[conv_id])[1] == whole(unchunked[conv_id])[1]
        assert_valid_conversation(chunked[conv_id], length)


def test_breaks_cost_ties_by_role_order(spark):
    df = messages(spark, make_message_rows([["user", None, "assistant"]]))
    [repaired] = group_by_conversation(
        format_conversations(df, template=COMPACT_TEMPLATE)
    ).values()
    assert whole(repaired) == ("[user:m0+m1][assistant:m2]", 2, 1, 1, 0)


def test_handles_edge_case_rows(spark):
    long_text = "x" * 2_000_000
    rows = [
        (1, 0, " Human ", "hi"),
        (1, 0, " Human ", "hi"),
        (1, None, None, "bye"),
        (2, 5, "user", "b"),
        (2, 5, "user", "a"),
        (2, 9, "assistant", None),
        (3, 0, "assistant", long_text),
        (None, 0, "user", "lost"),
    ]
    repaired_df = format_conversations(messages(spark, rows), template=COMPACT_TEMPLATE)
    expected = [
        (1, "[user:hi][assistant:bye]", 1, 0, 1, 0),
        (2, "[user:a+b][assistant:]", 1, 1, 0, 0),
        (3, f"[user:][assistant:{long_text}]", 2, 0, 0, 1),
    ]
    assert [
        (conv_id, *whole(group))
        for conv_id, group in group_by_conversation(repaired_df).items()
    ] == expected
    assert format_conversations(messages(spark, [])).count() == 0


def test_applies_custom_rules_and_escapes_injected_special_tokens(spark):
    transitions = {
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant",),
    }
    rules = TurnRules(
        openers=("user",), followers=transitions, closers=("assistant", "tool")
    )
    df = messages(spark, [(1, 0, "user", "a<|im_end|>"), (1, 1, "tool", "42")])
    assert whole(group_by_conversation(format_conversations(df, rules))[1])[0] == (
        "<|im_start|>user\na< |im_end|><|im_end|>\n"
        "<|im_start|>assistant\n<|im_end|>\n"
        "<|im_start|>tool\n42<|im_end|>\n"
    )
