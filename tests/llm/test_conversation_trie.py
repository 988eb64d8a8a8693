"""Test the conversation trie against brute-force prefix enumeration. All chat turns here are synthetic."""

import random

import pytest
from pyspark.sql.functions import size, split

from cohortvalue.errors import InputError
from cohortvalue.functions.frames import create_literal_table
from cohortvalue.llm import conversation_trie
from cohortvalue.llm.conversation_trie import ConversationTrie
from cohortvalue.llm.queries import read_table
from tests.llm import brute_force
from tests.llm.support import add_conflicting_columns, read_rows
from tests.support import assert_rows, simulate_executor_loss

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SUMMARY_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
)


def test_sample_summary_matches_brute_force_after_executor_loss(spark, data_dir):
    summary = (
        ConversationTrie.build(read_table(spark, data_dir, "conversations"))
        .summary()
        .select(*SUMMARY_COLUMNS)
    )
    simulate_executor_loss(spark)
    rows = [tuple(row.values()) for row in read_rows(data_dir, "conversations")]
    assert_rows(summary, brute_force.build_trie(brute_force.group_conversations(rows)))


@pytest.mark.parametrize("band_height", [3, 9])
def test_subtree_totals_roll_up_across_bands(spark, monkeypatch, band_height):
    monkeypatch.setattr(conversation_trie, "TURNS_PER_STRETCH", 5)
    rng = random.Random(4)
    conversations = [["a"] * 27]
    for _ in range(80):
        base = rng.choice(conversations)
        conversations.append(
            [*base[: rng.randint(1, len(base))], *rng.choices("ab", k=rng.randrange(9))]
        )
    rows = [
        (i - 40, turn, "user", text)
        for i, texts in enumerate(conversations)
        for turn, text in enumerate(texts)
    ]
    summary = ConversationTrie.build(
        create_literal_table(spark, rows, TURNS_SCHEMA)
    ).summary(band_height)
    assert_rows(
        summary.select(*SUMMARY_COLUMNS),
        brute_force.build_trie(brute_force.group_conversations(rows)),
    )


def test_handles_edge_case_turns_and_many_duplicate_conversations(spark):
    long_text = "é😀" * 300_000
    rows = [
        (1, 5, "bot", "b"),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 0, "bot", "b"),
        (2, 0, "bot", "b"),
    ]
    rows += [
        (3, 0, "a:", "b"),
        (4, 0, "a", ":b"),
        (5, 0, "u", long_text),
        (6, -3, "u", long_text),
        (7, 0, "u", long_text + "!"),
    ]
    rows += [
        (8, 0, "u", "x"),
        (8, 1, "u", "y"),
        (9, 0, "u", "y"),
        (9, 1, "u", "x"),
        (None, 0, "u", "nobody's"),
    ]
    rows += [(conv_id, 0, "user", "hello") for conv_id in range(10, 30_000, 3)]
    turns = add_conflicting_columns(
        create_literal_table(spark, rows, TURNS_SCHEMA), "depth", "node", "turns"
    )
    trie = ConversationTrie.build(
        turns, create_literal_table(spark, [[0], [0], [1], [None]], "conv_id long")
    )
    assert_rows(
        trie.summary().select(*SUMMARY_COLUMNS),
        brute_force.build_trie({0: (), **brute_force.group_conversations(rows)}),
    )
    actual = (
        trie.distinct_turns()
        .filter("conv_id IN (1, 2, 10)")
        .select("conv_id", "depth", "role", "text", "n_convs")
    )
    expected = [
        (1, 1, "", "", 2),
        (1, 2, "bot", "b", 2),
        (2, 3, "bot", "b", 1),
        (10, 1, "user", "hello", 9997),
    ]
    assert_rows(actual, expected)


def test_long_conversation_rolls_up_in_logarithmic_passes(spark, monkeypatch):
    heights = []
    original_roll_up = conversation_trie._roll_up

    def spy_roll_up(paths, amounts, height, band_height):
        heights.append(height)
        return original_roll_up(paths, amounts, height, band_height)

    monkeypatch.setattr(conversation_trie, "_roll_up", spy_roll_up)
    turns = spark.range(20_000).selectExpr(
        "id % 2 AS conv_id", "id div 2 AS turn", "'user' AS role", "'a b' AS text"
    )
    summary = ConversationTrie.build(turns, n_tokens=size(split("text", " "))).summary()
    expected = [(depth, 1, 2 * min(10_001 - depth, 10_000)) for depth in range(10_001)]
    assert_rows(summary.select("depth", "n_leaves", "saved_tokens"), expected)
    assert heights == [10_000, 625, 39, 2]


def test_empty_input_has_no_root_and_invalid_band_height_is_rejected(spark):
    trie = ConversationTrie.build(create_literal_table(spark, [], TURNS_SCHEMA))
    assert trie.summary().isEmpty()
    with pytest.raises(InputError):
        trie.summary(band_height=1)
