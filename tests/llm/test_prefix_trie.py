"""Test the conversation trie against a brute-force enumeration of prefixes. All chat turns are synthetic."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Mapping
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termhouse.llm.prefix_trie import build_prefix_trie
from termhouse.llm.queries import trie_report
from termhouse.llm.texts import Sequences, lengths_to_offsets
from termhouse.llm.z_fast_trie import ABSENT, ZFastTrie, two_fattest
from tests import support
from tests.llm import corpus

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force_trie_report(
    conversations: Mapping[int, list[tuple[str, str]]],
) -> list[tuple]:
    node_ids = {}
    parents = [None]
    depths = [0]
    word_counts = [0]
    conv_ids_by_node = defaultdict(list)
    conv_ids_by_end_node = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        conv_ids_by_node[node := 0].append(conv_id)
        for turn in turns:
            if (node, turn) not in node_ids:
                node_ids[node, turn] = len(parents)
                parents.append(node)
                depths.append(depths[node] + 1)
                word_counts.append(len(re.findall(r"[^\x20\x09-\x0D]+", turn[1])))
            conv_ids_by_node[node := node_ids[node, turn]].append(conv_id)
        conv_ids_by_end_node[node].append(str(conv_id))
    child_counts = Counter(parents)
    leaf_counts = Counter()
    saved_words = Counter()
    rows = []
    for node, parent in reversed(list(enumerate(parents))):
        leaf_counts[node] += not child_counts[node]
        saved_words[node] += (len(conv_ids_by_node[node]) - 1) * word_counts[node]
        leaf_counts[parent] += leaf_counts[node]
        saved_words[parent] += saved_words[node]
        identifiers = (
            conv_ids_by_node[node][0],
            depths[node],
            conv_ids_by_node[parent][0] if node else None,
        )
        stats = (
            len(conv_ids_by_node[node]),
            child_counts[node],
            leaf_counts[node],
            saved_words[node],
        )
        rows.append(
            (*identifiers, *stats, corpus.digest(",".join(conv_ids_by_end_node[node])))
        )
    return rows


def assert_matches_brute_force(
    spark, conversations: Mapping[int, list[tuple[str, str]]], **options
) -> None:
    rows = [
        (conv_id, 3 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    Random(0).shuffle(rows)
    conv_ids_df = support.frame(spark, "conv_id long", zip(conversations))
    trie = build_prefix_trie(
        support.frame(spark, TURN_SCHEMA, rows), conv_ids_df, **options
    )
    support.assert_same_rows(
        support.collect_sorted_rows(trie_report(trie)),
        brute_force_trie_report(conversations),
    )


def test_two_fattest_returns_number_with_most_trailing_zeros():
    low, high = np.triu_indices(70, 1)
    expected = [
        max(range(a + 1, b + 1), key=lambda number: number & -number)
        for a, b in zip(low, high)
    ]
    assert two_fattest(low, high).tolist() == expected


@settings(max_examples=200, deadline=None, database=None)
@given(st.integers(0, 2**32), st.integers(1, 400))
def test_shard_trie_has_nodes_where_sequences_branch_or_end(seed, count):
    rng = Random(seed)
    words = ["a"]
    prefix_to_id = {"": 0}
    for _ in range(count):
        words.append(
            rng.choice(words)[: rng.randint(0, 40)]
            + "".join(rng.choices("ab", k=1 + seed % 20))
        )
    prefix_ids = [
        prefix_to_id.setdefault(word[: i + 1], len(prefix_to_id))
        for word in words
        for i in range(len(word))
    ]
    trie = ZFastTrie(
        Sequences(
            np.array(prefix_ids), lengths_to_offsets(np.array(list(map(len, words))))
        )
    )
    nodes = {
        "",
        *words,
        *(
            prefix
            for prefix in prefix_to_id
            if prefix + "a" in prefix_to_id and prefix + "b" in prefix_to_id
        ),
    }
    parents = {
        node: max(
            (node[:i] for i in range(len(node)) if node[:i] in nodes), default=None
        )
        for node in nodes
    }
    assert trie.parents.tolist() == [
        prefix_to_id.get(parents.get(prefix), ABSENT) for prefix in prefix_to_id
    ]
    assert trie.exit_nodes(np.arange(len(words))).tolist() == [
        prefix_to_id[word] for word in words
    ]


def test_trie_matches_hand_computed_example(spark):
    hello = ("user", "hello out there")
    yes = ("assistant", "yes please")
    no = ("assistant", "no")
    rows = [
        (7, 0, *hello),
        (7, 1, *yes),
        (3, 0, *hello),
        (3, 1, *no),
        (9, 0, *hello),
        (9, 1, *yes),
        (5, 0, *hello),
    ]
    nodes_df, end_nodes_df = build_prefix_trie(support.frame(spark, TURN_SCHEMA, rows))
    assert support.collect_sorted_rows(nodes_df) == [
        (3, 0, None, 4, 1, 2, 11),
        (3, 1, 3, 4, 2, 2, 11),
        (3, 2, 3, 1, 0, 1, 0),
        (7, 2, 3, 2, 0, 1, 2),
    ]
    assert support.collect_sorted_rows(end_nodes_df) == [
        (3, 3, 2),
        (5, 3, 1),
        (7, 7, 2),
        (9, 7, 2),
    ]


@pytest.mark.parametrize("shard_turns", [400, 1 << 15])
def test_handles_branches_at_every_depth_many_duplicates_and_long_conversation(
    spark, shard_turns
):
    rng, conversations = Random(1), {-5: []}

    def generate_turns(count: int) -> list[tuple[str, str]]:
        return [
            (rng.choice(["user", "assistant"]), rng.choice(["a", "b b", ""]))
            for _ in range(count)
        ]

    for conv_id in rng.sample(range(5000), 300):
        base_turns = rng.choice(list(conversations.values()))
        conversations[conv_id] = base_turns[: rng.randint(0, 70)] + generate_turns(
            rng.choice([0, 1, 3, 25])
        )
    conversations |= dict.fromkeys(range(5000, 9000, 3), generate_turns(2))
    conversations[10**12] = conversations[conv_id] + generate_turns(9000)
    assert_matches_brute_force(spark, conversations, shard_turns=shard_turns)


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = corpus.prose(Random(0), 200_000)
    rows = [
        (1, 0, None, None),
        (2, None, "", ""),
        (2, -9, "user", long_text),
        (3, 4, "", None),
        (3, 5, "user", long_text + "."),
    ]
    rows += [
        (4, 1, "b", "x"),
        (4, 1, "a", "y"),
        (4, 1, "a", "y"),
        (5, 0, "a:", "b"),
        (6, 0, "a", ":b"),
    ]
    rows += [(10 + i, 0, "user", text) for i, text in enumerate(corpus.EDGE_CASE_TEXTS)]
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is not None, row[1], row[2] or "")
    ):
        conversations[conv_id].append((role or "", text or ""))
    turns_df = support.frame(spark, TURN_SCHEMA, [*rows, (None, 0, "user", "ignored")])
    turns_df = corpus.with_conflicting_columns(turns_df).selectExpr(
        "*", "'mine' AS depth"
    )
    support.assert_same_rows(
        support.collect_sorted_rows(trie_report(build_prefix_trie(turns_df))),
        brute_force_trie_report(conversations),
    )


def test_empty_conversations_return_root_and_empty_input_returns_no_rows(spark):
    assert_matches_brute_force(spark, {2: [], 10: []})
    assert (
        trie_report(build_prefix_trie(support.frame(spark, TURN_SCHEMA, []))).count()
        == 0
    )
