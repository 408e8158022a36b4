"""Build a trie of conversation prefixes to measure how much work prefix sharing would save.

Texts are hashed before any shuffle. Each turn remains a separate row throughout, so neither very long nor heavily
duplicated conversations are collected in a single task. The compacted trie is built from z-fast tries
(``trie_shards``), subtree totals are aggregated bottom-up, and the edges are then expanded to one node per turn.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from secrets import token_hex
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termhouse.llm.batches import sanitize_text
from termhouse.llm.trie_shards import ROOT, build_trie
from termhouse.operators.common import skew_join, union_all
from termhouse.operators.ordering import (
    detect_skewed_keys,
    with_range_slices,
    with_prefix_sums,
)
from termhouse.sources.scratch import Scratch, materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_TURN_ORDER = ("turn", "role", "digest")
_LIMB_COLUMNS = ("limb_0", "limb_1", "limb_2", "limb_3")
_SUM_COLUMNS = ("n_convs", "n_leaves", "surplus")


class PrefixTrie(NamedTuple):
    """Trie ``nodes`` keyed by ``conv_id`` and ``depth``, with ``ends`` mapping each ``member`` to its terminal node."""

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = 1 << 15
) -> PrefixTrie:
    """Build a trie with one node per distinct conversation prefix, rooted at depth 0.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Any additional ids in ``conversations`` are treated as
    having no turns. A node's members are the conversations with that prefix, and its subtree includes the node
    itself. Each node has:

    - ``conv_id`` (its smallest member id), ``depth`` and ``parent_conv_id`` (null for the root);
    - ``n_convs``, ``n_children`` and ``n_leaves`` (the number of leaves in its subtree);
    - ``saved_tokens``: the subtree sum of each node's last-turn word count times ``n_convs - 1``.

    A task holds up to about ``2 * shard_turns`` turns, without their texts. This setting does not affect the result.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and then by the SHA-256 of the text.
    Duplicate rows count as separate turns. A null role or text is treated as empty, and texts may have any length.
    Rows with a null id and extra columns are ignored. With no conversations there are no nodes, not even a root.
    """
    listed_convs = (
        turns.filter("false")
        if conversations is None
        else conversations.filter("conv_id IS NOT NULL")
    )
    with Scratch(turns.sparkSession) as scratch:
        prefixes = scratch.materialize(_compute_prefixes(turns, shard_turns, scratch))
        all_prefixes = union_all(
            [
                prefixes,
                listed_convs.selectExpr(
                    "bigint(conv_id) AS sequence", f"{ROOT} AS prefix"
                ),
            ]
        )
        terminal_prefixes = scratch.materialize(
            all_prefixes.groupBy("sequence").agg(F.max("prefix").alias("prefix"))
        )
        distinct_convs = scratch.materialize(
            terminal_prefixes.groupBy("prefix").agg(
                F.min("sequence").alias("sequence"), F.count("*").alias("copies")
            )
        )
        trie = build_trie(
            distinct_convs, prefixes.drop("n_words"), shard_turns, scratch
        )
        subtrees = _aggregate_subtrees(trie, distinct_convs, scratch).filter(
            "n_convs > 0"
        )
        terminal_nodes = skew_join(
            terminal_prefixes.withColumnRenamed("prefix", "node"), subtrees, ["node"]
        )
        return PrefixTrie(
            materialize(_expand_edges(trie, subtrees, prefixes)),
            materialize(
                terminal_nodes.selectExpr("sequence AS member", "conv_id", "node.depth")
            ),
        )


def _compute_prefixes(
    turns: DataFrame, turns_per_task: int, scratch: Scratch
) -> DataFrame:
    """Return each turn's ``n_words`` and the ``prefix`` ending at that turn, weighted by cumulative word count.

    Conversations of up to about ``turns_per_task`` turns need a single shuffle. Longer ones are split into slices.
    """

    def with_sliced_prefix_sums(
        df: DataFrame, order_by: Sequence[str], **sum_exprs: Column
    ) -> DataFrame:
        return scratch.materialize(
            with_prefix_sums(df, ["sequence"], order_by, **sum_exprs)
        )

    def with_window_prefix_sums(
        df: DataFrame, order_by: Sequence[str], **sum_exprs: Column
    ) -> DataFrame:
        window = (
            Window.partitionBy("sequence")
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return df.withColumns(
            {name: F.sum(expr).over(window) - expr for name, expr in sum_exprs.items()}
        )

    text = F.coalesce("text", F.lit(""))
    hashed_turns = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("sequence"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.regexp_count(sanitize_text("text"), F.lit(_WORD_PATTERN))
        .cast("long")
        .alias("n_words"),
    )
    hashed_turns = scratch.materialize(hashed_turns)
    salt = token_hex(16)
    if (
        is_skewed := detect_skewed_keys(hashed_turns, ["sequence"], turns_per_task)
    ) is None:
        return _with_prefix_signatures(hashed_turns, salt, with_window_prefix_sums)
    unskewed = hashed_turns.filter(~is_skewed)
    sliced = with_range_slices(
        hashed_turns.filter(is_skewed), ["sequence", *_TURN_ORDER], scratch
    )
    return union_all(
        [
            _with_prefix_signatures(unskewed, salt, with_window_prefix_sums),
            _with_prefix_signatures(sliced, salt, with_sliced_prefix_sums),
        ]
    )


def _with_prefix_signatures(
    hashed_turns: DataFrame, salt: str, prefix_sum_fn: Callable[..., DataFrame]
) -> DataFrame:
    """Compute each turn's ``prefix``, using ``prefix_sum_fn`` for exclusive prefix sums within a conversation.

    The signature is built from running sums of 128-bit hashes of depth and turn, so slices can be summed in parallel.
    Each trie uses a new random ``salt``, so inputs cannot be crafted to cause collisions.
    """
    hash_expr = f"sha2(concat_ws(':', '{salt}', earlier, hex(digest), role), 256)"
    numbered_turns = prefix_sum_fn(
        hashed_turns, _TURN_ORDER, earlier=F.lit(1)
    ).selectExpr(
        f"* EXCEPT (earlier, {', '.join(_TURN_ORDER)})",
        "earlier + 1 AS depth",
        *(
            f"bigint(conv(substr({hash_expr}, {8 * i + 1}, 8), 16, 10)) AS {limb}"
            for i, limb in enumerate(_LIMB_COLUMNS)
        ),
    )
    sum_exprs = {f"earlier_{name}": F.col(name) for name in (*_LIMB_COLUMNS, "n_words")}
    signature = f"unhex(md5(concat_ws(':', {', '.join(f'earlier_{limb} + {limb}' for limb in _LIMB_COLUMNS)})))"
    return prefix_sum_fn(numbered_turns, ["depth"], **sum_exprs).selectExpr(
        "sequence",
        "n_words",
        f"struct(depth, {signature} AS signature, earlier_n_words + n_words AS weight) AS prefix",
    )


def _aggregate_subtrees(
    trie: DataFrame, distinct_convs: DataFrame, scratch: Scratch
) -> DataFrame:
    """Compute ``n_children`` and subtree aggregates for each compacted node: the minimum ``conv_id``, ``n_convs``,
    ``n_leaves`` and ``surplus`` (the members' total word count minus the words on the subtree's edges).

    Uses pointer jumping: in each iteration, a node adds its totals to its ``ancestor``, then points to that node's
    ancestor.
    """
    contributions = (
        trie.selectExpr(
            "node",
            "parent AS ancestor",
            "coalesce(parent.weight, 0) - node.weight AS surplus",
        ),
        trie.filter("parent IS NOT NULL").selectExpr(
            "parent AS node", "true AS is_child"
        ),
        distinct_convs.selectExpr(
            "prefix AS node",
            "sequence AS conv_id",
            "copies",
            "copies * prefix.weight AS surplus",
        ),
    )
    common_aggs = F.min("conv_id").alias("conv_id"), F.max("ancestor").alias("ancestor")
    count_exprs = (
        "count(is_child) AS n_children",
        "bigint(count(is_child) = 0) AS n_leaves",
    )
    sum_exprs = ("coalesce(sum(copies), 0) AS n_convs", "sum(surplus) AS surplus")
    totals = scratch.materialize(
        union_all(contributions)
        .groupBy("node")
        .agg(*common_aggs, *map(F.expr, count_exprs + sum_exprs))
    )
    while not (active_nodes := totals.filter("ancestor IS NOT NULL")).isEmpty():
        propagated = active_nodes.selectExpr(
            "ancestor AS node", "conv_id", *_SUM_COLUMNS
        )
        next_ancestors = skew_join(
            active_nodes,
            totals.selectExpr("node AS ancestor", "ancestor AS further"),
            ["ancestor"],
        )
        combined = union_all(
            [
                totals.drop("ancestor"),
                propagated,
                next_ancestors.selectExpr("node", "further AS ancestor"),
            ]
        )
        sum_aggs = (F.sum(name).alias(name) for name in (*_SUM_COLUMNS, "n_children"))
        totals = scratch.materialize(
            combined.groupBy("node").agg(*common_aggs, *sum_aggs)
        )
    return totals.drop("ancestor")


def _expand_edges(
    trie: DataFrame, subtrees: DataFrame, prefixes: DataFrame
) -> DataFrame:
    """Expand each edge to one row per turn and add the root. Members and leaves are constant along an edge."""
    parents = subtrees.selectExpr("node AS parent", "conv_id AS parent_conv_id")
    edges = skew_join(trie.join(subtrees, "node"), parents, ["parent"])
    expanded_nodes = (
        skew_join(prefixes, edges, ["sequence"])
        .filter("prefix.depth > parent.depth AND prefix.depth <= node.depth")
        .selectExpr(
            "conv_id",
            "prefix.depth",
            "if(prefix.depth = parent.depth + 1, parent_conv_id, conv_id) AS parent_conv_id",
            "n_convs",
            "if(prefix.depth = node.depth, n_children, 1) AS n_children",
            "n_leaves",
            "surplus - parent.weight - (n_convs - 1) * (prefix.weight - n_words) AS saved_tokens",
        )
    )
    root = subtrees.selectExpr(
        "* EXCEPT (node, surplus)", "node.depth", "surplus AS saved_tokens"
    ).filter("depth = 0")
    return union_all([expanded_nodes, root])
