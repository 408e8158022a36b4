"""Build a compacted trie as a DataFrame by combining the z-fast tries of bounded-size shards.

Sequences are represented by their *prefixes*: rows with a ``sequence`` id and a ``prefix`` struct of ``depth``,
``signature`` (identical for equal prefixes) and ``weight``. The output has one row per ``node``, with its ``parent``
(both are prefix structs) and one ``sequence`` that passes through it.

Sequences that diverge from a known node (their ``fork``) with the same next prefix (their ``branch``) form an
independent subtree, so the data is sharded by branch. A branch that is too large for one shard is split using joins:
a random sequence is chosen as the pivot (its ``trunk``), and the rest are regrouped by where they diverge from it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termhouse.llm import z_fast_trie
from termhouse.llm.texts import Sequences, runs
from termhouse.operators.common import skew_join, union_all
from termhouse.sources.scratch import Scratch
from termhouse.sources.shipping import ship_package

ROOT = "named_struct('depth', 0L, 'signature', X'', 'weight', 0L)"


def build_trie(
    sequences: DataFrame, prefixes: DataFrame, prefixes_per_shard: int, scratch: Scratch
) -> DataFrame:
    """Build the trie of distinct ``sequences``, each given by its id and its full-length ``prefix``."""
    node_dfs = [scratch.spark.sql(f"SELECT {ROOT} AS node")]
    root_branches = prefixes.filter("prefix.depth = 1").selectExpr(
        "sequence", f"{ROOT} AS fork", "prefix AS branch"
    )
    pending = scratch.materialize(
        root_branches.join(
            sequences.selectExpr("sequence", "prefix AS whole"), "sequence"
        )
    )
    small_branch_dfs = []
    num_shards = 1
    is_oversized = F.col("load") > prefixes_per_shard
    while True:
        branches = pending.groupBy("branch").agg(
            F.expr("sum(whole.depth - fork.depth) AS load"),
            F.expr("min_by(sequence, hash(whole)) AS trunk"),
        )
        total_load, any_oversized = branches.agg(
            F.sum("load"), F.bool_or(is_oversized)
        ).first()
        num_shards = max(
            num_shards, math.ceil(2 * (total_load or 0) / prefixes_per_shard)
        )
        if not any_oversized:
            break
        oversized = scratch.materialize(branches.filter(is_oversized))
        small_branch_dfs.append(skew_join(pending, oversized, ["branch"], "left_anti"))
        forks = scratch.materialize(
            _find_forks(skew_join(pending, oversized, ["branch"]), prefixes)
        )
        node_dfs.append(_build_trunk_nodes(forks))
        pending = forks.filter("branch IS NOT NULL").select(*pending.columns)
    node_dfs.append(
        _build_subtree_nodes(
            union_all([*small_branch_dfs, pending]), prefixes, num_shards
        )
    )
    return scratch.materialize(union_all(node_dfs))


def _find_forks(sequences: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Find where each sequence diverges from its ``trunk``, which starts at ``top``.

    ``branch`` is null if the sequence ends on the trunk.
    """
    below_fork = skew_join(prefixes, sequences, ["sequence"]).filter(
        "prefix.depth > fork.depth"
    )
    trunk_prefixes = prefixes.selectExpr(
        "prefix", "sequence AS trunk", "true AS shared"
    )
    return (
        skew_join(below_fork, trunk_prefixes, ["prefix", "trunk"], "left")
        .groupBy("sequence", "whole", "trunk", F.col("fork").alias("top"))
        .agg(
            F.expr("max(if(shared, prefix, NULL)) AS fork"),
            F.expr("min(if(shared, NULL, prefix)) AS branch"),
        )
    )


def _build_trunk_nodes(forks: DataFrame) -> DataFrame:
    """Build the nodes along each trunk. There are few per trunk, since k forks require k * k / 2 prefixes in total."""
    parent = F.coalesce(
        F.lag("fork").over(Window.partitionBy("trunk").orderBy("fork.depth")), "top"
    )
    nodes = forks.groupBy("trunk", "top", "fork").agg(
        F.min("sequence").alias("sequence")
    )
    return nodes.select(F.col("fork").alias("node"), parent.alias("parent"), "sequence")


def _build_subtree_nodes(
    sequences: DataFrame, prefixes: DataFrame, num_shards: int
) -> DataFrame:
    """Build the nodes below the forks, using one z-fast trie per shard."""

    def build_shard_trie(shard: pa.Table) -> pa.Table:
        # Sort short sequences first so that a long one does not become the representative of many nodes.
        rows = shard.sort_by(
            [(column, "ascending") for column in ("length", "sequence", "depth")]
        ).combine_chunks()
        codes = (
            pc.struct_field(rows["prefix"], "signature")
            .chunk(0)
            .dictionary_encode()
            .indices.to_numpy()
            + 1
        )
        trie = z_fast_trie.ZFastTrie(
            Sequences(codes, np.append(0, runs(rows["sequence"].to_numpy())[1]))
        )
        (node_codes,) = np.nonzero(trie.parents != z_fast_trie.ABSENT)
        nodes = rows.take(trie.places[node_codes])
        parents = trie.parents[node_codes]
        parent_prefixes = pc.if_else(
            parents == z_fast_trie.ROOT,
            nodes["fork"],
            rows["prefix"].take(trie.places[parents]),
        )
        return pa.table(
            {
                "node": nodes["prefix"],
                "parent": parent_prefixes,
                "sequence": nodes["sequence"],
            }
        )

    ship_package(sequences.sparkSession)
    shard_expr = f"pmod(xxhash64(branch), {num_shards}L) AS shard"
    sharded = skew_join(
        prefixes,
        sequences.selectExpr("sequence", "fork", "whole.depth AS length", shard_expr),
        ["sequence"],
    )
    below_fork = sharded.withColumn("depth", F.col("prefix.depth")).filter(
        "depth > fork.depth"
    )
    prefix_type = prefixes.schema["prefix"].dataType.simpleString()
    return below_fork.groupBy("shard").applyInArrow(
        build_shard_trie, f"node {prefix_type}, parent {prefix_type}, sequence long"
    )
