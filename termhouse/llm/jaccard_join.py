"""Link near-duplicate documents: MinHash LSH generates candidates, and exact word n-gram similarity verifies them.

Pairs are never materialized as rows. Exact duplicates are collapsed into one *node*. Nodes that share a band are
partitioned into *blocks* of bounded size, so that similar nodes tend to be colocated, and two blocks that share a band
form a *tile*. Each task compares the nodes of a tile with one matrix product, and returns only each node's link count
and one edge that keeps its cluster connected.

A *large group* that spans several blocks, such as pages built from one template, is first compared with that template.
Its *core* is the nodes so close to the template that they are provably linked, so tiles within a core are skipped.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termhouse.llm.batches import document_key, map_texts
from termhouse.llm.components import connected_components
from termhouse.llm.texts import (
    PLAIN_WORD_BYTES,
    RollingHash,
    Sequences,
    gather_ranges,
    mix64,
    lengths_to_offsets,
    split_plain_words,
    concat_ranges,
)
from termhouse.operators.common import skew_join, union_all
from termhouse.sources.scratch import Scratch, materialize

_COLUMNS_PER_PRODUCT = 1 << 12
# A group's template is the n-grams found in most of this many sampled texts. The template does not affect the result.
_TEMPLATE_SAMPLE_SIZE = 7
_WORD_NORMALIZATION_TABLE = bytes(
    byte if byte in PLAIN_WORD_BYTES else ord(" ") for byte in range(256)
).lower()


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are linked if the Jaccard similarity of their word ``ngram``-grams is at least ``threshold``.

    Words are runs of letters and digits, with A to Z lowercased. A text shorter than ``ngram`` words is one n-gram, and
    a text without words matches only identical text. ``recall`` is the probability that a pair exactly at the threshold
    shares a band; it rises quickly with similarity. A block holds about ``block_nodes`` texts, or fewer if they would
    exceed ``block_ngrams`` n-grams.
    """

    threshold: float = 0.8
    ngram: int = 5
    recall: float = 0.99999
    max_hashes: int = 256
    block_nodes: int = 512
    block_ngrams: int = 1 << 19

    def banding(self) -> tuple[int, int]:
        """Return the LSH band count and rows per band that reach ``recall``. Uses as many rows as ``max_hashes``
        allows, because more rows produce fewer false positives."""
        for rows_per_band in range(self.max_hashes, 0, -1):
            collision_prob = self.threshold**rows_per_band
            n_bands = (
                1
                if collision_prob == 1
                else math.log1p(-self.recall) / math.log1p(-max(collision_prob, 1e-300))
            )
            if math.ceil(n_bands) * rows_per_band <= self.max_hashes:
                return math.ceil(n_bands), rows_per_band
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def jaccard_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates. Returns each row's ``doc_id``, ``n_links`` (the number of other rows it is linked to)
    and ``class_id`` (the smallest id in its connected component).

    Exact duplicates take linear time, as do near-duplicates within half the threshold's allowed distance of a template.
    Any other text is compared with every text in the groups it shares a band with, in tiles of bounded memory.

    Every row is a document, even with a null or non-unique ``doc_id``, so repeated rows are duplicates of each other.
    Null ids sort last. Null text is treated as empty, and long text is not truncated. Empty input returns no rows, and
    other columns are ignored.
    """
    return _cluster_documents(docs, config, counting=True).selectExpr(
        "key.doc_id", "keeper.doc_id AS class_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row with the smallest id from each ``jaccard_classes`` cluster, preserving all columns.

    Links are not counted, so near-duplicates linked to the text closest to their group's template also take linear time.
    """
    canonical_keys = (
        _cluster_documents(docs, config, counting=False)
        .filter("key = keeper")
        .groupBy("key")
        .count()
    )
    canonical_rows = _join_texts(
        canonical_keys,
        docs.select(document_key().alias("key"), F.struct("*").alias("row")),
    )
    if not canonical_keys.filter("count > 1").isEmpty():
        canonical_rows = canonical_rows.filter("count = 1").union(
            canonical_rows.filter("count > 1").dropDuplicates(["key"])
        )
    return canonical_rows.select("row.*")


def _join_texts(keys: DataFrame, texts: DataFrame) -> DataFrame:
    """Shuffle hash join on ``key`` to avoid sorting the texts. Both sides grow with the corpus, so neither is broadcast."""
    return skew_join(texts, keys.hint("shuffle_hash"), ["key"])


def _cluster_documents(
    docs: DataFrame, config: SimilarityConfig, counting: bool
) -> DataFrame:
    """Return each row's ``key``, its cluster's canonical key (``keeper``) and ``n_links`` (exact only if ``counting``)."""
    texts = docs.select(document_key().alias("key"), "text")
    min_key = F.expr("min(struct(key.doc_id IS NULL, key)).key")
    with Scratch(docs.sparkSession) as scratch:
        sketches = scratch.materialize(_compute_sketches(texts, config))
        sketch_aggs = (F.any_value(name).alias(name) for name in ("n_ngrams", "bands"))
        deduplicated = sketches.groupBy("digest").agg(
            min_key.alias("key"), F.count("*").alias("copies"), *sketch_aggs
        )
        nodes = scratch.materialize(
            deduplicated.withColumn("node", F.monotonically_increasing_id())
        )

        edges = scratch.materialize(
            _find_links(nodes, texts, config, counting, scratch)
        )
        roots = connected_components(
            edges.selectExpr("node AS a", "root AS b"), scratch
        )
        link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
        clustered_nodes = (
            nodes.join(link_counts, "node", "left")
            .join(roots, "node", "left")
            .selectExpr(
                "digest",
                "key",
                "coalesce(root, node) AS root",
                "copies - 1 + coalesce(links, 0) AS n_links",
            )
        )
        clusters = skew_join(
            clustered_nodes.drop("key"),
            clustered_nodes.groupBy("root").agg(min_key.alias("keeper")),
            ["root"],
        )
        clustered_docs = skew_join(
            sketches.select("key", "digest"), clusters, ["digest"]
        )
        return materialize(clustered_docs.select("key", "keeper", "n_links"))


def _ngram_ranges(
    word_offsets: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each n-gram's first word index and word count, and each text's offset into the n-grams."""
    widths = np.minimum(np.diff(word_offsets), ngram_size)
    ngram_counts = np.where(widths > 0, np.diff(word_offsets) - widths + 1, 0)
    return (
        concat_ranges(word_offsets[:-1], ngram_counts),
        widths.repeat(ngram_counts),
        lengths_to_offsets(ngram_counts),
    )


def _ngram_sets(
    texts: pa.ChunkedArray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (n-gram id, text index) pairs. Words are compared by their bytes, not by hash."""
    words = split_plain_words(Sequences.of_bytes(texts.combine_chunks()))
    starts, widths, offsets = _ngram_ranges(words.offsets, ngram_size)
    ngrams = Sequences(
        gather_ranges(words.contents().numbers(), starts, widths)
        .numbers()
        .astype(np.int64),
        offsets,
    )
    encoded_pairs = np.sort(ngrams.values * len(ngrams) + ngrams.owners())
    return np.divmod(encoded_pairs[np.diff(encoded_pairs, prepend=-1) > 0], len(ngrams))


def _normalized_digest(text: bytes) -> bytes:
    return blake2b(
        b" ".join(text.translate(_WORD_NORMALIZATION_TABLE).split()) or text,
        digest_size=16,
    ).digest()


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Replace ``text`` with a ``digest`` of its normalized words, ``n_ngrams`` and the MinHash band hashes."""
    n_bands, rows_per_band = config.banding()
    # Multiplying by an odd number permutes the 32-bit integers.
    permutations = (
        np.random.default_rng(0).integers(
            1 << 32, size=(n_bands, rows_per_band), dtype=np.uint32
        )
        | 1
    )

    def sketch_batch(column: pa.Array) -> list:
        batch = Sequences.of_bytes(column)
        words = split_plain_words(batch)
        ngram_starts, widths, ngram_offsets = _ngram_ranges(words.offsets, config.ngram)
        ngrams = Sequences(
            RollingHash(words.hashes().values).between(
                ngram_starts, ngram_starts + widths
            ),
            ngram_offsets,
        )
        has_words = ngrams.lengths > 0
        ngram_hashes = ngrams.values.astype(np.uint32)
        text_starts = ngrams.offsets[:-1][has_words]
        minhashes = np.array(
            [
                np.minimum.reduceat(band[:, None] * ngram_hashes, text_starts, axis=1)
                for band in permutations
            ]
        )
        band_hashes = np.arange(n_bands, dtype=np.uint64)[:, None] << np.uint64(32)
        for row in range(rows_per_band):
            band_hashes = mix64(band_hashes + minhashes[:, row])
        digests = [
            _normalized_digest(batch[idx].tobytes()) for idx in range(len(batch))
        ]
        band_offsets = lengths_to_offsets(has_words * n_bands).astype(np.int32)
        return [
            digests,
            ngrams.lengths,
            pa.ListArray.from_arrays(
                band_offsets, band_hashes.T.ravel().view(np.int64)
            ),
        ]

    return map_texts(
        texts,
        F.col("text"),
        sketch_batch,
        "digest binary, n_ngrams long, bands array<long>",
    ).drop("text")


def _find_links(
    nodes: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    counting: bool,
    scratch: Scratch,
) -> DataFrame:
    """Return edges from a ``node`` to a connected ``root``, each with a partial count of the node's ``links``.

    Any grouping finds all candidates. Two hops to the smallest neighbor keep most near-duplicates in the same group.
    """
    node_bands = nodes.select("node", F.explode("bands").alias("band"))
    buckets = (
        node_bands.groupBy("band")
        .agg(F.min("node").alias("leader"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    bucket_members = scratch.materialize(
        skew_join(node_bands, buckets.drop("size"), ["band"])
    )

    leaders = bucket_members.groupBy("node").agg(F.min("leader").alias("leader"))
    block_fraction = F.greatest(
        F.lit(1 / config.block_nodes), F.col("n_ngrams") / config.block_ngrams
    )
    weighted_nodes = nodes.select(
        "node", "key", "copies", F.ceil(block_fraction * 1e6).alias("millionths")
    )
    node_groups = skew_join(
        leaders, leaders.selectExpr("node AS leader", "leader AS group"), ["leader"]
    )
    block_assignments = scratch.materialize(
        _assign_blocks(node_groups.join(weighted_nodes, "node"))
    )
    candidates = scratch.materialize(
        _join_texts(block_assignments, texts).drop("key").dropDuplicates(["node"])
    )

    if not (large_groups := candidates.filter("blocks > 1")).isEmpty():
        # Each core becomes a separate group with a negative id.
        with_cores = block_assignments.join(
            _find_core_cliques(large_groups, config, counting, scratch), "node", "left"
        )
        block_assignments = scratch.materialize(
            _assign_blocks(
                with_cores.selectExpr(
                    *weighted_nodes.columns, "nvl(core, group) AS group"
                )
            )
        )
    core_edges = block_assignments.filter("group < 0").selectExpr(
        "node", "first AS root", "group_copies - copies AS links"
    )
    tiled_candidates = candidates.select("node", "copies", "text").join(
        _assign_tiles(bucket_members, block_assignments), "node"
    )
    return union_all([core_edges, _verify_candidates(tiled_candidates, config)])


def _assign_blocks(nodes: DataFrame) -> DataFrame:
    """Hash-partition each group, adding its number of ``blocks`` and each node's ``block`` index."""
    agg_exprs = (
        "ceil(sum(millionths) / 1e6) AS blocks",
        "min(node) AS first",
        "sum(copies) AS group_copies",
    )
    group_stats = nodes.groupBy("group").agg(*map(F.expr, agg_exprs))
    return skew_join(nodes, group_stats, ["group"]).withColumn(
        "block", F.expr("pmod(xxhash64(node), blocks)")
    )


def _find_core_cliques(
    large_groups: DataFrame, config: SimilarityConfig, counting: bool, scratch: Scratch
) -> DataFrame:
    """Return the nodes that need no pairwise comparison with each other, along with their ``core`` id.

    Let t be the threshold. A text that lacks m of the template's p n-grams and has e extra ones is at distance
    (m + t e) / ((1 - t) p). Two texts share at least p - m - m' of at most p + e + e' n-grams, so they are linked if
    their distances sum to less than 1. To count links, this must hold for every pair in a core; for clustering alone,
    it only needs to hold against the text closest to the template.
    """
    threshold = config.threshold

    def compute_template_distances(block: pa.Table, samples: pa.Table) -> pa.Table:
        ngram_ids, text_indices = _ngram_sets(
            pa.chunked_array(block["text"].chunks + samples["text"].chunks),
            config.ngram,
        )
        in_template = 2 * np.bincount(ngram_ids, text_indices >= len(block)) > len(
            samples
        )
        overlaps, set_sizes = (
            np.bincount(text_indices, weights)[: len(block)]
            for weights in (in_template[ngram_ids], None)
        )
        # The 1e-3 epsilon keeps rounding conservative and prevents division by zero.
        weighted_diffs = (
            in_template.sum() - overlaps + threshold * (set_sizes - overlaps) + 1e-3
        )
        distances = weighted_diffs / max((1 - threshold) * in_template.sum(), 1e-3)
        return pa.table(
            {"node": block["node"], "group": block["group"], "strays": distances}
        )

    sample_rank = F.row_number().over(
        Window.partitionBy("group").orderBy(F.xxhash64("node"))
    )
    sampled_nodes = large_groups.withColumn("place", sample_rank).filter(
        F.col("place") <= _TEMPLATE_SAMPLE_SIZE
    )
    samples_by_block = sampled_nodes.selectExpr(
        "group", "explode(sequence(0, blocks - 1)) AS block", "text"
    ).groupBy("group", "block")
    nodes_by_block = large_groups.select("group", "block", "node", "text").groupBy(
        "group", "block"
    )
    schema = "node long, group long, strays double"
    template_distances = scratch.materialize(
        nodes_by_block.cogroup(samples_by_block).applyInArrow(
            compute_template_distances, schema
        )
    )
    if counting:
        core_nodes = template_distances.filter("2 * strays < 1")
    else:
        min_distances = template_distances.groupBy("group").agg(
            F.min("strays").alias("least")
        )
        core_nodes = skew_join(template_distances, min_distances, ["group"]).filter(
            "strays + least < 1"
        )
    return core_nodes.selectExpr("node", "~group AS core")


def _assign_tiles(bucket_members: DataFrame, block_assignments: DataFrame) -> DataFrame:
    """Pair each node with every group it shares a band with, returning its ``own`` block and that group's ``blocks``."""
    member_blocks = bucket_members.select("node", "band").join(
        block_assignments.select("node", "group", "block", "blocks"), "node"
    )
    band_groups = member_blocks.selectExpr(
        "band", "group AS other", "blocks"
    ).distinct()
    node_group_pairs = skew_join(
        member_blocks.drop("blocks"), band_groups, ["band"]
    ).filter("other != group OR group >= 0")
    return node_group_pairs.selectExpr(
        "node", "xxhash64(group, block) AS own", "other", "blocks"
    ).distinct()


def _verify_candidates(
    tiled_candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the ``links`` count and smallest connected node for each linked node, computed within each tile."""

    def verify_tile(block_pair: tuple, tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        nodes, copies, blocks = (
            tile[name].to_numpy() for name in ("node", "copies", "own")
        )
        adjacency = (
            _pairwise_jaccard(*_ngram_sets(tile["text"], config.ngram))
            >= config.threshold
        )
        # Pairs within one block are counted only in the tile that pairs that block with itself.
        sides = nodes if block_pair[0] == block_pair[1] else blocks
        adjacency &= sides[:, None] != sides
        return pa.table(
            {
                "node": nodes,
                "root": nodes[_find_component_roots(adjacency)],
                "links": adjacency @ copies,
            }
        ).filter(adjacency.any(1))

    replicated = tiled_candidates.selectExpr(
        "*",
        "explode(transform(sequence(0, blocks - 1), n -> xxhash64(other, n))) AS partner",
    )
    with_tile_keys = replicated.withColumns(
        {"low": F.least("own", "partner"), "high": F.greatest("own", "partner")}
    )
    return with_tile_keys.groupBy("low", "high").applyInArrow(
        verify_tile, "node long, root long, links long"
    )


def _pairwise_jaccard(ngram_ids: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return the Jaccard similarity matrix for non-empty sets from ``_ngram_sets``. The diagonal is not meaningful."""
    set_sizes = np.bincount(text_indices)
    is_shared = np.bincount(ngram_ids) > 1
    ngram_ids, text_indices = (is_shared.cumsum() - 1)[
        ngram_ids[is_shared[ngram_ids]]
    ], text_indices[is_shared[ngram_ids]]
    overlaps = np.zeros((len(set_sizes), len(set_sizes)))
    for start in range(0, is_shared.sum(), _COLUMNS_PER_PRODUCT):
        chunk = slice(
            *np.searchsorted(ngram_ids, [start, start + _COLUMNS_PER_PRODUCT])
        )
        incidence = np.zeros(
            (len(set_sizes), ngram_ids[chunk][-1] - start + 1), np.float32
        )
        incidence[text_indices[chunk], ngram_ids[chunk] - start] = 1
        overlaps += incidence @ incidence.T
    return overlaps / (set_sizes[:, None] + set_sizes - overlaps)


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    while (
        (min_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1)) < roots
    ).any():
        roots = min_roots[min_roots]
    return roots
