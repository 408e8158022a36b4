"""Exact top-k search by inner product, with the vectors partitioned by norm.

Vectors are range-partitioned into *shards* by descending norm, and queries are hashed into *blocks*, both of bounded
size. A task searches one shard for one block, bucket by bucket (``norm_buckets``). The shard with the largest norms is
searched first to set a score threshold for every query. The rest are searched in *rounds* of increasing size, each of
which raises that threshold. A query is routed only to shards whose norms are large enough to beat its threshold, so the
number of candidates returned grows with the number of rounds, not the number of shards.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termhouse.llm.norm_buckets import (
    LARGEST,
    NO_SCORE,
    FLOAT_TOLERANCE,
    TopKBuffer,
    Vectors,
    search,
)
from termhouse.operators.common import with_pushdown_barrier
from termhouse.sources.scratch import Scratch, materialize
from termhouse.sources.shipping import ship_package

# Maximum number of norm bounds collected for query routing. With more shards, a query searches a few unnecessarily.
_MOST_SIGNPOSTS = 256
# Each round searches this multiple of all previous shards, yielding about this multiple of k new candidates per query.
_WAVE_GROWTH = 8


@dataclass(frozen=True)
class BlockingConfig:
    """Size limits: about ``task_values`` components per shard or block, and ``bucket_rows`` vectors per bucket.
    Neither affects the result. A task needs roughly 60 * ``task_values`` bytes of memory.
    """

    task_values: int = 1 << 22
    bucket_rows: int = 1 << 10


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component x to the integer floor(``scale`` * x). Null or non-finite components become null."""
    return F.transform(
        vector, lambda x: F.when(F.abs(x) < math.inf, F.floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    skip_own: bool = True,
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Return each query's top ``k`` vectors by inner product as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector`` (see ``quantize``). Ties are broken by the smaller id, and a
    query with fewer than ``k`` candidates returns them all. With ``skip_own``, rows with the query's id are excluded.
    Scores are exact, except that they saturate at the 64-bit integer limits.

    Rows with a null id, vector or component are dropped. Any dimension is supported, but vectors are compared only
    with queries of the same dimension. Duplicate rows count as separate candidates, or as separate queries with their
    own results. An empty input produces no rows, and other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    ship_package(spark)
    with Scratch(spark) as scratch:
        queries_df, vectors_df = scratch.materialize(
            _prepare_vectors(queries)
        ), scratch.materialize(_prepare_vectors(vectors))
        num_blocks = _estimate_task_count(queries_df, blocking)
        num_shards = max(
            _estimate_task_count(vectors_df, blocking),
            spark.sparkContext.defaultParallelism,
        )
        queries_df = queries_df.withColumn(
            "block", F.pmod(F.hash("row_no"), F.lit(num_blocks))
        )
        # Include the row number so that duplicate vectors can spread across shards, avoiding skew.
        partitioned_df = vectors_df.repartitionByRange(
            num_shards, F.desc("length"), "vec_id", "row_no"
        )
        sharded_df = scratch.materialize(
            partitioned_df.withColumn("shard", F.spark_partition_id())
        )

        def find_candidates(routed_df: DataFrame, shard_filter: Column) -> DataFrame:
            replicated_df = sharded_df.filter(shard_filter).withColumn(
                "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
            )
            return _search_tiles(
                routed_df, replicated_df, k, skip_own, blocking.bucket_rows
            )

        initial_queries_df = queries_df.selectExpr(
            "*", "0 AS shard", "bigint(NULL) AS last_score", "bigint(NULL) AS last_id"
        )
        top_k_df = _top_k_per_query(
            find_candidates(initial_queries_df, F.col("shard") == 0), k
        )
        shard_bound, first_shard = _last_candidate_shard(sharded_df, num_shards), 1
        while first_shard < num_shards:
            top_k_df, last_shard = (
                scratch.materialize(top_k_df),
                first_shard * (1 + _WAVE_GROWTH) - 1,
            )
            thresholds_df = top_k_df.filter(F.col("rank") == k).selectExpr(
                "row_no", "score AS last_score", "vec_id AS last_id"
            )
            bounded_df = queries_df.join(thresholds_df, "row_no", "left").withColumn(
                "reach", F.least(shard_bound, F.lit(last_shard))
            )
            routed_df = scratch.materialize(
                bounded_df.filter(F.col("reach") >= first_shard)
            )
            if (max_shard := routed_df.agg(F.max("reach")).first()[0]) is None:
                break
            query_shards_df = routed_df.withColumn(
                "shard", F.expr(f"explode(sequence({first_shard}, reach))")
            )
            candidates_df = find_candidates(
                query_shards_df, F.col("shard").between(first_shard, max_shard)
            )
            top_k_df, first_shard = (
                _top_k_per_query(top_k_df.drop("rank").unionByName(candidates_df), k),
                last_shard + 1,
            )
        return materialize(top_k_df.select("query_id", "rank", "vec_id", "score"))


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    """Return the valid rows with their L2 norm (``length``), dimension (``components``) and a unique ``row_no``."""
    typed_df = rows.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    norm_expr = "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"
    with_norms_df = with_pushdown_barrier(
        typed_df.selectExpr("*", f"{norm_expr} AS length", "size(vector) AS components")
    )
    # A null anywhere in a vector makes its norm null.
    return with_norms_df.dropna(subset=["vec_id", "length"]).withColumn(
        "row_no", F.monotonically_increasing_id()
    )


def _estimate_task_count(rows: DataFrame, blocking: BlockingConfig) -> int:
    return math.ceil(
        (rows.selectExpr("sum(components + 1L)").first()[0] or 1) / blocking.task_values
    )


def _last_candidate_shard(sharded_df: DataFrame, num_shards: int) -> Column:
    """Return the last shard that may hold a vector with a large enough norm to reach a query's ``last_score``."""
    stride = math.ceil(num_shards / _MOST_SIGNPOSTS)
    norm_bounds = (
        sharded_df.groupBy(F.expr(f"shard div {stride}"))
        .agg(F.max("length"), F.max("shard"))
        .collect()
    )
    shard_exprs = (
        f"if(length * {max_norm * (1 + FLOAT_TOLERANCE)!r}D < last_score, 0, {last_shard})"
        for _, max_norm, last_shard in norm_bounds
    )
    return F.expr(f"array_max(array({', '.join(['0', *shard_exprs])}))")


def _top_k_per_query(candidates_df: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` candidates per query. Spark applies this limit in every task before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("row_no").orderBy(F.desc("score"), "vec_id")
    )
    return candidates_df.withColumn("rank", rank).filter(F.col("rank") <= k)


def _search_tiles(
    queries: DataFrame, vectors: DataFrame, k: int, skip_own: bool, bucket_rows: int
) -> DataFrame:
    """Return the top ``k`` vectors per query and ``shard`` that outrank the query's ``last_score`` and ``last_id``."""
    column_names = ["row_no", "query_id", "vec_id", "score"]

    def to_vectors(rows: pa.Table) -> Vectors:
        values = rows["vector"].combine_chunks().flatten().to_numpy()
        return Vectors(
            rows["vec_id"].to_numpy(),
            values.reshape(len(rows), len(values) // len(rows)),
        )

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not (len(block) and len(shard)):
            return pa.table(
                [pa.array([], pa.int64())] * len(column_names), column_names
            )
        thresholds = (
            block["last_score"].fill_null(NO_SCORE).to_numpy(),
            block["last_id"].fill_null(LARGEST).to_numpy(),
        )
        query_vectors = to_vectors(block)
        buffer = TopKBuffer(k, *thresholds)
        search(query_vectors, to_vectors(shard), buffer, bucket_rows, skip_own)
        query_indices, _ = match_indices = buffer.found.nonzero()
        columns = [
            block["row_no"].take(query_indices),
            query_vectors.ids[query_indices],
            buffer.ids[match_indices],
            buffer.scores[match_indices],
        ]
        return pa.table(columns, column_names)

    tile_keys = ["block", "shard", "components"]
    grouped_queries = queries.select(
        *tile_keys, "row_no", "vec_id", "vector", "last_score", "last_id"
    ).groupBy(*tile_keys)
    grouped_vectors = vectors.select(*tile_keys, "vec_id", "vector").groupBy(*tile_keys)
    return grouped_queries.cogroup(grouped_vectors).applyInArrow(
        search_tile, ", ".join(f"{name} long" for name in column_names)
    )
