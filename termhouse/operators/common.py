"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_IN_LITERALS = 200
_SCREEN_WORDS = 1 << 18


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def distinct_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the distinct keys, partitioned so that a join on them needs no second shuffle.

    Uses ``groupBy`` because ``distinct`` reorders the columns of long keys.
    """
    return rows.groupBy(*key).count().drop("count")


def skew_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be arbitrarily skewed, to a ``lookup`` that is unique on ``key``.

    Spark broadcasts the lookup if it is small, and otherwise splits a skewed partition across tasks. However,
    it splits only if both sides come directly from a shuffle and nothing downstream relies on their partitioning,
    which rules out the usual "aggregate and join back". Adding a redundant join column satisfies both conditions.
    """
    hash_sql = f"hash({key[0]}) AS join_hash"
    joined = rows.selectExpr("*", hash_sql).join(
        lookup.selectExpr("*", hash_sql), ["join_hash", *key], how
    )
    return joined.drop("join_hash")


def semi_join(rows: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other``. Either side may contain any number of duplicate keys."""
    return skew_join(rows, distinct_keys(other, key), key, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is absent from ``other``. Either side may contain any number of duplicate keys."""
    return skew_join(rows, distinct_keys(other, key), key, "left_anti")


def split_by_key_bitmap(
    rows: DataFrame, other: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches and definite non-matches of the keys in ``other``.

    The keys are hashed into a fixed-size broadcast bitmap, as in a Bloom filter. False positives increase as the
    bitmap fills up, but there are no false negatives. The key columns must have the same types in both DataFrames.
    """
    hash_sql = f"xxhash64({', '.join(key)})"
    word_index = F.expr(
        f"pmod(shiftright({hash_sql}, 6), {_SCREEN_WORDS}) AS screen_word"
    )
    bit_mask = f"shiftleft(1L, int({hash_sql} & 63))"
    bitmap = other.groupBy(word_index).agg(F.expr(f"bit_or({bit_mask}) AS screen_bits"))
    joined = rows.select("*", word_index).join(
        F.broadcast(bitmap), "screen_word", "left"
    )
    may_match = F.expr(f"(coalesce(screen_bits, 0L) & {bit_mask}) != 0")
    return joined.filter(may_match).select(*rows.columns), joined.filter(
        ~may_match
    ).select(*rows.columns)


def build_value_filter(
    allowed_values: DataFrame, column: str
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that keeps the rows whose ``column`` value appears in ``allowed_values``.

    Small value sets use an ``IN`` predicate, which lets Parquet skip row groups. Larger sets use a semi join.
    """
    values = [
        value
        for (value,) in allowed_values.select(column)
        .distinct()
        .take(_MAX_IN_LITERALS + 1)
    ]
    if len(values) > _MAX_IN_LITERALS:
        return lambda rows: semi_join(rows, allowed_values, [column])
    return lambda rows: rows.filter(F.col(column).isin(values))


def with_pushdown_barrier(rows: DataFrame) -> DataFrame:
    """Block predicate pushdown so that downstream filters and joins reuse computed column values.

    Spark pushes a predicate down by inlining the expressions it references, which repeats expensive parsing for
    every row. It does not push past a generator, so each row goes through a no-op one. That also starts a new
    method in the generated code, which matters because the JVM doesn't JIT-compile very long methods.
    """
    return rows.selectExpr("inline(array(struct(*)))")


def is_done() -> Column:
    """Return whether a log entry records completed work. Failed and pending attempts may be retried."""
    return F.expr("status IN ('success', 'partial')")
