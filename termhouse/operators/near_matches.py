"""Fuzzy-match mistyped codes to catalogue codes, using signature blocking to avoid a cross join.

Each catalogue code is split into a fixed number of chunks. Two edits affect at most two chunks, so a code within
edit distance 2 matches it everywhere outside some pair of chunks. For every such pair, the catalogue code is
indexed by a signature of the remaining text. Each unknown code probes the same signatures, for every way in which
the edits could have changed the chunk lengths. No candidate is missed, and the work per code is linear in its
length.

Many long codes may differ only within two chunks, producing an oversized block. Instead of comparing it pairwise,
the split is repeated on those two chunks alone, until the block is small enough or only true near matches remain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termhouse.operators.common import skew_join, union_all
from termhouse.sources.scratch import materialize

NUM_CHUNKS = 9
MAX_BLOCK_SIZE = 100


def _build_signatures(codes: DataFrame, distance: int, edited: bool) -> DataFrame:
    """For every pair of chunks ``first`` and ``second`` in ``text``, hash the remaining text into ``signature``.

    The two chunks become the new ``text``. If ``edited`` is set, length changes of -1, 0 and 1 are tried for
    each chunk. For distance 1, the second chunk lies past the end and is empty.
    """
    length_deltas = "array(-1, 0, 1)" if edited else "array(0)"
    second_indices = (
        f"sequence(first + 1, {NUM_CHUNKS - 1})"
        if distance == 2
        else f"array({NUM_CHUNKS})"
    )
    second_length_deltas = length_deltas if distance == 2 else "array(0)"

    def chunk_offset_sql(chunk_index: str) -> str:
        return f"int(least({chunk_index}, {NUM_CHUNKS}) * size div {NUM_CHUNKS})"

    boundaries = [
        "0",
        chunk_offset_sql("first"),
        f"{chunk_offset_sql('first + 1')} + growth",
        f"{chunk_offset_sql('second')} + growth",
        f"{chunk_offset_sql('second + 1')} + growth + second_growth",
        "length(text)",
    ]
    prefix, first_chunk, middle, second_chunk, suffix = (
        f"substr(text, {start} + 1, {end} - ({start}))"
        for start, end in zip(boundaries, boundaries[1:])
    )
    return (
        codes.selectExpr("*", f"explode(sequence(0, {NUM_CHUNKS - distance})) AS first")
        .selectExpr("*", f"explode({second_indices}) AS second")
        .selectExpr("*", f"explode({length_deltas}) AS growth")
        .selectExpr("*", f"explode({second_length_deltas}) AS second_growth")
        .selectExpr("*", "length(text) - growth - second_growth AS size")
        .withColumns(
            {
                "signature": F.expr(
                    f"xxhash64(signature, size, first, second, {prefix}, {middle}, {suffix})"
                ),
                "text": F.expr(f"concat({first_chunk}, {second_chunk})"),
            }
        )
        .select(*codes.columns)
    )


def find_candidate_pairs(
    unknown_codes: DataFrame,
    programs: DataFrame,
    distance: int,
    crowd: int = MAX_BLOCK_SIZE,
) -> DataFrame:
    """Return candidate (``unknown_code``, ``program_code``) pairs, including every pair within ``distance``.

    The result may contain duplicates and false positives. Blocks larger than ``crowd`` are split further.
    """
    probes = unknown_codes.selectExpr(
        "unknown_code", "unknown_code AS text", "0L AS signature"
    )
    index = programs.selectExpr(
        "program_code", "program_code AS text", "0L AS signature"
    )
    pairs = []
    while True:
        probes, index = _build_signatures(
            probes, distance, edited=True
        ), _build_signatures(index, distance, edited=False)
        oversized_blocks = (
            index.filter(f"length(text) > {distance}")
            .groupBy("signature")
            .count()
            .filter(f"count > {crowd}")
        )
        if oversized_blocks.isEmpty():
            return union_all([*pairs, _join_on_signature(probes, index)])
        oversized_blocks = materialize(oversized_blocks)
        pairs.append(
            _join_on_signature(
                probes, skew_join(index, oversized_blocks, ["signature"], "left_anti")
            )
        )
        probes, index = (
            materialize(skew_join(df, oversized_blocks, ["signature"], "left_semi"))
            for df in (probes, index)
        )


def _join_on_signature(probes: DataFrame, index: DataFrame) -> DataFrame:
    # Force a sort-merge join: each code explodes into dozens of signatures, which the broadcast size estimate misses.
    return probes.join(index.hint("merge"), "signature").select(
        "unknown_code", "program_code"
    )


def _match_at_distance(
    unknown_codes: DataFrame, programs: DataFrame, distance: int, crowd: int
) -> DataFrame:
    return (
        find_candidate_pairs(unknown_codes, programs, distance, crowd)
        .filter(f"levenshtein(unknown_code, program_code, {distance}) = {distance}")
        .groupBy("unknown_code")
        .agg(
            F.expr("min(program_code) AS suggested_code"),
            F.expr(f"{distance} AS edit_distance"),
            F.expr("count(DISTINCT program_code) AS candidate_count"),
        )
    )


def find_nearest_programs(
    unknown_codes: DataFrame, programs: DataFrame, crowd: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Return the nearest catalogue code within edit distance 2 of each ``unknown_code``, breaking ties by smallest code.

    Most typos are a single edit, and there are far more candidates at distance 2 than at distance 1, so the
    distance-2 search runs only for codes with no match at distance 1.
    """
    unknown_codes = materialize(unknown_codes)
    one_edit_matches = materialize(
        _match_at_distance(unknown_codes, programs, 1, crowd)
    )
    two_edit_matches = _match_at_distance(
        unknown_codes.join(one_edit_matches, "unknown_code", "left_anti"),
        programs,
        2,
        crowd,
    )
    return unknown_codes.join(
        one_edit_matches.unionByName(two_edit_matches), "unknown_code", "left"
    ).fillna({"candidate_count": 0})
