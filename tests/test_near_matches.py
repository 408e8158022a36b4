"""Tests for the signature-based fuzzy join, checked against a brute-force comparison of all pairs."""

from __future__ import annotations

from random import Random

import pytest

from termhouse.operators.near_matches import (
    MAX_BLOCK_SIZE,
    find_candidate_pairs,
    find_nearest_programs,
)
from tests.support import assert_same_rows, frame, collect_sorted_rows


def edit_distance(left: str, right: str) -> int:
    if abs(len(left) - len(right)) > 2:
        return 3
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[column] + (left_char != right_char),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def build_code_dataframes(spark, unknown_codes, known_codes):
    return frame(spark, "unknown_code string", zip(unknown_codes)), frame(
        spark, "program_code string", zip(known_codes)
    )


@pytest.mark.parametrize("crowd", [MAX_BLOCK_SIZE, 0], ids=["direct", "refined"])
def test_nearest_programs_match_brute_force_at_any_code_length(spark, crowd):
    rng = Random(7)

    def add_typos(code: str) -> str:
        for _ in range(rng.choice([1, 2, 2, 2, 3])):
            position = rng.choice(
                [0, len(code), rng.randint(0, len(code)), len(code) // 2]
            )
            code = (
                code[:position]
                + rng.choice(["", "A", "X"])
                + code[position + rng.randint(0, 1) :]
            )
        return code

    known_codes = {
        "".join(rng.choices("AB1é", [9, 9, 9, 1], k=length))
        for length in [*range(22), 45, 90]
        for _ in range(4)
    }
    unknown_codes = (
        {add_typos(code) for code in sorted(known_codes) for _ in range(12)}
        - known_codes
        - {""}
    )
    expected = []
    for code in unknown_codes:
        distances = {known: edit_distance(code, known) for known in known_codes}
        min_distance = min(distances.values())
        nearest = [known for known in known_codes if distances[known] == min_distance]
        expected.append(
            (code, min(nearest), min_distance, len(nearest))
            if min_distance <= 2
            else (code, None, None, 0)
        )

    matches_df = find_nearest_programs(
        *build_code_dataframes(spark, unknown_codes, known_codes), crowd=crowd
    )
    assert_same_rows(collect_sorted_rows(matches_df), expected)
    assert {row[2] for row in expected} == {1, 2, None}


def test_long_common_prefix_does_not_cause_all_pairs_comparison(spark):
    rng = Random(8)
    known_codes = sorted(
        {
            "BACHELOROFSCIENCE" * 4 + "".join(rng.choices("ABCDEFGH", k=7))
            for _ in range(300)
        }
    )
    unknown_codes = [code[:-2] + "XY" for code in known_codes[::6]]
    pairs_df = find_candidate_pairs(
        *build_code_dataframes(spark, unknown_codes, known_codes), distance=2
    ).distinct()
    candidate_pairs = set(collect_sorted_rows(pairs_df))
    assert candidate_pairs >= {
        (code, known)
        for code in unknown_codes
        for known in known_codes
        if edit_distance(code[-9:], known[-9:]) <= 2
    }
    assert len(candidate_pairs) < 3 * len(unknown_codes)
