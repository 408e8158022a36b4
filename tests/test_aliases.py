"""Tests for program aliases against hand-computed results. All codes and rows are synthetic."""

from __future__ import annotations

from termhouse.operators import aliases
from termhouse.sources.scratch import Scratch
from termhouse.sources.warehouse import Warehouse
from termhouse.tables import (
    ACADEMIC_PERIODS,
    BRONZE_ENROLLMENT,
    PROGRAMS,
    SILVER_ENROLLMENT,
    TRANSFORMATION_LOG,
)
from tests.support import frame, collect_sorted_rows


def links(spark, *pairs: tuple[str | None, str | None]):
    return frame(spark, "alias_code string, target_code string", pairs)


def report(code: str, level: int, enrolled: int, college: str = "Science") -> dict:
    return {
        "program_course": code,
        "year_level": str(level),
        "total_enrolled": enrolled,
        "college_department": college,
    }


def enrolled(warehouse: Warehouse) -> list[tuple]:
    return collect_sorted_rows(
        warehouse.read(SILVER_ENROLLMENT),
        "program_code",
        "year_level",
        "total_enrolled",
    )


def test_resolves_long_alias_chains_and_rejects_only_invalid_aliases(spark):
    chain = [(f"C{step}", f"C{step + 1}") for step in range(70)]
    invalid_by_reason = {
        "cycle": [
            ("self", "self"),
            ("ping", "pong"),
            ("pong", "ping"),
            ("into", "ping"),
        ],
        "unknown_program": [("lost", "nowhere")],
        "ambiguous": [("torn", "C1"), ("torn", "C70")],
    }
    aliases_df = links(
        spark, *chain, *(pair for pairs in invalid_by_reason.values() for pair in pairs)
    )
    programs_df = frame(
        spark, "program_code string", zip(["C70", "self", "ping", "pong"])
    )
    assert set(
        collect_sorted_rows(
            aliases.resolve_aliases(aliases_df, programs_df, Scratch(spark))
        )
    ) == {
        *((*pair, "C70", "applied", None) for pair in chain),
        *(
            (*pair, pair[0], "refused", reason)
            for reason, pairs in invalid_by_reason.items()
            for pair in pairs
        ),
    }
