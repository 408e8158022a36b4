"""Column expressions on arrays of spans, which are structs with a ``start`` and an exclusive ``end``.

All run in roughly linear time in the array length, so they scale to any number of spans per text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.get(F.transform(F.array(value), body), 0)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative numbers, doubling the stride on each pass."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    def step_indices(array: Column) -> Column:
        return F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))

    return let(values, lambda array: F.aggregate(step_indices(array), array, scan_step))


def merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that overlap or are adjacent.

    ``start`` must be the first struct field. Any extra fields are taken from the first span in each merged group.
    """

    def merge_groups(sorted_spans: Column, max_ends: Column) -> Column:
        def mark_group_start(span: Column, i: Column) -> Column:
            return F.when(
                span["start"] > F.coalesce(F.get(max_ends, i - 1), F.lit(-1)), i
            )

        def build_spans(group_starts: Column) -> Column:
            def build_span(first_index: Column, group_index: Column) -> Column:
                last_index = (
                    F.coalesce(
                        F.get(group_starts, group_index + 1), F.size(sorted_spans)
                    )
                    - 1
                )
                return F.get(sorted_spans, first_index).withField(
                    "end", F.get(max_ends, last_index)
                )

            return F.transform(group_starts, build_span)

        return let(
            F.array_compact(F.transform(sorted_spans, mark_group_start)), build_spans
        )

    def merge_sorted(sorted_spans: Column) -> Column:
        return let(
            prefix_scan(sorted_spans["end"], F.greatest),
            lambda max_ends: merge_groups(sorted_spans, max_ends),
        )

    return let(F.sort_array(spans), merge_sorted)


def total_length(spans: Column) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def replace_spans(
    data: Column, spans: Column, replacement_fn: Callable[[Column], Column]
) -> Column:
    """Replace each byte span in binary ``data`` with the string ``replacement_fn(span)``.

    ``spans`` must be sorted and non-overlapping.
    """

    def apply_replacements(content: Column, byte_spans: Column) -> Column:
        def text_before_span(i: Column) -> Column:
            start = F.coalesce(F.get(byte_spans, i - 1)["end"], F.lit(0))
            end = F.coalesce(F.get(byte_spans, i)["start"], F.length(content))
            return F.substring(
                content, (start + 1).cast("int"), (end - start).cast("int")
            ).cast("string")

        segments = F.transform(
            byte_spans,
            lambda span, i: F.concat(text_before_span(i), replacement_fn(span)),
        )
        return F.concat(
            F.array_join(segments, ""), text_before_span(F.size(byte_spans))
        ).cast("binary")

    return let(
        data,
        lambda content: let(
            spans, lambda byte_spans: apply_replacements(content, byte_spans)
        ),
    )
