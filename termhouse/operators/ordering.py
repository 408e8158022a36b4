"""Running totals, ranks and change history over groups that may be too large for one task.

A window function sorts each group in a single task. These operators split the sort order into contiguous ranges
(slices), process the slices in parallel, and combine the results using one summary row per slice.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from termhouse.operators.common import skew_join
from termhouse.sources.scratch import Scratch

DEALT_ROWS = 500_000

_VALUES_PER_BAND = 1 << 16
_KEY_BUCKETS = 1 << 14


def _sum_before(column: str | Column, window: WindowSpec) -> Column:
    return F.coalesce(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )


def with_range_slices(
    rows: DataFrame, order_by: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Range-partition the rows by ``order_by`` and add the partition id as ``slice``.

    Range boundaries are sampled, so the result is materialized to give every consumer the same slices.
    """
    return scratch.materialize(
        rows.repartitionByRange(*order_by).withColumn("slice", F.spark_partition_id())
    )


def with_prefix_sums(
    rows: DataFrame, group: Sequence[str], order_by: Sequence[str], **measures: Column
) -> DataFrame:
    """Add one column per measure with its sum over the group's preceding rows, by ``slice`` and ``order_by``."""
    measures_df = rows.withColumns(measures)
    slice_key = [*group, "slice"]
    by_slice = Window.partitionBy(*group).orderBy("slice")
    in_slice = Window.partitionBy(*slice_key).orderBy(*order_by)
    offsets_df = (
        measures_df.groupBy(*slice_key)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            *slice_key,
            *(
                _sum_before(name, by_slice).alias(f"carried_{name}")
                for name in measures
            ),
        )
    )
    return measures_df.join(offsets_df, slice_key).select(
        *rows.columns,
        *(
            (_sum_before(name, in_slice) + F.col(f"carried_{name}")).alias(name)
            for name in measures
        ),
    )


def rank_values(rows: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Return the ``rank`` of each integer value in its group: one plus the number of rows with a higher value.

    Only the histogram of values is sorted, and the sort is split into fixed-width bands.
    """
    histogram_df = (
        rows.groupBy(*group, value)
        .count()
        .withColumn("band", F.expr(f"{value} div {_VALUES_PER_BAND}"))
    )
    bands_df = histogram_df.groupBy(*group, "band").agg(F.sum("count").alias("count"))
    higher_bands = _sum_before(
        "count", Window.partitionBy(*group).orderBy(F.desc("band"))
    )
    higher_in_band = _sum_before(
        "count", Window.partitionBy(*group, "band").orderBy(F.desc(value))
    )
    return (
        histogram_df.withColumn("higher_in_band", higher_in_band)
        .join(
            bands_df.select(*group, "band", higher_bands.alias("higher_bands")),
            [*group, "band"],
        )
        .selectExpr(*group, value, "1 + higher_bands + higher_in_band AS rank")
    )


def with_next_event(
    rows: DataFrame, events_df: DataFrame, key: Sequence[str], since: str, event: str
) -> DataFrame:
    """Forward as-of join: add the first ``event`` time of the same key at or after each row's ``since``.

    Avoids a range join by sorting distinct timestamps within each minute, and minutes within each key.
    """
    timestamps_df = (
        rows.selectExpr(*key, f"{since} AS instant")
        .unionByName(
            events_df.selectExpr(*key, f"{event} AS instant", event),
            allowMissingColumns=True,
        )
        .groupBy(*key, "instant")
        .agg(F.min(event).alias(event))
        .withColumn("minute", F.expr("unix_seconds(instant) div 60"))
    )
    rest_of_minute = Window.partitionBy(*key, "minute").orderBy(F.desc("instant"))
    later_minutes = (
        Window.partitionBy(*key)
        .orderBy(F.desc("minute"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    after_minute_df = (
        timestamps_df.groupBy(*key, "minute")
        .agg(F.min(event).alias(event))
        .select(*key, "minute", F.min(event).over(later_minutes).alias("after_minute"))
    )
    next_events_df = (
        timestamps_df.withColumn("in_minute", F.min(event).over(rest_of_minute))
        .join(after_minute_df, [*key, "minute"])
        .selectExpr(
            *key, f"instant AS {since}", f"coalesce(in_minute, after_minute) AS {event}"
        )
    )
    return skew_join(rows, next_events_df, [*key, since], "left")


def detect_skewed_keys(
    rows: DataFrame, columns: Sequence[str], rows_per_task: int
) -> Column | None:
    """Return a predicate matching every key of ``columns`` with too many rows for one task, or None if there are none.

    Rows are counted in a fixed number of hash buckets, which bounds both the shuffle and the data sent to the driver.
    """
    return _profile_key_skew(rows, columns, rows_per_task)[1]


def repartition_by_size(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repartition by ``columns``, about ``DEALT_ROWS`` rows per task, for aggregations and windows within that key.

    When nearly every row is its own group, map-side aggregation saves nothing and makes each task hold its entire
    input split, which can be many millions of rows. It is still the better plan when a key is skewed, so skewed
    inputs and small inputs are returned unchanged. Checking for this costs an extra scan of the columns.
    """
    row_count, skew_predicate = _profile_key_skew(rows, columns, DEALT_ROWS)
    if row_count <= DEALT_ROWS or skew_predicate is not None:
        return rows
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        parallelism * ceil(row_count / (parallelism * DEALT_ROWS)), *columns
    )


def _profile_key_skew(
    rows: DataFrame, columns: Sequence[str], rows_per_task: int
) -> tuple[int, Column | None]:
    """Return the row count and a predicate matching rows in skewed hash buckets (None if there is no skew)."""
    bucket = F.expr(f"pmod(xxhash64({', '.join(columns)}), {_KEY_BUCKETS})")
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    threshold = (
        rows_per_task + 2 * (row_count := sum(bucket_sizes.values())) // _KEY_BUCKETS
    )
    skewed_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold
    ]
    return row_count, bucket.isin(skewed_buckets) if skewed_buckets else None


def versions(
    rows: DataFrame, key: Sequence[str], time: str, tie: str, value: str
) -> DataFrame:
    """Keep the rows where ``value`` changes within each key, ordered by ``time`` with ``tie`` as the tiebreaker.

    Adds ``version_no``, ``previous_value`` and ``valid_to``, the time of the next version. ``value`` must not be
    null. Each key is sorted in a single task, so use ``versions_in_slices`` for skewed keys.
    """
    window = Window.partitionBy(*key).orderBy(time, tie)
    return (
        rows.withColumn("previous_value", F.lag(value).over(window))
        .filter(f"previous_value IS DISTINCT FROM {value}")
        .withColumns(
            {
                "version_no": F.row_number().over(window),
                "valid_to": F.lead(time).over(window),
            }
        )
    )


def versions_in_slices(
    rows: DataFrame, key: Sequence[str], time: str, tie: str, value: str
) -> DataFrame:
    """Return the same rows as ``versions`` for keys with any number of rows, at the cost of extra shuffles."""
    sliced_df = with_range_slices(rows, [*key, time, tie], Scratch(rows.sparkSession))
    return _merge_slice_boundaries(
        versions(sliced_df, [*key, "slice"], time, tie, value), key, time, value
    )


def _merge_slice_boundaries(
    slice_versions_df: DataFrame, key: Sequence[str], time: str, value: str
) -> DataFrame:
    """Merge per-slice versions into a single version history for each key.

    A slice's first version is dropped if its value equals the last value of the previous slice.
    """
    slice_versions_df = slice_versions_df.withColumn("timeline", F.struct(*key))
    by_slice = Window.partitionBy("timeline").orderBy("slice")
    later_slices = (
        Window.partitionBy("timeline")
        .orderBy(F.desc("slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    boundaries_df = (
        slice_versions_df.groupBy("timeline", "slice")
        .agg(
            F.max("version_no").alias("found"),
            F.min_by(value, "version_no").alias("opens_on"),
            F.max_by(value, "version_no").alias("ends_on"),
            F.min(time).alias("first_time"),
            F.min("valid_to").alias("second_time"),
        )
        .withColumn("value_before", F.lag("ends_on").over(by_slice))
        .withColumn("continues", F.expr("int(opens_on <=> value_before)"))
        .select(
            "timeline",
            "slice",
            "value_before",
            "continues",
            _sum_before(F.expr("found - continues"), by_slice).alias("versions_before"),
            F.min(F.expr("if(continues = 1, second_time, first_time)"))
            .over(later_slices)
            .alias("next_change"),
        )
    )
    return (
        slice_versions_df.join(boundaries_df, ["timeline", "slice"])
        .filter("version_no > continues")
        .withColumns(
            {
                "version_no": F.expr("int(versions_before + version_no - continues)"),
                "previous_value": F.coalesce("previous_value", "value_before"),
                "valid_to": F.coalesce("valid_to", "next_change"),
            }
        )
        .drop(*boundaries_df.columns)
    )
