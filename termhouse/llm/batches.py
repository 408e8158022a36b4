"""Helpers for applying vectorized functions to a text column in size-bounded slices, and for building document keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termhouse.sources.shipping import ship_package

# Vectorized code uses about 50 bytes of memory per byte of text, and is fastest when that fits in the CPU cache.
SLICE_BYTES = 1 << 18


def sanitize_text(column: str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def document_key() -> Column:
    """Build a composite key that tolerates null or duplicate ids. Rows share a key only if both id and text match."""
    return F.struct("doc_id", short_digest(F.col("text")).alias("text_digest"))


def short_digest(content: Column) -> Column:
    """Return the first 128 bits of the SHA-256 digest."""
    return F.unhex(F.left(F.sha2(content, 256), F.lit(32)))


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing existing columns with the same names.

    The struct goes through a generator, so it is evaluated once regardless of downstream projections and filters.
    """
    inlined_fields = F.inline(F.array(struct_column))
    passthrough_columns = df.drop(*df.select(inlined_fields).columns).columns
    return df.select(
        *(f"`{name.replace('`', '``')}`" for name in passthrough_columns),
        inlined_fields,
    )


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_bytes`` each, not counting the slice's last text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    slice_ids = (lengths.cumsum() - lengths) // max_bytes
    slice_starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*slice_starts, len(texts)]))


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Convert lists, NumPy arrays or Arrow arrays to a record batch with the given schema."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def map_texts(
    df: DataFrame,
    source: Column,
    batch_fn: Callable[[pa.Array], Sequence],
    output_ddl: str,
) -> DataFrame:
    """Apply ``batch_fn`` to each slice of ``source`` and add the columns in ``output_ddl``, without a shuffle."""
    ship_package(df.sparkSession)
    result_type = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(result_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_slices(texts):
                yield to_record_batch(
                    batch_fn(texts[row_slice]), arrow_schema
                ).to_struct_array()

    return with_struct_fields(df, F.arrow_udf(process_batches, result_type)(source))
