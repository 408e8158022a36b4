"""Store a corpus as a single token id stream in grammar-compressed shards that support random access.

A token folder holds two Parquet tables, so Spark commits them safely on any file system:

- ``shards``: one row per shard, with its document ids, document lengths and grammar (see ``grammar.py``). ``part``
  is the id of the Spark partition that the shard was written from;
- ``index``: each partition's ``start`` offset in the stream and its ``n_tokens``. This table is written last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termhouse.llm.batches import to_record_batch, iter_slices, sanitize_text
from termhouse.llm.grammar import Grammar, compress, pack_bits, unpack_bits
from termhouse.llm.pretokens import Tokenizer
from termhouse.llm.texts import Sequences, lengths_to_offsets
from termhouse.sources.files import literal_path
from termhouse.sources.shipping import ship_package

_GRAMMAR_ARRAY_COLUMNS = ("left", "right", "lengths", "sequence")
_SHARD_SCHEMA = (
    "part int, start_in_part long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, terminals int, "
    "left binary, right binary, lengths binary, sequence binary"
)
_INDEX_SCHEMA = "part int, start long, n_tokens long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, token_ids binary"
# Rows are large, so row groups are kept small and their size is checked after every row.
_PARQUET_OPTIONS = {
    "parquet.block.size": 1 << 23,
    "parquet.page.size.row.check.min": 1,
    "compression": "none",
}


def write_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    folder: str,
    eos_id: int,
    shard_bytes: int = 1 << 19,
) -> None:
    """Tokenize each ``text`` in full, append ``eos_id``, and write the token ids to a new folder in ``doc_id`` order.

    A shard holds whole documents with about ``shard_bytes`` of text; a longer document produces a larger shard.

    Every row is written, including duplicates. Null ids sort first, and rows with the same id are ordered by
    text. Null text is treated as empty, empty input produces an empty stream, and other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)
    schema = to_arrow_schema(StructType.fromDDL(_SHARD_SCHEMA))

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for shard in (
            batch[rows]
            for batch in batches
            for rows in iter_slices(batch["text"], shard_bytes)
        ):
            encoded = tokenizer_bc.value.encode(Sequences.of_bytes(shard["text"]))
            ids = np.insert(encoded.values, encoded.offsets[1:], eos_id)
            grammar = compress(ids)
            row = [
                partition_id,
                offset,
                len(ids),
                shard["doc_id"].to_pylist(),
                encoded.lengths + 1,
                grammar.terminals,
            ]
            row += [
                pack_bits(getattr(grammar, name)) for name in _GRAMMAR_ARRAY_COLUMNS
            ]
            yield to_record_batch([[value] for value in row], schema)
            offset += len(ids)

    partitioned = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(
        "doc_id"
    )
    ordered = partitioned.withColumn(
        "text", sanitize_text("text")
    ).sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(compress_partition, _SHARD_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).parquet(f"{folder}/shards")

    start_expr = "sum(n_tokens) OVER (ORDER BY part) - n_tokens AS start"
    part_sizes = (
        _read_table(spark, folder, "shards", _SHARD_SCHEMA)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    part_sizes.selectExpr("part", start_expr, "n_tokens").write.parquet(
        f"{folder}/index"
    )


def _read_table(spark: SparkSession, folder: str, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(literal_path(f"{folder}/{table}"))


def _read_shards_with_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shards with their ``start`` offset in the stream. The broadcast index has one row per write task."""
    ship_package(spark)
    part_offsets = F.broadcast(
        _read_table(spark, folder, "index", _INDEX_SCHEMA).drop("n_tokens")
    )
    shards = _read_table(spark, folder, "shards", _SHARD_SCHEMA).join(
        part_offsets, "part"
    )
    return shards.withColumn("start", F.col("start") + F.col("start_in_part"))


def _iter_shard_grammars(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row_idx in range(len(batch)):
            (shard,) = batch.slice(row_idx, 1).to_pylist()
            yield shard, Grammar(
                shard["terminals"],
                *(unpack_bits(shard[name]) for name in _GRAMMAR_ARRAY_COLUMNS),
            )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` (little-endian 32-bit integers)."""
    schema = to_arrow_schema(StructType.fromDDL(_DOCUMENT_SCHEMA))

    def decompress_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _iter_shard_grammars(batches):
            ids = Sequences(
                grammar.expand(0, shard["n_tokens"]),
                lengths_to_offsets(shard["doc_lengths"]),
            )
            starts = shard["start"] + ids.offsets[:-1]
            yield to_record_batch(
                [shard["doc_ids"], starts, ids.lengths, ids.to_binary()], schema
            )

    return _read_shards_with_offsets(spark, folder).mapInArrow(
        decompress_documents, _DOCUMENT_SCHEMA
    )


def read_range(spark: SparkSession, folder: str, start: int, stop: int) -> DataFrame:
    """Read the tokens in ``[start, stop)``, returning one row of ``start`` and ``token_ids`` per shard.

    Only symbols that overlap the range are expanded. Positions past the end of the stream are ignored.
    """
    schema_ddl = "start long, token_ids binary"
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def decompress_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _iter_shard_grammars(batches):
            local_start = max(start - shard["start"], 0)
            ids = grammar.expand(
                local_start, min(stop - shard["start"], shard["n_tokens"])
            )
            yield to_record_batch(
                [[shard["start"] + local_start], [ids.astype("<u4").tobytes()]], schema
            )

    overlaps = F.greatest("start", F.lit(start)) < F.least(
        F.col("start") + F.col("n_tokens"), F.lit(stop)
    )
    part_bounds = (
        _read_table(spark, folder, "index", _INDEX_SCHEMA)
        .where(overlaps)
        .agg(F.min("part"), F.max("part"))
        .first()
    )
    shards = _read_shards_with_offsets(spark, folder).where(
        F.col("part").between(*part_bounds)
    )
    return shards.where(overlaps).mapInArrow(decompress_range, schema_ddl)
