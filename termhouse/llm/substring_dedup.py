"""Remove every long byte string that occurs more than once in a corpus, using sharded suffix arrays.

A suffix array only finds duplicates within its own shard, so the partitioning co-locates all copies:

1. Winnowing selects an *anchor* (a fingerprint) in every *window* of the given length. Identical windows have the
   same anchor, so a window whose anchor occurs once in the corpus is unique and can be skipped.
2. Every other anchor gets a routing key, ``home``, derived from one of its occurrences. The key is stable along
   duplicated text, so a document's windows with the same key merge into a few long *passages*.
3. Identical passages are deduplicated into one row with a copy count, then sharded by routing key.

A routing key can still be skewed, by many near-duplicates or by one passage appearing in many contexts. Passages with
hot keys are processed recursively, with longer anchors and fewer windows per key. At the last level the anchor is the
whole window, and a key covers only excerpts of one short string. Hashes are only used for routing; shards compare bytes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termhouse.llm.batches import map_texts, short_digest, with_struct_fields
from termhouse.llm.spans import merge_spans, replace_spans
from termhouse.llm.suffix_array import permuted_lcp_array, suffix_array
from termhouse.llm.texts import (
    ASCII_SPACE,
    RollingHash,
    Sequences,
    among,
    group_structs_by_text,
    runs,
    split,
    winnow,
)
from termhouse.operators.common import skew_join
from termhouse.sources import catalog
from termhouse.sources.scratch import Scratch, materialize, new_scratch_path

_SPANS_TYPE = "array<struct<start: int, end: int>>"


class _RoutingConfig(NamedTuple):
    anchor_bytes: int
    windows_per_home: int


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = 400,
    shard_bytes: int = 1 << 20,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every byte of ``text`` covered by a ``length``-byte substring that also occurs elsewhere in the corpus.

    Adds ``removed``, the maximal removed byte spans, and ``kept``, the remaining bytes, which may be cut in the middle
    of a character. All occurrences are removed, including the first. Duplicates may be in the same document and may
    overlap, but never cross document boundaries. A task needs about 100 bytes of memory per byte of its shard, which
    holds up to about twice ``shard_bytes``.

    A passage of many short words may be shorter than ``length``. If ``passage_words`` is set, a second pass over
    32-bit hashes of whitespace-delimited words adds ``passages``: the maximal word spans covered by duplicate runs of
    that many words. These are reported but not removed.

    Each row is a separate document, even with a null or duplicate ``doc_id``, so repeated rows count as duplicates.
    Null text is treated as empty, and long text is never truncated. Empty input returns no rows, and existing columns
    with the output names are overwritten.
    """

    def with_spans(
        rows: DataFrame, field_name: str, texts: DataFrame, window: int
    ) -> DataFrame:
        configs = list(
            map(
                _RoutingConfig,
                (window // 3 + 1, window - window // 12, window),
                (1 << 16, 1 << 8, 1 << 5),
            )
        )
        with Scratch(docs.sparkSession) as scratch:
            duplicate_spans = materialize(
                _find_repeated_spans(texts, window, configs, shard_bytes, scratch)
            )
        annotated_row = F.col("row").withField(
            field_name, F.coalesce("spans", F.array().cast(_SPANS_TYPE))
        )
        return rows.join(duplicate_spans.hint("shuffle_hash"), "key", "left").select(
            "key", annotated_row.alias("row")
        )

    bucketed_docs = _bucket_by_key(docs)
    texts = bucketed_docs.select(
        "key", F.lit(1).alias("copies"), _text_to_binary("row.text").alias("data")
    )
    rows = with_spans(bucketed_docs, "removed", texts, length)
    output_columns = [
        replace_spans(
            _text_to_binary("text"), F.col("removed"), lambda _: F.lit("")
        ).alias("kept")
    ]
    if passage_words:
        word_hashes = map_texts(texts, F.col("data"), _encode_words, "data binary")
        rows = with_spans(rows, "passages", word_hashes, 4 * passage_words)
        word_span_sql = (
            "struct(int((span.start + 3) div 4) AS start, int(span.end div 4) AS end)"
        )
        output_columns.append(
            F.expr(f"transform(passages, span -> {word_span_sql}) AS passages")
        )
    return with_struct_fields(rows.select("row.*"), F.struct(*output_columns))


def _text_to_binary(column_name: str) -> Column:
    return F.coalesce(column_name, F.lit("")).cast("binary")


def _encode_words(data: pa.Array) -> list[pa.Array]:
    texts = Sequences.of_bytes(data)
    word_hashes = split(texts, ~among(texts.values, ASCII_SPACE)).hashes()
    return [
        Sequences(word_hashes.values.astype(np.uint32), word_hashes.offsets).to_binary()
    ]


def _bucket_by_key(docs: DataFrame) -> DataFrame:
    """Write each document as a ``row`` struct to a table bucketed by ``key``, and return that table. This is the only
    shuffle of the texts, since later joins on that key shuffle only the other side.

    Duplicate rows share a key only within one input partition, so a heavily duplicated row does not skew one bucket.
    """
    spark = docs.sparkSession
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = short_digest(
        F.concat_ws(":", F.spark_partition_id(), F.xxhash64("doc_id"), "text")
    )
    rows = docs.select(key.alias("key"), F.struct("*").alias("row")).repartition(
        num_buckets, "key"
    )
    with catalog.passing_name(spark) as table_name:
        writer = rows.write.option("compression", "zstd")
        catalog.write_bucketed(
            writer, table_name, new_scratch_path(spark, "documents"), "key", num_buckets
        )
        return spark.table(table_name)


def _find_repeated_spans(
    texts: DataFrame,
    length: int,
    configs: Sequence[_RoutingConfig],
    shard_bytes: int,
    scratch: Scratch,
) -> DataFrame:
    """Return the duplicate ``spans`` of each key that has any, given ``key``, ``data`` and ``copies`` columns."""
    config, *finer_configs = configs
    passages = scratch.materialize(
        _extract_candidate_passages(texts, length, config, scratch)
    )
    deduplicated = scratch.materialize(
        passages.groupBy(F.col("digest").alias("key")).agg(
            F.sum("copies").alias("copies"),
            F.any_value("home").alias("home"),
            F.any_value("data").alias("data"),
        )
    )
    is_hot_key = (F.col("load") > shard_bytes) & bool(finer_configs)
    bytes_per_key = deduplicated.groupBy("home").agg(
        F.sum(F.length("data")).alias("load")
    )
    total_bytes, has_hot_keys = bytes_per_key.agg(
        F.sum("load"), F.bool_or(is_hot_key)
    ).first()
    num_shards = math.ceil(2 * (total_bytes or 1) / shard_bytes)
    if has_hot_keys:
        hot_keys = scratch.materialize(bytes_per_key.filter(is_hot_key))
        non_skewed, skewed = (
            skew_join(deduplicated, hot_keys, ["home"], how)
            for how in ("left_anti", "left_semi")
        )
        spans = _search_passages(non_skewed, length, num_shards).unionByName(
            _find_repeated_spans(skewed, length, finer_configs, shard_bytes, scratch)
        )
    else:
        spans = _search_passages(deduplicated, length, num_shards)

    spans_with_offsets = skew_join(
        passages.select("key", "offset", "digest"),
        spans.withColumnRenamed("key", "digest"),
        ["digest"],
    )
    shifted_spans = F.expr(
        "transform(spans, span -> struct(span.start + offset AS start, span.end + offset AS end))"
    )
    return spans_with_offsets.groupBy("key").agg(
        merge_spans(F.flatten(F.collect_set(shifted_spans))).alias("spans")
    )


def _extract_candidate_passages(
    texts: DataFrame, length: int, config: _RoutingConfig, scratch: Scratch
) -> DataFrame:
    """Extract passages covering the windows that may be duplicates. Each such window is in exactly one passage."""

    def select_anchors(data: pa.Array) -> list[pa.Array]:
        batch = Sequences.of_bytes(data)
        fingerprints = winnow(
            batch, RollingHash.of_bytes(batch.values), length, config.anchor_bytes
        )
        # In periodic text each window may select a different occurrence of the same anchor; merge those into one row.
        first, stop = runs(fingerprints.hashes + fingerprints.owners.view(np.uint64))
        fields = {
            "start": fingerprints.first[first],
            "end": fingerprints.stop[stop - 1],
            "occurrences": stop - first,
        }
        return [
            group_structs_by_text(
                fingerprints.owners[first],
                len(batch),
                anchor=fingerprints.hashes[first].view(np.int64),
                **fields,
            )
        ]

    schema = (
        "anchors array<struct<anchor: long, start: int, end: int, occurrences: int>>"
    )
    texts_with_anchors = map_texts(texts, F.col("data"), select_anchors, schema)
    anchors = scratch.materialize(
        texts_with_anchors.select("key", "copies", F.inline("anchors"))
    )
    routing_keys = (
        anchors.groupBy("anchor")
        .agg(
            F.expr("sum(occurrences * copies) > 1 AS repeated"),
            F.expr(f"min(xxhash64(key, start div {config.windows_per_home})) AS home"),
        )
        .filter("repeated")
    )
    # Only periodic text has longer runs. Splitting them into chunks lets them be deduplicated like other passages.
    max_run_length = config.windows_per_home + length
    windows = (
        skew_join(anchors, routing_keys, ["anchor"])
        .repartition("key")
        .groupBy("key", "home")
        .agg(merge_spans(F.collect_set(F.struct("start", "end"))).alias("runs"))
        .select("key", "home", F.inline("runs"))
        .withColumn(
            "start", F.expr(f"explode(sequence(start, end - 1, {max_run_length}))")
        )
    )
    passage_sql = f"substring(data, start + 1, least(end - start, {max_run_length}) + {length - 1})"
    return (
        texts.select("key", "copies", "data")
        .join(windows.hint("shuffle_hash"), "key")
        .selectExpr(
            "key", "copies", "home", "start AS offset", f"{passage_sql} AS data"
        )
        .withColumn("digest", F.unhex(F.sha2("data", 256)))
    )


def _search_passages(passages: DataFrame, length: int, num_shards: int) -> DataFrame:
    """Find the duplicate ``spans`` in each passage using one suffix array per shard."""

    def search_shard(shard: pa.Table) -> pa.Table:
        texts = Sequences.of_bytes(shard["data"].combine_chunks())
        suffix_order = suffix_array(texts.values)
        # Identical windows are adjacent in the suffix array. Windows that overrun their passage get zero weight.
        group_ids = np.cumsum(
            permuted_lcp_array(texts.values, suffix_order)[suffix_order] < length
        )
        weights = (
            np.repeat(shard["copies"].to_numpy(), texts.lengths)
            * (texts.room() >= length)
        )[suffix_order]
        is_duplicate = np.zeros(len(suffix_order), bool)
        is_duplicate[suffix_order] = (weights > 0) & (
            np.bincount(group_ids, weights)[group_ids] > 1
        )

        text_indices = np.where(is_duplicate, texts.owners(), -1)
        first, stop = runs(text_indices)
        first, stop = first[is_duplicate[first]], stop[is_duplicate[first]]
        start, end = (
            np.stack([first, stop + length - 1]) - texts.offsets[text_indices[first]]
        ).astype(np.int32)
        spans = group_structs_by_text(
            text_indices[first], len(texts), start=start, end=end
        )
        return pa.table({"key": shard["key"], "spans": spans})

    sharded = passages.select(
        "key", "copies", "data", F.pmod("home", F.lit(num_shards)).alias("shard")
    )
    return sharded.groupBy("shard").applyInArrow(
        search_shard, f"key binary, spans {_SPANS_TYPE}"
    )
