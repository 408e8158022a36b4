"""Queries that run each operator on a full corpus table and summarize the result as counts and digests.

The corpus folder contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``.
The ``TOKENIZER_DIR`` environment variable points to the directory containing the tokenizer files.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termhouse.llm import byte_bpe, starter_labels, token_files
from termhouse.llm.decontamination import find_contamination
from termhouse.llm.html_extraction import extract_main_text, train_weights
from termhouse.llm.jaccard_join import jaccard_classes
from termhouse.llm.personal_data import RECOGNIZERS, find_personal_data
from termhouse.llm.prefix_trie import PrefixTrie
from termhouse.llm.quality import QualityModel, assess_quality, train_quality_model
from termhouse.llm.spans import total_length
from termhouse.llm.substring_dedup import remove_duplicate_substrings
from termhouse.llm.token_counts import count_tokens
from termhouse.llm.top_k import quantize, top_k
from termhouse.llm.url_filter import filter_urls, train_url_model
from termhouse.llm.word_bpe import WordBpe
from termhouse.sources.files import literal_path
from termhouse.sources.folder import flat_map_rows
from termhouse.sources.scratch import new_scratch_path

URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
CONTEXT_TOKENS = 2048
END_ID = 1
VECTOR_SCALE = 256
QUERY_EVERY = 50


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(literal_path(f"{folder}/{name}.parquet"))


def load_word_tokenizer(tokenizer_dir: str | None = None) -> WordBpe:
    return WordBpe(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def load_byte_tokenizer(tokenizer_dir: str | None = None) -> byte_bpe.ByteBpe:
    return byte_bpe.ByteBpe(
        os.path.join(
            tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"
        )
    )


def quality_model(spark: SparkSession, folder: str) -> QualityModel:
    return train_quality_model(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )


def _n_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page URL as allowed or blocked, reporting the matching rule or falling back to the model."""
    labelled = starter_labels.with_hard_urls(
        starter_labels.generate_labelled_urls(spark),
        starter_labels.load_hard_urls(spark),
    )
    model = train_url_model(labelled)
    classified = filter_urls(read_table(spark, folder, "pages"), model, URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(
        read_table(spark, folder, "pages"),
        train_weights(starter_labels.generate_labelled_pages(spark)),
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    token_counts = count_tokens(
        read_table(spark, folder, "documents"), load_word_tokenizer()
    )
    return token_counts.select(
        "doc_id",
        _n_bytes(),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and summarize the matching items."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it is linked to."""
    return jaccard_classes(read_table(spark, folder, "documents"))


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as token files in the shared scratch folder, then read them back and summarize them."""
    output_path = new_scratch_path(spark, "tokens")
    token_files.write_tokens(
        read_table(spark, folder, "documents"),
        load_word_tokenizer(),
        output_path,
        END_ID,
    )
    stored = token_files.read_documents(spark, output_path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return digests of each document's byte-level token ids and of the decoded bytes."""
    encoded = byte_bpe.encode(
        read_table(spark, folder, "documents"), load_byte_tokenizer(), round_trip=True
    )
    return encoded.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document is removed by deduplicating 400-byte substrings, and how many of its words
    are in duplicate passages of more than 50 words, regardless of byte length."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_duplicate_substrings(docs, passage_words=51).select(
        "doc_id",
        _n_bytes(),
        total_length(F.col("removed")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        total_length(F.col("passages")).alias("n_repeated_words"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    assessed = assess_quality(
        read_table(spark, folder, "documents"), quality_model(spark, folder)
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return assessed.select(
        "doc_id", *metric_columns, "base_failed", "kept", "probability"
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return all PII spans in each document, with counts and a digest for the kinds marked ``certain``."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    certain_kinds = [
        recognizer.kind for recognizer in RECOGNIZERS if recognizer.certain
    ]
    return find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in certain_kinds
        ),
        F.sha2(format_spans(filter_spans(*certain_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top five other vectors by inner product for every 50th embedding, quantized in steps of 1/256."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), VECTOR_SCALE).alias("vector")
    )
    return top_k(vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), vectors)


def trie_report(trie: PrefixTrie) -> DataFrame:
    """Return each trie node with the SHA-256 of the ascending, comma-separated ids of conversations ending there.

    The ids are concatenated in chunks of at most 1,024, and each node's chunks are hashed incrementally.
    """
    key_columns = ["conv_id", "depth"]

    def hash_chunks(chunks: Iterator[dict]) -> Iterator[tuple]:
        for node_key, node_chunks in groupby(chunks, itemgetter(*key_columns)):
            digest = sha256(next(node_chunks)["ids"].encode())
            for chunk in node_chunks:
                digest.update(f",{chunk['ids']}".encode())
            yield *node_key, digest.hexdigest()

    joined_ids = F.expr(
        "array_join(CAST(sort_array(collect_list(member)) AS array<string>), ',') AS ids"
    )
    chunks = trie.ends.groupBy(*key_columns, F.expr("member >> 10 AS run")).agg(
        joined_ids
    )
    sorted_chunks = chunks.repartition(*key_columns).sortWithinPartitions(
        *key_columns, "run"
    )
    node_digests = flat_map_rows(
        sorted_chunks, hash_chunks, "conv_id long, depth long, ends_sha256 string"
    )
    return trie.nodes.join(node_digests, key_columns, "left").fillna(
        {"ends_sha256": sha256().hexdigest()}
    )
