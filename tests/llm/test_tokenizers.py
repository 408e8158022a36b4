"""Test token counts, byte-level BPE and token files against the reference tokenizer libraries."""

from __future__ import annotations

import base64
import os
import zlib
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from termhouse.llm import byte_bpe, grammar, pretokens, queries, token_files
from termhouse.llm.perfect_hash import MinimalPerfectHash
from termhouse.llm.texts import Sequences, mix64
from termhouse.llm.token_counts import count_tokens
from termhouse.llm.word_bpe import WordBpe
from tests import support
from tests.llm import corpus

ROWS = corpus.with_edge_case_rows(
    [corpus.prose(Random(0), 60_000), "z" * 30_000, "the cat. " * 3000]
)
FRAGMENTS = st.sampled_from(
    [*" \n\t'.,|<>1éİΣ\u0301\u00a0", "s", "t", "re", "ll", "The", "<|endoftext|>"]
)
TEXTS = st.lists(
    st.lists(FRAGMENTS | st.text(max_size=3), max_size=12).map("".join), max_size=5
)


def get_tokenizer_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def word_ids():
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        get_tokenizer_path("word_bpe_49k.json")
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="module")
def byte_ids():
    lines = map(
        bytes.split,
        Path(get_tokenizer_path("byte_bpe_50k.tiktoken")).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference_tokenizer = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: reference_tokenizer.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def word_bpe():
    return queries.load_word_tokenizer()


@pytest.fixture(scope="module")
def bpe():
    return queries.load_byte_tokenizer()


@pytest.fixture(scope="module")
def rows():
    return ROWS + corpus.sample("documents", "doc_id", "text", scale="sf0.001")


@pytest.fixture(scope="module")
def folder(rows, tmp_path_factory):
    return corpus.write_corpus(tmp_path_factory.mktemp("corpus"), rows)


def encode_texts(tokenizer: pretokens.Tokenizer, texts: list[str]) -> list[list[int]]:
    ids = tokenizer.encode(Sequences.of_bytes(pa.array(texts, pa.string())))
    return [ids[i].tolist() for i in range(len(texts))]


@settings(max_examples=400, deadline=None, database=None)
@given(texts=TEXTS)
def test_token_ids_match_reference_libraries(word_bpe, bpe, word_ids, byte_ids, texts):
    assert encode_texts(word_bpe, texts) == list(map(word_ids, texts))
    assert encode_texts(bpe, texts) == list(map(byte_ids, texts))


def test_latin_lowercasing_and_merges_match_reference_library(word_bpe, word_ids):
    texts = [
        f"{chr(codepoint)} Th{chr(codepoint)}. {chr(codepoint) * 40} {chr(codepoint)}'s"
        for codepoint in range(0x180)
    ]
    assert encode_texts(word_bpe, texts) == list(map(word_ids, texts))


def test_small_cache_does_not_change_token_ids(word_ids, monkeypatch):
    monkeypatch.setattr(pretokens.Tokenizer, "cache_slots", 64)
    tokenizer = queries.load_word_tokenizer()
    rng = Random(1)
    for text in (corpus.prose(rng, n_words) for n_words in (5, 20, 500, 5, 30)):
        assert encode_texts(tokenizer, [text, text]) == [word_ids(text)] * 2


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError):
        WordBpe(get_tokenizer_path("byte_bpe_50k.json"))


@pytest.mark.parametrize("size", [1, 2, 1000])
def test_perfect_hash_is_minimal(size):
    hashes = mix64(np.arange(1, size + 1, dtype=np.uint64))
    assert sorted(MinimalPerfectHash(hashes).slots(hashes)) == list(range(size))


def test_token_counts(spark, rows, folder, word_ids):
    expected = [
        (doc_id, len((text or "").encode()), n := len(word_ids(text)), n > 2048)
        for doc_id, text in rows
    ]
    counts_df = queries.document_token_counts(spark, folder)
    support.assert_same_rows(support.collect_sorted_rows(counts_df), expected)
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()


def test_token_counts_are_independent_of_sample_and_lookup_table_size(
    spark, bpe, byte_ids
):
    for sample_rows, table_entries in [(0, 0), (100, 3)]:
        counts_df = count_tokens(
            corpus.documents(spark, ROWS), bpe, sample_rows, table_entries
        )
        expected = [(doc_id, len(byte_ids(text))) for doc_id, text in ROWS]
        support.assert_same_rows(
            support.collect_sorted_rows(counts_df, "doc_id", "n_tokens"), expected
        )


def test_byte_bpe_round_trip(spark, rows, folder, byte_ids):
    expected = [
        (
            doc_id,
            len(ids := byte_ids(text)),
            corpus.digest(pack_token_ids(ids)),
            corpus.digest(text or ""),
        )
        for doc_id, text in rows
    ]
    support.assert_same_rows(
        support.collect_sorted_rows(queries.byte_bpe_round_trip(spark, folder)),
        expected,
    )


def test_decodes_stored_token_ids(spark, bpe, byte_ids):
    encoded_df = support.frame(
        spark, "token_ids binary", [(pack_token_ids(byte_ids("naïve 😀")),), (None,)]
    )
    assert support.collect_sorted_rows(byte_bpe.decode(encoded_df, bpe), "decoded") == [
        (b"",),
        ("naïve 😀".encode(),),
    ]
    with pytest.raises(ValueError):
        bpe.decode(Sequences(np.array([50256]), np.array([0, 1])))


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 70_000]), max_size=30),
    st.integers(1, 20),
    st.data(),
)
def test_grammar_compression_round_trips_any_range(pattern, repeats, data):
    ids = pattern * repeats
    compressed = grammar.compress(np.array(ids, np.uint32))
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert compressed.expand(start, stop).tolist() == ids[start:stop]
    assert (
        grammar.unpack_bits(grammar.pack_bits(compressed.sequence)).tolist()
        == compressed.sequence.tolist()
    )


def test_grammar_compresses_repeats_and_preserves_large_ids():
    compressed = grammar.compress(np.tile(np.arange(50, dtype=np.uint32), 2000))
    assert len(compressed.sequence) + 3 * len(compressed.left) < 500
    large_ids = np.array([2**32 - 1, 7] * 50, np.uint32)
    assert (grammar.compress(large_ids).expand(0, 100) == large_ids).all()


def test_token_files_contain_all_documents_in_order(spark, rows, folder, word_ids):
    expected, start = [], 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        ids = [*word_ids(text), 1]
        expected.append((doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids))))
        start += len(ids)
    no_coalesce_session = support.create_session_with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    support.assert_same_rows(
        support.collect_sorted_rows(
            queries.token_file_round_trip(no_coalesce_session, folder)
        ),
        expected,
    )


def test_reads_token_range_across_shards(spark, tmp_path, bpe, byte_ids):
    texts = [f"row {i} of the same old song. " * 20 for i in range(40)]
    token_stream = [token for text in texts for token in [*byte_ids(text), 50256]]
    output_folder = str(tmp_path / "tokens [1]")
    token_files.write_tokens(
        corpus.documents(spark, enumerate(texts)),
        bpe,
        output_folder,
        50256,
        shard_bytes=2000,
    )
    for start, stop in [
        (3, 4),
        (101, 2345),
        (len(token_stream) - 5, len(token_stream) + 9),
        (7, 7),
        (10**9, 10**10),
    ]:
        chunks = sorted(
            token_files.read_range(spark, output_folder, start, stop).collect()
        )
        assert b"".join(chunk.token_ids for chunk in chunks) == pack_token_ids(
            token_stream[start:stop]
        )
