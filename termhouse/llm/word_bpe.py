"""Lowercasing BPE tokenizer with end-of-word suffixes, loaded from a ``tokenizers`` JSON file."""

from __future__ import annotations

import json
import re
import string
from functools import cached_property
from pathlib import Path

import numpy as np
import tokenizers

from termhouse.llm.perfect_hash import MinimalPerfectHash
from termhouse.llm.pretokens import Tokenizer
from termhouse.llm.texts import (
    ASCII_ALPHANUMERIC,
    ASCII_SPACE,
    Pieces,
    Sequences,
    among,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    split,
)

# The configuration for which this module's splits and merges are known to match the tokenizers library.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRETOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_MODEL_CONFIG = {
    "type": "BPE",
    "dropout": None,
    "end_of_word_suffix": "</w>",
    "ignore_merges": False,
}
_SPECIAL_TOKEN_PATTERN = re.compile(r"<\|\w+\|>")

_PUNCTUATION = b"!\"#$%&'()*+,-./:;=?@[]{}"
# UTF-8 bytes of the Latin-1 letters: ASCII letters, and two-byte sequences led by C3 except the signs U+00D7 and U+00F7.
_LATIN_LEAD_BYTE = 0xC3
_LATIN_BYTES = string.ascii_letters.encode() + bytes(
    {_LATIN_LEAD_BYTE, *range(0x80, 0xC0)} - {0x97, 0xB7}
)
_LOWERCASE_TABLE = [
    code | 0x20 if code in _LATIN_BYTES and code < 0x9F else code for code in range(256)
]
_MAX_SHORT_WORD_LENGTH = 32
# Byte-level alphabet: printable bytes map to themselves, and the rest map to characters starting at U+0100.
_UNPRINTABLE_BYTES = [
    value for value in range(256) if value == 0x20 or not chr(value).isprintable()
]
_BYTE_ALPHABET = "".join(
    chr(0x100 + _UNPRINTABLE_BYTES.index(code) if code in _UNPRINTABLE_BYTES else code)
    for code in range(256)
)


class WordBpe(Tokenizer):
    """BPE tokenizer that produces the same ids as ``tokenizers`` with ``add_special_tokens=False``.

    Special tokens that appear in the text are encoded as their ids. The file is only needed on the machine that
    constructs the tokenizer.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text("utf-8")
        config = json.loads(self._definition)
        model = config["model"]
        if not (
            (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers") == _PRETOKENIZERS
            and all(
                model.get(setting, value) == value
                for setting, value in _MODEL_CONFIG.items()
            )
            and not model.get("continuing_subword_prefix")
            and all(
                _SPECIAL_TOKEN_PATTERN.fullmatch(token["content"])
                for token in config["added_tokens"]
            )
        ):
            raise ValueError(f"{path} is no lower-casing BPE with word ends")

        vocab = model["vocab"]
        byte_ids = [
            [vocab[_BYTE_ALPHABET[code] + suffix] for code in _LOWERCASE_TABLE]
            for suffix in ("", "</w>")
        ]
        self._byte_ids = np.array(byte_ids, np.uint64)
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        pairs, self._results = np.array(
            [(vocab[a] << 32 | vocab[b], vocab[a + b]) for a, b in merges], np.uint64
        ).T
        self._perfect = MinimalPerfectHash(pairs := mix64(pairs))
        self._slot_ranks = np.argsort(self._perfect.slots(pairs)).astype(np.int32)
        self._slot_pairs = pairs[self._slot_ranks]

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def split(self, texts: Sequences) -> Pieces:
        """Split on whitespace and before punctuation that follows a word. ``tokenizers`` handles any further splits."""
        punctuation_idx = np.flatnonzero(among(texts.values, _PUNCTUATION))
        prev_bytes, lead_bytes = (
            texts.values.take(punctuation_idx - offset, mode="clip")
            for offset in (1, 2)
        )
        follows_word = among(prev_bytes, ASCII_ALPHANUMERIC) | (
            (lead_bytes == _LATIN_LEAD_BYTE) & among(prev_bytes, _LATIN_BYTES)
        )
        return split(
            texts, ~among(texts.values, ASCII_SPACE), punctuation_idx[follows_word]
        )

    def encode_piece(self, piece: bytes) -> list[int]:
        return self._library.encode(piece.decode(), add_special_tokens=False).ids

    def encode_pieces(self, pieces: Sequences) -> Sequences:
        """Encode pieces, using a vectorized fast path for short words of Latin letters.

        These words only need lowercasing and merges, so batching them is much faster than one library call per word.
        """
        is_short_latin = (pieces.count(~among(pieces.values, _LATIN_BYTES)) == 0) & (
            pieces.lengths <= _MAX_SHORT_WORD_LENGTH
        )
        word_idx = np.flatnonzero(is_short_latin)
        fallback_idx = np.flatnonzero(~is_short_latin)
        words, fallback = self._merge_words(
            pieces.take(word_idx)
        ), super().encode_pieces(pieces.take(fallback_idx))
        combined = Sequences(
            np.append(words.values, fallback.values),
            lengths_to_offsets(np.append(words.lengths, fallback.lengths)),
        )
        return combined.take(
            np.argsort(np.append(word_idx, fallback_idx), kind="stable")
        )

    def _merge_words(self, words: Sequences) -> Sequences:
        """Apply BPE merges to one matrix per word length, longest first, since a merge shortens a word by one symbol."""
        symbols = self._byte_ids[0].take(words.values)
        symbols[words.offsets[1:] - 1] = self._byte_ids[1].take(
            words.values[words.offsets[1:] - 1]
        )
        starts = words.offsets[:-1]
        lengths = words.lengths
        for length in range(lengths.max(initial=0), 1, -1):
            word_idx = np.flatnonzero(lengths == length)
            positions = starts[word_idx, None] + np.arange(length)
            rows = symbols.take(positions)
            pairs = mix64(rows[:, :-1] << np.uint64(32) | rows[:, 1:])
            slots = self._perfect.slots(pairs)
            ranks = np.where(
                self._slot_pairs.take(slots) == pairs,
                self._slot_ranks.take(slots),
                len(self._results),
            )
            merge_cols = ranks.argmin(axis=1)
            best_ranks = ranks[np.arange(len(word_idx)), merge_cols]
            mergeable = np.flatnonzero(best_ranks < len(self._results))
            rows = rows[mergeable]
            word_idx = word_idx[mergeable]
            merge_cols = merge_cols[mergeable]
            before_merge = np.arange(length - 1) < merge_cols[:, None]
            symbols[positions[mergeable, :-1]] = np.where(
                before_merge, rows[:, :-1], rows[:, 1:]
            )
            symbols[starts[word_idx] + merge_cols], lengths[word_idx] = (
                self._results[best_ranks[mergeable]],
                length - 1,
            )
        return Sequences(
            symbols.take(concat_ranges(starts, lengths)).astype(np.uint32),
            lengths_to_offsets(lengths),
        )
