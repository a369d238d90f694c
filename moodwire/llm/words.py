"""Vectorized tokenization of text batches into arrays of word IDs."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from moodwire.llm.arrays import (
    binary_array,
    bytes_and_offsets,
    lengths_to_offsets,
    parent_indices,
    run_sums,
    text_hashes,
    window_hashes,
)

# Sets of word separator bytes. Non-ASCII characters are never separators.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
NOT_LETTERS = NOT_ALPHANUMERIC + string.digits.encode()

_LOWER_CASE = bytes(range(256)).lower()
_SPACE = ord(" ")
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Words:
    """A tokenized batch: ``ids`` index into ``vocabulary`` in text order, and ``offsets`` mark text boundaries."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary word."""
        return text_hashes(self.vocabulary)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, indexed by word ID, over the words of each text."""
        return run_sums(values[self.ids], self.offsets)

    def windows(
        self, hashes: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash, start position and text index of each sliding window of ``size`` words within a text."""
        text_indices = parent_indices(self.offsets)
        ngram_hashes = window_hashes(hashes[self.ids], size)
        starts = np.flatnonzero(
            text_indices[: len(ngram_hashes)] == text_indices[size - 1 :]
        )
        return ngram_hashes[starts], starts, text_indices[starts]

    def subwords(self, ngram_sizes: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Extract character n-grams from each vocabulary word, after padding it with a space at both ends.

        Returns the 32-bit hash and word ID of each n-gram.
        """
        space, empty = (pa.scalar(text, self.vocabulary.type) for text in (b" ", b""))
        padded = bytes_and_offsets(
            pc.binary_join_element_wise(space, self.vocabulary, space, empty)
        )[0].tobytes()
        code_points = np.frombuffer(
            padded.decode(errors="replace").encode("utf-32-le"), np.uint32
        )
        is_space = code_points == _SPACE
        word_ids = (np.cumsum(is_space, dtype=np.int32) - 1) >> 1
        rolling_hashes = np.ones(len(code_points), np.uint32)
        ngram_hashes = []
        ngram_word_ids = []
        for size in range(1, max(ngram_sizes) + 1):
            last_chars = code_points[size - 1 :]
            rolling_hashes = (
                rolling_hashes[: len(last_chars)] + last_chars
            ) * _NGRAM_HASH_MULTIPLIER
            rolling_hashes ^= rolling_hashes >> np.uint32(15)
            if size in ngram_sizes:
                within_word = (
                    ~is_space
                    if size == 1
                    else word_ids[: len(last_chars)] == word_ids[size - 1 :]
                )
                ngram_hashes.append(rolling_hashes[within_word])
                ngram_word_ids.append(word_ids[: len(last_chars)][within_word])
        return np.concatenate(ngram_hashes), np.concatenate(ngram_word_ids)


def split(
    texts: pa.Array, separators: bytes, lower: bool = False
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat word array and per-text offsets. ``lower`` lowercases A-Z. Nulls yield no words."""
    data, text_offsets = bytes_and_offsets(texts)
    raw = data.tobytes()
    is_word_byte = np.frombuffer(
        raw.translate(bytes(code not in separators for code in range(256))), bool
    )
    continues_word = np.zeros(len(raw) + 1, bool)
    np.logical_and(is_word_byte[:-1], is_word_byte[1:], out=continues_word[1:-1])
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte > continues_word[:-1])
    ends = np.flatnonzero(is_word_byte > continues_word[1:])
    word_bytes = raw.translate(_LOWER_CASE if lower else None, separators)
    return binary_array(
        word_bytes, lengths_to_offsets(ends - starts + 1)
    ), np.searchsorted(starts, text_offsets)


def tokenize(
    texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
) -> Words:
    words, offsets = split(texts, separators, lower)
    encoded = words.dictionary_encode()
    return Words(
        encoded.indices.to_numpy().astype(np.intp), offsets, encoded.dictionary
    )


def lookup_word_ids(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's vocabulary index, or ``len(vocabulary)`` for out-of-vocabulary words."""
    return pc.index_in(words, vocabulary).fill_null(len(vocabulary)).to_numpy()
