"""A common interface to public tokenizers, exposing token ids and the bytes of each token."""

import json
import os
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers

from moodwire.llm.arrays import (
    binary_array,
    bytes_and_offsets,
    lengths_to_offsets,
    run_sums,
)
from moodwire.llm.pieces import DEFAULT_MODEL
from moodwire.llm.tasks import iter_slices
from moodwire.llm.words import lookup_word_ids

DEFAULT_BYTE_BPE = "byte_bpe_50k.json"

# Bytes that a byte-level vocabulary maps to the same code point. The rest map to U+0100 onwards, in order.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Pre-tokenization regex that a byte-level tokenizer applies before BPE merges.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Matches short Latin, Greek and Cyrillic texts, whose characters all regex engines classify the same way.
_PLAIN_TEXT = re.compile(r"[ -~\xa1-\u052f]{1,256}")
_SPACE_MARK = "▁"
_SPACE = ord(" ")
_WORD_END = re.compile(rb"[\x21-\x7e] ")
# Tokenizer output takes on the order of a hundred bytes per token, so cap the input size of each call.
_BYTES_PER_CALL = 1 << 17
_CACHE_BYTES = 20 << 20


@dataclass(frozen=True)
class Encoder:
    """A tokenizer. ``encode`` expects texts with a leading space, and ``spellings`` maps token ids to bytes.

    If ``by_word`` is true, a space after a visible ASCII character always starts a new token,
    and the text on either side of that boundary is tokenized independently.
    """

    encode: Callable[[list[str]], list[list[int]]]
    spellings: pa.Array
    by_word: bool

    @property
    def lengths(self) -> np.ndarray:
        return pc.binary_length(self.spellings).to_numpy().astype(np.int32)


def id_type(vocabulary_size: int) -> np.dtype:
    """Return the dtype used to pack token ids for a vocabulary of this size."""
    return np.dtype("<u2" if vocabulary_size <= 1 << 16 else "<u4")


def load_byte_bpe(path: str | None = None) -> Encoder:
    """Load a byte-level BPE ``tokenizer.json``, by default from ``$TOKENIZER_DIR``.

    Special tokens are encoded as plain text.
    """
    model = tokenizers.Tokenizer.from_file(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_BYTE_BPE)
    )
    remapped_bytes = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
    byte_decoder = {0x100 + index: byte for index, byte in enumerate(remapped_bytes)}
    tokens = (
        model.id_to_token(token_id) or ""
        for token_id in range(max(model.get_vocab().values()) + 1)
    )
    token_bytes = [
        token.translate(byte_decoder).encode("latin-1", "replace") for token in tokens
    ]
    splitter = model.pre_tokenizer
    by_word = (
        isinstance(splitter, tokenizers.pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not model.normalizer
    )
    fast_encoding = _to_tiktoken_encoding(model, token_bytes) if by_word else None

    def encode(texts: list[str]) -> list[list[int]]:
        # Set this flag on every call because it is not serialized with the model.
        model.encode_special_tokens = True
        return [
            (
                fast_encoding.encode_ordinary(text)
                if fast_encoding and _PLAIN_TEXT.fullmatch(text)
                else model.encode(text, add_special_tokens=False).ids
            )
            for text in texts
        ]

    return Encoder(encode, pa.array(token_bytes, pa.large_binary()), by_word)


def _to_tiktoken_encoding(
    model: tokenizers.Tokenizer, token_bytes: list[bytes]
) -> tiktoken.Encoding | None:
    """Convert the vocabulary to a tiktoken encoding, or return None if its output could differ.

    tiktoken is several times faster on single words. It has no merge list, and instead merges the
    adjacent pair whose concatenated bytes have the lowest id. This is equivalent if ids increase
    along the merge list and applying the merges to each merged token's bytes yields that token.
    """
    tokens = ["".join(pair) for pair in json.loads(model.to_str())["model"]["merges"]]
    merged_ids = list(map(model.token_to_id, tokens))
    byte_ranks = {
        token: token_id for token_id, token in enumerate(token_bytes) if len(token) == 1
    }
    if (
        len(byte_ranks) < 256
        or merged_ids != sorted(set(merged_ids))
        or any(model.model.tokenize(token)[1:] for token in tokens)
    ):
        return None
    ranks = byte_ranks | {token_bytes[token_id]: token_id for token_id in merged_ids}
    return tiktoken.Encoding(
        "byte-level", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def load_sentencepiece(path: str | None = None) -> Encoder:
    """Load a SentencePiece model that prepends a space to each text, by default from ``$TOKENIZER_DIR``."""
    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    token_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(piece_id)
            else piece.replace(_SPACE_MARK, " ").encode()
        )
        for piece_id, piece in enumerate(
            map(model.id_to_piece, range(model.get_piece_size()))
        )
    ]

    def encode(texts: list[str]) -> list[list[int]]:
        return model.encode([text[1:] for text in texts], num_threads=1)

    return Encoder(
        encode,
        pa.array(token_bytes, pa.large_binary()),
        not any(map(_WORD_END.search, token_bytes)),
    )


class TextEncoder:
    """Encodes texts with multiple tokenizers, caching up to ``memory_bytes`` of words so most are encoded once."""

    def __init__(self, encoders: Sequence[Encoder], memory_bytes: int = _CACHE_BYTES):
        self._encoders = encoders
        self._memory_bytes = memory_bytes
        self._known = self._entries(pa.array([], pa.large_binary()))

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        """Prepend a space to each text and return one array of packed token ids per tokenizer.

        A text gets no ids from any tokenizer if it is null or empty, or if any of them fails to round-trip it.
        """
        words, offsets = _words(
            texts, all(encoder.by_word for encoder in self._encoders)
        )
        dict_encoded = words.dictionary_encode()
        cache_indices = lookup_word_ids(
            dict_encoded.dictionary, self._known["word"]
        ).copy()
        cache_misses = np.flatnonzero(cache_indices == len(self._known))
        cache_indices[cache_misses] += np.arange(len(cache_misses))
        entries = pa.concat_batches(
            [self._known, self._entries(dict_encoded.dictionary.take(cache_misses))]
        )
        if entries.nbytes <= self._memory_bytes:
            self._known = entries
        word_ids, word_counts = cache_indices[dict_encoded.indices.to_numpy()], np.diff(
            offsets
        )
        is_lossless = (
            run_sums(
                entries["spelled"].to_numpy(zero_copy_only=False)[word_ids], offsets
            )
            == word_counts
        )
        word_ids, offsets = word_ids[
            np.repeat(is_lossless, word_counts)
        ], lengths_to_offsets(word_counts * is_lossless)
        return [
            _concat_parts(packed_ids.take(word_ids), offsets)
            for packed_ids in entries.columns[2:]
        ]

    def _entries(self, words: pa.Array) -> pa.RecordBatch:
        packed_ids, is_lossless = zip(
            *(_encode_words(words, encoder) for encoder in self._encoders)
        )
        names = ["word", "spelled", *map(str, range(len(packed_ids)))]
        return pa.record_batch([words, np.all(is_lossless, axis=0), *packed_ids], names)


def _words(texts: pa.Array, by_word: bool) -> tuple[pa.Array, np.ndarray]:
    """Split texts into space-prefixed parts that encode independently. Return the parts and per-text offsets."""
    data, offsets = bytes_and_offsets(texts)
    non_empty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][non_empty], _SPACE)
    offsets = offsets + lengths_to_offsets(non_empty)
    is_boundary = np.zeros(len(data) + 1, bool)
    if by_word:
        is_boundary[1:-1] = (
            (data[1:] == _SPACE) & (data[:-1] > _SPACE) & (data[:-1] < 0x7F)
        )
        # Keep a trailing space with the preceding word: on its own it would be encoded as an empty text.
        is_boundary[offsets[1:] - 1] = False
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    return binary_array(data, starts), np.searchsorted(starts, offsets)


def _encode_words(words: pa.Array, encoder: Encoder) -> tuple[pa.Array, np.ndarray]:
    """Return each word's packed token ids and whether they decode back to the word."""
    list_type = pa.list_(pa.from_numpy_dtype(id_type(len(encoder.spellings))))
    chunks = [
        pa.array(
            encoder.encode(
                [word.decode(errors="replace") for word in words[batch].to_pylist()]
            ),
            list_type,
        )
        for batch in iter_slices(words, _BYTES_PER_CALL)
    ]
    id_lists = pa.chunked_array(chunks, list_type).combine_chunks()
    ids = id_lists.flatten().to_numpy()
    offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
    decoded = _concat_parts(encoder.spellings.take(ids), offsets)
    return binary_array(ids, offsets), pc.equal(decoded, words).to_numpy(
        zero_copy_only=False
    )


def _concat_parts(parts: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    data, offsets = bytes_and_offsets(parts)
    return binary_array(data, offsets[group_offsets])
