"""SentencePiece encoding with seeded BPE-dropout (Provilkov et al., ACL 2020), and decoding.

Text is first split into characters. A merge queue holds every adjacent pair that forms a vocabulary
piece, ordered by highest score, then leftmost position. A candidate is skipped if a hash of the seed,
the row key, its position and its piece falls below the dropout rate. The ids for a given seed are
therefore deterministic across clusters and retries, and a different seed gives a different segmentation.

Text is not normalised and out-of-vocabulary characters use byte fallback, so decoding returns the
exact input bytes. This includes a literal U+2581, which plain SentencePiece would lose.
"""

import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.llm.arrays import (
    binary_array,
    bytes_and_offsets,
    list_array,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from moodwire.llm.tasks import with_arrow_columns

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
_NO_CANDIDATE = np.iinfo(np.int64).max
# A candidate's priority packs its piece rank into the high bits and its position into the low bits.
_POSITION_BITS = 32
_POSITION = (1 << _POSITION_BITS) - 1
# Segments up to this length are processed together in vectorised steps. Longer ones each use a heap.
_SHORT_SEGMENT = 48
_SLICE_BYTES = 1 << 18
# The merge queue needs over 100 bytes per character, so long texts are processed one window at a time.
_WINDOW = 1 << 19
# The dropout hash input packs a candidate's position above its piece id.
_PIECE_BITS = np.uint64(24)


@dataclass(frozen=True)
class PieceVocabulary:
    """An array-backed BPE vocabulary. The id ``size`` is reserved for out-of-vocabulary characters."""

    spellings: pa.Array
    lengths: np.ndarray
    ranks: np.ndarray
    characters: dict[int, int]
    byte_pieces: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    neighbours: pd.Index
    leading_space: bool

    @property
    def size(self) -> int:
        return len(self.spellings)

    def pair_keys(self, left, right):
        return left * (self.size + 1) + right

    def symbols_of(self, code_points: np.ndarray) -> np.ndarray:
        """Map each code point to its piece id."""
        lookup = np.full(int(code_points.max(initial=0)) + 1, self.size)
        known = [
            code_point for code_point in self.characters if code_point < len(lookup)
        ]
        lookup[known] = [self.characters[code_point] for code_point in known]
        return lookup[code_points]

    def apart(self, symbols: np.ndarray) -> np.ndarray:
        """Return a mask of the adjacent character pairs that do not occur in any piece."""
        return (
            self.neighbours.get_indexer(self.pair_keys(symbols[:-1], symbols[1:])) < 0
        )


def load_vocabulary(path: str | None = None) -> PieceVocabulary:
    """Load a SentencePiece BPE model with byte fallback, by default from ``$TOKENIZER_DIR``."""
    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    size = model.get_piece_size()
    spellings, ids, byte_pieces = [b""] * size, {}, {}
    for piece in range(size):
        name = model.id_to_piece(piece)
        if model.is_byte(piece):
            byte_pieces[int(name[3:5], 16)] = piece
            spellings[piece] = bytes.fromhex(name[3:5])
        elif not (
            model.is_control(piece) or model.is_unknown(piece) or model.is_unused(piece)
        ):
            ids[name.replace(_SPACE_MARK, " ")] = piece
            spellings[piece] = name.replace(_SPACE_MARK, " ").encode()
    if len(byte_pieces) < 256:
        raise ValueError(
            "the model has no byte fallback, so it can't encode every text losslessly"
        )
    merges = {
        ids[text[:split]] * (size + 1) + ids[text[split:]]: piece
        for text, piece in ids.items()
        for split in range(1, len(text))
        if text[:split] in ids and text[split:] in ids
    }
    char_pairs = {
        ids[a] * (size + 1) + ids[b]
        for text in ids
        for a, b in zip(text, text[1:])
        if a in ids and b in ids
    }
    lengths = np.ones(size + 1, np.int64)
    lengths[list(ids.values())] = [len(text) for text in ids]
    return PieceVocabulary(
        spellings=pa.array(spellings, pa.large_binary()),
        lengths=lengths,
        ranks=np.unique(
            [-model.get_score(piece) for piece in range(size)], return_inverse=True
        )[1],
        characters={ord(text): piece for text, piece in ids.items() if len(text) == 1},
        byte_pieces=np.array([byte_pieces[byte] for byte in range(256)], np.int32),
        pairs=pd.Index(list(merges), dtype=np.int64),
        merged=np.array(list(merges.values()), np.int64),
        neighbours=pd.Index(sorted(char_pairs), dtype=np.int64),
        leading_space=model.encode("a", out_type=str)[0].startswith(_SPACE_MARK),
    )


def with_piece_ids(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    dropout: float = 0.1,
    seed: int = 0,
    key: str = "doc_id",
) -> DataFrame:
    """Encode each full ``text`` and add ``piece_ids``, ``n_pieces`` and ``round_trip`` columns.

    ``round_trip`` is true if decoding the ids reproduces the text. With ``dropout`` 0 the ids
    match SentencePiece's output. Rows with the same ``key`` (null-safe) and text get the same
    ids. Empty text has no ids; null text has null ids, 0 pieces and a true ``round_trip``.
    Existing columns with the output names are replaced.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1")

    def encode_batch(texts: pa.Array, keys: pa.Array) -> tuple[pa.Array, ...]:
        ids = encode(vocabulary, texts, keys.to_numpy().view(np.uint64), dropout)
        round_trip = pc.equal(
            decode(vocabulary, ids), texts.cast(pa.large_binary())
        ).fill_null(True)
        return ids, pc.list_value_length(ids).fill_null(0), round_trip

    inputs = [F.col("text").cast("binary"), F.xxhash64(F.lit(seed).cast("long"), key)]
    return with_arrow_columns(
        docs,
        inputs,
        encode_batch,
        "piece_ids array<int>, n_pieces bigint, round_trip boolean",
        _SLICE_BYTES,
    )


def with_decoded_text(
    df: DataFrame, vocabulary: PieceVocabulary, output_col: str = "text"
) -> DataFrame:
    """Decode ``piece_ids`` into the column ``output_col``.

    A null list decodes to null. Control pieces, null entries and out-of-vocabulary ids are skipped.
    """
    decoded_df = with_arrow_columns(
        df,
        [F.col("piece_ids")],
        lambda ids: [decode(vocabulary, ids)],
        f"`{output_col}` binary",
    )
    return decoded_df.withColumn(output_col, F.col(f"`{output_col}`").cast("string"))


def encode(
    vocabulary: PieceVocabulary,
    texts: pa.Array,
    keys: np.ndarray,
    dropout: float,
    window: int = _WINDOW,
) -> pa.ListArray:
    """Encode binary texts as piece ids, with one 64-bit dropout key per text. ``window`` does not affect the ids."""
    prefix = " " * vocabulary.leading_space
    prefixed_texts = [
        prefix + text.decode(errors="surrogateescape") if text else ""
        for text in texts.to_pylist()
    ]
    code_points = np.frombuffer(
        "".join(prefixed_texts).encode("utf-32-le", "surrogatepass"), np.uint32
    )
    offsets = lengths_to_offsets(
        np.array([len(text) for text in prefixed_texts], np.int64)
    )
    chunks = []
    counts = np.zeros(len(texts), np.int64)
    for start, stop in _windows(vocabulary, code_points, window):
        local_offsets = np.clip(offsets, start, stop) - start
        n_consumed = np.maximum(start - offsets[:-1], 0).astype(np.uint64)
        symbols = _MergeQueue(
            vocabulary,
            code_points[start:stop],
            local_offsets,
            keys + (n_consumed << _PIECE_BITS),
            dropout,
        ).run()
        ids, id_offsets = _apply_byte_fallback(
            vocabulary, symbols, code_points[start:stop], local_offsets
        )
        chunks.append(ids)
        counts += np.diff(id_offsets)
    return list_array(
        np.concatenate(chunks),
        lengths_to_offsets(counts),
        texts.is_null().to_numpy(zero_copy_only=False),
    )


def decode(vocabulary: PieceVocabulary, piece_ids: pa.ListArray) -> pa.Array:
    """Decode each list of piece ids to bytes."""
    ids = piece_ids.flatten().fill_null(-1).to_numpy()
    unknown = (ids < 0) | (ids >= vocabulary.size)
    data, byte_offsets = bytes_and_offsets(
        vocabulary.spellings.take(pa.array(ids, mask=unknown))
    )
    texts = binary_array(
        data,
        byte_offsets[
            lengths_to_offsets(pc.list_value_length(piece_ids).fill_null(0).to_numpy())
        ],
    )
    if vocabulary.leading_space:
        texts = pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
        )
    return pc.if_else(piece_ids.is_null(), None, texts)


def _windows(
    vocabulary: PieceVocabulary, code_points: np.ndarray, size: int
) -> Iterator[tuple[int, int]]:
    """Yield (start, stop) windows of about ``size`` characters, split only at boundaries no piece can span."""
    start = 0
    for target in range(size, len(code_points), size):
        boundaries = np.flatnonzero(
            vocabulary.apart(
                vocabulary.symbols_of(code_points[target - 1 : target + size])
            )
        )
        if len(boundaries):
            stop = target + int(boundaries[0])
            yield start, stop
            start = stop
    yield start, len(code_points)


class _MergeQueue:
    """A priority queue of BPE merge candidates for a batch of texts.

    Texts are split into segments wherever an adjacent character pair occurs in no piece, mostly
    between words. Segments are independent, so each step pops the best candidate from every
    segment. Each symbol is stored at the position of its first character.
    """

    def __init__(
        self,
        vocabulary: PieceVocabulary,
        code_points: np.ndarray,
        offsets: np.ndarray,
        keys: np.ndarray,
        dropout: float,
    ):
        self.vocabulary = vocabulary
        self.skip_below = np.uint64(round(dropout * 2**32))
        self.symbols = vocabulary.symbols_of(code_points)
        self.previous = np.arange(-1, len(code_points))
        text_indices = parent_indices(offsets)
        self.salts = keys[text_indices] + (
            (self.previous[1:] - offsets[text_indices]).astype(np.uint64) << _PIECE_BITS
        )
        self.begins = np.ones(len(code_points) + 1, bool)
        self.begins[1:-1] = vocabulary.apart(self.symbols)
        self.begins[offsets] = True
        self.priorities = np.full(len(code_points) + 1, _NO_CANDIDATE)
        self.results = np.zeros(len(code_points), np.int64)

    def run(self) -> np.ndarray:
        """Apply the merges and return each piece id at its start position, with -1 elsewhere."""
        interior = np.flatnonzero(~self.begins)
        self._propose(interior - 1, interior)
        bounds = np.flatnonzero(self.begins)
        segments = np.column_stack([bounds[:-1], bounds[1:]])
        lengths = np.diff(bounds)
        for start, stop in segments[lengths > _SHORT_SEGMENT].tolist():
            self._run_long(start, stop)
        segments = segments[(lengths > 1) & (lengths <= _SHORT_SEGMENT)]
        while len(segments):
            best = np.minimum.reduceat(self.priorities, segments.ravel())[::2]
            pending = np.flatnonzero(best != _NO_CANDIDATE)
            segments = segments.take(pending, axis=0)
            self._merge(best[pending] & _POSITION)
        return self.symbols

    def _skipped(self, positions: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        return (
            mix64(self.salts[positions] + pieces.view(np.uint64)) >> np.uint64(32)
            < self.skip_below
        )

    def _propose(self, left: np.ndarray, right: np.ndarray) -> None:
        """Enqueue adjacent pairs that form a vocabulary piece and are not skipped by dropout."""
        vocabulary = self.vocabulary
        self.priorities[left] = _NO_CANDIDATE
        pair_indices = vocabulary.pairs.get_indexer(
            vocabulary.pair_keys(self.symbols[left], self.symbols[right])
        )
        mergeable = np.flatnonzero(pair_indices >= 0)
        left = left[mergeable]
        pieces = vocabulary.merged[pair_indices[mergeable]]
        priorities = vocabulary.ranks[pieces] << _POSITION_BITS | left
        priorities[self._skipped(left, pieces)] = _NO_CANDIDATE
        self.priorities[left], self.results[left] = priorities, pieces

    def _merge(self, left: np.ndarray) -> None:
        lengths = self.vocabulary.lengths
        pieces = self.results[left]
        right = left + lengths[self.symbols[left]]
        next_pos = left + lengths[pieces]
        self.symbols[left], self.symbols[right] = pieces, -1
        self.priorities[left] = self.priorities[right] = _NO_CANDIDATE
        self.previous[next_pos] = left
        boundaries = np.concatenate([left, next_pos])
        boundaries = boundaries[~self.begins[boundaries]]
        self._propose(self.previous[boundaries], boundaries)

    def _run_long(self, start: int, stop: int) -> None:
        """Merge one long segment using a heap, since vectorised steps would take quadratic time."""
        vocabulary = self.vocabulary
        symbols = self.symbols
        previous = self.previous
        lengths = vocabulary.lengths
        pending = start + np.flatnonzero(self.priorities[start:stop] != _NO_CANDIDATE)
        heap = sorted(
            zip(self.priorities[pending].tolist(), self.results[pending].tolist())
        )
        self.priorities[start:stop] = _NO_CANDIDATE
        while heap:
            priority, piece = heapq.heappop(heap)
            left = priority & _POSITION
            right, next_pos = left + lengths[symbols[left]], left + lengths[piece]
            is_valid = (
                symbols[left] >= 0
                and right < next_pos == right + lengths[symbols[right]]
            )
            if not is_valid or self._skipped(np.array([left]), np.array([piece]))[0]:
                continue
            symbols[left], symbols[right], previous[next_pos] = piece, -1, left
            for boundary in (pos for pos in (left, next_pos) if start < pos < stop):
                if (
                    key := vocabulary.pair_keys(
                        symbols[previous[boundary]], symbols[boundary]
                    )
                ) in vocabulary.pairs:
                    merged = int(vocabulary.merged[vocabulary.pairs.get_loc(key)])
                    heapq.heappush(
                        heap,
                        (
                            int(
                                vocabulary.ranks[merged] << _POSITION_BITS
                                | previous[boundary]
                            ),
                            merged,
                        ),
                    )


def _apply_byte_fallback(
    vocabulary: PieceVocabulary,
    symbols: np.ndarray,
    code_points: np.ndarray,
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Replace out-of-vocabulary characters with byte pieces and return the ids and per-text offsets."""
    positions = np.flatnonzero(symbols >= 0)
    pieces = symbols[positions]
    unknown = np.flatnonzero(pieces == vocabulary.size)
    distinct, inverse = np.unique(code_points[positions[unknown]], return_inverse=True)
    encoded_chars = pa.array(
        [chr(code_point).encode(errors="surrogateescape") for code_point in distinct],
        pa.binary(),
    )
    data, byte_offsets = bytes_and_offsets(encoded_chars.take(inverse))
    id_counts = np.ones(len(pieces), np.int64)
    id_counts[unknown] = np.diff(byte_offsets)
    ids = np.repeat(pieces.astype(np.int32), id_counts)
    starts = lengths_to_offsets(id_counts)
    ids[concat_ranges(starts[unknown], id_counts[unknown])] = vocabulary.byte_pieces[
        data
    ]
    return ids, starts[np.searchsorted(positions, offsets)]
