"""Detect periodic runs (tandem repeats) in text, such as those from generation loops and broken pages.

A run with period q contains at least q consecutive words that equal the words q positions later. Short
periods are found by comparing the text with itself at each lag. Longer ones are found one scale at a
time, for periods from P up to 2P: any P words contain a full window of word n-grams whose minimum hash,
the minimizer, recurs one period later. Pairs of equal minimizers at that distance are therefore the
only seeds needed, and each is extended in both directions. No run is missed, and a text of n words
takes about n log n steps, however repetitive it is. Spans are compared by 64-bit hashes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.llm.arrays import (
    binary_array,
    bytes_and_offsets,
    list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_sums,
)
from moodwire.llm.tasks import with_arrow_columns
from moodwire.llm.words import WHITE_SPACE, Words, tokenize

MIN_RUN_WORDS = 12

# Periods below this power of two are too short for a window of n-grams and are scanned directly.
_FIRST_SCALE = 8
_GRAM_STEP = np.uint64(0x9E3779B97F4A7C15)
# Each word needs one hash per scale, so keep slices small enough to fit in the CPU cache.
_SLICE_BYTES = 1 << 19


def with_periodic_runs(
    docs: DataFrame, text: str = "text", min_words: int = MIN_RUN_WORDS
) -> DataFrame:
    """Add the periodic ``runs`` of each full text, and a ``collapsed`` text with each run reduced to one period.

    Words are split on ASCII whitespace and compared exactly. Each run is maximal and is reported with
    its smallest ``period``, its ``length`` (at least two periods and ``min_words``) and its ``start``
    (a zero-based word index). Runs are sorted by start, then period, and may overlap or be nested.
    ``collapsed`` drops every word that is inside a run but past its first period, and joins the
    remaining words with single spaces.

    Null or blank text has no runs and collapses to the empty string. Rows are processed independently,
    including duplicates. Existing columns with either output name are replaced; others pass through.
    """

    def detect_and_collapse_runs(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        words = tokenize(texts)
        text_indices, starts, lengths, periods = find_runs(
            words.ids, words.offsets, min_words
        )
        runs = pa.StructArray.from_arrays(
            [starts, lengths, periods], ["start", "length", "period"]
        )
        flat_starts = words.offsets[text_indices] + starts
        return (
            list_array(
                runs,
                lengths_to_offsets(np.bincount(text_indices, minlength=len(texts))),
            ),
            _drop_word_ranges(words, flat_starts + periods, flat_starts + lengths),
        )

    schema = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed binary"
    runs_df = with_arrow_columns(
        docs,
        [F.col(text).cast("binary")],
        detect_and_collapse_runs,
        schema,
        _SLICE_BYTES,
    )
    return runs_df.withColumn("collapsed", F.col("collapsed").cast("string"))


def with_loops_cut(
    docs: DataFrame, text: str = "text", min_words: int = MIN_RUN_WORDS
) -> DataFrame:
    """Add ``trimmed``, a whitespace-preserving version of ``collapsed``, and ``cuts``, the removed spans.

    Each dropped word is removed along with its leading whitespace, so text without runs is unchanged,
    and lines, tables and code around a loop keep their formatting. Each cut is a maximal removed span
    from ``start`` (inclusive) to ``stop`` (exclusive), as zero-based character offsets into the input.

    Null and blank texts are returned unchanged, with no cuts. Rows are processed independently,
    including duplicates. Existing columns with either output name are replaced; others pass through.
    """

    def trim_repeats(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        words, (data, byte_offsets) = tokenize(texts), bytes_and_offsets(texts)
        text_indices, starts, lengths, periods = find_runs(
            words.ids, words.offsets, min_words
        )
        flat_starts = words.offsets[text_indices] + starts
        ends = _word_ends(words, data)
        keep_mask = _uncovered_mask(
            ends[flat_starts + periods - 1], ends[flat_starts + lengths - 1], len(data)
        )
        # The first word of a text is always kept, so cuts from different texts are never adjacent.
        edges = np.flatnonzero(np.diff(keep_mask, prepend=True, append=True)).reshape(
            -1, 2
        )
        cut_text_indices = np.searchsorted(byte_offsets, edges[:, 0], "right") - 1
        char_offsets = lengths_to_offsets((data & 0xC0) != 0x80)
        spans = [
            char_offsets[edge] - char_offsets[byte_offsets[cut_text_indices]]
            for edge in edges.T
        ]
        cuts = list_array(
            pa.StructArray.from_arrays(spans, ["start", "stop"]),
            np.searchsorted(edges[:, 0], byte_offsets),
        )
        return cuts, pc.if_else(
            texts.is_valid(),
            binary_array(
                data[keep_mask], lengths_to_offsets(run_sums(keep_mask, byte_offsets))
            ),
            None,
        )

    schema = "cuts array<struct<start: bigint, stop: bigint>>, trimmed binary"
    trimmed_df = with_arrow_columns(
        docs, [F.col(text).cast("binary")], trim_repeats, schema, _SLICE_BYTES
    )
    return trimmed_df.withColumn("trimmed", F.col("trimmed").cast("string"))


def find_runs(
    symbols: np.ndarray, offsets: np.ndarray, min_length: int
) -> tuple[np.ndarray, ...]:
    """Find runs in sequences of non-negative symbols and return (sequence indices, starts, lengths, periods)."""
    counts = np.diff(offsets)
    # Sort sequences longest first so that each scale only needs a prefix of the flattened array.
    order = np.argsort(-counts, kind="stable")
    flat_offsets = lengths_to_offsets(counts[order] + 1)
    # A unique sentinel after each sequence prevents matches from crossing sequence boundaries.
    flat_symbols = -1 - np.arange(flat_offsets[-1])
    flat_symbols[concat_ranges(flat_offsets[:-1], counts[order])] = symbols[
        concat_ranges(offsets[order], counts[order])
    ]
    levels = range(int(counts.max(initial=0)).bit_length())
    prefix_lengths = [
        int(flat_offsets[np.count_nonzero(counts >> level)]) for level in levels
    ]

    matches = [
        *_scan_lags(flat_symbols, min_length),
        *_extend_seeds(flat_symbols, prefix_lengths),
    ]
    starts, stops, periods = map(np.concatenate, zip(*matches))
    lengths = stops - starts + periods
    selected = np.flatnonzero(lengths >= np.maximum(min_length, 2 * periods))
    # Deduplicate by extent, since a run also matches itself at multiples of its period.
    selected = selected[
        np.lexsort((periods[selected], lengths[selected], starts[selected]))
    ]
    selected = selected[
        (np.diff(starts[selected], prepend=-1) != 0)
        | (np.diff(lengths[selected], prepend=-1) != 0)
    ]
    seq_ranks = np.searchsorted(flat_offsets, starts[selected], "right") - 1
    seq_ids = order[seq_ranks]
    starts = starts[selected] - flat_offsets[seq_ranks]
    lengths = lengths[selected]
    periods = periods[selected]
    output_order = np.lexsort((periods, starts, seq_ids))
    return (
        seq_ids[output_order],
        starts[output_order],
        lengths[output_order],
        periods[output_order],
    )


def _scan_lags(
    flat_symbols: np.ndarray, min_length: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the starts, stops and lags of maximal spans that repeat at a lag below ``_FIRST_SCALE``."""
    for lag in range(1, _FIRST_SCALE):
        edges = np.flatnonzero(
            np.diff(
                flat_symbols[:-lag] == flat_symbols[lag:], prepend=False, append=False
            )
        )
        starts, stops = edges[::2], edges[1::2]
        long_enough = stops - starts + lag >= min_length
        yield starts[long_enough], stops[long_enough], np.full(
            np.count_nonzero(long_enough), lag
        )


def _extend_seeds(
    flat_symbols: np.ndarray, prefix_lengths: list[int]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the starts, stops and lags of matches at longer lags by extending minimizer seeds.

    The first ``prefix_lengths[k]`` positions hold the sequences with at least 2**k symbols.
    """
    ngram_hashes = [mix64(flat_symbols.view(np.uint64) + _GRAM_STEP)]
    for level, prefix_length in enumerate(prefix_lengths[1:]):
        prev_hashes = ngram_hashes[-1][:prefix_length]
        ngram_hashes.append(
            mix64(prev_hashes[: -(1 << level)] * _GRAM_STEP + prev_hashes[1 << level :])
        )
    for level in range(_FIRST_SCALE.bit_length() - 1, len(prefix_lengths) - 1):
        left_pos, right_pos = _minimizer_pairs(
            ngram_hashes[level - 1][: prefix_lengths[level + 1]], scale=1 << level
        )
        if len(left_pos):
            n_before, n_after = (
                _match_lengths(ngram_hashes, left_pos, right_pos, direction)
                for direction in (-1, 1)
            )
            yield left_pos - n_before, left_pos + n_after, right_pos - left_pos


def _minimizer_pairs(hashes: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Return position pairs of equal minimizers whose distance is in ``[scale, 2 * scale)``.

    The n-gram length and window size are both ``scale // 2``, so a window spans fewer than ``scale`` symbols.
    """
    ngram_size = scale // 2
    positions = _minimizers(hashes, ngram_size)
    # Keys pack and sort by (hash, position), so the distance between equal minimizers is their key difference.
    position_bits = (len(hashes) + 2 * scale).bit_length()
    keys = np.sort(
        (hashes[positions] >> np.uint64(position_bits + 2)).view(np.int64)
        << position_bits
        | positions
    )
    in_range = np.diff(keys) < 2 * scale
    keys = keys[np.append(in_range, False) | np.append(False, in_range)]
    if not len(keys):
        return keys, keys

    # Within a run with a shorter period, a minimizer recurs at a fixed stride. A pair of such
    # repeats extends to the same span as the preceding pair, so it can be skipped.
    gaps = np.diff(keys, prepend=keys[0] - 2 * scale)
    group_starts = np.flatnonzero(gaps >= 2 * scale)
    strides = np.repeat(
        np.minimum.reduceat(gaps, group_starts), np.diff(group_starts, append=len(keys))
    )
    is_repeat = (gaps == strides) & (gaps <= ngram_size)
    anchors = keys[~is_repeat]
    repeats = keys[is_repeat]
    left_anchors, right_matches = _range_join(anchors, keys, scale, 2 * scale)
    right_anchors, left_matches = _range_join(
        anchors, repeats, 1 - 2 * scale, 1 - scale
    )
    mask = (1 << position_bits) - 1
    return (
        np.append(left_anchors, left_matches) & mask,
        np.append(right_matches, right_anchors) & mask,
    )


def _minimizers(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the positions of each window's minimum hash, including ties. ``window`` must be a power of two."""
    ranks = hashes.astype(np.uint32)
    minima = _sliding_reduce(np.minimum, ranks, window)
    return np.flatnonzero(
        _sliding_reduce(np.maximum, np.pad(minima, window - 1), window) == ranks
    )


def _sliding_reduce(reducer: np.ufunc, values: np.ndarray, window: int) -> np.ndarray:
    for level in range(window.bit_length() - 1):
        values = reducer(values[: -(1 << level)], values[1 << level :])
    return values


def _range_join(
    keys: np.ndarray, right_keys: np.ndarray, lower: int, upper: int
) -> tuple[np.ndarray, np.ndarray]:
    """Join each key to the ``right_keys`` in ``[key + lower, key + upper)``. ``right_keys`` must be sorted."""
    starts = np.searchsorted(right_keys, keys + lower)
    counts = np.searchsorted(right_keys, keys + upper) - starts
    return np.repeat(keys, counts), right_keys[concat_ranges(starts, counts)]


def _match_lengths(
    ngram_hashes: list[np.ndarray],
    left_pos: np.ndarray,
    right_pos: np.ndarray,
    direction: int,
) -> np.ndarray:
    """Count matching symbols starting at (1) or preceding (-1) each position pair, trying long n-grams first."""
    matched = np.zeros(len(left_pos), np.int64)
    for level, hashes in reversed(list(enumerate(ngram_hashes))):
        shift = matched if direction > 0 else -matched - (1 << level)
        left, right = left_pos + shift, right_pos + shift
        equal = hashes.take(left, mode="clip") == hashes.take(right, mode="clip")
        matched += (equal & (left >= 0) & (right < len(hashes))) << level
    return matched


def _uncovered_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true at positions outside all the given ranges."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(stops, minlength=size + 1)
        )[:-1]
        == 0
    )


def _word_ends(words: Words, data: np.ndarray) -> np.ndarray:
    """Return the exclusive end offset of each word in the source bytes."""
    non_space_positions = np.flatnonzero(~np.isin(data, list(WHITE_SPACE)))
    return (
        non_space_positions[
            np.cumsum(pc.binary_length(words.vocabulary).to_numpy()[words.ids]) - 1
        ]
        + 1
    )


def _drop_word_ranges(words: Words, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """Drop the words in the given ranges and join each text's remaining words with spaces."""
    keep_mask = _uncovered_mask(starts, stops, len(words.ids))
    word_lists = list_array(
        words.vocabulary.take(words.ids[keep_mask]),
        lengths_to_offsets(run_sums(keep_mask, words.offsets)),
    )
    return pc.binary_join(word_lists, pa.scalar(b" ", words.vocabulary.type))
