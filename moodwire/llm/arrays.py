"""Ragged arrays for use inside tasks: flat values, cut into runs by offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

_STEP = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Texts up to this long are hashed together, eight bytes at a time. Longer ones go one by one.
_SHORT_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values with the SplitMix64 finaliser."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive values, by the position of the first."""
    count = max(len(values) - size + 1, 0)
    hashes = np.full(count, size, np.uint64)
    for shift in range(size):
        hashes *= _STEP
        hashes += values[shift : shift + count]
    return mix64(hashes)


def text_hashes(texts: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string or binary, made for many short ones."""
    data, offsets = bytes_and_offsets(texts)
    starts, lengths = offsets[:-1], np.diff(offsets)
    blocks = np.ndarray(
        len(data) + 1, np.uint64, np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    hashes = mix64(
        (lengths.view(np.uint64) * _STEP)
        ^ (blocks[starts] & _PREFIX_MASKS.take(lengths, mode="clip"))
    )
    longer = np.flatnonzero(lengths > 8)
    for shift in range(8, _SHORT_BYTES, 8):
        left = lengths[longer] - shift
        block = blocks[starts[longer] + shift] & _PREFIX_MASKS.take(left, mode="clip")
        hashes[longer] = mix64(hashes[longer] ^ block)
        longer = longer[left > 8]
    hashes[longer] = [
        xxh3_64_intdigest(data[offsets[text] : offsets[text + 1]]) for text in longer
    ]
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """The number of the run that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions in all the given ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each run, in 64 bits; 0 for an empty one."""
    kind = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros(len(offsets) - 1, kind)
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(values, offsets[filled], dtype=kind)
    return sums


def count_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and how often each occurs."""
    return np.unique(keys, return_counts=True)


def sum_by_key(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the total weight of each."""
    distinct, places = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(places, weights, len(distinct))


def batches_by_size(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut a sequence into slices within the budget. A larger item is a slice by itself."""
    totals, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(totals, totals[start] + budget, "right")) - 1, start + 1
        )
        yield slice(start, stop)
        start = stop


def bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of strings or binaries. A null is an empty run."""
    binaries = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binaries.buffers()
    offsets = np.frombuffer(offsets, np.int64)[binaries.offset :][: len(binaries) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(
    values: np.ndarray | bytes, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """One binary per run, holding the raw bytes of its values."""
    width = values.itemsize if isinstance(values, np.ndarray) else 1
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * width),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(
    values: np.ndarray, offsets: np.ndarray, nulls: np.ndarray | None = None
) -> pa.ListArray:
    mask = None if nulls is None else pa.array(nulls)
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values, mask=mask)
