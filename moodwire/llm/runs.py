"""Multi-pattern matching of integer sequences over a batch of texts."""

from collections.abc import Iterable, Iterator, Sequence
from typing import Any

import numpy as np

_OPENING = 12
_FILTER_BITS = 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class RunFinder:
    """Matcher for labelled, non-empty patterns. Finds candidates by prefix hash, then verifies them exactly."""

    def __init__(self, patterns: Iterable[tuple[Sequence[int], Any]], kind: type):
        self.kind, self.labels = kind, {}
        for pattern, label in patterns:
            self.labels.setdefault(np.asarray(pattern, kind).tobytes(), []).append(
                label
            )
        itemsize = np.dtype(kind).itemsize
        self.width = min(
            [_OPENING, *(len(pattern) // itemsize for pattern in self.labels)]
        )
        prefixes = np.frombuffer(
            b"".join(pattern[: self.width * itemsize] for pattern in self.labels), kind
        )
        hashes = self._hashes(prefixes)[:: self.width]
        self.lengths: dict[int, set[int]] = {}
        for prefix_hash, pattern in zip(hashes.tolist(), self.labels):
            self.lengths.setdefault(prefix_hash, set()).add(len(pattern) // itemsize)
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[hashes >> (64 - _FILTER_BITS)] = True

    def find(
        self, values: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, Any]]:
        """Yield (text index, start within the text, label) for every match. Matches never cross text boundaries."""
        values = values.astype(self.kind, copy=False)
        hashes = self._hashes(values)
        candidates = np.flatnonzero(self.filter[hashes >> (64 - _FILTER_BITS)])
        text_indices = np.searchsorted(offsets, candidates, "right") - 1
        bounds = offsets.tolist()
        for pos, prefix_hash, text_idx in zip(
            candidates.tolist(), hashes[candidates].tolist(), text_indices.tolist()
        ):
            for length in self.lengths.get(prefix_hash, ()):
                if pos + length <= bounds[text_idx + 1]:
                    for label in self.labels.get(
                        values[pos : pos + length].tobytes(), ()
                    ):
                        yield text_idx, pos - bounds[text_idx], label

    def _hashes(self, values: np.ndarray) -> np.ndarray:
        values_u64 = values.astype(np.uint64)
        hashes = np.zeros(max(len(values) - self.width + 1, 0), np.uint64)
        for shift in range(self.width):
            hashes += values_u64[shift : shift + len(hashes)]
            hashes *= _MULTIPLIER
        return hashes
