"""Scaled forward-backward algorithm for a hidden Markov model over symbol sequences.

The recursions (Rabiner, Proc. IEEE 1989) are vectorised across sequences, one position per step.
Very long sequences are split into segments so that they also benefit from batching. Each segment's
boundary state probabilities are computed by chaining one transfer matrix per segment, so they account
for all preceding and following symbols. Likelihoods and expected counts stay exact for the whole sequence.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from moodwire.llm.arrays import (
    batches_by_size,
    lengths_to_offsets,
    concat_ranges,
    run_sums,
)

# Number of symbols per batch, which bounds the state vectors held in memory.
_GROUP_SYMBOLS = 1 << 20
# Transfer matrices need an extra pass, which is only worthwhile for sequences longer than this.
_SEGMENT_SYMBOLS = 1 << 15


class _Segments(NamedTuple):
    """Segment boundaries: ``offsets`` into the symbols, and each sequence's first segment index in ``firsts``.

    Each column of ``priors`` is a segment's initial state distribution, given the preceding symbols.
    Each column of ``futures`` is proportional to the probability of the following symbols, given the next state.
    """

    offsets: np.ndarray
    firsts: np.ndarray
    priors: np.ndarray
    futures: np.ndarray


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM defined by its initial state, transition and emission probabilities."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @property
    def count_shape(self) -> tuple[int, int]:
        """Shape of the expected counts: one column per state, with emission, transition and initial state rows."""
        n_states, n_symbols = self.emissions.shape
        return n_symbols + n_states + 1, n_states

    def log10_likelihoods(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        segment_size: int = _SEGMENT_SYMBOLS,
    ) -> np.ndarray:
        """Return the log10 likelihood of each sequence, marginalised over all state paths."""
        segments = self._segments(symbols, offsets, segment_size)
        lengths = np.diff(segments.offsets)
        scores = np.zeros(len(lengths))
        for segment_ids, positions, packed, step_offsets in _packed_groups(
            symbols, segments.offsets
        ):
            scales = self._forward(
                self.emissions.take(packed, axis=1),
                step_offsets,
                segments.priors[:, segment_ids],
            )
            scores[segment_ids] = run_sums(
                np.log10(scales)[positions], lengths_to_offsets(lengths[segment_ids])
            )
        return run_sums(scores, segments.firsts)

    def expected_counts(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        segment_size: int = _SEGMENT_SYMBOLS,
    ) -> np.ndarray:
        """Run the Baum-Welch E-step. The resulting counts are additive across sequences."""
        counts = np.zeros(self.count_shape)
        n_symbols = self.emissions.shape[1]
        emissions = self.emissions.astype(np.float32)
        transitions = self.transitions.astype(np.float32)
        segments = self._segments(symbols, offsets, segment_size)
        lengths = np.diff(segments.offsets)
        is_first = np.zeros(len(segments.offsets), bool)
        is_first[segments.firsts] = True
        for segment_ids, positions, packed, step_offsets in _packed_groups(
            symbols, segments.offsets
        ):
            occupancy = emissions.take(packed, axis=1)
            evidence = occupancy.copy()
            evidence /= self._forward(
                occupancy, step_offsets, segments.priors[:, segment_ids]
            )
            # For a non-final segment, initialise the backward recursion from its ``futures`` column.
            has_next = ~is_first[segment_ids + 1]
            ends = positions[np.cumsum(lengths[segment_ids]) - 1][has_next]
            next_evidence = segments.futures[:, segment_ids[has_next]]
            next_evidence /= (occupancy[:, ends] * (transitions @ next_evidence)).sum(
                axis=0
            )
            transition_weights = occupancy[:, ends] @ next_evidence.T
            beta = transitions @ next_evidence
            occupancy[:, ends] *= beta
            evidence[:, ends] *= beta
            for step in range(len(step_offsets) - 2, 0, -1):
                next_evidence = evidence[:, step_offsets[step] : step_offsets[step + 1]]
                prev_slice = slice(
                    step_offsets[step - 1],
                    step_offsets[step - 1] + next_evidence.shape[1],
                )
                posterior = occupancy[:, prev_slice]
                beta = transitions @ next_evidence
                transition_weights += posterior @ next_evidence.T
                posterior *= beta
                evidence[:, prev_slice] *= beta
            counts[:n_symbols] += np.column_stack(
                [np.bincount(packed, row, n_symbols) for row in occupancy]
            )
            counts[n_symbols:-1] += (transition_weights * self.transitions).T
            counts[-1] += occupancy[:, np.flatnonzero(is_first[segment_ids])].sum(
                axis=1
            )
        return counts

    def _segments(
        self, symbols: np.ndarray, offsets: np.ndarray, size: int
    ) -> _Segments:
        """Split sequences into segments of at most ``size`` symbols. Empty sequences produce no segments."""
        counts = -(-np.diff(offsets) // size)
        starts = (
            np.repeat(offsets[:-1], counts)
            + concat_ranges(np.zeros_like(counts), counts) * size
        )
        bounds = np.append(starts, offsets[-1])
        first_segments = lengths_to_offsets(counts)
        priors = np.tile(self.start[:, None], len(starts))
        futures = np.ones((len(self.start), len(starts)))
        chained = np.flatnonzero(np.repeat(counts > 1, counts))
        transfers = dict(
            zip(
                chained.tolist(),
                self._transfers(symbols, starts[chained], np.diff(bounds)[chained]),
            )
        )
        for first, stop in zip(
            first_segments[:-1][counts > 1].tolist(),
            first_segments[1:][counts > 1].tolist(),
        ):
            for segment in range(first, stop - 1):
                priors[:, segment + 1] = _normalize_rows(
                    priors[:, segment] @ transfers[segment]
                )
            for segment in range(stop - 1, first, -1):
                futures[:, segment - 1] = _normalize_rows(
                    transfers[segment] @ futures[:, segment]
                )
        return _Segments(bounds, first_segments, priors, futures)

    def _transfers(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Compute each segment's transfer matrix, proportional to P(symbols, next state | first state)."""
        n_states = len(self.start)
        order = np.argsort(-lengths, kind="stable")
        products = np.tile(np.eye(n_states), (len(order), 1, 1))
        emissions_by_symbol = np.ascontiguousarray(self.emissions.T)
        starts = starts[order]
        for step, n_active in enumerate(
            (len(order) - np.cumsum(np.bincount(lengths))[:-1]).tolist()
        ):
            current = products[:n_active]
            current *= emissions_by_symbol.take(
                symbols[starts[:n_active] + step], axis=0
            )[:, None, :]
            propagated = (current.reshape(-1, n_states) @ self.transitions).reshape(
                current.shape
            )
            np.divide(
                propagated, propagated.sum(axis=(1, 2), keepdims=True), out=current
            )
        return products[np.argsort(order)]

    def _forward(
        self, alpha: np.ndarray, step_offsets: list[int], priors: np.ndarray
    ) -> np.ndarray:
        """Convert emission probabilities to scaled forward variables in place and return the scaling factors."""
        scales = np.empty(alpha.shape[1], alpha.dtype)
        ones = np.ones(len(alpha), alpha.dtype)
        transitions_t = np.ascontiguousarray(self.transitions.T, alpha.dtype)
        prior = priors.astype(alpha.dtype)
        for start, stop in pairwise(step_offsets):
            current = alpha[:, start:stop]
            current *= prior[:, : stop - start]
            current /= np.matmul(ones, current, out=scales[start:stop])
            prior = transitions_t @ current
        return scales


def reestimate(
    counts: np.ndarray, background: np.ndarray, smoothing: float
) -> HiddenMarkovModel:
    """Run the M-step, adding ``smoothing`` emission pseudocounts per state, distributed as ``background``."""
    n_symbols = len(background)
    return HiddenMarkovModel(
        start=_normalize_rows(counts[-1] + 1),
        transitions=_normalize_rows(counts[n_symbols:-1].T + 1),
        emissions=_normalize_rows(counts[:n_symbols].T + smoothing * background),
    )


def _normalize_rows(weights: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(weights / weights.sum(axis=-1, keepdims=True))


def _packed_groups(symbols: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
    """Batch sequences of similar length and pack each batch in time-major order, longest first.

    Yields the sequence indices, each symbol's packed position, the packed symbols and each step's offset.
    """
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    for batch in batches_by_size(lengths[order], _GROUP_SYMBOLS):
        seq_ids = order[batch]
        sizes = lengths[seq_ids]
        step_offsets = lengths_to_offsets(
            len(seq_ids) - np.cumsum(np.bincount(sizes))[:-1]
        )
        positions = step_offsets[
            concat_ranges(np.zeros_like(sizes), sizes)
        ] + np.repeat(np.arange(len(seq_ids)), sizes)
        packed = np.empty(len(positions), np.intp)
        packed[positions] = symbols[concat_ranges(offsets[seq_ids], sizes)]
        yield seq_ids, positions, packed, step_offsets.tolist()
