"""An impact-ordered inverted index over integer vectors with score-at-a-time search (Anh and Moffat, SIGIR 2006).

A posting is a non-zero component, and its impact is that component quantized to a few significant
bits. Postings with the same dimension and impact form a segment. A search accumulates segments in
descending order of impact, for a batch of queries at once.

The error in a row's partial score is the inner product of the query with the row's residual: its
unread postings and quantization errors. By the Cauchy-Schwarz inequality, this is at most the
product of their norms. A query terminates early once this bound leaves only a few rows that can
reach a score k rows are known to have. These are rescored exactly, so results match a full scan.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

NO_SCORE = np.iinfo(np.int64).min

_IMPACT_BITS = 3
# Number of score accumulators held in memory at once (rows times queries).
_ACCUMULATORS = 1 << 20
# Check for early termination after this many postings per row, which cost about as much as the check.
_POSTINGS_PER_PROOF = 6
# Cost of scoring one component exactly, relative to reading one posting.
_EXACT_COST = 8
_EXACT_COMPONENTS = 1 << 18
_LONG = np.iinfo(np.int64)


class Hits(NamedTuple):
    """Search results as parallel arrays of query indices, row indices and exact scores."""

    queries: np.ndarray
    rows: np.ndarray
    scores: np.ndarray


class _SearchStage(NamedTuple):
    """Segments as (dimension, impact, rows), with the residual norms and posting count left after reading them."""

    segments: list[tuple[int, float, np.ndarray]]
    remainders: np.ndarray
    unread_postings: int


class ImpactIndex:
    """An inverted index over a matrix with one vector per row. Ties are broken by the lowest row index."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        self._norms = _norms(vectors)
        self._stages = list(self._build_stages())
        self.postings_read = self.pairs_rescored = 0

    def search(
        self,
        queries: np.ndarray,
        k: int,
        excluded_ranges: np.ndarray | None = None,
        reached: np.ndarray | None = None,
    ) -> Hits:
        """Return the top ``k`` rows by inner product for each query, highest score first.

        ``excluded_ranges`` holds a (start, stop) range of rows to exclude for each query.
        ``reached`` holds each query's score threshold, already met by k rows elsewhere, or ``NO_SCORE``.
        Rows below the threshold are dropped, and a higher threshold allows earlier termination.
        """
        excluded_ranges = (
            np.zeros((len(queries), 2), np.int64)
            if excluded_ranges is None
            else excluded_ranges
        )
        reached = np.full(len(queries), NO_SCORE) if reached is None else reached
        batch_size = max(_ACCUMULATORS // len(self._vectors), 1)
        results = [
            hits._replace(queries=hits.queries + batch.start)
            for batch in (
                slice(start, start + batch_size)
                for start in range(0, len(queries), batch_size)
            )
            for hits in self._search_batch(
                queries[batch], k, excluded_ranges[batch], reached[batch]
            )
        ]
        return Hits(*map(np.concatenate, zip(*results)))

    def _build_stages(self) -> Iterator[_SearchStage]:
        dimensions, rows = np.nonzero(self._vectors.T)
        values = self._vectors[rows, dimensions].astype(np.float64)
        mantissas, exponents = np.frexp(values)
        quantized_mantissas = np.rint(np.ldexp(mantissas, _IMPACT_BITS))
        impacts = np.ldexp(quantized_mantissas, exponents - _IMPACT_BITS)
        levels = (exponents << _IMPACT_BITS - 1) + np.abs(quantized_mantissas).astype(
            np.int32
        )
        order = np.argsort((-2 * levels + (values < 0)).astype(np.int16), kind="stable")
        dimensions, rows, values, impacts = (
            dimensions[order],
            rows[order],
            values[order],
            impacts[order],
        )
        starts = np.flatnonzero(
            (np.diff(impacts, prepend=0) != 0) | (np.diff(dimensions, prepend=-1) != 0)
        )
        n_rows, n_dims = self._vectors.shape
        # Accumulators are float32. This margin is several times their rounding error.
        margins = self._norms * (n_dims + 8) * 2.0**-21

        def build_stage(segments: list, n_read: int) -> _SearchStage:
            residuals = np.append(values[:n_read] - impacts[:n_read], values[n_read:])
            residual_norms = np.sqrt(np.bincount(rows, residuals**2, n_rows)) + margins
            return _SearchStage(
                segments, residual_norms.astype(np.float32), len(rows) - n_read
            )

        segments, stage_start, interval = (
            [],
            0,
            min(_POSTINGS_PER_PROOF * n_rows, len(rows) / 8),
        )
        bounds = zip(starts.tolist(), [*starts[1:].tolist(), len(rows)])
        for (start, stop), dimension, impact in zip(
            bounds, dimensions[starts].tolist(), impacts[starts].tolist()
        ):
            if start - stage_start >= interval and abs(impact) < abs(segments[-1][1]):
                yield build_stage(segments, start)
                segments, stage_start = [], start
            segments.append((dimension, impact, rows[start:stop]))
        yield build_stage(segments, len(rows))

    def _search_batch(
        self,
        queries: np.ndarray,
        k: int,
        excluded_ranges: np.ndarray,
        reached: np.ndarray,
    ) -> Iterator[Hits]:
        # Normalize queries to unit length so a row's residual norm bounds its score error for every query.
        norms = np.maximum(_norms(queries), 1)
        weights = np.ascontiguousarray((queries / norms[:, None]).T, np.float32)
        accumulators, active = np.zeros(
            (len(self._vectors), len(queries)), np.float32
        ), np.arange(len(queries))
        for query_index, (start, stop) in enumerate(excluded_ranges.tolist()):
            accumulators[start:stop, query_index] = -np.inf
        min_scores = np.where(reached > NO_SCORE, reached, -np.inf)
        for stage in self._stages:
            query_counts = np.count_nonzero(weights, axis=1).tolist()
            for dimension, impact, rows in stage.segments:
                if query_counts[dimension]:
                    accumulators[rows] += impact * weights[dimension]
                    self.postings_read += len(rows) * query_counts[dimension]
            thresholds = (
                np.maximum(
                    self._floors(accumulators, queries[active], k), min_scores[active]
                )
                / norms[active]
            )
            is_candidate = accumulators + stage.remainders[:, None] >= np.nan_to_num(
                thresholds.astype(np.float32)
            )
            rescore_costs = (
                np.count_nonzero(is_candidate, axis=0)
                * self._vectors.shape[1]
                * _EXACT_COST
            )
            can_stop = (rescore_costs <= stage.unread_postings) | (
                stage.unread_postings == 0
            )
            if can_stop.any():
                rows, columns = np.divmod(
                    np.flatnonzero(is_candidate & can_stop), len(active)
                )
                hits = Hits(
                    active[columns], rows, self._scores(queries, active[columns], rows)
                )
                yield _top_k(hits, k, reached)
                if can_stop.all():
                    return
                accumulators, weights, active = (
                    arr.compress(~can_stop, axis=-1)
                    for arr in (accumulators, weights, active)
                )

    def _floors(
        self, accumulators: np.ndarray, queries: np.ndarray, k: int
    ) -> np.ndarray:
        """Return a lower bound on each query's k-th best score by rescoring the top row in each block of rows."""
        n_blocks = min(4 * k, len(accumulators))
        if n_blocks < k:
            return np.full(len(queries), -np.inf)
        block_size = len(accumulators) // n_blocks
        top_rows = (
            accumulators[: n_blocks * block_size]
            .reshape(n_blocks, block_size, -1)
            .argmax(axis=1)
        )
        top_rows += block_size * np.arange(n_blocks)[:, None]
        columns = np.broadcast_to(np.arange(len(queries)), top_rows.shape)
        scores = self._scores(queries, columns.ravel(), top_rows.ravel()).reshape(
            top_rows.shape
        )
        is_valid = np.isfinite(accumulators[top_rows, columns]) & (scores > _LONG.min)
        return np.sort(np.where(is_valid, scores, -np.inf), axis=0)[-k]

    def _scores(
        self, queries: np.ndarray, query_indices: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Compute the exact inner product of each (query, row) pair, clamped to the int64 range."""
        self.pairs_rescored += len(rows)
        scores = np.empty(len(rows), np.int64)
        batch_size = _EXACT_COMPONENTS // max(queries.shape[1], 1) + 1
        for start in range(0, len(rows), batch_size):
            batch = slice(start, start + batch_size)
            scores[batch] = np.einsum(
                "ij,ij->i", queries[query_indices[batch]], self._vectors[rows[batch]]
            )
        for pair in np.flatnonzero(
            _norms(queries)[query_indices] * self._norms[rows] > _LONG.max / 2
        ):
            product = queries[query_indices[pair]].astype(object) @ self._vectors[
                rows[pair]
            ].astype(object)
            scores[pair] = min(max(product, _LONG.min), _LONG.max)
        return scores


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors.astype(np.float64), axis=1)


def _top_k(hits: Hits, k: int, reached: np.ndarray) -> Hits:
    order = np.lexsort((hits.rows, ~hits.scores, hits.queries))
    order = order[(hits.scores >= reached[hits.queries])[order]]
    ranks = np.arange(len(order)) - np.searchsorted(
        hits.queries[order], hits.queries[order]
    )
    return Hits(*(column[order[ranks < k]] for column in hits))
