"""Latent semantic analysis (LSA) of passages using TF-IDF weights and a distributed randomized SVD.

Each passage is a row of term IDs. The vocabulary is limited to the words in the query set, since no
other word can match a query. Two extra IDs are reserved: one for out-of-vocabulary (OOV) words, which
only contribute to a passage's norm, and one for padding. Frequencies and the SVD are computed over all
passages in the corpus. For large query sets, several words share a term ID, as in feature hashing,
which bounds the matrix sizes without dropping any words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from moodwire.llm.arrays import (
    bytes_and_offsets,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from moodwire.llm.tasks import sum_matrices
from moodwire.llm.words import NOT_ALPHANUMERIC, lookup_word_ids, split

PASSAGE_WORDS = 32

# Non-ASCII punctuation and spaces, treated as word separators like their ASCII equivalents.
_TYPOGRAPHY = (
    r"[\x{A0}¡«»¿\x{2000}-\x{206F}\x{3000}-\x{3003}\x{3008}-\x{3011}！（），．：；？]"
)
# Scripts written without spaces: Thai, Lao, Tibetan, Myanmar, Khmer, Chinese and Japanese.
_UNSPACED = r"[\x{E00}-\x{109F}\x{1780}-\x{17FF}\x{2E80}-\x{9FFF}\x{F900}-\x{FAFF}\x{FF00}-\x{FFEF}\x{20000}-\x{3FFFF}]"
_OVERSAMPLING = 8
_ROWS_PER_BATCH = 64
_QUERIES_PER_BATCH = 1 << 15


def normalized_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts into lowercase alphanumeric words and return them with per-text offsets.

    Scripts written without spaces are tokenized into character bigrams.
    """
    # Check the UTF-8 lead bytes to skip the regexes for texts that cannot contain these marks or scripts.
    data, offsets = bytes_and_offsets(texts)
    needs_regex = (
        np.diff(
            np.searchsorted(np.flatnonzero((data >= 0xE0) | (data == 0xC2)), offsets)
        )
        > 0
    )
    if needs_regex.any():
        normalized = pc.replace_substring_regex(
            texts.filter(needs_regex), _TYPOGRAPHY, " "
        )
        # Duplicating each character around a space yields the bigrams, plus a single character at each end.
        normalized = pc.replace_substring_regex(
            normalized, f"{_UNSPACED}{{2,}}", "\x01\\0\x02"
        )
        normalized = pc.replace_substring_regex(normalized, _UNSPACED, r"\0 \0")
        normalized = pc.replace_substring_regex(
            normalized, f"\x01{_UNSPACED}|{_UNSPACED}\x02", " "
        )
        texts = pc.replace_with_mask(texts, needs_regex, normalized)
    return split(pc.utf8_lower(texts), NOT_ALPHANUMERIC)


@dataclass(frozen=True)
class TermIndex:
    """Mapping from words to term IDs. Words share IDs if the vocabulary size exceeds ``most``."""

    vocabulary: pa.Array
    most: int | None = None

    @property
    def other(self) -> int:
        return min(len(self.vocabulary), self.most or len(self.vocabulary))

    @property
    def padding(self) -> int:
        return self.other + 1

    def numbers(self, words: pa.Array) -> np.ndarray:
        word_ids = lookup_word_ids(words, self.vocabulary)
        if self.other == len(self.vocabulary):
            return word_ids
        return np.where(
            word_ids < len(self.vocabulary), word_ids % self.other, self.other
        )

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, offsets = normalized_words(texts)
        return self.numbers(words), offsets

    def passages(
        self, term_ids: np.ndarray, offsets: np.ndarray, stride: int
    ) -> tuple[np.ndarray, ...]:
        """Split texts into sliding windows and return each window's sorted term IDs, text index and word offset."""
        lengths = np.diff(offsets)
        counts = np.where(
            lengths > 0, -(-np.maximum(lengths - PASSAGE_WORDS, 0) // stride) + 1, 0
        )
        text_indices = parent_indices(lengths_to_offsets(counts))
        starts = concat_ranges(np.zeros_like(counts), counts) * stride
        padded = np.insert(
            term_ids, np.repeat(offsets[1:], PASSAGE_WORDS), self.padding
        )
        windows = np.lib.stride_tricks.sliding_window_view(padded, PASSAGE_WORDS)
        return (
            np.sort(
                windows[offsets[text_indices] + text_indices * PASSAGE_WORDS + starts],
                axis=1,
            ),
            text_indices,
            starts,
        )


@dataclass(frozen=True)
class LatentSpace:
    """LSA model holding passage-level IDF weights per term and the top right singular vectors."""

    terms: TermIndex
    idf: np.ndarray
    basis: np.ndarray

    def narrowed(self, term_index: TermIndex) -> "LatentSpace":
        """Restrict the space to a subset of its vocabulary, reindexed by ``term_index``."""
        rows = np.append(
            self.terms.numbers(term_index.vocabulary),
            [self.terms.other, self.terms.padding],
        )
        return LatentSpace(term_index, self.idf[rows], self.basis[rows])

    def project(self, passages: np.ndarray) -> np.ndarray:
        """Project the passages' L2-normalized TF-IDF vectors into the latent space."""
        weighted_basis = self.basis * self.idf[:, None]
        sums = np.empty((len(passages), weighted_basis.shape[1]), np.float32)
        for start in range(0, len(passages), _ROWS_PER_BATCH):
            rows = slice(start, start + _ROWS_PER_BATCH)
            weighted_basis.take(passages[rows].T, axis=0).sum(axis=0, out=sums[rows])
        return sums / self.norms(passages)[:, None]

    def norms(self, passages: np.ndarray) -> np.ndarray:
        """Return the L2 norms of the TF-IDF vectors. The n-th repeat of a term adds (2n + 1) * idf^2 to the sum."""
        columns = np.ascontiguousarray(passages.T)
        squared_norms = self.idf[columns[0]] ** 2
        repeats = np.zeros(len(passages), np.float32)
        for prev_column, column in zip(columns, columns[1:]):
            repeats = (repeats + 1) * (
                (column == prev_column) & (column < self.terms.other)
            )
            squared_norms += (2 * repeats + 1) * self.idf[column] ** 2
        return np.sqrt(squared_norms)

    def gram_product(self, passages: np.ndarray) -> np.ndarray:
        """Compute ``A.T @ A @ basis``, where the rows of A are the passages' L2-normalized TF-IDF vectors."""
        scaled = np.ascontiguousarray(
            (self.project(passages) / self.norms(passages)[:, None]).T, np.float64
        )
        in_vocab = passages < self.terms.other
        term_ids = passages[in_vocab].astype(np.intp)
        terms_per_passage = in_vocab.sum(axis=1)
        product = [
            np.bincount(term_ids, component.repeat(terms_per_passage), len(self.idf))
            for component in scaled
        ]
        return np.column_stack(product) * self.idf[:, None]


def fit_latent_space(
    texts_df: DataFrame,
    term_index: TermIndex,
    queries: np.ndarray,
    rank: int,
    power_iterations: int = 0,
    seed: int = 0,
) -> LatentSpace:
    """Fit an LSA model on the passages of a single-column text DataFrame and the passages in ``queries``.

    The corpus and the queries are weighted equally so that a large corpus cannot dominate the space.
    One pass counts passage frequencies. A second sketches the Gram matrix with a Gaussian test matrix,
    and the singular vectors are recovered from the sketch alone (Tropp et al., NeurIPS 2017). Each
    power iteration adds a pass.
    """

    def extract_passages(batch: pa.Array) -> np.ndarray:
        return term_index.passages(*term_index.of(batch), PASSAGE_WORDS)[0]

    n_terms = term_index.padding + 1
    frequencies = sum_matrices(
        texts_df,
        lambda batch: _passage_frequencies(extract_passages(batch), term_index),
        (n_terms, 1),
    )[:, 0]
    n_passages = max(frequencies[term_index.padding], 1)
    idf = (np.log((n_passages + 1) / (frequencies + 1)) + 1).astype(np.float32)
    idf[term_index.other], idf[term_index.padding] = (
        np.median(idf[: term_index.other]),
        0,
    )

    def compute_sketch(test_matrix: np.ndarray) -> np.ndarray:
        space = LatentSpace(term_index, idf, _pad_with_zero_rows(test_matrix))
        corpus_sketch = sum_matrices(
            texts_df,
            lambda batch: space.gram_product(extract_passages(batch)),
            space.basis.shape,
        )
        query_sketch = sum(
            map(
                space.gram_product,
                np.array_split(queries, len(queries) // _QUERIES_PER_BATCH + 1),
            )
        )
        return (corpus_sketch / n_passages + query_sketch / len(queries))[
            : term_index.other
        ]

    sketch = np.random.default_rng(seed).normal(
        size=(term_index.other, min(rank + _OVERSAMPLING, term_index.other))
    )
    for _ in range(power_iterations + 1):
        test_matrix = np.linalg.qr(sketch)[0]
        sketch = compute_sketch(test_matrix)
    eigvals, eigvecs = np.linalg.eigh(
        (test_matrix.T @ sketch + sketch.T @ test_matrix) / 2
    )
    above_tol = eigvals > 1e-5 * eigvals.max()
    singular_vectors = np.linalg.svd(
        sketch @ (eigvecs[:, above_tol] / np.sqrt(eigvals[above_tol])),
        full_matrices=False,
    )[0]
    return LatentSpace(term_index, idf, _pad_with_zero_rows(singular_vectors[:, :rank]))


def _pad_with_zero_rows(vectors: np.ndarray) -> np.ndarray:
    return np.pad(vectors, [(0, 2), (0, 0)]).astype(np.float32)


def _passage_frequencies(passages: np.ndarray, term_index: TermIndex) -> np.ndarray:
    """Count the passages containing each term. The padding row stores the total passage count."""
    is_first_occurrence = np.ones(passages.shape, bool)
    is_first_occurrence[:, 1:] = passages[:, 1:] != passages[:, :-1]
    counts = np.bincount(
        passages[is_first_occurrence], minlength=term_index.padding + 1
    )
    counts[term_index.padding] = len(passages)
    return counts[:, None]
