"""Shared training utilities for the text classifiers: feature hashing, bounded sampling and logistic regression."""

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.llm.arrays import (
    binary_array,
    count_keys,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    sum_by_key,
)
from moodwire.llm.tasks import with_arrow_columns
from moodwire.llm.words import Words
from moodwire.sources.storage import materialize, scratch_scope

FEATURE_BUCKETS = 1 << 18
SAMPLE_BYTES = 256 << 20

# Every Nth example of each label is held out of training for probability calibration.
_CALIBRATION_STEP = 4
_SAMPLE_KEY_RANGE = 1 << 52
# Examples are fetched one partition at a time so the JVM never holds the whole sample.
_FETCH_BYTES = 4 << 20


class Example(NamedTuple):
    """A labelled text as a sparse vector of feature counts."""

    buckets: np.ndarray
    values: np.ndarray
    n_words: int
    label: int | str


def hashes_to_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes & (FEATURE_BUCKETS - 1)).astype(np.intp)


def extract_word_features(
    words: Words, ngram_sizes: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and word ID of each distinct word and each of its character n-grams."""
    ngram_hashes, ngram_word_ids = words.subwords(ngram_sizes)
    word_ids = np.arange(len(words.vocabulary))
    return hashes_to_buckets(
        np.concatenate([words.hashes().astype(np.uint32), ngram_hashes])
    ), np.concatenate([word_ids, ngram_word_ids])


def count_features(
    words: Words,
    ngram_sizes: Sequence[int],
    extra_features: tuple[np.ndarray, np.ndarray] | None = None,
) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Return the feature buckets, feature counts and word count of each text.

    Buckets are packed as int32 and feature counts as float32. ``extra_features`` holds the buckets
    and text indices of any additional features.
    """
    buckets, feature_word_ids = extract_word_features(words, ngram_sizes)
    vocab_size = max(len(words.vocabulary), 1)
    features_per_word = np.bincount(feature_word_ids, minlength=vocab_size)
    text_word_keys, term_counts = count_keys(
        parent_indices(words.offsets) * vocab_size + words.ids
    )
    text_indices, word_ids = np.divmod(text_word_keys, vocab_size)
    text_buckets = buckets[np.argsort(feature_word_ids, kind="stable")][
        concat_ranges(
            lengths_to_offsets(features_per_word)[word_ids], features_per_word[word_ids]
        )
    ]
    keys = (
        np.repeat(text_indices, features_per_word[word_ids]) * FEATURE_BUCKETS
        + text_buckets
    )
    weights = np.repeat(term_counts, features_per_word[word_ids])
    if extra_features is not None:
        keys = np.concatenate(
            [keys, extra_features[1] * FEATURE_BUCKETS + extra_features[0]]
        )
        weights = np.concatenate([weights, np.ones_like(extra_features[0])])
    keys, counts = sum_by_key(keys, weights)
    offsets = np.searchsorted(keys, np.arange(len(words.offsets)) * FEATURE_BUCKETS)
    packed = (keys % FEATURE_BUCKETS).astype(np.int32), counts.astype(np.float32)
    return *(binary_array(values, offsets) for values in packed), words.counts


def draw(key: Column) -> Column:
    """Hash the key to a deterministic value in [0, 1), so every retry samples the same rows."""
    return (
        F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(_SAMPLE_KEY_RANGE))
        / _SAMPLE_KEY_RANGE
    )


def collect_examples(
    sample: DataFrame, featurize: Callable, max_rows: int, max_bytes: int = SAMPLE_BYTES
) -> list[Example]:
    """Collect rows of ``text``, ``label`` and ``draw`` as training examples, ordered by ``draw``.

    The sample is capped at ``max_rows`` rows and ``max_bytes`` of features. Executors featurize the
    full texts and materialize the result; only the feature sizes are ranked in a single partition.
    An example has at most one entry per bucket. Texts with no words are dropped.
    """
    schema = "buckets binary, values binary, n_words bigint"
    sort_columns = ("draw", "tie", "label", "row")
    with scratch_scope():
        featurized = materialize(
            with_arrow_columns(
                sample.withColumn("tie", F.xxhash64("text")),
                [F.col("text")],
                featurize,
                schema,
                1 << 18,
            )
            .filter(F.col("n_words") > 0)
            .withColumns(
                {
                    "row": F.monotonically_increasing_id(),
                    "bytes": F.length("buckets") + F.length("values"),
                }
            )
            .select(*sort_columns, "bytes", "buckets", "values", "n_words")
        )
        candidates = (
            featurized.select(*sort_columns, "bytes")
            .orderBy(*sort_columns)
            .limit(max_rows)
        )
        cumulative_sizes = candidates.select(
            "row", F.sum("bytes").over(Window.orderBy(*sort_columns)).alias("end")
        )
        selected = cumulative_sizes.filter(F.col("end") <= max_bytes).toArrow()
        num_partitions = max(selected["end"].to_pylist(), default=0) // _FETCH_BYTES + 1
        rows = featurized.join(
            F.broadcast(sample.sparkSession.createDataFrame(selected)), "row"
        ).repartition(num_partitions, "row")
        collected = sorted(rows.toLocalIterator(), key=lambda row: row.end)
    return [
        Example(
            np.frombuffer(row.buckets, np.int32),
            np.frombuffer(row.values, np.float32),
            row.n_words,
            row.label,
        )
        for row in collected
    ]


def split_for_calibration(
    examples: list[Example],
) -> tuple[list[Example], list[Example]]:
    """Split examples into stratified training and calibration sets. Each label's first example goes to training."""
    training_set = []
    calibration_set = []
    count_by_label = {}
    for example in examples:
        count_by_label[example.label] = count_by_label.get(example.label, 0) + 1
        (
            training_set
            if count_by_label[example.label] % _CALIBRATION_STEP
            else calibration_set
        ).append(example)
    return training_set, calibration_set


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    vectors: Sequence[tuple[np.ndarray, np.ndarray]],
    targets: np.ndarray,
    width: int,
    l2: float,
    steps: int,
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on sparse vectors and return its weights and bias. Targets must be in [0, 1]."""

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        gradient = np.append(l2 * params[:-1], 0.0)
        margins = (
            np.array([weights.take(buckets) @ values for buckets, values in vectors])
            + params[-1]
        )
        errors = (sigmoid(margins) - targets) / len(targets)
        for (buckets, values), error in zip(vectors, errors):
            np.add.at(gradient, buckets, error * values)
        gradient[-1] = errors.sum()
        return (
            np.mean(np.logaddexp(0, margins) - targets * margins)
            + l2 / 2 * weights @ weights,
            gradient,
        )

    solution = _minimize(loss_and_gradient, np.zeros(width + 1), steps)
    return solution[:-1], float(solution[-1])


def _minimize(
    objective: Callable, params: np.ndarray, steps: int, history_size: int = 6
) -> np.ndarray:
    """Minimize a convex objective using L-BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(maxlen=history_size)
    loss, gradient = objective(params)
    for _ in range(steps):
        direction, alphas = -gradient, []
        for param_delta, grad_delta, curvature in reversed(history):
            alphas.append(param_delta @ direction / curvature)
            direction -= alphas[-1] * grad_delta
        if history:
            direction *= history[-1][2] / (history[-1][1] @ history[-1][1])
        for (param_delta, grad_delta, curvature), alpha in zip(
            history, reversed(alphas)
        ):
            direction += (alpha - grad_delta @ direction / curvature) * param_delta
        while (slope := gradient @ direction) < -1e-9:
            new_loss, new_gradient = objective(params + direction)
            if new_loss <= loss + 1e-4 * slope:
                break
            direction /= 2
        else:
            return params
        if (curvature := direction @ (grad_delta := new_gradient - gradient)) > 0:
            history.append((direction, grad_delta, curvature))
        params = params + direction
        loss = new_loss
        gradient = new_gradient
    return params
