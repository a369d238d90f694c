"""Quality filtering using text statistics and a calibrated classifier on hashed n-grams.

The classifier is a logistic regression on word, word bigram and character n-gram counts,
normalised by the text's word count. Platt scaling on a held-out set converts its margin
to a probability, so a fixed threshold has the same meaning on every corpus.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.llm import training
from moodwire.llm.arrays import (
    bytes_and_offsets,
    count_keys,
    mix64,
    parent_indices,
    run_sums,
)
from moodwire.llm.tasks import with_arrow_columns, to_valid_utf8
from moodwire.llm.words import WHITE_SPACE, Words, tokenize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
CHARACTER_GRAMS = (2, 3, 4)

_ALL_BYTES = np.arange(256, dtype=np.uint8)
_IS_SYMBOL = np.isin(_ALL_BYTES, list(SYMBOLS))
_IS_NON_SPACE = ~np.isin(_ALL_BYTES, list(WHITE_SPACE))
_STARTS_CHARACTER = (_ALL_BYTES & 0xC0) != 0x80

_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "quality_probability double"
)


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression weights per feature bucket and a bias, with calibration already applied."""

    weights: np.ndarray
    bias: float

    def probabilities(self, words: Words) -> np.ndarray:
        buckets, word_ids = training.extract_word_features(words, CHARACTER_GRAMS)
        totals = words.totals(
            np.bincount(word_ids, self.weights[buckets], len(words.vocabulary))
        )
        bigram_buckets, text_indices = _word_pairs(words)
        totals = totals + np.bincount(
            text_indices, self.weights[bigram_buckets], len(totals)
        )
        return training.sigmoid(totals / np.maximum(words.counts, 1) + self.bias)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 4000,
    l2: float = 1e-4,
    steps: int = 25,
    max_bytes: int = training.SAMPLE_BYTES,
) -> QualityModel:
    """Train on an in-memory sample of at most ``max_rows`` labelled documents and ``max_bytes`` of features.

    ``labels`` has ``doc_id`` and ``quality`` columns: 1 for good, 0 for bad. Other values and ids
    without a text are ignored. Conflicting labels resolve to 0. If either class is missing,
    the model predicts 0.5 for every text and so rejects none.
    """
    valid_labels = labels.filter(
        F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()
    ).select(
        "doc_id",
        F.col("quality").cast("int").alias("label"),
        training.draw(F.col("doc_id")).alias("draw"),
    )
    sampled_labels = (
        valid_labels.filter(F.col("draw") * valid_labels.count() < max_rows)
        .groupBy("doc_id", "draw")
        .agg(F.min("label").alias("label"))
        .orderBy("draw")
        .limit(max_rows)
    )
    sample = docs.select("doc_id", to_valid_utf8("text").alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = training.collect_examples(sample, _features, max_rows, max_bytes)
    if len({example.label for example in examples}) < 2:
        return QualityModel(np.zeros(training.FEATURE_BUCKETS, np.float32), 0.0)
    train_set, calibration_set = training.split_for_calibration(examples)
    vectors = [
        (example.buckets, example.values / example.n_words) for example in train_set
    ]
    targets = np.array([example.label for example in train_set])
    weights, bias = training.fit_logistic(
        vectors, targets, training.FEATURE_BUCKETS, l2, steps
    )
    slope, intercept = _platt_scaling(weights, bias, calibration_set)
    return QualityModel((slope * weights).astype(np.float32), slope * bias + intercept)


def with_quality(
    docs: DataFrame,
    model: QualityModel,
    min_probability: float = 0.5,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Score the quality of each row's full ``text``. Words are split on ASCII whitespace.

    Adds the following columns, replacing any with the same names:

    - ``n_words``; ``word_chars``, the number of code points in words; ``n_symbols``, the number in ``SYMBOLS``;
    - ``n_dup_lines``, the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``, the number of words covered by word 8-grams that occur more than once;
    - ``base_failed``, true if the text has too few words or too many repeated ones;
    - ``quality_probability``, and ``kept``, true if it meets the threshold and no rule failed.

    Null or blank text has zero counts and fails. Duplicate rows are scored independently.
    """

    def compute_metrics(texts: pa.Array) -> tuple[np.ndarray, ...]:
        words = tokenize(texts)
        return (
            words.counts,
            words.totals(_bytes_per_word(words, _STARTS_CHARACTER)),
            words.totals(_bytes_per_word(words, _IS_SYMBOL)),
            _count_duplicate_lines(texts),
            _count_repeated_words(words),
            model.probabilities(words),
        )

    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    return (
        with_arrow_columns(docs, [to_valid_utf8("text")], compute_metrics, _SCHEMA)
        .withColumn("base_failed", (F.col("n_words") < min_words) | is_repetitive)
        .withColumn(
            "kept",
            ~F.col("base_failed") & (F.col("quality_probability") >= min_probability),
        )
    )


def _word_pairs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    hashes, _, text_indices = words.windows(words.hashes(), 2)
    return training.hashes_to_buckets(hashes), text_indices


def _features(texts: pa.Array) -> tuple:
    words = tokenize(texts)
    return training.count_features(words, CHARACTER_GRAMS, _word_pairs(words))


def _platt_scaling(
    weights: np.ndarray, bias: float, calibration_set: list[training.Example]
) -> tuple[float, float]:
    """Fit the calibration slope and intercept on held-out margins, with the smoothed targets of Platt (1999)."""
    is_positive = np.array([example.label == 1 for example in calibration_set], bool)
    if is_positive.all() or not is_positive.any():
        return 1.0, 0.0
    targets = np.where(
        is_positive,
        (is_positive.sum() + 1) / (is_positive.sum() + 2),
        1 / ((~is_positive).sum() + 2),
    )
    margins = [
        weights[example.buckets] @ example.values / example.n_words + bias
        for example in calibration_set
    ]
    vectors = [(np.zeros(1, int), np.array([margin])) for margin in margins]
    slope, intercept = training.fit_logistic(
        vectors, targets, width=1, l2=1e-6, steps=50
    )
    return float(slope[0]), intercept


def _bytes_per_word(words: Words, byte_mask: np.ndarray) -> np.ndarray:
    data, offsets = bytes_and_offsets(words.vocabulary)
    return run_sums(byte_mask[data], offsets)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = tokenize(texts, b"\n")
    n_distinct = max(len(lines.vocabulary), 1)
    is_non_blank = _bytes_per_word(lines, _IS_NON_SPACE)[lines.ids] > 0
    keys, counts = count_keys(
        (parent_indices(lines.offsets) * n_distinct + lines.ids)[is_non_blank]
    )
    return np.bincount(keys // n_distinct, counts - 1, len(texts)).astype(np.int64)


def _count_repeated_words(words: Words) -> np.ndarray:
    word_hashes = mix64(np.arange(1, len(words.vocabulary) + 1, dtype=np.uint64))
    hashes, starts, text_indices = words.windows(word_hashes, REPEAT_WINDOW)
    _, inverse, counts = np.unique(
        hashes + text_indices.astype(np.uint64), return_inverse=True, return_counts=True
    )
    repeat_starts = starts[counts[inverse] > 1]
    covered = np.zeros(len(words.ids), bool)
    for shift in range(REPEAT_WINDOW):
        covered[repeat_starts + shift] = True
    return run_sums(covered, words.offsets)
