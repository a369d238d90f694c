"""Language identification using averaged subword embeddings, based on Joulin et al. (EACL 2017).

A text is represented by the mean embedding of its hashed words and character n-grams, from which
a linear softmax classifier predicts the language. Probabilities are calibrated on a holdout set,
and low-confidence predictions are rejected.
"""

import itertools
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.llm import training
from moodwire.llm.tasks import with_arrow_columns, to_valid_utf8
from moodwire.llm.words import NOT_LETTERS, Words, tokenize

UNDETERMINED = "und"
CHARACTER_GRAMS = (1, 2, 3, 4)

# Calibration runs a grid search over these values.
_SHARPNESSES = np.geomspace(0.25, 8, 16)
_HALF_TRUST_WORDS = (0, 1, 2, 4, 8, 16)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier: embeddings per feature bucket, softmax weights and calibration parameters.

    Logits are multiplied by ``sharpness``, and by ``n / (n + half_trust_words)`` for a text of
    n words, because predictions on short texts would otherwise be overconfident.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    half_trust_words: float = 0.0

    def embed(self, words: Words) -> np.ndarray:
        buckets, word_ids = training.extract_word_features(words, CHARACTER_GRAMS)
        vocabulary_size = len(words.vocabulary)
        sums = [
            words.totals(np.bincount(word_ids, column[buckets], vocabulary_size))
            for column in self.embeddings.T
        ]
        feature_counts = words.totals(np.bincount(word_ids, minlength=vocabulary_size))
        return np.column_stack(sums) / np.maximum(feature_counts, 1)[:, None]

    def probabilities(
        self, text_embeddings: np.ndarray, n_words: np.ndarray
    ) -> np.ndarray:
        logit_scale = (
            self.sharpness * n_words / np.maximum(n_words + self.half_trust_words, 1)
        )
        return _softmax(text_embeddings @ self.output * logit_scale[:, None])


def train_language_model(
    docs: DataFrame,
    max_rows: int = 4000,
    dimensions: int = 16,
    epochs: int = 6,
    seed: int = 0,
    max_bytes: int = training.SAMPLE_BYTES,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, using a sample of at most ``max_rows`` rows and ``max_bytes`` of features.

    Sampling is keyed on ``doc_id`` and stratified equally by language. Rows with no language or
    no words are ignored. If no rows remain, the model has no languages.
    """
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        to_valid_utf8("text").alias("text"),
        F.col("lang").alias("label"),
        training.draw(F.col("doc_id")).alias("draw"),
    )
    label_counts = labelled.groupBy("label").count().limit(max_rows + 1).collect()
    if len(label_counts) > max_rows:
        raise ValueError(
            f"a sample of {max_rows} rows can't hold a row of every language"
        )
    counts_df = F.broadcast(
        docs.sparkSession.createDataFrame(
            label_counts, "label string, available bigint"
        )
    )
    sample = labelled.join(counts_df, "label").filter(
        F.col("draw") * F.col("available") * len(label_counts) < max_rows
    )
    examples = training.collect_examples(sample, _features, max_rows, max_bytes)
    languages = tuple(sorted({example.label for example in examples}))
    train_set, holdout_set = training.split_for_calibration(examples)
    # A linear model gains nothing from having more dimensions than languages.
    embedding_dim = max(min(dimensions, len(languages)), 1)
    return _calibrate(
        _fit_sgd(
            train_set, languages, embedding_dim, epochs, np.random.default_rng(seed)
        ),
        holdout_set,
    )


def with_language(
    docs: DataFrame, model: LanguageModel, min_probability: float = 0.6
) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and a ``rejected`` flag for low scores.

    Predictions use the full ``text`` and no other column. If the text is null or has no letters,
    or the model has no languages, the row is labelled ``und`` with score 0 and rejected. Ties are
    broken alphabetically. Existing columns with the same names are overwritten.
    """
    labels = pa.array([*model.languages, UNDETERMINED])

    def predict(texts: pa.Array, has_letter: pa.Array) -> tuple[pa.Array, np.ndarray]:
        label_ids = np.full(len(texts), len(model.languages))
        scores = np.zeros(len(texts))
        if model.languages:
            words = _words(texts)
            is_valid = has_letter.fill_null(False).to_numpy(zero_copy_only=False)
            probabilities = model.probabilities(model.embed(words), words.counts)[
                is_valid
            ]
            label_ids[is_valid], scores[is_valid] = probabilities.argmax(
                axis=1
            ), probabilities.max(axis=1)
        return labels.take(label_ids), scores

    text = to_valid_utf8("text")
    return with_arrow_columns(
        docs, [text, text.rlike(r"\p{L}")], predict, "lang_pred string, score double"
    ).withColumn("rejected", (F.col("score") == 0) | (F.col("score") < min_probability))


def _words(texts: pa.Array) -> Words:
    return tokenize(pc.utf8_lower(texts), NOT_LETTERS)


def _features(texts: pa.Array) -> tuple:
    return training.count_features(_words(texts), CHARACTER_GRAMS)


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)


def _fit_sgd(
    examples: list[training.Example],
    languages: tuple[str, ...],
    embedding_dim: int,
    epochs: int,
    rng: np.random.Generator,
) -> LanguageModel:
    """Fit the model with per-example stochastic gradient descent, decaying the learning rate linearly to zero."""
    embeddings = np.zeros((training.FEATURE_BUCKETS, embedding_dim), np.float32)
    output_weights = rng.normal(
        0, 1 / np.sqrt(embedding_dim), (embedding_dim, len(languages))
    ).astype(np.float32)
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    for step, index in enumerate(order):
        buckets, counts, _, language = examples[index]
        freqs = counts / counts.sum()
        vectors = embeddings.take(buckets, axis=0)
        text_embedding = freqs @ vectors
        error = _softmax(text_embedding @ output_weights)
        error[languages.index(language)] -= 1
        lr_scale = 1 - step / len(order)
        # Divide by the squared norm so the mean embedding gets the same step size for long and short texts.
        embeddings[buckets] = vectors - np.outer(
            freqs * (0.3 * lr_scale / (freqs @ freqs)), output_weights @ error
        )
        output_weights -= 0.03 * lr_scale * np.outer(text_embedding, error)
    return LanguageModel(languages, np.asfortranarray(embeddings), output_weights)


def _calibrate(
    model: LanguageModel, holdout_set: list[training.Example]
) -> LanguageModel:
    """Select the logit scaling that minimizes holdout log loss. Label smoothing keeps the optimal scale finite."""
    if not holdout_set:
        return model
    text_embeddings = np.array(
        [
            row.values @ model.embeddings[row.buckets] / row.values.sum()
            for row in holdout_set
        ]
    )
    n_words = np.array([row.n_words for row in holdout_set])
    one_hot = np.array([row.label for row in holdout_set])[:, None] == np.array(
        model.languages
    )
    targets = (one_hot * len(holdout_set) + 1 / len(model.languages)) / (
        len(holdout_set) + 1
    )
    candidates = (
        replace(model, sharpness=float(sharpness), half_trust_words=half_trust_words)
        for sharpness, half_trust_words in itertools.product(
            _SHARPNESSES, _HALF_TRUST_WORDS
        )
    )
    return min(
        candidates,
        key=lambda m: -np.sum(
            targets * np.log(m.probabilities(text_embeddings, n_words) + 1e-300)
        ),
    )
