"""A naive Bayes classifier trained on comment text and the data provider's labels.

The model is a table of integer counts, so training is a single aggregation and its result
does not depend on partitioning.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions.evaluation import with_column_evaluated_once
from moodwire.functions.labels import (
    COMMENT_LABELS,
    LABELS,
    label_counts,
    valid_comment_label,
)
from moodwire.operators.comments import is_held_out
from moodwire.operators.scoring import (
    BROADCAST_ENTRIES,
    collect_if_small,
    with_lookup_results,
)

COUNT_COLUMNS = [f"{label}_count" for label in LABELS]
MODEL_SCHEMA = "feature string, " + ", ".join(
    f"{name} bigint" for name in COUNT_COLUMNS
)

# Words that negate the next three words, spelled without apostrophes.
NEGATORS = (
    "no not never nor neither without hardly cannot cant dont doesnt didnt isnt arent wasnt "
    "werent wont wouldnt couldnt shouldnt aint"
).split()
_NEGATION_WINDOW = 3

# Weights are quantized to integer multiples of this unit so sums don't depend on summation order.
_WEIGHT_UNIT = 1e-6
# Chi-squared threshold for feature selection: p < 0.05 at two degrees of freedom.
_MIN_CHI_SQUARED = 5.99
# The model row for this sentinel feature holds the number of training comments per label.
_PRIOR_FEATURE = ""


def with_roles(comments: DataFrame) -> DataFrame:
    """Add the validated ``given_label`` and the dataset split as ``role``: ``train``, ``test`` or ``unlabelled``."""
    label = valid_comment_label(F.col("sentiment"))
    role = (
        F.when(label.isNull(), "unlabelled")
        .when(is_held_out(), "test")
        .otherwise("train")
    )
    return comments.withColumns({"role": role, "given_label": label})


def train(examples: DataFrame, text_column: str, label_column: str) -> DataFrame:
    """Count examples per feature and label, keeping the features that pass a chi-squared test."""
    count_exprs = label_counts(F.col(label_column), COMMENT_LABELS)
    class_counts = examples.agg(*count_exprs).first()
    doc_frequency = sum(F.col(name) for name in COUNT_COLUMNS)

    def chi_squared_term(name: str):
        expected = doc_frequency * (
            (class_counts[name] + 1) / (sum(class_counts) + len(COUNT_COLUMNS))
        )
        return (F.col(name) - expected) ** 2 / expected

    selected_features = (
        _with_features(examples, text_column)
        .select(label_column, F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(*count_exprs)
        .withColumn("chi_squared", sum(map(chi_squared_term, COUNT_COLUMNS)))
        .filter(F.col("chi_squared") >= _MIN_CHI_SQUARED)
    )
    priors = examples.sparkSession.range(1, numPartitions=1).select(
        F.lit(_PRIOR_FEATURE).alias("feature"),
        *(F.lit(class_counts[name]).alias(name) for name in COUNT_COLUMNS),
    )
    return selected_features.drop("chi_squared").unionByName(priors)


def predict(
    df: DataFrame,
    text_column: str,
    model: DataFrame,
    broadcast_entries: int = BROADCAST_ENTRIES,
) -> DataFrame:
    """Add ``predicted_label`` using all of the model's features. Ties resolve to the first label.

    A model within ``broadcast_entries`` is broadcast, which avoids a shuffle and supports streaming.
    A larger model is joined to the features instead, with identical results.
    """
    class_counts = model.filter(F.col("feature") == _PRIOR_FEATURE).first()
    features = model.filter(F.col("feature") != _PRIOR_FEATURE)
    presence_probs = [
        (F.col(name) + 1) / (class_counts[name] + 2) for name in COUNT_COLUMNS
    ]
    weights = features.select(
        F.col("feature").alias("token"),
        *(
            _quantize_weight(F.log(prob / (1 - prob))).alias(label)
            for prob, label in zip(presence_probs, LABELS)
        ),
    )
    absence_log_probs = features.agg(
        *(F.sum(_quantize_weight(F.log1p(-prob))) for prob in presence_probs)
    ).first()
    evidence_df = _with_evidence(
        _with_features(df, text_column), weights, broadcast_entries
    )
    # log(0) is null, so a label with no training examples gets a null score and is never selected.
    scores = F.array(
        *(
            F.coalesce(F.col("evidence")[index], F.lit(0))
            + _quantize_weight(F.log(F.lit(class_counts[name])))
            + (absence_log_prob or 0)
            for index, (name, absence_log_prob) in enumerate(
                zip(COUNT_COLUMNS, absence_log_probs)
            )
        )
    )
    best_position = F.coalesce(
        F.array_position(scores, F.array_max(scores)), F.lit(1)
    ).cast("int")
    predictions = evidence_df.withColumn(
        "predicted_label", F.element_at(F.lit(list(COMMENT_LABELS)), best_position)
    )
    return predictions.drop("features", "evidence")


def accuracy(predictions: DataFrame) -> float | None:
    """Return the accuracy on the test split, or None if it is empty."""
    is_correct = (F.col("given_label") == F.col("predicted_label")).cast("int")
    return predictions.filter(F.col("role") == "test").agg(F.avg(is_correct)).first()[0]


def _quantize_weight(weight: Column) -> Column:
    return F.rint(weight / _WEIGHT_UNIT).cast("long")


def _with_evidence(
    df: DataFrame, weights: DataFrame, broadcast_entries: int
) -> DataFrame:
    """Add ``evidence``: the per-label sum of weights for the row's ``features`` that are in the model."""

    def sum_by_join(indexed_df: DataFrame) -> DataFrame:
        matched_features = indexed_df.select(
            "text_no", F.explode("features").alias("token")
        ).join(weights, "token")
        return matched_features.groupBy("text_no").agg(
            F.array(*map(F.sum, LABELS)).alias("evidence")
        )

    if (table := collect_if_small(weights, broadcast_entries)) is None:
        return with_lookup_results(df, sum_by_join)
    weight_columns = [np.append(table[label].to_numpy(), 0) for label in LABELS]
    broadcast_weights = df.sparkSession.sparkContext.broadcast(
        (table["token"].combine_chunks(), weight_columns)
    )

    @F.arrow_udf("array<bigint>")
    def sum_weights(features: pa.Array) -> pa.Array:
        vocabulary, weights_by_label = broadcast_weights.value
        feature_ids = (
            pc.index_in(features.flatten(), value_set=vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        row_indices = pc.list_parent_indices(features).to_numpy()
        sums = np.column_stack(
            [
                np.bincount(row_indices, column[feature_ids], len(features))
                for column in weights_by_label
            ]
        )
        offsets = np.arange(0, sums.size + 1, len(weights_by_label), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, sums.ravel().astype(np.int64))

    return df.withColumn("evidence", sum_weights("features"))


def _with_features(df: DataFrame, text_column: str) -> DataFrame:
    """Add ``features``: the text's distinct words with negation marking ("good" after a negator becomes "not good")."""
    normalized = F.lower(F.coalesce(text_column, F.lit("")))
    for apostrophe in "'’":
        normalized = F.replace(normalized, F.lit(apostrophe))
    tokenized = with_column_evaluated_once(
        df, "words", F.regexp_extract_all(normalized, F.lit(r"\p{L}+"), 0)
    )

    def mark_negation(word, index):
        preceding_words = (
            F.get("words", index - offset) for offset in range(1, _NEGATION_WINDOW + 1)
        )
        is_negated = F.greatest(
            *(previous.isin(NEGATORS) for previous in preceding_words)
        )
        return F.when(is_negated, F.concat(F.lit("not "), word)).otherwise(word)

    has_negator = F.exists("words", lambda word: word.isin(NEGATORS))
    features = F.when(has_negator, F.transform("words", mark_negation)).otherwise(
        F.col("words")
    )
    return tokenized.withColumn("features", F.array_distinct(features)).drop("words")
