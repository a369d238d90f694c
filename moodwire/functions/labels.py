"""Sentiment labels: strings for articles, and -1, 0 or 1 for comments."""

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE = "positive"
NEUTRAL = "neutral"
NEGATIVE = "negative"
LABELS = (POSITIVE, NEUTRAL, NEGATIVE)
COMMENT_LABELS = (1, 0, -1)

# Minimum absolute score for a non-neutral label.
DEFAULT_THRESHOLD = 0.05


def label_of(
    score: Column, threshold: float = DEFAULT_THRESHOLD, labels: tuple = LABELS
) -> Column:
    """Label a score as positive, neutral or negative. A score exactly at either threshold is non-neutral."""
    positive, neutral, negative = labels
    return (
        F.when(score >= threshold, positive)
        .when(score <= -threshold, negative)
        .otherwise(neutral)
    )


def restore_score(stored_score: Column) -> Column:
    """Recover a four-decimal score from its stored 32-bit float representation."""
    return F.rint(stored_score.cast("double") * 10_000) / 10_000


def parse_comment_label(text: Column) -> Column:
    """Parse -1, 0 or 1 from an optional minus and ASCII digits, or return null. "01" is valid; "+1" is not."""
    return F.when(text.rlike(r"^-?0*[01]\z"), text.try_cast("int"))


def valid_comment_label(label: Column) -> Column:
    """Return the label if it is -1, 0 or 1, otherwise null."""
    return F.when(label.between(-1, 1), label)


def label_counts(label: Column, labels: tuple = LABELS) -> list[Column]:
    """Return aggregate expressions for ``positive_count``, ``neutral_count`` and ``negative_count``."""
    return [
        F.count_if(label == value).alias(f"{name}_count")
        for name, value in zip(LABELS, labels)
    ]
