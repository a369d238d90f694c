"""Sessionize each trailer's comments into bursts separated by an inactivity gap.

Comments are pre-aggregated into time buckets as long as the session gap, so all comments in a bucket
belong to the same burst. This leaves at most one row per trailer and bucket, regardless of comment volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodwire.functions.labels import valid_comment_label
from moodwire.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    period_number,
)
from moodwire.operators.comments import filter_titled

PARTIAL_BURST_SCHEMA = (
    "video_title string, first_at timestamp, last_at timestamp, "
    "comment_count bigint, labelled_count bigint, label_sum bigint"
)
# An inactivity gap longer than this ends a burst.
SESSION_GAP_SECONDS = 30 * MINUTE


def build_partial_bursts(
    comments: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Aggregate comments into one partial burst per trailer and time bucket."""
    label = valid_comment_label(F.col("sentiment"))
    return (
        filter_titled(comments.filter(F.col("posted_at").isNotNull()))
        .groupBy(
            "video_title", period_number(F.col("posted_at"), gap_seconds).alias("slot")
        )
        .agg(
            F.min("posted_at").alias("first_at"),
            F.max("posted_at").alias("last_at"),
            F.count("*").alias("comment_count"),
            F.count(label).alias("labelled_count"),
            F.sum(label).alias("label_sum"),
        )
        .drop("slot")
    )


def merge_partial_bursts(
    partial_bursts: DataFrame, keys: list[str], gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge partial bursts with the same keys that overlap or are at most ``gap_seconds`` apart."""
    window = Window.partitionBy(*keys).orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_burst = (
        micros_between(max_previous_end, F.col("first_at"))
        > gap_seconds * MICROS_PER_SECOND
    )
    return (
        partial_bursts.withColumn("opens", is_new_burst)
        .withColumn("burst", F.count_if("opens").over(window))
        .groupBy(*keys, "burst")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *(
                F.sum(name).alias(name)
                for name in ("comment_count", "labelled_count", "label_sum")
            ),
        )
        .drop("burst")
    )


def summarize_bursts(
    partial_bursts: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge partial bursts and return each burst's time range, comment count and average sentiment."""
    avg_sentiment = F.try_divide("label_sum", "labelled_count").alias("avg_sentiment")
    return merge_partial_bursts(partial_bursts, ["video_title"], gap_seconds).select(
        "video_title", "first_at", "last_at", "comment_count", avg_sentiment
    )
