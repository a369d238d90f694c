"""Reports on typed comments. A trailer is identified by its whitespace-trimmed video title."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.functions.evaluation import with_column_evaluated_once
from moodwire.functions.labels import COMMENT_LABELS, label_counts, valid_comment_label
from moodwire.functions.text import strip
from moodwire.functions.times import utc_date
from moodwire.operators.components import connected_components
from moodwire.operators.ranking import rank_by_count, top_rows, top_rows_per_group
from moodwire.sources.storage import broadcast_if_small, materialize

# Every fifth comment is held out from training as the test set.
_HOLD_OUT_EVERY = 5


def filter_titled(comments: DataFrame) -> DataFrame:
    """Trim ``video_title`` and drop comments where it is null or empty."""
    stripped = with_column_evaluated_once(
        comments, "video_title", strip(F.col("video_title"))
    )
    return stripped.filter(F.col("video_title") != "")


def filter_labelled(comments: DataFrame) -> DataFrame:
    """Return the comments whose ``sentiment`` is -1, 0 or 1."""
    return comments.filter(F.col("sentiment").between(-1, 1))


def with_posted_date(comments: DataFrame) -> DataFrame:
    """Add the UTC ``posted_date`` and drop comments with a null ``posted_at``."""
    timestamped = comments.filter(F.col("posted_at").isNotNull())
    return timestamped.withColumn("posted_date", utc_date(F.col("posted_at")))


def is_held_out() -> Column:
    """Return whether a comment belongs to the test set of the train/test split."""
    return F.col("comment_id") % _HOLD_OUT_EVERY == 0


def rank_trailers(comments: DataFrame) -> DataFrame:
    """Rank all trailers by comment count, with their video count and share of all comments."""
    counts = materialize(
        filter_titled(comments)
        .groupBy("video_title")
        .agg(
            F.count("*").alias("comment_count"),
            F.count_distinct(F.nullif("video_id", F.lit(""))).alias("video_count"),
        )
    )
    return rank_by_count(counts, "comment_count", "trailer_rank").select(
        *counts.columns,
        "trailer_rank",
        (F.col("comment_count") / F.col("total")).alias("share"),
    )


def sentiment_breakdown(comments: DataFrame) -> DataFrame:
    """Return each trailer's comment counts by label and the mean of its valid labels."""
    label = valid_comment_label(F.col("sentiment"))
    return (
        filter_titled(comments)
        .groupBy("video_title")
        .agg(
            *label_counts(label, COMMENT_LABELS),
            F.count_if(label.isNull()).alias("unlabelled_count"),
            F.avg(label).alias("avg_sentiment"),
        )
    )


def top_rated_trailers(comments: DataFrame, k: int = 20, z: float = 1.96) -> DataFrame:
    """Return the top ``k`` trailers by the lower confidence bound of their mean label.

    A raw mean would rank a trailer with a single positive comment first. Each trailer therefore gets
    one pseudocount per label (Laplace smoothing) and is ranked by its mean minus ``z`` standard errors.
    """
    positive = F.col("positive_count")
    negative = F.col("negative_count")
    labelled_count = positive + F.col("neutral_count") + negative
    smoothed_count = labelled_count + len(COMMENT_LABELS)
    smoothed_mean = (positive - negative) / smoothed_count
    variance = (
        positive + negative + 2
    ) / smoothed_count - smoothed_mean * smoothed_mean
    rated = sentiment_breakdown(filter_labelled(comments)).select(
        "video_title",
        labelled_count.alias("labelled_count"),
        "avg_sentiment",
        (smoothed_mean - z * F.sqrt(variance / (smoothed_count + 1))).alias(
            "lower_bound"
        ),
    )
    return top_rows(rated, k, [F.desc("lower_bound"), "video_title"]).select(
        "place", *rated.columns
    )


def sentiment_over_time(comments: DataFrame) -> DataFrame:
    """Return the daily and cumulative mean label per trailer and day."""
    daily_totals = (
        filter_titled(with_posted_date(filter_labelled(comments)))
        .groupBy("video_title", "posted_date")
        .agg(F.count("*").alias("comment_count"), F.sum("sentiment").alias("label_sum"))
    )
    running_window = Window.partitionBy("video_title").orderBy("posted_date")
    running_count = F.sum("comment_count").over(running_window)
    return daily_totals.select(
        "video_title",
        "posted_date",
        F.datediff("posted_date", F.min("posted_date").over(running_window)).alias(
            "day_number"
        ),
        "comment_count",
        (F.col("label_sum") / F.col("comment_count")).alias("day_avg"),
        running_count.alias("running_count"),
        (F.sum("label_sum").over(running_window) / running_count).alias("running_avg"),
    )


def rank_daily_trailers(comments: DataFrame, k: int = 10) -> DataFrame:
    """Return each day's top ``k`` trailers by comment count, with their overall rank the day before.

    To avoid a full sort per day, the previous rank is computed only for the top k, by counting the
    trailers ranked ahead. Those few rows are broadcast, so a high-volume day does not skew the join.
    """
    counts = materialize(
        filter_titled(with_posted_date(comments))
        .groupBy("posted_date", "video_title")
        .agg(F.count("*").alias("comment_count"))
    )
    order = [F.desc("comment_count"), "video_title"]
    daily_top = materialize(top_rows_per_group(counts, ["posted_date"], k, order))
    previous_day = counts.select(
        F.date_add("posted_date", 1).alias("posted_date"),
        F.col("video_title").alias("rival"),
        F.col("comment_count").alias("rival_count"),
    )
    previous_counts = previous_day.withColumnsRenamed(
        {"rival": "video_title", "rival_count": "past_count"}
    )
    top_with_previous = broadcast_if_small(
        materialize(daily_top.join(previous_counts, ["posted_date", "video_title"]))
    )
    ranks_at_or_above = (F.col("rival_count") > F.col("past_count")) | (
        (F.col("rival_count") == F.col("past_count"))
        & (F.col("rival") <= F.col("video_title"))
    )
    previous_ranks = (
        top_with_previous.join(previous_day, "posted_date")
        .filter(ranks_at_or_above)
        .groupBy("posted_date", "place")
        .agg(F.count("*").cast("int").alias("previous_place"))
    )
    return daily_top.join(previous_ranks, ["posted_date", "place"], "left")


def group_linked_videos(comments: DataFrame) -> DataFrame:
    """Group videos connected by shared titles, such as renames and re-uploads.

    Each video is linked to the minimum video ID of each of its titles rather than pairwise, so a
    title produces one edge per video. Aggregates are materialized before being joined back,
    which lets Spark split a skewed join on a generic title or a very large group across tasks.
    """
    video_titles = materialize(
        comments.filter(F.col("video_id") != "")
        .groupBy("video_id", strip(F.col("video_title")).alias("video_title"))
        .agg(F.count("*").alias("comment_count"))
    )
    titled = video_titles.filter(F.col("video_title") != "")
    min_video_ids = materialize(
        titled.groupBy("video_title").agg(F.min("video_id").alias("other"))
    )
    edges = titled.join(min_video_ids, "video_title").select(
        F.col("video_id").alias("node"), "other"
    )
    roots = connected_components(edges).withColumnRenamed("node", "video_id")
    videos = materialize(
        video_titles.groupBy("video_id")
        .agg(F.sum("comment_count").alias("comment_count"))
        .join(roots, "video_id", "left")
        .select(
            "video_id",
            F.coalesce("root", "video_id").alias("group_id"),
            "comment_count",
        )
    )
    size_aggs = F.count("*").alias("group_videos"), F.sum("comment_count").alias(
        "group_comments"
    )
    groups = materialize(videos.groupBy("group_id").agg(*size_aggs))
    return videos.join(groups, "group_id").select(
        *videos.columns, "group_videos", "group_comments"
    )
