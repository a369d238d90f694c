"""Sentiment trends over time. An article's event time is its ingestion ``timestamp``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.functions.evaluation import with_column_evaluated_once
from moodwire.functions.labels import LABELS, NEGATIVE, label_counts
from moodwire.functions.text import keywords
from moodwire.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    parse_time,
    period_number,
    period_start,
    utc_date,
)
from moodwire.operators.ordered import (
    trailing_sum,
    with_blocks,
    with_preceding_aggregate,
)
from moodwire.operators.ranking import top_rows_per_group

TREND_SCHEMA = (
    "window_start timestamp, window_end timestamp, sentiment string, "
    "article_count bigint, avg_score double"
)
# The initial watermark is 1970 and would drop earlier events. Shift year 1 past it, in whole weeks.
_WATERMARK_SHIFT = 105_000 * 7 * DAY


def with_event_time(articles: DataFrame) -> DataFrame:
    """Add ``event_time`` and drop articles whose timestamp is missing or unparseable."""
    parsed = with_column_evaluated_once(
        articles, "event_time", parse_time(F.col("timestamp"))
    )
    return parsed.filter(F.col("event_time").isNotNull())


def event_date() -> Column:
    """Return the UTC date of the event time."""
    return utc_date(F.col("event_time")).alias("event_date")


def event_hour() -> Column:
    """Return the event time as whole hours since the epoch."""
    return period_number(F.col("event_time"), HOUR).alias("hour")


def sliding_trend(
    scored: DataFrame,
    window_duration: str = "5 minutes",
    slide_duration: str = "1 minute",
    lateness: str | None = None,
) -> DataFrame:
    """Compute the article count and mean score per label and sliding window. Supports streaming.

    ``lateness`` sets the watermark delay, after which a stream finalizes a window and evicts its state.
    """
    articles, shift = with_event_time(scored), 0
    if lateness:
        shift = _WATERMARK_SHIFT
        articles = articles.withColumn(
            "event_time", _shift_timestamp("event_time", shift)
        )
        articles = articles.withWatermark("event_time", lateness)
    return (
        articles.groupBy(
            F.window("event_time", window_duration, slide_duration), "sentiment"
        )
        .agg(
            F.count("*").alias("article_count"),
            F.avg("sentiment_score").alias("avg_score"),
        )
        .select(
            _shift_timestamp("window.start", -shift).alias("window_start"),
            _shift_timestamp("window.end", -shift).alias("window_end"),
            *["sentiment", "article_count", "avg_score"],
        )
    )


def _shift_timestamp(timestamp_col: str, seconds: int) -> Column:
    return F.timestamp_micros(
        F.unix_micros(timestamp_col) + seconds * MICROS_PER_SECOND
    )


def daily_label_shares(scored: DataFrame) -> DataFrame:
    """Compute each label's daily share of articles and the direction of its day-over-day change."""
    daily_counts = (
        with_event_time(scored)
        .groupBy(event_date())
        .agg(F.count("*").alias("total"), *label_counts(F.col("sentiment")))
    )
    counts = daily_counts.withColumnsRenamed(
        {f"{label}_count": label for label in LABELS}
    ).unpivot(["event_date", "total"], list(LABELS), "sentiment", "article_count")
    previous_day = (
        Window.partitionBy("sentiment")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-1, -1)
    )
    count = F.col("article_count")
    total = F.col("total")
    previous_count = F.max(count).over(previous_day)
    previous_total = F.max(total).over(previous_day)
    # Cross-multiplying in wide decimals compares the fractions exactly at any table size.
    change = (
        count.cast("decimal(18)") * previous_total
        - previous_count.cast("decimal(18)") * total
    )
    return counts.select(
        "event_date",
        "sentiment",
        "article_count",
        (count / total).alias("share"),
        (previous_count / previous_total).alias("previous_share"),
        F.when(change > 0, "up")
        .when(change < 0, "down")
        .when(change == 0, "flat")
        .alias("direction"),
    )


def hourly_negative_counts(scored: DataFrame) -> DataFrame:
    """Count total and negative articles per epoch hour. Supports streaming."""
    negative_count = F.count_if(F.col("sentiment") == NEGATIVE)
    return (
        with_event_time(scored)
        .groupBy(event_hour())
        .agg(
            F.count("*").alias("article_count"), negative_count.alias("negative_count")
        )
    )


def detect_negative_spikes(
    hourly_counts: DataFrame,
    baseline_hours: int = 24,
    min_negative: int = 3,
    factor_pct: int = 150,
) -> DataFrame:
    """Return hours whose negative share exceeds ``factor_pct`` percent of the trailing baseline."""
    with_baseline = hourly_counts.select(
        period_start(F.col("hour"), HOUR).alias("hour_start"),
        "article_count",
        "negative_count",
        trailing_sum("article_count", [], "hour", baseline_hours).alias("base_count"),
        trailing_sum("negative_count", [], "hour", baseline_hours).alias(
            "base_negative"
        ),
    )
    scaled_share = (
        F.col("negative_count").cast("decimal(15)") * F.col("base_count") * 100
    )
    scaled_threshold = (
        F.col("base_negative").cast("decimal(15)") * F.col("article_count") * factor_pct
    )
    return with_baseline.filter(
        (F.col("negative_count") >= min_negative) & (scaled_share > scaled_threshold)
    )


def rising_keywords(
    scored: DataFrame, k: int = 5, baseline_hours: int = 24, min_articles: int = 2
) -> DataFrame:
    """Return each hour's top headline keywords by lift over the trailing baseline, with mean scores.

    Replayed rows are deduplicated. ``lift`` uses add-one smoothing (one article per hour on both
    sides), so that rare words don't dominate.
    """
    articles = (
        with_event_time(scored)
        .select("arrival_seq", event_hour(), "title", "sentiment_score")
        .distinct()
    )
    hourly = (
        articles.withColumn(
            "word", F.explode(F.array_distinct(keywords(F.col("title"))))
        )
        .groupBy("hour", "word")
        .agg(
            F.count("*").alias("article_count"),
            F.avg("sentiment_score").alias("avg_score"),
        )
        .withColumn(
            "earlier_count",
            trailing_sum("article_count", ["word"], "hour", baseline_hours),
        )
        .filter(F.col("article_count") >= min_articles)
        .withColumn("lift", smoothed_lift("article_count", baseline_hours))
    )
    return top_rows_per_group(hourly, ["hour"], k, [F.desc("lift"), "word"]).select(
        period_start(F.col("hour"), HOUR).alias("hour_start"),
        *["place", "word", "article_count", "earlier_count", "lift", "avg_score"],
    )


def smoothed_lift(count_col: str, num_periods: int) -> Column:
    """Divide ``count_col`` by the per-period mean of ``earlier_count``, with add-one smoothing."""
    return (F.col(count_col) * num_periods + num_periods) / (
        F.col("earlier_count") + num_periods
    )


def lateness_report(
    articles: DataFrame, allowed_minutes: Sequence[int] = (0, 1, 5, 10, 60, 1440)
) -> DataFrame:
    """Count the articles that would be late under each watermark delay.

    An article's lateness is the maximum event time among earlier arrivals minus its own event time.
    """
    times = with_blocks(
        with_event_time(articles).select("arrival_seq", "event_time"),
        "arrival_seq",
        like=articles,
    )
    with_running_max = with_preceding_aggregate(
        times, [], "arrival_seq", "event_time", F.max, F.greatest
    )
    lateness = micros_between(F.col("event_time"), F.col("preceding"))
    delay_stats = [
        F.struct(
            F.lit(minutes).alias("allowed_minutes"),
            F.count("*").alias("timed_count"),
            F.count_if(lateness > minutes * MINUTE * MICROS_PER_SECOND).alias(
                "late_count"
            ),
        )
        for minutes in allowed_minutes
    ]
    return (
        with_running_max.agg(F.array(*delay_stats).alias("allowances"))
        .select(F.inline("allowances"))
        .withColumn("late_share", F.try_divide("late_count", "timed_count"))
    )
