"""Reports on scored articles: labels, sources, topics and individual headlines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodwire.functions.labels import (
    LABELS,
    NEGATIVE,
    POSITIVE,
    label_counts,
    label_of,
    restore_score,
)
from moodwire.functions.text import or_unknown, shorten
from moodwire.operators.matching import KeywordMatcher
from moodwire.operators.ranking import share_of, top_distinct_rows_per_group
from moodwire.operators.trends import event_date, with_event_time
from moodwire.sources.storage import materialize


def count_all_labels(counts: DataFrame) -> DataFrame:
    """Sum ``article_count`` per ``sentiment``, including standard labels that have no articles."""
    zero_counts = counts.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(LABELS))).alias("sentiment"),
        F.lit(0).alias("article_count"),
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in counts.columns if name != "sentiment"
    ]
    return (
        counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("sentiment")
        .agg(*sum_exprs)
    )


def label_distribution(scored: DataFrame) -> DataFrame:
    """Return the article count, share and mean score for each label."""
    articles = scored.select(
        "sentiment", F.lit(1).alias("article_count"), "sentiment_score"
    )
    avg_score = F.try_divide("sentiment_score", "article_count")
    return count_all_labels(articles).select(
        "sentiment",
        "article_count",
        share_of("article_count").alias("share"),
        avg_score.alias("avg_score"),
    )


def threshold_sweep(
    scored: DataFrame, threshold_pcts: Sequence[int] = (5, 10, 25, 50)
) -> DataFrame:
    """Return the label counts at each threshold and the number of stored labels that would change."""

    def evaluate_threshold(threshold_pct: int):
        label = label_of(F.col("score"), threshold_pct / 100)
        changed_count = F.count_if(label != F.col("sentiment")).alias("changed_count")
        return F.struct(
            F.lit(threshold_pct).alias("threshold_pct"),
            *label_counts(label),
            changed_count,
        )

    scores = scored.select(
        "sentiment", restore_score(F.col("sentiment_score")).alias("score")
    )
    results = scores.agg(
        F.array(*map(evaluate_threshold, threshold_pcts)).alias("outcomes")
    )
    return results.select(F.inline("outcomes"))


def latest_per_source(scored: DataFrame, k: int = 20) -> DataFrame:
    """Return the last ``k`` articles to arrive per source, newest first. Replayed rows are deduplicated."""
    headlines = scored.select(
        or_unknown(F.col("source")).alias("source"),
        "arrival_seq",
        shorten(F.col("title")).alias("short_title"),
        "sentiment",
        "sentiment_score",
    )
    latest = top_distinct_rows_per_group(
        headlines, ["source"], k, [F.desc("arrival_seq")]
    )
    return latest.select("source", "place", *headlines.columns[1:])


def extremes_per_day(scored: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` positive and negative headlines per day. Replayed rows are deduplicated."""
    detail_cols = ["arrival_seq", "title", "source", "sentiment_score"]
    non_neutral = with_event_time(
        scored.filter(F.col("sentiment").isin(POSITIVE, NEGATIVE))
    ).select(event_date(), "sentiment", *detail_cols)
    score = F.col("sentiment_score")
    strongest_first = F.when(F.col("sentiment") == POSITIVE, -score).otherwise(score)
    group_keys = ["event_date", "sentiment"]
    extremes = top_distinct_rows_per_group(
        non_neutral, group_keys, k, [strongest_first, "arrival_seq"]
    )
    return extremes.select(*group_keys, "place", *detail_cols)


def source_summary(scored: DataFrame) -> DataFrame:
    """Return the article count, distinct URL count, label counts and score statistics per source."""
    return scored.groupBy(or_unknown(F.col("source")).alias("source")).agg(
        F.count("*").alias("article_count"),
        F.count_distinct(F.nullif("id", F.lit(""))).alias("url_count"),
        *label_counts(F.col("sentiment")),
        F.avg("sentiment_score").alias("avg_score"),
        F.min("sentiment_score").alias("min_score"),
        F.max("sentiment_score").alias("max_score"),
    )


def score_percentiles(
    scored: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    accuracy: int = 1000,
) -> DataFrame:
    """Approximate score percentiles per source, with a relative rank error of at most 1/``accuracy``."""
    estimates = F.percentile_approx(
        "sentiment_score", [p / 100 for p in percentiles], accuracy
    )
    return (
        scored.groupBy(or_unknown(F.col("source")).alias("source"))
        .agg(F.count("*").alias("article_count"), estimates.alias("estimates"))
        .select(
            "source",
            "article_count",
            *(
                F.col("estimates")[i].alias(f"p{p:02d}")
                for i, p in enumerate(percentiles)
            ),
        )
    )


def topic_breakdown(scored: DataFrame, topic_keywords: DataFrame) -> DataFrame:
    """Return sentiment statistics for every tracked topic, ranked by matching article count."""
    mentions = KeywordMatcher(topic_keywords, "topic").tag(scored, ["title", "text"])
    # Union a null-label row per keyword so that topics with no mentions stay in the result.
    totals = (
        mentions.select("topic", "sentiment", "sentiment_score")
        .unionByName(topic_keywords.select("topic"), allowMissingColumns=True)
        .groupBy("topic")
        .agg(
            F.count("sentiment").alias("article_count"),
            *label_counts(F.col("sentiment")),
            F.avg("sentiment_score").alias("avg_score"),
        )
    )
    return totals.withColumn(
        "topic_rank", F.rank().over(Window.orderBy(F.desc("article_count")))
    )


def source_sentiment_bias(
    scored: DataFrame, topic_keywords: DataFrame, min_articles: int = 5
) -> DataFrame:
    """Return each source's mean score minus the mean score of all other sources, per topic.

    Comparing within a topic separates a source's tone from its topic selection. Both the source
    and the other sources combined must have at least ``min_articles`` on the topic.
    """
    mentions = KeywordMatcher(topic_keywords, "topic").tag(scored, ["title", "text"])
    source_totals = materialize(
        mentions.groupBy("topic", or_unknown(F.col("source")).alias("source")).agg(
            F.count("*").alias("article_count"),
            F.sum("sentiment_score").alias("score_sum"),
        )
    )
    topic_totals = source_totals.groupBy("topic").agg(
        F.sum("article_count").alias("topic_count"),
        F.sum("score_sum").alias("topic_sum"),
    )
    count = F.col("article_count")
    other_count = F.col("topic_count") - F.col("article_count")
    mean = F.col("score_sum") / count
    other_mean = (F.col("topic_sum") - F.col("score_sum")) / other_count
    return (
        source_totals.join(topic_totals, "topic")
        .filter((count >= min_articles) & (other_count >= min_articles))
        .select(
            "topic",
            "source",
            "article_count",
            mean.alias("avg_score"),
            other_mean.alias("others_avg_score"),
            (mean - other_mean).alias("slant"),
        )
    )
