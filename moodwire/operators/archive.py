"""Maintenance operations for the scored table, which is append-only and contains duplicates from replayed writes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions.labels import restore_score
from moodwire.functions.text import or_unknown
from moodwire.functions.times import parse_time, utc_date
from moodwire.operators.scoring import SentimentModel
from moodwire.sources.articles import with_event_date
from moodwire.sources.tables import SCORED_COLUMNS

STORED_COLUMNS = ("arrival_seq", *SCORED_COLUMNS)
# Uniquely identifies an article in both the table and the topic.
ARTICLE_KEY = ("id", "timestamp")

_TOTALS_KEY = ("period", "source", "sentiment")
# Sequence numbers are grouped into at most 65,536 buckets, each spanning this many bits.
_SPAN_BITS = 48


def compact(scored: DataFrame) -> DataFrame:
    """Deduplicate replayed writes, adding a ``copies`` count and an ``event_date`` (null if unknown).

    Counts from previously compacted rows are carried over.
    """
    copies = F.col("copies") if "copies" in scored.columns else F.lit(1)
    return (
        scored.groupBy(*(name for name in STORED_COLUMNS if name != "sentiment_score"))
        .agg(
            F.max("sentiment_score").alias("sentiment_score"),
            F.sum(copies).alias("copies"),
        )
        .withColumn("event_date", utc_date(parse_time(F.col("timestamp"))))
    )


def rescore(scored: DataFrame, scorer: SentimentModel) -> DataFrame:
    """Deduplicate and rescore rows, keeping the previous results in ``old_sentiment`` and ``old_score``."""
    deduplicated = scored.select(*STORED_COLUMNS).distinct()
    renames = {"sentiment": "old_sentiment", "sentiment_score": "old_score"}
    return scorer.with_sentiment(deduplicated.withColumnsRenamed(renames))


def label_transitions(rescored: DataFrame) -> DataFrame:
    """Return the article count and mean absolute score change for each pair of old and new labels."""
    score_delta = restore_score(F.col("sentiment_score")) - restore_score(
        F.col("old_score")
    )
    return rescored.groupBy(
        "old_sentiment", F.col("sentiment").alias("new_sentiment")
    ).agg(
        F.count("*").alias("article_count"),
        F.avg(F.abs(score_delta)).alias("avg_change"),
    )


def get_latest_versions(articles: DataFrame) -> DataFrame:
    """Return the latest row by ``arrival_seq`` for each non-empty ``id``, using map-side partial aggregation."""
    version = F.struct("arrival_seq", *articles.drop("id", "arrival_seq").columns)
    return (
        articles.filter(F.col("id") != "")
        .groupBy("id")
        .agg(F.max(version).alias("latest"))
        .select("id", "latest.*")
    )


def merge_versions(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert whole rows by ``id``, recording each row's outcome in ``merge_action``."""
    content = F.struct(*(name for name in SCORED_COLUMNS if name != "id"))
    joined = target.select("id", content.alias("old")).join(
        changes.select("id", content.alias("new")), "id", "full"
    )
    action = (
        F.when(F.isnull("new"), "kept")
        .when(F.isnull("old"), "inserted")
        .otherwise("updated")
    )
    merged = joined.select(
        "id", F.coalesce("new", "old").alias("row"), action.alias("merge_action")
    )
    return merged.select("id", "row.*", "merge_action")


def is_before(cut_off: Column) -> Column:
    """Return whether an article's event time is parseable and earlier than ``cut_off``. Never null."""
    return F.coalesce(parse_time(F.col("timestamp")) < cut_off, F.lit(False))


def daily_totals(scored: DataFrame, count: str) -> DataFrame:
    """Compute the row count and ``score_sum`` per ``period``, source and label, deduplicating replayed writes.

    ``count`` names the count column. The period is the event's UTC date as a string, or ``undated``.
    """
    period = F.coalesce(F.col("event_date").cast("string"), F.lit("undated")).alias(
        "period"
    )
    source = or_unknown(F.col("source")).alias("source")
    deduplicated = (
        with_event_date(scored)
        .select("arrival_seq", period, source, "sentiment", "sentiment_score")
        .distinct()
    )
    return deduplicated.groupBy(*_TOTALS_KEY).agg(
        F.count("*").alias(count), F.sum("sentiment_score").alias("score_sum")
    )


def combine_daily_totals(scored: DataFrame, expired_totals: DataFrame) -> DataFrame:
    """Return ``expired_count``, ``kept_count`` and the combined ``avg_score`` per period, source and label."""
    expired_count, kept_count = (
        F.coalesce(F.sum(name), F.lit(0)) for name in ("expired_count", "kept_count")
    )
    avg_score = F.sum("score_sum") / (expired_count + kept_count)
    all_totals = daily_totals(scored, "kept_count").unionByName(
        expired_totals, allowMissingColumns=True
    )
    return all_totals.groupBy(*_TOTALS_KEY).agg(
        expired_count.alias("expired_count"),
        kept_count.alias("kept_count"),
        avg_score.alias("avg_score"),
    )


def find_missing_messages(messages: DataFrame, scored: DataFrame) -> DataFrame:
    """Return the minimum ``arrival_seq``, as ``message_seq``, of each article in ``messages`` but not in ``scored``.

    Join keys are compared as strings with null-safe equality. Both sides are deduplicated by key first.
    """
    first_messages = messages.groupBy(*ARTICLE_KEY).agg(
        F.min("arrival_seq").alias("message_seq")
    )
    stored_keys = scored.select(
        *(F.col(name).alias(f"stored_{name}") for name in ARTICLE_KEY)
    ).distinct()
    join_conditions = [
        F.col(name).eqNullSafe(F.col(f"stored_{name}")) for name in ARTICLE_KEY
    ]
    return first_messages.join(stored_keys, join_conditions, "left_anti").select(
        "message_seq"
    )


def find_unused_seq_range(scored: DataFrame, count: int) -> int:
    """Return the start of a range of ``count`` consecutive unused ``arrival_seq`` values.

    Negative ranges are preferred because a stream's increasing sequence numbers would collide with higher ones.
    """
    bucket_bounds = scored.groupBy(F.shiftright("arrival_seq", _SPAN_BITS)).agg(
        F.min("arrival_seq"), F.max("arrival_seq")
    )
    used_ranges = sorted(
        [
            (low, high)
            for bucket, low, high in bucket_bounds.collect()
            if bucket is not None
        ]
        + [(0, 0)]
    )
    gaps = zip(
        [-(2**63), *(high + 1 for _, high in used_ranges)],
        [*(low for low, _ in used_ranges), 2**63],
    )
    candidate_stops = [stop for start, stop in gaps if stop - start >= max(count, 1)]
    if not candidate_stops:
        raise ValueError(
            f"the table has no {count} consecutive free values of arrival_seq"
        )
    return max(candidate_stops, key=lambda stop: (stop <= 0, stop)) - max(count, 1)
