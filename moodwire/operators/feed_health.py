"""Feed health reports: failures, page overlap, headline edits, latency and distinct URL counts."""

from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions.labels import label_of
from moodwire.functions.text import clean_text, or_unknown
from moodwire.functions.times import (
    MICROS_PER_SECOND,
    floor_div,
    micros_between,
    utc_date,
)
from moodwire.operators.feed import (
    SIGHTING_ORDER,
    earliest,
    get_first_sightings,
    extract_sightings,
    is_successful,
)
from moodwire.operators.ordered import with_preceding_aggregate
from moodwire.operators.scoring import SentimentModel
from moodwire.sources.storage import materialize

# Delays are whole seconds, so the block width bounds the number of distinct values per block.
_DELAY_BLOCK_SECONDS = 1 << 16
# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14


def _listed_articles() -> Column:
    """Return the non-null articles of a successful response; an empty array otherwise."""
    return F.coalesce(F.when(is_successful(), F.array_compact("articles")), F.array())


def _url_count() -> Column:
    """Return the number of distinct non-empty URLs in a successful response; 0 otherwise."""
    return F.size(
        F.array_distinct(F.array_remove(F.array_compact(_listed_articles().url), ""))
    )


def payload_summary(decoded: DataFrame) -> DataFrame:
    """Return each decoded response's outcome, error message, article count and URL count."""
    return decoded.select(
        "poll_id",
        "outcome",
        F.when(F.col("outcome") == "error", F.col("message")).alias("message"),
        F.size(_listed_articles()).alias("article_count"),
        _url_count().alias("url_count"),
    )


def failures_by_day(responses: DataFrame) -> DataFrame:
    """Count failed responses per day and message, with their share of the day's responses."""
    counts = responses.groupBy(
        utc_date(F.col("fetched_at")).alias("fetch_date"),
        F.when(~is_successful(), or_unknown(F.col("message"))).alias("message"),
    ).agg(
        F.count("*").alias("failure_count"),
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
    )
    # Messages can be high-cardinality (e.g. contain a request ID), so avoid a window partitioned by day.
    totals = responses.groupBy(
        utc_date(F.col("fetched_at")).alias("fetch_date")
    ).count()
    return (
        counts.filter(F.col("message").isNotNull())
        .join(totals, "fetch_date")
        .withColumn("share", F.col("failure_count") / F.col("count"))
        .drop("count")
    )


def sighting_history(sightings: DataFrame) -> DataFrame:
    """Return each URL's first sighting, sighting count, distinct title count and last seen time."""
    per_title = sightings.groupBy("id", "title").agg(
        earliest(["title", "source"]).alias("first"),
        F.count("*").alias("sighting_count"),
        F.max("fetched_at").alias("last_seen_at"),
    )
    per_url = per_title.groupBy("id").agg(
        F.min("first").alias("first"),
        F.sum("sighting_count").alias("sighting_count"),
        F.count("title").alias("title_count"),
        F.max("last_seen_at").alias("last_seen_at"),
    )
    return per_url.select(
        "id", "first.*", "sighting_count", "title_count", "last_seen_at"
    )


def ingest_funnel(responses: DataFrame) -> DataFrame:
    """Count the sightings per day that were duplicates, had an empty headline or were published."""
    fetch_date = utc_date(F.col("fetched_at")).alias("fetch_date")
    fetch_counts = responses.groupBy(fetch_date).agg(
        F.count("*").alias("response_count"),
        F.count_if(~is_successful()).alias("failed_count"),
        F.sum(F.size(_listed_articles())).alias("sighting_count"),
    )
    flagged_sightings = extract_sightings(responses).select(
        "id",
        "poll_id",
        "article_pos",
        fetch_date,
        (clean_text(F.col("title")) != "").alias("usable"),
    )
    deduplicated_counts = (
        get_first_sightings(flagged_sightings)
        .groupBy("fetch_date")
        .agg(
            F.count_if(~F.col("usable")).alias("empty_title_count"),
            F.count_if("usable").alias("published_count"),
        )
    )
    duplicate_count = (
        F.col("sighting_count") - F.col("empty_title_count") - F.col("published_count")
    )
    return (
        fetch_counts.join(deduplicated_counts, "fetch_date", "left")
        .fillna(0)
        .select(
            *fetch_counts.columns,
            duplicate_count.alias("repeated_count"),
            "empty_title_count",
            "published_count"
        )
    )


def page_gaps(responses: DataFrame) -> DataFrame:
    """Summarize new URLs per page by day, to check whether the feed is polled often enough.

    A page holds only the newest articles. If all of its URLs are new, it doesn't overlap the previous
    page and articles in between may have been missed. This counts as a gap, as does the first page.
    """
    pages = responses.select(
        "poll_id",
        utc_date(F.col("fetched_at")).alias("fetch_date"),
        _url_count().alias("urls"),
    )
    new_urls_per_poll = (
        url_candidates(extract_sightings(responses))
        .groupBy(F.col("first_poll_id").alias("poll_id"))
        .count()
    )
    new_url_count = F.coalesce("count", F.lit(0))
    return (
        pages.filter(F.col("urls") > 0)
        .join(new_urls_per_poll, "poll_id", "left")
        .groupBy("fetch_date")
        .agg(
            F.count("*").alias("page_count"),
            F.count_if(new_url_count == F.col("urls")).alias("gap_count"),
            F.max(new_url_count).alias("most_new_urls"),
            (F.sum(new_url_count) / F.sum("urls")).alias("new_share"),
        )
    )


def edit_effects(sightings: DataFrame, scorer: SentimentModel) -> DataFrame:
    """Report how labels would change if ingestion kept each URL's last headline instead of its first.

    Only counts URLs whose two cleaned headlines differ and are both non-empty.
    """
    title_version = F.struct(*SIGHTING_ORDER, "title")
    first_last_titles = (
        sightings.filter(F.col("id") != "")
        .groupBy("id")
        .agg(
            F.min(title_version).title.alias("first_title"),
            F.max(title_version).title.alias("last_title"),
        )
    )
    first = F.col("first_title")
    last = F.col("last_title")
    edited = (
        first_last_titles.filter(first != last)
        .select(
            clean_text(first).alias("first_title"), clean_text(last).alias("last_title")
        )
        .filter((first != last) & (first != "") & (last != ""))
    )
    scored = scorer.with_score(
        scorer.with_score(edited, "first_title", "before"), "last_title", "after"
    )
    score_before = F.col("before")
    score_after = F.col("after")
    return scored.groupBy(
        label_of(score_before, scorer.threshold).alias("first_sentiment"),
        label_of(score_after, scorer.threshold).alias("last_sentiment"),
    ).agg(
        F.count("*").alias("article_count"),
        F.avg(score_after - score_before).alias("avg_shift"),
    )


def publication_delays(sightings: DataFrame) -> DataFrame:
    """Compute exact percentiles of the seconds from publication to first sighting, per source.

    Percentiles come from a cumulative histogram, which avoids collecting a source's delays in one task.
    """
    delay_micros = micros_between(F.col("published_at"), F.col("fetched_at"))
    delays = sightings.filter(F.col("id") != "").select(
        "id",
        "poll_id",
        "article_pos",
        "source",
        floor_div(delay_micros, MICROS_PER_SECOND).alias("delay"),
    )
    histogram = (
        get_first_sightings(delays)
        .filter(F.col("delay").isNotNull())
        .groupBy("source", "delay")
        .agg(F.count("*").alias("articles"))
        .withColumn("block", floor_div(F.col("delay"), _DELAY_BLOCK_SECONDS))
    )
    totals = materialize(
        histogram.groupBy("source").agg(F.sum("articles").alias("article_count"))
    )
    cumulative = with_preceding_aggregate(
        histogram, ["source"], "delay", "articles", F.sum, add
    )
    cumulative_count = F.coalesce("preceding", F.lit(0)) + F.col("articles")

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(
                cumulative_count * 100 >= F.col("article_count") * percent,
                F.col("delay"),
            )
        )

    return (
        cumulative.join(totals, "source")
        .groupBy("source", "article_count")
        .agg(
            F.sum(F.when(F.col("delay") < 0, F.col("articles")).otherwise(0)).alias(
                "early_count"
            ),
            percentile(50).alias("median_seconds"),
            percentile(95).alias("p95_seconds"),
            F.max("delay").alias("max_seconds"),
        )
    )


def daily_url_sketches(sightings: DataFrame) -> DataFrame:
    """Return the sighting count and a mergeable HyperLogLog sketch of URLs per source and day."""
    return (
        sightings.filter(F.col("id") != "")
        .groupBy("source", utc_date(F.col("fetched_at")).alias("fetch_date"))
        .agg(
            F.count("*").alias("sighting_count"),
            F.hll_sketch_agg("id", _SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_urls(sketches: DataFrame, period: Column) -> DataFrame:
    """Merge daily sketches per source and ``period`` (e.g. month) and estimate the distinct URL count."""
    return sketches.groupBy("source", period.alias("period")).agg(
        F.sum("sighting_count").alias("sighting_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_urls"),
    )


def url_candidates(sightings: DataFrame) -> DataFrame:
    """Return the distinct non-empty URLs with their first poll ID and sighting count."""
    return (
        sightings.filter(F.col("id") != "")
        .groupBy("id")
        .agg(
            F.min("poll_id").alias("first_poll_id"),
            F.count("*").alias("sighting_count"),
        )
    )
