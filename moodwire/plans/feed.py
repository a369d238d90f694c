"""Queries on news feed responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.functions.text import clean_text
from moodwire.jobs import feed_archive
from moodwire.operators import feed, feed_health
from moodwire.operators.scoring import Scorer
from moodwire.sources.storage import scratch_folder
from moodwire.sources.tables import read_feed_responses, read_table
from moodwire.sources.topics import FolderTopic


def _read_article_occurrences(
    spark: SparkSession, data_dir: str, *article_fields: str
) -> DataFrame:
    return feed.extract_sightings(read_feed_responses(spark, data_dir, *article_fields))


def feed_payload_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw response bodies and classify each as successful, failed or unreadable."""
    payloads = read_table(spark, data_dir, "feed_payloads")
    decoded, quarantined = feed_archive.decode_responses(
        payloads, scratch_folder(spark, "responses").uri
    )
    return feed_health.payload_summary(
        decoded.unionByName(quarantined, allowMissingColumns=True)
    )


def feed_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise feed failures by day and error message."""
    return feed_health.failures_by_day(read_table(spark, data_dir, "feed_responses"))


def feed_article_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten successful responses to one row per article occurrence, with defaults filled in."""
    return _read_article_occurrences(spark, data_dir).select(
        *["poll_id", "article_pos", "fetched_at", "id", "title", "description"],
        *["source", "language", "published_at"],
    )


def article_keyword_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the English articles that mention the default search keyword."""
    occurrences = _read_article_occurrences(
        spark, data_dir, "url", "title", "description", "language"
    )
    return feed.filter_by_keyword(occurrences).select(
        "poll_id", "article_pos", "id", "title", "matched_in"
    )


def newest_articles_per_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest English articles matching each tracked keyword."""
    occurrences = _read_article_occurrences(
        spark, data_dir, "url", "title", "description", "published_at", "language"
    )
    return feed.latest_per_keyword(
        occurrences, read_table(spark, data_dir, "topic_keywords")
    )


def first_seen_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first occurrence of each URL, with its occurrence count and last-seen time."""
    return feed_health.sighting_history(
        _read_article_occurrences(spark, data_dir, "url", "title", "source")
    )


def article_text_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip links and special characters from each article's headline and description."""
    return _read_article_occurrences(spark, data_dir, "title", "description").select(
        "poll_id",
        "article_pos",
        clean_text(F.col("title")).alias("title"),
        clean_text(F.col("description")).alias("text"),
    )


def feed_new_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish feed articles that are not yet in the scored table."""
    work_dir = scratch_folder(spark, "new-articles").uri
    published = feed_archive.publish_new_articles(
        read_feed_responses(spark, data_dir, "url", "title", "description", "source"),
        read_table(spark, data_dir, "scored_articles"),
        FolderTopic(spark, f"{work_dir}/topic"),
        f"{work_dir}/seen",
    )
    return published.select("id", "poll_id", "title", "source")


def feed_backfill_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, score and store a whole archive of responses in one batch."""
    return feed_archive.backfill(
        read_feed_responses(spark, data_dir, "url", "title", "description", "source"),
        Scorer(read_table(spark, data_dir, "sentiment_lexicon")),
        scratch_folder(spark, "backfill").uri,
    )


def feed_ingest_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetched articles per day by ingestion outcome: duplicate, empty headline or published."""
    return feed_health.ingest_funnel(
        read_feed_responses(spark, data_dir, "url", "title")
    )


def feed_page_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages per day with no previously seen URL, a sign that the poller may have missed articles."""
    return feed_health.page_gaps(read_feed_responses(spark, data_dir, "url"))


def edited_headline_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how headline edits dropped by deduplication at ingestion would have changed the labels."""
    scorer = Scorer(read_table(spark, data_dir, "sentiment_lexicon"))
    return feed_health.edit_effects(
        _read_article_occurrences(spark, data_dir, "url", "title"), scorer
    )


def feed_delay_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise publication-to-ingestion latency per source."""
    return feed_health.publication_delays(
        _read_article_occurrences(spark, data_dir, "url", "source", "published_at")
    )


def approx_distinct_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct articles per source, daily and overall (``all``), from stored daily sketches."""
    responses = read_feed_responses(spark, data_dir, "url", "source")
    sketches = feed_archive.store_url_sketches(
        responses, scratch_folder(spark, "sketches").uri
    )
    periods = F.explode(F.array(F.col("fetch_date").cast("string"), F.lit("all")))
    return feed_health.estimate_urls(
        sketches.withColumn("period", periods), F.col("period")
    )


def approx_unseen_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed URLs that are definitely new according to a Bloom filter of the scored table."""
    scored_articles = read_table(spark, data_dir, "scored_articles")
    bloom_filter = feed_archive.store_url_filter(
        scored_articles, scratch_folder(spark, "url-filter").uri
    )
    return feed_archive.screen_urls(
        read_feed_responses(spark, data_dir, "url"), bloom_filter
    )
