"""Batch jobs that process archived news feed responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.operators import bloom, feed, feed_health
from moodwire.operators.messages import encode_articles, with_arrival_seq
from moodwire.operators.scoring import SentimentModel
from moodwire.sources.committed import AppendTable
from moodwire.sources.plain import register_table
from moodwire.sources.quarantine import QuarantineResult, write_with_quarantine
from moodwire.sources.tables import (
    ARTICLE_SCHEMA,
    SCORED_ARTICLE_SCHEMA,
    SCORED_COLUMNS,
    replace_table,
)
from moodwire.sources.topics import Topic

_LEDGER_SCHEMA = f"poll_id bigint, article_pos int, {ARTICLE_SCHEMA}"


def decode_responses(payloads: DataFrame, output_path: str) -> QuarantineResult:
    """Decode response bodies into a typed table, and quarantine unparseable ones unchanged."""
    return write_with_quarantine(
        feed.decode_payloads(payloads),
        F.col("outcome") != "unreadable",
        output_path,
        ["poll_id", "fetched_at", "outcome", "status", "message", "articles"],
        ["poll_id", "fetched_at", "outcome", "body"],
    )


def backfill(
    responses: DataFrame,
    scorer: SentimentModel,
    path: str,
    table_name: str | None = None,
    search_filter: feed.Search = feed.Search(),
) -> DataFrame:
    """Ingest, score and store archived responses, registering ``table_name`` in the catalog if given."""
    spark = responses.sparkSession
    if table_name:
        register_table(spark, table_name, path, SCORED_ARTICLE_SCHEMA)
    sightings = search_filter.select(feed.extract_sightings(responses))
    articles = feed.drop_empty_headlines(
        feed.to_articles(feed.get_first_sightings(sightings))
    )
    stored_articles = replace_table(
        scorer.with_sentiment(articles).select(*SCORED_COLUMNS), path
    )
    if table_name:
        spark.catalog.refreshTable(table_name)
    return stored_articles


def publish_new_articles(
    responses: DataFrame, stored_articles: DataFrame, topic: Topic, ledger_path: str
) -> DataFrame:
    """Publish articles whose URL is not in ``stored_articles`` and was not seen by a previous run.

    The ledger acts as a write-ahead log: each run records every URL it saw, along with the pending
    articles, then publishes from the ledger. If it fails in between, the next run publishes them.
    Returns this run's articles.
    """
    ledger = AppendTable(responses.sparkSession, ledger_path, _LEDGER_SCHEMA)

    def publish_batch(batch_id: int) -> DataFrame:
        pending = feed.drop_empty_headlines(ledger.read_batches([batch_id]))
        topic.publish(
            encode_articles(
                with_arrival_seq(pending, feed.SIGHTING_ORDER, topic.next_seq())
            ),
            batch_id,
        )
        (ledger.folder / f"_published-{batch_id}").create()
        return pending

    batch_id = ledger.next_number()
    if batch_id and not (ledger.folder / f"_published-{batch_id - 1}").exists():
        publish_batch(batch_id - 1)
    unseen = feed.get_first_sightings(feed.extract_sightings(responses)).join(
        ledger.read(), "id", "left_anti"
    )
    stored_ids = stored_articles.select("id", F.lit(True).alias("stored")).distinct()
    # Null out the text of already stored URLs so they are recorded as seen but not published.
    entries = unseen.join(stored_ids, "id", "left").withColumns(
        {
            col_name: F.when(F.isnull("stored"), F.col(col_name))
            for col_name in ("title", "description")
        }
    )
    if ledger.append(feed.to_articles(entries), batch_id) is None:
        return ledger.read_batches([])
    return publish_batch(batch_id)


def store_url_sketches(responses: DataFrame, path: str) -> DataFrame:
    """Store a URL sketch per source and day, for estimating distinct counts over any date range."""
    return replace_table(
        feed_health.daily_url_sketches(feed.extract_sightings(responses)), path
    )


def store_url_filter(stored_articles: DataFrame, path: str) -> DataFrame:
    """Store a Bloom filter of all stored article ids, using about two bytes per id."""
    return replace_table(bloom.build_filter(stored_articles, "id"), path)


def screen_urls(responses: DataFrame, url_filter: DataFrame) -> DataFrame:
    """Return feed URLs that are definitely not stored. Bloom filter false positives drop about 0.1% of new URLs."""
    candidates = feed_health.url_candidates(feed.extract_sightings(responses))
    return bloom.filter_definitely_absent(candidates, "id", url_filter)
