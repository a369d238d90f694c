"""Queries on the table of scored articles."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from moodwire.jobs import repair, retention, scored_table
from moodwire.operators import archive, clustering, headlines, messages, trends
from moodwire.operators.scoring import Scorer
from moodwire.sources.articles import copy_to_scored_table
from moodwire.sources.storage import scratch_folder
from moodwire.sources.tables import read_table

# Cutoff timestamps for the retention query's two runs.
RETENTION_CUTOFFS = (
    datetime(2025, 3, 5, 12, tzinfo=UTC),
    datetime(2025, 3, 7, 12, tzinfo=UTC),
)


def _read_scored_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_articles")


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the article count and share per label for the bar and pie charts."""
    return headlines.label_distribution(_read_scored_articles(spark, data_dir))


def label_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label distribution at increasingly strict thresholds."""
    return headlines.threshold_sweep(_read_scored_articles(spark, data_dir))


def latest_headlines_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest headlines per source by arrival order."""
    return headlines.latest_per_source(_read_scored_articles(spark, data_dir))


def extreme_headlines_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most positive and five most negative headlines per day."""
    return headlines.extremes_per_day(_read_scored_articles(spark, data_dir))


def source_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise article volume, label distribution and scores per source."""
    return headlines.source_summary(_read_scored_articles(spark, data_dir))


def approx_score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate score percentiles per source."""
    return headlines.score_percentiles(_read_scored_articles(spark, data_dir))


def topic_sentiment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tracked topics by article count and summarise their sentiment."""
    keywords = read_table(spark, data_dir, "topic_keywords")
    return headlines.topic_breakdown(_read_scored_articles(spark, data_dir), keywords)


def source_topic_slant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each source's mean sentiment score per topic with that of all other sources."""
    return headlines.source_sentiment_bias(
        _read_scored_articles(spark, data_dir),
        read_table(spark, data_dir, "topic_keywords"),
    )


def headline_topic_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover topics without a keyword list and return their top words, volume and sentiment."""
    return clustering.discover_topics(_read_scored_articles(spark, data_dir))


def daily_label_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each label's daily share with the previous day's."""
    return trends.daily_label_shares(_read_scored_articles(spark, data_dir))


def rising_headline_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five keywords per hour by lift over the previous 24 hours, to detect breaking news."""
    return trends.rising_keywords(_read_scored_articles(spark, data_dir))


def sentiment_trend_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the five-minute sliding-window trend from the stored articles."""
    return scored_table.backfill_trend(
        _read_scored_articles(spark, data_dir), scratch_folder(spark, "trend").uri
    )


def scored_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate replayed rows and rewrite the table partitioned by event date."""
    table = scored_table.compact_table(
        _read_scored_articles(spark, data_dir), scratch_folder(spark, "compacted").uri
    )
    return table.select(*archive.STORED_COLUMNS, "event_date", "copies")


def scored_table_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore historical articles with the current lexicon and count label transitions."""
    scorer = Scorer(read_table(spark, data_dir, "sentiment_lexicon"))
    return scored_table.rescore_table(
        _read_scored_articles(spark, data_dir),
        scorer,
        scratch_folder(spark, "rescored").uri,
    )


def scored_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly scored articles into a table with one current row per URL."""
    path = scratch_folder(spark, "current").uri
    scored_table.start_current_table(_read_scored_articles(spark, data_dir), path)
    scorer = Scorer(read_table(spark, data_dir, "sentiment_lexicon"))
    return scored_table.merge_into_current_table(
        read_table(spark, data_dir, "raw_articles"), scorer, path
    )


def scored_table_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire old articles in two runs, then count expired and retained articles by day, source and label."""
    work_dir = scratch_folder(spark, "retention").uri
    table = copy_to_scored_table(
        _read_scored_articles(spark, data_dir), f"{work_dir}/table"
    )
    for cutoff in RETENTION_CUTOFFS:
        retention.expire_articles(table, f"{work_dir}/totals", cutoff)
    return retention.article_history(table, f"{work_dir}/totals")


def scored_table_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append articles from the scored topic that are missing from the table, and read them back."""
    work_dir = scratch_folder(spark, "repair").uri
    table = copy_to_scored_table(
        _read_scored_articles(spark, data_dir), f"{work_dir}/table"
    )
    return repair.repair_table(
        read_table(spark, data_dir, "scored_messages"), table, f"{work_dir}/messages"
    ).table


def sink_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return articles whose record counts differ between the scored topic and the scored table."""
    return messages.reconcile(
        read_table(spark, data_dir, "scored_messages"),
        _read_scored_articles(spark, data_dir),
    )
