"""Queries on raw, unscored articles and messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.jobs.messages import replay_articles, validate_messages
from moodwire.operators import lexicon_reports, trends, word_graphs
from moodwire.operators.full_model import FullModel
from moodwire.operators.messages import decode_messages
from moodwire.operators.scoring import Scorer
from moodwire.sources.storage import scratch_folder
from moodwire.sources.tables import ARTICLE_COLUMNS, read_table
from moodwire.sources.topics import FolderTopic


def _read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_articles")


def _lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentiment_lexicon")


def raw_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw messages into valid and quarantine tables, and return each message with its verdict."""
    messages = read_table(spark, data_dir, "raw_messages")
    valid, quarantined = validate_messages(
        messages, scratch_folder(spark, "messages").uri
    )
    return valid.unionByName(quarantined.drop("value"))


def article_message_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish articles to a topic as JSON messages, then read them back and decode them."""
    topic = FolderTopic(spark, scratch_folder(spark, "topic").uri)
    replay_articles(_read_articles(spark, data_dir), topic)
    return decode_messages(topic.read()).select(
        "arrival_seq", F.col("value").cast("string"), *ARTICLE_COLUMNS
    )


def headline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and label every headline."""
    scored = Scorer(_lexicon(spark, data_dir)).with_sentiment(
        _read_articles(spark, data_dir)
    )
    return scored.select("arrival_seq", "sentiment_score", "sentiment")


def full_model_headline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and label every headline using the full rule set, including idioms and emoticons."""
    headlines = _read_articles(spark, data_dir).select("arrival_seq", "title")
    scored = FullModel(_lexicon(spark, data_dir)).with_sentiment(headlines)
    return scored.select("arrival_seq", "sentiment_score", "sentiment")


def headline_body_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often a headline's label differs from that of its description."""
    scorer = Scorer(_lexicon(spark, data_dir))
    return lexicon_reports.title_text_agreement(_read_articles(spark, data_dir), scorer)


def lexicon_coverage_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count headlines per source that are neutral only because none of their words are in the lexicon."""
    return lexicon_reports.coverage_by_source(
        _read_articles(spark, data_dir), _lexicon(spark, data_dir)
    )


def daily_sentiment_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lexicon words contributing most to each day's positive and negative headline sentiment."""
    return lexicon_reports.daily_drivers(
        _read_articles(spark, data_dir), _lexicon(spark, data_dir)
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving articles for several watermark delays."""
    return trends.lateness_report(_read_articles(spark, data_dir))


def headline_keyword_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each keyword's centrality in the graph of adjacent headline words."""
    return word_graphs.keyword_centrality(_read_articles(spark, data_dir), "title")
