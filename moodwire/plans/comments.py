"""Queries on the typed table of trailer comments."""

from pyspark.sql import DataFrame, SparkSession

from moodwire.jobs import learning
from moodwire.operators import (
    clustering,
    comments,
    keywords,
    lexicon_reports,
    word_graphs,
)
from moodwire.operators.scoring import Scorer
from moodwire.sources.storage import scratch_folder
from moodwire.sources.tables import read_table

_TEXT_COLUMN = "processed_comment"


def _read_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trailer_comments")


def _lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentiment_lexicon")


def trailer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all trailers by comment count."""
    return comments.rank_trailers(_read_comments(spark, data_dir))


def trailer_sentiment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive, neutral, negative and unlabelled comments per trailer."""
    return comments.sentiment_breakdown(_read_comments(spark, data_dir))


def best_received_trailers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 trailers by mean sentiment's lower confidence bound, which penalises small samples."""
    return comments.top_rated_trailers(_read_comments(spark, data_dir))


def trailer_sentiment_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily and cumulative mean sentiment per trailer."""
    return comments.sentiment_over_time(_read_comments(spark, data_dir))


def daily_top_trailers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most commented trailers per day, with their previous day's rank."""
    return comments.rank_daily_trailers(_read_comments(spark, data_dir))


def trailer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group renamed and re-uploaded videos to aggregate their comment counts."""
    return comments.group_linked_videos(_read_comments(spark, data_dir))


def top_comment_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent keywords."""
    return keywords.top_keywords(_read_comments(spark, data_dir), _TEXT_COLUMN)


def top_keyword_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent keyword bigrams."""
    return keywords.top_bigrams(_read_comments(spark, data_dir), _TEXT_COLUMN)


def approx_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keywords that account for at least 0.2% of all occurrences, using bounded memory."""
    return keywords.approx_frequent_keywords(
        _read_comments(spark, data_dir), _TEXT_COLUMN
    )


def trending_comment_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 keywords per day by lift over the previous seven days."""
    return keywords.trending_keywords(_read_comments(spark, data_dir))


def trailer_distinctive_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five comment keywords per trailer by TF-IDF."""
    return keywords.distinctive_keywords(_read_comments(spark, data_dir))


def keyword_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate comment sentiment for each frequent keyword."""
    return keywords.keyword_sentiment(_read_comments(spark, data_dir))


def comment_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix of the scorer's labels against the supplier's."""
    return lexicon_reports.label_agreement(
        _read_comments(spark, data_dir), Scorer(_lexicon(spark, data_dir))
    )


def label_threshold_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the score thresholds that best reproduce the supplier's labels and compare them with the defaults."""
    scorer = Scorer(_lexicon(spark, data_dir))
    return lexicon_reports.calibrate_thresholds(_read_comments(spark, data_dir), scorer)


def lexicon_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate valences for comment words missing from the lexicon."""
    return word_graphs.expand_lexicon(
        _read_comments(spark, data_dir), _lexicon(spark, data_dir)
    )


def learned_word_valences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a lexicon from the labelled comments."""
    lexicon = learning.learn_lexicon(
        _read_comments(spark, data_dir), scratch_folder(spark, "lexicon").uri
    )
    return lexicon.select("token", "comment_count", "valence")


def comment_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier and predict a label for every comment, including unlabelled ones."""
    return learning.classify_comments(
        _read_comments(spark, data_dir), scratch_folder(spark, "classifier").uri
    )


def trailer_keyword_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group trailers into eight clusters by their comment keywords."""
    return clustering.cluster_trailers(_read_comments(spark, data_dir))
