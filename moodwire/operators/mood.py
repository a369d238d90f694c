"""Per-source mood (an exponential moving average of sentiment scores) and current label streak.

The mood is a linear recurrence over a source's articles, so segments of consecutive articles
can be aggregated independently and then merged. This avoids skew: even a source with a third
of all articles is distributed across many tasks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodwire.operators.ordered import with_blocks

MOOD_SCHEMA = (
    "source string, article_count bigint, mood double, last_seq bigint, "
    "last_sentiment string, streak bigint"
)
MOOD_ARTICLE_SCHEMA = (
    "source string, arrival_seq bigint, sentiment string, sentiment_score float"
)
# Weight of the previous mood in each update; the new article's score gets the remaining weight.
DECAY_FACTOR = 0.9


def find_out_of_order_sources(moods: DataFrame, articles: DataFrame) -> DataFrame:
    """Return sources with an article at or before their ``last_seq``, which can't be updated incrementally."""
    return _find_seq_overlaps(moods, articles).select("source")


def get_out_of_order_seq_range(
    moods: DataFrame, articles: DataFrame
) -> tuple[int, int] | None:
    """Return an inclusive ``arrival_seq`` range covering all out-of-order articles, or None if there are none."""
    start, end = (
        _find_seq_overlaps(moods, articles)
        .agg(F.min("least_seq"), F.max(F.least("most_seq", "last_seq")))
        .first()
    )
    return None if start is None else (start, end)


def _find_seq_overlaps(moods: DataFrame, articles: DataFrame) -> DataFrame:
    bounds = F.min("arrival_seq").alias("least_seq"), F.max("arrival_seq").alias(
        "most_seq"
    )
    return (
        articles.groupBy("source")
        .agg(*bounds)
        .join(moods, "source")
        .filter(F.col("least_seq") <= F.col("last_seq"))
    )


def update_moods(
    moods: DataFrame, articles: DataFrame, decay: float = DECAY_FACTOR
) -> DataFrame:
    """Incrementally update the stored ``moods`` with newer articles, which are deduplicated first."""
    deduplicated = with_blocks(articles, "arrival_seq").distinct()
    score = F.col("sentiment_score").cast("double")
    article_segments = deduplicated.select(
        "source",
        "block",
        F.lit(1).alias("article_count"),
        (score * (1 - decay)).alias("drift"),
        score.alias("first_score"),
        F.col("arrival_seq").alias("last_seq"),
        F.col("sentiment").alias("last_sentiment"),
        F.lit(1).alias("streak"),
    )
    block_segments = _merge_segments(article_segments, ["source", "block"], decay).drop(
        "block"
    )
    stored_segments = moods.withColumnRenamed("mood", "drift").withColumn(
        "first_score", F.lit(0.0)
    )
    merged = _merge_segments(
        block_segments.unionByName(stored_segments), ["source"], decay
    )
    # A source's mood is seeded with its first score, which decays once per article.
    decayed_seed = F.col("first_score") * F.pow(F.lit(decay), "article_count")
    return merged.withColumn("mood", F.col("drift") + decayed_seed).select(
        moods.columns
    )


def _merge_segments(
    segments: DataFrame, group_keys: list[str], decay: float
) -> DataFrame:
    """Merge consecutive segments into one per group. ``drift`` is a segment's mood when seeded with 0."""
    newest_first = Window.partitionBy(*group_keys).orderBy(F.desc("last_seq"))
    cumulative_window = newest_first.rowsBetween(Window.unboundedPreceding, 0)
    article_count = F.col("article_count")
    later_count = F.col("later")
    windowed = segments.withColumns(
        {
            "later": F.sum(article_count).over(cumulative_window) - article_count,
            "final_label": F.first("last_sentiment").over(cumulative_window),
        }
    )
    streak_break_offset = F.when(
        F.col("last_sentiment") != F.col("final_label"), later_count
    ).when(F.col("streak") < article_count, later_count + F.col("streak"))
    return windowed.groupBy(
        *group_keys, F.col("final_label").alias("last_sentiment")
    ).agg(
        F.sum(article_count).alias("article_count"),
        F.sum(F.col("drift") * F.pow(F.lit(decay), later_count)).alias("drift"),
        F.min_by("first_score", "last_seq").alias("first_score"),
        F.max("last_seq").alias("last_seq"),
        F.coalesce(F.min(streak_break_offset), F.sum(article_count)).alias("streak"),
    )
