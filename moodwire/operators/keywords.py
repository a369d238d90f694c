"""Keyword statistics. A keyword is a lowercased sequence of three or more ASCII letters."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions.evaluation import with_column_evaluated_once
from moodwire.functions.labels import COMMENT_LABELS, label_counts
from moodwire.functions.text import keywords
from moodwire.operators.comments import with_posted_date, filter_labelled, filter_titled
from moodwire.operators.ordered import trailing_sum
from moodwire.operators.ranking import top_rows, top_rows_per_group
from moodwire.operators.trends import smoothed_lift
from moodwire.sources.storage import materialize

# Number of intermediate groups that per-task sketches are merged into before the final merge.
_SKETCH_GROUPS = 256


def explode_keywords(text_col: str) -> Column:
    """Explode a text into one ``word`` row per keyword occurrence."""
    return F.explode(keywords(F.col(text_col))).alias("word")


def explode_distinct_keywords(text_col: str) -> Column:
    """Explode a text into one ``word`` row per distinct keyword."""
    return F.explode(F.array_distinct(keywords(F.col(text_col)))).alias("word")


def keyword_counts(df: DataFrame, text_col: str) -> DataFrame:
    """Return the ``word_count`` of every keyword. Supports streaming DataFrames."""
    return (
        df.select(explode_keywords(text_col))
        .groupBy("word")
        .agg(F.count("*").alias("word_count"))
    )


def top_words_by_count(counts: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` words by ``word_count``, breaking ties alphabetically."""
    return top_rows(counts, k, [F.desc("word_count"), "word"]).select(
        "place", *counts.columns
    )


def top_keywords(df: DataFrame, text_col: str, k: int = 100) -> DataFrame:
    """Return the ``k`` most frequent keywords, with their occurrence count and document frequency."""
    words, index = F.col("words"), F.col("index")
    # In a sorted array, a word's first occurrence is the one that differs from the previous element.
    exploded = with_column_evaluated_once(
        df.select(text_col), "words", F.sort_array(keywords(F.col(text_col)))
    ).select(words, F.posexplode(words).alias("index", "word"))
    is_first_occurrence = ~F.col("word").eqNullSafe(F.get(words, index - 1))
    counts = exploded.groupBy("word").agg(
        F.count("*").alias("word_count"),
        F.count_if(is_first_occurrence).alias("comment_count"),
    )
    return top_words_by_count(counts, k)


def extract_bigrams(df: DataFrame, text_col: str) -> DataFrame:
    """Return a (``first_word``, ``second_word``) row for each pair of consecutive keywords."""
    words = F.col("words")
    return (
        with_column_evaluated_once(
            df.select(text_col), "words", keywords(F.col(text_col))
        )
        .select(words, F.posexplode(words).alias("index", "second_word"))
        .filter(F.col("index") > 0)
        .select(F.get(words, F.col("index") - 1).alias("first_word"), "second_word")
    )


def top_bigrams(df: DataFrame, text_col: str, k: int = 100) -> DataFrame:
    """Return the ``k`` most frequent keyword bigrams."""
    bigram_cols = ["first_word", "second_word"]
    counts = (
        extract_bigrams(df, text_col)
        .groupBy(*bigram_cols)
        .agg(F.count("*").alias("pair_count"))
    )
    return top_rows(counts, k, [F.desc("pair_count"), *bigram_cols]).select(
        "place", *counts.columns
    )


def approx_frequent_keywords(
    df: DataFrame, text_col: str, min_share: float = 0.002
) -> DataFrame:
    """Find every keyword with at least ``min_share`` of all occurrences, using fixed-size sketches.

    Words below half that share are never reported, and the count error is less than a quarter
    of it. A frequent-items sketch of m entries has an error bound of 3.5/m of the total.
    """
    sketch_size = math.ceil(3.5 / (min_share / 4))
    sketches = (
        df.select(
            F.pmod(F.spark_partition_id(), F.lit(_SKETCH_GROUPS)).alias("group"),
            text_col,
        )
        .select("group", explode_keywords(text_col))
        .groupBy("group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", "word", F.lit(sketch_size)
            ).alias("sketch"),
            F.count("*").alias("words"),
        )
    )
    merged = F.call_function("approx_top_k_combine", "sketch", F.lit(sketch_size))
    estimates = F.call_function(
        "approx_top_k_estimate", merged, F.lit(math.ceil(2 / min_share))
    )
    # Group by a constant so that empty input yields no rows; merging zero sketches would fail.
    return (
        sketches.groupBy(F.lit("all"))
        .agg(estimates.alias("estimates"), F.sum("words").alias("total_words"))
        .select(F.inline("estimates").alias("word", "approx_count"), "total_words")
        .filter(F.col("approx_count") >= F.col("total_words") * (min_share * 0.75))
    )


def keyword_sentiment(comments: DataFrame, min_comments: int = 10) -> DataFrame:
    """Return label counts and mean sentiment for each keyword in at least ``min_comments`` comments."""
    return (
        filter_labelled(comments)
        .select("sentiment", explode_distinct_keywords("processed_comment"))
        .groupBy("word")
        .agg(
            F.count("*").alias("comment_count"),
            *label_counts(F.col("sentiment"), COMMENT_LABELS),
            F.avg("sentiment").alias("avg_sentiment"),
        )
        .filter(F.col("comment_count") >= min_comments)
    )


def trending_keywords(
    comments: DataFrame, k: int = 10, baseline_days: int = 7, min_count: int = 3
) -> DataFrame:
    """Return the top ``k`` keywords per day by lift over the preceding ``baseline_days``."""
    daily_counts = (
        with_posted_date(comments)
        .select(
            F.unix_date("posted_date").alias("day"),
            explode_keywords("processed_comment"),
        )
        .groupBy("day", "word")
        .agg(F.count("*").alias("word_count"))
        .withColumn(
            "earlier_count", trailing_sum("word_count", ["word"], "day", baseline_days)
        )
        .filter(F.col("word_count") >= min_count)
        .withColumn("lift", smoothed_lift("word_count", baseline_days))
    )
    order_by = [F.desc("lift"), F.desc("word_count"), "word"]
    return top_rows_per_group(daily_counts, ["day"], k, order_by).select(
        F.date_from_unix_date("day").alias("posted_date"),
        *["place", "word", "word_count", "earlier_count", "lift"],
    )


def trailer_word_counts(comments: DataFrame) -> DataFrame:
    """Return the ``word_count`` of each keyword in each trailer's comments."""
    return (
        filter_titled(comments)
        .select("video_title", explode_keywords("processed_comment"))
        .groupBy("video_title", "word")
        .agg(F.count("*").alias("word_count"))
    )


def distinctive_keywords(comments: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` keywords per trailer by TF-IDF, treating each trailer as a document."""
    counts = materialize(trailer_word_counts(comments))
    total_trailers = counts.select("video_title").distinct().count()
    idf = (
        counts.groupBy("word")
        .agg(F.count("*").alias("trailer_count"))
        .filter(F.col("trailer_count") < total_trailers)
        .withColumn("rarity", F.log(total_trailers / F.col("trailer_count")))
    )
    tf_idf = counts.join(materialize(idf), "word").withColumn(
        "weight", F.col("word_count") * F.col("rarity")
    )
    # Compare weights at six decimal places so that floating-point error can't affect the order.
    order_by = [F.rint(F.col("weight") * 1e6).desc(), "word"]
    return top_rows_per_group(tf_idf, ["video_title"], k, order_by).select(
        "video_title", "place", "word", "word_count", "trailer_count", "weight"
    )
