"""Reports that evaluate a lexicon against the texts it scores."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodwire.functions.labels import (
    COMMENT_LABELS,
    DEFAULT_THRESHOLD,
    NEGATIVE,
    POSITIVE,
    label_of,
)
from moodwire.functions.text import lower_case, or_unknown, tokens
from moodwire.functions.valence import lookup_valences
from moodwire.operators.comments import is_held_out, filter_labelled
from moodwire.operators.ranking import share_of, top_rows_per_group
from moodwire.operators.scoring import (
    BROADCAST_ENTRIES,
    SentimentModel,
    collect_if_small,
    with_lookup_results,
)
from moodwire.operators.trends import event_date, with_event_time


def title_text_agreement(articles: DataFrame, model: SentimentModel) -> DataFrame:
    """Count articles for each combination of headline label and description label."""
    complete_articles = articles.filter((F.col("title") != "") & (F.col("text") != ""))
    scored = model.with_score(
        complete_articles.select("title", "text"), "title", "title_score"
    )
    scored = model.with_score(scored, "text", "text_score")
    title_score = F.col("title_score")
    text_score = F.col("text_score")
    label_pairs = scored.groupBy(
        label_of(title_score).alias("title_sentiment"),
        label_of(text_score).alias("text_sentiment"),
    ).agg(
        F.count("*").alias("article_count"),
        F.avg(F.abs(title_score - text_score)).alias("avg_gap"),
    )
    return label_pairs.select(
        "title_sentiment",
        "text_sentiment",
        "article_count",
        share_of("article_count", "title_sentiment").alias("share"),
        "avg_gap",
    )


def coverage_by_source(
    articles: DataFrame, lexicon: DataFrame, broadcast_entries: int = BROADCAST_ENTRIES
) -> DataFrame:
    """Count, per source, the headline tokens found in the lexicon and the headlines with no match.

    A small lexicon is broadcast and looked up per row, so only per-source aggregates are shuffled.
    """
    words = lexicon.filter(F.col("kind") == "word").select("token", "valence")
    source = or_unknown(F.col("source")).alias("source")
    tokenized = articles.select(
        source, tokens(lower_case(F.col("title"))).alias("uses")
    )

    def count_matches_by_join(indexed: DataFrame) -> DataFrame:
        exploded = indexed.select("text_no", F.explode("uses").alias("token"))
        return (
            exploded.join(words, "token", "left_semi")
            .groupBy("text_no")
            .agg(F.count("*").alias("known"))
        )

    if (entries := collect_if_small(words, broadcast_entries)) is None:
        match_counts = with_lookup_results(tokenized, count_matches_by_join).fillna(
            0, "known"
        )
    else:
        lexicon_bc = articles.sparkSession.sparkContext.broadcast(
            tuple(c.combine_chunks() for c in entries.columns)
        )
        match_counts = tokenized.withColumn(
            "known", F.size(F.array_compact(lookup_valences(F.col("uses"), lexicon_bc)))
        )
    headlines = match_counts.withColumn("tokens", F.size("uses"))
    return headlines.groupBy("source").agg(
        F.count("*").alias("headline_count"),
        F.sum("tokens").alias("token_count"),
        F.sum("known").alias("known_count"),
        F.count_if(F.col("known") == 0).alias("uncovered_count"),
        (F.count_if(F.col("known") > 0) / F.count("*")).alias("coverage"),
    )


def daily_drivers(articles: DataFrame, lexicon: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` positive and negative headline words per day, by total absolute valence."""
    words = lexicon.filter((F.col("kind") == "word") & (F.col("valence") != 0))
    token_weights = (
        with_event_time(articles)
        .select(
            event_date(), F.explode(tokens(lower_case(F.col("title")))).alias("token")
        )
        .groupBy("event_date", "token")
        .agg(F.count("*").alias("occurrences"))
        .join(words, "token")
        .withColumn(
            "polarity", F.when(F.col("valence") > 0, POSITIVE).otherwise(NEGATIVE)
        )
        .withColumn("weight", F.round(F.col("occurrences") * F.abs("valence"), 6))
    )
    group_keys = ["event_date", "polarity"]
    return top_rows_per_group(
        token_weights, group_keys, k, [F.desc("weight"), "token"]
    ).select(*group_keys, "place", "token", "occurrences", "weight")


def label_agreement(comments: DataFrame, model: SentimentModel) -> DataFrame:
    """Return the nine-row confusion matrix of supplied versus predicted comment labels."""
    scored = model.with_score(filter_labelled(comments), "comment_text", "score")
    predicted = label_of(F.col("score"), labels=COMMENT_LABELS)
    cells = [
        F.struct(
            F.lit(given_label).alias("given_label"),
            F.lit(scored_label).alias("scored_label"),
            F.count_if(
                (F.col("sentiment") == given_label) & (predicted == scored_label)
            ).alias("comment_count"),
        )
        for given_label in COMMENT_LABELS
        for scored_label in COMMENT_LABELS
    ]
    return (
        scored.agg(F.array(*cells).alias("cells"))
        .select(F.inline("cells"))
        .withColumn("share_of_given", share_of("comment_count", "given_label"))
        .withColumn("share_of_scored", share_of("comment_count", "scored_label"))
    )


def calibrate_thresholds(comments: DataFrame, model: SentimentModel) -> DataFrame:
    """Find the thresholds, in hundredths, with the best training accuracy and evaluate them on the test split.

    The positive threshold only moves comments with a positive score between labels 1 and 0,
    and likewise for the negative threshold. Each is therefore chosen independently from a
    cumulative sum over at most 100 score buckets, which avoids a grid search over pairs.
    """
    score, label = F.col("score"), F.col("sentiment")
    sign = F.when(score < 0, -1).otherwise(1)
    bucket = F.least(F.floor(F.rint(F.abs(score) * 10_000) / 100), F.lit(99)).cast(
        "int"
    )
    bucketed = model.with_score(
        filter_labelled(comments), "comment_text", "score"
    ).select(
        sign.alias("side"), bucket.alias("band"), label, is_held_out().alias("held_out")
    )
    all_buckets = comments.sparkSession.range(100, numPartitions=1).select(
        F.col("id").cast("int").alias("band"), F.explode(F.lit([-1, 1])).alias("side")
    )
    splits = {"train": ~F.col("held_out"), "test": F.col("held_out")}
    conditions = {
        "polar": label == F.col("side"),
        "neutral": label == 0,
        "all": label.isNotNull(),
    }
    bucket_counts = (
        bucketed.unionByName(all_buckets, allowMissingColumns=True)
        .groupBy("side", "band")
        .agg(
            *(
                F.count_if(in_split & condition).alias(f"{split}_{name}")
                for split, in_split in splits.items()
                for name, condition in conditions.items()
            )
        )
    )

    bucket_window = Window.partitionBy("side").orderBy("band")
    below_window = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    at_or_above_window = bucket_window.rowsBetween(0, Window.unboundedFollowing)
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    candidates = bucket_counts.select(
        "side",
        "band",
        *(
            (
                F.sum(f"{split}_neutral").over(below_window)
                + F.sum(f"{split}_polar").over(at_or_above_window)
            ).alias(f"{split}_right")
            for split in splits
        ),
        *(
            F.sum(f"{split}_all").over(full_window).alias(f"{split}_all")
            for split in splits
        ),
    ).filter(F.col("band") > 0)

    accuracy_rank = F.row_number().over(
        Window.partitionBy("side").orderBy(F.desc("train_right"), "band")
    )
    settings = F.array(
        F.when(F.col("band") == round(DEFAULT_THRESHOLD * 100), "default"),
        F.when(F.col("merit") == 1, "learned"),
    )
    return (
        candidates.withColumn("merit", accuracy_rank)
        .withColumn("setting", F.explode(F.array_compact(settings)))
        .groupBy("setting")
        .agg(
            F.max(F.when(F.col("side") == 1, F.col("band"))).alias("positive_pct"),
            F.max(F.when(F.col("side") == -1, F.col("band"))).alias("negative_pct"),
            *(
                F.try_divide(F.sum(f"{split}_right"), F.sum(f"{split}_all")).alias(
                    f"{split}_accuracy"
                )
                for split in splits
            ),
        )
    )
