"""Iterative algorithms on word graphs. All vectors and edges stay in DataFrames."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.operators.comments import filter_labelled
from moodwire.operators.keywords import explode_distinct_keywords, extract_bigrams
from moodwire.operators.solver import ConvergenceStats, solve
from moodwire.operators.vocabulary import BROADCAST_WORDS, Vocabulary
from moodwire.sources.storage import StepMaterializer, materialize


def keyword_centrality(
    df: DataFrame,
    text_col: str,
    damping: float = 0.85,
    tolerance: float = 0.0009,
    broadcast_words: int = BROADCAST_WORDS,
) -> DataFrame:
    """Compute weighted PageRank on a graph with edges between adjacent keywords.

    Centralities average 1, and each is within the relative ``tolerance`` of its true value.
    Since the graph is undirected, centrality divided by weighted degree solves a symmetric system,
    on which conjugate gradient needs far fewer iterations than the usual power iteration.
    """
    first = F.col("first_word")
    second = F.col("second_word")
    pairs = (
        extract_bigrams(df, text_col)
        .filter(first != second)
        .groupBy(
            F.least(first, second).alias("low"), F.greatest(first, second).alias("high")
        )
        .agg(F.count("*").alias("weight"))
    )
    both_directions = F.array(
        F.struct(F.col("low").alias("word"), F.col("high").alias("neighbour")),
        F.struct(F.col("high").alias("word"), F.col("low").alias("neighbour")),
    )
    edges = materialize(pairs).select(F.inline(both_directions), "weight")
    degrees = edges.groupBy("word").agg(
        F.count("*").alias("neighbour_count"), F.sum("weight").alias("link_weight")
    )
    vocabulary = Vocabulary(degrees, "neighbour_count", broadcast_words)
    encoded_edges = materialize(
        vocabulary.encode(vocabulary.encode(edges), "neighbour", "neighbour_id")
    )

    def aggregate_neighbours(values: DataFrame) -> DataFrame:
        return (
            vocabulary.attach(encoded_edges, values)
            .groupBy(F.col("neighbour_id").alias("word_id"))
            .agg((F.sum(F.col("weight") * F.col("value")) * -damping).alias("value"))
        )

    # Centrality is nearly proportional to weighted degree, so solve only for the difference.
    reset_prob = 1 - damping
    weight = F.col("link_weight")
    initial_guess = weight / (vocabulary.words.agg(F.avg(weight)).first()[0] or 1.0)
    system = vocabulary.words.select(
        "word_id",
        (reset_prob * (1 - initial_guess)).alias("b"),
        weight.alias("shift"),
        weight.alias("diagonal"),
    )

    def has_converged(stats: ConvergenceStats) -> bool:
        """The inverse is non-negative, so residuals within t * reset_prob bound relative errors by t."""
        return stats.largest_residual <= tolerance * reset_prob

    solution = solve(system, "word_id", aggregate_neighbours, has_converged)
    centrality = initial_guess + weight * F.col("x") + F.col("residual")
    return vocabulary.words.join(solution, "word_id").select(
        *degrees.columns, centrality.alias("centrality")
    )


def expand_lexicon(
    comments: DataFrame,
    lexicon: DataFrame,
    passes: int = 10,
    min_comments: int = 5,
    broadcast_words: int = BROADCAST_WORDS,
) -> DataFrame:
    """Estimate valences for words missing from the lexicon by label propagation over co-occurrences.

    Each pass assigns every comment the mean value of its words, then every unknown word
    the mean value of its comments. Lexicon words keep their valence; modifiers count as 0.
    """
    occurrences = comments.select(
        "comment_id", explode_distinct_keywords("processed_comment")
    )
    seeds = lexicon.select(
        F.col("token").alias("word"),
        F.when(F.col("kind") == "word", F.col("valence")).otherwise(0.0).alias("fixed"),
    )
    counts = occurrences.groupBy("word").agg(F.count("*").alias("comment_count"))
    vocabulary = Vocabulary(
        counts.join(seeds, "word", "left"), "comment_count", broadcast_words
    )
    values = vocabulary.words.select(
        "word_id", F.coalesce("fixed", F.lit(0.0)).alias("value")
    )
    materializer = StepMaterializer()
    with _cache_by_comment(occurrences, vocabulary) as encoded:
        for _ in range(passes):
            propagated = _propagate_through_comments(encoded, vocabulary, values, F.avg)
            values = materializer.store(
                propagated.join(vocabulary.words, "word_id").select(
                    "word_id", F.coalesce("fixed", "value").alias("value")
                )
            )
    unknown_words = vocabulary.words.filter(
        F.isnull("fixed") & (F.col("comment_count") >= min_comments)
    )
    return unknown_words.join(values, "word_id").select(
        "word", "comment_count", F.col("value").alias("valence")
    )


def learn_valences(
    comments: DataFrame,
    min_comments: int = 10,
    penalty: float = 10.0,
    tolerance: float = 0.0009,
    broadcast_words: int = BROADCAST_WORDS,
) -> DataFrame:
    """Fit a valence for each frequent word, so that a comment's valence sum predicts its label.

    This is ridge regression without an intercept, solved until its loss is provably within
    the relative ``tolerance`` of the minimum.
    """
    examples = filter_labelled(comments)
    occurrences = examples.select(
        "comment_id", "sentiment", explode_distinct_keywords("processed_comment")
    )
    frequent_words = (
        occurrences.groupBy("word")
        .agg(F.count("*").alias("comment_count"), F.sum("sentiment").alias("label_sum"))
        .filter(F.col("comment_count") >= min_comments)
    )
    vocabulary = Vocabulary(frequent_words, "comment_count", broadcast_words)
    system = vocabulary.words.select(
        "word_id",
        F.col("label_sum").cast("double").alias("b"),
        F.lit(penalty).alias("shift"),
        (F.col("comment_count") + penalty).alias("diagonal"),
    )
    loss_at_zero = examples.filter(F.col("sentiment") != 0).count()

    def has_converged(stats: ConvergenceStats) -> bool:
        """All eigenvalues are at least ``penalty``, which bounds the optimality gap."""
        gap_bound = stats.squared_residual / penalty
        return gap_bound <= tolerance * (loss_at_zero - stats.gain - gap_bound)

    with _cache_by_comment(occurrences, vocabulary) as encoded:
        solution = solve(
            system,
            "word_id",
            lambda values: _propagate_through_comments(
                encoded, vocabulary, values, F.sum
            ),
            has_converged,
        )
    return vocabulary.words.join(solution, "word_id").select(
        F.col("word").alias("token"), "comment_count", F.col("x").alias("valence")
    )


@contextmanager
def _cache_by_comment(uses: DataFrame, vocabulary: Vocabulary) -> Iterator[DataFrame]:
    """Cache word occurrences partitioned and sorted by comment, to avoid a shuffle and sort per pass."""
    encoded = vocabulary.encode(uses.select("comment_id", "word"))
    cached = (
        encoded.repartition("comment_id").sortWithinPartitions("comment_id").persist()
    )
    try:
        yield cached
    finally:
        cached.unpersist()


def _propagate_through_comments(
    uses: DataFrame, vocabulary: Vocabulary, values: DataFrame, aggregate
) -> DataFrame:
    """Aggregate word values per comment, then aggregate the comment values per word."""
    per_comment = (
        vocabulary.attach(uses, values)
        .groupBy("comment_id")
        .agg(aggregate("value").alias("value"))
    )
    return (
        uses.join(per_comment.hint("merge"), "comment_id")
        .groupBy("word_id")
        .agg(aggregate("value").alias("value"))
    )
