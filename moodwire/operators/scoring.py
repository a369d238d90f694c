"""Lexicon-based sentiment scores and labels for a text column."""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.functions.labels import DEFAULT_THRESHOLD, label_of
from moodwire.functions.text import lower_case, tokens
from moodwire.functions.valence import (
    Rules,
    WordList,
    compound_score,
    contrast_factor,
    exclamation_emphasis,
    valence_sum,
)
from moodwire.sources.storage import materialize

# Size limits for broadcasting a lexicon. Hand-curated lexicons have about 7,500 entries.
BROADCAST_ENTRIES = 250_000
BROADCAST_TOKEN_BYTES = 16 << 20


def collect_if_small(lexicon: DataFrame, max_entries: int) -> pa.Table | None:
    """Collect a table with a ``token`` column, or return None if it is too large to broadcast."""
    entry_count, token_bytes = lexicon.agg(
        F.count("*"), F.sum(F.octet_length("token"))
    ).first()
    can_broadcast = (
        entry_count <= max_entries and (token_bytes or 0) <= BROADCAST_TOKEN_BYTES
    )
    return lexicon.toArrow() if can_broadcast else None


def with_lookup_results(
    df: DataFrame, lookup: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add a temporary ``text_no`` row ID and left join the result of ``lookup`` on it."""
    if df.isStreaming:
        raise ValueError(
            "a table this large is joined to the tokens; apply it inside foreachBatch"
        )
    indexed = materialize(df.withColumn("text_no", F.monotonically_increasing_id()))
    return indexed.join(lookup(indexed), "text_no", "left").drop("text_no")


class SentimentModel(ABC):
    """Scores a text by the sum of its words' valences, each adjusted for its context.

    A lexicon of typical size is broadcast, so scoring needs no shuffle. A larger one, such as
    one learned from a big corpus, is joined to the tokens, with identical results. Streaming
    jobs score each micro-batch as a static DataFrame, so they support both strategies.
    """

    def __init__(self, rules: Rules, threshold: float):
        self.rules = rules
        self.threshold = threshold

    def with_score(self, df: DataFrame, text_col: str, score_col: str) -> DataFrame:
        """Add ``score_col``: a double in [-1, 1] with four decimals, 0 for null text."""
        score = compound_score(
            F.col("valence_sum"), self._emphasis(F.col(text_col)), self.rules
        )
        return (
            self._with_valence_sum(df, text_col)
            .withColumn(score_col, score)
            .drop("valence_sum")
        )

    def with_sentiment(self, articles: DataFrame) -> DataFrame:
        """Set ``sentiment`` and the 32-bit ``sentiment_score`` from an article's title."""
        score = F.col("title_score")
        return (
            self.with_score(articles, "title", "title_score")
            .withColumn("sentiment", label_of(score, self.threshold))
            .withColumn("sentiment_score", score.cast("float"))
            .drop("title_score")
        )

    def _emphasis(self, text: Column) -> Column:
        return exclamation_emphasis(text, self.rules)

    @abstractmethod
    def _with_valence_sum(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add ``valence_sum``, which is 0 for a text with no lexicon matches."""


class Scorer(SentimentModel):
    """The standard model, for a lexicon with ``token``, ``kind`` and ``valence`` columns.

    A token of kind ``word`` has a valence. A ``booster`` or ``negator`` modifies words within
    the next three tokens. All-caps words, "but" and exclamation marks also affect the score.
    """

    def __init__(
        self,
        lexicon: DataFrame,
        rules: Rules = Rules(),
        threshold: float = DEFAULT_THRESHOLD,
        broadcast_entries: int = BROADCAST_ENTRIES,
    ):
        super().__init__(rules, threshold)
        self._lexicon = lexicon.select("token", "kind", "valence")
        self._words = None
        if (entries := collect_if_small(self._lexicon, broadcast_entries)) is not None:
            self._words = WordList.of(entries).broadcast(
                lexicon.sparkSession.sparkContext
            )

    def _with_valence_sum(self, df: DataFrame, text_col: str) -> DataFrame:
        if self._words is None:
            summed = with_lookup_results(
                df, lambda indexed: self._sum_by_join(indexed, F.col(text_col))
            )
            return summed.fillna(0.0, "valence_sum")
        return df.withColumn(
            "valence_sum", valence_sum(F.col(text_col), self._words, self.rules)
        )

    def _sum_by_join(self, indexed: DataFrame, text: Column) -> DataFrame:
        rules = self.rules
        occurrences = indexed.select(
            "text_no",
            text.alias("text"),
            text.rlike("[a-z]").alias("mixed_case"),
            F.array_position(tokens(lower_case(text)), rules.contrast_word).alias(
                "turn"
            ),
        ).select("*", F.posexplode(tokens(F.col("text"))).alias("index", "use"))
        matched = occurrences.withColumn("token", lower_case(F.col("use"))).join(
            self._lexicon, "token"
        )
        text_window = Window.partitionBy("text_no").orderBy("index")

        def preceding_valence(distance: int, kind: str) -> Column:
            valence = F.max(F.when(F.col("kind") == kind, F.col("valence")))
            return valence.over(text_window.rangeBetween(-distance, -distance))

        decays = list(enumerate(rules.booster_decay, start=1))
        has_caps_emphasis = F.col("mixed_case") & ~F.col("use").rlike("[a-z]")
        boost = F.when(has_caps_emphasis, rules.capitals_bonus).otherwise(0.0) + sum(
            F.coalesce(preceding_valence(distance, "booster") * decay, F.lit(0.0))
            for distance, decay in decays
        )
        negation = math.prod(
            F.when(
                preceding_valence(distance, "negator").isNotNull(),
                rules.negation_factor,
            ).otherwise(1.0)
            for distance, _ in decays
        )
        contrast = contrast_factor(F.col("index"), F.col("turn"), rules)
        adjusted = (
            (F.col("valence") + F.signum("valence") * boost) * negation * contrast
        )
        word_valences = matched.select(
            "text_no", F.when(F.col("kind") == "word", adjusted).alias("valence")
        )
        return word_valences.groupBy("text_no").agg(
            F.sum("valence").alias("valence_sum")
        )
