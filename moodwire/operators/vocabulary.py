"""Integer word IDs and skew-aware joins on words, whose frequencies are always skewed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.sources.storage import materialize

# Maximum number of (word ID, value) rows to broadcast: about 100 MB in memory.
BROADCAST_WORDS = 2_000_000


class Vocabulary:
    """A job's words, indexed once so that later stages shuffle integer IDs instead of strings.

    ``words`` has the input columns plus ``word_id``.
    """

    def __init__(
        self,
        words: DataFrame,
        frequency_col: str,
        broadcast_words: int = BROADCAST_WORDS,
    ):
        self.words = materialize(
            words.withColumn("word_id", F.monotonically_increasing_id())
        )
        self.size = self.words.count()
        self._frequent = None
        if self.size > broadcast_words:
            most_frequent = self.words.orderBy(F.desc(frequency_col), "word_id").limit(
                broadcast_words
            )
            self._frequent = materialize(most_frequent.select("word_id"))

    def attach(self, occurrences: DataFrame, values: DataFrame) -> DataFrame:
        """Join ``values``, one narrow row per ``word_id``, to the word occurrences.

        A small vocabulary is broadcast in full. For a larger one, only the most frequent words are
        broadcast. The rest, each a tiny share of the occurrences, use a shuffle join.
        """
        if self._frequent is None:
            return occurrences.join(F.broadcast(values), "word_id")
        frequent_ids = F.broadcast(self._frequent)
        frequent_values = F.broadcast(values.join(frequent_ids, "word_id", "left_semi"))
        rare_occurrences = occurrences.join(frequent_ids, "word_id", "left_anti")
        return occurrences.join(frequent_values, "word_id").unionByName(
            rare_occurrences.join(values, "word_id")
        )

    def encode(
        self, occurrences: DataFrame, word_col: str = "word", id_col: str = "word_id"
    ) -> DataFrame:
        """Replace a column of words with their IDs, dropping out-of-vocabulary words.

        Words can be of any length, so Spark decides from their measured size whether to
        broadcast them, and otherwise splits the skewed partitions.
        """
        word_ids = self.words.select(
            F.col("word").alias(word_col), F.col("word_id").alias(id_col)
        )
        return occurrences.join(word_ids, word_col).drop(word_col)
