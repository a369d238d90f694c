"""Case-insensitive literal substring matching of tracked keywords in articles."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.sources.storage import materialize

# Size limits for broadcasting the keyword list. Larger lists fall back to a join.
BROADCAST_KEYWORDS = 100_000
BROADCAST_BYTES = 4 << 20
# Length of the keyword prefix used as the join key to find candidate texts.
_STEM_LENGTH = 4
# UTF-8 never uses this byte, so no keyword can match across it.
_SEPARATOR = b"\xff"


class KeywordMatcher:
    """Tags rows with the groups, such as topics, whose keywords they contain.

    ``keywords`` must have a ``keyword`` column and the column named by ``group``, which may be
    ``keyword`` itself. Empty keywords are ignored, and duplicates count once.

    One ``contains`` per keyword would scan each text once per keyword. An Aho-Corasick
    automaton matches all keywords in one pass, and is already three times faster at 70 keywords.
    """

    def __init__(
        self,
        keywords: DataFrame,
        group: str,
        broadcast_keywords: int = BROADCAST_KEYWORDS,
    ):
        self._group = group
        self._pairs = (
            keywords.withColumn("keyword", F.lower("keyword"))
            .filter(F.col("keyword") != "")
            .select(F.col("keyword").alias("needle"), group)
        )
        self._search = None
        pair_bytes = F.octet_length("needle") + F.octet_length(group)
        pair_count, total_bytes = self._pairs.agg(
            F.count("*"), F.sum(pair_bytes)
        ).first()
        if pair_count <= broadcast_keywords and (total_bytes or 0) <= BROADCAST_BYTES:
            self._search = _compile_matcher(self._pairs)

    def tag(self, df: DataFrame, text_cols: Sequence[str]) -> DataFrame:
        """Return each row once per group that has a keyword in any of its ``text_cols``."""
        lowercased = [
            F.lower(F.coalesce(text_col, F.lit(""))) for text_col in text_cols
        ]
        if self._search is None:
            return self._tag_by_join(df, lowercased)
        delimited = (
            F.concat(text.cast("binary"), F.lit(_SEPARATOR)) for text in lowercased
        )
        return df.withColumn(
            self._group, F.explode(F.array_distinct(self._search(F.concat(*delimited))))
        )

    def _tag_by_join(self, df: DataFrame, texts: list[Column]) -> DataFrame:
        indexed = materialize(df.withColumn("row_no", F.monotonically_increasing_id()))
        prefixes = self._pairs.distinct().withColumn(
            "stem", F.substring("needle", 1, _STEM_LENGTH)
        )
        char_ngrams = [
            F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))"), 1)
            for text in texts
            for length in range(1, _STEM_LENGTH + 1)
        ]
        matches = (
            indexed.select(
                "row_no",
                F.explode(F.array_distinct(F.concat(*char_ngrams))).alias("stem"),
            )
            .join(prefixes, "stem")
            .join(indexed, "row_no")
            .filter(reduce(or_, (text.contains(F.col("needle")) for text in texts)))
            .select("row_no", self._group)
            .distinct()
        )
        return indexed.join(matches, "row_no").drop("row_no")


def _compile_matcher(keyword_groups: DataFrame):
    """Build an Arrow UDF that maps UTF-8 bytes to the groups of the keywords they contain."""
    groups_by_keyword: dict[str, list[str]] = {}
    for keyword, group in keyword_groups.collect():
        groups_by_keyword.setdefault(keyword, []).append(group)
    automaton = ahocorasick.Automaton()
    for keyword_id, keyword in enumerate(groups_by_keyword):
        # Latin-1 decodes each byte as one character, so match positions are byte offsets.
        automaton.add_word(keyword.encode().decode("latin-1"), keyword_id)
    automaton.make_automaton()
    group_lists = pa.array(groups_by_keyword.values(), pa.list_(pa.string()))
    matcher_bc = keyword_groups.sparkSession.sparkContext.broadcast(
        (automaton, group_lists)
    )

    @F.arrow_udf("array<string>")
    def find_matching_groups(texts: pa.Array) -> pa.Array:
        automaton, group_lists = matcher_bc.value
        values = texts.to_pylist()
        matches = (
            automaton.iter(b"".join(values).decode("latin-1"))
            if len(group_lists)
            else []
        )
        positions, keyword_ids = np.fromiter(matches, np.dtype((np.int64, 2))).T
        match_offsets = np.searchsorted(positions, np.cumsum([0, *map(len, values)]))
        groups = group_lists.take(keyword_ids)
        return pa.ListArray.from_arrays(
            groups.offsets.take(match_offsets), groups.values
        )

    return find_matching_groups
