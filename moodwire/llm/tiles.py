"""Skew-resistant join of the sets that share a token.

Each token's postings (the sets containing it) are hashed by id into bands, and each pair of bands
forms a tile. Tiles salt the join key, so a hot token is spread across tasks. Spark's own skew handling
would not split it: it looks at a task's input bytes, which are small relative to the pairs produced.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.sources.storage import materialize

SETS_PER_BAND = 256

_TOKENS_PER_BAND = 1 << 19
_PAIRS_PER_TASK = 4 << 20
_TILE_KEY = ["token", "row_band", "column_band"]


def band_count(sets_per_band: int = SETS_PER_BAND) -> Column:
    """Aggregate a token's postings into the number of ``bands`` that bounds set count and total ``size`` per band."""
    return F.ceil(
        F.greatest(F.count("*") / sets_per_band, F.sum("size") / _TOKENS_PER_BAND)
    ).alias("bands")


def band_of(node: str) -> Column:
    return F.pmod(F.xxhash64(node), F.col("bands"))


def join_in_tiles(
    left_df: DataFrame, right_df: DataFrame, right_id_col: str, min_partitions: int
) -> DataFrame:
    """Join on ``token``, scaling the partition count with the number of output pairs. Both inputs are read twice.

    Both must include their token's ``bands``. The id column is ``node`` on the left and ``right_id_col`` on the right.
    """
    token_counts_df = materialize(
        right_df.groupBy("token")
        .agg(F.count("*").alias("partners"))
        .coalesce(min_partitions)
    )
    matched_df = left_df.join(token_counts_df, "token")
    num_partitions = max(
        (matched_df.agg(F.sum("partners")).first()[0] or 0) // _PAIRS_PER_TASK,
        min_partitions,
    )
    all_bands = F.explode(F.sequence(F.lit(0), F.col("bands") - 1))
    salted_left = (
        matched_df.drop("partners")
        .withColumn("row_band", band_of("node"))
        .withColumn("column_band", all_bands)
    )
    salted_right = right_df.withColumn("column_band", band_of(right_id_col)).withColumn(
        "row_band", all_bands
    )
    # Use a sort-merge join, as a broadcast would grow with the tiles. The explicit count prevents AQE coalescing.
    left, right = (
        df.repartition(num_partitions, *_TILE_KEY)
        for df in (salted_left, salted_right.drop("bands"))
    )
    return left.join(right.hint("merge"), _TILE_KEY).drop("row_band", "column_band")
