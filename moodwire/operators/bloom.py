"""A Bloom filter stored as a table, so it can scale beyond a single machine.

This is a split-block filter: each value hashes to one row and sets one bit in each of that row's
eight 64-bit words. The filter is built with an aggregation and probed with a join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORDS = [f"bits_{index}" for index in range(8)]
_BITS_PER_BLOCK = 64 * len(_WORDS)
SCHEMA = "block bigint, block_count bigint, " + ", ".join(
    f"{word} bigint" for word in _WORDS
)


def build_filter(df: DataFrame, column: str, bits_per_value: int = 16) -> DataFrame:
    """Build a Bloom filter of a column's non-null values. The false positive rate is 0.1% at 16 bits per value."""
    values = df.select(column).dropna()
    distinct_count = values.agg(F.approx_count_distinct(column, 0.02)).first()[0]
    block_count = distinct_count * bits_per_value // _BITS_PER_BLOCK + 1
    return values.groupBy(
        _block_index(F.col(column), block_count).alias("block"),
        F.lit(block_count).cast("bigint").alias("block_count"),
    ).agg(
        *(
            F.bit_or(mask).alias(word)
            for word, mask in zip(_WORDS, _bit_masks(F.col(column)))
        )
    )


def filter_definitely_absent(
    df: DataFrame, column: str, bloom_filter: DataFrame
) -> DataFrame:
    """Return rows whose value is definitely not in the filter. False positives drop a few absent values too."""
    metadata = bloom_filter.select("block_count").first()
    if metadata is None:
        return df
    value = df[column]
    join_conditions = [
        bloom_filter["block"] == _block_index(value, metadata.block_count)
    ] + [
        bloom_filter[word].bitwiseAND(mask) != 0
        for word, mask in zip(_WORDS, _bit_masks(value))
    ]
    return df.join(bloom_filter, join_conditions, "left_anti")


def _block_index(value: Column, block_count: int) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(block_count))


def _bit_masks(value: Column) -> list[Column]:
    """Return a single-bit mask per word, each derived from a separate six-bit slice of a second hash."""
    secondary_hash = F.xxhash64(F.lit("bits"), value)
    positions = (
        F.shiftright(secondary_hash, 6 * index).bitwiseAND(63)
        for index in range(len(_WORDS))
    )
    one = F.lit(1).cast("bigint")
    return [
        F.call_function("shiftleft", one, position.cast("int"))
        for position in positions
    ]
