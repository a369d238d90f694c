"""Ordered aggregations that avoid sorting a whole group in one task.

Rows are split into blocks by sort key range. One window runs within each block, a second runs
over one summary row per block, and the two results are combined.
"""

import math
import operator
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Use several blocks per shuffle partition so that hash partitioning distributes them evenly.
_BLOCKS_PER_PARTITION = 4


def with_blocks(
    df: DataFrame,
    order_col: str,
    num_blocks: int | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add ``block``, which buckets the numeric ``order_col`` into ranges of roughly equal size.

    The boundaries are quantiles of ``like``, which defaults to ``df``. They are computed eagerly,
    so a recomputed task assigns every row to the same block.
    """
    if num_blocks is None:
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_blocks = num_partitions * _BLOCKS_PER_PARTITION
    probabilities = [i / num_blocks for i in range(1, num_blocks)]
    sample = df if like is None else like
    boundaries = (
        sample.approxQuantile(order_col, probabilities, min(0.01, 0.25 / num_blocks))
        if probabilities
        else []
    )
    if not boundaries:
        return df.withColumn("block", F.lit(0))
    splits = [-math.inf, *sorted(set(boundaries)), math.inf]
    bucketed = Bucketizer(
        splits=splits, inputCol=order_col, outputCol="block"
    ).transform(df)
    return bucketed.withColumn("block", F.col("block").cast("int"))


def with_preceding_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add ``preceding``, the aggregate of ``value_col`` over the group's preceding rows, or null.

    ``df`` needs a ``block`` column that is non-decreasing in ``order_col``. ``aggregate`` must also
    merge its own partial results, as ``sum`` and ``max`` do, and ``combine`` merges two of them.
    """

    def preceding_window(*partition_cols: str, by: str) -> Window:
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    block_prefixes = (
        df.groupBy(*keys, "block")
        .agg(aggregate(value_col).alias(value_col))
        .select(
            *keys,
            "block",
            aggregate(value_col)
            .over(preceding_window(*keys, by="block"))
            .alias("carried")
        )
    )
    row_prefixes = df.withColumn(
        "within",
        aggregate(value_col).over(preceding_window(*keys, "block", by=order_col)),
    )
    preceding = F.coalesce(
        combine(F.col("carried"), F.col("within")), "carried", "within"
    )
    return row_prefixes.join(block_prefixes, [*keys, "block"]).select(
        *df.columns, preceding.alias("preceding")
    )


def with_dense_ids(df: DataFrame, key_col: str, output_col: str) -> DataFrame:
    """Assign consecutive IDs from 0, in an order determined only by the unique ``key_col``."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = (num_partitions * _BLOCKS_PER_PARTITION).bit_length()
    bucketed = df.withColumns(
        {
            "block": F.shiftright(F.xxhash64(key_col), 64 - bits),
            "order": F.struct(F.xxhash64(key_col), key_col),
            "one": F.lit(1),
        }
    )
    running_counts = with_preceding_aggregate(
        bucketed, [], "order", "one", F.sum, operator.add
    )
    return running_counts.select(
        *df.columns, F.coalesce("preceding", F.lit(0)).alias(output_col)
    )


def trailing_sum(
    count_col: str, keys: Sequence[str], period_col: str, num_periods: int
) -> Column:
    """Sum ``count_col`` over the ``num_periods`` numbered periods before each row's, or return 0.

    Intended for aggregates with one row per key and period, so that a window partition is no
    larger than the number of periods.
    """
    window = (
        Window.partitionBy(*keys).orderBy(period_col).rangeBetween(-num_periods, -1)
    )
    return F.coalesce(F.sum(count_col).over(window), F.lit(0))
