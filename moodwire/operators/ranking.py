"""Top-k and ranking operators that stay distributed when groups are skewed."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.functions.evaluation import array_literal
from moodwire.sources.storage import materialize

Order = Sequence[Column | str]

# ``monotonically_increasing_id`` stores the row index within a partition in this many low bits.
_ROW_INDEX_BITS = 33


def with_row_numbers(
    df: DataFrame, order_by: Order, output_col: str, first: int = 1
) -> DataFrame:
    """Add consecutive row numbers sorted by ``order_by`` as ``output_col``, at any table size.

    The sorted rows are materialized with their partition ID and index within the partition.
    Per-partition row counts then give each partition's starting offset.
    """
    indexed = materialize(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    offset = F.lit(first)
    if len(indexed.inputFiles()) > 1:
        partition_id = F.shiftright(output_col, _ROW_INDEX_BITS).cast("int")
        sizes = dict(indexed.groupBy(partition_id).count().collect())
        offsets = accumulate(
            (sizes.get(i, 0) for i in range(max(sizes))), initial=first
        )
        offset = array_literal(offsets, "bigint")[partition_id]
    return indexed.withColumn(
        output_col, offset + F.col(output_col) % (1 << _ROW_INDEX_BITS)
    )


def top_rows(df: DataFrame, k: int, order_by: Order) -> DataFrame:
    """Return the top ``k`` rows by ``order_by``, numbered by ``place``. Each task keeps only k rows."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).withColumn("place", row_number)


def top_rows_per_group(
    df: DataFrame, keys: Sequence[str], k: int, order_by: Order
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered by ``place``.

    Spark applies the limit before the shuffle, so a task sends at most k rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def top_distinct_rows_per_group(
    df: DataFrame, keys: Sequence[str], k: int, order_by: Order
) -> DataFrame:
    """Like :func:`top_rows_per_group`, but with duplicate rows removed.

    ``order_by`` must not produce ties between distinct rows. Each input partition first selects
    its own candidates, so deduplication shuffles only those instead of the whole table.
    """
    local_window = Window.partitionBy(*keys, "input_partition").orderBy(*order_by)
    candidates = (
        df.withColumn("input_partition", F.spark_partition_id())
        .withColumn("local_place", F.dense_rank().over(local_window))
        .filter(F.col("local_place") <= k)
        .select(df.columns)
    )
    return top_rows_per_group(candidates.distinct(), keys, k, order_by)


def rank_by_count(counts: DataFrame, count_col: str, rank_col: str) -> DataFrame:
    """Add ``rank_col``, the rank by descending ``count_col``, and the ``total`` of all counts.

    Ties share a rank. Only the distinct counts are sorted and broadcast, and counts
    that sum to n have fewer than sqrt(2n) + 1 distinct values.
    """
    histogram = counts.groupBy(count_col).agg(F.count("*").alias("ties"))
    window = Window.orderBy(F.desc(count_col))
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranks = histogram.select(
        count_col,
        (F.coalesce(F.sum("ties").over(preceding_window), F.lit(0)) + 1).alias(
            rank_col
        ),
        F.sum(F.col("ties") * F.col(count_col)).over(full_window).alias("total"),
    )
    return counts.join(F.broadcast(ranks), count_col)


def share_of(count_col: str, *partition_cols: str) -> Column:
    """Return a row's share of the ``count_col`` total, or null if the total is 0. For small aggregates."""
    return F.try_divide(
        count_col, F.sum(count_col).over(Window.partitionBy(*partition_cols))
    )
