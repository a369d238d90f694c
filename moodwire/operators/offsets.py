"""Detect offset gaps in a copy of a Kafka topic to identify missing messages and time ranges.

A topic may have a single partition, so no partition is sorted in one task. Offsets are split into
blocks, each block is reduced to contiguous ranges, and one summary row per block links the blocks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodwire.operators.ordered import with_preceding_aggregate
from moodwire.sources.storage import materialize

BLOCK_BITS = 18


def find_offset_gaps(records: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Find each maximal range of missing offsets between two existing offsets of a partition.

    Returns ``partition``, ``first_missing``, ``last_missing``, ``missing_count``, and the timestamps
    of the records on either side, ``before_at`` and ``after_at``. Records are deduplicated by offset,
    keeping the earliest timestamp, and those with a null partition or offset are ignored. Log
    compaction and transaction markers also leave gaps; this library's own producers use neither.
    """
    valid_records = records.select("partition", "offset", "timestamp").dropna(
        subset=["partition", "offset"]
    )
    block_window = Window.partitionBy("partition", "block").orderBy("offset")
    record = F.struct("offset", "timestamp")
    offset_ranges = materialize(
        valid_records.groupBy("partition", "offset")
        .agg(F.min("timestamp").alias("timestamp"))
        .withColumn("block", F.shiftright("offset", block_bits))
        .withColumn(
            "stretch", F.col("offset") - (F.row_number().over(block_window) - 1)
        )
        .groupBy("partition", "block", "stretch")
        .agg(F.min(record).alias("first"), F.max(record).alias("last"))
    )
    with_previous = with_preceding_aggregate(
        offset_ranges, ["partition"], "first", "last", F.max, F.greatest
    )
    before, after = F.col("preceding"), F.col("first")
    return with_previous.filter(after.offset - before.offset > 1).select(
        "partition",
        (before.offset + 1).alias("first_missing"),
        (after.offset - 1).alias("last_missing"),
        (after.offset - before.offset - 1).alias("missing_count"),
        before.timestamp.alias("before_at"),
        after.timestamp.alias("after_at"),
    )
