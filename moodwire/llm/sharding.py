"""Partition rows into shards of equal byte size, using a k-d tree to co-locate similar metadata.

Each node is split along its widest dimension at the byte-weighted median, and the leaves are the shards.
All nodes of a level are processed together, and medians are found by iteratively refining histograms
that are partially aggregated before the shuffle. A node's rows are therefore never sorted or moved to a
single task, and only one row per node is collected.

Ties within a dimension are broken by the group hash and then the id hash. A heavily skewed value can
thus be split like any other, while small groups stay intact.
"""

import math
import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from moodwire.functions.evaluation import array_literal
from moodwire.operators.ordered import with_preceding_aggregate
from moodwire.sources.storage import materialize

# Bit layout of a row's split key for one dimension: coordinate, then group hash, then id hash.
_COORDINATE_BITS, _HASH_BITS = 20, 21
_HISTOGRAM_BINS = 4096
# Medians are accurate to within this fraction of a shard, or to one row.
_TOLERANCE = 0.001
_ROWS_PER_BLOCK = 1 << 14


@dataclass
class _Split:
    """A tree node, identified by its shard range, and the key range currently known to contain its median."""

    first: int
    shards: int
    dimension: int
    low: int
    high: int
    weight: int
    goal: float
    before: int = 0

    @property
    def cut(self) -> int:
        """The largest key routed to the lower child."""
        return self.high if self.before + self.weight / 2 <= self.goal else self.low - 1

    @property
    def lower_shards(self) -> int:
        return self.shards // 2

    @property
    def bin_width(self) -> int:
        return (self.high - self.low) // _HISTOGRAM_BINS + 1

    @property
    def missing(self) -> int:
        """The number of bytes between ``low`` and the median."""
        return int(self.goal - self.before)


@dataclass
class _Tree:
    shards: int
    levels: list[list[_Split]] = field(default_factory=list)

    def route(self, df: DataFrame) -> DataFrame:
        """Add ``shard``: the first shard of the deepest node each row reaches in the current tree."""

        dimensions, cutoffs, steps = (
            self.table(self.levels, name)
            for name in ("dimension", "cut", "lower_shards")
        )

        def descend(node: Column, level: Column) -> Column:
            idx = level * self.shards + node
            return node + F.when(
                F.col("keys")[dimensions[idx]] > cutoffs[idx], steps[idx]
            ).otherwise(0).cast("int")

        shard = F.aggregate(
            array_literal(range(len(self.levels)), "int"), F.lit(0), descend
        )
        return df.withColumn("shard", F.coalesce(shard, F.lit(0)))

    def table(self, levels: Iterable[Iterable[_Split]], attribute: str) -> Column:
        """Build a flat lookup array of a split attribute by level and first shard; null where there is no split."""
        values = [
            {split.first: getattr(split, attribute) for split in level}
            for level in levels
        ]
        return array_literal(
            (level.get(shard) for level in values for shard in range(self.shards)),
            "bigint",
        )


def assign_shards(
    df: DataFrame,
    size: Column,
    dimensions: Sequence[str],
    target_bytes: int = 1 << 30,
    shards: int | None = None,
    group: Column | None = None,
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous 0-based position within the shard in deterministic hash order.

    Nodes are split until each leaf holds about ``target_bytes``, as measured by ``size``, or into
    exactly ``shards`` leaves if given. A node with an odd number of leaves is split proportionally.
    The error of each split is at most half the largest row, or 0.1% of a shard.

    Numeric and temporal dimensions are ordered by value, and other types by hash; a dimension's width
    is normalized by its range over the whole table. Nulls, NaN and infinities sort first, and a null
    or negative size counts as 0. Rows are identified by ``doc_id`` and ``group``: rows that match on
    both and on all dimensions share a shard and get adjacent slots in arbitrary order. If there are
    fewer rows than shards, some shards stay empty. Existing ``shard`` and ``slot`` columns are replaced.
    """
    if not dimensions or target_bytes < 1 or (shards is not None and shards < 1):
        raise ValueError(
            "sharding needs a dimension, and a positive target or number of shards"
        )
    group = F.col("doc_id") if group is None else group
    materialized_df = materialize(
        df.select(
            F.struct("*").alias("row"),
            F.greatest(size.cast("long"), F.lit(0)).alias("size"),
            F.array(*(_coordinate(df, name) for name in dimensions)).alias(
                "coordinates"
            ),
            F.xxhash64(group).alias("group"),
            F.xxhash64("doc_id", group, *dimensions).alias("order"),
        )
    )
    axes = [F.col("coordinates")[i] for i in range(len(dimensions))]
    row_count, total_bytes, max_row_size, lows, highs = materialized_df.agg(
        F.count("*"),
        F.sum("size"),
        F.max("size"),
        F.array(*map(F.min, axes)),
        F.array(*map(F.max, axes)),
    ).first()
    keyed_df = materialized_df.withColumn(
        "keys", F.array(*map(_split_key, axes, lows, highs))
    )
    tree = _Tree(shards or max(math.ceil((total_bytes or 0) / target_bytes), 1))
    nodes = {0: tree.shards} if total_bytes and tree.shards > 1 else {}
    while nodes:
        routed_df = tree.route(keyed_df)
        splits = _choose_widest_splits(routed_df, nodes, len(dimensions))
        _find_medians(
            routed_df,
            tree,
            splits,
            _TOLERANCE * total_bytes / tree.shards,
            max_row_size,
        )
        tree.levels.append(splits)
        nodes = {split.first: split.lower_shards for split in splits}
        nodes |= {
            split.first + split.lower_shards: split.shards - split.lower_shards
            for split in splits
        }
        nodes = {
            first_shard: num_leaves
            for first_shard, num_leaves in nodes.items()
            if num_leaves > 1
        }
    sharded_df = _with_slots(
        tree.route(keyed_df), math.ceil(row_count / tree.shards / _ROWS_PER_BLOCK)
    )
    passthrough_cols = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    return sharded_df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), "shard", "slot"
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` to a new directory, one file per shard, sorted by slot."""
    df.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _coordinate(df: DataFrame, name: str) -> Column:
    data_type = df.schema[name].dataType
    column = F.col(name)
    if isinstance(data_type, DateType | TimestampType | TimestampNTZType):
        return column.cast("timestamp").cast("double")
    if isinstance(data_type, NumericType):
        return F.when(F.abs(column.cast("double")) < math.inf, column.cast("double"))
    return F.when(column.isNotNull(), F.xxhash64(column).cast("double"))


def _split_key(axis: Column, low: float | None, high: float | None) -> Column:
    normalized = (
        (axis / 2 - low / 2) / (high / 2 - low / 2) if low != high else axis * 0
    )
    quantized = F.coalesce(
        F.floor(normalized * ((1 << _COORDINATE_BITS) - 2)) + 1, F.lit(0)
    )
    group_hash, row_hash = (
        F.pmod(name, F.lit(1 << _HASH_BITS)) for name in ("group", "order")
    )
    return (
        F.shiftleft(quantized, 2 * _HASH_BITS)
        + F.shiftleft(group_hash, _HASH_BITS)
        + row_hash
    )


def _choose_widest_splits(
    df: DataFrame, nodes: dict[int, int], num_dimensions: int
) -> list[_Split]:
    keys = [F.col("keys")[i] for i in range(num_dimensions)]
    bounds_df = df.groupBy("shard").agg(
        F.sum("size"), F.array(*map(F.min, keys)), F.array(*map(F.max, keys))
    )
    splits = []
    for first_shard, weight, lows, highs in bounds_df.collect():
        if (num_leaves := nodes.get(first_shard)) and weight:
            widths = [
                (high >> 2 * _HASH_BITS) - (low >> 2 * _HASH_BITS)
                for low, high in zip(lows, highs)
            ]
            widest = widths.index(max(widths))
            target_weight = weight * (num_leaves // 2) / num_leaves
            splits.append(
                _Split(
                    first_shard,
                    num_leaves,
                    widest,
                    lows[widest],
                    highs[widest],
                    weight,
                    target_weight,
                )
            )
    return splits


def _find_medians(
    df: DataFrame,
    tree: _Tree,
    splits: list[_Split],
    tolerance: float,
    max_row_size: int,
) -> None:
    """Narrow each split to the histogram bin containing its median until the bin's weight is within tolerance."""

    def has_converged(split: _Split) -> bool:
        single_group = split.low >> _HASH_BITS == split.high >> _HASH_BITS
        return split.low == split.high or split.weight <= (
            max(tolerance, max_row_size) if single_group else tolerance
        )

    while pending := {
        split.first: split for split in splits if not has_converged(split)
    }:
        dimension, low, high, bin_width, bytes_to_median = (
            tree.table([pending.values()], name)[F.col("shard")]
            for name in ("dimension", "low", "high", "bin_width", "missing")
        )
        offset = F.when(F.col("key").between(low, high), F.col("key") - low)
        bin_window = Window.partitionBy("shard").orderBy("bin")
        bins_df = (
            df.select("shard", "size", F.col("keys")[dimension].alias("key"))
            .groupBy("shard", F.call_function("div", offset, bin_width).alias("bin"))
            .agg(
                F.min("key").alias("low"),
                F.max("key").alias("high"),
                F.sum("size").alias("weight"),
            )
            .withColumn("weight", F.when(F.col("bin").isNotNull(), F.col("weight")))
            .withColumn("before", F.sum("weight").over(bin_window) - F.col("weight"))
        )
        for median_bin in bins_df.filter(
            (bytes_to_median - F.col("before")).between(0, F.col("weight") - 1)
        ).collect():
            split = pending[median_bin.shard]
            split.low, split.high, split.weight = (
                median_bin.low,
                median_bin.high,
                median_bin.weight,
            )
            split.before += median_bin.before


def _with_slots(df: DataFrame, num_blocks: int) -> DataFrame:
    """Number each shard's rows in hash order, block by block, so that no task sorts a whole shard."""
    block = F.shiftright("order", 64 - max(num_blocks - 1, 1).bit_length())
    blocks_df = df.select(
        "row", "shard", "order", block.alias("block"), F.lit(1).alias("one")
    )
    numbered_df = with_preceding_aggregate(
        blocks_df, ["shard"], "order", "one", F.sum, operator.add
    )
    return numbered_df.withColumn("slot", F.coalesce("preceding", F.lit(0)))
