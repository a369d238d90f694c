"""Exact top-k inner product search over integer vectors.

The corpus is hash-partitioned into shards and the queries into blocks, both of bounded size. Each task
indexes one shard and searches it for one block, so neither side is ever collected or broadcast. A task
returns at most k rows per query, and merging these local results gives the global top k.

When there are many shards, they are searched in waves of increasing size. Each query's current k-th best
score is the pruning threshold for the next wave, whose searches terminate earlier and return only rows
that can still enter the top k.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from moodwire.llm.impact_index import NO_SCORE, ImpactIndex
from moodwire.operators.ranking import top_rows_per_group
from moodwire.sources.storage import StepMaterializer, materialize

# Target number of vector components per corpus shard or query block.
TILE_COMPONENTS = 1 << 21
# Each wave multiplies the number of searched shards by this factor.
WAVE_GROWTH = 8

_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}
_HITS = pa.schema(dict.fromkeys(["query", "query_id", "match_id", "score"], pa.int64()))


def to_fixed_point(vector: Column, scale: int) -> Column:
    """Quantize each component x to floor(scale * x). Return null if any component is null, NaN or infinite."""
    components = vector.cast("array<double>")
    all_finite = F.forall(components, lambda x: F.abs(x) < math.inf)
    return F.when(all_finite, F.transform(components, lambda x: F.floor(x * scale)))


def find_top_matches(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vec_col: str = "vector",
    exclude_self: bool = True,
    tile_components: int = TILE_COMPONENTS,
) -> DataFrame:
    """Return each query's top ``k`` corpus rows by inner product, or all rows if there are fewer.

    Both inputs need an integer ``id_col`` and an integer array ``vec_col``. Returns ``query_id``,
    ``rank`` (1-based), ``match_id`` and ``score``. Ties are broken by ascending id. With
    ``exclude_self``, rows with the same id as the query are skipped.

    Rows with a null id, vector or vector component are dropped from both inputs. Shorter vectors
    are zero-padded, so an empty vector scores 0. Neither input is deduplicated: each duplicate row
    is a separate candidate, and each duplicate query gets its own results. Scores saturate at the
    64-bit limits. If either input is empty, so is the result. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    (query_df, query_size), (corpus_df, corpus_size) = (
        _prepare_vectors(df, id_col, vec_col) for df in (queries, corpus)
    )
    num_blocks = query_size // tile_components + 1
    # Use enough shards to give every core a tile.
    min_shards = max(
        corpus.sparkSession.sparkContext.defaultParallelism // num_blocks, 1
    )
    num_shards = max(corpus_size // tile_components + 1, min_shards)
    query_df = query_df.withColumn(
        "block", F.pmod(F.hash("row"), F.lit(num_blocks))
    ).withColumnRenamed("row", "query")
    corpus_df = corpus_df.withColumn(
        "shard", F.pmod(F.hash("row"), F.lit(num_shards))
    ).drop("row")

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        pairs = itertools.product(
            _group_by_length(block), _group_by_length(shard.sort_by("id"))
        )
        return pa.Table.from_batches(
            [_search(*pair, k, exclude_self) for pair in pairs], _HITS
        )

    def group_by_tile(df: DataFrame, other_col: str, other_ids: range):
        replicated_df = df.withColumn(
            other_col, F.explode(F.sequence(F.lit(other_ids[0]), F.lit(other_ids[-1])))
        )
        return replicated_df.groupBy("block", "shard")

    def search_wave(wave: range, previous_df: DataFrame | None) -> DataFrame:
        wave_df = corpus_df.where(F.col("shard").between(wave[0], wave[-1]))
        hits_df = (
            group_by_tile(_with_kth_best_score(query_df, previous_df, k), "shard", wave)
            .cogroup(group_by_tile(wave_df, "block", range(num_blocks)))
            .applyInArrow(search_tile, from_arrow_schema(_HITS))
        )
        candidates_df = (
            hits_df
            if previous_df is None
            else hits_df.unionByName(previous_df.drop("place"))
        )
        return top_rows_per_group(
            candidates_df, ["query"], k, [F.desc("score"), "match_id"]
        )

    first_wave, *remaining_waves = _iter_shard_waves(
        num_shards, min_shards * WAVE_GROWTH
    )
    top_k = search_wave(first_wave, None)
    materializer = StepMaterializer()
    for wave in remaining_waves:
        top_k = search_wave(wave, materializer.store(top_k))
    return top_k.select("query_id", F.col("place").alias("rank"), "match_id", "score")


def _iter_shard_waves(num_shards: int, first_wave_size: int) -> Iterator[range]:
    start, stop = 0, first_wave_size
    while start < num_shards:
        yield range(start, min(stop, num_shards))
        start, stop = stop, stop * WAVE_GROWTH


def _with_kth_best_score(df: DataFrame, top_k: DataFrame | None, k: int) -> DataFrame:
    """Add ``reached``: each query's current k-th best score, or null if it has fewer than k matches."""
    if top_k is None:
        return df.withColumn("reached", F.lit(None).cast("long"))
    return df.join(
        top_k.where(F.col("place") == k).select(
            "query", F.col("score").alias("reached")
        ),
        "query",
        "left",
    )


def _prepare_vectors(df: DataFrame, id_col: str, vec_col: str) -> tuple[DataFrame, int]:
    """Materialize the valid rows with a unique row id, and return them with their total size in components.

    Every row is replicated to many tiles, so components are downcast to the narrowest type that fits them all.
    """
    vectors_df = df.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vec_col).cast("array<long>").alias("vector"),
    )
    valid_df = vectors_df.where(F.col("id").isNotNull() & ~F.exists("vector", F.isnull))
    magnitude = F.greatest(F.array_max("vector"), F.bitwise_not(F.array_min("vector")))
    metadata_cols = {
        "row": F.monotonically_increasing_id(),
        "size": F.size("vector") + 1,
        "magnitude": magnitude,
    }
    materialized_df = materialize(valid_df.withColumns(metadata_cols))
    total_size, max_magnitude = (
        stat or 0
        for stat in materialized_df.agg(F.sum("size"), F.max("magnitude")).first()
    )
    element_type = next(
        name
        for name, bits in _INTEGER_BITS.items()
        if max_magnitude.bit_length() < bits
    )
    return (
        materialized_df.select(
            "row", "id", F.col("vector").cast(f"array<{element_type}>")
        ),
        total_size,
    )


def _group_by_length(table: pa.Table) -> list[pa.Table]:
    """Bucket rows by similar vector length, so that one long vector doesn't force padding on every row."""
    buckets = np.frexp(pc.list_value_length(table["vector"]).to_numpy())[1]
    return [table.filter(buckets == bucket) for bucket in np.unique(buckets)]


def _search(
    queries: pa.Table, corpus: pa.Table, k: int, exclude_self: bool
) -> pa.RecordBatch:
    """Index ``corpus``, which must be sorted by id, and return each query's top ``k`` matches."""
    ids = corpus["id"].to_numpy()
    query_ids = queries["id"].to_numpy()
    self_ranges = np.column_stack(
        [np.searchsorted(ids, query_ids, side) for side in ("left", "right")]
    )
    width = min(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (queries, corpus)
    )
    index = ImpactIndex(_to_matrix(corpus["vector"], width))
    cutoffs = queries["reached"].fill_null(NO_SCORE).to_numpy()
    hits = index.search(
        _to_matrix(queries["vector"], width),
        k,
        self_ranges if exclude_self else None,
        cutoffs,
    )
    columns = [
        queries["query"].to_numpy()[hits.queries],
        query_ids[hits.queries],
        ids[hits.rows],
        hits.scores,
    ]
    return pa.record_batch(columns, schema=_HITS)


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors, zero-padded or truncated to ``width``. Truncated components would only be multiplied by zero."""
    truncated = (
        pc.list_slice(vectors, 0, width)
        if width
        else pa.array([[]] * len(vectors), vectors.type)
    )
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < pc.list_value_length(truncated).to_numpy()[:, None]] = (
        pc.list_flatten(truncated).to_numpy()
    )
    return matrix
