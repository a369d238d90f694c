"""Connected components using the large-star/small-star algorithm of Kiveris et al. (SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.sources.storage import StepMaterializer, estimate_partition_count


def connected_components(
    input_edges: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Map each node to the smallest node in its component, given ``node``, ``other`` edges.

    Returns ``node`` and ``root`` for every connected node except the roots. The iteration count
    is logarithmic in the longest path. Neighbourhoods are never collected: each iteration computes
    minima, which are combined map-side, and joins them back. The minima are materialized first,
    since Spark splits a skewed join only if neither side ends in an aggregate. Each iteration's
    output is coalesced to fit the size of the edges; ``num_partitions`` coalesces the initial table too.
    """
    edge_materializer = StepMaterializer()
    min_materializer = StepMaterializer()
    distinct_edges = (
        input_edges.filter(F.col("node") != F.col("other"))
        .select(
            F.greatest("node", "other").alias("node"),
            F.least("node", "other").alias("root"),
        )
        .distinct()
    )
    edges = edge_materializer.store(
        distinct_edges.coalesce(num_partitions) if num_partitions else distinct_edges
    )
    num_partitions = estimate_partition_count(edges)
    while not _is_star_forest(edges, num_partitions):
        for star_op in (large_star, small_star):
            smallest = min_materializer.store(
                smallest_neighbours(edges).coalesce(num_partitions)
            )
            edges = edge_materializer.store(
                star_op(edges, smallest).coalesce(num_partitions)
            )
    return edges


def smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def large_star(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's smallest neighbour, if smaller still."""
    smallest_by_root = smallest.withColumnRenamed("node", "root")
    return edges.join(smallest_by_root, "root", "left").select(
        "node", F.coalesce("smallest", "root").alias("root")
    )


def small_star(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        edges.join(smallest, "node")
        .select(source_node.alias("node"), F.col("smallest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame, num_partitions: int) -> bool:
    """Return whether every node has either one outgoing edge or incoming edges, but never both."""
    endpoints = F.array(
        F.struct(F.col("node").alias("end"), F.lit(True).alias("points")),
        F.struct(F.col("root").alias("end"), F.lit(False).alias("points")),
    )
    degrees = (
        edges.select(F.inline(endpoints))
        .groupBy("end")
        .agg(F.bool_or("points").alias("points"), F.count("*").alias("degree"))
    )
    return (
        degrees.filter(F.col("points") & (F.col("degree") > 1))
        .coalesce(num_partitions)
        .count()
        == 0
    )
