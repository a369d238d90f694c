"""Near-duplicate detection using an exact Jaccard join on word shingles: PPJoin+ (Xiao et al., WWW 2008).

When sets are sorted by ascending frequency, two similar sets must share a shingle within short
prefixes. Documents are joined on these prefixes, candidate pairs are pruned by the length,
positional and suffix filters, and each remaining pair is verified once.

Identical sets are deduplicated first, so exact duplicates never generate pairs. When only the
groups are needed, near duplicates avoid all-pairs comparison too. Each document is first compared
only with the leader (the most typical document) for each of its prefix shingles, which connects a
group of near duplicates in linear time. The full join then covers only the pairs that are still
in different groups, so no link that affects the grouping is missed.

Thousands of pages from one template can share a prefix shingle without being similar. Their pairs
are generated and verified in tiles, so a set is shuffled once per tile rather than once per pair.
"""

from collections import defaultdict
from fractions import Fraction
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.llm.shingles import CHUNK_BYTES, build_frequency_ordered_sets
from moodwire.llm.tiles import SETS_PER_BAND, band_count, band_of, join_in_tiles
from moodwire.operators.components import connected_components
from moodwire.sources.storage import (
    broadcast_if_small,
    materialize,
    estimate_partition_count,
)

_SUFFIX_DEPTH = 2
_PARTITION_BYTES = 8 << 20
# Target number of tokens per verification batch, and the cost of each pair endpoint in tokens.
_BATCH_TOKENS = 1 << 20
_END_TOKENS = 4
_BATCHES_PER_TASK = 4
_PAIR_COLUMNS = ["node", "other"]


class SimilarPairs(NamedTuple):
    """``members`` has ``doc_id`` and ``representative``; ``links`` has ``doc_id``, ``other_id`` and ``similarity``."""

    members: DataFrame
    links: DataFrame


class _Corpus(NamedTuple):
    """A shingled corpus: one row per document, the distinct linkable sets, and the document-to-set mapping."""

    rows: DataFrame
    sets: DataFrame
    copies: DataFrame
    least: Fraction
    partitions: int


def similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.75,
    chunk_bytes: int = CHUNK_BYTES,
    band_sets: int = SETS_PER_BAND,
) -> SimilarPairs:
    """Return all pairs of distinct shingle sets that meet ``threshold``, with their Jaccard similarity.

    Each set is represented by its smallest id, and links connect representatives, larger id first.
    The number of links can be quadratic in the size of a near-duplicate group;
    :func:`near_duplicate_groups` avoids this and documents how texts are shingled.

    A null or blank text is its own representative and has no links. An id with multiple texts
    appears in ``members`` once per representative and is linked by its most similar text.
    Rows with a null id are dropped, and other columns are ignored.
    """
    rows, sets, membership, min_jaccard, n_partitions = _shingle_corpus(
        docs, shingle_words, threshold, chunk_bytes
    )
    singletons = rows.filter(
        F.col("digest").isNull() & F.col("doc_id").isNotNull()
    ).select("doc_id", "doc_id")
    members = (
        membership.select("other", "node")
        .union(singletons)
        .toDF("doc_id", "representative")
        .distinct()
    )
    entries = materialize(
        _prefix_entries(sets, min_jaccard)
        .select("token", "node", "size", "reach")
        .coalesce(n_partitions)
    )
    buckets = (
        entries.groupBy("token")
        .agg(band_count(band_sets), F.count("*").alias("members"))
        .filter("members > 1")
    )
    left = materialize(entries.join(materialize(buckets.drop("members")), "token"))
    right = left.toDF("token", "earlier_node", "earlier_size", "earlier_reach", "bands")
    joined = join_in_tiles(left, right, "earlier_node", n_partitions).filter(
        F.col("earlier_node") < F.col("node")
    )
    verified = _verify_pairs(
        materialize(_candidate_pairs(joined, "earlier", min_jaccard)),
        sets,
        min_jaccard,
        n_partitions,
    )
    links = verified.filter("linked").select(*_PAIR_COLUMNS, "similarity")
    return SimilarPairs(members, links.toDF("doc_id", "other_id", "similarity"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.75,
    chunk_bytes: int = CHUNK_BYTES,
    band_sets: int = SETS_PER_BAND,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Words are split on ASCII whitespace, and A-Z is lowercased. Two documents are linked when the
    Jaccard similarity of their shingle sets is at least ``threshold``; shingles are compared by
    hash. A text shorter than ``shingle_words`` forms a single shingle. A null or blank text has no
    shingles or links. Rows with the same id are versions of one document and share a group.
    A row with a null id has no links and a null group. Other columns are ignored.

    ``chunk_bytes`` and ``band_sets`` control the size of work units and do not affect the result.
    """
    rows, sets, membership, min_jaccard, n_partitions = _shingle_corpus(
        docs, shingle_words, threshold, chunk_bytes
    )
    roots = _connected_components(
        sets, membership, min_jaccard, n_partitions, band_sets
    ).withColumnRenamed("node", "doc_id")
    return rows.join(roots, "doc_id", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("root", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate group, preserving all columns.

    If multiple rows share that id, the one whose text sorts first is kept. Only those rows are
    aggregated; the rest just go through an anti join against the ids to drop. Rows with a null
    id are always kept.
    """
    duplicate_ids = materialize(
        near_duplicate_groups(docs, shingle_words, threshold)
        .filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id", (F.col("doc_id") == F.col("component_id")).alias("stays"))
        .count()
        .filter(~F.col("stays") | (F.col("count") > 1))
        .drop("count")
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    id_lookup = broadcast_if_small(duplicate_ids)
    deduplicated = rows.join(id_lookup, "doc_id", "left_anti")
    if not duplicate_ids.filter("stays").isEmpty():
        versions = rows.join(id_lookup.filter("stays"), "doc_id", "left_semi").groupBy(
            "doc_id"
        )
        deduplicated = deduplicated.union(
            versions.agg(F.min_by("row", F.coalesce("row.text", F.lit(""))))
        )
    return deduplicated.select("row.*")


def _shingle_corpus(
    docs: DataFrame, shingle_words: int, threshold: float, chunk_bytes: int
) -> _Corpus:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie above 0, and at most at 1")
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    rows = materialize(
        build_frequency_ordered_sets(docs, shingle_words, min_jaccard, chunk_bytes)
    )
    # The linkable data is much smaller than the corpus, so it needs fewer tasks and files.
    n_partitions = max(
        estimate_partition_count(rows, _PARTITION_BYTES),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    linkable = rows.filter(F.col("digest").isNotNull())
    agg_exprs = (
        F.first(name, ignorenulls=True).alias(name)
        for name in ("size", "commonness", "tokens")
    )
    sets = materialize(
        linkable.groupBy("digest")
        .agg(F.min("doc_id").alias("node"), *agg_exprs)
        .coalesce(n_partitions)
    )
    membership = linkable.join(sets.select("digest", "node"), "digest").select(
        "node", F.col("doc_id").alias("other")
    )
    return _Corpus(rows, sets, membership, min_jaccard, n_partitions)


def _connected_components(
    sets: DataFrame,
    membership: DataFrame,
    min_jaccard: Fraction,
    n_partitions: int,
    band_sets: int,
) -> DataFrame:
    """Return the component ``root`` of every ``node`` that is connected to a smaller node."""
    buckets = materialize(
        _prefix_entries(sets, min_jaccard)
        .groupBy("token")
        .agg(
            *(
                F.max_by(name, "commonness").alias(f"leader_{name}")
                for name in ("node", "size", "reach")
            ),
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
            F.count("*").alias("members"),
            band_count(band_sets),
        )
        .filter(F.col("members") > 1)
        .coalesce(n_partitions)
    )
    leader_pairs = _candidate_pairs(
        _prefix_entries(sets, min_jaccard).join(buckets, "token"), "leader", min_jaccard
    )
    verified = materialize(
        _verify_pairs(
            materialize(leader_pairs.coalesce(n_partitions)),
            sets,
            min_jaccard,
            n_partitions,
        )
    )
    roots = connected_components(
        verified.filter("linked").select(*_PAIR_COLUMNS).union(membership), n_partitions
    )

    candidates = _candidate_pairs(
        _join_across_groups(sets, buckets, roots, min_jaccard, n_partitions),
        "outsider",
        min_jaccard,
    )
    unverified = materialize(candidates.join(verified, _PAIR_COLUMNS, "left_anti"))
    if unverified.isEmpty():
        return roots
    new_links = materialize(
        _verify_pairs(unverified, sets, min_jaccard, n_partitions)
        .filter("linked")
        .select(*_PAIR_COLUMNS)
    )
    return (
        roots
        if new_links.isEmpty()
        else connected_components(new_links.union(roots), n_partitions)
    )


def _prefix_entries(sets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Explode each set's prefix into one row per shared ``token``.

    ``reach`` is the size of the largest set that could still match if this were the first token
    the two have in common. This is the positional filter, solved for the other set's size.
    """
    numerator = min_jaccard.numerator
    denominator = min_jaccard.denominator
    prefix_len = (
        F.size("tokens")
        - F.expr(f"(size * {numerator} + {denominator - 1}) div {denominator}")
        + 1
    )
    entries = sets.select(
        "*",
        F.size("tokens").cast("long").alias("shared"),
        F.posexplode(F.slice("tokens", 1, prefix_len.cast("int"))),
    )
    max_size = F.expr(
        f"(shared - pos) * {numerator + denominator} div {numerator} - size"
    )
    return entries.select(
        *sets.drop("tokens", "digest").columns,
        F.col("col").alias("token"),
        max_size.alias("reach"),
    )


def _join_across_groups(
    sets: DataFrame,
    buckets: DataFrame,
    roots: DataFrame,
    min_jaccard: Fraction,
    n_partitions: int,
) -> DataFrame:
    """For each token, join the entries outside its leader's group with the entries from other groups."""

    def with_group(df: DataFrame, node_col: str, group_col: str) -> DataFrame:
        return df.join(roots.toDF(node_col, group_col), node_col, "left").withColumn(
            group_col, F.coalesce(group_col, node_col)
        )

    members = materialize(
        _prefix_entries(with_group(sets, "node", "group"), min_jaccard)
        .join(with_group(buckets, "leader_node", "leader_group"), "token")
        .filter(
            (F.col("reach") >= F.col("least_size"))
            & (F.col("most_reach") >= F.col("size"))
        )
        .withColumn("outside", F.col("group") != F.col("leader_group"))
        .select("token", "bands", "node", "size", "reach", "group", "outside")
        .coalesce(n_partitions)
    )
    other_group_members = members.filter("outside").select(
        "token",
        "bands",
        *(
            F.col(name).alias(f"outsider_{name}")
            for name in ("node", "size", "reach", "group")
        ),
    )
    dedup_condition = F.when(
        F.col("outside"), F.col("group") < F.col("outsider_group")
    ).otherwise(True)
    return join_in_tiles(
        members, other_group_members, "outsider_node", n_partitions
    ).filter(dedup_condition)


def _candidate_pairs(
    joined: DataFrame, right_prefix: str, min_jaccard: Fraction
) -> DataFrame:
    """Return the distinct pairs that pass the length and positional filters, with their first token and its bands."""

    def right_col(name: str) -> Column:
        return F.col(f"{right_prefix}_{name}")

    min_size = F.least("size", right_col("size"))
    max_size = F.greatest("size", right_col("size"))
    return (
        joined.filter(F.col("node") != right_col("node"))
        .filter(min_size * min_jaccard.denominator >= max_size * min_jaccard.numerator)
        .filter(
            (F.col("reach") >= right_col("size"))
            & (right_col("reach") >= F.col("size"))
        )
        .withColumns(
            {
                "node": F.greatest("node", right_col("node")),
                "other": F.least("node", right_col("node")),
            }
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(
            F.min("token").alias("token"),
            F.min_by("bands", "token").alias("bands"),
            F.max(max_size).alias("longer"),
        )
    )


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, min_jaccard: Fraction, n_partitions: int
) -> DataFrame:
    """Verify materialized candidate pairs, returning a ``linked`` flag and the ``similarity`` of linked pairs.

    Each pair is assigned to a tile of its first token. Whole tiles are hashed into batches of
    roughly equal load, and each batch fetches every set it needs only once.
    """
    tiled = pairs.withColumn("tile", F.xxhash64("token", *map(band_of, _PAIR_COLUMNS)))
    endpoints = tiled.select(
        "tile", "longer", F.explode(F.array(*_PAIR_COLUMNS)).alias("end")
    )
    loads = endpoints.groupBy("tile", "end").agg(
        (F.max("longer") + _END_TOKENS * F.count("*")).alias("load")
    )
    n_batches = max(
        (loads.agg(F.sum("load")).first()[0] or 0) // _BATCH_TOKENS,
        n_partitions * _BATCHES_PER_TASK,
    )
    batch_id = F.pmod("tile", F.lit(n_batches))
    n_tasks = n_batches // _BATCHES_PER_TASK
    batched_pairs = tiled.select(
        batch_id.alias("batch"), *_PAIR_COLUMNS, "token"
    ).repartition(n_tasks, "batch")
    batched_sets = (
        endpoints.select(batch_id.alias("for_batch"), "end")
        .distinct()
        .join(sets.select(F.col("node").alias("end"), "size", "tokens"), "end")
        .repartition(n_tasks, "for_batch")
    )
    return (
        batched_pairs.groupBy("batch")
        .cogroup(batched_sets.groupBy("for_batch"))
        .applyInArrow(
            lambda pairs_table, sets_table: _verify_batch(
                pairs_table, sets_table, min_jaccard
            ),
            "node bigint, other bigint, linked boolean, similarity double",
        )
    )


def _verify_batch(pairs: pa.Table, sets: pa.Table, min_jaccard: Fraction) -> pa.Table:
    """Verify a batch of pairs. If an id has multiple sets, the highest similarity is used."""
    numerator = min_jaccard.numerator
    denominator = min_jaccard.denominator
    sets_by_node = defaultdict(list)
    for node, size, tokens in zip(
        sets["end"].to_pylist(), sets["size"].to_pylist(), sets["tokens"]
    ):
        sets_by_node[node].append((size, tokens.values.to_numpy()))

    def score_pair(node: int, other: int, token: int) -> float:
        best_score = 0.0
        for (left_size, left), (right_size, right) in product(
            sets_by_node[node], sets_by_node[other]
        ):
            min_overlap = -(
                -(left_size + right_size) * numerator // (numerator + denominator)
            )
            if (
                overlap := count_overlap(left, right, token, min_overlap)
            ) >= min_overlap:
                best_score = max(
                    best_score, overlap / (left_size + right_size - overlap)
                )
        return best_score

    scores = np.fromiter(
        map(
            score_pair,
            *(pairs[name].to_numpy().tolist() for name in (*_PAIR_COLUMNS, "token")),
        ),
        float,
    )
    return pa.table(
        {
            "node": pairs["node"],
            "other": pairs["other"],
            "linked": scores > 0,
            "similarity": scores,
        }
    )


def count_overlap(
    left: np.ndarray, right: np.ndarray, token: int, min_overlap: int
) -> int:
    """Count the tokens shared by two sorted sets.

    Return 0 if the suffix filter, applied from ``token`` onwards, rules out reaching ``min_overlap``.
    """
    left_pos = left.searchsorted(token)
    right_pos = right.searchsorted(token)
    max_distance = len(left) + len(right) - 2 * min_overlap - abs(left_pos - right_pos)
    if (
        hamming_lower_bound(left[left_pos:], right[right_pos:], _SUFFIX_DEPTH)
        > max_distance
    ):
        return 0
    return int(
        np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
    )


def hamming_lower_bound(left: np.ndarray, right: np.ndarray, depth: int) -> int:
    """Return a lower bound on the Hamming distance of two sorted sets by recursively splitting both at a pivot."""
    if not (depth and len(left) and len(right)):
        return abs(len(left) - len(right))
    mid = len(right) // 2
    split = left.searchsorted(right[mid])
    has_pivot = int(split < len(left) and left[split] == right[mid])
    head_bound = hamming_lower_bound(left[:split], right[:mid], depth - 1)
    return (
        head_bound
        + 1
        - has_pivot
        + hamming_lower_bound(left[split + has_pivot :], right[mid + 1 :], depth - 1)
    )
