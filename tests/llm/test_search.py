import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from moodwire.llm import queries, queries_sql
from moodwire.llm.impact_index import ImpactIndex
from moodwire.llm.search import to_fixed_point, find_top_matches
from tests.compare import assert_rows
from tests.llm.samples import assert_matches_sql

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"
RNG = np.random.default_rng(0)
SHAPES = {
    "dense": np.floor(RNG.normal(0, 32, (3000, 64))),
    "sparse": np.floor(RNG.pareto(1.2, (3000, 200)) * 10)
    * (RNG.random((3000, 200)) < 0.1),
    "ties": RNG.integers(-1, 2, (500, 4)),
    "near copies": RNG.integers(-99, 99, 32) + RNG.integers(0, 2, (500, 32)),
    "beyond floats": (1 << 28) + RNG.integers(0, 3, (300, 8)),
    "zeros": np.zeros((30, 3)),
    "few": RNG.integers(-9, 9, (3, 5)),
}


def reference_matches(
    query_rows: list[tuple], rows: list[tuple], k: int, exclude_self: bool = True
) -> list[tuple]:
    def drop_nulls(table: list[tuple]) -> list[tuple]:
        return [
            (key, vector)
            for key, vector in table
            if None not in (key, vector) and None not in vector
        ]

    matches = []
    for query_id, query in drop_nulls(query_rows):
        dot_products = [
            (key, sum(x * y for x, y in zip(query, vector)))
            for key, vector in drop_nulls(rows)
        ]
        clamped_scores = [
            (key, min(max(score, -(2**63)), 2**63 - 1)) for key, score in dot_products
        ]
        top_k = sorted(
            (-score, key)
            for key, score in clamped_scores
            if key != query_id or not exclude_self
        )[:k]
        matches += [
            (query_id, rank, key, -score)
            for rank, (score, key) in enumerate(top_k, start=1)
        ]
    return matches


@pytest.mark.parametrize("k", [1, 5, 40])
@pytest.mark.parametrize("shape", SHAPES)
def test_index_search_matches_full_scan(shape, k):
    vectors = SHAPES[shape].astype(np.int64)
    query_vectors = np.concatenate(
        [vectors[:400], -vectors[:20], np.zeros_like(vectors[:1])]
    )
    hits = ImpactIndex(vectors).search(query_vectors, k)
    scores = query_vectors @ vectors.T
    order = np.argsort(hits.queries, kind="stable")
    top_k = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    assert np.array_equal(hits.rows[order], top_k.ravel())
    assert np.array_equal(
        hits.scores[order], np.take_along_axis(scores, top_k, axis=1).ravel()
    )


@pytest.mark.parametrize(("shape", "share_read"), [("dense", 0.8), ("sparse", 0.5)])
def test_early_termination_limits_postings_read_and_pairs_rescored(shape, share_read):
    vectors = SHAPES[shape].astype(np.int64)
    index = ImpactIndex(vectors)
    query_vectors = vectors[:100]
    index.search(query_vectors, 5)
    assert index.postings_read < share_read * (
        np.count_nonzero(query_vectors, axis=0) @ np.count_nonzero(vectors, axis=0)
    )
    assert index.pairs_rescored < 0.1 * len(query_vectors) * len(vectors)


@pytest.mark.parametrize("shape", SHAPES)
def test_external_threshold_prunes_only_lower_scoring_rows(shape):
    vectors = SHAPES[shape].astype(np.int64)
    query_vectors = np.concatenate([vectors[:100], -vectors[:20]])
    shard = vectors[::2]
    thresholds = np.sort(query_vectors @ vectors.T, axis=1)[:, -3]
    baseline_hits, pruned_hits = (
        ImpactIndex(shard).search(query_vectors, 3, reached=bounds)
        for bounds in (None, thresholds)
    )
    assert sorted(zip(*pruned_hits)) == sorted(
        hit for hit in zip(*baseline_hits) if hit[2] >= thresholds[hit[0]]
    )


def test_threshold_from_larger_table_terminates_search_earlier():
    vectors = np.floor(np.random.default_rng(1).normal(0, 32, (64_100, 64))).astype(
        np.int64
    )
    query_vectors, rows = vectors[:100], vectors[100:]
    baseline_index = ImpactIndex(rows[:1000])
    thresholded_index = ImpactIndex(rows[:1000])
    baseline_index.search(query_vectors, 5)
    hits = thresholded_index.search(
        query_vectors, 5, reached=np.sort(query_vectors @ rows.T, axis=1)[:, -5]
    )
    assert thresholded_index.postings_read < 0.8 * baseline_index.postings_read
    assert len(hits.rows) < len(query_vectors)


@pytest.mark.parametrize("limit", [2**7, 2**15, 2**31])
@pytest.mark.parametrize("beyond", [0, 1])
def test_components_at_integer_type_boundaries_do_not_overflow(frame, limit, beyond):
    query_rows = [(0, [-limit - beyond, 1])]
    rows = [(1, [limit - 1 + beyond, 0]), (2, [-limit, 5])]
    assert_rows(
        find_top_matches(
            frame(VECTOR_SCHEMA, query_rows), frame(VECTOR_SCHEMA, rows), 2
        ),
        reference_matches(query_rows, rows, 2),
    )


@pytest.mark.parametrize("k", [3, 500])
def test_later_search_rounds_break_ties_by_id_and_fill_incomplete_top_k(frame, k):
    rows = list(enumerate(np.random.default_rng(2).integers(-1, 2, (420, 3)).tolist()))
    rows += [(-1, [2**62, 0, 0]), (-2, [2**62, 1, 0]), (-3, [-(2**63), 0, 0]), (-4, [])]
    matches_df = find_top_matches(
        frame(VECTOR_SCHEMA, rows[-12:]),
        frame(VECTOR_SCHEMA, rows),
        k,
        tile_components=20,
    )
    assert_rows(matches_df, reference_matches(rows[-12:], rows, k))


@pytest.mark.parametrize("tile_components", [1 << 20, 160])
def test_tile_size_does_not_affect_results_with_many_duplicates(frame, tile_components):
    vectors = RNG.integers(-20, 20, (150, 8)).tolist()
    rows = [
        (key - 40, vector if key % 3 else vectors[0])
        for key, vector in enumerate(vectors)
    ]
    matches_df = find_top_matches(
        frame(VECTOR_SCHEMA, rows[::2]),
        frame(VECTOR_SCHEMA, rows),
        5,
        tile_components=tile_components,
    )
    assert_rows(matches_df, reference_matches(rows[::2], rows, 5))


@pytest.mark.parametrize(("k", "exclude_self"), [(2, True), (50, True), (2, False)])
def test_search_handles_edge_cases(frame, k, exclude_self):
    rows = [
        (1, None),
        (2, [1, None]),
        (None, [9, 9]),
        (3, []),
        (4, [0, 0]),
        (5, [2]),
        (6, [1, 2, 3]),
        (6, [1, 2, 3]),
    ]
    rows += [
        (7, [-4, 1]),
        (7, [5, 5]),
        (8, [2**62, 1]),
        (9, [2**62, 2]),
        (10, [-(2**63), 0]),
        (11, [1] * 3000),
    ]
    df = frame(VECTOR_SCHEMA, rows).withColumns(
        {name: F.lit("extra") for name in ("id", "row", "shard", "score")}
    )
    assert_rows(
        find_top_matches(df, df, k, exclude_self=exclude_self),
        reference_matches(rows, rows, k, exclude_self),
    )


def test_empty_input_or_single_row_self_search_returns_no_matches(frame):
    empty_df = frame(VECTOR_SCHEMA, [])
    single_df = frame(VECTOR_SCHEMA, [(1, [1])])
    assert all(
        find_top_matches(query_df, corpus_df, 5).isEmpty()
        for query_df, corpus_df in [
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        ]
    )


def test_to_fixed_point_rounds_down_and_returns_null_for_invalid_vectors(frame):
    vectors = [
        [0.5, -0.001, 0.0],
        [],
        None,
        [1.0, None],
        [math.nan],
        [math.inf],
        [1.0, -math.inf],
        [1e30],
    ]
    df = frame("key int, embedding array<float>", list(enumerate(vectors)))
    expected = [[128, -1, 0], [], None, None, None, None, None, [2**63 - 1]]
    assert_rows(
        df.select("key", to_fixed_point(F.col("embedding"), 256)), enumerate(expected)
    )


def test_nearest_embeddings_match_sql_reference(spark, sample_dir):
    matches_df = queries.nearest_embeddings(spark, sample_dir)
    embeddings = pq.read_table(f"{sample_dir}/embeddings.parquet")
    assert_matches_sql(
        matches_df, queries_sql.NEAREST_EMBEDDINGS, embeddings=embeddings
    )
