import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodwire.llm.frequencies import FAN_OUT, CountTree
from moodwire.llm.jaccard import (
    drop_near_duplicates,
    hamming_lower_bound,
    near_duplicate_groups,
    count_overlap,
    similar_pairs,
)
from moodwire.llm.queries_sql import NEAR_DUPLICATE_COMPONENTS
from moodwire.llm.shingles import build_frequency_ordered_sets
from moodwire.llm.tiles import join_in_tiles
from tests.compare import assert_rows
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    assert_matches_sql,
    prose,
    split_into_words,
)

sets = st.sets(st.integers(0, 30), min_size=1).map(
    lambda items: np.array(sorted(items))
)


def numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def shingles(text: str | None) -> frozenset:
    words = split_into_words(text, lower=True)
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    )


def edge_case_texts() -> list[str]:
    """Generate pairs around the threshold, a transitive chain, random edits of one text, and texts sharing a passage."""
    rng = random.Random(0)
    passage = numbered_words("p", 0, 64)
    borderline = [
        numbered_words("a", 0, 34),
        numbered_words("a", 0, 44),
        numbered_words("b", 0, 34),
        numbered_words("b", 0, 45),
    ]
    chain = [numbered_words("c", 5 * step, 5 * step + 50) for step in range(12)]
    variants = []
    for _ in range(80):
        words = numbered_words("d", 0, 70).split()
        for _ in range(rng.randint(1, 3)):
            words[rng.randrange(70)] = rng.choice(["x", "y", ""])
        variants.append(" ".join(words))
    overlapping = [f"{passage} {prose(seed, 5 + seed)}" for seed in range(25)]
    duplicates = ["Same  TEXT\nagain", "same text again", "same text again!"] + [
        prose(1, 30)
    ] * 40
    texts = borderline + chain + variants + overlapping + duplicates
    return rng.sample(texts, len(texts))


@settings(deadline=None)
@given(sets, sets, st.integers(0, 30), st.integers(1, 20))
def test_suffix_filter_has_no_false_negatives(left, right, token, min_overlap):
    assert hamming_lower_bound(left, right, 3) <= len(set(left) ^ set(right))
    overlap = len(set(left) & set(right))
    assert count_overlap(left, right, token, min_overlap) in (
        [overlap] if overlap >= min_overlap else [0, overlap]
    )


@pytest.mark.parametrize("band_sets", [256, 3])
def test_groups_match_brute_force_across_many_chunks(frame, odd_docs, band_sets):
    duplicates = [
        (900, "first version of a text"),
        (901, "a text without an id"),
        (902, None),
        (903, ""),
    ]
    docs = odd_docs.unionByName(
        frame(DOCUMENT_SCHEMA, [*enumerate(edge_case_texts(), 100), *duplicates]),
        allowMissingColumns=True,
    )
    groups = near_duplicate_groups(docs, chunk_bytes=20_000, band_sets=band_sets)
    assert_matches_sql(
        groups,
        NEAR_DUPLICATE_COMPONENTS,
        documents=docs.select("doc_id", "text").toArrow(),
    )


@pytest.mark.parametrize("threshold, band_sets", [(0.5, 256), (0.75, 256), (0.75, 4)])
def test_similarity_join_finds_all_edges_between_distinct_sets(
    frame, odd_docs, threshold, band_sets
):
    rows = [
        *enumerate(edge_case_texts(), 100),
        (900, "FIRST version of a text"),
        (901, None),
    ]
    docs = odd_docs.unionByName(frame(DOCUMENT_SCHEMA, rows), allowMissingColumns=True)
    members, edges = similar_pairs(
        docs, threshold=threshold, chunk_bytes=20_000, band_sets=band_sets
    )
    doc_shingles = [
        (doc_id, shingles(text))
        for doc_id, text in rows + EDGE_CASE_ROWS
        if doc_id is not None
    ]
    min_ids = {
        shingle_set: doc_id
        for doc_id, shingle_set in sorted(doc_shingles, key=lambda row: -row[0])
        if shingle_set
    }
    assert_rows(
        members,
        {
            (doc_id, min_ids.get(shingle_set, doc_id))
            for doc_id, shingle_set in doc_shingles
        },
    )
    pairs = [
        (
            max(min_ids[left], min_ids[right]),
            min(min_ids[left], min_ids[right]),
            len(left & right) / len(left | right),
        )
        for left, right in combinations(min_ids, 2)
    ]
    assert_rows(edges, [pair for pair in pairs if pair[2] >= threshold])


def test_deduplication_keeps_one_row_per_group_with_all_columns(odd_docs):
    duplicate_df = odd_docs.where("doc_id = 4").withColumn(
        "doc_id", odd_docs.doc_id + 100
    )
    deduplicated_df = drop_near_duplicates(odd_docs.union(duplicate_df))
    assert deduplicated_df.columns == odd_docs.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        set(EDGE_CASE_ROWS) - {(8, "first version of a text")},
    )


def test_deduplication_avoids_shuffling_rows_with_unique_ids(frame):
    deduplicated_df = drop_near_duplicates(
        frame(
            DOCUMENT_SCHEMA, [(doc_id, prose(doc_id % 5, 30)) for doc_id in range(20)]
        )
    )
    assert_rows(deduplicated_df.select("doc_id"), [(doc_id,) for doc_id in range(5)])
    assert (
        "hashpartitioning"
        not in deduplicated_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("fan_out", [2, 3])
def test_multi_level_tree_aggregation_produces_same_sets(frame, fan_out):
    texts = [*edge_case_texts(), None, ""]
    docs = frame(DOCUMENT_SCHEMA, list(enumerate(texts)))
    chunk_bytes = sum(len(text or "") + 64 for text in texts) // 13
    assert CountTree.with_owners(7, fan_out).levels == 5 - fan_out
    single_level, multi_level = (
        build_frequency_ordered_sets(docs, 5, Fraction(3, 4), chunk_bytes, max_fan_out)
        .toArrow()
        .sort_by("doc_id")
        for max_fan_out in (FAN_OUT, fan_out)
    )
    assert (
        single_level == multi_level
        and single_level["tokens"].null_count < len(texts) / 2
    )


@pytest.mark.parametrize("owners", [1, FAN_OUT, FAN_OUT + 1, 125_000, 12_500_000])
def test_chunk_fan_out_is_bounded_regardless_of_corpus_size(owners):
    tree = CountTree.with_owners(owners)
    cells = np.unique(
        tree.cells(np.random.default_rng(0).integers(0, 1 << 64, 50_000, np.uint64))
    )
    assert len(tree.requests(77, cells, np.ones(len(cells)))) <= FAN_OUT
    assert owners <= tree.branches**tree.levels <= 1.1 * owners


def test_skewed_token_pairs_are_unique_and_balanced_across_tasks(frame):
    postings = frame(
        "token bigint, bands bigint, node bigint",
        [(7, 10, node) for node in range(400)],
    )
    pairs = join_in_tiles(
        postings, postings.withColumnRenamed("node", "other"), "other", 8
    )
    pairs_pdf = pairs.select(
        "node", "other", F.spark_partition_id().alias("task")
    ).toPandas()
    assert (
        len(pairs_pdf) == len(pairs_pdf.drop_duplicates(["node", "other"])) == 400 * 400
    )
    assert pairs_pdf["task"].value_counts(normalize=True).max() < 0.25


def test_empty_input_yields_no_groups(no_docs):
    assert near_duplicate_groups(no_docs).isEmpty()
    assert all(df.isEmpty() for df in similar_pairs(no_docs))
