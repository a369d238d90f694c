"""Build each document's set of word shingles, sorted by ascending document frequency.

Documents are hash-partitioned into chunks. Each chunk counts its shingles locally, looks up their
corpus-wide totals through :mod:`moodwire.llm.frequencies`, and sorts its sets by those totals.
"""

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from moodwire.llm.arrays import (
    count_keys,
    list_array,
    lengths_to_offsets,
    parent_indices,
    run_sums,
    text_hashes,
    window_hashes,
)
from moodwire.llm.frequencies import FAN_OUT, REQUEST_SCHEMA, CountTree, unpack_totals
from moodwire.llm.tasks import iter_slices
from moodwire.llm.words import WHITE_SPACE, split

CHUNK_BYTES = 4 << 20

# A token packs a shingle's frequency bucket (two buckets per doubling) followed by this many bits of its hash.
_HASH_BITS = 56
_ROW_BYTES = 64
# Arrays built from this much text fit in the CPU cache.
_CACHED_BYTES = 1 << 17
_SET_SCHEMA = (
    "doc_id bigint, size bigint, digest binary, commonness double, tokens array<bigint>"
)


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes. Fewer than ``shingle_size`` words form a single shingle."""
    shingle_sets = []
    for row_slice in iter_slices(texts, _CACHED_BYTES):
        words, offsets = split(texts[row_slice], WHITE_SPACE, lower=True)
        word_hashes = text_hashes(words)
        shingle_hashes = window_hashes(word_hashes, shingle_size)
        for start, stop in pairwise(offsets.tolist()):
            if stop - start >= shingle_size:
                sorted_hashes = np.sort(shingle_hashes[start : stop - shingle_size + 1])
                shingle_sets.append(
                    sorted_hashes[
                        np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
                    ]
                )
            else:
                shingle_sets.append(
                    window_hashes(word_hashes[start:stop], max(stop - start, 1))
                )
    return np.concatenate(shingle_sets), lengths_to_offsets(
        np.array([len(shingles) for shingles in shingle_sets])
    )


def build_frequency_ordered_sets(
    docs: DataFrame,
    shingle_size: int,
    threshold: Fraction,
    chunk_bytes: int = CHUNK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return one row per document with its ``doc_id`` and the ``size`` of its shingle set.

    Shingles unique to one document can't appear in an intersection, so they are counted but not emitted.
    A document with enough shared shingles to reach ``threshold`` also gets a ``digest`` of its
    set, its ``commonness`` (the mean frequency bucket) and the shared shingles as sorted
    ``tokens``. For duplicate sets within a chunk, only the first row has ``tokens``.
    """
    texts_df = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    total_bytes = (
        texts_df.agg(
            F.sum(F.coalesce(F.length("text"), F.lit(0)) + _ROW_BYTES)
        ).first()[0]
        or 1
    )
    num_chunks = math.ceil(total_bytes / chunk_bytes)
    tree = CountTree.with_owners(math.ceil(num_chunks / 2), fan_out)

    def build_count_requests(chunk: pa.Table) -> pa.Table:
        hashes, _ = compute_shingle_sets(chunk["text"].combine_chunks(), shingle_size)
        return tree.requests(chunk["chunk"][0].as_py(), *count_keys(tree.cells(hashes)))

    def sort_by_frequency(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        hashes, offsets = compute_shingle_sets(
            chunk["text"].combine_chunks(), shingle_size
        )
        _, inverse = np.unique(tree.cells(hashes), return_inverse=True)
        return _build_ordered_sets(
            chunk["doc_id"],
            hashes,
            unpack_totals(responses)[inverse],
            offsets,
            threshold,
        )

    by_chunk = texts_df.withColumn(
        "chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_chunks))
    ).groupBy("chunk")
    responses_df = tree.answers(
        by_chunk.applyInArrow(build_count_requests, REQUEST_SCHEMA)
    )
    return by_chunk.cogroup(responses_df.groupBy("answer_to")).applyInArrow(
        sort_by_frequency, _SET_SCHEMA
    )


def _build_ordered_sets(
    doc_ids: pa.ChunkedArray,
    hashes: np.ndarray,
    frequencies: np.ndarray,
    offsets: np.ndarray,
    threshold: Fraction,
) -> pa.Table:
    sizes = np.diff(offsets)
    is_shared = frequencies > 1
    can_reach_threshold = (
        run_sums(is_shared, offsets) * threshold.denominator
        >= sizes * threshold.numerator
    )
    is_candidate = can_reach_threshold & (sizes > 0) & doc_ids.is_valid().to_numpy()
    buckets = (2 * np.log2(frequencies)).astype(np.int64)
    digests, representatives = [None] * len(sizes), {}
    for row in np.flatnonzero(is_candidate).tolist():
        digests[row] = xxh3_128_digest(
            hashes[offsets[row] : offsets[row + 1]].tobytes()
        )
        representatives.setdefault(digests[row], row)
    is_representative = np.isin(np.arange(len(sizes)), list(representatives.values()))
    token_mask = is_shared & is_representative[parent_indices(offsets)]
    tokens = buckets[token_mask] << _HASH_BITS | (
        hashes[token_mask] >> np.uint64(64 - _HASH_BITS)
    ).view(np.int64)
    token_offsets = lengths_to_offsets(run_sums(token_mask, offsets))
    for row in representatives.values():
        tokens[token_offsets[row] : token_offsets[row + 1]].sort()
    return pa.table(
        {
            "doc_id": doc_ids,
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "commonness": run_sums(buckets, offsets) / np.maximum(sizes, 1),
            "tokens": list_array(tokens, token_offsets, ~is_representative),
        }
    )
