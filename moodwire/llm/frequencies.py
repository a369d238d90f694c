"""Compute corpus-wide counts of hashed keys and return them to the chunks that contain those keys.

A global count followed by a row-level join would shuffle many times the size of the corpus.
Instead, each chunk pre-aggregates its keys and sends the packed counts to the reducers for their
hash ranges. Each reducer sums them and responds with the totals in request order. A very common
key therefore costs one entry per sender and does not cause skew.

The number of reducers grows with the number of chunks, so an all-to-all exchange would need a
quadratic number of rows. Counts therefore go through a tree aggregation of partial sums with a
bounded fan-out per group. The totals do not depend on how the counts are routed.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from moodwire.llm.arrays import (
    binary_array,
    bytes_and_offsets,
    count_keys,
    lengths_to_offsets,
    sum_by_key,
)

FAN_OUT = 1024
REQUEST_SCHEMA = (
    "asker bigint, receiver bigint, routes binary, fingerprints binary, counts binary"
)

_RESPONSE_SCHEMA = "answer_to bigint, answer_from bigint, totals binary"
_FINGERPRINT_BITS = np.uint64(32)


@dataclass(frozen=True)
class CountTree:
    """An aggregation tree of depth ``levels``. Each group sends to at most ``branches`` groups in the next level."""

    branches: int
    levels: int

    @classmethod
    def with_owners(cls, min_reducers: int, fan_out: int = FAN_OUT) -> "CountTree":
        """Build the shallowest tree with at least ``min_reducers`` reducers within the ``fan_out`` limit."""
        if fan_out < 2:
            raise ValueError("the fan-out must be at least 2")
        levels = 1
        while fan_out**levels < min_reducers:
            levels += 1
        return cls(min(math.ceil(min_reducers ** (1 / levels)), fan_out), levels)

    def cells(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to keys made of a reducer id and a 32-bit fingerprint. Collisions only inflate counts slightly."""
        reducer_ids = (hashes >> _FINGERPRINT_BITS) % np.uint64(
            self.branches**self.levels
        )
        return reducer_ids << _FINGERPRINT_BITS | hashes & np.uint64(0xFFFFFFFF)

    def requests(
        self, sender_id: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Build the request rows that forward the counts of ``keys``, which must be distinct and sorted.

        Reducers are split into ``branches`` ranges. A range's counts are partitioned by sender
        across as many groups as it has reducers. If a range has multiple reducers, ``routes``
        holds each key's reducer index within the range.
        """
        range_size = self.branches ** (self.levels - 1)
        reducer_ids = (keys >> _FINGERPRINT_BITS).astype(np.int64)
        range_ids, lengths = count_keys(reducer_ids // range_size)
        offsets = lengths_to_offsets(lengths)
        return pa.table(
            {
                "asker": np.full(len(range_ids), sender_id),
                "receiver": range_ids * range_size + sender_id % range_size,
                "routes": (
                    _pack(reducer_ids % range_size, offsets)
                    if range_size > 1
                    else pa.nulls(len(range_ids), pa.binary())
                ),
                "fingerprints": binary_array(keys.astype(np.uint32), offsets).cast(
                    pa.binary()
                ),
                "counts": _pack(counts, offsets),
            }
        )

    def answers(self, requests: DataFrame) -> DataFrame:
        """Return one row of totals per request. Group them by ``answer_to`` and decode with :func:`unpack_totals`."""
        by_receiver = requests.groupBy("receiver")
        if self.levels == 1:
            return by_receiver.applyInArrow(_add_up, _RESPONSE_SCHEMA)
        subtree = CountTree(self.branches, self.levels - 1)
        range_size = self.branches**subtree.levels

        def unpack_keys(asked: pa.Table) -> np.ndarray:
            return (
                _unpack(asked["routes"]).astype(np.uint64) << _FINGERPRINT_BITS
                | _fingerprints(asked)[0]
            )

        def forward_requests(asked: pa.Table) -> pa.Table:
            group_id = asked["receiver"][0].as_py()
            outgoing = subtree.requests(
                group_id, *sum_by_key(unpack_keys(asked), _unpack(asked["counts"]))
            )
            return outgoing.set_column(
                1,
                "receiver",
                [outgoing["receiver"].to_numpy() + group_id // range_size * range_size],
            )

        def relay_responses(asked: pa.Table, responses: pa.Table) -> pa.Table:
            _, key_indices = np.unique(unpack_keys(asked), return_inverse=True)
            return _build_responses(
                asked, unpack_totals(responses)[key_indices], _fingerprints(asked)[1]
            )

        responses = subtree.answers(
            by_receiver.applyInArrow(forward_requests, REQUEST_SCHEMA)
        )
        return by_receiver.cogroup(responses.groupBy("answer_to")).applyInArrow(
            relay_responses, _RESPONSE_SCHEMA
        )


def unpack_totals(responses: pa.Table) -> np.ndarray:
    """Unpack the totals from all responses to one group, in the order its keys were requested."""
    return _unpack(responses.sort_by("answer_from")["totals"])


def _add_up(asked: pa.Table) -> pa.Table:
    fingerprints, offsets = _fingerprints(asked)
    _, key_indices = np.unique(fingerprints, return_inverse=True)
    return _build_responses(
        asked, np.bincount(key_indices, _unpack(asked["counts"]))[key_indices], offsets
    )


def _fingerprints(asked: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = bytes_and_offsets(asked["fingerprints"].combine_chunks())
    return data.view(np.uint32), offsets // 4


def _build_responses(
    asked: pa.Table, totals: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    return pa.table(
        {
            "answer_to": asked["asker"],
            "answer_from": asked["receiver"],
            "totals": _pack(totals, offsets),
        }
    )


def _pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each run using the smallest dtype that fits, prefixed by one byte giving the dtype's width."""
    packed = []
    for start, stop in pairwise(offsets.tolist()):
        dtype = np.min_scalar_type(int(values[start:stop].max()))
        packed.append(
            bytes([dtype.itemsize]) + values[start:stop].astype(dtype).tobytes()
        )
    return pa.array(packed, pa.binary())


def _unpack(packed: pa.ChunkedArray) -> np.ndarray:
    runs = [np.frombuffer(run, f"u{run[0]}", offset=1) for run in packed.to_numpy()]
    return np.concatenate([np.zeros(0), *runs])
