"""Align two tokenizations of the same texts to transfer labels or logits between models.

Token boundaries shared by both tokenizers split a text into *groups*. A *link* is a token from
side A and a token from side B whose byte spans overlap. Corpus-wide link counts per id pair
determine which A id is the best match for each B id.

An aligned table stores each side in packed form: ``ids_a`` holds little-endian ids of two bytes, or four for
a vocabulary of over 65,536, and ``closes_a`` holds one byte per token, 1 for the last of a group. Likewise for B.
"""

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodwire.llm.arrays import (
    binary_array,
    bytes_and_offsets,
    list_array,
    lengths_to_offsets,
    parent_indices,
    run_sums,
)
from moodwire.llm.diagonals import group_ends
from moodwire.llm.encoders import Encoder, TextEncoder, id_type
from moodwire.llm.tasks import with_arrow_columns, iter_slices
from moodwire.sources.storage import materialize

PACKED_COLUMNS = ("ids_a", "ids_b", "closes_a", "closes_b")
# Maximum number of id pairs whose counts are broadcast, at 17 bytes each.
HEAD_PAIRS = 1 << 20
# Aligned rows are several times as large as their texts. These settings keep Spark's batches of them small.
SMALL_BATCHES_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}

# Slice sizes within a task, for texts and for one side's packed ids.
_TEXT_BYTES = 1 << 20
_ID_BYTES = 1 << 19
# Separator after an id in the notation: within a side, after side A, after side B, and at the end of the text.
_SEPARATORS = (",", "|", ";", "")
# Number of partial counts that a task buffers before flushing.
_PENDING_COUNTS = 1 << 20


class _TokenizedBatch(NamedTuple):
    """One tokenizer's output for a batch: token ids, end byte offsets, group-end flags and per-text token offsets."""

    ids: np.ndarray
    ends: np.ndarray
    closes: np.ndarray
    firsts: np.ndarray

    @property
    def groups(self) -> np.ndarray:
        """The token offsets of the group boundaries."""
        return np.append(0, np.flatnonzero(self.closes) + 1)


@dataclass(frozen=True)
class TokenAligner:
    """Aligns texts between the tokenizers ``a`` and ``b``, and processes the aligned tables.

    Every row gets its own result, including duplicates, and empty input gives empty output.
    Other columns pass through, unless their names collide with an output column.
    """

    a: Encoder
    b: Encoder

    def align(
        self, docs: DataFrame, text_col: str = "text", notation: bool = False
    ) -> DataFrame:
        """Add the packed columns and the counts ``n_a``, ``n_b`` and ``n_groups`` for the full, space-prefixed text.

        With ``notation``, a column of that name formats the groups like ``a1,a2|b1;a3|b2,b3``. A text has
        no tokens, and an empty notation, if it is null or empty, or if either side's tokens don't round-trip
        to its exact bytes. Encoding is the expensive part, so persist the result if several steps read it.
        """
        encoder = TextEncoder([self.a, self.b])
        lengths = (self.a.lengths, self.b.lengths)
        num_ids = max(map(len, lengths)) * notation
        id_strings = pa.array(
            [f"{token_id}{sep}" for token_id in range(num_ids) for sep in _SEPARATORS],
            pa.binary(),
        )

        def align_texts(texts: pa.Array) -> list:
            packed = encoder.encode(texts)
            (ids_a, ends_a, offsets_a), (ids_b, ends_b, offsets_b) = map(
                _unpack_ids, packed, lengths
            )
            closes_a, closes_b = group_ends(ends_a, ends_b)
            a = _TokenizedBatch(ids_a, ends_a, closes_a, offsets_a)
            b = _TokenizedBatch(ids_b, ends_b, closes_b, offsets_b)
            columns = [
                *packed,
                binary_array(closes_a, offsets_a),
                binary_array(closes_b, offsets_b),
            ]
            columns += [
                np.diff(offsets_a),
                np.diff(offsets_b),
                run_sums(closes_a, offsets_a),
            ]
            return [*columns, _format_groups(a, b, id_strings)] if notation else columns

        fields = [
            *(f"{name} binary" for name in PACKED_COLUMNS),
            "n_a bigint, n_b bigint, n_groups bigint",
        ]
        schema = ", ".join(fields + ["notation string"] * notation)
        return with_arrow_columns(
            docs, [F.col(text_col).cast("binary")], align_texts, schema, _TEXT_BYTES
        )

    def with_groups(self, aligned: DataFrame) -> DataFrame:
        """Add ``groups``, each with its token ids ``a`` and ``b`` and its end byte offset ``stops``."""

        def build_groups(a: _TokenizedBatch, b: _TokenizedBatch) -> list[pa.Array]:
            offsets = np.searchsorted(a.groups, a.firsts)
            stops = np.append(0, a.ends[a.closes])
            stops = stops[1:] - np.repeat(stops[offsets[:-1]], np.diff(offsets))
            members = [list_array(side.ids, side.groups) for side in (a, b)]
            return [
                list_array(
                    pa.StructArray.from_arrays([*members, stops], ["a", "b", "stops"]),
                    offsets,
                )
            ]

        return self._annotate(
            aligned,
            build_groups,
            "groups array<struct<a: array<int>, b: array<int>, stops: bigint>>",
        )

    def with_links(self, aligned: DataFrame) -> DataFrame:
        """Add ``links`` in text order: the zero-based token positions ``a`` and ``b``, and their overlap in ``bytes``."""

        def build_links(a: _TokenizedBatch, b: _TokenizedBatch) -> list[pa.Array]:
            tokens_a, tokens_b, overlap = _overlaps(a, b)
            offsets = np.searchsorted(tokens_a, a.firsts)
            text_indices = parent_indices(offsets)
            fields = [
                tokens_a - a.firsts[text_indices],
                tokens_b - b.firsts[text_indices],
                overlap,
            ]
            return [
                list_array(
                    pa.StructArray.from_arrays(fields, ["a", "b", "bytes"]), offsets
                )
            ]

        return self._annotate(
            aligned, build_links, "links array<struct<a: int, b: int, bytes: int>>"
        )

    def with_carried(
        self, aligned: DataFrame, values_col: str, additive: bool = True
    ) -> DataFrame:
        """Add ``carried``, the per-token values of A in ``values_col`` projected onto the tokens of B.

        An ``additive`` value, such as a log probability, is spread evenly over its token's bytes, which
        preserves each group's sum. For other values, such as loss weights, a B token gets the mean over
        its bytes. A null value propagates as NaN to its linked tokens. If the list is null or
        its length differs from side A's, the result is null.
        """
        unpack = self._unpacker()

        def project_values(*columns: pa.Array) -> list[pa.Array]:
            (a, b), value_lists = unpack(*columns[:-1]), columns[-1]
            is_valid = pc.list_value_length(value_lists).fill_null(
                -1
            ).to_numpy() == np.diff(a.firsts)
            values_a = np.zeros(len(a.ids))
            values_a[is_valid[parent_indices(a.firsts)]] = pc.list_flatten(
                value_lists.filter(is_valid)
            ).to_numpy(zero_copy_only=False)
            tokens_a, tokens_b, overlap = _overlaps(a, b)
            normalize_by = tokens_a if additive else tokens_b
            values_b = np.bincount(
                tokens_b,
                values_a[tokens_a]
                * (overlap / np.bincount(normalize_by, overlap)[normalize_by]),
            )
            return [
                list_array(
                    values_b[is_valid[parent_indices(b.firsts)]],
                    lengths_to_offsets(np.diff(b.firsts) * is_valid),
                    ~is_valid,
                )
            ]

        inputs = [*map(F.col, PACKED_COLUMNS), F.col(values_col).cast("array<double>")]
        return with_arrow_columns(
            aligned, inputs, project_values, "carried array<double>", _ID_BYTES
        )

    def link_counts(self, aligned: DataFrame) -> DataFrame:
        """Return the link ``count`` per ``id_a`` and ``id_b``, with ``best`` flagging the highest per ``id_b``.

        Tasks pre-aggregate before the shuffle, and the rows per ``id_b`` are bounded by A's vocabulary size.
        """
        unpack = self._unpacker()
        vocab_size_b = len(self.b.spellings)

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pending = []

            def flush() -> list[pa.RecordBatch]:
                totals = (
                    pa.concat_tables(pending)
                    .group_by("pair", use_threads=False)
                    .aggregate([("count", "sum")])
                )
                pending.clear()
                return (
                    totals.rename_columns({"count_sum": "count"})
                    .select(["pair", "count"])
                    .to_batches()
                )

            for batch in batches:
                for chunk in iter_slices(batch[0], _ID_BYTES):
                    pair_keys, _ = _link_keys(
                        *unpack(*batch[chunk].columns), vocab_size_b
                    )
                    pending.append(
                        pa.table(
                            list(np.unique(pair_keys, return_counts=True)),
                            ["pair", "count"],
                        )
                    )
                    if sum(map(len, pending)) > _PENDING_COUNTS:
                        yield from flush()
            if pending:
                yield from flush()

        partial_counts = aligned.select(*PACKED_COLUMNS).mapInArrow(
            count_partition, "pair bigint, count bigint"
        )
        id_cols = F.expr(f"int(pair div {vocab_size_b}) AS id_a"), F.expr(
            f"int(pair % {vocab_size_b}) AS id_b"
        )
        counts = partial_counts.groupBy(*id_cols).agg(F.sum("count").alias("count"))
        return counts.withColumn(
            "best", F.col("count") == F.max("count").over(Window.partitionBy("id_b"))
        )

    def with_link_support(
        self,
        aligned: DataFrame,
        counts: DataFrame,
        max_broadcast_pairs: int = HEAD_PAIRS,
    ) -> DataFrame:
        """Add ``n_links``, ``n_best`` (links whose pair is flagged best) and ``count_sum`` (the sum of pair counts).

        ``counts`` is the output of :meth:`link_counts` for this corpus or another; a missing pair
        counts as 0. The most frequent pairs, up to ``max_broadcast_pairs``, are broadcast. The rest,
        which include no hot keys, are looked up with a join, with the same result.
        """
        vocab_size_b = len(self.b.spellings)
        pair_key = (F.col("id_a").cast("long") * vocab_size_b + F.col("id_b")).alias(
            "pair"
        )
        head, tail = _split_head_and_tail(
            materialize(counts.select(pair_key, "count", "best")), max_broadcast_pairs
        )
        head_stats = [
            np.append(head[name].to_numpy(), default)
            for name, default in (("count", 0), ("best", False))
        ]
        head_broadcast = aligned.sparkSession.sparkContext.broadcast(
            (pd.Index(head["pair"].to_numpy()), *head_stats)
        )

        def lookup_head_pairs(a: _TokenizedBatch, b: _TokenizedBatch) -> list:
            (pair_keys, offsets), (index, frequencies, is_best) = (
                _link_keys(a, b, vocab_size_b),
                head_broadcast.value,
            )
            positions = index.get_indexer(pair_keys)
            misses = np.flatnonzero(positions < 0)
            unmatched = list_array(pair_keys[misses], np.searchsorted(misses, offsets))
            return [
                np.diff(offsets),
                run_sums(is_best[positions], offsets),
                run_sums(frequencies[positions], offsets),
                unmatched,
            ]

        unmatched_col, row_id_col, totals_col = (
            f"{name}_{uuid.uuid4().hex}" for name in ("rest", "row", "found")
        )
        schema = f"n_links bigint, n_best bigint, count_sum bigint, {unmatched_col} array<bigint>"
        annotated = self._annotate(aligned, lookup_head_pairs, schema)
        if tail is None:
            return annotated.drop(unmatched_col)
        materialized = materialize(
            annotated.withColumn(row_id_col, F.monotonically_increasing_id())
        )
        totals = F.struct(
            F.count_if("best").alias("n_best"), F.sum("count").alias("count_sum")
        ).alias(totals_col)
        tail_totals = (
            materialized.select(row_id_col, F.explode(unmatched_col).alias("pair"))
            .join(tail, "pair")
            .groupBy(row_id_col)
            .agg(totals)
        )
        merged_totals = {
            name: F.col(name) + F.coalesce(F.col(totals_col)[name], F.lit(0))
            for name in ("n_best", "count_sum")
        }
        return (
            materialized.join(tail_totals, row_id_col, "left")
            .withColumns(merged_totals)
            .drop(unmatched_col, row_id_col, totals_col)
        )

    def _unpacker(self) -> Callable[..., list[_TokenizedBatch]]:
        """Return a decoder for the packed columns. Its closure ships only token lengths to tasks, not the tokenizers."""
        lengths = self.a.lengths, self.b.lengths

        def unpack(*packed: pa.Array) -> list[_TokenizedBatch]:
            sides = zip(map(_unpack_ids, packed[:2], lengths), packed[2:])
            return [
                _TokenizedBatch(
                    ids, ends, bytes_and_offsets(closes)[0].view(bool), offsets
                )
                for (ids, ends, offsets), closes in sides
            ]

        return unpack

    def _annotate(
        self,
        aligned: DataFrame,
        compute: Callable[[_TokenizedBatch, _TokenizedBatch], list],
        schema: str,
    ) -> DataFrame:
        unpack = self._unpacker()
        inputs = list(map(F.col, PACKED_COLUMNS))
        return with_arrow_columns(
            aligned,
            inputs,
            lambda *packed: compute(*unpack(*packed)),
            schema,
            _ID_BYTES,
        )


def _unpack_ids(packed: pa.Array, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    (data, offsets), dtype = bytes_and_offsets(packed), id_type(len(lengths))
    ids = data.view(dtype)
    return ids, np.cumsum(lengths.take(ids), dtype=np.uint32), offsets // dtype.itemsize


def _format_groups(
    a: _TokenizedBatch, b: _TokenizedBatch, id_strings: pa.Array
) -> pa.Array:
    """Format each text's groups using ``id_strings``, a lookup table of every id and separator combination."""
    codes_a, codes_b = (side.ids.astype(np.int32) * len(_SEPARATORS) for side in (a, b))
    codes_a += a.closes * np.int32(_SEPARATORS.index("|"))
    codes_b += b.closes * np.int32(_SEPARATORS.index(";"))
    codes_b[np.unique(b.firsts)[1:] - 1] += _SEPARATORS.index("") - _SEPARATORS.index(
        ";"
    )
    data, offsets = bytes_and_offsets(
        id_strings.take(_interleave_runs(codes_a, a.groups, codes_b, b.groups))
    )
    return binary_array(data, offsets[a.firsts + b.firsts])


def _overlaps(a: _TokenizedBatch, b: _TokenizedBatch) -> tuple[np.ndarray, ...]:
    """Return each link's A token index, B token index and overlap in bytes. Every token boundary ends a link."""
    ends = np.sort(np.append(a.ends, b.ends[~b.closes]), kind="stable").astype(np.int64)
    return (
        np.searchsorted(a.ends, ends),
        np.searchsorted(b.ends, ends),
        np.diff(ends, prepend=0),
    )


def _link_keys(
    a: _TokenizedBatch, b: _TokenizedBatch, vocab_size_b: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each link's id pair encoded as one integer key, and the per-text link offsets.

    The overlap of two tokens ends where one of them does. So a group's last tokens form one link,
    and each of its other tokens forms one with the token on the other side that contains its last byte.
    """
    inner_a = np.flatnonzero(~a.closes)
    inner_b = np.flatnonzero(~b.closes)
    a_to_b = np.empty(len(a.ids), np.int64)
    a_to_b[np.flatnonzero(a.closes)] = np.flatnonzero(b.closes)
    a_to_b[inner_a] = np.searchsorted(b.ends, a.ends[inner_a])
    # The A tokens that end before an inner B token does are exactly those mapped to it or to an earlier B token.
    inner_b_to_a = np.cumsum(np.bincount(a_to_b, minlength=len(b.ids)))[inner_b]
    keys_a = a.ids.astype(np.int64) * vocab_size_b + b.ids[a_to_b]
    keys_b = a.ids[inner_b_to_a].astype(np.int64) * vocab_size_b + b.ids[inner_b]
    offsets_b = np.searchsorted(inner_b, b.firsts)
    return _interleave_runs(keys_a, a.firsts, keys_b, offsets_b), a.firsts + offsets_b


def _interleave_runs(
    left: np.ndarray,
    left_offsets: np.ndarray,
    right: np.ndarray,
    right_offsets: np.ndarray,
) -> np.ndarray:
    """Interleave the runs of two ragged arrays."""
    merged = np.empty(len(left) + len(right), left.dtype)
    merged[
        np.arange(len(left)) + np.repeat(right_offsets[:-1], np.diff(left_offsets))
    ] = left
    merged[
        np.arange(len(right)) + np.repeat(left_offsets[1:], np.diff(right_offsets))
    ] = right
    return merged


def _split_head_and_tail(
    counts: DataFrame, capacity: int
) -> tuple[pa.Table, DataFrame | None]:
    """Use a histogram of the counts to split the most frequent pairs, up to ``capacity``, from the rest, if any."""
    bucket_col = F.floor(4 * F.log2("count"))
    histogram = dict(counts.groupBy(bucket_col).count().collect())
    for bucket in sorted(histogram, reverse=True):
        capacity -= histogram[bucket]
        if capacity < 0:
            return counts.where(bucket_col > bucket).toArrow(), counts.where(
                bucket_col <= bucket
            )
    return counts.toArrow(), None
