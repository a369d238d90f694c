"""Detect benchmark items in a corpus, including paraphrased ones, by latent semantic retrieval.

Items and documents are split into overlapping passages. Every document window is compared with
the items' passages by cosine similarity in a latent space. A similar window is only a candidate, as is
one with a long verbatim match of an item. Candidates are verified against the item's passage-length
excerpts, one starting at every word, so the result doesn't depend on passage boundaries. A candidate is
a leak if its longest common subsequence (LCS) with an excerpt covers most of the excerpt, or if it covers
a substantial part and the item's answer appears nearby. Case and punctuation are ignored.

In scripts without spaces, character bigrams serve as words. Very short items
require an exact match.
"""

import math
import uuid
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.llm.arrays import batches_by_size, list_array, concat_ranges
from moodwire.llm.latent import (
    PASSAGE_WORDS,
    LatentSpace,
    TermIndex,
    fit_latent_space,
    normalized_words,
)
from moodwire.llm.runs import RunFinder
from moodwire.llm.tasks import with_arrow_columns, iter_slices, to_valid_utf8
from moodwire.sources.storage import StepMaterializer, broadcast_if_small

_LEAKS_TYPE = "array<struct<item_id: bigint, first_word: bigint, cosine: double, lcs_share: double, answer_found: boolean>>"
_COSINES_PER_BATCH = 1 << 17
_MASK_SLOTS = 1021
# Bytes of text searched against one block before the next block is indexed.
_TEXT_BYTES = 32 << 20
_FINDINGS = ("leaks", "short_hits")
_STRIDE = PASSAGE_WORDS // 2


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for selecting candidate windows and confirming them as leaks.

    ``min_cosine_share`` is relative to the cosine that a verbatim copy would reach. A leak needs
    ``copy_share`` of an excerpt's words, or ``paraphrase_share`` and the answer, within a span 1.5 times
    the excerpt's length, and never fewer than ``min_common_words``. For an item without an answer,
    ``unanswered_share`` alone is sufficient, and most of its ``closing_words``, in order, count as the answer.
    A shorter item must match in full. An item below both ``min_item_words`` and ``min_item_chars``
    can occur in any text by chance, so it is a leak only if it makes up the entire text.
    """

    min_cosine_share: float = 0.35
    copy_share: float = 0.75
    paraphrase_share: float = 0.5
    min_common_words: int = 9
    min_item_words: int = 5
    closing_words: int = 3
    unanswered_share: float = 0.6
    min_item_chars: int = 12


class BenchmarkItem(NamedTuple):
    item_id: int | None
    terms: list[int]
    answer: list[int]


class Passage(NamedTuple):
    """An item passage. ``terms`` is the search query; ``context`` spans the excerpts closest to this passage."""

    item_id: int | None
    terms: list[int]
    context: list[int]
    item_words: int
    answer: list[int]
    closing: list[int]


class BenchmarkIndex:
    """An index of an item block's passages, with their latent vectors and match thresholds."""

    def __init__(
        self,
        space: LatentSpace,
        passages: list[Passage],
        rows: np.ndarray,
        criteria: LeakCriteria,
    ):
        self.space = space
        self.passages = passages
        self.criteria = criteria
        self.lengths = np.array([len(passage.terms) for passage in passages])
        min_words = np.minimum(criteria.min_common_words, self.lengths)
        self.needed = np.maximum(
            np.ceil(criteria.paraphrase_share * self.lengths).astype(int), min_words
        )
        unanswered_share = min(criteria.copy_share, criteria.unanswered_share)
        shares = np.array(
            [
                criteria.copy_share if passage.answer else unanswered_share
                for passage in passages
            ]
        )
        self.enough = np.maximum(
            np.ceil(shares * self.lengths).astype(int), self.needed
        )
        self.widths = np.array([len(passage.context) for passage in passages])
        ngrams = (
            (passage.context[start : start + ngram_size], passage_id)
            for passage_id, (passage, ngram_size) in enumerate(
                zip(passages, self.enough.tolist())
            )
            for start in range(len(passage.context) - ngram_size + 1)
        )
        self.runs = RunFinder(ngrams, np.int32)
        vectors = space.project(rows)
        norms = np.maximum(np.linalg.norm(vectors, axis=1), 1e-6)
        # A copy of a short passage fills only part of its window, and the projection retains only part of its norm.
        self.floors = (
            criteria.min_cosine_share * norms * np.sqrt(self.lengths / PASSAGE_WORDS)
        )
        self.probes = np.ascontiguousarray(
            (vectors / (norms * self.floors)[:, None]).T, np.float32
        )
        self.masks = np.zeros((len(passages), _MASK_SLOTS + 1), np.uint64)
        for masks, passage in zip(self.masks, passages):
            positions = np.arange(len(passage.context), dtype=np.uint64)
            np.bitwise_or.at(
                masks, np.array(passage.context) % _MASK_SLOTS, 1 << positions
            )

    def leaks(self, texts: pa.Array) -> list[list[dict]]:
        """Return the best match for every item found in each text."""
        terms, offsets = self.space.terms.of(texts)
        windows, window_to_text, starts = self.space.terms.passages(
            terms, offsets, _STRIDE
        )
        candidates = zip(
            self.candidates(windows),
            self._verbatim(terms, offsets, windows, window_to_text),
        )
        cosines, window_ids, passage_ids = map(np.concatenate, candidates)
        candidates, shifts, bounds = self._hopeful_excerpts(
            terms, offsets[window_to_text[window_ids]] + starts[window_ids], passage_ids
        )
        order = np.lexsort((-cosines[candidates], -bounds))
        matches: list[dict] = [{} for _ in range(len(texts))]
        for candidate, shift, bound in zip(
            candidates[order].tolist(), shifts[order].tolist(), bounds[order].tolist()
        ):
            window_id = window_ids[candidate]
            passage_id = passage_ids[candidate]
            text_id = window_to_text[window_id]
            item_id = self.passages[passage_id].item_id
            best_share = matches[text_id].get(item_id, {"lcs_share": 0})["lcs_share"]
            if best_share < bound / self.lengths[passage_id]:
                leak = self._check(
                    passage_id,
                    shift,
                    terms[offsets[text_id] : offsets[text_id + 1]],
                    int(starts[window_id]),
                )
                if leak and leak["lcs_share"] > best_share:
                    matches[text_id][item_id] = {
                        "item_id": item_id,
                        "cosine": round(cosines[candidate], 4),
                        **leak,
                    }
        return [list(by_item.values()) for by_item in matches]

    def candidates(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the cosine, window index and passage index of every pair that meets the similarity threshold."""
        vectors = self.space.project(windows)
        num_passages = len(self.passages)
        batch_size = max(_COSINES_PER_BATCH // num_passages, 1)
        flat_indices = []
        ratios = []
        for start in range(0, max(len(vectors), 1), batch_size):
            threshold_ratios = (
                vectors[start : start + batch_size] @ self.probes
            ).ravel()
            selected = np.flatnonzero(threshold_ratios >= 1)
            flat_indices.append(start * num_passages + selected)
            ratios.append(threshold_ratios[selected])
        window_ids, passage_ids = np.divmod(np.concatenate(flat_indices), num_passages)
        return (
            np.concatenate(ratios) * self.floors[passage_ids],
            window_ids,
            passage_ids,
        )

    def _verbatim(
        self,
        terms: np.ndarray,
        offsets: np.ndarray,
        windows: np.ndarray,
        window_to_text: np.ndarray,
    ) -> tuple:
        """Return the cosine, window index and passage index of exact matches long enough to be leaks at any cosine."""
        matches = {
            (text_id, start // _STRIDE, passage_id)
            for text_id, start, passage_id in self.runs.find(terms, offsets)
        }
        text_ids, window_offsets, passage_ids = (
            np.array(sorted(matches), np.intp).reshape(-1, 3).T
        )
        window_ids = np.minimum(
            np.searchsorted(window_to_text, text_ids) + window_offsets,
            np.searchsorted(window_to_text, text_ids, "right") - 1,
        )
        threshold_ratios = (
            self.space.project(windows[window_ids]) * self.probes.T[passage_ids]
        ).sum(axis=1)
        return threshold_ratios * self.floors[passage_ids], window_ids, passage_ids

    def _hopeful_excerpts(
        self, terms: np.ndarray, starts: np.ndarray, passage_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the candidate index, context offset and LCS upper bound of every excerpt that may meet the threshold."""
        slots = np.where(
            terms < self.space.terms.other, terms % _MASK_SLOTS, _MASK_SLOTS
        ).astype(np.int16)
        slots = np.pad(
            slots, (PASSAGE_WORDS, 2 * PASSAGE_WORDS), constant_values=_MASK_SLOTS
        )
        candidates = np.flatnonzero(
            self._lcs_bounds(slots, starts, passage_ids) >= self.needed[passage_ids]
        )
        counts = (self.widths - self.lengths + 1)[passage_ids[candidates]]
        candidates = np.repeat(candidates, counts)
        shifts = concat_ranges(np.zeros_like(counts), counts)
        excerpt_masks = (
            ((1 << self.lengths[passage_ids[candidates]]) - 1) << shifts
        ).astype(np.uint64)
        bounds = self._lcs_bounds(
            slots, starts[candidates], passage_ids[candidates], excerpt_masks
        ).astype(int)
        is_viable = bounds >= self.needed[passage_ids[candidates]]
        return candidates[is_viable], shifts[is_viable], bounds[is_viable]

    def _lcs_bounds(
        self,
        slots: np.ndarray,
        starts: np.ndarray,
        passage_ids: np.ndarray,
        excerpt_masks: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return upper bounds on the LCS length with whole contexts, or with the words in ``excerpt_masks``.

        Terms that share a hash slot count as equal and the widest surrounding span is scanned, which can
        only overestimate the length. This prunes most candidates before the exact check.
        """
        masks = self.masks.ravel()
        mask_offsets = passage_ids * self.masks.shape[1]
        rows = ~np.zeros(len(starts), np.uint64)
        for shift in range(3 * PASSAGE_WORDS):
            matched = rows & masks.take(mask_offsets + slots[shift:].take(starts))
            if excerpt_masks is not None:
                matched &= excerpt_masks
            rows = rows + matched | rows - matched
        return np.bitwise_count(~rows)

    def _check(
        self, passage_id: int, shift: int, text: np.ndarray, start: int
    ) -> dict | None:
        passage = self.passages[passage_id]
        min_lcs = int(self.needed[passage_id])
        length = int(self.lengths[passage_id])
        search_start = max(start - length, 0)
        excerpt = passage.context[shift : shift + length]
        lcs_length, match_offset = best_window_lcs(
            excerpt,
            text[search_start : start + PASSAGE_WORDS + length].tolist(),
            min_lcs,
        )
        if lcs_length < min_lcs:
            return None
        radius = (
            passage.item_words + len(passage.answer or passage.closing) + PASSAGE_WORDS
        )
        nearby = text[max(start - radius, 0) : start + PASSAGE_WORDS + radius]
        answer_found = (
            _contains(nearby, passage.answer)
            if passage.answer
            else _contains_majority(nearby, passage.closing)
        )
        if not answer_found and lcs_length < self.enough[passage_id]:
            return None
        return {
            "first_word": search_start + match_offset,
            "lcs_share": lcs_length / length,
            "answer_found": answer_found,
        }


class LiteralIndex:
    """An exact-match index of items too short for a passage. No latent search is involved, so cosines are 0."""

    def __init__(
        self, terms: TermIndex, items: list[BenchmarkItem], criteria: LeakCriteria
    ):
        self.terms = terms
        term_lengths = (
            pc.utf8_length(terms.vocabulary.cast(pa.large_string())).to_numpy() + 1
        )
        is_distinctive = [
            bool(term_lengths[item.terms].sum() > criteria.min_item_chars)
            for item in items
        ]
        self.runs = RunFinder(
            ((item.terms, (item, flag)) for item, flag in zip(items, is_distinctive)),
            np.int32,
        )

    def leaks(self, texts: pa.Array) -> list[list[dict]]:
        """Return the first occurrence of every item found in each text."""
        (terms, offsets), matches = self.terms.of(texts), [
            {} for _ in range(len(texts))
        ]
        for text_id, start, (item, is_distinctive) in self.runs.find(terms, offsets):
            text = terms[offsets[text_id] : offsets[text_id + 1]]
            by_chance = not is_distinctive and len(text) > len(item.terms)
            if (item.item_id, by_chance) not in matches[text_id]:
                radius = len(item.answer) + PASSAGE_WORDS
                nearby = text[max(start - radius, 0) : start + len(item.terms) + radius]
                matches[text_id][item.item_id, by_chance] = {
                    "item_id": item.item_id,
                    "first_word": start,
                    "cosine": 0.0,
                    "lcs_share": 1.0,
                    "answer_found": not item.answer or _contains(nearby, item.answer),
                    "by_chance": by_chance,
                }
        return [list(by_item.values()) for by_item in matches]


class ItemBlock:
    """A batch of items that a task indexes at once, with collision-free term ids for their words."""

    def __init__(self, items: pa.Table, criteria: LeakCriteria):
        columns = [items[name].combine_chunks() for name in ("text", "answer")]
        self.terms = TermIndex(normalized_words(pa.concat_arrays(columns))[0].unique())
        self.criteria = criteria
        self.passages = []
        self.short = []
        encoded = (list_array(*self.terms.of(column)).to_pylist() for column in columns)
        for item in map(BenchmarkItem, items["item_id"].to_pylist(), *encoded):
            if len(item.terms) >= criteria.min_item_words:
                item_fields = (
                    len(item.terms),
                    item.answer,
                    item.terms[-criteria.closing_words :],
                )
                self.passages += [
                    Passage(item.item_id, *chunk, *item_fields)
                    for chunk in _split_passages(item.terms)
                ]
            elif item.terms:
                self.short.append(item)
        self.rows = np.full(
            (len(self.passages), PASSAGE_WORDS), self.terms.padding, np.int32
        )
        for row, passage in zip(self.rows, self.passages):
            row[: len(passage.terms)] = sorted(passage.terms)

    def indexes(self, space: LatentSpace | None) -> list[BenchmarkIndex | LiteralIndex]:
        """Build an exact-match index for the short items and a latent index for the rest."""
        indexes = (
            [LiteralIndex(self.terms, self.short, self.criteria)] if self.short else []
        )
        if self.passages:
            indexes.append(
                BenchmarkIndex(
                    space.narrowed(self.terms), self.passages, self.rows, self.criteria
                )
            )
        return indexes


class Suite:
    """The item blocks searched for in one corpus scan, stored as text, and their shared latent space.

    An index is over a hundred times as large as its items, so a task builds and caches one at a time.
    """

    def __init__(
        self, blocks: list[pa.Table], space: LatentSpace | None, criteria: LeakCriteria
    ):
        self.blocks = blocks
        self.space = space
        self.criteria = criteria
        self._indexed: dict[int, list] = {}

    def hits(self, texts: pa.Array) -> list[list[dict]]:
        """Return the matches from all blocks for each text."""
        matches: list[list[dict]] = [[] for _ in range(len(texts))]
        for block_id, items in enumerate(self.blocks):
            if block_id not in self._indexed:
                self._indexed.clear()
                self._indexed[block_id] = ItemBlock(items, self.criteria).indexes(
                    self.space
                )
            for chunk in iter_slices(texts):
                for hits, *new_hits in zip(
                    matches[chunk],
                    *(index.leaks(texts[chunk]) for index in self._indexed[block_id]),
                ):
                    hits += chain(*new_hits)
        return matches


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rank: int = 64,
    criteria: LeakCriteria = LeakCriteria(),
    block_bytes: int = 1 << 20,
    suite_bytes: int = 64 << 20,
    max_terms: int = 1 << 15,
) -> DataFrame:
    """Add ``leaks``, the best match for each item found anywhere in ``text``, and a ``contaminated`` flag.

    An item's matches are ranked by longest common subsequence, then highest cosine, then earliest
    position. ``short_hits`` lists the items that occur in the text but are too short to count.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. If an item has no answer,
    its closing words are used instead, as in a cloze task, and a shorter common subsequence is
    sufficient on its own.

    The corpus is scanned three times per ``suite_bytes`` of items: to count frequencies, for the
    SVD over at most ``max_terms`` rows, and to search. Those items are sent to the tasks as text and indexed
    ``block_bytes`` at a time. A larger benchmark is hash-partitioned into several such suites, however many
    items share an id. Only the findings are materialised between suites, keyed by a digest of the text.

    Null or blank texts are never flagged, and an empty benchmark flags nothing. Null items are
    ignored, items that share an id (or have none) are reported as one, and duplicate documents
    each get their own result. Existing columns with the output names are replaced.
    """
    answer = (
        to_valid_utf8("answer")
        if "answer" in benchmark.columns
        else F.lit(None).cast("string")
    )
    items = benchmark.select(
        F.col("item_id").cast("long"),
        to_valid_utf8("text").alias("text"),
        answer.alias("answer"),
    )
    partitions = partition_items(items, suite_bytes)
    texts = docs.select(to_valid_utf8("text").alias("text"))
    materializer = StepMaterializer()

    def search(
        rows: DataFrame, partition: DataFrame, prior_findings: DataFrame | None
    ) -> DataFrame:
        blocks = _split_into_blocks(partition.toArrow(), block_bytes)
        suite = Suite(
            blocks, fit_shared_space(texts, blocks, rank, criteria, max_terms), criteria
        )
        return _search(_with_findings(rows, prior_findings), suite)

    findings = None
    for partition in partitions[:-1]:
        matched = search(texts, partition, findings).filter(
            F.size("leaks") + F.size("short_hits") > 0
        )
        findings = materializer.store(
            matched.select(_digest().alias("digest"), *_FINDINGS).dropDuplicates(
                ["digest"]
            )
        )
    sorted_findings = {name: F.array_sort(name) for name in _FINDINGS}
    return search(docs, partitions[-1], findings).withColumns(
        {**sorted_findings, "contaminated": F.size("leaks") > 0}
    )


def partition_items(items: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Deduplicate the items and hash-partition them on all columns into blocks of about ``block_bytes``."""
    distinct = items.distinct()
    total_bytes = (
        distinct.agg(F.sum(F.octet_length(F.concat_ws(" ", "text", "answer")))).first()[
            0
        ]
        or 1
    )
    num_blocks = math.ceil(total_bytes / block_bytes)
    return [
        distinct.filter(
            F.pmod(F.xxhash64(*items.columns), F.lit(num_blocks)) == block_id
        )
        for block_id in range(num_blocks)
    ]


def fit_shared_space(
    texts: DataFrame,
    blocks: list[pa.Table],
    rank: int,
    criteria: LeakCriteria,
    max_terms: int,
) -> LatentSpace | None:
    """Fit one latent space on the corpus and the passages of all blocks. Return None if there are no passages."""
    item_blocks = (ItemBlock(items, criteria) for items in blocks)
    passages = [
        (block.terms.vocabulary, block.rows) for block in item_blocks if block.passages
    ]
    if not passages:
        return None
    terms = TermIndex(
        pa.concat_arrays([words for words, _ in passages]).unique(), max_terms
    )
    special_ids = np.array([terms.other, terms.padding], np.int32)
    queries = np.concatenate(
        [np.append(terms.numbers(words), special_ids)[rows] for words, rows in passages]
    )
    queries.sort(axis=1)
    return fit_latent_space(texts, terms, queries, rank)


def best_window_lcs(
    pattern: list[int], text: list[int], min_lcs: int
) -> tuple[int, int]:
    """Return the best LCS length over all windows of 1.5 times the pattern's length, and that window's start.

    Lengths below ``min_lcs`` are not computed exactly.
    """
    masks: dict[int, int] = {}
    for position, term in enumerate(pattern):
        masks[term] = masks.get(term, 0) | 1 << position
    match_masks = [masks.get(term, 0) for term in text]
    upper_bound = _lcs_length(match_masks, len(pattern))
    best = (0, 0)
    if upper_bound < min_lcs:
        return best
    for start in (position for position, mask in enumerate(match_masks) if mask):
        lcs_length = _lcs_length(
            match_masks[start : start + len(pattern) * 3 // 2], len(pattern)
        )
        if lcs_length >= best[0]:
            best = lcs_length, start
        elif best[0] == upper_bound:
            break
    return best


def _split_passages(terms: list[int]) -> list[tuple[list[int], list[int]]]:
    """Return the terms and context of passages that overlap by at least half. Each excerpt is in one context."""
    last_start = max(len(terms) - PASSAGE_WORDS, 0)
    starts = np.linspace(
        0, last_start, math.ceil(last_start / _STRIDE) + 1, dtype=int
    ).tolist()
    boundaries = [
        0,
        *((left + right) // 2 + 1 for left, right in pairwise(starts)),
        last_start + 1,
    ]
    return [
        (terms[start : start + PASSAGE_WORDS], terms[first : stop - 1 + PASSAGE_WORDS])
        for start, (first, stop) in zip(starts, pairwise(boundaries))
    ]


def _lcs_length(match_masks: list[int], pattern_length: int) -> int:
    """Compute the LCS length from match masks with the bit-parallel recurrence of Crochemore et al. (2001)."""
    all_ones = row = (1 << pattern_length) - 1
    for mask in filter(None, match_masks):
        matched = row & mask
        row = (row + matched | row - matched) & all_ones
    return pattern_length - row.bit_count()


def _contains(text: np.ndarray, words: list[int]) -> bool:
    starts = np.flatnonzero(text == words[0]).tolist()
    return any(text[start : start + len(words)].tolist() == words for start in starts)


def _contains_majority(text: np.ndarray, words: list[int]) -> bool:
    """Return whether more than half of the words appear close together and in order."""
    majority = len(words) // 2 + 1
    return best_window_lcs(words, text.tolist(), majority)[0] >= majority


def _best_leak_per_item(hits: list[dict]) -> list[dict]:
    """Keep the best leak per item id, since texts with the same id may be in several blocks."""
    leaks = (hit for hit in hits if not hit.get("by_chance"))
    ranked = sorted(
        leaks, key=lambda leak: (leak["lcs_share"], leak["cosine"], -leak["first_word"])
    )
    return list({leak["item_id"]: leak for leak in ranked}.values())


def _split_into_blocks(items: pa.Table, block_bytes: int) -> list[pa.Table]:
    """Split items into deterministic blocks. These are copies, as serialising a slice would include the whole table."""
    order = pc.sort_indices(
        items, [(name, "ascending") for name in items.column_names]
    ).to_numpy()
    sizes = sum(
        pc.binary_length(items[name]).fill_null(0).to_numpy()
        for name in ("text", "answer")
    )
    return [
        items.take(order[chunk]) for chunk in batches_by_size(sizes[order], block_bytes)
    ]


def _digest() -> Column:
    return F.unhex(F.sha2(to_valid_utf8("text"), 256))


def _with_findings(docs: DataFrame, prior_findings: DataFrame | None) -> DataFrame:
    """Initialise each text's findings columns from earlier suites, defaulting to empty arrays."""
    defaults = {
        "leaks": F.array().cast(_LEAKS_TYPE),
        "short_hits": F.array().cast("array<bigint>"),
    }
    if prior_findings is None:
        return docs.withColumns(defaults)
    prior_col = f"known_{uuid.uuid4().hex}"
    findings = broadcast_if_small(prior_findings).select(F.struct("*").alias(prior_col))
    joined = docs.join(findings, _digest() == F.col(prior_col)["digest"], "left")
    return joined.withColumns(
        {name: F.coalesce(F.col(prior_col)[name], defaults[name]) for name in _FINDINGS}
    ).drop(prior_col)


def _search(docs: DataFrame, suite: Suite) -> DataFrame:
    if not suite.blocks:
        return docs

    def update_findings(
        texts: pa.Array, leaks: pa.Array, short_hits: pa.Array
    ) -> list[list]:
        matches = [
            prior + hits for prior, hits in zip(leaks.to_pylist(), suite.hits(texts))
        ]
        short_item_ids = [
            list({*prior, *(hit["item_id"] for hit in hits if hit.get("by_chance"))})
            for prior, hits in zip(short_hits.to_pylist(), matches)
        ]
        return [list(map(_best_leak_per_item, matches)), short_item_ids]

    inputs = [to_valid_utf8("text"), F.col("leaks"), F.col("short_hits")]
    return with_arrow_columns(
        docs,
        inputs,
        update_findings,
        f"leaks {_LEAKS_TYPE}, short_hits array<bigint>",
        _TEXT_BYTES,
    )
