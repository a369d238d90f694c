"""License detection: locate known license texts in documents and measure their coverage.

Texts are streamed through a single suffix automaton built from all templates. A match is recorded
wherever the matching statistics reach a minimum length. Matches that appear in the same order in
the text and the template are chained across small gaps, such as a copyright holder's name, and
chains that meet the similarity threshold are reported as spans. Both deletions and insertions
are penalized, since a single word can turn a permissive license into a restrictive one.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.llm.automaton import SuffixAutomaton
from moodwire.llm.license_texts import PHRASES, TEMPLATES
from moodwire.llm.tasks import with_arrow_columns
from moodwire.llm.words import NOT_ALPHANUMERIC, lookup_word_ids, split

_SCHEMA = (
    "n_words bigint, mentions array<struct<label: string, word: bigint>>, "
    "spans array<struct<label: string, first_word: bigint, last_word: bigint, "
    "template: int, template_first: int, template_last: int, coverage: double, similarity: double, score: double>>"
)
# Templates shorter than this are treated as notices and require an exact match.
_NOTICE_WORDS = 20
# Approximate word count of the shortest full licenses. Shorter matches are weaker evidence.
_LICENSE_WORDS = 100


class Match(NamedTuple):
    """An exact match between a text and a template, with positions and length in words."""

    start: int
    template_start: int
    length: int

    @property
    def stop(self) -> int:
        return self.start + self.length

    @property
    def template_stop(self) -> int:
        return self.template_start + self.length


class Span(NamedTuple):
    """A region of text that matches a license template.

    ``coverage`` is the fraction of template words matched. ``similarity`` also penalizes words inserted
    in the text. ``score`` is the similarity, scaled down for spans shorter than a full license.
    """

    label: str
    first_word: int
    last_word: int
    template: int
    template_first: int
    template_last: int
    coverage: float
    similarity: float
    score: float


class LicenseScanner:
    """Suffix automaton matcher for ``templates`` and ``phrases``, both given as (label, text) pairs.

    Matches must be at least ``min_match`` words long and are chained across gaps of up to ``max_gap`` words.
    Spans must reach ``min_similarity`` to their template. Phrases and short notices must match exactly.
    """

    def __init__(
        self,
        templates: Sequence[tuple[str, str]] = TEMPLATES,
        phrases: Sequence[tuple[str, str]] = PHRASES,
        min_match: int = 3,
        max_gap: int = 12,
        min_similarity: float = 0.7,
    ):
        self.min_match = min_match
        self.max_gap = max_gap
        self.min_similarity = min_similarity
        words, offsets = _words(
            pa.array([text for _, text in (*templates, *phrases)], pa.string())
        )
        self.vocabulary = words.unique()
        tokens = lookup_word_ids(words, self.vocabulary).tolist()
        sequences = [tokens[start:stop] for start, stop in pairwise(offsets)]
        self.automaton = SuffixAutomaton(sequences)
        self.templates = [
            (label, len(sequence)) for (label, _), sequence in zip(templates, sequences)
        ]
        self.seeds: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for template_id, sequence in enumerate(sequences[: len(templates)]):
            for end, (state, length) in enumerate(
                self.automaton.matching_statistics(sequence)
            ):
                if length >= min_match:
                    self.seeds[self.automaton.shortened(state, min_match)].append(
                        (template_id, end - min_match + 1)
                    )
        self.phrases: dict[int, dict[int, list[str]]] = {}
        for (label, _), sequence in zip(phrases, sequences[len(templates) :]):
            for state, length in list(self.automaton.matching_statistics(sequence))[
                -1:
            ]:
                self.phrases.setdefault(length, {}).setdefault(state, []).append(label)
        self.shortest = min([min_match, *self.phrases])

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, list, list]:
        """Return the word count, phrase mentions and matched spans for each text."""
        words, offsets = _words(texts)
        oov_id = len(self.vocabulary)
        tokens = np.insert(lookup_word_ids(words, self.vocabulary), offsets[1:], oov_id)
        token_offsets = offsets + np.arange(len(offsets))
        # An out-of-vocabulary (OOV) word resets the automaton, so collapse OOV runs and skip isolated known words.
        in_vocab = np.pad(tokens != oov_id, 1)
        can_match = in_vocab[1:-1] & (
            in_vocab[:-2] | in_vocab[2:] | (self.shortest == 1)
        )
        positions = np.flatnonzero(can_match | np.roll(can_match, 1))
        statistics = self.automaton.matching_statistics(tokens[positions].tolist())
        hits = [
            (step, *stat)
            for step, stat in enumerate(statistics)
            if stat[1] >= self.shortest
        ]
        ends = positions[[step for step, _, _ in hits]]
        text_indices = np.searchsorted(token_offsets, ends, "right") - 1
        mentions = [[] for _ in range(len(texts))]
        seeds = [[] for _ in range(len(texts))]
        for (_, state, length), text_idx, stop in zip(
            hits,
            text_indices.tolist(),
            (ends - token_offsets[text_indices] + 1).tolist(),
        ):
            for phrase_length, labels_by_state in self.phrases.items():
                if length >= phrase_length:
                    labels = labels_by_state.get(
                        self.automaton.shortened(state, phrase_length), ()
                    )
                    mentions[text_idx] += [
                        (label, stop - phrase_length) for label in labels
                    ]
            if length >= self.min_match:
                seeds[text_idx].append(
                    (
                        stop - self.min_match,
                        self.automaton.shortened(state, self.min_match),
                    )
                )
        return (
            np.diff(offsets),
            mentions,
            [self._spans(text_seeds) if text_seeds else [] for text_seeds in seeds],
        )

    def _spans(self, seeds: list[tuple[int, int]]) -> list[Span]:
        """Build spans from seeds, resolving overlaps in favor of higher similarity and longer templates.

        Ties are broken by label, then by position.
        """
        spans = [
            span
            for template_id, matches in self._matches(seeds).items()
            for span in self._chains(template_id, matches)
        ]
        spans.sort(
            key=lambda span: (
                -span.similarity**2 * self.templates[span.template][1],
                span,
            )
        )
        selected_spans, covered_positions = [], set()
        for span in spans:
            positions = range(span.first_word, span.last_word + 1)
            if 2 * len(covered_positions.intersection(positions)) < len(positions):
                selected_spans.append(span)
                covered_positions.update(positions)
        return sorted(selected_spans, key=lambda span: span.first_word)

    def _matches(self, seeds: list[tuple[int, int]]) -> dict[int, list[Match]]:
        """Merge consecutive seeds into maximal matches, grouped by template and in text order."""
        matches_by_template: dict[int, list[Match]] = defaultdict(list)
        open_matches: dict[tuple[int, int, int], int] = {}
        for start, state in seeds:
            for template_id, template_start in self.seeds.get(state, ()):
                matches = matches_by_template[template_id]
                if (
                    match_idx := open_matches.pop(
                        (template_id, start, template_start), None
                    )
                ) is None:
                    match_idx = len(matches)
                    matches.append(Match(start, template_start, self.min_match - 1))
                matches[match_idx] = matches[match_idx]._replace(
                    length=matches[match_idx].length + 1
                )
                open_matches[template_id, start + 1, template_start + 1] = match_idx
        return matches_by_template

    def _chains(self, template_id: int, matches: list[Match]) -> list[Span]:
        """Find the best chain ending at each match and return spans for those that meet the similarity threshold."""
        label, template_length = self.templates[template_id]
        chains: list[tuple[int, Match, Match]] = []
        spans = []
        for match in matches:
            chains = [
                chain for chain in chains if match.start - chain[2].stop <= self.max_gap
            ]
            n_matched, first_match = match.length, match
            for chain_matched, chain_first, chain_last in chains:
                gaps = (
                    match.start - chain_last.stop,
                    match.template_start - chain_last.template_stop,
                )
                # Trim any overlap with the previous match in the text or template; it counts as a gap in the other.
                overlap = -min(*gaps, 0)
                n_added = match.length - overlap
                if (
                    n_added > 0
                    and max(gaps) + overlap <= self.max_gap
                    and chain_matched + n_added > n_matched
                ):
                    n_matched = chain_matched + n_added
                    first_match = chain_first
            chains.append((n_matched, first_match, match))
            similarity = n_matched / (
                template_length + match.stop - first_match.start - n_matched
            )
            if similarity >= (
                self.min_similarity if template_length >= _NOTICE_WORDS else 1
            ):
                text_bounds = (first_match.start, match.stop - 1)
                template_bounds = (first_match.template_start, match.template_stop - 1)
                score = similarity * min(n_matched / _LICENSE_WORDS, 1)
                spans.append(
                    Span(
                        label,
                        *text_bounds,
                        template_id,
                        *template_bounds,
                        n_matched / template_length,
                        similarity,
                        score,
                    )
                )
        return spans


def with_licenses(
    docs_df: DataFrame, scanner: LicenseScanner | None = None
) -> DataFrame:
    """Scan the full ``text`` of each row for licenses.

    Adds ``n_words``, ``mentions`` (label and start position of each matched phrase), ``spans``
    (matched templates) and ``licenses`` (sorted labels from both), replacing any existing columns
    with those names. Words are alphanumeric runs with ASCII letters lowercased, indexed from 0.

    Where spans overlap, the best one is kept, with ties broken by label and position. Null or
    blank texts yield zero words and empty arrays. Duplicate rows are scanned independently.
    """
    scanned_df = with_arrow_columns(
        docs_df,
        [F.col("text").cast("binary")],
        (scanner or LicenseScanner()).scan,
        _SCHEMA,
    )
    return scanned_df.withColumn(
        "licenses", F.array_sort(F.array_union("mentions.label", "spans.label"))
    )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return split(texts, NOT_ALPHANUMERIC, lower=True)
