import itertools
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodwire.llm.automaton import SuffixAutomaton
from moodwire.llm.license_texts import LONG_LICENSES, PHRASES, TEMPLATES
from moodwire.llm.licenses import LicenseScanner, with_licenses
from tests.compare import assert_rows
from tests.llm.samples import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, prose

SCANNER = LicenseScanner()
MIT_TEXT = TEMPLATES[1][1]
sequences = st.lists(st.integers(0, 2), max_size=10)
sentences = st.lists(
    st.sampled_from("MIT license apache- general Public. the é x".split())
).map(" ".join)


def words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def spans(text: str) -> list:
    return SCANNER.scan(pa.array([text]))[2][0]


@settings(deadline=None)
@given(st.lists(sequences, max_size=4), sequences)
def test_matching_statistics_match_brute_force_search(patterns, text):
    substrings = {
        tuple(seq[a:b])
        for seq in patterns
        for a in range(len(seq))
        for b in range(len(seq) + 1)
    } | {()}
    stops = range(1, len(text) + 1)
    expected = [
        max(stop - a for a in range(stop + 1) if tuple(text[a:stop]) in substrings)
        for stop in stops
    ]
    assert [
        length for _, length in SuffixAutomaton(patterns).matching_statistics(text)
    ] == expected


@settings(deadline=None)
@given(st.lists(sentences, max_size=4))
def test_finds_all_phrase_occurrences(texts):
    counts, mentions, _ = SCANNER.scan(pa.array(texts, pa.string()))
    for text, count, actual in zip(map(words, texts), counts, mentions):
        expected = [
            (label, start)
            for label, phrase in PHRASES
            for start in range(len(text))
            if text[start:][: len(words(phrase))] == words(phrase)
        ]
        assert (count, sorted(actual)) == (len(text), sorted(expected))


def test_identifies_each_template_embedded_in_other_text():
    for template_id, (label, text) in enumerate(TEMPLATES):
        last = len(words(text)) - 1
        actual = spans(f"{prose(1, 40)} {text.upper()} {prose(2, 40)}")
        assert actual == [
            (
                label,
                40,
                40 + last,
                template_id,
                0,
                last,
                1.0,
                1.0,
                min((last + 1) / 100, 1),
            )
        ]


def test_matches_are_chained_across_edits_but_not_across_long_gaps_or_out_of_order():
    tokens = words(MIT_TEXT)
    (span,) = spans(
        " ".join(tokens[:20] + ["acme", "widgets", "ltd"] + tokens[22:50] + tokens[53:])
    )
    assert span.label == "mit" and span.coverage == (len(tokens) - 5) / len(tokens)
    assert not spans(" ".join([*tokens[:45], prose(3, 50), *tokens[45:]]))
    assert not spans(" ".join(tokens[45:] + tokens[:45]))
    assert len(spans(f"{MIT_TEXT} {MIT_TEXT}")) == 2


def test_with_licenses_handles_edge_cases_and_assigns_labels(frame, odd_docs, no_docs):
    counts_df = with_licenses(odd_docs).selectExpr(
        "doc_id", "n_words", "size(spans) + size(mentions) + size(licenses)"
    )
    assert_rows(counts_df, [(key, len(words(text)), 0) for key, text in EDGE_CASE_ROWS])
    docs = frame(
        DOCUMENT_SCHEMA,
        [
            (1, "See the MIT-license. All rights reserved."),
            (2, "under the mit"),
            (3, "license"),
        ],
    )
    labelled_df = with_licenses(docs).select("doc_id", "licenses")
    assert_rows(labelled_df, [(1, ["all-rights-reserved", "mit"]), (2, []), (3, [])])
    assert with_licenses(no_docs).isEmpty()


@pytest.mark.parametrize(
    "label, ending",
    [
        ("mit", "or the use or other dealings in the software"),
        ("isc", "the use or performance of this software"),
        ("unlicense", "please refer to https unlicense org"),
        *(
            (f"bsd-{clauses}-clause", "the possibility of such damage")
            for clauses in (2, 3, 4)
        ),
    ],
)
def test_short_license_matches_in_full_as_single_span(label, ending):
    template = " ".join(words(dict(TEMPLATES)[label]))
    assert template.endswith(ending)
    # Substitute a fictional copyright holder.
    text = template.replace("the copyright holder ", "acme widgets ltd ")
    (span,) = spans(f"{prose(1, 40)} {text} {prose(2, 40)}")
    assert (span.label, span.first_word, span.last_word) == (
        label,
        40,
        39 + len(words(text)),
    )


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        (
            "Licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
            ["cc-by-nd"],
        ),
        ("Licensed under CC BY-NC-SA 4.0", ["cc-by-nc-sa"]),
        (
            "Licensed under a Creative Commons Attribution-Unheard 4.0 International License.",
            [],
        ),
        ("Licensed under the GNU Lesser General Public License.", ["lgpl"]),
        ("He was released under the MIT amnesty.", []),
    ],
)
def test_distinguishes_notices_that_differ_by_one_word(text, labels):
    assert [span.label for span in spans(text)] == labels
    assert all(span.score < 0.2 for span in spans(text))


@pytest.mark.parametrize(
    ("label", "text"), LONG_LICENSES, ids=[label for label, _ in LONG_LICENSES]
)
def test_long_license_with_scattered_edits_matches_as_single_span(label, text):
    edited = [
        "acme" if pos % 97 == 50 else word for pos, word in enumerate(words(text))
    ]
    (span,) = spans(" ".join(edited))
    assert span.label == label and 0.95 < span.score == span.similarity < span.coverage


@settings(deadline=None, max_examples=500)
@given(st.lists(st.tuples(st.integers(0, 24), st.integers(1, 8)), max_size=7))
def test_best_chain_coverage_matches_brute_force_search(slices):
    """Use tokens 0-19 as the template and build the text from slices of those plus five non-template tokens."""
    text = [
        word
        for start, length in slices
        for word in range(start, min(start + length, 25))
    ]
    gap = 4
    diagonals = itertools.groupby(enumerate(text), lambda pair: pair[1] - pair[0])
    segments = [
        [(pos, word) for pos, word in pairs if word < 20] for _, pairs in diagonals
    ]
    matches = [pairs for pairs in segments if len(pairs) >= 3]

    def count_aligned_words(subset: tuple) -> int:
        alignment = list(subset[0])
        for match in subset[1:]:
            extension = [(pos, word) for pos, word in match if word > alignment[-1][1]]
            if (
                not extension
                or max(curr - prev for curr, prev in zip(extension[0], alignment[-1]))
                > gap + 1
            ):
                return 0
            alignment += extension
        return len(alignment)

    subsets = (
        subset
        for count in range(len(matches))
        for subset in itertools.combinations(matches, count + 1)
    )
    scanner = LicenseScanner(
        [("made-up", " ".join(map(str, range(20))))], [], max_gap=gap, min_similarity=0
    )
    scanner._spans = lambda seeds: scanner._chains(0, scanner._matches(seeds)[0])
    chains = scanner.scan(pa.array([" ".join(map(str, text))]))[2][0]
    assert round(20 * max((span.coverage for span in chains), default=0)) == max(
        map(count_aligned_words, subsets), default=0
    )
