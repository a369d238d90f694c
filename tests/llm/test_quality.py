import math
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest

from moodwire.llm.arrays import text_hashes, window_hashes
from moodwire.llm.quality import CHARACTER_GRAMS, train_quality_model, with_quality
from tests.compare import assert_rows
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    feature_buckets,
    junk,
    prose,
    split_into_words,
)

LABEL_SCHEMA = "doc_id bigint, quality int"
STATISTICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_statistics(text: str | None) -> tuple:
    words = split_into_words(text)
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + k
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def corpus(ids: range) -> list[tuple]:
    return [
        (doc_id, (prose if doc_id % 4 else junk)(doc_id, 30 + doc_id % 50))
        for doc_id in ids
    ]


@pytest.fixture(scope="module")
def model(frame):
    edge_case_labels = [(None, 1), (1, None), (2, 7), (4, 1), (4, 0), (9999, 0)]
    labels_df = frame(
        LABEL_SCHEMA,
        [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)] + edge_case_labels,
    )
    return train_quality_model(
        frame(DOCUMENT_SCHEMA, corpus(range(400)) + [(3, None)]),
        labels_df,
        max_rows=200,
    )


def test_statistics_match_reference_on_edge_cases(odd_docs, model):
    scored_df = with_quality(odd_docs, model)
    assert_rows(
        scored_df.select("doc_id", *STATISTICS),
        [(key, *reference_statistics(text)) for key, text in EDGE_CASE_ROWS],
    )
    assert scored_df.filter("base_failed AND kept").isEmpty()
    assert scored_df.columns.count("n_words") == 1 and "with.dot" in scored_df.columns


def test_classifies_unseen_texts_with_confident_unsaturated_probabilities(frame, model):
    for row in with_quality(
        frame(DOCUMENT_SCHEMA, corpus(range(1000, 1100))), model
    ).collect():
        assert row.kept == (row.doc_id % 4 > 0)
        assert (
            0.8
            < (row.quality_probability if row.kept else 1 - row.quality_probability)
            < 1
        )


def test_falls_back_to_rules_when_label_class_is_missing(frame, no_docs):
    docs = frame(DOCUMENT_SCHEMA, corpus(range(8)))
    empty_model = train_quality_model(docs, frame(LABEL_SCHEMA, [(1, 1), (2, 1)]))
    assert {
        (row.kept, row.quality_probability)
        for row in with_quality(docs, empty_model).collect()
    } == {(True, 0.5)}
    assert with_quality(
        no_docs, train_quality_model(no_docs, frame(LABEL_SCHEMA, []))
    ).isEmpty()


def test_probabilities_match_logistic_regression_reference(frame, model):
    for row in with_quality(
        frame(DOCUMENT_SCHEMA, corpus(range(8)) + EDGE_CASE_ROWS[:8]), model
    ).collect():
        words = split_into_words(row.text)
        buckets = [
            bucket
            for word in words
            for bucket in feature_buckets(word, CHARACTER_GRAMS)
        ]
        buckets += [
            window_hashes(text_hashes(pa.array(pair)), 2)[0] % len(model.weights)
            for pair in pairwise(words)
        ]
        margin = (
            sum(float(model.weights[bucket]) for bucket in buckets) / max(len(words), 1)
            + model.bias
        )
        assert row.quality_probability == pytest.approx(1 / (1 + math.exp(-margin)))


def test_trains_on_very_long_texts(frame):
    docs = frame(DOCUMENT_SCHEMA, [(0, junk(0, 40_000)), (1, prose(1, 40_000))])
    trained_model = train_quality_model(docs, frame(LABEL_SCHEMA, [(0, 0), (1, 1)]))
    assert_rows(
        with_quality(frame(DOCUMENT_SCHEMA, corpus(range(4, 6))), trained_model).select(
            "doc_id", "kept"
        ),
        [(4, 0), (5, 1)],
    )
