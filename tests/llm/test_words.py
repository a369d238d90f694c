import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from moodwire.llm import training
from moodwire.llm.arrays import batches_by_size
from moodwire.llm.words import tokenize
from tests.llm.samples import split_into_words

texts = st.lists(st.none() | st.text("aB é\n\t漢\x00", max_size=12), max_size=6)


@settings(deadline=None)
@given(texts, st.booleans())
def test_tokenize_matches_reference_regex(batch, lower):
    words = tokenize(pa.array(["skipped", *batch], pa.string())[1:], lower=lower)
    decoded_words = [
        word.decode() for word in words.vocabulary.take(words.ids).to_pylist()
    ]
    actual = [
        decoded_words[start:stop]
        for start, stop in zip(words.offsets, words.offsets[1:])
    ]
    assert actual == [split_into_words(text, lower) for text in batch]


@settings(deadline=None)
@given(texts)
def test_features_are_independent_of_batching(batch):
    def extract_features(text_batch: list) -> list:
        buckets, counts, _ = training.count_features(
            tokenize(pa.array(text_batch, pa.string())), (1, 3)
        )
        return list(zip(buckets.to_pylist(), counts.to_pylist()))

    assert extract_features(batch) == [extract_features([text])[0] for text in batch]
    for text, (_, counts) in zip(batch, extract_features(batch)):
        assert np.frombuffer(counts, np.float32).sum() == sum(
            1 + 2 * len(word) for word in split_into_words(text)
        )


def test_batches_respect_size_limit_without_splitting_rows():
    bounds = [
        (batch.start, batch.stop)
        for batch in batches_by_size(np.array([4, 4, 30, 1, 9, 1]), 10)
    ]
    assert bounds == [(0, 2), (2, 3), (3, 5), (5, 6)]


def test_logistic_regression_recovers_known_weights():
    points = np.random.default_rng(0).normal(size=(300, 2))
    targets = training.sigmoid(points @ [2.0, -1.0] + 0.5)
    weights, bias = training.fit_logistic(
        [(np.arange(2), point) for point in points], targets, 2, 0.0, 60
    )
    assert np.allclose([*weights, bias], [2.0, -1.0, 0.5], atol=0.01)
