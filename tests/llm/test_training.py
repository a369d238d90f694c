import pytest

from moodwire.llm.training import collect_examples, count_features
from moodwire.llm.words import tokenize
from tests.llm.samples import prose

SAMPLE_SCHEMA = "text string, label int, draw double"


@pytest.fixture
def examples(frame):
    def collect(rows: list[tuple], *limits: int) -> list:
        sample_df = frame(SAMPLE_SCHEMA, rows).repartition(3)
        return collect_examples(
            sample_df, lambda texts: count_features(tokenize(texts), [3]), *limits
        )

    return collect


def test_samples_lowest_draws_without_deduplicating(examples):
    rows = [
        (None, 0, 0.0),
        (" ", 1, 0.0),
        ("first", 2, 0.1),
        *[("a copy", 3, 0.2)] * 500,
        ("last", 4, 0.3),
    ]
    assert [example.label for example in examples(rows, 4)] == [2, 3, 3, 3]
    assert examples([], 4) == []


def test_respects_byte_limit_without_truncating_long_texts(examples):
    rows = [(prose(label, 20_000), label, label / 10) for label in range(8)]
    all_examples = examples(rows, 100)
    assert [example.n_words for example in all_examples] == [
        len(text.split()) for text, *_ in rows
    ]
    first_three_bytes = sum(
        example.buckets.nbytes + example.values.nbytes for example in all_examples[:3]
    )
    assert [
        example.label for example in examples(rows, 100, first_three_bytes + 1)
    ] == [0, 1, 2]
