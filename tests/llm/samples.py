"""Small synthetic corpora for the tests."""

import random
import re
from collections.abc import Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from moodwire.llm.arrays import text_hashes
from moodwire.llm.training import FEATURE_BUCKETS
from tests.compare import assert_rows, collect_sorted_rows

DOCUMENT_SCHEMA = "doc_id bigint, text string"
SYLLABLES = {
    "en": "th er on an re he in ed nd ha ing tion",
    "de": "sch ung ein ich keit ver ge üb ach tz ä pf",
    "ru": "ст но то на ен ов ни ра во ко ый же",
}

# Null, blank and very long texts, unusual whitespace, a duplicate row, a duplicate ID and a null ID.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\v\f"),
    (4, "One"),
    (5, "a\xa0b\x1cc\x00d İ É 漢字 🙂 ▁ 12 #*$"),
    (6, "same line\n\n \nsame line\nsame line\r\n \nsame line"),
    (7, "one two three four five six seven eight nine " * 3),
    (7, "one two three four five six seven eight nine " * 3),
    (8, "first version of a text"),
    (8, "a second and quite different version"),
    (None, "a text without an id"),
    (-9, " ".join(f"w{i % 7001}" for i in range(20_000))),
    (10, "x" * 5000),
    (11, "12345 67890"),
]


def prose(seed: int, words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def junk(seed: int, words: int) -> str:
    return " ".join(
        word + "*#$%"[i % 4] * 3 for i, word in enumerate(prose(seed, words).split())
    )


def split_into_words(text: str | None, lower: bool = False) -> list[str]:
    normalized = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", normalized)


def assert_matches_sql(actual: DataFrame, sql: str, **tables) -> None:
    """Assert that `actual` matches the result of running `sql` in DuckDB over the named Arrow tables."""
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        expected = connection.sql(sql).to_arrow_table()
    assert actual.columns == expected.column_names
    assert_rows(actual, collect_sorted_rows(expected))


def feature_buckets(word: str, ngram_sizes: Sequence[int]) -> list[int]:
    """Compute the classifiers' hash buckets for a word and its character n-grams, one character at a time."""
    padded = f" {word} "
    hashes = [int(text_hashes(pa.array([word]))[0])]
    ngrams = [
        padded[start : start + size]
        for size in ngram_sizes
        for start in range(len(padded) - size + 1)
    ]
    for ngram in (ngram for ngram in ngrams if ngram != " "):
        value = 1
        for character in ngram:
            value = (value + ord(character)) * 0x9E3779B1 % 2**32
            value ^= value >> 15
        hashes.append(value)
    return [value % FEATURE_BUCKETS for value in hashes]
