import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from moodwire.llm import periodic
from moodwire.llm.arrays import lengths_to_offsets
from moodwire.llm.queries import periodic_run_report
from tests.compare import assert_rows
from tests.llm.samples import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, prose, split_into_words


def reference_runs(words: list, min_length: int = 12) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for each run, found by brute-force comparison at every lag."""
    symbols = np.unique(words, return_inverse=True)[1]
    periods = {}
    for lag in range(1, len(words) // 2 + 1):
        edges = np.flatnonzero(
            np.diff(symbols[:-lag] == symbols[lag:], prepend=False, append=False)
        )
        for start, length in zip(
            edges[::2].tolist(), (edges[1::2] - edges[::2] + lag).tolist()
        ):
            if length >= max(min_length, 2 * lag):
                periods.setdefault((start, length), lag)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_report(doc_id: int | None, words: list[str]) -> tuple:
    runs = reference_runs(words)
    dropped_words = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    longest = max(runs, key=lambda run: run[1], default=None)
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    collapsed = " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_words
    )
    return (
        doc_id,
        len(runs),
        *((*longest, 1000 * longest[1] // longest[2]) if runs else [None] * 4),
        *(
            hashlib.sha256(text.encode()).hexdigest()
            for text in (serialized_runs, collapsed)
        ),
    )


def assert_finds_all_runs(sequences: list[list[int]], min_length: int = 12) -> None:
    packed = np.array(list(itertools.chain(*sequences)), np.int64), lengths_to_offsets(
        np.array(list(map(len, sequences)))
    )
    actual = list(
        zip(*(column.tolist() for column in periodic.find_runs(*packed, min_length)))
    )
    assert actual == [
        (seq_id, *run)
        for seq_id, seq in enumerate(sequences)
        for run in reference_runs(seq, min_length)
    ]


def nested_repeats(rng: random.Random, depth: int) -> list[int]:
    """Generate nested repeats over a small alphabet, sliced at random offsets."""
    if not depth:
        return rng.choices(range(3), k=rng.randint(1, 3))
    unit = [
        symbol
        for _ in range(rng.randint(1, 2))
        for symbol in nested_repeats(rng, rng.randrange(depth))
    ]
    return (unit * 12)[rng.randrange(len(unit)) :][
        : rng.randint(len(unit), 9 * len(unit))
    ][:400]


@pytest.mark.parametrize("min_length", [2, 12, 40])
def test_nested_and_overlapping_runs_match_reference(min_length):
    rng = random.Random(min_length)
    assert_finds_all_runs(
        [nested_repeats(rng, 4) + nested_repeats(rng, 3) for _ in range(250)]
        + [[], [0]],
        min_length,
    )


def test_run_requires_two_full_periods():
    squares = [
        [900, *range(period), *range(period - missing), 901]
        for period in range(1, 140)
        for missing in (0, 1)
    ]
    assert_finds_all_runs(squares + [seq[1:-1] for seq in squares])


def test_finds_runs_in_adversarial_sequences():
    fibonacci, previous = [0, 1], [0]
    while len(fibonacci) < 1500:
        fibonacci, previous = fibonacci + previous, fibonacci
    thue_morse = [i.bit_count() % 2 for i in range(2100)]
    # Both halves of these squares are periodic themselves, so all their minimizers tie.
    squares = [
        ([*range(period)] * 70 + [*range(extra)]) * 2
        for period in (2, 3, 9)
        for extra in range(1, period)
    ]
    assert_finds_all_runs(
        [fibonacci, thue_morse, [0] * 300 + [1] + [0] * 300 + [1] + [0] * 200, *squares]
    )


def test_seed_pair_count_is_linear_for_single_repeated_word(monkeypatch):
    pair_counts = []
    original_minimizer_pairs = periodic._minimizer_pairs

    def spy_minimizer_pairs(hashes, scale):
        pairs = original_minimizer_pairs(hashes, scale)
        pair_counts.append(len(pairs[0]))
        return pairs

    monkeypatch.setattr(periodic, "_minimizer_pairs", spy_minimizer_pairs)
    symbols = np.array([0] * 100_000 + [1] + [0] * 100_000)
    _, starts, lengths, periods = periodic.find_runs(
        symbols, np.array([0, len(symbols)]), 12
    )
    assert (starts.tolist(), lengths.tolist(), periods.tolist()) == (
        [0, 100_001],
        [100_000] * 2,
        [1, 1],
    )
    assert 0 < sum(pair_counts) < 3 * len(symbols)


def test_collapses_run_to_first_period(frame):
    sentence = prose(1, 30)
    docs = frame(
        DOCUMENT_SCHEMA,
        [(1, f"Start\n{sentence}\t{sentence}  {sentence} end"), (2, "No " * 11 + "no")],
    )
    repeated, short = periodic.with_periodic_runs(docs).orderBy("doc_id").collect()
    assert (list(map(tuple, repeated.runs)), repeated.collapsed) == (
        [(1, 90, 30)],
        f"Start {sentence} end",
    )
    assert (short.runs, short.collapsed) == ([], short.text)


def test_report_handles_edge_cases_and_ties(frame, odd_docs, no_docs):
    assert_rows(
        periodic_run_report(odd_docs),
        [reference_report(key, split_into_words(text)) for key, text in EDGE_CASE_ROWS],
    )
    tied = periodic_run_report(
        frame(DOCUMENT_SCHEMA, [(1, "a b " * 6 + "c " * 12)])
    ).first()
    assert (tied.n_runs, tied.start, tied.period, tied.exponent_milli) == (
        2,
        0,
        2,
        6000,
    )
    assert periodic_run_report(no_docs).isEmpty()


def test_preserves_extra_columns_and_overwrites_conflicting_columns(odd_docs):
    docs = odd_docs.withColumnsRenamed({"leaks": "runs", "spans": "collapsed"})
    result_df = periodic.with_periodic_runs(docs)
    assert result_df.columns == docs.columns
    assert_rows(
        result_df.filter("doc_id = 1").select("text", "runs", "collapsed", "score"),
        [(None, [], "", "extra")],
    )


def reference_cuts(text: str | None) -> tuple[list[dict], str | None]:
    words = list(re.finditer(r"[^ \t-\r]+", text or ""))
    runs = reference_runs([word[0] for word in words])
    dropped_words = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    dropped_chars = {
        i
        for pos in dropped_words
        for i in range(words[pos - 1].end(), words[pos].end())
    }
    starts, ends = (
        sorted(i for i in dropped_chars if i + step not in dropped_chars)
        for step in (-1, 1)
    )
    cuts = [{"start": start, "stop": end + 1} for start, end in zip(starts, ends)]
    return cuts, text and "".join(
        character for i, character in enumerate(text) if i not in dropped_chars
    )


def test_repeat_removal_preserves_surrounding_whitespace(frame):
    text = "Größe:\n\t" + "ha ho " * 8 + "\n\n  end\n"
    trimmed_df = periodic.with_loops_cut(frame(DOCUMENT_SCHEMA, [(1, text)]))
    assert_rows(
        trimmed_df.select("cuts", "trimmed"),
        [([{"start": 13, "stop": 55}], "Größe:\n\tha ho \n\n  end\n")],
    )


def test_repeat_removal_matches_reference_on_nested_unicode_runs(frame):
    rng = random.Random(0)
    vocabulary = ["a", "größe", "語🙂"]
    separators = [" ", "\n", "\t ", "\r\n\n"]
    texts = [
        "".join(
            rng.choice(separators) + vocabulary[symbol]
            for symbol in nested_repeats(rng, 4)
        )
        for _ in range(120)
    ]
    rows = list(enumerate([None, "", " \n", *texts, *(text.strip() for text in texts)]))
    trimmed_df = periodic.with_loops_cut(frame(DOCUMENT_SCHEMA, rows))
    assert_rows(
        trimmed_df.select("doc_id", "cuts", "trimmed"),
        [(key, *reference_cuts(text)) for key, text in rows],
    )


def test_repeat_removal_handles_edge_cases(odd_docs, no_docs):
    docs = odd_docs.withColumnsRenamed({"leaks": "cuts", "spans": "trimmed"})
    trimmed_df = periodic.with_loops_cut(docs)
    assert trimmed_df.columns == docs.columns
    assert_rows(
        trimmed_df.select("doc_id", "cuts", "trimmed"),
        [(key, *reference_cuts(text)) for key, text in EDGE_CASE_ROWS],
    )
    assert_rows(
        periodic.with_loops_cut(docs.filter("text IS NULL"))
        .select("cuts", "trimmed")
        .distinct(),
        [([], None)],
    )
    assert periodic.with_loops_cut(no_docs).isEmpty()
