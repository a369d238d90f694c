import itertools
import math
from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pytest

from moodwire.llm.arrays import lengths_to_offsets
from moodwire.llm.likelihood import (
    SUFFIX_CLASSES,
    HEAD_WORDS,
    score_documents,
    tokenize_texts,
    train_markov_model,
)
from moodwire.llm.markov import HiddenMarkovModel, reestimate
from tests.compare import assert_rows
from tests.llm.samples import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, prose, split_into_words

SEQUENCES = [[0, 1, 3, 3, 2], [2], [], [1, 1, 0], [3, 0, 2, 1, 1]]
PACKED = np.array(sum(SEQUENCES, [])), lengths_to_offsets(
    np.array([len(seq) for seq in SEQUENCES])
)
TRAINING = [
    (key, prose(key, 150, "en" if key % 2 else "de")) for key in range(100, 220)
] + EDGE_CASE_ROWS[:10]


@pytest.fixture(scope="module")
def chain() -> HiddenMarkovModel:
    dirichlet = np.random.default_rng(1).dirichlet
    return HiddenMarkovModel(
        dirichlet(np.ones(3)), dirichlet(np.ones(3), 3), dirichlet(np.ones(4), 3)
    )


@pytest.fixture(scope="module", params=[30, HEAD_WORDS])
def model(frame, request):
    """Train a model per head vocabulary size. With the small head, most words get their emissions via the join."""
    return train_markov_model(
        frame(DOCUMENT_SCHEMA, TRAINING),
        states=4,
        iterations=3,
        head_words=request.param,
    )


def word_emissions(model) -> Callable[[int], np.ndarray]:
    """Return a function that maps a word key to its emission probability in each state."""
    head = dict(zip(model.head, model.chain.emissions.T[SUFFIX_CLASSES:]))
    tail = {key: (count, emissions) for key, count, emissions in model.tail.collect()}

    def get_emissions(key: int) -> np.ndarray:
        count, tail_emissions = tail.get(key, (0, None))
        backoff = (
            model.chain.emissions[:, key & 255] * (count + 1) / model.masses[key & 255]
        )
        return (
            head[key]
            if key in head
            else backoff if tail_emissions is None else np.array(tail_emissions)
        )

    return get_emissions


def path_probabilities(
    chain: HiddenMarkovModel, sequence: list[int]
) -> dict[tuple, float]:
    return {
        path: chain.start[path[0]]
        * math.prod(chain.transitions[a, b] for a, b in zip(path, path[1:]))
        * math.prod(
            chain.emissions[state, symbol] for state, symbol in zip(path, sequence)
        )
        for path in itertools.product(range(3), repeat=len(sequence))
    }


def test_likelihoods_and_expected_counts_match_sum_over_all_paths(chain):
    scores, counts = [], np.zeros(chain.count_shape)
    for sequence in SEQUENCES:
        weights = path_probabilities(chain, sequence) if sequence else {}
        total = sum(weights.values()) or 1
        scores.append(math.log10(total))
        for path, weight in weights.items():
            np.add.at(counts, (sequence, list(path)), weight / total)
            np.add.at(
                counts, (4 + np.array(path)[1:], np.array(path)[:-1]), weight / total
            )
            counts[-1, path[0]] += weight / total
    assert np.allclose(chain.log10_likelihoods(*PACKED), scores)
    assert np.allclose(chain.expected_counts(*PACKED), counts, atol=1e-5)


def test_each_em_iteration_increases_likelihood(chain):
    data = (np.tile([0, 1, 2, 3, 3], 400), np.arange(0, 2001, 100))
    scores = []
    for _ in range(8):
        scores.append(chain.log10_likelihoods(*data).sum())
        chain = reestimate(chain.expected_counts(*data), np.full(4, 0.25), 0.01)
    assert scores == sorted(scores) and scores[-1] > scores[0] + 10


def test_base_scores_match_unigram_reference(odd_docs, model):
    counts = Counter(
        token
        for _, text in TRAINING
        for token in [*split_into_words(text, lower=True), ""]
    )
    expected = []
    for key, text in EDGE_CASE_ROWS:
        tokens = [*split_into_words(text, lower=True), ""]
        base_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        expected.append(
            (
                key,
                len(tokens),
                sum(token in counts for token in tokens),
                counts.total(),
                base_score,
            )
        )
    scores_df = score_documents(odd_docs, model)
    assert_rows(
        scores_df.select("doc_id", "n_tokens", "n_known", "train_tokens", "base_score"),
        expected,
    )
    assert scores_df.filter("isnan(score) OR score >= 0 OR score < -1e6").isEmpty()


def test_scores_match_forward_algorithm_reference(frame, model):
    rows = EDGE_CASE_ROWS + TRAINING[:5] + [(1, prose(1, 300))]
    get_emissions = word_emissions(model)
    expected = []
    for key, text in rows:
        words, word_keys = tokenize_texts(pa.array([text], pa.string()))
        state_probs, score = model.chain.start, 0.0
        for word_key in word_keys[words.ids].tolist():
            state_probs = state_probs * get_emissions(word_key)
            score += math.log10(state_probs.sum())
            state_probs = state_probs / state_probs.sum() @ model.chain.transitions
        expected.append((key, score))
    assert_rows(
        score_documents(frame(DOCUMENT_SCHEMA, rows), model).select("doc_id", "score"),
        expected,
    )


def test_emission_probabilities_sum_to_one_per_state(model):
    seen_keys = tokenize_texts(pa.array([text for _, text in TRAINING]))[1].tolist()
    unseen_key_per_suffix = range(256, 256 + SUFFIX_CLASSES)
    assert np.allclose(
        sum(map(word_emissions(model), [*seen_keys, *unseen_key_per_suffix])), 1
    )


def test_markov_model_outperforms_unigram_baseline_on_unseen_text(frame, model):
    docs = frame(
        DOCUMENT_SCHEMA,
        [(key, prose(key, 100, "en" if key % 2 else "de")) for key in range(10)],
    )
    assert all(
        row.score > row.base_score + 15
        for row in score_documents(docs, model).collect()
    )


def test_scores_documents_with_empty_training_set(frame, no_docs):
    empty_model = train_markov_model(no_docs, iterations=1)
    row = score_documents(frame(DOCUMENT_SCHEMA, [(1, "a b")]), empty_model).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (
        3,
        0,
        0,
        0,
    ) and row.score < 0
    assert score_documents(no_docs, empty_model).isEmpty()


@pytest.mark.parametrize("segment_symbols", [1, 2, 7, 64])
def test_segment_size_does_not_affect_likelihoods_or_counts(segment_symbols):
    rng = np.random.default_rng(1)
    sticky_transitions = 0.98 * np.eye(3) + 0.02 * rng.dirichlet(np.ones(3), 3)
    chain = HiddenMarkovModel(
        rng.dirichlet(np.ones(3)), sticky_transitions, rng.dirichlet(np.ones(5), 3)
    )
    offsets = np.cumsum([0, 0, 1, 7, 0, 14, 15, 900, 2, 0])
    symbols = rng.integers(0, 5, offsets[-1]).astype(np.uint16)
    scores = chain.log10_likelihoods(symbols, offsets, segment_symbols)
    np.testing.assert_allclose(
        scores, chain.log10_likelihoods(symbols, offsets, 900), rtol=1e-12
    )
    counts = chain.expected_counts(symbols, offsets, segment_symbols)
    np.testing.assert_allclose(
        counts, chain.expected_counts(symbols, offsets, 900), rtol=1e-4
    )


def test_every_word_meeting_min_count_has_its_own_emissions(frame):
    """Use more qualifying words than fit in the head vocabulary or a 16-bit index."""
    texts = [
        " ".join(f"w{i}" for i in range(start, start + 500))
        for start in range(0, 70_000, 500)
    ]
    docs = frame(DOCUMENT_SCHEMA, list(enumerate(texts * 8 + ["seldom"])))
    large_vocab_model = train_markov_model(docs, states=2, iterations=1, head_words=400)
    assert (
        len(large_vocab_model.head)
        + large_vocab_model.tail.filter("emissions IS NOT NULL").count()
        == 70_001
    )
    assert large_vocab_model.chain.emissions.shape[1] <= SUFFIX_CLASSES + 400
    row = score_documents(
        frame(DOCUMENT_SCHEMA, [(1, texts[-1])]), large_vocab_model
    ).first()
    assert row.n_known == 501 and row.score == pytest.approx(row.base_score, rel=0.1)
