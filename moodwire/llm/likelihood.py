"""Likelihood scoring of texts with a hidden Markov model (HMM) trained on the full corpus.

Texts are tokenized into words, with ASCII letters lowercased, followed by an end-of-sequence (EOS)
token. Hidden states emit symbols. Each word seen at least eight times in training has its own symbol.
Rarer words share one symbol per suffix class and split its probability in proportion to their exact
corpus counts plus one. This makes the model a proper distribution over an unbounded vocabulary.

Counts and emissions are kept in a DataFrame. Only the head, a bounded set of the most frequent words,
is sent to the tasks. The remaining tail words contain no hot keys and are looked up with a join. During
Baum-Welch, tail words are tied to their suffix class. The final pass unties them and aggregates the
expected counts per word. Words are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.llm.arrays import (
    bytes_and_offsets,
    list_array,
    mix64,
    lengths_to_offsets,
    run_sums,
    sum_by_key,
)
from moodwire.llm.markov import HiddenMarkovModel, reestimate
from moodwire.llm.tasks import iter_slices, sum_matrices
from moodwire.llm.words import Words, tokenize
from moodwire.sources.storage import StepMaterializer, materialize

# A word's key is its hash with the low bits replaced by its suffix class, derived from its last two bytes.
SUFFIX_CLASSES = 251
_SUFFIX_BITS = 8
# Sentinel suffix class that no word maps to. It marks keys that identify rows of the tied count matrix.
_NO_WORD = (1 << _SUFFIX_BITS) - 1
# Symbol IDs for suffix classes and head words must fit in 16 bits.
HEAD_WORDS = (1 << 16) - SUFFIX_CLASSES
MIN_SYMBOL_COUNT = 8

# Texts are encoded in chunks, and each tail word is looked up only once per chunk.
_CHUNK_BYTES = 8 << 20
# Slice size that keeps the intermediate arrays in the CPU cache.
_CACHED_BYTES = 1 << 19
# Larger batches amortize the per-step overhead of the longest sequence over more texts.
_PASS_BYTES = 16 << 20
_CHUNK_SCHEMA = "symbols binary, offsets binary, places binary, keys array<bigint>"
# Number of partial counts a task buffers before flushing.
_PENDING_COUNTS = 1 << 21
_SEED_TOKENS = 1000


@dataclass(frozen=True)
class MarkovLanguageModel:
    """A trained HMM language model. The symbols of ``chain`` are the suffix classes followed by the ``head`` keys.

    ``masses`` holds the add-one smoothed count of each symbol. ``tail`` contains all remaining words, with
    their ``key``, ``count`` and, for words that have their own symbol, per-state ``emissions``.
    """

    tokens: int
    distinct: int
    head: pd.Index
    masses: np.ndarray
    chain: HiddenMarkovModel
    tail: DataFrame


def train_markov_model(
    docs_df: DataFrame,
    states: int = 8,
    iterations: int = 5,
    head_words: int = HEAD_WORDS,
    smoothing: float = 1000.0,
) -> MarkovLanguageModel:
    """Count all tokens in the ``text`` column and train an HMM on them with Baum-Welch.

    Data collected to the driver or sent to tasks is bounded by ``head_words`` times ``states``.
    Null texts are treated as empty, and duplicate rows are counted each time. An empty DataFrame
    yields a model that is uniform over the suffix classes.
    """
    if not 0 <= head_words <= HEAD_WORDS or iterations < 1:
        raise ValueError(
            f"training needs an iteration, and a head of at most {HEAD_WORDS} words"
        )
    texts_df = docs_df.select(F.col("text").cast("binary"))
    materializer = StepMaterializer()
    partial_counts_df = texts_df.mapInArrow(_count_tokens, "key bigint, count bigint")
    counts_df = materialize(
        partial_counts_df.groupBy("key").agg(F.sum("count").alias("count"))
    )
    n_tokens, vocab_size, head, masses, tail_counts_df = _summarize_vocabulary(
        counts_df, head_words
    )
    chunks_df = materializer.store(_encode_chunks(texts_df, head))
    total_mass = float(masses.sum())
    hmm = _initialize_chain(chunks_df, masses / total_mass, states)
    for _ in range(iterations - 1):
        hmm = reestimate(_tied_counts(chunks_df, hmm), masses / total_mass, smoothing)

    expected_counts_df = materializer.store(
        _untied_counts(
            chunks_df, hmm, tail_counts_df.where(F.col("count") >= MIN_SYMBOL_COUNT)
        )
    )
    tied_counts, untied_counts = _shared_counts(expected_counts_df, hmm)
    # Subtract the untied words from their suffix classes and pool them into one extra symbol for the M-step.
    weights = np.column_stack([tied_counts[: len(masses)], masses])
    weights[:SUFFIX_CLASSES] = np.maximum(weights[:SUFFIX_CLASSES] - untied_counts, 0)
    weights = np.vstack([weights, untied_counts.sum(axis=0)])
    hmm = reestimate(
        np.vstack([weights[:, :-1], tied_counts[len(masses) :]]),
        weights[:, -1] / total_mass,
        smoothing,
    )
    prior = (F.col("count") + 1) * (smoothing / total_mass)
    totals = weights[:, :-1].sum(axis=0) + smoothing
    emissions = F.array(
        *(
            (F.col(name) + prior) / total
            for name, total in zip(_state_names(hmm), totals.tolist())
        )
    )
    emissions_df = expected_counts_df.select(
        "key", emissions.cast("array<float>").alias("emissions")
    )
    hmm = replace(hmm, emissions=np.ascontiguousarray(hmm.emissions[:, :-1]))
    tail_df = materializer.store(tail_counts_df.join(emissions_df, "key", "left"))
    return MarkovLanguageModel(
        n_tokens, vocab_size, head, weights[:-1, -1], hmm, tail_df
    )


def score_documents(docs_df: DataFrame, model: MarkovLanguageModel) -> DataFrame:
    """Score the full ``text`` of each row, returning ``doc_id`` and the following columns.

    - ``n_tokens``: token count, including EOS.
    - ``n_known``: number of those tokens seen in training.
    - ``train_tokens``: total token count of the training corpus.
    - ``base_score``: log10 probability under an add-one smoothed unigram model.
    - ``score``: exact log10 probability under the HMM.
    - ``perplexity``: per-token perplexity under the HMM.

    Null or blank texts are scored as a single EOS token. Every input row produces a result, even if
    its ID is duplicated or null. Other input columns are ignored.
    """
    hmm = model.chain
    log_masses = np.log10(model.masses)

    def score_chunk(chunk: pa.Table, tail_words: pa.Table) -> pa.Table:
        row = chunk.to_struct_array()[0]
        (symbols, offsets), key_indices = _unpack_sequences(row), _unpack_array(
            row["places"], np.int32
        )
        tail_positions = np.flatnonzero(symbols < SUFFIX_CLASSES)
        n_keys = key_indices.max(initial=-1) + 1
        counts = np.zeros(n_keys)
        untied_symbols = np.zeros(n_keys, np.int32)
        counts[tail_words["place"].to_numpy()] = tail_words["count"].to_numpy()
        untied_words = tail_words.filter(tail_words["emissions"].is_valid())
        untied_symbols[untied_words["place"].to_numpy()] = len(log_masses) + np.arange(
            len(untied_words)
        )
        emissions = (
            pc.list_flatten(untied_words["emissions"])
            .to_numpy()
            .reshape(-1, len(hmm.start))
        )

        log_counts = log_masses[symbols]
        in_vocab = np.ones(len(symbols), bool)
        class_log_probs = np.zeros(len(symbols))
        log_counts[tail_positions], in_vocab[tail_positions] = (
            np.log10(counts + 1)[key_indices],
            counts[key_indices] > 0,
        )
        tied_positions = tail_positions[untied_symbols[key_indices] == 0]
        class_log_probs[tied_positions] = (
            log_counts[tied_positions] - log_masses[symbols[tied_positions]]
        )
        symbols[tail_positions] = np.maximum(
            symbols[tail_positions], untied_symbols[key_indices]
        )
        log_likelihoods = _append_emissions(hmm, emissions.T).log10_likelihoods(
            symbols, offsets
        )
        doc_sums = [
            run_sums(values, offsets)
            for values in (in_vocab, log_counts, class_log_probs)
        ]
        columns = [
            row["doc_id"].values,
            np.diff(offsets),
            *doc_sums[:2],
            log_likelihoods + doc_sums[2],
        ]
        return pa.table(columns, ["doc_id", "n_tokens", "n_known", "logs", "score"])

    encoded_df = _encode_chunks(
        docs_df.select(F.col("text").cast("binary"), "doc_id"), model.head
    )
    chunks_df = materialize(
        encoded_df.withColumn("chunk", F.monotonically_increasing_id())
    )
    lookup_keys_df = chunks_df.select(
        F.col("chunk").alias("asker"), F.posexplode("keys").alias("place", "key")
    )
    tail_words_df = materialize(lookup_keys_df.join(model.tail, "key").drop("key"))
    schema = f"doc_id {dict(docs_df.dtypes)['doc_id']}, n_tokens bigint, n_known bigint, logs double, score double"
    scored_df = (
        chunks_df.drop("keys")
        .groupBy("chunk")
        .cogroup(tail_words_df.groupBy("asker"))
        .applyInArrow(score_chunk, schema)
    )
    log_total = float(np.log10(model.tokens + model.distinct + 1.0))
    return scored_df.select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * log_total).alias("base_score"),
        "score",
        F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def tokenize_texts(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Tokenize each text and append EOS (the empty word). Return the tokens and a key per vocabulary entry."""
    words = tokenize(texts, lower=True)
    tokens = Words(
        np.insert(words.ids, words.offsets[1:], len(words.vocabulary)),
        words.offsets + np.arange(len(words.offsets)),
        pa.concat_arrays([words.vocabulary, pa.array([b""], words.vocabulary.type)]),
    )
    data, offsets = bytes_and_offsets(tokens.vocabulary)
    padded = np.append(data, np.zeros(2, np.uint8))
    lengths = np.diff(offsets)
    last_byte, prev_byte = (
        padded[offsets[1:] - from_end].astype(np.int64) * (lengths >= from_end)
        for from_end in (1, 2)
    )
    return (
        tokens,
        tokens.hashes().view(np.int64) >> _SUFFIX_BITS << _SUFFIX_BITS
        | (prev_byte * 37 + last_byte) % SUFFIX_CLASSES,
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys, counts = [], []

    def flush_counts() -> pa.RecordBatch:
        unique_keys, totals = sum_by_key(np.concatenate(keys), np.concatenate(counts))
        keys.clear()
        counts.clear()
        return pa.record_batch([unique_keys, totals.astype(np.int64)], ["key", "count"])

    for batch in batches:
        for rows in iter_slices(batch[0]):
            words, word_keys = tokenize_texts(batch[0][rows])
            keys.append(word_keys)
            counts.append(np.bincount(words.ids))
            if sum(map(len, keys)) > _PENDING_COUNTS:
                yield flush_counts()
    if keys:
        yield flush_counts()


def _suffix_class() -> Column:
    return F.col("key").bitwiseAND(_NO_WORD)


def _summarize_vocabulary(
    counts_df: DataFrame, head_words: int
) -> tuple[int, int, pd.Index, np.ndarray, DataFrame]:
    """Return the token count, vocabulary size, head keys, symbol masses of the tied model and tail word counts.

    Totals come from a histogram of word counts. Only words in buckets that fit in the head are collected.
    """
    count_bucket = F.floor(4 * F.log2("count"))
    histogram_df = counts_df.groupBy(count_bucket, _suffix_class()).agg(
        F.count("*"), F.sum("count")
    )
    buckets, suffix_classes, n_words, n_tokens = (
        column.to_numpy() for column in histogram_df.toArrow().columns
    )
    n_words_at_or_above = np.cumsum(np.bincount(buckets, n_words, 1)[::-1])[::-1]
    min_head_bucket = max(
        int(np.count_nonzero(n_words_at_or_above > head_words)),
        int(4 * np.log2(MIN_SYMBOL_COUNT)),
    )
    head = counts_df.where(count_bucket >= min_head_bucket).toArrow()
    is_tail = buckets < min_head_bucket
    head = head.sort_by([("count", "descending"), ("key", "ascending")])
    # Each suffix class reserves one pseudocount for words not seen in training.
    masses = (
        np.append(
            np.bincount(
                suffix_classes[is_tail], (n_tokens + n_words)[is_tail], SUFFIX_CLASSES
            ),
            head["count"].to_numpy(),
        )
        + 1.0
    )
    tail_counts_df = counts_df.where(count_bucket < min_head_bucket)
    return (
        int(n_tokens.sum()),
        int(n_words.sum()),
        pd.Index(head["key"].to_numpy()),
        masses,
        tail_counts_df,
    )


def _encode_chunks(texts_df: DataFrame, head: pd.Index) -> DataFrame:
    """Encode the texts in the first column as one row per chunk, passing other columns through as arrays.

    ``symbols`` holds the tied model's symbol IDs, and ``offsets`` marks the text boundaries. ``keys`` lists
    the chunk's distinct tail words, and ``places`` holds the index into ``keys`` of each tail token, in order.
    """
    passthrough_cols = texts_df.dtypes[1:]

    def encode_slice(texts: pa.Array) -> tuple[np.ndarray, ...]:
        words, keys = tokenize_texts(texts)
        ranks = head.get_indexer(keys)
        symbols = np.where(ranks < 0, keys & _NO_WORD, SUFFIX_CLASSES + ranks).astype(
            np.uint16
        )[words.ids]
        return symbols, words.counts, keys[words.ids[symbols < SUFFIX_CLASSES]]

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_slices(batch[0], _CHUNK_BYTES)
        ):
            encoded_slices = (
                encode_slice(chunk[0][rows])
                for rows in iter_slices(chunk[0], _CACHED_BYTES)
            )
            symbols, lengths, tail_keys = map(np.concatenate, zip(*encoded_slices))
            key_indices, keys = pd.factorize(tail_keys)
            binary_cols = {
                "symbols": symbols,
                "offsets": lengths_to_offsets(lengths),
                "places": key_indices.astype(np.int32),
            }
            array_cols = {
                "keys": keys,
                **{name: chunk[name] for name, _ in passthrough_cols},
            }
            yield pa.record_batch(
                {name: [values.tobytes()] for name, values in binary_cols.items()}
                | {
                    name: list_array(values, np.array([0, len(values)]))
                    for name, values in array_cols.items()
                }
            )

    return texts_df.mapInArrow(
        encode_partition,
        ", ".join(
            [
                _CHUNK_SCHEMA,
                *(f"{name} array<{dtype}>" for name, dtype in passthrough_cols),
            ]
        ),
    )


def _unpack_array(packed: pa.BinaryScalar, dtype: type) -> np.ndarray:
    return np.frombuffer(packed.as_py(), dtype)


def _unpack_sequences(chunk: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
    return _unpack_array(chunk["symbols"], np.uint16).astype(np.int32), _unpack_array(
        chunk["offsets"], np.int64
    )


def _append_emissions(
    hmm: HiddenMarkovModel, emissions: np.ndarray
) -> HiddenMarkovModel:
    return replace(
        hmm, emissions=np.ascontiguousarray(np.hstack([hmm.emissions, emissions]))
    )


def _state_names(hmm: HiddenMarkovModel) -> list[str]:
    return [f"state_{state}" for state in range(len(hmm.start))]


def _tied_counts(chunks_df: DataFrame, hmm: HiddenMarkovModel) -> np.ndarray:
    def compute_expected_counts(rows: pa.Array) -> np.ndarray:
        lengths = np.concatenate(
            [
                np.diff(_unpack_array(offsets, np.int64))
                for offsets in rows.field("offsets")
            ]
        )
        return hmm.expected_counts(
            bytes_and_offsets(rows.field("symbols"))[0].view(np.uint16),
            lengths_to_offsets(lengths),
        )

    return sum_matrices(
        chunks_df.select(F.struct("symbols", "offsets")),
        compute_expected_counts,
        hmm.count_shape,
        _PASS_BYTES,
    )


def _untied_counts(
    chunks_df: DataFrame, hmm: HiddenMarkovModel, words_df: DataFrame
) -> DataFrame:
    """Compute expected counts by ``key`` for the given words (with their ``count``) and the tied count matrix rows."""
    state_cols = _state_names(hmm)
    n_symbols = hmm.emissions.shape[1]

    def to_record_batch(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            [keys, *np.ascontiguousarray(counts.T, np.float32)], ["key", *state_cols]
        )

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tied_counts = np.zeros(hmm.count_shape)
        for row in (row for batch in batches for row in batch.to_struct_array()):
            (symbols, offsets), keys = (
                _unpack_sequences(row),
                row["keys"].values.to_numpy(),
            )
            symbols[symbols < SUFFIX_CLASSES] = n_symbols + _unpack_array(
                row["places"], np.int32
            )
            counts = _append_emissions(
                hmm, hmm.emissions[:, keys & _NO_WORD]
            ).expected_counts(symbols, offsets)
            tail_rows = slice(n_symbols, n_symbols + len(keys))
            tied_counts += np.delete(counts, tail_rows, axis=0)
            tied_counts[:SUFFIX_CLASSES] += np.column_stack(
                [
                    np.bincount(keys & _NO_WORD, state_counts, SUFFIX_CLASSES)
                    for state_counts in counts[tail_rows].T
                ]
            )
            yield to_record_batch(keys, counts[tail_rows])
        nonzero_rows = np.flatnonzero(tied_counts.any(axis=1))
        yield to_record_batch(
            nonzero_rows << _SUFFIX_BITS | _NO_WORD, tied_counts[nonzero_rows]
        )

    partial_counts_df = chunks_df.mapInArrow(
        compute_expected_counts,
        ", ".join(["key bigint", *(f"{name} float" for name in state_cols)]),
    )
    filtered_df = partial_counts_df.join(words_df, "key", "left").where(
        F.col("count").isNotNull() | (_suffix_class() == _NO_WORD)
    )
    return filtered_df.groupBy("key", "count").agg(
        *(F.sum(name).alias(name) for name in state_cols)
    )


def _shared_counts(
    expected_counts_df: DataFrame, hmm: HiddenMarkovModel
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the tied count matrix and, per suffix class, the untied words' expected counts followed by their mass."""
    is_word = _suffix_class() != _NO_WORD
    state_cols = _state_names(hmm)
    row_idx = F.when(is_word, _suffix_class()).otherwise(
        SUFFIX_CLASSES + F.shiftright("key", _SUFFIX_BITS)
    )
    sums = (
        expected_counts_df.groupBy(row_idx)
        .agg(*map(F.sum, state_cols), F.sum(F.coalesce(F.col("count") + 1, F.lit(0))))
        .toArrow()
    )
    matrix = np.zeros((SUFFIX_CLASSES + hmm.count_shape[0], len(state_cols) + 1))
    matrix[sums[0].to_numpy()] = np.column_stack(
        [column.to_numpy() for column in sums.columns[1:]]
    )
    return matrix[SUFFIX_CLASSES:, :-1], matrix[:SUFFIX_CLASSES]


def _initialize_chain(
    chunks_df: DataFrame, background_probs: np.ndarray, states: int
) -> HiddenMarkovModel:
    """Initialize a sticky HMM with each state's emissions biased toward one text, similar to k-means seeding.

    Random noise alone would take many iterations to break the symmetry between states. Seed texts are
    selected by lowest hash, preferring long texts, so the selection is independent of partitioning.
    """

    def select_seed_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for symbols, offsets in (
            _unpack_sequences(row)
            for batch in batches
            for row in batch.to_struct_array()
        ):
            text_hashes = run_sums(
                mix64(symbols.astype(np.uint64)).view(np.int64), offsets
            )
            is_short = np.diff(offsets) < _SEED_TOKENS // 4
            unique_indices = np.unique(text_hashes, return_index=True)[1]
            seed_indices = unique_indices[
                np.argsort(is_short[unique_indices], kind="stable")[:states]
            ]
            seeds = [
                symbols[offsets[text_idx] : offsets[text_idx + 1]][:_SEED_TOKENS]
                for text_idx in seed_indices
            ]
            yield pa.record_batch(
                [is_short[seed_indices], text_hashes[seed_indices], seeds],
                ["short", "draw", "symbols"],
            )

    candidates_df = chunks_df.select("symbols", "offsets").mapInArrow(
        select_seed_candidates, "short boolean, draw long, symbols array<int>"
    )
    emissions = background_probs * np.random.default_rng(0).uniform(
        0.8, 1.2, (states, len(background_probs))
    )
    for state, seed in enumerate(
        candidates_df.distinct().orderBy("short", "draw").take(states)
    ):
        emissions[state] += np.bincount(
            seed.symbols, minlength=len(background_probs)
        ) / len(seed.symbols)
    transitions = 0.9 * np.eye(states) + 0.1 / states
    return HiddenMarkovModel(
        np.full(states, 1 / states),
        transitions,
        emissions / emissions.sum(axis=1, keepdims=True),
    )
