import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from moodwire.llm import pieces
from moodwire.llm.arrays import mix64
from tests.compare import assert_rows
from tests.llm.samples import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, prose

fragments = st.sampled_from(
    ["the", "ing", " ", "  ", "a", "aa", "tion", "=", "é", "漢", "\n", "🙂", "er" * 30]
)
texts = st.lists(
    st.lists(fragments, max_size=25).map("".join) | st.text(max_size=20), max_size=4
)


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.load_vocabulary()


@pytest.fixture(scope="module")
def processor():
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL)
    return sentencepiece.SentencePieceProcessor(model_file=path)


def encode_texts(
    vocabulary, batch: list[str], dropout: float, key: int = 7, **options
) -> list[list[int]]:
    keys = np.full(len(batch), key, np.uint64)
    return pieces.encode(
        vocabulary, pa.array(batch, pa.binary()), keys, dropout, **options
    ).to_pylist()


def reference_encode(processor, text: str, key: int, dropout: float) -> list[int]:
    """Encode with naive BPE-dropout, rescanning the text at each step for the best merge that is not dropped."""
    symbols = list(enumerate("▁" + text.replace(" ", "▁"))) if text else []
    while True:
        candidates = []
        for index, ((pos, left), (_, right)) in enumerate(zip(symbols, symbols[1:])):
            if piece_id := processor.piece_to_id(left + right):
                dropout_hash = (
                    int(mix64(np.array([key + (pos << 24) + piece_id], np.uint64))[0])
                    >> 32
                )
                if dropout_hash >= round(dropout * 2**32):
                    candidates.append((-processor.get_score(piece_id), index))
        if not candidates:
            break
        index = min(candidates)[1]
        symbols[index : index + 2] = [
            (symbols[index][0], symbols[index][1] + symbols[index + 1][1])
        ]
    token_groups = [
        (
            [token]
            if processor.piece_to_id(token)
            else [f"<0x{b:02X}>" for b in token.encode()]
        )
        for _, token in symbols
    ]
    return [processor.piece_to_id(token) for group in token_groups for token in group]


@settings(deadline=None, max_examples=60)
@given(texts)
def test_ids_match_sentencepiece_without_dropout(vocabulary, processor, batch):
    batch = [text.replace("▁", "") for text in batch]
    assert encode_texts(vocabulary, batch, 0.0) == [
        processor.encode(text) for text in batch
    ]


@settings(deadline=None, max_examples=30)
@given(
    st.lists(st.lists(fragments, max_size=8).map("".join), max_size=3),
    st.sampled_from([0.1, 0.5, 1.0]),
)
def test_dropout_matches_reference_encoder(vocabulary, processor, batch, dropout):
    assert encode_texts(vocabulary, batch, dropout) == [
        reference_encode(processor, text, 7, dropout) for text in batch
    ]


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.none()
        | st.binary(max_size=20)
        | st.text(" ▁a\n", max_size=9).map(str.encode),
        max_size=4,
    )
)
def test_arbitrary_bytes_round_trip(vocabulary, batch):
    ids = pa.array(encode_texts(vocabulary, batch, 0.3), pa.list_(pa.int32()))
    assert pieces.decode(vocabulary, ids).to_pylist() == batch


@settings(deadline=None, max_examples=40)
@given(texts, st.integers(1, 40))
def test_window_size_does_not_affect_ids(vocabulary, batch, window):
    batch = [None, *batch, ""]
    assert encode_texts(vocabulary, batch, 0.3, window=window) == encode_texts(
        vocabulary, batch, 0.3
    )


def test_peak_memory_is_proportional_to_input_size_for_very_long_text(vocabulary):
    text = pa.array([(prose(0, 2000) * 400)[:2_000_000]], pa.binary())
    tracemalloc.start()
    ids = pieces.encode(vocabulary, text, np.zeros(1, np.uint64), 0.1, window=1 << 15)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20 * text.nbytes
    assert pieces.decode(vocabulary, ids).to_pylist() == text.to_pylist()


def test_edge_case_rows_round_trip(odd_docs, no_docs, vocabulary):
    encoded_df = pieces.with_piece_ids(odd_docs, vocabulary).drop("text")
    decoded_df = pieces.with_decoded_text(encoded_df, vocabulary)
    assert_rows(
        decoded_df.select("doc_id", "text", "round_trip"),
        [(*row, True) for row in EDGE_CASE_ROWS],
    )
    assert pieces.with_piece_ids(no_docs, vocabulary).isEmpty()


def test_segmentation_depends_on_seed_and_key_but_not_partitioning(frame, vocabulary):
    docs = frame(DOCUMENT_SCHEMA, [(key, prose(0, 200)) for key in range(3)])

    def collect_piece_ids(df, seed: int) -> dict:
        encoded_df = pieces.with_piece_ids(df, vocabulary, seed=seed)
        return {row.doc_id: tuple(row.piece_ids) for row in encoded_df.collect()}

    baseline = collect_piece_ids(docs.coalesce(1), 0)
    assert baseline == collect_piece_ids(docs.repartition(3), 0)
    assert len({*baseline.values(), *collect_piece_ids(docs, 1).values()}) == 6


def test_decode_ignores_out_of_vocabulary_ids(vocabulary, processor):
    ids = pa.array(
        [[1, *processor.encode("Hello"), None, -4, 10**6, 2]], pa.list_(pa.int32())
    )
    assert pieces.decode(vocabulary, ids).to_pylist() == [b"Hello"]
