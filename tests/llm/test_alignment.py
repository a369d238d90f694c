import hashlib
import itertools
import os
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers

from moodwire.llm import diagonals, queries
from moodwire.llm.alignment import TokenAligner
from moodwire.llm.encoders import (
    DEFAULT_BYTE_BPE,
    TextEncoder,
    load_byte_bpe,
    load_sentencepiece,
)
from moodwire.llm.pieces import DEFAULT_MODEL
from moodwire.sources.storage import materialize
from tests.compare import assert_rows
from tests.llm.samples import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, prose

# Fragments of synthetic text that tokenizers tend to split differently.
EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\u3000",
    "a",
    "the",
    "'s",
    "'",
    "1",
    "2024",
    ".",
    "é",
    "漢",
    "🙂",
]
EDGE_CASE_FRAGMENTS += [
    "\x00",
    "<s>",
    "<|endoftext|>",
    "<0x41>",
    "�",
    "\x85",
    "\x1c",
    "-" * 9,
]


@pytest.fixture(scope="module")
def aligner() -> TokenAligner:
    return TokenAligner(load_byte_bpe(), load_sentencepiece())


@pytest.fixture(scope="module")
def plain_ids(aligner):
    """Return a reference encoder that gets a full text's token IDs directly from both tokenizers."""
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    tokenizer_a = tokenizers.Tokenizer.from_file(
        os.path.join(tokenizer_dir, DEFAULT_BYTE_BPE)
    )
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(tokenizer_dir, DEFAULT_MODEL)
    )

    def encode(text: str | None) -> tuple[list[int], list[int]]:
        if not text or "▁" in text:
            return [], []
        return tokenizer_a.encode(
            f" {text}", add_special_tokens=False
        ).ids, tokenizer_b.encode(text)

    return encode


@pytest.fixture(scope="module")
def plain_report(aligner, plain_ids):
    """Return a function that computes reference alignment metrics from the token pair covering each byte."""
    token_lengths = aligner.a.lengths.tolist(), aligner.b.lengths.tolist()

    def align(text: str | None) -> tuple:
        encodings = plain_ids(text)
        byte_to_token = [
            [i for i, token_id in enumerate(ids) for _ in range(lengths[token_id])]
            for ids, lengths in zip(encodings, token_lengths)
        ]
        links = sorted(set(zip(*byte_to_token, strict=True)))
        groups = []
        for prev_link, link in zip([(-1, -1), *links], links):
            if prev_link[0] != link[0] and prev_link[1] != link[1]:
                groups.append(({}, {}))
            for members, ids, i in zip(groups[-1], encodings, link):
                members[i] = str(ids[i])
        notation = ";".join(
            "|".join(",".join(members.values()) for members in group)
            for group in groups
        )
        return (
            (*map(len, encodings), len(groups)),
            [(encodings[0][a], encodings[1][b]) for a, b in links],
            notation,
        )

    def build_report(rows: list[tuple]) -> list[tuple]:
        aligned = [(doc_id, *align(text)) for doc_id, text in rows]
        counts = Counter(pair for _, _, links, _ in aligned for pair in links)
        max_counts = Counter()
        for (_, b), count in counts.items():
            max_counts[b] = max(max_counts[b], count)
        is_best = {pair: count == max_counts[pair[1]] for pair, count in counts.items()}
        return [
            (
                doc_id,
                *sizes,
                len(links),
                sum(map(is_best.get, links)),
                sum(map(counts.get, links)),
                notation,
            )
            for doc_id, sizes, links, notation in aligned
        ]

    return build_report


def assert_splits_at_shared_boundaries(
    ends_a: np.ndarray, ends_b: np.ndarray, walk_tokens: int
) -> None:
    end_mask_a, end_mask_b = diagonals.group_ends(ends_a, ends_b, walk_tokens)
    assert np.array_equal(end_mask_a, np.isin(ends_a, ends_b)) and np.array_equal(
        end_mask_b, np.isin(ends_b, ends_a)
    )


def test_all_six_byte_tokenizations_split_at_shared_boundaries():
    tokenizations = [
        np.flatnonzero([0, *split_flags, 1])
        for split_flags in itertools.product([0, 1], repeat=5)
    ]
    for ends_a, ends_b, walk_tokens in itertools.product(
        tokenizations, tokenizations, [2, 64]
    ):
        assert_splits_at_shared_boundaries(ends_a, ends_b, walk_tokens)


@pytest.mark.parametrize("walk_tokens", [1, 64, 10**6])
@pytest.mark.parametrize("shared", [0, 0.01, 0.5, 0.99, 1])
def test_long_runs_and_groups_split_at_shared_boundaries(shared, walk_tokens):
    boundary_types = np.append(
        np.random.default_rng(1).choice(
            3, 5000, p=[shared, (1 - shared) / 2, (1 - shared) / 2]
        ),
        0,
    )
    assert_splits_at_shared_boundaries(
        np.flatnonzero(boundary_types != 1),
        np.flatnonzero(boundary_types != 2),
        walk_tokens,
    )


def test_detects_offset_preserving_group_in_long_run_with_few_probes(monkeypatch):
    windows, original_probe = [], diagonals._probe

    def probe_spy(starts, stops, predicate):
        return original_probe(
            starts,
            stops,
            lambda walks, positions: (
                windows.append(positions),
                predicate(walks, positions),
            )[1],
        )

    monkeypatch.setattr(diagonals, "_probe", probe_spy)
    ends_a = np.arange(2, 200_000, 2)
    assert_splits_at_shared_boundaries(ends_a, ends_a + (ends_a == 77_776), 10**6)
    assert len(windows) < 40


@pytest.mark.parametrize(
    ("by_word", "memory_bytes"), [(True, 1 << 20), (True, 100_000), (False, 0)]
)
def test_per_word_encoding_matches_full_text_encoding(
    aligner, plain_ids, by_word, memory_bytes
):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(12)))
        for _ in range(3000)
    ] + [None, "a ▁ b"]
    assert aligner.a.by_word and aligner.b.by_word
    encoder = TextEncoder(
        [replace(aligner.a, by_word=by_word), aligner.b], memory_bytes
    )
    for batch in (texts[:500], texts[400:2000], [], [None], texts[1900:], texts[-1:]):
        packed = encoder.encode(pa.array(batch, pa.string()))
        ids = [
            [np.frombuffer(buffer, "<u2").tolist() for buffer in column.to_pylist()]
            for column in packed
        ]
        assert list(zip(*ids)) == list(map(plain_ids, batch))


def test_common_characters_match_reference_tokenizer(aligner, plain_ids):
    texts = [f"a{char}b 1{char}2 .{char}{char}'s" for char in map(chr, range(0x600))]
    assert aligner.a.encode([f" {text}" for text in texts]) == [
        plain_ids(text)[0] for text in texts
    ]


@pytest.mark.parametrize("head_pairs", [1 << 20, 50, 0])
def test_edge_case_rows_match_reference_alignment_for_any_join_strategy(
    aligner, plain_report, odd_docs, head_pairs
):
    docs = odd_docs.withColumnsRenamed({"leaks": "n_best", "spans": "pair"})
    aligned_df = materialize(aligner.align(docs, notation=True))
    result_df = aligner.with_link_support(
        aligned_df, aligner.link_counts(aligned_df), head_pairs
    )
    metrics_df = result_df.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "notation"
    )
    assert_rows(metrics_df, plain_report(EDGE_CASE_ROWS))
    assert_rows(
        result_df.select("row", "pair", "`with.dot`").distinct(), [("extra",) * 3]
    )


def test_both_sides_of_each_group_decode_to_its_bytes(aligner, frame):
    docs = frame(
        DOCUMENT_SCHEMA,
        [(1, prose(1, 50, "ru")), (2, None), (3, "naïve 漢字\n🙂"), (4, prose(2, 50))],
    )
    vocabularies = aligner.a.spellings.to_pylist(), aligner.b.spellings.to_pylist()
    for row in aligner.with_groups(aligner.align(docs.coalesce(1))).collect():
        text_bytes = f" {row.text}".encode() if row.text else b""
        offsets = [0, *(group.stops for group in row.groups)]
        assert len(row.groups) == row.n_groups and offsets[-1] == len(text_bytes)
        for start, group in zip(offsets, row.groups):
            for ids, vocabulary in zip((group.a, group.b), vocabularies):
                assert (
                    b"".join(vocabulary[token_id] for token_id in ids)
                    == text_bytes[start : group.stops]
                )


def test_invalid_utf8_yields_no_tokens_and_empty_input_yields_no_rows(
    aligner, frame, no_docs
):
    # The second text is intentionally invalid UTF-8.
    aligned_df = aligner.align(
        frame("doc_id int, text binary", [(1, b"the"), (2, b"the \xff end")])
    )
    empty_counts = aligner.link_counts(aligner.align(no_docs))
    result_df = aligner.with_link_support(aligned_df, empty_counts).select(
        "doc_id", "n_a", "n_b", "n_links", "count_sum"
    )
    assert_rows(result_df, [(1, 1, 1, 1, 0), (2, 0, 0, 0, 0)])
    assert aligner.with_link_support(aligner.align(no_docs), empty_counts).isEmpty()


def test_token_alignments_query_matches_reference_alignment(
    spark, sample_dir, plain_report
):
    docs = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text"]
    ).to_pydict()
    expected = [
        (*metrics, notation and hashlib.sha256(notation.encode()).hexdigest())
        for *metrics, notation in plain_report(list(zip(*docs.values())))
    ]
    assert_rows(queries.token_alignments(spark, sample_dir), expected)


@pytest.fixture(scope="module")
def holders(aligner, plain_ids):
    """Return a function that maps each byte of a text to its token index, for both tokenizers."""
    token_lengths = aligner.a.lengths, aligner.b.lengths
    return lambda text: [
        np.repeat(np.arange(len(ids)), lengths[ids])
        for ids, lengths in zip(plain_ids(text), token_lengths)
    ]


def mixed_rows() -> list[tuple]:
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(30)))
        for _ in range(80)
    ]
    return list(enumerate([None, "", "a ▁ b", prose(1, 3000), *texts, texts[0]]))


def test_links_match_token_pairs_covering_each_byte(frame, aligner, holders, no_docs):
    def get_expected_links(text: str | None) -> list[dict]:
        overlaps = Counter(zip(*(indices.tolist() for indices in holders(text))))
        return [{"a": a, "b": b, "bytes": count} for (a, b), count in overlaps.items()]

    links_df = aligner.with_links(aligner.align(frame(DOCUMENT_SCHEMA, mixed_rows())))
    assert_rows(
        links_df.select("doc_id", "links"),
        [(doc_id, get_expected_links(text)) for doc_id, text in mixed_rows()],
    )
    assert aligner.with_links(aligner.align(no_docs)).isEmpty()


@pytest.mark.parametrize("additive", [True, False])
def test_projects_token_values_by_byte_overlap(frame, aligner, holders, additive):
    aligned_df = aligner.align(frame(DOCUMENT_SCHEMA, mixed_rows()))
    values_df = aligned_df.selectExpr(
        "*", "transform(array_repeat(0, int(n_a)), (_, place) -> sin(place)) AS given"
    )
    for row in aligner.with_carried(values_df, "given", additive).collect():
        a, b = holders(row.text)
        per_byte = np.sin(a) / (np.bincount(a)[a] if additive else np.bincount(b)[b])
        assert row.carried == pytest.approx(np.bincount(b, per_byte).tolist())


def test_projection_is_null_when_values_do_not_match_token_count(frame, aligner):
    rows = [
        (1, "the", None),
        (2, "the", [1.0, 2.0]),
        (3, "the", [4.0]),
        (4, None, []),
        (5, "the", [None]),
    ]

    def project_values(input_rows: list[tuple]) -> list:
        aligned_df = aligner.align(
            frame(
                "doc_id bigint, text string, carried array<double>", input_rows
            ).coalesce(1)
        )
        return [
            row.carried
            for row in aligner.with_carried(aligned_df, "carried")
            .orderBy("doc_id")
            .collect()
        ]

    assert project_values(rows) == [
        None,
        None,
        [4.0],
        [],
        pytest.approx([np.nan], nan_ok=True),
    ]
    assert (project_values(rows[3:4]), project_values([])) == ([[]], [])
