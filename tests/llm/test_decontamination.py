import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodwire.llm import latent
from moodwire.llm.decontamination import (
    LeakCriteria,
    partition_items,
    best_window_lcs,
    with_contamination,
)
from moodwire.llm.tables import read_table
from tests.compare import assert_rows
from tests.llm.samples import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, prose

BENCHMARK_SCHEMA = "item_id bigint, text string, answer string"
# Use far more passages than the latent space has dimensions.
ITEMS = [
    (item_id, prose(5000 + item_id, 12 + item_id % 70), f"answer{item_id}")
    for item_id in range(150)
]


def lcs(left: list, right: list) -> int:
    row = [0] * (len(right) + 1)
    for left_token in left:
        prev_row = row[:]
        for j, right_token in enumerate(right, 1):
            row[j] = (
                prev_row[j - 1] + 1
                if left_token == right_token
                else max(prev_row[j], row[j - 1])
            )
    return row[-1]


def replace_every_nth_word(text: str, n: int) -> str:
    return " ".join(
        "other" if i % n == 1 else word for i, word in enumerate(text.split())
    )


def embed_in_prose(seed: int, passage: str) -> str:
    return f"{prose(seed, seed % 61)} {passage} {prose(seed + 1, 40)}"


def collect_leaked_items(df) -> dict[int, list]:
    return {
        row.doc_id: [leak.item_id for leak in row.leaks]
        for row in df.filter("contaminated").collect()
    }


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=8),
    st.lists(st.integers(0, 4), max_size=25),
)
def test_bit_parallel_lcs_matches_dynamic_programming(pattern, text):
    expected = max(
        [
            0,
            *(
                lcs(pattern, text[start:][: len(pattern) * 3 // 2])
                for start in range(len(text))
            ),
        ]
    )
    assert best_window_lcs(pattern, text, 1)[0] == expected


def test_randomized_svd_matches_top_components_of_dense_svd(frame):
    rng = random.Random(0)
    topics = [[f"t{topic}w{word}" for word in range(12)] for topic in range(4)]
    texts = [" ".join(rng.choices(topics[i % 4], k=32)) for i in range(200)]
    terms = latent.TermIndex(pa.array(sum(topics, []), pa.large_binary()))
    passages = terms.passages(*terms.of(pa.array(texts)), 32)[0]
    texts_df = frame("text string", [(text,) for text in texts])
    latent_space = latent.fit_latent_space(
        texts_df, terms, passages, rank=4, power_iterations=1
    )
    tfidf = (
        np.array([np.bincount(row, minlength=50) for row in passages])
        * latent_space.idf
    )
    tfidf /= np.linalg.norm(tfidf, axis=1, keepdims=True)
    assert np.allclose(
        latent_space.project(passages), tfidf @ latent_space.basis, atol=1e-5
    )
    assert (
        np.linalg.svd(np.linalg.svd(tfidf)[2][:4] @ latent_space.basis)[1].min() > 0.999
    )


@pytest.mark.parametrize(
    "sizes",
    [
        {},
        {"block_bytes": 30_000},
        {"suite_bytes": 30_000},
        {"block_bytes": 5000, "max_terms": 300},
    ],
)
def test_flags_copies_and_paraphrases_but_not_clean_texts(frame, sizes):
    verbatim = [
        (item_id, embed_in_prose(item_id, text.title().replace(" ", ", ")))
        for item_id, text, _ in ITEMS
    ]
    lightly_edited = [
        (200 + item_id, embed_in_prose(item_id, replace_every_nth_word(text, 6)))
        for item_id, text, _ in ITEMS
    ]
    paraphrases = [
        (item_id, replace_every_nth_word(text, 3), answer)
        for item_id, text, answer in ITEMS
        if len(text.split()) > 15
    ]
    with_answer = [
        (400 + item_id, embed_in_prose(item_id, f"{text} {answer}"))
        for item_id, text, answer in paraphrases
    ]
    without_answer = [
        (600 + item_id, embed_in_prose(item_id, text))
        for item_id, text, _ in paraphrases
    ]
    reordered = [
        (800 + item_id, embed_in_prose(item_id, " ".join(text.split()[::-1])))
        for item_id, text, _ in ITEMS
    ]
    clean = [(1000 + seed, prose(seed, 300)) for seed in range(200)]
    docs = frame(
        DOCUMENT_SCHEMA,
        verbatim + lightly_edited + with_answer + without_answer + reordered + clean,
    )
    leaks = collect_leaked_items(
        with_contamination(docs, frame(BENCHMARK_SCHEMA, ITEMS), **sizes)
    )
    assert all(leaks.get(doc_id) == [doc_id % 200] for doc_id, _ in verbatim)
    for contaminated in (lightly_edited, with_answer):
        assert (
            np.mean([leaks.get(doc_id) == [doc_id % 200] for doc_id, _ in contaminated])
            >= 0.9
        )
    assert max(leaks) < 600


def test_items_with_same_id_are_split_across_blocks_and_reported_once(frame):
    items = [(7, text, None) for _, text, _ in ITEMS[20:60]]
    benchmark = frame(BENCHMARK_SCHEMA, items + items[:1] * 500)
    block_sizes = [block.count() for block in partition_items(benchmark, 6000)]
    assert (
        len(block_sizes) == 3
        and sum(block_sizes) == len(items)
        and max(block_sizes) < 0.6 * len(items)
    )
    docs = frame(
        DOCUMENT_SCHEMA,
        [
            (1, " ".join(text for _, text, _ in items)),
            (2, embed_in_prose(3, items[5][1])),
            (3, prose(1, 90)),
        ],
    )
    assert collect_leaked_items(
        with_contamination(docs, benchmark, block_bytes=6000)
    ) == {1: [7], 2: [7]}
    assert collect_leaked_items(
        with_contamination(docs, benchmark, suite_bytes=6000)
    ) == {1: [7], 2: [7]}


@pytest.mark.parametrize("block_bytes", [1 << 20, 2000])
def test_scans_corpus_three_times_regardless_of_block_count(spark, frame, block_bytes):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = frame(
        DOCUMENT_SCHEMA,
        [(item_id, embed_in_prose(item_id, text)) for item_id, text, _ in ITEMS],
    ).mapInArrow(count_rows, DOCUMENT_SCHEMA)
    leaks = collect_leaked_items(
        with_contamination(
            docs, frame(BENCHMARK_SCHEMA, ITEMS), block_bytes=block_bytes
        )
    )
    assert leaks == {
        item_id: [item_id] for item_id, *_ in ITEMS
    } and rows_read.value == 3 * len(ITEMS)


def test_multiple_suites_match_single_suite_on_edge_case_and_duplicate_rows(
    frame, odd_docs
):
    texts = [
        "one two three four five six seven eight nine",
        "one two",
        "first version of a text",
        "second",
        None,
    ]
    items = frame("item_id bigint, text string", list(enumerate(texts)))
    single_suite_df, multi_suite_df = (
        with_contamination(odd_docs, items, suite_bytes=size) for size in (1 << 20, 25)
    )
    assert single_suite_df.columns == multi_suite_df.columns
    expected, actual = (
        df.select("doc_id", "digest", "leaks.item_id", "short_hits")
        for df in (single_suite_df, multi_suite_df)
    )
    assert_rows(actual, [tuple(row) for row in expected.collect()])


def test_handles_edge_case_documents_and_benchmark_items(frame, odd_docs):
    item_text = "“One two three” four—five six seven eight nine"
    items = [
        (1, item_text),
        (1, item_text),
        (2, None),
        (3, ""),
        (4, "one two"),
        (None, "A second and quite different version."),
    ]
    result_df = with_contamination(
        odd_docs, frame("item_id bigint, text string", items)
    )
    expected = [
        (doc_id, [1] if doc_id == 7 else [None] if "second" in (text or "") else [])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows(result_df.select("doc_id", "leaks.item_id"), expected)


def test_empty_tables(frame, odd_docs, no_docs):
    assert not collect_leaked_items(
        with_contamination(odd_docs, frame(BENCHMARK_SCHEMA, []))
    )
    assert with_contamination(no_docs, frame(BENCHMARK_SCHEMA, ITEMS[:3])).isEmpty()


def excerpts(num_words: int) -> list[tuple[int, str]]:
    """Return (item ID, excerpt) for every sliding window of `num_words` words over three long items."""
    items = [
        (item_id, text.split())
        for item_id, text, _ in (ITEMS[47], ITEMS[52], ITEMS[69])
    ]
    return [
        (item_id, " ".join(words[start : start + num_words]))
        for item_id, words in items
        for start in range(len(words) - num_words + 1)
    ]


@pytest.mark.parametrize(
    "criteria", [LeakCriteria(), LeakCriteria(min_cosine_share=100)]
)
def test_detects_long_exact_match_at_every_offset_regardless_of_cosine_similarity(
    frame, criteria
):
    leaked_excerpts = excerpts(24) + excerpts(41)
    too_short = [(1000 + i, text) for i, (_, text) in enumerate(excerpts(23))]
    docs = frame(
        DOCUMENT_SCHEMA,
        [
            (doc_id, embed_in_prose(doc_id, text))
            for doc_id, (_, text) in enumerate(leaked_excerpts)
        ]
        + too_short,
    )
    leaks = collect_leaked_items(
        with_contamination(docs, frame(BENCHMARK_SCHEMA, ITEMS), criteria=criteria)
    )
    assert leaks == {
        doc_id: [item_id] for doc_id, (item_id, _) in enumerate(leaked_excerpts)
    }


def test_detects_edited_excerpt_at_every_offset(frame):
    leaked_excerpts = excerpts(32)
    docs = frame(
        DOCUMENT_SCHEMA,
        [
            (doc_id, embed_in_prose(doc_id, replace_every_nth_word(text, 6)))
            for doc_id, (_, text) in enumerate(leaked_excerpts)
        ],
    )
    leaks = collect_leaked_items(
        with_contamination(docs, frame(BENCHMARK_SCHEMA, ITEMS))
    )
    assert leaks == {
        doc_id: [item_id] for doc_id, (item_id, _) in enumerate(leaked_excerpts)
    }


def test_detects_paraphrases_without_answer_column(frame):
    long_items = [
        (item_id, text) for item_id, text, _ in ITEMS if len(text.split()) > 15
    ]
    full_paraphrases = [
        (item_id, embed_in_prose(item_id, replace_every_nth_word(text, 3)))
        for item_id, text in long_items
    ]
    prefixes = [
        (item_id, " ".join(text.split()[:32]))
        for item_id, text in long_items
        if len(text.split()) > 40
    ]
    prefix_paraphrases = [
        (200 + item_id, embed_in_prose(item_id, replace_every_nth_word(text, 3)))
        for item_id, text in prefixes
    ]
    reordered = [
        (800 + item_id, embed_in_prose(item_id, " ".join(text.split()[::-1])))
        for item_id, text in long_items
    ]
    docs = frame(
        DOCUMENT_SCHEMA,
        full_paraphrases
        + prefix_paraphrases
        + reordered
        + [(1000 + seed, prose(seed, 300)) for seed in range(200)],
    )
    leaks = collect_leaked_items(
        with_contamination(docs, frame(BENCHMARK_SCHEMA, ITEMS).drop("answer"))
    )
    for contaminated in (full_paraphrases, prefix_paraphrases):
        assert (
            np.mean([leaks.get(doc_id) == [doc_id % 200] for doc_id, _ in contaminated])
            >= 0.9
        )
    assert max(leaks) < 800


def test_two_of_last_three_words_count_as_answer_match(frame):
    words = [f"w{i}" for i in range(30)]
    docs = frame(
        DOCUMENT_SCHEMA,
        [(1, " ".join([*words[:15], "w27 other w29"])), (2, " ".join(words[:17]))],
    )
    assert collect_leaked_items(
        with_contamination(docs, frame(BENCHMARK_SCHEMA, [(5, " ".join(words), None)]))
    ) == {1: [5]}


def test_reads_benchmark_with_optional_answer_column(spark, frame, tmp_path):
    items = frame(BENCHMARK_SCHEMA, ITEMS[:1])
    for subdir, df, answer in (
        ("with", items, "answer0"),
        ("without", items.drop("answer"), None),
    ):
        df.write.parquet(f"{tmp_path}/{subdir}/benchmark.parquet")
        assert_rows(
            read_table(spark, f"{tmp_path}/{subdir}", "benchmark"),
            [(*ITEMS[0][:2], answer)],
        )


@pytest.mark.parametrize("passages", [[], ITEMS[:3]])
def test_short_items_require_full_match_and_unspaced_items_allow_edits(frame, passages):
    # The questions and texts are synthetic.
    unspaced = "下列哪一条河流经过这座城市的北部并且最终流入大海"
    items = [
        (201, "Define oxidative phosphorylation.", "ATP"),
        (202, unspaced, None),
        (203, "Why not?", None),
    ]
    texts = [
        "define oxidative phosphorylation",
        embed_in_prose(1, "DEFINE: oxidative,\nphosphorylation? ATP"),
        f"今天的题目是{unspaced}请回答",
        "why NOT",
        embed_in_prose(2, "why not"),
        "redefine oxidative phosphorylation",
        "define oxidative",
        "phosphorylation",
        unspaced[::-1],
        None,
        f"题目：{unspaced.replace('北', '南')}。",
    ]
    result_df = with_contamination(
        frame(DOCUMENT_SCHEMA, list(enumerate(texts))),
        frame(BENCHMARK_SCHEMA, items + passages),
    )
    assert_rows(
        result_df.filter("contaminated").select(
            "doc_id", "leaks.item_id", "leaks.first_word", "leaks.answer_found"
        ),
        [
            (0, [201], [0], [False]),
            (1, [201], [1], [True]),
            (2, [202], [6], [True]),
            (3, [203], [0], [True]),
        ]
        + [(10, [202], [1], [True])],
    )
    assert_rows(
        result_df.filter("size(short_hits) > 0").select("doc_id", "short_hits"),
        [(4, [203])],
    )


def test_cosine_search_reaches_90_percent_recall_against_exhaustive_search(frame):
    docs = frame(
        DOCUMENT_SCHEMA,
        [
            (
                item_id,
                embed_in_prose(item_id, replace_every_nth_word(text, 3 + item_id % 4)),
            )
            for item_id, text, _ in ITEMS
        ],
    )
    items = frame(BENCHMARK_SCHEMA, ITEMS).drop("answer")
    exhaustive_ids, cosine_ids, verbatim_ids = (
        collect_leaked_items(with_contamination(docs, items, criteria=criteria)).keys()
        for criteria in (
            LeakCriteria(min_cosine_share=1e-9),
            LeakCriteria(),
            LeakCriteria(min_cosine_share=100),
        )
    )
    assert (
        not verbatim_ids
        and cosine_ids <= exhaustive_ids
        and len(cosine_ids) >= 0.9 * len(exhaustive_ids) > 100
    )
