from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from moodwire.llm import pieces
from moodwire.llm.tables import SCHEMAS, read_table
from moodwire.sources.storage import materialize
from tests.llm.samples import EDGE_CASE_ROWS, junk, prose

ITEM = prose(7000, 30)
CLEAN = {key: prose(key, 80, "de" if key % 2 else "en") for key in range(100, 200)}
# Documents that each stage is expected to drop, in stage order.
PLANTED = [
    {300: None, 301: "1234 5678 " * 20},
    {**{key: junk(key, 60) for key in range(400, 440)}, 440: prose(1, 10)},
    {500: CLEAN[100], 501: CLEAN[102] + " more"},
    {600: f"{prose(1, 50)} {ITEM} {prose(2, 50)}"},
]
# IDs of the edge-case rows that each stage retains. None of those rows is prose of at least 20 words.
EDGE_CASE_RETAINED_IDS = {
    "language": [4, 6, 7, 7, 8, None],
    "quality": [],
    "near_duplicates": list({key for key, _ in EDGE_CASE_ROWS}),
    "decontamination": [key for key, _ in EDGE_CASE_ROWS],
    "tokenization": [key for key, _ in EDGE_CASE_ROWS],
}


def write_tables(frame, output_dir, **tables) -> str:
    for name, schema in SCHEMAS.items():
        frame(schema, tables.get(name, [])).coalesce(1).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(frame, tmp_path_factory) -> str:
    texts = CLEAN | {
        key: text for expected_drops in PLANTED for key, text in expected_drops.items()
    }
    return write_tables(
        frame,
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (key, text, "de" if key in CLEAN and key % 2 else "en", None, None)
            for key, text in texts.items()
        ],
        labels=[(key, 1, None) for key in CLEAN]
        + [(key, 0, None) for key in range(400, 440)],
        benchmark=[(1, ITEM)],
    )


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, corpus_dir):
    docs = read_table(spark, corpus_dir, "documents").withColumns(
        {"score": F.lit("mine"), "kept": F.lit(1)}
    )
    remaining_ids = {row.doc_id for row in docs.collect()}
    schema = docs.dtypes
    for (_, stage), expected_drops in zip(corpus_pipeline.STAGES, PLANTED):
        docs, remaining_ids = materialize(
            stage(spark, docs, corpus_dir)
        ), remaining_ids - set(expected_drops)
        assert docs.dtypes == schema and sorted(
            row.doc_id for row in docs.collect()
        ) == sorted(remaining_ids)
    decoded_df = pieces.with_decoded_text(
        corpus_pipeline.tokenize(spark, docs, corpus_dir), pieces.load_vocabulary()
    )
    assert {row.doc_id: row.text for row in decoded_df.collect()} == CLEAN


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_retains_clean_row(
    spark, corpus_dir, odd_docs, name, stage
):
    clean_df = odd_docs.limit(1).withColumns(
        {"doc_id": F.lit(100), "text": F.lit(CLEAN[100])}
    )
    result_df = stage(spark, odd_docs.union(clean_df), corpus_dir)
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(
        [*EDGE_CASE_RETAINED_IDS[name], 100]
    )
    assert name == "tokenization" or result_df.dtypes == odd_docs.dtypes


def test_empty_tables_produce_empty_result(spark, frame, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(frame, tmp_path)).isEmpty()
