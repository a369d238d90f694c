"""Tests for the named corpus queries against the sample tables."""

import re

import pandas as pd
import pyarrow.parquet as pq
import pytest

from moodwire.llm import queries, queries_sql
from moodwire.llm.tables import SCHEMAS
from tests.llm.samples import assert_matches_sql, prose


@pytest.fixture(scope="module")
def table(sample_dir):
    return lambda name: pq.read_table(f"{sample_dir}/{name}.parquet")


@pytest.fixture(scope="module")
def result(spark, sample_dir, table):
    """Return a function that joins a query's output to the documents, asserting exactly one row per document."""

    def run_query(query) -> pd.DataFrame:
        result_df = query(spark, sample_dir).toArrow().to_pandas()
        merged_df = (
            table("documents").to_pandas().merge(result_df, on="doc_id", validate="1:1")
        )
        assert len(merged_df) == len(result_df) == len(table("documents"))
        return merged_df

    return run_query


def test_near_duplicate_components_match_sql_reference(spark, sample_dir, table):
    components_df = queries.near_duplicate_components(spark, sample_dir)
    assert_matches_sql(
        components_df,
        queries_sql.NEAR_DUPLICATE_COMPONENTS,
        documents=table("documents"),
    )


def test_archived_pages_match_sql_reference(spark, sample_dir, table):
    assert_matches_sql(
        queries.archived_pages(spark, sample_dir),
        queries_sql.ARCHIVED_PAGES,
        pages=table("pages"),
    )


def test_url_rules_match_sql_reference(spark, sample_dir, table):
    verdicts_df = queries.url_verdicts(spark, sample_dir).select(
        "page_id", "host", "path", "rule"
    )
    assert_matches_sql(verdicts_df, queries_sql.URL_RULE_VERDICTS, pages=table("pages"))


def test_duplicate_texts_share_shard_regardless_of_other_columns(
    spark, frame, tmp_path
):
    texts = [None, *(prose(seed, 5 + seed % 40) for seed in range(3000))]
    rows = [(key, text, "en", None, len(text or "")) for key, text in enumerate(texts)]
    rows += [
        (-1 - key, text, [None, "de"][key % 2], "other", 0)
        for key, text in enumerate(texts[:100])
    ]
    frame(SCHEMAS["documents"], rows).write.parquet(f"{tmp_path}/documents.parquet")
    sharded_df = queries.balanced_shards(spark, str(tmp_path)).toArrow().to_pandas()
    assert sharded_df.groupby("text_crc32").shard.nunique().max() == 1


def test_quality_verdicts_agree_with_labels(result, table):
    verdicts_df = (
        result(queries.quality_verdicts)
        .merge(table("labels").to_pandas(), on="doc_id")
        .query("not base_failed")
    )
    assert (verdicts_df.kept == (verdicts_df.quality == 1)).mean() > 0.97


def test_language_predictions_are_accurate_on_held_out_texts(result):
    held_out_df = result(queries.language_predictions).query("held_out")
    assert (
        held_out_df.lang == held_out_df.lang_pred
    ).mean() > 0.98 and held_out_df.rejected.mean() < 0.02


def test_markov_model_outperforms_unigram_baseline_on_held_out_texts(result):
    held_out_df = result(queries.markov_scores).query("held_out")
    assert (held_out_df.score > held_out_df.base_score).mean() > 0.9


def test_shards_are_balanced_and_colocate_duplicates(result):
    sharded_df = result(queries.balanced_shards)
    sizes = sharded_df.groupby("shard")["size"].sum()
    assert (
        list(sizes.index) == list(range(16))
        and (sizes - sizes.mean()).abs().max() <= sharded_df["size"].max()
    )
    assert sharded_df.groupby("text").shard.nunique().max() == 1


def test_all_piece_ids_round_trip(result):
    assert result(queries.dropout_piece_ids).round_trip.all()


def test_license_mention_counts_match_regex_reference(result):
    findings_df = result(queries.license_findings)
    assert (
        findings_df.n_base
        == findings_df.text.str.count(
            r"(?i)\b(?:mit|apache|general\W+public)\W+license\b"
        )
    ).all()
    assert (findings_df.n_base > 0).any() and (
        findings_df[findings_df.n_base > 0].labels != ""
    ).all()


def test_benchmark_leaks_match_brute_force_search(result, table):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    leaks_df = result(queries.benchmark_leaks)
    items = list(map(normalize, table("benchmark")["text"].to_pylist()))
    contains_item = leaks_df.text.map(normalize).map(
        lambda text: any(item in text for item in items)
    )
    assert contains_item.any() and leaks_df.contaminated[contains_item].all()
    assert leaks_df.contaminated[~contains_item].mean() < 0.005
