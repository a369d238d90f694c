"""Test the physical plan properties that performance at scale depends on."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.operators import (
    components,
    dashboard,
    exports,
    feed,
    lexicon_reports,
    mood,
)
from moodwire.operators.comments import rank_daily_trailers
from moodwire.plans import articles, comments, scored
from moodwire.session import overridden
from moodwire.sources.storage import materialize
from moodwire.sources.tables import empty_frame, read_feed_responses, read_table
from tests.compare import assert_rows, collect_sorted_rows

# Simulate a large table: disable automatic broadcast joins and lower the AQE thresholds so a hot key counts as skew.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan: str, operator: str) -> int:
    """Count the occurrences of an operator in a formatted physical plan."""
    return plan.count(f") {operator}")


def test_all_export_reports_share_one_scan_and_one_shuffle(spark, sample_dir, plan_of):
    lines_df = read_table(spark, sample_dir, "comment_lines")
    plan = plan_of(
        exports.aggregate_report_totals(
            lines_df, ["top_trailer", "mean_sentiment", "keywords"]
        )
    )
    assert steps(plan, "Scan") == steps(plan, "Exchange") == 1
    assert "partial_count" in plan and "Python" not in plan
    assert "ReadSchema: struct<value:string>" in plan


@pytest.mark.parametrize(
    "query", [articles.headline_scores, articles.full_model_headline_scores]
)
def test_scoring_uses_one_arrow_eval_and_no_shuffle(spark, sample_dir, plan_of, query):
    plan = plan_of(query(spark, sample_dir))
    assert steps(plan, "Exchange") == 0
    assert steps(plan, "ArrowEvalPython") == 1
    assert "ReadSchema: struct<arrival_seq:bigint,title:string>" in plan


def test_filtering_decoded_payloads_does_not_repeat_json_parsing(
    spark, sample_dir, plan_of
):
    decoded_df = feed.decode_payloads(read_table(spark, sample_dir, "feed_payloads"))
    failed_df = decoded_df.filter(
        (F.col("outcome") == "error") & F.col("message").contains("limit")
    )
    assert plan_of(failed_df).count("from_json") == plan_of(decoded_df).count(
        "from_json"
    )


def test_url_deduplication_uses_partial_aggregation(spark, sample_dir, plan_of):
    plan = plan_of(
        feed.get_first_sightings(
            feed.extract_sightings(read_feed_responses(spark, sample_dir, "url"))
        )
    )
    assert "partial_min" in plan and steps(plan, "Window") == 0
    assert "EqualTo(status,ok)" in plan
    assert "articles:array<struct<url:string>>" in plan


@pytest.mark.parametrize(
    "query",
    [
        scored.latest_headlines_per_source,
        scored.extreme_headlines_per_day,
        comments.trending_comment_keywords,
    ],
)
def test_top_n_per_group_applies_limit_before_shuffle(
    spark, sample_dir, plan_of, query
):
    assert ", Partial" in plan_of(query(spark, sample_dir))


@pytest.mark.parametrize(
    "query",
    [
        comments.top_comment_keywords,
        comments.top_keyword_pairs,
        comments.best_received_trailers,
    ],
)
def test_global_top_n_avoids_full_sort(spark, sample_dir, plan_of, query):
    plan = plan_of(query(spark, sample_dir))
    assert steps(plan, "TakeOrderedAndProject") == steps(plan, "Exchange") == 1


def test_giant_component_triggers_skew_join_optimization(spark, plan_of):
    nodes_df = spark.range(2, 30_000, numPartitions=4)
    edges_df = materialize(
        nodes_df.selectExpr("id AS node", "sign(id - 2)::bigint AS root")
    )
    min_neighbours_df = materialize(
        components.smallest_neighbours(edges_df.filter("node < 20"))
    )
    with overridden(spark, LARGE_SCALE_SETTINGS):
        joined_df = components.large_star(edges_df, min_neighbours_df)
        joined_df.collect()
        assert "skew=true" in plan_of(joined_df)


def test_mood_update_partitions_by_source_and_block(spark, sample_dir, plan_of):
    articles_df = read_table(spark, sample_dir, "scored_articles")
    with overridden(spark, LARGE_SCALE_SETTINGS):
        plan = plan_of(
            mood.update_moods(empty_frame(spark, mood.MOOD_SCHEMA), articles_df)
        )
    assert (
        re.search(r"hashpartitioning\(source#\d+, block#\d+, \d+\)", plan)
        and "Join" not in plan
    )


def test_daily_trailer_ranking_uses_broadcast_join(spark, sample_dir, plan_of):
    with overridden(spark, LARGE_SCALE_SETTINGS):
        plan = plan_of(
            rank_daily_trailers(read_table(spark, sample_dir, "trailer_comments"))
        )
    assert steps(plan, "BroadcastHashJoin") == 1
    assert not re.search(r"hashpartitioning\(posted_date#\d+, \d+\)", plan)


def test_lexicon_coverage_shuffles_only_aggregates_and_matches_join_fallback(
    spark, sample_dir, plan_of
):
    tables = [
        read_table(spark, sample_dir, name)
        for name in ("raw_articles", "sentiment_lexicon")
    ]
    coverage_df = lexicon_reports.coverage_by_source(*tables)
    plan = plan_of(coverage_df)
    assert steps(plan, "Exchange") == 1 and steps(plan, "Generate") == 0
    assert_rows(
        lexicon_reports.coverage_by_source(*tables, broadcast_entries=0),
        collect_sorted_rows(coverage_df),
    )


def test_distributed_label_numbering_matches_single_task_result(spark, plan_of):
    df = spark.range(3000, numPartitions=4).selectExpr(
        "concat('é', id % 700) AS sentiment", "id AS article_count"
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        parallel_df = dashboard.build_label_panel(df, one_task_bytes=0)
        single_task_df = dashboard.build_label_panel(df)
    assert (
        len(parallel_df.inputFiles()) > 1 and steps(plan_of(parallel_df), "Window") == 0
    )
    assert parallel_df.dtypes == single_task_df.dtypes
    assert_rows(parallel_df, collect_sorted_rows(single_task_df))
