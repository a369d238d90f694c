"""Tests for batch job output, including behaviour on reruns and failures."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from moodwire.jobs import feed_archive, scored_table
from moodwire.jobs.messages import validate_messages
from moodwire.operators import archive
from moodwire.operators.matching import KeywordMatcher
from moodwire.plans.articles import article_message_publish
from moodwire.sources.bucketed import BucketedSnapshots
from moodwire.sources.tables import ARTICLE_COLUMNS, SCORED_COLUMNS, read_table
from moodwire.sources.topics import FolderTopic
from tests.compare import assert_rows, physical_plan, collect_sorted_rows


@pytest.fixture
def table(spark, awkward_dir):
    return lambda name: read_table(spark, awkward_dir, name)


def response(poll_id: int, *articles: tuple) -> tuple:
    article_dicts = [{"url": url, "title": title} for url, title in articles]
    return poll_id, datetime(2025, 3, 3, 9, 5), "ok", None, article_dicts


def published_ids(topic) -> list[str]:
    messages = sorted(collect_sorted_rows(topic.read().select("arrival_seq", "value")))
    assert len({seq for seq, _ in messages}) == len(messages)
    return [json.loads(value)["id"] for _, value in messages]


def test_published_articles_round_trip(spark, data_dir):
    articles_df = read_table(spark, data_dir, "raw_articles")
    published_df = article_message_publish(spark, data_dir)
    assert_rows(published_df.drop("value"), collect_sorted_rows(articles_df))
    for _, value, *fields in collect_sorted_rows(published_df):
        assert "\n" not in value
        assert json.loads(value) == dict(zip(ARTICLE_COLUMNS, fields))


def test_quarantines_invalid_messages_with_raw_bytes(table, tmp_path):
    messages_df = table("raw_messages")
    valid_df, quarantine_df = validate_messages(messages_df, str(tmp_path / "out"))
    assert_rows(valid_df.select("verdict").distinct(), [("ok",)])
    invalid_df = messages_df.join(valid_df, "arrival_seq", "left_anti").select(
        "arrival_seq", "value"
    )
    assert_rows(
        quarantine_df.select("arrival_seq", "value"), collect_sorted_rows(invalid_df)
    )


def test_quarantines_malformed_responses_with_raw_body(table, tmp_path):
    payloads_df = table("feed_payloads")
    decoded_df, quarantine_df = feed_archive.decode_responses(
        payloads_df, str(tmp_path / "out")
    )
    assert not quarantine_df.isEmpty()
    assert_rows(
        quarantine_df.drop("outcome"),
        collect_sorted_rows(payloads_df.join(decoded_df, "poll_id", "left_anti")),
    )


def test_backfill_creates_table_and_is_idempotent(spark, frame, scorer, tmp_path):
    responses_df = frame(
        "feed_responses",
        [
            response(2, ("a", "Second"), ("b", "Fine"), (None, "Later")),
            response(1, ("a", "Good, isn't it?"), ("b", "日本語"), (None, "No link")),
        ],
    )
    for _ in range(2):
        feed_archive.backfill(
            responses_df, scorer, str(tmp_path / "table"), "backfilled"
        )
        assert_rows(
            spark.table("backfilled").drop("sentiment_score"),
            [
                (
                    "a",
                    "Good, isnt it?",
                    "",
                    "unknown",
                    "2025-03-03T09:05:00.000000",
                    "positive",
                ),
                ("", "No link", "", "unknown", "2025-03-03T09:05:00.000000", "neutral"),
            ],
        )
    with pytest.raises(ValueError, match="lies in"):
        feed_archive.backfill(
            responses_df, scorer, str(tmp_path / "elsewhere"), "backfilled"
        )


def test_publishes_new_articles_exactly_once_despite_failed_run(
    spark, frame, tmp_path, monkeypatch
):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    ledger_path = str(tmp_path / "ledger")
    stored_df = frame("id string", [("stored",), ("stored",), (None,)])

    def run(*responses: tuple):
        return feed_archive.publish_new_articles(
            frame("feed_responses", responses), stored_df, topic, ledger_path
        )

    first_response = response(1, ("b", "B"), ("stored", "S"), ("blank", ""), ("a", "A"))
    assert run(first_response).count() == 2
    assert run(first_response).count() == 0
    with monkeypatch.context() as patch:
        patch.setattr(topic, "publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run(response(2, ("c", "C"), ("blank", "Now titled")))
    run(response(3, ("d", "D"), ("c", "C again")))
    assert published_ids(topic) == ["b", "a", "c", "d"]


def test_compaction_is_idempotent_and_partitions_by_date(table, tmp_path):
    compacted_df = scored_table.compact_table(
        table("scored_articles"), str(tmp_path / "once")
    )
    assert_rows(
        scored_table.compact_table(compacted_df, str(tmp_path / "twice")),
        collect_sorted_rows(compacted_df),
    )
    partition_files_df = (
        compacted_df.filter("event_date = '2025-03-09'")
        .select(F.input_file_name())
        .distinct()
    )
    files = [name for (name,) in collect_sorted_rows(partition_files_df)]
    assert files and all("event_date=2025-03-09" in name for name in files)


def test_compaction_is_not_committed_when_rows_are_lost(table, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    scored_table.compact_table(table("scored_articles"), path)
    original_compact = archive.compact
    monkeypatch.setattr(
        archive, "compact", lambda df: original_compact(df).filter("arrival_seq > 0")
    )
    with pytest.raises(ValueError, match="left 0 rows"):
        scored_table.compact_table(table("scored_articles"), path)
    assert len(list((tmp_path / "table").glob("version-*"))) == 1


def test_rescoring_writes_new_table_and_never_overwrites(
    spark, table, scorer, tmp_path
):
    history_df = table("scored_articles")
    path = str(tmp_path / "new")
    scored_table.rescore_table(history_df, scorer, path)
    expected_df = scorer.with_sentiment(history_df.distinct())
    assert_rows(
        spark.read.parquet(path).select(expected_df.columns),
        collect_sorted_rows(expected_df),
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        scored_table.rescore_table(history_df, scorer, path)


def test_repeated_merge_leaves_articles_unchanged(spark, table, scorer, tmp_path):
    path = str(tmp_path)
    changes_df = table("raw_articles")
    scored_table.start_current_table(table("scored_articles"), path)
    expected = collect_sorted_rows(
        scored_table.merge_into_current_table(changes_df, scorer, path).drop(
            "merge_action"
        )
    )
    quarantine_df = spark.read.parquet(f"{path}/quarantine/batch-*")
    assert_rows(
        quarantine_df, collect_sorted_rows(changes_df.filter("id IS NULL OR id = ''"))
    )
    scored_table.start_current_table(table("scored_articles"), path)
    assert_rows(
        scored_table.merge_into_current_table(changes_df, scorer, path).drop(
            "merge_action"
        ),
        expected,
    )


def test_each_merge_is_visible_to_sql_and_parquet_readers(
    spark, table, scorer, tmp_path
):
    path = str(tmp_path / "a b")
    changes_df = table("raw_articles")
    scored_table.start_current_table(
        table("scored_articles"), path, "latest", buckets=5
    )
    expected = {
        row[1]: row[1:]
        for row in sorted(set(collect_sorted_rows(table("scored_articles"))))
        if row[1]
    }
    batches = [
        changes_df.filter("arrival_seq % 2 = 0"),
        changes_df.filter("id IS NULL"),
        changes_df.filter("id = 'https://x.example/hot'").withColumn(
            "title", F.lit("good news")
        ),
    ]
    for batch_df in batches:
        scored_table.merge_into_current_table(batch_df, scorer, path, "latest")
        scored = sorted(
            collect_sorted_rows(
                scorer.with_sentiment(batch_df).select("arrival_seq", *SCORED_COLUMNS)
            )
        )
        expected |= {row[1]: row[1:] for row in scored if row[1]}
        latest_version_dir = max((tmp_path / "a b/articles").glob("version-*"))
        for actual_df in (
            spark.sql("SELECT * FROM latest"),
            spark.read.parquet(str(latest_version_dir)),
        ):
            assert_rows(actual_df.drop("merge_action"), expected.values())
    missing_id_count = sum(
        batch_df.filter("id IS NULL OR id = ''").count() for batch_df in batches
    )
    assert spark.read.parquet(f"{path}/quarantine/batch-*").count() == missing_id_count
    assert len(spark.table("latest").inputFiles()) == 5


def test_merge_shuffles_only_changes_even_in_new_session(
    spark, table, scorer, tmp_path, monkeypatch
):
    scored_table.start_current_table(
        table("scored_articles"), str(tmp_path), "forgotten", buckets=2
    )
    spark.sql("DROP TABLE forgotten")
    plans = []
    monkeypatch.setattr(
        BucketedSnapshots, "replace", lambda _, df: plans.append(physical_plan(df))
    )
    scored_table.merge_into_current_table(
        table("raw_articles"), scorer, str(tmp_path), "forgotten"
    )
    target_plan, _, source_plan = plans[0].partition("Bucketed: true")
    assert "Exchange" not in target_plan and "Exchange" in source_plan
    assert "SelectedBucketsCount: 1 out of 2" in physical_plan(
        spark.table("forgotten").filter("id = 'a'").distinct()
    )


def test_failed_merge_preserves_table_and_location_mismatch_is_rejected(
    spark, table, scorer, tmp_path
):
    scored_table.start_current_table(
        table("scored_articles"), f"{tmp_path}/one", "survivor"
    )
    original_rows = collect_sorted_rows(spark.table("survivor"))
    failing_df = table("raw_articles").withColumn(
        "text", F.raise_error("disk full").cast("string")
    )
    with pytest.raises(Exception, match="disk full"):
        scored_table.merge_into_current_table(
            failing_df, scorer, f"{tmp_path}/one", "survivor"
        )
    with pytest.raises(ValueError, match="lies in"):
        scored_table.start_current_table(
            table("scored_articles"), f"{tmp_path}/other", "survivor"
        )
    assert_rows(spark.table("survivor"), original_rows)


def test_trend_backfill_overwrites_previous_output(table, tmp_path):
    scored_table.backfill_trend(table("scored_articles"), str(tmp_path / "trend"))
    assert_rows(
        scored_table.backfill_trend(
            table("scored_articles").limit(0), str(tmp_path / "trend")
        ),
        [],
    )


@pytest.mark.parametrize("group", ["topic", "keyword"])
def test_keyword_matches_are_unchanged_above_broadcast_threshold(table, group):
    def tag_articles(**options):
        matcher = KeywordMatcher(table("topic_keywords"), group, **options)
        return matcher.tag(table("scored_articles"), ["title", "text"])

    assert not tag_articles().isEmpty()
    assert_rows(tag_articles(broadcast_keywords=2), collect_sorted_rows(tag_articles()))
