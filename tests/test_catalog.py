"""Tests for streaming appends to catalog tables that are queried with Spark SQL."""

import json
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from moodwire.sources.articles import open_scored_table
from moodwire.sources.plain import CatalogTable, ParquetTable
from moodwire.sources.tables import MESSAGE_SCHEMA, SCORED_ARTICLE_SCHEMA
from moodwire.streaming.replay import replay_by
from moodwire.streaming.scoring import scoring_job
from moodwire.streaming.system import keyword_news_job
from tests.compare import assert_rows, physical_plan, collect_sorted_rows
from tests.faults import delete_last_commit, interrupted_after

NOON = datetime(2025, 3, 3, 12)


def body(*articles: tuple) -> str:
    """Build the JSON body of a synthetic feed response."""
    article_dicts = [
        dict(zip(("url", "title", "language", "description"), article))
        for article in articles
    ]
    return json.dumps({"status": "ok", "articles": article_dicts})


def test_keyword_job_appends_to_external_table_and_each_batch_is_queryable(
    spark, frame, scorer, places, tmp_path
):
    columns = "note string, sentiment_score double, ID string, title string, text string, timestamp string"
    spark.sql(
        f"CREATE TABLE followed ({columns}, source string, sentiment string) USING PARQUET "
        f"PARTITIONED BY (sentiment) LOCATION '{tmp_path}/else where'"
    )
    spark.sql(
        "INSERT INTO followed VALUES ('mine', 0, 'old', 'Old', '', '', '', 'negative')"
    )
    bodies = [
        body(
            ("a", "Other", "en"),
            ("b", "技術", "en", "technology"),
            ("c", "Good Biotechnology", "en"),
        ),
        body(*((url, "TECHNOLOGY", "en") for url in "abc"), ("d", "Technology", "de")),
    ]
    payloads_df = frame(
        "feed_payloads", [(n, NOON, text) for n, text in enumerate(bodies)]
    )
    snapshots = []
    with replay_by(payloads_df, F.col("poll_id")) as replay:
        for _ in replay.deliveries():
            keyword_news_job(replay.stream, scorer, *places, "followed").catch_up()
            snapshots.append(
                collect_sorted_rows(
                    spark.sql("SELECT id, title, sentiment, note FROM followed")
                )
            )
            delete_last_commit(places[1])
    first_snapshot = [
        ("c", "Good Biotechnology", "positive", None),
        ("old", "Old", "negative", "mine"),
    ]
    assert snapshots == [
        first_snapshot,
        [("a", "TECHNOLOGY", "neutral", None), *first_snapshot],
    ]


def test_retry_completes_partially_written_batch_with_identical_rows(
    spark, frame, scorer, places, monkeypatch
):
    spark.sql(f"CREATE TABLE bare ({SCORED_ARTICLE_SCHEMA}) USING PARQUET")
    titles = [(0, "same"), (1, "same"), (1, "same"), (1, "same"), (1, "other")]
    rows = [
        (seq, NOON, json.dumps({"title": title}).encode(), batch)
        for seq, (batch, title) in enumerate(titles)
    ]
    original_write = CatalogTable._write
    with replay_by(
        frame(f"{MESSAGE_SCHEMA}, batch int", rows), F.col("batch")
    ) as replay:
        deliveries = replay.deliveries()
        next(deliveries)
        (
            job := scoring_job(replay.stream, scorer, *places, table_name="bare")
        ).catch_up()
        next(deliveries)
        with monkeypatch.context() as patch, interrupted_after(
            1, (ParquetTable, "append")
        ):
            patch.setattr(
                CatalogTable,
                "_write",
                lambda self, df: original_write(
                    self, df.filter("title = 'same'").limit(1)
                ),
            )
            with pytest.raises(StreamingQueryException, match="Interrupted"):
                job.catch_up()
        assert spark.table("bare").count() == 2
        scoring_job(replay.stream, scorer, *places, table_name="bare").catch_up()
    assert_rows(
        spark.sql("SELECT title, count(*) FROM bare GROUP BY title"),
        [("same", 4), ("other", 1)],
    )


def test_append_ignores_uncommitted_files_from_crashed_write(spark, tmp_path):
    spark.range(5).write.parquet(f"{tmp_path}/_temporary/0/task_20250303_0001_m_000000")
    table = ParquetTable(spark, str(tmp_path), "id bigint")
    assert table.append(spark.range(9, 10)) == 1
    assert_rows(table.read(), [(9,)])


def test_date_filter_prunes_partitions_after_table_is_reregistered(
    spark, frame, scorer, places
):
    timestamps = [(NOON + timedelta(days=day)).isoformat() for day in (0, 1, 1, 2)] + [
        None
    ]
    rows = [
        (seq, NOON, json.dumps({"timestamp": timestamp}).encode())
        for seq, timestamp in enumerate(timestamps)
    ]
    with replay_by(frame(MESSAGE_SCHEMA, rows), F.col("arrival_seq") % 2) as replay:
        replay.feed(scoring_job(replay.stream, scorer, *places, table_name="by_day"))
    spark.sql("DROP TABLE by_day")
    assert open_scored_table(spark, places[0], "by_day").read().count() == 5
    for table_df in (spark.table("by_day"), spark.read.parquet(places[0])):
        day_df = table_df.filter("event_date = '2025-03-04'").select("arrival_seq")
        assert (
            "= 2025-03-04)]" in physical_plan(day_df).partition("PartitionFilters")[2]
        )
        assert_rows(day_df, [(1,), (2,)])


@pytest.mark.parametrize(
    ("name", "definition", "reason"),
    [
        ("as_view", "VIEW {} AS SELECT 1", "no Parquet table"),
        (
            "as_json",
            f"TABLE {{}} ({SCORED_ARTICLE_SCHEMA}) USING JSON",
            "no Parquet table",
        ),
        ("too_narrow", "TABLE {} (id string) USING PARQUET", "lacks title"),
    ],
)
def test_rejects_incompatible_catalog_entry(spark, tmp_path, name, definition, reason):
    spark.sql(f"CREATE {definition.format(name)}")
    with pytest.raises(ValueError, match=reason):
        open_scored_table(spark, str(tmp_path), name)


def test_rejects_file_sink_directory(spark, tmp_path):
    (tmp_path / "_spark_metadata").mkdir()
    with pytest.raises(ValueError, match="file sink"):
        open_scored_table(spark, str(tmp_path))


def test_path_based_table_rejects_second_checkpoint(frame, scorer, tmp_path):
    with replay_by(frame(MESSAGE_SCHEMA, [(1, NOON, b"{}")]), F.lit(0)) as replay:
        replay.feed(
            scoring_job(replay.stream, scorer, f"{tmp_path}/table", f"{tmp_path}/first")
        )
        with pytest.raises(StreamingQueryException, match="another job or checkpoint"):
            scoring_job(
                replay.stream, scorer, f"{tmp_path}/table", f"{tmp_path}/second"
            ).catch_up()


def test_two_cli_searches_append_to_same_table(spark, run, tmp_path):
    (tmp_path / "polls").mkdir()
    (tmp_path / "words.txt").write_text("good\t1.9\n")
    articles = [
        ("a", "Good technology", "en"),
        ("b", "Sport", "de"),
        ("c", "Sport", "en"),
    ]
    (tmp_path / "polls/1.json").write_text(body(*articles))
    for folder, search_args in [
        ("default", ""),
        ("sport", "--keyword sport --language de"),
    ]:
        path_args = f"--input {tmp_path}/polls --output {tmp_path}/{folder} --checkpoint {tmp_path}/state/{folder}"
        run(
            f"keyword-news {path_args} --lexicon {tmp_path}/words.txt --table searches --once {search_args}"
        )
    assert_rows(
        spark.sql("SELECT id, sentiment FROM searches"),
        [("a", "positive"), ("b", "neutral")],
    )
