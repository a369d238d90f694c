"""Tests for streaming jobs across multiple micro-batches, restarts, batch replays and failures."""

import json
import os
import shutil
from collections import defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from moodwire.operators import feed
from moodwire.operators.feed import Search
from moodwire.operators.messages import with_arrival_seq
from moodwire.operators.trends import with_event_time
from moodwire.plans import streams, streams_sql
from moodwire.session import overridden
from moodwire.sources.committed import PartitionedSnapshotTable
from moodwire.sources.tables import (
    MESSAGE_SCHEMA,
    SCORED_COLUMNS,
    read_table,
    stream_folder,
    stream_table,
)
from moodwire.sources.text_files import stream_export_lines
from moodwire.sources.topics import FolderTopic
from moodwire.streaming import comments, dashboard, ingest, scoring, trends
from moodwire.streaming.replay import replay_by, replay_in_order
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    physical_plan,
    collect_sorted_rows,
)
from tests.faults import delete_last_commit

NOON = datetime(2025, 3, 3, 12)


def as_delivered_files(lines, output, checkpoint):
    return comments.trailer_totals_job(
        lines.withColumn("delivery", F.col("file_name")), output, checkpoint
    )


def to_folder_topic(payloads, output, checkpoint, search=Search()):
    topic = FolderTopic(payloads.sparkSession, f"{output}/topic")
    return ingest.ingest_job(payloads, topic, f"{output}/failures", checkpoint, search)


@pytest.mark.parametrize(
    ("table", "order", "build", "sql"),
    [
        ("feed_payloads", "poll_id", to_folder_topic, "FEED_INGEST_STREAM"),
        (
            "feed_responses",
            "unix_micros(fetched_at)",
            ingest.expiring_dedup_job,
            "EXPIRING_URL_DEDUP_STREAM",
        ),
        (
            "scored_messages",
            "hash(arrival_seq)",
            dashboard.dashboard_job,
            "DASHBOARD_FEED_STREAM",
        ),
        (
            "scored_messages",
            "-arrival_seq",
            dashboard.recent_articles_job,
            "RECENT_ARTICLE_BUFFER_STREAM",
        ),
        (
            "raw_articles",
            "arrival_seq",
            trends.top_keywords_job,
            "TOP_HEADLINE_KEYWORDS_STREAM",
        ),
        (
            "scored_articles",
            "hash(id)",
            trends.spike_alerts_job,
            "NEGATIVE_SPIKE_ALERTS_STREAM",
        ),
        (
            "scored_articles",
            "hash(arrival_seq)",
            trends.source_mood_job,
            "SOURCE_MOOD_STREAM",
        ),
        (
            "comment_lines",
            "hash(file_name)",
            as_delivered_files,
            "TRAILER_TOTALS_UPSERT_STREAM",
        ),
        (
            "trailer_comments",
            "comment_id",
            comments.comment_bursts_job,
            "TRAILER_COMMENT_BURSTS_STREAM",
        ),
    ],
    ids=lambda value: (
        value.lower() if isinstance(value, str) and value.isupper() else ""
    ),
)
def test_results_match_sql_after_restarts_and_batch_replay(
    spark, awkward_dir, places, table, order, build, sql
):
    with replay_in_order(
        read_table(spark, awkward_dir, table), F.expr(order), deliveries=3
    ) as replay:
        for batch_index, _ in enumerate(replay.deliveries()):
            job = build(replay.stream, *places)
            job.catch_up()
            if batch_index == 1:
                delete_last_commit(places[1])
                build(replay.stream, *places).catch_up()
    assert_matches_sql(job.result(), getattr(streams_sql, sql), awkward_dir)


def test_topic_trend_merges_batches_across_restarts(spark, awkward_dir, places):
    keywords_df = read_table(spark, awkward_dir, "topic_keywords")
    with replay_in_order(
        read_table(spark, awkward_dir, "scored_articles"), F.hash("id"), deliveries=3
    ) as replay:
        for _ in replay.deliveries():
            (
                job := trends.topic_trend_job(replay.stream, keywords_df, *places)
            ).catch_up()
            delete_last_commit(places[1])
    assert_matches_sql(
        job.result(), streams_sql.TOPIC_SENTIMENT_TREND_STREAM, awkward_dir
    )


def test_ingest_publishes_in_order_and_records_failures(spark, frame, places):
    def build_response(*articles: tuple) -> str:
        return json.dumps(
            {
                "status": "ok",
                "articles": [{"url": url, "title": title} for url, title in articles],
            }
        )

    # Synthetic responses; the last is intentionally malformed.
    bodies = [
        build_response(("b", "B"), ("blank", "日本語"), ("a", "A"), ("a", "A edited")),
        '{"status": "error", "message": "limit"}',
        build_response(("blank", "Now titled"), ("c", "C"), ("a", "A again")),
        "not json",
    ]
    payloads_df = frame(
        "feed_payloads", [(n, NOON, body) for n, body in enumerate(bodies)]
    )
    with replay_in_order(payloads_df, "poll_id") as replay:
        replay.feed(to_folder_topic(replay.stream, *places))
    messages = sorted(
        collect_sorted_rows(FolderTopic(spark, f"{places[0]}/topic").read())
    )
    defaults = {
        "text": "",
        "source": "unknown",
        "timestamp": "2025-03-03T12:00:00.000000",
    }
    assert [json.loads(value) for _, _, value in messages] == [
        {"id": url, "title": url.upper(), **defaults} for url in "bac"
    ]
    assert [seq for seq, _, _ in messages] == [0, 1, 2]
    failures_df = spark.read.parquet(f"{places[0]}/failures/batch-*").select(
        "poll_id", "outcome", "message"
    )
    assert_rows(failures_df, [(1, "error", "limit"), (3, "unreadable", None)])
    state_df = spark.read.format("statestore").load(f"{places[1]}/urls")
    assert_rows(state_df.select("key.id"), [("a",), ("b",), ("blank",), ("c",)])
    assert "string" not in state_df.schema["value"].dataType.simpleString()


def test_ingest_parses_each_payload_once_and_cleans_up_published_batches(
    spark, awkward_dir, places, monkeypatch
):
    parse_count = spark.sparkContext.accumulator(0)
    original_decode = feed.decode_payloads

    def count_and_decode(payloads, *fields):
        def count_rows(batches):
            for batch in batches:
                parse_count.add(len(batch))
                yield batch

        return original_decode(
            payloads.mapInArrow(count_rows, payloads.schema), *fields
        )

    monkeypatch.setattr(feed, "decode_payloads", count_and_decode)
    payloads_df = read_table(spark, awkward_dir, "feed_payloads")
    with replay_in_order(payloads_df, "poll_id") as replay:
        replay.feed(to_folder_topic(replay.stream, *places))
    assert parse_count.value == payloads_df.count()
    assert [path.name[-1] for path in Path(places[1]).glob("decoded/batch-*")] == ["1"]


def test_url_deduplication_within_poll_is_order_independent(frame, tmp_path):
    def run_ingest(titles: str) -> list[tuple]:
        bodies = [
            json.dumps({"status": "ok", "articles": [{"url": "a", "title": title}]})
            for title in titles
        ]
        with replay_by(
            frame("feed_payloads", [(1, NOON, body) for body in bodies]), F.lit(0)
        ) as replay:
            job = to_folder_topic(
                replay.stream,
                f"{tmp_path}/{titles}/output",
                f"{tmp_path}/{titles}/checkpoint",
            )
            return collect_sorted_rows(replay.feed(job))

    assert (
        len(published_rows := run_ingest("XXYY")) == 1
        and run_ingest("YYXX") == published_rows
    )


@pytest.mark.parametrize("broadcast_sightings", [1 << 20, 0])
def test_ingest_applies_search_filter_before_deduplication(
    frame, places, monkeypatch, broadcast_sightings
):
    monkeypatch.setattr(ingest, "BROADCAST_SIGHTINGS", broadcast_sightings)
    # Synthetic articles. The first "a" fails the filter, so the second is not dropped as a duplicate.
    articles = [
        ("a", "Other", "en"),
        ("a", "New TECH", "en"),
        ("b", "Tech", "de"),
        ("a", "Tech again", "en"),
    ]
    body = {
        "status": "ok",
        "articles": [
            dict(zip(("url", "title", "language"), article)) for article in articles
        ],
    }
    with replay_by(
        frame("feed_payloads", [(1, NOON, json.dumps(body))]), F.lit(0)
    ) as replay:
        published_df = replay.feed(
            to_folder_topic(replay.stream, *places, Search("tech", "en"))
        )
    assert_rows(published_df.select("id", "title"), [("a", "New TECH")])


def test_sequence_numbers_have_no_gaps_across_partitions(spark):
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_arrival_seq(
            spark.range(100, numPartitions=4).selectExpr("99 - id AS n"), ["n"], 10
        )
    assert_rows(numbered_df, [(n, n + 10) for n in range(100)])


def test_replay_batches_respect_byte_limit(spark, sample_dir):
    messages_df = read_table(spark, sample_dir, "raw_messages")
    batch_bytes = os.path.getsize(f"{sample_dir}/raw_messages.parquet") // 4 + 1
    with replay_in_order(messages_df, "arrival_seq", batch_bytes=batch_bytes) as replay:
        assert list(replay.deliveries()) == [0, 1, 2, 3]


@pytest.mark.parametrize(("batch_bytes", "batches"), [(1 << 30, 1), (1, 2)])
def test_directory_table_stream_respects_max_bytes_per_trigger(
    spark, frame, tmp_path, places, batch_bytes, batches
):
    for seq in range(2):
        frame(MESSAGE_SCHEMA, [(seq, NOON, b"{}")]).coalesce(1).write.parquet(
            f"{tmp_path}/raw_messages.parquet", "append"
        )
    messages_df = stream_table(
        spark, str(tmp_path), "raw_messages", {"maxBytesPerTrigger": str(batch_bytes)}
    )
    job = scoring.message_log_job(messages_df, *places)
    job.catch_up()
    assert_rows(job.result().select("row_count"), [(2 // batches,)] * batches)


def test_late_responses_are_logged(frame, places, caplog):
    days = [0, 9, 10, 1]
    rows = [
        (n, NOON + timedelta(days=day), "ok", None, [{"url": f"u{n}"}])
        for n, day in enumerate(days)
    ]
    with replay_by(frame("feed_responses", rows), F.col("poll_id")) as replay:
        replay.feed(ingest.expiring_dedup_job(replay.stream, *places))
    assert caplog.text.count("came too late") == 1


def test_console_output_shows_untruncated_titles_and_full_trend(
    frame, scorer, places, capsys
):
    title = "A good but very long headline " * 5
    timestamps = ["2025-03-03T12:00:00", "2025-03-04T08:00:00"]
    rows = [
        (n, NOON, json.dumps({"title": title, "timestamp": ts}).encode())
        for n, ts in enumerate(timestamps)
    ]
    output, checkpoint = places
    with replay_by(frame(MESSAGE_SCHEMA, rows), F.col("arrival_seq")) as replay:
        sink_paths = {
            "trend_path": f"{output}/trend",
            "screens_path": f"{output}/screens",
        }
        replay.feed(
            scoring.scoring_job(
                replay.stream, scorer, f"{output}/table", checkpoint, **sink_paths
            )
        )
    stdout = capsys.readouterr().out
    assert stdout.count(title) == 2
    assert stdout.rpartition("window_start")[2].count("positive") == 10


def test_closed_windows_include_pre_epoch_articles(frame, places):
    rows = [
        ("1969-07-20T20:17:00", "positive", 0.5),
        ("2025-03-03T12:00:00", "neutral", 0.0),
    ]
    scored_df = frame("timestamp string, sentiment string, sentiment_score float", rows)
    with replay_by(scored_df, F.lit(0)) as replay:
        windows_df = replay.feed(trends.closed_windows_job(replay.stream, *places))
    assert_rows(
        windows_df.select("window_start"),
        [(datetime(1969, 7, 20, 20, 13 + n),) for n in range(5)],
    )


def test_urls_expire_after_exactly_one_day_and_are_evicted_from_state(
    spark, frame, places
):
    day = timedelta(days=1)
    microsecond = timedelta(microseconds=1)
    polls = [
        (NOON, ["steady", "returns", "once"]),
        (NOON + day, ["steady"]),
        (NOON + day + microsecond, ["returns"]),
        (NOON + 9 * day, ["steady"]),
        (NOON + 10 * day, ["last"]),
    ]
    rows = [
        (n, fetched_at, "ok", None, [{"url": url} for url in urls])
        for n, (fetched_at, urls) in enumerate(polls)
    ]
    with replay_by(frame("feed_responses", rows), F.col("poll_id")) as replay:
        deduplicated_df = replay.feed(ingest.expiring_dedup_job(replay.stream, *places))
    assert_rows(
        deduplicated_df.select("poll_id", "id"),
        [
            (0, "steady"),
            (0, "returns"),
            (0, "once"),
            (2, "returns"),
            (3, "steady"),
            (4, "last"),
        ],
    )
    state_keys_df = (
        spark.read.format("statestore").load(places[1]).select("key.id").distinct()
    )
    assert_rows(state_keys_df, [("steady",), ("last",)])


def test_scoring_output_is_consistent_across_sinks(
    spark, awkward_dir, scorer, places, caplog
):
    output, checkpoint = places
    topic = FolderTopic(spark, f"{output}/topic")
    caplog.set_level("INFO", "moodwire")
    with replay_in_order(
        read_table(spark, awkward_dir, "raw_messages"), "arrival_seq"
    ) as replay:
        job = scoring.scoring_job(
            replay.stream,
            scorer,
            f"{output}/table",
            checkpoint,
            topic=topic,
            trend_path=f"{output}/trend",
            table_name="news",
            screens_path=f"{output}/screens",
        )
        for _ in replay.deliveries():
            job.catch_up()
            assert spark.table("news").count() == job.result().count()
        delete_last_commit(checkpoint)
        job.catch_up()

    stored_df = spark.table("news").select("arrival_seq", *SCORED_COLUMNS)
    assert_matches_sql(stored_df, streams_sql.HEADLINE_SCORING_STREAM, awkward_dir)
    assert_matches_sql(
        spark.table("news_trend"), streams_sql.SENTIMENT_TREND_STREAM, awkward_dir
    )
    published_by_seq = {
        seq: json.loads(value) for seq, _, value in collect_sorted_rows(topic.read())
    }
    assert len(published_by_seq) == topic.read().count() == stored_df.count()
    for seq, *fields in collect_sorted_rows(stored_df):
        non_null_fields = {
            name: value
            for name, value in zip(SCORED_COLUMNS, fields)
            if value is not None
        }
        assert published_by_seq[seq] == pytest.approx(non_null_fields)
    assert "rows stored" in caplog.text


def test_partial_write_failure_stops_job_and_is_retried_on_restart(
    spark, awkward_dir, scorer, places
):
    messages_df = read_table(spark, awkward_dir, "raw_messages").repartition(4)
    output, checkpoint = places
    with replay_in_order(messages_df, "arrival_seq") as replay:
        failing_value = F.when(
            F.col("arrival_seq") == 2**62, F.raise_error("disk full")
        ).otherwise(F.col("value"))
        failing_df = replay.stream.withColumn("value", failing_value)
        job = scoring.scoring_job(failing_df, scorer, output, checkpoint)
        with pytest.raises(StreamingQueryException, match="disk full"):
            replay.feed(job)
        assert 0 < job.result().count() < messages_df.count()
        scoring.scoring_job(replay.stream, scorer, output, checkpoint).catch_up()
    assert_rows(
        job.result().select("arrival_seq"),
        collect_sorted_rows(messages_df.select("arrival_seq")),
    )


def test_sink_failure_stops_all_queries(spark, frame, scorer, tmp_path, monkeypatch):
    source = FolderTopic(spark, str(tmp_path / "raw"))
    source.publish(frame("arrival_seq bigint, value string", [(1, "{}")]), 0)
    monkeypatch.setattr(PartitionedSnapshotTable, "upsert", lambda *_: 1 / 0)
    table_path, checkpoint, trend_path = (
        str(tmp_path / name) for name in ("table", "checkpoint", "trend")
    )
    job = scoring.scoring_job(
        source.read_stream(), scorer, table_path, checkpoint, trend_path=trend_path
    )
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        job.run("100 milliseconds")
    assert spark.streams.active == []


def test_sink_rejects_stream_with_different_checkpoint(spark, frame, tmp_path):
    frame(MESSAGE_SCHEMA, [(1, NOON, b"{}")]).write.parquet(str(tmp_path / "in"))
    messages_df = stream_folder(spark, str(tmp_path / "in"), MESSAGE_SCHEMA)
    output = str(tmp_path / "out")
    dashboard.recent_articles_job(
        messages_df, output, str(tmp_path / "first")
    ).catch_up()
    with pytest.raises(StreamingQueryException, match="another job or checkpoint"):
        dashboard.recent_articles_job(
            messages_df, output, str(tmp_path / "second")
        ).catch_up()


def test_replayed_batch_is_not_stored_or_logged_twice(spark, frame, places):
    rows = [(5, NOON, b"{}"), (7, NOON, b"cut {"), (6, NOON + timedelta(days=3), None)]
    with replay_by(frame(MESSAGE_SCHEMA, rows), F.dayofyear("received_at")) as replay:
        job = scoring.message_log_job(replay.stream, *places)
        replay.feed(job)
        delete_last_commit(places[1])
        job.catch_up()
    assert_rows(job.result().drop("batch_date"), [(0, 2, 1, 5, 7), (1, 1, 1, 6, 6)])
    assert spark.read.parquet(f"{places[0]}/messages/batch-*").count() == 3


def test_closed_windows_count_all_articles_within_watermark(spark, data_dir):
    scored_df = with_event_time(read_table(spark, data_dir, "scored_articles"))
    articles = sorted(
        collect_sorted_rows(
            scored_df.select(
                "arrival_seq", "event_time", "sentiment", "sentiment_score"
            )
        )
    )
    watermark_delay = timedelta(minutes=10)
    minute = timedelta(minutes=1)
    all_scores, on_time_scores, max_event_time = (
        defaultdict(list),
        defaultdict(list),
        datetime.min + watermark_delay,
    )
    for _, event_time, label, score in articles:
        for offset in range(5):
            window_key = (
                event_time.replace(second=0, microsecond=0) - offset * minute,
                label,
            )
            all_scores[window_key].append(score)
            if event_time >= max_event_time - watermark_delay:
                on_time_scores[window_key].append(score)
        max_event_time = max(max_event_time, event_time)

    output_rows = collect_sorted_rows(
        streams.closed_trend_windows_stream(spark, data_dir)
    )
    output_keys = [(start, label) for start, _, label, _, _ in output_rows]
    closed_keys = {
        key
        for key in all_scores
        if key[0] + 5 * minute <= max_event_time - watermark_delay
    }
    assert len(set(output_keys)) == len(output_keys)
    assert closed_keys & on_time_scores.keys() <= set(output_keys) <= closed_keys
    for start, end, label, count, mean in output_rows:
        scores = all_scores[start, label]
        assert end == start + 5 * minute
        assert len(on_time_scores[start, label]) <= count <= len(scores)
        assert count < len(scores) or mean == pytest.approx(sum(scores) / count)


def test_late_article_rewrites_only_its_daily_trend_partition(frame, places):
    rows = [
        (0, "2025-03-03T12:00:00", 0.5),
        (0, "2025-03-05T12:00:30", 0.25),
        (1, "2025-03-03T12:04:59", 1.0),
    ]
    scored_df = frame("batch int, timestamp string, sentiment_score float", rows)
    with replay_by(
        scored_df.withColumn("sentiment", F.lit("positive")), F.col("batch")
    ) as replay:
        trend_df = replay.feed(trends.trend_job(replay.stream, *places))
    assert sorted(Path(path).parts[-3][-1] for path in trend_df.inputFiles()) == [
        "0",
        "1",
    ]
    window_counts_df = trend_df.groupBy("article_count", "avg_score").count()
    assert_rows(
        window_counts_df, [(1, 0.25, 5), (1, 0.5, 4), (2, 0.75, 1), (1, 1.0, 4)]
    )


def test_source_mood_ignores_replayed_rows_without_recomputation(
    frame, places, monkeypatch
):
    monkeypatch.setattr(trends, "broadcast_if_small", lambda _: 1 / 0)
    rows = [
        (0, 1, "positive", 0.5),
        (0, 2, "negative", -0.25),
        (1, 2, "negative", -0.25),
        (1, 3, "negative", -1.0),
    ]
    scored_df = frame(
        "batch int, arrival_seq bigint, sentiment string, sentiment_score float", rows
    )
    with replay_by(
        scored_df.withColumn("source", F.lit("Wire")), F.col("batch")
    ) as replay:
        moods_df = replay.feed(trends.source_mood_job(replay.stream, *places))
    assert_rows(
        moods_df, [("Wire", 3, (0.5 * 0.9 - 0.025) * 0.9 - 0.1, 3, "negative", 2)]
    )


def test_source_mood_counts_all_rows_from_out_of_order_batches(frame, places):
    rows = [(n < 50, "Wire", n, "positive", n / 128) for n in range(100)] + [
        (False, None, 200, "neutral", 0.0)
    ]
    schema = "late boolean, source string, arrival_seq bigint, sentiment string, sentiment_score float"
    with replay_by(frame(schema, rows), F.col("late").cast("int")) as replay:
        moods_df = replay.feed(trends.source_mood_job(replay.stream, *places))
    expected_ewma = sum(0.1 * n / 128 * 0.9 ** (99 - n) for n in range(100))
    assert_rows(
        moods_df,
        [
            ("Wire", 100, expected_ewma, 99, "positive", 100),
            ("unknown", 1, 0.0, 200, "neutral", 1),
        ],
    )


def test_late_comment_merges_bursts_across_week_boundary(frame, places):
    # Weekly partitions start on Thursday.
    midnight = datetime(2025, 3, 6)
    minute = timedelta(minutes=1)
    rows = [(0, -40, 1), (0, 20, None), (0, 51, 5), (1, -10, 0)]
    comments_df = frame(
        "batch int, video_title string, posted_at timestamp, sentiment int",
        [
            (batch, "Alpha", midnight + offset * minute, label)
            for batch, offset, label in rows
        ],
    )
    with replay_by(comments_df, F.col("batch")) as replay:
        bursts_df = replay.feed(comments.comment_bursts_job(replay.stream, *places))
    assert_rows(
        bursts_df,
        [
            ("Alpha", midnight - 40 * minute, midnight + 20 * minute, 3, 0.5),
            ("Alpha", midnight + 51 * minute, midnight + 51 * minute, 1, None),
        ],
    )


def test_duplicate_and_late_exports_are_counted_once(spark, tmp_path, places):
    landing_dir = tmp_path / "landing"
    job = comments.trailer_totals_job(
        stream_export_lines(spark, str(landing_dir)), *places
    )
    (landing_dir / "a.csv").write_text("v,Alpha,t,x,y,1\nv,Alpha\n")
    for subdir in ("resent", "resent later"):
        (landing_dir / subdir).mkdir()
        shutil.copy(landing_dir / "a.csv", landing_dir / subdir)
        job.catch_up()
    (landing_dir / "old.csv").write_text("v,Alpha,t,x,y,1\r\nv,Beta,t,x,y,-1")
    os.utime(landing_dir / "old.csv", (1_000_000, 1_000_000))
    job.catch_up()
    assert_rows(job.result(), [("Alpha", 3, 2, 2, 2), ("Beta", 1, 1, -1, 1)])


def test_distinct_exports_with_same_name_are_counted_and_written_incrementally(
    spark, tmp_path, places
):
    landing_dir = tmp_path / "landing"
    job = comments.trailer_totals_job(
        stream_export_lines(spark, str(landing_dir)), *places, buckets=5, view="totals"
    )
    for day, titles in [("d1", range(40)), ("d2", [0])]:
        (landing_dir / day).mkdir()
        (landing_dir / day / "export.csv").write_text(
            "".join(f"v,T{title}\n" for title in titles)
        )
        job.catch_up()
    totals_df = spark.sql("SELECT * FROM totals")
    assert_rows(
        totals_df.groupBy("comment_count", "file_count").count(),
        [(1, 1, 39), (2, 2, 1)],
    )
    assert (
        len(totals_df.inputFiles()) == 5 + 1
        and spark.read.parquet(f"{places[0]}/totals").count() == 40 + 1
    )
    assert "Exchange" not in physical_plan(totals_df)
