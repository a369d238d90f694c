"""Tests for duplicate batch delivery and Kafka record ordering. No broker is required."""

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from moodwire import cli
from moodwire.plans import streams_sql
from moodwire.sources.tables import read_table
from moodwire.sources.topics import FolderTopic
from moodwire.streaming import system
from moodwire.streaming.delivery import delivery_counts, delivery_job
from moodwire.streaming.inbox import subscribe
from moodwire.streaming.replay import replay_by, replay_in_order
from tests.compare import assert_matches_sql, assert_rows, collect_sorted_rows
from tests.faults import FakeKafkaTopic, delete_last_commit

NOON = datetime(2025, 3, 3, 12)
# Synthetic articles. Rows that differ only in sequence number are distinct articles, not duplicates.
ARTICLES = [(seq, "a", "good", None, None, None) for seq in (0, 1, 2)] + [
    (seq, *[None] * 5) for seq in (3, 4)
]
LABELLED = [("good", "positive", 3)] * 3 + [(None, "neutral", 2)] * 2


def test_orders_records_by_timestamp_partition_and_full_offset(spark, tmp_path):
    positions = [
        (2**31 - 1, 2**63 - 1, datetime(1969, 12, 31)),
        (0, 7, datetime(1970, 1, 1)),
    ]
    positions += [
        (0, offset, NOON) for offset in (0, 2046, 2047, 2048, 2049, 10**12, 2**63 - 1)
    ]
    positions += [
        (4096, 0, NOON),
        (1, 0, NOON + timedelta(milliseconds=1)),
        (0, 1, datetime(2200, 1, 1)),
    ]
    topic = FakeKafkaTopic(spark, tmp_path / "topic")
    # Keys set by other producers must not be used for deduplication.
    topic.add(
        [
            (b"one key", bytes([seq]), *position)
            for seq, position in enumerate(positions)
        ][::-1]
    )
    consumer_job, _ = subscribe(topic, str(tmp_path / "inbox"))
    consumer_job.catch_up()
    for messages_df in (topic.read(), consumer_job.result()):
        assert_rows(
            messages_df,
            [
                (seq, timestamp, bytes([seq]))
                for seq, (*_, timestamp) in enumerate(positions)
            ],
        )


@pytest.mark.parametrize("memory", [None, "7 days"])
def test_deduplicates_republished_batch_and_keeps_sequence_contiguous(
    spark, frame, tmp_path, memory
):
    topic = FakeKafkaTopic(spark, tmp_path / "topic")
    batch_df = frame("arrival_seq bigint, value string", [(0, "same"), (1, "same")])
    for batch_ids in ([0, 0], [0], [1]):
        for batch_id in batch_ids:
            topic.publish(batch_df, batch_id)
        topic.add([(None, b"unkeyed", 9, len(topic.records()), datetime(1970, 1, 1))])
        (
            consumer_job := subscribe(topic, str(tmp_path / "inbox"), memory).job
        ).catch_up()
        delete_last_commit(tmp_path / "inbox")
    assert len(topic.records()) == 11
    expected_values = [
        b"unkeyed",
        b"same",
        b"same",
        b"unkeyed",
        b"unkeyed",
        b"same",
        b"same",
    ]
    assert_rows(
        consumer_job.result().select("arrival_seq", "value"), enumerate(expected_values)
    )
    assert_rows(topic.read().groupBy("value").count(), [(b"same", 4), (b"unkeyed", 3)])


@pytest.mark.parametrize("memory", [None, "7 days"])
def test_first_occurrence_determines_message_order_across_tasks(
    spark, tmp_path, memory
):
    topic = FakeKafkaTopic(spark, tmp_path / "topic")
    records = [
        (
            f"moodwire/p/0/{seq}".encode(),
            bytes([seq]),
            0,
            20 * attempt + seq,
            NOON + timedelta(seconds=attempt),
        )
        for attempt in range(2)
        for seq in range(20)
    ]
    # Each file contains the first delivery of some messages and the redelivery of the others.
    topic.add(records[0:20:2] + records[21::2])
    topic.add(records[1:20:2] + records[20::2])
    (consumer_job := subscribe(topic, str(tmp_path / "inbox"), memory).job).catch_up()
    assert_rows(consumer_job.result(), [(seq, NOON, bytes([seq])) for seq in range(20)])


def test_running_consumer_cleans_up_delivered_batches(spark, tmp_path):
    topic = FakeKafkaTopic(spark, tmp_path / "topic")
    consumer_job = subscribe(topic, str(tmp_path / "inbox")).job
    for offset in range(3):
        topic.add([(None, None, 0, offset, NOON)])
        consumer_job.catch_up()
    assert_rows(consumer_job.result(), [(seq, NOON, None) for seq in range(3)])
    assert len(list(tmp_path.glob("inbox/fetched/batch-*"))) == 1


def test_news_system_counts_each_article_once_despite_kafka_duplicates(
    spark, awkward_dir, scorer, places, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        system,
        "open_topic",
        lambda _, location, __: FakeKafkaTopic(spark, tmp_path / location[-8:]),
    )
    with replay_in_order(
        read_table(spark, awkward_dir, "feed_payloads"), "poll_id"
    ) as replay:
        for _ in replay.deliveries():
            (
                job := system.news_system_job(
                    replay.stream, scorer, *places, "kafka://broker.example:9092"
                )
            ).catch_up()
            delete_last_commit(places[1])
    labels_df = (
        job.result()
        .filter("panel = 'labels'")
        .select("sentiment", "article_count", "share")
    )
    assert_matches_sql(labels_df, streams_sql.FEED_TO_DASHBOARD_STREAM, awkward_dir)
    stored_count = spark.read.parquet(f"{places[0]}/{system.TABLE}").count()
    assert stored_count == sum(count for _, count, _ in collect_sorted_rows(labels_df))
    for name in (system.RAW_TOPIC, system.SCORED_TOPIC):
        assert len(FakeKafkaTopic(spark, tmp_path / name[-8:]).records()) > stored_count


@pytest.mark.parametrize("memory", [None, "7 days"])
def test_folder_topic_duplicates_are_read_but_stored_and_counted_once(
    spark, frame, scorer, places, tmp_path, memory
):
    topics = [FolderTopic(spark, str(tmp_path / name)) for name in ("raw", "scored")]
    with replay_by(frame("raw_articles", ARTICLES), F.col("arrival_seq") % 2) as replay:
        for step in replay.deliveries():
            (
                job := delivery_job(
                    replay.stream, scorer, *topics, *places, memory=memory
                )
            ).catch_up()
            delete_last_commit(places[1])
            for topic in topics[step:]:
                topic.publish(
                    topic.read().filter(F.col("arrival_seq") % 2 == step), 1000 + step
                )
        job.catch_up()
    assert_rows(job.result().select("title", "sentiment", "label_count"), LABELLED)
    assert_rows(delivery_counts(*topics), [(seq, 2 - seq % 2, 2) for seq in range(5)])


def test_deliver_and_dashboard_commands_run_over_kafka(
    spark, frame, run, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        cli,
        "open_topic",
        lambda _, location, __: FakeKafkaTopic(spark, tmp_path / location[-8:]),
    )
    (tmp_path / "words.txt").write_text("good\t1.9\n")
    frame("raw_articles", ARTICLES).write.parquet(f"{tmp_path}/in")
    job_args = f"--output {tmp_path}/out --checkpoint {tmp_path}/state --once"
    broker = "kafka://broker.example:9092"
    for _ in range(2):
        run(
            f"deliver --input {tmp_path}/in {job_args} --lexicon {tmp_path}/words.txt --broker {broker} --table sent"
        )
        delete_last_commit(tmp_path / "state")
    counts_df = spark.sql(
        "SELECT title, sentiment, label_count FROM sent JOIN sent_counts USING (sentiment)"
    )
    assert_rows(counts_df, LABELLED)
    job_args = f"--output {tmp_path}/panels --checkpoint {tmp_path}/shown --once"
    run(
        f"dashboard --input {broker}/{system.SCORED_TOPIC} {job_args} --table sent_panels"
    )
    assert_rows(spark.sql("SELECT sum(article_count) FROM sent_panels"), [(5,)])
    values = [
        json.loads(record["value"])
        for record in FakeKafkaTopic(spark, tmp_path / system.RAW_TOPIC).records()
    ]
    assert len(values) == 10 and all(len(value) == 5 for value in values)
