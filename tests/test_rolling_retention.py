"""Tests for rolling retention on the scoring stream's output table."""

import json
from datetime import UTC, datetime

import pytest

from moodwire.jobs.retention import RollingRetention, article_history
from moodwire.sources.articles import SCORED_TABLE_SCHEMA, open_scored_table
from moodwire.sources.plain import ParquetTable
from moodwire.sources.tables import MESSAGE_SCHEMA
from moodwire.sources.topics import FolderTopic
from moodwire.streaming.scoring import Keep, scoring_job
from tests.compare import assert_rows
from tests.faults import delete_last_commit, interrupted_after


def message(seq: int, received_at: datetime | None, timestamp: str | None) -> tuple:
    return (
        seq,
        received_at,
        json.dumps(
            {"id": f"u{seq}", "title": "Title", "timestamp": timestamp}
        ).encode(),
    )


def march(day: int) -> datetime:
    return datetime(2025, 3, day, 1)


def read_history(spark, output: str):
    history_df = article_history(
        open_scored_table(spark, f"{output}/table"), f"{output}/totals"
    )
    return history_df.select("period", "expired_count", "kept_count")


FIRST = [
    message(1, march(4), "2025-03-03T23:59:59.999999"),
    message(2, march(5), "2025-03-04T00:00:00"),
]
EXPECTED_INITIAL_HISTORY = [("2025-03-03", 1, 0), ("2025-03-04", 0, 1)]


@pytest.fixture
def deliver(spark, frame, scorer, places, tmp_path):
    """Return a function that publishes any given messages and restarts the job, retaining one previous day."""
    (output, checkpoint), topic = places, FolderTopic(spark, str(tmp_path / "raw"))

    def run_job(messages: list[tuple], table_name: str | None = None):
        if messages:
            topic.publish(frame(MESSAGE_SCHEMA, messages).coalesce(1), messages[0][0])
        keep = Keep.in_output(output, 1)
        scoring_job(
            topic.read_stream(),
            scorer,
            f"{output}/table",
            checkpoint,
            table_name=table_name,
            keep=keep,
        ).catch_up()
        return read_history(spark, output)

    return run_job


def test_retention_cutoff_advances_monotonically_with_broker_time(spark, deliver):
    assert_rows(deliver(FIRST, "rolling"), EXPECTED_INITIAL_HISTORY)
    edge_cases = [
        message(3, march(2), "2025-03-03T08:00"),
        message(4, march(2), "2999-01-01"),
        message(5, None, "junk"),
    ]
    stable_history = [("2025-03-03", 2, 0), ("2999-01-01", 0, 1), ("undated", 0, 1)]
    assert_rows(deliver(edge_cases, "rolling"), [*stable_history, ("2025-03-04", 0, 1)])
    next_day = [message(6, march(6), "2025-03-06")]
    assert_rows(
        deliver(next_day, "rolling"),
        [*stable_history, ("2025-03-04", 1, 0), ("2025-03-06", 0, 1)],
    )
    assert_rows(spark.sql("SELECT arrival_seq FROM rolling"), [(4,), (5,), (6,)])


def test_future_broker_timestamp_does_not_expire_current_rows(deliver):
    today = datetime.now(UTC).date().isoformat()
    assert_rows(deliver([message(1, datetime(2200, 1, 1), today)]), [(today, 0, 1)])


@pytest.mark.parametrize("writes", [1, 2])
def test_failed_or_replayed_batch_is_counted_once(deliver, places, writes):
    with interrupted_after(writes, (ParquetTable, "append")), pytest.raises(
        Exception, match="Interrupted"
    ):
        deliver(FIRST)
    assert_rows(deliver([]), EXPECTED_INITIAL_HISTORY)
    delete_last_commit(places[1])
    assert_rows(deliver([]), EXPECTED_INITIAL_HISTORY)


def test_rejects_missing_date_partitions_and_negative_retention(spark, tmp_path):
    with pytest.raises(ValueError, match="event_date"):
        RollingRetention(
            ParquetTable(spark, f"{tmp_path}/flat", SCORED_TABLE_SCHEMA),
            f"{tmp_path}/totals",
            1,
        )
    with pytest.raises(ValueError, match="-1 days"):
        RollingRetention(
            open_scored_table(spark, f"{tmp_path}/dated"), f"{tmp_path}/totals", -1
        )


def test_cli_keep_days_zero_retains_only_current_day(
    spark, frame, lexicon, run, places, tmp_path
):
    FolderTopic(spark, f"{tmp_path}/raw").publish(
        frame(MESSAGE_SCHEMA, [*FIRST, message(3, march(5), "2025-03-05")]), 0
    )
    lexicon.write.parquet(f"{tmp_path}/lexicon")
    run(
        f"score --input {tmp_path}/raw --lexicon {tmp_path}/lexicon --topic {tmp_path}/scored "
        f"--output {places[0]} --checkpoint {places[1]} --keep-days 0 --once"
    )
    assert_rows(
        read_history(spark, places[0]),
        [("2025-03-03", 1, 0), ("2025-03-04", 1, 0), ("2025-03-05", 0, 1)],
    )
