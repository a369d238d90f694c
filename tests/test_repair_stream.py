"""Test incremental repair of the scored table using synthetic messages."""

import pytest

from moodwire.jobs.repair import repair_table
from moodwire.sources.articles import (
    copy_to_scored_table,
    open_scored_table,
    with_event_date,
)
from moodwire.sources.committed import AppendTable
from moodwire.sources.plain import ParquetTable
from moodwire.sources.tables import MESSAGE_SCHEMA
from moodwire.sources.topics import FolderTopic
from moodwire.streaming.repair import QUARANTINE_SCHEMA, RESERVED_SEQ_COUNT, repair_job
from tests.compare import assert_rows
from tests.faults import delete_last_commit, interrupted_after
from tests.test_table_upkeep import (
    RETAINED_ARTICLES,
    article,
    list_parquet_files,
    message,
)

FIRST = -RESERVED_SEQ_COUNT


@pytest.fixture
def table(frame, tmp_path) -> ParquetTable:
    return copy_to_scored_table(
        frame("scored_articles", RETAINED_ARTICLES), f"{tmp_path}/table"
    )


@pytest.fixture
def topic(spark, tmp_path) -> FolderTopic:
    return FolderTopic(spark, f"{tmp_path}/topic")


def test_later_batch_prunes_date_partitions_and_continues_sequence(
    spark, frame, table, topic, places, tmp_path
):
    job = repair_job(topic.read_stream(), table, *places)
    topic.publish(
        frame(MESSAGE_SCHEMA, [message(1), message(2, id="u7"), message(3, id="")]), 0
    )
    job.catch_up()
    backups = {
        file: file.read_bytes()
        for file in list_parquet_files(tmp_path / "table/event_date=2025-03-06")
    }
    for file, content in backups.items():
        # Deliberately corrupt the file so that any read of it fails.
        file.write_bytes(bytes(len(content)))
    next_batch = [
        message(4),
        message(5, id="u4", timestamp="2025-03-05T12:00:00"),
        message(6, timestamp="2025-03-05"),
    ]
    topic.publish(frame(MESSAGE_SCHEMA, next_batch), 1)
    job.catch_up()
    for file, content in backups.items():
        file.write_bytes(content)
    assert_rows(
        job.result().select("message_seq", "arrival_seq"), [(1, FIRST), (6, FIRST + 1)]
    )
    assert_rows(
        AppendTable(spark, f"{places[0]}/quarantine", QUARANTINE_SCHEMA).read(),
        [(*message(3, id=""), "no_id")],
    )


@pytest.mark.parametrize(
    "written", ["arrival_seq > 0", "arrival_seq % 2 = 0", "arrival_seq < 0"]
)
def test_retry_appends_only_missing_rows_with_same_sequence_numbers(
    frame, table, topic, places, monkeypatch, written
):
    topic.publish(
        frame(MESSAGE_SCHEMA, [message(seq, id=f"lost{seq}") for seq in range(6)]), 0
    )
    original_write = ParquetTable._write
    with monkeypatch.context() as patch, interrupted_after(1, (ParquetTable, "append")):
        patch.setattr(
            ParquetTable,
            "_write",
            lambda self, df: original_write(self, df.filter(written)),
        )
        with pytest.raises(Exception, match="Interrupted"):
            repair_job(topic.read_stream(), table, *places).catch_up()
    (job := repair_job(topic.read_stream(), table, *places)).catch_up()
    assert_rows(
        job.result().select("message_seq", "arrival_seq"),
        [(seq, FIRST + seq) for seq in range(6)],
    )
    assert table.read().count() == len(RETAINED_ARTICLES) + 6


def test_interleaved_full_repair_does_not_duplicate_articles_or_sequence_numbers(
    frame, table, topic, places, tmp_path
):
    job = repair_job(topic.read_stream(), table, *places)
    for seq in range(3):
        topic.publish(frame(MESSAGE_SCHEMA, [message(seq, id=f"lost{seq}")]), seq)
        if seq == 1:
            repair_table(topic.read(), table, f"{tmp_path}/whole")
        job.catch_up()
    restored_df = table.read().filter("id LIKE 'lost%'").select("id", "arrival_seq")
    assert_rows(restored_df, [("lost0", FIRST), ("lost1", -1), ("lost2", FIRST + 1)])


def test_repair_command_sees_external_appends_to_catalog_table(
    spark, frame, table, topic, run, tmp_path
):
    catalog_table = open_scored_table(spark, table.folder.uri, "mended")
    command = f"repair-new --input {tmp_path}/topic --stored {table.folder.uri} --table mended --once"
    for seq in range(2):
        assert catalog_table.read().count() == len(RETAINED_ARTICLES) + 2 * seq
        table.append(
            with_event_date(frame("scored_articles", [article(20 + seq, None)]))
        )
        topic.publish(
            frame(
                MESSAGE_SCHEMA,
                [message(seq, id=f"u2{seq}"), message(10 + seq, id=f"lost{seq}")],
            ),
            seq,
        )
        run(f"{command} --output {tmp_path}/out --checkpoint {tmp_path}/state")
        delete_last_commit(tmp_path / "state")
    assert_rows(
        spark.sql("SELECT id FROM mended WHERE arrival_seq < 0"),
        [("lost0",), ("lost1",)],
    )
