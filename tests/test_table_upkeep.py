"""Tests for retention and repair of the scored table, including recovery from interruptions at every step."""

import itertools
import json
from contextlib import suppress
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from moodwire.jobs.repair import repair_table
from moodwire.jobs.retention import article_history, expire_articles, merge_small_files
from moodwire.operators.archive import STORED_COLUMNS, find_unused_seq_range
from moodwire.sources.articles import open_scored_table, with_event_date
from moodwire.sources.plain import ParquetTable
from moodwire.sources.storage import Folder
from moodwire.sources.tables import MESSAGE_SCHEMA
from moodwire.sources.topics import FolderTopic
from tests.compare import assert_rows, collect_sorted_rows
from tests.faults import Interrupted, interrupted_after

RETENTION_CUTOFF = datetime(2025, 3, 5, 12)


def article(
    seq: int, timestamp: str | None, score: float = 0.5, source: str | None = "Wire"
) -> tuple:
    return seq, f"u{seq}", "Title", None, source, timestamp, "positive", score


EXPIRED_ARTICLES = [
    article(1, "2025-03-04T10:00:00", 0.25),
    article(1, "2025-03-04T10:00:00", 0.25),
    article(2, "2025-03-05T01:00:00+02:00", 0.75),
    article(3, "2025-03-05T11:59:59.999999", 1.0),
]
RETAINED_ARTICLES = [
    article(4, "2025-03-05T12:00:00"),
    article(4, "2025-03-05T12:00:00"),
    article(5, "2025-03-06T00:00:00Z", source=None),
    article(6, "yesterday"),
    article(7, None),
]
EXPECTED_HISTORY = [
    ("2025-03-04", "Wire", "positive", 2, 0, 0.5),
    ("2025-03-05", "Wire", "positive", 1, 1, 0.75),
    ("2025-03-06", "unknown", "positive", 0, 1, 0.5),
    ("undated", "Wire", "positive", 0, 2, 0.5),
]


@pytest.fixture
def stored(spark, frame, tmp_path):
    """Return a helper that appends articles to a table in the given folder, as the scoring stream would."""

    def append_articles(
        rows: list[tuple], folder: str = "table", name: str | None = None
    ) -> ParquetTable:
        table = open_scored_table(spark, str(tmp_path / folder), name)
        table.append(with_event_date(frame("scored_articles", rows).coalesce(1)))
        return table

    return append_articles


def list_parquet_files(folder: Path) -> set[Path]:
    return set(folder.rglob("*.parquet"))


def message(seq: int, **overrides) -> tuple:
    valid_payload = {
        "id": "new",
        "title": f"Message {seq}",
        "sentiment": "neutral",
        "sentiment_score": 0,
    }
    return seq, RETENTION_CUTOFF, json.dumps(valid_payload | overrides).encode()


@pytest.mark.parametrize("name", [None, "retained"])
def test_expire_deletes_rows_from_data_files_without_reading_later_partitions(
    spark, stored, tmp_path, name
):
    table = stored(EXPIRED_ARTICLES + RETAINED_ARTICLES, "a b", name)
    totals_path = str(tmp_path / "totals")
    (later_file,) = list_parquet_files(tmp_path / "a b/event_date=2025-03-06")
    original_bytes = later_file.read_bytes()
    # Corrupt the file so that any attempt to read it fails.
    later_file.write_bytes(bytes(len(original_bytes)))
    expire_articles(
        table,
        totals_path,
        RETENTION_CUTOFF.replace(hour=14, tzinfo=timezone(timedelta(hours=2))),
    )
    later_file.write_bytes(original_bytes)
    assert_rows(
        spark.read.parquet(*map(str, list_parquet_files(tmp_path / "a b"))).select(
            *STORED_COLUMNS
        ),
        RETAINED_ARTICLES,
    )
    assert_rows(table.read().select(*STORED_COLUMNS), RETAINED_ARTICLES)
    assert_rows(article_history(table, totals_path), EXPECTED_HISTORY)
    assert (
        len(
            list_parquet_files(tmp_path / "_replaced")
            - set(tmp_path.glob("_replaced/*/record/*"))
        )
        == 2
    )


def test_expire_is_idempotent_but_expires_late_arriving_articles(stored, tmp_path):
    table = stored(EXPIRED_ARTICLES + RETAINED_ARTICLES)
    totals_path = str(tmp_path / "totals")
    expire_articles(table, totals_path, RETENTION_CUTOFF)
    files_before = list_parquet_files(tmp_path)
    for cutoff in (RETENTION_CUTOFF, RETENTION_CUTOFF - timedelta(days=1)):
        expire_articles(table, totals_path, cutoff)
    assert list_parquet_files(tmp_path) == files_before
    expire_articles(
        stored([article(8, "2025-03-04T00:00:00")]), totals_path, RETENTION_CUTOFF
    )
    assert_rows(
        article_history(table, totals_path),
        [("2025-03-04", "Wire", "positive", 3, 0, 0.5), *EXPECTED_HISTORY[1:]],
    )


def test_expire_counts_articles_exactly_once_when_interrupted_at_any_step(
    spark, stored, tmp_path
):
    for call_count in itertools.count(1):
        table = stored(EXPIRED_ARTICLES + RETAINED_ARTICLES, f"table{call_count}")
        totals_path = str(tmp_path / f"totals{call_count}")
        try:
            with interrupted_after(
                call_count, (ParquetTable, "append"), (Folder, "rename")
            ):
                expire_articles(table, totals_path, RETENTION_CUTOFF)
            break
        except Interrupted:
            assert set(RETAINED_ARTICLES) <= set(
                collect_sorted_rows(table.read().select(*STORED_COLUMNS))
            )
        if call_count == 2:
            with pytest.raises(RuntimeError, match="unfinished"):
                article_history(table, totals_path)
        table = open_scored_table(spark, table.folder.uri)
        expire_articles(
            table, totals_path, RETENTION_CUTOFF - timedelta(days=call_count % 2)
        )
        assert_rows(article_history(table, totals_path), EXPECTED_HISTORY)
        assert_rows(table.read().select(*STORED_COLUMNS), RETAINED_ARTICLES)
    assert call_count == 7


def test_expire_command_preserves_unpartitioned_layout_and_extra_columns(
    spark, frame, run, tmp_path, capsys
):
    frame("scored_articles", EXPIRED_ARTICLES + RETAINED_ARTICLES).withColumn(
        "note", F.lit("mine")
    ).write.parquet(f"{tmp_path}/flat")
    path_args = f"--input {tmp_path}/flat --output {tmp_path}/totals"
    run(f"expire {path_args} --cut-off 2025-03-05T12:00:00Z")
    assert_rows(
        spark.read.parquet(f"{tmp_path}/flat"),
        [(*row, "mine") for row in RETAINED_ARTICLES],
    )
    run(f"expire {path_args}")
    assert capsys.readouterr().out.count("positive") == len(EXPECTED_HISTORY)
    with pytest.raises(SystemExit, match="no table"):
        run(f"expire --input {tmp_path}/mistyped --output {tmp_path}/totals")
    with pytest.raises(SystemExit, match="inside the table"):
        run(f"expire --input {tmp_path}/flat --output {tmp_path}/flat/totals")


def test_fully_expired_table_accepts_new_appends(stored, tmp_path):
    totals_path = str(tmp_path / "totals")
    expire_articles(stored(EXPIRED_ARTICLES), totals_path, RETENTION_CUTOFF)
    assert not list_parquet_files(tmp_path / "table")
    assert_rows(
        article_history(stored(RETAINED_ARTICLES), totals_path), EXPECTED_HISTORY
    )


@pytest.mark.parametrize("renames", [2, 3, 9])
def test_fully_expired_partition_is_removed_in_one_rename_and_dropped_from_catalog(
    spark, stored, tmp_path, renames
):
    table_name = f"aged_{renames}"
    totals_path = str(tmp_path / "totals")
    for rows in (
        EXPIRED_ARTICLES[:1],
        EXPIRED_ARTICLES[1:2],
        EXPIRED_ARTICLES[2:] + RETAINED_ARTICLES,
    ):
        table = stored(rows, name=table_name)
    with suppress(Interrupted), interrupted_after(renames, (Folder, "rename")):
        expire_articles(table, totals_path, RETENTION_CUTOFF)
    # The first rename records the run; the second moves all three of the partition's files.
    assert not (tmp_path / "table/event_date=2025-03-04").exists()
    expire_articles(table, totals_path, RETENTION_CUTOFF)
    assert (
        spark.sql(f"SHOW PARTITIONS {table_name}")
        .filter("partition LIKE '%2025-03-04'")
        .isEmpty()
    )
    assert_rows(article_history(table, totals_path), EXPECTED_HISTORY)
    assert (
        stored([article(8, "2025-03-04T00:00:00")], name=table_name)
        .read()
        .filter("event_date = '2025-03-04'")
        .count()
        == 1
    )


def test_resumed_expire_retains_uncounted_late_article_in_expiring_partition(
    stored, tmp_path
):
    table = stored(EXPIRED_ARTICLES + RETAINED_ARTICLES)
    totals_path = str(tmp_path / "totals")
    with interrupted_after(1, (Folder, "rename")), pytest.raises(Interrupted):
        expire_articles(table, totals_path, RETENTION_CUTOFF)
    expire_articles(
        stored([article(8, "2025-03-04T00:00:00")]),
        totals_path,
        RETENTION_CUTOFF - timedelta(days=9),
    )
    assert_rows(
        article_history(table, totals_path),
        [("2025-03-04", "Wire", "positive", 2, 1, 0.5), *EXPECTED_HISTORY[1:]],
    )


@pytest.mark.parametrize(("kind", "partitions_left"), [("external", 1), ("managed", 3)])
def test_nested_partitions_with_special_values_are_dropped_from_catalog_unless_managed(
    spark, frame, tmp_path, kind, partitions_left
):
    rows = [
        article(1, "2025-03-04", source="it's 100% a/b"),
        article(2, "2025-03-04", source=None),
        RETAINED_ARTICLES[0],
    ]
    writer = with_event_date(frame("scored_articles", rows)).write.partitionBy(
        "event_date", "source"
    )
    writer.saveAsTable(
        f"nested_{kind}",
        **({"path": f"{tmp_path}/nested"} if kind == "external" else {}),
    )
    expire_articles(
        table := open_scored_table(spark, "unused", f"nested_{kind}"),
        f"{tmp_path}/totals",
        RETENTION_CUTOFF,
    )
    assert_rows(table.read().select(*STORED_COLUMNS), RETAINED_ARTICLES[:1])
    assert spark.sql(f"SHOW PARTITIONS nested_{kind}").count() == partitions_left


def test_merge_small_files_compacts_each_partition_and_preserves_rows(
    stored, run, tmp_path
):
    def count_files_per_partition() -> list[int]:
        return [
            len(list_parquet_files(partition_dir))
            for partition_dir in sorted(tmp_path.glob("table/event_date=*"))
        ]

    for _ in range(3):
        table = stored(EXPIRED_ARTICLES + RETAINED_ARTICLES)
    with interrupted_after(3, (Folder, "rename")), pytest.raises(Interrupted):
        merge_small_files(table, RETENTION_CUTOFF)
    run(f"merge-files --input {tmp_path}/table --cut-off 2025-03-06")
    assert count_files_per_partition() == [1, 1, 3, 3]
    merge_small_files(table, max_bytes=1)
    compacted_files = list_parquet_files(tmp_path / "table/event_date=2025-03-04")
    assert count_files_per_partition() == [1, 1, 3, 3]
    merge_small_files(table)
    assert count_files_per_partition() == [
        1,
        1,
        1,
        1,
    ] and compacted_files <= list_parquet_files(tmp_path / "table")
    assert_rows(
        table.read().select(*STORED_COLUMNS), (EXPIRED_ARTICLES + RETAINED_ARTICLES) * 3
    )


def test_compaction_skips_files_from_incomplete_append(frame, stored):
    table = stored(RETAINED_ARTICLES)
    articles_df = with_event_date(frame("scored_articles", RETAINED_ARTICLES))
    with interrupted_after(1, (ParquetTable, "append")), pytest.raises(Interrupted):
        table.append_once(articles_df, "load")
    merge_small_files(table)
    table.append_once(articles_df, "load")
    assert_rows(table.read().select(*STORED_COLUMNS), RETAINED_ARTICLES * 2)


def test_streams_started_before_or_after_expiry_count_each_article_once(
    spark, stored, run, tmp_path
):
    def run_trend_and_count(table_name: str) -> int:
        path_args = f"--output {tmp_path}/{table_name} --checkpoint {tmp_path}/state/{table_name}"
        run(f"trend --input {tmp_path}/table {path_args} --once --table {table_name}")
        return spark.sql(f"SELECT sum(article_count) / 5 FROM {table_name}").first()[0]

    table = stored(EXPIRED_ARTICLES + RETAINED_ARTICLES)
    assert run_trend_and_count("early") == 7
    expire_articles(table, f"{tmp_path}/totals", RETENTION_CUTOFF)
    stored([article(8, "2025-03-05T20:00:00")])
    assert (run_trend_and_count("early"), run_trend_and_count("late")) == (8, 4)


def test_repair_matches_on_id_and_timestamp_with_null_safe_equality(
    frame, stored, tmp_path
):
    table = stored(RETAINED_ARTICLES)
    messages = [
        message(1, id="u7"),
        message(2, id="u4", timestamp="2025-03-05T12:00:00"),
        message(
            3,
            id="u4",
            timestamp="2025-03-05T12:00:00Z",
            sentiment="negative",
            sentiment_score=1,
        ),
        message(9, id="u4"),
        message(5, id="u4"),
        message(5, id="u4"),
    ]
    expected_restored = [
        (3, -2, "u4", "Message 3", None, None, "2025-03-05T12:00:00Z", "negative", 1.0),
        (5, -1, "u4", "Message 5", None, None, None, "neutral", 0.0),
    ]
    assert_rows(
        repair_table(frame(MESSAGE_SCHEMA, messages), table, f"{tmp_path}/out").table,
        expected_restored,
    )
    assert_rows(
        table.read().select(*STORED_COLUMNS),
        RETAINED_ARTICLES + [row[1:] for row in expected_restored],
    )
    files_before = list_parquet_files(tmp_path / "table")
    assert repair_table(
        frame(MESSAGE_SCHEMA, messages), table, f"{tmp_path}/out"
    ).table.isEmpty()
    assert list_parquet_files(tmp_path / "table") == files_before


def test_repair_quarantines_invalid_messages_with_raw_bytes_and_restores_valid_ones(
    frame, stored, tmp_path
):
    # Synthetic messages; all but the last are intentionally invalid.
    invalid_by_reason = {
        "malformed": [
            (1, RETENTION_CUTOFF, None),
            (2, RETENTION_CUTOFF, b'{"id": "\xff"}'),
            (3, RETENTION_CUTOFF, message(3)[2][:-1]),
        ],
        "no_id": [message(4, id=""), message(5, id=None)],
        "bad_label": [message(6, sentiment="Positive"), message(7, sentiment=None)],
        "bad_score": [
            message(8 + i, sentiment_score=score)
            for i, score in enumerate(["0.5", 1.00000001, None, True])
        ],
    }
    messages_df = frame(
        MESSAGE_SCHEMA,
        [
            *itertools.chain(*invalid_by_reason.values()),
            message(20, sentiment_score=-1),
        ],
    )
    restored_df, quarantine_df = repair_table(
        messages_df, stored([]), f"{tmp_path}/out"
    )
    assert_rows(
        quarantine_df,
        [(*row, reason) for reason, rows in invalid_by_reason.items() for row in rows],
    )
    assert_rows(restored_df.select("message_seq", "sentiment_score"), [(20, -1.0)])


def test_repair_retry_after_partial_append_adds_only_missing_rows(
    frame, stored, tmp_path, monkeypatch
):
    table = stored(RETAINED_ARTICLES)
    original_write = ParquetTable._write
    messages_df = frame(
        MESSAGE_SCHEMA, [message(seq, id=f"lost{seq}") for seq in range(10)]
    )
    with monkeypatch.context() as patch, interrupted_after(
        1, (ParquetTable, "append")
    ), pytest.raises(Interrupted):
        patch.setattr(
            ParquetTable,
            "_write",
            lambda self, df: original_write(self, df.filter("arrival_seq % 2 = 0")),
        )
        repair_table(messages_df, table, f"{tmp_path}/out")
    assert repair_table(messages_df, table, f"{tmp_path}/out").table.count() == 5
    restored_df = table.read().filter("id LIKE 'lost%'")
    assert_rows(
        restored_df.agg(
            F.count("*"), F.count_distinct("id"), F.count_distinct("arrival_seq")
        ),
        [(10, 10, 10)],
    )


@pytest.mark.parametrize(
    ("taken", "first"),
    [
        ([], -3),
        ([0, 5], -3),
        ([-2, 9], -5),
        ([-(2**63), 2**63 - 1], -3),
        ([-(2**48), -1, None], -(2**48) - 3),
    ],
)
def test_find_unused_seq_range_avoids_existing_and_future_stream_values(
    frame, taken, first
):
    assert (
        find_unused_seq_range(frame("arrival_seq bigint", [(seq,) for seq in taken]), 3)
        == first
    )


def test_repair_command_skips_expired_articles(
    spark, frame, stored, run, tmp_path, capsys
):
    expire_articles(
        table := stored(EXPIRED_ARTICLES + RETAINED_ARTICLES),
        f"{tmp_path}/totals",
        RETENTION_CUTOFF,
    )
    messages = [
        message(1, timestamp="2025-03-04T10:00:00"),
        message(2, timestamp="2025-03-07"),
        message(3, id=""),
    ]
    FolderTopic(spark, f"{tmp_path}/topic").publish(frame(MESSAGE_SCHEMA, messages), 0)
    run(
        f"repair-table --input {tmp_path}/topic --stored {tmp_path}/table --output {tmp_path}/out"
    )
    assert "1 articles restored, 1 messages set aside" in capsys.readouterr().out
    assert_rows(
        table.read().filter("event_date = '2025-03-07'").select("title"),
        [("Message 2",)],
    )
