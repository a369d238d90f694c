"""Tests for live console views and their persisted output log."""

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from moodwire.sources.tables import MESSAGE_SCHEMA
from moodwire.sources.topics import FolderTopic
from moodwire.streaming.console import VIEWS, render
from moodwire.streaming.replay import replay_by
from moodwire.streaming.scoring import console_scoring_job
from tests.compare import assert_rows
from tests.faults import delete_last_commit

NOON = datetime(2025, 3, 3, 12)
LONG_TITLE = "A good but very long headline" + " and so on" * 50


def message(seq: int, day: int, **fields) -> tuple:
    return seq, NOON + timedelta(days=day), json.dumps(fields).encode()


def parse_screens(output: str) -> list[tuple[str, list[dict]]]:
    """Parse console output into (heading, rows) pairs, with each row keyed by column name."""
    screens = []
    for heading, *lines in map(str.splitlines, output.strip().split("\n\n")):
        columns, *rows = (
            [cell.strip() for cell in line.split("|")[1:-1]] for line in lines
        )
        screens.append((heading, [dict(zip(columns, row)) for row in rows]))
    return screens


def test_each_batch_prints_both_views_and_log_matches_output(
    frame, scorer, places, capsys
):
    timestamps = [
        (NOON + timedelta(minutes=minute)).isoformat() for minute in range(25)
    ]
    rows = [
        message(100 - n, 0, title=LONG_TITLE, timestamp=timestamp)
        for n, timestamp in enumerate(timestamps)
    ]
    rows += [
        message(7, 2, title="plain", timestamp=timestamps[-1]),
        (3, NOON + timedelta(days=2), b"cut {"),
    ]
    with replay_by(frame(MESSAGE_SCHEMA, rows), F.dayofyear("received_at")) as replay:
        log_df = replay.feed(console_scoring_job(replay.stream, scorer, *places))
    screens = parse_screens(output := capsys.readouterr().out)
    assert output == render(log_df)
    assert [heading for heading, _ in screens] == [
        "Batch 0 of 2025-03-03, rows: 20 of 25",
        "Batch 0 of 2025-03-03, trend: 20 of 29",
        "Batch 1 of 2025-03-05, rows: 2 of 2",
        "Batch 1 of 2025-03-05, trend: 20 of 34",
    ]
    first_screen_rows = [
        (int(row["arrival_seq"]), row["title"]) for row in screens[0][1]
    ]
    assert first_screen_rows == [(seq, LONG_TITLE) for seq in range(76, 96)]
    latest_windows = [
        (row["window_start"][11:16], row["sentiment"]) for row in screens[3][1][:3]
    ]
    assert latest_windows == [
        ("12:24", "neutral"),
        ("12:24", "positive"),
        ("12:23", "neutral"),
    ]

    logged_rows = log_df.orderBy("batch_no", "view_name", "place").toArrow().to_pylist()
    for row, cells in zip(
        logged_rows,
        (cells for _, printed_rows in screens for cells in printed_rows),
        strict=True,
    ):
        assert tuple(cells) == VIEWS[row["view_name"]].columns
        for name, cell in cells.items():
            if isinstance(row[name], datetime):
                assert datetime.fromisoformat(f"{cell}Z") == row[name]
            elif isinstance(row[name], float):
                assert float(cell) == pytest.approx(row[name])
            else:
                assert cell == ("NULL" if row[name] is None else str(row[name]))


def test_empty_view_logs_no_rows_and_replayed_batch_is_logged_once(
    frame, scorer, places
):
    with replay_by(
        frame(MESSAGE_SCHEMA, [message(1, 0, title="no time")]), F.lit(0)
    ) as replay:
        replay.feed(job := console_scoring_job(replay.stream, scorer, *places))
        delete_last_commit(places[1])
        job.catch_up()
    assert_rows(
        job.result().select("view_name", "place", "total_rows", "window_start"),
        [("rows", 1, 1, None)],
    )


def test_watch_runs_without_output_path_and_escapes_control_characters(
    spark, frame, run, tmp_path, capsys
):
    (tmp_path / "words.txt").write_text("good\t1.9\n")
    # Synthetic headline with an ANSI escape sequence that would clear the terminal.
    FolderTopic(spark, f"{tmp_path}/raw").publish(
        frame(MESSAGE_SCHEMA, [message(1, 0, title="é\x1b[2J\n\\")]), 0
    )
    run(f"watch --input {tmp_path}/raw --lexicon {tmp_path}/words.txt --once")
    ((_, (row,)),) = parse_screens(capsys.readouterr().out)
    assert row["title"] == r"é\x1b[2J\n" + "\\\\"
