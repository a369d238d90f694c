"""Test preparation of the CSV exports that the comment reports read."""

import csv
import itertools
from datetime import datetime

from moodwire.jobs.comment_exports import prepare_exports, read_report
from moodwire.operators.exports import HEADER, export_lines
from moodwire.session import overridden
from tests.compare import assert_rows, physical_plan

# Characters that a CSV writer might trim, escape or treat as a comment marker.
SPECIAL_CHARS = [
    "",
    " ",
    "\t",
    ",",
    '"',
    "\\",
    "#",
    "\x00",
    "\r",
    "\n",
    "\ufeff",
    "\u2028",
    "é",
]


def test_special_characters_round_trip_and_every_file_has_header(
    spark, frame, scorer, tmp_path
):
    texts = sorted(
        {"".join(parts) for parts in itertools.product(SPECIAL_CHARS, repeat=3)}
    )
    comments_df = frame(
        "trailer_comments",
        [(n, text, text, None, text, "ignored", 1) for n, text in enumerate(texts)],
    )
    with overridden(spark, {"spark.sql.files.maxRecordsPerFile": "400"}):
        exported_df = prepare_exports(comments_df, scorer, str(tmp_path / "out"))
    normalized = [text.replace("\r", " ").replace("\n", " ") for text in texts]
    assert_rows(
        exported_df.drop("processed_comment"),
        [(text, text, "", text, 0) for text in normalized],
    )
    files = [
        path.read_bytes().decode().split("\n")
        for path in (tmp_path / "out").glob("*.csv")
    ]
    assert len(files) > 4 and all(
        lines[0] == HEADER and lines[-1] == "" for lines in files
    )
    records = list(csv.reader(line for lines in files for line in lines[1:-1]))
    assert sorted((*record[:4], len(record)) for record in records) == sorted(
        (t, t, "", t, 6) for t in normalized
    )


def test_reports_read_prepared_exports_directly(spark, frame, scorer, run, tmp_path):
    (tmp_path / "words.txt").write_text("good\t1.9\nbad\t-2.5\n")
    # Synthetic comments.
    texts = [
        'Good, "really"\r\ngood http://x.example',
        'Good, "really"\r\ngood http://x.example',
        "bad",
        None,
    ]
    rows = [
        (n, "v", "One, Two", datetime(2025, 1, 31, 9, 5), text, None, None)
        for n, text in enumerate(texts)
    ]
    frame("trailer_comments", rows).write.parquet(f"{tmp_path}/raw")
    run(
        f"prepare-exports --input {tmp_path}/raw --output {tmp_path}/exports --lexicon {tmp_path}/words.txt"
    )
    run(f"comment-reports --input {tmp_path}/exports --output {tmp_path}/reports")
    assert_rows(
        read_report(spark, f"{tmp_path}/reports", "top_trailer"), [("One, Two", 4)]
    )
    assert_rows(
        read_report(spark, f"{tmp_path}/reports", "mean_sentiment"),
        [("One, Two", 0.25)],
    )
    assert_rows(
        read_report(spark, f"{tmp_path}/reports", "keywords"),
        [("good", 4), ("really", 2), ("bad", 1)],
    )
    assert "Exchange" not in physical_plan(
        export_lines(spark.read.parquet(f"{tmp_path}/raw"), scorer)
    )
