"""Test loading comment exports from text files into reports and tables."""

import json
import random

import pytest

from moodwire.jobs.comment_exports import load_comments, read_report, write_reports
from moodwire.operators.multiline import repair_records
from moodwire.plans.exports import comment_multiline_repair
from moodwire.session import overridden
from moodwire.sources.tables import read_table
from moodwire.sources.text_files import number_export_lines, read_export_lines
from tests.compare import assert_rows, collect_sorted_rows

# Synthetic export with common data quality issues.
EXPORT = """\
video_id,video_title,posted_at,comment_text,processed_comment,sentiment
v1,Alpha,2025-03-03T09:05:00Z,y,Great great movie,1\r
v1, Alpha ,x,"y,\r z",so bad,-1
v2,Alpha,x,one,two,shifted words,1
v3,Béta,x,y,don't café 4k, 01
v3,Béta,x,y,plus,+1
v3,Béta,x,y,range,2
v3,Béta,x,y,five
v4,Gamma
v5,,x,y,orphan,0
v6,Delta,x,"first half
second, half",tail,0
lonely

video_id,again
"""


@pytest.fixture
def lines(spark, tmp_path):
    (tmp_path / "export.csv").write_bytes(EXPORT.encode())
    return read_export_lines(spark, str(tmp_path / "export.csv"))


def read_report_lines(report_dir) -> dict:
    pairs = [
        line.split("\t")
        for part in report_dir.glob("part-*")
        for line in part.read_text().splitlines()
    ]
    assert len(dict(pairs)) == len(pairs)
    return {json.loads(key): json.loads(value) for key, value in pairs}


def test_each_report_uses_its_own_rules_and_output_directory(lines, tmp_path):
    write_reports(lines, str(tmp_path / "out"))
    assert read_report_lines(tmp_path / "out/top_trailer") == {
        "Top_Commented_Trailer": {"video_title": "Béta", "comment_count": 4}
    }
    assert read_report_lines(tmp_path / "out/mean_sentiment") == {
        "Alpha": 0.3333,
        "Béta": 1.0,
    }
    singleton_words = [
        "movie",
        "bad",
        "two",
        "don",
        "caf",
        "plus",
        "range",
        "five",
        "orphan",
    ]
    assert read_report_lines(tmp_path / "out/keywords") == {
        "great": 2,
        **dict.fromkeys(singleton_words, 1),
    }


def test_rerun_overwrites_only_selected_report_and_breaks_ties_by_title(
    spark, lines, tmp_path
):
    output_dir = str(tmp_path / "out")
    write_reports(lines, output_dir)
    write_reports(lines.filter("value NOT LIKE '%five'"), output_dir, ["top_trailer"])
    assert_rows(read_report(spark, output_dir, "top_trailer"), [("Alpha", 3)])
    assert ("five", 1) in collect_sorted_rows(
        read_report(spark, output_dir, "keywords")
    )


def test_every_line_is_loaded_or_quarantined_idempotently(lines, tmp_path):
    load_comments(lines, str(tmp_path / "out"))
    valid_df, quarantine_df = load_comments(lines, str(tmp_path / "out"))
    assert_rows(
        valid_df.select("video_title", "processed_comment", "sentiment", "shifted"),
        [
            ("Alpha", "Great great movie", 1, False),
            ("Alpha", "so bad", -1, False),
            ("Alpha", "two", 1, True),
            ("Béta", "don't café 4k", 1, False),
        ],
    )
    assert_rows(
        quarantine_df.groupBy("reason").count(),
        [("header", 2), ("bad_label", 2), ("short", 5), ("no_title", 1), ("blank", 1)],
    )
    assert all(
        name.endswith("export.csv")
        for (name,) in collect_sorted_rows(quarantine_df.select("file_name"))
    )


def reference_records(lines: list[tuple]) -> list[tuple]:
    """Return the expected CSV records by parsing each file character by character."""
    records = []
    for file_name in {name for _, name, _ in lines}:
        state = "between records"
        for line_id, _, value in sorted(line for line in lines if line[1] == file_name):
            value = value.rstrip("\r")
            if state == "quoted":
                records[-1][2] += 1
                fields[-1] += "\n"
            elif value:
                state, fields = "field start", [""]
                records.append([line_id, file_name, 1, fields])
            for char in value:
                if state == "quoted" and char == '"':
                    state = "after quote"
                elif state == "field start" and char == '"':
                    state = "quoted"
                elif state != "quoted" and char == ",":
                    state = "field start"
                    fields.append("")
                else:
                    fields[-1] += char
                    is_escaped_quote = state == "after quote" and char == '"'
                    state = (
                        "quoted" if state == "quoted" or is_escaped_quote else "plain"
                    )
    return records


@pytest.mark.parametrize("blocks", [1, 7, 400])
def test_repair_matches_reference_parser_regardless_of_block_boundaries(frame, blocks):
    rng = random.Random(blocks)
    lines = [
        (
            n * 3,
            rng.choice("aaabc"),
            "".join(rng.choices('xx,""\r ', k=rng.choice([0, 1, 2, 6]))),
        )
        for n in range(-200, 900)
    ]
    lines += [
        (5000, "open", 'a,"b'),
        *((5001 + n, "open", "no quote") for n in range(300)),
    ]
    repaired_df = repair_records(frame("comment_lines", lines).repartition(4), blocks)
    assert_rows(repaired_df, reference_records(lines))


def test_repair_matches_reference_parser_on_full_tables(spark, data_dir):
    lines = collect_sorted_rows(read_table(spark, data_dir, "comment_lines"))
    assert_rows(comment_multiline_repair(spark, data_dir), reference_records(lines))


def test_line_order_is_preserved_across_input_splits(spark, tmp_path):
    for name, line_count in (("a", 900), ("b", 350)):
        (tmp_path / f"{name}.csv").write_text(
            "".join(f"{name}{n}\n" for n in range(line_count))
        )
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "700",
        "spark.sql.files.openCostInBytes": "1",
    }
    with overridden(spark, small_split_conf):
        numbered_rows = number_export_lines(spark, str(tmp_path)).collect()
    ordered_lines = [row.value for row in sorted(numbered_rows)]
    assert ordered_lines == [f"a{n}" for n in range(900)] + [
        f"b{n}" for n in range(350)
    ]
