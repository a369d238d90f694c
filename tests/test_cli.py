"""End-to-end CLI tests using realistic raw input files."""

import json
import os
import re
from pathlib import Path

import pytest

from moodwire import cli
from moodwire.operators.messages import decode_messages
from moodwire.plans import named_queries
from moodwire.plans.feed import approx_unseen_urls
from moodwire.sources.topics import FolderTopic
from tests.compare import assert_rows, collect_sorted_rows


def test_comment_reports_reads_csv_export_directory(run, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text("v,Alpha,t,x,nice one,1\nv,Alpha\nv,Beta\n")
    run(
        f"comment-reports --input {tmp_path}/in --output {tmp_path}/out --report top_trailer"
    )
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["top_trailer"]
    (part_file,) = (tmp_path / "out/top_trailer").glob("part-*")
    assert (
        part_file.read_text()
        == '"Top_Commented_Trailer"\t{"video_title":"Alpha","comment_count":2}\n'
    )


def test_news_system_accepts_search_filters_table_name_and_option_from_help(
    spark, run, tmp_path
):
    (tmp_path / "polls").mkdir()
    (tmp_path / "words.txt").write_text("good\t1.9\n")
    rows = [
        ("a", "Good tech", "en"),
        ("b", "Good food", "en"),
        ("c", "Gute Tech", "de"),
    ]
    articles = [dict(zip(("url", "title", "language"), row)) for row in rows]
    (tmp_path / "polls/1.json").write_text(
        json.dumps({"status": "ok", "articles": articles})
    )
    path_args = f"--input {tmp_path}/polls --output {tmp_path}/news --checkpoint {tmp_path}/checkpoints"
    options = f"--option {cli.OPTIONS['option']['help'].split()[-1]} --keyword tech --language en"
    run(
        f"news-system {path_args} --lexicon {tmp_path}/words.txt --once --table live {options}"
    )
    assert_rows(spark.sql("SELECT id, sentiment FROM live"), [("a", "positive")])
    assert_rows(spark.sql("SELECT sum(article_count) FROM live_trend"), [(5,)])
    assert_rows(
        spark.sql("SELECT title FROM live_panels WHERE panel = 'recent'"),
        [("Good tech",)],
    )


def test_stages_run_separately_on_saved_responses(spark, run, tmp_path, capsys):
    (tmp_path / "polls").mkdir()
    (tmp_path / "words.txt").write_text("good\t1.9\t0.9\t[2, 2]\n")
    articles = [
        {"url": "a", "title": "Good news", "source": {"name": "Wire"}},
        {"url": "b", "title": "News"},
    ]
    (tmp_path / "polls/1.json").write_text(
        json.dumps({"status": "ok", "articles": articles}, indent=2)
    )

    def run_stage(name: str, source: str, options: str) -> None:
        path_args = (
            f"--output {tmp_path}/{name} --checkpoint {tmp_path}/checkpoints/{name}"
        )
        run(f"{name} --input {tmp_path}/{source} {path_args} {options}")

    run_stage("ingest", "polls", f"--once --topic {tmp_path}/raw")
    run_stage(
        "score",
        "raw",
        f"--once --topic {tmp_path}/scored --lexicon {tmp_path}/words.txt",
    )
    run_stage("dashboard", "scored", "--once")
    run_stage("dashboard", "scored", "--show")
    (headline,) = [
        line for line in capsys.readouterr().out.splitlines() if "Good news" in line
    ]
    assert [cell.strip() for cell in headline.split("|")[-4:-1]] == [
        "Good news",
        "Wire",
        "0.440",
    ]


def test_docs_list_every_named_query():
    guide = (Path(__file__).parents[1] / "docs/queries.md").read_text()
    assert (
        set(re.findall(r"^\| `(\w+)` \|", guide, re.MULTILINE))
        == named_queries().keys()
    )


def test_runs_named_query_and_rejects_unknown_name(spark, run, empty_dir, tmp_path):
    run(f"query --name label_distribution --input {empty_dir} --output {tmp_path}/out")
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out").select("article_count"), [(0,)] * 3
    )
    with pytest.raises(SystemExit, match="label_distribution"):
        run(f"query --name other --input {empty_dir} --output {tmp_path}/out")


@pytest.mark.parametrize(
    "line",
    [
        "load-comments --parquet --input {data}/comment_lines.parquet",
        "repair-comments --parquet --input {data}/comment_lines.parquet",
        "decode-responses --input {data}/feed_payloads.parquet",
        "backfill --input {data}/feed_responses.parquet --lexicon {data}/sentiment_lexicon.parquet",
        "publish-new --input {data}/feed_responses.parquet --topic {out}2"
        " --stored {data}/scored_articles.parquet",
        "url-sketches --input {data}/feed_responses.parquet",
        "replay-articles --input {data}/raw_articles.parquet",
        "backfill-trend --input {data}/scored_articles.parquet",
        "compact --input {data}/scored_articles.parquet",
        "rescore --input {data}/scored_articles.parquet --lexicon {data}/sentiment_lexicon.parquet",
    ],
    ids=lambda line: line.split()[0],
)
def test_batch_commands_write_parquet_output(run, awkward_dir, tmp_path, line):
    run(f"{line} --output {{out}}".format(data=awkward_dir, out=tmp_path / "out"))
    assert list((tmp_path / "out").rglob("*.parquet"))


def test_later_runs_reuse_saved_model_and_filter(spark, run, awkward_dir, tmp_path):
    comments_arg = f"--input {awkward_dir}/trailer_comments.parquet"
    run(f"classify-comments {comments_arg} --output {tmp_path}/trained")
    run(
        f"label-comments {comments_arg} --model {tmp_path}/trained/model --output {tmp_path}/labels"
    )
    predictions_df = spark.read.parquet(f"{tmp_path}/trained/predictions").drop(
        "role", "given_label"
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/labels"), collect_sorted_rows(predictions_df)
    )

    responses_arg = f"--input {awkward_dir}/feed_responses.parquet"
    run(
        f"url-filter --input {awkward_dir}/scored_articles.parquet --output {tmp_path}/filter"
    )
    run(
        f"screen-urls {responses_arg} --filter {tmp_path}/filter --output {tmp_path}/new"
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/new"),
        collect_sorted_rows(approx_unseen_urls(spark, awkward_dir)),
    )


def test_ingesting_backlog_in_micro_batches_gives_same_result(spark, run, tmp_path):
    (tmp_path / "polls").mkdir()
    for poll, urls in enumerate(["ab", "bc", "a", "dc"], start=1):
        path = tmp_path / f"polls/{poll}.json"
        articles = [{"url": url, "title": f"Poll {poll}"} for url in urls]
        path.write_text(json.dumps({"status": "ok", "articles": articles}))
        os.utime(path, (poll * 60, poll * 60))
    path_args = f"--output {tmp_path}/failures --topic {tmp_path}/raw --checkpoint {tmp_path}/checkpoint"
    run(
        f"ingest --input {tmp_path}/polls {path_args} --once --option maxFilesPerTrigger=1"
    )
    assert len(list((tmp_path / "raw").glob("batch-*"))) == 3
    published_df = decode_messages(
        FolderTopic(spark, f"{tmp_path}/raw").read()
    ).orderBy("arrival_seq")
    assert [(row.id, row.title) for row in published_df.collect()] == [
        ("a", "Poll 1"),
        ("b", "Poll 1"),
        ("c", "Poll 2"),
        ("d", "Poll 4"),
    ]


@pytest.mark.parametrize(
    "line",
    [
        "load-comments --input data/exports --output data/",
        "backfill --input feed --lexicon news/lexicon --output news",
        "dashboard --input in --output out --checkpoint state --option nonsense",
    ],
)
def test_rejects_unsafe_or_malformed_arguments(line):
    with pytest.raises(SystemExit):
        cli.parse(line.split())
