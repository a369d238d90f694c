"""Queries on the lines of raw comment exports."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.jobs.comment_exports import (
    REPORTS,
    load_comments,
    prepare_exports,
    read_report,
    write_reports,
)
from moodwire.operators import exports
from moodwire.operators.multiline import repair_records
from moodwire.operators.scoring import Scorer
from moodwire.sources.storage import scratch_folder
from moodwire.sources.tables import read_table


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "comment_lines")


def _run_report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    output_dir = scratch_folder(spark, "reports").uri
    write_reports(_read_lines(spark, data_dir), output_dir, [name])
    return read_report(spark, output_dir, name)


def most_commented_trailer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report of the most commented trailer and read it back."""
    return _run_report(spark, data_dir, "top_trailer")


def trailer_mean_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report of mean sentiment per trailer and read it back."""
    return _run_report(spark, data_dir, "mean_sentiment")


def comment_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the keyword frequency report and read it back."""
    return _run_report(spark, data_dir, "keywords")


def comment_reports_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all three reports in one pass over the exports and union them as ``item`` and ``figure``."""
    output_dir = scratch_folder(spark, "reports").uri
    write_reports(_read_lines(spark, data_dir), output_dir)
    report_dfs = (
        read_report(spark, output_dir, name).select(
            F.lit(name).alias("report"),
            F.col(report.item).alias("item"),
            F.col(report.figure).cast("double").alias("figure"),
        )
        for name, report in REPORTS.items()
    )
    return reduce(DataFrame.unionByName, report_dfs)


def comment_line_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line into fields, regardless of field count."""
    return exports.line_fields(_read_lines(spark, data_dir))


def comment_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid lines into a typed table, quarantine invalid lines, and return the table."""
    return load_comments(
        _read_lines(spark, data_dir), scratch_folder(spark, "comments").uri
    ).table


def comment_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected lines by file, report and rejection reason."""
    return exports.audit_lines(_read_lines(spark, data_dir))


def comment_multiline_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export records with multiline comments reassembled."""
    return repair_records(_read_lines(spark, data_dir))


def comment_export_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, score and label raw comments, export them as CSV, and return the exported records."""
    scorer = Scorer(read_table(spark, data_dir, "sentiment_lexicon"))
    comments = read_table(spark, data_dir, "trailer_comments")
    return prepare_exports(comments, scorer, scratch_folder(spark, "exports").uri)
