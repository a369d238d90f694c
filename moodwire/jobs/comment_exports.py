"""Jobs that prepare comment exports, compute the three reports, and load exports into a typed table."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.operators import exports
from moodwire.operators.scoring import SentimentModel
from moodwire.sources.quarantine import QuarantineResult, write_with_quarantine
from moodwire.sources.storage import materialize
from moodwire.sources.text_files import (
    read_export_lines,
    read_key_values,
    write_export_lines,
    write_key_values,
)

# Output key for the single-line report on the most commented trailer.
TOP_TRAILER_KEY = "Top_Commented_Trailer"


class Report(NamedTuple):
    """A report definition: its compute function, item column, and metric column name and type."""

    compute: Callable[[DataFrame], DataFrame]
    item: str
    figure: str
    figure_type: str
    # If set, every line uses this key, and its value is an object holding the item and the metric.
    fixed_key: str | None = None


REPORTS = {
    "top_trailer": Report(
        exports.top_trailer, "video_title", "comment_count", "bigint", TOP_TRAILER_KEY
    ),
    "mean_sentiment": Report(
        exports.mean_sentiment, "video_title", "avg_sentiment", "double"
    ),
    "keywords": Report(exports.word_counts, "word", "word_count", "bigint"),
}


def prepare_exports(
    comments: DataFrame, scorer: SentimentModel, output_path: str
) -> DataFrame:
    """Clean, score and label raw comments, then write the export files that the reports read.

    A rerun overwrites the previous files. Returns the comments parsed back from the written files.
    """
    write_export_lines(
        exports.export_lines(comments, scorer), exports.HEADER, output_path
    )
    return exports.parse_exported_comments(
        read_export_lines(comments.sparkSession, output_path)
    )


def write_reports(
    lines: DataFrame, output_path: str, report_names: Sequence[str] = tuple(REPORTS)
) -> None:
    """Write each named report to ``<output_path>/<name>`` as tab-separated JSON key-value lines.

    The exports are read once for all reports. A rerun overwrites the previous output.
    """
    reports = {name: REPORTS[name] for name in report_names}
    totals = exports.aggregate_report_totals(lines, list(reports))
    if len(reports) > 1:
        totals = materialize(totals)
    for name, report in reports.items():
        key = F.col(report.item)
        value = F.col(report.figure)
        if report.fixed_key:
            key, value = F.lit(report.fixed_key), F.struct(key, value)
        write_key_values(report.compute(totals), key, value, f"{output_path}/{name}")


def read_report(spark: SparkSession, output_path: str, name: str) -> DataFrame:
    """Read a saved report into its item and metric columns."""
    report = REPORTS[name]
    path = f"{output_path}/{name}"
    if report.fixed_key:
        value_schema = (
            f"struct<{report.item}: string, {report.figure}: {report.figure_type}>"
        )
        return read_key_values(spark, path, value_schema).select("value.*")
    return read_key_values(spark, path, report.figure_type).toDF(
        report.item, report.figure
    )


def load_comments(lines: DataFrame, output_path: str) -> QuarantineResult:
    """Load valid lines into a typed table, and quarantine the rest with their file name and rejection reason."""
    parsed = exports.parse_typed_comments(lines).withColumnRenamed("outcome", "reason")
    return write_with_quarantine(
        parsed,
        F.col("reason") == exports.USED,
        output_path,
        [
            "line_id",
            "video_id",
            "video_title",
            "posted_at",
            "processed_comment",
            "sentiment",
            "shifted",
        ],
        ["line_id", "file_name", "value", "reason"],
    )
