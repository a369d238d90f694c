"""Comment exports: CSV files in which each physical line is parsed as one record.

A well-formed line is ``video_id,video_title,posted_at,comment_text,processed_comment,sentiment``.
Unquoted commas in a comment shift the later fields, so the label is read from the last field. Each
report requires different fields and therefore accepts different lines.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions.csv_fields import (
    quote,
    split_raw_fields,
    split_fields,
    unquote,
    without_line_end,
)
from moodwire.functions.evaluation import with_column_evaluated_once
from moodwire.functions.labels import COMMENT_LABELS, label_of, parse_comment_label
from moodwire.functions.numbers import round_exact
from moodwire.functions.text import clean_text, keywords, strip
from moodwire.functions.times import format_time, parse_time
from moodwire.operators.scoring import SentimentModel

# The column order of an export, and the first field of its header line.
FIELDS = (
    "video_id",
    "video_title",
    "posted_at",
    "comment_text",
    "processed_comment",
    "sentiment",
)
HEADER_MARK = "video_id"
HEADER = ",".join(FIELDS)
USED = "used"


class ReportRequirements(NamedTuple):
    """Validation rules that a line must pass to be included in a report."""

    fields: int
    title: bool
    label: bool


COUNT_REQUIREMENTS = ReportRequirements(fields=2, title=True, label=False)
KEYWORD_REQUIREMENTS = ReportRequirements(fields=5, title=False, label=False)
SENTIMENT_REQUIREMENTS = ReportRequirements(fields=6, title=True, label=True)


class Record:
    """A parsed view of a line: the columns that :func:`with_records` adds under a prefix."""

    def __init__(self, prefix: str):
        self.width, self.header, self.title, self.label = (
            F.col(prefix + name) for name in ("width", "header", "title", "label")
        )

    def outcome(self, requirements: ReportRequirements) -> Column:
        """Return ``used``, or the first reason the line fails validation."""
        status = (
            F.when(self.width == 0, "blank")
            .when(self.header, "header")
            .when(self.width < requirements.fields, "short")
        )
        if requirements.label:
            status = status.when(self.label.isNull(), "bad_label")
        if requirements.title:
            status = status.when(self.title == "", "no_title")
        return status.otherwise(USED)

    def serves(self, requirements: ReportRequirements) -> Column:
        return self.outcome(requirements) == USED


def field(name: str, fields_col: str = "fields") -> Column:
    """Return the named field, unquoted, from an array of raw fields; null if the line is too short."""
    return unquote(F.get(fields_col, FIELDS.index(name)))


def with_records(lines: DataFrame) -> tuple[DataFrame, Record, Record]:
    """Split each line once into ``fields``. Return the parsed lines and two :class:`Record` views.

    The second view removes all carriage returns first, as the sentiment report requires.
    Only the rare lines with an embedded carriage return are split a second time.
    """

    def record_columns(fields_col: str) -> dict[str, Column]:
        return {
            "width": F.size(fields_col),
            "header": field("video_id", fields_col) == HEADER_MARK,
            "title": strip(field("video_title", fields_col)),
            "label": strip(unquote(F.try_element_at(fields_col, F.lit(-1)))),
        }

    line = without_line_end(F.col("value"))
    fields_without_cr = F.when(
        line.contains("\r"), split_raw_fields(F.replace(line, F.lit("\r")))
    )
    parsed = with_column_evaluated_once(
        lines, "fields", split_raw_fields(line)
    ).withColumns({**record_columns("fields"), "flat_fields": fields_without_cr})
    parsed = parsed.withColumns(
        {
            f"flat_{name}": F.when(F.isnull("flat_fields"), F.col(name)).otherwise(
                value
            )
            for name, value in record_columns("flat_fields").items()
        }
    )
    labels = {
        name: parse_comment_label(F.col(name)) for name in ("label", "flat_label")
    }
    return parsed.withColumns(labels), Record(""), Record("flat_")


def export_lines(comments: DataFrame, scorer: SentimentModel) -> DataFrame:
    """Clean, label and serialize each raw comment to a CSV line in ``value``, without a shuffle.

    Nulls become empty fields and line breaks become spaces, so every report reads the full comment.
    """
    fields = {
        name: F.regexp_replace(F.coalesce(name, F.lit("")), r"[\r\n]", " ")
        for name in ("video_id", "video_title", "comment_text")
    }
    normalized = comments.withColumns(
        {**fields, "posted_at": F.coalesce(format_time(F.col("posted_at")), F.lit(""))}
    )
    cleaned = with_column_evaluated_once(
        normalized, "processed_comment", clean_text(F.col("comment_text"))
    )
    label = label_of(F.col("score"), scorer.threshold, COMMENT_LABELS).cast("string")
    line = F.concat_ws(",", *(quote(F.col(name)) for name in FIELDS[:-1]), label)
    return scorer.with_score(cleaned, "processed_comment", "score").select(
        line.alias("value")
    )


def parse_exported_comments(lines: DataFrame) -> DataFrame:
    """Losslessly parse lines from :func:`export_lines` into their six fields, skipping headers."""
    parsed = with_column_evaluated_once(
        lines.filter(F.col("value") != HEADER),
        "fields",
        split_raw_fields(F.col("value")),
    )
    comments = parsed.select(*(field(name).alias(name) for name in FIELDS))
    return comments.withColumn("sentiment", parse_comment_label(F.col("sentiment")))


def line_fields(lines: DataFrame) -> DataFrame:
    """Return each line's field values and field count."""
    parsed = lines.select(
        "line_id", split_fields(without_line_end(F.col("value"))).alias("fields")
    )
    return parsed.withColumn("field_count", F.size("fields"))


def audit_lines(lines: DataFrame) -> DataFrame:
    """Count the lines used, and the lines dropped for each reason, per file and report."""
    parsed, record, record_without_cr = with_records(lines)
    outcomes_by_job = {
        "count": record.outcome(COUNT_REQUIREMENTS),
        "keywords": record.outcome(KEYWORD_REQUIREMENTS),
        "sentiment": record_without_cr.outcome(SENTIMENT_REQUIREMENTS),
    }
    return (
        parsed.groupBy(
            "file_name",
            *(outcome.alias(job) for job, outcome in outcomes_by_job.items()),
        )
        .agg(F.count("*").alias("line_count"))
        .unpivot(["file_name", "line_count"], list(outcomes_by_job), "job", "outcome")
        .groupBy("file_name", "job", "outcome")
        .agg(F.sum("line_count").alias("line_count"))
    )


def parse_typed_comments(lines: DataFrame) -> DataFrame:
    """Add the typed comment columns and a validation ``outcome`` to each line."""
    parsed, record, _ = with_records(lines)
    return parsed.withColumn("posted_text", field("posted_at")).select(
        *lines.columns,
        record.outcome(SENTIMENT_REQUIREMENTS).alias("outcome"),
        field("video_id").alias("video_id"),
        record.title.alias("video_title"),
        parse_time(F.col("posted_text")).alias("posted_at"),
        field("processed_comment").alias("processed_comment"),
        record.label.alias("sentiment"),
        (record.width > len(FIELDS)).alias("shifted"),
    )


def aggregate_report_totals(lines: DataFrame, reports: list[str]) -> DataFrame:
    """Compute the aggregates for the given reports with one scan and one shuffle.

    Returns ``count`` and ``label_sum`` per ``report`` and ``item`` (a title or a word).
    """
    parsed, record, record_without_cr = with_records(lines)
    null_label = F.lit(None).cast("int")
    report_specs = {
        "top_trailer": (
            record.serves(COUNT_REQUIREMENTS),
            F.array(record.title),
            null_label,
        ),
        "mean_sentiment": (
            record_without_cr.serves(SENTIMENT_REQUIREMENTS),
            F.array(record_without_cr.title),
            record_without_cr.label,
        ),
        "keywords": (
            record.serves(KEYWORD_REQUIREMENTS),
            keywords(field("processed_comment")),
            null_label,
        ),
    }
    report_structs = [
        F.struct(
            F.lit(report).alias("report"),
            F.when(is_valid, items).alias("items"),
            label.alias("label"),
        )
        for report, (is_valid, items, label) in report_specs.items()
        if report in reports
    ]
    return (
        parsed.select(F.inline(F.array(*report_structs)))
        .select("report", F.explode("items").alias("item"), "label")
        .groupBy("report", "item")
        .agg(F.count("*").alias("count"), F.sum("label").alias("label_sum"))
    )


def top_trailer(tallies: DataFrame) -> DataFrame:
    """Return the most commented title, breaking ties by ascending title. Empty if there are no comments."""
    counts = tallies.filter(F.col("report") == "top_trailer").select(
        F.col("item").alias("video_title"), F.col("count").alias("comment_count")
    )
    return counts.orderBy(F.desc("comment_count"), "video_title").limit(1)


def mean_sentiment(tallies: DataFrame) -> DataFrame:
    """Return each title's mean label, rounded to four decimal places."""
    mean = round_exact(F.col("label_sum") / F.col("count"), 4)
    return tallies.filter(F.col("report") == "mean_sentiment").select(
        F.col("item").alias("video_title"), mean.alias("avg_sentiment")
    )


def word_counts(tallies: DataFrame) -> DataFrame:
    """Return each keyword's occurrence count in the processed comments."""
    return tallies.filter(F.col("report") == "keywords").select(
        F.col("item").alias("word"), F.col("count").alias("word_count")
    )


def trailer_totals(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Return the comment count, valid label count and label sum per ``group_cols`` and title."""
    parsed, record, _ = with_records(lines)
    label = F.when(record.width >= SENTIMENT_REQUIREMENTS.fields, record.label)
    return (
        with_column_evaluated_once(
            parsed,
            "video_title",
            F.when(record.serves(COUNT_REQUIREMENTS), record.title),
        )
        .filter(F.col("video_title").isNotNull())
        .withColumn("label", label)
        .groupBy(*group_cols, "video_title")
        .agg(
            F.count("*").alias("comment_count"),
            F.count("label").alias("labelled_count"),
            F.coalesce(F.sum("label"), F.lit(0)).alias("label_sum"),
        )
    )
