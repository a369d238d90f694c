"""Recover articles missing from the scored table after failed writes by replaying the scored topic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.jobs.retention import last_cut_off
from moodwire.operators import archive
from moodwire.operators.messages import decode_messages, with_scored_verdict
from moodwire.operators.ranking import with_row_numbers
from moodwire.sources.articles import with_event_date
from moodwire.sources.plain import ParquetTable
from moodwire.sources.quarantine import QuarantineResult, write_with_quarantine
from moodwire.sources.storage import broadcast_if_small, materialize
from moodwire.sources.tables import SCORED_ARTICLE_SCHEMA


def repair_table(
    messages: DataFrame, table: ParquetTable, output_path: str
) -> QuarantineResult:
    """Append each article missing from the table, using its first valid message.

    Articles are keyed by ``id`` and ``timestamp``. Missing keys are computed from the table's
    current state, so the job is idempotent and a rerun after an interruption appends only the remainder.
    Articles older than the last retention cut-off have expired and are not restored.

    Only keys are compared and shuffled; text is decoded only for missing articles. The keys are written
    to ``output_path``, along with invalid messages and their ``verdict`` and raw payload. Returns the
    appended rows read back from the table, each with its ``message_seq``, and the quarantined messages.
    To check messages incrementally, see :func:`moodwire.streaming.repair.repair_job`.
    """
    valid_keys, quarantined = write_with_quarantine(
        with_scored_verdict(messages),
        F.col("verdict") == "ok",
        output_path,
        ["arrival_seq", *archive.ARTICLE_KEY],
        [*messages.columns, "verdict"],
    )
    missing = find_missing_articles(valid_keys, table)
    missing_count = missing.count()
    start_seq = archive.find_unused_seq_range(table.read(), missing_count)
    seq_mapping = broadcast_if_small(
        with_row_numbers(missing, ["message_seq"], "arrival_seq", start_seq)
    )
    if missing_count:
        restore_articles(messages, seq_mapping, table)
    return QuarantineResult(
        restored_rows(table, seq_mapping, start_seq, missing_count), quarantined
    )


def find_missing_articles(valid_keys: DataFrame, table: ParquetTable) -> DataFrame:
    """Return the ``message_seq`` of the first valid message for each article that is neither stored nor expired.

    An article's key determines its date, so a date-partitioned table is pruned to the messages' dates.
    """
    unexpired = valid_keys.filter(~archive.is_before(last_cut_off(table)))
    stored_articles = table.read()
    if "event_date" in table.partition_columns:
        stored_articles = stored_articles.filter(_event_date_filter(unexpired))
    return materialize(archive.find_missing_messages(unexpired, stored_articles))


def restore_articles(
    messages: DataFrame, seq_mapping: DataFrame, table: ParquetTable
) -> None:
    """Append the article for each ``message_seq`` in ``seq_mapping``, using its mapped ``arrival_seq``."""
    matched = messages.withColumnRenamed("arrival_seq", "message_seq").join(
        seq_mapping, "message_seq"
    )
    table.append(
        with_event_date(
            decode_messages(
                matched.dropDuplicates(["message_seq"]), SCORED_ARTICLE_SCHEMA
            )
        )
    )


def restored_rows(
    table: ParquetTable, seq_mapping: DataFrame, start_seq: int, row_count: int
) -> DataFrame:
    """Read the table rows listed in ``seq_mapping``, filtering on their ``arrival_seq`` range for data skipping."""
    appended = table.read().filter(
        F.col("arrival_seq").between(start_seq, start_seq + max(row_count - 1, 0))
    )
    return appended.join(seq_mapping, "arrival_seq").select(
        "message_seq", *archive.STORED_COLUMNS
    )


def _event_date_filter(articles: DataFrame) -> Column:
    """Build an ``event_date`` predicate for the articles' dates. Valid years have four digits, bounding the collect."""
    days = [
        row[0]
        for row in with_event_date(articles)
        .select(F.unix_date("event_date"))
        .distinct()
        .collect()
    ]
    date_exprs = [f"date_from_unix_date({day})" for day in days if day is not None]
    matches_date = (
        F.expr(f"event_date IN ({', '.join(date_exprs)})")
        if date_exprs
        else F.lit(False)
    )
    return matches_date | F.isnull("event_date") if None in days else matches_date
