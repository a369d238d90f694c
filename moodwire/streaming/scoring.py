"""Score raw article messages and write them to the scored table, the scored topic and the trend."""

from collections.abc import Callable
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.functions.times import utc_date
from moodwire.jobs.retention import RollingRetention
from moodwire.operators.messages import decode_messages, encode_scored
from moodwire.operators.scoring import SentimentModel
from moodwire.sources.articles import open_scored_table, with_event_date
from moodwire.sources.committed import AppendTable
from moodwire.sources.tables import ARTICLE_SCHEMA
from moodwire.sources.topics import Topic
from moodwire.streaming.console import Console
from moodwire.streaming.job import StreamOutput, StreamJob, foreach_batch
from moodwire.streaming.trends import LiveTrend

DECODED_TABLE_SCHEMA = (
    f"arrival_seq bigint, received_at timestamp, {ARTICLE_SCHEMA}, malformed boolean"
)
BATCH_LOG_SCHEMA = (
    "batch_date date, batch_no int, row_count bigint, malformed_count bigint, "
    "first_seq bigint, last_seq bigint"
)


class Keep(NamedTuple):
    """Retention policy: how many ``days`` to retain before the current one, and where to store older totals."""

    days: int
    totals_path: str

    @classmethod
    def in_output(cls, output: str, days: int | None) -> "Keep | None":
        """Return a policy with totals in ``<output>/totals``, or None (retain everything) if ``days`` is None."""
        return None if days is None else cls(days, f"{output}/totals")


def scoring_job(
    messages: DataFrame,
    scorer: SentimentModel,
    table_path: str,
    checkpoint: str,
    topic: Topic | None = None,
    trend_path: str | None = None,
    table_name: str | None = None,
    screens_path: str | None = None,
    keep: Keep | None = None,
) -> StreamJob:
    """Score each message once and write the results to every configured sink.

    Undecodable messages are kept as neutral rows with null fields. Rows are appended to the catalog
    table ``table_name`` (created at ``table_path`` if missing), or directly to that path if no name is
    given. They are published to ``topic`` as JSON, and their sliding trend is written to ``trend_path``
    and registered as ``<table_name>_trend``. With ``screens_path``, the console displays the rows and
    the trend and saves its output there. With ``keep``, expired articles are deleted after each batch
    and only their daily totals are retained.
    """
    spark = messages.sparkSession
    table = open_scored_table(spark, table_path, table_name)
    trend = trend_path and LiveTrend(
        spark, trend_path, table_name and f"{table_name}_trend"
    )
    console = screens_path and Console(spark, screens_path)
    # A table handle clears its last commit marker on the next write. Retention uses its own to keep the batch's marker.
    retention = keep and RollingRetention(
        open_scored_table(spark, table_path, table_name, numbered=True),
        keep.totals_path,
        keep.days,
    )

    def write_to_sinks(scored: DataFrame, batch_id: int) -> None:
        table.append_batch(with_event_date(scored), batch_id)
        if topic:
            topic.publish(encode_scored(scored), batch_id)
        if trend:
            trend.add(scored, batch_id)
        if console:
            console.show(batch_id, scored, trend.read() if trend else None)
        if retention:
            retention.advance(scored)

    should_cache = bool(topic or trend or console or retention)
    query = _foreach_scored_batch(
        messages, scorer, f"{checkpoint}/table", write_to_sinks, cache=should_cache
    )
    return StreamJob(spark, [[query]], table.read)


def console_scoring_job(
    messages: DataFrame, scorer: SentimentModel, output: str, checkpoint: str
) -> StreamJob:
    """Score messages for display only, showing each batch's first rows and the latest trend windows.

    No articles are stored or published. The job's result is the console output saved in ``<output>/screens``.
    """
    spark = messages.sparkSession
    trend = LiveTrend(spark, f"{output}/trend")
    console = Console(spark, f"{output}/screens")

    def show_batch(scored: DataFrame, batch_id: int) -> None:
        trend.add(scored, batch_id)
        console.show(batch_id, scored, trend.read())

    return StreamJob(
        spark,
        [[_foreach_scored_batch(messages, scorer, checkpoint, show_batch, cache=True)]],
        console.read,
    )


def _foreach_scored_batch(
    messages: DataFrame,
    scorer: SentimentModel,
    checkpoint: str,
    handler: Callable[[DataFrame, int], None],
    cache: bool,
) -> StreamOutput:
    def score_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        scored = scorer.with_sentiment(decode_messages(batch).drop("value"))
        with ExitStack() as cleanup:
            if cache:
                cleanup.callback(scored.persist().unpersist)
            handler(scored, batch_id)

    return foreach_batch(messages, checkpoint, score_batch)


def message_log_job(messages: DataFrame, output: str, checkpoint: str) -> StreamJob:
    """Append decoded messages to ``<output>/messages`` and each batch's counts to ``<output>/log``.

    Counts are computed from the stored rows, so the log is always consistent with the table.
    """
    spark = messages.sparkSession
    table = AppendTable(spark, f"{output}/messages", DECODED_TABLE_SCHEMA)
    batch_log = AppendTable(spark, f"{output}/log", BATCH_LOG_SCHEMA)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        stored = table.append(decode_messages(batch), batch_id)
        if stored is None:
            return
        counts = stored.agg(
            utc_date(F.min("received_at")).alias("batch_date"),
            F.lit(batch_id).alias("batch_no"),
            F.count("*").alias("row_count"),
            F.count_if("malformed").alias("malformed_count"),
            F.min("arrival_seq").alias("first_seq"),
            F.max("arrival_seq").alias("last_seq"),
        )
        batch_log.append(counts, batch_id)

    return StreamJob(
        spark, [[foreach_batch(messages, checkpoint, write_batch)]], batch_log.read
    )
