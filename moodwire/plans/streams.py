"""Queries that run the streaming jobs over stored tables.

Order-sensitive jobs replay a table in chunks, stopping after each chunk and resuming from the
checkpoint. Other jobs stream the table's files directly. In both cases micro-batch size is
limited in bytes, and the query returns the job's final output.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.functions.times import DAY, period_number
from moodwire.jobs.retention import article_history, merge_small_files
from moodwire.operators.messages import decode_messages
from moodwire.operators.scoring import Scorer
from moodwire.sources.articles import copy_to_scored_table, open_scored_table
from moodwire.sources.storage import scratch_folder
from moodwire.sources.tables import (
    SCORED_COLUMNS,
    read_feed_responses,
    read_table,
    stream_table,
)
from moodwire.sources.topics import FolderTopic
from moodwire.streaming import comments, dashboard, ingest, repair, scoring, trends
from moodwire.streaming.drill import run_recovery_drill
from moodwire.streaming.job import StreamJob
from moodwire.streaming.replay import BATCH_BYTES, replay_by, replay_in_order
from moodwire.streaming.system import TABLE, keyword_news_job, news_system_job

_RETENTION_DAYS = 2

# Builds a job from its input stream, output location and checkpoint location.
JobFactory = Callable[[DataFrame, str, str], StreamJob]


def _create_job_paths(spark: SparkSession) -> tuple[str, str]:
    work_dir = scratch_folder(spark, "stream").uri
    return f"{work_dir}/output", f"{work_dir}/checkpoint"


def _replay(df: DataFrame, order_by: Column | str, build_job: JobFactory) -> DataFrame:
    with replay_in_order(df, order_by) as replay:
        return replay.feed(
            build_job(replay.stream, *_create_job_paths(df.sparkSession))
        )


def _replay_scored(
    spark: SparkSession, data_dir: str, columns: list[str], build_job: JobFactory
) -> DataFrame:
    scored = read_table(spark, data_dir, "scored_articles").select(
        "arrival_seq", *columns
    )
    return _replay(scored, "arrival_seq", build_job)


def _run_on_table_stream(
    spark: SparkSession, data_dir: str, table_name: str, build_job: JobFactory
) -> DataFrame:
    stream = stream_table(
        spark, data_dir, table_name, {"maxBytesPerTrigger": str(BATCH_BYTES)}
    )
    job = build_job(stream, *_create_job_paths(spark))
    job.catch_up()
    return job.result()


def _unique_table_name() -> str:
    """Generate a scored table name that is unique to this run."""
    return f"{TABLE}_{uuid.uuid4().hex}"


def _build_scorer(spark: SparkSession, data_dir: str) -> Scorer:
    return Scorer(read_table(spark, data_dir, "sentiment_lexicon"))


def feed_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest polled responses and return the published articles, cleaned and deduplicated by URL."""

    def build_job(payloads: DataFrame, output: str, checkpoint: str) -> StreamJob:
        topic = FolderTopic(spark, f"{output}/topic")
        return ingest.ingest_job(payloads, topic, f"{output}/failures", checkpoint)

    return _replay(read_table(spark, data_dir, "feed_payloads"), "poll_id", build_job)


def expiring_url_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate article occurrences by URL, expiring a URL's state after a day of inactivity."""
    responses = read_feed_responses(spark, data_dir, "url", "title")
    return _replay(responses, F.unix_micros("fetched_at"), ingest.expiring_dedup_job)


def headline_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score raw messages into a table, a topic and a live trend, and return the table from the catalog."""
    table_name = _unique_table_name()

    def build_job(messages: DataFrame, output: str, checkpoint: str) -> StreamJob:
        return scoring.scoring_job(
            messages,
            _build_scorer(spark, data_dir),
            f"{output}/table",
            checkpoint,
            topic=FolderTopic(spark, f"{output}/topic"),
            trend_path=f"{output}/trend",
            table_name=table_name,
        )

    _run_on_table_stream(spark, data_dir, "raw_messages", build_job)
    return spark.table(table_name).select("arrival_seq", *SCORED_COLUMNS)


def live_scoring_view_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score raw messages with live console views enabled and return the trend view from the catalog."""
    table_name = _unique_table_name()

    def build_job(messages: DataFrame, output: str, checkpoint: str) -> StreamJob:
        sinks = {
            "trend_path": f"{output}/trend",
            "screens_path": f"{output}/screens",
            "table_name": table_name,
        }
        return scoring.scoring_job(
            messages,
            _build_scorer(spark, data_dir),
            f"{output}/table",
            checkpoint,
            **sinks,
        )

    _run_on_table_stream(spark, data_dir, "raw_messages", build_job)
    return spark.table(f"{table_name}_trend")


def live_console_views_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score raw messages in one batch per day and return every row displayed on the console."""
    messages = read_table(spark, data_dir, "raw_messages")
    with replay_by(messages, period_number(F.col("received_at"), DAY)) as replay:
        console_rows = replay.feed(
            scoring.console_scoring_job(
                replay.stream, _build_scorer(spark, data_dir), *_create_job_paths(spark)
            )
        )
    return console_rows.drop("batch_no")


def rolling_retention_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score raw messages into a table that retains the previous two days, and count expired and retained articles."""
    output, checkpoint = _create_job_paths(spark)
    path = f"{output}/table"
    retention = scoring.Keep.in_output(output, _RETENTION_DAYS)
    with replay_in_order(
        read_table(spark, data_dir, "raw_messages"), "arrival_seq"
    ) as replay:
        replay.feed(
            scoring.scoring_job(
                replay.stream,
                _build_scorer(spark, data_dir),
                path,
                checkpoint,
                keep=retention,
            )
        )
    return article_history(open_scored_table(spark, path), retention.totals_path)


def keyword_news_to_sql_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream feed articles matching the default keyword into a catalog table and query it with SQL."""

    def build_job(payloads: DataFrame, output: str, checkpoint: str) -> StreamJob:
        return keyword_news_job(
            payloads,
            _build_scorer(spark, data_dir),
            output,
            checkpoint,
            _unique_table_name(),
        )

    return _replay(read_table(spark, data_dir, "feed_payloads"), "poll_id", build_job)


def scored_table_file_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score raw messages in several batches, compact the table's small files in place, and return the table."""
    output, checkpoint = _create_job_paths(spark)
    with replay_in_order(
        read_table(spark, data_dir, "raw_messages"), "arrival_seq"
    ) as replay:
        replay.feed(
            scoring.scoring_job(
                replay.stream, _build_scorer(spark, data_dir), output, checkpoint
            )
        )
    table = open_scored_table(spark, output)
    merge_small_files(table)
    return table.read().select("arrival_seq", *SCORED_COLUMNS, "event_date")


def scored_table_repair_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile incoming scored messages with the table, then backfill and return the missing articles."""

    def build_job(messages: DataFrame, output: str, checkpoint: str) -> StreamJob:
        table = copy_to_scored_table(
            read_table(spark, data_dir, "scored_articles"), f"{output}/table"
        )
        return repair.repair_job(messages, table, f"{output}/repair", checkpoint)

    return _replay(
        read_table(spark, data_dir, "scored_messages"), "arrival_seq", build_job
    )


def scoring_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring job through a restart and a write failure, and return its table's row counts."""
    messages = read_table(spark, data_dir, "raw_messages")
    return run_recovery_drill(
        messages, _build_scorer(spark, data_dir), *_create_job_paths(spark)
    )


def sentiment_trend_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score raw messages and compute the count and mean score per label in sliding five-minute windows."""

    def build_job(messages: DataFrame, output: str, checkpoint: str) -> StreamJob:
        headlines = decode_messages(messages, "title string, timestamp string")
        return trends.trend_job(
            headlines, output, checkpoint, scorer=_build_scorer(spark, data_dir)
        )

    return _run_on_table_stream(spark, data_dir, "raw_messages", build_job)


def micro_batch_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store raw messages in one batch per day, and return the log of what each batch wrote."""
    messages = read_table(spark, data_dir, "raw_messages")
    with replay_by(messages, period_number(F.col("received_at"), DAY)) as replay:
        return replay.feed(
            scoring.message_log_job(replay.stream, *_create_job_paths(spark))
        )


def dashboard_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both dashboard panels: label counts with shares, and the 20 latest headlines."""
    return _run_on_table_stream(
        spark, data_dir, "scored_messages", dashboard.dashboard_job
    )


def recent_article_buffer_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recently received scored articles."""
    return _run_on_table_stream(
        spark, data_dir, "scored_messages", dashboard.recent_articles_job
    )


def feed_to_dashboard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest, scoring and dashboard jobs end to end, and return the label panel."""

    def build_job(payloads: DataFrame, output: str, checkpoint: str) -> StreamJob:
        return news_system_job(
            payloads, _build_scorer(spark, data_dir), output, checkpoint
        )

    panels = _replay(read_table(spark, data_dir, "feed_payloads"), "poll_id", build_job)
    return panels.filter(F.col("panel") == "labels").select(
        "sentiment", "article_count", "share"
    )


def top_headline_keywords_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent headline keywords since the stream started."""
    return _run_on_table_stream(
        spark, data_dir, "raw_articles", trends.top_keywords_job
    )


def closed_trend_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sliding trend with bounded state, emitting each window once, ten minutes after it ends."""
    columns = ["timestamp", "sentiment", "sentiment_score"]
    return _replay_scored(spark, data_dir, columns, trends.closed_windows_job)


def negative_spike_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours whose share of negative headlines exceeds 1.5 times that of the preceding 24 hours."""
    return _run_on_table_stream(
        spark, data_dir, "scored_articles", trends.spike_alerts_job
    )


def source_mood_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exponential moving average of each source's sentiment score and its current label streak."""
    columns = ["source", "sentiment", "sentiment_score"]
    return _replay_scored(spark, data_dir, columns, trends.source_mood_job)


def topic_sentiment_trend_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly article volume and sentiment for each tracked topic."""

    def build_job(scored: DataFrame, output: str, checkpoint: str) -> StreamJob:
        keywords = read_table(spark, data_dir, "topic_keywords")
        return trends.topic_trend_job(scored, keywords, output, checkpoint)

    return _run_on_table_stream(spark, data_dir, "scored_articles", build_job)


def trailer_totals_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert per-trailer totals as complete export files arrive."""

    def build_job(lines: DataFrame, output: str, checkpoint: str) -> StreamJob:
        lines_with_delivery = lines.withColumn("delivery", F.col("file_name"))
        return comments.trailer_totals_job(lines_with_delivery, output, checkpoint)

    lines = read_table(spark, data_dir, "comment_lines").select("file_name", "value")
    return _replay(lines, F.hash("file_name"), build_job)


def trailer_comment_bursts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each trailer's comments into bursts separated by gaps of more than 30 minutes."""
    return _run_on_table_stream(
        spark, data_dir, "trailer_comments", comments.comment_bursts_job
    )
