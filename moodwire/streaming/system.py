"""End-to-end pipelines that chain ingest, scoring and the dashboard through topics."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame

from moodwire.operators.feed import DEFAULT_KEYWORD, DEFAULT_LANGUAGE, Search
from moodwire.operators.scoring import SentimentModel
from moodwire.sources.tables import SCORED_COLUMNS
from moodwire.sources.topics import open_topic
from moodwire.streaming.dashboard import dashboard_job
from moodwire.streaming.inbox import subscribe
from moodwire.streaming.ingest import ingest_job
from moodwire.streaming.job import StreamJob
from moodwire.streaming.scoring import Keep, scoring_job

# The names of the two topics and of the scored table.
RAW_TOPIC = "news-raw"
SCORED_TOPIC = "news-analyzed"
TABLE = "news_sentiment"


def news_system_job(
    payloads: DataFrame,
    scorer: SentimentModel,
    output: str,
    checkpoint: str,
    broker: str | None = None,
    with_trend: bool = False,
    topic_options: Mapping[str, str] = {},
    table_name: str | None = None,
    search: Search = Search(),
    keep: Keep | None = None,
) -> StreamJob:
    """Chain ingest, scoring and the dashboard. Each has its own checkpoint and can be resumed independently.

    Topics are hosted on ``broker`` (``kafka://host:port``) if given, or else as folders under ``output``.
    ``table_name`` registers the scored table in the catalog, with the views ``<table_name>_trend`` and
    ``<table_name>_panels``. Only articles matching ``search`` are ingested, and ``keep`` sets the
    table's retention policy.
    """
    spark = payloads.sparkSession
    raw_topic = open_topic(spark, f"{broker or output}/{RAW_TOPIC}", topic_options)
    scored_topic = open_topic(
        spark, f"{broker or output}/{SCORED_TOPIC}", topic_options
    )
    ingest = ingest_job(
        payloads,
        raw_topic,
        f"{output}/failed_responses",
        f"{checkpoint}/ingest",
        search,
    )
    raw_sub = subscribe(raw_topic, f"{checkpoint}/raw-inbox")
    scored_sub = subscribe(scored_topic, f"{checkpoint}/scored-inbox")
    scoring = scoring_job(
        raw_sub.messages,
        scorer,
        f"{output}/{TABLE}",
        f"{checkpoint}/scoring",
        topic=scored_topic,
        trend_path=f"{output}/trend" if with_trend else None,
        table_name=table_name,
        keep=keep,
    )
    panels_view = table_name and f"{table_name}_panels"
    dashboard = dashboard_job(
        scored_sub.messages,
        f"{output}/dashboard",
        f"{checkpoint}/dashboard",
        panels_view,
    )
    return ingest.then(raw_sub.job).then(scoring).then(scored_sub.job).then(dashboard)


def keyword_news_job(
    payloads: DataFrame,
    scorer: SentimentModel,
    output: str,
    checkpoint: str,
    table_name: str = TABLE,
    search: Search = Search(DEFAULT_KEYWORD, DEFAULT_LANGUAGE),
    broker: str | None = None,
    topic_options: Mapping[str, str] = {},
    keep: Keep | None = None,
) -> StreamJob:
    """Ingest articles matching one search through the raw topic and score them into a catalog table.

    A missing table is created under ``output``. An existing one keeps its location, schema and rows,
    so several searches can write to the same table. The job's result is that table, read with plain SQL.
    The ``keep`` retention policy applies to the whole table, so set it for only one of those searches.
    """
    spark = payloads.sparkSession
    raw_topic = open_topic(spark, f"{broker or output}/{RAW_TOPIC}", topic_options)
    ingest = ingest_job(
        payloads,
        raw_topic,
        f"{output}/failed_responses",
        f"{checkpoint}/ingest",
        search,
    )
    inbox_job, messages = subscribe(raw_topic, f"{checkpoint}/raw-inbox")
    scoring = scoring_job(
        messages,
        scorer,
        f"{output}/{TABLE}",
        f"{checkpoint}/scoring",
        table_name=table_name,
        keep=keep,
    )
    query = f"SELECT {', '.join(SCORED_COLUMNS)} FROM {table_name}"
    return replace(
        ingest.then(inbox_job).then(scoring), result=lambda: spark.sql(query)
    )
