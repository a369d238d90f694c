"""Publish, score and count articles over topics with at-least-once delivery.

Each message carries its article's ``arrival_seq`` outside the JSON payload. Consumers deduplicate
on it, so distinct articles with identical content are kept and redelivered ones are counted once.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.operators.messages import decode_messages, encode_articles, encode_scored
from moodwire.operators.scoring import SentimentModel
from moodwire.sources.articles import open_scored_table, with_event_date
from moodwire.sources.committed import SnapshotTable
from moodwire.sources.storage import broadcast_if_small
from moodwire.sources.tables import SCORED_ARTICLE_SCHEMA, SCORED_COLUMNS
from moodwire.sources.topics import FolderTopic, Topic
from moodwire.streaming.inbox import (
    DEDUP_STATE_SETTINGS,
    deduplicate_messages,
    subscribe,
)
from moodwire.streaming.job import StreamJob, foreach_batch

LABEL_COUNTS_SCHEMA = "sentiment string, label_count bigint"


def delivery_job(
    articles: DataFrame,
    scorer: SentimentModel,
    raw_topic: Topic,
    scored_topic: Topic,
    output: str,
    checkpoint: str,
    table_name: str | None = None,
    memory: str | None = None,
) -> StreamJob:
    """Publish articles to ``raw_topic``, score them into ``scored_topic``, then store and count them.

    Articles are written to ``<output>/table`` and per-label counts to ``<output>/counts``, registered
    in the catalog as ``table_name`` and ``<table_name>_counts``. Each stage has its own checkpoint.
    Deduplication state is kept indefinitely unless ``memory`` sets a TTL such as "7 days". The job's
    result is every stored article with the ``label_count`` of its label.
    """
    spark = articles.sparkSession
    table = open_scored_table(spark, f"{output}/table", table_name, numbered=True)
    counts = SnapshotTable(
        spark,
        f"{output}/counts",
        LABEL_COUNTS_SCHEMA,
        view=table_name and f"{table_name}_counts",
    )

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        scored_topic.publish(encode_scored(scorer.with_sentiment(batch)), batch_id)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        table.append_batch(with_event_date(batch), batch_id)
        combined = batch.select("sentiment", F.lit(1).alias("label_count")).unionByName(
            counts.read()
        )
        counts.replace(
            combined.groupBy("sentiment").agg(
                F.sum("label_count").alias("label_count")
            ),
            batch_id,
        )

    def read_result() -> DataFrame:
        with_counts = table.read().join(
            broadcast_if_small(counts.read()), "sentiment", "left"
        )
        return with_counts.select("arrival_seq", *SCORED_COLUMNS, "label_count")

    def build_consumer(
        topic: Topic, stage: str, handler: Callable[[DataFrame, int], None]
    ) -> StreamJob:
        inbox_job, messages = subscribe(topic, f"{checkpoint}/{stage}-inbox", memory)
        if isinstance(topic, FolderTopic):
            messages = deduplicate_messages(messages, "arrival_seq", memory)
        decoded = decode_messages(messages, SCORED_ARTICLE_SCHEMA).drop("value")
        query = foreach_batch(
            decoded,
            f"{checkpoint}/{stage}",
            handler,
            stateful=True,
            defaults=DEDUP_STATE_SETTINGS,
        )
        return inbox_job.then(StreamJob(spark, [[query]], read_result))

    publish_query = foreach_batch(
        encode_articles(articles), f"{checkpoint}/publish", raw_topic.publish
    )
    consumers = build_consumer(raw_topic, "score", score_batch).then(
        build_consumer(scored_topic, "store", write_batch)
    )
    return StreamJob(spark, [[publish_query]], raw_topic.read).then(consumers)


def delivery_counts(raw: FolderTopic, scored: FolderTopic) -> DataFrame:
    """Count the deliveries of each ``arrival_seq`` per topic, as ``raw_copies`` and ``scored_copies``."""
    topic_dfs = [
        topic.read().select("arrival_seq", F.lit(topic is raw).alias("raw"))
        for topic in (raw, scored)
    ]
    count_exprs = F.count_if("raw").alias("raw_copies"), F.count_if(
        ~F.col("raw")
    ).alias("scored_copies")
    return (
        topic_dfs[0].unionByName(topic_dfs[1]).groupBy("arrival_seq").agg(*count_exprs)
    )
