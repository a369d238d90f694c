"""Ingest polled feed responses into a topic of cleaned articles, deduplicated by URL.

``dropDuplicates`` would keep an arbitrary row within a micro-batch, and would send all duplicates
of a hot URL to one task. Both jobs use a stateful aggregation instead, which partially aggregates
before the shuffle, and emit each group in the batch that creates it.
"""

import logging
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.functions.text import clean_text
from moodwire.functions.times import DAY, MICROS_PER_SECOND, micros_between
from moodwire.operators import feed
from moodwire.operators.messages import (
    decode_messages,
    encode_articles,
    with_arrival_seq,
)
from moodwire.sources.committed import AppendTable
from moodwire.sources.tables import ARTICLE_COLUMNS
from moodwire.sources.topics import Topic
from moodwire.streaming.job import (
    LARGE_STATE_SETTINGS,
    NO_IDLE_BATCHES,
    StreamJob,
    foreach_batch,
)

log = logging.getLogger(__name__)

FAILURES_SCHEMA = (
    "poll_id bigint, fetched_at timestamp, outcome string, message string, body string"
)
NEW_OCCURRENCES_SCHEMA = (
    "poll_id bigint, article_pos int, id string, fetched_at timestamp, title string"
)
DECODED_SCHEMA = (
    f"{FAILURES_SCHEMA}, body_hash bigint, decoded_in bigint, sighting_no bigint, "
    "id string, title string, description string, source string, has_headline boolean"
)
# Maximum new articles per batch for which the sequence mapping (16 bytes per row) is broadcast.
BROADCAST_SIGHTINGS = 1 << 20

# Sort key for occurrences within a batch. The body hash breaks ties between responses with the same poll ID.
_OCCURRENCE_KEY = ("poll_id", "body_hash", "sighting_no")


def ingest_job(
    payloads: DataFrame,
    topic: Topic,
    failures_path: str,
    checkpoint: str,
    search: feed.Search = feed.Search(),
) -> StreamJob:
    """Publish the first occurrence of each article matching ``search``, and record failed responses.

    The first stage parses each body once and stages its article occurrences in the checkpoint directory.
    The second deduplicates using only URLs and positions, with state that never expires. It then numbers
    the new articles and joins back to their text, one staged batch at a time. Text is never cached or
    sorted, and is shuffled only when there are too many new URLs to broadcast.
    """
    spark = payloads.sparkSession
    staging = AppendTable(
        spark, f"{checkpoint}/decoded", DECODED_SCHEMA, transient=True
    )
    failures = AppendTable(spark, failures_path, FAILURES_SCHEMA)
    is_failure = F.col("outcome") != "ok"
    last_published = {}

    def decode_batch(batch: DataFrame, batch_id: int) -> None:
        responses = feed.decode_payloads(
            batch, "url", "title", "description", "source", *search.fields
        )
        responses = responses.withColumns(
            {"body_hash": F.xxhash64("body"), "body": F.when(is_failure, F.col("body"))}
        )
        metadata = {
            "decoded_in": F.lit(batch_id).cast("long"),
            "sighting_no": F.monotonically_increasing_id(),
            "has_headline": clean_text(F.col("title")) != "",
        }
        staged = staging.append(
            feed.extract_sightings_and_failures(responses, search).withColumns(
                metadata
            ),
            batch_id,
        )
        if (
            staged is not None
            and failures.append(staged.filter(is_failure), batch_id) is not None
        ):
            log.warning(
                "batch %d: some responses failed, see %s", batch_id, failures_path
            )

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        # The previous batch is checkpointed, so the staged data it read can be released.
        staging.release(up_to=last_published.pop(batch_id - 1, -1))
        for decode_id, count in sorted(batch.groupBy("decoded_in").count().collect()):
            seq_mapping = _assign_arrival_seq(
                batch.filter(F.col("decoded_in") == decode_id), count, topic.next_seq()
            )
            occurrences = seq_mapping.join(
                staging.read_batches([decode_id]), "sighting_no"
            )
            topic.publish(encode_articles(feed.to_articles(occurrences)), decode_id)
            last_published[batch_id] = decode_id

    first_occurrence = F.min(
        F.struct("decoded_in", *_OCCURRENCE_KEY, "has_headline")
    ).alias("first")
    new_occurrences = (
        staging.read_stream()
        .filter(~is_failure)
        .withColumn("batch", F.current_timestamp())
        .groupBy("id")
        .agg(first_occurrence, _all_in_this_batch(F.col("batch")).alias("new"))
        .filter(F.col("new") & F.col("first.has_headline"))
        .select("first.*")
    )
    decode_query = foreach_batch(payloads, f"{checkpoint}/decoding", decode_batch)
    publish_query = foreach_batch(
        new_occurrences,
        f"{checkpoint}/urls",
        publish_batch,
        "update",
        defaults=LARGE_STATE_SETTINGS,
    )
    return StreamJob(
        spark,
        [[decode_query], [publish_query]],
        lambda: decode_messages(topic.read()).select(*ARTICLE_COLUMNS),
    )


def expiring_dedup_job(
    responses: DataFrame,
    output: str,
    checkpoint: str,
    memory_seconds: int = DAY,
    lateness: str = "1 hour",
) -> StreamJob:
    """Store each occurrence whose URL was not seen in the preceding ``memory_seconds``.

    Time is split into periods of that length. Only a URL's first occurrence in a period can be new,
    and only the previous period can make it a duplicate. State is therefore kept in sliding windows
    of two periods, which the watermark evicts once the URL stops appearing. Responses are expected
    in ``fetched_at`` order, within ``lateness``; a warning reports how much late data was dropped.
    """
    spark = responses.sparkSession
    ttl_micros = memory_seconds * MICROS_PER_SECOND
    sliding_window = F.window(
        "fetched_at", f"{2 * memory_seconds} seconds", f"{memory_seconds} seconds"
    )
    in_second_period = (
        micros_between(F.col("window.start"), F.col("fetched_at")) >= ttl_micros
    )
    occurrence = F.struct("fetched_at", *feed.SIGHTING_ORDER, "title")
    windowed = (
        feed.extract_sightings(responses.withWatermark("fetched_at", lateness))
        .select("*", sliding_window, F.current_timestamp().alias("batch"))
        .groupBy("id", "window")
        .agg(
            F.min(F.when(in_second_period, occurrence)).alias("first"),
            F.max(F.when(~in_second_period, F.col("fetched_at"))).alias("previous"),
            _all_in_this_batch(F.when(in_second_period, F.col("batch"))).alias("new"),
        )
    )
    gap_micros = micros_between(F.col("previous"), F.col("first.fetched_at"))
    is_unseen_within_ttl = F.isnull("previous") | (gap_micros > ttl_micros)
    new_occurrences = windowed.filter(F.col("new") & is_unseen_within_ttl).select(
        "id", "first.*"
    )

    table = AppendTable(spark, output, NEW_OCCURRENCES_SCHEMA)
    query = foreach_batch(
        new_occurrences,
        checkpoint,
        table.append,
        "update",
        defaults={**LARGE_STATE_SETTINGS, **NO_IDLE_BATCHES},
    )
    return StreamJob(spark, [[replace(query, has_watermark=True)]], table.read)


def _assign_arrival_seq(
    occurrences: DataFrame, count: int, first_seq: int
) -> DataFrame:
    """Assign ``arrival_seq`` to ``count`` occurrences, in a single task if they are few enough to broadcast."""
    if count > BROADCAST_SIGHTINGS:
        return with_arrival_seq(occurrences, _OCCURRENCE_KEY, first_seq).select(
            "sighting_no", "arrival_seq"
        )
    arrival_seq = F.row_number().over(Window.orderBy(*_OCCURRENCE_KEY)).cast("long") + (
        first_seq - 1
    )
    return F.broadcast(
        occurrences.select("sighting_no", arrival_seq.alias("arrival_seq"))
    )


def _all_in_this_batch(batch_time: Column) -> Column:
    """Return whether all of a group's rows are from the current micro-batch, given their batch timestamps.

    In a streaming query, ``current_timestamp`` is the batch timestamp, which is stable across retries.
    """
    now = F.current_timestamp()
    return (F.min(batch_time) == now) & (F.max(batch_time) == now)
