"""Consume a topic as a deduplicated stream of messages with sequence numbers."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.operators.ranking import with_row_numbers
from moodwire.sources.committed import AppendTable
from moodwire.sources.storage import broadcast_if_small
from moodwire.sources.topics import (
    RECORD_ORDER,
    FolderTopic,
    Topic,
    with_message_identity,
)
from moodwire.streaming.job import (
    LARGE_STATE_SETTINGS,
    NO_IDLE_BATCHES,
    StreamJob,
    foreach_batch,
)

DEDUP_STATE_SETTINGS = {**LARGE_STATE_SETTINGS, **NO_IDLE_BATCHES}

_FETCHED_SCHEMA = (
    "fetched_in bigint, record_no bigint, identity string, "
    "received_at timestamp, partition int, offset bigint, value binary"
)
_RECORD_ID_COLUMNS = ["fetched_in", "record_no"]
_ORDER_COLUMNS = ("fetched_in", *RECORD_ORDER)


class Subscription(NamedTuple):
    """A topic's ``messages`` and the upstream ``job`` that must run before they are consumed."""

    job: StreamJob
    messages: DataFrame


def subscribe(
    topic: Topic, checkpoint: str, state_ttl: str | None = None
) -> Subscription:
    """Subscribe to a topic from its earliest message.

    A folder topic is read directly. A Kafka topic is staged in an inbox under ``checkpoint``, where
    redeliveries are dropped and sequence numbers continue across batches. See
    :func:`deduplicate_messages` for ``state_ttl``.
    """
    spark = topic.spark
    if isinstance(topic, FolderTopic):
        return Subscription(StreamJob(spark, [], topic.read), topic.read_stream())
    rate_limits = {
        key: value
        for key, value in topic.read_options.items()
        if key == "maxBytesPerTrigger"
    }
    inbox = FolderTopic(spark, f"{checkpoint}/messages", rate_limits)
    return Subscription(
        intake_job(topic.record_stream(), inbox, checkpoint, state_ttl),
        inbox.read_stream(),
    )


def intake_job(
    records: DataFrame,
    inbox: FolderTopic,
    checkpoint: str,
    state_ttl: str | None = None,
) -> StreamJob:
    """Deduplicate a stream of Kafka records and publish them with contiguous sequence numbers.

    Records are ordered by batch, then by timestamp, partition and offset. The first occurrence of
    each message in that order is kept, regardless of how records are distributed across tasks.

    The first stage fetches each record once and stages it in the checkpoint directory. The second
    deduplicates using only keys and positions, numbers the new messages, and joins back to the staged
    payloads. Payloads are never cached or sorted, and are shuffled only for very large batches.
    """
    spark = records.sparkSession
    staging = AppendTable(
        spark, f"{checkpoint}/fetched", _FETCHED_SCHEMA, transient=True
    )
    max_fetch_ids = {}

    def stage_batch(batch: DataFrame, batch_id: int) -> None:
        id_columns = {
            "fetched_in": F.lit(batch_id).cast("long"),
            "record_no": F.monotonically_increasing_id(),
        }
        staging.append(with_message_identity(batch).withColumns(id_columns), batch_id)

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        # The previous batch is checkpointed, so the staged data it read can be released.
        staging.release(up_to=max_fetch_ids.pop(batch_id - 1, -1))
        fetch_ids = [
            row.fetched_in
            for row in batch.select("place.fetched_in").dropna().distinct().collect()
        ]
        max_fetch_ids[batch_id] = max(fetch_ids, default=-1)
        earliest = batch.groupBy("identity").agg(
            F.min("place").alias("first"), F.bool_or(F.isnull("place")).alias("new")
        )
        positions = with_row_numbers(
            earliest.filter("new").select("first.*"),
            _ORDER_COLUMNS,
            "arrival_seq",
            inbox.next_seq(),
        )
        payloads = staging.read_batches(fetch_ids).select(*_RECORD_ID_COLUMNS, "value")
        inbox.publish(
            payloads.join(broadcast_if_small(positions), _RECORD_ID_COLUMNS), batch_id
        )

    # Deduplication keeps an arbitrary row, so use it only to flag new messages, via a row with a null "place".
    keys = staging.read_stream().select(
        "identity", F.struct(*_ORDER_COLUMNS, "record_no").alias("place")
    )
    flagged = deduplicate_messages(
        keys.drop("place"), "identity", state_ttl
    ).unionByName(keys, allowMissingColumns=True)
    fetch_query = foreach_batch(records, f"{checkpoint}/fetching", stage_batch)
    publish_query = foreach_batch(
        flagged,
        f"{checkpoint}/delivering",
        publish_batch,
        stateful=True,
        defaults=DEDUP_STATE_SETTINGS,
    )
    return StreamJob(spark, [[fetch_query], [publish_query]], inbox.read)


def deduplicate_messages(
    messages: DataFrame, key: str, state_ttl: str | None = None
) -> DataFrame:
    """Deduplicate a stream by ``key``, assuming duplicates are interchangeable. State holds only the keys.

    Keys are kept indefinitely, or for a ``state_ttl`` such as "7 days" after they are read. The TTL
    uses processing time, so old messages are never dropped as late data.
    """
    if state_ttl is None:
        return messages.dropDuplicates([key])
    watermarked = messages.withColumn("read_at", F.current_timestamp()).withWatermark(
        "read_at", state_ttl
    )
    return watermarked.dropDuplicatesWithinWatermark([key]).drop("read_at")
