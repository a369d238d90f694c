"""Message topics backed by Kafka or a folder.

With either backend, a message is a row with ``arrival_seq``, ``received_at`` and a binary ``value``.
To consume a topic as a stream, see :func:`moodwire.streaming.inbox.subscribe`.
"""

from collections.abc import Mapping
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.operators.ranking import with_row_numbers
from moodwire.sources.committed import AppendTable, stream_id
from moodwire.sources.tables import MESSAGE_SCHEMA

# Schema of the records returned by the Kafka connector.
KAFKA_RECORD_SCHEMA = (
    "key binary, value binary, partition int, offset bigint, timestamp timestamp"
)
# Sort key that orders a Kafka topic's records without ties.
RECORD_ORDER = ("received_at", "partition", "offset")
# Prefix of the message keys written by this library. Other producers' keys may not be unique.
KEY_PREFIX = "moodwire/"


class FolderTopic:
    """A topic backed by Parquet files. Publishing a batch is idempotent."""

    def __init__(self, spark: SparkSession, path: str, options: Mapping[str, str] = {}):
        self.spark = spark
        self._table = AppendTable(spark, path, MESSAGE_SCHEMA)
        self._options = options

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        return self._table.read()

    def read_stream(self) -> DataFrame:
        """Stream messages, starting from the earliest."""
        return self._table.read_stream(self._options)

    def publish(self, df: DataFrame, batch_id: int) -> None:
        """Publish ``arrival_seq`` and ``value`` rows as batch ``batch_id``, preserving ``received_at`` if present."""
        received_at = (
            F.col("received_at")
            if "received_at" in df.columns
            else F.current_timestamp()
        )
        messages_df = df.withColumns(
            {"received_at": received_at, "value": F.col("value").cast("binary")}
        )
        self._table.append(messages_df, batch_id)

    def next_seq(self) -> int:
        """Return the next ``arrival_seq`` that a producer can assign."""
        if not self._table.next_number():
            return 0
        return self._table.read_newest().agg(F.max("arrival_seq")).first()[0] + 1


class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package for your Spark version.

    Delivery is at-least-once: retrying a batch after a failure writes duplicates with the same key,
    which readers use to deduplicate. Readers also assign their own sequence numbers,
    since a timestamp, a partition and an offset don't fit into a single integer.
    """

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        options: Mapping[str, str] = {},
    ):
        self.spark = spark
        self.read_options = {
            "kafka.bootstrap.servers": servers,
            "subscribe": name,
            "startingOffsets": "earliest",
            **options,
        }
        client_options = {
            key: value
            for key, value in self.read_options.items()
            if key.startswith("kafka.")
        }
        self.write_options = {**client_options, "topic": name}

    def read(self) -> DataFrame:
        """Read deduplicated messages, keeping the earliest record of each and numbering them from 0 in record order."""
        earliest = F.min(F.struct(*RECORD_ORDER, "value")).alias("first")
        unique_df = (
            with_message_identity(self.read_records())
            .groupBy("identity")
            .agg(earliest)
            .select("first.*")
        )
        return with_row_numbers(unique_df, RECORD_ORDER, "arrival_seq", 0).select(
            "arrival_seq", "received_at", "value"
        )

    def read_records(self) -> DataFrame:
        """Read all raw Kafka records, including duplicates."""
        return self._load(self.spark.read)

    def record_stream(self) -> DataFrame:
        """Stream raw Kafka records, including duplicates."""
        return self._load(self.spark.readStream)

    def publish(self, df: DataFrame, batch_id: int) -> None:
        """Publish ``arrival_seq`` and ``value`` rows, keyed by producer ID, batch ID and ``arrival_seq``.

        The producer ID is the query ID from the stream's checkpoint. Batch jobs have none and use a hash of ``value``.
        """
        value = F.col("value").cast("binary")
        producer_id = F.coalesce(F.lit(stream_id(self.spark)), F.hex(F.xxhash64(value)))
        key = F.concat(
            F.lit(KEY_PREFIX),
            F.concat_ws("/", producer_id, F.lit(batch_id), "arrival_seq"),
        )
        self._send(df.select(key.cast("binary").alias("key"), value.alias("value")))

    def next_seq(self) -> int:
        """Return 0, since sequence numbers only need to be unique within a batch."""
        return 0

    def _load(self, reader) -> DataFrame:
        return reader.format("kafka").options(**self.read_options).load()

    def _send(self, records_df: DataFrame) -> None:
        records_df.write.format("kafka").options(**self.write_options).save()


Topic = FolderTopic | KafkaTopic


def open_topic(
    spark: SparkSession, location: str, options: Mapping[str, str] = {}
) -> Topic:
    """Open a Kafka topic if ``location`` is ``kafka://host:port[,host:port]/name``, otherwise a folder topic.

    ``options`` are passed to the stream reader. Those prefixed with ``kafka.`` are also passed to the writer.
    """
    url = urlsplit(location)
    if url.scheme != "kafka":
        return FolderTopic(spark, location, options)
    if not url.netloc or not url.path.strip("/"):
        raise ValueError(f"expected kafka://host:port/topic, not {location}")
    return KafkaTopic(spark, url.netloc, url.path.strip("/"), options)


def with_message_identity(records_df: DataFrame) -> DataFrame:
    """Add an ``identity`` deduplication key to Kafka records, shared only by duplicates of the same message."""
    key = F.col("key").cast("string")
    dedup_key = F.when(key.startswith(KEY_PREFIX), key).otherwise(
        F.concat_ws("/", "partition", "offset")
    )
    return records_df.select(
        dedup_key.alias("identity"),
        F.col("timestamp").alias("received_at"),
        "partition",
        "offset",
        "value",
    )
