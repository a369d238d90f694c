"""Replay a stored table through a streaming job in a given order, for backfills or testing.

Replaying copies the table. Jobs that don't depend on order can stream the table directly.
"""

import math
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.operators.ordered import with_blocks
from moodwire.session import overridden
from moodwire.sources.storage import OwnFolder, estimated_bytes, scratch_folder
from moodwire.sources.tables import stream_folder, write_partitioned
from moodwire.streaming.job import StreamJob

# Approximate size limit for a micro-batch, since a failed one is reprocessed in full.
BATCH_BYTES = 64 << 30
MIN_DELIVERIES = 2
_PARTITIONS = "spark.sql.shuffle.partitions"
_BYTES_PER_PARTITION = 16 << 20


class Replay:
    """A table exposed as ``stream`` in numbered chunks (deliveries), each written in parallel."""

    def __init__(self, rows: DataFrame, folder: OwnFolder):
        self._waiting = folder / "waiting"
        self._landed = folder / "landed"
        write_partitioned(rows, "block", self._waiting.uri)
        schema = rows.drop("block").schema.toDDL()
        self.stream = stream_folder(rows.sparkSession, self._landed.uri, schema)

    def deliveries(self) -> Iterator[int]:
        """Move each delivery into the stream's source directory in ascending order, yielding its ID."""
        for delivery_id in sorted(
            int(name.split("=")[1]) for name in self._waiting.names("block=*")
        ):
            (self._waiting / f"block={delivery_id}").move_to(
                self._landed / f"delivery-{delivery_id}"
            )
            yield delivery_id

    def feed(self, job: StreamJob) -> DataFrame:
        """Run the job on each delivery, resuming from its checkpoint, and return its result."""
        with self.sized_state():
            for _ in self.deliveries():
                job.catch_up()
        return job.result()

    def sized_state(self) -> AbstractContextManager:
        """Cap the partition count of new state by table size, since each partition writes files every batch."""
        spark = self._waiting.spark
        max_partitions = max(
            spark.sparkContext.defaultParallelism,
            self._waiting.size() // _BYTES_PER_PARTITION,
        )
        return overridden(
            spark,
            {_PARTITIONS: str(min(max_partitions, int(spark.conf.get(_PARTITIONS))))},
        )


@contextmanager
def replay_by(rows: DataFrame, delivery: Column) -> Iterator[Replay]:
    """Replay rows ordered by an integer expression, with one delivery per distinct value."""
    folder = scratch_folder(rows.sparkSession, "replay")
    try:
        yield Replay(rows.withColumn("block", delivery), folder)
    finally:
        folder.discard()


@contextmanager
def replay_in_order(
    rows: DataFrame,
    order: Column | str,
    deliveries: int = MIN_DELIVERIES,
    batch_bytes: int = BATCH_BYTES,
) -> Iterator[Replay]:
    """Replay a stored table by a numeric sort key, in deliveries of roughly equal size. Ties stay together.

    ``deliveries`` is the minimum count, and is increased as needed to keep each within ``batch_bytes``.
    """
    if rows.inputFiles():
        deliveries = max(deliveries, math.ceil(estimated_bytes(rows) / batch_bytes))
    sort_key = F.col(order) if isinstance(order, str) else order
    bucketed = with_blocks(
        rows.withColumn("replay_order", sort_key), "replay_order", deliveries
    )
    with replay_by(bucketed.drop("replay_order"), F.col("block")) as replay:
        yield replay
