"""Start, await and stop the queries that make up a streaming job."""

import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from moodwire.session import overridden
from moodwire.sources.storage import scratch_scope

log = logging.getLogger(__name__)

# For state that grows with the data: keep it on disk in RocksDB and use changelog checkpointing.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise every partition preallocates megabytes of disk on each start, regardless of state size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# For state that expires: defer eviction until new data arrives, as a no-data batch would emit nothing.
NO_IDLE_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
_ADAPTIVE = "spark.sql.adaptive.enabled"
_POLL_SECONDS = 0.05


@dataclass(frozen=True)
class StreamOutput:
    """A streaming query that is ready to start, with defaults for unset session settings.

    If ``has_watermark`` is set, a warning is logged when late rows are dropped.
    """

    writer: DataStreamWriter
    defaults: Mapping[str, str] = field(default_factory=dict)
    has_watermark: bool = False


def foreach_batch(
    stream: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    cache: bool = False,
    stateful: bool = False,
    defaults: Mapping[str, str] = {},
) -> StreamOutput:
    """Pass each micro-batch and its ID to ``handler``. Set ``cache`` if it reads the batch more than once.

    Batches of an aggregation or other ``stateful`` stream are always fully materialized first. This
    commits their state even when ``handler`` skips a batch that it has already written.
    """
    # Spark disables adaptive query execution for stateful streams. The handler's own queries are
    # stateless, and need it to split skewed joins and coalesce small partitions.
    settings = {_ADAPTIVE: stream.sparkSession.conf.get(_ADAPTIVE)}
    stateful = stateful or output_mode != "append"

    def run_handler(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(), overridden(
            batch.sparkSession, settings
        ), ExitStack() as cleanup:
            if cache or stateful:
                cleanup.callback(batch.persist().unpersist)
            if stateful:
                batch.count()
            handler(batch, batch_id)

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    return StreamOutput(writer.foreachBatch(run_handler), defaults)


@dataclass(frozen=True)
class StreamJob:
    """Streaming queries grouped into stages, where each stage reads the output of earlier ones.

    When one query fails, all are stopped and its error is raised. ``result`` reads the current
    contents of the job's main output.
    """

    spark: SparkSession
    stages: Sequence[Sequence[StreamOutput]]
    result: Callable[[], DataFrame]

    def then(self, downstream: "StreamJob") -> "StreamJob":
        """Chain this job with a downstream job that reads its output."""
        return StreamJob(
            self.spark, [*self.stages, *downstream.stages], downstream.result
        )

    def catch_up(self) -> None:
        """Process all available data, stage by stage, then stop."""
        for stage in self.stages:
            self._run(stage, availableNow=True)

    def run(self, interval: str = "10 seconds") -> None:
        """Run all stages concurrently until one fails or all are stopped."""
        self._run(
            [output for stage in self.stages for output in stage],
            processingTime=interval,
        )

    def _run(self, outputs: Sequence[StreamOutput], **trigger) -> None:
        with ExitStack() as cleanup:
            running, last_reported = [], {}
            for output in outputs:
                running.append(self._start(output, trigger))
                cleanup.callback(running[-1].stop)
                if output.has_watermark:
                    last_reported[running[-1]] = -1
            while running:
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
                last_reported = {
                    query: _report_late_rows(query, batch_id)
                    for query, batch_id in last_reported.items()
                }

    def _start(self, output: StreamOutput, trigger: Mapping) -> StreamingQuery:
        conf = self.spark.conf
        missing_settings = {
            key: value
            for key, value in output.defaults.items()
            if conf.get(key, None) is None
        }
        with overridden(self.spark, missing_settings):
            return output.writer.trigger(**trigger).start()


def _report_late_rows(query: StreamingQuery, last_batch_id: int) -> int:
    """Warn about rows dropped by the watermark after ``last_batch_id``, and return the last batch ID checked."""
    if (latest := query.lastProgress) is None or latest.batchId <= last_batch_id:
        return last_batch_id
    for progress in query.recentProgress:
        dropped = sum(
            state.numRowsDroppedByWatermark for state in progress.stateOperators
        )
        if progress.batchId > last_batch_id and progress.numInputRows:
            last_batch_id = progress.batchId
            if dropped:
                log.warning(
                    "batch %d: %d groups of rows came too late and were dropped",
                    last_batch_id,
                    dropped,
                )
    return last_batch_id
