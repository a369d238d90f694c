"""A recovery drill that verifies scoring survives restarts and failures on a cluster's own storage."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.functions.times import utc_date
from moodwire.operators.scoring import SentimentModel
from moodwire.sources.topics import FolderTopic
from moodwire.streaming.replay import replay_in_order
from moodwire.streaming.scoring import scoring_job

_INJECTED_FAULT_MESSAGE = "write refused for the recovery drill"


class _FaultyTopic(FolderTopic):
    """A topic whose next write fails when ``armed`` is set."""

    armed = False

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        if self.armed:
            self.armed = False
            raise OSError(_INJECTED_FAULT_MESSAGE)
        super().publish(messages, batch_id)


def run_recovery_drill(
    messages: DataFrame, scorer: SentimentModel, output: str, checkpoint: str
) -> DataFrame:
    """Score a table of messages through a stop, a failed write and a restart with no new data.

    The fault is injected at the worst point: after the batch is written to the table, but before it
    is published or checkpointed. Returns row counts and distinct message counts per day and label.
    """
    topic = _FaultyTopic(messages.sparkSession, f"{output}/topic")
    with replay_in_order(messages, "arrival_seq") as replay:
        job = scoring_job(
            replay.stream, scorer, f"{output}/table", checkpoint, topic=topic
        )
        for step, _ in enumerate(replay.deliveries()):
            if step == 1:
                topic.armed = True
                try:
                    job.catch_up()
                except StreamingQueryException as error:
                    if _INJECTED_FAULT_MESSAGE not in str(error):
                        raise
                else:
                    raise RuntimeError("the failed write did not end the job")
            job.catch_up()
        files_before_restart = sorted(job.result().inputFiles())
        job.catch_up()
        if sorted(job.result().inputFiles()) != files_before_restart:
            raise RuntimeError("a restart without new messages wrote to the table")
    return (
        job.result()
        .groupBy(utc_date(F.col("received_at")).alias("received_date"), "sentiment")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("arrival_seq").alias("message_count"),
        )
    )
