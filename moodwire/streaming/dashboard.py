"""Streaming jobs that maintain the dashboard tables from the scored topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.operators.dashboard import (
    BUFFER_SCHEMA,
    PANEL_SCHEMA,
    update_buffer,
    update_panels,
)
from moodwire.operators.messages import decode_scored
from moodwire.sources.committed import AppendTable, SnapshotTable
from moodwire.sources.tables import MESSAGE_SCHEMA, empty_frame
from moodwire.streaming.job import StreamJob, foreach_batch


def dashboard_job(
    messages: DataFrame, output: str, checkpoint: str, view: str | None = None
) -> StreamJob:
    """Maintain label counts, shares and the latest headlines in ``<output>/panels``, exposed as ``view`` if given.

    Both panels are stored in one table, so readers always see them as of the same batch.
    Malformed messages are quarantined in ``<output>/undecodable``.
    """
    spark = messages.sparkSession
    panels_table = SnapshotTable(spark, f"{output}/panels", PANEL_SCHEMA, view=view)
    quarantine_table = AppendTable(spark, f"{output}/undecodable", MESSAGE_SCHEMA)
    is_malformed = F.col("malformed")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_table.append(batch_df.filter(is_malformed), batch_id)
        panels_table.replace(
            update_panels(panels_table.read(), batch_df.filter(~is_malformed)), batch_id
        )

    def read_panels() -> DataFrame:
        panels_df = panels_table.read()
        if not panels_table.next_number():
            empty_df = decode_scored(empty_frame(spark, MESSAGE_SCHEMA))
            panels_df = update_panels(panels_df, empty_df).select(panels_df.columns)
        return panels_df.drop("arrival_seq")

    decoded_df = (
        decode_scored(messages)
        .drop("id")
        .withColumn("value", F.when(is_malformed, F.col("value")))
    )
    return StreamJob(
        spark,
        [[foreach_batch(decoded_df, checkpoint, process_batch, cache=True)]],
        read_panels,
    )


def recent_articles_job(messages: DataFrame, output: str, checkpoint: str) -> StreamJob:
    """Maintain a table of the 50 most recently received scored articles."""
    table = SnapshotTable(messages.sparkSession, output, BUFFER_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.replace(update_buffer(table.read(), batch_df), batch_id)

    articles_df = decode_scored(messages).filter(~F.col("malformed")).drop("value")
    return StreamJob(
        messages.sparkSession,
        [[foreach_batch(articles_df, checkpoint, process_batch)]],
        table.read,
    )
