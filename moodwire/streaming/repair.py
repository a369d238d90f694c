"""Repair the scored table incrementally, so cost scales with new messages rather than the full history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.jobs.repair import find_missing_articles, restore_articles, restored_rows
from moodwire.operators.archive import ARTICLE_KEY, find_unused_seq_range
from moodwire.operators.messages import with_scored_verdict
from moodwire.operators.ranking import with_row_numbers
from moodwire.sources.committed import AppendTable
from moodwire.sources.plain import ParquetTable
from moodwire.sources.storage import broadcast_if_small, materialize
from moodwire.sources.tables import MESSAGE_SCHEMA
from moodwire.streaming.job import StreamJob, foreach_batch

SEQ_MAPPING_SCHEMA = "message_seq bigint, arrival_seq bigint"
QUARANTINE_SCHEMA = f"{MESSAGE_SCHEMA}, verdict string"
# Size of the unused sequence range located on the first repair, so the table is only searched once.
RESERVED_SEQ_COUNT = 1 << 40


def repair_job(
    messages: DataFrame, table: ParquetTable, output: str, checkpoint: str
) -> StreamJob:
    """Consume the scored topic and append the articles that are missing from the table.

    Missing articles and invalid messages are defined as in :func:`moodwire.jobs.repair.repair_table`,
    but each message is checked only once, against its own date partition. The table's writer must
    therefore have written an article, or failed to, by the time its message is read.

    Invalid messages go to ``<output>/quarantine``. Each missing article's sequence number is recorded
    in ``<output>/places`` before the table is written, so a retried batch reuses those numbers and appends
    only what is still missing. The job's result is the restored rows, each with its ``message_seq``.
    """
    spark = messages.sparkSession
    seq_mapping = AppendTable(spark, f"{output}/places", SEQ_MAPPING_SCHEMA)
    quarantine = AppendTable(spark, f"{output}/quarantine", QUARANTINE_SCHEMA)
    is_valid = F.col("verdict") == "ok"

    def get_next_seq() -> int:
        last_seq = seq_mapping.read_newest().agg(F.max("arrival_seq")).first()[0]
        return (
            find_unused_seq_range(table.read(), RESERVED_SEQ_COUNT)
            if last_seq is None
            else last_seq + 1
        )

    def repair_batch(batch: DataFrame, batch_id: int) -> None:
        invalid_value = F.when(~is_valid, F.col("value")).alias("value")
        validated = with_scored_verdict(batch).select(
            "arrival_seq", "received_at", *ARTICLE_KEY, "verdict", invalid_value
        )
        validated = materialize(validated)
        quarantine.append(validated.filter(~is_valid), batch_id)
        table.refresh()
        missing = find_missing_articles(validated.filter(is_valid), table)
        if missing.isEmpty():
            return
        if seq_mapping.has(batch_id):
            pending_seqs = seq_mapping.read_batches([batch_id]).join(
                missing, "message_seq", "left_semi"
            )
        else:
            pending_seqs = seq_mapping.append(
                with_row_numbers(
                    missing, ["message_seq"], "arrival_seq", get_next_seq()
                ),
                batch_id,
            )
        restore_articles(batch, broadcast_if_small(pending_seqs), table)

    def read_result() -> DataFrame:
        first_seq, count = (
            seq_mapping.read().agg(F.min("arrival_seq"), F.count("*")).first()
        )
        return restored_rows(
            table, broadcast_if_small(seq_mapping.read()), first_seq or 0, count
        )

    return StreamJob(
        spark, [[foreach_batch(messages, checkpoint, repair_batch)]], read_result
    )
