"""Streaming jobs that compute running totals and discussion bursts from comments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.functions.times import DAY, period_number
from moodwire.operators.bursts import (
    PARTIAL_BURST_SCHEMA,
    summarize_bursts,
    merge_partial_bursts,
    build_partial_bursts,
)
from moodwire.operators.exports import trailer_totals
from moodwire.sources.bucketed import Buckets, table_name_for_folder
from moodwire.sources.committed import AppendTable, PartitionedSnapshotTable
from moodwire.sources.plain import CatalogTable
from moodwire.sources.storage import Folder
from moodwire.streaming.job import StreamJob, foreach_batch

TOTALS_SCHEMA = (
    "video_title string, comment_count bigint, labelled_count bigint, "
    "label_sum bigint, file_count bigint"
)
_BURST_PARTITION_SECONDS = 7 * DAY


def trailer_totals_job(
    lines_df: DataFrame,
    output: str,
    checkpoint: str,
    buckets: int | None = None,
    view: str | None = None,
) -> StreamJob:
    """Incrementally aggregate new exports into ``<output>/totals`` without rereading old ones.

    ``lines_df`` has ``file_name``, ``delivery`` and ``value``, and each batch must contain whole files.
    ``<output>/files`` records the name and fingerprint of each processed file, so a redelivered file
    is skipped, while an export with the same name but different content is counted.

    Each batch appends partial sums to a table bucketed by title into ``buckets`` buckets, without reading
    existing sums. Totals are aggregated per bucket without a shuffle, and exposed as ``view`` if given.
    """
    spark = lines_df.sparkSession
    folder = Folder(spark, f"{output}/totals")
    bucketing = Buckets.of(folder, "video_title", buckets)
    table = CatalogTable(
        spark,
        table_name_for_folder(folder),
        folder.uri,
        TOTALS_SCHEMA,
        clustering=bucketing.clause,
    )
    aggregates_sql = ", ".join(
        f"sum({name}) AS {name}" for name in table.schema.names[1:]
    )
    totals_sql = (
        f"SELECT video_title, {aggregates_sql} FROM {table.name} GROUP BY video_title"
    )
    if view:
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS {totals_sql}")
    manifest = AppendTable(
        spark,
        f"{output}/files",
        "file_name string, fingerprint decimal(38), delivery string",
    )
    dedup_keys = ["file_name", "fingerprint"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        files_df = (
            batch_df.groupBy("file_name", "delivery")
            .agg(F.sum(F.xxhash64("value").cast("decimal(38)")).alias("fingerprint"))
            .groupBy(*dedup_keys)
            .agg(F.min("delivery").alias("delivery"))
        )
        if (
            new_files_df := manifest.append(
                files_df.join(manifest.read(), dedup_keys, "left_anti"), batch_id
            )
        ) is None:
            return
        file_totals_df = trailer_totals(batch_df, "delivery").join(
            new_files_df, "delivery", "left_semi"
        )
        sum_exprs = (F.sum(name).alias(name) for name in table.schema.names[1:])
        batch_totals_df = (
            file_totals_df.withColumn("file_count", F.lit(1))
            .groupBy("video_title")
            .agg(*sum_exprs)
        )
        table.append_batch(bucketing.deal(batch_totals_df), batch_id)

    return StreamJob(
        spark,
        [[foreach_batch(lines_df, checkpoint, process_batch)]],
        lambda: spark.sql(totals_sql),
    )


def comment_bursts_job(comments: DataFrame, output: str, checkpoint: str) -> StreamJob:
    """Maintain each trailer's discussion bursts. A late-arriving comment can extend a burst or merge two.

    Bursts are partitioned by week and split at week boundaries, so a batch rewrites only
    the affected partitions. Split bursts are merged on read.
    """
    table = PartitionedSnapshotTable(
        comments.sparkSession, output, PARTIAL_BURST_SCHEMA
    )
    week = period_number(F.col("first_at"), _BURST_PARTITION_SECONDS)

    def merge(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return merge_partial_bursts(
            existing_df.withColumn("slice", week).unionByName(new_df),
            ["video_title", "slice"],
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            build_partial_bursts(batch_df).withColumn("slice", week), batch_id, merge
        )

    projected_df = comments.select("video_title", "posted_at", "sentiment")
    query = foreach_batch(projected_df, checkpoint, upsert_batch)
    return StreamJob(
        comments.sparkSession, [[query]], lambda: summarize_bursts(table.read())
    )
