"""Jobs that rewrite or summarise the scored table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.operators import archive, trends
from moodwire.operators.scoring import SentimentModel
from moodwire.sources.bucketed import BucketedSnapshots
from moodwire.sources.committed import AppendTable, SnapshotTable
from moodwire.sources.storage import estimate_partition_count
from moodwire.sources.tables import SCHEMAS, SCORED_ARTICLE_SCHEMA, replace_table

COMPACTED_SCHEMA = f"{SCHEMAS['scored_articles']}, copies bigint, event_date date"
CURRENT_SCHEMA = f"{SCORED_ARTICLE_SCHEMA}, merge_action string"
_BUCKET_BYTES = 128 << 20


def backfill_trend(scored: DataFrame, path: str) -> DataFrame:
    """Rebuild the sliding-window trend from stored articles, overwriting any previous output."""
    return replace_table(trends.sliding_trend(scored), path)


def compact_table(scored: DataFrame, path: str) -> DataFrame:
    """Deduplicate replayed rows and rewrite the table, partitioned by event date.

    The new version is committed only after validating that it contains each ``arrival_seq`` exactly once.
    """

    def validate_row_counts(written: DataFrame) -> None:
        row_counts = (
            scored.select("arrival_seq", F.lit(0).alias("kept"))
            .unionByName(written.select("arrival_seq", F.lit(1).alias("kept")))
            .groupBy("arrival_seq")
            .agg(F.sum("kept").alias("kept"))
        )
        mismatch = row_counts.filter(F.col("kept") != 1).first()
        if mismatch:
            raise ValueError(
                f"compaction left {mismatch.kept} rows of arrival_seq {mismatch.arrival_seq}"
            )

    table = SnapshotTable(scored.sparkSession, path, COMPACTED_SCHEMA)
    # Rebalance to write few files per date and split skewed dates across tasks.
    compacted = archive.compact(scored).hint("rebalance", "event_date")
    table.replace(compacted, partition_by=["event_date"], check=validate_row_counts)
    return table.read()


def rescore_table(scored: DataFrame, scorer: SentimentModel, path: str) -> DataFrame:
    """Rescore the article history into a new table and return the label transitions.

    ``path`` must not already exist, which prevents overwriting the original table.
    """
    rescored = archive.rescore(scored, scorer)
    rescored.write.mode("errorifexists").parquet(path)
    return archive.label_transitions(
        scored.sparkSession.read.schema(rescored.schema).parquet(path)
    )


def start_current_table(
    scored: DataFrame, path: str, name: str | None = None, buckets: int | None = None
) -> None:
    """Create the current-articles table from the latest version of each URL, if it doesn't already exist.

    The number of ``buckets`` is fixed at creation. By default it is derived from the history's current size.
    """
    spark = scored.sparkSession
    if buckets is None and scored.inputFiles():
        target_buckets = max(
            estimate_partition_count(scored, _BUCKET_BYTES),
            spark.sparkContext.defaultParallelism,
        )
        buckets = min(
            target_buckets,
            int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )
    table = open_current_table(spark, path, name, buckets)
    if not table.next_number():
        table.replace(
            table.buckets.deal(archive.get_latest_versions(scored)).withColumn(
                "merge_action", F.lit("kept")
            )
        )


def merge_into_current_table(
    changes: DataFrame, scorer: SentimentModel, path: str, name: str | None = None
) -> DataFrame:
    """Score new articles and upsert them by URL. Articles without a URL are written to ``quarantine``.

    Only the changes are shuffled: each task joins one stored bucket with its changes, and writes
    that bucket of the next version. If the job fails before the commit, the previous version stays current.
    Returns the table, with the ``merge_action`` that this merge applied to each row.
    """
    spark = changes.sparkSession
    table = open_current_table(spark, path, name)
    scored = scorer.with_sentiment(archive.get_latest_versions(changes))
    table.replace(archive.merge_versions(table.read(), table.buckets.deal(scored)))
    quarantine = AppendTable(spark, f"{path}/quarantine", SCHEMAS["raw_articles"])
    quarantine.append(
        changes.filter(F.coalesce("id", F.lit("")) == ""), quarantine.next_number()
    )
    return table.read_newest()


def open_current_table(
    spark: SparkSession, path: str, name: str | None = None, buckets: int | None = None
) -> BucketedSnapshots:
    """Open the table holding the latest article per URL, queryable from Spark SQL as ``name``."""
    return BucketedSnapshots(
        spark, f"{path}/articles", CURRENT_SCHEMA, "id", buckets, name
    )
