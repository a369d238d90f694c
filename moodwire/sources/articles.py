"""The scored articles table, written by the scoring stream and managed by the maintenance jobs."""

import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.functions.evaluation import with_column_evaluated_once
from moodwire.functions.times import parse_time, utc_date
from moodwire.sources.plain import CatalogTable, ParquetTable, written_by
from moodwire.sources.storage import Folder
from moodwire.sources.tables import (
    SCHEMAS,
    SCORED_ARTICLE_SCHEMA,
    SCORED_COLUMNS,
    stream_folder,
)

SCORED_TABLE_SCHEMA = f"arrival_seq bigint, received_at timestamp, {SCORED_ARTICLE_SCHEMA}, event_date date"

_REWRITE_PREFIX = "rewrite"


def open_scored_table(
    spark: SparkSession, path: str, name: str | None = None, numbered: bool = False
) -> ParquetTable:
    """Open the catalog table ``name`` if it exists, otherwise the table at ``path``, registered as ``name`` if given.

    A new table is partitioned by ``event_date``. An existing table may use any layout, but must
    have the seven scored article columns, plus ``arrival_seq`` if ``numbered`` is true.
    """
    table_args = path, SCORED_TABLE_SCHEMA, ["event_date"]
    table = (
        CatalogTable(spark, name, *table_args)
        if name
        else ParquetTable(spark, *table_args)
    )
    existing_columns = {column.lower() for column in table.schema.names}
    if missing := [
        column
        for column in ["arrival_seq"] * numbered + [*SCORED_COLUMNS]
        if column not in existing_columns
    ]:
        raise ValueError(
            f"{name or path} is no table of scored articles: it lacks {', '.join(missing)}"
        )
    return table


def copy_to_scored_table(scored: DataFrame, path: str) -> ParquetTable:
    """Copy scored articles to a writable table with the same layout that the scoring stream uses."""
    table = open_scored_table(scored.sparkSession, path)
    table.append(with_event_date(scored))
    return table


def new_rewrite_step_name() -> str:
    """Generate a unique name for a step that rewrites existing rows. Names sort chronologically."""
    return f"{_REWRITE_PREFIX}-{time.time_ns() // 1000}-{uuid.uuid4().hex[:8]}"


def stream_scored_table(
    spark: SparkSession, path: str, checkpoint: str, options: Mapping[str, str] = {}
) -> DataFrame:
    """Stream each article in the table once, even if a maintenance job rewrites it.

    The ``checkpoint`` folder records when the stream first started. Files rewritten before that
    time contain rows the stream has not seen. Later rewrites are duplicates and are skipped.
    """
    marker_dir = Folder(spark, f"{checkpoint}/_followed_since")
    if not marker_dir.last_name("*"):
        (marker_dir / new_rewrite_step_name()).touch()
    is_duplicate = written_by(_REWRITE_PREFIX) & (
        F.col("_metadata.file_name") > f"part-{marker_dir.last_name('*')}"
    )
    return stream_folder(
        spark, path, SCHEMAS["scored_articles"], options=options
    ).filter(~is_duplicate)


def with_event_date(articles: DataFrame) -> DataFrame:
    """Add ``event_date``, the UTC date of ``timestamp``, or null if it cannot be parsed."""
    parsed = with_column_evaluated_once(
        articles, "event_date", parse_time(F.col("timestamp"))
    )
    return parsed.withColumn("event_date", utc_date(F.col("event_date")))
