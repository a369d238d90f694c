"""Retention and compaction for the scored table: roll up old articles into totals and merge small files.

Neither operation is atomic, so a run first writes a manifest of the files to remove from the table.
Three idempotent steps follow: append aggregates of those files' expired rows to the totals, append
their retained rows back to the table, and remove the files. Other files are untouched, and retained
rows are never missing. A fully expired date partition is also dropped from the directory listing and
the catalog, so neither grows with the table's age. Removed files are kept alongside the table, under
``_replaced``, until they are cleaned up manually.
"""

from datetime import UTC, datetime, timedelta
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    timestamp_literal,
    period_number,
    utc_date,
)
from moodwire.operators import archive
from moodwire.session import overridden
from moodwire.sources.articles import new_rewrite_step_name
from moodwire.sources.plain import ParquetTable
from moodwire.sources.storage import Folder

TOTALS_SCHEMA = "period string, source string, sentiment string, expired_count bigint, score_sum double, cut_off timestamp"
SMALL_FILE_BYTES = 16 << 20

_RECORD_SCHEMA = (
    "step string, totals string, cut_off_micros bigint, file string, keeps_rows boolean"
)
# Make rebalancing target the advisory partition size instead of maximising parallelism.
_LARGE_FILES_CONF = {"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}


def expire_articles(table: ParquetTable, totals_path: str, cut_off: datetime) -> None:
    """Roll up articles older than ``cut_off`` into the totals and remove them from the table.

    Articles without a parseable timestamp are retained. A naive cut-off is treated as UTC, and reusing
    a cut-off expires only late-arriving articles. Any interrupted run is completed first.
    """
    _complete_run(table)
    cut_off_ts = timestamp_literal(cut_off)
    is_expired = archive.is_before(cut_off_ts)
    files = (
        _read_days(
            table,
            F.col("event_date")
            <= utc_date(timestamp_literal(cut_off - timedelta(microseconds=1))),
        )
        .groupBy(F.col("_metadata.file_path").alias("file"))
        .agg(
            F.bool_or(is_expired).alias("loses_rows"),
            F.bool_or(~is_expired).alias("keeps_rows"),
        )
        .filter("loses_rows")
    )
    totals_location = F.lit(Folder(table.spark, totals_path).location())
    _run(
        table,
        files.withColumns(
            {"totals": totals_location, "cut_off_micros": F.unix_micros(cut_off_ts)}
        ),
    )


class RollingRetention:
    """Retains the current UTC day and the previous ``days`` days in a table that a stream writes to.

    The cut-off follows broker time, so a backfill expires data as the live stream did, and an untrusted
    article timestamp can't expire other articles. It never moves backwards or past the wall clock.
    Only expired date partitions are read, and until the day rolls over they hold only late-arriving rows.
    """

    def __init__(self, table: ParquetTable, totals_path: str, days: int):
        if days < 0:
            raise ValueError(f"can't keep {days} days")
        if "event_date" not in table.partition_columns:
            raise ValueError(
                f"{table.folder.uri} has no partitions by event_date, so each batch would read all of it"
            )
        self._table = table
        self._totals_path = totals_path
        self._days = days

    def advance(self, batch_df: DataFrame) -> None:
        """Apply retention as of the latest ``received_at`` in a batch already written to the table. Idempotent."""
        max_received_at = F.max(
            F.when(
                F.isnotnull("received_at"),
                F.least("received_at", F.current_timestamp()),
            )
        )
        if (
            current_day := batch_df.agg(period_number(max_received_at, DAY)).first()[0]
        ) is not None:
            (
                _cut_offs(self._table)
                / str(max(current_day - self._days, 0) * DAY * MICROS_PER_SECOND)
            ).touch()
        if (cut_off_micros := _last_cut_off_micros(self._table)) is not None:
            cut_off = datetime.fromtimestamp(0, UTC) + timedelta(
                microseconds=cut_off_micros
            )
            expire_articles(self._table, self._totals_path, cut_off)


def merge_small_files(
    table: ParquetTable,
    cut_off: datetime | None = None,
    max_bytes: int = SMALL_FILE_BYTES,
) -> None:
    """Compact the small files written by micro-batches in each partition that has more than one.

    If ``cut_off`` is given, only days before its date are compacted. Row contents are unchanged.
    Any interrupted run is completed first.
    """
    _complete_run(table)
    date_filter = (
        F.col("event_date") < utc_date(timestamp_literal(cut_off))
        if cut_off
        else F.lit(True)
    )
    small_file_rows = _read_days(table, date_filter).filter(
        F.col("_metadata.file_size") <= max_bytes
    )
    files = small_file_rows.select(
        F.col("_metadata.file_path").alias("file"), *table.partition_columns
    ).distinct()
    has_multiple_files = (
        F.count("*").over(Window.partitionBy(*table.partition_columns)) > 1
    )
    _run(
        table,
        files.withColumn("keeps_rows", has_multiple_files)
        .filter("keeps_rows")
        .select("file", "keeps_rows"),
    )


def article_history(table: ParquetTable, totals_path: str) -> DataFrame:
    """Return expired and retained article counts per day, source and label, with their combined mean score."""
    if _unfinished(table).exists():
        raise RuntimeError(
            f"a run on {table.folder.uri} is unfinished; start it again to complete it"
        )
    return archive.combine_daily_totals(
        table.read(), ParquetTable(table.spark, totals_path, TOTALS_SCHEMA).read()
    )


def last_cut_off(table: ParquetTable) -> Column:
    """Return the table's latest retention cut-off, or null if none has been recorded."""
    return _micros_to_timestamp(_last_cut_off_micros(table))


def _last_cut_off_micros(table: ParquetTable) -> int | None:
    return max(map(int, _cut_offs(table).names("*")), default=None)


def _unfinished(table: ParquetTable) -> Folder:
    return table.folder / "_unfinished"


def _cut_offs(table: ParquetTable) -> Folder:
    return table.folder / "_cut_offs"


def _micros_to_timestamp(micros: int | None) -> Column:
    return F.timestamp_micros(F.lit(micros).cast("long"))


def _read_days(table: ParquetTable, date_filter: Column) -> DataFrame:
    """Read the rows matching ``date_filter``, or all rows if the table is not partitioned by date."""
    return table.read_settled().filter(
        date_filter if "event_date" in table.partition_columns else F.lit(True)
    )


def _run(table: ParquetTable, files: DataFrame) -> None:
    with table.folder.staging() as staging_folder:
        manifest_path = (staging_folder / "record").uri
        files.withColumn("step", F.lit(new_rewrite_step_name())).write.parquet(
            manifest_path
        )
        if not table.spark.read.schema(_RECORD_SCHEMA).parquet(manifest_path).isEmpty():
            staging_folder.move_to(_unfinished(table))
    _complete_run(table)


def _complete_run(table: ParquetTable) -> None:
    spark = table.spark
    run_folder = _unfinished(table)
    if not run_folder.exists():
        return
    # Safe to collect: one row per file, no larger than the listing Spark builds to read the table.
    manifest = (
        spark.read.schema(_RECORD_SCHEMA).parquet((run_folder / "record").uri).collect()
    )
    files = {unquote(entry.file): entry.keeps_rows for entry in manifest}
    step, totals_path, cut_off_micros = manifest[0][:3]
    cut_off = _micros_to_timestamp(cut_off_micros)
    retired_folder = run_folder / "files"
    if not retired_folder.exists():
        is_expired = archive.is_before(cut_off)
        if totals_path:
            (_cut_offs(table) / str(cut_off_micros)).touch()
            totals = archive.daily_totals(
                table.read_files(list(files)).filter(is_expired), "expired_count"
            )
            ParquetTable(spark, totals_path, TOTALS_SCHEMA).append_once(
                totals.withColumn("cut_off", cut_off), step
            )
        if files_to_rewrite := [
            file for file, keeps_rows in files.items() if keeps_rows
        ]:
            retained = (
                table.read_files(files_to_rewrite)
                .filter(~is_expired)
                .hint("rebalance", *table.partition_columns)
            )
            with overridden(spark, _LARGE_FILES_CONF):
                table.append_once(retained, step)
        retired_folder.create()
    files_by_folder = groupby(
        sorted(file.rpartition("/") for file in files), key=itemgetter(0)
    )
    for index, (path, entries) in enumerate(files_by_folder):
        _retire_files(
            table,
            Folder(spark, path),
            {name for _, _, name in entries},
            retired_folder / str(index),
        )
    table.refresh()
    run_folder.set_aside(table.folder)


def _retire_files(
    table: ParquetTable, folder: Folder, file_names: set[str], retired_folder: Folder
) -> None:
    """Move files out of a table folder. A whole partition is moved in one rename and dropped from the catalog."""
    partition_depth = len(table.partition_columns)
    existing_names = set(folder.names("[^_.]*"))
    if (
        partition_depth
        and existing_names <= file_names
        and not (retired_folder / folder.name).exists()
    ):
        if folder.exists():
            folder.rename(retired_folder.create() / folder.name)
    else:
        retired_folder.create()
        for name in existing_names & file_names:
            (folder / name).rename(retired_folder / name)
    if partition_depth and not folder.exists():
        table.forget_partition(folder.uri.split("/")[-partition_depth:])
