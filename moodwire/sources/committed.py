"""Parquet tables with exactly-once micro-batch writes.

``foreachBatch`` retries the last batch after a failure. Every write goes to a hidden staging
folder, which is then renamed to include the batch ID. Commits are atomic for readers, and a
retried batch is skipped because its folder already exists. Like stream checkpoints, this
requires a file system with atomic renames.

A continuously updated table can also be registered in the catalog as a view, which every commit
points at the current folders. Plain Spark SQL then reads exactly the current rows.
"""

import logging
from collections.abc import Callable, Iterable, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from moodwire.sources.storage import Folder, OwnFolder
from moodwire.sources.tables import empty_frame, read_folder, stream_folder

log = logging.getLogger(__name__)


def stream_id(spark: SparkSession) -> str | None:
    """Return the persistent ID of the streaming query processing the current batch, if any."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def claim_stream_ownership(
    folder: Folder, has_data: Callable[[], object] = bool
) -> None:
    """Enforce a single writer. A second stream would duplicate rows or mistake its own batches for retries."""
    query_id = stream_id(folder.spark)
    if query_id is None or (folder / f"_writer-{query_id}").exists():
        return
    if folder.names("_writer-*") or has_data():
        raise RuntimeError(
            f"{folder.uri} was filled by another job or checkpoint; "
            "resume from that checkpoint or write to a new location"
        )
    (folder / f"_writer-{query_id}").create()


class _NumberedTable:
    """Base class for tables stored as one numbered folder per commit."""

    _PREFIX: str

    def __init__(
        self, spark: SparkSession, path: str, schema: str, view: str | None = None
    ):
        self.spark = spark
        self._view = view
        self.folder = Folder(spark, path)
        self.schema = schema
        self._empty = empty_frame(spark, schema)

    def numbers(self) -> list[int]:
        """Return the commit IDs in ascending order."""
        return [
            int(name.removeprefix(self._PREFIX))
            for name in self.folder.names(f"{self._PREFIX}*")
        ]

    def has(self, commit_id: int) -> bool:
        """Return whether the commit exists, after claiming the table for the current stream, if any."""
        claim_stream_ownership(self.folder, self.next_number)
        return self._numbered(commit_id).exists()

    def next_number(self) -> int:
        """Return the highest commit ID plus one, or 0 if nothing is committed."""
        latest_name = self.folder.last_name(f"{self._PREFIX}*")
        return int(latest_name.removeprefix(self._PREFIX)) + 1 if latest_name else 0

    def read_newest(self) -> DataFrame:
        """Read the rows of the commit with the highest ID."""
        commit_id = self.next_number() - 1
        return self._read([self._numbered(commit_id).uri] if commit_id >= 0 else [])

    def _numbered(self, commit_id: int) -> Folder:
        return self.folder / f"{self._PREFIX}{commit_id:012d}"

    def _read(self, paths: list[str]) -> DataFrame:
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else self._empty
        )

    def _current(self) -> list[str]:
        """Return the folders containing the current data, relative to the table root."""
        return self.folder.names(f"{self._PREFIX}*")

    def _publish(self) -> None:
        """Point the view at the current folders."""
        if not self._view:
            return
        null_columns = ", ".join(
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in self._empty.dtypes
        )
        query = f"SELECT {null_columns} WHERE false"
        if folder_names := self._current():
            columns = ", ".join(f"`{name}`" for name in self._empty.columns)
            query = f"SELECT {columns} FROM parquet.`{unquote(self.folder.qualified())}/{{{','.join(folder_names)}}}`"
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._view} AS {query}")


class AppendTable(_NumberedTable):
    """An append-only table with one folder per non-empty batch."""

    _PREFIX = "batch-"

    def __init__(
        self, spark: SparkSession, path: str, schema: str, transient: bool = False
    ):
        super().__init__(spark, path, schema)
        self._transient = transient
        self._written: dict[int, OwnFolder] = {}

    def release(self, up_to: int) -> None:
        """Delete the batches this instance wrote to a ``transient`` table, through batch ID ``up_to`` inclusive."""
        for batch_id in [
            batch_id for batch_id in list(self._written) if batch_id <= up_to
        ]:
            self._written.pop(batch_id).discard()

    def append(self, df: DataFrame, batch_id: int) -> DataFrame | None:
        """Append a batch unless it is already committed. Return the stored batch, or None if it is empty."""
        if not self.has(batch_id):
            with self.folder.staging() as staging_dir:
                metrics = Observation()
                df.select(self._empty.columns).observe(
                    metrics, F.count("*").alias("rows")
                ).write.parquet(staging_dir.uri)
                if not (row_count := metrics.get["rows"]):
                    return None
                committed_dir = staging_dir.move_to(self._numbered(batch_id))
            if self._transient:
                self._written[batch_id] = committed_dir
            log.info(
                "batch %d: %d rows stored in %s", batch_id, row_count, self.folder.uri
            )
        return self.read_batches([batch_id])

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        return self._read([self._numbered(batch_id).uri for batch_id in batch_ids])

    def read(self) -> DataFrame:
        if not self.folder.exists():
            return self._empty
        return read_folder(self.spark, self.folder.uri, self.schema)

    def read_stream(self, options: Mapping[str, str] = {}) -> DataFrame:
        return stream_folder(self.spark, self.folder.uri, self.schema, options=options)


class SnapshotTable(_NumberedTable):
    """A table that is overwritten in full. Readers see the latest committed version.

    The last ``keep`` versions written by this instance are retained for in-flight readers.
    Versions from earlier runs are never removed.
    """

    _PREFIX = "version-"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keep: int = 3,
        view: str | None = None,
    ):
        super().__init__(spark, path, schema, view)
        self._keep = keep
        self._written: list[OwnFolder] = []
        self._publish()

    def read(self) -> DataFrame:
        return self.read_newest()

    def replace(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Iterable[str] = (),
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Commit ``df`` as ``version``, by default the next one, unless that version exists.

        ``check`` receives the staged rows and can abort the commit by raising an exception.
        """
        version = self.next_number() if version is None else version
        if self.has(version):
            return
        with self.folder.staging() as staging_dir:
            self._write(
                df.select(self._empty.columns).write.partitionBy(*partition_by),
                staging_dir,
            )
            if check:
                check(self._read([staging_dir.uri]))
            self._written.append(staging_dir.move_to(self._numbered(version)))
        self._publish()
        if len(self._written) > self._keep:
            self._written.pop(0).discard()

    def _write(self, writer: DataFrameWriter, staging_dir: Folder) -> None:
        writer.parquet(staging_dir.uri)

    def _current(self) -> list[str]:
        return list(filter(None, [self.folder.last_name(f"{self._PREFIX}*")]))


class PartitionedSnapshotTable(_NumberedTable):
    """A table whose versions contain only the changed partitions, such as days or key buckets.

    The cost of an update depends on the affected partitions, not on the length of the history.
    Rows are partitioned by the integer column ``slice``, which is excluded from reads.
    The last ``keep`` versions of each partition written by this instance are retained.
    """

    _PREFIX = "version-"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keep: int = 3,
        view: str | None = None,
    ):
        super().__init__(spark, path, schema, view)
        self._keep = keep
        self._written: dict[str, list[OwnFolder]] = {}
        self._publish()

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the current rows of the given partitions, or of all partitions by default."""
        return self._read(
            [f"{self.folder.uri}/{name}" for name in self._current(partitions)]
        )

    def upsert(
        self,
        changes: DataFrame,
        version: int,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions affected by ``changes`` with ``merge(existing_rows, changes)``."""
        if self.has(version):
            return
        changes = changes.persist()
        try:
            affected_partitions = [
                row.slice for row in changes.select("slice").distinct().collect()
            ]
            if not affected_partitions:
                return
            merged = merge(self.read(affected_partitions), changes).hint(
                "rebalance", F.col("slice")
            )
            with self.folder.staging() as staging_dir:
                df = merged.select(*self._empty.columns, "slice")
                df.write.partitionBy("slice").parquet(staging_dir.uri)
                committed_dir = staging_dir.move_to(self._numbered(version))
        finally:
            changes.unpersist()
        self._publish()
        for partition_name in committed_dir.names("slice=*"):
            self._supersede(partition_name, committed_dir)

    def _current(self, partitions: Iterable[int] | None = None) -> list[str]:
        pattern = (
            "*" if partitions is None else "{" + ",".join(map(str, partitions)) + "}"
        )
        path_parts = (
            location.split("/")[-2:]
            for location in self.folder.find(f"{self._PREFIX}*/slice={pattern}")
        )
        return list(
            {name: f"{version}/{name}" for version, name in path_parts}.values()
        )

    def _supersede(self, partition_name: str, version_dir: OwnFolder) -> None:
        version_dirs = self._written.setdefault(partition_name, [])
        version_dirs.append(version_dir)
        if len(version_dirs) > self._keep:
            oldest_dir = version_dirs.pop(0)
            (oldest_dir / partition_name).discard()
            if not oldest_dir.names("slice=*"):
                oldest_dir.discard()
