"""Folder operations on any Hadoop-compatible file system, and shared scratch space."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from moodwire.session import overridden

BROADCAST_BYTES = 16 << 20
# Sibling folder of an output where its replaced data is archived.
REPLACED_FOLDER = "_replaced"

# Name of the folder that holds all scratch space for this process.
_RUN_FOLDER = f"moodwire-{uuid.uuid4().hex}"
_scoped_folders: ContextVar[list["OwnFolder"] | None] = ContextVar(
    "scoped_folders", default=None
)


class Folder:
    """A folder on HDFS, a mount or a local disk, with helpers for listing and publishing files."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = uri.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.uri)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.uri}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    def qualified(self) -> str:
        """Return the fully qualified URI, using the default file system if the path has no scheme."""
        return self._fs.makeQualified(self._path).toUri().toString()

    def location(self) -> str:
        """Return the fully qualified path without percent-encoding, as Spark readers and the catalog expect."""
        return self._fs.makeQualified(self._path).toString()

    def sibling(self, name: str) -> "Folder":
        return Folder(
            self.spark,
            f"{self._fs.makeQualified(self._path).getParent().toString()}/{name}",
        )

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def create(self) -> "Folder":
        self._fs.mkdirs(self._path)
        return self

    def touch(self) -> None:
        """Create an empty file at this path."""
        self._fs.createNewFile(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._fs.getContentSummary(self._path).getLength()

    def subfolders(self) -> list["Folder"]:
        return [
            self / status.getPath().getName()
            for status in self._glob("*")
            if status.isDirectory()
        ]

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths under this folder that match a glob, or an empty list if the folder is missing."""
        return [status.getPath().toString() for status in self._glob(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the base name of the last glob match, if any, without a JVM call for every match."""
        matches = self._glob(pattern)
        return matches[-1].getPath().getName() if matches else None

    def names(self, pattern: str) -> list[str]:
        """Like :meth:`find`, but return only base names."""
        return [location.rpartition("/")[2] for location in self.find(pattern)]

    def _glob(self, pattern: str):
        return self._fs.globStatus((self / pattern)._path) or []

    def rename(self, target: "Folder") -> None:
        """Move this folder or file to ``target``, which must not exist. Atomic if the file system's rename is."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def set_aside(self, output: "Folder") -> None:
        """Archive this path in the ``_replaced`` folder next to ``output``, hiding it from the output's readers."""
        self.rename(
            output.sibling(REPLACED_FOLDER).create()
            / f"{output.name}-{uuid.uuid4().hex}"
        )

    def scratch(self, prefix: str) -> "OwnFolder":
        """Return a uniquely named subfolder that cannot collide with another run's."""
        return OwnFolder(self.spark, f"{self.uri}/{prefix}-{uuid.uuid4().hex}")

    @contextmanager
    def staging(self) -> Iterator["OwnFolder"]:
        """Yield a staging folder hidden from this folder's readers. It is deleted on exit unless it was moved."""
        staging_root = self.scratch("_staging")
        try:
            yield staging_root / "draft"
        finally:
            staging_root.discard()


class OwnFolder(Folder):
    """A folder created by this run. Only folders of this type can be deleted."""

    def __truediv__(self, name: str) -> "OwnFolder":
        return OwnFolder(self.spark, f"{self.uri}/{name}")

    def move_to(self, target: Folder) -> "OwnFolder":
        """Publish this folder by renaming it to ``target``."""
        self.rename(target)
        return OwnFolder(self.spark, target.uri)

    def swap_in(self, target: Folder) -> None:
        """Replace ``target`` with this folder, archiving the old one in the sibling ``_replaced`` folder."""
        if target.exists():
            target.set_aside(target)
        self.move_to(target)

    def discard(self) -> None:
        self._fs.delete(self._path, True)

    def discard_at_exit(self) -> None:
        self.create()
        self._fs.deleteOnExit(self._path)


def scratch_folder(spark: SparkSession, prefix: str) -> OwnFolder:
    """A new folder that every executor can reach, under ``spark.checkpoint.dir``.

    It lasts until the application ends, or the enclosing :func:`scratch_scope`.
    """
    run_folder = OwnFolder(spark, f"{_shared_root(spark).rstrip('/')}/{_RUN_FOLDER}")
    run_folder.discard_at_exit()
    folder = run_folder.scratch(prefix)
    if (tracked_folders := _scoped_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so they don't accumulate in a streaming job."""
    folders: list[OwnFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.discard()


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once into shared scratch space, truncating its lineage. The result survives executor loss."""
    return _write_and_read_back(df, scratch_folder(df.sparkSession, "rows"))


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its files fit in ``max_bytes``, to avoid a shuffle."""
    return df.hint("broadcast") if estimated_bytes(df) <= max_bytes else df


def estimate_partition_count(df: DataFrame, partition_bytes: int = 4 << 20) -> int:
    """Estimate how many partitions (tasks and files) to use, based on a materialized DataFrame's size."""
    return estimated_bytes(df) // partition_bytes + 1


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For a plain scan, this is the total file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


class StepMaterializer:
    """Materializes each step of an iterative job and deletes the previous step's output."""

    def __init__(self):
        self._latest: OwnFolder | None = None

    def store(self, df: DataFrame) -> DataFrame:
        folder = scratch_folder(df.sparkSession, "step")
        materialized_df = _write_and_read_back(df, folder)
        if self._latest:
            self._latest.discard()
        self._latest = folder
        return materialized_df


def _write_and_read_back(df: DataFrame, folder: OwnFolder) -> DataFrame:
    # Upstream shuffle files are no longer needed once the table is written, so let Spark clean them up.
    with overridden(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        df.write.parquet(folder.uri)
    return df.sparkSession.read.schema(df.schema).parquet(folder.uri)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"
