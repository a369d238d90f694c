"""Bucketed tables that can be joined or aggregated on the bucket key without a shuffle."""

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from moodwire.sources.committed import SnapshotTable
from moodwire.sources.plain import create_table, quoted, table_location
from moodwire.sources.storage import Folder

_BUCKET_MARKER_PREFIX = "_buckets-"


@dataclass(frozen=True)
class Buckets:
    """A bucket specification: the key column and the number of hash buckets."""

    key: str
    count: int

    @classmethod
    def of(cls, folder: Folder, key: str, num_buckets: int | None = None) -> "Buckets":
        """Get or create a folder's bucket spec. The first call fixes the count, by default one bucket per core.

        The count is persisted in the folder because a mismatch with the catalog produces incorrect joins.
        """
        if marker := folder.last_name(f"{_BUCKET_MARKER_PREFIX}*"):
            return cls(key, int(marker.removeprefix(_BUCKET_MARKER_PREFIX)))
        if folder.last_name("[^_.]*"):
            raise FileExistsError(
                f"{folder.uri} holds something other than a bucketed table"
            )
        num_buckets = num_buckets or folder.spark.sparkContext.defaultParallelism
        (folder / f"{_BUCKET_MARKER_PREFIX}{num_buckets}").create()
        return cls(key, num_buckets)

    @property
    def clause(self) -> str:
        return f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.count} BUCKETS"

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition by the bucket key into one partition per bucket."""
        return df.repartition(self.count, self.key)


def table_name_for_folder(folder: Folder) -> str:
    """Derive a catalog table name from a folder's location. Spark reads bucket metadata only from the catalog."""
    return f"moodwire_{hashlib.sha256(folder.location().encode()).hexdigest()[:24]}"


class BucketedSnapshots(SnapshotTable):
    """A bucketed table that is overwritten in full. Each commit points catalog table ``name`` at the new version."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        buckets: int | None = None,
        name: str | None = None,
    ):
        folder = Folder(spark, path)
        self.name = name or table_name_for_folder(folder)
        if spark.catalog.tableExists(self.name):
            location = table_location(spark, self.name)
            if (
                Folder(spark, location).location().rpartition("/")[0]
                != folder.location()
            ):
                raise ValueError(
                    f"the table {self.name} lies in {location}, not in {path}"
                )
        self.buckets = Buckets.of(folder, key, buckets)
        super().__init__(spark, path, schema)

    def read(self) -> DataFrame:
        return self.spark.table(self.name) if self.next_number() else super().read()

    def _write(self, writer: DataFrameWriter, staging_dir: Folder) -> None:
        temp_table = f"moodwire_draft_{uuid.uuid4().hex}"
        key = self.buckets.key
        try:
            writer.bucketBy(self.buckets.count, key).sortBy(key).saveAsTable(
                temp_table, "parquet", path=staging_dir.location()
            )
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {temp_table}")

    def _publish(self) -> None:
        for version in self._current():
            if self.spark.catalog.tableExists(self.name):
                self.spark.sql(
                    f"ALTER TABLE {self.name} SET LOCATION {quoted(self.folder / version)}"
                )
            else:
                create_table(
                    self.folder / version,
                    self.name,
                    self.schema,
                    clustering=self.buckets.clause,
                )
