"""Plain Parquet tables, addressed by path or catalog name, that any Spark job or SQL user can read.

Writes use Spark's native append, which is not atomic. To be idempotent, a step includes its name
in its data file names and writes a marker file before and after the append. If a retry finds only
the start marker, it appends just the rows missing from that step's files.
"""

import json
import logging
import secrets
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodwire.session import overridden
from moodwire.sources.committed import claim_stream_ownership, stream_id
from moodwire.sources.storage import Folder, OwnFolder, materialize

log = logging.getLogger(__name__)

_STEP_MARKERS = ("begun", "done")
# Spark's placeholder for a null value in a partition folder name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ParquetTable:
    """A path-based table. ``schema`` and ``partition_by`` apply to a new table; an existing one keeps its own."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = Folder(spark, path).create()
        if (self.folder / "_spark_metadata").exists():
            raise ValueError(
                f"{path} belongs to a streaming file sink, whose readers would not see other writes"
            )
        self.schema, self.partition_columns = self._layout(
            StructType.fromDDL(schema), list(partition_by)
        )
        self._own_marks: OwnFolder | None = None

    def read(self) -> DataFrame:
        return self.read_files()

    def read_files(self, files: Sequence[str] = ()) -> DataFrame:
        """Read the given files (all by default), with Spark's ``_metadata`` column available."""
        reader = self._reader(self.partition_columns).schema(self.schema)
        return reader.option("basePath", self.folder.uri).parquet(
            *files or [self.folder.uri]
        )

    def read_settled(self) -> DataFrame:
        """Like :meth:`read_files`, but exclude the files of incomplete steps, which need them on retry."""
        started, done = (
            {uri.split("/")[-2] for uri in self.folder.find(f"_steps/*/{name}")}
            for name in _STEP_MARKERS
        )
        return reduce(
            DataFrame.where,
            (~written_by(step) for step in started - done),
            self.read_files(),
        )

    def refresh(self) -> None:
        """Invalidate the session's cached metadata after the table's files change."""

    def forget_partition(self, folder_names: Sequence[str]) -> None:
        """Drop a partition from the catalog, given its nested ``column=value`` folder names."""

    def append(self, df: DataFrame, step: str | None = None) -> int:
        """Append rows and return the count. Columns match by name: extra ones are dropped, missing ones are null."""
        # With the default attempt ID, the commit would also pick up files left by a crashed write.
        attempt_id = secrets.randbits(31)
        observation = Observation()
        settings = {
            "mapreduce.job.application.attempt.id": str(attempt_id),
            "mapreduce.fileoutputcommitter.cleanup.skipped": "true",
            "mapreduce.output.basename": f"part-{step}" if step else "part",
            "spark.sql.maxConcurrentOutputFileWriters": "4",
        }
        try:
            with overridden(df.sparkSession, settings):
                self._write(
                    self._fitted(df).observe(observation, F.count("*").alias("rows"))
                )
        finally:
            OwnFolder(
                self.spark, f"{self.folder.uri}/_temporary/{attempt_id}"
            ).discard()
        self.refresh()
        return observation.get["rows"]

    def append_once(self, df: DataFrame, step: str) -> None:
        """Append the rows of a named step idempotently. Every retry must supply the same rows."""
        marker_folder = self.folder / "_steps" / step
        start_marker, done_marker = (marker_folder / name for name in _STEP_MARKERS)
        if done_marker.exists():
            return
        if start_marker.exists():
            df = materialize(
                self._fitted(df).exceptAll(self.read_files().filter(written_by(step)))
            )
        else:
            if self._own_marks:
                self._own_marks.discard()
            self._own_marks = (
                None
                if marker_folder.exists()
                else OwnFolder(self.spark, marker_folder.uri)
            )
            start_marker.touch()
        log.info(
            "%s: %d rows stored in %s", step, self.append(df, step), self.folder.uri
        )
        done_marker.touch()

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently. Call this from within ``foreachBatch``."""
        self._claim()
        self.append_once(df, f"batch-{batch_id}-of-{stream_id(self.spark)}")

    def _claim(self) -> None:
        claim_stream_ownership(self.folder)

    def _write(self, df: DataFrame) -> None:
        df.write.mode("append").partitionBy(*self.partition_columns).parquet(
            self.folder.uri
        )

    def _fitted(self, df: DataFrame) -> DataFrame:
        cols = {name.lower(): F.col(name) for name in df.columns}
        return df.select(
            [
                cols.get(field.name.lower(), F.lit(None))
                .cast(field.dataType)
                .alias(field.name)
                for field in self.schema
            ]
        )

    def _reader(self, partition_columns: list[str]) -> DataFrameReader:
        return self.spark.read.option("recursiveFileLookup", not partition_columns)

    def _layout(
        self, declared_schema: StructType, partition_by: list[str]
    ) -> tuple[StructType, list[str]]:
        if not self.folder.last_name("[^_.]*"):
            return declared_schema, partition_by
        folder, partition_columns = self.folder, []
        while name := folder.last_name("[^_.]*=*"):
            folder = folder / name
            partition_columns = [*partition_columns, name.partition("=")[0]]
        try:
            inferred_schema = (
                self._reader(partition_columns).parquet(self.folder.uri).schema
            )
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return declared_schema, partition_by
        # Partition column types can't be inferred reliably from folder names, so prefer the declared types.
        typed_columns = set(partition_columns) & set(declared_schema.names)
        fields = [
            declared_schema[field.name] if field.name in typed_columns else field
            for field in inferred_schema
        ]
        return StructType(fields), partition_columns


class CatalogTable(ParquetTable):
    """The catalog table ``name``. An existing table keeps its location and data.

    If the table does not exist, it is created at ``path`` with the optional ``clustering`` clause.
    Multiple jobs may append to it, each with its own checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        clustering: str = "",
    ):
        self.name = name
        if not spark.catalog.tableExists(name):
            table = ParquetTable(spark, path, schema, partition_by)
            create_table(
                table.folder,
                name,
                table.schema.toDDL(),
                table.partition_columns,
                clustering,
            )
        super().__init__(spark, table_location(spark, name), schema)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def refresh(self) -> None:
        self.spark.catalog.refreshTable(self.name)

    def forget_partition(self, folder_names: Sequence[str]) -> None:
        """Drop the partition from an external table only; on a managed table this would also delete its folder."""
        if _describe_table(self.spark, self.name)["type"] == "EXTERNAL":
            spec = ", ".join(map(_partition_spec, folder_names))
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION ({spec})")

    def _claim(self) -> None:
        """Do nothing, since a catalog table is not owned by a single stream."""

    def _write(self, df: DataFrame) -> None:
        df.write.insertInto(self.name)

    def _layout(
        self, declared_schema: StructType, partition_by: list[str]
    ) -> tuple[StructType, list[str]]:
        return self.read().schema, _describe_table(self.spark, self.name).get(
            "partition_columns", []
        )


def written_by(step: str) -> Column:
    """Return a predicate matching rows in files written by ``step`` or by any step named ``<step>-<suffix>``."""
    return F.col("_metadata.file_name").startswith(f"part-{step}-")


def create_table(
    folder: Folder,
    name: str,
    schema: str,
    partition_by: Sequence[str] = (),
    clustering: str = "",
) -> None:
    """Create an external table over the Parquet files in a folder. Dropping the table keeps the files."""
    layout = (
        f"PARTITIONED BY ({', '.join(partition_by)})"
        if partition_by
        else "OPTIONS (recursiveFileLookup true)"
    )
    folder.spark.sql(
        f"CREATE TABLE {name} ({schema}) USING PARQUET {layout} {clustering} LOCATION {quoted(folder)}"
    )
    if partition_by and folder.last_name("[^_.]*"):
        folder.spark.catalog.recoverPartitions(name)


def register_table(spark: SparkSession, name: str, path: str, schema: str) -> None:
    """Register ``path`` as the catalog table ``name`` if needed. Raise if the table exists at another location."""
    folder = Folder(spark, path)
    if not spark.catalog.tableExists(name):
        create_table(folder, name, schema)
    elif (
        Folder(spark, location := table_location(spark, name)).location()
        != folder.location()
    ):
        raise ValueError(f"the table {name} lies in {location}, not in {path}")


def table_location(spark: SparkSession, name: str) -> str:
    """Return a catalog table's location. Raise ``ValueError`` for a view or a non-Parquet table."""
    details = _describe_table(spark, name)
    if not any(
        "parquet" in details.get(key, "").lower()
        for key in ("provider", "serde_library")
    ):
        raise ValueError(f"{name} is no Parquet table")
    return details["location"]


def quoted(folder: Folder) -> str:
    """Return a folder's fully qualified location as a SQL string literal."""
    return _sql_string(folder.location())


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_spec(folder_name: str) -> str:
    column, _, value = map(unquote, folder_name.partition("="))
    return f"`{column}` = {'NULL' if value == _NULL_PARTITION else _sql_string(value)}"


def _describe_table(spark: SparkSession, name: str) -> dict:
    return json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0])
