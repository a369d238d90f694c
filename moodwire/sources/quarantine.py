"""Write valid rows to a table and quarantine invalid rows in a single pass."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.sources.tables import replacing, write_partitioned


class QuarantineResult(NamedTuple):
    """The valid and quarantined rows of a load, read back from storage."""

    table: DataFrame
    quarantine: DataFrame


def write_with_quarantine(
    df: DataFrame,
    is_valid: Column,
    path: str,
    table_columns: Sequence[str],
    quarantine_columns: Sequence[str],
) -> QuarantineResult:
    """Write valid rows to ``<path>/part=table`` and the rest to ``<path>/part=quarantine``.

    A single job writes both partitions, so each row lands in exactly one. A rerun replaces both.
    """
    in_table = F.col("part") == "table"

    def project_column(name: str) -> Column:
        if name in table_columns and name in quarantine_columns:
            return F.col(name)
        return F.when(
            in_table if name in table_columns else ~in_table, F.col(name)
        ).alias(name)

    column_names = dict.fromkeys([*table_columns, *quarantine_columns])
    routed_df = df.withColumn("part", F.when(is_valid, "table").otherwise("quarantine"))
    routed_df = routed_df.select(*map(project_column, column_names), "part")
    with replacing(df.sparkSession, path) as staging_path:
        write_partitioned(routed_df, "part", staging_path)
    stored_df = df.sparkSession.read.schema(routed_df.schema).parquet(path)
    return QuarantineResult(
        stored_df.filter(in_table).select(*table_columns),
        stored_df.filter(~in_table).select(*quarantine_columns),
    )
