"""Text file I/O for comment exports, feed responses, word lists and key/value reports."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.functions.json_codec import decode_value, encode_value
from moodwire.sources.storage import materialize
from moodwire.sources.tables import replacing, stream_folder


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV exports as physical lines: ``line_id``, ``file_name`` and ``value``.

    Lines are split on line feeds only. ``line_id`` is unique, but Spark reads the splits of a large
    file in no guaranteed order, so use :func:`number_export_lines` when line order matters.
    """
    return _read_text_lines(spark, path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        "value",
    )


def number_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_export_lines`, but ``line_id`` is stable and increases within each file.

    This requires a sort and materialization, since recomputing the sort could produce different range partitions.
    """
    lines_df = _read_text_lines(spark, path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("piece"),
        F.monotonically_increasing_id().alias("position"),
        "value",
    )
    sorted_df = lines_df.orderBy("file_name", "piece", "position")
    return materialize(
        sorted_df.select(
            F.monotonically_increasing_id().alias("line_id"), "file_name", "value"
        )
    )


def write_export_lines(df: DataFrame, header: str, path: str) -> None:
    """Write each ``value`` as a line to ``.csv`` files that each start with ``header``, replacing previous output."""
    # Only the CSV writer adds a header to every file. Use a quote and separator that never occur in
    # the data so lines are written verbatim.
    verbatim = {
        "sep": "\r",
        "quote": "\r",
        "escapeQuotes": False,
        "comment": "\r",
        "lineSep": "\n",
        "emptyValue": "",
    }
    no_trim = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    with replacing(df.sparkSession, path) as staging_path:
        df.select(F.col("value").alias(header)).write.options(
            **verbatim, **no_trim
        ).csv(staging_path, header=True)


def stream_export_lines(
    spark: SparkSession, path: str, options: Mapping[str, str] = {}
) -> DataFrame:
    """Stream lines from export files as they land. ``delivery`` is the source file's full path."""
    return stream_folder(spark, path, "value string", "text", options).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_path").alias("delivery"),
        "value",
    )


def stream_response_files(
    spark: SparkSession, path: str, options: Mapping[str, str] = {}
) -> DataFrame:
    """Stream files that each contain one feed response, as saved by a poller.

    The file modification time is used as the fetch time and to order polls.
    """
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return stream_folder(spark, path, schema, "binaryFile", options).select(
        F.unix_micros("modificationTime").alias("poll_id"),
        F.col("modificationTime").alias("fetched_at"),
        F.col("content").cast("string").alias("body"),
    )


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a tab-separated lexicon file whose first two fields are a token and its valence.

    This is the usual format for sentiment word lists. For duplicate tokens, the last valid entry is kept.
    """
    fields = F.split("value", "\t")
    entries_df = number_export_lines(spark, path).select(
        "line_id",
        fields[0].alias("token"),
        F.get(fields, 1).try_cast("double").alias("valence"),
    )
    return (
        entries_df.dropna()
        .groupBy("token", F.lit("word").alias("kind"))
        .agg(F.max_by("valence", "line_id").alias("valence"))
    )


def write_key_values(df: DataFrame, key: Column, value: Column, path: str) -> None:
    """Write each row as a line with a tab-separated JSON key and JSON value, replacing previous output."""
    line = F.concat_ws("\t", encode_value(key), encode_value(value))
    with replacing(df.sparkSession, path) as staging_path:
        df.select(line).write.text(staging_path)


def read_key_values(spark: SparkSession, path: str, value_type: str) -> DataFrame:
    """Read the output of :func:`write_key_values` as a string ``key`` and a ``value`` of the given DDL type."""
    fields = F.split("value", "\t", 2)
    return _read_text_lines(spark, path).select(
        decode_value(fields[0], "string").alias("key"),
        decode_value(fields[1], value_type).alias("value"),
    )


def _read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
