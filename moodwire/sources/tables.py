"""Input table schemas and helpers for reading and writing tables."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from moodwire.session import overridden
from moodwire.sources.storage import Folder

# The fields of an article in a feed response.
FEED_ARTICLE_FIELDS = {
    "url": "string",
    "title": "string",
    "description": "string",
    "source": "struct<name: string>",
    "published_at": "string",
    "language": "string",
}

# The columns of a published article, plus the two added by scoring.
ARTICLE_COLUMNS = ("id", "title", "text", "source", "timestamp")
SCORED_COLUMNS = (*ARTICLE_COLUMNS, "sentiment", "sentiment_score")
ARTICLE_SCHEMA = "id string, title string, text string, source string, timestamp string"
SCORED_ARTICLE_SCHEMA = f"{ARTICLE_SCHEMA}, sentiment string, sentiment_score float"
MESSAGE_SCHEMA = "arrival_seq bigint, received_at timestamp, value binary"


def feed_article_schema(*fields: str) -> str:
    """Return the DDL schema for the given article fields (all by default)."""
    field_names = dict.fromkeys(fields or FEED_ARTICLE_FIELDS)
    return ", ".join(f"{name} {FEED_ARTICLE_FIELDS[name]}" for name in field_names)


def feed_response_schema(*article_fields: str) -> str:
    """Return the DDL schema of a decoded response with the given article fields (all by default)."""
    return (
        "poll_id bigint, fetched_at timestamp, status string, message string, "
        f"articles array<struct<{feed_article_schema(*article_fields)}>>"
    )


SCHEMAS = {
    "comment_lines": "line_id bigint, file_name string, value string",
    "feed_payloads": "poll_id bigint, fetched_at timestamp, body string",
    "feed_responses": feed_response_schema(),
    "raw_articles": f"arrival_seq bigint, {ARTICLE_SCHEMA}",
    "raw_messages": MESSAGE_SCHEMA,
    "scored_articles": f"arrival_seq bigint, {SCORED_ARTICLE_SCHEMA}",
    "scored_messages": MESSAGE_SCHEMA,
    "sentiment_lexicon": "token string, kind string, valence double",
    "topic_keywords": "keyword string, topic string",
    "trailer_comments": (
        "comment_id bigint, video_id string, video_title string, posted_at timestamp, "
        "comment_text string, processed_comment string, sentiment int"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a folder."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_feed_responses(
    spark: SparkSession, data_dir: str, *article_fields: str
) -> DataFrame:
    """Read feed responses with only the given article fields.

    Spark's nested schema pruning doesn't handle multiple fields of an exploded array, and
    descriptions, which most reports ignore, make up the bulk of the table.
    """
    schema = feed_response_schema(*article_fields)
    return spark.read.schema(schema).parquet(f"{data_dir}/feed_responses.parquet")


def read_folder(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Recursively read all Parquet files under ``path``."""
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)


def stream_folder(
    spark: SparkSession,
    path: str,
    schema: str,
    fmt: str = "parquet",
    options: Mapping[str, str] = {},
) -> DataFrame:
    """Stream files that land in ``path`` or its subfolders, oldest first.

    ``options`` are passed to the reader, e.g. ``maxBytesPerTrigger`` to process a backlog in smaller batches.
    ``maxFileAge`` is raised because by default Spark skips files modified more than a week before
    the newest one, which would drop backfills copied with their original modification times.
    """
    Folder(spark, path).create()
    defaults = {"recursiveFileLookup": "true", "maxFileAge": "36500d", "lineSep": "\n"}
    return (
        spark.readStream.format(fmt)
        .schema(schema)
        .options(**{**defaults, **options})
        .load(path)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, options: Mapping[str, str] = {}
) -> DataFrame:
    """Stream an input table in place. The glob pattern matches either a single file or a folder."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        **{"maxFileAge": "36500d", **options}
    )
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with the given DDL schema."""
    return spark.createDataFrame([], schema).limit(0)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that replaces ``path`` only if the block succeeds.

    Previous output is archived, not deleted. To guard against mistyped paths, raise
    ``FileExistsError`` if ``path`` holds something other than a job's output.
    """
    folder = Folder(spark, path)
    if folder.is_file() or (
        folder.last_name("[^_.]*") and not folder.last_name("part[-=]*")
    ):
        raise FileExistsError(
            f"{path} holds something other than a job's output and is not replaced"
        )
    with folder.sibling(".").staging() as staging_folder:
        yield staging_folder.uri
        staging_folder.swap_in(folder)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as a Parquet table, replacing any previous output, and read it back."""
    with replacing(df.sparkSession, path) as staging_path:
        df.write.parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned(df: DataFrame, partition_column: str, path: str) -> None:
    """Write Parquet partitioned by ``partition_column``, avoiding a sort when it has few distinct values."""
    with overridden(df.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "4"}):
        df.write.partitionBy(partition_column).parquet(path)
