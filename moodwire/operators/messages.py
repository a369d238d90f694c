"""Encoding, decoding and validation of JSON article messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.functions.evaluation import with_column_evaluated_once
from moodwire.functions.json_codec import encode_object, parse_object
from moodwire.functions.labels import LABELS, NEUTRAL
from moodwire.functions.times import parse_time
from moodwire.operators.ranking import with_row_numbers
from moodwire.sources.tables import ARTICLE_SCHEMA, ARTICLE_COLUMNS, SCORED_COLUMNS


def with_arrival_seq(
    articles: DataFrame, order_by: Sequence[str], first_seq: int
) -> DataFrame:
    """Add a consecutive ``arrival_seq``, ordered by ``order_by`` and starting at ``first_seq``."""
    return with_row_numbers(articles, order_by, "arrival_seq", first_seq)


def encode_articles(articles: DataFrame) -> DataFrame:
    """Encode each article as a JSON message with all five fields, including nulls."""
    value = encode_object(*ARTICLE_COLUMNS, keep_nulls=True)
    return articles.select("arrival_seq", value.alias("value"))


def encode_scored(articles: DataFrame) -> DataFrame:
    """Encode each scored article as a JSON message, omitting null fields."""
    value = encode_object(*SCORED_COLUMNS, keep_nulls=False)
    return articles.select("arrival_seq", value.alias("value"))


def decode_messages(messages: DataFrame, schema: str = ARTICLE_SCHEMA) -> DataFrame:
    """Parse each message's ``value`` with ``schema`` (DDL), adding its fields and a ``malformed`` flag.

    Messages that are not JSON objects are flagged as malformed and kept, with every field null.
    """
    decoded = with_column_evaluated_once(
        messages, "decoded", parse_object(F.col("value"), schema)
    )
    return decoded.select(
        *messages.columns, "decoded.*", F.isnull("decoded").alias("malformed")
    )


def decode_scored(messages: DataFrame) -> DataFrame:
    """Decode the scored message fields used by the dashboard. Missing labels default to neutral."""
    schema = "id string, title string, source string, sentiment string, sentiment_score double"
    return decode_messages(messages, schema).withColumn(
        "sentiment", F.coalesce("sentiment", F.lit(NEUTRAL))
    )


def with_verdict(decoded: DataFrame) -> DataFrame:
    """Add ``event_time`` and a ``verdict``: each decoded article's first validation error, or ``ok``."""
    verdict = (
        F.when(F.col("malformed"), "malformed")
        .when(F.coalesce("title", F.lit("")) == "", "no_title")
        .when(F.isnull("event_time"), "no_time")
        .otherwise("ok")
    )
    timestamped = with_column_evaluated_once(
        decoded, "event_time", parse_time(F.col("timestamp"))
    )
    return timestamped.withColumn("verdict", verdict)


def with_scored_verdict(messages: DataFrame) -> DataFrame:
    """Add each scored message's ``id``, ``timestamp`` and ``verdict`` (its first validation error, or ``ok``)."""
    checks = {
        "malformed": ~F.col("malformed"),
        "no_id": F.col("id") != "",
        "bad_label": F.col("sentiment").isin(*LABELS),
        "bad_score": F.col("sentiment_score").between(-1, 1),
    }
    errors = (
        F.when(~is_valid.eqNullSafe(True), error_code)
        for error_code, is_valid in checks.items()
    )
    decoded = decode_messages(
        messages,
        "id string, timestamp string, sentiment string, sentiment_score double",
    )
    return decoded.withColumn("verdict", F.coalesce(*errors, F.lit("ok")))


def reconcile(messages: DataFrame, stored_articles: DataFrame) -> DataFrame:
    """Return the article ids whose row counts differ between a message stream and a table."""
    message_ids = decode_messages(messages, "id string").select(
        "id", F.lit(True).alias("sent")
    )
    counts = (
        message_ids.unionByName(
            stored_articles.select("id", F.lit(False).alias("sent"))
        )
        .filter(F.col("id") != "")
        .groupBy("id")
        .agg(
            F.count_if("sent").alias("message_count"),
            F.count_if(~F.col("sent")).alias("table_count"),
        )
    )
    message_count = F.col("message_count")
    table_count = F.col("table_count")
    mismatch_type = (
        F.when(table_count == 0, "missing_in_table")
        .when(message_count == 0, "missing_in_stream")
        .when(table_count > message_count, "extra_in_table")
        .otherwise("extra_in_stream")
    )
    return counts.filter(message_count != table_count).withColumn(
        "finding", mismatch_type
    )
