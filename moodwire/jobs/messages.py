"""Batch jobs that validate and replay article messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.operators.messages import decode_messages, encode_articles, with_verdict
from moodwire.sources.quarantine import QuarantineResult, write_with_quarantine
from moodwire.sources.tables import ARTICLE_COLUMNS
from moodwire.sources.topics import Topic


def validate_messages(messages: DataFrame, output_path: str) -> QuarantineResult:
    """Write valid messages as typed rows, and quarantine the rest with their ``verdict`` and raw payload."""
    columns = ["arrival_seq", *ARTICLE_COLUMNS, "event_time", "verdict"]
    validated = with_verdict(decode_messages(messages))
    return write_with_quarantine(
        validated, F.col("verdict") == "ok", output_path, columns, [*columns, "value"]
    )


def replay_articles(articles: DataFrame, topic: Topic, batch_id: int = 0) -> None:
    """Encode articles as raw messages and publish them to the topic as batch ``batch_id``."""
    topic.publish(encode_articles(articles), batch_id)
