"""Live dashboard data, updated incrementally from previous results and new messages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodwire.functions.numbers import format_fixed
from moodwire.functions.text import shorten
from moodwire.operators.headlines import count_all_labels
from moodwire.operators.ranking import with_row_numbers, share_of, top_rows
from moodwire.sources.storage import BROADCAST_BYTES, estimated_bytes, materialize

PANEL_SCHEMA = (
    "panel string, place int, sentiment string, article_count bigint, share double, "
    "title string, source string, score_text string, arrival_seq bigint"
)
BUFFER_SCHEMA = (
    "place int, arrival_seq bigint, id string, title string, source string, "
    "sentiment string, sentiment_score float"
)
# Number of recent articles shown on the dashboard and retained in the buffer.
SHOWN_ARTICLES = 20
BUFFERED_ARTICLES = 50


def get_latest_arrivals(existing: DataFrame, incoming: DataFrame, k: int) -> DataFrame:
    """Return the latest ``k`` of the existing and incoming rows, ranked in ``place``."""
    combined = incoming.unionByName(existing.select(incoming.columns))
    return top_rows(combined, k, [F.desc("arrival_seq")])


def update_buffer(
    buffer: DataFrame, articles: DataFrame, k: int = BUFFERED_ARTICLES
) -> DataFrame:
    """Merge decoded scored messages into the buffer of recent articles."""
    score = F.col("sentiment_score").cast("float").alias("sentiment_score")
    incoming = articles.select(
        "arrival_seq", "id", "title", "source", "sentiment", score
    )
    return get_latest_arrivals(buffer, incoming, k)


def build_label_panel(
    counts: DataFrame, one_task_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Sum ``article_count`` per ``sentiment``, adding its ``share`` and its ``place`` in name order.

    Label cardinality is unbounded, so a single-partition window is used only if the data is known to be small.
    """
    labels = count_all_labels(counts)
    if estimated_bytes(counts) > one_task_bytes:
        labels = materialize(labels)
        if estimated_bytes(labels) > one_task_bytes:
            total = labels.agg(F.sum("article_count")).first()[0]
            shares = labels.withColumn(
                "share", F.try_divide("article_count", F.lit(total))
            )
            return with_row_numbers(shares, ["sentiment"], "place").withColumn(
                "place", F.col("place").cast("int")
            )
    row_number = F.row_number().over(Window.orderBy("sentiment"))
    return labels.withColumns({"share": share_of("article_count"), "place": row_number})


def update_panels(
    panels: DataFrame, articles: DataFrame, k: int = SHOWN_ARTICLES
) -> DataFrame:
    """Merge decoded scored messages into the ``labels`` and ``recent`` panels."""
    old_counts = panels.filter(F.col("panel") == "labels").select(
        "sentiment", "article_count"
    )
    new_counts = articles.select("sentiment", F.lit(1).alias("article_count"))
    labels = build_label_panel(new_counts.unionByName(old_counts)).withColumn(
        "panel", F.lit("labels")
    )
    headlines = (
        articles.orderBy(F.desc("arrival_seq"))
        .limit(k)
        .select(
            "arrival_seq",
            "sentiment",
            shorten(F.col("title")).alias("title"),
            "source",
            format_fixed(F.coalesce("sentiment_score", F.lit(0.0)), 3).alias(
                "score_text"
            ),
        )
    )
    recent = get_latest_arrivals(
        panels.filter(F.col("panel") == "recent"), headlines, k
    )
    return labels.unionByName(
        recent.withColumn("panel", F.lit("recent")), allowMissingColumns=True
    )
