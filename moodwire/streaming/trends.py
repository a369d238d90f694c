"""Live trends and alerts on a stream of scored articles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.functions.labels import NEGATIVE, POSITIVE
from moodwire.functions.text import or_unknown
from moodwire.functions.times import DAY, HOUR, period_number, period_start
from moodwire.operators import trends
from moodwire.operators.keywords import keyword_counts, top_words_by_count
from moodwire.operators.matching import KeywordMatcher
from moodwire.operators.mood import (
    MOOD_ARTICLE_SCHEMA,
    MOOD_SCHEMA,
    get_out_of_order_seq_range,
    find_out_of_order_sources,
    update_moods,
)
from moodwire.operators.scoring import SentimentModel
from moodwire.sources.committed import (
    AppendTable,
    PartitionedSnapshotTable,
    SnapshotTable,
)
from moodwire.sources.storage import Folder, broadcast_if_small, materialize
from moodwire.streaming.job import (
    LARGE_STATE_SETTINGS,
    StreamOutput,
    StreamJob,
    foreach_batch,
)

ALERTS_SCHEMA = (
    "hour_start timestamp, article_count bigint, negative_count bigint, "
    "base_count bigint, base_negative bigint"
)
TOPIC_HOURLY_SCHEMA = (
    "topic string, hour_start timestamp, article_count bigint, positive_count bigint, "
    "negative_count bigint, score_sum double"
)
TOP_WORDS_SCHEMA = "place int, word string, word_count bigint"


class LiveTrend:
    """A table holding the full sliding-window trend, registered in the catalog as ``view``.

    Late articles are always counted. The table is the only state: each batch is aggregated
    separately and merged into the day partitions whose windows it affects.
    """

    def __init__(self, spark: SparkSession, path: str, view: str | None = None):
        self._table = PartitionedSnapshotTable(
            spark, path, trends.TREND_SCHEMA, view=view
        )
        self._day = period_number(F.col("window_start"), DAY)

    def read(self) -> DataFrame:
        return self._table.read()

    def add(self, scored: DataFrame, batch_id: int) -> None:
        """Merge a batch of scored articles into the trend, unless it was already applied."""
        self._table.upsert(
            trends.sliding_trend(scored).withColumn("slice", self._day),
            batch_id,
            self._add_up,
        )

    def _add_up(self, stored: DataFrame, updates: DataFrame) -> DataFrame:
        count = F.col("article_count")
        mean = F.col("avg_score")
        scored_count = F.sum(F.when(mean.isNotNull(), count))
        return (
            stored.withColumn("slice", self._day)
            .unionByName(updates)
            .groupBy("slice", "window_start", "window_end", "sentiment")
            .agg(
                F.sum(count).alias("article_count"),
                (F.sum(count * mean) / scored_count).alias("avg_score"),
            )
        )


def trend_job(
    articles: DataFrame,
    output: str,
    checkpoint: str,
    scorer: SentimentModel | None = None,
    view: str | None = None,
) -> StreamJob:
    """Maintain a :class:`LiveTrend` over a stream. With a ``scorer``, each batch is scored first."""
    trend = LiveTrend(articles.sparkSession, output, view)

    def update_trend(batch: DataFrame, batch_id: int) -> None:
        trend.add(scorer.with_sentiment(batch) if scorer else batch, batch_id)

    projected = articles.select(
        "timestamp", *(["title"] if scorer else ["sentiment", "sentiment_score"])
    )
    return StreamJob(
        articles.sparkSession,
        [[foreach_batch(projected, checkpoint, update_trend)]],
        trend.read,
    )


def closed_windows_job(
    scored: DataFrame, output: str, checkpoint: str, lateness: str = "10 minutes"
) -> StreamJob:
    """Append each trend window once, when the watermark passes its end, then evict its state.

    ``lateness`` is the watermark delay. Articles later than that may be missing from closed windows.
    """
    spark = scored.sparkSession
    windows = trends.sliding_trend(scored, lateness=lateness)
    Folder(spark, output).create()
    writer = windows.writeStream.format("parquet").options(
        path=output, checkpointLocation=checkpoint
    )
    query = StreamOutput(writer, has_watermark=True)
    return StreamJob(
        spark, [[query]], lambda: spark.read.schema(trends.TREND_SCHEMA).parquet(output)
    )


def spike_alerts_job(scored: DataFrame, output: str, checkpoint: str) -> StreamJob:
    """Maintain a table of the hours with a spike in negative headlines.

    Alerts are recomputed from the hourly counts, so a late article can also retract one.
    """
    table = SnapshotTable(scored.sparkSession, output, ALERTS_SCHEMA)

    def write_alerts(hourly_counts: DataFrame, batch_id: int) -> None:
        table.replace(trends.detect_negative_spikes(hourly_counts), batch_id)

    query = foreach_batch(
        trends.hourly_negative_counts(scored), checkpoint, write_alerts, "complete"
    )
    return StreamJob(scored.sparkSession, [[query]], table.read)


def topic_trend_job(
    scored: DataFrame, topic_keywords: DataFrame, output: str, checkpoint: str
) -> StreamJob:
    """Maintain an hourly trend per tracked topic. Each batch rewrites only the affected day partitions."""
    matcher = KeywordMatcher(topic_keywords, "topic")
    table = PartitionedSnapshotTable(scored.sparkSession, output, TOPIC_HOURLY_SCHEMA)
    day = period_number(F.col("hour_start"), DAY)

    def merge_totals(stored: DataFrame, updates: DataFrame) -> DataFrame:
        return (
            stored.withColumn("slice", day)
            .unionByName(updates)
            .groupBy("slice", "topic", "hour_start")
            .agg(*(F.sum(name).alias(name) for name in stored.columns[2:]))
        )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        updates = (
            matcher.tag(trends.with_event_time(batch), ["title", "text"])
            .groupBy(
                "topic", period_start(trends.event_hour(), HOUR).alias("hour_start")
            )
            .agg(
                F.count("*").alias("article_count"),
                F.count_if(F.col("sentiment") == POSITIVE).alias("positive_count"),
                F.count_if(F.col("sentiment") == NEGATIVE).alias("negative_count"),
                F.sum("sentiment_score").alias("score_sum"),
            )
        )
        table.upsert(updates.withColumn("slice", day), batch_id, merge_totals)

    def read_result() -> DataFrame:
        mean = F.col("score_sum") / F.col("article_count")
        return table.read().withColumn("avg_score", mean).drop("score_sum")

    return StreamJob(
        scored.sparkSession,
        [[foreach_batch(scored, checkpoint, upsert_batch)]],
        read_result,
    )


def source_mood_job(scored: DataFrame, output: str, checkpoint: str) -> StreamJob:
    """Maintain each source's mood and label streak in ``<output>/moods``, regardless of batch order.

    Processed articles are logged in ``<output>/articles``. Rows that are out of order for their source
    are looked up there by sequence range and dropped if they are duplicates. A source is recomputed
    from the log only when it has a late row that was not processed before.
    """
    spark = scored.sparkSession
    table = SnapshotTable(spark, f"{output}/moods", MOOD_SCHEMA)
    history = AppendTable(spark, f"{output}/articles", MOOD_ARTICLE_SCHEMA)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        moods = table.read()
        late_range = (
            get_out_of_order_seq_range(moods, batch) if table.next_number() else None
        )
        if late_range:
            batch = batch.join(
                history.read().filter(F.col("arrival_seq").between(*late_range)),
                "arrival_seq",
                "left_anti",
            )
        if (articles := history.append(batch, batch_id)) is None:
            return
        if (
            late_range
            and not (
                late_sources := materialize(find_out_of_order_sources(moods, articles))
            ).isEmpty()
        ):
            late_sources = broadcast_if_small(late_sources)
            moods = moods.join(late_sources, "source", "left_anti")
            articles = articles.unionByName(
                history.read().join(late_sources, "source", "left_semi")
            )
        table.replace(update_moods(moods, articles), batch_id)

    projected = scored.select(
        or_unknown(F.col("source")).alias("source"),
        "arrival_seq",
        "sentiment",
        "sentiment_score",
    )
    return StreamJob(
        spark, [[foreach_batch(projected, checkpoint, merge_batch)]], table.read
    )


def top_keywords_job(
    articles: DataFrame, output: str, checkpoint: str, k: int = 50
) -> StreamJob:
    """Maintain the ``k`` most frequent headline keywords since the stream began.

    Counts only increase, so a word can only enter the ranking in a batch that contains it. The new
    ranking is computed from the previous one and the updated counts, without scanning the full state.
    """
    table = SnapshotTable(articles.sparkSession, output, TOP_WORDS_SCHEMA)

    def update_ranking(updated_counts: DataFrame, batch_id: int) -> None:
        candidates = top_words_by_count(updated_counts, k).unionByName(table.read())
        latest_counts = candidates.groupBy("word").agg(
            F.max("word_count").alias("word_count")
        )
        table.replace(top_words_by_count(latest_counts, k), batch_id)

    query = foreach_batch(
        keyword_counts(articles, "title"),
        checkpoint,
        update_ranking,
        "update",
        defaults=LARGE_STATE_SETTINGS,
    )
    return StreamJob(articles.sparkSession, [[query]], table.read)
