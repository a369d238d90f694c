"""K-means clustering of trailers and articles on TF-IDF vectors."""

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import Normalizer
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodwire.functions.labels import label_counts
from moodwire.functions.text import keywords
from moodwire.operators.comments import filter_titled
from moodwire.operators.keywords import trailer_word_counts
from moodwire.operators.ordered import with_dense_ids
from moodwire.operators.ranking import share_of, top_rows_per_group
from moodwire.sources.storage import broadcast_if_small, materialize

# Each partition sends partial centroid sums on every iteration, so the partition count is capped.
_VECTORS_PER_PARTITION = 2_000
_MAX_PARTITIONS = 1 << 14
# Minimum cosine similarities for merging two clusters into one topic: between the raw centroids,
# and between the mean-centred centroids, which discounts words common to all topics.
_MERGE_COSINE, _MERGE_CENTRED_COSINE = 0.3, 0.15


def fit_clusters(
    vectors: DataFrame,
    key_col: str,
    k: int,
    attempts: int = 3,
    distance: str = "euclidean",
) -> KMeansModel | None:
    """Return the best of several k-means fits on materialized ``features``, or None for empty input.

    Initialization samples by row position, so rows are first repartitioned and sorted by
    ``key_col``. This makes the clusters independent of the input's partitioning and order.
    """
    if not (row_count := vectors.count()):
        return None
    num_partitions = min(row_count // _VECTORS_PER_PARTITION + 1, _MAX_PARTITIONS)
    repartitioned = (
        vectors.repartition(num_partitions, key_col)
        .sortWithinPartitions(key_col)
        .persist()
    )
    try:
        k_means = KMeans(k=k, predictionCol="cluster", distanceMeasure=distance)
        # Prefer the most non-empty clusters, then the lowest cost, rounded to ignore floating-point noise.
        return min(
            (k_means.setSeed(seed).fit(repartitioned) for seed in range(attempts)),
            key=lambda model: (
                -sum(size > 0 for size in model.summary.clusterSizes),
                float(f"{model.summary.trainingCost:.9g}"),
            ),
        )
    finally:
        repartitioned.unpersist()


def build_tfidf_vectors(
    term_counts: DataFrame, key_col: str, vocabulary: DataFrame
) -> DataFrame:
    """Materialize the in-vocabulary ``words`` and L2-normalized TF-IDF ``features`` per ``key_col``.

    ``term_counts`` has ``word`` and ``word_count``, and ``vocabulary`` has ``word`` and ``rarity``
    (the IDF). Each word gets its own vector index, regardless of vocabulary size.
    """
    indexed_vocab = materialize(with_dense_ids(materialize(vocabulary), "word", "slot"))
    entry = F.struct(
        "slot", (F.col("word_count") * F.col("rarity")).alias("weight"), "word"
    )
    entries = (
        term_counts.join(broadcast_if_small(indexed_vocab), "word")
        .groupBy(key_col)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    weights = _sparse_vector(
        max(indexed_vocab.count(), 1), F.col("entries.slot"), F.col("entries.weight")
    )
    weighted = entries.select(
        key_col, F.col("entries.word").alias("words"), weights.alias("weights")
    )
    return materialize(_l2_normalize(weighted))


def cluster_trailers(
    comments: DataFrame, k: int = 8, max_inverse_doc_freq: int = 20
) -> DataFrame:
    """Cluster trailers on words used by at least 1 in ``max_inverse_doc_freq`` of them, but not all."""
    term_counts = materialize(trailer_word_counts(comments))
    trailer_count = term_counts.select("video_title").distinct().count()
    doc_freq = F.col("count")
    vocabulary = (
        term_counts.groupBy("word")
        .count()
        .filter(
            (doc_freq >= 2)
            & (doc_freq < trailer_count)
            & (doc_freq * max_inverse_doc_freq >= trailer_count)
        )
        .select("word", F.log(trailer_count / doc_freq).alias("rarity"))
    )
    vectors = build_tfidf_vectors(term_counts, "video_title", vocabulary)
    model = fit_clusters(vectors, "video_title", k)
    clustered = (
        model.transform(vectors) if model else vectors.withColumn("cluster", F.lit(0))
    )
    comment_counts = (
        filter_titled(comments)
        .groupBy("video_title")
        .agg(F.count("*").alias("comment_count"))
    )
    return comment_counts.join(clustered, "video_title").select(
        "video_title", "comment_count", "cluster"
    )


def discover_topics(
    scored: DataFrame,
    k: int = 24,
    num_top_words: int = 5,
    min_articles: int = 5,
    max_share: float = 0.5,
) -> DataFrame:
    """Cluster articles into at most ``k`` topics and return each topic's top words, size and sentiment.

    The vocabulary is every word found in at least ``min_articles`` and at most ``max_share`` of the
    articles. Articles with no such word go to the unnamed topic -1. K-means splits large topics,
    so clusters with similar centroids are merged. Replayed rows are deduplicated.
    """
    words = F.array_distinct(keywords(F.concat_ws(" ", "title", "text")))
    articles = materialize(
        scored.select(
            "arrival_seq", "sentiment", "sentiment_score", words.alias("words")
        ).distinct()
    )
    total_articles = articles.count()
    term_counts = articles.select(
        "arrival_seq", F.explode("words").alias("word"), F.lit(1).alias("word_count")
    )
    vocabulary = (
        term_counts.groupBy("word")
        .count()
        .filter(F.col("count").between(min_articles, max_share * total_articles))
        .select("word", F.log((total_articles + 1) / F.col("count")).alias("rarity"))
    )
    vectors = build_tfidf_vectors(term_counts, "arrival_seq", vocabulary)
    clustered = vectors.withColumn("topic_id", F.lit(-1))
    if model := fit_clusters(vectors, "arrival_seq", k, attempts=1, distance="cosine"):
        clustered = model.transform(vectors).withColumn(
            "topic_id", F.lit(_map_clusters_to_topics(model))[F.col("cluster")]
        )
    assigned = articles.drop("words").join(
        clustered.drop("features"), "arrival_seq", "left"
    )
    return _describe_topics(
        materialize(assigned.fillna(-1, "topic_id")), total_articles, num_top_words
    )


def _map_clusters_to_topics(model: KMeansModel) -> list[int]:
    """Return each cluster's topic ID: its connected component in the centroid similarity graph."""

    def cosine_similarity(vectors: np.ndarray) -> np.ndarray:
        unit_vectors = vectors / np.maximum(
            np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12
        )
        return unit_vectors @ unit_vectors.T

    centroids = np.array(model.clusterCenters())
    mean = np.average(
        centroids, axis=0, weights=model.summary.clusterSizes[: len(centroids)]
    )
    adjacency = (cosine_similarity(centroids) >= _MERGE_COSINE) & (
        cosine_similarity(centroids - mean) >= _MERGE_CENTRED_COSINE
    )
    reachability = np.linalg.matrix_power(
        adjacency | np.eye(len(centroids), dtype=bool), len(centroids)
    )
    return np.unique(reachability.argmax(axis=1), return_inverse=True)[1].tolist()


def _describe_topics(
    articles: DataFrame, total_articles: int, num_top_words: int
) -> DataFrame:
    """Summarize each topic and name it by the words that are frequent in it and rare elsewhere."""
    topics = articles.groupBy("topic_id").agg(
        F.count("*").alias("article_count"),
        *label_counts(F.col("sentiment")),
        F.avg("sentiment_score").alias("avg_score"),
    )
    term_counts = (
        articles.select("topic_id", F.explode("words").alias("word"))
        .groupBy("topic_id", "word")
        .count()
    )
    topic_freq = F.col("count") / F.col("article_count")
    corpus_freq = F.sum("count").over(Window.partitionBy("word")) / total_articles
    word_salience = term_counts.join(topics, "topic_id").withColumn(
        "salience", topic_freq * F.log(topic_freq / corpus_freq)
    )
    ranked_words = F.sort_array(F.collect_list(F.struct("place", "word")))
    topic_names = (
        top_rows_per_group(
            word_salience, ["topic_id"], num_top_words, [F.desc("salience"), "word"]
        )
        .groupBy("topic_id")
        .agg(F.array_join(ranked_words.word, " ").alias("top_words"))
    )
    return topics.join(topic_names, "topic_id", "left").select(
        "topic_id",
        "top_words",
        *topics.columns[1:],
        share_of("article_count").alias("share"),
    )


def _l2_normalize(df: DataFrame) -> DataFrame:
    return (
        Normalizer(inputCol="weights", outputCol="features")
        .transform(df)
        .drop("weights")
    )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse ML vector via its JSON representation, the only way to avoid a Python UDF."""
    vector_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    vector_json = F.to_json(F.struct(vector_struct.alias("vector")))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT())).vector
