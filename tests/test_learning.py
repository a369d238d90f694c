"""Test iterative and ML jobs against dense reference solutions and on held-out or synthetic data."""

import itertools
import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodwire.jobs.learning import classify_comments, learn_lexicon
from moodwire.operators import classifier, clustering, word_graphs
from moodwire.operators.components import connected_components
from moodwire.operators.scoring import Scorer
from moodwire.plans import articles, comments, scored
from moodwire.sources.tables import read_table
from tests.compare import assert_rows, collect_sorted_rows


def extract_words(text: str | None) -> list[str]:
    return re.findall("[a-z]{3,}", (text or "").lower())


def assert_centralities(result_df, titles: list[str | None]) -> None:
    pairs = [
        (a, b)
        for t in titles
        for a, b in zip(extract_words(t), extract_words(t)[1:])
        if a != b
    ]
    index = {
        word: n
        for n, word in enumerate(sorted({word for pair in pairs for word in pair}))
    }
    adjacency = np.zeros((len(index), len(index)))
    for a, b in pairs:
        adjacency[index[a], index[b]] += 1
        adjacency[index[b], index[a]] += 1
    expected = np.linalg.solve(
        np.eye(len(index)) - 0.85 * adjacency / adjacency.sum(0),
        np.full(len(index), 0.15),
    )
    rows = collect_sorted_rows(result_df)
    assert sorted(row[0] for row in rows) == list(index)
    for word, degree, weight, centrality in rows:
        assert (degree, weight) == (
            np.count_nonzero(adjacency[index[word]]),
            adjacency[index[word]].sum(),
        )
        assert centrality == pytest.approx(expected[index[word]], rel=0.001)
    assert sum(row[3] for row in rows) == pytest.approx(len(rows))


def test_centrality_matches_exact_pagerank(spark, data_dir):
    titles = [
        title
        for (title,) in collect_sorted_rows(
            read_table(spark, data_dir, "raw_articles")[["title"]]
        )
    ]
    assert_centralities(articles.headline_keyword_centrality(spark, data_dir), titles)


def test_centrality_of_star_and_disconnected_graphs_above_broadcast_threshold(frame):
    star_titles = [f"hub spoke{letter}" for letter in "abcdefghij"]
    titles = star_titles * 9 + ["one two", "solo solo", "red green blue"]
    titles_df = frame("title string", [(title,) for title in titles])
    assert_centralities(
        word_graphs.keyword_centrality(titles_df, "title", broadcast_words=3), titles
    )


def test_lexicon_expansion_is_unchanged_above_broadcast_threshold(
    spark, awkward_dir, lexicon
):
    comments_df = read_table(spark, awkward_dir, "trailer_comments")
    expanded_df = word_graphs.expand_lexicon(
        comments_df, lexicon, passes=2, broadcast_words=4
    )
    assert_rows(
        expanded_df,
        collect_sorted_rows(word_graphs.expand_lexicon(comments_df, lexicon, passes=2)),
    )


def test_learned_valences_have_near_optimal_ridge_loss(spark, data_dir):
    records = collect_sorted_rows(
        read_table(spark, data_dir, "trailer_comments")[
            ["processed_comment", "sentiment"]
        ]
    )
    examples = [
        (set(extract_words(text)), label)
        for text, label in records
        if label in (-1, 0, 1)
    ]
    doc_freq = Counter(word for words, _ in examples for word in words)
    rows = collect_sorted_rows(comments.learned_word_valences(spark, data_dir))
    assert {token: n for token, n, _ in rows} == {
        word: n for word, n in doc_freq.items() if n >= 10
    }
    if not rows:
        return
    features = np.array(
        [[token in words for token, _, _ in rows] for words, _ in examples], float
    )
    labels = np.array([label for _, label in examples])

    def ridge_loss(valences: np.ndarray) -> float:
        return ((labels - features @ valences) ** 2).sum() + 10 * (valences**2).sum()

    optimal_valences = np.linalg.solve(
        features.T @ features + 10 * np.eye(len(rows)), features.T @ labels
    )
    assert ridge_loss(
        np.array([valence for _, _, valence in rows])
    ) <= 1.001 * ridge_loss(optimal_valences)


def test_scorer_accepts_learned_lexicon(frame, tmp_path):
    examples = [("lovely film", 1), ("dismal film", -1), ("film", 0)] * 30
    rows = [
        (n, None, None, None, None, text, label)
        for n, (text, label) in enumerate(examples)
    ]
    scorer = Scorer(
        learn_lexicon(frame("trailer_comments", rows), str(tmp_path / "lexicon"))
    )
    labelled_df = scorer.with_sentiment(
        frame("title string", [("Lovely!",), ("dismal",), ("film",)])
    )
    assert_rows(
        labelled_df.select("title", "sentiment"),
        [("Lovely!", "positive"), ("dismal", "negative"), ("film", "neutral")],
    )


def test_connected_components_of_long_chains_and_random_graphs(frame):
    rng = random.Random(2)
    chain = rng.sample(range(1000, 1150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((rng.randrange(300), rng.randrange(300)) for _ in range(200)),
    ]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members))
        for node, members in component_by_node.items()
        if node != min(members)
    ]
    assert_rows(connected_components(frame("node int, other int", edges)), expected)


def test_classifier_labels_every_comment(spark, data_dir):
    records = collect_sorted_rows(
        read_table(spark, data_dir, "trailer_comments")[["comment_id", "sentiment"]]
    )
    predictions_df = comments.comment_sentiment_classifier(spark, data_dir)
    assert_rows(
        predictions_df.drop("predicted_label"),
        [
            (
                (n, "test" if n % 5 == 0 else "train", label)
                if label in (-1, 0, 1)
                else (n, "unlabelled", None)
            )
            for n, label in records
        ],
    )
    assert {row[3] for row in collect_sorted_rows(predictions_df)} <= {-1, 0, 1}


def test_classifier_beats_baseline_and_ignores_test_labels_case_and_partitioning(
    spark, sample_dir, tmp_path
):
    comments_df = read_table(spark, sample_dir, "trailer_comments")
    rows = collect_sorted_rows(classify_comments(comments_df, str(tmp_path / "first")))
    test_pairs = [
        (label, predicted) for _, split, label, predicted in rows if split == "test"
    ]
    majority_count = max(Counter(label for label, _ in test_pairs).values())
    assert sum(
        label == predicted for label, predicted in test_pairs
    ) >= majority_count + 0.35 * len(test_pairs)

    perturbed_df = comments_df.repartition(7).withColumns(
        {
            "sentiment": F.when(F.col("comment_id") % 5 == 0, 1).otherwise(
                F.col("sentiment")
            ),
            "processed_comment": F.translate("processed_comment", "aeiou", "AEIOU"),
        }
    )
    rerun_df = classify_comments(perturbed_df, str(tmp_path / "second"))
    assert_rows(
        rerun_df.select("comment_id", "predicted_label"),
        [(row[0], row[3]) for row in rows],
    )


def test_trailer_clusters_are_compact_and_deterministic(spark, sample_dir):
    comments_df = read_table(spark, sample_dir, "trailer_comments")
    term_freq = defaultdict(Counter)
    comment_counts = Counter()
    for title, text in collect_sorted_rows(
        comments_df.select("video_title", "processed_comment")
    ):
        if title := (title or "").strip():
            comment_counts[title] += 1
            for word in extract_words(text):
                term_freq[title][word] += 1
    doc_freq = Counter(word for words in term_freq.values() for word in words)
    vocab = [
        word
        for word, freq in doc_freq.items()
        if 2 <= freq < len(term_freq) and freq >= len(term_freq) / 20
    ]

    rows = collect_sorted_rows(comments.trailer_keyword_clusters(spark, sample_dir))
    assert {title: n for title, n, _ in rows} == {
        title: comment_counts[title]
        for title, words in term_freq.items()
        if words.keys() & vocab
    }
    vectors = np.array(
        [
            [term_freq[t][w] * np.log(len(term_freq) / doc_freq[w]) for w in vocab]
            for t, _, _ in rows
        ]
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    clusters = np.array([cluster for _, _, cluster in rows])

    def inertia(points: np.ndarray) -> float:
        return ((points - points.mean(axis=0)) ** 2).sum()

    assert set(clusters) == set(range(8))
    assert sum(inertia(vectors[clusters == n]) for n in range(8)) <= 0.7 * inertia(
        vectors
    )
    assert_rows(clustering.cluster_trailers(comments_df.repartition(5)), rows)


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_clustering_handles_small_and_empty_inputs(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert all(
        0 <= row[2] < 8
        for row in collect_sorted_rows(
            comments.trailer_keyword_clusters(spark, data_dir)
        )
    )
    distinct_count = read_table(spark, data_dir, "scored_articles").distinct().count()
    topics_df = scored.headline_topic_discovery(spark, data_dir)
    assert (
        sum(
            count for (count,) in collect_sorted_rows(topics_df.select("article_count"))
        )
        == distinct_count
    )


def test_discovers_synthetic_topics_and_their_top_words(frame):
    topic_words = {
        "positive": ["rocket", "orbit", "launch", "capsule", "lunar"],
        "negative": ["breach", "malware", "password", "hacker", "leak"],
        "neutral": ["wallet", "bank", "payment", "lender", "credit"],
    }
    rng = random.Random(4)

    def make_headline(label: str) -> str:
        return "The " + " ".join(rng.sample(topic_words[label], 3))

    rows = [
        (n, None, make_headline(label), "says the report", None, None, label, 0.0)
        for n, label in enumerate(list(topic_words) * 40)
    ]
    rows += [rows[0], (999, None, None, "the", None, None, "neutral", 0.0)]
    topics_df = clustering.discover_topics(frame("scored_articles", rows))
    actual_df = topics_df.select(
        "top_words", "positive_count", "negative_count", "neutral_count"
    )
    assert {
        (frozenset((words or "").split()), *counts)
        for words, *counts in collect_sorted_rows(actual_df)
    } == {
        (frozenset(topic_words["positive"]), 40, 0, 0),
        (frozenset(topic_words["negative"]), 0, 40, 0),
        (frozenset(topic_words["neutral"]), 0, 0, 40),
        (frozenset(), 0, 0, 1),
    }


def test_every_vocabulary_word_has_unique_feature_index(frame):
    words = list(map("".join, itertools.product(string.ascii_lowercase, repeat=3)))
    tf_df = frame(
        "key int, word string, word_count int",
        [(n % 2, word, 1) for n, word in enumerate(words)],
    )
    vectors = clustering.build_tfidf_vectors(
        tf_df, "key", tf_df.select("word", F.lit(1.0).alias("rarity"))
    ).collect()
    assert sorted(index for row in vectors for index in row.features.indices) == list(
        range(len(words))
    )


def test_large_model_uses_all_features_whether_broadcast_or_joined(spark, frame):
    long_word = "漢" * 30
    examples = [("zzz", 1), (long_word, -1), ("plain", 0)]
    train_df = frame("text string, label int", examples * 20)
    padding_df = spark.range(100_001).selectExpr("concat('f', id)", "1L", "1L", "1L")
    model_df = classifier.train(train_df, "text", "label").union(padding_df)
    test_df = frame(
        "text string, label int", [*examples, (f"zzz plain {long_word}", 1), (None, 1)]
    )
    for threshold in (200_000, 100_000):
        predictions_df = classifier.predict(
            test_df, "text", model_df, broadcast_entries=threshold
        )
        assert_rows(
            predictions_df.select("text", "predicted_label"),
            collect_sorted_rows(test_df),
        )
