"""Test that approximate queries stay within their documented error bounds."""

import itertools
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from moodwire.operators import bloom, feed, feed_health
from moodwire.operators.keywords import approx_frequent_keywords
from moodwire.plans.comments import approx_top_keywords
from moodwire.plans.feed import approx_distinct_articles, approx_unseen_urls
from moodwire.plans.scored import approx_score_percentiles
from moodwire.sources.tables import read_table
from tests.compare import collect_sorted_rows


def assert_heavy_hitters(estimates: list[tuple], exact_counts: Counter) -> None:
    total = exact_counts.total()
    words = {word for word, _, _ in estimates}
    assert words >= {
        word for word, count in exact_counts.items() if count >= 0.002 * total
    }
    for word, estimate, total_words in estimates:
        assert total_words == total
        assert exact_counts[word] >= 0.001 * total
        assert abs(estimate - exact_counts[word]) <= 0.0005 * total


def test_approx_top_keywords_within_error_bounds(spark, data_dir):
    texts = collect_sorted_rows(
        read_table(spark, data_dir, "trailer_comments").select("processed_comment")
    )
    counts = Counter(
        word for (t,) in texts for word in re.findall("[a-z]{3,}", (t or "").lower())
    )
    assert_heavy_hitters(
        collect_sorted_rows(approx_top_keywords(spark, data_dir)), counts
    )


def test_finds_heavy_hitters_when_vocabulary_exceeds_sketch_capacity(frame):
    rare_words = [
        "".join(letters)
        for letters in itertools.product("abcdefghijklmnopqrst", repeat=4)
    ]
    words = (
        ["heavy"] * 345 + rare_words + ["late"] * 345 + ["light"] * 160 + ["the"] * 9000
    )
    texts = [
        (" ".join(words[start : start + 50]),) for start in range(0, len(words), 50)
    ]
    assert_heavy_hitters(
        collect_sorted_rows(approx_frequent_keywords(frame("t string", texts), "t")),
        Counter(words),
    )


def url_occurrences(spark, data_dir):
    sightings_df = feed.extract_sightings(read_table(spark, data_dir, "feed_responses"))
    return collect_sorted_rows(
        sightings_df.filter("id <> ''").select("id", "poll_id", "source", "fetched_at")
    )


def test_approx_distinct_articles_within_error_bounds(spark, data_dir):
    urls = defaultdict(list)
    for url, _, source, fetched_at in url_occurrences(spark, data_dir):
        urls[source, "all"].append(url)
        urls[source, fetched_at.date().isoformat()].append(url)
    estimates = collect_sorted_rows(approx_distinct_articles(spark, data_dir))
    assert len(estimates) == len(urls)
    for source, period, sighting_count, estimate in estimates:
        distinct_count = len(set(urls[source, period]))
        assert sighting_count == len(urls[source, period])
        assert abs(estimate - distinct_count) <= max(2, 0.05 * distinct_count)


def test_merging_daily_sketches_does_not_double_count_urls(spark):
    sightings_df = spark.range(300_000).select(
        (F.col("id") % 200_000).cast("string").alias("id"),
        F.lit("Wire").alias("source"),
        F.timestamp_seconds("id").alias("fetched_at"),
    )
    merged = feed_health.estimate_urls(
        feed_health.daily_url_sketches(sightings_df), F.lit("all")
    ).first()
    assert merged.sighting_count == 300_000
    assert abs(merged.approx_urls - 200_000) < 0.03 * 200_000


def test_approx_score_percentiles_within_error_bounds(spark, data_dir):
    scores = defaultdict(list)
    scored_df = read_table(spark, data_dir, "scored_articles")
    for source, score in collect_sorted_rows(
        scored_df.select("source", "sentiment_score")
    ):
        scores["unknown" if source is None else source].append(score)
    estimates = collect_sorted_rows(approx_score_percentiles(spark, data_dir))
    assert len(estimates) == len(scores)
    for source, n, *percentiles in estimates:
        assert n == len(scores[source])
        assert percentiles == sorted(percentiles)
        for q, estimate in zip((0.05, 0.25, 0.5, 0.75, 0.95), percentiles):
            assert estimate in scores[source]
            assert (
                sum(score < estimate for score in scores[source]) <= (q + 0.01) * n + 1
            )
            assert (
                sum(score <= estimate for score in scores[source]) >= (q - 0.01) * n - 1
            )


def test_approx_unseen_urls_within_error_bounds(spark, data_dir):
    stored_urls = {
        url
        for (url,) in collect_sorted_rows(
            read_table(spark, data_dir, "scored_articles").select("id")
        )
    }
    poll_ids_by_url = defaultdict(list)
    for url, poll_id, _, _ in url_occurrences(spark, data_dir):
        poll_ids_by_url[url].append(poll_id)
    expected = {
        (url, min(ids), len(ids))
        for url, ids in poll_ids_by_url.items()
        if url not in stored_urls
    }
    actual = collect_sorted_rows(approx_unseen_urls(spark, data_dir))
    assert set(actual) <= expected
    assert len(expected) - len(actual) <= max(5, 0.01 * len(expected))


def test_bloom_filter_is_compact_and_has_no_false_negatives(spark):
    urls_df = spark.range(200_000).select(
        F.concat(F.lit("https://x.example/"), "id").alias("url"), "id"
    )
    filter_df = bloom.build_filter(urls_df.filter("id < 100000"), "url")
    absent_stats = (
        bloom.filter_definitely_absent(urls_df, "url", filter_df)
        .agg(F.min("id"), F.count("*"))
        .first()
    )
    assert absent_stats[0] >= 100_000
    assert absent_stats[1] >= 99_700
    assert filter_df.count() * 64 <= 2.2 * 100_000
