import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from moodwire.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    label_by_rules,
    train_url_model,
    with_url_verdict,
)
from moodwire.sources.storage import materialize
from tests.compare import assert_rows
from tests.llm.samples import prose

LABELLED_SCHEMA = "url string, blocked boolean"
RULES = [
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
]


def generate_labelled_urls(seeds: range) -> list[tuple[str, bool]]:
    templates = ["https://{}-casino.example.org/{}", "https://{}.example.org/pills/{}"]
    templates += ["https://{}-news.example.org/{}", "https://{}.example.org/story/{}"]
    return [
        (templates[seed % 4].format(*prose(seed, 2).split()), seed % 4 < 2)
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(frame):
    return train_url_model(
        frame(
            LABELLED_SCHEMA,
            generate_labelled_urls(range(200)) + [(None, True), ("x", None)],
        ).coalesce(1)
    )


def test_classifies_unseen_urls_by_host_and_path(frame, model):
    classified_df = with_url_verdict(
        frame(LABELLED_SCHEMA, generate_labelled_urls(range(1000, 1100))), model
    )
    assert all((row.verdict == BLOCK) == row.blocked for row in classified_df.collect())


def test_classification_is_single_projection_with_constant_weights(
    frame, model, capsys
):
    with_url_verdict(
        materialize(frame(LABELLED_SCHEMA, generate_labelled_urls(range(4)))),
        model,
        RULES,
    ).explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and not any(
        node in plan for node in ("Python", "Exchange", "UDF", "split(")
    )


def test_applies_longest_matching_rule_to_edge_case_urls(frame):
    expected = [
        (None, "", "", None, ALLOW),
        ("example.com/en/", "", "", None, ALLOW),
        (
            "http://EXAMPLE.com/en/a?b#c",
            "example.com",
            "/en/a",
            "example.com/en/",
            BLOCK,
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        (
            "http://awww.example.com/en/",
            "awww.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", ALLOW),
        ("http://example.com/EN/\n", "example.com", "/EN/\n", "com/", ALLOW),
        ("http://example.com?u=http://x/en/", "example.com", "", None, ALLOW),
        (
            "http://É.com:80/" + "é" * 50_000,
            "É.com:80",
            "/" + "é" * 50_000,
            None,
            ALLOW,
        ),
    ] * 2
    pages_df = frame("url string", [row[:1] for row in expected]).withColumns(
        {"host": F.lit(1), "rule": F.lit(2)}
    )
    classified_df = with_url_verdict(
        pages_df, train_url_model(frame(LABELLED_SCHEMA, [])), RULES
    )
    assert_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )


def test_empty_input_produces_no_verdicts(frame, model):
    assert with_url_verdict(frame("url string", []), model, RULES).isEmpty()


def test_probabilities_match_fitted_spark_model(frame, monkeypatch):
    expected = []
    original_fit = LogisticRegression.fit

    def fit_and_predict(estimator, features_df):
        fitted_model = original_fit(estimator, features_df)
        expected.extend(
            row.probability[1] for row in fitted_model.transform(features_df).collect()
        )
        return fitted_model

    monkeypatch.setattr(LogisticRegression, "fit", fit_and_predict)
    labelled_df = frame(LABELLED_SCHEMA, generate_labelled_urls(range(40))).coalesce(1)
    classified_df = with_url_verdict(labelled_df, train_url_model(labelled_df))
    assert [row.block_probability for row in classified_df.collect()] == pytest.approx(
        expected, abs=1e-4
    )


def test_label_by_rules_deduplicates_urls_and_respects_max_rows(frame):
    urls = [
        f"http://example.com/{lang}/{page}"
        for lang in ("en", "de")
        for page in range(5)
    ]
    pages_df = frame(
        "url string",
        [(url,) for url in [*urls, *urls[:1] * 30, None, "http://example.org/"]],
    )
    assert_rows(
        label_by_rules(pages_df, RULES),
        [(url, "/en/" in url) for url in [*urls, "http://example.org/"]],
    )
    assert label_by_rules(pages_df, RULES, max_rows=4).distinct().count() == 4
