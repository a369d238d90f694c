import numpy as np
import pytest

from moodwire.llm.language import CHARACTER_GRAMS, train_language_model, with_language
from tests.llm.samples import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, feature_buckets, prose

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(frame):
    """Train on imbalanced data: 1/40 of the rows are Russian, and only 1/8 of all rows are sampled."""
    languages = [
        "ru" if doc_id % 40 == 0 else "de" if doc_id % 3 == 0 else "en"
        for doc_id in range(1200)
    ]
    rows = [
        (doc_id, prose(doc_id, 2 + doc_id % 40, lang), lang)
        for doc_id, lang in enumerate(languages)
    ]
    edge_cases = [
        (None, "the", "en"),
        (5000, None, "xx"),
        (5001, "no language", None),
        (5002, "123", "yy"),
    ]
    return train_language_model(frame(LABELLED_SCHEMA, rows + edge_cases), max_rows=250)


def test_detects_language_of_unseen_texts_regardless_of_case(frame, model):
    assert model.languages == ("de", "en", "ru")
    rows = [
        (doc_id, prose(9000 + doc_id, 25, lang), lang)
        for doc_id in range(20)
        for lang in model.languages
    ]
    rows += [(doc_id, text.upper(), lang) for doc_id, text, lang in rows[:9]]
    for row in with_language(frame(LABELLED_SCHEMA, rows), model).collect():
        assert (row.lang_pred, row.rejected) == (
            row.lang,
            False,
        ) and 0.8 < row.score <= 1


def test_rejects_unknown_script(frame, model):
    row = with_language(
        frame(DOCUMENT_SCHEMA, [(1, "漢字 の 文章 です")]), model
    ).first()
    assert row.rejected and row.lang_pred in model.languages


def test_texts_without_letters_are_undetermined(odd_docs, model):
    rows = (
        with_language(odd_docs, model)
        .select("doc_id", "lang_pred", "score", "rejected")
        .collect()
    )
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.score <= 1 for row in rows)
    assert {tuple(row) for row in rows if row.lang_pred == "und"} == {
        (key, "und", 0, True) for key in (1, 2, 3, 11)
    }


def test_empty_training_set_predicts_undetermined(odd_docs, no_docs):
    empty_model = train_language_model(no_docs)
    assert {
        row.lang_pred for row in with_language(odd_docs, empty_model).collect()
    } == {"und"}
    assert with_language(no_docs, empty_model).isEmpty()


def test_predictions_match_mean_embedding_reference(frame, model):
    texts = [
        f"{prose(seed, seed % 3, 'de')} {prose(seed, 2)} {prose(seed, seed % 4, 'ru')}"
        for seed in range(12)
    ]
    for row in with_language(
        frame(DOCUMENT_SCHEMA, list(enumerate(texts))), model
    ).collect():
        words = row.text.split()
        buckets = [
            bucket
            for word in words
            for bucket in feature_buckets(word, CHARACTER_GRAMS)
        ]
        logit_scale = (
            model.sharpness * len(words) / (len(words) + model.half_trust_words)
        )
        odds = np.exp(
            model.embeddings[buckets].mean(axis=0, dtype=float)
            @ model.output
            * logit_scale
        )
        assert (row.lang_pred, row.score) == (
            model.languages[odds.argmax()],
            pytest.approx(odds.max() / odds.sum()),
        )


def test_trains_on_very_long_texts(frame):
    trained_model = train_language_model(
        frame(
            LABELLED_SCHEMA,
            [(0, prose(0, 40_000, lang), lang) for lang in ("en", "ru")],
        )
    )
    assert (
        with_language(frame(DOCUMENT_SCHEMA, [(1, prose(1, 20, "ru"))]), trained_model)
        .first()
        .lang_pred
        == "ru"
    )
