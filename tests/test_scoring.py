"""Tests for the standard and full sentiment models."""

import random

import pytest

from moodwire.functions.valence import Rules
from moodwire.operators.full_model import FullModel
from moodwire.operators.scoring import Scorer
from moodwire.plans.articles import full_model_headline_scores, headline_scores
from moodwire.sources.tables import read_table, stream_folder
from moodwire.sources.text_files import read_word_list
from moodwire.streaming.trends import trend_job
from tests.awkward_tables import SEPARATORS, WORDS
from tests.compare import collect_sorted_rows


def scores(frame, model, texts) -> dict:
    return dict(
        collect_sorted_rows(
            model.with_score(frame("t string", [(t,) for t in texts]), "t", "score")
        )
    )


@pytest.fixture(params=["broadcast", "joined"])
def either_scorer(request, lexicon):
    return (
        Scorer(lexicon)
        if request.param == "broadcast"
        else Scorer(lexicon, broadcast_entries=0)
    )


def test_applies_each_scoring_rule(frame, either_scorer):
    expected = {
        None: 0.0,
        "": 0.0,
        "Board meets today!": 0.0,
        "Good technology news": 0.4588,
        "Bad quarter": -0.4588,
        "Results are not good": -0.3570,
        "Update isn't bad": 0.3570,
        "not one of the good": 0.4588,
        "not ... -- (good)": -0.3570,
        "not not good": 0.2721,
        "Very good launch": 0.5095,
        "barely bad": -0.4033,
        "very new and good": 0.5046,
        "GOOD news": 0.5766,
        "GOOD NEWS": 0.4588,
        "Sales look good!!": 0.5550,
        "good!!!!!!": 0.6331,
        "Good idea but bad timing": -0.4588,
        "good BUT good but good": 0.8750,
        "fine okay poor!": 0.0,
        "very flat": 0.0,
    }
    assert scores(frame, either_scorer, expected) == expected


def test_broadcast_and_joined_lexicons_give_same_scores(frame, lexicon, scorer):
    rng = random.Random(5)
    texts = {
        "".join(
            rng.choice(WORDS) + rng.choice(SEPARATORS)
            for _ in range(rng.choice([1, 3, 8, 900]))
        )
        for _ in range(400)
    }
    broadcast_scores = scores(frame, scorer, texts)
    assert broadcast_scores == scores(
        frame, Scorer(lexicon, broadcast_entries=0), texts
    )
    assert all(-1 <= score <= 1 for score in broadcast_scores.values())


def test_rules_and_threshold_are_configurable(frame, lexicon):
    scorer = Scorer(
        lexicon, Rules(negation_factor=-1.0, contrast_word="yet"), threshold=0.5
    )
    articles_df = frame("title string", [("not good",), ("yet good",)])
    assert collect_sorted_rows(
        scorer.with_sentiment(articles_df).select("title", "sentiment")
    ) == [
        ("not good", "neutral"),
        ("yet good", "positive"),
    ]


def test_empty_lexicon_scores_zero(frame):
    assert scores(frame, Scorer(frame("sentiment_lexicon", [])), ["good!"]) == {
        "good!": 0.0
    }


def test_streaming_trend_matches_for_broadcast_and_joined_lexicons(
    spark, frame, tmp_path
):
    lexicon = frame(
        "sentiment_lexicon", [("nice", "word", 2.7), ("οδοσ", "word", -2.0)]
    )
    schema = "title string, timestamp string"
    headlines = [
        ("NİCE day", "2025-03-03T12:00:00"),
        ("ΟΔΟΣ", "2025-03-03T12:00:00"),
        (None, None),
    ]
    frame(schema, headlines).write.parquet(str(tmp_path / "in"))
    results = []
    for broadcast_limit in (2, 1):
        paths = (
            str(tmp_path / f"{name}-{broadcast_limit}")
            for name in ("trend", "checkpoint")
        )
        scorer = Scorer(lexicon, broadcast_entries=broadcast_limit)
        job = trend_job(
            stream_folder(spark, str(tmp_path / "in"), schema), *paths, scorer=scorer
        )
        job.catch_up()
        results.append(collect_sorted_rows(job.result()))
    assert results[0] == results[1]
    assert sorted(row[2] for row in results[0]) == ["negative"] * 5 + ["positive"] * 5


@pytest.fixture(scope="module")
def full_model(spark, tmp_path_factory):
    valences = {
        "smart": 1.7,
        "handsome": 2.2,
        "funny": 1.9,
        "good": 1.9,
        "great": 3.1,
        "kind": 2.4,
    }
    valences |= {
        "horrible": -2.5,
        "bad": -2.5,
        "uncompelling": -0.9,
        "sux": -1.5,
        "no": -1.2,
    }
    valences |= {"bomb": -2.2, "doubt": -1.5}
    path = tmp_path_factory.mktemp("words") / "words.txt"
    lines = [
        "good\t0.1",
        "",
        *(f"{word}\t{valence}\t0.5\t[1, 2]" for word, valence in valences.items()),
    ]
    path.write_text("\r\n".join(lines))
    return FullModel(read_word_list(spark, str(path)))


def test_full_model_matches_published_example_scores(frame, full_model):
    expected = {
        "She is smart, handsome, and funny.": 0.8316,
        "She is smart, handsome, and funny!": 0.8439,
        "She is very smart, handsome, and funny.": 0.8545,
        "She is VERY SMART, handsome, and FUNNY.": 0.9227,
        "She is VERY SMART, handsome, and FUNNY!!!": 0.9342,
        "She is VERY SMART, uber handsome, and FRIGGIN FUNNY!!!": 0.9469,
        "She is not smart, handsome, nor funny.": -0.7424,
        "The book was good.": 0.4404,
        "At least it isn't a horrible book.": 0.431,
        "The book was only kind of good.": 0.3832,
        "The plot was good, but the characters are uncompelling and the dialog is not great.": -0.7042,
        "Today SUX!": -0.5461,
        "Not bad at all": 0.431,
    }
    assert scores(frame, full_model, expected) == expected


def test_full_model_special_cases(frame, full_model):
    def normalize(total: float) -> float:
        return round(total / (total * total + 15) ** 0.5, 4)

    expected = {
        None: 0.0,
        "see you :)": normalize(2.0),
        "good??": normalize(1.9 + 0.36),
        "good????": normalize(1.9 + 0.96),
        "no good": normalize(1.9 * -0.74),
        "no": normalize(-1.2),
        "the least good": normalize(1.9 * -0.74),
        "at least good": normalize(1.9),
        "never so good": normalize((1.9 + 0.293) * 1.25),
        "without doubt good": normalize(-1.5 * -0.74 + 1.9),
        "this one is the bomb": normalize(3.0),
    }
    assert scores(frame, full_model, expected) == expected


def test_full_model_matches_for_broadcast_and_joined_lexicons(spark, sample_dir):
    lexicon = read_table(spark, sample_dir, "sentiment_lexicon")
    comments_df = read_table(spark, sample_dir, "trailer_comments").select(
        "comment_id", "comment_text"
    )
    broadcast_df = FullModel(lexicon).with_score(comments_df, "comment_text", "score")
    joined_df = FullModel(lexicon, broadcast_entries=0).with_score(
        comments_df, "comment_text", "score"
    )
    assert broadcast_df.columns == joined_df.columns == [*comments_df.columns, "score"]
    assert collect_sorted_rows(broadcast_df) == collect_sorted_rows(joined_df)


def test_full_model_scores_streaming_input(spark, frame, full_model, tmp_path):
    frame("title string", [("The book was good.",), (None,)]).write.parquet(
        str(tmp_path / "in")
    )
    titles_df = stream_folder(spark, str(tmp_path / "in"), "title string")
    scored_df = full_model.with_score(titles_df, "title", "score")
    writer = scored_df.writeStream.format("memory").queryName("full_model_scores")
    writer.trigger(availableNow=True).start().awaitTermination()
    assert collect_sorted_rows(spark.table("full_model_scores")) == [
        ("The book was good.", 0.4404),
        (None, 0.0),
    ]


def test_models_mostly_agree_on_sample_headlines(spark, sample_dir):
    standard_labels = {
        seq: label
        for seq, _, label in collect_sorted_rows(headline_scores(spark, sample_dir))
    }
    full_labels = {
        seq: label
        for seq, _, label in collect_sorted_rows(
            full_model_headline_scores(spark, sample_dir)
        )
    }
    assert full_labels.keys() == standard_labels.keys()
    assert sum(
        full_labels[seq] == label for seq, label in standard_labels.items()
    ) > 0.9 * len(standard_labels)
