"""Jobs that train models on the supplier's comment labels and save them."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.operators import classifier
from moodwire.operators.word_graphs import learn_valences
from moodwire.sources.tables import replace_table

log = logging.getLogger(__name__)


def classify_comments(comments: DataFrame, output_path: str) -> DataFrame:
    """Train on 80% of the labelled comments, then classify all comments with the saved model.

    Writes ``model`` and ``predictions`` under ``output_path``, and logs the accuracy on the
    20% holdout set.
    """
    split_comments = classifier.with_roles(comments)
    trained_model = classifier.train(
        split_comments.filter(F.col("role") == "train"),
        "processed_comment",
        "given_label",
    )
    saved_model = replace_table(trained_model, f"{output_path}/model")
    classified = classifier.predict(split_comments, "processed_comment", saved_model)
    predictions = replace_table(
        classified.select("comment_id", "role", "given_label", "predicted_label"),
        f"{output_path}/predictions",
    )
    log.info("accuracy on the held-out comments: %s", classifier.accuracy(predictions))
    return predictions


def learn_lexicon(comments: DataFrame, path: str) -> DataFrame:
    """Learn word valences and store them as a lexicon that the scorer can load."""
    lexicon = learn_valences(comments).withColumn("kind", F.lit("word"))
    return replace_table(
        lexicon.select("token", "kind", "valence", "comment_count"), path
    )
