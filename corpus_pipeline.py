"""Five-stage pipeline that converts raw documents to token IDs for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` holds the input tables used for training and reference data. All stages except the last
preserve the input schema. See each stage's operator for how it handles nulls, duplicate rows and
empty tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.llm import decontamination, jaccard, language, pieces, quality
from moodwire.llm.tables import read_table
from moodwire.session import create_session
from moodwire.sources.storage import StepMaterializer


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or doesn't confidently match a trained language."""
    model = language.train_language_model(read_table(spark, sf_dir, "documents"))
    return _unnest_document(
        language.with_language(_nest_document(docs), model).filter(~F.col("rejected"))
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, very short, repetitive, or classified as low quality."""
    model = quality.train_quality_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return _unnest_document(
        quality.with_quality(_nest_document(docs), model).filter("kept")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ID, per near-duplicate cluster. Rows with no ID or no words never match."""
    return jaccard.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item, verbatim or paraphrased. Null and blank texts are kept."""
    flagged_docs = decontamination.with_contamination(
        _nest_document(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unnest_document(flagged_docs.filter(~F.col("contaminated")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with merge dropout, replacing ``text`` with ``piece_ids``, ``n_pieces`` and ``round_trip``.

    Null text yields null IDs. Existing columns with those three names are overwritten.
    """
    return pieces.with_piece_ids(docs, pieces.load_vocabulary()).drop("text")


STAGES = [
    ("language", identify_language),
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is materialized as Parquet and read by the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    materializer = StepMaterializer()
    for _, stage in STAGES:
        docs = materializer.store(stage(spark, docs, sf_dir))
    return docs


def _nest_document(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct to avoid name collisions with columns that an operator adds."""
    return docs.select(F.struct("*").alias("document"), "text")


def _unnest_document(docs: DataFrame) -> DataFrame:
    return docs.select("document.*")


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "--input",
        required=True,
        help="the folder of the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the encoded documents"
    )
    args = parser.parse_args()
    run(create_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
