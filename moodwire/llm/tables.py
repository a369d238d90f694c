"""Input tables for the corpus queries, each stored as ``NAME.parquet`` in a single data directory."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>",
}
# These columns are read as null when missing from the files.
OPTIONAL_COLUMNS = {"benchmark": ["answer string"]}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    schema = ", ".join([SCHEMAS[table_name], *OPTIONAL_COLUMNS.get(table_name, ())])
    return spark.read.schema(schema).parquet(f"{data_dir}/{table_name}.parquet")
