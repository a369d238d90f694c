import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm.samples import DOCUMENT_SCHEMA, EDGE_CASE_ROWS

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = "row size shard slot score kept n_words leaks spans tokens chunk label draw digest piece_ids".split()


@pytest.fixture(scope="session")
def odd_docs(frame) -> DataFrame:
    docs = frame(DOCUMENT_SCHEMA, EDGE_CASE_ROWS).coalesce(2)
    return docs.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "with.dot"]}
    )


@pytest.fixture(scope="session")
def no_docs(frame) -> DataFrame:
    return frame(
        "doc_id bigint, text string, lang string, source string, n_chars bigint", []
    )
