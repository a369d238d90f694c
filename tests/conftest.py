import os
import shlex
from collections.abc import Callable, Iterable

import pytest
from pyspark.sql import DataFrame, SparkSession

from moodwire import cli
from moodwire.operators.scoring import Scorer
from moodwire.session import create_session
from moodwire.sources.tables import SCHEMAS
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a SparkSession in a time zone with DST. Results must not depend on the session time zone.

    Tests run many tiny jobs, which are fastest with the JVM's C1 compiler and serial garbage collector.
    """
    session = create_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:+UseSerialGC -XX:ReservedCodeCacheSize=400m",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return awkward_tables.write(
        spark, awkward_tables.build(), tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return awkward_tables.write(
        spark, dict.fromkeys(SCHEMAS, []), tmp_path_factory.mktemp("empty")
    )


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def frame(spark) -> Callable[[str, Iterable[tuple]], DataFrame]:
    """Return a DataFrame factory that accepts a DDL schema or an input table name. Naive timestamps are UTC."""
    return lambda schema, rows: spark.createDataFrame(
        awkward_tables.as_arrow(spark, SCHEMAS.get(schema, schema), rows)
    )


@pytest.fixture(scope="session")
def lexicon(frame) -> DataFrame:
    return frame("sentiment_lexicon", awkward_tables.LEXICON)


@pytest.fixture(scope="session")
def scorer(lexicon) -> Scorer:
    return Scorer(lexicon)


@pytest.fixture
def places(tmp_path) -> tuple[str, str]:
    """Return the output and checkpoint paths for a job."""
    return str(tmp_path / "output"), str(tmp_path / "checkpoint")


@pytest.fixture
def run(spark) -> Callable[[str], None]:
    """Return a function that parses and runs a CLI command."""
    return lambda command: cli.run(spark, cli.parse(shlex.split(command)))
