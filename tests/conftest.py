import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import messy
from tests.support import Case, write_tables
from tieout.operators.sizes import ROWS_PER_TASK_SETTING
from tieout.session import build_session

# Low enough to trigger group splitting and key salting on the test data.
FEW_ROWS_PER_TASK = 32


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "6g",
        # Large memory pages aren't worth the allocation cost for such short tasks.
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "8",
        # Spark evicts skipped stages first, but `counting_work` needs to look them up.
        "spark.ui.retainedStages": "100000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # This zone has a DST transition within the test data, which exposes time zone dependencies.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def splitting(spark) -> SparkSession:
    """Return a session that treats even small test data as large and skewed."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, FEW_ROWS_PER_TASK)
    return session


@pytest.fixture(params=["spark", "splitting"])
def any_spark(request) -> SparkSession:
    """Run a test with both the small-input and large-input query plans."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), messy.tables())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["given", "messy and split", "empty"])
def case(request, spark, splitting, data_dir, messy_tables, empty_tables) -> Case:
    """Return a Spark session and the input table directory to run jobs against."""
    return {
        "given": Case(spark, str(data_dir / "sf0.01")),
        "messy and split": Case(splitting, messy_tables),
        "empty": Case(spark, empty_tables),
    }[request.param]
