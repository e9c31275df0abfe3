import os
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from fleetvitals import schemas
from fleetvitals.session import build_session
from fleetvitals.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables, write_tables
from tests.builders import make_df


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession that retries each failed task once to mimic a cluster.

    Its time zone is far from UTC so that any dependence on the session time zone fails a test.
    """
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*,2]",
        {
            "spark.driver.memory": "6g",
            # The test tables are too small to justify the overhead of the JVM's optimising JIT.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Honolulu",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.checkpoint.dir": str(temp_dir / "shared"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    """Return the directory of the mid-sized sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture(scope="session")
def fact_of(spark):
    return lambda *rows: make_df(spark, schemas.FACT, rows)


@pytest.fixture(scope="session")
def source_of(spark):
    return lambda *rows: make_df(spark, schemas.SOURCE, rows)


@pytest.fixture(scope="session")
def registry_of(spark):
    return lambda *rows: make_df(spark, schemas.REGISTRY, rows)


@pytest.fixture
def losses(spark, monkeypatch, tmp_path):
    """Fail the first attempt of every write task after it has emitted all its rows."""
    marker_dir = str(tmp_path)

    def fail_first_attempt(batches):
        yield from batches
        task_context = TaskContext.get()
        if task_context.attemptNumber() == 0:
            open(f"{marker_dir}/{task_context.taskAttemptId()}", "w").close()
            raise RuntimeError("a lost task, made up for the test")

    dataframe_cls = type(spark.range(0))
    original_write = dataframe_cls.write.fget

    def get_flaky_writer(df: DataFrame):
        return original_write(df.mapInArrow(fail_first_attempt, df.schema))

    monkeypatch.setattr(dataframe_cls, "write", property(get_flaky_writer))
    yield
    assert any(tmp_path.iterdir()), "no task was lost"
