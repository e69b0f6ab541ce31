import contextlib
import os
from pathlib import Path

import pytest

from ladinglab.session import build_session
from ladinglab.sources.warehouse import Warehouse
from tests import builders
from tests.compare import get_physical_plan

# Planning and compilation, not row processing, dominate test time. These settings reduce that overhead.
SMALL_JOB_SPARK_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            **SMALL_JOB_SPARK_CONF,
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Use a large UTC offset so that every test also checks time zone independence.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _sample_dir(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        message = (
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
        pytest.fail(message, pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir():
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return builders.write_tables(
        tmp_path_factory.mktemp("odd"), builders.make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    empty_tables = dict.fromkeys(builders.ARROW_SCHEMAS, ())
    return builders.write_tables(tmp_path_factory.mktemp("empty"), empty_tables)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def stopped_at(monkeypatch):
    """Return a context manager that simulates a crash between writing and committing a table."""
    original_finish = Warehouse._finish

    @contextlib.contextmanager
    def fail_before_commit(table: str):
        def finish_or_raise(self, path):
            if Path(path).parent.name == table:
                raise InterruptedError("stopped by the test")
            original_finish(self, path)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Warehouse, "_finish", finish_or_raise)
            yield

    return fail_before_commit


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame written during a test."""
    plans = []
    df_class = type(spark.range(0))
    original_write = df_class.write

    def write_spy(df):
        plans.append(get_physical_plan(df))
        return original_write.fget(df)

    monkeypatch.setattr(df_class, "write", property(write_spy))
    return plans
