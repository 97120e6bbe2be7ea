import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests.support.awkward_tables import write_edge_case_tables
from tilevitals.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-Xms2g -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    # Allow two attempts per task so that tests can exercise task retries.
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, data_root) -> str:
    tables_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(tables_dir, data_root / "sf0.001" / "model_weights.parquet")
    return str(tables_dir)


@pytest.fixture(
    scope="session", params=os.environ.get("TEST_TABLE_SETS", "sf0.01 awkward").split()
)
def data_dir(request, data_root) -> str:
    """Return a directory containing all tables, parametrized over generated data and handwritten edge cases."""
    return (
        request.getfixturevalue("awkward_dir")
        if request.param == "awkward"
        else str(data_root / request.param)
    )


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def configured(spark):
    """Return a context manager that temporarily overrides the Spark session config."""

    @contextmanager
    def override_conf(overrides):
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        try:
            for key, value in overrides.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf
