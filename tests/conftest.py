import os
from pathlib import Path

import pytest

from oncostage.session import build_session
from oncostage.sources.tables import read_vocabulary
from tests.awkward import write_edge_case_dataset
from tests.brute_force.archive import Archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def vocabulary(spark, small_dir):
    return read_vocabulary(spark, f"{small_dir}/clinical_terms.parquet")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, small_dir):
    return write_edge_case_dataset(
        tmp_path_factory.mktemp("awkward"), f"{small_dir}/clinical_terms.parquet"
    )


@pytest.fixture(scope="session")
def awkward(awkward_dir):
    return Archive(awkward_dir)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config, restoring the original values after the test."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
