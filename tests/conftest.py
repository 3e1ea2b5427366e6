import os
from pathlib import Path

import pytest

from rare_events.session import build_session
from tests import awkward, support


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "6g",
        # The tests run many tiny jobs, where the JVM's optimising JIT compiler only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory) -> str:
    return support.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.tables(small_dir)
    )


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory) -> str:
    empty_tables = {
        name: support.read(small_dir, name).slice(0, 0) for name in support.TABLES
    }
    return support.write_tables(tmp_path_factory.mktemp("empty"), empty_tables)


@pytest.fixture
def as_on_a_cluster(spark):
    with support.settings(spark, support.CLUSTER_LIKE_CONFIG):
        yield
