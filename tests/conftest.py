import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from journeylens.operators.slices import SKEW_CHECK_SETTING
from journeylens.session import build_session, temporary_settings
from journeylens.streaming.runner import STATE_PARTITIONS_SETTING
from tests.builders import write_tables
from tests.messy import generate_messy_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        # Test queries are too short to benefit from the JVM's C2 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        STATE_PARTITIONS_SETTING: "2",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes the given input tables, leaves the others empty, and returns their folder."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("tables"), **rows)


@pytest.fixture
def eager_slicing(spark) -> Iterator[None]:
    """Force skew detection and splitting of large groups, even on inputs of a few hundred rows."""
    with temporary_settings(spark, {SKEW_CHECK_SETTING: "0"}):
        yield


@pytest.fixture(params=["whole groups", "sliced groups"])
def with_and_without_slicing(request) -> None:
    if request.param == "sliced groups":
        request.getfixturevalue("eager_slicing")
