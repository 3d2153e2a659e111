"""Shared pytest fixtures for the Spark session and test studies."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from formwide import Study, build_session
from tests.awkward_study import generate_edge_case_tables
from tests.example_study import EXAMPLE_TABLES
from tests.support import force_large_table_paths, make_study, write_study


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_folder(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return write_study(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def example(spark: SparkSession) -> Study:
    return make_study(spark, EXAMPLE_TABLES)


@pytest.fixture
def large(spark: SparkSession) -> Iterator[None]:
    with force_large_table_paths(spark):
        yield
