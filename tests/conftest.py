"""Fixtures shared by all tests."""

import os
import pickle
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession
from tests import awkward_data
from tests.support import LARGE_DATA_CONF, override_spark_conf


def pytest_addoption(parser):
    parser.addoption(
        "--data-set",
        default="sf0.001",
        help="the folder in TEST_DATA_DIR on which queries are compared with their SQL",
    )


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def folder(data_root, pytestconfig):
    return f"{data_root}/{pytestconfig.getoption('--data-set')}"


@pytest.fixture(scope="session")
def larger_folder(data_root):
    """Return the path of a dataset with enough customers to measure model quality and randomness."""
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return awkward_data.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def configure(spark):
    """Override Spark session configuration for one test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(
            override_spark_conf(spark, {key: value})
        )


@pytest.fixture
def large_data_plans(spark):
    with override_spark_conf(spark, LARGE_DATA_CONF):
        yield
