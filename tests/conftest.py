"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from offerlake.plans.inputs import offer_model
from offerlake.sources.lake import Lake
from tests import awkward, learnable


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a non-UTC session, so every test also checks that results are independent of the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of realistic sample tables, with about a thousand training pairs."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Return a directory of handwritten tables in which nearly every row is an edge case."""
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def learnable_dir(spark, tmp_path_factory):
    """Return a directory of the edge-case tables plus enough well-formed rows to train a model."""
    output_dir = tmp_path_factory.mktemp("learnable")
    learnable.write_tables(output_dir)
    return str(output_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def model_path(spark, learnable_dir):
    """Return the path to a saved random forest model."""
    return offer_model(spark, learnable_dir)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))
