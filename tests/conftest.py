import os

import numpy as np
import pytest
from pyspark.sql import SparkSession

from tests import odd_tables
from tests.support import read_input_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def medium():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd(spark, tiny, tmp_path_factory):
    return odd_tables.write_edge_case_tables(
        tmp_path_factory.mktemp("odd"), read_input_rows(tiny, "saved_networks")
    )


@pytest.fixture(params=["small", "odd"])
def data(request):
    """Provide the regular tables with default query planning, and the edge-case tables with cluster-like planning."""
    if request.param == "odd":
        request.getfixturevalue("like_a_cluster")
    return request.getfixturevalue(request.param)


@pytest.fixture
def like_a_cluster(spark):
    """Disable partition coalescing and automatic broadcast joins so that groups span multiple tasks."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield spark
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def curved():
    """Generate a regression dataset with four features and a nonlinear target."""
    rng = np.random.default_rng(0)
    x = rng.normal(size=(600, 4))
    return x, 50 + 4 * np.sin(2 * x[:, 0]) + 3 * x[:, 1] * x[:, 2] + rng.normal(
        0, 0.3, 600
    )
