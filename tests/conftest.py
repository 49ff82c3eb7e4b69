import os
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from hubward import settings
from tests.made_up_tables import write_edge_case_tables
from tests.support import Tables

LOW_LIMITS = {
    "TASK_VALUES": 2400,
    "COLLECT_VALUES": 20_000,
    "SOLVER_ROWS": 300,
    "TILE_ROWS": 300,
    "SEARCH_ROWS": 400,
    "HOT_KEY_ROWS": 100,
    "TOP_ROWS": 8,
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001,awkward",
        help="folders under TEST_DATA_DIR to run the queries on; 'awkward' and 'empty' are built",
    )
    parser.addoption(
        "--low-limits",
        action="store_true",
        help="run the queries with size limits so low that they take the paths for huge tables",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--tables").split(",")
        metafunc.parametrize("tables", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tables(request, spark, tmp_path_factory):
    """Return the tables of the selected dataset, with DuckDB views over them."""
    if request.param in ("awkward", "empty"):
        data_dir = tmp_path_factory.mktemp(request.param)
        write_edge_case_tables(data_dir, empty=request.param == "empty")
        return Tables(spark, str(data_dir))
    return Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], request.param))


@pytest.fixture
def limits(spark):
    """Override size limits for one test, so small tables exercise the large-table code paths."""
    with ExitStack() as stack:

        def set_limits(**overrides):
            conf = {
                getattr(settings, name).key: value for name, value in overrides.items()
            }
            stack.enter_context(settings.session_settings(spark, conf))

        yield set_limits


@pytest.fixture(autouse=True)
def limits_asked_for(request):
    if "tables" in request.fixturenames and request.config.getoption("--low-limits"):
        request.getfixturevalue("limits")(**LOW_LIMITS)
