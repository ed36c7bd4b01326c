import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from overpaint.sources.tables import STANDARD_TABLES
from tests import odd_tables
from tests.support import session_settings, read_rows, write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # The next three settings only reduce planning time for the many small queries.
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a large UTC offset to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Return a dataset large enough to trigger the style cap and to train models."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, data_dir):
    output_dir = tmp_path_factory.mktemp("odd")
    for name, rows in (
        odd_tables.build_tables()
        | {"model_weights": read_rows(data_dir, "model_weights")}
    ).items():
        write_table(output_dir, name, rows)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, data_dir):
    """Return a dataset in which every table is empty except the saved model and its vocabularies."""
    output_dir = tmp_path_factory.mktemp("empty")
    for name in STANDARD_TABLES:
        write_table(
            output_dir,
            name,
            (
                read_rows(data_dir, name)
                if name in ("model_weights", "label_maps")
                else []
            ),
        )
    return str(output_dir)


@pytest.fixture(params=["data_dir", "odd_dir"])
def any_dir(request):
    """Parametrize over the generated tables and the edge-case tables, the latter using the large-data query plans."""
    if request.param == "odd_dir":
        request.getfixturevalue("nothing_is_small")
    return request.getfixturevalue(request.param)


@pytest.fixture
def nothing_is_small(spark):
    """Disable auto-broadcast so that every size check fails and jobs take their large-data code path."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
