import os
from pathlib import Path

import pytest

from tablestats.operators.ordering import MIN_RANGE_ROWS_CONF
from tablestats.session import build_session
from tests.awkward import write_edge_case_tables
from tests.helpers import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with DST to catch logic that depends on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # The suite runs thousands of small shuffles, which are faster with one shuffle file per task.
            "spark.shuffle.sort.bypassMergeThreshold": "0",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(sample_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(Path(sample_dir), output_dir)
    return str(output_dir)


@pytest.fixture
def tiny_ranges(spark):
    """Split small test inputs into many range partitions and blocks to exercise the large-group code path."""
    with settings(spark, {MIN_RANGE_ROWS_CONF: 25}):
        yield


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, spark):
    """Yield the sample or edge-case data directory.

    The edge-case run simulates large inputs by range-partitioning groups and disabling automatic broadcast joins.
    """
    large_input_conf = {
        MIN_RANGE_ROWS_CONF: 500,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, large_input_conf if request.param == "awkward" else {}):
        yield request.getfixturevalue(f"{request.param}_dir")
