import os
from pathlib import Path

import pytest

from tests.odd_tables import generate_edge_case_tables
from tests.support import write_export
from touchline.operators.ordered import MIN_SLICE_ROWS
from touchline.session import CHECKPOINT_DIR, build_session
from touchline.sources.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session with a DST time zone and a slice threshold low enough to split small test groups."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={temp_dir}/derby.log",
            "spark.ui.showConsoleProgress": "false",
            "spark.stage.maxConsecutiveAttempts": "20",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            CHECKPOINT_DIR: str(temp_dir / "shared"),
            MIN_SLICE_ROWS: "4",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def exports():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the exports sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_export(exports):
    return str(exports / "sf0.001")


@pytest.fixture(scope="session")
def larger_export(exports):
    return str(exports / "sf0.01")


@pytest.fixture(scope="session")
def odd():
    """Small edge-case tables with nulls, ties, duplicates and hot keys, as lists of dicts keyed by table name."""
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def odd_export(odd, tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("odd"), odd)


@pytest.fixture(scope="session")
def empty_export(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_export", "odd_export"])
def export(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")
