import os
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, SparkSession

from obsgrid.session import build_session
from tests import awkward
from tests.builders import make_raw_table, write_data_dir


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with DST to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory, which contains about 40,000 observations."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small edge-case dataset and return its directory."""
    return write_data_dir(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def raw(spark: SparkSession) -> Callable[[list[dict]], DataFrame]:
    """Return a factory that builds a raw DataFrame from `builders.row` records."""
    return lambda rows: spark.createDataFrame(make_raw_table(rows))
