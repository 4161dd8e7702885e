import os
import shutil
from pathlib import Path

import pytest

from marketlake.plans.series import MAX_SERIES_ROWS_SETTING
from marketlake.session import build_session, settings
from tests import awkward
from tests.support import write_parquet

SPARK_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.ui.showConsoleProgress": "false",
    # Use a zone with daylight saving time to expose dependencies on the session time zone.
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("marketlake tests", "local[4]", SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample tables."""
    return str(_get_sample_dir("sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Return a directory of the smallest sample tables, each with an extra file of edge cases."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in awkward.tables().items():
        table_dir = data_dir / f"{name}.parquet"
        write_parquet(table_dir / "odd.parquet", name, rows)
        shutil.copyfile(
            _get_sample_dir("sf0.001") / table_dir.name, table_dir / "sample.parquet"
        )
    return str(data_dir)


@pytest.fixture
def long_series(spark):
    """Lower the row limit so that all but the shortest series are too long for one task."""
    with settings(spark, {MAX_SERIES_ROWS_SETTING: "3"}):
        yield


def _get_sample_dir(scale_factor: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"], scale_factor)
