import os

import pytest

from closecast.session import build_session
from tests import made_up
from tests.database import Database


@pytest.fixture(scope="session")
def spark():
    # Use a session time zone far from UTC to expose results that depend on it.
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd_market(tmp_path_factory) -> Database:
    """A small synthetic market dataset covering every kind of data quality issue."""
    return Database(
        made_up.write_tables(tmp_path_factory.mktemp("odd"), made_up.odd_market())
    )


@pytest.fixture(scope="session")
def sample_market() -> Database:
    """Twenty portfolios with two years of bars."""
    return Database(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session", params=["odd_market", "sample_market"])
def market(request) -> Database:
    return request.getfixturevalue(request.param)
