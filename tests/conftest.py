import os
import tempfile

import pytest

from lotwise import build_session

RAW = ("stock_info", "customer_info", "customer_portfolio", "watchlist", "trade_log", "price_bars",
       "analyst_ratings")


def data_dir(name: str) -> str:
    """A folder of the shared test data; its parent comes from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lotwise-test-"))
    yield session
