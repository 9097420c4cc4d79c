import os
import tempfile

import duckdb
import pytest

from martwise.session import build_session

TABLES = ("customer_master", "product_master", "purchase_feed")


def data_dir(name: str) -> str:
    """Folder of one test scale (sf0.001, sf0.01, sf0.1) or the odd-rows copy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="martwise-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    # Use the cluster's shared checkpoint folder when one is configured; tests
    # on a bare machine get a fresh temporary one.
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="run-checkpoints-", dir="/tmp")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session
    session.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")
