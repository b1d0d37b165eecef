import os

import duckdb
import pytest

from ludometrics.session import build_session

RAW = ["game_events", "ad_events", "iap_events", "export_receipts", "country_tiers", "rate_card", "products"]


@pytest.fixture(scope="session")
def spark():
    return build_session("local[*]", app="ludometrics-tests", shuffle_partitions=8)


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


def duck_for(root: str):
    con = duckdb.connect()
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con
