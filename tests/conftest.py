"""Shared fixtures: one local Spark session, the data folder and DuckDB views."""

from __future__ import annotations

import os

import duckdb
import pytest

from sparkfolio.session import build_session
from sparkfolio.sources.schemas import RAW_TABLES


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, app="sparkfolio-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_root) -> str:
    """The small scale used by the comparison tests."""
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    """Tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")


def duck_for(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(sf):
    return duck_for(sf)


@pytest.fixture(scope="session")
def duck_odd(odd):
    return duck_for(odd)
