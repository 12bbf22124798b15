"""Shared fixtures: one local Spark session and DuckDB views over the same Parquet tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from waferline.catalog import TABLES, table_path
from waferline.session import RECOMMENDED_CONF


def data_root(sf: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    # Tests run on one machine, so a fresh local folder stands in for the shared one.
    folder = tempfile.mkdtemp(prefix="waferline-ckpt-")
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("waferline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", folder)
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir", folder))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root_small():
    return data_root("0.001")


@pytest.fixture(scope="session")
def root():
    return data_root("0.01")


def duck_for(root: str):
    con = duckdb.connect()
    for name in TABLES:
        path = table_path(root, name)
        if os.path.exists(path):
            con.execute(f"create view {name} as select * from read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(root):
    return duck_for(root)


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="waferline-test-")


_DUCKS = {}


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data(request):
    """(folder, DuckDB views) for the regular tables and for the copy with nulls and repeats."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if folder not in _DUCKS:
        _DUCKS[folder] = duck_for(folder)
    return folder, _DUCKS[folder]
