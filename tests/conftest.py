"""Shared fixtures: one local Spark session, test-data folders and a DuckDB view catalog."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = ("landing_orders", "landing_order_items", "landing_customers", "landing_products", "category_names",
          "account_status_feed")


def data_dir(scale: str) -> str:
    """A test-data folder (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").appName("layercake-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "100000")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="layercake-tests-"))
    yield session
    session.stop()


@pytest.fixture
def folder(tmp_path):
    """A fresh folder for tables written by one test."""
    return str(tmp_path)


def duck(scale: str):
    """A DuckDB connection with the landing tables of ``scale`` as views."""
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir(scale)}/{t}.parquet')")
    return con
