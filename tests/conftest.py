"""Shared fixtures: one local Spark session, DuckDB over the stored tables, data folders.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ("ad_log", "word_log", "text_lines", "ad_clicks", "queued_values", "cities")


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    from clicktide.session import build_session
    scratch = tempfile.mkdtemp(prefix="clicktide-tests-")
    session = build_session(master="local[8]", app_name="clicktide-tests",
                            shuffle_partitions=8, checkpoint_dir=os.path.join(scratch, "cp"),
                            extra_conf={"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch(spark):
    from clicktide.session import checkpoint_root
    return checkpoint_root(spark)


def duck_for(base: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    if base.startswith("file:"):
        base = "/" + base[len("file:"):].lstrip("/")
    for name in TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        elif not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


@pytest.fixture(scope="session")
def duck_sf001(sf001):
    return duck_for(sf001)


@pytest.fixture(scope="session")
def duck_odd(odd):
    return duck_for(odd)
