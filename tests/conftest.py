"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets (and the ``odd``
set with NULLs, repeated rows and repeated keys) comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from ledgerlake.session import configure

DATA_DIR = os.environ["TEST_DATA_DIR"]
TABLES = ["transfers", "prices", "asset_metadata", "watchlist", "price_responses", "log_frames",
          "raw_logs", "stage_files", "blocks"]


def tables_dir(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]").appName("ledgerlake-tests")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "4g"))
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="ledgerlake-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    configure(session)
    yield session


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v):
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _coarse(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.6g}")
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), _coarse(x) if x is not None else 0) for x in row)


def same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> tuple[bool, str]:
    """Multiset equality with a relative tolerance on doubles (summation order differs)."""
    a = sorted([tuple(_norm(x) for x in r) for r in actual], key=_sort_key)
    b = sorted([tuple(_norm(x) for x in r) for r in expected], key=_sort_key)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)) and y is not None:
                if not (math.isclose(x, y, rel_tol=rel, abs_tol=1e-12) or (math.isnan(x) and math.isnan(y))):
                    return False, f"{ra} != {rb}"
            elif isinstance(x, dt.datetime) and isinstance(y, dt.datetime):
                if x.replace(tzinfo=None) != y.replace(tzinfo=None):
                    return False, f"{ra} != {rb}"
            elif x != y:
                return False, f"{ra} != {rb}"
    return True, ""
