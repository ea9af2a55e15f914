"""Shared fixtures: one local Spark session, the delivered test tables, DuckDB views over them."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
os.environ["PYTHONPATH"] = ROOT + os.pathsep + os.environ.get("PYTHONPATH", "")

TABLES = ["shoppers", "landing_lines", "product_categories", "catalog_products", "order_headers", "order_lines",
          "wishlist_entries", "address_book", "export_lines"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (
        SparkSession.builder.master("local[4]").appName("sluice-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sluice-test-ckpt-"))
    yield session
    session.stop()


def duck_for(folder: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if type(v).__name__ in ("Timestamp",):
        return v.to_pydatetime().replace(tzinfo=None).isoformat(sep=" ")
    if type(v).__name__ in ("NaTType",):
        return None
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str):
    res = con.execute(sql)
    out = []
    for r in res.fetchall():
        out.append(tuple(_norm(x) for x in r))
    return out


def _key(row):
    return tuple("" if isinstance(x, float) else repr(x) for x in row)


def assert_same_rows(actual, expected, rel=1e-9, abs_tol=1e-6):
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} != {len(expected)}"
    a = sorted(actual, key=lambda r: (_key(r), tuple(x for x in r if isinstance(x, float))))
    e = sorted(expected, key=lambda r: (_key(r), tuple(x for x in r if isinstance(x, float))))
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and math.isclose(float(x), float(y), rel_tol=rel,
                                                                         abs_tol=abs_tol), (ra, re_)
            else:
                assert x == y, (ra, re_)
