import datetime as dt
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ("billing_facts", "sheets", "sheet_records", "label_assignments")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tallyspark-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _plain(x):
    if x is None or x is pd.NA or x is pd.NaT:
        return None
    if isinstance(x, float) and math.isnan(x):
        return "NaN"
    if isinstance(x, pd.Timestamp):
        x = x.to_pydatetime()
    if isinstance(x, dt.datetime):
        if x.tzinfo is not None:
            x = x.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return x
    if isinstance(x, dt.date):
        return dt.datetime(x.year, x.month, x.day)
    if hasattr(x, "tolist"):
        x = x.tolist()
    if isinstance(x, (list, tuple)):
        return tuple(_plain(v) for v in x)
    if hasattr(x, "item"):
        return x.item()
    return x


def rows_of(df: pd.DataFrame):
    return [tuple(_plain(v) for v in r) for r in df.itertuples(index=False, name=None)]


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if a == b:
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-6)
    return a == b


def _key(row):
    """Sort key that pairs rows equal up to float noise."""
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((1, f"{float(v):.5e}"))
        else:
            out.append((2, str(v)))
    return tuple(out)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, rel=1e-9):
    """Same columns and the same multiset of rows, floats within `rel`."""
    assert list(got.columns) == list(expected.columns)
    a, b = rows_of(got), rows_of(expected)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    a.sort(key=_key)
    b.sort(key=_key)
    for x, y in zip(a, b):
        assert all(_close(u, v, rel) for u, v in zip(x, y)), f"{x} != {y}"
