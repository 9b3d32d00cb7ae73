"""Shared fixtures: one local Spark session and DuckDB comparison helpers."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "release_rows",
    "api_responses",
    "series_master",
    "country_master",
    "subject_labels",
    "quote_pages",
    "workbook_cells",
    "monitor_catalog",
    "commodity_wide",
    "commodity_metadata",
    "cube_cells",
    "indicator_catalog",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    store = tempfile.mkdtemp(prefix="macropanel-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("macropanel-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", store)
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(store)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
        if not isinstance(v, list):
            return _norm(v)
        return tuple(v)
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        v = datetime.datetime(v.year, v.month, v.day)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_same_rows(spark_df, duck_sql: str, data_dir: str, rel: float = 1e-9, key_only=None):
    """Compares a Spark result with DuckDB SQL as multisets, floats approximately."""
    got_pdf = spark_df.toPandas()
    con = duck_for(data_dir)
    exp_pdf = con.execute(duck_sql).df()
    assert list(got_pdf.columns) == list(exp_pdf.columns), (list(got_pdf.columns), list(exp_pdf.columns))
    got = sorted([tuple(_norm(v) for v in r) for r in got_pdf.itertuples(index=False)], key=_sort_key)
    exp = sorted([tuple(_norm(v) for v in r) for r in exp_pdf.itertuples(index=False)], key=_sort_key)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None, (g, e)
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9), (g, e)
            else:
                if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
                    a, b = str(a)[:19], str(b)[:19]
                assert a == b, (g, e)
