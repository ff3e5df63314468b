"""Shared fixtures: one local Spark session, the raw tables, a DuckDB oracle."""

from __future__ import annotations

import datetime as _dt
import math
import numbers
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

RAW_TABLES = ["drugs", "drug_changes", "patients", "cust_data", "txns", "landing_lines", "pos_events"]


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", 2)
    return root


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("dockyard-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        # Tests own their session: give it a scratch folder when none is configured.
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="dockyard-tests-"))
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(_data_root(), "odd")


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every raw table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return pd.DataFrame(cur.fetchall(), columns=cols, dtype=object)


def _norm(v):
    if v is None:
        return ("0null",)
    if isinstance(v, (list, tuple, np.ndarray)):
        return ("3seq", tuple(_norm(x) for x in list(v)))
    if isinstance(v, (bool, np.bool_)):
        return ("6bool", bool(v))
    if isinstance(v, numbers.Integral):
        return ("2num", float(v))
    if isinstance(v, numbers.Real):
        f = float(v)
        return ("1nan",) if math.isnan(f) else ("2num", round(f, 6))
    try:
        if pd.isna(v):
            return ("0null",)
    except (TypeError, ValueError):
        pass
    if isinstance(v, _dt.date) and not isinstance(v, _dt.datetime):
        return ("4ts", _dt.datetime(v.year, v.month, v.day).isoformat())
    if isinstance(v, pd.Timestamp):
        return ("4ts", v.to_pydatetime().replace(tzinfo=None).isoformat())
    if hasattr(v, "isoformat"):
        return ("4ts", v.replace(tzinfo=None).isoformat())
    return ("5obj", str(v))


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out)


def assert_same_rows(df, expected: pd.DataFrame, columns: list[str] | None = None) -> None:
    """Multiset equality of a Spark DataFrame and a pandas frame."""
    columns = columns or list(expected.columns)
    got = sorted(tuple(_norm(v) for v in r) for r in df.select(*columns).collect())
    a, b = got, rows_of(expected, columns)
    assert len(a) == len(b), f"row count {len(a)} != expected {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        assert x == y, f"first difference at sorted row {i}: {x} != {y}"
