from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

from tallyhall.schemas import BRONZE

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tallyhall-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhall-ckpt-", dir="/tmp"))
    yield session


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the six raw tables of ``folder`` as views."""
    con = duckdb.connect()
    for name in BRONZE:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_matches_sql(df, con, sql: str, ordered: bool = False, drop: tuple[str, ...] = ()) -> None:
    """Spark result equals the DuckDB result as a multiset (or in order)."""
    cols = [c for c in df.columns if c not in drop]
    got = [tuple(r[c] for c in cols) for r in df.collect()]
    rel = con.sql(sql)
    assert cols == [c for c in rel.columns if c not in drop], (cols, rel.columns)
    keep = [i for i, c in enumerate(rel.columns) if c not in drop]
    want = [tuple(r[i] for i in keep) for r in rel.fetchall()]
    assert len(got) == len(want), (len(got), len(want))
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in want]
    else:
        assert normalized(got) == normalized(want)
