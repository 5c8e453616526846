"""Shared fixtures: one local Spark session and helpers to compare results."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import pytest

from tillkit.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("tillkit-tests", cores="*", shuffle_partitions=8)
    yield session
    session.stop()


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def duck_rows(data_dir: str, sql: str, tables: list[str] | None = None):
    import duckdb

    con = duckdb.connect()
    names = tables or [f[:-8] for f in os.listdir(data_dir) if f.endswith(".parquet")]
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()


def assert_same_rows(spark_df, expected_rows):
    got = normalized(spark_df.collect())
    exp = normalized(expected_rows)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        assert g == e, f"{g} != {e}"
