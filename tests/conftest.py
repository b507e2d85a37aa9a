"""Shared fixtures: one local session and the test-data folder."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from paywatch.session import local_session

TABLES = ("payments", "payments_incoming", "fraud_outcomes", "rule_alerts", "ml_scores", "ml_alerts", "rule_risk", "events")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = local_session(cores="8", shuffle_partitions=8, app="paywatch-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="paywatch-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(data_dir: str, sf: str) -> str:
    return os.path.join(data_dir, sf)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of ``root`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _key(row: tuple):
    return tuple((0, round(v, 3)) if isinstance(v, float) else (1, repr(v)) for v in row)


def _plain(value):
    if hasattr(value, "asDict"):
        return tuple(_plain(v) for v in value)
    if isinstance(value, list):
        return tuple(_plain(v) for v in value)
    if isinstance(value, dt.datetime) and value.tzinfo:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


class Rows(list):
    """Rows compared order-insensitively, floats to a relative 1e-9."""

    def __eq__(self, other):
        if len(self) != len(other):
            return False
        for a, b in zip(self, other):
            if len(a) != len(b):
                return False
            for x, y in zip(a, b):
                if isinstance(x, float) and isinstance(y, float):
                    if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                        return False
                elif x != y:
                    return False
        return True

    __hash__ = None


def rows_of(df) -> Rows:
    return Rows(sorted((tuple(_plain(v) for v in r) for r in df.collect()), key=_key))


def duck_rows(con, sql: str) -> Rows:
    return Rows(sorted((tuple(_plain(v) for v in r) for r in con.sql(sql).fetchall()), key=_key))
