"""Baselines from stored summaries equal those computed from all payments."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Row

from paywatch.operators import baselines as Bl
from paywatch.plans import catalog as C

from .conftest import duck, sf_dir


def by_customer(df):
    return close_to(df.collect())


def close_to(rows):
    columns = sorted(rows[0].asDict())
    close = lambda v: None if v is None else pytest.approx(v, rel=1e-9, abs=1e-6)
    return {r.customer_id: [close(r[c]) for c in columns if c != "customer_id"] for r in rows}


def plain(df):
    columns = sorted(df.columns)
    return {r.customer_id: [r[c] for c in columns if c != "customer_id"] for r in df.collect()}


def test_the_feed_gives_the_baselines_of_the_updated_table(spark, data_dir):
    root = sf_dir(data_dir, "odd")
    expected = duck(root).sql(Bl.REFRESHED_BASELINES_SQL)
    rows = [Row(**dict(zip(expected.columns, r))) for r in expected.fetchall()]
    assert plain(C.refresh_baselines(spark, root)) == close_to(rows)
