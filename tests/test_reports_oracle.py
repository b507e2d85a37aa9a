"""Profiles and reports agree with plain SQL run in DuckDB over the same tables."""

from __future__ import annotations

import pytest
from paywatch.operators import reports as P
from paywatch.plans import catalog as C

from .conftest import  sf_dir


def scored(spark, root):
    return C._scored(spark, root)


def test_customer_cases_against_brute_force(spark, data_dir):
    root = sf_dir(data_dir, "odd")
    cases = {r["client_id"]: r for r in C.customer_cases(spark, root).collect()}
    profiles = {r["client_id"]: r for r in C.customer_profile(spark, root).collect()}
    alerts = [r.asDict() for r in scored(spark, root).collect()]
    assert set(cases) == set(profiles)
    for cid, case in cases.items():
        mine = sorted((a for a in alerts if a["client_id"] == cid), key=lambda a: a["alert_id"])
        assert [a.asDict() for a in case["alerts"]] == mine
        assert case["alert_count"] == len(mine)
        assert case["profile"].asDict() == profiles[cid].asDict()


def test_risk_bands_at_edges(spark):
    scores = [0.0, 0.29, 0.3, 0.39, 0.4, 0.5, 0.59996, 0.6, 0.7, 0.8, 1.0]
    df = spark.createDataFrame([(i, "C1", s, 1, i) for i, s in enumerate(scores)], "row_id bigint, customer_id string, anomaly_score double, step int, tx_id bigint")
    tiers = P.risk_tier_counts(df).first()
    assert (tiers["total"], tiers["critical"], tiers["high"], tiers["medium"]) == (11, 2, 4, 6)
    dist = [(r["risk_level"], r["count"]) for r in P.risk_distribution(df).collect()]
    assert dist == [("Critical", 2), ("High", 2), ("Medium", 3), ("Low", 2)]
    empty = P.risk_tier_counts(df.limit(0)).first()
    assert (empty["total"], empty["critical"], empty["high"], empty["medium"]) == (0, None, None, None)
