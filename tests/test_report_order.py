"""Presented order of the reports, which row-set comparisons do not see."""

from __future__ import annotations

import pytest

from paywatch import schemas as S
from paywatch.operators import reports as P
from paywatch.plans import catalog as C

from .conftest import sf_dir


@pytest.fixture(scope="module")
def root(data_dir):
    return sf_dir(data_dir, "odd")


def test_alerts_by_rule_largest_first(spark, root):
    rows = [(r["alert_count"], r["rule_name"]) for r in C.alerts_by_rule(spark, root).collect()]
    assert rows == sorted(rows, key=lambda r: (-r[0], r[1]))


def test_type_distribution_largest_first(spark, root):
    counts = [r["count"] for r in C.type_distribution(spark, root).collect()]
    assert counts == sorted(counts, reverse=True)


def test_recent_rule_alerts_newest_first(spark, root):
    rows = [(r["detection_date"], r["alert_id"]) for r in C.recent_rule_alerts(spark, root).collect()]
    assert len(rows) == 50
    assert rows == sorted(rows, key=lambda r: (-r[0].toordinal(), r[1]))


def test_top_ml_alerts_lowest_first_nulls_last(spark, root):
    scores = [r["anomaly_score"] for r in C.top_ml_alerts(spark, root).collect()]
    present = [s for s in scores if s is not None]
    assert scores[: len(present)] == sorted(present)
    assert all(s is None for s in scores[len(present):])


def test_alert_history_per_customer_newest_first(spark, root):
    rows = [(r["customer_id"], r["detection_date"]) for r in C.customer_alert_history(spark, root).collect()]
    assert rows == sorted(rows, key=lambda r: (r[0], -r[1].toordinal()))


def test_search_highest_risk_first(spark, root):
    rows = [(r["risk_score"], r["alert_id"]) for r in C.search_alerts(spark, root).collect()]
    assert rows == sorted(rows, key=lambda r: (-r[0], r[1]))


def test_overlap_counts_and_sources(spark):
    # Alerts and scores made up for the test.
    rule_alerts = spark.createDataFrame(
        [(1, "A", "Velocity_Abuse", None, None, "x"), (2, "A", "Velocity_Abuse", None, None, "x"),
         (3, "A", "Structuring_Detection", None, None, "y")],
        S.RULE_ALERTS,
    )
    ml_scores = spark.createDataFrame([(1, 1, "A", 0.7, 10), (2, 1, "B", 0.2, 11)], S.ML_SCORES)
    ml_alerts = spark.createDataFrame(
        [("B", -0.1, "ML_Anomaly", 85, "2026-03-01"), ("B", -0.1, "ML_Anomaly", 85, "2026-03-01"),
         ("R", None, "Analyst_Referral", 60, "2026-03-01")],
        S.ML_ALERTS,
    )
    got = {r["customer_id"]: tuple(r)[1:] for r in P.customer_alert_overlap(rule_alerts, ml_scores, ml_alerts).collect()}
    assert got == {
        "A": (3, 2, 1, 0.7, 0, 2),
        "B": (0, 0, 1, 0.2, 2, 2),
        # Only a non-model alert: the id has a row, and no source counts it.
        "R": (0, 0, 0, None, 0, 0),
    }


def test_anomaly_details_look_further_when_top_scores_have_no_payment(spark, monkeypatch):
    monkeypatch.setattr(P, "TOP_SCORES", 1)
    scores = spark.createDataFrame(
        [(i, 1, f"C{i}", 1.0 - i / 100, i) for i in range(40)], "row_id bigint, step int, customer_id string, anomaly_score double, tx_id bigint"
    )
    tx = spark.createDataFrame([(i, 1, "TRANSFER", 5.0, f"C{i}") for i in (25, 30, 35)], "tx_id bigint, step int, type string, amount double, nameOrig string")
    for exact in (False, True):
        rows = P.ml_alert_details(scores, tx, limit=2, exact=exact).collect()
        assert [r["customer_id"] for r in rows] == ["C25", "C30"]
