"""Physical plans: Python only in the model, filters and columns pushed to the scans."""

from __future__ import annotations

import pytest

from paywatch.plans import catalog as C

from .conftest import sf_dir

PYTHON_OPERATORS = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")

JVM_ONLY = [
    C.structuring_hits,
    C.velocity_hits,
    C.round_amount_hits,
    C.beneficiary_rotation_hits,
    C.structuring_alerts,
    C.rule_hit_counts,
    C.transaction_multi_rule_hits,
    C.customer_summary,
    C.customer_profile,
    C.type_distribution,
    C.customer_type_distribution,
    C.alerts_by_rule,
    C.search_alerts,
    C.ml_alert_details,
    C.risk_distribution,
    C.monitoring_kpis,
    C.alert_statistics,
    C.customer_cases,
    C.customer_alert_overlap,
    C.model_features,
    C.recent_batch,
    C.rule_detection_quality,
    C.model_detection_quality,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", JVM_ONLY, ids=[q.__name__ for q in JVM_ONLY])
def test_no_python_outside_the_model(spark, data_dir, query):
    plan = plan_text(query(spark, sf_dir(data_dir, "sf0.01")))
    assert not any(op in plan for op in PYTHON_OPERATORS)


def test_rules_use_no_per_sender_window(spark, data_dir):
    root = sf_dir(data_dir, "sf0.01")
    for query in (C.structuring_hits, C.velocity_hits, C.beneficiary_rotation_hits, C.transaction_multi_rule_hits):
        assert "Window" not in plan_text(query(spark, root))


def test_scans_are_pruned_and_filtered(spark, data_dir):
    plan = plan_text(C.structuring_hits(spark, sf_dir(data_dir, "sf0.01")))
    assert "PushedFilters: [IsNotNull(amount), In(type, [CASH_OUT,TRANSFER])" in plan
    assert "ReadSchema: struct<step:int,type:string,amount:double,nameOrig:string>" in plan
    recent = plan_text(C.recent_batch(spark, sf_dir(data_dir, "sf0.01")))
    assert "GreaterThan(step,720), LessThanOrEqual(step,744)" in recent
