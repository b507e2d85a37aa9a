"""End-to-end jobs over the sf0.01 tables: training, batch and stream scoring, searches."""

from __future__ import annotations

import numpy as np
import pytest

from paywatch import schemas as S
from paywatch.operators import reports as P
from paywatch.plans import catalog as C
from paywatch.plans import jobs as J
from paywatch.plans import training as T
from paywatch.plans.training import ModelSettings

from .conftest import sf_dir


@pytest.fixture(scope="module")
def root(data_dir):
    return sf_dir(data_dir, "sf0.01")


def test_search_filters_by_exact_type(spark, root):
    alerts = C._scored(spark, root)
    velocity = P.search_alerts(alerts, "Velocity_Abuse", 0, 1000).collect()
    assert velocity and all(r["alert_type"] == "Velocity_Abuse" for r in velocity)
    # A made-up injection attempt: it must match nothing.
    assert P.search_alerts(alerts, "x' OR '1'='1", 0, 1000).count() == 0
    assert P.customer_alert_history(C.rule_alerts_table(spark, root), ["x' OR '1'='1"]).count() == 0


def test_monitoring_run_fails_on_a_failing_step(spark, tmp_path):
    # A made-up payments table too small to train a forest on: the model step must fail the run.
    rows = [(i, 1, "TRANSFER", 10.0 + i, f"C{i}", 0.0, 0.0, "X", 0.0, 0.0, 0, 0) for i in range(1, 6)]
    tx = spark.createDataFrame(rows, S.TRANSACTIONS)
    with pytest.raises(Exception):
        J.run_monitoring(tx, str(tmp_path / "warehouse"), "2026-04-02", ModelSettings())


def test_training_bound_does_not_change_the_scores(spark, tmp_path):
    # Payments made up for the test: a few hundred rows with a handful of outliers.
    rng = np.random.default_rng(4)
    rows = []
    for i in range(1, 801):
        amount = float(round(rng.lognormal(8, 1), 2)) if i % 97 else 5_000_000.0 + i
        rows.append((i, i % 24 + 1, ["PAYMENT", "TRANSFER", "CASH_OUT"][i % 3], amount, f"C{i % 40}",
                     float(round(rng.uniform(0, 1e5), 2)), 0.0, f"M{i % 7}", 0.0, 0.0, 0, 0))
    tx = spark.createDataFrame(rows, S.TRANSACTIONS)
    small = ModelSettings(trees=10, max_group_rows=50)
    default = ModelSettings(trees=10)
    a = T.train_and_score(tx, str(tmp_path / "a" / "model"), str(tmp_path / "a" / "scores.parquet"), default)
    b = T.train_and_score(tx, str(tmp_path / "b" / "model"), str(tmp_path / "b" / "scores.parquet"), small)
    assert a.model.score_offset == b.model.score_offset
    assert sorted(tuple(r) for r in a.ml_scores.collect()) == sorted(tuple(r) for r in b.ml_scores.collect())
