"""Headline figures of the daily run against values computed separately."""

from __future__ import annotations

import numpy as np
import pytest

from paywatch.operators import rules as R
from paywatch.plans import catalog as C

from .conftest import duck, sf_dir


def test_headline_figures(spark, data_dir):
    root = sf_dir(data_dir, "sf0.001")
    count = lambda sql: duck(root).sql(f"SELECT count(*) FROM ({sql}) t").fetchall()[0][0]
    payments, alerts = count("SELECT * FROM payments"), count("SELECT * FROM rule_alerts") + count(R.RUN_RULES_SQL)
    raw = np.array([r.raw_score for r in sorted(C.forest_raw_scores(spark, root).collect(), key=lambda r: r.tx_id)])
    # Every tenth payment trains the model, and half a percent of those are anomalies.
    worst = raw[raw < np.quantile(raw[9::10], 0.005)]
    anomalies = int(((worst.max() - worst) / (worst.max() - worst.min()) >= 0.5).sum())
    assert anomalies > 0

    figures = C.run_monitoring(spark, root).first()
    assert (figures.total_transactions, figures.rule_alerts, figures.ml_alerts) == (payments, alerts, anomalies)
    assert figures.alert_rate == pytest.approx(100 * (alerts + anomalies) / payments, abs=1e-4)
