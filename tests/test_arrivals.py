"""Arrived payments, fraud tracing, drift and tuning against SQL and plain Python."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paywatch import schemas as S
from paywatch.operators import drift
from paywatch.operators import rules as R
from paywatch.operators.tracing import trace_fraud_money
from paywatch.plans import catalog as C
from paywatch.plans import jobs as J
from paywatch.sources.csv import write_csv
from paywatch.sources.tables import open_table

from .conftest import duck, duck_rows, rows_of, sf_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "query, sql",
    [
        (C.model_drift, drift.MODEL_DRIFT_SQL),
    ],
)
def test_query_matches_sql(spark, data_dir, folder, query, sql):
    root = sf_dir(data_dir, folder)
    assert rows_of(query(spark, root)) == duck_rows(duck(root), sql)


def _payment(tx_id, step=1, kind="TRANSFER", amount=10.0, sender="C1", recipient="C2", fraud=0):
    return (tx_id, step, kind, amount, sender, 0.0, 0.0, recipient, 0.0, 0.0, fraud, 0)


def test_a_file_lacking_a_column_leaves_the_table_alone(spark, tmp_path):
    table = str(tmp_path / "transactions.parquet")
    spark.createDataFrame([_payment(1)], S.TRANSACTIONS).write.parquet(table)
    # Made-up arrivals: one file has a further column and another order, the second lacks the recipient.
    arrived = spark.createDataFrame([_payment(2)], S.TRANSACTIONS).drop("isFraud", "isFlaggedFraud")
    arrived = arrived.withColumn("received_at", F.lit("2026-04-01T01:02:03.000004Z"))
    write_csv(arrived.select(F.lit("app").alias("channel"), *reversed(arrived.columns)), str(tmp_path / "good"))
    updated, report = J.update_transactions(spark, str(tmp_path / "good"), table)
    assert report == {"rows_read": 1, "rows_added": 1}
    got = updated.filter("tx_id = 2").first()
    assert (got["nameDest"], got["isFraud"], got["channel"], got["received_at"].microsecond) == ("C2", None, "app", 4)
    write_csv(arrived.drop("nameDest"), str(tmp_path / "bad"))
    with pytest.raises(ValueError, match="nameDest"):
        J.update_transactions(spark, str(tmp_path / "bad"), table)
    assert open_table(spark, table).count() == 2


def test_screening_an_empty_feed_gives_nothing(spark, data_dir, tmp_path):
    root = sf_dir(data_dir, "odd")
    feed = spark.createDataFrame([], S.INCOMING)
    appended, report = J.screen_arrivals(C.payments(spark, root), feed, str(tmp_path / "alerts.parquet"), "2026-04-02")
    assert appended.count() == 0 and report["first_id"] == 1


def _reached(rows):
    """Accounts reached by fraud, by walking every (account, step) state breadth first."""
    links = [r for r in rows if r[2] in ("TRANSFER", "CASH_OUT") and r[7]]
    level, seen, hops = {(r[7], r[1]) for r in links if r[10] == 1}, set(), 1
    found = {}
    while level:
        for account, step in level:
            first, best = found.get(account, (step, hops))
            found[account] = (min(first, step), min(best, hops))
        seen |= level
        level = {(r[7], r[1]) for r in links for a, s in level if r[4] == a and r[1] >= s} - seen
        hops += 1
    out = set()
    for account, (first, best) in found.items():
        sent = [r[3] for r in links if r[4] == account and r[1] >= first]
        out.add((account, best, first, len(sent), round(sum(a for a in sent if a is not None), 2)))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_fraud_trace_matches_a_plain_walk(spark, seed):
    # Random payments made up for the test, with missing amounts and recipients, loops and equal steps.
    rng = random.Random(seed)
    rows = [
        _payment(i, rng.randint(1, 8), rng.choice(["TRANSFER", "CASH_OUT", "PAYMENT"]), rng.choice([None, 0.1, 0.2, 7.35]),
                 f"C{rng.randint(1, 25)}", rng.choice([None, "", *[f"C{n}" for n in range(1, 26)]]), int(i % 29 == 0))
        for i in range(1, 121)
    ]
    got = {tuple(r) for r in trace_fraud_money(spark.createDataFrame(rows, S.TRANSACTIONS)).collect()}
    assert got == _reached(rows)


def test_fraud_trace_without_fraud_is_empty(spark):
    assert trace_fraud_money(spark.createDataFrame([_payment(1)], S.TRANSACTIONS)).count() == 0


def test_setting_comparison_agrees_with_the_flags_per_payment(spark, data_dir):
    tx = C.payments(spark, sf_dir(data_dir, "sf0.01"))
    got = {(r["rule_name"], r["setting"]): r for r in R.compare_settings(tx).collect()}
    assert len(got) == 12
    flags = ("structuring", "velocity", "round_amount", "beneficiary_rotation")
    for name, settings in R.TUNING_SETTINGS.items():
        labelled = R.transaction_rule_hits(tx, settings).join(tx.select("tx_id", "isFraud"), "tx_id")
        want = labelled.agg(
            *[F.count_if(f).alias(f) for f in flags],
            *[F.count_if(F.col(f) & (F.col("isFraud") == 1)).alias(f"fraud_{f}") for f in flags],
        ).first()
        counts = {r["rule_name"]: r["hits"] for r in R.rule_hit_counts(tx, settings=settings).collect()}
        for rule, flag in zip(S.RULE_ORDER, flags):
            row = got[rule, name]
            assert (row["hits"], row["flagged_payments"], row["fraud_payments"]) == (
                counts[rule], want[flag], want[f"fraud_{flag}"])
    for rule in S.RULE_ORDER:
        for c in ("hits", "flagged_payments", "fraud_payments"):
            assert got[rule, "strict"][c] <= got[rule, "default"][c] <= got[rule, "loose"][c]


def test_chosen_rules_and_thresholds_reach_the_alert_job(spark, tmp_path):
    tx = spark.createDataFrame([_payment(i, amount=50000.0 * i) for i in (1, 2, 3)], S.TRANSACTIONS)
    settings = R.RuleSettings(rules=(S.ROUND_AMOUNT,), round_unit=50000, round_min_amount=50000)
    appended, report = J.append_rule_alerts(tx, str(tmp_path / "alerts.parquet"), "2026-04-02", settings=settings)
    assert appended.count() == 3 and report["alerts"][S.ROUND_AMOUNT] == 3
    with pytest.raises(ValueError):
        R.RuleSettings(rules=("No_Such_Rule",))


def test_model_comparison_and_backfill(spark, data_dir):
    root = sf_dir(data_dir, "sf0.01")
    written = C.train_and_score(spark, root).count()
    rows = C.tune_model(spark, root).orderBy("contamination").collect()
    assert [r["contamination"] for r in rows] == [0.002, 0.005, 0.01] and rows[1]["flagged"] == written
    for c in ("threshold", "flagged", "fraud_flagged"):
        assert rows[0][c] <= rows[1][c] <= rows[2][c]
    table = Counter(tuple(r) for r in C.backfill_model_alerts(spark, root).collect())
    existing = Counter(tuple(r) for r in C.ml_alerts_table(spark, root).collect())
    assert not existing - table
    added = table - existing
    scored = C.Sc.score_batch(C.payments(spark, root), C.trained_model(spark, root), "2026-04-02", extra=("step",))
    want = Counter((r["client_id"], r["anomaly_score"], f"2026-03-{(r['step'] - 1) // 24 + 1:02d}") for r in scored.collect())
    assert Counter({(c, s, d): n for (c, s, _, _, d), n in added.items()}) == want


def test_drift_without_new_rows_has_no_index(spark, data_dir):
    train = C.training_sample(spark, sf_dir(data_dir, "odd"))
    rows = drift.model_drift(train, train.limit(0)).collect()
    assert all(r["psi"] is None and r["new_mean"] is None for r in rows)
    same = drift.model_drift(train, train).collect()
    assert all(math.isclose(r["psi"], 0.0, abs_tol=1e-12) for r in same)
