"""Rule thresholds, nulls, ties and alert texts on hand-built payments."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from paywatch import schemas as S
from paywatch.operators import rules as R

# Payments made up for the test: (tx_id, step, type, amount, sender, recipient); balances are null.
ROWS = [
    (1, 1, "TRANSFER", 2500.00, "SA", "X1"),
    (2, 1, "CASH_OUT", 2500.50, "SA", "X2"),
    (3, 1, "TRANSFER", 2500.00, "SB", "X1"),
    (4, 1, "TRANSFER", 2500.00, "SB", "X1"),
    (5, 1, "TRANSFER", 1000.00, "SC", "X1"),
    (6, 1, "TRANSFER", 50000.00, "SC", "X1"),
    (7, 1, "TRANSFER", 9000.00, "SC", "X1"),
    (8, 1, "CASH_OUT", 9000.00, "SD", "X1"),
    (9, 2, "CASH_OUT", 9000.00, "SD", "X1"),
    (10, 2, "PAYMENT", 9000.00, "SD", "X1"),
    (11, 1, "TRANSFER", 150000.00, "VA", "X1"),
    (12, 1, "CASH_OUT", 160000.10, "VA", "X1"),
    (13, 3, "TRANSFER", 170000.25, "VA", "X1"),
    (14, 5, "TRANSFER", 100000.00, "VA", "X1"),
    (15, 6, "TRANSFER", 180000.00, "VA", "X1"),
    (16, 1, "CASH_OUT", 10000000.00, "RA", "X1"),
    (17, 1, "PAYMENT", 200000.00, "RB", "X1"),
    (18, 1, "TRANSFER", 0.00, "RC", "X1"),
    (19, 1, "TRANSFER", 200000.01, "RD", "X1"),
    (20, 1, "PAYMENT", 10.00, "BA", "X1"),
    (21, 2, "PAYMENT", 10.00, "BA", "X2"),
    (22, 3, "PAYMENT", 10.00, "BA", "X3"),
    (23, 4, "PAYMENT", 10.00, "BA", "X4"),
    (24, 5, "TRANSFER", 10.00, "BA", "X5"),
    (25, 6, "PAYMENT", 10.00, "BA", "X1"),
    (26, 7, "PAYMENT", 10.00, "BA", None),
    (27, 1, "PAYMENT", 10.00, "BB", "X1"),
    (28, 2, "PAYMENT", 10.00, "BB", "X2"),
    (29, 3, "PAYMENT", 10.00, "BB", "X3"),
    (30, 4, "PAYMENT", 10.00, "BB", "X4"),
    (31, 5, "PAYMENT", 10.00, "BB", ""),
    (32, 6, "CASH_OUT", 10.00, "BB", "X5"),
    (33, 1, "OTHER", 5.00, "UA", "X1"),
    (34, 1, "DEBIT", None, "UB", "X1"),
]


def boundary_payments(spark):
    full = [(t, s, ty, a, o, None, None, d, None, None, 0, 0) for t, s, ty, a, o, d in ROWS]
    return spark.createDataFrame(full, S.TRANSACTIONS)


def test_six_alerts_into_an_empty_table(spark):
    tx = boundary_payments(spark)
    got = [tuple(r) for r in R.rule_alerts(tx, "2026-04-02").orderBy("alert_id").collect()]
    day = dt.date(2026, 4, 2)
    assert got == [
        (1, "SA", "Structuring_Detection", day, Decimal("5000.50"),
         "Potential structuring: 2 transactions totaling $5000.5 (avg: $2500.25)"),
        (2, "VA", "Velocity_Abuse", day, Decimal("160000.10"),
         "Suspicious velocity: Transaction of $160000.1 within 0 steps"),
        (3, "VA", "Velocity_Abuse", day, Decimal("170000.25"),
         "Suspicious velocity: Transaction of $170000.25 within 2 steps"),
        (4, "RA", "Round_Amount_Pattern", day, Decimal("10000000.00"),
         "Suspicious exact round amount: $10000000.0"),
        (5, "VA", "Round_Amount_Pattern", day, Decimal("100000.00"),
         "Suspicious exact round amount: $100000.0"),
        (6, "BA", "Beneficiary_Rotation", day, Decimal("60.00"),
         "Multiple recipients: 5 different beneficiaries in 6 transactions"),
    ]


def test_velocity_matches_a_per_sender_window(spark):
    """The join formulation equals the plain lag over each sender's rows, duplicates and ties included."""
    rows = [(i, step, "TRANSFER", 150000.0 + i, sender, None, None, "X", None, None, 0, 0)
            for i, (step, sender) in enumerate(
                [(1, "A"), (1, "A"), (2, "A"), (5, "A"), (7, "A"), (7, "A"), (10, "A"), (3, "B"), (6, "B"),
                 (8, "B"), (8, "C"), (9, "C"), (11, "C"), (12, "C"), (14, "C"), (1, "D")], start=100)]
    tx = spark.createDataFrame(rows, S.TRANSACTIONS)
    mine = sorted(tuple(r) for r in R.velocity_hits(tx).collect())
    tx.createOrReplaceTempView("vel_input")
    window = spark.sql(
        "SELECT nameOrig, step, tx_id, amount, prev_step, step - prev_step AS d FROM ("
        " SELECT *, lag(step) OVER (PARTITION BY nameOrig ORDER BY step, tx_id) AS prev_step FROM vel_input"
        " WHERE type IN ('CASH_OUT', 'TRANSFER') AND amount > 100000) WHERE step - prev_step <= 2"
    )
    assert mine == sorted(tuple(r) for r in window.collect())


def test_rule_hit_counts_with_no_hits(spark):
    tx = boundary_payments(spark).limit(0)
    counts = {r["rule_name"]: (r["hits"], r["alerts"]) for r in R.rule_hit_counts(tx).collect()}
    assert counts == {name: (0, 0) for name in S.RULE_ORDER}


def test_velocity_gap_parameter(spark):
    tx = boundary_payments(spark)
    same_step_only = sorted(r["tx_id"] for r in R.velocity_hits(tx, max_gap=0).collect())
    assert same_step_only == [12]
    wider = sorted(r["tx_id"] for r in R.velocity_hits(tx, max_gap=3).collect())
    assert wider == [12, 13, 15]
