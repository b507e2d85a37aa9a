"""Screening new payments from stored partial results gives what judging all payments gives."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from paywatch import schemas as S
from paywatch.operators import rules as R
from paywatch.plans import catalog as C
from paywatch.plans import jobs as J
from paywatch.sources import tables as Tb

from .conftest import rows_of, sf_dir

CONTENT = ["customer_id", "rule_name", "amount", "description"]


def made_up_payments(spark, seed, ids, arrived=False):
    pick = random.Random(seed)
    amounts = [None, 900.0, 2500.5, 4999.99, 100000.0, 150000.0, 200000.0]
    rows = [
        (i, pick.randrange(1, 9), pick.choice(["TRANSFER", "CASH_OUT", "PAYMENT"]), pick.choice(amounts), pick.choice(["C1", "C2", "C3", "C4", None]),
         0.0, 0.0, pick.choice(["M1", "M2", "M3", "M4", "M5", "M6", "", None]), 0.0, 0.0, None, None)
        for i in ids
    ]
    df = spark.createDataFrame(rows, S.TRANSACTIONS)
    return df.withColumn("received_at", F.timestamp_seconds(F.lit(seed))) if arrived else df


def test_deliveries_screened_one_by_one_equal_judging_everything(spark, tmp_path):
    table, results, alerts = (str(tmp_path / n) for n in ("tx", "results", "alerts"))
    made_up_payments(spark, 1, range(40)).repartition(3).write.parquet(table)
    J.start_screening(spark, table, results)
    # The last delivery replaces some payments of the one before.
    for seed, ids in ((2, range(40, 60)), (3, range(60, 90)), (4, range(80, 95))):
        whole = Tb.open_table(spark, table)
        before = R.rule_hits(whole)
        J.merge_into_transactions(made_up_payments(spark, seed, ids, arrived=True), table)
        after = R.rule_hits(Tb.open_table(spark, table))
        keys = {S.STRUCTURING: ["customer_id", "step"], S.VELOCITY: ["tx_id"], S.ROUND_AMOUNT: ["tx_id"], S.BENEFICIARY: ["customer_id"]}
        new = {}
        for rule, hits in after.items():
            known = {tuple(r) for r in before[rule].select(keys[rule]).collect()}
            found = [r for r in hits.collect() if tuple(r[k] for k in keys[rule]) not in known]
            new[rule] = spark.createDataFrame(found, hits.schema)
        expected = R.alerts_of_hits(new, "2026-04-02", limit=None).select(CONTENT)
        appended, _ = J.screen_new_payments(spark, table, results, alerts, "2026-04-02")
        assert rows_of(appended.select(CONTENT)) == rows_of(expected)
        assert expected.count() > 0
    again, _ = J.screen_new_payments(spark, table, results, alerts, "2026-04-02")
    assert again.count() == 0
    with pytest.raises(ValueError, match="start_screening"):
        J.screen_new_payments(spark, table, results, alerts, "2026-04-02", R.RuleSettings(structuring_low=1))


def test_the_history_is_not_read(spark, tmp_path):
    table, results = str(tmp_path / "tx"), str(tmp_path / "results")
    made_up_payments(spark, 1, range(40)).write.parquet(table)
    history = [os.path.join(table, f) for f in os.listdir(table) if f.startswith("part-")]
    J.start_screening(spark, table, results)
    J.merge_into_transactions(made_up_payments(spark, 2, range(40, 60), arrived=True), table)
    for f in history:
        open(f, "w").close()
    assert J.screen_new_payments(spark, table, results, str(tmp_path / "alerts"), "2026-04-02")[0].count() > 0


def test_the_feed_gives_the_same_alerts_as_judging_it_with_the_history(spark, data_dir, tmp_path):
    root = sf_dir(data_dir, "odd")
    whole, _ = J.screen_arrivals(C.payments(spark, root), C.incoming(spark, root), str(tmp_path / "alerts"), C.AS_OF)
    assert rows_of(C.screen_arrivals(spark, root).select(CONTENT)) == rows_of(whole.select(CONTENT))
