"""Sources and sinks: CSV ingest and export, table appends and replacements, the alert store."""

from __future__ import annotations

import pytest

from paywatch import schemas as S
from paywatch.plans import jobs as J
from paywatch.sources import csv as Csv
from paywatch.sources.tables import open_table

from .test_rule_boundaries import ROWS, boundary_payments


def test_export_round_trip_keeps_commas_quotes_breaks_and_nulls(spark, tmp_path):
    rows = [(1, 'a, "b"', "line\nbreak"), (2, "", None), (3, None, "plain")]
    df = spark.createDataFrame(rows, "id bigint, s string, t string")
    path = Csv.export_csv(df, str(tmp_path), "rule_alerts", "2026-04-02")
    assert path.endswith("rule_alerts_20260402")
    back = sorted(tuple(r) for r in Csv.read_csv(spark, path, df.schema).collect())
    assert back == sorted(rows, key=lambda r: r[0])


def test_ingest_binds_by_header_and_numbers_unkeyed_lines(spark, tmp_path):
    tx = boundary_payments(spark)
    columns = [c for c in reversed(tx.columns) if c != "tx_id"]
    Csv.write_csv(tx.orderBy("tx_id").coalesce(1).select(*columns), str(tmp_path / "landed"))
    loaded = Csv.read_payment_files(spark, str(tmp_path / "landed"))
    got = {r["tx_id"]: r for r in loaded.collect()}
    assert sorted(got) == list(range(1, 35))
    assert got[31]["nameDest"] == "" and got[26]["nameDest"] is None and got[34]["amount"] is None
    assert got[16]["amount"] == 10000000.0 and got[2]["type"] == "CASH_OUT"


def test_ingest_keeps_keys_and_replaces_the_table(spark, tmp_path):
    tx = boundary_payments(spark)
    Csv.write_csv(tx, str(tmp_path / "landed"))
    table = str(tmp_path / "transactions.parquet")
    first, report = J.ingest_payments(spark, str(tmp_path / "landed"), table)
    assert report["rows"] == 34 and [r["tx_id"] for r in report["first_rows"]] == [1, 2, 3]
    again, _ = J.ingest_payments(spark, str(tmp_path / "landed"), table)
    assert again.count() == 34
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in tx.collect())


def test_bad_input_fails_and_leaves_the_table(spark, tmp_path):
    tx = boundary_payments(spark)
    Csv.write_csv(tx, str(tmp_path / "good"))
    table = str(tmp_path / "transactions.parquet")
    J.ingest_payments(spark, str(tmp_path / "good"), table)
    bad = tmp_path / "bad"
    bad.mkdir()
    header = ",".join(S.TRANSACTIONS.fieldNames())
    # A made-up landed line whose amount does not parse.
    (bad / "part.csv").write_text(header + "\n99,1,TRANSFER,12x,C1,0,0,C2,0,0,0,0\n")
    with pytest.raises(Exception):
        J.ingest_payments(spark, str(bad), table)
    missing = tmp_path / "missing_col"
    missing.mkdir()
    (missing / "part.csv").write_text("tx_id,step\n1,1\n")
    with pytest.raises(ValueError):
        J.ingest_payments(spark, str(missing), table)
    with pytest.raises(Exception):
        J.ingest_payments(spark, str(tmp_path / "nowhere"), table)
    assert open_table(spark, table).count() == 34


def test_append_twice_and_skip_existing(spark, tmp_path):
    tx = boundary_payments(spark)
    path = str(tmp_path / "rule_alerts.parquet")
    first, report = J.append_rule_alerts(tx, path, "2026-04-02")
    assert sorted(r["alert_id"] for r in first.collect()) == list(range(1, 7))
    assert report["alerts"]["Velocity_Abuse"] == 2
    second, _ = J.append_rule_alerts(tx, path, "2026-04-02")
    assert sorted(r["alert_id"] for r in second.collect()) == list(range(7, 13))
    skip_path = str(tmp_path / "skip.parquet")
    J.append_rule_alerts(tx, skip_path, "2026-04-02", skip_existing=True)
    none, _ = J.append_rule_alerts(tx, skip_path, "2026-04-02", skip_existing=True)
    assert none.count() == 0
    assert spark.read.parquet(skip_path).count() == 6
    later, _ = J.append_rule_alerts(tx, skip_path, "2026-04-03", skip_existing=True)
    assert sorted(r["alert_id"] for r in later.collect()) == list(range(7, 13))


def test_cap_and_uncapped(spark):
    rows = [(i, 1, "CASH_OUT", 100000.0 * (1 + i % 3), f"C{i:03d}", None, None, "X", None, None, 0, 0) for i in range(60)]
    tx = spark.createDataFrame(rows, S.TRANSACTIONS)
    from paywatch.operators import rules as R

    assert R.round_amount_alerts(R.round_amount_hits(tx), "2026-04-02").count() == 50
    assert R.round_amount_alerts(R.round_amount_hits(tx), "2026-04-02", limit=None).count() == 60
    ids = [r["alert_id"] for r in R.rule_alerts(tx, "2026-04-02", limit=None).collect()]
    assert sorted(ids) == list(range(1, 61))


def test_large_alert_sets_use_distributed_numbering(spark, monkeypatch):
    from paywatch.operators import rules as R

    tx = boundary_payments(spark)
    small = sorted(tuple(r) for r in R.rule_alerts(tx, "2026-04-02", limit=None).collect())
    monkeypatch.setattr(R, "SMALL_NUMBERING_ROWS", 2)
    large = sorted(tuple(r) for r in R.rule_alerts(tx, "2026-04-02", limit=None).collect())
    assert small == large and [r[0] for r in small] == list(range(1, 7))


def test_ml_alert_replacement(spark, tmp_path):
    existing = spark.createDataFrame(
        [("C1", -0.1, "ML_Anomaly", 85, "2026-03-01"), ("C2", None, "Analyst_Referral", 40, "2026-03-01"),
         ("C2", None, "Analyst_Referral", 40, "2026-03-01")],
        S.ML_ALERTS,
    )
    path = str(tmp_path / "ml_alerts.parquet")
    J.create_ml_alerts_table(existing, path)
    batch = spark.createDataFrame([("C9", -0.3, "ML_Anomaly", 85, "2026-04-02")], S.ML_ALERTS)
    after = sorted(tuple(r) for r in J.write_ml_alerts(batch, path).collect())
    assert after == [("C2", None, "Analyst_Referral", 40, "2026-03-01")] * 2 + [("C9", -0.3, "ML_Anomaly", 85, "2026-04-02")]
    unchanged = sorted(tuple(r) for r in J.write_ml_alerts(batch.limit(0), path).collect())
    assert unchanged == after


def test_missing_model_stops_before_writing(spark, tmp_path):
    path = str(tmp_path / "ml_alerts.parquet")
    J.create_ml_alerts_table(spark.createDataFrame([("C1", -0.1, "ML_Anomaly", 85, "2026-03-01")], S.ML_ALERTS), path)
    with pytest.raises(FileNotFoundError):
        J.run_batch_scoring(boundary_payments(spark), str(tmp_path / "no_model"), path, "2026-04-02")
    assert spark.read.parquet(path).count() == 1


def test_csv_keeps_spaces_and_lookalike_text(spark, tmp_path):
    rows = [(1, "CASH_OUT ", " PAYMENT", "C1|C2|C3"), (2, "  ", "С100", None)]
    df = spark.createDataFrame(rows, "id bigint, a string, b string, c string")
    Csv.write_csv(df, str(tmp_path / "out"))
    back = sorted(tuple(r) for r in Csv.read_csv(spark, str(tmp_path / "out"), df.schema).collect())
    assert back == rows


def test_unkeyed_lines_keep_file_order_across_splits(spark, tmp_path):
    tx = boundary_payments(spark)
    columns = [c for c in tx.columns if c != "tx_id"]
    Csv.write_csv(tx.orderBy("tx_id").coalesce(1).select(*columns), str(tmp_path / "landed"))
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        raw = spark.read.option("header", "true").csv(str(tmp_path / "landed"))
        assert raw.rdd.getNumPartitions() > 1
        loaded = Csv.read_payment_files(spark, str(tmp_path / "landed"))
        got = [(r["tx_id"], r["step"], r["type"], r["nameOrig"]) for r in loaded.orderBy("tx_id").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == [(t, s, ty, o) for t, s, ty, _, o, _ in ROWS]


def test_command_line_ingest(spark, tmp_path):
    from paywatch.__main__ import main

    Csv.write_csv(boundary_payments(spark), str(tmp_path / "landed"))
    report = main(["ingest", "--files", str(tmp_path / "landed"), "--table", str(tmp_path / "tx.parquet")])
    assert report["rows"] == 34


def test_each_landed_file_is_read_by_its_own_header(spark, tmp_path):
    names = [f.name for f in S.TRANSACTIONS.fields]
    row = dict.fromkeys(names, "1") | {"type": "PAYMENT", "nameOrig": "C1", "nameDest": "M1", "oldbalanceOrg": "5", "newbalanceOrig": "9"}
    for number, order in enumerate([names, names[::-1]]):
        (tmp_path / f"{number}.csv").write_text(",".join(order) + "\n" + ",".join(row[c] for c in order) + "\n")
    rows = Csv.read_payment_files(spark, str(tmp_path)).collect()
    assert [(r.oldbalanceOrg, r.newbalanceOrig) for r in rows] == [(5.0, 9.0)] * 2
    (tmp_path / "2.csv").write_text(",".join(names).replace("newbalanceOrig", "surcharge") + "\n")
    with pytest.raises(ValueError, match="newbalanceOrig"):
        Csv.read_payment_files(spark, str(tmp_path))


def test_flat_alert_table_is_left_alone(spark, tmp_path):
    path = str(tmp_path / "alerts")
    rows = spark.createDataFrame([("C1", None, "Analyst_Referral", 60, "2026-01-01")], S.ML_ALERTS)
    rows.write.parquet(path)
    with pytest.raises(ValueError, match="not partitioned"):
        J.write_ml_alerts(rows, path)
    assert spark.read.parquet(path).count() == 1
