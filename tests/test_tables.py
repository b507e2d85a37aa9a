"""Tables kept in versions: failures before the switch, updates by key, and verdicts that come in any order."""

from __future__ import annotations

import datetime as dt
import itertools
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from paywatch import schemas as S
from paywatch.plans import jobs as J
from paywatch.sources import tables as Tb


def data_files(path):
    return {os.path.join(d, f) for d, _, files in os.walk(path) for f in files if f.startswith("part-") and "_files" not in d}


def test_a_failure_before_the_switch_leaves_the_table(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "t.parquet")
    old = Tb.replace_table(spark.range(10), path)
    for step in ("_described", "_publish"):
        with monkeypatch.context() as m:
            m.setattr(Tb, step, lambda *a: (_ for _ in ()).throw(OSError("lost")))
            with pytest.raises(OSError):
                Tb.replace_table(spark.range(99), path)
        assert Tb.open_table(spark, path).count() == 10
    new = Tb.replace_table(spark.range(7), path)
    # A reader that opened the earlier version still has its files.
    assert (old.count(), new.count()) == (10, 7)
    assert Tb.replace_table(spark.range(0), path).schema == new.schema
    assert Tb.open_table(spark, path).count() == 0


def test_of_two_writers_one_fails(spark, tmp_path):
    path = str(tmp_path / "t.parquet")
    Tb.replace_table(spark.range(3), path)
    before = Tb.current_version(spark, path)
    Tb.replace_table(spark.range(4), path)
    with pytest.raises(Exception, match="exist"):
        Tb._publish(spark, path, before, Tb._file_list(spark, path, before), before.schema, None)
    assert Tb.open_table(spark, path).count() == 4


def upsert(old, new):
    return old.join(new.select("id"), "id", "left_anti").unionByName(new, allowMissingColumns=True)


@pytest.mark.parametrize("plain", [True, False])
def test_a_small_delivery_leaves_most_files_as_they_were(spark, tmp_path, plain):
    path = str(tmp_path / "t.parquet")
    start = spark.range(0, 2000, 2, 20).withColumn("v", F.lit("old"))
    if plain:
        start.write.parquet(path)
    else:
        Tb.replace_table(start, path)
    before = data_files(path)
    # 501 lies within a file's range, but no file holds it.
    delivery = spark.createDataFrame([(4, "new", 1), (7_000, "new", 2), (501, "new", 3), (None, "new", 4)], "id bigint, v string, more int")
    table, report = Tb.update_table(path, delivery, upsert, "id")
    assert report == {"rows_added": 3, "files_rewritten": 1, "files_kept": 19}
    expected = {i: ("old", None) for i in range(0, 2000, 2)} | {4: ("new", 1), 7_000: ("new", 2), 501: ("new", 3), None: ("new", 4)}
    assert {r.id: (r.v, r.more) for r in table.collect()} == expected
    kept = {r.file.rsplit("/")[-1] for r in Tb._file_list(spark, path, Tb.current_version(spark, path)).collect()}
    assert len(kept & {os.path.basename(f) for f in before}) == 19
    _, report = Tb.update_table(path, delivery.limit(0), upsert, "id")
    assert report["files_rewritten"] == 0 and report["rows_added"] == 0


def payment(tx_id, received=None, label=None):
    return (tx_id, 1, "TRANSFER", 5.0, "C1", None, None, "C2", None, None, label, None, received)


def test_verdicts_and_payments_come_in_any_order(spark, tmp_path):
    day = lambda d: dt.datetime(2026, 4, d)
    schema = "outcome_id bigint, tx_id bigint, isFraud int, decided_at timestamp"
    feed = spark.createDataFrame([payment(i, day(1)) for i in (10, 11)], StructType([*S.TRANSACTIONS.fields, StructField("received_at", TimestampType())]))
    again = spark.createDataFrame([payment(10, day(2))], feed.schema)
    waves = [
        spark.createDataFrame([(1, 10, 1, day(3)), (4, 1, 1, day(5)), (2, 99, 1, day(3))], schema),
        spark.createDataFrame([(3, 10, 0, day(3)), (5, 1, 0, day(4))], schema),
    ]
    results = []
    for k, order in enumerate(itertools.permutations([feed, again, *waves], 4)):
        if k % 8:
            continue
        table, verdicts = str(tmp_path / f"{k}" / "tx"), str(tmp_path / f"{k}" / "verdicts")
        spark.createDataFrame([payment(i, label=0)[:12] for i in (1, 2)], S.TRANSACTIONS).write.parquet(table)
        for part in order:
            if part.columns[0] == "outcome_id":
                J.record_verdicts(part, table, verdicts)
            else:
                J.merge_into_transactions(part, table, verdicts)
        results.append({r.tx_id: (r.isFraud, r.decided_at) for r in Tb.open_table(spark, table).collect()})
    assert all(r == {1: (1, day(5)), 2: (0, None), 10: (0, day(3)), 11: (None, None)} for r in results)
    _, report = J.record_verdicts(waves[0], table, verdicts)
    assert report == {"labels_set": 0, "labels_changed": 0, "waiting": 1}
