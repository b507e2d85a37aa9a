"""Types of columns that nobody declared, from whole files of made-up values."""

from __future__ import annotations

import pytest

from paywatch.sources import undeclared as U
from paywatch.sources.csv import write_csv
from paywatch.sources.tables import open_table

VALUES = {
    "bigint": ["0", "-5", "9223372036854775807"],
    "double": ["1.5", "-0.25", "1.0E7", "3e-9", "NaN", "-Infinity", "7", "9007199254740992", "-0"],
    "date": ["2026-03-09", "2024-02-29"],
    "timestamp": ["2026-03-09T07:02:31.359616Z", "2026-03-09 07:02:31", "2026-03-09T07:02:31+02:00"],
    "string": [
        "9223372036854775808", "007", " 7", "+7", "1.", "12x", "2026-02-30", "2026-3-9", "2026-03-09T25:00:00Z",
        "2026-03-09T07:02:31.1234567Z", "true",
    ],
}


def test_each_value_has_its_type(spark):
    for kind, values in VALUES.items():
        for value in values:
            _, found = U.column_types(spark.createDataFrame([(value,)], "c string"))
            expected = "bigint" if value in ("7", "9007199254740992") else kind
            assert found["c"] == (expected, 1), value


def test_one_odd_value_in_the_last_line_counts(spark, tmp_path):
    files = tmp_path / "in"
    files.mkdir()
    (files / "a b.csv").write_text('id,amount,day,note,none\n1,2.5,2026-01-01,"a, ""b""\nc",\n2,,,"",\n')
    (files / "b.csv").write_text("amount,id,more\n7,3,x\n")
    table, report = U.load_undeclared(spark, str(files), str(tmp_path / "t"))
    assert report["rows"] == 3
    assert report["columns"] == {"id": ("bigint", 3), "amount": ("double", 2), "day": ("date", 1), "note": ("string", 1), "none": ("string", 0), "more": ("string", 1)}
    assert {(r.id, r.amount, r.note, r.more) for r in table.collect()} == {(1, 2.5, 'a, "b"\nc', None), (2, None, None, None), (3, 7.0, None, "x")}
    with (files / "b.csv").open("a") as f:
        f.write("12 EUR,4,\n")
    _, report = U.load_undeclared(spark, str(files), str(tmp_path / "t"))
    assert report["columns"]["amount"] == ("string", 3) and report["columns"]["id"] == ("bigint", 4)
    with pytest.raises(Exception):
        U.load_undeclared(spark, str(tmp_path / "nowhere"), str(tmp_path / "t"))
    (files / "c.csv").write_text("id,ID\n1,2\n")
    with pytest.raises(ValueError, match="differ"):
        U.load_undeclared(spark, str(files), str(tmp_path / "t"))
    assert open_table(spark, str(tmp_path / "t")).count() == 4


def test_only_files_with_line_breaks_in_fields_are_read_whole(spark, tmp_path):
    plain = [(str(k), f'a "{k}", b' if k % 3 else '"', "x") for k in range(500)]
    broken = [("500", "one\ntwo", "x"), ("501", 'even "quotes"\n"here"', "x"), ("502", " ", " ")]
    for name, rows in (("plain", plain), ("broken", broken)):
        write_csv(spark.createDataFrame(rows, "k string, a string, b string").coalesce(1), str(tmp_path / name))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        parts = {name: U.read_as_text(spark, str(tmp_path / name)) for name in ("plain", "broken")}
        assert parts["plain"].rdd.getNumPartitions() > 1
        assert sorted(map(tuple, parts["plain"].collect())) == sorted(plain)
        assert sorted(map(tuple, parts["broken"].collect())) == sorted(broken)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
