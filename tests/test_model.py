"""Scaler, isolation forest, thresholds and normalised scores."""

from __future__ import annotations

import math
import pickle
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from paywatch.operators import anomalies as A
from paywatch.operators import features as Fe
from paywatch.operators.numbering import number_rows


def test_scaler_population_deviation_and_constant_feature(spark):
    df = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (3.0, 7.0)], "a double, b double")
    scaler = Fe.fit_scaler(df, ("a", "b"))
    assert scaler.means == (2.0, 7.0)
    assert scaler.scales[0] == pytest.approx(0.816497, abs=1e-6)
    assert scaler.scales[1] == 1.0
    scaled = [tuple(r) for r in Fe.apply_scaler(df, scaler).orderBy("a").collect()]
    assert [round(a, 6) for a, _ in scaled] == [-1.224745, 0.0, 1.224745]
    assert all(b == 0.0 for _, b in scaled)


def test_threshold_and_flags(spark):
    df = spark.createDataFrame([(i * 10, s) for i, s in enumerate([-0.8, -0.6, -0.5, -0.4, -0.3], 1)],
                               "row_id bigint, raw_score double")
    offset = A.training_offset(df, contamination=0.25)
    assert offset == pytest.approx(-0.6)
    flagged = A.flag_anomalies(df, offset).filter(F.col("is_anomaly") == -1).collect()
    assert [r["raw_score"] for r in flagged] == [-0.8]


def test_quantile_by_rank_search_matches_numpy(spark, monkeypatch):
    rng = np.random.default_rng(2)
    values = np.round(rng.normal(size=5000), 3)
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    monkeypatch.setattr(A, "EXACT_PERCENTILE_ROWS", 10)
    monkeypatch.setattr(A, "RANK_SEARCH_ACCURACY", 50)
    monkeypatch.setattr(A, "RANK_SEARCH_BAND_ROWS", 40)
    for q in (0.005, 0.5, 0.99):
        assert A.exact_quantile(df, "v", q) == pytest.approx(float(np.quantile(values, q)), abs=1e-12)
    keys = spark.createDataFrame([(int(k),) for k in np.random.default_rng(5).integers(-(2**62), 2**62, 3000)], "k bigint")
    ordered = sorted(r["k"] for r in keys.collect())
    assert A.values_at_ranks(keys, "k", (0, 1499, 2999)) == [ordered[0], ordered[1499], ordered[2999]]


def test_normalised_scores(spark):
    rows = [(i, 1, "C", i, d, -1 if d < 0 else 1) for i, d in enumerate([-0.25, -0.15, -0.05, 0.0, 0.1])]
    df = spark.createDataFrame(rows, "row_id bigint, step int, nameOrig string, tx_id bigint, decision double, is_anomaly int")
    got = sorted((r["tx_id"], round(r["anomaly_score"], 9)) for r in A.normalize_scores(df).collect())
    assert got == [(0, 1.0), (1, 0.5), (2, 0.0)]
    single = A.normalize_scores(df.filter("tx_id = 1")).collect()
    assert [r["anomaly_score"] for r in single] == [0.5]
    assert A.normalize_scores(df.filter("is_anomaly = 1")).count() == 0


def test_numbering_is_dense_and_partition_independent(spark):
    df = spark.createDataFrame([(int(i),) for i in np.random.default_rng(4).permutation(5000) * 3], "tx_id bigint")
    a = {r["tx_id"]: r["row_id"] for r in number_rows(df, ["tx_id"], partitions=5).collect()}
    b = {r["tx_id"]: r["row_id"] for r in number_rows(df.repartition(11), ["tx_id"], partitions=3).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, 5001))
    assert all(a[k] == sorted(a).index(k) + 1 for k in list(a)[:50])


def test_scaler_does_not_depend_on_partitioning(spark, data_dir):
    train = Fe.model_features(spark.read.parquet(f"{data_dir}/sf0.01/payments.parquet"))
    assert Fe.fit_scaler(train.repartition(3)) == Fe.fit_scaler(train.repartition(13, "tx_id"))
