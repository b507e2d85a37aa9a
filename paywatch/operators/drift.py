"""Comparing new payments with the rows that the model was trained on."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywatch import schemas as S
from paywatch.operators.features import TRAINING_SAMPLE_SQL, fit_scaler
from paywatch.operators.numbering import number_rows

# A share of values in a bin counts as at least this much.
LEAST_SHARE = 0.0001


def _long(rows: DataFrame) -> DataFrame:
    """One row per row and feature, with the feature's position."""
    values = F.array(*[F.col(f).cast("double") for f in S.FEATURES])
    return rows.select("tx_id", F.posexplode(values).alias("position", "value"))


def training_cuts(train: DataFrame, n: int, bins: int = 10) -> list[list[float]]:
    """Per feature, the different values that end each of ``bins`` equal parts of its ``n`` sorted values.

    All features are numbered in one distributed sort: each takes up ``n``
    places in a row, so the places of the wanted values are known beforehand.
    """
    ranks = [-(-k * n // bins) for k in range(1, bins)]
    wanted = [p * n + rank for p in range(len(S.FEATURES)) for rank in ranks]
    numbered = number_rows(_long(train), ["position", "value", "tx_id"], id_col="place")
    found = numbered.filter(F.col("place").isin(wanted)).select("position", "value").distinct().collect()
    return [sorted(r["value"] for r in found if r["position"] == p) for p in range(len(S.FEATURES))]


def model_drift(train: DataFrame, new: DataFrame) -> DataFrame:
    """Per feature: both means and the population stability index of the new values against the training rows.

    The index compares the shares of values between the training deciles; it
    is 0 for equal shares, and above about 0.2 the model is worth retraining.
    Without new rows, their mean and the index are null.
    """
    spark = train.sparkSession
    scaler = fit_scaler(train)
    cuts = training_cuts(train, scaler.rows)

    def binned(rows: DataFrame) -> DataFrame:
        bins = [
            sum([(F.col(f) > F.lit(c)).cast("int") for c in found], F.lit(0)) for f, found in zip(S.FEATURES, cuts)
        ]
        return rows.select(F.posexplode(F.array(*bins)).alias("position", "bin")).groupBy("position", "bin").count()

    # At most ten bins for each of six features.
    old_counts = {(r["position"], r["bin"]): r["count"] for r in binned(train).collect()}
    new_counts = {(r["position"], r["bin"]): r["count"] for r in binned(new).collect()}
    n_new = sum(n for (position, _), n in new_counts.items() if position == 0)
    means = new.agg(*[F.avg(f).alias(f) for f in S.FEATURES]).first()
    rows = []
    for position, feature in enumerate(S.FEATURES):
        index = None
        if n_new:
            index = 0.0
            for b in range(len(cuts[position]) + 1):
                p = max(old_counts.get((position, b), 0) / scaler.rows, LEAST_SHARE)
                q = max(new_counts.get((position, b), 0) / n_new, LEAST_SHARE)
                index += (q - p) * math.log(q / p)
        rows.append((feature, scaler.means[position], means[feature], index))
    return spark.createDataFrame(rows, "feature string, train_mean double, new_mean double, psi double")


def _drift_sql(feature: str) -> str:
    cuts = ", ".join(f"v[CAST(ceil({k} * len(v) / 10.0) AS BIGINT)]" for k in range(1, 10))
    return f"""
SELECT '{feature}' AS feature, (SELECT AVG({feature}) FROM t) AS train_mean, (SELECT AVG({feature}) FROM f) AS new_mean,
       (SELECT SUM((q - p) * ln(q / p)) FROM (
          SELECT greatest(COUNT(*) FILTER (old) / (SELECT COUNT(*) FROM t), 0.0001) AS p,
                 greatest(COUNT(*) FILTER (NOT old) / (SELECT COUNT(*) FROM f), 0.0001) AS q
          FROM (SELECT x.old, len(list_filter(c.cuts, lambda cut: cut < x.value)) AS bin
                FROM (SELECT true AS old, {feature} AS value FROM t UNION ALL SELECT false, {feature} FROM f) x,
                     (SELECT list_distinct([{cuts}]) AS cuts FROM (SELECT list({feature} ORDER BY {feature}) AS v FROM t)) c)
          GROUP BY bin)) AS psi"""


# DuckDB SQL stating the comparison over the ``payments`` and ``payments_incoming`` views.
MODEL_DRIFT_SQL = f"""
WITH t AS ({TRAINING_SAMPLE_SQL}), f AS (
  SELECT amount, COALESCE(oldbalanceOrg, 0.0) AS oldbalanceOrg, COALESCE(newbalanceOrig, 0.0) AS newbalanceOrig,
         COALESCE(oldbalanceDest, 0.0) AS oldbalanceDest, COALESCE(newbalanceDest, 0.0) AS newbalanceDest,
         CAST(CASE type WHEN 'PAYMENT' THEN 1 WHEN 'TRANSFER' THEN 2 WHEN 'CASH_OUT' THEN 3
                        WHEN 'DEBIT' THEN 4 WHEN 'CASH_IN' THEN 5 ELSE 0 END AS DOUBLE) AS type_encoded
  FROM payments_incoming WHERE amount > 0
)
""" + " UNION ALL ".join(_drift_sql(f) for f in S.FEATURES)
