"""Model features, row numbering, the training sample and the feature scaler.

The model sees six numeric features per payment.  Training uses a
systematic sample (every tenth numbered row) and a standard scaler fitted
on that sample: mean and population deviation per feature, a zero
deviation replaced by 1.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywatch import schemas as S
from paywatch.functions.money import cents
from paywatch.operators.numbering import number_rows


def type_code(tx_type: Column) -> Column:
    """Model encoding of a transaction type, exact text; anything else is 0."""
    expr = F.when(F.lit(False), F.lit(0.0))
    for name, code in S.TYPE_CODES:
        expr = expr.when(tx_type == F.lit(name), F.lit(float(code)))
    return expr.otherwise(F.lit(0.0))


def feature_columns(tx: DataFrame) -> list[Column]:
    """The six features in model order, nulls as 0."""
    cols = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in S.FEATURES[:-1]]
    return cols + [type_code(F.col("type")).alias("type_encoded")]


def model_features(tx: DataFrame, positive_only: bool = True) -> DataFrame:
    """One row per payment: ids and the six features.

    Training keeps only ``amount > 0``; batch scoring passes
    ``positive_only=False`` and scores every row, a null amount as 0.
    """
    rows = tx.filter(F.col("amount") > 0) if positive_only else tx
    return rows.select("tx_id", "step", "nameOrig", *feature_columns(rows))


def numbered_features(features: DataFrame) -> DataFrame:
    """Feature rows numbered 1, 2, 3 ... in ``tx_id`` order, after the amount filter."""
    numbered = number_rows(features, ["tx_id"], id_col="row_id")
    return numbered.select("tx_id", "row_id", *[c for c in features.columns if c != "tx_id"])


def training_sample(numbered: DataFrame, every: int = 10) -> DataFrame:
    """Every ``every``-th numbered row: a systematic, not random, sample."""
    return numbered.filter(F.col("row_id") % every == 0)


@dataclass(frozen=True)
class Scaler:
    """Per-feature mean and scale, in model feature order."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]
    rows: int = field(default=0, compare=False)

    def to_frame(self, spark) -> DataFrame:
        rows = [(f, i + 1, m, s) for i, (f, m, s) in enumerate(zip(self.features, self.means, self.scales))]
        return spark.createDataFrame(rows, "feature string, position int, mean double, scale double")


def fit_scaler(train: DataFrame, features: tuple[str, ...] = S.FEATURES) -> Scaler:
    """Mean and population deviation of each feature over the training rows.

    Features have at most two decimals, so their values and squares are
    summed exactly in whole cents: the same rows give the same scaler, and
    so the same forest, however they are partitioned.  One global
    aggregation, combined map-side; only eighteen numbers reach the driver.
    A zero deviation becomes 1.
    """
    aggs = []
    for f in features:
        c = cents(F.col(f)).cast("decimal(19,0)")
        aggs += [F.sum(c).alias(f"sum_{f}"), F.sum(c * c).alias(f"squares_{f}"), F.count(f).alias(f"n_{f}")]
    row = train.agg(*aggs).first()
    if row is None or row[f"n_{features[0]}"] == 0:
        raise ValueError("cannot fit the scaler on an empty training set")
    means, scales = [], []
    for f in features:
        n, total, squares = (int(row[f"{part}_{f}"]) for part in ("n", "sum", "squares"))
        means.append(total / (100 * n))
        scales.append(math.sqrt((n * squares - total * total) / (100 * n) ** 2) or 1.0)
    return Scaler(tuple(features), tuple(means), tuple(scales), int(row[f"n_{features[0]}"]))


def apply_scaler(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Replace each feature by ``(value - mean) / scale``; other columns are kept."""
    replaced = {
        f: ((F.col(f) - F.lit(m)) / F.lit(s)).alias(f) for f, m, s in zip(scaler.features, scaler.means, scaler.scales)
    }
    return df.select(*[replaced.get(c, F.col(c)) for c in df.columns])


_FEATURE_SQL = """
SELECT tx_id, step, nameOrig,
       COALESCE(amount, 0.0) AS amount, COALESCE(oldbalanceOrg, 0.0) AS oldbalanceOrg,
       COALESCE(newbalanceOrig, 0.0) AS newbalanceOrig, COALESCE(oldbalanceDest, 0.0) AS oldbalanceDest,
       COALESCE(newbalanceDest, 0.0) AS newbalanceDest,
       CAST(CASE type WHEN 'PAYMENT' THEN 1 WHEN 'TRANSFER' THEN 2 WHEN 'CASH_OUT' THEN 3
                      WHEN 'DEBIT' THEN 4 WHEN 'CASH_IN' THEN 5 ELSE 0 END AS DOUBLE) AS type_encoded
FROM payments
"""

# DuckDB SQL stating the feature steps over the ``payments`` view.
MODEL_FEATURES_SQL = _FEATURE_SQL + "WHERE amount > 0"

NUMBERED_FEATURES_SQL = f"""
SELECT tx_id, CAST(row_number() OVER (ORDER BY tx_id) AS BIGINT) AS row_id, step, nameOrig, amount,
       oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest, type_encoded
FROM ({MODEL_FEATURES_SQL}) f
"""

TRAINING_SAMPLE_SQL = f"SELECT * FROM ({NUMBERED_FEATURES_SQL}) n WHERE row_id % 10 = 0"

_STATS = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, {i + 1} AS position, AVG({f}) AS mean, "
    f"CASE WHEN stddev_pop({f}) = 0 THEN 1.0 ELSE stddev_pop({f}) END AS scale FROM t"
    for i, f in enumerate(S.FEATURES)
)
FIT_SCALER_SQL = f"WITH t AS ({TRAINING_SAMPLE_SQL}) {_STATS}"

SCALED_FEATURES_SQL = f"""
WITH s AS ({FIT_SCALER_SQL}), n AS ({NUMBERED_FEATURES_SQL})
SELECT tx_id, row_id,
""" + ",\n".join(
    f"  ({f} - (SELECT mean FROM s WHERE feature = '{f}')) / (SELECT scale FROM s WHERE feature = '{f}') AS {f}"
    for f in S.FEATURES
) + "\nFROM n"
