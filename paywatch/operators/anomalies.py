"""From raw model scores to anomalies: threshold, flags, normalised scores, summaries.

The threshold (``offset``) is the linearly interpolated ``contamination``
quantile of the training rows' raw scores; ``decision = raw_score -
offset`` and a row is an anomaly when its decision is below 0.  Anomalies
get a normalised score from 0 (mildest) to 1 (worst) within one run.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Up to this many values the quantile is taken with Spark's exact
# ``percentile`` aggregate, which holds the values of one group in memory.
EXACT_PERCENTILE_ROWS = 200_000


def _walk(below: int, band: list[tuple[float, int]], ranks: tuple[int, ...]) -> list[float] | None:
    """Values at 0-based ``ranks`` from a sorted (value, count) band starting at rank ``below``."""
    found = {}
    pos = below
    for value, count in band:
        for r in ranks:
            if r not in found and pos <= r < pos + count:
                found[r] = value
        pos += count
    if len(found) != len(set(ranks)):
        return None
    return [found[r] for r in ranks]


# Rank search: sketch accuracy, and the most rows whose distinct values may
# be gathered on the driver once the bracket is this narrow.
RANK_SEARCH_ACCURACY = 100_000
RANK_SEARCH_BAND_ROWS = 200_000


def values_at_ranks(df: DataFrame, col: str, ranks: tuple[int, ...], n: int | None = None) -> list[float]:
    """Values of a numeric column at 0-based ranks of its ascending order (nulls left out).

    Nothing is gathered in one task: an approximate quantile (fixed
    accuracy) brackets the ranks, exact counts place the bracket, and the
    search repeats inside the bracket until it holds at most
    ``RANK_SEARCH_BAND_ROWS`` rows; only the distinct values of that last
    bracket, with their counts, reach the driver.  Each round shrinks the
    bracket by about the sketch accuracy, so a trillion rows take two
    rounds.  Integer columns keep their exact values.
    """
    pool = df.select(F.col(col).alias("v")).filter(F.col("v").isNotNull())
    size = pool.count() if n is None else n
    if size == 0:
        raise ValueError(f"no values in {col}")
    offset = 0
    slack_factor = 2
    while True:
        if size <= RANK_SEARCH_BAND_ROWS:
            band = [
                (r["v"], r["n"])
                for r in pool.groupBy("v").agg(F.count(F.lit(1)).alias("n")).orderBy("v").collect()
            ]
            got = _walk(offset, band, ranks)
            if got is None:
                raise RuntimeError("rank search lost its target ranks")
            return got
        lo, hi = min(ranks) - offset, max(ranks) - offset
        slack = slack_factor * (size // RANK_SEARCH_ACCURACY + 1)
        qa = max(0.0, (lo - slack) / size)
        qb = min(1.0, (hi + slack) / size)
        a, b = pool.agg(F.percentile_approx("v", [qa, qb], RANK_SEARCH_ACCURACY)).first()[0]
        cond = F.lit(True)
        if qa > 0.0:
            cond = cond & (F.col("v") >= F.lit(a))
        if qb < 1.0:
            cond = cond & (F.col("v") <= F.lit(b))
        counts = pool.agg(
            F.sum(F.when(cond, 1).otherwise(0)).alias("inside"),
            F.sum(F.when(~cond & (F.col("v") < F.lit(a)), 1).otherwise(0)).alias("below"),
        ).first()
        below, inside = int(counts["below"] or 0), int(counts["inside"] or 0)
        if not (below <= lo and below + inside > hi):
            slack_factor *= 4
            continue
        if inside >= size:
            # Ties keep the bracket from shrinking: its distinct values are few.
            band = [
                (r["v"], r["n"])
                for r in pool.filter(cond).groupBy("v").agg(F.count(F.lit(1)).alias("n")).orderBy("v").collect()
            ]
            return _walk(offset, band, ranks)
        pool = pool.filter(cond)
        offset += below
        size = inside
        slack_factor = 2


def exact_quantile(df: DataFrame, col: str, q: float) -> float | None:
    """The ``q`` quantile of a column, linearly interpolated like NumPy's default.

    Position ``p = q * (n - 1)``; the result is the value at rank
    ``floor(p)`` plus the fraction of the gap to the next value.  Returns
    None for an empty column.
    """
    values = df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    n = values.count()
    if n == 0:
        return None
    if n <= EXACT_PERCENTILE_ROWS:
        return float(values.agg(F.percentile("v", F.lit(q))).first()[0])
    p = q * (n - 1)
    lo = int(math.floor(p))
    hi = min(lo + 1, n - 1)
    v_lo, v_hi = values_at_ranks(values, "v", (lo, hi), n)
    return v_lo + (p - lo) * (v_hi - v_lo)


def flag_anomalies(scored: DataFrame, offset: float) -> DataFrame:
    """Add ``decision = raw_score - offset`` and ``is_anomaly`` (-1 below 0, else 1)."""
    decision = F.col("raw_score") - F.lit(offset)
    return scored.withColumn("decision", decision).withColumn(
        "is_anomaly", F.when(F.col("decision") < 0, F.lit(-1)).otherwise(F.lit(1))
    )


def training_offset(scored: DataFrame, contamination: float = 0.005, every: int = 10) -> float:
    """Threshold from the training rows (``row_id`` a multiple of ``every``); none is an error."""
    offset = exact_quantile(scored.filter(F.col("row_id") % every == 0), "raw_score", contamination)
    if offset is None:
        raise ValueError("no training rows to set the anomaly threshold from")
    return offset


def compare_contamination(
    scored: DataFrame, tx: DataFrame, rates: Sequence[float] = (0.002, 0.005, 0.01), every: int = 10
) -> DataFrame:
    """Per contamination rate, the threshold it sets, the rows it flags and the known fraud among them.

    ``scored`` holds the raw scores of every positive payment under one model;
    ``tx`` the payments with their labels.  Labels are joined only for the
    rows that the highest rate flags.
    """
    offsets = [training_offset(scored, rate, every) for rate in rates]
    fraud = tx.filter((F.col("isFraud") == 1) & (F.col("amount") > 0)).select("tx_id", F.lit(True).alias("_fraud"))
    worst = scored.filter(F.col("raw_score") < F.lit(max(offsets))).select("tx_id", "raw_score")
    worst = worst.join(fraud, "tx_id", "left")
    flagged = [F.col("raw_score") < F.lit(offset) for offset in offsets]
    counts = worst.agg(
        *[F.count_if(f).alias(f"n{i}") for i, f in enumerate(flagged)],
        *[F.count_if(f & F.col("_fraud").isNotNull()).alias(f"f{i}") for i, f in enumerate(flagged)],
    ).first()
    n, known = scored.count(), fraud.count()
    rows = [
        (float(rate), offset, n, counts[f"n{i}"], counts[f"f{i}"], known)
        for i, (rate, offset) in enumerate(zip(rates, offsets))
    ]
    table = scored.sparkSession.createDataFrame(
        rows, "contamination double, threshold double, scored bigint, flagged bigint, fraud_flagged bigint, known bigint"
    )
    return table.select(
        "contamination",
        "threshold",
        "scored",
        "flagged",
        "fraud_flagged",
        F.try_divide(F.col("fraud_flagged").cast("double"), F.col("flagged")).alias("precision"),
        F.try_divide(F.col("fraud_flagged").cast("double"), F.col("known")).alias("recall"),
    )


def normalize_scores(flagged: DataFrame) -> DataFrame:
    """Anomalies only, as the anomaly scores table: ``(hi - decision) / (hi - lo)``.

    The worst anomaly gets 1 and the mildest 0; all get 0.5 when every
    decision is equal.  Only the two extremes reach the driver.
    """
    anomalies = flagged.filter(F.col("is_anomaly") == -1)
    hi, lo = anomalies.agg(F.max("decision"), F.min("decision")).first()
    if hi is None:
        score = F.lit(None).cast("double")
    elif hi == lo:
        score = F.lit(0.5)
    else:
        score = (F.lit(hi) - F.col("decision")) / F.lit(hi - lo)
    return anomalies.select(
        "row_id", "step", F.col("nameOrig").alias("customer_id"), score.alias("anomaly_score"), "tx_id"
    )


def scoring_summary(flagged: DataFrame, ml_scores: DataFrame) -> DataFrame:
    """Rows scored, anomalies and their share, and cumulative high (>= 0.7) and medium (>= 0.5) counts."""
    parts = flagged.select(
        F.lit(1).alias("r"), (F.col("is_anomaly") == -1).cast("int").alias("a"), F.lit(0).alias("h"), F.lit(0).alias("m")
    ).unionByName(
        ml_scores.select(
            F.lit(0).alias("r"),
            F.lit(0).alias("a"),
            (F.col("anomaly_score") >= 0.7).cast("int").alias("h"),
            (F.col("anomaly_score") >= 0.5).cast("int").alias("m"),
        )
    )
    totals = parts.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in "rahm"])
    return totals.select(
        F.col("r").alias("rows_scored"),
        F.col("a").alias("anomalies"),
        F.when(F.col("r") == 0, F.lit(0.0)).otherwise(F.col("a") / F.col("r") * 100.0).alias("anomaly_pct"),
        F.col("h").alias("high_count"),
        F.col("m").alias("medium_count"),
    )


def approx_threshold(training: DataFrame, contamination: float = 0.005, accuracy: int = 100_000) -> DataFrame:
    """Approximate threshold for very large training sets, and the exact count of rows below it."""
    offset = training.agg(F.percentile_approx("raw_score", contamination, accuracy).alias("o")).first()["o"]
    flagged = training.filter(F.col("raw_score") < F.lit(offset)).count() if offset is not None else 0
    spark = training.sparkSession
    return spark.createDataFrame(
        [(float(offset) if offset is not None else None, int(flagged))],
        "score_offset double, flagged_training_rows bigint",
    )
