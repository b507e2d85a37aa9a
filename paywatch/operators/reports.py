"""Reports and investigation queries over alerts and anomaly scores.

One-row indicators are computed as a single aggregation over a union of
narrow projections (one column per source), so no join of one-row tables
is needed and every source is combined map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paywatch import schemas as S
from paywatch.functions.money import round_half_away
from paywatch.functions.risk import ALERT_BANDS, DOCUMENTED_BANDS, OVERVIEW_BANDS, band, band_order
from paywatch.session import materialize

# Risk score of a rule alert whose rule has no entry in the risk table.
DEFAULT_RULE_RISK = 50
# Largest risk table broadcast to every task; a bigger one is joined normally.
RISK_TABLE_BROADCAST_ROWS = 100_000
# Scores first tried per listed anomaly, and the most that are broadcast.
TOP_SCORES = 20
TOP_SCORES_BROADCAST_ROWS = 200_000


def scored_alerts(rule_alerts: DataFrame, rule_risk: DataFrame, default_risk: int = DEFAULT_RULE_RISK) -> DataFrame:
    """The alert table the service reads: rule alerts renamed, with each rule's risk score."""
    risk = rule_risk.select(F.col("rule_name").alias("_rule"), F.col("risk_score").cast("int").alias("_risk"))
    if risk.limit(RISK_TABLE_BROADCAST_ROWS + 1).count() <= RISK_TABLE_BROADCAST_ROWS:
        risk = F.broadcast(risk)
    joined = rule_alerts.join(risk, rule_alerts["rule_name"] == risk["_rule"], "left")
    return joined.select(
        "alert_id",
        F.col("customer_id").alias("client_id"),
        F.col("rule_name").alias("alert_type"),
        "detection_date",
        "amount",
        "description",
        F.coalesce(F.col("_risk"), F.lit(default_risk)).cast("int").alias("risk_score"),
    )


def alerts_by_rule(rule_alerts: DataFrame) -> DataFrame:
    """Alerts per rule over all runs, with the table total on every row, largest first."""
    counts = rule_alerts.groupBy("rule_name").agg(F.count(F.lit(1)).alias("alert_count"))
    # One row per distinct rule name: a window over all of them is small.
    everything = Window.partitionBy(F.lit(1))
    return counts.select(
        "rule_name", "alert_count", F.sum("alert_count").over(everything).cast("bigint").alias("total_alerts")
    ).orderBy(F.desc("alert_count"), "rule_name")


def alerts_by_rule_and_date(rule_alerts: DataFrame) -> DataFrame:
    """Alert count and exact decimal amount per run date and rule."""
    return rule_alerts.groupBy("detection_date", "rule_name").agg(
        F.count(F.lit(1)).alias("alert_count"), F.sum("amount").cast("decimal(28,2)").alias("total_amount")
    )


def recent_rule_alerts(rule_alerts: DataFrame, limit: int = 50) -> DataFrame:
    """The newest ``limit`` rule alerts, newest run date first."""
    return rule_alerts.orderBy(F.desc("detection_date"), F.asc("alert_id")).limit(limit)


def search_alerts(
    alerts: DataFrame, alert_type: str | None = None, min_risk_score: int = 0, limit: int = 100
) -> DataFrame:
    """Scored alerts at or above a risk score, optionally of one exact type, highest risk first."""
    cond = F.col("risk_score") >= F.lit(min_risk_score)
    if alert_type:
        cond = cond & (F.col("alert_type") == F.lit(alert_type))
    return alerts.filter(cond).orderBy(F.desc("risk_score"), F.asc("alert_id")).limit(limit)


def top_ml_alerts(ml_alerts: DataFrame, limit: int = 50) -> DataFrame:
    """Most anomalous model alerts first: ascending raw decision, nulls last."""
    return ml_alerts.orderBy(
        F.asc_nulls_last("anomaly_score"), "client_id", "detection_date", "alert_type", "risk_score"
    ).limit(limit)


def ml_alert_details(ml_scores: DataFrame, tx: DataFrame, limit: int = 50, exact: bool = False) -> DataFrame:
    """Highest anomaly scores with their payments, as the dashboard lists them.

    By default a score joins every payment of its sender in its step, as
    the dashboard does; ``exact=True`` joins only the scored payment.

    The highest scores are broadcast to the payments, which therefore need no
    shuffle.  If too few of them have a payment, ten times as many are tried.
    """
    scores = ml_scores.filter(F.col("anomaly_score") >= 0.5).select("row_id", "customer_id", "step", "tx_id", "anomaly_score")
    pay = tx.select(
        F.col("nameOrig").alias("_pay_sender"), F.col("step").alias("_pay_step"), F.col("tx_id").alias("_pay_tx"), "type", "amount"
    )
    same = F.col("tx_id") == F.col("_pay_tx")
    if not exact:
        same = (F.col("customer_id") == F.col("_pay_sender")) & (F.col("step") == F.col("_pay_step"))
    order = [F.desc("anomaly_score"), F.asc("row_id"), F.asc("_pay_tx")]
    n_scores = scores.count()
    tried = TOP_SCORES * max(limit, 1)
    while True:
        best = scores if tried >= n_scores else scores.orderBy(*order[:2]).limit(tried)
        if min(tried, n_scores) <= TOP_SCORES_BROADCAST_ROWS:
            best = F.broadcast(best)
        found = best.join(pay, same).orderBy(*order).limit(limit)
        if tried >= n_scores:
            break
        found = materialize(found, "top-anomalies")
        if found.count() >= limit:
            break
        tried *= 10
    return found.orderBy(*order).select(
        "customer_id",
        "step",
        "type",
        round_half_away(F.col("amount"), 2).alias("amount"),
        round_half_away(F.col("anomaly_score"), 4).alias("anomaly_score"),
    )


def label_risk(df: DataFrame, bands=ALERT_BANDS, score: str = "anomaly_score", out: str = "risk_level") -> DataFrame:
    """Add a risk level from a score and a list of (label, lower bound) bands."""
    return df.withColumn(out, band(F.col(score), bands))


def score_risk_labels(ml_scores: DataFrame) -> DataFrame:
    """Every stored score with the documented bands: High, Medium or Normal."""
    return label_risk(ml_scores.select("row_id", "customer_id", "anomaly_score"), DOCUMENTED_BANDS)


def risk_distribution(ml_scores: DataFrame) -> DataFrame:
    """Scores of at least 0.3 in exclusive bands, Critical to Low; empty bands absent."""
    labelled = label_risk(ml_scores.filter(F.col("anomaly_score") >= 0.3), OVERVIEW_BANDS)
    return (
        labelled.groupBy("risk_level")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(band_order(F.col("risk_level"), OVERVIEW_BANDS))
    )


def risk_tier_counts(ml_scores: DataFrame) -> DataFrame:
    """Total and cumulative tiers (>= 0.8, >= 0.6, >= 0.5); tiers are null on an empty table."""
    s = F.col("anomaly_score")
    return ml_scores.agg(
        F.count(F.lit(1)).alias("total"),
        F.sum(F.when(s >= 0.8, 1).otherwise(0)).cast("bigint").alias("critical"),
        F.sum(F.when(s >= 0.6, 1).otherwise(0)).cast("bigint").alias("high"),
        F.sum(F.when(s >= 0.5, 1).otherwise(0)).cast("bigint").alias("medium"),
    )


def _rate(numerator: Column, total: Column) -> Column:
    return F.when(total == 0, F.lit(0.0)).otherwise(round_half_away(numerator / total * 100.0, 4))


def _tally(parts: Sequence[DataFrame], names: Sequence[str]) -> DataFrame:
    """Sum one-column indicator projections from several tables in one aggregation."""
    frames = []
    for i, part in enumerate(parts):
        cols = [F.lit(0).cast("bigint").alias(n) for n in names]
        cols[i] = F.col(part.columns[0]).cast("bigint").alias(names[i])
        frames.append(part.select(*cols))
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    return union.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in names])


def monitoring_kpis(tx: DataFrame, rule_alerts: DataFrame, ml_scores: DataFrame) -> DataFrame:
    """Transactions, rule alerts, anomaly scores >= 0.5 and the combined alert rate."""
    counts = _tally(
        [
            tx.select(F.lit(1).alias("n")),
            rule_alerts.select(F.lit(1).alias("n")),
            ml_scores.select((F.col("anomaly_score") >= 0.5).cast("int").alias("n")),
        ],
        ["total_transactions", "rule_alerts", "ml_alerts"],
    )
    return counts.withColumn(
        "alert_rate", _rate(F.col("rule_alerts") + F.col("ml_alerts"), F.col("total_transactions"))
    )


def alert_statistics(tx: DataFrame, alerts: DataFrame, ml_alerts: DataFrame) -> DataFrame:
    """Service statistics: transactions, scored rule alerts, all model alerts, high-risk alerts, rate."""
    counts = _tally(
        [
            tx.select(F.lit(1).alias("n")),
            alerts.select(F.lit(1).alias("n")),
            ml_alerts.select(F.lit(1).alias("n")),
            alerts.select((F.col("risk_score") >= 80).cast("int").alias("n")),
        ],
        ["total_transactions", "total_rule_alerts", "total_ml_alerts", "high_risk_alerts"],
    )
    return counts.withColumn(
        "alert_rate", _rate(F.col("total_rule_alerts") + F.col("total_ml_alerts"), F.col("total_transactions"))
    )


def customer_alert_history(rule_alerts: DataFrame, customer_ids: Sequence[str] | None = None) -> DataFrame:
    """Rule alerts per customer, newest run first; a list of ids narrows it by exact match."""
    df = rule_alerts
    if customer_ids is not None:
        df = df.filter(F.col("customer_id").isin(list(customer_ids)))
    return df.orderBy("customer_id", F.desc("detection_date"), "alert_id").select(
        "customer_id", "rule_name", "detection_date", "amount", "description"
    )


def customer_cases(profiles: DataFrame, alerts: DataFrame) -> DataFrame:
    """One case per profiled customer: the profile, its scored alerts by id, and their count.

    Alerts are gathered per customer with a map-side partial collect; the
    array is the record investigators read, so it holds all of that
    customer's alerts.
    """
    alert_struct = F.struct(*[F.col(c) for c in S.SCORED_ALERTS.fieldNames()])
    gathered = alerts.groupBy(F.col("client_id").alias("_cid")).agg(
        F.sort_array(F.collect_list(alert_struct)).alias("_alerts")
    )
    profile = F.struct(*[F.col(c) for c in profiles.columns])
    cases = profiles.select(F.col("client_id"), profile.alias("profile")).join(
        gathered, F.col("client_id") == F.col("_cid"), "left"
    )
    empty = F.array().cast(gathered.schema["_alerts"].dataType)
    alerts_col = F.coalesce(F.col("_alerts"), empty)
    return cases.select(
        "client_id", "profile", alerts_col.alias("alerts"), F.size(alerts_col).cast("int").alias("alert_count")
    )


def customer_alert_overlap(rule_alerts: DataFrame, ml_scores: DataFrame, ml_alerts: DataFrame) -> DataFrame:
    """Per flagged id: rule alerts, distinct rules, stored scores, best score, model alerts, sources."""
    rules = rule_alerts.groupBy(F.col("customer_id")).agg(
        F.count(F.lit(1)).alias("rule_alert_count"), F.countDistinct("rule_name").alias("distinct_rules")
    )
    scores = ml_scores.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("ml_score_count"), F.max("anomaly_score").alias("max_anomaly_score")
    )
    model = ml_alerts.groupBy(F.col("client_id").alias("customer_id")).agg(
        F.sum((F.col("alert_type") == S.ML_ANOMALY).cast("int")).cast("bigint").alias("ml_alert_count")
    )
    zero, none = F.lit(0).cast("bigint"), F.lit(None).cast("double")
    parts = [
        rules.select("customer_id", "rule_alert_count", "distinct_rules", zero.alias("ml_score_count"),
                     none.alias("max_anomaly_score"), zero.alias("ml_alert_count")),
        scores.select("customer_id", zero.alias("rule_alert_count"), zero.alias("distinct_rules"), "ml_score_count",
                      "max_anomaly_score", zero.alias("ml_alert_count")),
        model.select("customer_id", zero.alias("rule_alert_count"), zero.alias("distinct_rules"),
                     zero.alias("ml_score_count"), none.alias("max_anomaly_score"), "ml_alert_count"),
    ]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    out = union.groupBy("customer_id").agg(
        F.sum("rule_alert_count").cast("bigint").alias("rule_alert_count"),
        F.sum("distinct_rules").cast("bigint").alias("distinct_rules"),
        F.sum("ml_score_count").cast("bigint").alias("ml_score_count"),
        F.max("max_anomaly_score").alias("max_anomaly_score"),
        F.sum("ml_alert_count").cast("bigint").alias("ml_alert_count"),
    )
    sources = sum((F.col(c) > 0).cast("int") for c in ("rule_alert_count", "ml_score_count", "ml_alert_count"))
    return out.withColumn("sources", sources.cast("int"))


def rule_detection_quality(tx: DataFrame, rule_hits: DataFrame) -> DataFrame:
    """How well each rule (and any rule) finds the payments labelled as fraud.

    ``rule_hits`` has one row per payment feeding a hit, with one boolean
    per rule.  Per rule: flagged payments, fraud among them, precision, and
    recall over all fraud payments.  Labels are joined on ``tx_id`` only
    for flagged payments; all counts come from one aggregation over a
    union of the labelled hits and the payments' fraud flags.
    """
    names = ("structuring", "velocity", "round_amount", "beneficiary_rotation", "any")
    rules = list(S.RULE_ORDER) + ["Any_Rule"]
    labels = tx.select(F.col("tx_id").alias("_label_tx"), F.col("isFraud").alias("_fraud"))
    flagged = rule_hits.withColumn("any", F.lit(True)).join(
        labels, rule_hits["tx_id"] == labels["_label_tx"], "left"
    )
    fraud = F.coalesce(F.col("_fraud") == 1, F.lit(False))
    zero = F.lit(0)
    hits = flagged.select(
        zero.alias("fraud_total"),
        *[F.col(n).cast("int").alias(f"n_{n}") for n in names],
        *[(F.col(n) & fraud).cast("int").alias(f"f_{n}") for n in names],
    )
    labelled = tx.select(
        (F.col("isFraud") == 1).cast("int").alias("fraud_total"),
        *[zero.alias(f"n_{n}") for n in names],
        *[zero.alias(f"f_{n}") for n in names],
    )
    sums = hits.unionByName(labelled).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in hits.columns]
    )
    per_rule = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(rule).alias("rule_name"),
                    F.col(f"n_{n}").alias("flagged"),
                    F.col(f"f_{n}").alias("fraud_flagged"),
                    F.col("fraud_total").alias("fraud_total"),
                )
                for rule, n in zip(rules, names)
            ]
        )
    )
    return sums.select(per_rule.alias("r")).select(
        "r.rule_name",
        "r.flagged",
        "r.fraud_flagged",
        F.try_divide(F.col("r.fraud_flagged").cast("double"), F.col("r.flagged")).alias("precision"),
        "r.fraud_total",
        F.try_divide(F.col("r.fraud_flagged").cast("double"), F.col("r.fraud_total")).alias("recall"),
    )


def model_detection_quality(ml_scores: DataFrame, tx: DataFrame) -> DataFrame:
    """Fraud among stored anomaly scores, per documented risk band (High, Medium, Normal).

    Each score is matched to its own payment by ``tx_id``.
    """
    labels = tx.select(F.col("tx_id").alias("_label_tx"), F.col("isFraud").alias("_fraud"))
    scored = label_risk(ml_scores, DOCUMENTED_BANDS).join(labels, F.col("tx_id") == F.col("_label_tx"), "left")
    return scored.groupBy("risk_level").agg(
        F.count(F.lit(1)).alias("scored"),
        F.count_if(F.col("_fraud") == 1).alias("fraud"),
        F.try_divide(F.count_if(F.col("_fraud") == 1).cast("double"), F.count(F.lit(1))).alias(
            "precision"
        ),
    )


def customer_alert_timeline(rule_alerts: DataFrame, ml_alerts: DataFrame) -> DataFrame:
    """Per customer and run date: rule alerts, distinct rules, and model alerts side by side.

    Model alerts count only ``ML_Anomaly`` rows; their text dates become
    dates.  One aggregation over the union of both tables, keyed by
    (customer, date), so no customer's history meets in one task.
    """
    rules = rule_alerts.select(
        F.col("customer_id"),
        F.col("detection_date"),
        F.lit(1).alias("rule_alerts"),
        F.col("rule_name"),
        F.lit(0).alias("ml_alerts"),
    )
    model = ml_alerts.filter(F.col("alert_type") == S.ML_ANOMALY).select(
        F.col("client_id").alias("customer_id"),
        F.to_date("detection_date", "yyyy-MM-dd").alias("detection_date"),
        F.lit(0).alias("rule_alerts"),
        F.lit(None).cast("string").alias("rule_name"),
        F.lit(1).alias("ml_alerts"),
    )
    return rules.unionByName(model).groupBy("customer_id", "detection_date").agg(
        F.sum("rule_alerts").cast("bigint").alias("rule_alerts"),
        F.countDistinct("rule_name").alias("distinct_rules"),
        F.sum("ml_alerts").cast("bigint").alias("ml_alerts"),
    )


# DuckDB SQL stating each report over views named like the tables.
SCORED_ALERTS_SQL = """
SELECT a.alert_id, a.customer_id AS client_id, a.rule_name AS alert_type, a.detection_date, a.amount,
       a.description, CAST(COALESCE(r.risk_score, 50) AS INTEGER) AS risk_score
FROM rule_alerts a LEFT JOIN rule_risk r ON a.rule_name = r.rule_name
"""

ALERTS_BY_RULE_SQL = """
SELECT rule_name, COUNT(*) AS alert_count, CAST((SELECT COUNT(*) FROM rule_alerts) AS BIGINT) AS total_alerts
FROM rule_alerts GROUP BY rule_name
"""

ALERTS_BY_RULE_AND_DATE_SQL = """
SELECT detection_date, rule_name, COUNT(*) AS alert_count, CAST(SUM(amount) AS DECIMAL(28,2)) AS total_amount
FROM rule_alerts GROUP BY detection_date, rule_name
"""

RECENT_RULE_ALERTS_SQL = "SELECT * FROM rule_alerts ORDER BY detection_date DESC, alert_id LIMIT 50"

SEARCH_ALERTS_SQL = f"""
SELECT * FROM ({SCORED_ALERTS_SQL}) s WHERE risk_score >= 70 ORDER BY risk_score DESC, alert_id LIMIT 100
"""

TOP_ML_ALERTS_SQL = """
SELECT * FROM ml_alerts
ORDER BY anomaly_score ASC NULLS LAST, client_id, detection_date, alert_type, risk_score LIMIT 50
"""

ML_ALERT_DETAILS_SQL = """
SELECT s.customer_id, s.step, p.type, round(p.amount * 100) / 100 AS amount,
       round(s.anomaly_score * 10000) / 10000 AS anomaly_score
FROM ml_scores s JOIN payments p ON p.nameOrig = s.customer_id AND p.step = s.step
WHERE s.anomaly_score >= 0.5
ORDER BY s.anomaly_score DESC, s.row_id, p.tx_id LIMIT 50
"""

ML_ALERT_DETAILS_EXACT_SQL = """
SELECT s.customer_id, s.step, p.type, round(p.amount * 100) / 100 AS amount,
       round(s.anomaly_score * 10000) / 10000 AS anomaly_score
FROM ml_scores s JOIN payments p ON p.tx_id = s.tx_id
WHERE s.anomaly_score >= 0.5
ORDER BY s.anomaly_score DESC, s.row_id LIMIT 50
"""

ML_ALERT_RISK_LEVELS_SQL = f"""
SELECT *, CASE WHEN anomaly_score >= 0.8 THEN 'Critical' WHEN anomaly_score >= 0.6 THEN 'High'
               ELSE 'Medium' END AS risk_level
FROM ({ML_ALERT_DETAILS_SQL}) d
"""

SCORE_RISK_LABELS_SQL = """
SELECT row_id, customer_id, anomaly_score,
       CASE WHEN anomaly_score >= 0.7 THEN 'High' WHEN anomaly_score >= 0.5 THEN 'Medium' ELSE 'Normal' END
         AS risk_level
FROM ml_scores
"""

RISK_DISTRIBUTION_SQL = """
SELECT CASE WHEN anomaly_score >= 0.8 THEN 'Critical' WHEN anomaly_score >= 0.6 THEN 'High'
            WHEN anomaly_score >= 0.4 THEN 'Medium' ELSE 'Low' END AS risk_level, COUNT(*) AS count
FROM ml_scores WHERE anomaly_score >= 0.3 GROUP BY 1
"""

RISK_TIER_COUNTS_SQL = """
SELECT COUNT(*) AS total,
       CAST(SUM(CASE WHEN anomaly_score >= 0.8 THEN 1 ELSE 0 END) AS BIGINT) AS critical,
       CAST(SUM(CASE WHEN anomaly_score >= 0.6 THEN 1 ELSE 0 END) AS BIGINT) AS high,
       CAST(SUM(CASE WHEN anomaly_score >= 0.5 THEN 1 ELSE 0 END) AS BIGINT) AS medium
FROM ml_scores
"""

MONITORING_KPIS_SQL = """
WITH c AS (
  SELECT (SELECT COUNT(*) FROM payments) AS total_transactions,
         (SELECT COUNT(*) FROM rule_alerts) AS rule_alerts,
         (SELECT COUNT(*) FROM ml_scores WHERE anomaly_score >= 0.5) AS ml_alerts
)
SELECT total_transactions, rule_alerts, ml_alerts,
       CASE WHEN total_transactions = 0 THEN 0.0
            ELSE round((rule_alerts + ml_alerts) / total_transactions * 100.0 * 10000) / 10000 END AS alert_rate
FROM c
"""

ALERT_STATISTICS_SQL = f"""
WITH s AS ({SCORED_ALERTS_SQL}), c AS (
  SELECT (SELECT COUNT(*) FROM payments) AS total_transactions,
         (SELECT COUNT(*) FROM s) AS total_rule_alerts,
         (SELECT COUNT(*) FROM ml_alerts) AS total_ml_alerts,
         (SELECT COUNT(*) FROM s WHERE risk_score >= 80) AS high_risk_alerts
)
SELECT total_transactions, total_rule_alerts, total_ml_alerts, high_risk_alerts,
       CASE WHEN total_transactions = 0 THEN 0.0
            ELSE round((total_rule_alerts + total_ml_alerts) / total_transactions * 100.0 * 10000) / 10000 END
         AS alert_rate
FROM c
"""

CUSTOMER_ALERT_HISTORY_SQL = "SELECT customer_id, rule_name, detection_date, amount, description FROM rule_alerts"

CUSTOMER_ALERT_OVERLAP_SQL = """
WITH ids AS (
  SELECT customer_id FROM rule_alerts UNION SELECT customer_id FROM ml_scores UNION SELECT client_id FROM ml_alerts
), r AS (
  SELECT customer_id, COUNT(*) AS n, COUNT(DISTINCT rule_name) AS d FROM rule_alerts GROUP BY 1
), s AS (
  SELECT customer_id, COUNT(*) AS n, MAX(anomaly_score) AS m FROM ml_scores GROUP BY 1
), a AS (
  SELECT client_id AS customer_id, COUNT(*) AS n FROM ml_alerts WHERE alert_type = 'ML_Anomaly' GROUP BY 1
)
SELECT ids.customer_id, COALESCE(r.n, 0) AS rule_alert_count, COALESCE(r.d, 0) AS distinct_rules,
       COALESCE(s.n, 0) AS ml_score_count, s.m AS max_anomaly_score, COALESCE(a.n, 0) AS ml_alert_count,
       CAST((COALESCE(r.n, 0) > 0)::INT + (COALESCE(s.n, 0) > 0)::INT + (COALESCE(a.n, 0) > 0)::INT AS INTEGER)
         AS sources
FROM ids LEFT JOIN r USING (customer_id) LEFT JOIN s USING (customer_id) LEFT JOIN a USING (customer_id)
"""

MODEL_DETECTION_QUALITY_SQL = """
SELECT CASE WHEN s.anomaly_score >= 0.7 THEN 'High' WHEN s.anomaly_score >= 0.5 THEN 'Medium' ELSE 'Normal' END
         AS risk_level,
       COUNT(*) AS scored,
       CAST(SUM(CASE WHEN p.isFraud = 1 THEN 1 ELSE 0 END) AS BIGINT) AS fraud,
       SUM(CASE WHEN p.isFraud = 1 THEN 1 ELSE 0 END) / COUNT(*) AS precision
FROM ml_scores s LEFT JOIN payments p ON p.tx_id = s.tx_id
GROUP BY 1
"""

CUSTOMER_ALERT_TIMELINE_SQL = """
WITH u AS (
  SELECT customer_id, detection_date, 1 AS r, rule_name, 0 AS m FROM rule_alerts
  UNION ALL
  SELECT client_id, CAST(strptime(detection_date, '%Y-%m-%d') AS DATE), 0, NULL, 1
  FROM ml_alerts WHERE alert_type = 'ML_Anomaly'
)
SELECT customer_id, detection_date, CAST(SUM(r) AS BIGINT) AS rule_alerts,
       COUNT(DISTINCT rule_name) AS distinct_rules, CAST(SUM(m) AS BIGINT) AS ml_alerts
FROM u GROUP BY customer_id, detection_date
"""
