"""Named queries over a folder of monitoring tables.

Every function takes ``(spark, root)``, where ``root`` holds the Parquet
tables (``payments``, ``payments_incoming``, ``rule_alerts``,
``ml_scores``, ``ml_alerts``, ``rule_risk``), and returns a DataFrame.
Jobs that write tables copy what they change into a fresh work folder
under the shared checkpoint folder, so the input folder is only read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywatch import schemas as S
from paywatch.operators import anomalies as A
from paywatch.operators import arrivals as Ar
from paywatch.operators import drift
from paywatch.operators import features as Fe
from paywatch.operators import forest
from paywatch.operators import profiles as Pr
from paywatch.operators import reports as P
from paywatch.operators import rules as R
from paywatch.operators import scoring as Sc
from paywatch.operators import tracing
from paywatch.plans import jobs as J
from paywatch.plans import training as T
from paywatch.session import materialize, work_folder
from paywatch.sources.csv import export_csv, read_csv, write_csv
from paywatch.sources.model_store import ForestModel, load_model, save_model
from paywatch.sources.tables import read_table, table_exists
from paywatch.streaming.detection import follow_detection
from paywatch.streaming.scoring import land_files, read_stream_alerts
from paywatch.streaming.scoring import score_stream as stream_scoring

# The run date used by the named queries; jobs take it as a parameter.
AS_OF = "2026-04-02"
# The day on which step 1 starts.
FIRST_DAY = "2026-03-01"


def payments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "payments", S.TRANSACTIONS)


def structuring_hits(spark: SparkSession, root: str) -> DataFrame:
    """Senders with two or more mid-sized cash-outs or transfers in one step totalling over 5000."""
    return R.structuring_hits(payments(spark, root))


def velocity_hits(spark: SparkSession, root: str) -> DataFrame:
    """Large cash-outs or transfers within two steps of the sender's previous large one."""
    return R.velocity_hits(payments(spark, root))


def round_amount_hits(spark: SparkSession, root: str) -> DataFrame:
    """Cash-outs and transfers of exact multiples of 100000."""
    return R.round_amount_hits(payments(spark, root))


def beneficiary_rotation_hits(spark: SparkSession, root: str) -> DataFrame:
    """Senders spreading transfers and payments over at least five recipients."""
    return R.beneficiary_rotation_hits(payments(spark, root))


def structuring_alerts(spark: SparkSession, root: str) -> DataFrame:
    """At most 50 dated structuring alerts."""
    return R.structuring_alerts(R.structuring_hits(payments(spark, root)), AS_OF)


def velocity_alerts(spark: SparkSession, root: str) -> DataFrame:
    """At most 50 dated velocity alerts."""
    return R.velocity_alerts(R.velocity_hits(payments(spark, root)), AS_OF)


def round_amount_alerts(spark: SparkSession, root: str) -> DataFrame:
    """At most 50 dated round-amount alerts."""
    return R.round_amount_alerts(R.round_amount_hits(payments(spark, root)), AS_OF)


def beneficiary_rotation_alerts(spark: SparkSession, root: str) -> DataFrame:
    """At most 50 dated beneficiary-rotation alerts."""
    return R.beneficiary_rotation_alerts(R.beneficiary_rotation_hits(payments(spark, root)), AS_OF)


def rule_alerts_uncapped(spark: SparkSession, root: str) -> DataFrame:
    """Every alert of all four rules, numbered from 1 as if written to an empty table."""
    return R.rule_alerts(payments(spark, root), AS_OF, limit=None)


def rule_hit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hits per rule before the 50-alert cap and the alerts kept after it."""
    return R.rule_hit_counts(payments(spark, root))


def transaction_multi_rule_hits(spark: SparkSession, root: str) -> DataFrame:
    """Each payment feeding any rule hit, with one flag per rule."""
    return R.transaction_rule_hits(payments(spark, root))


def rule_alerts_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rule_alerts", S.RULE_ALERTS)


def ml_scores_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ml_scores", S.ML_SCORES)


def ml_alerts_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ml_alerts", S.ML_ALERTS)


def rule_risk_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rule_risk", S.RULE_RISK)


def _scored(spark: SparkSession, root: str) -> DataFrame:
    return P.scored_alerts(rule_alerts_table(spark, root), rule_risk_table(spark, root))


def customer_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counts, amounts and number of types for every customer."""
    return Pr.customer_summary(payments(spark, root))


def customer_profile(spark: SparkSession, root: str) -> DataFrame:
    """Service profile of every customer, with decimal volume and distinct recipients."""
    return Pr.customer_profile(payments(spark, root))


def type_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Payments and amounts per transaction type."""
    return Pr.type_distribution(payments(spark, root))


def customer_type_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Payments and amounts per customer and transaction type."""
    return Pr.customer_type_distribution(payments(spark, root))


def alerts_by_rule(spark: SparkSession, root: str) -> DataFrame:
    """Rule alerts per rule over all runs, with the overall total."""
    return P.alerts_by_rule(rule_alerts_table(spark, root))


def alerts_by_rule_and_date(spark: SparkSession, root: str) -> DataFrame:
    """Rule alert count and amount per run date and rule."""
    return P.alerts_by_rule_and_date(rule_alerts_table(spark, root))


def recent_rule_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The 50 newest rule alerts."""
    return P.recent_rule_alerts(rule_alerts_table(spark, root))


def search_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Scored alerts with risk of at least 70, any type, highest risk first."""
    return P.search_alerts(_scored(spark, root), alert_type="", min_risk_score=70, limit=100)


def top_ml_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The 50 most anomalous model alerts."""
    return P.top_ml_alerts(ml_alerts_table(spark, root))


def ml_alert_details(spark: SparkSession, root: str) -> DataFrame:
    """Top anomaly scores with the payments of the same sender and step."""
    return P.ml_alert_details(ml_scores_table(spark, root), payments(spark, root))


def ml_alert_details_exact(spark: SparkSession, root: str) -> DataFrame:
    """Top anomaly scores with exactly the scored payment."""
    return P.ml_alert_details(ml_scores_table(spark, root), payments(spark, root), exact=True)


def ml_alert_risk_levels(spark: SparkSession, root: str) -> DataFrame:
    """The listed anomalies labelled Critical, High or Medium from the rounded score."""
    return P.label_risk(ml_alert_details(spark, root))


def score_risk_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every stored anomaly score labelled High, Medium or Normal."""
    return P.score_risk_labels(ml_scores_table(spark, root))


def risk_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Stored scores of at least 0.3 in exclusive risk bands."""
    return P.risk_distribution(ml_scores_table(spark, root))


def risk_tier_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored scores in cumulative risk tiers."""
    return P.risk_tier_counts(ml_scores_table(spark, root))


def monitoring_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Transactions, rule alerts, high anomaly scores and the combined alert rate."""
    return P.monitoring_kpis(payments(spark, root), rule_alerts_table(spark, root), ml_scores_table(spark, root))


def alert_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Service statistics over scored rule alerts and model alerts."""
    return P.alert_statistics(payments(spark, root), _scored(spark, root), ml_alerts_table(spark, root))


def customer_alert_history(spark: SparkSession, root: str) -> DataFrame:
    """Every customer's rule alerts, newest first."""
    return P.customer_alert_history(rule_alerts_table(spark, root))


def customer_cases(spark: SparkSession, root: str) -> DataFrame:
    """One case record per customer: profile, scored alerts and their count."""
    return P.customer_cases(Pr.customer_profile(payments(spark, root)), _scored(spark, root))


def customer_alert_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per flagged id, which sources flag it and how often."""
    return P.customer_alert_overlap(
        rule_alerts_table(spark, root), ml_scores_table(spark, root), ml_alerts_table(spark, root)
    )


# ---- model ---------------------------------------------------------------

_TRAINED: dict[tuple[str, str], str] = {}


def _model_folder(spark: SparkSession, root: str) -> str:
    """Folder holding the model trained on ``root``'s payments (trained once per session and folder)."""
    key = (os.path.abspath(root), spark.sparkContext.applicationId)
    folder = _TRAINED.get(key)
    if folder is None or not table_exists(spark, f"{folder}/model/meta"):
        folder = work_folder(spark, "model")
        T.train_and_score(payments(spark, root), f"{folder}/model", f"{folder}/ml_scores.parquet")
        _TRAINED[key] = folder
    return folder


def trained_model(spark: SparkSession, root: str) -> ForestModel:
    """The model trained on ``root``'s payments with the default settings.

    Trained once per session and input folder, saved under the shared work
    area, and loaded from there by every query that scores with it.
    """
    return load_model(spark, f"{_model_folder(spark, root)}/model")


def model_features(spark: SparkSession, root: str) -> DataFrame:
    """The six model features of every positive payment."""
    return Fe.model_features(payments(spark, root))


def numbered_features(spark: SparkSession, root: str) -> DataFrame:
    """Model feature rows numbered densely from 1 in tx_id order."""
    return Fe.numbered_features(Fe.model_features(payments(spark, root)))


def training_sample(spark: SparkSession, root: str) -> DataFrame:
    """Every tenth numbered feature row."""
    return Fe.training_sample(numbered_features(spark, root))


def fit_scaler(spark: SparkSession, root: str) -> DataFrame:
    """Mean and population deviation per feature over the training rows."""
    return Fe.fit_scaler(training_sample(spark, root)).to_frame(spark)


def scaled_features(spark: SparkSession, root: str) -> DataFrame:
    """Every numbered feature row standardised with the fitted scaler."""
    numbered = numbered_features(spark, root)
    scaler = Fe.fit_scaler(Fe.training_sample(numbered))
    return Fe.apply_scaler(numbered, scaler).select("tx_id", "row_id", *S.FEATURES)


def fit_forest(spark: SparkSession, root: str) -> DataFrame:
    """The 100-tree isolation forest grown on the scaled training rows, as a node table."""
    numbered = numbered_features(spark, root)
    train = Fe.training_sample(numbered)
    scaled = Fe.apply_scaler(train, Fe.fit_scaler(train))
    nodes, _ = forest.fit_forest(scaled.select("tx_id", *S.FEATURES))
    return nodes


def forest_raw_scores(spark: SparkSession, root: str) -> DataFrame:
    """Raw anomaly score of every scaled feature row under the trained forest."""
    model = trained_model(spark, root)
    scaled = Fe.apply_scaler(numbered_features(spark, root), model.scaler)
    return forest.raw_scores(scaled, model.nodes, model.psi, keep=["tx_id"]).select("tx_id", "raw_score")


def train_and_score(spark: SparkSession, root: str) -> DataFrame:
    """Train the model on payments, score every positive payment and return the written ml_scores."""
    folder = work_folder(spark, "train")
    run = T.train_and_score(payments(spark, root), f"{folder}/model", f"{folder}/ml_scores.parquet")
    _TRAINED[(os.path.abspath(root), spark.sparkContext.applicationId)] = folder
    return run.ml_scores


def model_store_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """The trained model's metadata after saving it as tables and loading it back."""
    model = trained_model(spark, root)
    copy = work_folder(spark, "model-copy")
    save_model(model, copy)
    return load_model(spark, copy).meta(spark)


def random_batch_sample(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible random tenth of all payments, capped at 100000 rows."""
    return Sc.random_batch(payments(spark, root), 0.1, 100_000, 42)


def recent_batch(spark: SparkSession, root: str) -> DataFrame:
    """Payments of the trailing day up to step 744."""
    return Sc.recent_batch(payments(spark, root), 744, 24)


def incoming(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "payments_incoming", S.INCOMING)


def latest_incoming_day(spark: SparkSession, root: str) -> DataFrame:
    """Arriving payments of steps 745 to 768, every delivery."""
    return Sc.recent_batch(incoming(spark, root), 768, 24)


def score_batch(spark: SparkSession, root: str) -> DataFrame:
    """Model alerts for the latest day of arriving payments, scored with the saved model."""
    return Sc.score_batch(latest_incoming_day(spark, root), trained_model(spark, root), AS_OF)


def batch_scoring_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows scored, anomalies and their share for the latest day of arriving payments."""
    batch = latest_incoming_day(spark, root)
    return Sc.batch_summary(batch, Sc.score_batch(batch, trained_model(spark, root), AS_OF))


def batch_top_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """The five most anomalous payments of the latest day's batch."""
    return Sc.top_anomalies(score_batch(spark, root))


# ---- jobs that write tables ---------------------------------------------


def _copy_table(spark: SparkSession, root: str, name: str, folder: str) -> str:
    """Copy a table of ``root`` into a work folder, where a job may change it."""
    path = f"{folder}/{name}.parquet"
    read_table(spark, root, name).write.mode("errorifexists").parquet(path)
    return path


def run_rules(spark: SparkSession, root: str) -> DataFrame:
    """Append at most 50 alerts per rule to (a copy of) the rule alert table; returns the appended rows."""
    folder = work_folder(spark, "run-rules")
    path = _copy_table(spark, root, "rule_alerts", folder)
    appended, _ = J.append_rule_alerts(payments(spark, root), path, AS_OF)
    return appended


def rerun_rules_skip_existing(spark: SparkSession, root: str) -> DataFrame:
    """Rerun the rules, appending only alerts the table does not already hold; returns the appended rows."""
    folder = work_folder(spark, "rerun-rules")
    path = _copy_table(spark, root, "rule_alerts", folder)
    appended, _ = J.append_rule_alerts(payments(spark, root), path, AS_OF, skip_existing=True)
    return appended


def build_customer_baselines(spark: SparkSession, root: str) -> DataFrame:
    """Profile every sender with two or more payments and replace the baselines table."""
    folder = work_folder(spark, "baselines")
    table, _ = J.build_customer_baselines(payments(spark, root), f"{folder}/customer_baselines.parquet")
    return table


def scored_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Write the scored alert table from rule alerts and per-rule risk scores, and return it."""
    folder = work_folder(spark, "alerts")
    return J.write_scored_alerts(
        rule_alerts_table(spark, root), rule_risk_table(spark, root), f"{folder}/alerts.parquet"
    )


def _model_alerts_copy(spark: SparkSession, root: str, folder: str) -> str:
    path = f"{folder}/ml_alerts.parquet"
    J.create_ml_alerts_table(ml_alerts_table(spark, root), path)
    return path


def run_batch_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Score the latest day of arriving payments and replace the model alerts; returns the table."""
    model_path = f"{_model_folder(spark, root)}/model"
    folder = work_folder(spark, "batch-scoring")
    path = _model_alerts_copy(spark, root, folder)
    table, _ = J.run_batch_scoring(latest_incoming_day(spark, root), model_path, path, AS_OF)
    return table


def sampled_batch_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Score a random tenth of all payments (at most 100000) and replace the model alerts; returns the table."""
    model_path = f"{_model_folder(spark, root)}/model"
    folder = work_folder(spark, "sampled-scoring")
    path = _model_alerts_copy(spark, root, folder)
    batch = Sc.random_batch(payments(spark, root), 0.1, 100_000, 42)
    table, _ = J.run_batch_scoring(batch, model_path, path, AS_OF)
    return table


def _scored_stream(spark: SparkSession, root: str) -> str:
    """Score arriving payments as their files land, with a stop and restart half way.

    Returns the folder that holds the landed files (``landing``) and the alert history (``alerts``).
    """
    model = trained_model(spark, root)
    folder = work_folder(spark, "stream")
    arrivals = incoming(spark, root)
    files = sorted(r["source_file"] for r in arrivals.select("source_file").distinct().collect())
    first = files[: len(files) // 2]
    landing, output, checkpoint = f"{folder}/landing", f"{folder}/alerts", f"{folder}/checkpoint"
    for wave in (arrivals.filter(F.col("source_file").isin(first)), arrivals.filter(~F.col("source_file").isin(first))):
        land_files(wave, landing)
        stream_scoring(spark, landing, model, output, checkpoint, AS_OF)
    return folder


def score_stream(spark: SparkSession, root: str) -> DataFrame:
    """Score arriving payments as their files land, with a stop and restart half way; returns the alert history."""
    return read_stream_alerts(spark, f"{_scored_stream(spark, root)}/alerts")


def run_monitoring(spark: SparkSession, root: str) -> DataFrame:
    """The daily run over (copies of) the tables, returning the headline indicators."""
    folder = work_folder(spark, "monitoring")
    _copy_table(spark, root, "rule_alerts", folder)
    kpis, _ = J.run_monitoring(payments(spark, root), folder, AS_OF)
    return kpis


def ingest_payments(spark: SparkSession, root: str) -> DataFrame:
    """Land the payments as CSV files, load them into the transactions table and return it."""
    folder = work_folder(spark, "ingest")
    write_csv(payments(spark, root), f"{folder}/landed")
    table, _ = J.ingest_payments(spark, f"{folder}/landed", f"{folder}/transactions.parquet")
    return table


def export_rule_alerts_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export the 50 newest rule alerts as dated CSV and return the file read back."""
    folder = work_folder(spark, "export")
    path = export_csv(recent_rule_alerts(spark, root), folder, "rule_alerts", AS_OF)
    return read_csv(spark, path, S.RULE_ALERTS)


def export_ml_anomalies_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export the top anomalies with risk levels as dated CSV and return the file read back."""
    folder = work_folder(spark, "export")
    path = export_csv(ml_alert_risk_levels(spark, root), folder, "ml_anomalies", AS_OF)
    return read_csv(spark, path, S.ANOMALY_EXPORT)


def rule_detection_quality(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall of each rule, and of any rule, against the payments' fraud labels."""
    tx = payments(spark, root)
    return P.rule_detection_quality(tx, R.transaction_rule_hits(tx))


def model_detection_quality(spark: SparkSession, root: str) -> DataFrame:
    """Fraud share among stored anomaly scores per documented risk band."""
    return P.model_detection_quality(ml_scores_table(spark, root), payments(spark, root))


def customer_alert_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Rule and model alerts per customer and run date, for case review over time."""
    return P.customer_alert_timeline(rule_alerts_table(spark, root), ml_alerts_table(spark, root))


# ---- arrived payments and tuning -----------------------------------------


def update_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Land the arriving payments as CSV files and bring them into (a copy of) the transactions table; returns it."""
    folder = work_folder(spark, "update")
    table = _copy_table(spark, root, "payments", folder)
    # CSV keeps milliseconds of a timestamp unless it is written as text.
    received = F.date_format("received_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    write_csv(incoming(spark, root).withColumn("received_at", received), f"{folder}/landed")
    updated, _ = J.update_transactions(spark, f"{folder}/landed", table)
    return updated


def fraud_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fraud_outcomes", S.FRAUD_OUTCOMES)


def record_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Record every fraud verdict in (a copy of) the transactions table that holds the arrived payments; returns it."""
    folder = work_folder(spark, "verdicts")
    table = _copy_table(spark, root, "payments", folder)
    J.merge_into_transactions(incoming(spark, root), table)
    labelled, _ = J.record_verdicts(fraud_outcomes(spark, root), table, f"{folder}/verdicts.parquet")
    return labelled


def screen_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Append to (a copy of) the rule alert table every alert that arriving payments cause; returns the appended rows."""
    folder = work_folder(spark, "screening")
    alerts, table = (_copy_table(spark, root, name, folder) for name in ("rule_alerts", "payments"))
    J.start_screening(spark, table, f"{folder}/results.parquet")
    J.merge_into_transactions(incoming(spark, root), table)
    appended, _ = J.screen_new_payments(spark, table, f"{folder}/results.parquet", alerts, AS_OF)
    return appended


def refresh_baselines(spark: SparkSession, root: str) -> DataFrame:
    """Customer baselines after the arriving payments came in, from stored summaries of the history."""
    folder = work_folder(spark, "baselines")
    table = _copy_table(spark, root, "payments", folder)
    J.start_baselines(spark, table, f"{folder}/summaries.parquet")
    J.merge_into_transactions(incoming(spark, root), table)
    baselines, _ = J.refresh_baselines(spark, table, f"{folder}/summaries.parquet")
    return baselines


def baseline_deviations(spark: SparkSession, root: str) -> DataFrame:
    """What is unusual about each arriving payment for its sender: amount, type and recipient."""
    return Ar.baseline_deviations(payments(spark, root), incoming(spark, root))


def stream_detection_quality(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall of the stream's alerts per arrival day, followed as verdicts come in later."""
    folder = _scored_stream(spark, root)
    outcomes = fraud_outcomes(spark, root)
    # The second delivery comes after a stop; a payment's verdicts may be in both.
    first = F.pmod(F.xxhash64("outcome_id"), F.lit(2)) == 0
    for wave in (outcomes.filter(first), outcomes.filter(~first)):
        wave.write.mode("append").parquet(f"{folder}/outcomes")
        judged = follow_detection(
            spark, f"{folder}/landing", f"{folder}/alerts", f"{folder}/outcomes", f"{folder}/judged", f"{folder}/judging"
        )
    return Ar.detection_quality(judged)


def backfill_model_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Score every day of the history and append the alerts to (a copy of) the model alert table; returns the table."""
    path = _model_alerts_copy(spark, root, work_folder(spark, "backfill"))
    table, _ = J.backfill_model_alerts(payments(spark, root), f"{_model_folder(spark, root)}/model", path, FIRST_DAY)
    return table


def trace_fraud_money(spark: SparkSession, root: str) -> DataFrame:
    """Every account that known fraud can have reached, and what it sent on afterwards."""
    return tracing.trace_fraud_money(payments(spark, root))


def tune_rules(spark: SparkSession, root: str) -> DataFrame:
    """Hits and known fraud caught by every rule at loose, default and strict thresholds."""
    return R.compare_settings(payments(spark, root))


def tune_model(spark: SparkSession, root: str) -> DataFrame:
    """Rows flagged and known fraud caught by one model at three contamination rates."""
    model = trained_model(spark, root)
    scaled = Fe.apply_scaler(numbered_features(spark, root), model.scaler)
    scored = forest.raw_scores(scaled, model.nodes, model.psi, keep=["tx_id", "row_id"])
    return A.compare_contamination(materialize(scored, "scored"), payments(spark, root))


def model_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far the features of arriving payments have moved from the model's training rows."""
    return drift.model_drift(training_sample(spark, root), Fe.model_features(incoming(spark, root)))
