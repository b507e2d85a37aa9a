"""Jobs that write tables: rule runs, baselines, scored alerts, batch scoring, ingest, the daily run.

Each job returns the DataFrame it promises (read back from what it wrote,
so it stays the same however often it is evaluated) and a small report.
Errors propagate: a failing step fails the job.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paywatch import schemas as S
from paywatch.operators import arrivals as A
from paywatch.operators import baselines as Bl
from paywatch.operators import profiles as Pr
from paywatch.operators import reports as P
from paywatch.operators import rules as R
from paywatch.operators import scoring as Sc
from paywatch.operators import screening as Sg
from paywatch.plans.training import ModelSettings, train_and_score
from paywatch.session import materialize
from paywatch.sources.csv import load_report, read_payment_files
from paywatch.sources.model_store import load_model
from paywatch.sources.tables import (
    changed_rows, current_version, keyed_version, open_table, replace_table, rows_with_keys, table_exists, update_table, version_of,
)

log = logging.getLogger(__name__)

CONTENT = ("customer_id", "rule_name", "detection_date", "amount", "description")
# Candidate alerts of a capped run are at most this many per rule, so they
# may be broadcast when matched against the existing table.
_BROADCAST_CANDIDATES_PER_RULE = 10_000


def read_rule_alerts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(S.RULE_ALERTS).parquet(path)


def drop_existing(candidates: DataFrame, existing: DataFrame, bounded: bool) -> DataFrame:
    """Candidates whose content (all columns but the id) the table does not already hold."""
    cand = candidates.alias("c")
    cond = [F.col(f"c.{c}").eqNullSafe(F.col(f"e.{c}")) for c in CONTENT]
    if bounded:
        # Few candidates: find their matches by broadcasting them to the table's scan.
        keys = F.broadcast(candidates.select(*CONTENT).distinct().alias("c"))
        existing = existing.alias("e").join(keys, cond, "left_semi").select(*CONTENT)
    return cand.join(existing.alias("e"), cond, "left_anti")


def append_rule_alerts(
    tx: DataFrame,
    alerts_path: str,
    as_of: dt.date | str,
    limit: int | None = 50,
    skip_existing: bool = False,
    settings: R.RuleSettings = R.RuleSettings(),
) -> tuple[DataFrame, dict]:
    """Run the chosen rules and append their alerts to the rule alert table.

    Creates the table when absent, reads the largest ``alert_id`` before
    writing and numbers new alerts from the next one.  With
    ``skip_existing`` only alerts whose content the table does not hold are
    appended, so a rerun with the same ``as_of`` adds nothing.  Plain
    Parquet has no transactions: one writer at a time.
    """
    bounded = limit is not None and limit <= _BROADCAST_CANDIDATES_PER_RULE
    candidates = R.candidate_alerts(tx, as_of, limit, settings)
    if skip_existing and table_exists(tx.sparkSession, alerts_path):
        # The few candidates of a capped run are stored, so the rules run once.
        candidates = materialize(candidates, "candidates") if bounded else candidates
        candidates = drop_existing(candidates, read_rule_alerts(tx.sparkSession, alerts_path), bounded)
    return _append_alerts(candidates, alerts_path, as_of, bounded)


def _append_alerts(candidates: DataFrame, alerts_path: str, as_of: dt.date | str, bounded: bool) -> tuple[DataFrame, dict]:
    """Number alerts after the table's largest id and append them; reports the count per rule."""
    spark = candidates.sparkSession
    if not table_exists(spark, alerts_path):
        spark.createDataFrame([], S.RULE_ALERTS).write.mode("errorifexists").parquet(alerts_path)
    last_id = read_rule_alerts(spark, alerts_path).agg(F.max("alert_id")).first()[0] or 0
    new = materialize(R.number_alerts(candidates, last_id + 1, bounded), "new-alerts")
    new.write.mode("append").parquet(alerts_path)
    appended = read_rule_alerts(spark, alerts_path).filter(F.col("alert_id") > last_id)
    per_rule = {r["rule_name"]: r["n"] for r in appended.groupBy("rule_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    report = {"first_id": last_id + 1, "alerts": {rule: per_rule.get(rule, 0) for rule in S.RULE_ORDER}}
    log.info("rule run %s: %s", as_of, report)
    return appended, report


def screen_arrivals(
    history: DataFrame,
    arrivals: DataFrame,
    alerts_path: str,
    as_of: dt.date | str,
    settings: R.RuleSettings = R.RuleSettings(),
) -> tuple[DataFrame, dict]:
    """Run the rules over history and arrivals together, and append every alert that the arrivals cause.

    Alerts that the history alone gives are left out, whether the table holds
    them or not.  Repeated deliveries change nothing.
    """
    updated = materialize(A.merge_arrivals(history, arrivals), "updated-transactions")
    hits = A.hits_from_arrivals(history, updated, settings)
    return _append_alerts(R.alerts_of_hits(hits, as_of, limit=None), alerts_path, as_of, bounded=False)


def start_screening(spark: SparkSession, table_path: str, results_path: str, settings: R.RuleSettings = R.RuleSettings()) -> None:
    """Store what the rules need to remember of the transactions table, for :func:`screen_new_payments`.

    This is the one pass over the whole history.  Alerts it already justifies are not written.
    """
    version = keyed_version(spark, table_path, "tx_id")
    results = Sg.partial_results(open_table(spark, table_path), settings)
    replace_table(
        results.repartitionByRange("sender").sortWithinPartitions("sender"), results_path, "sender", {"screened": version.number, "settings": repr(settings)}
    )


def screen_new_payments(
    spark: SparkSession, table_path: str, results_path: str, alerts_path: str, as_of: dt.date | str, settings: R.RuleSettings = R.RuleSettings()
) -> tuple[DataFrame, dict]:
    """Append every alert caused by payments that came into the transactions table since the last screening.

    Only data files written since then and the stored results of their senders are
    read, not the history.  Other thresholds than those of :func:`start_screening`
    are an error.  A run that fails after its alerts were appended appends them again.
    """
    held = current_version(spark, results_path)
    if held is None or held.notes["settings"] != repr(settings):
        raise ValueError(f"{results_path} holds no results for these rule settings; run start_screening first")
    now = current_version(spark, table_path)
    removed, added = changed_rows(spark, table_path, version_of(spark, table_path, held.notes["screened"]), now)
    change = materialize(Sg.difference(*(Sg.partial_results(rows, settings) for rows in (removed, added))), "changed-results")
    senders = change.select("sender").distinct()
    before = materialize(rows_with_keys(spark, results_path, held, senders), "results-before")
    hits = Sg.new_hits(before, change, removed, added, settings)
    appended = _append_alerts(R.alerts_of_hits(hits, as_of, limit=None), alerts_path, as_of, bounded=False)
    notes = held.notes | {"screened": now.number}
    update_table(results_path, change, lambda old, new: Sg.combine(old.unionByName(new)), "sender", notes)
    return appended


def build_customer_baselines(tx: DataFrame, path: str) -> tuple[DataFrame, dict]:
    """Replace the customer baselines table; reports the number of customers profiled."""
    table = replace_table(Pr.customer_baselines(tx), path)
    report = {"customers": table.count()}
    log.info("baselines: %s", report)
    return table, report


def start_baselines(spark: SparkSession, table_path: str, summaries_path: str) -> DataFrame:
    """Store summaries of the whole transactions table, for :func:`refresh_baselines`; returns the customer baselines."""
    version = keyed_version(spark, table_path, "tx_id")
    summaries = Bl.summarize(open_table(spark, table_path)).repartitionByRange("sender").sortWithinPartitions("sender")
    return Bl.baselines_of(replace_table(summaries, summaries_path, "sender", {"summarized": version.number}))


def refresh_baselines(spark: SparkSession, table_path: str, summaries_path: str) -> tuple[DataFrame, dict]:
    """Bring the summaries up to the transactions table as it is now; returns the baselines of all customers.

    Only data files written since the last call are read.  The rest of the history is
    read just for senders whose largest or smallest payment was replaced by another.
    A run that fails leaves the summaries as they were.  Reports how many senders
    changed, and how many of them were read again.
    """
    held = current_version(spark, summaries_path)
    if held is None:
        raise ValueError(f"{summaries_path} holds no summaries; run start_baselines first")
    now = current_version(spark, table_path)
    removed, added = changed_rows(spark, table_path, version_of(spark, table_path, held.notes["summarized"]), now)
    changes = materialize(Bl.summary_changes(removed, added), "summary-changes")
    before = rows_with_keys(spark, summaries_path, held, changes.select("sender").distinct())
    after = materialize(Bl.changed_summaries(before, changes), "changed-summaries")
    lost = after.filter("lost").select("sender").distinct()
    report = {"senders_changed": after.select("sender").distinct().count(), "senders_read_again": lost.count()}
    after = after.drop("lost")
    if report["senders_read_again"]:
        tx = open_table(spark, table_path).withColumn("sender", F.coalesce("nameOrig", F.lit(Bl.NO_SENDER)))
        again = Bl.summarize(tx.join(lost, "sender", "left_semi").drop("sender"))
        after = materialize(after.join(lost, "sender", "left_anti").unionByName(again), "summaries")
    replace = lambda old, new: old.join(new.select("sender").distinct(), "sender", "left_anti").unionByName(new).filter("payments > 0")
    summaries, _ = update_table(summaries_path, after, replace, "sender", {"summarized": now.number})
    log.info("baselines: %s", report)
    return Bl.baselines_of(summaries), report


def write_scored_alerts(rule_alerts: DataFrame, rule_risk: DataFrame, path: str) -> DataFrame:
    """Write the scored alert table the service reads and return it."""
    return replace_table(P.scored_alerts(rule_alerts, rule_risk), path)


def read_ml_alerts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(S.ML_ALERTS).parquet(path).select(*S.ML_ALERTS.fieldNames())


def create_ml_alerts_table(alerts: DataFrame, path: str) -> DataFrame:
    """Create a model alert table partitioned by ``alert_type`` (the layout replacement relies on); it must not exist yet."""
    alerts.select(*S.ML_ALERTS.fieldNames()).write.mode("errorifexists").partitionBy("alert_type").parquet(path)
    return read_ml_alerts(alerts.sparkSession, path)


def append_ml_alerts(batch: DataFrame, path: str) -> DataFrame:
    """Add alerts to the existing model alert table in its own layout, removing and merging nothing."""
    files = read_ml_alerts(batch.sparkSession, path).inputFiles()
    writer = batch.select(*S.ML_ALERTS.fieldNames()).write.mode("append")
    if any("/alert_type=" in f for f in files):
        writer = writer.partitionBy("alert_type")
    writer.parquet(path)
    return read_ml_alerts(batch.sparkSession, path)


def backfill_model_alerts(
    tx: DataFrame, model_path: str, alerts_path: str, first_day: dt.date | str
) -> tuple[DataFrame, dict]:
    """Score every day of the history with the saved model and append each day's alerts.

    A missing model stops the job before any write.  Reports scored rows,
    anomalies and their percentage per day.
    """
    model = load_model(tx.sparkSession, model_path)
    alerts = materialize(Sc.history_alerts(tx, model, first_day), "history-alerts")
    table = append_ml_alerts(alerts, alerts_path)
    found = {r["detection_date"]: r["count"] for r in alerts.groupBy("detection_date").count().collect()}
    days = tx.groupBy(Sc.payment_day(F.col("step"), first_day).alias("day")).count().orderBy("day").collect()
    report = {
        r["day"]: {
            "rows_scored": r["count"],
            "anomalies": found.get(r["day"], 0),
            "anomaly_pct": found.get(r["day"], 0) / r["count"] * 100.0,
        }
        for r in days
    }
    log.info("backfill: %s alerts over %s days", sum(found.values()), len(report))
    return table, report


def write_ml_alerts(batch: DataFrame, path: str) -> DataFrame:
    """Replace the ``ML_Anomaly`` rows of the model alert table with ``batch``.

    Only the ``ML_Anomaly`` partition is overwritten (dynamic partition
    overwrite), so alerts of other types stay as they are, copies
    included; an empty batch writes no partition and changes nothing.  A table
    that isn't partitioned by ``alert_type`` raises ``ValueError`` before anything is written.
    """
    spark = batch.sparkSession
    if table_exists(spark, path):
        files = spark.read.schema(S.ML_ALERTS).parquet(path).inputFiles()
        if any("/alert_type=" not in f for f in files):
            raise ValueError(f"{path} is not partitioned by alert_type; write it with create_ml_alerts_table first")
    rows = batch.select(
        "client_id", "anomaly_score", F.lit(S.ML_ANOMALY).alias("alert_type"), "risk_score", "detection_date"
    )
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("alert_type")
        .parquet(path)
    )
    return read_ml_alerts(batch.sparkSession, path)


def run_batch_scoring(
    batch: DataFrame, model_path: str, alerts_path: str, as_of: dt.date | str
) -> tuple[DataFrame, dict]:
    """Score a batch with the saved model and replace the model alerts.

    The model is loaded first, so a missing model stops the job before any
    write.  The batch is scored once (written to the work folder) and feeds both the
    write and the report: rows scored, anomalies, share and the top five.
    """
    spark = batch.sparkSession
    model = load_model(spark, model_path)
    alerts = materialize(Sc.score_batch(batch, model, as_of), "batch-alerts")
    table = write_ml_alerts(Sc.as_ml_alerts(alerts), alerts_path)
    summary = Sc.batch_summary(batch, alerts).first().asDict()
    top = [r.asDict() for r in Sc.top_anomalies(alerts).collect()]
    report = {**summary, "top": top}
    log.info("batch scoring %s: %s", as_of, summary)
    return table, report


def ingest_payments(spark: SparkSession, files: str, table_path: str) -> tuple[DataFrame, dict]:
    """Load landed payment files into the transactions table, replacing it, and report the load.

    Each written file is sorted by step (no shuffle), so Parquet row-group
    statistics let step-range reads such as the trailing-day batch skip
    most of the table.
    """
    rows = read_payment_files(spark, files).sortWithinPartitions("step", "tx_id")
    table = replace_table(rows, table_path, key="tx_id")
    report = load_report(table)
    log.info("ingested %s rows from %s", report["rows"], files)
    return table, report


def update_transactions(
    spark: SparkSession, files: str, table_path: str, verdicts_path: str | None = None
) -> tuple[DataFrame, dict]:
    """Bring landed files of arrived payments into the transactions table, each payment once.

    Arrivals carry ``received_at`` and no fraud labels yet; further columns
    are kept as text.  A file that lacks another payment column stops the
    job and leaves the table as it was.  Only data files that hold delivered
    payments are written anew.  With ``verdicts_path``, verdicts that waited for
    these payments are recorded.  Reports rows read and rows added.
    """
    labels = ("isFraud", "isFlaggedFraud")
    schema = StructType([*S.TRANSACTIONS.fields, *[f for f in S.INCOMING.fields if f.name not in S.TRANSACTIONS.names]])
    arrivals = read_payment_files(spark, files, schema, key=None, optional=(*labels, "source_file"), keep_extra=True)
    return merge_into_transactions(materialize(arrivals, "arrivals"), table_path, verdicts_path)


def merge_into_transactions(arrivals: DataFrame, table_path: str, verdicts_path: str | None = None) -> tuple[DataFrame, dict]:
    """Bring arrived payments into the transactions table, as :func:`update_transactions` does with files."""
    updated, changes = update_table(table_path, arrivals, A.merge_arrivals, "tx_id")
    if verdicts_path and table_exists(arrivals.sparkSession, verdicts_path):
        known = open_table(arrivals.sparkSession, verdicts_path).join(arrivals.select("tx_id").distinct(), "tx_id", "left_semi")
        updated, _ = update_table(table_path, materialize(known, "waiting-verdicts"), A.label_payments, "tx_id")
    log.info("updated transactions: %s", changes)
    return updated, {"rows_read": arrivals.count(), "rows_added": changes["rows_added"]}


def record_verdicts(outcomes: DataFrame, table_path: str, verdicts_path: str) -> tuple[DataFrame, dict]:
    """Write fraud verdicts into the transactions table; returns it and how many labels were set and changed.

    The latest verdict per payment is kept in a table of its own, where those on
    payments that haven't arrived wait for :func:`update_transactions`.  So verdicts
    and payments may come in any order, and recording some again changes nothing.
    Only data files with payments whose label or date changes are written anew.
    """
    spark = outcomes.sparkSession
    delivered = materialize(A.latest_verdicts(outcomes), "verdicts")
    if current_version(spark, verdicts_path) is None:
        replace_table(delivered.limit(0), verdicts_path, key="tx_id")
    verdicts, _ = update_table(verdicts_path, delivered, lambda known, new: A.latest_verdicts(known.unionByName(new)), "tx_id")
    known = verdicts.join(delivered.select("tx_id"), "tx_id", "left_semi")
    table = open_table(spark, table_path)
    dated = F.col("decided_at") if "decided_at" in table.columns else F.lit(None).cast("timestamp")
    now = table.select("tx_id", F.col("isFraud").alias("_label"), dated.alias("_date"), F.lit(True).alias("_there"))
    compared = materialize(known.join(now, "tx_id", "left"), "compared-verdicts")
    other_label = ~F.col("_label").eqNullSafe(F.col("isFraud"))
    counts = compared.agg(
        F.count_if(F.col("_there") & F.col("_label").isNull()).alias("labels_set"),
        F.count_if(F.col("_there") & F.col("_label").isNotNull() & other_label).alias("labels_changed"),
        F.count_if(F.col("_there").isNull()).alias("waiting"),
    ).first()
    changed = compared.filter(F.col("_there") & (other_label | ~F.col("_date").eqNullSafe(F.col("decided_at")))).select(verdicts.columns)
    table, _ = update_table(table_path, changed, A.label_payments, "tx_id")
    report = counts.asDict()
    log.info("recorded verdicts: %s", report)
    return table, report


def run_monitoring(
    tx: DataFrame,
    warehouse: str,
    as_of: dt.date | str,
    settings: ModelSettings = ModelSettings(),
    rules: R.RuleSettings = R.RuleSettings(),
) -> tuple[DataFrame, dict]:
    """The daily run: rules (append), baselines (replace), model (save, replace scores), then KPIs.

    Tables live under ``warehouse``: ``rule_alerts.parquet``,
    ``customer_baselines.parquet``, ``model`` and ``ml_scores.parquet``.
    """
    spark = tx.sparkSession
    root = warehouse.rstrip("/")
    _, rules_report = append_rule_alerts(tx, f"{root}/rule_alerts.parquet", as_of, settings=rules)
    _, baseline_report = build_customer_baselines(tx, f"{root}/customer_baselines.parquet")
    run = train_and_score(tx, f"{root}/model", f"{root}/ml_scores.parquet", settings)
    kpis = P.monitoring_kpis(tx, read_rule_alerts(spark, f"{root}/rule_alerts.parquet"), run.ml_scores)
    report = {"rules": rules_report, "baselines": baseline_report, "model": run.report}
    return kpis, report


# DuckDB SQL stating what the jobs return, over views named like the tables.
INGEST_PAYMENTS_SQL = "SELECT * FROM payments"
BUILD_CUSTOMER_BASELINES_SQL = Pr.CUSTOMER_BASELINES_SQL
SCORED_ALERTS_SQL = P.SCORED_ALERTS_SQL
