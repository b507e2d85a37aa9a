"""Command line for the scheduled jobs; runs under ``spark-submit`` or plain Python.

    python -m paywatch ingest  --files LANDED_CSV --table TRANSACTIONS.parquet
    python -m paywatch monitor --tables TABLES --warehouse WAREHOUSE --as-of 2026-04-02
    python -m paywatch score   --tables TABLES --model WAREHOUSE/model --alerts ML_ALERTS.parquet \
                               --as-of 2026-04-02 --as-of-step 768 [--table payments_incoming]

Each command prints its report as one JSON line.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from paywatch import schemas as S
from paywatch.operators.scoring import recent_batch
from paywatch.plans import jobs
from paywatch.sources.tables import read_table


def _session() -> SparkSession:
    spark = SparkSession.builder.appName("paywatch").getOrCreate()
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    return spark


def main(argv: list[str] | None = None) -> dict:
    parser = argparse.ArgumentParser(prog="paywatch")
    commands = parser.add_subparsers(dest="command", required=True)
    ingest = commands.add_parser("ingest", help="load landed payment CSV files into the transactions table")
    ingest.add_argument("--files", required=True)
    ingest.add_argument("--table", required=True)
    monitor = commands.add_parser("monitor", help="daily run: rules, baselines, model, indicators")
    monitor.add_argument("--tables", required=True, help="folder holding payments.parquet")
    monitor.add_argument("--warehouse", required=True, help="folder for the tables the run writes")
    monitor.add_argument("--as-of", required=True)
    score = commands.add_parser("score", help="score the trailing day of a table with the saved model")
    score.add_argument("--tables", required=True)
    score.add_argument("--table", default="payments_incoming")
    score.add_argument("--model", required=True)
    score.add_argument("--alerts", required=True, help="model alert table, partitioned by alert_type")
    score.add_argument("--as-of", required=True)
    score.add_argument("--as-of-step", type=int, required=True)
    score.add_argument("--steps", type=int, default=24)
    args = parser.parse_args(argv)

    spark = _session()
    if args.command == "ingest":
        _, report = jobs.ingest_payments(spark, args.files, args.table)
    elif args.command == "monitor":
        tx = read_table(spark, args.tables, "payments", S.TRANSACTIONS)
        kpis, report = jobs.run_monitoring(tx, args.warehouse, args.as_of)
        report = {"kpis": kpis.first().asDict(), **report}
    else:
        schema = S.INCOMING if args.table == "payments_incoming" else S.TRANSACTIONS
        batch = recent_batch(read_table(spark, args.tables, args.table, schema), args.as_of_step, args.steps)
        _, report = jobs.run_batch_scoring(batch, args.model, args.alerts, args.as_of)
    print(json.dumps(report, default=str))
    return report


if __name__ == "__main__":
    main()
