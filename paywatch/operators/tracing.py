"""Following fraudulent money from account to account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywatch.functions.money import from_cents, sum_cents
from paywatch.operators.rules import CASH_TYPES
from paywatch.session import materialize, work_folder
from paywatch.sources.tables import remove_own_folder


def trace_fraud_money(tx: DataFrame) -> DataFrame:
    """Every account that known fraud can have reached, and what it sent on afterwards.

    Money moves along cash-outs and transfers with a recipient: first one
    labelled as fraud, then any that the recipient sent in the same step or
    later.  Per account: the links of its shortest chain, the earliest step in
    which the money can have arrived, and the payments sent from then on.

    An account reached earlier can pass on all that it could when reached
    later, so each pass extends only the accounts whose earliest step just
    fell, by one link, until none falls.  Links are first reduced to one row
    per sender, recipient and step, which also shrinks a busy sender.  Each
    pass is stored, so a lost executor doesn't repeat the earlier ones.
    """
    spark = tx.sparkSession
    moved = tx.filter(F.col("type").isin(*CASH_TYPES) & (F.col("nameDest") != ""))
    links = materialize(
        moved.groupBy("nameOrig", "nameDest", "step").agg(
            F.count(F.lit(1)).alias("n"),
            F.coalesce(sum_cents(F.col("amount")), F.lit(0)).alias("cents"),
            F.max((F.col("isFraud").eqNullSafe(1)).cast("int")).alias("fraud"),
        ),
        "money-links",
    )
    folder = work_folder(spark, "money-trace")

    def store(rows: DataFrame, hops: int) -> DataFrame:
        rows.write.mode("errorifexists").parquet(f"{folder}/{hops}")
        return spark.read.parquet(f"{folder}/{hops}")

    hops = 1
    reached = store(
        links.filter("fraud = 1")
        .groupBy(F.col("nameDest").alias("customer_id"))
        .agg(F.min("step").alias("first_step"))
        .select("customer_id", F.lit(hops).alias("hops"), "first_step", F.lit(True).alias("fell")),
        hops,
    )
    while not reached.filter("fell").isEmpty():
        hops += 1
        fell = reached.filter("fell").select(F.col("customer_id").alias("nameOrig"), "first_step")
        next_links = links.select("nameOrig", "nameDest", "step").join(fell, "nameOrig").filter("step >= first_step")
        extended = next_links.groupBy(F.col("nameDest").alias("customer_id")).agg(F.min("step").alias("first_step"))
        before = reached.select("customer_id", "hops", "first_step", F.col("first_step").alias("old_step"))
        extended = extended.select(
            "customer_id", F.lit(hops).alias("hops"), "first_step", F.lit(None).cast("int").alias("old_step")
        )
        merged = (
            before.unionByName(extended)
            .groupBy("customer_id")
            .agg(F.min("hops").alias("hops"), F.min("first_step").alias("first_step"), F.max("old_step").alias("old_step"))
        )
        fell_now = F.col("old_step").isNull() | (F.col("first_step") < F.col("old_step"))
        reached = store(merged.select("customer_id", "hops", "first_step", fell_now.alias("fell")), hops)
        remove_own_folder(spark, f"{folder}/{hops - 1}")

    sent = links.groupBy(F.col("nameOrig").alias("customer_id"), "step").agg(
        F.sum("n").alias("n"), F.sum("cents").alias("cents")
    )
    passed = (
        sent.join(reached.select("customer_id", "first_step"), "customer_id")
        .filter("step >= first_step")
        .groupBy("customer_id")
        .agg(F.sum("n").alias("passed_on"), F.sum("cents").alias("cents"))
    )
    return reached.join(passed, "customer_id", "left").select(
        "customer_id",
        "hops",
        "first_step",
        F.coalesce("passed_on", F.lit(0)).cast("bigint").alias("passed_on"),
        F.coalesce(from_cents(F.col("cents")), F.lit(0.0)).alias("passed_amount"),
    )
