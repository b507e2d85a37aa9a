"""Customer baselines from summaries that are kept and added to.

A summary holds counts, exact sums and extremes of one sender's payments of one
type.  Sums can be added and taken off again.  An extreme can only be lost when the
payment that held it is replaced; :func:`changed_summaries` marks those senders, and
only their payments have to be read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywatch.functions.money import cents, from_cents
from paywatch.operators.arrivals import UPDATED_TRANSACTIONS_SQL
from paywatch.operators.profiles import CUSTOMER_BASELINES_SQL

# Stands for a missing sender, so that it can be looked up like any other.
NO_SENDER = "\u0000"
# Payments; those with an amount, their cents and squared cents; those with a balance and its cents.
SUMS = {
    "payments": "bigint", "amounts": "bigint", "cents": "decimal(38,0)", "squares": "decimal(38,0)",
    "balances": "bigint", "balance_cents": "decimal(38,0)",
}


def summarize(tx: DataFrame) -> DataFrame:
    """One row per sender and type of payment."""
    amount, balance = (cents(F.col(c)).cast("decimal(19,0)") for c in ("amount", "oldbalanceOrg"))
    total = lambda values, name: F.coalesce(F.sum(values), F.lit(0)).cast(SUMS[name]).alias(name)
    return tx.groupBy(F.coalesce("nameOrig", F.lit(NO_SENDER)).alias("sender"), "type").agg(
        F.count(F.lit(1)).alias("payments"), F.count("amount").alias("amounts"), total(amount, "cents"), total(amount * amount, "squares"),
        F.count("oldbalanceOrg").alias("balances"), total(balance, "balance_cents"),
        F.min("amount").alias("low"), F.max("amount").alias("high"),
    )


def summary_changes(removed: DataFrame, added: DataFrame) -> DataFrame:
    """What to add to the summaries when the ``removed`` payments are replaced by the ``added`` ones.

    Payments that are in both change nothing.  The extremes of both sides are kept apart.
    """
    sides = summarize(removed).withColumn("sign", F.lit(-1)).unionByName(summarize(added).withColumn("sign", F.lit(1)))
    gone, new = F.col("sign") < 0, F.col("sign") > 0
    changes = sides.groupBy("sender", "type").agg(
        *[F.sum(F.when(new, F.col(c)).otherwise(-F.col(c))).cast(t).alias(c) for c, t in SUMS.items()],
        F.min(F.when(gone, F.col("low"))).alias("gone_low"), F.max(F.when(gone, F.col("high"))).alias("gone_high"),
        F.min(F.when(new, F.col("low"))).alias("low"), F.max(F.when(new, F.col("high"))).alias("high"),
    )
    same = [F.col(c) == 0 for c in SUMS] + [F.col("gone_low").eqNullSafe(F.col("low")), F.col("gone_high").eqNullSafe(F.col("high"))]
    unchanged = same[0]
    for condition in same[1:]:
        unchanged = unchanged & condition
    return changes.filter(~unchanged)


def changed_summaries(before: DataFrame, changes: DataFrame) -> DataFrame:
    """The summaries of ``before`` after some changes, with ``lost``: whether an extreme went with a removed payment.

    Summaries of no payments are kept, with a count of 0.
    """
    none = F.lit(None).cast("double")
    held = before.withColumns({"gone_low": none, "gone_high": none, "held_low": F.col("low"), "held_high": F.col("high")})
    both = held.unionByName(changes.withColumns({"held_low": none, "held_high": none}))
    after = both.groupBy("sender", "type").agg(
        *[F.sum(c).cast(t).alias(c) for c, t in SUMS.items()],
        *[F.min(c).alias(c) for c in ("low", "held_low", "gone_low")], *[F.max(c).alias(c) for c in ("high", "held_high", "gone_high")],
        # The extremes of the added payments alone.
        F.min(F.when(F.col("held_low").isNull(), F.col("low"))).alias("new_low"), F.max(F.when(F.col("held_high").isNull(), F.col("high"))).alias("new_high"),
    )
    low = (F.col("gone_low") <= F.col("held_low")) & F.coalesce(F.col("new_low") > F.col("gone_low"), F.lit(True))
    high = (F.col("gone_high") >= F.col("held_high")) & F.coalesce(F.col("new_high") < F.col("gone_high"), F.lit(True))
    lost = (F.col("payments") > 0) & F.coalesce(low | high, F.lit(False))
    return after.select(*before.columns, lost.alias("lost"))


def baselines_of(summaries: DataFrame, min_count: int = 2) -> DataFrame:
    """Baseline of every sender with at least ``min_count`` payments, as :func:`paywatch.operators.profiles.customer_baselines` gives it."""
    total = summaries.groupBy("sender").agg(
        *[F.sum(c).cast(t).alias(c) for c, t in SUMS.items()], F.min("low").alias("low"), F.max("high").alias("high"), F.count("type").alias("tx_types")
    )
    n = F.col("amounts")
    # Squares are taken around a whole number near the mean: exact, and no large numbers cancel out.
    middle = F.floor(F.try_divide(F.col("cents"), n)).cast("decimal(19,0)")
    rest = (F.col("cents") - middle * n).cast("double")
    around = (F.col("squares") - (middle * F.col("cents")).cast("decimal(38,0)") * 2 + (middle * middle).cast("decimal(38,0)") * n).cast("double")
    spread = F.sqrt(F.try_divide(F.greatest(around - F.try_divide(rest * rest, n), F.lit(0.0)), n - 1)) / 100
    return total.filter(F.col("payments") >= min_count).select(
        F.when(F.col("sender") != NO_SENDER, F.col("sender")).alias("customer_id"), F.col("payments").alias("tx_count"),
        from_cents(F.try_divide(F.col("cents").cast("double"), n)).alias("avg_amount"), F.when(n > 1, spread).alias("std_amount"),
        F.col("high").alias("max_amount"), F.col("low").alias("min_amount"),
        from_cents(F.try_divide(F.col("balance_cents").cast("double"), F.col("balances"))).alias("avg_balance"), "tx_types",
    )


# DuckDB SQL: the baselines over the history and the arrived payments together.
REFRESHED_BASELINES_SQL = f"""
WITH updated AS ({UPDATED_TRANSACTIONS_SQL})
{CUSTOMER_BASELINES_SQL.replace("FROM payments", "FROM updated")}
"""
