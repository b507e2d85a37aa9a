"""What the rules need to remember of the payments they have seen.

Each rule judges sums per sender, so its partial results can be kept and added to:
payments and money per sender and step, large payments one by one, and payments per
sender and recipient.  A delivery then changes only its own senders' results, and
payments that were replaced are taken off again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywatch import schemas as S
from paywatch.functions.money import cents, from_cents
from paywatch.operators import rules as R
from paywatch.operators.arrivals import hits_beyond

KEYS = {"part": "string", "sender": "string", "step": "int", "tx_id": "bigint", "recipient": "string", "amount": "double"}
# Payments, those with an amount, and their money in cents.
SUMS = {"payments": "bigint", "amounts": "bigint", "cents": "decimal(38,0)"}
# Stands for a missing sender, so that it can be looked up like any other.
NO_SENDER = "\u0000"


def partial_results(tx: DataFrame, settings: R.RuleSettings = R.RuleSettings()) -> DataFrame:
    """The partial results of the structuring, velocity and beneficiary-rotation rules over some payments."""
    s, cash, amount = settings, F.col("type").isin(*R.CASH_TYPES), F.col("amount")
    parts = {
        S.STRUCTURING: (cash & (amount > s.structuring_low) & (amount < s.structuring_high), ["step"]),
        S.VELOCITY: (cash & (amount > s.velocity_min_amount), ["step", "tx_id", "amount"]),
        S.BENEFICIARY: (F.col("type").isin(*R.ROTATION_TYPES) & (F.col("nameDest") != ""), ["recipient"]),
    }
    named = tx.withColumns({"sender": F.coalesce("nameOrig", F.lit(NO_SENDER)), "recipient": F.col("nameDest")})

    def part(rule: str, condition: Column, keys: list[str]) -> DataFrame:
        own = {"part": F.lit(rule), "sender": F.col("sender")} | {k: F.col(k) for k in keys}
        rows = named.filter(condition).select(
            *[own.get(k, F.lit(None)).cast(t).alias(k) for k, t in KEYS.items()],
            F.lit(1).alias("payments"), amount.isNotNull().cast("int").alias("amounts"), F.coalesce(cents(amount), F.lit(0)).alias("cents"),
        )
        return combine(rows)

    return reduce(DataFrame.unionByName, [part(rule, *parts[rule]) for rule in parts if rule in s.rules] or [combine(_nothing(tx))])


def _nothing(tx: DataFrame) -> DataFrame:
    return tx.limit(0).select(*[F.lit(None).cast(t).alias(k) for k, t in (KEYS | SUMS).items()])


def combine(results: DataFrame) -> DataFrame:
    """Add up partial results; what adds up to no payments is dropped."""
    total = results.groupBy(*KEYS).agg(*[F.sum(F.col(c).cast("decimal(38,0)")).cast(t).alias(c) for c, t in SUMS.items()])
    return total.filter("payments <> 0")


def difference(removed: DataFrame, added: DataFrame) -> DataFrame:
    """The partial results to add when the ``removed`` ones are replaced by the ``added`` ones."""
    negative = removed.select(*KEYS, *[(-F.col(c)).alias(c) for c in SUMS])
    total = added.unionByName(negative).groupBy(*KEYS).agg(*[F.sum(F.col(c).cast("decimal(38,0)")).cast(t).alias(c) for c, t in SUMS.items()])
    return total.filter("payments <> 0 OR amounts <> 0 OR cents <> 0")


def hits_of(results: DataFrame, settings: R.RuleSettings = R.RuleSettings()) -> dict[str, DataFrame]:
    """The hits that partial results amount to, as the rules give them over all payments."""
    s, sender = settings, F.when(F.col("sender") != NO_SENDER, F.col("sender"))
    own = {rule: results.filter(F.col("part") == rule) for rule in s.rules}
    money = F.when(F.col("amounts") > 0, F.col("cents"))
    hits = {}
    if S.STRUCTURING in own:
        enough = (F.col("payments") >= s.structuring_min_count) & (F.col("cents") > int(round(s.structuring_min_total * 100)))
        hits[S.STRUCTURING] = own[S.STRUCTURING].filter(enough).select(
            sender.alias("customer_id"), "step", F.col("payments").alias("tx_count"),
            from_cents(money).alias("total_amount"), (from_cents(money) / F.col("payments")).alias("avg_amount"),
        )
    if S.VELOCITY in own:
        # The rule compares senders as text, so a missing one is put back afterwards.
        rows = own[S.VELOCITY].select(F.col("sender").alias("nameOrig"), F.lit(R.CASH_TYPES[0]).alias("type"), "step", "tx_id", "amount")
        found = R.velocity_hits(rows, s.velocity_min_amount, s.velocity_max_gap)
        hits[S.VELOCITY] = found.filter(F.col("customer_id") != NO_SENDER)
    if S.BENEFICIARY in own:
        per_sender = own[S.BENEFICIARY].groupBy("sender").agg(
            F.count("*").alias("unique_beneficiaries"), F.sum("payments").alias("tx_count"), F.sum(money).alias("total")
        )
        enough = (F.col("unique_beneficiaries") >= s.rotation_min_recipients) & (F.col("tx_count") >= s.rotation_min_count)
        hits[S.BENEFICIARY] = per_sender.filter(enough).select(
            sender.alias("customer_id"), "unique_beneficiaries", "tx_count", from_cents(F.col("total")).alias("total_amount")
        )
    return hits


def new_hits(
    before: DataFrame, change: DataFrame, removed: DataFrame, added: DataFrame, settings: R.RuleSettings = R.RuleSettings()
) -> dict[str, DataFrame]:
    """Per rule, the hits that a change of the payments brings.

    ``before`` has the partial results of at least all senders in ``change``.  Round
    amounts need nothing remembered: they are judged on the ``removed`` and ``added`` payments.
    """
    was, now = hits_of(before, settings), hits_of(combine(before.unionByName(change)), settings)
    if S.ROUND_AMOUNT in settings.rules:
        was[S.ROUND_AMOUNT], now[S.ROUND_AMOUNT] = (R.round_amount_hits(tx, settings.round_unit, settings.round_min_amount) for tx in (removed, added))
    return {rule: hits_beyond(rule, now[rule], was[rule]) for rule in S.RULE_ORDER if rule in settings.rules}
