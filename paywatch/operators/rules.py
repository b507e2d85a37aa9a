"""The four detection rules and the alerts they raise.

Each ``*_hits`` function returns every hit with its evidence columns; no
cap is applied there.  ``*_alerts`` turns hits into dated alert rows in a
fixed order and keeps at most ``limit`` of them (``limit=None`` keeps all).
``rule_alerts`` runs the four rules and numbers their alerts in rule
order.

Types are compared as exact text: ``'transfer'`` or ``'CASH_OUT '`` are
not transfers or cash-outs.  Money is summed in whole cents.

Skew: every grouping below keys on the sender together with the step, or
is a plain aggregation that Spark combines map-side, so a sender holding
a large share of all rows never lands in a single task.  The velocity rule
in particular avoids a per-sender window (which would sort all of a hot
sender's rows in one task) and instead compares each step with the two
steps before it through joins keyed on (sender, step).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paywatch import schemas as S
from paywatch.functions.money import cents, from_cents, money_decimal, money_text, sum_cents
from paywatch.operators.numbering import number_rows
from paywatch.session import materialize

CASH_TYPES = ("CASH_OUT", "TRANSFER")
ROTATION_TYPES = ("TRANSFER", "PAYMENT")


@dataclass(frozen=True)
class RuleSettings:
    """Which rules run, and their thresholds; the defaults are the documented ones."""

    rules: tuple[str, ...] = S.RULE_ORDER
    structuring_low: float = 1000
    structuring_high: float = 50000
    structuring_min_count: int = 2
    structuring_min_total: float = 5000
    velocity_min_amount: float = 100000
    velocity_max_gap: int = 2
    round_unit: float = 100000
    round_min_amount: float = 100000
    rotation_min_recipients: int = 5
    rotation_min_count: int = 5

    def __post_init__(self):
        if not self.rules or set(self.rules) - set(S.RULE_ORDER):
            raise ValueError(f"rules must be one or more of {S.RULE_ORDER}, not {self.rules}")


def _is_cash(tx_type: Column) -> Column:
    return tx_type.isin(*CASH_TYPES)


def _has_recipient() -> Column:
    return F.col("nameDest").isNotNull() & (F.col("nameDest") != "")


def _fraud_count() -> Column:
    return F.count_if(F.col("isFraud") == 1).alias("fraud_count")


def structuring_hits(
    tx: DataFrame,
    low: float = 1000,
    high: float = 50000,
    min_count: int = 2,
    min_total: float = 5000,
    with_fraud: bool = False,
) -> DataFrame:
    """Senders with several mid-sized cash-outs or transfers in one step.

    Rows qualify when ``low < amount < high``; they are grouped by sender
    and step (adjacent steps never combine) and a group is a hit with at
    least ``min_count`` rows and a total strictly above ``min_total``.
    ``with_fraud`` adds ``fraud_count``, the group's rows labelled as fraud.
    """
    qualifying = tx.filter(_is_cash(F.col("type")) & (F.col("amount") > low) & (F.col("amount") < high))
    groups = qualifying.groupBy("nameOrig", "step").agg(
        F.count(F.lit(1)).alias("tx_count"),
        sum_cents(F.col("amount")).alias("total_cents"),
        *([_fraud_count()] if with_fraud else []),
    )
    min_total_cents = int(round(min_total * 100))
    return groups.filter((F.col("tx_count") >= min_count) & (F.col("total_cents") > min_total_cents)).select(
        F.col("nameOrig").alias("customer_id"),
        "step",
        "tx_count",
        from_cents(F.col("total_cents")).alias("total_amount"),
        (from_cents(F.col("total_cents")) / F.col("tx_count")).alias("avg_amount"),
        *(["fraud_count"] if with_fraud else []),
    )


def velocity_hits(
    tx: DataFrame, min_amount: float = 100000, max_gap: int = 2, with_fraud: bool = False
) -> DataFrame:
    """Large cash-outs or transfers soon after the sender's previous large one.

    Only rows with ``amount > min_amount`` take part; other rows neither
    bridge nor break a sequence.  In (step, tx_id) order, a row is a hit
    when the immediately preceding qualifying row of the same sender lies
    at most ``max_gap`` steps earlier; a sender's first row never is.

    The preceding row is in the same step exactly when the row is not the
    first of its (sender, step) group; otherwise it is the last row of the
    latest earlier step, so only the steps ``step - max_gap .. step - 1``
    need looking at.  That turns the per-sender window into aggregations
    and joins keyed on (sender, step).  ``with_fraud`` adds ``fraud_count``,
    1 for a row labelled as fraud.
    """
    fraud = [F.col("isFraud").eqNullSafe(1).cast("bigint").alias("fraud_count")] if with_fraud else []
    qualifying = tx.filter(_is_cash(F.col("type")) & (F.col("amount") > min_amount)).select(
        "nameOrig", "step", "tx_id", "amount", *fraud
    )
    steps = qualifying.groupBy("nameOrig", "step").agg(F.min("tx_id").alias("first_tx"))
    # Offsets 1 .. max_gap; none when only same-step predecessors count.
    offsets = F.sequence(F.lit(1), F.lit(max_gap)) if max_gap >= 1 else F.array().cast("array<int>")
    earlier = (
        steps.select("nameOrig", F.col("step").alias("src"), F.explode(offsets).alias("d"))
        .select("nameOrig", (F.col("src") + F.col("d")).alias("step"), "src")
        .groupBy("nameOrig", "step")
        .agg(F.max("src").alias("earlier_step"))
    )
    per_step = steps.join(earlier, ["nameOrig", "step"], "left")
    prev_step = F.when(F.col("tx_id") > F.col("first_tx"), F.col("step")).otherwise(F.col("earlier_step"))
    return (
        qualifying.join(per_step, ["nameOrig", "step"])
        .withColumn("prev_step", prev_step.cast("int"))
        .filter(F.col("prev_step").isNotNull())
        .select(
            F.col("nameOrig").alias("customer_id"),
            "step",
            "tx_id",
            "amount",
            "prev_step",
            (F.col("step") - F.col("prev_step")).cast("int").alias("time_diff"),
            *(["fraud_count"] if with_fraud else []),
        )
    )


def round_amount_hits(
    tx: DataFrame, unit: float = 100000, min_amount: float = 100000, with_fraud: bool = False
) -> DataFrame:
    """Cash-outs and transfers of at least ``min_amount`` that are exact multiples of ``unit``.

    Judged on whole cents, so 200000.01 is not a multiple of 100000.
    ``with_fraud`` adds ``fraud_count``, 1 for a row labelled as fraud.
    """
    unit_cents = int(round(unit * 100))
    fraud = [F.col("isFraud").eqNullSafe(1).cast("bigint").alias("fraud_count")] if with_fraud else []
    return tx.filter(
        _is_cash(F.col("type"))
        & (F.col("amount") >= min_amount)
        & (cents(F.col("amount")) % F.lit(unit_cents) == 0)
    ).select(F.col("nameOrig").alias("customer_id"), "step", "tx_id", "amount", *fraud)


def beneficiary_rotation_hits(
    tx: DataFrame, min_recipients: int = 5, min_count: int = 5, with_fraud: bool = False
) -> DataFrame:
    """Senders spreading transfers and payments over many recipients, over all time.

    Considers TRANSFER and PAYMENT rows with a recipient that is neither
    null nor empty; recipients compare as exact text.  The distinct count
    is exact.  ``with_fraud`` adds ``fraud_count``, the considered rows
    labelled as fraud.
    """
    considered = tx.filter(F.col("type").isin(*ROTATION_TYPES) & _has_recipient())
    return (
        considered.groupBy("nameOrig")
        .agg(
            F.countDistinct("nameDest").alias("unique_beneficiaries"),
            F.count(F.lit(1)).alias("tx_count"),
            sum_cents(F.col("amount")).alias("total_cents"),
            *([_fraud_count()] if with_fraud else []),
        )
        .filter((F.col("unique_beneficiaries") >= min_recipients) & (F.col("tx_count") >= min_count))
        .select(
            F.col("nameOrig").alias("customer_id"),
            "unique_beneficiaries",
            "tx_count",
            from_cents(F.col("total_cents")).alias("total_amount"),
            *(["fraud_count"] if with_fraud else []),
        )
    )


def rule_hits(tx: DataFrame, settings: RuleSettings = RuleSettings(), with_fraud: bool = False) -> dict[str, DataFrame]:
    """Every hit of each rule that ``settings`` chooses, by rule name in rule order."""
    s = settings
    hits = {
        S.STRUCTURING: lambda: structuring_hits(
            tx, s.structuring_low, s.structuring_high, s.structuring_min_count, s.structuring_min_total, with_fraud
        ),
        S.VELOCITY: lambda: velocity_hits(tx, s.velocity_min_amount, s.velocity_max_gap, with_fraud),
        S.ROUND_AMOUNT: lambda: round_amount_hits(tx, s.round_unit, s.round_min_amount, with_fraud),
        S.BENEFICIARY: lambda: beneficiary_rotation_hits(tx, s.rotation_min_recipients, s.rotation_min_count, with_fraud),
    }
    return {rule: hits[rule]() for rule in S.RULE_ORDER if rule in s.rules}


ALERT_COLUMNS = ("customer_id", "rule_name", "detection_date", "amount", "description")
_ORDER_KEYS = ("_rule_pos", "customer_id", "_key_step", "_key_tx")


def _as_date(as_of: dt.date | str) -> Column:
    return F.lit(as_of if isinstance(as_of, str) else as_of.isoformat()).cast("date")


def _alerts(
    hits: DataFrame,
    rule: str,
    amount: Column,
    description: Column,
    step: Column | None,
    tx_id: Column | None,
    as_of: dt.date | str,
    limit: int | None,
    keep_keys: bool,
) -> DataFrame:
    keyed = hits.select(
        F.lit(S.RULE_ORDER.index(rule)).alias("_rule_pos"),
        F.col("customer_id"),
        (step if step is not None else F.lit(None).cast("int")).alias("_key_step"),
        (tx_id if tx_id is not None else F.lit(None).cast("bigint")).alias("_key_tx"),
        F.lit(rule).alias("rule_name"),
        _as_date(as_of).alias("detection_date"),
        amount.alias("amount"),
        description.alias("description"),
    )
    if limit is not None:
        keyed = keyed.orderBy(*_ORDER_KEYS).limit(limit)
    columns = list(_ORDER_KEYS) + list(ALERT_COLUMNS[1:]) if keep_keys else list(ALERT_COLUMNS)
    return keyed.select(*columns)


def structuring_alerts(hits: DataFrame, as_of: dt.date | str, limit: int | None = 50, keep_keys: bool = False) -> DataFrame:
    """Structuring hits as alerts, ordered by customer and step."""
    text = F.concat(
        F.lit("Potential structuring: "),
        F.col("tx_count").cast("string"),
        F.lit(" transactions totaling $"),
        money_text(F.col("total_amount")),
        F.lit(" (avg: $"),
        money_text(F.col("avg_amount")),
        F.lit(")"),
    )
    return _alerts(
        hits, S.STRUCTURING, money_decimal(F.col("total_amount")), text, F.col("step"), None, as_of, limit, keep_keys
    )


def velocity_alerts(hits: DataFrame, as_of: dt.date | str, limit: int | None = 50, keep_keys: bool = False) -> DataFrame:
    """Velocity hits as alerts, ordered by customer, step and transaction."""
    text = F.concat(
        F.lit("Suspicious velocity: Transaction of $"),
        money_text(F.col("amount")),
        F.lit(" within "),
        F.col("time_diff").cast("string"),
        F.lit(" steps"),
    )
    return _alerts(
        hits, S.VELOCITY, money_decimal(F.col("amount")), text, F.col("step"), F.col("tx_id"), as_of, limit, keep_keys
    )


def round_amount_alerts(hits: DataFrame, as_of: dt.date | str, limit: int | None = 50, keep_keys: bool = False) -> DataFrame:
    """Round-amount hits as alerts, ordered by customer, step and transaction."""
    text = F.concat(F.lit("Suspicious exact round amount: $"), money_text(F.col("amount")))
    return _alerts(
        hits, S.ROUND_AMOUNT, money_decimal(F.col("amount")), text, F.col("step"), F.col("tx_id"), as_of, limit, keep_keys
    )


def beneficiary_rotation_alerts(
    hits: DataFrame, as_of: dt.date | str, limit: int | None = 50, keep_keys: bool = False
) -> DataFrame:
    """Beneficiary-rotation hits as alerts, ordered by customer."""
    text = F.concat(
        F.lit("Multiple recipients: "),
        F.col("unique_beneficiaries").cast("string"),
        F.lit(" different beneficiaries in "),
        F.col("tx_count").cast("string"),
        F.lit(" transactions"),
    )
    return _alerts(
        hits, S.BENEFICIARY, money_decimal(F.col("total_amount")), text, None, None, as_of, limit, keep_keys
    )


_ALERTS_OF = {
    S.STRUCTURING: structuring_alerts,
    S.VELOCITY: velocity_alerts,
    S.ROUND_AMOUNT: round_amount_alerts,
    S.BENEFICIARY: beneficiary_rotation_alerts,
}


def alerts_of_hits(hits: Mapping[str, DataFrame], as_of: dt.date | str, limit: int | None = 50) -> DataFrame:
    """Alerts of hits given by rule name, with their ordering keys."""
    return reduce(
        DataFrame.unionByName, [_ALERTS_OF[rule](found, as_of, limit, keep_keys=True) for rule, found in hits.items()]
    )


def candidate_alerts(
    tx: DataFrame, as_of: dt.date | str, limit: int | None = 50, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Alerts of the chosen rules, with their ordering keys."""
    return alerts_of_hits(rule_hits(tx, settings), as_of, limit)


# Up to this many alerts, one ordered window numbers them in a single task.
SMALL_NUMBERING_ROWS = 100_000


def number_alerts(candidates: DataFrame, first_id: int | Column = 1, bounded: bool = True) -> DataFrame:
    """Give alerts consecutive ids in rule order, then each rule's sort order.

    ``bounded`` says the candidates are capped per rule, so a single ordered
    window over them is cheap.  Otherwise they are written once (so the
    rules are not evaluated twice) and counted; a small set still gets the
    single window, a large one the distributed numbering.
    """
    start = first_id if isinstance(first_id, Column) else F.lit(first_id)
    if not bounded:
        candidates = materialize(candidates, "alert-candidates")
        bounded = candidates.count() <= SMALL_NUMBERING_ROWS
    if bounded:
        # At most SMALL_NUMBERING_ROWS rows (capped rules or counted): one small window.
        numbered = candidates.withColumn(
            "_n", F.row_number().over(Window.orderBy(*_ORDER_KEYS)).cast("bigint") - 1
        )
    else:
        numbered = number_rows(candidates, list(_ORDER_KEYS), id_col="_n", start=0)
    return numbered.select((F.col("_n") + start).cast("bigint").alias("alert_id"), *ALERT_COLUMNS)


def rule_alerts(
    tx: DataFrame,
    as_of: dt.date | str,
    limit: int | None = 50,
    first_id: int = 1,
    settings: RuleSettings = RuleSettings(),
) -> DataFrame:
    """The chosen rules' alerts, numbered from ``first_id`` in rule order."""
    bounded = limit is not None and limit * len(settings.rules) <= SMALL_NUMBERING_ROWS
    return number_alerts(candidate_alerts(tx, as_of, limit, settings), first_id, bounded)


def rule_hit_counts(tx: DataFrame, limit: int = 50, settings: RuleSettings = RuleSettings()) -> DataFrame:
    """Hits per chosen rule before the alert cap, and the alerts the cap keeps."""
    counts = [
        hits.agg(F.count(F.lit(1)).alias("hits")).select(F.lit(rule).alias("rule_name"), "hits")
        for rule, hits in rule_hits(tx, settings).items()
    ]
    return reduce(DataFrame.unionByName, counts).select(
        "rule_name", "hits", F.least(F.col("hits"), F.lit(limit)).cast("bigint").alias("alerts")
    )


# Looser and stricter thresholds to compare with the defaults.
TUNING_SETTINGS = {
    "loose": RuleSettings(
        structuring_low=500, structuring_min_total=2500, velocity_min_amount=50000,
        round_unit=50000, round_min_amount=50000, rotation_min_recipients=3, rotation_min_count=3,
    ),
    "default": RuleSettings(),
    "strict": RuleSettings(
        structuring_low=2000, structuring_min_total=10000, velocity_min_amount=200000,
        round_unit=200000, round_min_amount=200000, rotation_min_recipients=10, rotation_min_count=10,
    ),
}


def compare_settings(tx: DataFrame, settings: Mapping[str, RuleSettings] = TUNING_SETTINGS) -> DataFrame:
    """Per rule and named setting: hits, payments feeding them, and the known fraud among those payments.

    A payment feeds at most one hit of a rule, so the hits' own payment and
    fraud counts add up to the flagged payments: no label is joined.
    """
    parts = []
    for name, chosen in settings.items():
        for rule, hits in rule_hits(tx, chosen, with_fraud=True).items():
            fed = F.sum("tx_count") if "tx_count" in hits.columns else F.count(F.lit(1))
            parts.append(
                hits.agg(
                    F.count(F.lit(1)).alias("hits"),
                    F.coalesce(fed, F.lit(0)).alias("flagged_payments"),
                    F.coalesce(F.sum("fraud_count"), F.lit(0)).alias("fraud_payments"),
                ).select(F.lit(rule).alias("rule_name"), F.lit(name).alias("setting"), "*")
            )
    known_fraud = tx.filter(F.col("isFraud") == 1).count()
    return reduce(DataFrame.unionByName, parts).select(
        "rule_name",
        "setting",
        "hits",
        "flagged_payments",
        "fraud_payments",
        F.try_divide(F.col("fraud_payments").cast("double"), F.col("flagged_payments")).alias("precision"),
        F.try_divide(F.col("fraud_payments").cast("double"), F.lit(known_fraud)).alias("recall"),
    )


def transaction_rule_hits(tx: DataFrame, settings: RuleSettings = RuleSettings()) -> DataFrame:
    """Each payment that feeds at least one hit of a chosen rule, with a flag per rule.

    The row sets are unioned and combined per ``tx_id``, a key with no
    skew, so no sender's rows meet in one task.
    """
    base = tx.select("tx_id", "nameOrig", "step", "type", "amount", "nameDest")
    fed = []
    for rule, hits in rule_hits(tx, settings).items():
        if rule == S.STRUCTURING:
            rows = base.filter(
                _is_cash(F.col("type"))
                & (F.col("amount") > settings.structuring_low)
                & (F.col("amount") < settings.structuring_high)
            )
            groups = hits.select(F.col("customer_id").alias("nameOrig"), "step")
            rows = rows.join(groups, ["nameOrig", "step"], "left_semi")
        elif rule == S.BENEFICIARY:
            rows = base.filter(F.col("type").isin(*ROTATION_TYPES) & _has_recipient())
            rows = rows.join(hits.select(F.col("customer_id").alias("nameOrig")), "nameOrig", "left_semi")
        else:
            rows = hits.withColumnRenamed("customer_id", "nameOrig")
        fed.append(rows.select("tx_id", "nameOrig", F.lit(S.RULE_ORDER.index(rule)).alias("rule")))
    flags = reduce(DataFrame.unionByName, fed)
    names = ("structuring", "velocity", "round_amount", "beneficiary_rotation")
    out = flags.groupBy("tx_id", "nameOrig").agg(
        *[F.max(F.col("rule") == i).alias(name) for i, name in enumerate(names)]
    )
    return out.select(
        "tx_id",
        F.col("nameOrig").alias("customer_id"),
        *names,
        sum(F.col(name).cast("int") for name in names).cast("int").alias("rules_hit"),
    )


# DuckDB SQL stating each query's result over the ``payments`` view, used
# by the tests as an independent check of the Spark plans above.
_CENTS = "CAST(round({x} * 100) AS BIGINT)"


def _money_decimal_sql(x: str) -> str:
    return f"CAST({_CENTS.format(x=x)} / 100.0 AS DECIMAL(18,2))"


def _money_text_sql(x: str) -> str:
    return f"regexp_replace(CAST({_money_decimal_sql(x)} AS VARCHAR), '0$', '')"


STRUCTURING_HITS_SQL = f"""
SELECT nameOrig AS customer_id, step, COUNT(*) AS tx_count,
       SUM({_CENTS.format(x='amount')}) / 100.0 AS total_amount,
       SUM({_CENTS.format(x='amount')}) / 100.0 / COUNT(*) AS avg_amount
FROM payments
WHERE type IN ('CASH_OUT', 'TRANSFER') AND amount > 1000 AND amount < 50000
GROUP BY nameOrig, step
HAVING COUNT(*) >= 2 AND SUM({_CENTS.format(x='amount')}) > 500000
"""

VELOCITY_HITS_SQL = """
WITH q AS (
  SELECT nameOrig, step, tx_id, amount FROM payments
  WHERE type IN ('CASH_OUT', 'TRANSFER') AND amount > 100000
), l AS (
  SELECT *, lag(step) OVER (PARTITION BY nameOrig ORDER BY step, tx_id) AS prev_step FROM q
)
SELECT nameOrig AS customer_id, step, tx_id, amount, CAST(prev_step AS INTEGER) AS prev_step,
       CAST(step - prev_step AS INTEGER) AS time_diff
FROM l WHERE step - prev_step <= 2
"""

ROUND_AMOUNT_HITS_SQL = f"""
SELECT nameOrig AS customer_id, step, tx_id, amount FROM payments
WHERE type IN ('CASH_OUT', 'TRANSFER') AND amount >= 100000 AND {_CENTS.format(x='amount')} % 10000000 = 0
"""

BENEFICIARY_ROTATION_HITS_SQL = f"""
SELECT nameOrig AS customer_id, COUNT(DISTINCT nameDest) AS unique_beneficiaries, COUNT(*) AS tx_count,
       SUM({_CENTS.format(x='amount')}) / 100.0 AS total_amount
FROM payments
WHERE type IN ('TRANSFER', 'PAYMENT') AND nameDest IS NOT NULL AND nameDest <> ''
GROUP BY nameOrig
HAVING COUNT(DISTINCT nameDest) >= 5 AND COUNT(*) >= 5
"""


def _alerts_sql(as_of: str, limit: str) -> dict[str, str]:
    date = f"DATE '{as_of}'"
    return {
        "structuring": f"""
SELECT 0 AS rule_pos, customer_id, step AS key_step, CAST(NULL AS BIGINT) AS key_tx,
       'Structuring_Detection' AS rule_name, {date} AS detection_date,
       {_money_decimal_sql('total_amount')} AS amount,
       'Potential structuring: ' || CAST(tx_count AS VARCHAR) || ' transactions totaling $'
         || {_money_text_sql('total_amount')} || ' (avg: $' || {_money_text_sql('avg_amount')} || ')' AS description
FROM ({STRUCTURING_HITS_SQL}) h ORDER BY customer_id, step {limit}""",
        "velocity": f"""
SELECT 1 AS rule_pos, customer_id, step AS key_step, tx_id AS key_tx,
       'Velocity_Abuse' AS rule_name, {date} AS detection_date,
       {_money_decimal_sql('amount')} AS amount,
       'Suspicious velocity: Transaction of $' || {_money_text_sql('amount')} || ' within '
         || CAST(time_diff AS VARCHAR) || ' steps' AS description
FROM ({VELOCITY_HITS_SQL}) h ORDER BY customer_id, step, tx_id {limit}""",
        "round_amount": f"""
SELECT 2 AS rule_pos, customer_id, step AS key_step, tx_id AS key_tx,
       'Round_Amount_Pattern' AS rule_name, {date} AS detection_date,
       {_money_decimal_sql('amount')} AS amount,
       'Suspicious exact round amount: $' || {_money_text_sql('amount')} AS description
FROM ({ROUND_AMOUNT_HITS_SQL}) h ORDER BY customer_id, step, tx_id {limit}""",
        "beneficiary_rotation": f"""
SELECT 3 AS rule_pos, customer_id, CAST(NULL AS INTEGER) AS key_step, CAST(NULL AS BIGINT) AS key_tx,
       'Beneficiary_Rotation' AS rule_name, {date} AS detection_date,
       {_money_decimal_sql('total_amount')} AS amount,
       'Multiple recipients: ' || CAST(unique_beneficiaries AS VARCHAR) || ' different beneficiaries in '
         || CAST(tx_count AS VARCHAR) || ' transactions' AS description
FROM ({BENEFICIARY_ROTATION_HITS_SQL}) h ORDER BY customer_id {limit}""",
    }


_CAPPED = _alerts_sql("2026-04-02", "LIMIT 50")
_UNCAPPED = _alerts_sql("2026-04-02", "")
_ALERT_COLS_SQL = "customer_id, rule_name, detection_date, amount, description"

STRUCTURING_ALERTS_SQL = f"SELECT {_ALERT_COLS_SQL} FROM ({_CAPPED['structuring']}) a"
VELOCITY_ALERTS_SQL = f"SELECT {_ALERT_COLS_SQL} FROM ({_CAPPED['velocity']}) a"
ROUND_AMOUNT_ALERTS_SQL = f"SELECT {_ALERT_COLS_SQL} FROM ({_CAPPED['round_amount']}) a"
BENEFICIARY_ROTATION_ALERTS_SQL = f"SELECT {_ALERT_COLS_SQL} FROM ({_CAPPED['beneficiary_rotation']}) a"


def _numbered_sql(parts: dict[str, str], first: str) -> str:
    union = " UNION ALL ".join(f"SELECT * FROM ({p}) x" for p in parts.values())
    return f"""
SELECT CAST(row_number() OVER (ORDER BY rule_pos, customer_id, key_step NULLS FIRST, key_tx NULLS FIRST)
            + {first} - 1 AS BIGINT) AS alert_id, {_ALERT_COLS_SQL}
FROM ({union}) u"""


RULE_ALERTS_UNCAPPED_SQL = _numbered_sql(_UNCAPPED, "1")
RUN_RULES_SQL = _numbered_sql(_CAPPED, "(SELECT COALESCE(MAX(alert_id), 0) + 1 FROM rule_alerts)")

RULE_HIT_COUNTS_SQL = f"""
SELECT rule_name, CAST(hits AS BIGINT) AS hits, CAST(least(hits, 50) AS BIGINT) AS alerts FROM (
  SELECT 'Structuring_Detection' AS rule_name, (SELECT COUNT(*) FROM ({STRUCTURING_HITS_SQL}) a) AS hits
  UNION ALL SELECT 'Velocity_Abuse', (SELECT COUNT(*) FROM ({VELOCITY_HITS_SQL}) b)
  UNION ALL SELECT 'Round_Amount_Pattern', (SELECT COUNT(*) FROM ({ROUND_AMOUNT_HITS_SQL}) c)
  UNION ALL SELECT 'Beneficiary_Rotation', (SELECT COUNT(*) FROM ({BENEFICIARY_ROTATION_HITS_SQL}) d)
) t
"""

TRANSACTION_RULE_HITS_SQL = f"""
WITH s AS (
  SELECT p.tx_id FROM payments p JOIN ({STRUCTURING_HITS_SQL}) h
    ON p.nameOrig = h.customer_id AND p.step = h.step
  WHERE p.type IN ('CASH_OUT', 'TRANSFER') AND p.amount > 1000 AND p.amount < 50000
), v AS (SELECT tx_id FROM ({VELOCITY_HITS_SQL}) x),
r AS (SELECT tx_id FROM ({ROUND_AMOUNT_HITS_SQL}) y),
b AS (
  SELECT p.tx_id FROM payments p JOIN ({BENEFICIARY_ROTATION_HITS_SQL}) h ON p.nameOrig = h.customer_id
  WHERE p.type IN ('TRANSFER', 'PAYMENT') AND p.nameDest IS NOT NULL AND p.nameDest <> ''
), f AS (
  SELECT p.tx_id, p.nameOrig AS customer_id,
         p.tx_id IN (SELECT tx_id FROM s) AS structuring,
         p.tx_id IN (SELECT tx_id FROM v) AS velocity,
         p.tx_id IN (SELECT tx_id FROM r) AS round_amount,
         p.tx_id IN (SELECT tx_id FROM b) AS beneficiary_rotation
  FROM payments p
)
SELECT *, CAST(structuring AS INTEGER) + CAST(velocity AS INTEGER) + CAST(round_amount AS INTEGER)
          + CAST(beneficiary_rotation AS INTEGER) AS rules_hit
FROM f WHERE structuring OR velocity OR round_amount OR beneficiary_rotation
"""

_CAPPED_UNION = " UNION ALL ".join(f"SELECT * FROM ({p}) x" for p in _CAPPED.values())
RERUN_RULES_SKIP_EXISTING_SQL = f"""
WITH c AS ({_CAPPED_UNION}),
fresh AS (
  SELECT * FROM c WHERE NOT EXISTS (
    SELECT 1 FROM rule_alerts e
    WHERE e.customer_id IS NOT DISTINCT FROM c.customer_id AND e.rule_name IS NOT DISTINCT FROM c.rule_name
      AND e.detection_date IS NOT DISTINCT FROM c.detection_date AND e.amount IS NOT DISTINCT FROM c.amount
      AND e.description IS NOT DISTINCT FROM c.description)
)
SELECT CAST(row_number() OVER (ORDER BY rule_pos, customer_id, key_step NULLS FIRST, key_tx NULLS FIRST)
            + (SELECT COALESCE(MAX(alert_id), 0) FROM rule_alerts) AS BIGINT) AS alert_id, {_ALERT_COLS_SQL}
FROM fresh
"""

RULE_DETECTION_QUALITY_SQL = f"""
WITH h AS ({TRANSACTION_RULE_HITS_SQL}),
l AS (SELECT h.*, p.isFraud = 1 AS fraud FROM h LEFT JOIN payments p ON p.tx_id = h.tx_id),
t AS (SELECT CAST(COALESCE(SUM(CASE WHEN isFraud = 1 THEN 1 ELSE 0 END), 0) AS BIGINT) AS fraud_total FROM payments),
r AS (
  SELECT 'Structuring_Detection' AS rule_name, COUNT(*) FILTER (WHERE structuring) AS flagged,
         COUNT(*) FILTER (WHERE structuring AND fraud) AS fraud_flagged FROM l
  UNION ALL SELECT 'Velocity_Abuse', COUNT(*) FILTER (WHERE velocity), COUNT(*) FILTER (WHERE velocity AND fraud) FROM l
  UNION ALL SELECT 'Round_Amount_Pattern', COUNT(*) FILTER (WHERE round_amount),
         COUNT(*) FILTER (WHERE round_amount AND fraud) FROM l
  UNION ALL SELECT 'Beneficiary_Rotation', COUNT(*) FILTER (WHERE beneficiary_rotation),
         COUNT(*) FILTER (WHERE beneficiary_rotation AND fraud) FROM l
  UNION ALL SELECT 'Any_Rule', COUNT(*), COUNT(*) FILTER (WHERE fraud) FROM l
)
SELECT rule_name, CAST(flagged AS BIGINT) AS flagged, CAST(fraud_flagged AS BIGINT) AS fraud_flagged,
       CASE WHEN flagged = 0 THEN NULL ELSE fraud_flagged / flagged END AS precision,
       fraud_total,
       CASE WHEN fraud_total = 0 THEN NULL ELSE fraud_flagged / fraud_total END AS recall
FROM r, t
"""
