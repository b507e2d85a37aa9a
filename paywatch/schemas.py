"""Declared schemas of the monitoring tables, and the names they share."""

from __future__ import annotations

from pyspark.sql import types as T

TRANSACTIONS = T.StructType(
    [
        T.StructField("tx_id", T.LongType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("type", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("nameOrig", T.StringType()),
        T.StructField("oldbalanceOrg", T.DoubleType()),
        T.StructField("newbalanceOrig", T.DoubleType()),
        T.StructField("nameDest", T.StringType()),
        T.StructField("oldbalanceDest", T.DoubleType()),
        T.StructField("newbalanceDest", T.DoubleType()),
        T.StructField("isFraud", T.IntegerType()),
        T.StructField("isFlaggedFraud", T.IntegerType()),
    ]
)

INCOMING = T.StructType(
    [f for f in TRANSACTIONS.fields if f.name not in ("isFraud", "isFlaggedFraud")]
    + [
        T.StructField("received_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)

FRAUD_OUTCOMES = T.StructType(
    [
        T.StructField("outcome_id", T.LongType()),
        T.StructField("tx_id", T.LongType()),
        T.StructField("isFraud", T.IntegerType()),
        T.StructField("decided_at", T.TimestampType()),
    ]
)

RULE_ALERTS = T.StructType(
    [
        T.StructField("alert_id", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("rule_name", T.StringType()),
        T.StructField("detection_date", T.DateType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("description", T.StringType()),
    ]
)

SCORED_ALERTS = T.StructType(
    [
        T.StructField("alert_id", T.LongType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("alert_type", T.StringType()),
        T.StructField("detection_date", T.DateType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("description", T.StringType()),
        T.StructField("risk_score", T.IntegerType()),
    ]
)

ML_SCORES = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("anomaly_score", T.DoubleType()),
        T.StructField("tx_id", T.LongType()),
    ]
)

ML_ALERTS = T.StructType(
    [
        T.StructField("client_id", T.StringType()),
        T.StructField("anomaly_score", T.DoubleType()),
        T.StructField("alert_type", T.StringType()),
        T.StructField("risk_score", T.IntegerType()),
        T.StructField("detection_date", T.StringType()),
    ]
)

CUSTOMER_BASELINES = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("tx_count", T.LongType()),
        T.StructField("avg_amount", T.DoubleType()),
        T.StructField("std_amount", T.DoubleType()),
        T.StructField("max_amount", T.DoubleType()),
        T.StructField("min_amount", T.DoubleType()),
        T.StructField("avg_balance", T.DoubleType()),
        T.StructField("tx_types", T.LongType()),
    ]
)

ANOMALY_EXPORT = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("type", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("anomaly_score", T.DoubleType()),
        T.StructField("risk_level", T.StringType()),
    ]
)

RULE_RISK = T.StructType(
    [T.StructField("rule_name", T.StringType()), T.StructField("risk_score", T.IntegerType())]
)

# Names of the four detection rules, in the order a run numbers their alerts.
STRUCTURING = "Structuring_Detection"
VELOCITY = "Velocity_Abuse"
ROUND_AMOUNT = "Round_Amount_Pattern"
BENEFICIARY = "Beneficiary_Rotation"
RULE_ORDER = (STRUCTURING, VELOCITY, ROUND_AMOUNT, BENEFICIARY)

# Alert type and risk score of model alerts.
ML_ANOMALY = "ML_Anomaly"
ML_RISK_SCORE = 85

# Model features, in the order the model uses them.
FEATURES = (
    "amount",
    "oldbalanceOrg",
    "newbalanceOrig",
    "oldbalanceDest",
    "newbalanceDest",
    "type_encoded",
)

# Transaction types and their model encoding; any other value encodes as 0.
TYPE_CODES = (("PAYMENT", 1), ("TRANSFER", 2), ("CASH_OUT", 3), ("DEBIT", 4), ("CASH_IN", 5))
