"""Backtest payment velocity rules against analyst verdicts."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.trailing import trailing_sums
from tidemark.plans.fraud.audits import find_alerts
from tidemark.plans.fraud.labels import build_payment_labels
from tidemark.plans.fraud.rule import account_payments
from tidemark.plans.payments.velocity import VELOCITY_WINDOWS
from tidemark.sources.tables import FRAUD_REVIEWS, PAYMENTS


def backtest_velocity_rules(
    payments: DataFrame,
    reviews: DataFrame,
    thresholds: Sequence[int] = (2, 3, 5, 10, 20),
) -> DataFrame:
    """Count payments flagged by each rule "at least ``min_payments`` in the trailing ``span``".

    ``new_frauds`` counts confirmed frauds that the small-then-large rule misses. Rules that flag
    no payments are omitted.
    """
    order = PAYMENTS.arrival_order
    rolling_counts = trailing_sums(
        account_payments(payments), ["account_id"], order, F.lit(0), VELOCITY_WINDOWS
    )
    alerts = find_alerts(payments).select("record_id", F.lit(True).alias("alerted"))
    rule_matches = (
        F.when(F.col(f"{span}_n") >= threshold, F.struct(F.lit(span), F.lit(threshold)))
        for span, threshold in product(VELOCITY_WINDOWS, thresholds)
    )
    return (
        rolling_counts.select(
            "record_id", F.array_compact(F.array(*rule_matches)).alias("rules")
        )
        .filter(F.size("rules") > 0)
        .join(build_payment_labels(reviews), "record_id", "left")
        .join(alerts, "record_id", "left")
        .select(F.inline("rules").alias("span", "min_payments"), "is_fraud", "alerted")
        .groupBy("span", "min_payments")
        .agg(
            F.count("*").alias("flagged"),
            F.expr("count_if(is_fraud) AS confirmed"),
            F.expr("count_if(NOT is_fraud) AS refuted"),
            F.expr("count_if(is_fraud AND alerted IS NULL) AS new_frauds"),
        )
    )


def velocity_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged payments and verdicts for each candidate per-minute or per-hour threshold."""
    return backtest_velocity_rules(
        PAYMENTS.load(spark, data_dir), FRAUD_REVIEWS.load(spark, data_dir)
    )
