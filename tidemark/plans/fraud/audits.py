"""Batch reports that audit what the fraud rule detects and misses."""

from collections.abc import Sequence
from datetime import timedelta
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.integers import floor_div
from tidemark.functions.money import from_cents, to_cents
from tidemark.functions.times import HOUR, add_duration, elapsed_micros, is_within
from tidemark.operators.ordering import scan
from tidemark.operators.patterns import followed_by, pair_outcomes
from tidemark.operators.scans import Preceding, RunningSum
from tidemark.plans.fraud.labels import build_payment_labels
from tidemark.plans.fraud.rule import DEFAULT_RULE, FraudRule, account_payments
from tidemark.sources.tables import FRAUD_REVIEWS, PAYMENTS
from tidemark.storage import materialize


def find_alerts(
    payments: DataFrame, time_column: str = "arrival", rule: FraudRule = DEFAULT_RULE
) -> DataFrame:
    """Find alerts using ``time_column``, each with its preceding small payment as ``previous``."""
    pattern = rule.pattern([time_column, "record_id"])
    return followed_by(
        account_payments(payments, time_column), pattern, keep=["amount"]
    )


def compare_clocks(payments: DataFrame, rule: FraudRule = DEFAULT_RULE) -> DataFrame:
    """Return the payments that trigger an alert ``by_arrival``, ``by_event_time``, or both."""
    by_arrival, by_event_time = (
        find_alerts(payments, time_column, rule).selectExpr(
            "record_id", "account_id", f"'{time_column}' clock"
        )
        for time_column in ("arrival", "ts")
    )
    return (
        by_arrival.unionByName(by_event_time)
        .groupBy("record_id", "account_id")
        .agg(
            F.expr("bool_or(clock = 'arrival') AS by_arrival"),
            F.expr("bool_or(clock = 'ts') AS by_event_time"),
        )
    )


def backtest_rules(
    payments: DataFrame,
    reviews: DataFrame,
    small_below: Sequence[float] = (1, 2, 5),
    large_above: Sequence[float] = (100, 250, 500, 1000),
    within_seconds: Sequence[int] = (30, 60, 300, 3600),
) -> DataFrame:
    """Count alerts, distinct accounts and verdicts for each combination of the three thresholds.

    Payments are sorted once, for the least restrictive variant, whose alerts include all others.
    """
    loosest_rule = FraudRule(
        max(small_below), min(large_above), timedelta(seconds=max(within_seconds))
    )
    param_columns = ["small_below", "large_above", "within_seconds"]
    grid_sql = ", ".join(map(str, product(small_below, large_above, within_seconds)))
    variants = F.expr(f"inline(array({grid_sql}))").alias(*param_columns)
    alerts = (
        find_alerts(payments, rule=loosest_rule)
        .join(build_payment_labels(reviews), "record_id", "left")
        .withColumn(
            "gap_us", elapsed_micros(F.col("previous.arrival"), F.col("arrival"))
        )
        .select("*", variants)
        .filter("previous.amount < small_below AND amount > large_above")
        .filter("gap_us < within_seconds * 1000000L")
    )
    all_variants = payments.sparkSession.range(1, numPartitions=1).select(variants)
    return (
        alerts.select(*param_columns, "account_id", "is_fraud")
        .unionByName(all_variants, allowMissingColumns=True)
        .groupBy(*param_columns)
        .agg(
            F.count("account_id").alias("alerts"),
            F.count_distinct("account_id").alias("accounts"),
            F.expr("count_if(is_fraud) AS confirmed"),
            F.expr("count_if(NOT is_fraud) AS refuted"),
        )
    )


def find_probe_runs(
    payments: DataFrame, rule: FraudRule = DEFAULT_RULE, min_probes: int = 2
) -> DataFrame:
    """Find alerts that end a run of consecutive small payments less than ``rule.within`` apart.

    The first scan keeps only payments that start a run or end one with an alert. After that
    filter, each alert directly follows the start of its run, regardless of the run's length.
    """
    keys = ["account_id"]
    order = PAYMENTS.arrival_order
    numbered = scan(
        account_payments(payments).withColumn("small", rule.is_small()),
        keys,
        order,
        previous=Preceding(F.struct("arrival", "small")),
        position=RunningSum(F.lit(1)),
    )
    in_window = is_within(F.col("previous.arrival"), F.col("arrival"), rule.within)
    follows_run = F.col("previous.small") & in_window
    is_boundary = F.when(follows_run, rule.is_large()).otherwise(F.col("small"))
    boundaries = materialize(numbered.filter(is_boundary).drop("previous"))

    return (
        scan(
            boundaries,
            keys,
            order,
            run_start=Preceding(F.struct("record_id", "position")),
        )
        .withColumn("probes", F.expr("position - run_start.position"))
        .filter(f"NOT small AND probes >= {min_probes}")
        .selectExpr(
            "record_id", "account_id", "probes", "run_start.record_id AS first_probe_id"
        )
    )


def aggregate_post_alert_payments(
    payments: DataFrame, rule: FraudRule = DEFAULT_RULE, horizon: timedelta = HOUR
) -> DataFrame:
    """For each alert, count and sum the account's subsequent payments within ``horizon``.

    A range join would be quadratic for a high-volume account. Instead, each large payment adds a
    marker row at the end of its horizon, and the running totals at the two rows are subtracted.
    """
    is_payment = F.col("is_payment")
    arrival = F.col("arrival")
    timeline = (
        account_payments(payments)
        .withColumns({"small": rule.is_small(), "large": rule.is_large()})
        .withColumn(
            "is_payment", F.expr("explode(if(large, array(true, false), array(true)))")
        )
        .withColumn(
            "arrival",
            F.when(is_payment, arrival).otherwise(add_duration(arrival, horizon)),
        )
    )
    running_totals = scan(
        timeline,
        ["account_id"],
        ["arrival", "is_payment", "record_id"],
        previous=Preceding(F.when(is_payment, F.struct("arrival", "small"))),
        n=RunningSum(is_payment.cast("int")),
        cents=RunningSum(F.when(is_payment, to_cents(F.col("amount")))),
    )
    in_window = is_within(F.col("previous.arrival"), arrival, rule.within)
    return (
        running_totals.filter("large")
        .groupBy("record_id", "account_id")
        .agg(
            F.bool_or(is_payment & F.col("previous.small") & in_window).alias(
                "alerted"
            ),
            F.expr("sum(if(is_payment, -n, n)) AS later_n"),
            from_cents(F.expr("sum(if(is_payment, -cents, cents))")).alias(
                "later_total"
            ),
        )
        .filter("alerted")
        .drop("alerted")
    )


def fraud_alerts_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return small-then-large payment pairs by event time, regardless of arrival time."""
    gap_micros = elapsed_micros(F.col("previous.ts"), F.col("ts"))
    return find_alerts(PAYMENTS.load(spark, data_dir), "ts").select(
        "record_id",
        "account_id",
        F.col("previous.record_id").alias("small_record_id"),
        floor_div(gap_micros, 1000).alias("gap_ms"),
    )


def small_payment_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each small payment's outcome: alerted, rearmed, cleared, expired or pending."""
    payments = account_payments(PAYMENTS.load(spark, data_dir))
    return pair_outcomes(payments, DEFAULT_RULE.pattern()).selectExpr(
        "record_id",
        "account_id",
        "if(outcome = 'matched', 'alerted', outcome) AS outcome",
        "next.record_id AS next_record_id",
    )


def fraud_clock_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare alerts by arrival and event time to show which ones late data suppresses or adds."""
    return compare_clocks(PAYMENTS.load(spark, data_dir))


def fraud_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts of 48 rule variants, and how many analysts confirmed or refuted."""
    return backtest_rules(
        PAYMENTS.load(spark, data_dir), FRAUD_REVIEWS.load(spark, data_dir)
    )


def probe_run_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect card testing: large payments that follow two or more consecutive small ones."""
    return find_probe_runs(PAYMENTS.load(spark, data_dir))


def spend_after_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account's spend in the hour after each alert."""
    return aggregate_post_alert_payments(PAYMENTS.load(spark, data_dir))
