"""The impact of late and duplicate payments on the accuracy of the spend report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.money import from_cents
from tidemark.functions.times import HOUR, add_duration, elapsed_micros, utc_date
from tidemark.operators.patterns import flag_repeats
from tidemark.plans.payments.routing import PAYMENT_NATURAL_KEY, DEDUP_WINDOW
from tidemark.plans.spend.report import clean_payments_with_hour, clean_payments
from tidemark.sources.tables import PAYMENTS


def backtest_publish_delays(
    payments: DataFrame,
    delays_seconds: Sequence[int] = (0, 60, 600, 3_600, 21_600, 86_400),
) -> DataFrame:
    """Measure what the hourly report would miss for each publish delay after the end of an hour.

    ``missed_payments`` counts the payments arriving after publication, and ``restated_rows``
    counts how many of the ``report_rows`` they would change.
    """
    missed_per_delay_sql = ", ".join(
        f"struct({delay} AS wait_seconds, count_if(overdue_us >= {delay}L * 1000000) AS missed)"
        for delay in delays_seconds
    )
    lateness_us = elapsed_micros(
        add_duration(F.col("hour_start"), HOUR), F.col("arrival")
    )
    return (
        clean_payments_with_hour(payments)
        .withColumn("overdue_us", lateness_us)
        .groupBy("account_id", "hour_start")
        .agg(F.expr(f"array({missed_per_delay_sql}) AS waits"))
        .select(F.inline("waits"))
        .groupBy("wait_seconds")
        .agg(
            F.count("*").alias("report_rows"),
            F.expr("count_if(missed > 0) AS restated_rows"),
            F.sum("missed").alias("missed_payments"),
        )
    )


def spend_report_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure report completeness at delays of up to a day, to help choose a publish delay."""
    return backtest_publish_delays(PAYMENTS.load(spark, data_dir))


def resend_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported count and total per UTC payment date, and the part due to duplicates."""
    payments = clean_payments(PAYMENTS.load(spark, data_dir))
    return (
        flag_repeats(
            payments, PAYMENT_NATURAL_KEY, PAYMENTS.arrival_order, DEDUP_WINDOW
        )
        .groupBy(utc_date(F.col("ts")).alias("spend_date"))
        .agg(
            F.count("*").alias("n"),
            from_cents(F.sum("cents")).alias("total"),
            F.count_if("is_repeat").alias("resent_n"),
            from_cents(F.expr("sum(if(is_repeat, cents, 0))")).alias("resent_total"),
        )
    )
