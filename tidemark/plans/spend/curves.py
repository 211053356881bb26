"""Cumulative spend per payment and per hour, and hourly spike detection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.money import from_cents, to_cents
from tidemark.functions.times import DAY, HOUR, bucket_number, bucket_start, utc_hour
from tidemark.operators.ordering import scan
from tidemark.operators.scans import RunningSum
from tidemark.plans.spend.report import clean_payments_with_hour, clean_payments
from tidemark.sources.tables import PAYMENTS


def compute_daily_spend_curves(payments: DataFrame) -> DataFrame:
    """Return hourly and running totals for all 24 hours of each day an account made a payment.

    Each window partition holds only a day's active hours, so at most 24 rows. Empty hours are
    gap-filled afterwards by exploding those rows, so they are never shuffled or sorted.
    """
    event_time = F.col("ts")
    day_window = Window.partitionBy("account_id", "day").orderBy("active_hour")
    gap_fill_columns = {
        "so_far": F.sum("cents").over(day_window),
        "first": F.when(F.row_number().over(day_window) == 1, 0).otherwise(
            F.col("active_hour")
        ),
        "last": F.lead("active_hour", default=24).over(day_window) - 1,
    }
    return (
        clean_payments(payments)
        .withColumns(
            {"day": bucket_number(event_time, DAY), "active_hour": utc_hour(event_time)}
        )
        .groupBy("account_id", "day", "active_hour")
        .agg(F.sum("cents").alias("cents"))
        .withColumns(gap_fill_columns)
        .withColumn("hour", F.explode(F.sequence("first", "last")))
        .select(
            "account_id",
            bucket_start(F.expr("day * 24 + hour"), HOUR).alias("hour_start"),
            from_cents(F.expr("if(hour = active_hour, cents, 0)")).alias("total"),
            from_cents(F.expr("if(hour >= active_hour, so_far, 0)")).alias(
                "day_total_so_far"
            ),
        )
    )


def find_spikes(
    payments: DataFrame, factor: int = 5, min_earlier_hours: int = 5
) -> DataFrame:
    """Return hours whose total exceeds ``factor`` times the account's mean over prior active hours.

    The window runs over hourly sums, so partition size is bounded by the number of hours,
    regardless of an account's payment volume.
    """
    history_window = (
        Window.partitionBy("account_id")
        .orderBy("hour_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history_columns = {
        "earlier_hours": F.count("*").over(history_window),
        "earlier_cents": F.sum("cents").over(history_window),
    }
    return (
        clean_payments_with_hour(payments)
        .groupBy("account_id", "hour_start")
        .agg(F.sum("cents").alias("cents"))
        .withColumns(history_columns)
        .filter(f"earlier_hours >= {min_earlier_hours} AND earlier_cents > 0")
        .filter(f"cents * earlier_hours > {factor} * earlier_cents")
        .select(
            "account_id",
            "hour_start",
            from_cents(F.col("cents")).alias("total"),
            "earlier_hours",
            from_cents(F.expr("earlier_cents / earlier_hours")).alias("baseline"),
        )
    )


def account_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with its account's running total in event-time order."""
    payments = PAYMENTS.load(spark, data_dir).filter(
        "account_id IS NOT NULL AND ts IS NOT NULL"
    )
    running_sum = RunningSum(to_cents(F.col("amount")))
    return scan(
        payments, ["account_id"], ["ts", "record_id"], cents=running_sum
    ).select(
        "record_id", "account_id", from_cents(F.col("cents")).alias("running_total")
    )


def intraday_cumulative_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily cumulative spend curves, with zero totals for hours without payments."""
    return compute_daily_spend_curves(PAYMENTS.load(spark, data_dir))


def hourly_spend_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which an account spent more than five times its baseline."""
    return find_spikes(PAYMENTS.load(spark, data_dir))
