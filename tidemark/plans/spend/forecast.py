"""A forecast of total hourly spend based on daily and weekly seasonality."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tidemark.functions.integers import floor_div
from tidemark.functions.money import from_cents
from tidemark.functions.times import HOUR, bucket_number, bucket_start
from tidemark.plans.spend.report import clean_payments
from tidemark.sources.tables import PAYMENTS
from tidemark.storage import materialize

FORECAST_CUTOFF = datetime(2024, 1, 13, tzinfo=UTC)
HORIZON_HOURS = 48
HALF_LIFE = timedelta(weeks=4)

# Huber estimator: downweight hours whose residual exceeds this multiple of the median residual.
HUBER_DELTA = 2.0
HUBER_ITERATIONS = 2
# Weight of the prior, in hours of data, that shrinks each weekday's level toward the average day.
PRIOR_HOURS = 1.0


def forecast_spend(
    payments: DataFrame,
    cutoff: datetime,
    horizon_hours: int = HORIZON_HOURS,
    half_life: timedelta = HALF_LIFE,
) -> DataFrame:
    """Forecast hourly totals for ``horizon_hours`` from ``cutoff``, using only earlier arrivals.

    The forecast is an hour-of-day profile multiplied by a day-of-week level. Both are initialized
    to medians and refined with a Huber estimator over all observed hours, whose weights decay
    exponentially with the given ``half_life``. The payments are scanned once.
    """
    cutoff_hour = int(cutoff.timestamp()) // 3600
    future = payments.sparkSession.range(
        cutoff_hour, cutoff_hour + horizon_hours, numPartitions=1
    ).toDF("hour")
    series = _build_hourly_history(payments, cutoff, cutoff_hour).unionByName(
        future, allowMissingColumns=True
    )

    hour_window = Window.partitionBy(F.pmod("hour", F.lit(24)))
    weekday_window = Window.partitionBy(F.pmod(floor_div(F.col("hour"), 24), F.lit(7)))
    cents = F.col("cents")
    profile = F.col("profile")
    level = F.col("level")
    recency_weight = F.when(
        cents.isNotNull(),
        F.pow(0.5, (cutoff_hour - F.col("hour")) / (half_life / HOUR)),
    )
    # Scale the residual, because the noise in a sum of payments grows with its square root.
    residual = F.abs(cents - profile * level) / F.sqrt(profile * level + 1)
    huber_threshold = HUBER_DELTA * F.greatest(
        F.median(residual).over(weekday_window), F.lit(1.0)
    )
    weight = recency_weight * huber_threshold / F.greatest(residual, huber_threshold)
    total_weight = F.coalesce(F.sum("weight").over(weekday_window), F.lit(0.0))
    shrunk_level = (
        total_weight * _safe_ratio(cents, profile, weekday_window, 1) + PRIOR_HOURS
    ) / (total_weight + PRIOR_HOURS)

    median_level = F.median(F.try_divide(cents, profile)).over(weekday_window)
    series = series.withColumn("profile", F.median(cents).over(hour_window))
    series = series.withColumn("level", F.coalesce(median_level, F.lit(1.0)))
    for _ in range(HUBER_ITERATIONS):
        series = (
            series.withColumn("weight", weight)
            .withColumn("profile", _safe_ratio(cents, level, hour_window, 0))
            .withColumn("level", shrunk_level)
        )
    return series.filter(F.col("hour") >= cutoff_hour).select(
        bucket_start(F.col("hour"), HOUR).alias("hour_start"),
        from_cents(profile * level).alias("forecast"),
    )


def run_spend_forecast(
    spark: SparkSession, payments: str, output: str, cutoff: datetime
) -> None:
    """Write a two-day hourly spend forecast starting at ``cutoff`` to a new directory."""
    forecast_spend(PAYMENTS.read(spark, payments), cutoff).write.parquet(output)


def hourly_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast total hourly spend for the two days starting at ``FORECAST_CUTOFF``."""
    return forecast_spend(PAYMENTS.load(spark, data_dir), FORECAST_CUTOFF)


def _safe_ratio(
    numerator: Column, denominator: Column, window: WindowSpec, default: float
) -> Column:
    numerator, denominator = (
        F.sum(F.col("weight") * column).over(window)
        for column in (numerator, denominator)
    )
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(default))


def _build_hourly_history(
    payments: DataFrame, cutoff: datetime, end_hour: int
) -> DataFrame:
    """Return total ``cents`` for every ``hour`` from the feed's first arrival to its last.

    Hours outside that range are treated as unobserved, even if late or clock-skewed payments
    have event times in them.
    """
    arrival_hour = bucket_number(F.col("arrival"), HOUR)
    hourly_sums = materialize(
        clean_payments(payments)
        .filter(F.col("arrival") < F.lit(cutoff))
        .groupBy(bucket_number(F.col("ts"), HOUR).alias("hour"))
        .agg(F.sum("cents"), F.min(arrival_hour), F.max(arrival_hour))
        .toDF("hour", "cents", "first", "last")
    )
    observed_hours = hourly_sums.select(
        F.explode(F.sequence(F.min("first"), F.max("last"))).alias("hour")
    )
    gap_filled = observed_hours.filter(F.col("hour") < end_hour).join(
        hourly_sums, "hour", "left"
    )
    return gap_filled.selectExpr("hour", "greatest(cents, 0) AS cents")
