"""Reports for tuning the small and large payment thresholds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.money import from_cents, is_finite, to_cents
from tidemark.functions.times import utc_date
from tidemark.operators.outliers import trim_outliers
from tidemark.plans.fraud.rule import DEFAULT_RULE
from tidemark.sources.tables import PAYMENTS

PERCENTILES = (1, 5, 50, 95, 99)
QUANTILE_ACCURACY = 4_000
OUTLIER_FACTOR = 4


def amount_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum each account's payments by amount band: small, middle, large or unknown."""
    amount = F.col("amount")
    band = (
        F.when(DEFAULT_RULE.is_small(), "small")
        .when(DEFAULT_RULE.is_large(), "large")
        .when(is_finite(amount), "middle")
        .otherwise("unknown")
    )
    return (
        PAYMENTS.load(spark, data_dir)
        .groupBy("account_id", band.alias("band"))
        .agg(
            F.count("*").alias("n"), from_cents(F.sum(to_cents(amount))).alias("total")
        )
    )


def daily_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amount percentiles per arrival date, to check the thresholds remain in the tails.

    Uses mergeable sketches, with a relative rank error of at most ``1 / QUANTILE_ACCURACY``.
    """
    fractions = [percentile / 100 for percentile in PERCENTILES]
    return (
        PAYMENTS.load(spark, data_dir)
        .filter(is_finite(F.col("amount")))
        .groupBy(utc_date(F.col("arrival")).alias("arrival_date"))
        .agg(
            F.count("*").alias("n"),
            F.lit(list(PERCENTILES)).alias("pct"),
            F.percentile_approx("amount", fractions, QUANTILE_ACCURACY).alias("amount"),
        )
        .select("arrival_date", "n", F.inline(F.arrays_zip("pct", "amount")))
        .select("arrival_date", "pct", "n", "amount")
    )


def account_large_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's large-payment threshold: four times its mean, excluding outliers."""
    purchases = (
        PAYMENTS.load(spark, data_dir)
        .filter("account_id IS NOT NULL AND amount > 0")
        .filter(is_finite(F.col("amount")))
        .select("account_id", to_cents(F.col("amount")).alias("cents"))
    )
    return trim_outliers(purchases, ["account_id"], "cents", OUTLIER_FACTOR).select(
        "account_id",
        "kept",
        "removed",
        F.col("trims").alias("rounds"),
        from_cents(F.expr(f"{OUTLIER_FACTOR} * total / kept")).alias("large_above"),
    )
