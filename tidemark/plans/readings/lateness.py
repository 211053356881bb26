"""Lateness reports on the stored timed readings, for choosing a watermark delay."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.integers import floor_div, floor_to
from tidemark.operators.watermarks import with_high_water_mark
from tidemark.plans.readings.flushes import BUCKET_MS
from tidemark.plans.readings.windows import WINDOW_MS
from tidemark.sources.tables import TIMED_READINGS

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 500


def backtest_watermark_delays(
    readings: DataFrame,
    delays_ms: Sequence[int] = (0, 400, 800, 3_000, 60_000, 600_000),
    width_ms: int = WINDOW_MS,
) -> DataFrame:
    """Count readings ``behind`` the watermark, ``dropped`` readings and affected windows per delay.

    All delays are evaluated in one aggregation per window, so readings are not replicated per delay.
    """
    delay_structs_sql = ", ".join(f"""struct(
            {delay}L AS delay_ms,
            count_if(event_ms < high_water_before - {delay}) AS behind,
            count_if(window_start + {width_ms} <= high_water_before - {delay}) AS dropped
        )""" for delay in delays_ms)
    window_counts = (
        _with_readings_high_water_mark(readings, "event_ms")
        .withColumn("window_start", floor_to(F.col("event_ms"), width_ms))
        .groupBy("window_start")
        .agg(F.count("*").alias("n"), F.expr(f"array({delay_structs_sql}) AS delays"))
        .selectExpr("n", "inline(delays)")
    )
    count_columns = ("n", "behind", "dropped")
    zero_counts = readings.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(delays_ms))).alias("delay_ms"),
        *(F.lit(0).alias(name) for name in count_columns),
    )
    return (
        window_counts.unionByName(zero_counts)
        .groupBy("delay_ms")
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            F.expr("count_if(dropped > 0) AS windows_hit"),
        )
    )


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with the maximum event time so far and its lateness relative to it."""
    return _with_readings_high_water_mark(
        TIMED_READINGS.load(spark, data_dir)
    ).selectExpr(
        "reading_id",
        "high_water AS high_water_ms",
        "high_water - event_ms AS lateness_ms",
    )


def watermark_bucket_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reading count, sum and late count per source and watermark at arrival."""
    return (
        _with_readings_high_water_mark(
            TIMED_READINGS.load(spark, data_dir), "source_id", "num", "event_ms"
        )
        .withColumn("bucket_no", floor_div(F.col("high_water_before"), BUCKET_MS))
        .groupBy("source_id", "bucket_no")
        .agg(
            F.count("*").alias("n"),
            F.sum("num").alias("total"),
            F.expr(f"count_if(event_ms < bucket_no * {BUCKET_MS}) AS late_n"),
        )
    )


def watermark_delay_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest data loss in four-second windows for watermark delays from zero to ten minutes."""
    return backtest_watermark_delays(TIMED_READINGS.load(spark, data_dir))


def source_lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's lag behind the high-water mark: exact max, approximate p50 and p95."""
    quantiles = F.percentile_approx("lateness", [0.5, 0.95], QUANTILE_ACCURACY)
    return (
        _with_readings_high_water_mark(
            TIMED_READINGS.load(spark, data_dir), "source_id", "event_ms"
        )
        .withColumn("lateness", F.expr("high_water - event_ms"))
        .groupBy("source_id")
        .agg(
            F.count("*").alias("n"),
            F.max("lateness").alias("max_ms"),
            quantiles[0].alias("p50_ms"),
            quantiles[1].alias("p95_ms"),
        )
    )


def _with_readings_high_water_mark(
    readings: DataFrame, *required_columns: str
) -> DataFrame:
    """Drop readings with a null in any of ``required_columns``, then add the high-water mark."""
    for name in required_columns:
        readings = readings.filter(F.isnotnull(name))
    return with_high_water_mark(readings, "event_ms", TIMED_READINGS.arrival_order)
