"""Event-time windows over out-of-order readings, with different strategies for late data."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.integers import floor_to, zero_if_null
from tidemark.functions.times import format_interval, to_millis
from tidemark.sinks.folders import Output
from tidemark.sources.feeds import read_feed
from tidemark.sources.tables import TIMED_READINGS
from tidemark.streaming.replay import replay_in_order, replay_in_place
from tidemark.streaming.runs import StreamRun, write_stream
from tidemark.streaming.stateful import close_windows
from tidemark.streaming.steps import MicroBatch, process_micro_batches
from tidemark.streaming.windows import aggregate_until_end, with_watermark

WINDOW_SUMS_OUTPUT = Output("windows", "window_start_ms bigint, n bigint, total bigint")
LATE_READINGS_OUTPUT = Output(
    "too_late", f"{TIMED_READINGS.schema}, watermark_ms bigint"
)
SOURCE_COUNTS_OUTPUT = Output(
    "windows", "source_id bigint, window_start_ms bigint, n bigint"
)

# Window size across all sources, watermark delay, and per-source window size.
WINDOW_MS = 4_000
WATERMARK_DELAY_MS = 800
SOURCE_WINDOW = timedelta(seconds=5)

ARRIVAL_ORDER = TIMED_READINGS.arrival_order


def run_global_windows(
    spark: SparkSession,
    run: StreamRun,
    aggregates: Sequence[Column] = (),
    width_ms: int = WINDOW_MS,
) -> None:
    """Aggregate readings per window across all sources, accepting late data until the input ends.

    ``aggregates`` are aliased columns. They default to the count ``n`` and the sum ``total``.
    """
    default_aggregates = [
        F.count("*").alias("n"),
        F.sum(zero_if_null(F.col("num"))).alias("total"),
    ]
    readings = _read_timed_readings(spark, run)
    windowed = readings.withColumn(
        "window_start_ms", floor_to(F.col("event_ms"), width_ms)
    )
    windows = aggregate_until_end(
        windowed, ["window_start_ms"], aggregates or default_aggregates, run
    )
    write_stream(windows, Output(WINDOW_SUMS_OUTPUT.name, windows.schema.toDDL()), run)


def run_closed_windows(
    spark: SparkSession,
    run: StreamRun,
    width_ms: int = WINDOW_MS,
    delay_ms: int = WATERMARK_DELAY_MS,
) -> None:
    """Emit each window once the watermark passes its end, routing late readings to a side output.

    The watermark lags the maximum event time by ``delay_ms`` and is updated on every reading.
    """
    readings = _read_timed_readings(spark, run)
    partial_sums = readings.withColumns(
        {"n": F.expr("1L"), "total": zero_if_null(F.col("num"))}
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("n", "total")]

    def sum_by_window(buffered: DataFrame) -> DataFrame:
        return buffered.groupBy("window_start").agg(*sum_exprs)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        closed, late = close_windows(
            batch_df,
            batch,
            "event_ms",
            ARRIVAL_ORDER,
            width_ms,
            delay_ms,
            sum_by_window,
        )
        batch.emit(
            WINDOW_SUMS_OUTPUT,
            closed.withColumnRenamed("window_start", "window_start_ms"),
        )
        batch.emit(
            LATE_READINGS_OUTPUT, late.withColumnRenamed("watermark", "watermark_ms")
        )

    process_micro_batches(
        partial_sums,
        process_batch,
        run,
        order=ARRIVAL_ORDER,
        event_time="event_ms",
        sees_end=True,
    )


def run_source_counts(
    spark: SparkSession,
    run: StreamRun,
    window: timedelta = SOURCE_WINDOW,
    delay: timedelta = timedelta(milliseconds=WATERMARK_DELAY_MS),
) -> None:
    """Count readings per source and window, using Spark's built-in watermark to bound the state.

    Readings more than ``delay`` behind the maximum event time may be dropped.
    """
    # Spark's watermark starts at the epoch, so shift by whole windows to avoid pre-epoch times.
    shift_ms = to_millis(window) * (timedelta(days=1_000_000) // window)
    readings = read_feed(spark, TIMED_READINGS, run).dropna(
        subset=["source_id", "event_ms"]
    )
    shifted = readings.selectExpr(
        "source_id", f"timestamp_millis(event_ms + {shift_ms}) AS time"
    )
    counts = (
        with_watermark(shifted, "time", run, delay)
        .groupBy("source_id", F.window("time", format_interval(window)))
        .agg(F.count("*").alias("n"))
        .withColumn("window_start_ms", F.unix_millis("window.start") - shift_ms)
    )
    write_stream(counts, SOURCE_COUNTS_OUTPUT, run)


def global_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and sum per four-second event-time window, including late readings."""
    run = replay_in_place(spark, data_dir, TIMED_READINGS, run_global_windows)
    return WINDOW_SUMS_OUTPUT.read(spark, run.output)


def stream_closed_window_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and sum per four-second window, finalized with an 800 ms watermark delay."""
    run = replay_in_order(spark, data_dir, TIMED_READINGS, run_closed_windows)
    return WINDOW_SUMS_OUTPUT.read(spark, run.output)


def stream_too_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that arrived after their window closed, with the watermark at arrival."""
    run = replay_in_order(spark, data_dir, TIMED_READINGS, run_closed_windows)
    return LATE_READINGS_OUTPUT.read(spark, run.output)


def stream_source_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per source and five-second event-time window, with an 800 ms watermark delay."""
    run = replay_in_order(spark, data_dir, TIMED_READINGS, run_source_counts)
    return SOURCE_COUNTS_OUTPUT.read(spark, run.output)


def _read_timed_readings(spark: SparkSession, run: StreamRun) -> DataFrame:
    return read_feed(spark, TIMED_READINGS, run).filter("event_ms IS NOT NULL")
