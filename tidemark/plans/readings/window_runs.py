"""Statistics that require all rows of a window: the median and the longest increasing run."""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.user_functions import apply_to_windows
from tidemark.plans.readings.windows import (
    WATERMARK_DELAY_MS,
    ARRIVAL_ORDER,
    LATE_READINGS_OUTPUT,
    WINDOW_MS,
)
from tidemark.sinks.folders import Output
from tidemark.sources.feeds import read_feed
from tidemark.sources.tables import TIMED_READINGS
from tidemark.streaming.replay import replay_in_order
from tidemark.streaming.runs import StreamRun
from tidemark.streaming.stateful import close_windows
from tidemark.streaming.steps import MicroBatch, process_micro_batches

WINDOW_STATS_OUTPUT = Output(
    "windows", "window_start_ms bigint, n bigint, median_num int, longest_rise bigint"
)

EVENT_ORDER = ["event_ms", "reading_id"]


def describe_window(
    start: int, end: int, readings: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield a window's start, row count, lower median and longest strictly increasing run length.

    Only one batch and a count per distinct value are held in memory at a time.
    """
    counts = Counter()
    longest_run = 0
    current_run = 0
    previous_value = np.inf
    for batch in readings:
        values = batch["num"].to_numpy()
        counts.update(dict(zip(*np.unique(values, return_counts=True))))
        run_starts = np.flatnonzero(np.diff(values, prepend=float(previous_value)) <= 0)
        run_lengths = np.diff(run_starts, prepend=-current_run, append=len(values))
        longest_run = max(longest_run, run_lengths.max())
        current_run = run_lengths[-1]
        previous_value = values[-1]
    distinct_values = sorted(counts)
    cumulative_counts = np.cumsum([counts[value] for value in distinct_values])
    median = distinct_values[
        cumulative_counts.searchsorted((cumulative_counts[-1] + 1) // 2)
    ]
    yield start, cumulative_counts[-1], median, longest_run


def compute_window_stats(readings: DataFrame) -> DataFrame:
    """Compute per-window statistics over the readings with a non-null value."""
    valid_readings = readings.filter("num IS NOT NULL").select(*EVENT_ORDER, "num")
    schema = WINDOW_STATS_OUTPUT.schema
    return apply_to_windows(
        valid_readings, "event_ms", WINDOW_MS, describe_window, schema, EVENT_ORDER
    )


def run_window_runs(
    spark: SparkSession, run: StreamRun, delay_ms: int = WATERMARK_DELAY_MS
) -> None:
    """Emit statistics as the watermark closes each window, routing late readings to a side output."""
    readings = read_feed(spark, TIMED_READINGS, run).dropna(subset=["num", "event_ms"])

    def select_state_columns(buffered: DataFrame) -> DataFrame:
        return buffered.select("window_start", *EVENT_ORDER, "num")

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        closed, late = close_windows(
            batch_df,
            batch,
            "event_ms",
            ARRIVAL_ORDER,
            WINDOW_MS,
            delay_ms,
            select_state_columns,
        )
        batch.emit(WINDOW_STATS_OUTPUT, compute_window_stats(closed))
        batch.emit(
            LATE_READINGS_OUTPUT, late.withColumnRenamed("watermark", "watermark_ms")
        )

    process_micro_batches(
        readings,
        process_batch,
        run,
        order=ARRIVAL_ORDER,
        event_time="event_ms",
        sees_end=True,
    )


def user_function_window_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, median and longest increasing run per four-second event-time window."""
    return compute_window_stats(TIMED_READINGS.load(spark, data_dir))


def stream_window_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's statistics as of the time the watermark closed it."""
    run = replay_in_order(spark, data_dir, TIMED_READINGS, run_window_runs)
    return WINDOW_STATS_OUTPUT.read(spark, run.output)
