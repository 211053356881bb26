"""Sessionize readings into bursts using a keyed process function with state and timers."""

from datetime import timedelta
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.integers import zero_if_null
from tidemark.functions.times import bucket_number, to_micros
from tidemark.sinks.folders import Output
from tidemark.sources.feeds import read_feed
from tidemark.sources.tables import READINGS
from tidemark.streaming.keyed import (
    KeyContext,
    KeyedProcessFunction,
    combine_map_side,
    process_by_key,
)
from tidemark.streaming.replay import replay_in_order
from tidemark.streaming.runs import StreamRun, write_stream

BURSTS_OUTPUT = Output(
    "bursts",
    "source_id bigint, first_arrival timestamp, last_arrival timestamp, n bigint, total bigint",
)

SESSION_GAP = timedelta(seconds=3)


class BurstAggregator(KeyedProcessFunction):
    """Merge partial aggregates into a source's current burst and emit it once the source is idle."""

    state_schema = (
        "first_arrival timestamp, last_arrival timestamp, n bigint, total bigint"
    )
    output_schema = BURSTS_OUTPUT.schema

    def __init__(self, silence: timedelta):
        self._silence = to_micros(silence)

    def on_record(self, record: Any, context: KeyContext) -> None:
        first_arrival, last_arrival, count, total = context.state or (
            context.now,
            context.now,
            0,
            0,
        )
        context.delete_timer(last_arrival + self._silence)
        last_arrival = max(last_arrival, record.last_arrival)
        context.state = (
            first_arrival,
            last_arrival,
            count + record.n,
            total + record.total,
        )
        context.set_timer(last_arrival + self._silence)

    def on_timer(self, context: KeyContext) -> None:
        context.emit(*context.key, *context.state)
        context.clear_state()


def run_burst_sums(
    spark: SparkSession, run: StreamRun, silence: timedelta = SESSION_GAP
) -> None:
    """Emit each source's burst of readings once it has been idle for the session gap ``silence``.

    Readings in the same ``silence``-wide bucket always belong to one burst. They are pre-aggregated
    before the shuffle, so handler cost scales with a source's active time, not its row count.
    """
    arrival = F.col("arrival")
    readings = read_feed(spark, READINGS, run).filter("source_id IS NOT NULL")
    partial_aggregates = readings.select(
        "source_id",
        bucket_number(arrival, silence).alias("period"),
        "arrival",
        arrival.alias("last_arrival"),
        F.expr("1L AS n"),
        zero_if_null(F.col("num")).alias("total"),
    )
    bursts = process_by_key(
        combine_map_side(partial_aggregates, _aggregate_by_period),
        BurstAggregator(silence),
        run,
        keys=["source_id"],
        clock="arrival",
    )
    write_stream(bursts, BURSTS_OUTPUT, run)


def stream_user_function_idle_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's bursts, closed by three seconds of inactivity or the end of input."""
    run = replay_in_order(spark, data_dir, READINGS, run_burst_sums)
    return BURSTS_OUTPUT.read(spark, run.output)


def _aggregate_by_period(stretches: pa.Table) -> pa.Table:
    aggregates = [
        ("arrival", "min"),
        ("last_arrival", "max"),
        ("n", "sum"),
        ("total", "sum"),
    ]
    grouped = stretches.group_by(["source_id", "period"], use_threads=False)
    return grouped.aggregate(aggregates).rename_columns(stretches.column_names)
