"""Restore event-time order per source using a keyed process function with map state and timers."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.readings.flushes import COMPLETE_READINGS_SOURCE, TIMER_MS
from tidemark.plans.readings.windows import WATERMARK_DELAY_MS, ARRIVAL_ORDER
from tidemark.sinks.folders import Output
from tidemark.sources.feeds import read_feed
from tidemark.sources.tables import TIMED_READINGS
from tidemark.streaming.keyed import KeyContext, KeyedProcessFunction, run_in_event_time
from tidemark.streaming.replay import replay_in_order
from tidemark.streaming.runs import StreamRun

REORDERED_OUTPUT = Output(
    "reordered",
    "reading_id bigint, source_id bigint, watermark_ms bigint, late boolean, total bigint",
)


class EventTimeReorderer(KeyedProcessFunction):
    """Buffer readings until their timers fire to compute per-source running sums in event order.

    If the watermark has already reached a reading's timer, it is emitted immediately as late.
    """

    state_schema = "total bigint"
    map_schemas = ("due bigint", "readings array<array<bigint>>")
    output_schema = REORDERED_OUTPUT.schema

    def __init__(self, hold_ms: int):
        self._hold_ms = hold_ms

    def on_record(self, record: Any, context: KeyContext) -> None:
        due_ms = record.event_ms + self._hold_ms
        if context.watermark is not None and due_ms <= context.watermark:
            context.emit(record.reading_id, *context.key, context.watermark, True, None)
            return
        [buffer] = context.entries.setdefault((due_ms,), ([],))
        buffer.append([record.reading_id, record.num, context.watermark])
        context.set_timer(due_ms)

    def on_timer(self, context: KeyContext) -> None:
        [total], [buffer] = context.state or [0], context.entries.pop((context.now,))
        for reading_id, num, watermark in sorted(
            buffer, key=lambda reading: reading[0]
        ):
            total += num
            context.emit(reading_id, *context.key, watermark, False, total)
        context.state = (total,)


def run_reordering(
    spark: SparkSession,
    run: StreamRun,
    hold_ms: int = TIMER_MS,
    delay_ms: int = WATERMARK_DELAY_MS,
) -> None:
    """Compute each source's running sum in event-time order and flag late readings."""
    run_in_event_time(
        COMPLETE_READINGS_SOURCE.pruned(read_feed(spark, TIMED_READINGS, run)),
        EventTimeReorderer(hold_ms),
        REORDERED_OUTPUT,
        run,
        keys=["source_id"],
        order=ARRIVAL_ORDER,
        time="event_ms",
        delay=delay_ms,
    )


def stream_user_function_reorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its watermark and, unless late, its source's event-time running sum."""
    run = replay_in_order(spark, data_dir, COMPLETE_READINGS_SOURCE, run_reordering)
    return REORDERED_OUTPUT.read(spark, run.output)
