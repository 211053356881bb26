"""User-defined per-key processing, built on ``transformWithState`` state variables and timers.

Handlers work with plain Python values. All timestamps in records, state, timers and output are
integer microseconds since the epoch, so no time zone conversion is involved.
"""

from abc import ABC, abstractmethod
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from copy import deepcopy
from dataclasses import replace
from datetime import timedelta
from functools import partial
from heapq import heappop, heappush
from itertools import zip_longest
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import (
    ExpiredTimerInfo,
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from tidemark.operators.watermarks import with_high_water_mark
from tidemark.sinks.folders import BatchFolderSink, Output
from tidemark.streaming.packs import KEY_HASH, PACK_COLUMNS, ROWS_PER_PACK, pack, unpack
from tidemark.streaming.runs import StreamRun, write_stream
from tidemark.streaming.steps import MicroBatch, process_micro_batches
from tidemark.streaming.windows import END_OF_TIME, with_watermark

COMBINE_BUFFER_ROWS = 500_000
RELAY_POLL = timedelta(milliseconds=100)

# Spark tracks event time in whole milliseconds from 0, so each clock tick is encoded as one
# millisecond, offset by this value. This keeps timers exact for timestamps from 1907 to 2103.
CLOCK_ORIGIN = 2 * 10**15


class KeyContext:
    """Gives a handler access to one key's state, timers and output.

    Attributes:
        state: A tuple matching the function's state schema, or None. Assign to it to update it.
        entries: The key's map state, from tuples to tuples, if the function declares one.
        timers: The expiry times of the registered timers.
        now: The time of the record or timer being handled.
        watermark: The current watermark, or None before the clock has started. A record is late
            if ``now`` is less than this.
    """

    def __init__(
        self, key: tuple, state: tuple | None, entries: dict, timers: set[int]
    ):
        self.key = key
        self.state = state
        self.entries = entries
        self.timers = timers
        self.now: int | None = None
        self.watermark: int | None = None
        self.emitted: list[tuple] = []
        self._by_time = sorted(timers)

    def emit(self, *values: Any) -> None:
        self.emitted.append(values)

    def set_timer(self, expiry_time: int) -> None:
        self.timers.add(expiry_time)
        heappush(self._by_time, expiry_time)

    def delete_timer(self, expiry_time: int) -> None:
        self.timers.discard(expiry_time)

    def clear_state(self) -> None:
        self.state = None

    def advance(
        self, time: int | None, on_timer: Callable[["KeyContext"], None]
    ) -> None:
        """Advance the watermark to ``time`` and fire expired timers in order."""
        if time is not None:
            self.watermark = (
                time if self.watermark is None else max(self.watermark, time)
            )
            while self._by_time and self._by_time[0] <= self.watermark:
                if (expiry_time := heappop(self._by_time)) in self.timers:
                    self.timers.remove(expiry_time)
                    self.now = expiry_time
                    on_timer(self)


class KeyedProcessFunction(ABC):
    """Base class for per-key record and timer handlers.

    Subclasses declare their schemas as DDL strings. Those that use ``entries`` must also set
    ``map_schemas`` to the map state's key schema and value schema.
    """

    state_schema: str
    output_schema: str
    map_schemas: tuple[str, str] | None = None

    @abstractmethod
    def on_record(self, record: Any, context: KeyContext) -> None:
        """Handle a record, which is a named tuple of the stream's columns."""

    def on_timer(self, context: KeyContext) -> None:
        """Handle the timer that was set for ``context.now``."""


def process_by_key(
    stream: DataFrame,
    function: KeyedProcessFunction,
    run: StreamRun,
    *,
    keys: Sequence[str],
    order: Sequence[str] = (),
    clock: str | None = None,
    clock_after: str | None = None,
) -> DataFrame:
    """Apply ``function`` to each key's records, sorted by ``clock`` then ``order``, nulls first.

    A timer fires before any record of its key at or after its expiry time, and also fires while
    the key is idle. ``clock`` names a timestamp or integer column. The watermark is its maximum
    across all keys, or that of ``clock_after`` if given, and all timers fire at the end of the
    input. Late records are processed like any other. Without ``clock``, processing time is used
    at millisecond precision, and the job must be run with ``wall_clock``.

    Timers that have expired by the ``clock_after`` of a key's last record fire in the same
    micro-batch, so neither they nor the entries they remove are written to the state store.

    Handlers run sequentially, and a key's packed records and results for one micro-batch are held
    in memory. Pre-aggregate hot keys with ``combine_map_side``, or limit the micro-batch size.
    """
    records_df = stream.withColumns(
        {name: F.unix_micros(name) for name in _get_timestamp_columns(stream.schema)}
    )
    if clock is not None:
        encoded_time = F.timestamp_millis(
            F.greatest(F.col(clock_after or clock) + CLOCK_ORIGIN, F.lit(0))
        )
        if clock in _get_timestamp_columns(stream.schema):
            run = replace(run, slack=run.slack * 1000)
        # Drop the event time column, since Spark only filters out late rows when it is present.
        records_df = with_watermark(
            records_df.withColumn("_time", encoded_time), "_time", run
        ).drop("_time")

    output_schema = StructType.fromDDL(function.output_schema)
    slack = run.slack // timedelta(milliseconds=1)
    processor = _KeyedStateProcessor(
        function, stream.columns, order, clock, clock_after, slack
    )
    packed_df = _pack_records(records_df, keys, processor.order)
    arrays_df = packed_df.groupBy(*keys).transformWithState(
        processor,
        _to_array_schema(processor.output_schema),
        outputMode="Append",
        timeMode="ProcessingTime" if clock is None else "EventTime",
    )
    results_df = arrays_df.select(F.inline(F.arrays_zip(*arrays_df.columns))).toDF(
        *output_schema.names
    )
    return results_df.withColumns(
        {
            name: F.timestamp_micros(name)
            for name in _get_timestamp_columns(output_schema)
        }
    )


def run_in_event_time(
    stream: DataFrame,
    function: KeyedProcessFunction,
    output: Output,
    run: StreamRun,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    time: str,
    delay: int,
) -> None:
    """Run ``function`` on a stream that arrives in ``order`` with out-of-order event ``time``.

    Each record gets its own watermark: the maximum event time of all preceding records, across
    keys, minus ``delay``. Lateness and timer firing are therefore independent of micro-batch
    boundaries. Spark's watermark only advances between micro-batches, so one query adds the
    per-record watermarks and relays each micro-batch to a second, stateful query.
    """
    spark = stream.sparkSession
    relay_sink = BatchFolderSink(spark, f"{run.restart}/stamped")

    def run_watermark_query(await_downstream: Callable[[], None]) -> None:
        def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
            high_water_df = with_high_water_mark(
                batch_df, time, order, batch.high_water.before
            )
            watermark_before = F.col("high_water_before") - delay
            watermark_after = F.lit(batch.high_water.after).cast("bigint") - delay
            watermark_columns = watermark_before.alias(
                "watermark"
            ), watermark_after.alias("watermark_after")
            relay_sink.publish(
                batch.number,
                high_water_df.select(*batch_df.columns, *watermark_columns),
            )
            await_downstream()
            # Keep the current batch for now, so a replay after a crash does not relay it twice.
            relay_sink.retire(batch.number - 1)

        watermark_run = replace(run, output=None)
        process_micro_batches(
            stream,
            process_batch,
            watermark_run,
            order=order,
            event_time=time,
            sees_end=True,
        )

    relay_sink.create()
    schema = f"{stream.schema.toNullable().toDDL()}, watermark bigint, watermark_after bigint"
    # File listing can race with the deletion of a batch that has already been processed.
    reader = spark.readStream.options(recursiveFileLookup=True, ignoreMissingFiles=True)
    keyed_run = replace(
        run,
        restart=f"{run.restart}/keyed",
        poll_every=RELAY_POLL,
        feeder=run_watermark_query,
    )
    results_df = process_by_key(
        reader.schema(schema).parquet(relay_sink.path),
        function,
        keyed_run,
        keys=keys,
        order=order,
        clock="watermark",
        clock_after="watermark_after",
    )
    write_stream(results_df, output, keyed_run)


def combine_map_side(
    stream: DataFrame, combine: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Pre-aggregate a stream before the shuffle, like Spark's own partial aggregation.

    ``combine`` receives an arbitrary subset of the rows and returns fewer, with the same schema.
    """
    return stream.mapInArrow(
        partial(_combine_batches, combine), stream.schema.toNullable()
    )


class _KeyedStateProcessor(StatefulProcessor):
    """Reads a key's state and timers once per micro-batch, and writes back the changes.

    Input rows contain packed records. Each output row holds many results, as one array per column.
    """

    def __init__(
        self,
        function: KeyedProcessFunction,
        columns: list[str],
        order: Sequence[str],
        clock: str | None,
        clock_after: str | None,
        slack: int,
    ):
        self.function, self.columns = function, columns
        self.order = [columns.index(name) for name in (clock, *order) if name]
        self.clock = clock
        self.clock_after = clock and clock_after
        self.slack = slack
        self.state_schema = _to_micros_schema(function.state_schema)
        self.output_schema = _to_micros_schema(function.output_schema)
        self.map_schemas = [
            _to_micros_schema(schema) for schema in function.map_schemas or ()
        ]

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._record = namedtuple("Record", self.columns)
        self._output = Row(*_to_array_schema(self.output_schema).names)
        self._state = handle.getValueState("state", self.state_schema)
        self._map = self.map_schemas and handle.getMapState(
            "entries", *self.map_schemas
        )
        self._woken: set[tuple] = set()

    def handleInputRows(
        self, key: tuple, rows: Iterable[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        state = self._state.get()
        entries = (
            {tuple(k): tuple(v) for k, v in self._map.iterator()} if self._map else {}
        )
        timers = set(map(self._from_spark, self._handle.listTimers()))
        context = KeyContext(
            tuple(key), state and tuple(state), deepcopy(entries), set(timers)
        )

        batch_time = self._reached(timerValues)
        context.advance(batch_time, self.function.on_timer)
        record, results = None, []
        for record in map(self._record._make, unpack(rows, self.order)):
            time = getattr(record, self.clock) if self.clock else batch_time
            context.advance(time, self.function.on_timer)
            context.now = time
            self.function.on_record(record, context)
            if len(context.emitted) >= ROWS_PER_PACK:
                results += self._take_emitted(context)
        context.advance(context.watermark, self.function.on_timer)
        context.advance(self._reached_after(record), self.function.on_timer)

        if context.state is not None:
            self._state.update(tuple(context.state))
        elif state is not None:
            self._state.clear()
        self._save_entries(entries, context.entries)
        for expiry_time in timers - context.timers:
            self._handle.deleteTimer(self._to_spark(expiry_time))
        for expiry_time in context.timers - timers:
            self._handle.registerTimer(self._to_spark(expiry_time))
        return iter(results + self._take_emitted(context))

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[Row]:
        """On a key's first expired timer, fire all due timers, including any set while firing."""
        if (key := tuple(key)) in self._woken:
            return iter(())
        self._woken.add(key)
        return self.handleInputRows(key, (), timerValues)

    def _take_emitted(self, context: KeyContext) -> list[Row]:
        results, names = [], self.output_schema.names
        for start in range(0, len(context.emitted), ROWS_PER_PACK):
            columns = zip_longest(
                names, *context.emitted[start : start + ROWS_PER_PACK]
            )
            results.append(self._output(*(values for _, *values in columns)))
        context.emitted.clear()
        return results

    def _save_entries(self, old_entries: dict, new_entries: dict) -> None:
        for map_key in old_entries.keys() - new_entries.keys():
            self._map.removeKey(map_key)
        for map_key, value in new_entries.items():
            if old_entries.get(map_key) != value:
                self._map.updateValue(map_key, value)

    def _reached(self, timer_values: TimerValues) -> int | None:
        if self.clock is None:
            return self._from_spark(timer_values.getCurrentProcessingTimeInMs())
        watermark = timer_values.getCurrentWatermarkInMs()
        return self._from_spark(watermark) if watermark > 0 else None

    def _reached_after(self, record: Any) -> int | None:
        """Return a lower bound on the next micro-batch's watermark, or None if unknown."""
        time_after = (
            getattr(record, self.clock_after) if record and self.clock_after else None
        )
        return None if time_after is None else time_after - self.slack

    def _from_spark(self, millis: int) -> int:
        return millis - CLOCK_ORIGIN if self.clock else millis * 1000

    def _to_spark(self, time: int) -> int:
        millis = time + CLOCK_ORIGIN if self.clock else -(-time // 1000)
        if not 0 < millis <= END_OF_TIME * 1000:
            raise OverflowError(f"no timer can be kept for {time}")
        return millis


def _pack_records(
    records_df: DataFrame, keys: Sequence[str], order: Sequence[int]
) -> DataFrame:
    key_schema = records_df.select(*keys).schema.toNullable()
    schema = StructType(
        [*key_schema, *(StructField(name, BinaryType()) for name in PACK_COLUMNS)]
    )
    hashed_df = records_df.withColumn(KEY_HASH, F.xxhash64(F.struct(*keys)))
    return hashed_df.mapInArrow(
        partial(_combine_batches, partial(pack, key_schema.names, order)), schema
    )


def _combine_batches(
    combine: Callable[[pa.Table], pa.Table], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= COMBINE_BUFFER_ROWS:
            yield from combine(pa.Table.from_batches(buffer)).to_batches()
            buffer, buffered_rows = [], 0
    if buffer:
        yield from combine(pa.Table.from_batches(buffer)).to_batches()


def _get_timestamp_columns(schema: StructType) -> list[str]:
    return [
        column.name for column in schema if column.dataType.typeName() == "timestamp"
    ]


def _to_array_schema(schema: StructType) -> StructType:
    array_types = (ArrayType(column.dataType) for column in schema)
    return StructType(
        [StructField(f"column_{i}", dtype) for i, dtype in enumerate(array_types)]
    )


def _to_micros_schema(ddl: str) -> StructType:
    schema = StructType.fromDDL(ddl)
    long_fields = {
        name: StructField(name, LongType()) for name in _get_timestamp_columns(schema)
    }
    return StructType([long_fields.get(column.name, column) for column in schema])
