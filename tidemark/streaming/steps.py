"""Run streaming jobs as one batch computation per micro-batch.

Spark's keyed state sends all rows for a key to one task. That scales poorly for order-dependent
work with skewed keys, low-cardinality keys or no key at all. Such jobs run the library's batch
operators in ``foreachBatch`` instead and represent state as rows, such as pending payments or open
buckets. This state is passed to the next micro-batch through a Parquet folder under the restart
location. State that is retained indefinitely is stored by key instead, and each micro-batch
rewrites only the keys it contains.

A micro-batch reads only the state left by the previous batch and publishes each folder at most
once. Retries after a failure are therefore idempotent: no rows are lost or duplicated.
"""

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators.ordering import Position
from tidemark.operators.rows import split_by
from tidemark.session import temporary_settings
from tidemark.sinks.folders import BatchFolderSink, Output
from tidemark.sinks.merged_table import MergedTable
from tidemark.storage import FileSystem, materialize
from tidemark.streaming.progress import DEFAULT_FEED_NAME, ProgressLog
from tidemark.streaming.runs import StreamRun, read_end_signals, run_streaming_query

# ID of the batch that a job can publish before its stream starts.
SEED_BATCH = -1
# State lookups use a broadcast join for up to this many keys, and a shuffle join above that.
MAX_BROADCAST_KEYS = 1_000_000
# Spark's default Parquet timestamp type requires a per-value conversion on every pass.
MICROS_TIMESTAMP_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# A custom sink, called with a micro-batch's DataFrame and batch ID.
BatchWriter = Callable[[DataFrame, int], None]


class HighWaterMark(NamedTuple):
    """The maximum event time before and after a micro-batch, or None if none has been seen."""

    before: int | None = None
    after: int | None = None


class KeyedStateSpec(NamedTuple):
    """Per-key state that is retained indefinitely and grows too large to rewrite every batch."""

    name: str
    schema: str
    keys: Sequence[str]

    def table(self, spark: SparkSession, restart_dir: str) -> MergedTable:
        is_latest = (
            F.rank().over(Window.partitionBy(*self.keys).orderBy(F.desc("_batch"))) == 1
        )

        def get_latest_records(df: DataFrame) -> DataFrame:
            return df.withColumn("_newest", is_latest).filter("_newest").drop("_newest")

        schema = f"{self.schema}, _batch bigint"
        return MergedTable(
            spark, f"{restart_dir}/keyed_rows/{self.name}", schema, get_latest_records
        )

    def read(self, spark: SparkSession, restart_dir: str) -> DataFrame:
        """Read the current state for all keys from the given restart location."""
        return self.table(spark, restart_dir).read().drop("_batch")


class MicroBatch:
    """Provides a batch handler with micro-batch metadata, state access and output writes.

    Use as a context manager. State and output writes are deferred until the block exits.

    Attributes:
        size: The row count of the micro-batch, if computed.
        reached: The first order column of the last row so far, or its minimum across feeds.
        high_water: The job's event-time high-water mark.
        ends_input: Whether the input has ended.
    """

    def __init__(
        self,
        spark: SparkSession,
        run: StreamRun,
        number: int,
        stores: dict[str, Any] | None = None,
    ):
        self.spark = spark
        self.number = number
        self.size: int | None = None
        self.reached: Column | None = None
        self.high_water = HighWaterMark()
        self.ends_input = False
        self._run = run
        # Shared across batches, because only the instance that wrote a version may clean it up.
        self._stores = {} if stores is None else stores
        self._cached: list[DataFrame] = []
        self._removals: list[Callable[[], None]] = []
        self._resumed: dict[str, StructType] = {}
        self._writes: list[Callable[[], None]] = []

    def cache(self, df: DataFrame) -> DataFrame:
        """Cache ``df`` until this micro-batch ends.

        The cache is populated eagerly so that concurrent consumers do not each recompute it.
        """
        self._cached.append(df.persist())
        df.select().write.format("noop").mode("append").save()
        return df

    def store(self, df: DataFrame) -> DataFrame:
        """Like ``cache``, but materialize ``df`` as Parquet under the restart location.

        This is faster for the bulk of a large micro-batch and leaves executor memory for sorting.
        """
        folder = f"{self._run.restart}/working/{uuid.uuid4().hex}"
        fs = FileSystem(self.spark, folder)
        fs.make_folder(folder)
        self._removals.append(partial(fs.discard, folder))
        with temporary_settings(df.sparkSession, MICROS_TIMESTAMP_CONF):
            return materialize(df, folder=folder)

    def resume(self, name: str, df: DataFrame) -> DataFrame:
        """Union ``df`` with the state saved as ``name``. Columns that were not saved are null."""
        if name in self._resumed:
            raise ValueError(
                f"two operators of one job cannot both keep state as {name!r}"
            )
        self._resumed[name] = df.schema
        folder = self._state_folder(name)
        if self.number <= 0 and not folder.has(self.number - 1):
            return df
        return df.unionByName(folder.read(self.number - 1, df.schema))

    def carry(self, name: str, df: DataFrame) -> None:
        """Save ``df`` as state for the next micro-batch. Rows not saved again are discarded.

        Its columns must be a subset of those passed to ``resume`` for the same ``name``.
        """
        resumed_schema = self._resumed[name]
        schema = StructType(
            [resumed_schema[column] for column in df.columns]
        ).toNullable()
        folder = self._state_folder(name)
        self._writes.append(partial(folder.publish, self.number, df.to(schema)))
        # Retain the previous batch's state, which a retry of this batch would read.
        folder.retire(self.number - 2)

    def recall(
        self, state: KeyedStateSpec, lookup_df: DataFrame, max_rows: int | None
    ) -> DataFrame:
        """Read ``state`` for the keys in ``lookup_df``, which has at most ``max_rows`` rows."""
        join_key = F.struct(*state.keys)

        def filter_by_keys(state_df: DataFrame) -> DataFrame:
            keys_df = lookup_df.select(join_key.alias("_key")).distinct()
            is_known_small = max_rows is not None and max_rows <= MAX_BROADCAST_KEYS
            if is_known_small or self.cache(keys_df).count() <= MAX_BROADCAST_KEYS:
                keys_df = F.broadcast(keys_df)
            return state_df.join(keys_df, join_key == F.col("_key"), "left_semi")

        return self._keyed(state).read(self.number - 1, filter_by_keys).drop("_batch")

    def replace(self, state: KeyedStateSpec, df: DataFrame) -> None:
        """Overwrite ``state`` for the keys in ``df``. Other keys are not rewritten."""
        columns = StructType.fromDDL(state.schema).names
        self.merge(
            self._keyed(state), df.select(*columns, F.lit(self.number).alias("_batch"))
        )

    def emit(self, output: Output, df: DataFrame) -> None:
        """Append ``df`` to one of the job's outputs."""
        folder = self._folder(output.path(self._run.output))
        self._writes.append(partial(folder.publish, self.number, output.conform(df)))

    def merge(self, table: MergedTable, changes_df: DataFrame) -> None:
        """Upsert ``changes_df`` into ``table``."""
        self._writes.append(partial(table.merge, self.number, changes_df))

    def hand_over(self, writer: BatchWriter, df: DataFrame) -> None:
        """Pass ``df`` to a custom writer. After any failure, the same batch is delivered again."""
        self._writes.append(partial(writer, df, self.number))

    def __enter__(self) -> "MicroBatch":
        return self

    def __exit__(self, exc_type: type | None, *exc_details: object) -> None:
        try:
            if exc_type is None:
                self._publish()
        finally:
            for df in reversed(self._cached):
                df.unpersist()
            for cleanup in self._removals:
                cleanup()

    def _folder(self, path: str) -> BatchFolderSink:
        if path not in self._stores:
            self._stores[path] = BatchFolderSink(self.spark, path)
        return self._stores[path]

    def _state_folder(self, name: str) -> BatchFolderSink:
        return self._folder(f"{self._run.restart}/carried/{name}")

    def _keyed(self, state: KeyedStateSpec) -> MergedTable:
        if state.name not in self._stores:
            self._stores[state.name] = state.table(self.spark, self._run.restart)
        return self._stores[state.name]

    def _publish(self) -> None:
        inherit_job_group = inheritable_thread_target(self.spark)
        with ThreadPoolExecutor() as pool:
            futures = [pool.submit(inherit_job_group(write)) for write in self._writes]
        for future in futures:
            future.result()


BatchHandler = Callable[[DataFrame, MicroBatch], None]


def process_micro_batches(
    stream: DataFrame,
    handler: BatchHandler,
    run: StreamRun,
    *,
    order: Sequence[str] = (),
    feeds: Sequence[str] = (),
    event_time: str | None = None,
    sees_end: bool = False,
    wall_clock: bool = False,
) -> None:
    """Call ``handler(df, batch)`` for every micro-batch of ``stream``.

    If ``order`` is set, an out-of-order micro-batch fails the job before any of it is written.
    If the stream combines several ``feeds``, the ``feed`` column identifies each row's source and
    ordering is checked per feed. ``event_time`` is the integer column used to compute
    ``batch.high_water``. If ``sees_end`` or ``feeds`` is set, ``batch.ends_input`` becomes true at
    the end of input, and any further input is rejected.
    """
    spark, stores = stream.sparkSession, {}
    progress_log = ProgressLog(spark, run, order, feeds, event_time)
    position = Position(stream, order) if order else None
    if sees_end or feeds:
        signals_df = read_end_signals(spark, run).withColumn("_end", F.lit(True))
        stream = stream.unionByName(signals_df, allowMissingColumns=True)
    else:
        stream = stream.withColumn("_end", F.lit(None).cast("boolean"))

    def process_batch(df: DataFrame, number: int) -> None:
        with MicroBatch(df.sparkSession, run, number, stores) as batch:
            if order or event_time or sees_end:
                previous = progress_log.before(number)
                current = progress_log.after(number, df, previous)
                batch.size, batch.ends_input = current.rows, current.ended
                batch.high_water = HighWaterMark(
                    previous.high_water, current.high_water
                )
            if order:
                last_positions = (
                    position.from_text(current.last.get(feed))
                    for feed in feeds or [DEFAULT_FEED_NAME]
                )
                batch.reached = F.sort_array(
                    F.array(*(last[order[0]] for last in last_positions))
                )[0]
            handler(df.filter("_end IS NULL").drop("_end"), batch)

    run_streaming_query(
        spark, stream.writeStream.foreachBatch(process_batch), run, wall_clock
    )


def write_split_stream(
    stream: DataFrame,
    condition: Column,
    matched_output: Output,
    unmatched_output: Output,
    run: StreamRun,
    cheap: bool = False,
) -> None:
    """Run a stream and append each row to exactly one of two outputs, based on ``condition``.

    By default each micro-batch is computed once and cached. Set ``cheap`` to recompute it for each
    output instead, if it is inexpensive and deterministic, such as a plain scan.
    """

    def route_batch(df: DataFrame, batch: MicroBatch) -> None:
        branches = split_by(df if cheap else batch.cache(df), condition)
        for output, branch_df in zip((matched_output, unmatched_output), branches):
            batch.emit(output, branch_df)

    process_micro_batches(stream, route_batch, run)
