"""Run configuration, query lifecycle and end-of-input signaling for streaming jobs."""

import logging
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidemark.functions.times import format_interval
from tidemark.session import is_local, get_parallelism, temporary_settings
from tidemark.sinks.folders import Output
from tidemark.storage import FileSystem

log = logging.getLogger(__name__)

# Keep state on disk in RocksDB, with changelog checkpointing, so it can exceed executor memory.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a local disk, Spark's default checkpoint file manager spawns several processes per rename.
LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

REPORT_INTERVAL_SECONDS = 5

_QUERY_START_LOCK = threading.Lock()


class MicroBatchPlan(NamedTuple):
    """A plan to process a backlog in at most ``count`` micro-batches of ``files_each`` files."""

    files_each: int
    count: int


@dataclass(frozen=True)
class StreamRun:
    """Paths and trigger settings for one run of a streaming job.

    By default the job processes all new input and then stops. Running it again with the same
    ``restart`` and ``output`` resumes from the checkpoint.

    Attributes:
        input: The landing folder for feed files, in arrival order.
        output: The root folder for the job's results, if it writes any.
        restart: The folder for the job's checkpoints and state.
        end_of_input: No more files will arrive: fire all timers and emit the remaining windows.
        poll_every: If set, keep running and poll for new files at this interval.
        max_bytes_per_batch: The input size limit per micro-batch. Files are read oldest first.
        slack: Extra watermark delay for Spark's windows, to allow for out-of-order files.
        waves: The micro-batch plan for a backlog. Set by a backfill.
        feeder: A callback that delivers input to a polling job, which runs until all of it is
            processed. It receives a function that blocks until the job has caught up.
    """

    input: str
    output: str | None
    restart: str
    end_of_input: bool = False
    poll_every: timedelta | None = None
    max_bytes_per_batch: int | None = None
    slack: timedelta = timedelta(0)
    waves: MicroBatchPlan | None = None
    feeder: Callable[[Callable[[], None]], None] | None = None

    def __post_init__(self) -> None:
        if self.feeder is not None and self.poll_every is None:
            raise ValueError("only a polling job can be fed while it runs")
        if self.end_of_input and self.poll_every is not None and self.feeder is None:
            raise ValueError("a job cannot keep polling an input that has ended")


def write_stream(
    df: DataFrame, output: Output, run: StreamRun, wall_clock: bool = False
) -> None:
    """Run a stream and append its rows to one of the job's outputs with exactly-once semantics."""
    writer = output.conform(df).writeStream.format("parquet")
    writer = writer.option("path", output.path(run.output))
    run_streaming_query(df.sparkSession, writer, run, wall_clock)


def run_streaming_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    run: StreamRun,
    wall_clock: bool = False,
) -> None:
    """Start ``writer`` and block until its input is exhausted or, if polling, it is stopped.

    A processing-time (``wall_clock``) query is never idle, so a one-off run would never terminate.
    Such runs therefore disable no-data micro-batches. Polling jobs leave them enabled.
    """
    _validate_output_matches_checkpoint(spark, run)
    writer = writer.option("checkpointLocation", f"{run.restart}/progress")
    if run.poll_every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=format_interval(run.poll_every))
    start_query = partial(
        _managed_query, spark, writer, run, run.poll_every is not None or not wall_clock
    )

    fs = FileSystem(spark, run.restart)
    should_signal_end = run.end_of_input and fs.exists(_signal_folder(run))
    if run.feeder is not None:
        with start_query() as query:
            catch_up = query.await_next_batch if wall_clock else query.await_idle
            run.feeder(catch_up)
            catch_up()
            query.report_drops()
            if should_signal_end:
                _signal_end(spark, run, batches=1)
                # One micro-batch reads the signal, and the next applies the advanced watermark.
                catch_up()
                catch_up()
    else:
        if should_signal_end and run.max_bytes_per_batch is not None:
            with start_query() as query:
                query.await_end()
        if should_signal_end:
            _signal_end(spark, run, run.waves.count if run.waves else 1)
        with start_query() as query:
            query.await_end()
    if should_signal_end and not has_ended(spark, run):
        fs.create_text(f"{run.restart}/ended", "")


def read_end_signals(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Return a stream with no columns that emits one row with or after the last input.

    Spark has no end-of-stream concept, so jobs that need one read this additional source.
    """
    FileSystem(spark, run.restart).make_folder(_signal_folder(run))
    return (
        spark.readStream.option("maxFilesPerTrigger", 1)
        .text(_signal_folder(run))
        .select()
    )


def has_end_signal(spark: SparkSession, run: StreamRun) -> bool:
    """Return whether this run or an earlier one has signaled the end of input."""
    return FileSystem(spark, run.restart).exists(f"{_signal_folder(run)}/end")


def has_started(spark: SparkSession, run: StreamRun) -> bool:
    """Return whether a query was ever started from this restart location."""
    return FileSystem(spark, run.restart).exists(f"{run.restart}/progress")


def has_ended(spark: SparkSession, run: StreamRun) -> bool:
    """Return whether an earlier run has already processed the end-of-input signal."""
    return FileSystem(spark, run.restart).exists(f"{run.restart}/ended")


def _signal_folder(run: StreamRun) -> str:
    return f"{run.restart}/signals"


def _signal_end(spark: SparkSession, run: StreamRun, batches: int) -> None:
    """Queue one file per micro-batch: the end signal for the last, empty files for the rest."""
    fs = FileSystem(spark, run.restart)
    for index in range(1, max(batches, 1) + 1):
        name, text = (index, "") if index < batches else ("end", "end of input\n")

        def write_signal(temp_path: str) -> None:
            fs.create_text(temp_path, text)
            fs.set_time(temp_path, seconds=index)

        if not fs.exists(path := f"{_signal_folder(run)}/{name}"):
            fs.create(path, write_signal)


class _MonitoredQuery:
    """Wraps a running query and logs warnings about dropped late rows while awaiting it."""

    def __init__(self, query: StreamingQuery, run: StreamRun):
        self._query = query
        self._run = run
        self._reported = -1

    def await_end(self) -> None:
        while not self._query.awaitTermination(REPORT_INTERVAL_SECONDS):
            self.report_drops()
        self.report_drops()

    def await_idle(self) -> None:
        self._query.processAllAvailable()
        self._check_running()

    def await_next_batch(self) -> None:
        """Wait for progress from a micro-batch or idle trigger that starts after this call."""
        requested_at = datetime.now(UTC)
        progress = None
        while (
            progress is None
            or datetime.fromisoformat(progress.timestamp) < requested_at
        ):
            time.sleep(0.1)
            self._check_running()
            progress = self._query.lastProgress

    def report_drops(self) -> None:
        for progress in self._query.recentProgress:
            num_dropped = sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            )
            if num_dropped and progress.batchId > self._reported:
                self._reported = progress.batchId
                message = "rows of %s came after their window closed and were dropped in batch %d"
                log.warning(message, self._run.input, progress.batchId)

    def _check_running(self) -> None:
        if not self._query.isActive:
            self._query.awaitTermination()
            raise InterruptedError(
                f"the job on {self._run.input} was stopped while it was fed"
            )


@contextmanager
def _managed_query(
    spark: SparkSession, writer: DataStreamWriter, run: StreamRun, idle_batches: bool
) -> Iterator[_MonitoredQuery]:
    defaults = dict(STATE_DEFAULTS)
    if FileSystem(spark, run.restart).is_local():
        defaults.update(LOCAL_DISK_DEFAULTS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(get_parallelism(spark))

    # A query copies the session config at startup, so the overrides are only needed until then.
    with _QUERY_START_LOCK:
        settings = {
            name: spark.conf.get(name, value) for name, value in defaults.items()
        }
        settings["spark.sql.streaming.noDataMicroBatches.enabled"] = str(
            idle_batches
        ).lower()
        if run.feeder is not None:
            settings["spark.sql.streaming.noDataProgressEventInterval"] = "1s"
        with temporary_settings(spark, settings):
            query = writer.start()
    try:
        yield _MonitoredQuery(query, run)
    finally:
        query.stop()


def _validate_output_matches_checkpoint(spark: SparkSession, run: StreamRun) -> None:
    """Reject existing output if the job has no checkpoint yet.

    A new job would treat another job's batches as already committed and silently skip its writes.
    """
    if run.output is None or has_started(spark, run):
        return
    if FileSystem(spark, run.output).glob(
        f"{run.output}/*/{{batch=[0-9]*,_spark_metadata}}"
    ):
        raise ValueError(
            f"{run.output} holds results that were not written from {run.restart}"
        )
