"""Streaming jobs that buffer bucket sums of timed readings and flush on a row, marker or timer.

Late readings are never dropped. They reopen their bucket and are emitted as an additional sum.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.integers import PARITIES, floor_div
from tidemark.operators.buckets import merge_partial_sums, as_partial_sums
from tidemark.operators.ordering import scan
from tidemark.operators.scans import Following, RunningMax
from tidemark.plans.readings.sums import with_parity
from tidemark.sinks.folders import Output
from tidemark.sources.feeds import read_feed
from tidemark.sources.tables import TIMED_READINGS
from tidemark.streaming.backfill import BackfillSource
from tidemark.streaming.buckets import (
    flush_on_greater_bucket,
    flush_on_marker,
    flush_on_timer,
    update_pending_sums,
    union_pending_sums,
)
from tidemark.streaming.replay import ReplaySchedule, replay_in_order, replay_live
from tidemark.streaming.runs import StreamRun
from tidemark.streaming.stateful import fire_timers
from tidemark.streaming.steps import MicroBatch, process_micro_batches

WATERMARK_SUMS_OUTPUT = Output(
    "released", "parity int, bucket_no bigint, released_by bigint, total bigint"
)
REOPENED_SUMS_OUTPUT = Output(
    "released",
    "source_id bigint, bucket_no bigint, released_by bigint, n bigint, total bigint",
)
MARKER_SUMS_OUTPUT = Output(
    "released",
    "source_id bigint, released_by bigint, bucket_no bigint, n bigint, total bigint",
)
TIMER_SUMS_OUTPUT = Output(
    "released", "source_id bigint, bucket_no bigint, n bigint, total bigint"
)

# Sentinel values that mark the end of a source's burst of readings.
FLUSH_MARKERS = (9, 10)

# Bucket widths and the delay from a reading to its timer, all in event time.
BUCKET_MS = 800
REOPENING_BUCKET_MS = 400
TIMER_MS = 3_000

ARRIVAL_ORDER = TIMED_READINGS.arrival_order
EVENT_TIME_OPTIONS = {
    "order": ARRIVAL_ORDER,
    "event_time": "event_ms",
    "sees_end": True,
}

# Inputs for the per-parity and per-source jobs, respectively.
TIMED_VALUES_SOURCE = BackfillSource(
    TIMED_READINGS, prune=lambda df: df.drop("source_id").dropna()
)
COMPLETE_READINGS_SOURCE = BackfillSource(TIMED_READINGS, prune=lambda df: df.dropna())


def run_watermark_sums(
    spark: SparkSession, run: StreamRun, markers: Sequence[int] = FLUSH_MARKERS
) -> None:
    """Sum readings by parity and watermark at arrival, and flush on markers.

    The watermark is the maximum event time of all earlier readings, floored to ``BUCKET_MS``.
    Timers fire at the end of the input and flush all but the latest bucket of each parity.
    """
    keys = ["parity"]
    is_marker = F.col("num").isin(*markers)

    def process_batch(readings: DataFrame, batch: MicroBatch) -> None:
        unbucketed = as_partial_sums(readings, F.lit(None).cast("bigint"), F.col("num"))
        bucketed = _bucket_by_watermark_and_flush(
            union_pending_sums(unbucketed, batch), batch, is_marker
        )
        flushed = update_pending_sums(
            bucketed, batch, keys, fired=bucketed if batch.ends_input else None
        )
        batch.emit(WATERMARK_SUMS_OUTPUT, flushed)

    process_micro_batches(
        _read_with_parity(spark, run), process_batch, run, **EVENT_TIME_OPTIONS
    )


def run_live_watermark_sums(
    spark: SparkSession, run: StreamRun, markers: Sequence[int] = FLUSH_MARKERS
) -> None:
    """Sum readings by parity and watermark, updating the watermark once per micro-batch.

    Markers flush the sums as in ``run_watermark_sums``. Each reading sets a timer ``TIMER_MS``
    after its event time, and each watermark update fires the timers that are due.
    """
    keys = ["parity"]
    is_marker = F.col("num").isin(*markers)
    due_ms = F.col("event_ms") + TIMER_MS

    def process_batch(readings: DataFrame, batch: MicroBatch) -> None:
        bucket = floor_div(F.lit(batch.high_water.before).cast("bigint"), BUCKET_MS)
        sums = as_partial_sums(readings, bucket, F.col("num"))
        fired = fire_timers(readings, batch, keys, due_ms, batch.high_water.after)
        flushed = flush_on_marker(sums, batch, keys, ARRIVAL_ORDER, is_marker, fired)
        batch.emit(WATERMARK_SUMS_OUTPUT, flushed)

    process_micro_batches(
        _read_with_parity(spark, run), process_batch, run, **EVENT_TIME_OPTIONS
    )


def run_bucket_reopening(
    spark: SparkSession, run: StreamRun, bucket: Column | None = None
) -> None:
    """Flush a source's sums as soon as it sends a reading for a later bucket."""

    def process_batch(sums: DataFrame, batch: MicroBatch) -> None:
        flushed = flush_on_greater_bucket(sums, batch, ["source_id"], ARRIVAL_ORDER)
        batch.emit(REOPENED_SUMS_OUTPUT, flushed)

    process_micro_batches(
        _read_source_partial_sums(spark, run, bucket, REOPENING_BUCKET_MS),
        process_batch,
        run,
        order=ARRIVAL_ORDER,
    )


def run_marker_flush(
    spark: SparkSession,
    run: StreamRun,
    markers: Sequence[int] = FLUSH_MARKERS,
    bucket: Column | None = None,
) -> None:
    """Buffer a source's bucket sums and flush them when it sends a marker value."""
    is_marker = F.col("num").isin(*markers)

    def process_batch(sums: DataFrame, batch: MicroBatch) -> None:
        flushed = flush_on_marker(sums, batch, ["source_id"], ARRIVAL_ORDER, is_marker)
        batch.emit(MARKER_SUMS_OUTPUT, flushed)

    process_micro_batches(
        _read_source_partial_sums(spark, run, bucket, BUCKET_MS),
        process_batch,
        run,
        order=ARRIVAL_ORDER,
    )


def run_timer_flush(
    spark: SparkSession,
    run: StreamRun,
    delay_ms: int = TIMER_MS,
    bucket: Column | None = None,
) -> None:
    """Flush all but a source's latest bucket whenever one of its timers fires.

    Each reading sets a timer ``delay_ms`` after its event time. Timers are checked at the end of
    each micro-batch against the maximum event time of all sources, so idle sources flush too.
    """
    keys = ["source_id"]
    due_ms = F.col("event_ms") + delay_ms

    def process_batch(sums: DataFrame, batch: MicroBatch) -> None:
        fired = fire_timers(sums, batch, keys, due_ms, batch.high_water.after)
        batch.emit(TIMER_SUMS_OUTPUT, flush_on_timer(sums, batch, keys, fired))

    process_micro_batches(
        _read_source_partial_sums(spark, run, bucket, BUCKET_MS),
        process_batch,
        run,
        **EVENT_TIME_OPTIONS,
    )


def watermark_sum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sums per parity and watermark flushed by markers or end-of-input timers."""
    run = replay_in_order(spark, data_dir, TIMED_VALUES_SOURCE, run_watermark_sums)
    return WATERMARK_SUMS_OUTPUT.read(spark, run.output)


def live_watermark_sums(
    spark: SparkSession, data_dir: str, pace: ReplaySchedule = ReplaySchedule()
) -> DataFrame:
    """Return sums per parity and periodic watermark. ``released_by`` is null for timer flushes."""
    run = replay_live(
        spark, data_dir, TIMED_VALUES_SOURCE, run_live_watermark_sums, pace
    )
    return WATERMARK_SUMS_OUTPUT.read(spark, run.output)


def stream_bucket_reopening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 400 ms event-time sums per source, split wherever late readings reopened a bucket."""
    run = replay_in_order(
        spark, data_dir, COMPLETE_READINGS_SOURCE, run_bucket_reopening
    )
    return REOPENED_SUMS_OUTPUT.read(spark, run.output)


def stream_sentinel_flush(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 800 ms event-time sums that each marker flushed for its source."""
    run = replay_in_order(spark, data_dir, COMPLETE_READINGS_SOURCE, run_marker_flush)
    return MARKER_SUMS_OUTPUT.read(spark, run.output)


def stream_timer_flush(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return timer-flushed sums per source and bucket, with the flush count in ``releases``."""
    run = replay_in_order(spark, data_dir, COMPLETE_READINGS_SOURCE, run_timer_flush)
    return merge_partial_sums(
        TIMER_SUMS_OUTPUT.read(spark, run.output),
        ["source_id"],
        F.count("*").alias("releases"),
    )


def _bucket_by_watermark_and_flush(
    sums: DataFrame, batch: MicroBatch, is_marker: Column
) -> DataFrame:
    """Bucket new readings by watermark and assign each sum to the next marker of its parity.

    The watermark requires a global ordering of the feed. With only three parity values, the same
    scan can track the markers for each, which avoids a second sort by parity.
    """
    parity = F.col("parity")
    reading_id = F.col("reading_id")
    parity_conditions = {
        f"marker_{index}": parity == value for index, value in enumerate(PARITIES)
    }
    next_markers = {
        name: Following(F.when(is_marker & condition, reading_id), inclusive=True)
        for name, condition in parity_conditions.items()
    }
    high_water = RunningMax(F.col("event_ms"), inclusive=False)
    # A constant key avoids splitting a small micro-batch. Only an aggregation shares its task.
    single_key_sums = sums.withColumn("feed", F.lit(0))
    scanned = scan(
        single_key_sums,
        ["feed"],
        ARRIVAL_ORDER,
        batch.size,
        high_water=high_water,
        **next_markers,
    )

    watermark_bucket = floor_div(
        F.greatest("high_water", F.lit(batch.high_water.before)), BUCKET_MS
    )
    marker_candidates = (
        F.when(condition, F.col(name)) for name, condition in parity_conditions.items()
    )
    assignments = {
        "bucket_no": F.when(reading_id.isNull(), F.col("bucket_no")).otherwise(
            watermark_bucket
        ),
        "released_by": F.coalesce(*marker_candidates),
    }
    return merge_partial_sums(
        scanned.withColumns(assignments), ["parity", "released_by"]
    )


def _read_with_parity(spark: SparkSession, run: StreamRun) -> DataFrame:
    return with_parity(
        TIMED_VALUES_SOURCE.pruned(read_feed(spark, TIMED_READINGS, run))
    )


def _read_source_partial_sums(
    spark: SparkSession, run: StreamRun, bucket: Column | None, default_width_ms: int
) -> DataFrame:
    if bucket is None:
        bucket = floor_div(F.col("event_ms"), default_width_ms)
    readings = COMPLETE_READINGS_SOURCE.pruned(read_feed(spark, TIMED_READINGS, run))
    return as_partial_sums(readings, bucket, F.col("num"))
