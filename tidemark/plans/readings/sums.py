"""Running sums and sums per arrival-time bucket."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.integers import parity
from tidemark.functions.times import MINUTE, bucket_number, format_interval
from tidemark.operators.buckets import as_partial_sums
from tidemark.sinks.folders import Output
from tidemark.sources.feeds import read_feed, with_processing_time
from tidemark.sources.tables import READINGS
from tidemark.streaming.backfill import BackfillSource
from tidemark.streaming.buckets import flush_on_next_bucket, define_bucket_state
from tidemark.streaming.replay import ReplaySchedule, replay_in_order, replay_live
from tidemark.streaming.runs import StreamRun, write_stream
from tidemark.streaming.stateful import running_sums
from tidemark.streaming.steps import MicroBatch, process_micro_batches
from tidemark.streaming.windows import with_watermark

RUNNING_SUMS_OUTPUT = Output(
    "running_sums", "reading_id bigint, parity int, total bigint"
)
SOURCE_SUMS_OUTPUT = Output(
    "running_sums", "reading_id bigint, source_id bigint, total bigint, batch_no bigint"
)
PARITY_BUCKETS_OUTPUT = Output(
    "released", "parity int, bucket_no bigint, total bigint, released_by bigint"
)
SOURCE_BUCKETS_OUTPUT = Output(
    "released",
    "source_id bigint, bucket_no bigint, n bigint, total bigint, released_by bigint",
)
MINUTE_PEAKS_OUTPUT = Output(
    "minute_peaks",
    """
    source_id bigint, minute_start timestamp, bucket_count bigint,
    total bigint, peak_total bigint, peak_bucket_no bigint
    """,
)

# State for buckets still open when a job stops, readable from its checkpoint location.
PARITY_BUCKET_STATE = define_bucket_state(
    "parity int, bucket_no bigint, n bigint, total bigint", ["parity"]
)
SOURCE_BUCKET_STATE = define_bucket_state(
    "source_id bigint, bucket_no bigint, n bigint, total bigint", ["source_id"]
)

ARRIVAL_ORDER = READINGS.arrival_order
VALUES_SOURCE = BackfillSource(READINGS, prune=lambda df: df.drop("source_id").dropna())

# The width of an arrival bucket. It divides a minute evenly, so no bucket spans two minutes.
BUCKET_DURATION = timedelta(milliseconds=400)


def with_parity(readings: DataFrame) -> DataFrame:
    """Drop readings with a null value and replace ``source_id`` with a ``parity`` key."""
    non_null = readings.filter("num IS NOT NULL").drop("source_id")
    return non_null.withColumn("parity", parity(F.col("num")))


def run_running_sums(spark: SparkSession, run: StreamRun) -> None:
    """Write each reading with the running sum for its parity."""

    def process_batch(readings: DataFrame, batch: MicroBatch) -> None:
        sums = running_sums(readings, batch, ["parity"], ARRIVAL_ORDER, F.col("num"))
        batch.emit(RUNNING_SUMS_OUTPUT, sums)

    process_micro_batches(
        with_parity(read_feed(spark, READINGS, run)),
        process_batch,
        run,
        order=ARRIVAL_ORDER,
    )


def run_source_sums(spark: SparkSession, run: StreamRun) -> None:
    """Write each reading with its source's running sum and its micro-batch number."""

    def process_batch(readings: DataFrame, batch: MicroBatch) -> None:
        sums = running_sums(readings, batch, ["source_id"], ARRIVAL_ORDER, F.col("num"))
        batch.emit(SOURCE_SUMS_OUTPUT, sums.withColumn("batch_no", F.lit(batch.number)))

    process_micro_batches(
        _drop_null_sources(read_feed(spark, READINGS, run)),
        process_batch,
        run,
        order=ARRIVAL_ORDER,
    )


def run_parity_buckets(
    spark: SparkSession,
    run: StreamRun,
    width: timedelta = BUCKET_DURATION,
    wall_clock: bool = False,
) -> None:
    """Sum readings per parity and arrival bucket, flushing a bucket when a later one opens.

    ``PARITY_BUCKET_STATE.read`` returns the buckets still open when the job stopped. With
    ``wall_clock``, readings are bucketed by processing time instead of arrival time.
    """
    readings = with_parity(read_feed(spark, READINGS, run))
    time_column = "processed_at" if wall_clock else "arrival"
    if wall_clock:
        readings = with_processing_time(readings, time_column)
    sums = as_partial_sums(
        readings, bucket_number(F.col(time_column), width), F.col("num")
    )
    _run_bucket_sums(sums, "parity", PARITY_BUCKETS_OUTPUT, run)


def run_source_buckets(
    spark: SparkSession, run: StreamRun, width: timedelta = BUCKET_DURATION
) -> None:
    """Sum readings per source and arrival bucket, flushing a bucket when a later one opens."""
    readings = read_feed(spark, READINGS, run).dropna(subset=["source_id", "num"])
    sums = as_partial_sums(
        readings, bucket_number(F.col("arrival"), width), F.col("num")
    )
    _run_bucket_sums(sums, "source_id", SOURCE_BUCKETS_OUTPUT, run)


def run_minute_peaks(spark: SparkSession, run: StreamRun) -> None:
    """Roll up each source's bucket sums by minute, with two chained windows in one stream."""
    readings = read_feed(spark, READINGS, run).dropna(subset=["source_id", "num"])
    bucket_sums = (
        with_watermark(readings.drop("reading_id"), "arrival", run)
        .groupBy("source_id", F.window("arrival", format_interval(BUCKET_DURATION)))
        .agg(F.sum("num").alias("total"))
        .withColumn("bucket_no", bucket_number(F.col("window.start"), BUCKET_DURATION))
    )
    minute_stats = bucket_sums.groupBy(
        "source_id", F.window("window", format_interval(MINUTE))
    ).agg(
        F.count("*").alias("bucket_count"),
        F.sum("total").alias("total"),
        F.expr("max(struct(total, -bucket_no AS earliness)) AS peak"),
    )
    peaks = minute_stats.selectExpr(
        "*",
        "window.start AS minute_start",
        "peak.total AS peak_total",
        "-peak.earliness AS peak_bucket_no",
    )
    write_stream(peaks, MINUTE_PEAKS_OUTPUT, run)


def running_sum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its parity's running sum (even, positive odd or negative odd)."""
    run = replay_in_order(spark, data_dir, VALUES_SOURCE, run_running_sums)
    return RUNNING_SUMS_OUTPUT.read(spark, run.output)


def ordered_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's running sum, backfilled in arrival order from unordered table files."""
    run = replay_in_order(
        spark,
        data_dir,
        BackfillSource(READINGS, ARRIVAL_ORDER, _drop_null_sources),
        run_source_sums,
    )
    return SOURCE_SUMS_OUTPUT.read(spark, run.output)


def arrival_bucket_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flushed 400 ms sums per parity, with the reading that triggered each flush."""
    run = replay_in_order(spark, data_dir, VALUES_SOURCE, run_parity_buckets)
    return PARITY_BUCKETS_OUTPUT.read(spark, run.output)


def live_arrival_buckets(
    spark: SparkSession, data_dir: str, pace: ReplaySchedule = ReplaySchedule()
) -> DataFrame:
    """Replay at ``pace`` and return flushed sums per parity and 400 ms processing-time bucket."""
    job = partial(run_parity_buckets, wall_clock=True)
    run = replay_live(spark, data_dir, VALUES_SOURCE, job, pace)
    return PARITY_BUCKETS_OUTPUT.read(spark, run.output)


def stream_open_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bucket that is still open for each source after the last reading."""
    run = replay_in_order(spark, data_dir, READINGS, run_source_buckets)
    return SOURCE_BUCKET_STATE.read(spark, run.restart)


def stream_minute_peak_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, total and peak of the 400 ms bucket sums per source and minute."""
    run = replay_in_order(spark, data_dir, READINGS, run_minute_peaks)
    return MINUTE_PEAKS_OUTPUT.read(spark, run.output)


def _drop_null_sources(readings: DataFrame) -> DataFrame:
    return readings.filter("source_id IS NOT NULL")


def _run_bucket_sums(sums: DataFrame, key: str, output: Output, run: StreamRun) -> None:
    def process_batch(df: DataFrame, batch: MicroBatch) -> None:
        batch.emit(output, flush_on_next_bucket(df, batch, [key], ARRIVAL_ORDER))

    process_micro_batches(sums, process_batch, run, order=["bucket_no", *ARRIVAL_ORDER])
