"""Streaming jobs that compute windowed token counts over a feed of text lines."""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import MINUTE, add_duration, floor_time, format_interval
from tidemark.operators import frequent
from tidemark.operators.rows import split_by, tokenize
from tidemark.plans.tokens.archive import WINDOW_DURATION
from tidemark.sinks.folders import Output
from tidemark.sources.feeds import (
    line_record,
    read_feed,
    read_line_records,
    read_lines,
    with_processing_time,
)
from tidemark.sources.tables import TEXT_LINES
from tidemark.streaming.backfill import BackfillSource
from tidemark.streaming.replay import ReplaySchedule, replay_in_order, replay_live
from tidemark.streaming.runs import StreamRun, write_stream
from tidemark.streaming.steps import MicroBatch, process_micro_batches
from tidemark.streaming.windows import with_clock_ticks, with_watermark

WORD_COUNTS_OUTPUT = Output(
    "word_counts", "window_start timestamp, token string, n bigint"
)
BURSTS_OUTPUT = Output("bursts", f"{WORD_COUNTS_OUTPUT.schema}, previous_n bigint")
HEAVY_HITTERS_OUTPUT = Output(
    "heavy_tokens", "minute_start timestamp, token string, n bigint, all_tokens bigint"
)

LINE_RECORDS_SOURCE = BackfillSource(TEXT_LINES, as_text=line_record)

MIN_BURST_COUNT = 5
BURST_FACTOR = 3

# With 1,000 counters, a token is undercounted by at most 0.1% of all tokens. A 0.4% reporting
# threshold therefore finds every token with a true frequency of at least 0.5%.
COUNTERS_PER_MINUTE = 1_000
HEAVY_HITTER_PER_THOUSAND = 4


def run_word_count(
    spark: SparkSession, run: StreamRun, window: timedelta = WINDOW_DURATION
) -> None:
    """Count tokens per arrival-time window, from text files with one received line per record.

    A window is emitted and its state evicted once a line arrives after the window's end.
    See ``read_line_records`` for the file format.
    """
    tokens = tokenize(read_line_records(spark, run))
    write_stream(_count_per_window(tokens, run, window), WORD_COUNTS_OUTPUT, run)


def run_live_word_count(
    spark: SparkSession,
    run: StreamRun,
    window: timedelta = WINDOW_DURATION,
    read: Callable[[SparkSession, StreamRun], DataFrame] = read_lines,
) -> None:
    """Count tokens per processing-time window, reading plain text files by default.

    ``read`` may return any streaming DataFrame with a ``line`` column.
    """
    tokens = tokenize(with_processing_time(read(spark, run), "arrival"))
    if run.poll_every is not None:
        tokens = with_clock_ticks(tokens, "arrival")
    counts = _count_per_window(tokens, run, window)
    write_stream(counts, WORD_COUNTS_OUTPUT, run, wall_clock=run.poll_every is not None)


def run_token_bursts(
    spark: SparkSession, run: StreamRun, window: timedelta = WINDOW_DURATION
) -> None:
    """Report the tokens whose count spikes from one window to the next.

    A sliding window of twice the length holds both counts, so no join or older state is needed.
    """
    tokens = tokenize(read_feed(spark, TEXT_LINES, run)).select("arrival", "token")
    second_half_start = add_duration(F.col("window.start"), window)
    is_current = F.col("arrival") >= second_half_start
    bursts = (
        with_watermark(tokens, "arrival", run)
        .withColumn(
            "window",
            F.window("arrival", format_interval(2 * window), format_interval(window)),
        )
        .select("window", "token", is_current.alias("is_current"))
        .groupBy("window", "token")
        .agg(
            F.expr("count_if(is_current) AS n"),
            F.expr("count_if(NOT is_current) AS previous_n"),
        )
        .filter(f"n >= {MIN_BURST_COUNT} AND n >= {BURST_FACTOR} * previous_n")
    )
    write_stream(
        bursts.withColumn("window_start", second_half_start), BURSTS_OUTPUT, run
    )


def run_heavy_tokens(spark: SparkSession, run: StreamRun) -> None:
    """Report each minute's heavy hitters, keeping at most 1,000 counters in state between batches."""
    keys = ["minute_start"]
    minute_start = floor_time(F.col("arrival"), MINUTE).alias("minute_start")

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        tokens = tokenize(batch_df).select(*keys, "token", F.expr("1L AS n"))
        counts = (
            batch.resume("counters", tokens)
            .groupBy(*keys, "token")
            .agg(F.sum("n").alias("n"))
        )
        summaries = batch.cache(
            frequent.summarize_top_k(
                batch.cache(counts), keys, "token", COUNTERS_PER_MINUTE
            )
        )
        is_closed = (
            F.col("minute_start") < summaries.select(F.max("minute_start")).scalar()
        )
        closed, current = split_by(
            summaries, F.lit(True) if batch.ends_input else is_closed
        )
        candidates = closed.selectExpr(*keys, "inline(top)", "total AS all_tokens")
        batch.emit(
            HEAVY_HITTERS_OUTPUT,
            candidates.filter(f"n * 1000 >= all_tokens * {HEAVY_HITTER_PER_THOUSAND}"),
        )
        batch.carry(
            "counters",
            frequent.summaries_to_counts(current, keys, "token", COUNTERS_PER_MINUTE),
        )

    lines = read_feed(spark, TEXT_LINES, run).select(minute_start, "line")
    process_micro_batches(lines, process_batch, run, order=keys, sees_end=True)


def window_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per five-second arrival-time window."""
    run = replay_in_order(spark, data_dir, LINE_RECORDS_SOURCE, run_word_count)
    return WORD_COUNTS_OUTPUT.read(spark, run.output)


def live_window_word_count(
    spark: SparkSession, data_dir: str, pace: ReplaySchedule = ReplaySchedule()
) -> DataFrame:
    """Count tokens per five-second processing-time window, replaying lines at the given ``pace``."""
    job = partial(run_live_word_count, read=read_line_records)
    run = replay_live(spark, data_dir, LINE_RECORDS_SOURCE, job, pace)
    return WORD_COUNTS_OUTPUT.read(spark, run.output)


def stream_token_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tokens whose window count is at least five and at least triple the previous window's."""
    run = replay_in_order(spark, data_dir, TEXT_LINES, run_token_bursts)
    return BURSTS_OUTPUT.read(spark, run.output)


def stream_heavy_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heavy hitters per minute: all tokens with at least 0.5% frequency, none below 0.4%."""
    run = replay_in_order(spark, data_dir, TEXT_LINES, run_heavy_tokens)
    return HEAVY_HITTERS_OUTPUT.read(spark, run.output)


def _count_per_window(
    tokens: DataFrame, run: StreamRun, window: timedelta
) -> DataFrame:
    return (
        with_watermark(tokens.select("arrival", "token"), "arrival", run)
        .groupBy(F.window("arrival", format_interval(window)), "token")
        .agg(F.count("token").alias("n"))
        .filter("n > 0")
        .withColumn("window_start", F.col("window.start"))
    )
