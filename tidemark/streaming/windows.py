"""Watermark helpers that flush Spark's built-in windowed aggregations at the end of input."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.times import DAY, format_interval
from tidemark.streaming.runs import StreamRun, read_end_signals, has_ended

# Seconds from the epoch to the year 200,000: later than any record, and still a valid timestamp.
END_OF_TIME = 6_249_000_000_000


def with_watermark(
    stream: DataFrame, time_col: str, run: StreamRun, delay: timedelta = timedelta(0)
) -> DataFrame:
    """Like ``withWatermark``, but advance the watermark past all records at the end of input.

    On its own, Spark never emits a stream's final windows. Once they are emitted, further input
    could only be dropped as late, so it fails the job instead.
    """
    spark = stream.sparkSession
    if has_ended(spark, run):
        message = f"{run.input} got new rows after the end of input; use a new restart location"
        stream = stream.withColumn(time_col, F.raise_error(message).cast("timestamp"))
    sentinel_time = F.timestamp_seconds(F.lit(END_OF_TIME))
    signals_df = read_end_signals(spark, run).withColumn(time_col, sentinel_time)
    combined_df = _make_columns_nullable(stream).unionByName(
        signals_df, allowMissingColumns=True
    )
    return combined_df.withWatermark(
        time_col, format_interval(delay + run.slack)
    ).filter(F.col(time_col) != sentinel_time)


def with_clock_ticks(stream: DataFrame, time_col: str) -> DataFrame:
    """Add a heartbeat row each second, with processing time in ``time_col`` and nulls elsewhere.

    Watermarks only advance when rows arrive. Heartbeats let windows close while the feed is idle.
    """
    heartbeats_df = (
        stream.sparkSession.readStream.format("rate").option("numPartitions", 1).load()
    )
    heartbeats_df = heartbeats_df.select(F.current_timestamp().alias(time_col))
    return _make_columns_nullable(stream).unionByName(
        heartbeats_df, allowMissingColumns=True
    )


def aggregate_until_end(
    stream: DataFrame, keys: Sequence[str], aggregates: Sequence[Column], run: StreamRun
) -> DataFrame:
    """Aggregate a stream without dropping late rows, and emit each group at the end of input.

    All rows share a placeholder event time that the watermark passes only at the end of input.
    """
    placeholder_time = F.timestamp_seconds(F.lit(END_OF_TIME // 2))
    watermarked_df = with_watermark(
        stream.withColumn("_due", placeholder_time), "_due", run, delay=DAY
    )
    return watermarked_df.groupBy("_due", *keys).agg(*aggregates).drop("_due")


def _make_columns_nullable(stream: DataFrame) -> DataFrame:
    """Make all columns nullable without changing their values.

    Spark omits the union when planning a micro-batch with no end signal or heartbeat. Non-nullable
    columns would then be incompatible with the state schema written by other batches.
    """
    non_nullable_cols = [column.name for column in stream.schema if not column.nullable]
    return stream.withColumns(
        {name: F.array_max(F.array(name)) for name in non_nullable_cols}
    )
