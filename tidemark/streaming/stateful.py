"""Stateful streaming versions of the order-dependent operators.

Each unions a micro-batch with the previous batch's state, applies the batch operator, saves
pending rows as state and returns finalized rows. Sums restored from state have null order columns,
so they sort before all new rows. For ordered input, results are independent of micro-batch
boundaries, except where timers fire.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.integers import floor_to, zero_if_null
from tidemark.functions.times import is_within
from tidemark.operators.ordering import scan
from tidemark.operators.patterns import PairPattern, flag_repeats, pair_outcomes
from tidemark.operators.rows import split_by
from tidemark.operators.scans import RunningSum
from tidemark.operators.watermarks import with_high_water_mark
from tidemark.streaming.steps import MicroBatch


class ClosedWindows(NamedTuple):
    """The contents of the windows closed by a micro-batch, and the batch's late rows."""

    closed: DataFrame
    late: DataFrame


def running_sums(
    df: DataFrame,
    batch: MicroBatch,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
) -> DataFrame:
    """Add ``total``, the running sum of ``value`` per key, including the current row."""
    new_df = df.withColumns({"_value": zero_if_null(value), "_fresh": F.lit(True)})
    combined_df = batch.resume("totals", new_df)
    batch.carry(
        "totals", combined_df.groupBy(*keys).agg(F.sum("_value").alias("_value"))
    )
    totals_df = scan(
        combined_df, keys, order, batch.size, total=RunningSum(F.col("_value"))
    )
    return totals_df.filter("_fresh").drop("_value", "_fresh")


def resolve_pair_outcomes(
    df: DataFrame,
    batch: MicroBatch,
    pattern: PairPattern,
    keep: Sequence[str] = (),
    whole_batch: bool = True,
) -> DataFrame:
    """Return the ``pair_outcomes`` resolved in this micro-batch. Only pending rows stay in state.

    If ``whole_batch`` is false, the row count and latest time are recomputed instead of being
    taken from ``batch``.
    """
    combined_df = batch.resume("pending", df)
    batch_stats = (batch.size, batch.reached) if whole_batch else ()
    outcomes_df = batch.cache(pair_outcomes(combined_df, pattern, keep, *batch_stats))
    batch.carry(
        "pending", outcomes_df.filter("outcome = 'pending'").select(*df.columns)
    )
    return outcomes_df.filter("outcome != 'pending'")


def deduplicate_within_interval(
    df: DataFrame,
    batch: MicroBatch,
    keys: Sequence[str],
    order: Sequence[str],
    interval: timedelta,
) -> DataFrame:
    """Drop rows less than ``interval`` after their key's previous row, even if that was dropped.

    The first order column is the event time. A key's state expires ``interval`` after its last row.
    """
    event_time = F.col(order[0])
    combined_df = batch.resume("recent", df.withColumn("_fresh", F.lit(True)))
    recent_df = combined_df.filter(
        is_within(event_time, combined_df.select(F.max(event_time)).scalar(), interval)
    )
    batch.carry(
        "recent", recent_df.groupBy(*keys).agg(F.max(event_time).alias(order[0]))
    )
    flagged_df = flag_repeats(combined_df, keys, order, interval)
    return flagged_df.filter("_fresh AND NOT is_repeat").select(*df.columns)


def drop_exact_duplicates(
    df: DataFrame, batch: MicroBatch, order: Sequence[str]
) -> DataFrame:
    """Deduplicate on all columns. Only the last row can have duplicates in the next batch."""
    combined_df = batch.resume("last_row", df.withColumn("_seen", F.lit(False)))
    distinct_df = batch.cache(
        combined_df.groupBy(*df.columns).agg(F.max("_seen").alias("_seen"))
    )
    last_row_df = distinct_df.orderBy(*map(F.desc, order)).limit(1)
    batch.carry("last_row", last_row_df.withColumn("_seen", F.lit(True)))
    return distinct_df.filter("NOT _seen").drop("_seen")


def align_feeds(df: DataFrame, batch: MicroBatch, time_col: str) -> DataFrame:
    """Buffer rows until every feed has advanced past their ``time_col``, or the input ends.

    This orders the output across feeds and keeps rows with equal timestamps in the same batch.
    """
    is_ready = F.lit(batch.ends_input) | (F.col(time_col) < batch.reached)
    ready_df, buffered_df = split_by(batch.resume("ahead", df), is_ready)
    batch.carry("ahead", buffered_df)
    return ready_df


def close_windows(
    df: DataFrame,
    batch: MicroBatch,
    time_col: str,
    order: Sequence[str],
    window_size: int,
    delay: int,
    reduce: Callable[[DataFrame], DataFrame],
) -> ClosedWindows:
    """Buffer rows in tumbling windows on ``time_col`` until the watermark reaches the window end.

    Spark's built-in watermark advances between micro-batches and silently drops late rows. This one
    trails the maximum event time by ``delay`` and advances per row, so lateness never depends on
    micro-batch boundaries. Adds ``window_start`` and ``watermark`` columns. ``reduce`` shrinks the
    buffered state by aggregating it or by dropping columns other than ``window_start``.
    ``time_col`` must be the job's event-time column.
    """
    high_water = batch.high_water
    watermarked_df = with_high_water_mark(
        df, time_col, order, high_water.before
    ).select(
        *df.columns,
        floor_to(F.col(time_col), window_size).alias("window_start"),
        (F.col("high_water_before") - delay).alias("watermark"),
    )
    window_end = F.col("window_start") + window_size
    late_df, on_time_df = split_by(
        batch.cache(watermarked_df), window_end <= F.col("watermark")
    )

    buffered_df = reduce(batch.resume("open", on_time_df))
    is_closed = F.lit(batch.ends_input) | (
        window_end + delay <= F.lit(high_water.after)
    )
    closed_df, open_df = split_by(buffered_df, is_closed)
    batch.carry("open", open_df)
    return ClosedWindows(closed_df, late_df)


def fire_timers(
    df: DataFrame,
    batch: MicroBatch,
    keys: Sequence[str],
    expiry_time: Column,
    now: int | None,
) -> DataFrame:
    """Register a timer at ``expiry_time`` per row and return the keys of timers expired by ``now``.

    All remaining timers fire at the end of input.
    """
    timers_df = batch.resume("timers", df.select(*keys, expiry_time.alias("due")))
    fired_df, pending_df = split_by(
        timers_df, F.lit(batch.ends_input) | (F.col("due") <= F.lit(now))
    )
    batch.carry("timers", pending_df.distinct())
    return fired_df.select(*keys)
