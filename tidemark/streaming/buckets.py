"""Streaming bucket aggregation: sums that a micro-batch does not flush are kept in state.

The operators take partial sums, as described in ``operators.buckets``, and return the sums
flushed by the current micro-batch.
"""

import sys
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators import buckets
from tidemark.operators.ordering import MAX_UNSPLIT_KEY_ROWS
from tidemark.operators.reopening import release_on_greater_bucket
from tidemark.operators.rows import split_by
from tidemark.streaming.steps import KeyedStateSpec, MicroBatch


def define_bucket_state(schema: str, keys: Sequence[str]) -> KeyedStateSpec:
    """Define the keyed state for operators that always keep each key's highest bucket pending."""
    return KeyedStateSpec("held", schema, keys)


def flush_on_next_bucket(
    sums_df: DataFrame, batch: MicroBatch, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Flush a key's bucket when a later one opens. Bucket numbers must be non-decreasing."""

    def mark_released(combined_df: DataFrame) -> DataFrame:
        opened_df = buckets.open_buckets(combined_df, keys, order)
        if batch.size is not None and batch.size <= MAX_UNSPLIT_KEY_ROWS:
            return buckets.release_on_next_bucket(opened_df, keys, batch.size)
        return buckets.release_on_next_bucket(batch.cache(opened_df), keys)

    return _flush_affected_keys(
        sums_df, batch, keys, mark_released, F.isnotnull("released_by")
    )


def flush_on_greater_bucket(
    sums_df: DataFrame, batch: MicroBatch, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Flush a key's lower-numbered buckets on each row. A late row reopens its bucket from zero."""
    # Sort pending sums first, in descending bucket order, so they do not flush one another.
    rank = F.when(F.isnull(order[-1]), -F.col("bucket_no")).otherwise(sys.maxsize)

    def mark_released(combined_df: DataFrame) -> DataFrame:
        ranked_df = combined_df.withColumn("_rank", rank)
        return release_on_greater_bucket(
            ranked_df, keys, ["_rank", *order], batch.cache
        )

    return _flush_affected_keys(
        sums_df, batch, keys, mark_released, F.isnotnull("released_by")
    )


def flush_on_timer(
    sums_df: DataFrame, batch: MicroBatch, keys: Sequence[str], fired: DataFrame
) -> DataFrame:
    """Flush all but the highest bucket for the keys whose timers have ``fired``."""

    def mark_released(combined_df: DataFrame) -> DataFrame:
        return buckets.release_on_timer(
            buckets.merge_partial_sums(combined_df, keys), keys, fired
        )

    return _flush_affected_keys(
        sums_df, batch, keys, mark_released, F.col("released"), also=fired
    )


def flush_on_marker(
    sums_df: DataFrame,
    batch: MicroBatch,
    keys: Sequence[str],
    order: Sequence[str],
    is_marker: Column,
    fired: DataFrame | None = None,
) -> DataFrame:
    """Flush all of a key's buckets on each marker row, then apply any ``fired`` timers."""
    flagged_df = buckets.release_on_marker(
        union_pending_sums(sums_df, batch), keys, order, is_marker, batch.size
    )
    return update_pending_sums(flagged_df, batch, keys, fired)


def union_pending_sums(sums_df: DataFrame, batch: MicroBatch) -> DataFrame:
    """Union ``sums_df`` with the sums saved by ``update_pending_sums``. Missing columns are null."""
    return batch.resume("held", sums_df)


def update_pending_sums(
    flagged_df: DataFrame,
    batch: MicroBatch,
    keys: Sequence[str],
    fired: DataFrame | None = None,
) -> DataFrame:
    """Return sums with ``released_by`` set or flushed by ``fired`` timers, and save the rest."""
    released_df, pending_df = split_by(
        batch.cache(flagged_df), F.isnotnull("released_by")
    )
    if fired is not None:
        timer_flagged_df = batch.cache(
            buckets.release_on_timer(pending_df, keys, fired)
        )
        timer_released_df, pending_df = split_by(timer_flagged_df, F.col("released"))
        released_df = released_df.unionByName(timer_released_df.drop("released"))
    batch.carry("held", pending_df.select(*keys, *buckets.SUM_COLUMNS))
    return released_df


def _flush_affected_keys(
    sums_df: DataFrame,
    batch: MicroBatch,
    keys: Sequence[str],
    mark_released: Callable[[DataFrame], DataFrame],
    is_released: Column,
    also: DataFrame | None = None,
) -> DataFrame:
    """Apply ``mark_released`` to the new and pending sums of the keys in this batch or in ``also``.

    It must leave at least one pending sum per key, which replaces that key's previous state.
    """
    state_spec = define_bucket_state(
        sums_df.select(*keys, *buckets.SUM_COLUMNS).schema.toNullable().toDDL(), keys
    )
    if also is None:
        state_df = batch.recall(state_spec, sums_df, batch.size)
    else:
        state_df = batch.recall(
            state_spec, sums_df.select(*keys).union(also.select(*keys)), None
        )
    flagged_df = mark_released(sums_df.unionByName(state_df, allowMissingColumns=True))
    released_df, pending_df = split_by(batch.cache(flagged_df), is_released)
    batch.replace(state_spec, pending_df)
    return released_df
