"""Sums per key and bucket that are buffered until a trigger releases them.

The operators take partial sums: rows with the keys, ``bucket_no``, ``n`` and ``total``. A single
record is a partial sum with ``n`` of 1, so new records can be merged with previously buffered sums.
They return sums with ``released_by``: the value of the last ordering column in the row that
triggered the release, or null if the sum is still pending.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.integers import zero_if_null
from tidemark.operators.ordering import scan
from tidemark.operators.scans import Following

SUM_COLUMNS = ("bucket_no", "n", "total")


def as_partial_sums(df: DataFrame, bucket: Column, value: Column) -> DataFrame:
    """Convert each row to a partial sum of ``value`` in ``bucket``. Null values count as zero."""
    one = F.lit(1).cast("bigint")
    return df.withColumns({"bucket_no": bucket, "n": one, "total": zero_if_null(value)})


def merge_partial_sums(
    sums: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate partial sums by key and bucket, along with any ``extra_aggs``."""
    grouped = sums.groupBy(*keys, "bucket_no")
    return grouped.agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), *extra_aggs
    )


def open_buckets(
    sums: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Aggregate by key and bucket, adding ``opened_by`` to identify each bucket's first row."""
    return merge_partial_sums(
        sums, keys, F.min_by(order_by[-1], F.struct(*order_by)).alias("opened_by")
    )


def release_on_next_bucket(
    buckets: DataFrame, keys: Sequence[str], estimated_rows: int | None = None
) -> DataFrame:
    """Release each bucket from ``open_buckets`` at the first row of its key's next bucket.

    Bucket numbers must be non-decreasing in row order, as with arrival-time buckets. Only one row
    per bucket is sorted. Use ``reopening.release_on_greater_bucket`` for out-of-order buckets.
    """
    next_opened_by = Following(F.col("opened_by"))
    return scan(
        buckets, keys, ["bucket_no"], estimated_rows, released_by=next_opened_by
    ).drop("opened_by")


def release_on_marker(
    sums: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    is_marker: Column,
    estimated_rows: int | None = None,
) -> DataFrame:
    """Release all of a key's buckets at each row where ``is_marker`` is true, including that row."""
    next_marker = Following(F.when(is_marker, F.col(order_by[-1])), inclusive=True)
    return merge_partial_sums(
        scan(sums, keys, order_by, estimated_rows, released_by=next_marker),
        [*keys, "released_by"],
    )


def release_on_timer(
    pending: DataFrame, keys: Sequence[str], fired_keys: DataFrame
) -> DataFrame:
    """Add ``released``: true for all but the highest bucket of each key in ``fired_keys``.

    Null buckets sort lowest.
    """
    candidates = pending.select(*keys, "bucket_no").unionByName(
        fired_keys.select(*keys, F.lit(True).alias("_fired")), allowMissingColumns=True
    )
    max_buckets = (
        candidates.groupBy(F.struct(*keys).alias("_key"))
        .agg(F.max("bucket_no").alias("_greatest"), F.max("_fired").alias("_fired"))
        .filter("_fired")
    )
    is_released = F.expr("_fired IS NOT NULL AND bucket_no IS DISTINCT FROM _greatest")
    joined = pending.join(max_buckets, F.struct(*keys) == F.col("_key"), "left")
    return joined.withColumn("released", is_released).drop(*max_buckets.columns)
