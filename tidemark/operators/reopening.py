"""Bucket sums over out-of-order rows, where a late row reopens its bucket with a new sum.

Each row is released by the next row of its key with a greater bucket. No window function can find
that row, so a vectorized range-maximum search runs independently on each slice of a key. Sums
still pending at the end of a slice are then matched against later slices using ordered scans.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.buckets import SUM_COLUMNS, merge_partial_sums
from tidemark.operators.ordering import Ordering, scan
from tidemark.operators.scans import Following
from tidemark.storage import Materializer, materialize


def release_on_greater_bucket(
    sums_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    materializer: Materializer = materialize,
) -> DataFrame:
    """Release each partial sum at the next row of its key with a greater ``bucket_no``.

    Buckets must not be null. ``materializer`` stores an intermediate result that is read repeatedly.
    """
    ordering = Ordering.of(sums_df, keys, order)
    group_cols = [*keys, "_slice", "_is_cut"]
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    sorted_df = (
        ordering.with_slice(sums_df)
        .withColumn("_is_cut", ordering.is_cut())
        .withColumn("_opens", F.row_number().over(slice_window) == 1)
        .select(
            *group_cols, "_opens", F.col(order[-1]).alias("released_by"), *SUM_COLUMNS
        )
    )
    local_df = sorted_df.mapInArrow(
        _release_in_slices, sorted_df.drop("_opens").schema.toNullable()
    )
    result_columns = [*keys, "released_by", *SUM_COLUMNS]
    if not ordering.cuts:
        return local_df.select(*result_columns)

    local_df = materializer(local_df)
    resolved_df = local_df.filter("n > 0 AND NOT (_is_cut AND released_by IS NULL)")
    pending_df = local_df.filter("n > 0 AND _is_cut AND released_by IS NULL")
    cross_slice_df = _release_across_slices(pending_df, local_df.filter("n = 0"), keys)
    combined_df = resolved_df.select(*result_columns).unionByName(
        cross_slice_df.select(*result_columns)
    )
    return merge_partial_sums(combined_df, [*keys, "released_by"])


def _release_across_slices(
    pending_df: DataFrame, peaks_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Match each pending sum to the first peak with a greater bucket in a later slice.

    A peak is a row whose bucket is a new running maximum within its slice. Each sum is routed to
    the first later slice with a greater bucket, then matched to the smallest greater peak there.
    The broadcast table has one entry per slice of a split key, so ``MAX_CUTS`` bounds its size.
    """
    slice_maxima_df = (
        peaks_df.groupBy(*keys, "_slice")
        .agg(F.max("bucket_no").alias("top"))
        .groupBy(F.struct(*keys).alias("_key"))
        .agg(F.collect_list(F.struct("_slice", "top")).alias("_tops"))
    )
    target_slice = F.expr(
        "array_min(filter(_tops, later -> later._slice > _slice AND later.top > bucket_no)._slice)"
    )
    routed_df = (
        pending_df.join(F.broadcast(slice_maxima_df), F.struct(*keys) == F.col("_key"))
        .withColumn("_slice", target_slice)
        .select(*peaks_df.columns)
        .unionByName(peaks_df)
        .withColumnRenamed("_slice", "_target")
    )
    # Peaks have n = 0, so they sort before pending sums in the same bucket and cannot release them.
    next_peak = Following(F.col("released_by"))
    matched_df = scan(routed_df, [*keys, "_target"], ["bucket_no", "n"], _by=next_peak)
    return matched_df.filter("n > 0").withColumn("released_by", F.col("_by"))


def _release_in_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream through a sorted partition, keeping only the current slice's open buckets as state."""
    buffer, num_pending = [], 0
    for batch in batches:
        buffer.append(pa.table(batch.columns, batch.schema.names))
        # Wait until new rows outnumber pending sums to amortize the cost of reprocessing them.
        if sum(map(len, buffer)) > 2 * num_pending:
            resolved, pending = _release_batch(
                pa.concat_tables(buffer), num_pending, is_last=False
            )
            buffer, num_pending = [pending], len(pending)
            yield from resolved.to_batches()
    if buffer:
        resolved, _ = _release_batch(
            pa.concat_tables(buffer), num_pending, is_last=True
        )
        yield from resolved.to_batches()


def _release_batch(
    table: pa.Table, num_pending: int, is_last: bool
) -> tuple[pa.Table, pa.Table]:
    """Return the resolved sums with any new peaks, and the sums still pending in the last slice."""
    slice_ids = np.cumsum(table["_opens"].to_numpy())
    num_rows = len(table)
    _, bucket_ranks = np.unique(table["bucket_no"].to_numpy(), return_inverse=True)
    # Offset the ranks so that every bucket in a later slice ranks above those in earlier slices.
    ranks = slice_ids * num_rows + bucket_ranks
    release_idx = _next_greater_indices(ranks)
    sums, first_idx = _sum_by_group(table, release_idx * num_rows + bucket_ranks)

    release_idx = release_idx[first_idx]
    is_released = np.append(slice_ids, -1)[release_idx] == slice_ids[first_idx]
    is_pending = (release_idx == num_rows) & (not is_last)
    released_by = table["released_by"].take(
        pa.array(release_idx % num_rows, mask=~is_released)
    )
    resolved = _with_columns(sums, released_by=released_by).filter(~is_pending)

    is_peak = np.diff(np.maximum.accumulate(ranks), prepend=-1) > 0
    peaks = table[num_pending:].filter(
        (is_peak & table["_is_cut"].to_numpy())[num_pending:]
    )
    peaks = _with_columns(peaks, n=np.zeros(len(peaks), np.int64))
    return pa.concat_tables([resolved, peaks]).drop_columns("_opens"), sums.filter(
        is_pending
    )


def _sum_by_group(
    table: pa.Table, group_ids: np.ndarray
) -> tuple[pa.Table, np.ndarray]:
    """Return each group's first row with the group's sums, in input order, and the row indices."""
    idx = np.arange(len(table))
    inputs = pa.table(
        {"group": group_ids, "place": idx, "n": table["n"], "total": table["total"]}
    )
    aggregates = [("place", "min"), ("n", "sum"), ("total", "sum")]
    sums = (
        inputs.group_by("group", use_threads=False)
        .aggregate(aggregates)
        .sort_by("place_min")
    )
    first_idx = sums["place_min"].to_numpy()
    return (
        _with_columns(table.take(first_idx), n=sums["n_sum"], total=sums["total_sum"]),
        first_idx,
    )


def _next_greater_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's next greater element, or ``len(values)`` if there is none.

    Uses binary lifting over a sparse table of range maxima to skip ranges with no greater value.
    """
    range_maxima = [np.append(values, np.iinfo(np.int64).max)]
    for level in range(len(values).bit_length() - 1):
        shifted_idx = np.minimum(np.arange(len(values) + 1) + 2**level, len(values))
        range_maxima.append(np.maximum(range_maxima[-1], range_maxima[-1][shifted_idx]))
    idx = np.arange(1, len(values) + 1)
    for level in reversed(range(len(range_maxima))):
        idx += (range_maxima[level][idx] <= values) << level
    return idx


def _with_columns(table: pa.Table, **columns: np.ndarray | pa.ChunkedArray) -> pa.Table:
    return pa.table(
        dict(zip(table.column_names, table.columns)) | columns, schema=table.schema
    )
