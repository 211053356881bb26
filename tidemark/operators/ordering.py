"""Ordered per-key computation that stays parallel under data skew.

``Window.partitionBy(key)`` sends all rows of a key to one task, or the whole table if there is no
key. An ``Ordering`` instead range-partitions each large key into slices at sampled split points
(cuts). Windows run per slice, and a small table of per-slice aggregates supplies the state carried
over from earlier slices. Rows are shuffled once, and the result is independent of the split points.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tidemark.operators.scans import Scan
from tidemark.session import get_int_conf, get_parallelism

# Keys up to this size run faster in a single task, because splitting requires extra passes.
MAX_UNSPLIT_KEY_ROWS = 200_000

MIN_SLICE_ROWS = 2_000
MAX_SLICE_ROWS = 4_000_000
MAX_SLICE_ROWS_SETTING = "spark.tidemark.ordering.maxSliceRows"
SLICES_PER_TASK = 6
SAMPLES_PER_SLICE = 16

# Bounds the collected sample and the broadcast summary table regardless of input size. The
# summary table has at most two rows per split point.
MAX_CUTS = 32_767

# Split points are serialized as JSON, whose default timestamp formats would drop microseconds.
JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class Position:
    """A row's sort key as a single comparable ``column`` that can be serialized to JSON."""

    def __init__(self, rows: DataFrame, order: Sequence[str]):
        self.order = order
        self._type = (
            StructType([rows.schema[name] for name in order]).toNullable().toDDL()
        )
        self.column = F.struct(*order)

    def to_text(self, position: Column) -> Column:
        return F.to_json(position, JSON_OPTIONS)

    def from_text(self, text: str | None) -> Column:
        return F.from_json(F.lit(text).cast("string"), self._type, JSON_OPTIONS)


@dataclass(frozen=True)
class Ordering:
    """Partition keys, sort order and the split points for large keys.

    ``order`` is ascending with nulls first. It should be unique within a key: ties are scanned in
    nondeterministic order and cannot be split across slices. ``cuts`` holds the lower bound of
    every slice except a key's first, in ascending order. ``cut_keys`` holds the split keys' hashes.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: tuple[str, ...] = ()
    cut_keys: tuple[int, ...] = ()

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        approx_count: int | None = None,
    ) -> "Ordering":
        """Count and sample ``rows`` to choose split points for keys too large for one task.

        Only the sample, at most about 260,000 rows, passes through a single task. Pass an
        estimated row count as ``approx_count`` to skip the count.
        """
        unsplit = cls(tuple(keys), tuple(order))
        total = rows.count() if approx_count is None else approx_count
        slice_rows, max_unsplit_rows = _size_limits(rows, total, keyed=bool(keys))
        if total <= max_unsplit_rows:
            return unsplit

        stride = min(SAMPLES_PER_SLICE, slice_rows)
        fraction = stride / slice_rows
        sample = (
            rows.select(unsplit._position().alias("position"))
            .sample(fraction, seed=0)
            .repartition(1)
            .sortWithinPartitions("position")
            .limit(stride * (MAX_CUTS + 1))
            .select("position.key", F.to_json("position", JSON_OPTIONS).alias("text"))
            .collect()
        )
        split_points, split_key_hashes = [], []
        for key_hash, key_samples in groupby(sample, lambda row: row.key):
            positions = [row.text for row in key_samples]
            if len(positions) > max(stride, max_unsplit_rows * fraction):
                split_points += positions[stride::stride]
                split_key_hashes.append(key_hash)
        return cls(
            unsplit.keys, unsplit.order, tuple(split_points), tuple(split_key_hashes)
        )

    def scan(self, rows: DataFrame, **scans: Scan) -> DataFrame:
        """Add one column per scan, equivalent to a window function partitioned by key.

        ``rows`` need not be the sampled DataFrame; a similar distribution keeps slices balanced.
        """
        if not self.cuts:
            return rows.withColumns(self._windowed(self.keys, scans))

        group_cols = [*self.keys, "_slice"]
        carry_df = self._carries(rows, group_cols, scans)
        join_expr = F.expr(
            " AND ".join(f"`{name}` <=> `_carry_{name}`" for name in group_cols)
        )
        merged_columns = {
            name: scan.resume(F.col(f"_carry_{name}"), F.col(name))
            for name, scan in scans.items()
        }
        return (
            self.with_slice(rows)
            .withColumns(self._windowed(group_cols, scans))
            .join(F.broadcast(carry_df), join_expr, "left")
            .withColumns(merged_columns)
            .drop("_slice", *carry_df.columns)
        )

    def with_slice(self, rows: DataFrame) -> DataFrame:
        """Add ``_slice``, an index that increases within each split key and is 0 for other keys.

        The index is the number of split points at or before the row, found with a binary search
        tree. Unrolling the traversal would quickly generate a method too large for the JVM to
        compile.
        """
        if not self.cuts:
            return rows.withColumn("_slice", F.lit(0))
        position_type = rows.select(self._position()).schema[0].dataType.toNullable()
        strides = [2**level for level in reversed(range(len(self.cuts).bit_length()))]
        levels = ",".join(f"[{','.join(self.cuts[n - 1 :: 2 * n])}]" for n in strides)
        tree = F.from_json(
            F.lit(f"[{levels}]"), ArrayType(ArrayType(position_type)), JSON_OPTIONS
        )

        def descend(node: Column, pivots: Column) -> Column:
            branch_bit = F.when(F.col("_position") >= F.get(pivots, node), 1).otherwise(
                0
            )
            return F.shiftleft(node, 1).bitwiseOR(branch_bit)

        position = F.when(self.is_cut(), self._position().cast(position_type))
        index = F.when(F.isnull("_position"), 0).otherwise(
            F.aggregate(tree, F.lit(0), descend)
        )
        return (
            rows.withColumn("_position", position)
            .withColumn("_slice", index)
            .drop("_position")
        )

    def is_cut(self) -> Column:
        """Return whether the row's key is split across multiple slices."""
        hashes = ", ".join(f"{key_hash}L" for key_hash in self.cut_keys)
        return F.expr(f"{self._key_hash()} IN ({hashes})" if hashes else "false")

    def _windowed(
        self, group_cols: Sequence[str], scans: dict[str, Scan]
    ) -> dict[str, Column]:
        return {
            name: scan.over(_build_window_spec(group_cols, self.order, scan))
            for name, scan in scans.items()
        }

    def _carries(
        self, rows: DataFrame, group_cols: list[str], scans: dict[str, Scan]
    ) -> DataFrame:
        """For each slice of a split key, aggregate the slices that precede it in scan order."""
        position = F.struct(*self.order)
        summary_df = (
            self.with_slice(rows.filter(self.is_cut()))
            .groupBy(*group_cols)
            .agg(*(scan.summary(position).alias(name) for name, scan in scans.items()))
        )
        # Without keys, the few summaries fit in one partition. Partition by an always-true
        # expression to avoid Spark's misleading warning about an unpartitioned window.
        keys = self.keys or [F.expr("_slice >= 0")]
        carry_columns = [F.expr(f"`{name}` AS `_carry_{name}`") for name in group_cols]
        for name, scan in scans.items():
            prior_slices = _build_window_spec(keys, ["_slice"], scan).rowsBetween(
                Window.unboundedPreceding, -1
            )
            carry_columns.append(
                scan.fold(F.col(name)).over(prior_slices).alias(f"_carry_{name}")
            )
        return summary_df.select(*carry_columns)

    def _key_hash(self) -> str:
        names = ", ".join(f"`{name}`" for name in self.keys)
        return f"xxhash64({names})" if names else "0L"

    def _position(self) -> Column:
        order_fields = ", ".join(
            f"`{name}` AS order_{i}" for i, name in enumerate(self.order)
        )
        return F.expr(f"struct({self._key_hash()} AS key, {order_fields})")


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    approx_count: int | None = None,
    /,
    **scans: Scan,
) -> DataFrame:
    """Add one column per scan, computed in ``order`` per key, or globally if there are no keys."""
    return Ordering.of(rows, keys, order, approx_count).scan(rows, **scans)


def _size_limits(rows: DataFrame, total: int, keyed: bool) -> tuple[int, int]:
    """Return the target rows per slice and the maximum row count of an unsplit key.

    Slice size scales with the input so that half of ``MAX_CUTS`` is enough, leaving headroom for
    sampling variance. Unkeyed input is split at a lower threshold, because all downstream work
    would otherwise run in the same single task.
    """
    spark = rows.sparkSession
    max_rows = get_int_conf(spark, MAX_SLICE_ROWS_SETTING, MAX_SLICE_ROWS)
    balanced_rows = max(
        total // (SLICES_PER_TASK * get_parallelism(spark)), MIN_SLICE_ROWS
    )
    slice_rows = max(min(balanced_rows, max_rows), 2 * total // MAX_CUTS + 1)
    return slice_rows, max(
        slice_rows, min(MAX_UNSPLIT_KEY_ROWS, max_rows) if keyed else 0
    )


def _build_window_spec(
    group_cols: Sequence[str | Column], order: Sequence[str], scan: Scan
) -> WindowSpec:
    sort_cols = [F.desc(name) for name in order] if scan.backward else order
    return Window.partitionBy(*group_cols).orderBy(*sort_cols)
