"""Upserts on plain Parquet, for tables that are updated incrementally."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.sinks.folders import BatchFolderSink
from tidemark.storage import FileSystem, create_empty_df

# Compaction is deferred until a reader would have to open more than this many layers.
MAX_UNCOMPACTED_LAYERS = 8

Transform = Callable[[DataFrame], DataFrame]


def make_key_aggregator(keys: Sequence[str], *aggregates: Column) -> Transform:
    """Build a transform that aggregates by key. The aggregates must accept their own output."""
    return lambda df: df.groupBy(*keys).agg(*aggregates)


class MergedTable:
    """A merge-on-read table that is upserted with numbered batches of partial rows.

    Each merge writes only the changed keys as a new layer, and ``combine`` merges each key's rows
    across layers at read time. Once layers accumulate, a merge also compacts the newest ones,
    stopping at the first layer that is more than twice their combined size. A row is therefore
    rewritten only a logarithmic number of times, and small batches never rewrite a large table.

    Layer ``batch=N/after=M`` covers the batches in the range (M, N]. Layers are committed
    atomically, so readers never see a partial merge and a replayed batch is not counted twice.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, combine: Transform):
        self._spark = spark
        self._schema = schema
        self._combine = combine
        self._files = FileSystem(spark, path)
        self._folder = BatchFolderSink(spark, path)

    def read(
        self, up_to: int | None = None, key_filter: Transform | None = None
    ) -> DataFrame:
        """Read the table as of batch ``up_to`` (default: latest), applying ``key_filter`` first."""
        layers = self._layers(up_to)
        stored_df = self._read(layers)
        return (
            self._combine(key_filter(stored_df) if key_filter else stored_df)
            if layers
            else stored_df
        )

    def batches(self) -> list[int]:
        """Return the IDs of the batches whose layers are still stored, oldest first."""
        return self._folder.batches()

    def merge(self, batch_id: int, updates_df: DataFrame) -> None:
        """Upsert ``updates_df``, which may contain duplicate keys."""
        if self._folder.has(batch_id):
            return
        layers = self._layers()
        if batch_id < max(layers, default=batch_id):
            raise ValueError(
                f"batch {batch_id} is older than the table at {self._folder.path}"
            )

        layers_to_compact = (
            self._lightest(layers) if len(layers) >= MAX_UNCOMPACTED_LAYERS else {}
        )
        if layers_to_compact:
            updates_df = updates_df.unionByName(self._read(layers_to_compact))
        parent_id = max(layers.keys() - layers_to_compact.keys(), default="none")
        merged_df = self._combine(updates_df).to(StructType.fromDDL(self._schema))
        self._folder.publish(batch_id, merged_df, f"after={parent_id}")

        # Keep the previous snapshot readable for a replay of this batch and for concurrent readers.
        for superseded_id in set(self.batches()) - {batch_id, *layers}:
            self._folder.retire(superseded_id)

    def _layers(self, up_to: int | None = None) -> dict[int, str]:
        """Return the snapshot's layer paths, keyed by batch ID, newest first."""
        layer_index = {}
        for path in self._files.glob(f"{self._folder.path}/batch=*/after=*"):
            batch_id, parent_id = re.search(
                r"batch=(-?\d+)/after=(-?\d+)?[^/]*$", path
            ).groups()
            layer_index[int(batch_id)] = path, parent_id and int(parent_id)
        layers = {}
        batch_id = max(
            (
                layer_id
                for layer_id in layer_index
                if up_to is None or layer_id <= up_to
            ),
            default=None,
        )
        while batch_id is not None:
            layers[batch_id], batch_id = layer_index[batch_id]
        return layers

    def _lightest(self, layers: dict[int, str]) -> dict[int, str]:
        selected, total_size = {}, 0
        for batch_id, path in layers.items():
            size = self._files.size(path)
            if selected and size > 2 * total_size:
                break
            selected[batch_id], total_size = path, total_size + size
        # Compacting a single layer would rewrite it on every batch without reducing the layer count.
        return selected if len(selected) > 1 else {}

    def _read(self, layers: dict[int, str]) -> DataFrame:
        if not layers:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*layers.values())
