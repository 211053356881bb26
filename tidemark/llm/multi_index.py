"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

Each vector is assigned to the cell defined by the centroids of its two halves. A query probes
cells nearest first, and the entries in those cells are reranked using their original vectors.

Cells are concatenated and split into equal-sized shards, so a large cell spans several shards.
Queries are routed only to the shards that contain their cells, and hot shards are replicated
across tasks. Neither the entries nor the queries are broadcast.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import (
    build_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    mix64,
)
from tidemark.llm.cell_grid import CellGrid
from tidemark.llm.joins import broadcast_if_small
from tidemark.llm.vectors import (
    SCORED_PAIRS_SCHEMA,
    SCORES_PER_BLOCK,
    select_top_k_pairs,
    exact_neighbours,
    to_matrix,
    top_k_per_query,
    filter_valid_vectors,
    limit_duplicate_vectors,
)
from tidemark.session import get_parallelism
from tidemark.storage import materialize, create_empty_df

# Target entries per cell, and the maximum grid side length, which bounds the cell size table.
CELL_ENTRIES, MAX_SIDE = 16, 1024


@dataclass(frozen=True)
class MultiIndex:
    """An index of a grid, its cell ``sizes`` and materialized ``entries`` (id, vector, cell, row)."""

    grid: CellGrid
    sizes: np.ndarray
    entries: DataFrame
    dimension: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        id_column: str = "vec_id",
        vector: str = "embedding",
        max_sample_values: int = 1 << 22,
        seed: int = 0,
    ) -> "MultiIndex":
        """Fit the grid on a seeded sample of up to ``max_sample_values`` values and index all rows.

        Skips rows with a null id or vector, and vectors that are zero, have a null or non-finite
        component, or differ from the most common dimension. Duplicate rows are indexed separately.
        """
        vectors = filter_valid_vectors(df, id_column, vector)
        length_counts = vectors.groupBy(F.size("vector").alias("length")).count()
        dimension, num_entries = length_counts.orderBy(
            F.desc("count"), "length"
        ).first() or (1, 0)
        vectors = vectors.filter(F.size("vector") == dimension)

        sample = _sample_vectors(
            vectors, num_entries, max(max_sample_values // dimension, 1), seed
        )
        points = (
            to_matrix(sample["vector"]) if len(sample) else np.zeros((1, dimension))
        )
        side = min(math.isqrt(num_entries // CELL_ENTRIES) + 1, MAX_SIDE)
        grid = CellGrid.fit(np.unique(points, axis=0), side, seed)

        @F.arrow_udf("int")
        def assign_cell(batch: pa.Array) -> pa.Array:
            return pa.array(grid.cells_of(to_matrix(batch)), pa.int32())

        index_columns = {
            "cell": assign_cell("vector"),
            "row": F.monotonically_increasing_id(),
        }
        entries = materialize(vectors.withColumns(index_columns))
        cell_counts = entries.groupBy("cell").count().toArrow()
        sizes = np.zeros(side * side, np.int64)
        sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        return cls(grid, sizes, entries, dimension)

    def candidates_for(
        self, k: int, recall: float = 0.96, trials: int = 200, seed: int = 1
    ) -> int:
        """Estimate the number of candidates a query needs to reach the given recall at ``k``.

        This depends on how the vectors cluster, so it is measured: run a brute-force search for a
        seeded sample of up to ``trials`` entries, then locate their true neighbours in probe order.
        """
        num_entries = int(self.sizes.sum())
        queries = _sample_vectors(self.entries, num_entries, trials, seed)
        if not len(queries):
            return num_entries
        true_neighbours = materialize(exact_neighbours(self.entries, queries, k))
        cells = self.entries.join(F.broadcast(true_neighbours), "id").select(
            "query_id", "id", "cell"
        )
        cells = (
            cells.groupBy("query_id", "id").agg(F.min("cell").alias("cell")).toArrow()
        )
        query_ids, cells = cells["query_id"].to_numpy(), cells["cell"].to_numpy()
        candidate_counts = [
            count
            for query_id, query in zip(
                queries["id"].to_numpy(), to_matrix(queries["vector"])
            )
            for count in self.grid.entries_to_reach(
                query, self.sizes, cells[query_ids == query_id]
            )
        ]
        return max(
            int(
                np.quantile(candidate_counts or [num_entries], recall, method="higher")
            ),
            k + 1,
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        candidates: int | None = None,
        *,
        id_column: str = "vec_id",
        vector: str = "embedding",
        max_shard_entries: int = 16_384,
        queries_per_task: int = 4096,
    ) -> DataFrame:
        """Find the approximate ``k`` nearest neighbours of each query.

        Returns ``query_id``, 1-based ``rank``, neighbour id and ``score`` (exact inner product).

        Each query probes whole cells until it reaches ``candidates`` entries, estimated by
        ``candidates_for`` by default. The top ``k`` exclude the query's own id, with ties broken
        by smallest id. Queries that fail the validation applied to entries return no rows, and
        duplicate query ids use the smallest vector. ``max_shard_entries`` and ``queries_per_task``
        do not affect the result.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        spark = queries.sparkSession
        num_entries = int(self.sizes.sum())
        scored = create_empty_df(spark, SCORED_PAIRS_SCHEMA)
        if num_entries:
            valid_queries = filter_valid_vectors(queries, id_column, vector)
            valid_queries = valid_queries.filter(F.size("vector") == self.dimension)
            valid_queries = valid_queries.groupBy("id").agg(
                F.min("vector").alias("vector")
            )
            shard_size = min(
                math.ceil(num_entries / get_parallelism(spark)), max_shard_entries
            )
            probes = self._visits(
                valid_queries, candidates or self.candidates_for(k), shard_size
            )
            scored = self._rerank(probes, k, shard_size, queries_per_task)
        top_k = top_k_per_query(scored, k)
        return top_k.select("query_id", "rank", F.col("id").alias(id_column), "score")

    def _visits(
        self, queries: DataFrame, candidates: int, shard_size: int
    ) -> DataFrame:
        """Return one row per query and probed ``shard``, listing the ``cells`` to probe in it."""
        grid, sizes = self.grid, self.sizes

        def route_queries(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            offsets = lengths_to_offsets(sizes)
            size_list = sizes.tolist()
            for batch in batches:
                for row_index, query in enumerate(to_matrix(batch["vector"])):
                    cells = np.sort(grid.traverse(query, size_list, candidates))
                    first_shards = offsets[cells] // shard_size
                    shard_counts = (
                        (offsets[cells + 1] - 1) // shard_size - first_shards + 1
                    )
                    shards, shard_indices = np.unique(
                        concat_ranges(first_shards, shard_counts), return_inverse=True
                    )
                    cells = pa.array(np.repeat(cells, shard_counts), pa.int32())
                    probes = batch.take(np.full(len(shards), row_index)).append_column(
                        "shard", shards
                    )
                    yield probes.append_column(
                        "cells", build_list_array(shard_indices, cells, len(shards))
                    )

        vector_type = queries.schema["vector"].dataType.simpleString()
        schema = f"id bigint, vector {vector_type}, shard bigint, cells array<int>"
        repartitioned = queries.repartition(get_parallelism(queries.sparkSession))
        return materialize(repartitioned.mapInArrow(route_queries, schema))

    def _rerank(
        self, probes: DataFrame, k: int, shard_size: int, queries_per_task: int
    ) -> DataFrame:
        sizes = self.sizes
        offsets = lengths_to_offsets(self.sizes)

        @F.arrow_udf("bigint")
        def assign_shard(cells: pa.Array, row_ids: pa.Array) -> pa.Array:
            cells = cells.to_numpy()
            positions = offsets[cells] + mix64(row_ids.to_numpy()) % sizes[cells]
            return pa.array(positions // shard_size)

        replica_counts = probes.groupBy("shard").agg(
            F.ceil(F.count("*") / queries_per_task).alias("lanes")
        )
        replica_counts = broadcast_if_small(materialize(replica_counts))
        entries = (
            self.entries.withColumn("shard", assign_shard("cell", "row"))
            .join(replica_counts, "shard")
            .withColumn("lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)))
            .select("shard", "lane", "id", "vector", "cell")
        )
        probes = probes.join(replica_counts, "shard").withColumn(
            "lane", F.pmod(F.xxhash64("id"), "lanes")
        )
        cogrouped = probes.groupBy("shard", "lane").cogroup(
            entries.groupBy("shard", "lane")
        )
        return cogrouped.applyInArrow(
            lambda left, right: _rerank_shard(left, right, k), SCORED_PAIRS_SCHEMA
        )


def _sample_vectors(
    vectors: DataFrame, num_vectors: int, sample_size: int, seed: int
) -> pa.Table:
    """Collect a seeded sample of at most ``sample_size`` rows with distinct ids."""
    sample_hash = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(2**53)) / 2**53
    oversampled = vectors.select("id", "vector").filter(
        sample_hash < (1.1 * sample_size + 50) / max(num_vectors, 1)
    )
    deduplicated = oversampled.groupBy("id").agg(F.min("vector").alias("vector"))
    return deduplicated.orderBy(sample_hash).limit(sample_size).toArrow()


def _rerank_shard(probes: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """Score each cell's entries against only the queries that probe it, keeping the top ``k``."""
    if not len(probes) or not len(entries):
        return pa.table({})
    entries = limit_duplicate_vectors(entries, k).sort_by("cell")
    entry_cells = entries["cell"].to_numpy()
    ids = entries["id"].to_numpy()
    vectors = to_matrix(entries["vector"])
    batches = []
    for block in probes.combine_chunks().to_batches(
        max(SCORES_PER_BLOCK // len(ids), 1)
    ):
        queries = to_matrix(block["vector"])
        cells = block["cells"].flatten().to_numpy()
        query_indices = lengths_to_parent_indices(
            block["cells"].value_lengths().to_numpy()
        )[np.argsort(cells)]
        cells, counts = np.unique(cells, return_counts=True)
        entry_ranges = zip(
            entry_cells.searchsorted(cells), entry_cells.searchsorted(cells, "right")
        )
        approx_scores = np.full((len(block), len(ids)), -np.inf)
        for (entry_start, entry_end), (query_start, query_end) in zip(
            entry_ranges, pairwise(lengths_to_offsets(counts))
        ):
            rows = query_indices[query_start:query_end]
            approx_scores[rows, entry_start:entry_end] = (
                queries[rows] @ vectors[entry_start:entry_end].T
            )
        batches.append(
            select_top_k_pairs(
                approx_scores, (block["id"].to_numpy(), queries), (ids, vectors), k
            )
        )
    return pa.Table.from_batches(batches)
