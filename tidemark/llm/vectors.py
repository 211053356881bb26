"""Utilities for vector tables and exact inner product search."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCORED_PAIRS_SCHEMA = "query_id bigint, id bigint, score double"
# Number of score matrix elements that a task holds in memory at a time.
SCORES_PER_BLOCK = 1 << 21

# (ids, matrix with one vector per row)
Block = tuple[np.ndarray, np.ndarray]


def filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return ``id`` and ``vector`` for rows with a non-null id and a finite, non-zero vector."""

    def is_finite(component: Column) -> Column:
        return F.coalesce(F.abs(component) < float("inf"), F.lit(False))

    projected = df.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.col(vector_column).alias("vector"),
    )
    is_valid = F.forall("vector", is_finite) & F.exists(
        "vector", lambda component: component != 0
    )
    return projected.where(F.isnotnull("id") & is_valid)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one vector per row."""
    values = pc.list_flatten(vectors).to_numpy()
    return values.astype(np.float64).reshape(
        len(vectors), len(values) // max(len(vectors), 1)
    )


def limit_duplicate_vectors(entries: pa.Table, k: int) -> pa.Table:
    """Keep the ``k + 1`` smallest ids per distinct vector; no others can be in a query's top k."""
    vector_bytes = pd.Series([row.tobytes() for row in to_matrix(entries["vector"])])
    ranks = (
        pd.Series(entries["id"].to_numpy())
        .groupby(vector_bytes, sort=False)
        .rank("dense")
    )
    return entries.filter(ranks.to_numpy() <= k + 1)


def select_top_k_pairs(
    approx_scores: np.ndarray, queries: Block, entries: Block, k: int
) -> pa.RecordBatch:
    """Select each query's top ``k`` entries from an inner product matrix (-inf for skipped pairs).

    Rounding in a matrix multiplication varies by position, so the matrix is only used to select
    candidates. These are rescored by summing in component order, so duplicate vectors tie exactly.
    """
    (query_ids, query_vectors), (ids, vectors) = queries, entries
    approx_scores[query_ids[:, None] == ids] = -np.inf
    kth = max(len(ids) - k, 0)
    tolerance = 1e-12 * np.abs(query_vectors).sum(axis=1) * np.abs(vectors).max()
    threshold = np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance
    rows, columns = np.nonzero(
        approx_scores >= np.maximum(threshold, np.finfo(float).min)[:, None]
    )

    scores = np.zeros(len(rows))
    for query_component, entry_component in zip(query_vectors.T, vectors.T):
        scores += query_component[rows] * entry_component[columns]
    order = np.lexsort((ids[columns], -scores, rows))
    top_k = order[np.arange(len(rows)) - rows.searchsorted(rows) < k]
    pairs = {
        "query_id": query_ids[rows[top_k]],
        "id": ids[columns[top_k]],
        "score": scores[top_k],
    }
    return pa.record_batch(pairs)


def top_k_per_query(scored: DataFrame, k: int) -> DataFrame:
    """Keep each query's top ``k`` rows. Spark applies the limit in each task before the shuffle."""
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return scored.withColumn("rank", F.row_number().over(window)).where(
        F.col("rank") <= k
    )


def exact_neighbours(entries: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Run a blockwise brute-force top-``k`` search for a small set of collected queries."""
    query_block = queries["id"].to_numpy(), to_matrix(queries["vector"])
    block_size = max(SCORES_PER_BLOCK // len(queries), 1)

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), block_size):
                block = limit_duplicate_vectors(
                    pa.table(batch[start : start + block_size]), k
                )
                ids = block["id"].to_numpy()
                vectors = to_matrix(block["vector"])
                yield select_top_k_pairs(
                    query_block[1] @ vectors.T, query_block, (ids, vectors), k
                )

    return top_k_per_query(
        entries.select("id", "vector").mapInArrow(score_batches, SCORED_PAIRS_SCHEMA), k
    )
