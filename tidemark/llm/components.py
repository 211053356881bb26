"""Distributed connected components for graphs of any size."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import get_int_conf
from tidemark.storage import Materializer

MAX_TASK_EDGES = 500_000
MAX_TASK_EDGES_SETTING = "spark.tidemark.llm.maxTaskEdges"


def connected_components(
    edges: DataFrame, materializer: Materializer, level: int = 0
) -> DataFrame:
    """Map each ``node`` in the edge list (``a``, ``b``) to a representative node, ``component``.

    Each round contracts every node into the lowest-ranked of itself and its neighbours, ranked by
    a seeded hash. This needs only partial aggregations and joins, so the edges of a high-degree
    node are never collected in one task. The graph shrinks by a constant factor per round
    (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions")
    until the remainder fits in a single task.
    """
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    edges = materializer(edges.filter("a != b").select(*endpoints).distinct())
    if edges.count() <= get_int_conf(
        edges.sparkSession, MAX_TASK_EDGES_SETTING, MAX_TASK_EDGES
    ):
        return materializer(
            edges.coalesce(1).mapInArrow(
                _find_local_components, "node bigint, component bigint"
            )
        )

    def with_rank(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(level), node_col).alias("rank"),
            F.col(node_col).alias("node"),
        )

    candidates = edges.select(
        F.explode(F.array("a", "b")), F.least(with_rank("a"), with_rank("b"))
    )
    parents = materializer(
        candidates.toDF("node", "offer")
        .groupBy("node")
        .agg(F.min_by("offer.node", "offer.rank").alias("parent"))
    )
    for endpoint in ("a", "b"):
        edges = edges.join(parents.toDF(endpoint, "parent"), endpoint).drop(endpoint)
        edges = edges.withColumnRenamed("parent", endpoint)
    parent_components = connected_components(edges, materializer, level + 1).toDF(
        "parent", "component"
    )
    joined = parents.join(parent_components, "parent", "left")
    return materializer(
        joined.select("node", F.coalesce("component", "parent").alias("component"))
    )


def union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each (``left``, ``right``) pair and return the smallest member of each node's set."""
    roots = roots.copy()
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _find_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [np.stack([batch["a"], batch["b"]]) for batch in batches]
    if edge_arrays:
        nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
        roots = union_find(np.arange(len(nodes)), *endpoints.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})
