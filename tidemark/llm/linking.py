"""Find connected components by pairwise comparison within groups.

Candidate pairs are never materialized as rows. Each group is split into tiles of bounded size, and
each task emits only enough links to span its matches. Pairs that are already connected are skipped
because comparing them cannot change any component.

A group that fits in one block is a single tile. A larger group is first hash-partitioned into
blocks in two different ways, which connects a clique of any size at linear cost. Only the members
left outside the group's largest component are then compared against every block.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import chunk_by_weight, lengths_to_offsets
from tidemark.llm.components import connected_components, union_find
from tidemark.llm.joins import broadcast_if_small
from tidemark.storage import Materializer

# Takes a batch of members and returns a vectorized match predicate over pairs of row indices.
PairPredicate = Callable[
    [pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]
]

# A two-block tile compares its left members with its right members. In a single-block tile,
# every member is on both sides.
LEFT, BOTH, RIGHT = 0, 1, 2
BLOCKS_PER_BATCH = 2


def link_within_groups(
    members: DataFrame,
    features: DataFrame,
    predicate: PairPredicate,
    materializer: Materializer,
) -> DataFrame:
    """Return ``node`` and ``component`` for every node linked to another node in any group.

    ``members`` has columns ``group``, ``node`` and ``load`` (the fraction of a block it occupies).
    ``features`` has one row per node with the columns that ``predicate`` needs.
    """
    group_sizes = members.groupBy("group").agg(
        F.count("*").alias("n"), _block_count(F.sum("load"), "blocks")
    )
    candidate_groups = materializer(group_sizes.filter("n > 1").drop("n"))
    members = materializer(
        members.join(broadcast_if_small(candidate_groups), "group").join(
            features, "node"
        )
    )

    salts = F.explode(F.sequence(F.lit(0), (F.col("blocks") > 1).cast("int")))
    block = F.pmod(F.xxhash64("cut", "group", "node"), F.col("blocks"))
    tiles = members.withColumn("cut", salts).withColumns(
        {
            "tile": F.xxhash64("group", "cut", block),
            "side": F.lit(BOTH),
            "component": F.col("node"),
        }
    )
    components = connected_components(
        _find_links(tiles, features.columns, predicate), materializer
    )
    if candidate_groups.filter("blocks > 1").isEmpty():
        return components

    large_groups = members.filter("blocks > 1").join(
        broadcast_if_small(components), "node", "left"
    )
    large_groups = large_groups.withColumn("component", F.coalesce("component", "node"))
    extra_links = _find_links(
        _build_unmatched_tiles(large_groups, materializer), features.columns, predicate
    )
    return connected_components(extra_links.union(components), materializer)


def _block_count(load: Column, name: str) -> Column:
    return F.greatest(F.ceil(load), F.lit(1)).alias(name)


def _build_unmatched_tiles(members: DataFrame, materializer: Materializer) -> DataFrame:
    """Build tiles pairing each block outside a group's largest component with all its blocks."""
    component_loads = members.groupBy("group", "component").agg(
        F.sum("load").alias("load")
    )
    layouts = component_loads.groupBy("group").agg(
        F.count("*").alias("parts"),
        F.max_by("component", "load").alias("main"),
        _block_count(F.max("load"), "main_blocks"),
        _block_count(F.sum("load") - F.max("load"), "stray_blocks"),
    )
    unmatched_blocks = F.col("stray_blocks")
    main_blocks = F.col("main_blocks")
    is_unmatched = F.col("component") != F.col("main")
    node_hash = F.xxhash64("node")
    block = F.when(is_unmatched, F.pmod(node_hash, unmatched_blocks)).otherwise(
        unmatched_blocks + F.pmod(node_hash, main_blocks)
    )
    own_block = F.col("own")
    other_block = F.col("other")
    last_other_block = (
        F.when(is_unmatched, unmatched_blocks + main_blocks).otherwise(unmatched_blocks)
        - 1
    )
    return (
        members.join(
            broadcast_if_small(materializer(layouts.filter("parts > 1"))), "group"
        )
        .withColumn("own", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), last_other_block)))
        .withColumns(
            {
                "tile": F.xxhash64(
                    "group",
                    F.least(own_block, other_block),
                    F.greatest(own_block, other_block),
                ),
                "side": F.when(own_block < other_block, LEFT)
                .when(own_block > other_block, RIGHT)
                .otherwise(BOTH),
            }
        )
    )


def _find_links(
    tiles: DataFrame, columns: list[str], predicate: PairPredicate
) -> DataFrame:
    """Find links between the members' current components.

    Members are sorted into a total order so that a task retried after executor loss emits the
    same links. Mixing partial output from two different spanning forests could lose connectivity.
    """

    def link_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_tiles(batches):
            offsets = _tile_offsets(batch)
            tile_loads = np.add.reduceat(batch["load"].to_numpy(), offsets[:-1])
            for chunk in chunk_by_weight(tile_loads, BLOCKS_PER_BATCH):
                yield _find_spanning_links(
                    batch[offsets[chunk.start] : offsets[chunk.stop]], predicate
                )

    partitioned = tiles.select(
        "tile", "side", "load", "component", *columns
    ).repartition("tile")
    return partitioned.sortWithinPartitions("tile", "side", "node").mapInArrow(
        link_partition, "a bigint, b bigint"
    )


def _tile_offsets(batch: pa.RecordBatch) -> np.ndarray:
    return lengths_to_offsets(
        np.unique(batch["tile"].to_numpy(), return_counts=True)[1]
    )


def _align_batches_to_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no tile is split across batches."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_tile_start = _tile_offsets(combined)[-2]
        if last_tile_start:
            yield combined[:last_tile_start]
        pending = [combined[last_tile_start:]]
    yield from pending


def _find_spanning_links(
    batch: pa.RecordBatch, predicate: PairPredicate
) -> pa.RecordBatch:
    """Build a spanning forest, comparing each tile's left rows to their next candidates at once."""
    is_match = predicate(batch)
    offsets = _tile_offsets(batch)
    sides = batch["side"].to_numpy()
    nodes, node_indices = np.unique(batch["component"].to_numpy(), return_inverse=True)
    roots = np.arange(len(nodes))
    row_roots = node_indices

    left = np.flatnonzero(sides != RIGHT)
    tile_indices = offsets.searchsorted(left, "right") - 1
    right_starts = offsets[:-1] + np.add.reduceat(
        sides == LEFT, offsets[:-1], dtype=np.int64
    )
    right = np.maximum(left + 1, right_starts[tile_indices])
    end = offsets[tile_indices + 1]
    while (active := right < end).any():
        left = left[active]
        right = right[active]
        end = end[active]
        pairs = np.flatnonzero(row_roots[left] != row_roots[right])
        if len(pairs) and len(pairs := pairs[is_match(left[pairs], right[pairs])]):
            roots = union_find(
                roots, node_indices[left[pairs]], node_indices[right[pairs]]
            )
            row_roots = roots[node_indices]
        right += 1
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch({"a": nodes[non_roots], "b": nodes[roots[non_roots]]})
