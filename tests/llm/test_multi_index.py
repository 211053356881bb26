import numpy as np
import pytest

from tests.llm.support import table, with_conflicting_columns
from tests.support import INFINITY, NAN, collect_sorted_rows
from tidemark.llm.cell_grid import CellGrid
from tidemark.llm.multi_index import MultiIndex
from tidemark.llm.queries import nearest_neighbours

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_neighbours(rows: list[tuple], is_query, k: int) -> list[tuple]:
    ids = np.array([vec_id for vec_id, _ in rows])
    vectors = np.array([vector for _, vector in rows])
    neighbours = []
    for query_id, query in zip(ids.tolist(), vectors):
        if is_query(query_id):
            scores = np.cumsum(vectors * query, axis=1)[:, -1]
            top_k = [
                n for n in np.lexsort((ids, -scores))[: k + 1] if ids[n] != query_id
            ][:k]
            neighbours += [
                (query_id, rank, ids[n], scores[n]) for rank, n in enumerate(top_k, 1)
            ]
    return sorted(neighbours)


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    actual, expected = (
        {(query_id, *neighbour) for query_id, _, *neighbour in rows}
        for rows in (actual, expected)
    )
    return len(actual & expected) / len(expected)


def test_sample_search_meets_recall_target_with_exact_scores(sample):
    assert sample.run(nearest_neighbours).column_names == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]
    vectors = sample.rows("SELECT vec_id, embedding::DOUBLE[] FROM embeddings")
    expected = brute_force_neighbours(vectors, lambda vec_id: vec_id % 20 == 0, 20)
    actual = sample.rows("FROM result")
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.9


def test_clustered_vectors_meet_recall_target_with_few_candidates(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(40, 16))[np.arange(8000) % 40] + rng.normal(
        0, 0.2, (8000, 16)
    )
    rows = list(
        enumerate((points / np.linalg.norm(points, axis=1, keepdims=True)).tolist())
    )
    vectors_df = table(spark, rows, EMBEDDINGS_SCHEMA)
    index = MultiIndex.build(vectors_df, max_sample_values=32_000)
    num_candidates = index.candidates_for(10)
    assert index.sizes.sum() == 8000 and num_candidates < 1600
    actual = collect_sorted_rows(
        index.search(vectors_df.filter("vec_id % 101 = 0"), 10, num_candidates)
    )
    assert (
        recall(
            actual, brute_force_neighbours(rows, lambda vec_id: vec_id % 101 == 0, 10)
        )
        >= 0.9
    )


def test_exhaustive_search_is_exact_with_skewed_cell_split_across_shards(spark):
    points = np.random.default_rng(1).normal(size=(150, 7))
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    invalid_vectors = [[value, *[1.0] * 6] for value in (None, NAN, -INFINITY)]
    invalid_rows = list(enumerate([None, [], [0.0] * 7, [1.0], *invalid_vectors], 200))
    vectors_df = with_conflicting_columns(
        table(spark, [*rows, *invalid_rows, (None, [9.0] * 7)], EMBEDDINGS_SCHEMA)
    )
    index = MultiIndex.build(vectors_df)
    result_df = index.search(
        vectors_df.union(vectors_df), 5, 150, max_shard_entries=9, queries_per_task=40
    )
    assert collect_sorted_rows(result_df) == brute_force_neighbours(
        rows, lambda _: True, 5
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_search_handles_fewer_than_k_vectors(spark, count):
    rows = [(n, [n - 0.5]) for n in range(count)]
    vectors_df = table(spark, rows, EMBEDDINGS_SCHEMA)
    result_df = MultiIndex.build(vectors_df).search(vectors_df, 20)
    assert collect_sorted_rows(result_df) == brute_force_neighbours(
        rows, lambda _: True, 20
    )


def test_traversal_orders_cells_by_summed_distance_and_stops_at_candidate_count():
    rng = np.random.default_rng(2)
    grid = CellGrid.fit(rng.normal(size=(300, 6)), 9, 0)
    query = rng.normal(size=6)
    cell_sizes = rng.integers(0, 4, 81)
    sorted_cells = np.argsort(np.add.outer(*grid.distances(query)).ravel())
    sorted_cells = sorted_cells[cell_sizes[sorted_cells] > 0]
    assert grid.traverse(query, cell_sizes.tolist(), 10**6) == sorted_cells.tolist()
    [num_candidates] = grid.entries_to_reach(query, cell_sizes, sorted_cells[10:11])
    assert (
        grid.traverse(query, cell_sizes.tolist(), num_candidates)
        == sorted_cells[:11].tolist()
    )
    assert (
        grid.traverse(query, cell_sizes.tolist(), num_candidates - 1)
        == sorted_cells[:10].tolist()
    )
