import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents,
    tokenize_on_whitespace,
    table,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted_rows
from tidemark.llm.components import MAX_TASK_EDGES_SETTING, connected_components
from tidemark.llm.joins import MAX_BROADCAST_ROWS_SETTING
from tidemark.llm.linking import link_within_groups
from tidemark.llm.minhash import MinHash, ShingleSets
from tidemark.llm.near_duplicates import (
    BLOCK_ROWS_SETTING,
    drop_near_duplicates,
    find_near_duplicates,
)
from tidemark.llm.queries import near_duplicate_groups
from tidemark.session import temporary_settings
from tidemark.storage import materialize


def shingles(text: str | None, width: int) -> set:
    words = tokenize_on_whitespace(text)
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_near_duplicates(docs: dict[int, str | None], width: int) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in docs.items()}
    roots = {doc_id: doc_id for doc_id in docs}
    for (left_id, left_set), (right_id, right_set) in combinations(
        shingle_sets.items(), 2
    ):
        if left_set and 5 * min(len(left_set), len(right_set)) >= 4 * max(
            len(left_set), len(right_set)
        ):
            if 9 * len(left_set & right_set) >= 4 * (len(left_set) + len(right_set)):
                min_root, max_root = sorted((roots[left_id], roots[right_id]))
                roots = {
                    doc_id: min_root if root == max_root else root
                    for doc_id, root in roots.items()
                }
    return sort_rows(
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    )


def generate_variants(
    count: int, num_words: int, max_edits: int, seed: int
) -> list[str]:
    rng = random.Random(seed)
    texts = []
    for _ in range(count):
        words = [f"s{seed}w{i}" for i in range(num_words)]
        for _ in range(rng.randint(0, max_edits)):
            words[rng.randrange(0, num_words, 6)] = rng.choice("xy")
        texts.append(" ".join(words))
    return texts


def test_sample_duplicate_groups_match_brute_force(sample):
    actual = sample.run(near_duplicate_groups)
    assert actual.column_names == ["doc_id", "n_shingles", "component_id", "kept"]
    expected = brute_force_near_duplicates(
        dict(sample.rows("SELECT doc_id, text FROM documents")), 2
    )
    assert sample.rows("FROM result") == expected
    assert not all(is_kept for *_, is_kept in expected)


def test_clusters_chains_and_edge_cases_match_brute_force_with_low_size_limits(spark):
    chain = [
        " ".join(f"c{n}" for n in range(start, start + 50))
        for start in range(0, 120, 4)
    ]
    texts = [
        *generate_variants(120, 90, 6, 1),
        *chain,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
    ]
    random.Random(0).shuffle(texts)
    limits = {
        BLOCK_ROWS_SETTING: "8",
        MAX_TASK_EDGES_SETTING: "150",
        MAX_BROADCAST_ROWS_SETTING: "0",
    }
    with temporary_settings(spark, limits):
        actual = collect_sorted_rows(
            find_near_duplicates(
                with_conflicting_columns(create_documents(spark, texts))
            )
        )
    assert actual == brute_force_near_duplicates(dict(enumerate(texts)), 5)


def test_links_pairs_at_similarity_threshold_but_not_below(spark):
    def generate_text(pair_id: int, num_words: int) -> str:
        return " ".join(f"p{pair_id}w{n}" for n in range(num_words))

    texts = [
        generate_text(pair_id, num_words)
        for pair_id in range(200)
        for num_words in (101, 81 - pair_id % 2)
    ]
    result_df = find_near_duplicates(
        create_documents(spark, texts), MinHash(shingle_words=2)
    )
    assert collect_sorted_rows(result_df.filter("NOT kept"), "doc_id") == [
        (n,) for n in range(1, 400, 4)
    ]


def test_keeps_one_row_per_group_with_null_ids_and_duplicate_rows(spark):
    text = " ".join(f"w{n}" for n in range(60))
    rows = [
        (None, text),
        (7, text + " more"),
        (7, text + " more"),
        (9, text),
        (None, "alone"),
    ]
    docs = with_conflicting_columns(table(spark, [*rows, (3, None), (4, None)]))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(None, "alone"), (3, None), (4, None), (7, text + " more")]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == expected


def test_empty_input_produces_no_groups(spark):
    assert find_near_duplicates(create_documents(spark, [])).count() == 0


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("shared, similarity", [(0, 0), (30, 1 / 3), (54, 9 / 11)])
def test_minhash_estimate_corrects_for_low_bit_collisions(bits, shared, similarity):
    minhash = MinHash(shingle_words=1, bits=bits)
    texts = [
        " ".join(f"p{pair_id}w{n}" for n in range(start, start + 60))
        for pair_id in range(100)
        for start in (0, 60 - shared)
    ]
    signatures = minhash.sketch(pa.array(texts))["signature"]
    assert len(signatures[0]) == minhash.hashes * bits // 8
    left_indices = np.arange(0, len(texts), 2)
    estimates = minhash.estimate(
        minhash.unpack(pa.array(signatures)), left_indices, left_indices + 1
    )
    assert estimates.mean() == pytest.approx(similarity, abs=0.02)


@given(
    st.lists(
        st.lists(st.sampled_from("abcdefg"), max_size=12).map(" ".join), min_size=2
    )
)
@settings(deadline=None, database=None)
def test_exact_jaccard_check_matches_python_sets(texts):
    pairs = list(combinations(range(len(texts)), 2))
    actual = ShingleSets(pa.array(texts), MinHash(shingle_words=1)).similar(
        *np.array(pairs).T
    )
    set_pairs = [
        (shingles(texts[left], 1), shingles(texts[right], 1)) for left, right in pairs
    ]
    assert actual.tolist() == [
        bool(a) and 5 * len(a & b) >= 4 * len(a | b) for a, b in set_pairs
    ]


def test_linking_a_clique_uses_linear_number_of_comparisons(spark):
    comparison_count = spark.sparkContext.accumulator(0)

    def match_all(left, right):
        comparison_count.add(len(left))
        return np.ones(len(left), dtype=bool)

    members_df = spark.range(20_000).selectExpr(
        "0 AS group", "id AS node", "1e-2 AS load"
    )
    components_df = link_within_groups(
        members_df, members_df.select("node"), lambda _: match_all, materialize
    )
    assert collect_sorted_rows(components_df.groupBy("component").count(), "count") == [
        (20_000,)
    ]
    assert comparison_count.value <= 2 * 20_000


def test_graph_contraction_connects_long_paths_and_stars(spark):
    path_edges = [(n, n + 1) for n in range(300)]
    star_edges = [(1000, n) for n in range(1001, 1300)]
    edges_df = table(
        spark,
        [*path_edges, *star_edges, *star_edges, (5000, 5000)],
        "a bigint, b bigint",
    )
    with temporary_settings(spark, {MAX_TASK_EDGES_SETTING: "100"}):
        components_df = connected_components(edges_df, materialize)
    sizes_df = components_df.groupBy("component").agg({"node": "min", "*": "count"})
    assert collect_sorted_rows(sizes_df, "min(node)", "count(1)") == [
        (0, 301),
        (1000, 300),
    ]
