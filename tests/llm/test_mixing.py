import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    tokenize_on_whitespace,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tidemark.llm.mixing import apply_mix, cycled_weights, fixed_weights, plan_mix
from tidemark.llm.queries import source_mix
from tidemark.llm.subset_sum import bounded_knapsack, fit_budget
from tidemark.operators.ordering import MAX_SLICE_ROWS_SETTING
from tidemark.session import temporary_settings

SOURCE_DOCUMENTS_SCHEMA = "doc_id bigint, source string, text string"


def compute_expected_targets(sizes: dict, weights: dict, max_epochs: int = 3) -> dict:
    capped = {}
    while uncapped := sizes.keys() - capped.keys():
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = [
            source
            for source in uncapped
            if scale * weights[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= {source: max_epochs * sizes[source] for source in over_cap}
    return capped


@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 4), max_size=4),
    st.integers(0, 200),
)
@settings(deadline=None, database=None, max_examples=300)
def test_bounded_knapsack_finds_total_closest_to_budget(histogram, budget):
    lengths, available = (
        np.array(list(values), int) for values in (histogram, histogram.values())
    )
    selected = bounded_knapsack(lengths, available, budget, np.random.default_rng(0))
    totals = {
        int(lengths @ counts) for counts in product(*(range(n + 1) for n in available))
    }
    assert ((0 <= selected) & (selected <= available)).all()
    assert lengths @ selected == min(
        totals, key=lambda total: (abs(total - budget), total)
    )


def test_fit_budget_is_exact_and_proportional_for_trillions_of_tokens():
    lengths = np.arange(1, 20_001)
    available = 10**9 // lengths
    budget = int(lengths @ available) * 3 // 10 + 1
    selected = fit_budget(lengths, available, budget, np.random.default_rng(0))
    assert lengths @ selected == budget
    assert selected / available == pytest.approx(0.3, abs=0.01)


def test_sample_mix_meets_source_targets_within_tolerance(sample):
    sample.run(source_mix)
    source_stats = sample.rows("""
        SELECT source, sum(size), any_value(source_size), any_value(target), sum(taken)
        FROM result JOIN documents USING (doc_id) GROUP BY source
    """)
    sizes = {source: size for source, size, *_ in source_stats}
    targets = compute_expected_targets(
        sizes, {source: 1 + i % 3 for i, source in enumerate(sizes)}
    )
    for source, size, source_size, target, sampled_size in source_stats:
        assert (source_size, target) == (size, pytest.approx(targets[source]))
        assert sampled_size == pytest.approx(target, rel=1e-3)
    assert not sample.rows(r"""
        FROM documents LEFT JOIN result USING (doc_id)
        WHERE size IS DISTINCT FROM len(regexp_extract_all(text, '[^\x20\x09-\x0D]+'))
            OR taken NOT IN (0, size, 2 * size, 3 * size)
    """)


def test_handles_epoch_caps_nulls_and_duplicates_regardless_of_order_and_slicing(spark):
    rng = random.Random(1)
    rows = [(n, "big", "w " * rng.choice([5, 5, 5, 17, 9000])) for n in range(200)]
    rows += [(200 + n, None, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (300, "Zed", "tiny"),
        (301, "é", None),
        *[(None, "same", "w " * 4000)] * 40,
    ]
    docs = with_conflicting_columns(table(spark, rows, SOURCE_DOCUMENTS_SCHEMA))
    plan = plan_mix(docs, cycled_weights(1, 2, 3))

    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += len(tokenize_on_whitespace(text))
    targets = compute_expected_targets(
        sizes, {"Zed": 1, "big": 2, "same": 3, "é": 1, None: 2}
    )
    metadata_by_id = {
        doc_id: (len(tokenize_on_whitespace(text)), source)
        for doc_id, source, text in rows
    }
    plan_rows = collect_sorted_rows(
        plan, "doc_id", "size", "source_size", "target", "copies"
    )
    assert len(plan_rows) == len(rows)
    for doc_id, size, source_size, target, copies in plan_rows:
        word_count, source = metadata_by_id[doc_id]
        assert (size, source_size, target) == (
            word_count,
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert 0 <= copies <= (3 if size else 0)

    mixed_df = apply_mix(docs, plan)
    assert mixed_df.columns == [*docs.columns, "epoch"]
    expected = [(doc_id,) for doc_id, *_, copies in plan_rows for _ in range(copies)]
    assert collect_sorted_rows(mixed_df, "doc_id") == expected

    with temporary_settings(spark, {MAX_SLICE_ROWS_SETTING: "3"}):
        sliced_plan = plan_mix(
            table(spark, rows[::-1], SOURCE_DOCUMENTS_SCHEMA), cycled_weights(1, 2, 3)
        )
    assert collect_sorted_rows(sliced_plan, "doc_id", "copies") == collect_sorted_rows(
        plan, "doc_id", "copies"
    )


def test_respects_custom_size_column_weights_budget_and_seed(spark):
    rows = [(n, "abc"[n % 3], None, 10) for n in range(90)]
    docs = table(spark, rows, f"{SOURCE_DOCUMENTS_SCHEMA}, tokens int")
    weights = fixed_weights({"a": 1, "b": 3})
    plans = (
        plan_mix(docs, weights, budget=200, size="tokens", seed=seed) for seed in (0, 1)
    )
    first_ids, second_ids = (
        collect_sorted_rows(plan.filter("copies = 1"), "doc_id") for plan in plans
    )
    assert Counter(doc_id % 3 for [doc_id] in first_ids) == {0: 5, 1: 15}
    assert first_ids != second_ids


def test_empty_input_produces_empty_mix(spark):
    docs = table(spark, [], SOURCE_DOCUMENTS_SCHEMA)
    assert apply_mix(docs, plan_mix(docs, cycled_weights(1))).count() == 0
