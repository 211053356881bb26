import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    lower_ascii,
    create_documents,
    get_executed_plan,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_table, collect_sorted_rows
from tidemark.llm import words
from tidemark.llm.decontamination import (
    BenchmarkIndex,
    find_contamination,
    replace_spans,
)
from tidemark.llm.queries import benchmark_contamination
from tidemark.plans.catalog import load_reference_sql

BENCHMARK_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(
    text: str | None, items: list[tuple], window: int
) -> tuple:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))

    item_ids_by_ngram = {}
    for item_id, item_text in items:
        item_tokens = tokenize(item_text)
        width = min(window, len(item_tokens))
        for start in range(len(item_tokens) - width + 1 if item_tokens else 0):
            item_ids_by_ngram.setdefault(
                tuple(item_tokens[start : start + width]), set()
            ).add(item_id)
    doc_tokens = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for width in {len(ngram) for ngram in item_ids_by_ngram}:
        for start in range(len(doc_tokens) - width + 1):
            if item_ids := item_ids_by_ngram.get(
                tuple(doc_tokens[start : start + width])
            ):
                matched_positions.update(range(start, start + width))
                matched_item_ids |= item_ids
    return (
        len(doc_tokens),
        len(matched_positions),
        sorted(matched_item_ids - {None}),
        bool(matched_positions),
    )


def test_sample_contamination_matches_reference_sql(sample):
    actual = sample.run(benchmark_contamination)
    expected = sample.sql(load_reference_sql(benchmark_contamination)).to_arrow_table()
    assert_same_table(actual, expected)
    assert any(actual["contaminated"].to_pylist())


@pytest.mark.parametrize("max_index_bytes", [1 << 20, 150])
def test_matches_brute_force_with_single_or_sharded_index(spark, max_index_bytes):
    rng = random.Random(3)

    def generate_text(max_words: int) -> str:
        tokens = rng.choices(
            ["a", "B", "é", "É", "7", "語"], k=rng.randint(3, max_words)
        )
        return "".join(token + rng.choice([" ", ", ", "\n", "_"]) for token in tokens)

    items = [(n, generate_text(9)) for n in range(20)]
    items += [items[0], (None, "one"), (30, None), (31, "..."), (32, "echo echo")]
    texts = [*(generate_text(60) for _ in range(150)), *EDGE_CASE_TEXTS, "one"]
    docs = with_conflicting_columns(create_documents(spark, texts))
    benchmark_df = with_conflicting_columns(table(spark, items, BENCHMARK_SCHEMA))
    result_df = find_contamination(
        docs, benchmark_df, window=4, max_index_bytes=max_index_bytes
    )
    expected = [
        (n, *brute_force_contamination(text, items, 4)) for n, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(
            result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
        )
        == expected
    )


def test_replace_spans_changes_only_contaminated_text(spark):
    texts = [
        "Ünï 🙂: RED, green\nblue! Then (red green blue)",
        "red green",
        "blue",
        None,
    ]
    benchmark_df = table(spark, [(1, "red green blue")], BENCHMARK_SCHEMA)
    result_df = find_contamination(create_documents(spark, texts), benchmark_df)
    assert "Exchange" not in get_executed_plan(result_df)
    cleaned = collect_sorted_rows(result_df.select("doc_id", replace_spans(gap="|")))
    assert cleaned == list(enumerate(["Ünï 🙂: |! Then (|)", *texts[1:]]))


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        words, "hash_strings", lambda values: np.zeros(len(values), np.int64)
    )
    index = BenchmarkIndex(
        pa.table({"id": [1, 2], "text": ["a b c", "b c d"]}), window=3
    )
    actual = index.describe(pa.array(["x y z", "x b c d"]))
    assert actual["item_ids"].to_pylist() == [[], [2]]


def test_handles_empty_benchmark_or_documents(spark):
    clean_df = find_contamination(
        create_documents(spark, ["a b"]), table(spark, [], BENCHMARK_SCHEMA)
    )
    assert collect_sorted_rows(clean_df, "n_words", "item_ids", "contaminated") == [
        (2, [], False)
    ]
    assert (
        find_contamination(
            create_documents(spark, []), table(spark, [(1, "a")], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
