import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    lower_ascii,
    create_documents,
    get_executed_plan,
    tokenize_on_whitespace,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tidemark.llm.batches import map_text_columns
from tidemark.llm.sampling import (
    ROW_BYTES,
    select_most_frequent,
    sample_by_label,
    with_sampling_buckets,
)
from tidemark.llm.words import (
    LETTERS_AND_DIGITS,
    NOT_SPACE,
    Words,
    count_words,
    factorize_ngrams,
)

TEXTS = st.lists(
    st.none() | st.text(" \t\n\x0b\x00\x1cAaZz09_.É\u00a0語🙂", max_size=12)
)


def decode_words(words: Words) -> list[list[str]]:
    tokens = words.distinct.take(words.codes).to_pylist()
    return [tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])]


@given(TEXTS)
@settings(deadline=None, database=None)
def test_tokenization_matches_reference_regexes(texts):
    array = pa.array(["skipped", *texts], pa.string())[1:]
    assert decode_words(Words.split(array, NOT_SPACE)) == [
        tokenize_on_whitespace(text) for text in texts
    ]
    assert count_words(array, NOT_SPACE).tolist() == [
        len(tokenize_on_whitespace(text)) for text in texts
    ]
    expected = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(t)) for t in texts
    ]
    assert decode_words(Words.split(array, LETTERS_AND_DIGITS)) == expected


def test_only_identical_ngrams_share_a_code():
    codes = np.array([0, 1, 0, 1, 1, 0])
    assert factorize_ngrams(codes, np.arange(5), 2).tolist() == [0, 1, 0, 2, 1]


def lengths(texts: pa.Array) -> dict:
    return {"score": [len(text) for text in texts.to_pylist()]}


def test_map_text_columns_overwrites_only_same_named_columns(spark):
    docs = with_conflicting_columns(create_documents(spark, ["abc"]))
    result_df = map_text_columns(docs, "text", "score bigint", lengths)
    assert result_df.first().asDict() == docs.first().asDict() | {"score": 3}
    assert (
        get_executed_plan(result_df.filter("score > 1")).count("ArrowEvalPython") == 1
    )


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # Synthetic input with a deliberately invalid UTF-8 byte.
    malformed_df = spark.range(1).select(F.lit(b"ab\xff").cast("string").alias("text"))
    assert collect_sorted_rows(
        map_text_columns(malformed_df, "text", "score bigint", lengths), "score"
    ) == [(3,)]


def test_stratified_sample_respects_budget_and_keeps_small_classes_in_full(spark):
    rows = [(f"text {n:05}", "large") for n in range(3000)] + [
        ("copied", "large")
    ] * 2000
    rows += [
        ("first", "small"),
        ("second", "small"),
        ("second", "small"),
        ("nobody's", None),
    ]
    bucketed_df = with_sampling_buckets(
        table(spark, rows, "text string, lang string"), "text", 0, label="lang"
    )
    sampled_rows = collect_sorted_rows(sample_by_label(bucketed_df, 20_000))
    large_class_texts = [text for label, text in sampled_rows if label == "large"]
    assert 9_000 < sum(len(text) + ROW_BYTES for text in large_class_texts) <= 10_000
    assert sampled_rows[len(large_class_texts) :] == [
        ("small", "first"),
        ("small", "second"),
    ]


def test_select_most_frequent_does_not_split_ties(spark):
    counts_df = table(spark, [(9,), (5,), (5,), (1,)], "n bigint")
    assert [select_most_frequent(counts_df, limit).count() for limit in range(5)] == [
        0,
        1,
        1,
        3,
        4,
    ]
