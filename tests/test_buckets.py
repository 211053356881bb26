from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import sort_rows, collect_sorted_rows
from tidemark.functions.integers import floor_div
from tidemark.operators import buckets
from tidemark.operators.reopening import release_on_greater_bucket
from tidemark.operators.watermarks import with_high_water_mark
from tidemark.session import temporary_settings

BUCKET_SEQUENCES = {
    "mostly rising": [
        step // 3 - Random(step).choice([0, 0, 0, 1, 9]) for step in range(150)
    ],
    "random": Random(1).choices(range(-6, 6), k=150),
    "falling, then one above all": [*range(100, 0, -1), 500],
    "falling, then rising": [*range(60, 0, -1), *range(0, 70, 7)],
    "one far ahead, then rising": [10**12, *range(60)],
    "all equal, then greater": [4] * 80 + [5],
}


@pytest.fixture
def one_to_ten(spark):
    """Return rows with IDs 1 to 10, spaced 200 ms apart and keyed by parity."""
    return spark.range(1, 11).selectExpr("id", "id % 2 AS key", "(id - 1) * 200 AS ms")


def test_next_bucket_releases_previous_bucket(one_to_ten, slicing):
    df = one_to_ten.filter("id <= 5")
    sums = buckets.as_partial_sums(df, floor_div(F.col("ms"), 400), F.col("id"))
    result = buckets.release_on_next_bucket(
        buckets.open_buckets(sums, ["key"], ["id"]), ["key"]
    )
    assert collect_sorted_rows(result, "key", "bucket_no", "total", "released_by") == [
        (0, 0, 2, 4),
        (0, 1, 4, None),
        (1, 0, 1, 3),
        (1, 1, 3, 5),
        (1, 2, 5, None),
    ]


def test_buckets_can_span_all_keys(one_to_ten):
    df = one_to_ten.filter("id <= 5")
    sums = buckets.as_partial_sums(df, floor_div(F.col("ms"), 400), F.col("id"))
    next_bucket_result = buckets.release_on_next_bucket(
        buckets.open_buckets(sums, [], ["id"]), []
    )
    for result in (next_bucket_result, release_on_greater_bucket(sums, [], ["id"])):
        assert collect_sorted_rows(result, "released_by", "total") == [
            (None, 5),
            (3, 3),
            (5, 7),
        ]


def test_markers_release_sums_per_watermark_bucket(one_to_ten, slicing):
    watermarked_df = with_high_water_mark(one_to_ten, "ms", ["id"])
    sums = buckets.as_partial_sums(
        watermarked_df, floor_div(F.col("high_water_before"), 800), F.col("id")
    )
    result = buckets.release_on_marker(sums, ["key"], ["id"], F.col("id") >= 9)
    assert collect_sorted_rows(result, "released_by", "bucket_no", "total") == [
        (9, None, 1),
        (9, 0, 8),
        (9, 1, 16),
        (10, 0, 6),
        (10, 1, 14),
        (10, 2, 10),
    ]


def test_timer_releases_all_but_max_bucket_for_its_key_only(spark):
    pending_buckets = [
        (None, None),
        (None, -1),
        (1, None),
        (2, 1),
        (2, 2),
        (3, 1),
        (3, 2),
    ]
    fired_timers = spark.createDataFrame([(None,), (1,), (2,), (2,), (4,)], "key int")
    result = buckets.release_on_timer(
        spark.createDataFrame(pending_buckets, "key int, bucket_no bigint"),
        ["key"],
        fired_timers,
    )
    assert collect_sorted_rows(result, "key", "bucket_no") == pending_buckets
    assert collect_sorted_rows(result.filter("released"), "key", "bucket_no") == [
        (None, None),
        (2, 1),
    ]


@pytest.mark.parametrize("batch_rows", ["7", "10000"])
def test_reopened_buckets_match_brute_force(spark, slicing, batch_rows):
    rows, expected = [], defaultdict(list)
    for key, sequence in {**BUCKET_SEQUENCES, None: BUCKET_SEQUENCES["random"]}.items():
        for index, bucket in enumerate(sequence):
            greater_bucket_indices = (
                i for i in range(index, len(sequence)) if sequence[i] > bucket
            )
            expected[key, next(greater_bucket_indices, None), bucket].append(index)
            rows.append((key, index, bucket))

    readings = spark.createDataFrame(rows, "key string, id bigint, bucket bigint")
    sums = buckets.as_partial_sums(readings, F.col("bucket"), F.col("id"))
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        actual = collect_sorted_rows(release_on_greater_bucket(sums, ["key"], ["id"]))
    assert actual == sort_rows(
        (*group, len(values), sum(values)) for group, values in expected.items()
    )
