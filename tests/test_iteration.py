from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from tidemark.operators.iteration import iterate, iterate_arrays, iterate_table
from tidemark.operators.outliers import BAND_WIDTH, trim_outliers
from tidemark.operators.rows import RANGE_BLOCK, expand_ranges, split_by
from tidemark.plans.loops.countdowns import count_down_ranges


def test_counts_down_each_value_from_0_to_1000(spark):
    results = count_down_ranges(spark.createDataFrame([(0, 1000)], "lo int, hi int"))
    summary = results.groupBy("end_value").agg(F.count("*"), F.sum("step_count"))
    assert collect_sorted_rows(summary) == [(-1, 1, 1), (0, 1000, 500_500)]


def test_jvm_and_numpy_iteration_agree_on_collatz_sequence(spark):
    seeds = spark.createDataFrame([(1,), (6,), (6,), (27,)], "seed bigint")
    jvm_result = iterate(
        seeds,
        F.col("seed"),
        lambda value: F.when(value % 2 == 0, F.shiftright(value, 1)).otherwise(
            3 * value + 1
        ),
        lambda value: value != 1,
        max_steps=8,
    )
    numpy_result = iterate_arrays(
        seeds,
        F.col("seed"),
        lambda values: np.where(values % 2 == 0, values // 2, 3 * values + 1),
        lambda values: values != 1,
        max_steps=8,
    )
    expected = [(1, 1, 3, True), (6, 1, 8, True), (6, 1, 8, True), (27, 142, 8, False)]
    assert (
        collect_sorted_rows(jvm_result) == collect_sorted_rows(numpy_result) == expected
    )


def test_iterate_exits_early_for_finished_rows(spark):
    df = spark.range(1, 2001)
    result = iterate(
        df, F.lit(2), lambda v: v - 1, lambda v: v > 0, max_steps=2**31 - 1
    )
    assert collect_sorted_rows(result.groupBy("step_count", "finished").count()) == [
        (2, True, 2000)
    ]


@pytest.mark.parametrize("loop", [iterate, iterate_arrays])
def test_rejects_max_steps_below_one(spark, loop):
    with pytest.raises(ValueError, match="at least 1"):
        loop(spark.range(1), F.col("id"), abs, bool, max_steps=0)


def test_iterate_table_reprocesses_only_unfinished_rows(spark):
    def halve(df):
        return df.selectExpr("id", "value DIV 2 AS value", "passes + 1 AS passes")

    initial_df = spark.range(5).selectExpr("id", "id AS value", "0 AS passes")
    result = iterate_table(initial_df, halve, F.col("value") > 0)
    assert collect_sorted_rows(result, "id", "passes") == [
        (0, 1),
        (1, 1),
        (2, 2),
        (3, 2),
        (4, 3),
    ]


def test_large_range_is_fully_expanded_across_multiple_tasks(spark):
    max_int, length = 2**31 - 1, 5 * RANGE_BLOCK + 1
    ranges = spark.createDataFrame(
        [(max_int - length + 1, max_int), (1, 0), (None, 1)], "lo int, hi int"
    )
    numbers = expand_ranges(ranges, "lo", "hi", "n").withColumn(
        "task", F.spark_partition_id()
    )
    summary = numbers.selectExpr(
        "count(*)", "count(DISTINCT n)", "max(n)", "count(DISTINCT task)"
    )
    *stats, num_tasks = summary.first()
    assert stats == [length, length, max_int]
    assert num_tasks >= min(2, spark.sparkContext.defaultParallelism)


def test_split_by_treats_null_condition_as_false(spark):
    df = spark.createDataFrame([(1,), (-1,), (None,)], "value int")
    matched_df, unmatched_df = split_by(df, F.col("value") > 0)
    assert (collect_sorted_rows(matched_df), collect_sorted_rows(unmatched_df)) == (
        [(1,)],
        [(None,), (-1,)],
    )


@pytest.mark.parametrize("band_width", [0, 300, BAND_WIDTH])
def test_trim_outliers_matches_brute_force_for_any_band_width(spark, band_width):
    rng = Random(3)
    groups = [
        [7],
        [1, 1, 1, 1, 16],
        [1, 1, 1, 1, 17],
        [1] * 30 + [3**power for power in range(15)],
    ]
    groups += [[int(rng.paretovariate(0.8) * 10) for _ in range(150)] for _ in range(8)]

    expected = []
    for key, values in enumerate(groups):
        inliers, num_passes = values, 0
        while (
            trimmed := [
                value for value in inliers if value * len(inliers) <= 4 * sum(inliers)
            ]
        ) != inliers:
            inliers, num_passes = trimmed, num_passes + 1
        expected.append(
            (key, len(inliers), sum(inliers), len(values) - len(inliers), num_passes)
        )

    rows = [(key, value) for key, values in enumerate(groups) for value in values]
    amounts = spark.createDataFrame(rows, "key int, cents bigint")
    assert (
        collect_sorted_rows(trim_outliers(amounts, ["key"], "cents", 4, band_width))
        == expected
    )
