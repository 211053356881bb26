from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import sort_rows, collect_sorted_rows
from tidemark.operators import ordering
from tidemark.operators.ordering import MAX_SLICE_ROWS_SETTING, Ordering, scan
from tidemark.operators.scans import Following, Preceding, RunningMax, RunningSum
from tidemark.session import temporary_settings

SCHEMA = "key string, step int, id bigint, value bigint"


def random_rows(num_rows):
    rng = Random(num_rows)
    return [
        (
            rng.choice(["hot", "hot", "hot", "cold", None]),
            rng.choice([None, 1, 1, 1, 2, 3]),
            row_id,
            rng.choice([None] * 8 + [rng.randrange(-9, 9)] * 3),
        )
        for row_id in range(num_rows)
    ]


def build_all_scans():
    value = F.col("value")
    return {
        "total": RunningSum(value),
        "greatest_before": RunningMax(value, inclusive=False),
        "previous": Preceding(value),
        "this_or_next": Following(value, inclusive=True),
    }


def brute_force_scans(rows, keyed):
    def sort_key(row):
        return (row[1] or 0, row[2])

    results = []
    for row in rows:
        group = sorted(
            (other for other in rows if not keyed or other[0] == row[0]), key=sort_key
        )
        values = [other[3] for other in group]
        index = group.index(row)
        preceding, through_current, from_current = (
            [value for value in frame if value is not None]
            for frame in (values[:index], values[: index + 1], values[index:])
        )
        results.append(
            (
                *row,
                sum(through_current) if through_current else None,
                max(preceding, default=None),
                preceding[-1] if preceding else None,
                from_current[0] if from_current else None,
            )
        )
    return sort_rows(results)


@pytest.mark.parametrize("keys", [["key"], []])
def test_scans_match_brute_force(spark, slicing, keys):
    rows = random_rows(200)
    result_df = scan(
        spark.createDataFrame(rows, SCHEMA), keys, ["step", "id"], **build_all_scans()
    )
    assert collect_sorted_rows(result_df) == brute_force_scans(rows, keyed=bool(keys))


@pytest.mark.parametrize(
    "position",
    [
        "concat(chr(id % 200), '\"')",
        "unhex(hex(id * 37 % 256))",
        "element_at(array(double('NaN'), double('-inf'), -0D, 0.1D, NULL), int(id % 5) + 1)",
        "CAST(id % 7 / 3 AS decimal(20, 10))",
        "timestamp_micros((id % 9 - 4) * 90000000000000000L + id % 2)",
    ],
    ids=["text", "bytes", "doubles", "decimals", "distant times"],
)
def test_slicing_supports_sort_columns_of_any_type(spark, position):
    df = spark.range(120).withColumn("position", F.expr(position))
    expected = F.row_number().over(Window.orderBy("position", "id"))
    with temporary_settings(spark, {MAX_SLICE_ROWS_SETTING: "5"}):
        numbered_df = scan(df, [], ["position", "id"], n=RunningSum(F.lit(1)))
    assert collect_sorted_rows(numbered_df, "id", "n") == collect_sorted_rows(
        df.select("id", expected)
    )


def test_slice_boundaries_from_another_dataframe_give_same_result(spark):
    with temporary_settings(spark, {MAX_SLICE_ROWS_SETTING: "2"}):
        row_ordering = Ordering.of(
            spark.createDataFrame(random_rows(300), SCHEMA), ["key"], ["step", "id"]
        )
    rows = random_rows(40)
    result_df = row_ordering.scan(
        spark.createDataFrame(rows, SCHEMA), **build_all_scans()
    )
    assert len(row_ordering.cuts) > len(rows)
    assert collect_sorted_rows(result_df) == brute_force_scans(rows, keyed=True)


def test_skewed_key_with_identical_timestamps_is_split_across_slices(spark):
    df = spark.range(900_000).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key", "if(id % 3 = 0, 0, id) AS time", "id"
    )
    row_ordering = Ordering.of(df, ["key"], ["time", "id"])
    max_slice_rows = (
        row_ordering.with_slice(df)
        .groupBy("key", "_slice")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert len(row_ordering.cut_keys) == 1
    assert max_slice_rows < 900_000 / spark.sparkContext.defaultParallelism / 2


def test_small_key_groups_are_not_split(spark):
    df = spark.range(400_000).selectExpr("id % 10 AS key", "id")
    assert Ordering.of(df, ["key"], ["id"]).cuts == ()


def test_slices_grow_when_boundary_count_reaches_limit(spark, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_CUTS", 20)
    df = spark.range(5_000)
    with temporary_settings(spark, {MAX_SLICE_ROWS_SETTING: "2"}):
        row_ordering = Ordering.of(df, [], ["id"])
    assert 5 <= len(row_ordering.cuts) <= 20
    assert row_ordering.scan(df, n=RunningSum(F.lit(1))).filter("n != id + 1").isEmpty()
