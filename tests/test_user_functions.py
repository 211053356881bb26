import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tests.support import collect_sorted_rows
from tidemark.operators.user_functions import (
    OUTPUT_BATCH_ROWS,
    apply_to_windows,
    flat_map,
    register_function,
    register_sql_function,
)
from tidemark.plans.readings.window_runs import describe_window

WINDOW_SCHEMA = "start bigint, end bigint, n bigint"


@pytest.fixture
def times(spark):
    return spark.createDataFrame(
        [(-1,), (0,), (3,), (3,), (4,), (None,)], "time bigint"
    )


@pytest.fixture
def count_rows():
    return lambda start, end, batches: [(start, end, sum(map(len, batches)))]


def test_registered_functions_are_callable_in_sql_expressions(spark):
    register_sql_function(spark, "doubled", "x bigint", "bigint", "2 * x")
    register_function(spark, "negated", lambda values: pc.negate(values), "bigint")
    assert collect_sorted_rows(
        spark.range(3, 4).selectExpr("doubled(id)", "negated(id)")
    ) == [(6, -3)]


def test_flat_map_expands_row_to_zero_rows_or_multiple_batches(spark):
    num_copies = 2 * OUTPUT_BATCH_ROWS + 1
    df = spark.createDataFrame(
        [(2**62 + 1, num_copies), (None, 1), (5, 0)], "id bigint, copies int"
    )
    expanded_df = flat_map(
        df.coalesce(1),
        ["id", "copies"],
        lambda row_id, count: [(row_id,)] * count,
        "id bigint",
    )
    assert collect_sorted_rows(expanded_df.groupBy("id").count()) == [
        (None, 1),
        (2**62 + 1, num_copies),
    ]


def test_window_function_receives_bounds_and_all_rows(times, count_rows):
    windows_df = apply_to_windows(times, "time", 4, count_rows, WINDOW_SCHEMA)
    assert collect_sorted_rows(windows_df) == [(-4, 0, 1), (0, 4, 3), (4, 8, 1)]


def test_window_function_handles_over_a_million_rows(spark, count_rows):
    times_df = spark.range(1_200_005).toDF("time")
    windows_df = apply_to_windows(
        times_df, "time", 1_200_000, count_rows, WINDOW_SCHEMA
    )
    assert collect_sorted_rows(windows_df) == [
        (0, 1_200_000, 1_200_000),
        (1_200_000, 2_400_000, 5),
    ]


def test_window_rows_are_sorted_and_can_be_partially_consumed(spark):
    def get_first_time(start, end, batches):
        yield start, end, next(batches)["time"][0].as_py()

    times_df = spark.range(50_000).selectExpr("id AS time", "-id AS age")
    first_times_df = apply_to_windows(
        times_df, "time", 25_000, get_first_time, WINDOW_SCHEMA, order=["age"]
    )
    assert collect_sorted_rows(first_times_df, "n") == [(24_999,), (49_999,)]


@pytest.mark.parametrize("batch_rows", [1, 2, 3, 8])
def test_increasing_run_spans_batch_boundaries(batch_rows):
    table = pa.table(
        {"num": pa.array([5, -(2**31), 1, 2, 2**31 - 1, 3, 3, 4], pa.int32())}
    )
    assert list(describe_window(0, 1, iter(table.to_batches(batch_rows)))) == [
        (0, 8, 3, 4)
    ]
