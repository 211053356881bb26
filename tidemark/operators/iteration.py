"""Do-while operators that apply a step to rows repeatedly while a condition holds.

Every variant checks the condition after the step, so the step runs at least once.
"""

from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.rows import split_by
from tidemark.storage import materialize

ArrayFunction = Callable[[np.ndarray], np.ndarray]


def iterate(
    rows: DataFrame,
    start: Column,
    step: Callable[[Column], Column],
    condition: Callable[[Column], Column],
    max_steps: int,
) -> DataFrame:
    """Iterate on each row in the JVM, adding ``end_value``, ``step_count`` and ``finished``.

    The value may have any type that ``step`` preserves. A row is finished if the condition no
    longer holds for its final value. Steps run in blocks that double in size, and finished rows
    skip the remaining blocks, so a row's cost scales with its step count rather than ``max_steps``.
    """
    _validate_max_steps(max_steps)

    def apply_step(value: Column, step_count: Column) -> Column:
        return F.struct(step(value).alias("value"), (step_count + 1).alias("steps"))

    def step_if_active(state: Column, _: Column) -> Column:
        next_state = apply_step(state["value"], state["steps"])
        return F.when(condition(state["value"]), next_state).otherwise(state)

    def run_block(state: Column, block_size: Column) -> Column:
        next_state = F.aggregate(
            F.array_repeat(F.lit(True), block_size), state, step_if_active
        )
        return F.when(condition(state["value"]), next_state).otherwise(state)

    block_sizes = [min(2**n, max_steps - 2**n) for n in range(max_steps.bit_length())]
    final_state = F.aggregate(
        F.lit(block_sizes), apply_step(start, F.lit(0)), run_block
    )
    value = F.col("_last.value")
    result_columns = {
        "end_value": value,
        "step_count": F.col("_last.steps"),
        "finished": ~F.coalesce(condition(value), F.lit(False)),
    }
    return (
        rows.withColumn("_last", final_state).withColumns(result_columns).drop("_last")
    )


def iterate_arrays(
    rows: DataFrame,
    start: Column,
    step: ArrayFunction,
    condition: ArrayFunction,
    max_steps: int | None = None,
) -> DataFrame:
    """Like ``iterate``, but vectorized with NumPy for 64-bit integers. ``max_steps`` is optional.

    Finished values are removed from the active set after each step and incur no further cost.
    Start values are deduplicated within a batch, so both functions must operate element-wise.
    Rows with a null start value are dropped.
    """
    return iterate_in_strides(
        rows, start, lambda v, _: step(v), np.ones_like, condition, max_steps
    )


def iterate_in_strides(
    rows: DataFrame,
    start: Column,
    apply_steps: Callable[[np.ndarray, np.ndarray], np.ndarray],
    stride: ArrayFunction,
    condition: ArrayFunction,
    max_steps: int | None = None,
) -> DataFrame:
    """Like ``iterate_arrays``, but apply several steps per iteration.

    ``stride`` returns a step count of at least one for each value, such that the condition cannot
    fail before the last of those steps. ``apply_steps(values, counts)`` applies that many steps.
    """
    _validate_max_steps(max_steps)
    limit = max_steps or np.iinfo(np.int64).max

    def run_loop(values: np.ndarray) -> pd.DataFrame:
        end_value = np.empty_like(values)
        step_count = np.empty_like(values)
        idx = np.arange(len(values))
        steps = np.zeros_like(values)
        while len(idx):
            counts = np.minimum(stride(values), limit - steps)
            values = apply_steps(values, counts)
            steps = steps + counts
            active = condition(values) & (steps < limit)
            end_value[idx[~active]], step_count[idx[~active]] = (
                values[~active],
                steps[~active],
            )
            idx = idx[active]
            values = values[active]
            steps = steps[active]
        data = {
            "end_value": end_value,
            "step_count": step_count,
            "finished": ~condition(end_value),
        }
        return pd.DataFrame(data)

    @F.pandas_udf("end_value bigint, step_count bigint, finished boolean")
    def iterate_udf(start_values: pd.Series) -> pd.DataFrame:
        unique_values, inverse = np.unique(
            start_values.to_numpy(np.int64), return_inverse=True
        )
        return run_loop(unique_values).iloc[inverse]

    result_df = rows.where(start.isNotNull()).withColumn(
        "_last", iterate_udf(start.cast("bigint"))
    )
    return result_df.select(*rows.columns, "_last.*")


def iterate_table(
    rows: DataFrame, step: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Iterate with a step that may join and aggregate, and return each row's final state.

    Each iteration is materialized to shared scratch storage, which truncates lineage and limits
    recomputation after an executor failure to the current iteration. Only rows that satisfy
    ``condition`` enter the next iteration.
    """
    finished_dfs = []
    while not finished_dfs or not rows.isEmpty():
        rows, finished_df = split_by(materialize(step(rows)), condition)
        finished_dfs.append(finished_df)
    return reduce(DataFrame.unionByName, finished_dfs)


def _validate_max_steps(max_steps: int | None) -> None:
    if max_steps is not None and max_steps < 1:
        raise ValueError("the step always runs once, so max_steps must be at least 1")
