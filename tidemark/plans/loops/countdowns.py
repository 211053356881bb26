"""Iterative numeric jobs: countdowns to zero and loan amortization."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.integers import floor_div
from tidemark.operators.iteration import iterate, iterate_in_strides
from tidemark.operators.rows import expand_ranges
from tidemark.sinks.folders import Output
from tidemark.sources.feeds import read_feed
from tidemark.sources.tables import COUNTERS, NUMBER_RANGES, repartition_if_small
from tidemark.streaming.replay import replay_in_place
from tidemark.streaming.runs import StreamRun
from tidemark.streaming.steps import write_split_stream

FINISHED_OUTPUT = Output(
    "finished", "counter_id bigint, end_value bigint, step_count int, finished boolean"
)
UNFINISHED_OUTPUT = Output("unfinished", FINISHED_OUTPUT.schema)

STREAM_MAX_STEPS = 1_000
INSTALMENT = 20
MAX_INSTALMENTS = 120


def count_down(df: DataFrame, start: Column, max_steps: int | None = None) -> DataFrame:
    """Decrement each row's ``start`` value once, then repeat while the result is positive.

    Each iteration applies half of the remaining decrements, so even billions take about 30.
    """
    return iterate_in_strides(
        df, start, np.subtract, _halve_at_least_one, _is_positive, max_steps
    )


def count_down_ranges(ranges: DataFrame) -> DataFrame:
    """Count down every number from ``lo`` to ``hi`` in each range, with no step limit."""
    numbers = expand_ranges(ranges, "lo", "hi", "start_value").drop("lo", "hi")
    return count_down(numbers, F.col("start_value")).drop("finished")


def run_countdown(spark: SparkSession, ranges: str, output: str) -> None:
    """Count down the numbers in the stored ranges and write the results to a new directory."""
    count_down_ranges(NUMBER_RANGES.read(spark, ranges)).write.parquet(output)


def run_bounded_countdown(
    spark: SparkSession, run: StreamRun, max_steps: int = STREAM_MAX_STEPS
) -> None:
    """Count down a feed of counters, writing finished and unfinished rows to separate outputs."""
    results = count_down(
        read_feed(spark, COUNTERS, run), F.col("start_value"), max_steps
    )
    write_split_stream(
        results, F.col("finished"), FINISHED_OUTPUT, UNFINISHED_OUTPUT, run
    )


def countdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final countdown value and step count for every number in each range."""
    return count_down_ranges(NUMBER_RANGES.load(spark, data_dir))


def stream_bounded_countdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each counter's state after at most 1,000 decrements."""
    run = replay_in_place(spark, data_dir, COUNTERS, run_bounded_countdown)
    return FINISHED_OUTPUT.read(spark, run.output).unionByName(
        UNFINISHED_OUTPUT.read(spark, run.output)
    )


def iterate_user_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amortize each counter as a loan at 1% interest per step, in up to 120 instalments of 20."""

    def pay_instalment(balance: Column) -> Column:
        return balance + floor_div(balance, 100) - INSTALMENT

    counters = repartition_if_small(
        COUNTERS.load(spark, data_dir).filter("start_value IS NOT NULL")
    )
    principal = F.col("start_value").cast("bigint")
    results = iterate(
        counters,
        principal,
        pay_instalment,
        lambda balance: balance > 0,
        MAX_INSTALMENTS,
    )
    return results.drop("start_value")


def _halve_at_least_one(values: np.ndarray) -> np.ndarray:
    return np.maximum(values // 2, 1)


def _is_positive(values: np.ndarray) -> np.ndarray:
    return values > 0
