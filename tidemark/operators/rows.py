"""Operators that split or explode rows, for both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import tokens
from tidemark.session import get_parallelism

RANGE_BLOCK = 65_536
# Range expansion greatly increases the row count, so it uses more tasks than the input stage.
TASKS_PER_INPUT_TASK = 8


def split_by(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows where ``condition`` is true and rows where it is false or null."""
    return df.filter(condition), df.filter(~F.coalesce(condition, F.lit(False)))


def tokenize(df: DataFrame, text_col: str = "line", separator: str = ",") -> DataFrame:
    """Replace ``text_col`` with one row per ``token``, numbered by a 1-based ``token_no``."""
    exploded = F.posexplode(tokens(F.col(text_col), separator)).alias(
        "token_no", "token"
    )
    return (
        df.select("*", exploded)
        .withColumn("token_no", F.expr("token_no + 1"))
        .drop(text_col)
    )


def expand_ranges(
    df: DataFrame, start_col: str, end_col: str, output_col: str
) -> DataFrame:
    """Explode each inclusive range into one row per integer, stored in ``output_col``.

    Reversed ranges and ranges with a null bound produce no rows. Ranges are first split into blocks
    and repartitioned, so a very large range does not end up in a single array or task.
    """
    start = F.col(start_col).cast("bigint")
    end = F.col(end_col).cast("bigint")
    block_starts = F.explode(F.sequence(start, end, F.lit(RANGE_BLOCK)))
    blocks_df = df.filter(start <= end).withColumn("_block", block_starts)
    input_partitions = 0 if df.isStreaming else df.rdd.getNumPartitions()
    num_partitions = max(
        get_parallelism(df.sparkSession), input_partitions * TASKS_PER_INPUT_TASK
    )
    block_start = F.col("_block")
    values = F.sequence(
        block_start, block_start + F.least(end - block_start, F.lit(RANGE_BLOCK - 1))
    )
    return (
        blocks_df.repartition(num_partitions)
        .withColumn(output_col, F.explode(values))
        .drop("_block")
    )
