"""Helpers for joining results computed on narrow tables back to the full documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import unique_column_name
from tidemark.session import get_int_conf
from tidemark.storage import materialize

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_ROWS_SETTING = "spark.tidemark.llm.maxBroadcastRows"


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow, materialized table and add a broadcast hint if it is within the row limit.

    Larger tables fall back to a shuffle join, where Spark splits skewed partitions.
    """
    max_rows = get_int_conf(
        df.sparkSession, MAX_BROADCAST_ROWS_SETTING, MAX_BROADCAST_ROWS
    )
    return F.broadcast(df) if df.count() <= max_rows else df


def row_key(id_column: str, *content_columns: str) -> Column:
    """Build a 128-bit surrogate key that identifies a row even if its id is null or not unique."""
    return F.struct(
        F.xxhash64(id_column).alias("id"), F.xxhash64(*content_columns).alias("content")
    )


def replicate_rows(
    docs: DataFrame, key: Column, copy_counts: DataFrame, number: str | None = None
) -> DataFrame:
    """Replicate rows of ``docs``, optionally adding a zero-based copy index as column ``number``.

    ``copy_counts`` has columns ``key``, ``rows`` (the number of input rows with that key) and
    ``copies`` (the total number to output). Rows that share a key are interchangeable, so they
    are deduplicated before being replicated.
    """
    selected = materialize(copy_counts.filter("copies > 0"))
    key_col = unique_column_name(docs, "key")
    copies_col = unique_column_name(docs, "copies")
    copies_by_key = selected.select(
        F.col("key").alias(key_col), F.col("copies").alias(copies_col)
    )
    keyed = docs.withColumn(key_col, key)
    if not selected.filter("rows > 1").isEmpty():
        keyed = keyed.dropDuplicates([key_col])
    joined = keyed.join(broadcast_if_small(copies_by_key), key_col)
    replicated = joined.withColumn(
        copies_col, F.explode(F.sequence(F.lit(0), F.col(copies_col) - 1))
    )
    numbered = (
        replicated.withColumn(number, F.col(copies_col)) if number else replicated
    )
    return numbered.drop(key_col, copies_col)
