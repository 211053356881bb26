"""Helpers for applying user-defined functions (UDFs) to values, rows and entire windows."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.functions.integers import floor_to

OUTPUT_BATCH_ROWS = 10_000


def register_sql_function(
    spark: SparkSession, name: str, parameters: str, return_type: str, body: str
) -> None:
    """Register a temporary SQL UDF. Spark inlines its body, so there is no call overhead."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameters}) RETURNS {return_type} RETURN {body}"
    )


def register_function(
    spark: SparkSession, name: str, function: Callable[..., pa.Array], return_type: str
) -> None:
    """Register a Python UDF that maps Arrow arrays to an Arrow array, for use in any expression."""
    spark.udf.register(name, F.arrow_udf(function, return_type))


def map_tuples(
    df: DataFrame,
    function: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``function`` to each partition as an iterator of tuples, transferred in Arrow batches.

    Input and output are both streamed, so a partition is never fully loaded into memory.
    """
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    return df.mapInArrow(
        partial(_map_batches, function, to_arrow_schema(schema)), schema
    )


def flat_map(
    df: DataFrame,
    columns: Sequence[str],
    function: Callable[..., Iterable[tuple]],
    schema: StructType | str,
) -> DataFrame:
    """Replace each row with the tuples that ``function`` yields for its values in ``columns``."""

    def map_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for row in rows:
            yield from function(*row)

    return map_tuples(df.select(*columns), map_partition, schema)


def apply_to_windows(
    df: DataFrame,
    time_col: str,
    window_size: int,
    function: Callable[[int, int, Iterator[pa.RecordBatch]], Iterable[tuple]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Call ``function(start, end, batches)`` once per tumbling window of the integer ``time_col``.

    Each window's rows are streamed to the function as Arrow batches, sorted by ``order``. Spark's
    sort spills to disk, so a window may be of any size. The yielded tuples become the output rows.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def split_by_window(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            window_ids = batch[time_col].to_numpy().astype(np.int64) // window_size
            for window_id, offset, count in zip(
                *np.unique(window_ids, True, return_counts=True)
            ):
                yield int(window_id) * window_size, batch.slice(offset, count)

    def map_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for start, window in groupby(split_by_window(batches), itemgetter(0)):
            yield from function(start, start + window_size, map(itemgetter(1), window))

    start = floor_to(F.col(time_col), window_size)
    sorted_df = (
        df.where(F.isnotnull(time_col))
        .repartition(start)
        .sortWithinPartitions(start, *order)
    )
    return sorted_df.mapInArrow(
        lambda batches: _to_record_batches(map_windows(batches), arrow_schema), schema
    )


def _map_batches(
    function: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (
        row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))
    )
    return _to_record_batches(iter(function(rows)), schema)


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, OUTPUT_BATCH_ROWS)):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, pa.struct(schema)))
