"""Helpers for applying vectorized functions to a text column in batches of bounded byte size."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tidemark.llm.arrays import chunk_by_weight

# Intermediate arrays use roughly 30 times as much memory as the input text.
SLICE_BYTES = 1 << 20
# Each Arrow batch has several off-heap copies, across the JVM and the Python worker.
BATCH_BYTES = 4 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, np.ndarray | pa.Array | list]


def as_text(column: str) -> Column:
    """Cast the column to string, replacing invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.col(column).cast("string"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes, unless the session already configures a limit.

    DataFrames are evaluated lazily, so the setting must remain on the session.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def map_text_columns(
    df: DataFrame,
    text_col: str,
    schema: str,
    compute_columns: Callable[[pa.Array], Columns],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute_columns`` to slices of ``text_col``.

    Only the text column is sent to the Python worker, and no shuffle is needed.
    """
    limit_arrow_batches(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    @F.arrow_udf(output_schema)
    def compute_columns_udf(texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.struct(fields))]
        for row_slice in _slice_by_bytes(texts, slice_bytes):
            columns = compute_columns(texts[row_slice])
            arrays = [pa.array(columns[field.name], field.type) for field in fields]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(chunks)

    # Mark the UDF as nondeterministic so a filter on its output does not evaluate it again.
    nondeterministic_udf = compute_columns_udf.asNondeterministic()
    struct_col = unique_column_name(df, "described")
    new_columns = {field: F.col(struct_col)[field] for field in output_schema.names}
    return (
        df.withColumn(struct_col, nondeterministic_udf(as_text(text_col)))
        .withColumns(new_columns)
        .drop(struct_col)
    )


def flat_map_text_batches(
    df: DataFrame, schema: str, extract: Callable[[pa.RecordBatch], Columns]
) -> DataFrame:
    """Map each slice of ``df`` to zero or more rows with ``extract``. Requires a ``text`` column."""
    limit_arrow_batches(df.sparkSession)
    arrow_schema = pa.schema(to_arrow_type(StructType.fromDDL(schema)))

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            yield pa.RecordBatch.from_pydict(dict(extract(batch)), arrow_schema)

    return df.mapInArrow(map_batches, schema)


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices with about ``SLICE_BYTES`` in their ``text`` column."""
    for batch in batches:
        for row_slice in _slice_by_bytes(batch["text"], SLICE_BYTES):
            yield batch[row_slice]


def _slice_by_bytes(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    return chunk_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), slice_bytes)
