"""Streaming file sources (feeds) that read new files from landing directories."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tidemark.sources.tables import Table
from tidemark.storage import FileSystem
from tidemark.streaming.runs import StreamRun


def read_feed(
    spark: SparkSession, table: Table, run: StreamRun, folder: str = ""
) -> DataFrame:
    """Stream Parquet files with the schema of ``table`` from ``folder`` (default: ``run.input``)."""
    return (
        _build_stream_reader(spark, run)
        .schema(table.schema)
        .parquet(_resolve_stream_path(spark, folder or run.input))
    )


def read_lines(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Stream plain text files as one row per line, in a ``line`` column."""
    return (
        _build_stream_reader(spark, run)
        .text(_resolve_stream_path(spark, run.input))
        .withColumnRenamed("value", "line")
    )


def read_line_records(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Stream JSON Lines files as ``(arrival, line)`` rows.

    Each line is a record such as ``{"arrival_us":1704067200000000,"line":"a,b"}``, which allows
    null lines and embedded line breaks. A malformed record fails the job.
    """
    record = F.from_json("line", "arrival_us bigint, line string", {"mode": "FAILFAST"})
    records_df = read_lines(spark, run).select(F.inline(F.array(record)))
    return records_df.select(F.timestamp_micros("arrival_us").alias("arrival"), "line")


def line_record() -> Column:
    """Serialize ``arrival`` and ``line`` to the JSON format that ``read_line_records`` parses."""
    return F.to_json(F.struct(F.unix_micros("arrival").alias("arrival_us"), "line"))


def with_processing_time(
    stream: DataFrame, column_name: str = "processed_at"
) -> DataFrame:
    """Add the micro-batch's processing time as a column. The value is stable across replays."""
    return stream.withColumn(column_name, F.current_timestamp())


def _build_stream_reader(spark: SparkSession, run: StreamRun) -> DataStreamReader:
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    if run.max_bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", run.max_bytes_per_batch)
    if run.waves is not None:
        # Disable the listing cache: its leftover files could form an undersized micro-batch,
        # resulting in one more batch than planned.
        reader = reader.options(
            maxFilesPerTrigger=run.waves.files_each, maxCachedFiles=0
        )
    return reader


def _resolve_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single file's path to a glob, since file streams require a directory or glob."""
    return f"{path[:-1]}[{path[-1]}]" if FileSystem(spark, path).is_file(path) else path
