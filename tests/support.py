"""Helpers shared by the tests."""

import os
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.plans.catalog import Query
from tidemark.sinks.folders import BatchFolderSink, Output
from tidemark.sources.tables import Table
from tidemark.streaming.runs import StreamRun

START = datetime(2024, 1, 1, tzinfo=UTC)
NAN = float("nan")
INFINITY = float("inf")


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def sort_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect sorted rows, nulls first, with timestamps in UTC regardless of the system time zone."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def write_table(path: Path, table: Table, rows: list[tuple]) -> str:
    schema = to_arrow_schema(StructType.fromDDL(table.schema))
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )
    return str(path)


def count_stored_rows(folder: Path | str) -> int:
    """Count the rows in all Parquet part files under a folder, including superseded rows."""
    return sum(
        pq.read_metadata(path).num_rows for path in Path(folder).rglob("part-*.parquet")
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats are compared with a tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    for name in expected.column_names:
        assert actual[name].type == expected[name].type, name
        if pa.types.is_floating(expected[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-12, 1e-9, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), name


def _normalize_table(table: pa.Table) -> pa.Table:
    normalized = pa.table(
        {
            name: (
                column.cast(pa.int64())
                if pa.types.is_timestamp(column.type)
                else column
            )
            for name, column in zip(table.column_names, table.columns)
        }
    )
    sort_fields = sorted(
        normalized.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return normalized.sort_by([(field.name, "ascending") for field in sort_fields])


class Dataset:
    """A folder of Parquet tables, queryable from DuckDB and a dedicated Spark session."""

    def __init__(
        self, spark: SparkSession, folder: Path, settings: dict[str, str] | None = None
    ):
        self.folder = str(folder)
        self._spark = spark.newSession()
        for name, value in (settings or {}).items():
            self._spark.conf.set(name, value)
        self._duckdb = duckdb.connect()
        self._duckdb.sql("SET TimeZone = 'UTC'")
        for path in folder.glob("*.parquet"):
            self._duckdb.read_parquet(str(path)).create_view(path.stem)

    def result_of(self, query: Query) -> pa.Table:
        return query(self._spark, self.folder).toArrow()

    def run(self, query: Query) -> pa.Table:
        """Run a query on Spark and register its output as the DuckDB view ``result``."""
        result = self.result_of(query)
        self._duckdb.register("result", result)
        return result

    def sql(self, statement: str) -> duckdb.DuckDBPyRelation:
        return self._duckdb.sql(statement)

    def rows(self, statement: str) -> list[tuple]:
        return sort_rows(self.sql(statement).fetchall())


class Feed:
    """A streaming test harness that writes input files one at a time and holds the job's paths."""

    def __init__(self, spark: SparkSession, folder: Path):
        self._spark = spark
        self._input = folder / "input"
        self._input.mkdir()
        self._landed = 0
        self.run = StreamRun(
            str(self._input), str(folder / "output"), str(folder / "restart")
        )
        self.last_run = replace(self.run, end_of_input=True)

    def land(self, table: Table, *rows: tuple) -> None:
        self._land(lambda path: write_table(path, table, list(rows)))

    def land_text(self, *lines: str) -> None:
        self._land(lambda path: path.write_text("".join(f"{line}\n" for line in lines)))

    def delivered(self, output: Output, *columns: str) -> list[tuple]:
        return collect_sorted_rows(output.read(self._spark, self.run.output), *columns)

    def carried(self, name: str, *columns: str) -> list[tuple]:
        """Return the state the job persisted under ``name`` after its last micro-batch."""
        folder = BatchFolderSink(self._spark, f"{self.run.restart}/carried/{name}")
        return collect_sorted_rows(
            self._spark.read.parquet(folder.batch_path(folder.batches()[-1])), *columns
        )

    def state_rows(self, **options: object) -> int:
        """Count the rows in Spark's state store after the last micro-batch."""
        reader = self._spark.read.format("statestore").options(**options)
        return reader.load(f"{self.run.restart}/progress").count()

    def await_batch(self, batch_id: int) -> None:
        wait_until(Path(self.run.restart, "progress", "commits", str(batch_id)).exists)

    def lose_last_commit(self) -> None:
        """Delete the latest commit to simulate a crash between writing and committing a micro-batch."""
        commits_dir = Path(self.run.restart, "progress", "commits")
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)

    @contextmanager
    def polled_by(
        self, job: Callable[[SparkSession, StreamRun], None]
    ) -> Iterator[None]:
        """Run ``job`` on this feed in a background thread until the context exits."""
        run = replace(self.run, poll_every=timedelta(milliseconds=200))
        with ThreadPoolExecutor(1) as pool:
            future = pool.submit(job, self._spark, run)
            wait_until(lambda: self._spark.streams.active or future.done())
            try:
                yield
            finally:
                for query in self._spark.streams.active:
                    query.stop()
            future.result()

    def _land(self, write: Callable[[Path], object]) -> None:
        temp_path = self._input / "_draft"
        write(temp_path)
        self._landed += 1
        os.utime(temp_path, (self._landed, self._landed))
        temp_path.rename(self._input / f"file-{self._landed}")


def wait_until(condition: Callable[[], object], timeout_seconds: float = 120) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline, "timed out"
        time.sleep(0.2)
