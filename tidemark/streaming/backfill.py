"""Backfills: run an order-dependent streaming job over an unsorted table.

The table is range-partitioned once into ordered staging files under the job's restart location.
A single stream then reads those files, one wave of tasks per micro-batch. Staged files and
progress both persist across runs, so repeating a call resumes an interrupted backfill and adds
nothing to a completed one.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from math import ceil
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.ordering import Position
from tidemark.session import get_int_conf, get_parallelism
from tidemark.sources.tables import Table
from tidemark.storage import TEMP_WRITE_OPTIONS, FileSystem
from tidemark.streaming.runs import StreamRun, MicroBatchPlan, has_end_signal

MIN_BATCHES = 2
MIN_BATCHES_SETTING = "spark.tidemark.backfill.minBatches"
MIN_FILE_BYTES = 128 << 10
TASK_BYTES = 128 << 20

# Caps the shuffle partitions used to stage a table. Beyond this, files grow and are split on read.
MAX_FILES = 32_768


@dataclass(frozen=True, eq=False)
class BackfillSource:
    """Defines which data a job reads from a stored table, and in which order.

    Attributes:
        order: The columns to sort by. Defaults to the table's arrival order.
        prune: Drops the rows and columns that the job does not need, before staging.
        as_text: If set, stage text files, using the returned expression to format each row.
    """

    table: Table
    order: Sequence[str] = ()
    prune: Callable[[DataFrame], DataFrame] | None = None
    as_text: Callable[[], Column] | None = None

    def pruned(self, rows: DataFrame) -> DataFrame:
        return self.prune(rows) if self.prune else rows

    def position(self, rows: DataFrame) -> Position:
        return Position(rows, self.order or self.table.arrival_order)

    def write_sorted(self, rows: DataFrame, files: int, target: str) -> str | None:
        """Write up to ``files`` range partitions, named in order, and return the last position."""
        position = self.position(rows)
        observation = Observation()
        # Break ties by row index within the file, so duplicate rows do not all go to one task.
        partitioned_df = (
            rows.withColumn("_place", F.col("_metadata.row_index"))
            .repartitionByRange(files, *position.order, "_place")
            .drop("_place")
            .observe(
                observation, position.to_text(F.max(position.column)).alias("last")
            )
        )
        if self.as_text is None:
            partitioned_df.write.options(**TEMP_WRITE_OPTIONS).parquet(target)
        else:
            partitioned_df.select(self.as_text()).write.text(target)
        return observation.get["last"]


def backfill(
    spark: SparkSession,
    job: Callable[..., None],
    run: StreamRun,
    source: BackfillSource,
    **more_inputs: tuple[BackfillSource, str],
) -> None:
    """Stream the table at ``run.input`` through ``job(spark, run)`` in order, then stop.

    Files added since an earlier call are detected by name and processed too. If any of their rows
    sorts before a row that was already ingested, the call fails before anything is written. For
    jobs with multiple inputs, ``more_inputs`` maps each extra parameter to a source and its path.
    """
    inputs = {"input": (source, run.input), **more_inputs}
    paths = [path for _, path in inputs.values()]
    num_batches, files_per_batch = plan_batches(
        spark, paths, batch_bytes=run.max_bytes_per_batch
    )
    staged_inputs = {name: _StagedInput(spark, run, name) for name in inputs}
    for name, staged_input in staged_inputs.items():
        staged_input.take_new_files(*inputs[name], num_batches * files_per_batch)

    num_pending_files = max(
        staged_input.waiting_files() for staged_input in staged_inputs.values()
    )
    staged_paths = {
        name: staged_input.folder for name, staged_input in staged_inputs.items()
    }
    batch_plan = MicroBatchPlan(
        files_per_batch, ceil(num_pending_files / files_per_batch)
    )
    backfill_run = replace(
        run, input=staged_paths.pop("input"), waves=batch_plan, max_bytes_per_batch=None
    )
    job(spark, backfill_run, **staged_paths)
    for staged_input in staged_inputs.values():
        staged_input.discard_copy()


def plan_batches(
    spark: SparkSession,
    paths: Sequence[str],
    fewest: int | None = None,
    batch_bytes: int | None = None,
) -> tuple[int, int]:
    """Return the number of micro-batches and of files per batch, sized for the largest table."""
    max_table_bytes = max(FileSystem(spark, path).size(path) for path in paths)
    parallelism = get_parallelism(spark)
    fewest = fewest or get_int_conf(spark, MIN_BATCHES_SETTING, MIN_BATCHES)
    num_batches = min(
        max(fewest, ceil(max_table_bytes / (batch_bytes or parallelism * TASK_BYTES))),
        MAX_FILES,
    )
    num_files = min(
        num_batches * parallelism, max_table_bytes // MIN_FILE_BYTES + 1, MAX_FILES
    )
    return num_batches, ceil(num_files / num_batches)


class _StagedInput:
    """The sorted staging copy of one input, with a ``load-N`` directory per incremental load.

    Each load is committed atomically. Its manifest records the source files ingested so far and
    their last position, and is retained after the staged rows are deleted.
    """

    def __init__(self, spark: SparkSession, run: StreamRun, name: str):
        self.folder = f"{run.restart}/backlog/{name}"
        self._spark, self._run = spark, run
        self._files = FileSystem(spark, self.folder)
        self._loads = len(self._files.glob(f"{self.folder}/load-*"))

    def take_new_files(self, source: BackfillSource, path: str, files: int) -> None:
        manifest = {"files": [], "last": None}
        if self._loads:
            manifest_path = f"{self.folder}/load-{self._loads - 1}/_manifest"
            manifest = json.loads(self._files.read_text(manifest_path))
        rows = source.table.read(self._spark, path)
        new_files = sorted(set(rows.inputFiles()) - set(manifest["files"]))
        if self._loads:
            if not new_files:
                return
            rows = source.table.read(self._spark, *map(unquote, new_files))
            self._check_follows(source, source.pruned(rows), manifest["last"], path)

        def write_load(staging_path: str) -> None:
            last = source.write_sorted(
                source.pruned(rows), files, f"{staging_path}/rows"
            )
            # File streams read in modification time order, so set the times to match the sort order.
            for rank, file in enumerate(
                sorted(self._files.glob(f"{staging_path}/rows/part-*")), 1
            ):
                self._files.set_time(file, seconds=self._loads * 2 * MAX_FILES + rank)
            new_manifest = {
                "files": manifest["files"] + new_files,
                "last": last or manifest["last"],
            }
            self._files.create_text(
                f"{staging_path}/_manifest", json.dumps(new_manifest)
            )

        self._files.create(f"{self.folder}/load-{self._loads}", write_load)

    def waiting_files(self) -> int:
        """Return an upper bound on the number of unprocessed files."""
        return len(self._files.glob(f"{self.folder}/load-*/rows/part-*"))

    def discard_copy(self) -> None:
        self._files.discard(f"{self.folder}/load-{self._loads}", part="rows")

    def _check_follows(
        self, source: BackfillSource, rows: DataFrame, last: str | None, path: str
    ) -> None:
        if has_end_signal(self._spark, self._run):
            raise ValueError(f"{path} got new files after the end of input")
        position = source.position(rows)
        if not rows.filter(position.column < position.from_text(last)).isEmpty():
            raise ValueError(
                f"{path} got new rows that belong before {last}, which was taken"
            )
