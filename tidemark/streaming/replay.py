"""Replay a folder of tables through a streaming job, writing the results to scratch storage."""

import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import SparkSession

from tidemark.session import get_parallelism
from tidemark.sources.tables import Table
from tidemark.storage import FileSystem, create_scratch_folder, temporary_folder
from tidemark.streaming.backfill import (
    TASK_BYTES,
    BackfillSource,
    backfill,
    plan_batches,
)
from tidemark.streaming.runs import StreamRun

StreamJob = Callable[..., None]


@dataclass(frozen=True)
class ReplaySchedule:
    """Minimum number of input batches in a live replay, and the interval between them."""

    deliveries: int = 25
    every: timedelta = timedelta(milliseconds=400)


def replay_in_order(
    spark: SparkSession,
    data_dir: str,
    source: BackfillSource | Table,
    job: StreamJob,
    **extra_sources: BackfillSource,
) -> StreamRun:
    """Backfill ``job`` over its entire input, and return the run with the paths it used."""
    source = BackfillSource(source) if isinstance(source, Table) else source
    run = _create_scratch_run(spark, source.table.path(data_dir))
    extra_inputs = {
        name: (src, src.table.path(data_dir)) for name, src in extra_sources.items()
    }
    backfill(spark, job, run, source, **extra_inputs)
    return run


def replay_in_place(
    spark: SparkSession, data_dir: str, table: Table, job: StreamJob
) -> StreamRun:
    """Stream the table's existing files to an order-independent job, one task wave per batch."""
    batch_bytes = get_parallelism(spark) * TASK_BYTES
    run = _create_scratch_run(
        spark, table.path(data_dir), max_bytes_per_batch=batch_bytes
    )
    job(spark, run)
    return run


def replay_live(
    spark: SparkSession,
    data_dir: str,
    source: BackfillSource,
    job: StreamJob,
    pace: ReplaySchedule,
) -> StreamRun:
    """Start ``job`` on an empty folder, and publish the whole table there in batches as it polls.

    Once the job has started and processed the first batch, the remaining batches arrive on
    schedule whether or not it keeps up, simulating a real feed.
    """
    path = source.table.path(data_dir)
    num_batches, files_per_batch = plan_batches(spark, [path], pace.deliveries)
    with temporary_folder(spark, "inbox") as input_dir:
        fs = FileSystem(spark, input_dir)
        source_df = source.pruned(source.table.read(spark, path))
        source.write_sorted(
            source_df, num_batches * files_per_batch, f"{input_dir}/_sorted"
        )
        staged_files = sorted(fs.glob(f"{input_dir}/_sorted/part-*"))

        def publish_batches(wait_until_processed: Callable[[], None]) -> None:
            for offset in range(0, len(staged_files), files_per_batch):
                fs.make_folder(f"{input_dir}/_next")
                for index, file in enumerate(
                    staged_files[offset : offset + files_per_batch]
                ):
                    fs.rename(file, f"{input_dir}/_next/{index}")
                fs.rename(f"{input_dir}/_next", f"{input_dir}/{offset}")
                if offset == 0:
                    wait_until_processed()
                time.sleep(pace.every.total_seconds())

        run = _create_scratch_run(
            spark, input_dir, poll_every=pace.every / 4, feeder=publish_batches
        )
        job(spark, run)
    return run


def _create_scratch_run(spark: SparkSession, source_path: str, **pace) -> StreamRun:
    root = create_scratch_folder(spark, "replay")
    return StreamRun(
        source_path, f"{root}/output", f"{root}/restart", end_of_input=True, **pace
    )
