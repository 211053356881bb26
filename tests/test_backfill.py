"""Tests for backfilling tables with out-of-order rows and files."""

from itertools import accumulate
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import at, collect_sorted_rows, count_stored_rows
from tidemark.cli import LOCATION_HELP, main
from tidemark.plans.payments.routing import LANDED_PAYMENTS_OUTPUT, run_payment_backfill
from tidemark.plans.readings.sums import SOURCE_SUMS_OUTPUT, run_source_sums
from tidemark.plans.readings.windows import WINDOW_SUMS_OUTPUT, run_closed_windows
from tidemark.sinks.folders import BatchFolderSink
from tidemark.sources.tables import PAYMENTS, READINGS, TEXT_LINES, TIMED_READINGS
from tidemark.storage import FileSystem
from tidemark.streaming import backfill as backfills
from tidemark.streaming.backfill import BackfillSource, backfill


def land_out_of_order(feed, table=READINGS):
    for part in (2, 0, 1):
        feed.land(
            table,
            *((n, 1, at(n // 2), n, 100 * n) for n in reversed(range(part, 60, 3))),
        )


def run_with_injected_failure(monkeypatch, run_backfill):
    original_publish = BatchFolderSink.publish

    def fail_in_second_batch(sink, batch_id, *args):
        assert batch_id != 1
        original_publish(sink, batch_id, *args)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchFolderSink, "publish", fail_in_second_batch)
        run_backfill()


@pytest.mark.parametrize("caller", ["python", "command line"])
def test_backfill_resumes_after_failure_and_is_idempotent(
    spark, feed, monkeypatch, caller
):
    def run_backfill():
        if caller == "python":
            return backfill(spark, run_source_sums, feed.run, BackfillSource(READINGS))
        location_args = [
            f"--{name}={getattr(feed.run, name)}" for name in LOCATION_HELP
        ]
        job = "tidemark.plans.readings.sums:run_source_sums"
        main(["backfill", job, "--order=arrival,reading_id", *location_args])

    land_out_of_order(feed)
    expected = list(enumerate(accumulate(range(60))))
    run_with_injected_failure(monkeypatch, run_backfill)
    assert feed.delivered(SOURCE_SUMS_OUTPUT, "reading_id", "total") == expected[:30]
    committed_files = set(Path(feed.run.output).rglob("*.parquet"))
    run_backfill()
    run_backfill()
    assert feed.delivered(SOURCE_SUMS_OUTPUT, "reading_id", "total") == expected
    assert committed_files < set(Path(feed.run.output).rglob("*.parquet"))


def test_end_of_input_is_processed_last_after_resume(spark, feed, monkeypatch):
    def run_backfill():
        backfill(
            spark, run_closed_windows, feed.last_run, BackfillSource(TIMED_READINGS)
        )

    land_out_of_order(feed, TIMED_READINGS)
    run_with_injected_failure(monkeypatch, run_backfill)
    run_backfill()
    assert feed.delivered(WINDOW_SUMS_OUTPUT, "window_start_ms", "n") == [
        (0, 40),
        (4000, 20),
    ]
    feed.land(TIMED_READINGS, (99, 1, at(99), 1, 9900))
    with pytest.raises(ValueError, match="after the end of input"):
        run_backfill()


def test_accepts_new_files_only_if_ordered_after_processed_rows(spark, feed):
    land_out_of_order(feed)
    backfill(spark, run_source_sums, feed.run, BackfillSource(READINGS))
    feed.land(READINGS, (60, 1, at(29), 1))
    backfill(spark, run_source_sums, feed.run, BackfillSource(READINGS))
    feed.land(READINGS, (61, 1, at(99), 1), (62, 1, at(28), 1))
    with pytest.raises(ValueError, match="belong before"):
        backfill(spark, run_source_sums, feed.run, BackfillSource(READINGS))
    assert feed.delivered(SOURCE_SUMS_OUTPUT, "reading_id", "total")[-1] == (
        60,
        sum(range(60)) + 1,
    )


def test_large_table_uses_more_batches_and_staged_data_is_removed(
    spark, feed, monkeypatch
):
    for part in range(3):
        feed.land(
            PAYMENTS, *((n, 1, None, at(-(n // 100)), 1.0) for n in range(part, 300, 3))
        )
    input_bytes = FileSystem(spark, feed.run.input).size(feed.run.input)
    monkeypatch.setattr(
        backfills,
        "TASK_BYTES",
        input_bytes // (3 * backfills.get_parallelism(spark)) - 1,
    )

    backfill(spark, run_payment_backfill, feed.run, BackfillSource(PAYMENTS))
    output_rows = collect_sorted_rows(
        LANDED_PAYMENTS_OUTPUT.read(spark, feed.run.output),
        "arrival",
        "record_id",
        "processed_at",
    )
    timestamps = [processed_at for _, _, processed_at in output_rows]
    assert (
        len(timestamps) == 300
        and len(set(timestamps)) == 4
        and timestamps == sorted(timestamps)
    )
    assert count_stored_rows(feed.run.restart) == 0


def test_staging_prunes_input_and_spreads_duplicates_across_files(spark, feed):
    feed.land(TEXT_LINES, *[(1, at(0), "a")] * 100, (2, at(0), None))
    captured = []

    def capture_staged_input(session, run):
        staged_df = session.read.parquet(run.input, recursiveFileLookup=True)
        captured.extend(
            [
                staged_df.columns,
                collect_sorted_rows(
                    staged_df.groupBy("_metadata.file_name").count(), "count"
                ),
            ]
        )

    source = BackfillSource(TEXT_LINES, prune=lambda df: df.dropna().drop("line"))
    backfill(spark, capture_staged_input, feed.run, source)
    assert captured == [["line_id", "arrival"], [(50,), (50,)]]
