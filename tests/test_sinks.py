from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import at, collect_sorted_rows, count_stored_rows, write_table
from tidemark.plans.payments.ingest import (
    LOADED_PAYMENTS_OUTPUT,
    QUARANTINE_OUTPUT,
    run_line_ingest,
)
from tidemark.plans.spend.report import run_spend_report
from tidemark.plans.spend.upserts import (
    CHANGE_LOG_OUTPUT,
    read_daily_report,
    run_daily_merge,
)
from tidemark.sinks.folders import BatchFolderSink, Output
from tidemark.sinks.merged_table import (
    MAX_UNCOMPACTED_LAYERS,
    MergedTable,
    make_key_aggregator,
)
from tidemark.sources.tables import PAYMENT_LINES, PAYMENTS

SECONDS_PER_DAY = 86_400


@pytest.fixture
def payments(spark, tmp_path):
    rows = [
        (1, 1, at(0), at(1), 10.25),
        (2, 1, at(3599.999), at(SECONDS_PER_DAY), 4.75),
        (3, 1, at(3600), at(SECONDS_PER_DAY - 0.000001), 7.0),
        (4, 2, at(1800), at(2 * SECONDS_PER_DAY), -1.0),
    ]
    return write_table(tmp_path / "payments", PAYMENTS, rows)


def create_totals_table(spark, path):
    sum_by_key = make_key_aggregator(["key"], F.sum("total").alias("total"))
    return MergedTable(spark, str(path), "key bigint, total bigint", sum_by_key)


def create_unit_totals(spark, num_keys):
    return spark.range(num_keys, numPartitions=1).selectExpr("id AS key", "1L AS total")


def test_batch_publish_is_atomic_and_idempotent(spark, tmp_path):
    output = Output("numbers", "id bigint")
    sink = BatchFolderSink(spark, output.path(tmp_path))
    with pytest.raises(PySparkException):
        sink.publish(0, spark.range(100).filter("assert_true(id < 99) IS NULL"))
    assert collect_sorted_rows(output.read(spark, tmp_path)) == []
    sink.publish(0, spark.range(2))
    sink.publish(0, spark.range(5))
    assert collect_sorted_rows(output.read(spark, tmp_path)) == [(0,), (1,)]


def test_batches_from_another_run_are_never_removed(spark, tmp_path):
    BatchFolderSink(spark, str(tmp_path)).publish(0, spark.range(1))
    sink = BatchFolderSink(spark, str(tmp_path))
    for batch_id in (0, 1):
        sink.publish(batch_id, spark.range(1))
        sink.retire(batch_id)
    assert sink.batches() == [0]


def test_merge_writes_only_changed_keys_and_is_idempotent(spark, tmp_path):
    table = create_totals_table(spark, tmp_path)
    for batch_id, keys in [
        (0, [1, 2, 2]),
        (1, [2]),
        (1, [2]),
        (2, []),
        (9, [4]),
        (10, [2]),
    ]:
        changes_df = spark.createDataFrame(
            [(key, 1) for key in keys], "key bigint, total bigint"
        )
        table.merge(batch_id, changes_df)
    assert collect_sorted_rows(create_totals_table(spark, tmp_path).read()) == [
        (1, 1),
        (2, 4),
        (4, 1),
    ]
    assert collect_sorted_rows(table.read(up_to=9)) == [(1, 1), (2, 3), (4, 1)]
    assert count_stored_rows(tmp_path) == 5


def test_small_merges_across_runs_do_not_rewrite_large_table(spark, tmp_path):
    for batch_id in range(11):
        create_totals_table(spark, tmp_path).merge(
            batch_id, create_unit_totals(spark, 20 if batch_id else 100_000)
        )
    assert count_stored_rows(tmp_path) == 100_000 + 10 * 20
    counts_df = create_totals_table(spark, tmp_path).read().groupBy("total").count()
    assert collect_sorted_rows(counts_df) == [(1, 99_980), (11, 20)]


def test_long_run_compacts_layers_and_deletes_obsolete_ones(spark, tmp_path):
    table = create_totals_table(spark, tmp_path)
    for batch_id in range(20):
        table.merge(batch_id, create_unit_totals(spark, 2))
        assert len(table.batches()) <= MAX_UNCOMPACTED_LAYERS + 1
    assert collect_sorted_rows(table.read()) == [(0, 20), (1, 20)]
    assert collect_sorted_rows(table.read(up_to=18)) == [(0, 19), (1, 19)]


def test_daily_merge_upserts_past_hours_and_is_idempotent(spark, payments, tmp_path):
    output_dir = str(tmp_path / "report")
    for day in (1, 1, 2, 1, 2):
        run_daily_merge(spark, payments, output_dir, date(2024, 1, day))
    assert collect_sorted_rows(CHANGE_LOG_OUTPUT.read(spark, output_dir)) == [
        (date(2024, 1, 1), 1, at(0), "insert", 10.25, 10.25),
        (date(2024, 1, 1), 1, at(3600), "insert", 7.0, 7.0),
        (date(2024, 1, 2), 1, at(0), "update", 4.75, 15.0),
    ]
    run_daily_merge(spark, payments, output_dir)
    report = collect_sorted_rows(read_daily_report(spark, output_dir))
    assert report == [(1, at(0), 15.0), (1, at(3600), 7.0), (2, at(0), -1.0)]


def test_daily_merge_recovers_from_failure_before_change_log_write(
    spark, payments, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "report")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Output, "conform", lambda *_: 1 / 0)
        run_daily_merge(spark, payments, output_dir, date(2024, 1, 2))
    run_daily_merge(spark, payments, output_dir, date(2024, 1, 2))
    assert collect_sorted_rows(
        CHANGE_LOG_OUTPUT.read(spark, output_dir), "change_type", "total"
    ) == [("insert", 4.75)]
    assert collect_sorted_rows(read_daily_report(spark, output_dir), "total") == [
        (4.75,)
    ]


def test_daily_merge_rejects_backfill_of_skipped_date(spark, payments, tmp_path):
    run_daily_merge(spark, payments, str(tmp_path / "report"), date(2024, 1, 2))
    with pytest.raises(ValueError, match="older than the table"):
        run_daily_merge(spark, payments, str(tmp_path / "report"), date(2024, 1, 1))


def test_spend_report_writes_to_table_with_different_column_order(spark, payments):
    schema = "total double, hour_start timestamp, account_id bigint"
    spark.sql(f"CREATE TABLE reordered_report ({schema}) USING parquet")
    run_spend_report(spark, payments, "reordered_report")
    report = collect_sorted_rows(spark.table("reordered_report"))
    assert report == [(-1.0, at(0), 2), (7.0, at(3600), 1), (15.0, at(0), 1)]


def test_line_ingest_deduplicates_by_id_across_runs(spark, tmp_path):
    # Line ID 2 is a synthetic malformed record.
    first_batch = [
        (1, at(0), "07,1000,2.5"),
        (1, at(0), "07,1000,2.5"),
        (2, at(0), "7;1000;2,5"),
    ]
    second_batch = [*first_batch, (3, at(1), "07,1000,2.5")]
    output_dir = str(tmp_path / "loaded")
    for name, rows in [
        ("first", first_batch),
        ("again", first_batch),
        ("second", second_batch),
    ]:
        run_line_ingest(
            spark, write_table(tmp_path / name, PAYMENT_LINES, rows), output_dir
        )
    loaded_rows = collect_sorted_rows(
        LOADED_PAYMENTS_OUTPUT.read(spark, output_dir),
        "line_id",
        "account_id",
        "amount",
    )
    assert loaded_rows == [(1, 7, 2.5), (3, 7, 2.5)]
    assert collect_sorted_rows(QUARANTINE_OUTPUT.read(spark, output_dir)) == [
        (2, at(0), "7;1000;2,5", "bad_fields")
    ]
