"""Tests for streaming job output, state, and recovery from restarts and failures."""

import json
import time
from dataclasses import replace
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    at,
    collect_sorted_rows,
    count_stored_rows,
    wait_until,
    write_table,
)
from tidemark.plans.fraud import alerts, live
from tidemark.plans.fraud.live import run_live_fraud_alerts
from tidemark.plans.fraud.rule import FraudRule
from tidemark.plans.fraud.watch_list import WatchListWriter, run_alerts_to_writer
from tidemark.plans.payments import accounts, routing, velocity
from tidemark.plans.payments.ingest import QUARANTINE_OUTPUT
from tidemark.plans.readings import flushes, sums, windows
from tidemark.plans.spend import limits, upserts
from tidemark.plans.tokens import streams
from tidemark.sinks.folders import BatchFolderSink, Output
from tidemark.sources.feeds import read_feed
from tidemark.sources.tables import (
    PAYMENT_LINES,
    PAYMENTS,
    READINGS,
    TEXT_LINES,
    TIMED_READINGS,
)
from tidemark.streaming.stateful import running_sums
from tidemark.streaming.steps import process_micro_batches


def payment(record_id, account_id, second, amount):
    return (record_id, account_id, at(second), at(second), amount)


def make_reading(reading_id, source, num, event_ms):
    return (reading_id, source, at(reading_id), num, event_ms)


def make_json_record(second, line):
    return json.dumps({"arrival_us": round(at(second).timestamp() * 1e6), "line": line})


def test_fraud_alerts_recover_from_restart_and_lost_commit(spark, feed):
    feed.land(PAYMENTS, payment(1, 1, 0, 0.5), payment(2, 2, 0, 0.5))
    alerts.run_fraud_alerts(spark, feed.run)
    assert feed.carried("pending", "record_id") == [(1,), (2,)]

    feed.land(PAYMENTS, payment(3, 1, 59, 600.0), payment(4, 3, 60, 0.5))
    alerts.run_fraud_alerts(spark, feed.run)
    feed.lose_last_commit()
    alerts.run_fraud_alerts(spark, feed.run)
    assert feed.delivered(alerts.ALERTS) == [(3, 1, at(59))]
    assert feed.delivered(alerts.EXPIRED_PAYMENTS) == [(2, 2, at(60))]
    assert feed.carried("pending", "record_id") == [(4,)]


def test_restart_recovers_from_failure_between_output_writes(spark, feed, monkeypatch):
    original_publish = BatchFolderSink.publish

    def fail_on_other_output(sink, *args):
        assert not sink.path.endswith("other")
        original_publish(sink, *args)

    job = partial(routing.run_payment_split, spark, feed.run, F.col("account_id") == 1)
    feed.land(PAYMENTS, payment(1, 1, 0, 5.0), payment(2, None, 0, 600.0))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchFolderSink, "publish", fail_on_other_output)
        job()
    assert feed.delivered(routing.OTHER_PAYMENTS_OUTPUT) == []
    job()
    assert feed.delivered(routing.LARGE_PAYMENTS_OUTPUT, "record_id") == [(1,)]
    assert feed.delivered(routing.OTHER_PAYMENTS_OUTPUT, "record_id") == [(2,)]


def test_rejects_output_written_from_different_checkpoint(spark, feed, tmp_path):
    feed.land(PAYMENTS, payment(1, 1, 0, 5.0))
    routing.run_payment_split(spark, feed.run)
    with pytest.raises(ValueError, match="not written from"):
        routing.run_payment_split(
            spark, replace(feed.run, restart=str(tmp_path / "elsewhere"))
        )


def test_backfill_respects_batch_size_limit_and_is_idempotent(spark, feed):
    run = replace(feed.run, max_bytes_per_batch=1)
    for record_id in (1, 2):
        feed.land(PAYMENTS, payment(record_id, 1, 0, 5.0))
    routing.run_payment_backfill(spark, run)
    landed = feed.delivered(routing.LANDED_PAYMENTS_OUTPUT, "record_id", "processed_at")
    assert landed[0][1] < landed[1][1]

    feed.lose_last_commit()
    feed.land(PAYMENTS, payment(3, 1, 0, 5.0))
    routing.run_payment_backfill(spark, run)
    routing.run_payment_backfill(spark, run)
    assert (
        feed.delivered(routing.LANDED_PAYMENTS_OUTPUT, "record_id", "processed_at")[:-1]
        == landed
    )


def test_handover_reads_history_only_once(spark, feed, tmp_path):
    rows = [payment(1, 1, 0, 0.5), payment(2, 1, 1, 600.0), payment(3, 1, 99, 0.5)]
    history_path = write_table(tmp_path / "history", PAYMENTS, rows)
    alerts.run_fraud_handover(spark, feed.run, history_path, at(100))

    Path(history_path).unlink()
    feed.land(PAYMENTS, *rows, payment(4, 1, 100, 600.0))
    alerts.run_fraud_handover(spark, feed.run, history_path, at(100))
    assert feed.delivered(alerts.PHASED_ALERTS) == [
        (2, 1, 1, "history"),
        (4, 1, 3, "handover"),
    ]


def test_deduplicates_lines_across_restarts(spark, feed):
    malformed_line = (1, at(0), "made-up junk")
    for rows in (
        [malformed_line, malformed_line],
        [malformed_line],
        [malformed_line, (2, at(0), None)],
    ):
        feed.land(PAYMENT_LINES, *rows)
        alerts.run_line_feed_alerts(spark, feed.run)
    assert feed.delivered(QUARANTINE_OUTPUT, "line_id") == [(1,), (2,)]


def test_deduplication_state_expires_one_hour_after_last_duplicate(spark, feed):
    def make_duplicate(record_id, second):
        return (record_id, 1, at(0), at(second), 5.0)

    for rows in (
        [make_duplicate(1, 0), make_duplicate(2, 3000)],
        [make_duplicate(3, 6599)],
        [payment(4, 2, 10_199, 1.0)],
    ):
        feed.land(PAYMENTS, *rows)
        routing.run_resend_filter(spark, feed.run)
    assert feed.delivered(routing.DEDUPLICATED_PAYMENTS_OUTPUT, "record_id") == [
        (1,),
        (4,),
    ]
    assert feed.carried("recent", "account_id") == [(2,)]


@pytest.mark.parametrize(
    "job, read",
    [
        (upserts.run_report_upsert, upserts.read_streamed_report),
        (accounts.run_account_status, accounts.read_account_status),
    ],
)
def test_replayed_batch_is_not_merged_twice(spark, feed, job, read):
    for record_id in (1, 2):
        feed.land(PAYMENTS, payment(record_id, 1, record_id, 0.1))
        job(spark, feed.run)
    feed.lose_last_commit()
    job(spark, feed.run)
    assert collect_sorted_rows(read(spark, feed.run.output), "n", "total") == [(2, 0.2)]


def test_spend_limit_alerts_immediately_and_evicts_past_days(spark, feed):
    feed.land(
        PAYMENTS,
        payment(1, 1, 0, 2000.0),
        payment(2, 1, 1, 0.01),
        payment(3, 1, 2, -9.0),
    )
    limits.run_spend_limit_alerts(spark, feed.run)
    assert feed.delivered(limits.LIMIT_ALERTS_OUTPUT) == [
        (1, date(2024, 1, 1), 2, 2000.01)
    ]

    feed.land(PAYMENTS, payment(4, 1, 3, 50.0), payment(5, 2, 86_400, 1.0))
    limits.run_spend_limit_alerts(spark, feed.run)
    assert feed.delivered(limits.LIMIT_ALERTS_OUTPUT, "record_id") == [(2,)]
    assert feed.carried("day_sums", "account_id") == [(2,)]


def test_running_sums_accumulate_across_batches_and_prune_old_state(spark, feed):
    for i in range(1, 6):
        feed.land(READINGS, (i, 1, at(i), i))
    sums.run_running_sums(spark, replace(feed.run, max_bytes_per_batch=1))
    totals = feed.delivered(sums.RUNNING_SUMS_OUTPUT, "reading_id", "total")
    assert totals == [(1, 1), (2, 2), (3, 4), (4, 6), (5, 9)]
    assert BatchFolderSink(spark, f"{feed.run.restart}/carried/totals").batches() == [
        3,
        4,
    ]


@pytest.mark.parametrize("kind", ["double", "decimal(9, 2)"])
def test_custom_step_sums_fractional_values(spark, feed, kind):
    totals_output = Output("totals", "record_id bigint, total double")

    def process_batch(df, batch):
        amount = F.col("amount").cast(kind)
        batch.emit(
            totals_output, running_sums(df, batch, [], PAYMENTS.arrival_order, amount)
        )

    feed.land(PAYMENTS, payment(1, 1, 0, 0.25), payment(2, 2, 1, None))
    feed.land(PAYMENTS, payment(3, 3, 2, 1.5))
    run = replace(feed.run, max_bytes_per_batch=1)
    process_micro_batches(read_feed(spark, PAYMENTS, run), process_batch, run)
    assert feed.delivered(totals_output) == [(1, 0.25), (2, 0.25), (3, 1.75)]


def test_open_buckets_are_readable_after_stop_and_remain_in_state(spark, feed):
    feed.land(READINGS, (1, 1, at(0), 1), (2, 1, at(0.2), 2))
    sums.run_parity_buckets(spark, feed.run)
    open_buckets_df = sums.PARITY_BUCKET_STATE.read(spark, feed.run.restart)
    assert collect_sorted_rows(open_buckets_df, "parity", "total") == [(0, 2), (1, 1)]

    feed.land(READINGS, (3, 1, at(0.399), 3), (4, 1, at(0.4), 5))
    sums.run_parity_buckets(spark, feed.run)
    open_buckets_df = sums.PARITY_BUCKET_STATE.read(spark, feed.run.restart)
    assert collect_sorted_rows(open_buckets_df, "parity", "total") == [(0, 2), (1, 5)]
    assert feed.delivered(
        sums.PARITY_BUCKETS_OUTPUT, "parity", "total", "released_by"
    ) == [(1, 4, 4)]


def test_timers_fire_for_idle_source_and_at_end_of_input(spark, feed):
    feed.land(
        TIMED_READINGS,
        make_reading(1, 1, 1, 0),
        make_reading(2, 1, 2, 800),
        make_reading(3, 2, 4, 2999),
    )
    flushes.run_timer_flush(spark, feed.run)
    assert feed.delivered(flushes.TIMER_SUMS_OUTPUT) == []

    feed.land(TIMED_READINGS, make_reading(4, 2, 8, 3200))
    flushes.run_timer_flush(spark, feed.run)
    assert feed.delivered(flushes.TIMER_SUMS_OUTPUT) == [(1, 0, 1, 1)]

    flushes.run_timer_flush(spark, feed.last_run)
    assert feed.delivered(flushes.TIMER_SUMS_OUTPUT) == [(1, 0, 1, 1), (2, 3, 1, 4)]
    assert feed.carried("timers") == []


def test_marker_flush_accepts_custom_markers_and_buckets(spark, feed):
    feed.land(
        TIMED_READINGS,
        make_reading(1, 1, 9, 5),
        make_reading(2, 1, 0, 15),
        make_reading(3, 1, 4, 15),
    )
    flushes.run_marker_flush(
        spark, feed.run, markers=[0], bucket=F.expr("event_ms DIV 10")
    )
    assert feed.delivered(flushes.MARKER_SUMS_OUTPUT) == [
        (1, 2, 0, 1, 9),
        (1, 2, 1, 1, 0),
    ]
    assert feed.carried("held") == [(1, 1, 1, 4)]


def test_closed_window_is_emitted_and_late_readings_go_to_side_output(spark, feed):
    feed.land(
        TIMED_READINGS,
        make_reading(1, 1, 1, 4799),
        make_reading(2, 1, 2, 0),
        make_reading(3, 2, 4, 4800),
    )
    windows.run_closed_windows(spark, feed.run)
    assert feed.delivered(windows.WINDOW_SUMS_OUTPUT) == [(0, 1, 2)]
    assert feed.carried("open") == [(4000, 2, 5)]

    feed.land(TIMED_READINGS, make_reading(4, 1, 8, 3999))
    windows.run_closed_windows(spark, feed.last_run)
    assert feed.delivered(windows.WINDOW_SUMS_OUTPUT) == [(0, 1, 2), (4000, 2, 5)]
    assert feed.delivered(
        windows.LATE_READINGS_OUTPUT, "reading_id", "watermark_ms"
    ) == [(4, 4000)]


def test_global_windows_emit_custom_aggregates_at_end_of_input(spark, feed):
    job = partial(
        windows.run_global_windows, spark, aggregates=[F.max("num").alias("greatest")]
    )
    for reading_id, event_ms in enumerate([0, 10**15, 10**15, 1]):
        feed.land(TIMED_READINGS, make_reading(reading_id, None, reading_id, event_ms))
        if reading_id == 1:
            job(feed.run)
            assert feed.delivered(windows.WINDOW_SUMS_OUTPUT) == []
    job(replace(feed.last_run, max_bytes_per_batch=1))
    output_df = spark.read.parquet(windows.WINDOW_SUMS_OUTPUT.path(feed.run.output))
    assert collect_sorted_rows(output_df) == [(0, 3), (10**15, 2)]


def test_word_counts_are_emitted_per_window_and_evicted_from_state(spark, feed):
    feed.land_text(
        make_json_record(0, "a,b,a"),
        make_json_record(4.999, "a"),
        make_json_record(5, "b"),
    )
    streams.run_word_count(spark, feed.run)
    assert feed.delivered(streams.WORD_COUNTS_OUTPUT) == [
        (at(0), "a", 3),
        (at(0), "b", 1),
    ]
    assert feed.state_rows() == 1

    feed.land_text(make_json_record(5, "b"))
    streams.run_word_count(spark, feed.last_run)
    streams.run_word_count(spark, feed.last_run)
    assert feed.delivered(streams.WORD_COUNTS_OUTPUT)[2:] == [(at(5), "b", 2)]
    assert feed.state_rows() == 0

    feed.land_text(make_json_record(6, "c"))
    with pytest.raises(StreamingQueryException, match="after the end of input"):
        streams.run_word_count(spark, feed.run)


@pytest.mark.parametrize("seconds, counted", [(0, 1), (10, 2)])
def test_late_rows_are_counted_within_slack_or_logged_as_dropped(
    spark, feed, caplog, seconds, counted
):
    slack = timedelta(seconds=seconds)
    feed.land_text(make_json_record(0, "a"), make_json_record(10, "b"))
    streams.run_word_count(spark, replace(feed.run, slack=slack))
    feed.land_text(make_json_record(1, "a"))
    streams.run_word_count(spark, replace(feed.last_run, slack=slack))
    assert feed.delivered(streams.WORD_COUNTS_OUTPUT, "token", "n") == [
        ("a", counted),
        ("b", 1),
    ]
    assert ("were dropped" in caplog.text) == (counted == 1)


def test_finds_heavy_hitters_among_rare_tokens_with_bounded_state(spark, feed):
    for batch_id in range(3):
        rare_tokens = [f"{batch_id}-{i}" for i in range(4_975)]
        feed.land(
            TEXT_LINES, (batch_id, at(batch_id), ",".join(["heavy"] * 25 + rare_tokens))
        )
        streams.run_heavy_tokens(spark, feed.run)
        assert len(feed.carried("counters")) <= streams.COUNTERS_PER_MINUTE
    streams.run_heavy_tokens(spark, feed.last_run)
    [(_, token, n, total_tokens)] = feed.delivered(streams.HEAVY_HITTERS_OUTPUT)
    assert (token, total_tokens) == ("heavy", 15_000)
    assert 60 <= n <= 75


def test_live_pending_payment_expires_in_processing_time_while_feed_is_idle(feed):
    feed.land(PAYMENTS, payment(1, 1, 0, 0.5))
    rule = FraudRule(within=timedelta(seconds=1))
    with feed.polled_by(partial(run_live_fraud_alerts, rule=rule)):
        wait_until(lambda: feed.delivered(alerts.EXPIRED_PAYMENTS))
        feed.land(
            PAYMENTS,
            payment(2, 1, 0, 600.0),
            payment(3, 2, 0, 0.5),
            payment(4, 2, 9, 600.0),
        )
        wait_until(lambda: feed.delivered(alerts.ALERTS))
    assert feed.delivered(alerts.EXPIRED_PAYMENTS, "record_id") == [(1,)]
    assert feed.delivered(alerts.ALERTS, "record_id") == [(4,)]


def test_live_handler_receives_only_trailing_small_payments_and_matches_survive_restarts(
    spark, feed, monkeypatch
):
    class ValidatingHandler(live.PendingSmallPayment):
        def on_record(self, record, context):
            if record.record_id not in (1, 2, 3):
                raise ValueError(f"payment {record.record_id} needs no timer")
            super().on_record(record, context)

    monkeypatch.setattr(live, "PendingSmallPayment", ValidatingHandler)
    feed.land(PAYMENTS, *(payment(n, n, 0, 0.5) for n in (1, 2, 3, 4)))
    feed.land(PAYMENTS, payment(5, 4, 1, 20.0), payment(6, 5, 1, 20.0))
    job = partial(
        run_live_fraud_alerts, spark, feed.run, FraudRule(within=timedelta(hours=1))
    )
    job()
    feed.land(PAYMENTS, payment(7, 1, 2, 600.0), payment(8, 2, 2, None))
    job()
    assert feed.carried("pending", "record_id") == [(3,)]

    feed.lose_last_commit()
    feed.land(PAYMENTS, *(payment(10 + n, n, 3, 600.0) for n in (1, 2, 3, 4, 5)))
    job()
    assert feed.delivered(alerts.ALERTS, "record_id") == [(7,), (13,)]


def test_live_payment_does_not_expire_when_next_payment_arrives_before_timeout(
    spark, feed
):
    rule = FraudRule(within=timedelta(seconds=8))
    feed.land(PAYMENTS, payment(1, 1, 0, 0.5), payment(2, 2, 0, 0.5))
    feed.land(PAYMENTS, payment(3, 1, 1, 20.0))
    run_live_fraud_alerts(spark, replace(feed.run, max_bytes_per_batch=1), rule)
    time.sleep(rule.within.total_seconds())
    feed.land(PAYMENTS, payment(4, 2, 2, 600.0))
    run_live_fraud_alerts(spark, feed.run, rule)
    assert feed.delivered(alerts.EXPIRED_PAYMENTS, "record_id") == [(2,)]
    assert feed.delivered(alerts.ALERTS) == feed.carried("pending") == []
    assert feed.state_rows(stateVarName="state") == 0


def test_live_window_closes_while_feed_is_idle(feed):
    feed.land_text("a,b,a", "")
    with feed.polled_by(
        partial(streams.run_live_word_count, window=timedelta(seconds=1))
    ):
        wait_until(lambda: feed.delivered(streams.WORD_COUNTS_OUTPUT))
    assert feed.delivered(streams.WORD_COUNTS_OUTPUT, "token", "n") == [
        ("", 1),
        ("a", 2),
        ("b", 1),
    ]


def test_live_sums_bucket_readings_by_latest_watermark_and_fire_timers(feed):
    def get_emitted_sums():
        return feed.delivered(
            flushes.WATERMARK_SUMS_OUTPUT, "bucket_no", "released_by", "total"
        )

    with feed.polled_by(flushes.run_live_watermark_sums):
        for i, (num, event_ms) in enumerate([(1, 800), (3, 1600), (2, 3799)]):
            feed.land(TIMED_READINGS, make_reading(i, 1, num, event_ms))
            feed.await_batch(i)
        assert get_emitted_sums() == []
        feed.land(TIMED_READINGS, make_reading(3, 1, 2, 3800))
        feed.await_batch(3)
        assert get_emitted_sums() == [(None, None, 1)]
        feed.land(TIMED_READINGS, make_reading(4, 1, 9, 0))
        feed.await_batch(4)
    assert get_emitted_sums() == [(None, None, 1), (1, 4, 3), (4, 4, 9)]


def test_processing_time_bucket_is_emitted_only_after_later_reading(feed):
    feed.land(READINGS, (1, 1, at(0), 1), (2, 1, at(99), 3))
    started_at = time.time()
    with feed.polled_by(partial(sums.run_parity_buckets, wall_clock=True)):
        feed.await_batch(0)
        processed_at = time.time()
        time.sleep(0.4)
        assert feed.delivered(sums.PARITY_BUCKETS_OUTPUT) == []
        feed.land(READINGS, (3, 1, at(99), 5))
        feed.await_batch(1)
    [(parity, bucket_no, total, released_by)] = feed.delivered(
        sums.PARITY_BUCKETS_OUTPUT
    )
    assert (parity, total, released_by) == (1, 4, 3)
    assert started_at // 0.4 <= bucket_no <= processed_at // 0.4


def test_polling_job_logs_dropped_rows_while_running(feed, caplog):
    feed.land_text(make_json_record(10, "b"))
    with feed.polled_by(streams.run_word_count):
        feed.await_batch(1)
        feed.land_text(make_json_record(1, "a"))
        wait_until(lambda: "were dropped" in caplog.text)


def test_out_of_order_file_fails_job_without_partial_write(spark, feed):
    feed.land(READINGS, (3, 1, at(3), 5))
    feed.land(READINGS, (1, 1, at(1), 1), (2, 1, at(2), 3), (4, 1, at(4), 7))
    with pytest.raises(StreamingQueryException, match="out of order: 2 rows"):
        sums.run_running_sums(spark, replace(feed.run, max_bytes_per_batch=1))
    assert feed.delivered(sums.RUNNING_SUMS_OUTPUT, "reading_id") == [(3,)]


def test_rows_after_end_of_input_do_not_emit_window_twice(spark, feed):
    feed.land(TIMED_READINGS, make_reading(1, 1, 1, 0))
    windows.run_closed_windows(spark, feed.last_run)
    feed.land(TIMED_READINGS, make_reading(2, 1, 2, 1))
    with pytest.raises(StreamingQueryException, match="after the end of input"):
        windows.run_closed_windows(spark, feed.last_run)
    assert feed.delivered(windows.WINDOW_SUMS_OUTPUT) == [(0, 1, 1)]


@pytest.mark.parametrize(
    "job, table",
    [
        (flushes.run_timer_flush, TIMED_READINGS),
        (flushes.run_bucket_reopening, TIMED_READINGS),
        (sums.run_source_buckets, READINGS),
        (accounts.run_account_status, PAYMENTS),
        (upserts.run_report_upsert, PAYMENTS),
    ],
)
def test_write_amplification_is_bounded_with_many_stored_keys(
    spark, feed, tmp_path, job, table
):
    def make_row(row_id, key, second):
        if table is PAYMENTS:
            return payment(row_id, key, second, 5.0)
        return (row_id, key, at(second), 1, 1000 * second)

    feed.land(table, *(make_row(n, n, 0) for n in range(100_000)), make_row(-1, -1, 10))
    job(spark, feed.run)
    initial_count = count_stored_rows(tmp_path)
    feed.land(table, *(make_row(100_000 + n, n, 20) for n in range(20)))
    job(spark, feed.run)
    assert (
        initial_count > 100_000
        and count_stored_rows(tmp_path) - initial_count <= 4 * 20
    )


def test_bucket_state_is_restored_on_batch_replay(spark, feed):
    for i in (1, 2, 3):
        feed.land(READINGS, (i, 1, at(0), i))
        sums.run_source_buckets(spark, feed.run)
        feed.lose_last_commit()
    assert collect_sorted_rows(
        sums.SOURCE_BUCKET_STATE.read(spark, feed.run.restart), "n", "total"
    ) == [(3, 6)]


def test_batch_is_replayed_after_writer_failure(spark, feed, tmp_path):
    watch_list = WatchListWriter(spark, str(tmp_path / "watched"))
    writer_calls = []

    def flaky_writer(df, batch_id):
        writer_calls.append((batch_id, collect_sorted_rows(df, "record_id")))
        watch_list(df, batch_id)
        assert len(writer_calls) != 2

    feed.land(PAYMENTS, payment(1, 1, 0, 0.5))
    feed.land(PAYMENTS, payment(2, 1, 9, 600.0))
    run = replace(feed.run, output=None, max_bytes_per_batch=1)
    with pytest.raises(StreamingQueryException):
        run_alerts_to_writer(spark, run, flaky_writer)
    run_alerts_to_writer(spark, run, flaky_writer)
    assert writer_calls == [(0, []), (1, [(2,)]), (1, [(2,)])]
    assert collect_sorted_rows(watch_list.read()) == [(1, 1, at(9), at(9), 2)]


def test_velocity_resumes_after_restart_and_evicts_idle_accounts(spark, feed):
    feed.land(
        PAYMENTS, payment(1, 1, 0, 1.0), payment(2, 2, 1, 2.0), payment(3, 2, 3540, 4.0)
    )
    velocity.run_payment_velocity(spark, feed.run)
    feed.land(PAYMENTS, payment(4, 2, 3600, 8.0))
    velocity.run_payment_velocity(spark, feed.run)
    assert feed.delivered(velocity.VELOCITY_OUTPUT)[3:] == [(4, 2, 1, 8.0, 3, 14.0)]
    assert feed.carried("recent", "record_id") == [(2,), (3,), (4,)]
