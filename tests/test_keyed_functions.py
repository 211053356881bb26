from datetime import UTC, date, datetime
from decimal import Decimal

from tests.support import at
from tidemark.functions.times import HOUR
from tidemark.plans.readings.reordering import REORDERED_OUTPUT, run_reordering
from tidemark.session import temporary_settings
from tidemark.sinks.folders import Output
from tidemark.sources.feeds import read_feed
from tidemark.sources.tables import READINGS, TIMED_READINGS, Table
from tidemark.streaming.keyed import KeyedProcessFunction, process_by_key
from tidemark.streaming.packs import ROWS_PER_PACK
from tidemark.streaming.runs import write_stream

REMINDERS = Output("reminders", "source_id bigint, time timestamp, seen bigint")
HUGE_KEY = 2**62 + 1


def run_reminders(spark, run):
    class ReminderFunction(KeyedProcessFunction):
        """Emit the key's record count when a timer fires. A null `num` clears timers and state."""

        state_schema = "seen bigint"
        output_schema = REMINDERS.schema

        def on_record(self, record, context):
            context.state = ((context.state or (0,))[0] + 1,)
            if record.num is not None:
                context.set_timer(context.now + record.num * 1_000_000)
                return
            for timer_timestamp in list(context.timers):
                context.delete_timer(timer_timestamp)
            context.clear_state()

        def on_timer(self, context):
            context.emit(*context.key, context.now, *context.state)
            if not context.timers:
                context.clear_state()

    reminders_df = process_by_key(
        read_feed(spark, READINGS, run),
        ReminderFunction(),
        run,
        keys=["source_id"],
        order=["reading_id"],
        clock="arrival",
    )
    write_stream(reminders_df, REMINDERS, run)


def test_timers_interleave_with_records_and_survive_restarts(spark, feed):
    feed.land(
        READINGS,
        (2, HUGE_KEY, at(2), 100),
        (1, HUGE_KEY, at(0), 2),
        (3, HUGE_KEY, at(1), 4),
        (4, None, at(2), 3),
        (5, 7, at(2), 3),
    )
    run_reminders(spark, feed.run)
    assert feed.delivered(REMINDERS) == [(HUGE_KEY, at(2), 2)]
    assert feed.state_rows(stateVarName="state") == 3
    assert feed.state_rows(readRegisteredTimers=True) == 4

    feed.land(READINGS, (6, 7, at(2), None), (7, 8, at(6), None))
    run_reminders(spark, feed.run)
    expected_before_flush = [
        (None, at(5), 1),
        (HUGE_KEY, at(2), 2),
        (HUGE_KEY, at(5), 3),
    ]
    assert feed.delivered(REMINDERS) == expected_before_flush
    assert feed.state_rows(stateVarName="state") == 1

    run_reminders(spark, feed.last_run)
    assert feed.delivered(REMINDERS) == [*expected_before_flush, (HUGE_KEY, at(102), 3)]
    assert feed.state_rows(stateVarName="state") == 0


def test_state_round_trips_mixed_data_types(spark, feed):
    table = Table(
        "mixed",
        "key string, time timestamp, id bigint, flag boolean, price decimal(9, 2), "
        "tags array<string>, day date",
    )
    output = Output("echoes", table.schema)

    class EmitPreviousRecord(KeyedProcessFunction):
        state_schema = output_schema = table.schema

        def on_record(self, record, context):
            self.on_timer(context)
            context.state = record
            context.set_timer(context.now + 10**12)

        def on_timer(self, context):
            if context.state is not None:
                context.emit(*context.state)
            context.clear_state()

    ambiguous_dst_time = datetime(2024, 11, 3, 5, 30, tzinfo=UTC)
    rows = [
        (None, ambiguous_dst_time, None, None, None, None, None),
        (
            "a",
            ambiguous_dst_time,
            HUGE_KEY,
            True,
            Decimal("1.25"),
            ["x", None],
            date(2024, 1, 1),
        ),
        ("a", ambiguous_dst_time + HOUR, None, False, Decimal("-2"), [], None),
    ]
    with temporary_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        for run, batch_rows in [(feed.run, rows[:2]), (feed.last_run, rows[2:])]:
            feed.land(table, *batch_rows)
            stream_df = read_feed(spark, table, run)
            result_df = process_by_key(
                stream_df, EmitPreviousRecord(), run, keys=["key"], clock="time"
            )
            write_stream(result_df, output, run)
    assert feed.delivered(output) == rows


def test_handles_hot_key_with_timer_per_record_and_late_record(spark, feed):
    feed.land(READINGS, *((n, 1, at(100 + n / 100), 120) for n in range(30_000)))
    run_reminders(spark, feed.run)
    feed.land(READINGS, (0, 2, at(0), 5))
    run_reminders(spark, feed.last_run)
    expected = [(1, at(220 + n / 100), min(n + 12_000, 30_000)) for n in range(30_000)]
    assert feed.delivered(REMINDERS) == [*expected, (2, at(5), 1)]


def test_out_of_order_stream_restores_map_state_timers_and_watermark_on_restart(
    spark, feed
):
    def make_reading(reading_id, source_id, num, event_ms):
        return (reading_id, source_id, at(reading_id), num, event_ms)

    feed.land(
        TIMED_READINGS,
        make_reading(1, 1, 1, 900),
        make_reading(2, 1, 2, 100),
        make_reading(3, 2, 4, 3900),
    )
    run_reordering(spark, feed.run)
    assert feed.delivered(REORDERED_OUTPUT) == [(2, 1, 100, False, 2)]

    feed.lose_last_commit()
    feed.land(TIMED_READINGS, make_reading(4, 1, 8, 100), make_reading(5, 1, 16, 101))
    run_reordering(spark, feed.last_run)
    assert feed.delivered(REORDERED_OUTPUT) == [
        (1, 1, None, False, 19),
        (2, 1, 100, False, 2),
        (3, 2, 100, False, 4),
        (4, 1, 3100, True, None),
        (5, 1, 3100, False, 18),
    ]


def test_timers_set_and_fired_in_same_micro_batch_are_not_persisted(spark, feed):
    early_rows = [(n, n % 5, at(n), 1, n) for n in range(50)]
    feed.land(TIMED_READINGS, *early_rows, (50, 9, at(50), 1, 10_000))
    run_reordering(spark, feed.run)
    assert feed.delivered(REORDERED_OUTPUT, "reading_id", "total") == [
        (n, n // 5 + 1) for n in range(50)
    ]
    for state_options in ({"readRegisteredTimers": True}, {"stateVarName": "entries"}):
        state_reader = spark.read.format("statestore").options(
            batchId=0, **state_options
        )
        assert state_reader.load(f"{feed.run.restart}/keyed/progress").count() == 1


def test_hot_key_order_is_preserved_across_files_and_packs(spark, feed):
    output = Output("places", "reading_id bigint, place bigint")

    class RecordIndexer(KeyedProcessFunction):
        state_schema = "seen bigint"
        output_schema = output.schema

        def on_record(self, record, context):
            [seen] = context.state or [0]
            context.emit(record.reading_id, seen)
            context.state = (seen + 1,)

    num_rows = 5 * ROWS_PER_PACK
    for offset in range(3):
        feed.land(
            READINGS,
            *((n, 1, at(0), n or None) for n in reversed(range(offset, num_rows, 3))),
        )
    stream_df = read_feed(spark, READINGS, feed.run)
    indexed_df = process_by_key(
        stream_df,
        RecordIndexer(),
        feed.run,
        keys=["source_id"],
        order=["num"],
        clock="arrival",
    )
    write_stream(indexed_df, output, feed.run)
    assert feed.delivered(output) == [(n, n) for n in range(num_rows)]
