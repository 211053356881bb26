"""Check approximate and timing-dependent queries against bounds computed by brute force."""

from datetime import UTC, datetime, timedelta
from functools import partial

from tests.support import assert_same_table, at, collect_sorted_rows, write_table
from tidemark.plans.fraud.live import live_fraud_alerts
from tidemark.plans.fraud.rule import FraudRule
from tidemark.plans.fraud.thresholds import daily_amount_quantiles
from tidemark.plans.payments.accounts import stream_active_accounts
from tidemark.plans.payments.routing import payment_stream_backfill
from tidemark.plans.readings.flushes import live_watermark_sums, stream_timer_flush
from tidemark.plans.readings.lateness import source_lateness_quantiles
from tidemark.plans.readings.sums import live_arrival_buckets, ordered_backfill_job
from tidemark.plans.readings.windows import stream_source_window_counts
from tidemark.plans.tokens.streams import live_window_word_count, stream_heavy_tokens
from tidemark.sources.tables import PAYMENTS
from tidemark.streaming.replay import ReplaySchedule

FAST_PACE = ReplaySchedule(deliveries=5, every=timedelta(milliseconds=600))
TOKENS_SQL = """
    SELECT arrival, unnest(string_split(rtrim(line, ','), ',')) AS token
    FROM text_lines
    WHERE NOT regexp_full_match(line, ',+')
"""


def test_backfill_preserves_all_payments_and_adds_processing_timestamp(dataset):
    start_time = datetime.now(UTC)
    result = dataset.run(payment_stream_backfill)
    timestamps = result["processed_at"].to_pylist()
    assert start_time <= min(timestamps) <= max(timestamps) <= datetime.now(UTC)
    payments = dataset.sql("FROM payments").to_arrow_table()
    assert_same_table(result.drop_columns("processed_at"), payments)


def test_timers_flush_all_but_the_latest_bucket_per_source(dataset):
    dataset.run(stream_timer_flush)
    assert dataset.rows(
        "SELECT source_id, bucket_no, n, total FROM result"
    ) == dataset.rows(
        """
        SELECT source_id, floor(event_ms / 800) AS bucket_no, count(*), sum(num)
        FROM timed_readings
        WHERE source_id IS NOT NULL AND num IS NOT NULL AND event_ms IS NOT NULL
        GROUP BY source_id, bucket_no
        QUALIFY bucket_no < max(bucket_no) OVER (PARTITION BY source_id)
    """
    )
    assert not dataset.rows("FROM result WHERE releases NOT BETWEEN 1 AND n")


def test_source_windows_count_at_least_the_on_time_readings(dataset):
    dataset.run(stream_source_window_counts)
    assert not dataset.rows("""
        WITH marked AS (
            SELECT *, max(event_ms) OVER (ORDER BY arrival, reading_id) - event_ms AS lateness
            FROM timed_readings
            WHERE source_id IS NOT NULL AND event_ms IS NOT NULL
        ),
        bounds AS (
            SELECT
                source_id,
                floor(event_ms / 5000)::BIGINT * 5000 AS window_start_ms,
                count(*) FILTER (WHERE lateness <= 800) AS punctual,
                count(*) AS every
            FROM marked
            GROUP BY ALL
        )
        FROM bounds FULL JOIN result USING (source_id, window_start_ms)
        QUALIFY (coalesce(n, 0) BETWEEN punctual AND every) IS NOT TRUE
            OR count(*) OVER (PARTITION BY source_id, window_start_ms) > 1
    """)


def test_active_account_estimates_are_within_five_percent(dataset):
    result = dataset.run(stream_active_accounts)
    checks = dataset.rows("""
        WITH periods AS (
            SELECT *, unnest(['hour', 'day']) AS grain FROM payments WHERE account_id IS NOT NULL
        ),
        exact AS (
            SELECT
                grain,
                date_trunc(grain, arrival) AS period_start,
                count(*) AS n,
                count(DISTINCT account_id) AS truth
            FROM periods
            GROUP BY ALL
        )
        SELECT accounts >= 1 AND abs(accounts - truth) <= greatest(0.05 * truth, 2)
        FROM exact FULL JOIN result USING (grain, period_start, n)
    """)
    assert checks == [(True,)] * result.num_rows


def test_amount_quantiles_are_within_rank_error(dataset):
    dataset.run(daily_amount_quantiles)
    checks = dataset.rows("""
        SELECT
            n = count(*)
            AND count_if(payments.amount < result.amount) <= (pct / 100 + 0.001) * n + 1
            AND count_if(payments.amount <= result.amount) >= (pct / 100 - 0.001) * n - 1
            AND bool_or(payments.amount = result.amount)
        FROM result JOIN payments ON arrival::DATE = arrival_date AND isfinite(payments.amount)
        GROUP BY arrival_date, pct, n
    """)
    dates = dataset.rows(
        "SELECT DISTINCT arrival::DATE FROM payments WHERE isfinite(amount)"
    )
    assert checks == [(True,)] * 5 * len(dates)


def test_lateness_quantiles_are_within_rank_error(dataset):
    result = dataset.run(source_lateness_quantiles)
    checks = dataset.rows("""
        WITH marked AS (
            SELECT source_id, max(event_ms) OVER (ORDER BY arrival, reading_id) - event_ms AS ms
            FROM timed_readings
            WHERE source_id IS NOT NULL AND event_ms IS NOT NULL
        )
        SELECT
            n = count(*) AND max_ms = max(ms) AND p50_ms <= p95_ms
            AND bool_or(ms = p50_ms) AND bool_or(ms = p95_ms)
            AND count_if(ms < p50_ms) <= 0.51 * n + 1 AND count_if(ms <= p50_ms) >= 0.49 * n - 1
            AND count_if(ms < p95_ms) <= 0.96 * n + 1 AND count_if(ms <= p95_ms) >= 0.94 * n - 1
        FROM marked FULL JOIN result USING (source_id)
        GROUP BY source_id, n, max_ms, p50_ms, p95_ms
    """)
    assert checks == [(True,)] * result.num_rows


def test_all_heavy_hitter_tokens_are_found_with_bounded_count_error(dataset):
    assert dataset.run(stream_heavy_tokens).num_rows > 0
    assert not dataset.rows(f"""
        WITH exact AS (
            SELECT
                date_trunc('minute', arrival) AS minute_start,
                token,
                count(*) AS truth,
                sum(truth) OVER (PARTITION BY minute_start) AS total
            FROM ({TOKENS_SQL})
            GROUP BY minute_start, token
        )
        SELECT token
        FROM exact FULL JOIN result USING (minute_start, token)
        WHERE CASE
            WHEN n IS NULL THEN truth < 0.005 * total
            ELSE truth >= 0.004 * total AND abs(n - truth) <= 0.001 * total AND all_tokens = total
        END IS NOT TRUE
    """)


def test_live_alerts_match_adjacent_pairs_when_replay_takes_under_a_minute(dataset):
    start_time = datetime.now(UTC)
    timestamps = dataset.run(partial(live_fraud_alerts, pace=FAST_PACE))[
        "alerted_at"
    ].to_pylist()
    assert start_time <= min(timestamps) <= max(timestamps) <= datetime.now(UTC)
    assert dataset.rows("SELECT record_id, account_id FROM result") == dataset.rows("""
        SELECT record_id, account_id
        FROM payments
        WHERE account_id IS NOT NULL
        QUALIFY amount > 500 AND NOT isnan(amount)
            AND lag(amount) OVER (PARTITION BY account_id ORDER BY arrival, record_id) < 1
    """)


def test_live_word_counts_sum_to_batch_counts(dataset):
    dataset.run(partial(live_window_word_count, pace=FAST_PACE))
    counts = dataset.rows("SELECT token, sum(n) FROM result GROUP BY token")
    assert counts == dataset.rows(
        f"SELECT token, count(*) FROM ({TOKENS_SQL}) GROUP BY token"
    )
    assert not dataset.rows("""
        SELECT token FROM result
        WHERE epoch_ms(window_start) % 5000 != 0 OR window_start < now() - INTERVAL 10 MINUTE
    """)


def test_live_buckets_sum_exactly_the_readings_before_each_flush(dataset):
    result = dataset.run(partial(live_arrival_buckets, pace=FAST_PACE))
    checks = dataset.rows("""
        WITH before AS (
            SELECT
                reading_id AS released_by,
                num % 2 AS parity,
                sum(num) OVER (PARTITION BY num % 2 ORDER BY arrival, reading_id) - num AS expected
            FROM readings
        )
        SELECT sum(total) OVER (PARTITION BY parity ORDER BY bucket_no) = expected
        FROM result JOIN before USING (parity, released_by)
    """)
    assert result.num_rows >= 3
    assert checks == [(True,)] * result.num_rows


def test_live_watermark_sums_flush_on_every_marker_without_data_loss(dataset):
    dataset.run(partial(live_watermark_sums, pace=FAST_PACE))
    trigger_ids = dataset.rows(
        "SELECT DISTINCT released_by FROM result WHERE released_by NOTNULL"
    )
    markers_sql = "SELECT reading_id FROM timed_readings WHERE num IN (9, 10) AND event_ms IS NOT NULL"
    assert trigger_ids == dataset.rows(markers_sql)
    # Each parity's flushed total is a prefix sum of its readings, through at least its last marker.
    assert dataset.rows("SELECT DISTINCT parity FROM result") == dataset.rows("""
        WITH prefixes AS (
            SELECT
                num % 2 AS parity,
                sum(num) OVER feed AS total,
                count_if(num IN (9, 10)) OVER feed AS markers
            FROM timed_readings
            WHERE num IS NOT NULL AND event_ms IS NOT NULL
            WINDOW feed AS (PARTITION BY num % 2 ORDER BY arrival, reading_id)
        ),
        tails AS (FROM prefixes QUALIFY markers = max(markers) OVER (PARTITION BY parity))
        SELECT DISTINCT parity
        FROM (SELECT parity, sum(total) AS total FROM result GROUP BY parity)
        JOIN tails USING (parity, total)
    """)


def test_live_alerts_skip_pairs_exceeding_processing_time_timeout(spark, tmp_path):
    rows = [
        (1, 1, 0.5),
        (2, 2, 0.5),
        (3, 2, 600.0),
        (4, 3, 0.5),
        (5, 3, 600.0),
        (6, 1, 600.0),
    ]
    payments = [
        (record_id, account_id, None, at(0), amount)
        for record_id, account_id, amount in rows
    ]
    write_table(tmp_path / "payments.parquet", PAYMENTS, payments)
    schedule = ReplaySchedule(2, timedelta(seconds=2))
    rule = FraudRule(within=timedelta(seconds=1))
    assert collect_sorted_rows(
        live_fraud_alerts(spark, tmp_path, schedule, rule), "record_id"
    ) == [(3,), (5,)]


def test_backfill_emits_running_sums_in_order_across_batches(dataset):
    dataset.run(ordered_backfill_job)
    assert dataset.rows(
        "SELECT reading_id, source_id, total FROM result"
    ) == dataset.rows(
        """
        SELECT reading_id, source_id,
            sum(coalesce(num, 0)) OVER (PARTITION BY source_id ORDER BY arrival, reading_id)
        FROM readings WHERE source_id IS NOT NULL
    """
    )
    [[batch_ids]] = dataset.rows("""
        SELECT list(batch_no ORDER BY arrival, reading_id)
        FROM result JOIN readings USING (reading_id)
    """)
    assert batch_ids == sorted(batch_ids) and len(set(batch_ids)) > 1
