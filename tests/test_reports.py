"""Test the reports with parameters that differ from those of the predefined queries."""

from datetime import timedelta

import pytest

from tests.support import at, collect_sorted_rows
from tidemark.plans.fraud.audits import (
    backtest_rules,
    find_probe_runs,
    aggregate_post_alert_payments,
)
from tidemark.plans.fraud.rule import FraudRule
from tidemark.plans.readings.lateness import backtest_watermark_delays
from tidemark.plans.spend.accuracy import backtest_publish_delays
from tidemark.plans.spend.curves import find_spikes
from tidemark.sources.tables import FRAUD_REVIEWS, PAYMENTS, TIMED_READINGS

RULE = FraudRule(small_below=2.5, large_above=50, within=timedelta(seconds=20))


@pytest.fixture
def payments(spark):
    """Build one account's payments from (second, amount) pairs, with a 10-second arrival delay."""
    history = [
        (0, 2.0),
        (20, 2.0),
        (30, 0.25),
        (40, 60.0),
        (50, 2.0),
        (60, 70.0),
        (3595, 3.75),
    ]
    rows = [
        (record_id, 1, at(second), at(second + 10), amount)
        for record_id, (second, amount) in enumerate([*history, (7200, 280.01)])
    ]
    return spark.createDataFrame(rows, PAYMENTS.schema)


def test_find_probe_runs_accepts_custom_min_probes(payments):
    runs_df = find_probe_runs(payments, RULE, min_probes=1)
    assert collect_sorted_rows(runs_df, "record_id", "probes", "first_probe_id") == [
        (3, 2, 1),
        (5, 1, 4),
    ]


def test_post_alert_horizon_is_exclusive(payments):
    post_alert_df = aggregate_post_alert_payments(
        payments, RULE, horizon=timedelta(seconds=20)
    )
    assert collect_sorted_rows(
        post_alert_df, "record_id", "later_n", "later_total"
    ) == [(3, 1, 2.0), (5, 0, 0.0)]


def test_rule_backtest_accepts_fractional_thresholds(spark, payments):
    review_rows = [
        (3, at(0), False),
        (3, at(1), True),
        (5, at(0), False),
        (5, at(1), None),
    ]
    reviews_df = spark.createDataFrame(review_rows, FRAUD_REVIEWS.schema)
    backtest_df = backtest_rules(payments, reviews_df, [0.25, 0.5, 3], [50], [20])
    assert collect_sorted_rows(
        backtest_df, "small_below", "alerts", "confirmed", "refuted"
    ) == [
        (0.25, 0, 0, 0),
        (0.5, 1, 1, 0),
        (3, 2, 1, 1),
    ]


def test_find_spikes_accepts_custom_factor(payments):
    assert collect_sorted_rows(find_spikes(payments, 2, min_earlier_hours=1)) == [
        (1, at(7200), 280.01, 1, 140)
    ]
    assert collect_sorted_rows(find_spikes(payments, 3, min_earlier_hours=1)) == []


def test_payment_arriving_exactly_at_publish_deadline_is_missed(payments):
    assert collect_sorted_rows(backtest_publish_delays(payments, [5, 6])) == [
        (5, 2, 1, 1),
        (6, 2, 0, 0),
    ]


def test_watermark_backtest_accepts_single_delay(spark):
    rows = [
        (n, 1, at(n), 1, event_ms)
        for n, event_ms in enumerate([25, 20, 19, 9, 3, None])
    ]
    readings_df = spark.createDataFrame(rows, TIMED_READINGS.schema)
    assert collect_sorted_rows(
        backtest_watermark_delays(readings_df, [5], width_ms=10)
    ) == [(5, 5, 3, 3, 2)]
