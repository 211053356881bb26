"""Tests that jobs with two input feeds produce the same results regardless of which one lags."""

import pytest

from tests.support import Feed, at, collect_sorted_rows, count_stored_rows
from tidemark.plans.fraud.reviews import OUTCOMES, run_alert_reviews
from tidemark.plans.payments.feeds import (
    FEED_ALERTS_OUTPUT,
    FEED_QUARANTINE_OUTPUT,
    read_feeds_report,
    run_payment_feeds,
)
from tidemark.sources.tables import FRAUD_REVIEWS, PAYMENT_LINES, PAYMENTS
from tidemark.streaming.steps import MicroBatch

SECONDS_PER_DAY = 86_400


@pytest.fixture
def second(spark, tmp_path_factory):
    return Feed(spark, tmp_path_factory.mktemp("second"))


def test_line_from_lagging_feed_is_ordered_between_typed_payments(spark, feed, second):
    feed.land(PAYMENTS, (1, 7, at(0), at(0), 20.0), (2, 7, at(9), at(9), 600.0))
    feed.land(PAYMENTS, (3, None, at(9), at(30), 1.0))
    run_payment_feeds(spark, feed.run, second.run.input)
    assert collect_sorted_rows(read_feeds_report(spark, feed.run.output)) == []

    event_ms = round(at(0).timestamp() * 1000)
    malformed_line = (3, at(20), "made-up junk")
    second.land(
        PAYMENT_LINES,
        (1, at(0), f"007,{event_ms},20"),
        (2, at(5), f"7,{event_ms},0.5"),
        malformed_line,
    )
    run_payment_feeds(spark, feed.run, second.run.input)
    assert feed.delivered(FEED_ALERTS_OUTPUT) == [("payments", 2, 7, at(9))]

    feed.lose_last_commit()
    second.land(PAYMENT_LINES, malformed_line)
    run_payment_feeds(spark, feed.last_run, second.run.input)
    assert collect_sorted_rows(read_feeds_report(spark, feed.run.output)) == [
        (7, at(0), 3, 620.5, 1)
    ]
    assert feed.delivered(FEED_QUARANTINE_OUTPUT, "feed", "id") == [
        ("payment_lines", 3),
        ("payments", 3),
    ]


def test_deduplicates_rows_and_caches_only_small_payments(
    spark, feed, second, slicing, monkeypatch
):
    original_cache = MicroBatch.cache
    cached_row_counts = []

    def counting_cache(batch, df):
        cached_row_counts.append(original_cache(batch, df).count())
        return df

    monkeypatch.setattr(MicroBatch, "cache", counting_cache)
    regular_payments = [(n, 7, at(n), at(n), 2.0) for n in range(30)]
    small_payment = (30, 7, at(30), at(30), 0.0)
    invalid_payment = (31, None, at(31), at(31), 2.0)
    feed.land(PAYMENTS, *regular_payments, *[small_payment, invalid_payment] * 2)
    event_ms = round(at(30).timestamp() * 1000)
    # These lines, including the malformed one, are synthetic test data.
    lines = [
        (1, at(32), f"7,{event_ms},-0"),
        (2, at(33), f"7,{event_ms},600"),
        (3, at(34), "made-up junk"),
    ]
    second.land(PAYMENT_LINES, *lines * 10)
    run_payment_feeds(spark, feed.last_run, second.run.input)

    assert collect_sorted_rows(read_feeds_report(spark, feed.run.output)) == [
        (7, at(0), 32, 660.0, 1)
    ]
    assert feed.delivered(FEED_ALERTS_OUTPUT) == [("payment_lines", 2, 7, at(33))]
    assert feed.delivered(FEED_QUARANTINE_OUTPUT, "feed", "id") == [
        ("payment_lines", 3),
        ("payments", 31),
    ]
    assert cached_row_counts == [1]
    assert count_stored_rows(f"{feed.run.restart}/working") == 0


def test_alert_stays_pending_until_reviewed_or_both_feeds_pass_deadline(
    spark, feed, second
):
    small_payments = [(10 + n, n, None, at(n), 0.5) for n in (1, 2, 3)]
    feed.land(
        PAYMENTS, *small_payments, *((n, n, None, at(n + 5), 600.0) for n in (1, 2, 3))
    )
    feed.land(PAYMENTS, (20, 9, None, at(100), 5.0))
    reviews = [
        (1, at(6), False),
        (1, at(6), True),
        (2, at(6), True),
        (3, at(SECONDS_PER_DAY + 7), False),
    ]
    second.land(FRAUD_REVIEWS, *reviews)
    run_alert_reviews(spark, feed.run, second.run.input)
    assert feed.delivered(OUTCOMES) == [(1, 1, "confirmed", at(6))]
    assert feed.carried("waiting", "record_id") == [(2,), (3,)]
    assert feed.carried("ahead", "reviewed") == [(3,)]

    feed.land(PAYMENTS, (21, 9, None, at(2 * SECONDS_PER_DAY), 5.0))
    run_alert_reviews(spark, feed.run, second.run.input)
    assert feed.delivered(OUTCOMES)[1:] == [(2, 2, "overdue", None)]

    run_alert_reviews(spark, feed.last_run, second.run.input)
    assert feed.delivered(OUTCOMES)[2:] == [(3, 3, "refuted", at(SECONDS_PER_DAY + 7))]
    assert feed.carried("waiting") == feed.carried("ahead") == []
