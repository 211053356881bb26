"""Evaluate the fraud scoring and spend forecast models on held-out data."""

import os
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import Dataset, at, collect_sorted_rows, write_table
from tidemark.plans.catalog import load_reference_sql
from tidemark.plans.fraud import score_model
from tidemark.plans.fraud.alerts import fraud_detection_job
from tidemark.plans.spend.forecast import (
    FORECAST_CUTOFF,
    forecast_spend,
    hourly_spend_forecast,
)
from tidemark.plans.spend.report import clean_payments
from tidemark.sources.tables import FRAUD_REVIEWS, PAYMENTS

HELD_OUT_AUC_SQL = """
    WITH labelled AS (
        SELECT any_value(score) AS score, max(is_fraud) AS is_fraud
        FROM result JOIN fraud_reviews USING (record_id)
        GROUP BY record_id
    )
    SELECT avg((sign(fraud.score - genuine.score) + 1) / 2)
    FROM labelled AS fraud JOIN labelled AS genuine ON fraud.is_fraud AND NOT genuine.is_fraud
"""


def score(spark, folder, payments, reviews):
    folder.mkdir()
    score_model.run_fraud_scoring(
        spark,
        write_table(folder / "payments", PAYMENTS, payments),
        write_table(folder / "reviews", FRAUD_REVIEWS, reviews),
        str(folder / "output"),
        cutoff=at(100),
    )
    return dict(collect_sorted_rows(score_model.SCORES.read(spark, folder / "output")))


def test_each_payment_from_cutoff_onward_is_scored_once(dataset):
    dataset.run(score_model.fraud_score_model)
    scored_ids = dataset.rows(
        "SELECT record_id FROM result WHERE score BETWEEN 0 AND 1"
    )
    assert scored_ids == dataset.rows(
        "SELECT record_id FROM payments WHERE arrival >= '2024-01-11'"
    )


def test_held_out_auc_meets_threshold_and_matches_reported_auc(spark, sample, tmp_path):
    input_paths = PAYMENTS.path(sample.folder), FRAUD_REVIEWS.path(sample.folder)
    score_model.run_fraud_scoring(
        spark, *input_paths, str(tmp_path), score_model.TRAINING_CUTOFF
    )
    sample.run(lambda session, _: score_model.SCORES.read(session, tmp_path))
    [(auc,)] = sample.rows(HELD_OUT_AUC_SQL)
    assert auc >= 0.9
    assert score_model.QUALITY.read(spark, tmp_path).first().auc == pytest.approx(auc)


def test_score_bands_cover_all_scored_payments_and_labels(sample):
    sample.run(score_model.fraud_score_bands)
    totals = sample.rows(
        "SELECT sum(n), sum(frauds), sum(genuine), sum(missed_by_rule) FROM result"
    )
    assert totals == sample.rows(f"""
        WITH labels AS (SELECT record_id, max(is_fraud) AS fraud FROM fraud_reviews GROUP BY ALL),
        alerts AS ({load_reference_sql(fraud_detection_job)})
        SELECT count(*), count_if(fraud), count_if(NOT fraud), count_if(fraud AND alerted_at ISNULL)
        FROM payments LEFT JOIN labels USING (record_id) LEFT JOIN alerts USING (record_id)
        WHERE arrival >= '2024-01-11'
    """)
    fraud_rates = dict(
        sample.rows("SELECT score_from, frauds / (frauds + genuine) FROM result")
    )
    assert fraud_rates[0.0] < 0.1 and fraud_rates[0.9] > 0.8


def test_scores_have_no_leakage_from_future_payments_or_held_out_labels(
    spark, tmp_path
):
    payments = [
        (n, n % 3, None, at(10 * n), [0.5, 900.0, 20.0, 30.0][n % 4]) for n in range(20)
    ]
    reviews = [(n, at(0), n % 4 < 2) for n in range(20)]
    scores_with_future = score(spark, tmp_path / "all", payments, reviews)
    scores_without_future = score(spark, tmp_path / "past", payments[:14], reviews[:10])
    assert scores_without_future == pytest.approx(
        {n: scores_with_future[n] for n in range(10, 14)}
    )


@pytest.mark.parametrize("verdict", [None, False, True])
def test_scoring_handles_single_class_or_missing_labels(spark, tmp_path, verdict):
    payments = [(1, 1, at(0), at(0), 5.0), (2, None, None, at(100), None)]
    scores = score(spark, tmp_path / "run", payments, [(1, at(0), verdict)])
    assert list(scores) == [2] and 0 <= scores[2] <= 1


@pytest.mark.parametrize("size, greatest_ratio", [("sf0.01", 1.0), ("sf0.1", 0.75)])
def test_forecast_outperforms_previous_week_mean_baseline(spark, size, greatest_ratio):
    dataset = Dataset(spark, Path(os.environ["TEST_DATA_DIR"]) / size)
    assert dataset.run(hourly_spend_forecast).num_rows == 48
    [(forecast_mae, baseline_mae)] = dataset.rows("""
        WITH kept AS (FROM payments WHERE account_id NOTNULL AND ts NOTNULL AND isfinite(amount)),
        actuals AS (
            SELECT date_trunc('hour', ts) AS hour_start, sum(amount) AS actual FROM kept GROUP BY 1
        ),
        baseline AS (
            SELECT sum(amount) / 168 FROM kept
            WHERE arrival < '2024-01-13' AND ts >= '2024-01-06' AND ts < '2024-01-13'
        )
        SELECT
            avg(abs(forecast - coalesce(actual, 0))),
            avg(abs((FROM baseline) - coalesce(actual, 0)))
        FROM result LEFT JOIN actuals USING (hour_start)
    """)
    assert forecast_mae < greatest_ratio * baseline_mae


def test_forecast_learns_seasonality_and_ignores_isolated_and_post_cutoff_payments(
    spark,
):
    def seasonal_spend(time):
        return (10.0 + time.hour) * (2 if time.weekday() == 5 else 1)

    hours = [FORECAST_CUTOFF - timedelta(hours=lag) for lag in range(1, 4 * 168 + 1)]
    isolated_event_time = FORECAST_CUTOFF - timedelta(weeks=5)
    rows = [(0, 1, time, time, seasonal_spend(time)) for time in hours] + [
        (0, 1, isolated_event_time, hours[-1], 1.0),
        (0, 1, hours[0], FORECAST_CUTOFF, 1e6),
    ]
    forecast_df = forecast_spend(
        spark.createDataFrame(rows, PAYMENTS.schema), FORECAST_CUTOFF
    )
    predicted = dict(collect_sorted_rows(forecast_df.filter(F.col("forecast") >= 0)))
    future_hours = [FORECAST_CUTOFF + timedelta(hours=offset) for offset in range(48)]
    assert predicted == pytest.approx(
        {time: seasonal_spend(time) for time in future_hours}, rel=0.02
    )


def test_forecast_treats_low_weekend_volume_as_seasonality_not_outage(spark):
    payments_df = PAYMENTS.load(spark, Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
    downsampled_df = clean_payments(payments_df).filter(
        "weekday(ts) < 5 OR pmod(xxhash64(record_id), 10) < 3"
    )
    grouped = downsampled_df.groupBy(
        F.date_trunc("hour", "ts"), F.col("arrival") < F.lit(FORECAST_CUTOFF)
    )
    actual, baseline = Counter(), 0
    for hour, arrived_before_cutoff, total in collect_sorted_rows(
        grouped.sum("amount")
    ):
        actual[hour] += total
        if (
            arrived_before_cutoff
            and FORECAST_CUTOFF - timedelta(weeks=1) <= hour < FORECAST_CUTOFF
        ):
            baseline += total / 168
    forecast = collect_sorted_rows(forecast_spend(downsampled_df, FORECAST_CUTOFF))
    total_abs_error = sum(abs(value - actual[hour]) for hour, value in forecast)
    assert total_abs_error <= 0.75 * sum(
        abs(baseline - actual[hour]) for hour, _ in forecast
    )


def test_forecast_uses_ninth_week_of_history_and_is_robust_to_an_outlier(spark):
    def forecast_total(ninth_week_amount, *extra_amounts):
        hours = [
            FORECAST_CUTOFF - timedelta(hours=lag) for lag in range(1, 9 * 168 + 1)
        ]
        amounts = [
            100.0 + lag % 5 if lag < 8 * 168 else ninth_week_amount
            for lag in range(9 * 168)
        ]
        rows = [
            (0, 1, time, time, amount)
            for time, amount in zip(hours * 2, [*amounts, *extra_amounts])
        ]
        forecast_df = forecast_spend(
            spark.createDataFrame(rows, PAYMENTS.schema), FORECAST_CUTOFF
        )
        return sum(value for _, value in collect_sorted_rows(forecast_df))

    baseline_total = forecast_total(102.0)
    assert forecast_total(104.0) > baseline_total * 1.0005
    assert forecast_total(102.0, 1e7) == pytest.approx(baseline_total, rel=0.02)
