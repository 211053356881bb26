"""Track each fraud alert until an analyst resolves it or it becomes overdue."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import DAY, add_duration
from tidemark.operators.rows import split_by
from tidemark.plans.fraud.rule import (
    ACCOUNT_PAYMENTS,
    DEFAULT_RULE,
    FraudRule,
    account_payments,
)
from tidemark.sinks.folders import Output
from tidemark.sources.feeds import read_feed
from tidemark.sources.tables import FRAUD_REVIEWS, PAYMENTS
from tidemark.streaming.backfill import BackfillSource
from tidemark.streaming.replay import replay_in_order
from tidemark.streaming.runs import StreamRun
from tidemark.streaming.stateful import align_feeds, resolve_pair_outcomes
from tidemark.streaming.steps import MicroBatch, process_micro_batches

OUTCOMES = Output(
    "outcomes",
    "record_id bigint, account_id bigint, status string, decided_at timestamp",
)


def run_alert_reviews(
    spark: SparkSession,
    run: StreamRun,
    reviews: str,
    rule: FraudRule = DEFAULT_RULE,
    patience: timedelta = DAY,
) -> None:
    """Resolve each alert with its earliest verdict, or mark it overdue after ``patience`` elapses.

    ``reviews`` is the review feed's directory. Alerts and reviews are joined only once both feeds
    have passed their timestamps, so reviews can then be discarded, whichever feed is ahead.
    """
    pattern = rule.pattern()
    is_payment = F.col("feed") == PAYMENTS.name
    deadline = add_duration(F.col("arrival"), patience)
    in_window = (F.col("reviewed_at") >= F.col("arrival")) & (
        F.col("reviewed_at") < deadline
    )
    first_verdict = F.min(
        F.when(in_window, F.expr("struct(reviewed_at, NOT is_fraud AS clears)"))
    )
    status = F.when(F.isnull("verdict"), "overdue").when(
        F.col("verdict.clears"), "refuted"
    )
    outcome_columns = {
        "status": status.otherwise("confirmed"),
        "decided_at": F.col("verdict.reviewed_at"),
    }

    def process_batch(df: DataFrame, batch: MicroBatch) -> None:
        payments, review_events = split_by(df, is_payment)
        matches = resolve_pair_outcomes(
            payments.drop("is_fraud"), batch, pattern
        ).filter("outcome = 'matched'")
        new_alerts = matches.select(
            "feed", "next.record_id", "account_id", "next.arrival"
        )
        events = new_alerts.unionByName(
            review_events.dropna(subset="is_fraud"), allowMissingColumns=True
        )
        alerts, verdicts = split_by(align_feeds(events, batch, "arrival"), is_payment)

        pending = batch.resume(
            "waiting", alerts.select("record_id", "account_id", "arrival")
        )
        verdicts = verdicts.selectExpr(
            "reviewed AS record_id", "arrival reviewed_at", "is_fraud"
        )
        joined = pending.join(verdicts.distinct(), "record_id", "left")
        joined = batch.cache(
            joined.groupBy(*pending.columns).agg(first_verdict.alias("verdict"))
        )
        is_resolved = (
            F.isnotnull("verdict")
            | (deadline <= batch.reached)
            | F.lit(batch.ends_input)
        )
        resolved, unresolved = split_by(joined, is_resolved)
        batch.carry("waiting", unresolved.drop("verdict"))
        batch.emit(OUTCOMES, resolved.withColumns(outcome_columns))

    payments = account_payments(read_feed(spark, PAYMENTS, run))
    # Use the review time as its arrival. Rename the payment ID, as it is not a review sort key.
    review_events = read_feed(spark, FRAUD_REVIEWS, run, reviews).toDF(
        "reviewed", "arrival", "is_fraud"
    )
    combined_feeds = payments.withColumn("feed", F.lit(PAYMENTS.name)).unionByName(
        review_events.withColumn("feed", F.lit(FRAUD_REVIEWS.name)),
        allowMissingColumns=True,
    )
    feed_names = PAYMENTS.name, FRAUD_REVIEWS.name
    process_micro_batches(
        combined_feeds,
        process_batch,
        run,
        order=PAYMENTS.arrival_order,
        feeds=feed_names,
    )


def alert_review_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each alert as confirmed, refuted or overdue, using verdicts made within a day."""
    reviews = BackfillSource(FRAUD_REVIEWS)
    run = replay_in_order(
        spark, data_dir, ACCOUNT_PAYMENTS, run_alert_reviews, reviews=reviews
    )
    return OUTCOMES.read(spark, run.output)
