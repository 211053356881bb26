"""Streaming fraud alert jobs that use the recorded arrival time as their time column."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import add_duration
from tidemark.operators.rows import split_by
from tidemark.plans.fraud.rule import (
    ACCOUNT_PAYMENTS,
    DEFAULT_RULE,
    FraudRule,
    account_payments,
)
from tidemark.plans.payments.ingest import QUARANTINE_OUTPUT, parse_payment_lines
from tidemark.sinks.folders import Output
from tidemark.sources.feeds import read_feed
from tidemark.sources.tables import PAYMENT_LINES, PAYMENTS
from tidemark.streaming.backfill import BackfillSource
from tidemark.streaming.replay import replay_in_order
from tidemark.streaming.runs import StreamRun, has_started
from tidemark.streaming.stateful import drop_exact_duplicates, resolve_pair_outcomes
from tidemark.streaming.steps import SEED_BATCH, MicroBatch, process_micro_batches

ALERTS = Output("alerts", "record_id bigint, account_id bigint, alerted_at timestamp")
EXPIRED_PAYMENTS = Output(
    "expired", "record_id bigint, account_id bigint, expired_at timestamp"
)
PHASED_ALERTS = Output(
    "alerts",
    "record_id bigint, account_id bigint, small_record_id bigint, phase string",
)
LINE_ALERTS = Output(
    "alerts", "line_id bigint, account_id bigint, amount double, small_line_id bigint"
)

HANDOVER_TIME = datetime(2024, 1, 8, tzinfo=UTC)


def select_alerts(outcomes: DataFrame) -> DataFrame:
    """Filter small-payment outcomes to matches and project them to the ``ALERTS`` schema."""
    matched = outcomes.filter("outcome = 'matched'")
    return matched.selectExpr(
        "next.record_id", "account_id", "next.arrival AS alerted_at"
    )


def run_fraud_alerts(
    spark: SparkSession, run: StreamRun, rule: FraudRule = DEFAULT_RULE
) -> None:
    """Stream a payment feed and write fraud alerts and expired small payments.

    A small payment stays in state until the account's next payment or until it times out. Time
    advances with the latest arrival across all accounts, so idle accounts' payments also expire.
    """
    pattern = rule.pattern()
    expired_at = add_duration(F.col("arrival"), rule.within)

    def process_batch(payments: DataFrame, batch: MicroBatch) -> None:
        outcomes = resolve_pair_outcomes(payments, batch, pattern)
        expired = outcomes.filter("outcome = 'expired'")
        batch.emit(ALERTS, select_alerts(outcomes))
        batch.emit(EXPIRED_PAYMENTS, expired.withColumn("expired_at", expired_at))

    process_micro_batches(
        account_payments(read_feed(spark, PAYMENTS, run)),
        process_batch,
        run,
        order=pattern.order,
    )


def run_fraud_handover(
    spark: SparkSession,
    run: StreamRun,
    history: str,
    switch_time: datetime,
    rule: FraudRule = DEFAULT_RULE,
) -> None:
    """Backfill fraud alerts from history before ``switch_time``, then continue from the feed.

    The history is processed as a single batch, and its pending small payments initialize the
    streaming state. Once the stream has started, the history is never read again.
    """
    pattern = rule.pattern()
    cutover = F.lit(switch_time)
    is_history = F.col("arrival") < cutover
    phase = F.when(F.col("next.arrival") < cutover, "history").when(
        is_history, "handover"
    )
    alert_columns = [
        "next.record_id",
        "account_id",
        F.col("record_id").alias("small_record_id"),
        phase.otherwise("live").alias("phase"),
    ]

    def process_batch(payments: DataFrame, batch: MicroBatch) -> None:
        outcomes = resolve_pair_outcomes(payments, batch, pattern)
        batch.emit(
            PHASED_ALERTS, outcomes.filter("outcome = 'matched'").select(*alert_columns)
        )

    if not has_started(spark, run):
        with MicroBatch(spark, run, SEED_BATCH) as seed_batch:
            process_batch(
                account_payments(PAYMENTS.read(spark, history)).filter(is_history),
                seed_batch,
            )
    live_payments = account_payments(read_feed(spark, PAYMENTS, run)).filter(
        ~is_history
    )
    process_micro_batches(live_payments, process_batch, run, order=pattern.order)


def run_line_feed_alerts(
    spark: SparkSession, run: StreamRun, rule: FraudRule = DEFAULT_RULE
) -> None:
    """Parse and deduplicate raw payment lines, quarantine invalid ones and alert on the rest."""
    pattern = rule.pattern(PAYMENT_LINES.arrival_order)
    alert_columns = [
        "next.line_id",
        "account_id",
        "next.amount",
        "line_id AS small_line_id",
    ]

    def process_batch(lines: DataFrame, batch: MicroBatch) -> None:
        deduplicated = drop_exact_duplicates(lines, batch, PAYMENT_LINES.arrival_order)
        valid, invalid = split_by(deduplicated, F.expr("status = 'ok'"))
        payments = valid.select("line_id", "arrival", "account_id", "amount")
        outcomes = resolve_pair_outcomes(payments, batch, pattern, keep=["amount"])
        batch.emit(
            LINE_ALERTS,
            outcomes.filter("outcome = 'matched'").selectExpr(*alert_columns),
        )
        batch.emit(QUARANTINE_OUTPUT, invalid)

    lines = parse_payment_lines(read_feed(spark, PAYMENT_LINES, run))
    process_micro_batches(lines, process_batch, run, order=pattern.order)


def fraud_detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return large payments that directly follow an account's small payment within a minute."""
    run = replay_in_order(spark, data_dir, ACCOUNT_PAYMENTS, run_fraud_alerts)
    return ALERTS.read(spark, run.output)


def stream_expired_small_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return small payments whose one-minute timeout elapsed before the account's next payment."""
    run = replay_in_order(spark, data_dir, ACCOUNT_PAYMENTS, run_fraud_alerts)
    return EXPIRED_PAYMENTS.read(spark, run.output)


def fraud_history_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all alerts with their phase: history, live, or handover (spanning the cutover)."""
    job = partial(
        run_fraud_handover, history=PAYMENTS.path(data_dir), switch_time=HANDOVER_TIME
    )
    is_live = F.col("arrival") >= F.lit(HANDOVER_TIME)
    live_source = BackfillSource(
        PAYMENTS, prune=lambda payments: account_payments(payments).filter(is_live)
    )
    run = replay_in_order(spark, data_dir, live_source, job)
    return PHASED_ALERTS.read(spark, run.output)


def stream_line_feed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised on valid lines of the raw payment feed."""
    run = replay_in_order(spark, data_dir, PAYMENT_LINES, run_line_feed_alerts)
    return LINE_ALERTS.read(spark, run.output)
