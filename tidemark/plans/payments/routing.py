"""Streaming jobs that land, split and deduplicate a payment feed."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import HOUR
from tidemark.operators.rows import split_by
from tidemark.plans.fraud.rule import DEFAULT_RULE
from tidemark.sinks.folders import Output
from tidemark.sources.feeds import read_feed, with_processing_time
from tidemark.sources.tables import PAYMENTS
from tidemark.streaming.replay import replay_in_order, replay_in_place
from tidemark.streaming.runs import StreamRun, write_stream
from tidemark.streaming.stateful import deduplicate_within_interval
from tidemark.streaming.steps import (
    MicroBatch,
    write_split_stream,
    process_micro_batches,
)

LANDED_PAYMENTS_OUTPUT = Output(
    "payments", f"{PAYMENTS.schema}, processed_at timestamp"
)
LARGE_PAYMENTS_OUTPUT = Output("large", PAYMENTS.schema)
OTHER_PAYMENTS_OUTPUT = Output("other", PAYMENTS.schema)
DEDUPLICATED_PAYMENTS_OUTPUT = Output("payments", PAYMENTS.schema)

# A resent payment has a new record id and arrival time, but the same values in these columns.
PAYMENT_NATURAL_KEY = ("account_id", "ts", "amount")
DEDUP_WINDOW = HOUR


def run_payment_backfill(spark: SparkSession, run: StreamRun) -> None:
    """Write each new payment exactly once, with its processing timestamp."""
    write_stream(
        with_processing_time(read_feed(spark, PAYMENTS, run)),
        LANDED_PAYMENTS_OUTPUT,
        run,
    )


def run_payment_split(
    spark: SparkSession, run: StreamRun, is_large: Column | None = None
) -> None:
    """Route large and other payments to separate outputs, by default at the fraud threshold."""
    condition = DEFAULT_RULE.is_large() if is_large is None else is_large
    write_split_stream(
        read_feed(spark, PAYMENTS, run),
        condition,
        LARGE_PAYMENTS_OUTPUT,
        OTHER_PAYMENTS_OUTPUT,
        run,
        cheap=True,
    )


def run_resend_filter(
    spark: SparkSession, run: StreamRun, memory: timedelta = DEDUP_WINDOW
) -> None:
    """Deduplicate resent payments so that reports and alerts do not double-count them.

    A payment is a duplicate if its natural key (account, timestamp and amount) was last seen less
    than ``memory`` ago. Payments with an incomplete key cannot be matched and are always kept.
    """
    has_complete_key = F.expr(
        "account_id IS NOT NULL AND ts IS NOT NULL AND amount != double('NaN')"
    )

    def process_batch(payments: DataFrame, batch: MicroBatch) -> None:
        complete, incomplete = split_by(payments, has_complete_key)
        deduplicated = deduplicate_within_interval(
            complete, batch, PAYMENT_NATURAL_KEY, PAYMENTS.arrival_order, memory
        )
        batch.emit(DEDUPLICATED_PAYMENTS_OUTPUT, deduplicated.unionByName(incomplete))

    process_micro_batches(
        read_feed(spark, PAYMENTS, run),
        process_batch,
        run,
        order=PAYMENTS.arrival_order,
    )


def payment_stream_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored payments as a stream and return them with their processing time."""
    run = replay_in_place(spark, data_dir, PAYMENTS, run_payment_backfill)
    return LANDED_PAYMENTS_OUTPUT.read(spark, run.output)


def stream_payment_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with the ``branch`` (large or other) it was routed to."""
    run = replay_in_place(spark, data_dir, PAYMENTS, run_payment_split)
    large, other = (
        branch.read(spark, run.output).withColumn("branch", F.lit(branch.name))
        for branch in (LARGE_PAYMENTS_OUTPUT, OTHER_PAYMENTS_OUTPUT)
    )
    return large.unionByName(other).select(
        "record_id", "branch", "account_id", "amount"
    )


def stream_resend_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments, deduplicated against those seen in the preceding hour."""
    run = replay_in_order(spark, data_dir, PAYMENTS, run_resend_filter)
    return DEDUPLICATED_PAYMENTS_OUTPUT.read(spark, run.output)
