"""Deliver fraud alerts to a custom sink, such as a watch list writer."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.fraud.alerts import ALERTS, select_alerts
from tidemark.plans.fraud.rule import (
    ACCOUNT_PAYMENTS,
    DEFAULT_RULE,
    FraudRule,
    account_payments,
)
from tidemark.sinks.merged_table import MergedTable, make_key_aggregator
from tidemark.sources.feeds import read_feed
from tidemark.sources.tables import PAYMENTS
from tidemark.storage import create_scratch_folder
from tidemark.streaming.replay import replay_in_order
from tidemark.streaming.runs import StreamRun
from tidemark.streaming.stateful import resolve_pair_outcomes
from tidemark.streaming.steps import MicroBatch, BatchWriter, process_micro_batches


class WatchListWriter:
    """Upserts alerts into a table with one row per account. Writes are idempotent per batch."""

    def __init__(self, spark: SparkSession, path: str):
        schema = """
            account_id bigint, alerts bigint, first_alerted_at timestamp,
            last struct<alerted_at: timestamp, record_id: bigint>
        """
        aggregator = make_key_aggregator(
            ["account_id"],
            F.sum("alerts").alias("alerts"),
            F.min("first_alerted_at").alias("first_alerted_at"),
            F.max("last").alias("last"),
        )
        self._table = MergedTable(spark, path, schema, aggregator)

    def __call__(self, alerts: DataFrame, batch_id: int) -> None:
        first_last_exprs = (
            "alerted_at AS first_alerted_at",
            "struct(alerted_at, record_id) AS last",
        )
        self._table.merge(
            batch_id, alerts.selectExpr("account_id", "1L AS alerts", *first_last_exprs)
        )

    def read(self) -> DataFrame:
        last_alert_exprs = (
            "last.alerted_at AS last_alerted_at",
            "last.record_id AS last_record_id",
        )
        return self._table.read().selectExpr(
            "account_id", "alerts", "first_alerted_at", *last_alert_exprs
        )


def run_alerts_to_writer(
    spark: SparkSession,
    run: StreamRun,
    writer: BatchWriter,
    rule: FraudRule = DEFAULT_RULE,
) -> None:
    """Stream a payment feed and pass each micro-batch's alerts and batch ID to ``writer``.

    After a stop or a writer failure, the incomplete batch is retried with the same ID and alerts.
    The job writes no output of its own, so ``run.output`` may be None.
    """
    pattern = rule.pattern()

    def process_batch(payments: DataFrame, batch: MicroBatch) -> None:
        alerts = select_alerts(resolve_pair_outcomes(payments, batch, pattern))
        batch.hand_over(writer, ALERTS.conform(alerts))

    process_micro_batches(
        account_payments(read_feed(spark, PAYMENTS, run)),
        process_batch,
        run,
        order=pattern.order,
    )


def run_watch_list(spark: SparkSession, run: StreamRun) -> None:
    """Maintain a watch list of accounts that have triggered fraud alerts."""
    run_alerts_to_writer(spark, run, WatchListWriter(spark, f"{run.output}/watch_list"))


def user_sink_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all payments and return the resulting watch list."""
    writer = WatchListWriter(spark, create_scratch_folder(spark, "watch-list"))
    job = partial(run_alerts_to_writer, writer=writer)
    replay_in_order(spark, data_dir, ACCOUNT_PAYMENTS, job)
    return writer.read()
