"""Merge and deduplicate the typed and raw payment feeds to produce a spend report and alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.money import from_cents, is_finite, to_cents
from tidemark.functions.times import HOUR, floor_time
from tidemark.operators.rows import split_by
from tidemark.plans.fraud.rule import DEFAULT_RULE, FraudRule
from tidemark.plans.payments.ingest import parse_payment_lines
from tidemark.plans.payments.routing import PAYMENT_NATURAL_KEY, DEDUP_WINDOW
from tidemark.sinks.folders import Output
from tidemark.sinks.merged_table import MergedTable, make_key_aggregator
from tidemark.sources.feeds import read_feed
from tidemark.sources.tables import PAYMENT_LINES, PAYMENTS
from tidemark.streaming.backfill import BackfillSource
from tidemark.streaming.replay import replay_in_order
from tidemark.streaming.runs import StreamRun
from tidemark.streaming.stateful import (
    align_feeds,
    deduplicate_within_interval,
    resolve_pair_outcomes,
)
from tidemark.streaming.steps import MicroBatch, process_micro_batches

FEED_ALERTS_OUTPUT = Output(
    "alerts", "feed string, id bigint, account_id bigint, alerted_at timestamp"
)
FEED_QUARANTINE_OUTPUT = Output(
    "quarantine", "feed string, id bigint, arrival timestamp, status string"
)

FEEDS = (PAYMENTS.name, PAYMENT_LINES.name)
# When arrival times tie, typed payments sort before raw lines.
MERGED_ORDER = ("arrival", "is_line", "id")
# Exact duplicates are dropped too. Numbering them lets a heavily duplicated row span tasks.
DEDUP_ORDER = (*MERGED_ORDER, "copy")
# Put ``ts`` first: sorting is fastest when the leading column decides most comparisons.
DEDUP_KEYS = sorted(PAYMENT_NATURAL_KEY, key=lambda name: name != "ts")


def run_payment_feeds(
    spark: SparkSession, run: StreamRun, lines: str, rule: FraudRule = DEFAULT_RULE
) -> None:
    """Merge typed payments and raw lines, deduplicate, update the spend report and emit alerts.

    ``lines`` is the raw feed's directory. Rows are buffered until both feeds have advanced past
    them, so the feeds may run at different rates. Invalid rows are quarantined with the reason.
    """
    report = _report_table(spark, run.output)
    pattern = rule.pattern(MERGED_ORDER)
    hour_start = floor_time(F.col("ts"), HOUR).alias("hour_start")
    feed_name = F.when(F.col("is_line"), PAYMENT_LINES.name).otherwise(PAYMENTS.name)

    def process_batch(df: DataFrame, batch: MicroBatch) -> None:
        numbered = df.drop("feed").withColumn("copy", F.monotonically_increasing_id())
        aligned = align_feeds(batch.store(numbered), batch, "arrival")
        valid, rejected = split_by(aligned, F.expr("status = 'ok'"))
        deduplicated = deduplicate_within_interval(
            valid, batch, DEDUP_KEYS, DEDUP_ORDER, DEDUP_WINDOW
        )
        payments = batch.store(deduplicated.drop("status", "copy"))
        pairs = resolve_pair_outcomes(
            payments, batch, pattern, ["ts"], whole_batch=False
        )
        alerts = pairs.filter("outcome = 'matched'").select("account_id", "next.*")

        spend_updates = payments.select(
            "account_id", hour_start, F.lit(1), to_cents(F.col("amount")), F.lit(0)
        )
        alert_updates = alerts.select(
            "account_id", hour_start, F.lit(0), F.lit(0), F.lit(1)
        )
        updates = spend_updates.union(alert_updates).toDF(
            "account_id", "hour_start", "n", "cents", "alerts"
        )
        batch.merge(report, updates)
        batch.emit(
            FEED_ALERTS_OUTPUT,
            alerts.withColumns({"feed": feed_name, "alerted_at": F.col("arrival")}),
        )
        batch.emit(
            FEED_QUARANTINE_OUTPUT,
            rejected.drop("copy").distinct().withColumn("feed", feed_name),
        )

    process_micro_batches(
        _union_feeds(spark, run, lines),
        process_batch,
        run,
        order=("arrival", "id"),
        feeds=FEEDS,
    )


def read_feeds_report(spark: SparkSession, output: str) -> DataFrame:
    """Read the spend report that ``run_payment_feeds`` maintains under ``output``."""
    total = from_cents(F.col("cents")).alias("total")
    return (
        _report_table(spark, output)
        .read()
        .select("account_id", "hour_start", "n", total, "alerts")
    )


def payment_feeds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly payment count, spend and alerts per account across both feeds, deduplicated."""
    run = replay_in_order(
        spark,
        data_dir,
        PAYMENTS,
        run_payment_feeds,
        lines=BackfillSource(PAYMENT_LINES),
    )
    return read_feeds_report(spark, run.output)


def _union_feeds(spark: SparkSession, run: StreamRun, lines: str) -> DataFrame:
    status = (
        F.when(F.isnull("account_id"), "bad_account")
        .when(F.isnull("ts"), "bad_time")
        .when(is_finite(F.col("amount")), "ok")
        .otherwise("bad_amount")
    )
    typed = read_feed(spark, PAYMENTS, run).withColumn("status", status)
    parsed = parse_payment_lines(read_feed(spark, PAYMENT_LINES, run, lines))
    typed, parsed = (
        df.select(
            F.lit(table.name).alias("feed"),
            F.lit(table is PAYMENT_LINES).alias("is_line"),
            F.col(table.arrival_order[-1]).alias("id"),
            *("arrival", *PAYMENT_NATURAL_KEY, "status"),
        )
        for df, table in ((typed, PAYMENTS), (parsed, PAYMENT_LINES))
    )
    return typed.unionByName(parsed)


def _report_table(spark: SparkSession, output: str) -> MergedTable:
    sums = (F.sum(name).alias(name) for name in ("n", "cents", "alerts"))
    schema = (
        "account_id bigint, hour_start timestamp, n bigint, cents bigint, alerts bigint"
    )
    combine = make_key_aggregator(["account_id", "hour_start"], *sums)
    return MergedTable(spark, f"{output}/spend_report", schema, combine)
