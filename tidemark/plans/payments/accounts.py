"""Streaming jobs for per-account status and active account counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.money import from_cents, to_cents
from tidemark.functions.times import add_duration
from tidemark.plans.fraud.rule import (
    ACCOUNT_PAYMENTS,
    DEFAULT_RULE,
    FraudRule,
    account_payments,
)
from tidemark.sinks.folders import Output
from tidemark.sinks.merged_table import MergedTable, make_key_aggregator
from tidemark.sources.feeds import read_feed
from tidemark.sources.tables import PAYMENTS
from tidemark.streaming.replay import replay_in_order
from tidemark.streaming.runs import StreamRun, write_stream
from tidemark.streaming.stateful import resolve_pair_outcomes
from tidemark.streaming.steps import MicroBatch, process_micro_batches
from tidemark.streaming.windows import with_watermark

ACTIVE_ACCOUNTS_OUTPUT = Output(
    "active_accounts", "grain string, period_start timestamp, n bigint, accounts bigint"
)

# Sketches of 2^14 registers take at most 16 KB and have a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def run_account_status(
    spark: SparkSession, run: StreamRun, rule: FraudRule = DEFAULT_RULE
) -> None:
    """Upsert each account's spend, alert count and pending small payment into the status table."""
    table = _status_table(spark, run.output)
    pattern = rule.pattern()
    armed_until = F.when(rule.is_small(), add_duration(F.col("arrival"), rule.within))
    payment_update_columns = [
        "account_id",
        F.lit(1).alias("n"),
        to_cents(F.col("amount")).alias("cents"),
        F.lit(0).alias("alerts"),
        F.struct("arrival", "record_id", armed_until.alias("armed_until")).alias(
            "latest"
        ),
    ]

    def process_batch(payments: DataFrame, batch: MicroBatch) -> None:
        alerts = resolve_pair_outcomes(payments, batch, pattern).filter(
            "outcome = 'matched'"
        )
        updates = payments.select(*payment_update_columns).unionByName(
            alerts.selectExpr("account_id", "1 AS alerts"), allowMissingColumns=True
        )
        batch.merge(table, updates)

    process_micro_batches(
        account_payments(read_feed(spark, PAYMENTS, run)),
        process_batch,
        run,
        order=pattern.order,
    )


def read_account_status(spark: SparkSession, output: str) -> DataFrame:
    """Read the status table that ``run_account_status`` maintains under ``output``."""
    status = _status_table(spark, output).read()
    return status.select(
        "account_id",
        "n",
        from_cents(F.col("cents")).alias("total"),
        "alerts",
        F.col("latest.arrival").alias("last_arrival"),
        "latest.armed_until",
    )


def run_active_accounts(spark: SparkSession, run: StreamRun) -> None:
    """Write the payment count and approximate distinct account count per UTC hour and day.

    Each window stores one HyperLogLog sketch as state, regardless of account cardinality.
    """
    payments = read_feed(spark, PAYMENTS, run).filter("account_id IS NOT NULL")
    watermarked = with_watermark(
        payments.select("arrival", "account_id"), "arrival", run
    )
    approx_accounts = F.hll_sketch_estimate(
        F.hll_sketch_agg("account_id", HLL_LG_CONFIG_K)
    )
    hourly, daily = (
        watermarked.groupBy(F.window("arrival", f"1 {grain}"))
        .agg(F.count("*").alias("n"), approx_accounts.alias("accounts"))
        .selectExpr(
            f"'{grain}' AS grain", "window.start AS period_start", "n", "accounts"
        )
        for grain in ("hour", "day")
    )
    write_stream(hourly.unionByName(daily), ACTIVE_ACCOUNTS_OUTPUT, run)


def stream_account_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all payments and return each account's final status."""
    run = replay_in_order(spark, data_dir, ACCOUNT_PAYMENTS, run_account_status)
    return read_account_status(spark, run.output)


def stream_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate number of active accounts per arrival hour and day."""
    run = replay_in_order(spark, data_dir, ACCOUNT_PAYMENTS, run_active_accounts)
    return ACTIVE_ACCOUNTS_OUTPUT.read(spark, run.output)


def _status_table(spark: SparkSession, output: str) -> MergedTable:
    sums = [F.sum(name).alias(name) for name in ("n", "cents", "alerts")]
    return MergedTable(
        spark,
        f"{output}/account_status",
        schema="""
            account_id bigint, n bigint, cents bigint, alerts bigint,
            latest struct<arrival: timestamp, record_id: bigint, armed_until: timestamp>
        """,
        combine=make_key_aggregator(
            ["account_id"], *sums, F.max("latest").alias("latest")
        ),
    )
