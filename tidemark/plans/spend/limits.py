"""Alerts on daily spending limits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.money import from_cents, is_finite, to_cents
from tidemark.functions.times import utc_date
from tidemark.operators.ordering import scan
from tidemark.operators.scans import RunningSum
from tidemark.sinks.folders import Output
from tidemark.sources.feeds import read_feed
from tidemark.sources.tables import PAYMENTS
from tidemark.streaming.replay import replay_in_order
from tidemark.streaming.runs import StreamRun
from tidemark.streaming.steps import MicroBatch, process_micro_batches

LIMIT_ALERTS_OUTPUT = Output(
    "limit_alerts",
    "account_id bigint, spend_date date, record_id bigint, running_total double",
)

DAILY_LIMIT = 2000.00


def run_spend_limit_alerts(
    spark: SparkSession, run: StreamRun, limit: float = DAILY_LIMIT
) -> None:
    """Alert on the first payment of each UTC day that takes an account's total above the limit.

    State holds only the current day's totals, each with a flag for whether it has already alerted.
    """
    keys = ["account_id", "spend_date"]
    amount = F.col("amount")
    payments = (
        read_feed(spark, PAYMENTS, run)
        .filter(F.isnotnull("account_id") & is_finite(amount))
        .select(
            *PAYMENTS.arrival_order,
            "account_id",
            utc_date(F.col("arrival")).alias("spend_date"),
            to_cents(amount).alias("cents"),
            F.lit(False).alias("alerted"),
        )
    )
    first_breach = F.expr(f"""
        min(struct(arrival, record_id, so_far)) FILTER (WHERE so_far > {round(limit * 100)})
    """)
    alert_columns = [
        *keys,
        "excess.record_id",
        from_cents(F.col("excess.so_far")).alias("running_total"),
    ]

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with_state = batch.resume("day_sums", batch_df)
        daily_totals = batch.cache(
            scan(
                with_state,
                keys,
                PAYMENTS.arrival_order,
                so_far=RunningSum(F.col("cents")),
            )
            .groupBy(*keys)
            .agg(
                F.sum("cents").alias("cents"),
                F.bool_or("alerted").alias("alerted"),
                first_breach.alias("excess"),
            )
        )
        batch.emit(
            LIMIT_ALERTS_OUTPUT,
            daily_totals.filter("excess IS NOT NULL AND NOT alerted").select(
                *alert_columns
            ),
        )
        current_totals = daily_totals.filter(
            F.col("spend_date") == with_state.select(F.max("spend_date")).scalar()
        )
        batch.carry(
            "day_sums",
            current_totals.selectExpr(
                *keys, "cents", "alerted OR excess IS NOT NULL AS alerted"
            ),
        )

    process_micro_batches(payments, process_batch, run, order=PAYMENTS.arrival_order)


def stream_spend_limit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first payment per account and day that took daily spend above 2000.00."""
    run = replay_in_order(spark, data_dir, PAYMENTS, run_spend_limit_alerts)
    return LIMIT_ALERTS_OUTPUT.read(spark, run.output)
