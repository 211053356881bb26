"""Per-account payment velocity, for detecting spending spikes not preceded by a small payment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.money import from_cents, to_cents
from tidemark.functions.times import HOUR, MINUTE, is_within
from tidemark.operators.trailing import trailing_sums
from tidemark.plans.fraud.rule import ACCOUNT_PAYMENTS, account_payments
from tidemark.sinks.folders import Output
from tidemark.sources.feeds import read_feed
from tidemark.sources.tables import PAYMENTS
from tidemark.streaming.replay import replay_in_order
from tidemark.streaming.runs import StreamRun
from tidemark.streaming.steps import MicroBatch, process_micro_batches

VELOCITY_OUTPUT = Output(
    "velocity",
    """
    record_id bigint, account_id bigint,
    minute_n bigint, minute_total double, hour_n bigint, hour_total double
    """,
)

VELOCITY_WINDOWS = {"minute": MINUTE, "hour": HOUR}


def run_payment_velocity(spark: SparkSession, run: StreamRun) -> None:
    """Enrich each payment with its account's count and spend over the trailing minute and hour.

    A payment is evicted from state once a payment from any account arrives an hour after it.
    """
    order = PAYMENTS.arrival_order
    cents = to_cents(F.col("amount"))
    total_columns = {
        f"{name}_total": from_cents(F.col(f"{name}_total")) for name in VELOCITY_WINDOWS
    }

    def process_batch(payments: DataFrame, batch: MicroBatch) -> None:
        with_history = batch.resume(
            "recent", payments.withColumn("_fresh", F.lit(True))
        )
        recent = with_history.filter(
            is_within(F.col("arrival"), batch.reached, max(VELOCITY_WINDOWS.values()))
        )
        batch.carry("recent", recent.drop("_fresh"))
        window_sums = trailing_sums(
            with_history, ["account_id"], order, cents, VELOCITY_WINDOWS
        )
        batch.emit(
            VELOCITY_OUTPUT, window_sums.filter("_fresh").withColumns(total_columns)
        )

    process_micro_batches(
        account_payments(read_feed(spark, PAYMENTS, run)),
        process_batch,
        run,
        order=order,
    )


def stream_payment_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with its account's count and spend over the trailing minute and hour."""
    run = replay_in_order(spark, data_dir, ACCOUNT_PAYMENTS, run_payment_velocity)
    return VELOCITY_OUTPUT.read(spark, run.output)
