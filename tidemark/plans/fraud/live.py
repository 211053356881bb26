"""Fraud alerts on a live feed, using wall-clock time and Spark's processing-time timers.

The work is split so that neither a hot key nor high account cardinality slows the job down.
Spark's keyed state receives an account's latest payment only if it is small, and manages its
timer. Matching uses the batch operator on the whole micro-batch plus the pending payments.
Pending payments stay in state until the account's next payment or until their timer fires.
"""

from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import add_duration, to_micros
from tidemark.operators.patterns import followed_by
from tidemark.operators.rows import split_by
from tidemark.plans.fraud.alerts import ALERTS, EXPIRED_PAYMENTS
from tidemark.plans.fraud.rule import (
    ACCOUNT_PAYMENTS,
    DEFAULT_RULE,
    FraudRule,
    account_payments,
)
from tidemark.sources.feeds import read_feed, with_processing_time
from tidemark.sources.tables import PAYMENTS
from tidemark.streaming.keyed import (
    KeyContext,
    KeyedProcessFunction,
    combine_map_side,
    process_by_key,
)
from tidemark.streaming.replay import ReplaySchedule, replay_live
from tidemark.streaming.runs import StreamRun
from tidemark.streaming.steps import MicroBatch, process_micro_batches


class PendingSmallPayment(KeyedProcessFunction):
    """Stores an account's latest small payment in state and emits it when its timer fires."""

    state_schema = "record_id bigint, amount double, seen_at timestamp"
    output_schema = f"account_id bigint, {state_schema}, expired boolean"

    def __init__(self, rule: FraudRule):
        self._within = to_micros(rule.within)

    def on_record(self, record: Any, context: KeyContext) -> None:
        if context.state is not None:
            *_, seen_at = context.state
            context.delete_timer(seen_at + self._within)
        context.state = (record.record_id, record.amount, context.now)
        context.set_timer(context.now + self._within)

    def on_timer(self, context: KeyContext) -> None:
        context.emit(*context.key, *context.state, True)
        context.clear_state()


def run_live_fraud_alerts(
    spark: SparkSession, run: StreamRun, rule: FraudRule = DEFAULT_RULE
) -> None:
    """Raise fraud alerts and expire small payments based on processing time.

    Payments in a micro-batch share one processing timestamp; arrival time is only used to sort.
    """
    payments = account_payments(read_feed(spark, PAYMENTS, run))
    latest_per_task = combine_map_side(payments, _get_latest_per_account).repartition(
        "account_id"
    )
    timer_events = process_by_key(
        combine_map_side(latest_per_task, _get_latest_per_account).where(
            rule.is_small()
        ),
        PendingSmallPayment(rule),
        run,
        keys=["account_id"],
        order=PAYMENTS.arrival_order,
    )
    timestamped = with_processing_time(payments, "seen_at")
    pattern = rule.pattern(["seen_at", *PAYMENTS.arrival_order])
    expired_at = add_duration(F.col("seen_at"), rule.within)
    latest_agg = F.max(F.struct(*pattern.order, "amount")).alias("last")

    def process_batch(df: DataFrame, batch: MicroBatch) -> None:
        fired_timers, new_payments = split_by(batch.cache(df), F.col("expired"))
        new_payments = new_payments.drop("expired")
        pending = batch.resume("pending", new_payments.limit(0))
        # A timer is a no-op if a newer payment from the account has superseded the pending one.
        expired = pending.join(fired_timers, ["account_id", "seen_at"], "left_semi")
        active = new_payments.unionByName(
            pending.join(fired_timers, ["account_id", "seen_at"], "left_anti")
        )
        latest_payments = (
            active.groupBy("account_id").agg(latest_agg).select("account_id", "last.*")
        )
        batch.carry("pending", latest_payments.where(rule.is_small()))
        batch.emit(
            ALERTS,
            followed_by(active, pattern).withColumnRenamed("seen_at", "alerted_at"),
        )
        batch.emit(EXPIRED_PAYMENTS, expired.withColumn("expired_at", expired_at))

    events = timestamped.unionByName(timer_events, allowMissingColumns=True)
    process_micro_batches(events, process_batch, run, wall_clock=True)


def live_fraud_alerts(
    spark: SparkSession,
    data_dir: str,
    pace: ReplaySchedule = ReplaySchedule(),
    rule: FraudRule = DEFAULT_RULE,
) -> DataFrame:
    """Replay stored payments through the live job at the given ``pace`` and return its alerts.

    Payments that arrived days apart may be processed within one minute, so more pairs trigger
    alerts than they would by recorded arrival time.
    """
    job = partial(run_live_fraud_alerts, rule=rule)
    run = replay_live(spark, data_dir, ACCOUNT_PAYMENTS, job, pace)
    return ALERTS.read(spark, run.output)


def _get_latest_per_account(payments: pa.Table) -> pa.Table:
    sorted_payments = payments.sort_by(
        [("arrival", "ascending"), ("record_id", "ascending")]
    )
    is_superseded = sorted_payments["account_id"].to_pandas().duplicated(keep="last")
    return sorted_payments.filter(~is_superseded.to_numpy())
