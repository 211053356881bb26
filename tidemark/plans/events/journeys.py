"""User journey queries over the events leading up to a purchase."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.money import is_finite
from tidemark.functions.times import DAY
from tidemark.operators.ordering import Ordering
from tidemark.operators.patterns import PairPattern, followed_by
from tidemark.operators.scans import Following
from tidemark.sources.tables import EVENTS


def event_followed_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases that immediately follow a view by the same user within one day."""
    pattern = PairPattern(
        keys=["user_id"],
        order=["ts", "event_id", "event_type"],
        time="ts",
        first=F.expr("event_type = 'view'"),
        then=F.expr("event_type = 'purchase'"),
        within=DAY,
    )
    events_df = _load_user_events(spark, data_dir).drop("value")
    ordering = Ordering.of(events_df, pattern.keys, pattern.order)
    return followed_by(events_df.distinct(), pattern, ordering=ordering).selectExpr(
        "user_id",
        "ts",
        "event_id",
        "previous.event_id AS view_event_id",
        "previous.ts AS view_ts",
    )


def event_purchase_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each purchase together with the user's events since their previous purchase."""
    events_df = _load_user_events(spark, data_dir)
    ordering = Ordering.of(events_df, ["user_id"], ["ts", "event_id"])
    value = F.col("value")
    event_totals_df = events_df.groupBy("user_id", "ts", "event_id").agg(
        F.count("*").alias("n"),
        F.sum(F.when(is_finite(value), value).otherwise(0.0)).alias("total"),
        F.expr("bool_or(event_type = 'purchase') AS is_purchase"),
    )
    next_purchase = Following(
        F.expr("if(is_purchase, struct(ts, event_id), NULL)"), inclusive=True
    )
    return (
        ordering.scan(event_totals_df, purchase=next_purchase)
        .filter("purchase IS NOT NULL")
        .groupBy("user_id", "purchase")
        .agg(
            F.sum("n").alias("n"),
            F.sum("total").alias("total"),
            F.min("ts").alias("first_ts"),
        )
        .select("user_id", "purchase.*", "n", "total", "first_ts")
    )


def _load_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return EVENTS.load(spark, data_dir).filter("user_id IS NOT NULL AND ts IS NOT NULL")
