"""Gap detection for feeds. No window closes during a gap, as only new rows advance the watermark."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import bucket_number, elapsed_micros, to_micros
from tidemark.operators.ordering import scan
from tidemark.operators.scans import Preceding
from tidemark.plans.tokens.archive import WINDOW_DURATION
from tidemark.sources.tables import TEXT_LINES


def find_time_gaps(
    df: DataFrame, min_gap: timedelta, time_col: str = "arrival"
) -> DataFrame:
    """Return gaps of at least ``min_gap`` between consecutive rows across the whole table.

    No such gap fits within a time bucket of width ``min_gap``, so only each bucket's minimum and
    maximum timestamps need to be sorted.
    """
    buckets = df.groupBy(bucket_number(F.col(time_col), min_gap).alias("period")).agg(
        F.min(time_col).alias("silent_until"), F.max(time_col).alias("last")
    )
    gap_us = elapsed_micros(F.col("silent_from"), F.col("silent_until"))
    with_previous = scan(buckets, [], ["period"], silent_from=Preceding(F.col("last")))
    gaps = with_previous.filter(gap_us >= to_micros(min_gap))
    return gaps.select("silent_from", "silent_until", (gap_us / 1e6).alias("seconds"))


def line_feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed gaps of at least one window, each of which delayed a window's word counts."""
    return find_time_gaps(TEXT_LINES.load(spark, data_dir), WINDOW_DURATION)
