"""Pattern matching on consecutive events: one kind of row immediately followed by another."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.times import is_within
from tidemark.operators.ordering import Ordering, scan
from tidemark.operators.scans import Following, Preceding


@dataclass(frozen=True, eq=False)
class PairPattern:
    """A ``first`` row whose next row in the same key is a ``then`` row, less than ``within`` later.

    Any intervening row prevents a match. Null conditions are treated as false.
    ``order`` should be unique within a key, and ``time`` should be non-decreasing in that order.
    """

    keys: Sequence[str]
    order: Sequence[str]
    time: str
    first: Column
    then: Column
    within: timedelta

    def in_time(self, df: DataFrame, earlier: Column, later: Column) -> Column:
        return is_within(earlier, later, self.within, df.schema[self.time].dataType)


def followed_by(
    df: DataFrame,
    pattern: PairPattern,
    keep: Sequence[str] = (),
    ordering: Ordering | None = None,
) -> DataFrame:
    """Return the second row of each matching pair, with the first row in the ``previous`` struct.

    ``previous`` contains the pattern's order and time columns plus those in ``keep``. If ``df`` is
    expensive to sample, pass an ``ordering`` computed from its source.
    """
    ordering = ordering or Ordering.of(df, pattern.keys, pattern.order)
    fields = dict.fromkeys([*pattern.order, pattern.time, *keep])
    lagged_df = ordering.scan(
        df, previous=Preceding(F.struct(*fields, pattern.first.alias("opens")))
    )
    within_timeout = pattern.in_time(
        df, F.col("previous")[pattern.time], F.col(pattern.time)
    )
    matches_df = lagged_df.filter(
        F.col("previous.opens") & pattern.then & within_timeout
    )
    return matches_df.withColumn("previous", F.col("previous").dropFields("opens"))


def pair_outcomes(
    df: DataFrame,
    pattern: PairPattern,
    keep: Sequence[str] = (),
    approx_count: int | None = None,
    max_event_time: Column | None = None,
) -> DataFrame:
    """Return each ``first`` row with its ``outcome`` and the following row in the ``next`` struct.

    If the key's next row occurs before the timeout, the outcome is "matched" for a ``then`` row,
    "rearmed" for another ``first`` row and "cleared" for any other. Otherwise ``next`` is null, and
    the outcome is "pending" until the maximum event time across all keys reaches the deadline, then
    "expired". Passing ``approx_count`` (an estimated row count) and ``max_event_time`` saves two
    passes over the data.
    """
    transition = (
        F.when(pattern.then, "matched")
        .when(pattern.first, "rearmed")
        .otherwise("cleared")
    )
    fields = dict.fromkeys([*pattern.order, pattern.time, *keep])
    lead = Following(F.struct(*fields, transition.alias("effect")))
    starts_df = scan(df, pattern.keys, pattern.order, approx_count, next=lead).filter(
        pattern.first
    )

    event_time = F.col(pattern.time)
    next_event = F.col("next")
    if max_event_time is None:
        max_event_time = df.select(F.max(pattern.time)).scalar()
    within_timeout = pattern.in_time(df, event_time, next_event[pattern.time])
    outcome = (
        F.when(within_timeout, next_event["effect"])
        .when(pattern.in_time(df, event_time, max_event_time), "pending")
        .otherwise("expired")
    )
    return starts_df.withColumns(
        {
            "outcome": outcome,
            "next": F.when(within_timeout, next_event.dropFields("effect")),
        }
    )


def flag_repeats(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], within: timedelta
) -> DataFrame:
    """Add ``is_repeat``, true if the key's previous row is less than ``within`` earlier.

    The first ``order`` column is the event time.
    """
    event_time = F.col(order[0])
    is_repeat = F.coalesce(
        is_within(F.col("_before"), event_time, within), F.lit(False)
    )
    lagged_df = scan(df, keys, order, _before=Preceding(event_time))
    return lagged_df.withColumn("is_repeat", is_repeat).drop("_before")
