"""Rolling counts and sums over trailing time windows, for keys of any size."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.times import add_duration
from tidemark.operators.ordering import scan
from tidemark.operators.scans import RunningSum


def trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    windows: Mapping[str, timedelta],
) -> DataFrame:
    """Add a per-key rolling count ``<window>_n`` and sum ``<window>_total`` for each window.

    The first ``order`` column is the event time. A window covers the current row and earlier rows
    less than its duration old. Each row emits an entry event at its own time and an exit event one
    duration later, so every result is a running sum over those events. A sliding frame would
    instead re-aggregate the entire frame for every row.
    """
    event_time = F.col(order[0])

    def build_event(offset: timedelta, deltas: Mapping[str, int]) -> Column:
        delta_columns = (F.lit(deltas.get(name, 0)).alias(name) for name in windows)
        return F.struct(
            add_duration(event_time, offset).alias("_at"),
            F.lit(not offset).alias("_enters"),
            F.struct(*delta_columns).alias("_change"),
        )

    entry_event = build_event(timedelta(0), dict.fromkeys(windows, 1))
    exit_events = (
        build_event(duration, {name: -1}) for name, duration in windows.items()
    )
    events_df = df.select("*", F.inline(F.array(entry_event, *exit_events)))
    running_sums = {}
    for name in windows:
        delta = F.col("_change")[name]
        running_sums |= {
            f"{name}_n": RunningSum(delta),
            f"{name}_total": RunningSum(delta * value),
        }
    sums_df = scan(events_df, keys, ["_at", "_enters", *order[1:]], **running_sums)
    return sums_df.filter("_enters").drop("_at", "_enters", "_change")
