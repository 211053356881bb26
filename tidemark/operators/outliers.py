"""Iterative removal of outliers far above their group's mean."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.iteration import iterate_table
from tidemark.storage import materialize

BAND_WIDTH = 500_000


def trim_outliers(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    factor: int,
    band_width: int = BAND_WIDTH,
) -> DataFrame:
    """Repeatedly remove values above ``factor`` times their key's mean until convergence.

    Values must be positive integers and keys must not be null. Returns one row per key with the
    retained count (``kept``), their sum (``total``), the outlier count (``removed``) and the number
    of trimming rounds that removed any values (``trims``).

    Each pass over the data applies one round and collects the distinct values within ``band_width``
    of its threshold, so at most that many per key. Further rounds within this band need no other
    data. Most keys converge in one pass, regardless of how many rounds they need.
    """
    value_counts_df = materialize(
        df.groupBy(*keys, F.col(value_col).alias("value")).count()
    )
    aggregates = (
        F.expr("sum(count) AS kept"),
        F.expr("sum(value * count) AS total"),
    )
    initial_stats_df = value_counts_df.groupBy(*keys).agg(
        *aggregates,
        F.expr("sum(count) AS initial"),
        F.expr("max(value) AS largest"),
        F.expr("0 AS trims"),
    )
    threshold = f"({factor} * total) DIV kept"

    def run_trim_pass(stats_df: DataFrame) -> DataFrame:
        bounds_df = stats_df.select(
            *keys,
            "initial",
            F.expr(f"{threshold} AS ceiling"),
            F.expr(f"{threshold} - {band_width} AS floor"),
            F.expr(f"trims + int(largest > {threshold}) AS trims"),
        )
        remaining_df = (
            value_counts_df.join(bounds_df, list(keys))
            .filter("value <= ceiling")
            .groupBy(*bounds_df.columns)
            .agg(
                *aggregates,
                F.expr("max(value) FILTER (WHERE value <= floor) AS largest_below"),
                F.expr(
                    "collect_list(struct(value, count)) FILTER (WHERE value > floor) AS band"
                ),
            )
        )
        max_in_band = "array_max(filter(band.value, value -> value <= state.ceiling))"
        return remaining_df.withColumn("state", _trim_band(factor)).select(
            *keys,
            "initial",
            "state.kept",
            "state.total",
            "state.trims",
            F.expr(f"coalesce({max_in_band}, largest_below) AS largest"),
        )

    converged_df = iterate_table(
        initial_stats_df, run_trim_pass, F.expr(f"largest > {threshold}")
    )
    return converged_df.select(
        *keys, "kept", "total", F.expr("initial - kept AS removed"), "trims"
    )


def _trim_band(factor: int) -> Column:
    """Trim the values in the band in descending order.

    A value within the current threshold but above the recomputed one starts a new round. A round
    whose threshold falls below the band is deferred to the next pass.
    """
    threshold = f"({factor} * s.total) DIV s.kept"
    updated_stats = (
        "s.kept - entry.count AS kept, s.total - entry.value * entry.count AS total"
    )
    return F.expr(f"""
        aggregate(sort_array(band, false), struct(ceiling, trims, kept, total), (s, entry) -> CASE
            WHEN entry.value > s.ceiling
                THEN struct(s.ceiling AS ceiling, s.trims AS trims, {updated_stats})
            WHEN entry.value > {threshold} AND {threshold} >= floor
                THEN struct({threshold} AS ceiling, s.trims + 1 AS trims, {updated_stats})
            ELSE s
        END)
    """)
