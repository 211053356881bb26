"""High-water mark columns that track event-time progress in out-of-order data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordering import scan
from tidemark.operators.scans import RunningMax


def with_high_water_mark(
    df: DataFrame, time_col: str, order: Sequence[str], initial_mark: int | None = None
) -> DataFrame:
    """Add the global running maximum of ``time_col``, ordered by ``order``.

    ``high_water_before`` excludes the current row and ``high_water`` includes it. Both are null
    until a time has been seen. ``initial_mark`` is the high-water mark from earlier input.
    """
    result_df = scan(
        df, [], order, high_water_before=RunningMax(F.col(time_col), inclusive=False)
    )
    if initial_mark is not None:
        merged_mark = F.greatest("high_water_before", F.lit(initial_mark))
        result_df = result_df.withColumn("high_water_before", merged_mark)
    return result_df.withColumn("high_water", F.greatest("high_water_before", time_col))
