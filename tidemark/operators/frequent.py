"""Top-k frequent items per group, computed exactly or from fixed-size summaries.

Uses Misra-Gries summaries, merged as in Agarwal et al., "Mergeable Summaries", PODS 2012. After
any number of merges, a count is underestimated by at most ``total / k``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_items(counts: DataFrame, keys: Sequence[str], item: str, k: int) -> DataFrame:
    """Return each group's top ``k`` rows by ``n`` with a ``rank_no``, breaking ties by ``item``.

    For ``k`` up to 1,000, Spark prunes each group in every task before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("n"), item))
    return counts.withColumn("rank_no", rank).filter(f"rank_no <= {k}")


def summarize_top_k(
    counts: DataFrame, keys: Sequence[str], item: str, k: int
) -> DataFrame:
    """Aggregate one ``n`` per group and item into one row per group: ``top`` items and ``total``.

    A null item represents occurrences that count only toward the total.
    """
    top_items = top_k_items(counts.filter(F.col(item).isNotNull()), keys, item, k)
    entries = top_items.select(*keys, F.struct(item, "n").alias("entry"))
    return (
        entries.unionByName(counts.select(*keys, "n"), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(F.collect_list("entry").alias("top"), F.sum("n").alias("total"))
    )


def summaries_to_counts(
    summaries: DataFrame, keys: Sequence[str], item: str, k: int
) -> DataFrame:
    """Expand summaries into at most ``k`` counts per group, ready to merge with new counts.

    A full summary may have dropped items, so its minimum count is subtracted from every count to
    treat retained and dropped items alike. The remainder is assigned to the null item, so the total
    stays exact.
    """
    decrement = F.expr(f"if(size(top) < {k}, 0, array_min(top.n))")
    decremented = F.expr(
        f"transform(filter(top, e -> e.n > least), e -> struct(e.`{item}`, e.n - least AS n))"
    )
    remainder = (
        f"struct(NULL AS `{item}`, total - aggregate(top.n, 0L, (a, b) -> a + b) AS n)"
    )
    reduced = summaries.withColumn("least", decrement).withColumn("top", decremented)
    return reduced.select(*keys, F.expr(f"inline(concat(top, array({remainder})))"))
