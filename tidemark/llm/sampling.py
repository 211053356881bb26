"""Sampling helpers that limit training set size and the data collected to the driver."""

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import as_text

# Per-row overhead added to the text size, so a byte budget also limits the row count.
ROW_BYTES = 64
BUCKETS_PER_DOUBLING = 16
MAX_SAMPLING_BUCKETS = 1_000_000


def with_sampling_buckets(
    docs: DataFrame, text: str, seed: int, **extra_columns: str
) -> DataFrame:
    """Select ``text``, its ``bytes``, a random bucket (``lot``) and the aliased ``extra_columns``.

    Bucket sizes grow geometrically, so about a thousand buckets support any sample size from any
    corpus size. Identical texts hash to the same bucket.
    """
    sample_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(text)), 1).cast(
        "double"
    )
    return docs.select(
        as_text(text).alias("text"),
        (F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + ROW_BYTES).alias(
            "bytes"
        ),
        F.floor(F.log2(sample_hash + 1) * BUCKETS_PER_DOUBLING).alias("lot"),
        *(F.col(column).alias(name) for name, column in extra_columns.items()),
    )


def sample_by_label(df: DataFrame, max_bytes: int) -> DataFrame:
    """Return a stratified sample of distinct (``label``, ``text``) pairs within ``max_bytes``.

    ``df`` must come from ``with_sampling_buckets``. Each non-null label gets an equal share of the
    budget, filled greedily with whole buckets. Labels that fit their share are included in full.
    """
    bucket_sizes = (
        df.dropna(subset="label")
        .groupBy("label", "lot")
        .agg(F.sum("bytes").alias("size"))
    )
    buckets = bucket_sizes.limit(MAX_SAMPLING_BUCKETS + 1).toArrow().sort_by("lot")
    if len(buckets) > MAX_SAMPLING_BUCKETS:
        raise ValueError("there are too many different labels to learn them all")
    labels = buckets["label"].to_pylist()
    label_budget = max_bytes // max(len(set(labels)), 1)
    used_bytes = Counter()
    selected_indices = []
    for index, (label, size) in enumerate(zip(labels, buckets["size"].to_pylist())):
        if used_bytes[label] + size <= label_budget:
            used_bytes[label] += size
            selected_indices.append(index)

    buckets = buckets.take(pa.array(selected_indices, pa.int64()))
    selected_buckets = df.sparkSession.createDataFrame(buckets)
    # This filter ignores the label, so it is pushed down to the scan even if labels come from a join.
    prefiltered = df.filter(F.col("lot") <= max(buckets["lot"].to_pylist(), default=-1))
    sampled = prefiltered.join(
        F.broadcast(selected_buckets), ["label", "lot"], "left_semi"
    )
    return sampled.select("label", "text").distinct()


def select_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the highest ``n``. Tied rows are kept or dropped together."""
    histogram = counts.groupBy("n").count().orderBy(F.desc("n")).limit(limit).toArrow()
    top_frequencies = histogram["n"].to_numpy()[
        histogram["count"].to_numpy().cumsum() <= limit
    ]
    return counts.filter(
        F.col("n") >= int(top_frequencies[-1]) if len(top_frequencies) else F.lit(False)
    )
