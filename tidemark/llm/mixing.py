"""Mix sources to target weights using whole documents, matching token targets where possible.

Each source is repeated for as many full epochs as fit in its target. The remainder is solved as a
subset-sum problem over the source's document length histogram, which gives the number of documents
of each length that need one extra copy. A seeded ordering then selects those documents.

The histogram stays small even for large sources: n distinct lengths need at least n(n+1)/2 tokens.
"""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import Columns, map_text_columns
from tidemark.llm.joins import broadcast_if_small, row_key, replicate_rows
from tidemark.llm.subset_sum import fit_budget
from tidemark.llm.words import NOT_SPACE, count_words
from tidemark.operators.ordering import scan
from tidemark.operators.rows import split_by
from tidemark.operators.scans import RunningSum
from tidemark.storage import Materializer, materialize, temporary_tables

# Number of hash buckets for the documents in each (source, size) group.
NUM_SAMPLING_BUCKETS = 64

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]


def fixed_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> WeightFunction:
    """Look up each source's weight in ``weights``. The ``None`` key matches the null source."""
    named_weights = {
        source: weight for source, weight in weights.items() if source is not None
    }

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_map = F.map_from_arrays(
            F.lit(list(named_weights)),
            F.lit([float(w) for w in named_weights.values()]),
        )
        mapped_weight = F.try_element_at(
            weight_map.cast("map<string, double>"), F.col("source").cast("string")
        )
        weight = F.when(F.isnull("source"), weights.get(None)).otherwise(mapped_weight)
        return sources.withColumn("weight", F.coalesce(weight, F.lit(default_weight)))

    return add_weights


def cycled_weights(*weights: float) -> WeightFunction:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("nameless", F.isnull("source"))
        ranked = scan(flagged, [], ["nameless", "source"], place=RunningSum(F.lit(1)))
        weight_index = F.pmod(F.col("place") - 1, F.lit(len(weights))).cast("int")
        return ranked.withColumn(
            "weight", F.get(F.lit([float(w) for w in weights]), weight_index)
        )

    return add_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    *,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    source: str = "source",
    text: str = "text",
    size: str | None = None,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns each row's id, ``size``, ``source_size``, ``target``, ``copies``, ``taken`` and ``key``.

    Sizes are token counts from the ``size`` column if given, otherwise counts of words split on
    ASCII whitespace. ``budget`` defaults to the total size and is allocated to sources by weight.
    Targets are capped at ``max_epochs`` times the source size; any excess is reallocated by weight.

    Null is treated as a separate source. Sources with a null or negative weight get no budget.
    Documents with null text or no positive size have size 0 and no copies. Duplicate rows count as
    separate documents. The selection depends on the seed and the rows, but not on row order.
    """
    size_or_text = F.greatest(size, F.lit(0)).cast("bigint") if size else F.col(text)
    rows = docs.select(
        F.col(id_column).alias("id"),
        row_key(id_column, source, text).alias("key"),
        F.col(source).alias("source"),
        size_or_text.alias("size" if size else "text"),
    )
    if not size:
        rows = map_text_columns(rows, "text", "size bigint", _word_counts)
    with temporary_tables(docs.sparkSession) as materialize_temp:
        sample_hash = F.xxhash64(F.lit(seed), "key")
        rows = materialize_temp(
            rows.drop("text").withColumns(
                {
                    "ticket": sample_hash,
                    "lot": F.pmod(sample_hash, NUM_SAMPLING_BUCKETS),
                }
            )
        )
        bucket_counts = materialize_temp(
            rows.groupBy("source", "size", "lot").agg(F.count("*").alias("documents"))
        )
        histogram = bucket_counts.groupBy("source", "size").agg(
            F.sum("documents").alias("documents")
        )
        sources = materialize_temp(
            bucket_counts.groupBy("source").agg(
                F.expr("sum(size * documents) AS source_size")
            )
        )
        targets = _compute_targets(
            weight_fn(sources), budget, max_epochs, materialize_temp
        )
        flagged = _sample_extra_rows(
            rows,
            bucket_counts,
            _compute_quotas(histogram, targets, seed),
            materialize_temp,
        )
        plan = flagged.withColumn(
            "copies", F.col("epochs") + F.col("drawn").cast("bigint")
        )
        return materialize(
            plan.select(
                F.col("id").alias(id_column),
                *("size", "source_size", "target", "copies"),
                F.expr("size * copies AS taken"),
                "key",
            )
        )


def apply_mix(
    docs: DataFrame,
    plan: DataFrame,
    *,
    id_column: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Replicate documents according to ``plan``, numbering the copies from 0 in ``epoch``."""
    copy_counts = plan.groupBy("key").agg(
        F.sum("copies").alias("copies"), F.count("*").alias("rows")
    )
    return replicate_rows(
        docs, row_key(id_column, source, text), copy_counts, number="epoch"
    )


def _word_counts(texts: pa.Array) -> Columns:
    return {"size": count_words(texts, NOT_SPACE)}


def _compute_targets(
    sources: DataFrame,
    budget: int | None,
    max_epochs: int,
    materialize_temp: Materializer,
) -> DataFrame:
    """Allocate the budget by water-filling: each target is ``min(cap, level * weight)``.

    Sources with the lowest cap-to-weight ratio are capped first. Each possible number of capped
    sources gives a lower bound on the level, so the correct level is the maximum of these bounds.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.when(weight > 0, F.col("source_size") * max_epochs).otherwise(0)
    sources = materialize_temp(sources.withColumns({"weight": weight, "cap": cap}))
    total_size, total_capacity = sources.agg(F.sum("source_size"), F.sum("cap")).first()
    spare_capacity = (total_capacity or 0) - (
        (total_size or 0) if budget is None else budget
    )
    running_totals = scan(
        sources.filter("cap > 0").withColumn("pressure", F.expr("weight / cap")),
        [],
        ["pressure", "source"],
        caps=RunningSum(F.col("cap")),
        weights=RunningSum(F.col("weight")),
    )
    level = (
        running_totals.agg(
            F.max((F.col("caps") - spare_capacity) / F.col("weights"))
        ).first()[0]
        or 0.0
    )
    target = F.least(F.col("cap").cast("double"), F.col("weight") * max(level, 0.0))
    return sources.select("source", "source_size", target.alias("target"))


def _sample_extra_rows(
    rows: DataFrame,
    bucket_counts: DataFrame,
    quotas: DataFrame,
    materialize_temp: Materializer,
) -> DataFrame:
    """Join rows to their quotas and flag ``extra`` rows per (source, size) group as ``drawn``.

    Whole buckets are selected while they fit the quota, so only the boundary bucket needs ranking.
    """
    join_condition = F.expr("source <=> quota_source AND size = quota_size")
    running_count = F.sum("documents").over(
        Window.partitionBy("source", "size").orderBy("lot")
    )
    boundaries = materialize_temp(
        bucket_counts.withColumn("before", running_count - F.col("documents"))
        .join(quotas, join_condition & F.expr("before <= extra"))
        .groupBy(*quotas.columns)
        .agg(
            F.max("lot").alias("last_lot"),
            F.expr("min(extra - before) AS from_last_lot"),
        )
    )
    joined = rows.join(broadcast_if_small(boundaries), join_condition)
    boundary_rows, other_rows = split_by(joined, F.expr("lot = last_lot"))
    ranked = scan(
        boundary_rows, ["source", "size"], ["ticket"], place=RunningSum(F.lit(1))
    )
    ranked = ranked.withColumn("drawn", F.expr("place <= from_last_lot")).drop("place")
    return ranked.unionByName(other_rows.withColumn("drawn", F.expr("lot < last_lot")))


def _compute_quotas(histogram: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Compute the full ``epochs`` and number of ``extra`` documents per (source, size) group."""

    def compute_source_quotas(counts: pa.Table, source_target: pa.Table) -> pa.Table:
        counts = counts.sort_by("size")
        sizes = counts["size"].to_numpy()
        doc_counts = counts["documents"].to_numpy()
        [row] = source_target.to_pylist()
        epochs, remainder = divmod(round(row["target"]), max(row["source_size"], 1))
        extra = np.zeros_like(sizes)
        is_nonempty = sizes > 0
        rng = np.random.default_rng(row["seed"] % 2**64)
        extra[is_nonempty] = fit_budget(
            sizes[is_nonempty], doc_counts[is_nonempty], remainder, rng
        )
        return pa.table(
            {
                "quota_source": counts["source"],
                "quota_size": sizes,
                "source_size": np.full(len(sizes), row["source_size"]),
                "target": np.full(len(sizes), row["target"]),
                "epochs": epochs * is_nonempty,
                "extra": extra,
            }
        )

    schema = (
        f"quota_source {histogram.schema['source'].dataType.simpleString()}, quota_size bigint, "
        "source_size bigint, target double, epochs bigint, extra bigint"
    )
    seeded_targets = targets.withColumn("seed", F.xxhash64(F.lit(seed), "source"))
    return (
        histogram.groupBy("source")
        .cogroup(seeded_targets.groupBy("source"))
        .applyInArrow(compute_source_quotas, schema)
    )
