"""Near-duplicate detection using b-bit MinHash, verified against the full shingle sets.

1. Sketch all texts in one scan. Documents with identical shingle sets collapse into one node.
2. Compare the packed signatures of nodes that share an LSH band. Pairs whose estimated similarity
   could reach the threshold form candidate clusters.
3. Verify each link exactly. Text is shuffled only in this step, and only for the candidates.
"""

from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import map_text_columns, as_text
from tidemark.llm.joins import broadcast_if_small, row_key, replicate_rows
from tidemark.llm.linking import link_within_groups
from tidemark.llm.minhash import SKETCH_SCHEMA, MinHash, ShingleSets
from tidemark.session import get_int_conf
from tidemark.storage import Materializer, materialize, temporary_tables

# Block size limits for splitting large buckets and clusters. They do not affect results.
BLOCK_ROWS, BLOCK_TEXT_BYTES = 1024, 2 << 20
BLOCK_ROWS_SETTING = "spark.tidemark.llm.blockRows"


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``kept`` flag for each row of ``docs``.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    Texts that are null or contain no words have no shingles and never match. Null ids sort last,
    and duplicate rows get identical results.
    """
    groups = _assign_duplicate_groups(docs, minhash, id_column, text)
    return groups.select(
        F.col("id").alias(id_column),
        "n_shingles",
        F.col("first.id").alias("component_id"),
        F.col("id").eqNullSafe(F.col("first.id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate group, preserving all columns.

    Each document without words forms its own group. Exact duplicate rows are kept only once.
    """
    groups = _assign_duplicate_groups(docs, minhash, id_column, text)
    representatives = (
        groups.filter("key = first.key").groupBy("key").agg(F.count("*").alias("rows"))
    )
    return replicate_rows(
        docs, row_key(id_column, text), representatives.withColumn("copies", F.lit(1))
    )


def _assign_duplicate_groups(
    docs: DataFrame, minhash: MinHash, id_column: str, text: str
) -> DataFrame:
    """Return each row's ``id``, ``key``, ``n_shingles`` and group representative (``first``)."""
    rows = docs.select(
        F.col(id_column).alias("id"),
        row_key(id_column, text).alias("key"),
        F.octet_length(text).alias("bytes"),
        F.col(text).alias("text"),
    )
    row_struct = F.struct(F.isnull("id").alias("nameless"), "id", "key", "bytes")
    with temporary_tables(docs.sparkSession) as materialize_temp:
        sketches = materialize_temp(
            map_text_columns(rows, "text", SKETCH_SCHEMA, minhash.sketch).drop("text")
        )
        shingle_sets = materialize_temp(
            sketches.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(
                F.min(row_struct).alias("first"),
                F.count("*").alias("rows"),
                *(F.first(name).alias(name) for name in ("signature", "bands")),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        components = _link_shingle_sets(rows, shingle_sets, minhash, materialize_temp)
        duplicate_sets = materialize_temp(
            shingle_sets.join(broadcast_if_small(components), "node", "left")
            .filter("component IS NOT NULL OR rows > 1")
            .select(
                "digest", "first", F.coalesce("component", "node").alias("component")
            )
        )
        representatives = materialize_temp(
            duplicate_sets.groupBy("component").agg(F.min("first").alias("first"))
        )
        return materialize(
            sketches.join(
                broadcast_if_small(duplicate_sets.drop("first")), "digest", "left"
            )
            .join(broadcast_if_small(representatives), "component", "left")
            .select(
                "id",
                "key",
                "n_shingles",
                F.coalesce("first", row_struct).alias("first"),
            )
        )


def _link_shingle_sets(
    rows: DataFrame,
    shingle_sets: DataFrame,
    minhash: MinHash,
    materialize_temp: Materializer,
) -> DataFrame:
    row_load = F.lit(
        1 / get_int_conf(rows.sparkSession, BLOCK_ROWS_SETTING, BLOCK_ROWS)
    )
    buckets = shingle_sets.select(
        F.explode("bands").alias("group"), "node", row_load.alias("load")
    )
    signatures = shingle_sets.select("node", "signature")
    clusters = link_within_groups(
        buckets, signatures, partial(_make_minhash_predicate, minhash), materialize_temp
    )

    text_load = F.least(F.col("first.bytes") / BLOCK_TEXT_BYTES, F.lit(0.5))
    candidates = materialize_temp(
        shingle_sets.join(broadcast_if_small(clusters), "node").select(
            F.col("component").alias("group"),
            "node",
            F.greatest(row_load, text_load).alias("load"),
            "first.key",
            "signature",
        )
    )
    texts = (
        rows.join(broadcast_if_small(candidates), "key")
        .select("node", "signature", as_text("text").alias("text"))
        .dropDuplicates(["node"])
    )
    members = candidates.select("group", "node", "load")
    return link_within_groups(
        members, texts, partial(_make_jaccard_predicate, minhash), materialize_temp
    )


def _make_minhash_predicate(minhash: MinHash, rows: pa.RecordBatch):
    signatures = minhash.unpack(rows["signature"])
    return (
        lambda left, right: minhash.estimate(signatures, left, right) >= minhash.cutoff
    )


def _make_jaccard_predicate(minhash: MinHash, rows: pa.RecordBatch):
    is_candidate = _make_minhash_predicate(minhash, rows)
    get_shingle_sets = cache(lambda: ShingleSets(rows["text"], minhash))

    def is_near_duplicate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        matches = is_candidate(left, right)
        if matches.any():
            matches[matches] = get_shingle_sets().similar(left[matches], right[matches])
        return matches

    return is_near_duplicate
