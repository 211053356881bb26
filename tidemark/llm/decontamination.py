"""Detect benchmark contamination in training documents and remove the passages or documents.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased, so
matching ignores ASCII case, punctuation and line breaks. Each task holds a hash index of the
benchmark's word windows (n-grams), looks up every window of its documents, and verifies each hit
word by word.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import (
    chunk_by_weight,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from tidemark.llm.batches import Columns, map_text_columns, as_text, unique_column_name
from tidemark.llm.words import LETTERS_AND_DIGITS, Words, rolling_hash, factorize_ngrams
from tidemark.operators.ordering import scan
from tidemark.operators.scans import RunningSum
from tidemark.storage import materialize, temporary_tables

# A run of matched words, as word and character offsets. Both are zero-based and end-exclusive.
SPAN_FIELDS = ("start_word", "end_word", "start", "end")
SPANS_TYPE = f"array<struct<{', '.join(f'{name}: bigint' for name in SPAN_FIELDS)}>>"
# (document, item) pairs are generated in batches because many items may share a window.
PAIR_BATCH_SIZE = 1 << 20


class WindowIndex:
    """Hash index from distinct benchmark windows of one width to the items containing them."""

    def __init__(self, item_words: Words, starts: np.ndarray, width: int):
        hashes = rolling_hash(item_words.hashes(), width)[starts]
        hash_order = np.argsort(hashes)
        starts = starts[hash_order]
        hashes = hashes[hash_order]
        window_ids = factorize_ngrams(item_words.codes, starts, width)
        _, first_indices, occurrence_counts = np.unique(
            window_ids, return_index=True, return_counts=True
        )
        unique_hashes, windows_per_hash = np.unique(
            hashes[first_indices], return_counts=True
        )

        self.width = width
        self._spellings = item_words.distinct
        self._codes = item_words.codes
        self._hashes = pd.Index(unique_hashes)
        self._first_window = lengths_to_offsets(windows_per_hash)
        self._starts = starts[first_indices]
        self._items = item_words.owners[starts[np.argsort(window_ids)]]
        self._first_item = lengths_to_offsets(occurrence_counts)

    def occurrences(
        self, words: Words, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word position and window id of each verified match."""
        hash_indices = self._hashes.get_indexer(rolling_hash(hashes, self.width))
        positions = np.flatnonzero(hash_indices >= 0)
        positions = positions[
            words.owners[positions] == words.owners[positions + self.width - 1]
        ]
        start = self._first_window[hash_indices[positions]]
        end = self._first_window[hash_indices[positions] + 1]
        positions = np.repeat(positions, end - start)
        window_ids = concat_ranges(start, end - start)
        for offset in range(self.width):
            item_words = self._spellings.take(
                self._codes[self._starts[window_ids] + offset]
            )
            doc_words = words.distinct.take(words.codes[positions + offset])
            is_match = pc.equal(doc_words, item_words).to_numpy(zero_copy_only=False)
            positions = positions[is_match]
            window_ids = window_ids[is_match]
        return positions, window_ids

    def holders(
        self, text_indices: np.ndarray, window_ids: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of (text, item) pairs sharing a window, packed as ``text << 32 | item``."""
        text_indices, window_ids = np.divmod(
            np.unique(text_indices << 32 | window_ids), 1 << 32
        )
        starts = self._first_item[window_ids]
        sizes = self._first_item[window_ids + 1] - starts
        for chunk in chunk_by_weight(sizes, PAIR_BATCH_SIZE):
            item_indices = self._items[concat_ranges(starts[chunk], sizes[chunk])]
            yield np.unique(
                np.repeat(text_indices[chunk], sizes[chunk]) << 32 | item_indices
            )


class BenchmarkIndex:
    """Index of all windows in the given items. An item shorter than ``window`` is one window."""

    def __init__(self, items: pa.Table, window: int):
        words = Words.split(items["text"].combine_chunks(), LETTERS_AND_DIGITS)
        widths = np.minimum(words.counts, window)
        self._ids = items["id"].combine_chunks()
        self._windows = []
        for width in np.unique(widths[widths > 0]).tolist():
            counts = np.where(widths == width, words.counts - width + 1, 0)
            self._windows.append(
                WindowIndex(words, concat_ranges(words.offsets[:-1], counts), width)
            )

    def describe(self, texts: pa.Array) -> Columns:
        words = Words.split(texts, LETTERS_AND_DIGITS)
        hashes = words.hashes()
        is_hit = np.zeros(len(hashes), dtype=bool)
        pairs = [np.empty(0, np.int64)]
        for window_index in self._windows:
            positions, window_ids = window_index.occurrences(words, hashes)
            for offset in range(window_index.width):
                is_hit[positions + offset] = True
            pairs += window_index.holders(words.owners[positions], window_ids)
        text_indices, item_indices = np.divmod(
            np.unique(np.concatenate(pairs)), 1 << 32
        )
        return {
            "n_words": words.counts,
            "spans": _build_spans(words, np.flatnonzero(is_hit)),
            "item_ids": build_list_array(
                text_indices, self._ids.take(item_indices), len(texts)
            ),
        }


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    max_index_bytes: int = 8 << 20,
) -> DataFrame:
    """Add ``n_words``, ``spans``, ``item_ids``, ``n_hit`` and ``contaminated`` columns.

    A word is a hit if it falls within a matched benchmark window. ``spans`` lists the maximal runs
    of hits in order, and ``item_ids`` the sorted, distinct ids of the matched items. A null text
    has no words. An item with a null id produces hits but is not listed. Duplicate items count
    once. Duplicate documents are preserved and get identical results.

    Each broadcast index covers at most ``max_index_bytes`` of items plus one item, and uses about
    ten times that much memory. A benchmark within the limit needs one scan and no shuffle. A larger
    one is matched one partition at a time with the same result, costing extra scans and one join.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    items = benchmark.select(
        F.col(item_id).alias("id"), as_text(item_text).alias("text")
    )
    id_type = items.schema["id"].dataType.simpleString()
    schema = f"n_words bigint, spans {SPANS_TYPE}, item_ids array<{id_type}>"

    def match_items(df: DataFrame, text_col: str, items_df: DataFrame) -> DataFrame:
        return map_text_columns(
            df, text_col, schema, BenchmarkIndex(items_df.toArrow(), window).describe
        )

    items = items.withColumn("bytes", F.octet_length("text")).where("bytes > 0")
    if (items.agg(F.sum("bytes")).first()[0] or 0) <= max_index_bytes:
        annotated = match_items(docs, text, items)
    else:
        texts = docs.select(F.col(text).alias("text"))
        hits = [
            materialize(
                match_items(texts, "text", partition)
                .where(F.size("spans") > 0)
                .select(F.sha2("text", 256).alias("digest"), "spans", "item_ids")
                .dropDuplicates(["digest"])
            )
            for partition in _partition_benchmark(items, max_index_bytes)
        ]
        annotated = _join_hits(
            match_items(docs, text, items.limit(0)), text, reduce(DataFrame.union, hits)
        )

    span_lengths = F.transform(
        "spans", lambda span: span["end_word"] - span["start_word"]
    )
    return annotated.withColumns(
        {
            "item_ids": F.array_sort(F.array_distinct(F.array_compact("item_ids"))),
            "n_hit": F.aggregate(
                span_lengths, F.lit(0).cast("bigint"), lambda total, n: total + n
            ),
            "contaminated": F.size("spans") > 0,
        }
    )


def replace_spans(text: str = "text", spans: str = "spans", gap: str = "\n") -> Column:
    """Replace each span found by ``find_contamination`` with ``gap``.

    The rest of the text is unchanged, and null stays null. To remove whole documents
    instead, filter on ``contaminated``.
    """
    starts = F.concat(F.array(F.lit(0)), F.col(spans)["end"])
    ends = F.concat(F.col(spans)["start"], F.array(F.length(text)))
    segments = F.zip_with(
        starts, ends, lambda start, end: F.substr(text, start + 1, end - start)
    )
    return F.when(F.size(spans) > 0, F.array_join(segments, gap)).otherwise(F.col(text))


def _build_spans(words: Words, hit_positions: np.ndarray) -> pa.ListArray:
    """Group the sorted ``hit_positions`` into spans of consecutive words for each text."""
    padded_positions = hit_positions + words.owners[hit_positions]
    first = hit_positions[np.diff(padded_positions, prepend=-2) != 1]
    last = hit_positions[np.diff(padded_positions, append=-2) != 1]
    text_indices = words.owners[first]
    fields = (
        first - words.offsets[text_indices],
        last + 1 - words.offsets[text_indices],
        words.characters_before(text_indices, words.extents[first, 0]),
        words.characters_before(text_indices, words.extents[last, 1]),
    )
    return build_list_array(
        text_indices, pa.StructArray.from_arrays(fields, SPAN_FIELDS), len(words.counts)
    )


def _partition_benchmark(items: DataFrame, max_bytes: int) -> Iterator[DataFrame]:
    """Partition the distinct items by starting byte offset, in ranges of ``max_bytes``."""
    with temporary_tables(items.sparkSession) as materializer:
        staged = materializer(
            items.distinct().withColumn("place", F.xxhash64("id", "text"))
        )
        staged = scan(staged, [], ["place"], end=RunningSum(F.col("bytes")))
        staged = materializer(
            staged.withColumn("part", F.expr(f"(end - bytes) div {max_bytes}"))
        )
        for partition_id in range(staged.agg(F.max("part")).first()[0] + 1):
            yield staged.where(F.col("part") == partition_id)


def _join_hits(docs: DataFrame, text_col: str, hits: DataFrame) -> DataFrame:
    """Fill ``spans`` and ``item_ids`` from ``hits`` (one row per distinct text and partition)."""
    spans, item_ids = (
        F.flatten(F.collect_list(name)) for name in ("spans", "item_ids")
    )
    hits_struct = F.struct(
        _merge_spans(spans).alias("spans"), item_ids.alias("item_ids")
    )
    digest_col = unique_column_name(docs, "digest")
    hits_col = unique_column_name(docs, "found")
    merged = materialize(
        hits.groupBy(F.col("digest").alias(digest_col)).agg(hits_struct.alias(hits_col))
    )
    joined = docs.withColumn(digest_col, F.sha2(text_col, 256)).join(
        merged, digest_col, "left"
    )
    filled_cols = {
        name: F.coalesce(F.col(hits_col)[name], name) for name in ("spans", "item_ids")
    }
    return joined.withColumns(filled_cols).drop(digest_col, hits_col)


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans."""

    def add_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        merged_span = last
        for name in ("end_word", "end"):
            merged_span = merged_span.withField(
                name, F.greatest(last[name], span[name])
            )
        extended = F.concat(F.slice(acc, 1, F.size(acc) - 1), F.array(merged_span))
        should_merge = span["start_word"] <= last["end_word"]
        return F.when(should_merge, extended).otherwise(F.concat(acc, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.array().cast(SPANS_TYPE), add_span)
