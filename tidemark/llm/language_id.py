"""Word-based language identification with backoff to progressively shorter character n-grams.

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word gets the mean score of its longest known n-grams. The method follows
Jauhiainen, Lindén and Jauhiainen, "HeLI, a Word-Based Backoff Method for Language Identification".
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    mix64,
)
from tidemark.llm.batches import (
    SLICE_BYTES,
    Columns,
    map_text_columns,
    flat_map_text_batches,
)
from tidemark.llm.sampling import (
    select_most_frequent,
    sample_by_label,
    with_sampling_buckets,
)
from tidemark.llm.words import LETTERS, Words, rolling_hash, hash_strings, utf8_bytes
from tidemark.storage import temporary_tables

UNDETERMINED = "und"
# Sentinel n-gram length for whole-word features.
WHOLE_WORD = 0
# Count assumed for a feature unseen in a language, relative to the largest language's total.
UNSEEN_PSEUDOCOUNT = 0.5


class FeatureFrequencies:
    """Log frequencies for one feature type, relative to the frequency of an unseen feature.

    Storage is sparse: each feature has entries only for the languages it occurs in.
    """

    def __init__(self, counts: pd.DataFrame, n_languages: int):
        counts = counts.sort_values(["feature", "language"])
        features, sizes = np.unique(counts["feature"], return_counts=True)
        self._features = pd.Index(features)
        self._offsets = lengths_to_offsets(sizes)
        self._language = counts["language"].to_numpy()
        self._languages = n_languages
        totals = np.bincount(self._language, counts["n"], n_languages)
        unseen_freq = UNSEEN_PSEUDOCOUNT / totals.max(initial=1)
        self._gains = np.log(
            counts["n"].to_numpy() / totals[self._language] / unseen_freq
        )

    def means(
        self, features: np.ndarray, word_indices: np.ndarray, n_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's mean known-feature score per language, and a mask of scored words."""
        feature_indices = self._features.get_indexer(features)
        word_indices = word_indices[feature_indices >= 0]
        feature_indices = feature_indices[feature_indices >= 0]
        sizes = self._offsets[feature_indices + 1] - self._offsets[feature_indices]
        entries = concat_ranges(self._offsets[feature_indices], sizes)
        flat_indices = (
            np.repeat(word_indices, sizes) * self._languages + self._language[entries]
        )
        sums = np.bincount(
            flat_indices, self._gains[entries], n_words * self._languages
        )
        n_known = np.bincount(word_indices, minlength=n_words)
        return (
            sums.reshape(n_words, self._languages) / np.maximum(n_known, 1)[:, None],
            n_known > 0,
        )


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels, and feature frequencies keyed by n-gram length in backoff order."""

    languages: tuple[str, ...]
    backoff: dict[int, FeatureFrequencies]

    def describe(self, texts: pa.Array) -> Columns:
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        words = Words.split_any_script(texts, LETTERS)
        sums = [
            words.totals(scores[words.codes])
            for scores in self._score(words.distinct).T
        ]
        means = np.array(sums) / np.maximum(words.counts, 1)
        confidence = 1 / np.exp(means - means.max(axis=0)).sum(axis=0)
        predictions = pa.array(self.languages).take(means.argmax(axis=0))
        has_letter = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        return {
            "lang_pred": pc.if_else(has_letter, predictions, UNDETERMINED),
            "score": pc.if_else(has_letter, confidence, 0.0),
        }

    def _score(self, words: pa.Array) -> np.ndarray:
        """Return a score matrix with one row per word and one column per language."""
        scores = np.zeros((len(words), len(self.languages)))
        unscored = np.arange(len(words))
        for length, frequencies in self.backoff.items():
            features, word_indices = _features(words.take(unscored), length)
            scores[unscored], is_known = frequencies.means(
                features, word_indices, len(unscored)
            )
            unscored = unscored[~is_known]
        return scores


def fit_languages(
    docs: DataFrame,
    *,
    text: str = "text",
    language: str = "lang",
    longest_gram: int = 5,
    max_training_bytes: int = 32 << 20,
    max_features: int = 2_000_000,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model by counting each language's words and the n-grams of its distinct words.

    Counts are computed in Spark on a seeded sample of whole texts, capped at
    ``max_training_bytes`` and split equally across languages. The model keeps the top
    ``max_features`` counts. Rows with a null language or no words are ignored, and texts are
    deduplicated within each language.
    """
    lengths = [WHOLE_WORD, *range(longest_gram, 0, -1)]

    def extract_features(batch: pa.RecordBatch) -> Columns:
        features, word_indices = zip(
            *(_features(batch["text"], length) for length in lengths)
        )
        length = np.repeat(lengths, [len(hashes) for hashes in features])
        word_indices = np.concatenate(word_indices)
        return {
            "label": batch["label"].take(word_indices),
            "length": length,
            "feature": np.concatenate(features),
            "n": np.where(length == WHOLE_WORD, batch["n"].to_numpy()[word_indices], 1),
        }

    labelled = with_sampling_buckets(docs, text, seed, label=language)
    labelled = labelled.withColumn("label", F.col("label").cast("string"))
    sample = sample_by_label(labelled, max_training_bytes)
    total = F.sum("n").alias("n")
    words = flat_map_text_batches(
        sample, "label string, text string, n bigint", _count_words
    )
    words = words.groupBy("label", "text").agg(total)
    features = flat_map_text_batches(
        words, "label string, length int, feature bigint, n bigint", extract_features
    )
    with temporary_tables(docs.sparkSession) as materializer:
        counts = materializer(features.groupBy("label", "length", "feature").agg(total))
        counts = select_most_frequent(counts, max_features).toArrow().to_pandas()

    counts["language"], languages = pd.factorize(counts.pop("label"), sort=True)
    backoff = {
        n: FeatureFrequencies(counts[counts["length"] == n], len(languages))
        for n in lengths
    }
    return LanguageModel(tuple(languages), backoff)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the language with the highest mean word score, and its ``score``.

    The score is the softmax of the mean word scores: near 1 for a clear match, near 0.5 for an
    even mix of two languages, and 1 / (number of languages) for an unknown script. Ties go to the
    first language in code point order. A null text, a text with no letters, or a model with no
    languages yields ``und`` and 0. Duplicate rows are preserved and get identical results.
    """
    # Shrink slices as languages increase: each distinct word in a slice has a score per language.
    slice_bytes = SLICE_BYTES // (1 + len(model.languages) // 16)
    return map_text_columns(
        docs, text, "lang_pred string, score double", model.describe, slice_bytes
    )


def _count_words(batch: pa.RecordBatch) -> Columns:
    words = Words.split_any_script(batch["text"], LETTERS)
    pairs = pa.table({"label": batch["label"].take(words.owners), "code": words.codes})
    counts = pairs.group_by(["label", "code"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    label, code, n = (
        counts[name].combine_chunks() for name in ("label", "code", "count_all")
    )
    return {"label": label, "text": words.distinct.take(code), "n": n}


def _features(words: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of whole words or of n-grams of space-padded words, with their word indices."""
    if length == WHOLE_WORD:
        return hash_strings(words), np.arange(len(words))
    padded = pc.binary_join_element_wise("", words.cast(pa.string()), "", " ")
    joined = utf8_bytes(padded)[0].tobytes().decode()
    char_hashes = mix64(np.frombuffer(joined.encode("utf-32-le"), np.uint32))
    sizes = pc.utf8_length(padded).to_numpy()
    ngram_counts = np.maximum(sizes - length + 1, 0)
    return rolling_hash(char_hashes, length)[
        concat_ranges(lengths_to_offsets(sizes)[:-1], ngram_counts)
    ], lengths_to_parent_indices(ngram_counts)
