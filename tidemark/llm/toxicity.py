"""Toxicity scoring by the likelihood ratio of Kneser-Ney models of toxic and ordinary text.

Toxic examples are scarce, and two independent models would differ mostly in which rare words each
happened to see. Rare terms are therefore smoothed with counts shared between the classes. Both
models back off to a third model built from the pooled counts. A word that is neither common nor
discriminative maps to its stem if the stem is discriminative, and to one pooled symbol otherwise.
"""

import math
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import Columns, map_text_columns, flat_map_text_batches
from tidemark.llm.joins import broadcast_if_small
from tidemark.llm.kneser_ney import NgramLevel, build_levels, compute_probabilities
from tidemark.llm.sampling import sample_by_label, with_sampling_buckets
from tidemark.llm.words import LETTERS_AND_DIGITS, Words, rolling_hash, hash_strings
from tidemark.storage import Materializer, temporary_tables

SCORES_SCHEMA = (
    "n_words bigint, toxic_log_likelihood double, ordinary_log_likelihood double, "
    "margin double, score double"
)

# Reserved symbols for start of text and out-of-vocabulary words. Word and stem symbols follow.
START, POOLED = 0, 1
STEM_LENGTH = 4
# Toxic-to-ordinary frequency ratios a discriminative term must exceed: as observed, and with
# statistical significance. Smaller differences mostly reflect the examples' topics and languages.
SEEN_RATIO, PROVEN_RATIO = 8.0, 2.0
# A word is common if a bigram of such words has this expected count even in the minority class.
COMMON_PAIRS = 10
# Shrink each margin as if the text had this many extra neutral words, since short texts are noisy.
NEUTRAL_WORDS = 50
NUM_FOLDS = 5


@dataclass(frozen=True)
class Alphabet:
    """The model vocabulary: hashes of the words and stems that have their own symbol."""

    expressions: pd.Index

    def __len__(self) -> int:
        return POOLED + 1 + len(self.expressions)

    def grams(self, words: Words, order: int) -> np.ndarray:
        """Return the encoded n-gram of symbols ending at each word."""
        word_idx, stem_idx = map(
            self.expressions.get_indexer, _word_and_stem_hashes(words)
        )
        symbols = POOLED + 1 + np.where(word_idx >= 0, word_idx, stem_idx)
        padded, positions = words.spaced(symbols[words.codes], order - 1, START)
        return rolling_hash(padded, order, len(self))[positions - (order - 1)]


@dataclass(frozen=True)
class ToxicityModel:
    """The three n-gram models and the logistic calibration that maps a margin to a score."""

    alphabet: Alphabet
    shared: list[NgramLevel]
    toxic: list[NgramLevel]
    ordinary: list[NgramLevel]
    discount: float
    slope: float = 0.0
    intercept: float = 0.0

    @classmethod
    def from_counts(
        cls, alphabet: Alphabet, order: int, discount: float, counts: pd.DataFrame
    ) -> "ToxicityModel":
        totals = counts.groupby("gram").sum()
        toxic = totals["toxic"].to_numpy()
        ordinary = totals["ordinary"].to_numpy()
        levels = (
            build_levels(totals.index.to_numpy(), ngram_counts, order, len(alphabet))
            for ngram_counts in (toxic + ordinary, toxic, ordinary)
        )
        return cls(alphabet, *levels, discount)

    def class_probabilities(self, ngrams: np.ndarray) -> list[np.ndarray]:
        """Return each n-gram's conditional probability under the toxic and ordinary models."""
        uniform = np.full(len(ngrams), 1 / len(self.alphabet))
        backoff = compute_probabilities(self.shared, ngrams, uniform, self.discount)
        models = self.toxic, self.ordinary
        return [
            compute_probabilities(levels, ngrams, backoff, self.discount)
            for levels in models
        ]

    def describe(self, texts: pa.Array) -> Columns:
        words = _tokenize(texts)
        codes, ngrams = pd.factorize(self.alphabet.grams(words, len(self.shared)))
        toxic, ordinary = (
            words.totals(np.log(probabilities)[codes]) / np.maximum(words.counts, 1)
            for probabilities in self.class_probabilities(ngrams)
        )
        margin = (toxic - ordinary) * words.counts / (words.counts + NEUTRAL_WORDS)
        score = _logistic(self.slope * margin + self.intercept)
        return {
            "n_words": words.counts,
            "toxic_log_likelihood": toxic,
            "ordinary_log_likelihood": ordinary,
            "margin": margin,
            "score": np.where(words.counts > 0, score, 0.0),
        }


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    order: int = 2,
    discount: float = 0.75,
    miss_cost: float = 2.0,
    max_training_bytes: int = 32 << 20,
    max_symbols: int = 50_000,
    seed: int = 0,
) -> ToxicityModel:
    """Train on the documents that ``labels`` marks as toxic (1 or true) or not (0 or false).

    Counts are computed in Spark from a seeded sample of whole texts. The sample is limited to
    ``max_training_bytes``, half per class, which also bounds the model size. Rows with a null id
    or label are ignored, and duplicate texts count once per distinct label. With no toxic
    examples every score is 0; with only toxic examples, every text with words scores 1.

    Scores are calibrated so that a threshold of 0.5 minimizes misclassification cost on the
    sample, where one false negative costs as much as ``miss_cost`` false positives.
    """
    if (
        not 0 < discount <= 1
        or order < 1
        or (max_symbols + POOLED + 1) ** order >= 2**63
    ):
        raise ValueError("need 0 < discount <= 1, and n-grams that fit in 63 bits")
    doc_labels = labels.select(
        F.col(id_column).alias("id"), F.col(label).cast("boolean").alias("label")
    )
    labelled = with_sampling_buckets(docs, text, seed, id=id_column).join(
        broadcast_if_small(doc_labels), "id"
    )
    with temporary_tables(docs.sparkSession) as materialize_temp:
        fold = F.pmod(F.xxhash64("text"), NUM_FOLDS)
        sample = materialize_temp(
            sample_by_label(labelled, max_training_bytes).withColumn("fold", fold)
        )
        alphabet = _choose_alphabet(sample, max_symbols, materialize_temp)
        counts = _count_ngrams(sample, alphabet, order)
        build_model = partial(ToxicityModel.from_counts, alphabet, order, discount)
        # In-sample margins are overfitted, so score each fold with a model trained on the others.
        fold_scores = (
            score_toxicity(
                sample.where(f"fold = {n}"), build_model(counts[counts["fold"] != n])
            )
            for n in range(NUM_FOLDS)
        )
        scored = (
            reduce(DataFrame.union, fold_scores).select("margin", "label").toArrow()
        )
    margins, is_toxic = (column.to_numpy() for column in scored.columns)
    slope, intercept = _fit_calibration_curve(margins, is_toxic, miss_cost)
    return replace(build_model(counts), slope=slope, intercept=intercept)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add ``n_words``, each model's log-likelihood per word, their ``margin`` and a ``score``.

    Scores range from 0 to 1, and 0.5 or above indicates toxic text. Null texts and texts without
    words score 0. Rows are scored independently, so duplicates are preserved and score the same.
    """
    return map_text_columns(docs, text, SCORES_SCHEMA, model.describe)


def _tokenize(texts: pa.Array) -> Words:
    return Words.split_any_script(texts, LETTERS_AND_DIGITS)


def _word_and_stem_hashes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash each distinct word and its stem.

    Stem hashes are bit-inverted so that a stem does not collide with an identical short word.
    """
    stems = pc.utf8_slice_codeunits(words.distinct, 0, STEM_LENGTH).dictionary_encode()
    return (
        hash_strings(words.distinct),
        ~hash_strings(stems.dictionary)[stems.indices.to_numpy()],
    )


def _extract_bigrams(batch: pa.RecordBatch) -> Columns:
    words = _tokenize(batch["text"])
    word, stem = (hashes[words.codes] for hashes in _word_and_stem_hashes(words))
    padded, positions = words.spaced(word, 1, START)
    label = batch["label"].take(words.owners)
    return {
        "label": label,
        "previous": padded[positions - 1],
        "word": word,
        "stem": stem,
    }


def _choose_alphabet(
    sample: DataFrame, max_symbols: int, materialize_temp: Materializer
) -> Alphabet:
    """Select common words and discriminative words and stems, or all words if none discriminate.

    Each term is counted once per distinct preceding word (its continuation count), so that
    near-duplicates of one toxic text do not make all of its words look toxic.
    """
    bigrams = flat_map_text_batches(
        sample,
        "label boolean, previous bigint, word bigint, stem bigint",
        _extract_bigrams,
    )
    counts = materialize_temp(
        bigrams.distinct()
        .unpivot("label", ["word", "stem"], "kind", "expression")
        .groupBy("kind", "expression")
        .agg(*_class_counts())
    )
    toxic = F.col("toxic")
    ordinary = F.col("ordinary")
    is_word = F.col("kind") == "word"
    vocab_size, total_toxic, total_ordinary = (
        counts.where(is_word).agg(F.count("*"), F.sum(toxic), F.sum(ordinary)).first()
    )
    if not total_toxic or not total_ordinary:
        return Alphabet(pd.Index([], dtype=np.int64))

    min_frequency = math.sqrt(COMMON_PAIRS / min(total_toxic, total_ordinary))
    is_common = is_word & (
        F.greatest(toxic / total_toxic, ordinary / total_ordinary) >= min_frequency
    )
    odds = total_toxic / total_ordinary
    # Multiple-testing correction: fewer than one word is expected to pass this threshold by chance.
    is_significant = _log_likelihood_ratio(
        toxic, ordinary, PROVEN_RATIO * odds
    ) > math.log(vocab_size)
    is_discriminative = is_significant & (toxic > SEEN_RATIO * odds * ordinary)
    candidates = counts.where(
        is_word
        if counts.where(is_discriminative).isEmpty()
        else is_common | is_discriminative
    )
    top_terms = candidates.orderBy((toxic + ordinary).desc(), "expression").limit(
        max_symbols
    )
    return Alphabet(pd.Index(np.unique(top_terms.toArrow()["expression"].to_numpy())))


def _log_likelihood_ratio(positives: Column, negatives: Column, odds: float) -> Column:
    """Return the one-sided log-likelihood ratio against positive odds of at most ``odds``."""

    def log_ratio_term(count: Column, expected_rate: float) -> Column:
        return F.when(
            count > 0, count * F.ln(count / ((positives + negatives) * expected_rate))
        ).otherwise(0.0)

    ratio = log_ratio_term(positives, odds / (1 + odds)) + log_ratio_term(
        negatives, 1 / (1 + odds)
    )
    return F.when(positives > negatives * odds, ratio).otherwise(0.0)


def _count_ngrams(sample: DataFrame, alphabet: Alphabet, order: int) -> pd.DataFrame:
    """Count occurrences of each ``gram`` in ``toxic`` and ``ordinary`` texts, per ``fold``."""

    def extract_ngrams(batch: pa.RecordBatch) -> Columns:
        words = _tokenize(batch["text"])
        doc_columns = {
            name: batch[name].take(words.owners) for name in ("fold", "label")
        }
        return {"gram": alphabet.grams(words, order), **doc_columns}

    ngrams = flat_map_text_batches(
        sample, "gram bigint, fold bigint, label boolean", extract_ngrams
    )
    return ngrams.groupBy("gram", "fold").agg(*_class_counts()).toArrow().to_pandas()


def _class_counts() -> tuple[Column, Column]:
    return F.count_if("label").alias("toxic"), F.count_if(~F.col("label")).alias(
        "ordinary"
    )


def _fit_calibration_curve(
    margins: np.ndarray, is_toxic: np.ndarray, miss_cost: float
) -> tuple[float, float]:
    """Fit the slope and intercept of a logistic curve crossing 0.5 at the minimum-cost threshold.

    With plain logistic regression, a few noisy labels would flatten the curve and shift that point.
    """
    if is_toxic.all() or not is_toxic.any():
        return 0.0, math.inf if is_toxic.any() else -math.inf
    unique_margins, inverse = np.unique(margins, return_inverse=True)
    toxic = np.bincount(inverse, is_toxic)
    ordinary = np.bincount(inverse, ~is_toxic)
    # Include a threshold above all margins, which is optimal when they do not predict the labels.
    thresholds = (
        unique_margins + np.append(unique_margins[1:], unique_margins[-1] + 1)
    ) / 2
    threshold = thresholds[np.cumsum(miss_cost * toxic - ordinary).argmin()]

    def log_loss(slope: float) -> float:
        logits = slope * (unique_margins - threshold)
        return toxic @ np.logaddexp(0, -logits) + ordinary @ np.logaddexp(0, logits)

    slope = min(np.geomspace(0.1, 300, 60), key=log_loss)
    return float(slope), float(-slope * threshold)


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
