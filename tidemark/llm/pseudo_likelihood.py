"""Score documents by masked pseudo-likelihood, predicting each token from bidirectional context.

Text is tokenized on ASCII whitespace, with A-Z lowercased. A token's probability is its class
probability, predicted by a window network, times its relative frequency within that class, based
on exact corpus counts. The most frequent tokens each have their own class and the rest are
bucketed by rank. This keeps the softmax small without leaving any corpus token out of vocabulary.

Common token counts are shipped with the model. The remaining counts stay in a table and are looked
up with a join, which cannot be skewed because every join key is a rare token.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import build_list_array
from tidemark.llm.batches import (
    Columns,
    map_text_columns,
    as_text,
    flat_map_text_batches,
    split_text_batches,
)
from tidemark.llm.sampling import select_most_frequent
from tidemark.llm.window_network import WindowNetwork
from tidemark.llm.words import NOT_SPACE, Words, hash_strings
from tidemark.storage import materialize

# Number of most frequent tokens that get a dedicated class and embedding, respectively.
OWN_CLASSES, OWN_EMBEDDINGS = 48, 4096
POSITIONS_PER_STEP = 2048
# Updates are quantized to integers in these units so that summation order cannot affect the model.
UPDATE_QUANTIZATION_STEP = 2.0**-44
UPDATES_PER_SUM = 16


class Vocabulary:
    """Common tokens ranked by frequency, plus a final entry shared by all other tokens."""

    def __init__(self, common_counts: pa.Table, total: int):
        common_counts = common_counts.sort_by(
            [("n", "descending"), ("token", "ascending")]
        )
        counts = common_counts["n"].to_numpy()
        self.total = total
        self.tokens = pd.Index(common_counts["token"].to_numpy())

        ranks = np.arange(len(counts))
        rank_buckets = np.log2(np.maximum(ranks / OWN_CLASSES, 1)).astype(np.int64)
        classes = np.minimum(ranks, OWN_CLASSES) + rank_buckets
        self.classes = np.append(classes, classes.max(initial=-1) + 1)
        # The last class includes a pseudocount of 1 for unseen tokens.
        class_counts = np.bincount(
            self.classes, np.append(counts, total - counts.sum() + 1)
        )
        self.priors = class_counts / class_counts.sum()
        self.log_shares = np.log(np.append(counts, 1) / class_counts[self.classes])

        # Input 0 is padding. Tokens without a dedicated embedding use their class embedding.
        self.inputs = 1 + self.classes
        embedded_ranks = ranks[:OWN_EMBEDDINGS]
        self.inputs[embedded_ranks] = 1 + len(class_counts) + embedded_ranks


@dataclass(frozen=True)
class Predictor:
    """The bounded-size part of the model, sent to every task."""

    vocabulary: Vocabulary
    network: WindowNetwork
    parameters: np.ndarray

    def describe(self, texts: pa.Array) -> Columns:
        """Return each text's token count, partial log-likelihood and rare tokens.

        The partial log-likelihood assumes a corpus count of 1 for every rare token.
        """
        words = Words.split(texts, NOT_SPACE)
        hashes = hash_strings(words.distinct)
        ranks = self.vocabulary.tokens.get_indexer(hashes)[words.codes]
        class_log_probs = [np.empty(0)]
        for inputs, targets in self._steps(words, ranks):
            log_probs = self.network.log_probabilities(self.parameters, inputs, targets)
            class_log_probs.append(log_probs[targets >= 0])
        rare_indices = np.flatnonzero(ranks < 0)
        return {
            "n_tokens": words.counts,
            "partial": words.totals(
                np.concatenate(class_log_probs) + self.vocabulary.log_shares[ranks]
            ),
            "rare": build_list_array(
                words.owners[rare_indices],
                pa.array(hashes[words.codes[rare_indices]]),
                len(texts),
            ),
        }

    def train(
        self, batches: Iterable[pa.RecordBatch], learning_rate: float
    ) -> tuple[np.ndarray, int]:
        """Run Adagrad over the texts and return the parameter delta and the token count."""
        parameters = self.parameters.copy()
        squared_grad_sum = np.ones_like(self.parameters)
        num_tokens = 0
        for batch in split_text_batches(batches):
            words = Words.split(batch["text"], NOT_SPACE)
            ranks = self.vocabulary.tokens.get_indexer(hash_strings(words.distinct))[
                words.codes
            ]
            num_tokens += len(ranks)
            for inputs, targets in self._steps(words, ranks):
                gradient = self.network.gradient(parameters, inputs, targets)
                squared_grad_sum += gradient * gradient
                parameters -= learning_rate * gradient / np.sqrt(squared_grad_sum)
        return parameters - self.parameters, num_tokens

    def _steps(
        self, words: Words, ranks: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield mini-batches of inputs and targets, padded so that no window spans two texts."""
        radius = self.network.radius
        inputs, _ = words.spaced(self.vocabulary.inputs[ranks], radius, 0)
        targets = words.spaced(self.vocabulary.classes[ranks], radius, -1)[0][
            radius:-radius
        ]
        for start in range(0, len(targets), POSITIONS_PER_STEP):
            end = start + POSITIONS_PER_STEP
            yield inputs[start : end + 2 * radius], targets[start:end]


@dataclass(frozen=True)
class MaskedModel:
    """A predictor and the materialized counts of the rare tokens it does not include."""

    predictor: Predictor
    rare_counts: DataFrame


def fit_masked_model(
    docs: DataFrame,
    *,
    text: str = "text",
    radius: int = 2,
    rounds: int = 4,
    epochs: int = 1,
    learning_rate: float = 0.1,
    max_common_tokens: int = 1 << 19,
    seed: int = 0,
) -> MaskedModel:
    """Count all tokens and train the network for ``epochs`` passes over the corpus.

    Each round uses a different subset of the documents. Every task trains a copy of the network on
    its partition, and the copies are averaged by tree aggregation, weighted by token count. Null
    and empty texts are ignored, and duplicate texts count separately. ``max_common_tokens`` limits
    how many counts are collected and broadcast; all tokens are still counted.
    """
    if radius < 1 or rounds < 1:
        raise ValueError("need a radius and a number of rounds of at least 1")
    texts = docs.select(as_text(text).alias("text"))
    counts = flat_map_text_batches(texts, "token bigint, n bigint", _count_tokens)
    counts = materialize(counts.groupBy("token").agg(F.sum("n").alias("n")))
    common_counts = select_most_frequent(counts, max_common_tokens).toArrow()
    vocabulary = Vocabulary(common_counts, counts.agg(F.sum("n")).first()[0] or 0)

    network = WindowNetwork(
        int(vocabulary.inputs.max()) + 1, len(vocabulary.priors), radius
    )
    predictor = Predictor(vocabulary, network, network.initial(vocabulary.priors, seed))
    for step in range(epochs * rounds if vocabulary.total else 0):
        bucket = F.pmod(F.xxhash64(F.lit(seed + step // rounds), text), F.lit(rounds))
        round_texts = docs.where(bucket == step % rounds).select(
            as_text(text).alias("text")
        )
        predictor = _train_round(
            round_texts, predictor, learning_rate / (1 + step) ** 0.5
        )

    min_common_count = int(
        common_counts["n"].to_numpy().min(initial=vocabulary.total + 1)
    )
    return MaskedModel(predictor, counts.where(F.col("n") < min_common_count))


def score_pseudo_likelihood(
    docs: DataFrame, model: MaskedModel, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return each row's id, ``n_tokens``, ``log_likelihood`` and ``pseudo_perplexity``.

    ``log_likelihood`` is the sum of the natural logs of the tokens' conditional probabilities.
    Tokens unseen in training get a count of 1. Null or empty texts have 0 tokens, a log-likelihood
    of 0 and null perplexity. Ids are passed through unchanged and may be null or duplicated.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    schema = "n_tokens bigint, partial double, rare array<bigint>"
    scored = map_text_columns(rows, "text", schema, model.predictor.describe).drop(
        "text"
    )
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))
    # Sum as decimals so the result does not depend on summation order.
    correction = F.sum(F.ln("n").cast("decimal(14, 12)")).cast("double")
    rare_corrections = (
        scored.select("row", F.explode("rare").alias("token"))
        .join(model.rare_counts.where("n > 1"), "token")
        .groupBy("row")
        .agg(correction.alias("gain"))
    )
    log_likelihood = F.col("partial") + F.coalesce("gain", F.lit(0.0))
    return scored.join(rare_corrections, "row", "left").select(
        F.col("id").alias(id_column),
        "n_tokens",
        log_likelihood.alias("log_likelihood"),
        F.exp(-F.try_divide(log_likelihood, "n_tokens")).alias("pseudo_perplexity"),
    )


def _count_tokens(batch: pa.RecordBatch) -> Columns:
    words = Words.split(batch["text"], NOT_SPACE)
    return {"token": hash_strings(words.distinct), "n": np.bincount(words.codes)}


def _train_round(
    texts: DataFrame, predictor: Predictor, learning_rate: float
) -> Predictor:
    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        delta, num_tokens = predictor.train(batches, learning_rate)
        weighted_update = np.append(delta, 1.0) * (
            num_tokens / predictor.vocabulary.total / UPDATE_QUANTIZATION_STEP
        )
        yield pa.record_batch(
            {"update": [weighted_update.round().astype(np.int64).tobytes()]}
        )

    def sum_updates(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        buffers = (update.as_py() for batch in batches for update in batch["update"])
        zeros = np.zeros(update_length, np.int64)
        return sum((np.frombuffer(buffer, np.int64) for buffer in buffers), zeros)

    def merge_updates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"update": [sum_updates(batches).tobytes()]})

    update_length = len(predictor.parameters) + 1
    num_partitions = texts.rdd.getNumPartitions()
    updates = texts.mapInArrow(train_partition, "update binary")
    while num_partitions > UPDATES_PER_SUM:
        num_partitions = ceil(num_partitions / UPDATES_PER_SUM)
        updates = updates.repartition(num_partitions).mapInArrow(
            merge_updates, "update binary"
        )
    update_sum = sum_updates(updates.toArrow().to_batches())
    mean_delta = update_sum[:-1] / max(update_sum[-1], 1)
    return replace(
        predictor, parameters=(predictor.parameters + mean_delta).astype(np.float32)
    )
