"""Interpolated Kneser-Ney probabilities from n-gram counts.

Each n-gram is encoded as one integer in base ``alphabet`` (the alphabet size), with one digit per
symbol and the first symbol most significant.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd


class NgramLevel:
    """N-gram counts for one order, with the per-context statistics for backoff weights."""

    def __init__(
        self, ngrams: np.ndarray, counts: np.ndarray, length: int, alphabet: int
    ):
        contexts, context_indices = np.unique(ngrams // alphabet, return_inverse=True)
        self._length, self._alphabet = length, alphabet
        self._grams = pd.Index(ngrams)
        self._contexts = pd.Index(contexts)
        # A failed lookup returns -1, which indexes the trailing zero sentinel.
        self._counts = np.append(counts, 0)
        self._totals = np.bincount(context_indices, counts, len(contexts) + 1)
        self._followers = np.bincount(context_indices, minlength=len(contexts) + 1)

    def interpolate(
        self, ngrams: np.ndarray, lower_probs: np.ndarray, discount: float
    ) -> np.ndarray:
        """Discount this level's counts and redistribute that mass according to ``lower_probs``."""
        suffixes = ngrams % self._alphabet**self._length
        context_indices = self._contexts.get_indexer(suffixes // self._alphabet)
        discounted = np.maximum(
            self._counts[self._grams.get_indexer(suffixes)] - discount, 0
        )
        backoff_mass = discount * self._followers[context_indices]
        total = self._totals[context_indices]
        return np.where(
            total > 0,
            (discounted + backoff_mass * lower_probs) / np.maximum(total, 1),
            lower_probs,
        )


def build_levels(
    ngrams: np.ndarray, counts: np.ndarray, order: int, alphabet: int
) -> list[NgramLevel]:
    """Build one level per order, lowest first, from distinct n-grams of length ``order``.

    Lower orders use continuation counts: the number of distinct symbols preceding each n-gram.
    """
    ngrams = ngrams[counts > 0]
    counts = counts[counts > 0]
    levels = []
    for length in range(order, 0, -1):
        levels.insert(0, NgramLevel(ngrams, counts, length, alphabet))
        ngrams, counts = np.unique(
            ngrams % alphabet ** (length - 1), return_counts=True
        )
    return levels


def compute_probabilities(
    levels: Sequence[NgramLevel],
    ngrams: np.ndarray,
    backoff: np.ndarray,
    discount: float,
) -> np.ndarray:
    """Return P(last symbol | context) per n-gram, using ``backoff`` as the base probabilities."""
    for level in levels:
        backoff = level.interpolate(ngrams, backoff, discount)
    return backoff
