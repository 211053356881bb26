"""Choose how many documents of each length to select so that their lengths sum to a budget."""

from collections.abc import Iterator

import numpy as np

# This many tokens of a budget, plus the longest document, are left for the exact knapsack solver.
EXACT_TOKENS = 1 << 16


def fit_budget(
    lengths: np.ndarray, available: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a document count per length, at most ``available``, that fills the token ``budget``.

    ``lengths`` must be distinct and positive. Most of a large budget is filled by sampling the same
    fraction of every length, which preserves the length distribution and bounds the remaining
    knapsack problem. Rounding errors carry over from one length to the next, so a length with a
    single document is also sampled without bias.
    """
    bulk_budget = max(budget - EXACT_TOKENS - int(lengths.max(initial=0)), 0)
    fraction = min(bulk_budget / max(int(lengths @ available), 1), 1)
    cumulative = np.floor(np.cumsum(available) * fraction + rng.random()).astype(
        np.int64
    )
    selected = np.minimum(np.diff(cumulative, prepend=0), available)
    return selected + bounded_knapsack(
        lengths, available - selected, budget - lengths @ selected, rng
    )


def bounded_knapsack(
    lengths: np.ndarray, available: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the counts whose total length is closest to ``budget``; ties go to the lower total.

    Documents of each length are grouped into items of 1, 2, 4, ... documents (binary splitting).
    The DP table records the item that first reached each total, which is enough to backtrack the
    solution. Items are shuffled to avoid bias towards any length.
    """
    selected = np.zeros(len(lengths), np.int64)
    if budget <= 0:
        return selected
    # A total of twice the budget or more is never closer than the empty selection.
    limit = 2 * int(budget)
    max_counts = np.minimum(available, (limit - 1) // lengths).tolist()
    items = [
        (length_idx, size)
        for length_idx, count in enumerate(max_counts)
        for size in _binary_split(count)
    ]
    rng.shuffle(items)

    gcd = max(int(np.gcd.reduce(lengths[np.flatnonzero(max_counts)])), 1)
    best_possible = (2 * budget + gcd - 1) // (2 * gcd) * gcd
    reachable = np.zeros(limit, dtype=bool)
    backpointers = np.zeros(limit, np.int32)
    reachable[0] = True
    for item_idx, (length_idx, size) in enumerate(items):
        if reachable[best_possible]:
            break
        weight = lengths[length_idx] * size
        new_totals = np.flatnonzero(reachable[:-weight] > reachable[weight:]) + weight
        reachable[new_totals], backpointers[new_totals] = True, item_idx

    totals = np.flatnonzero(reachable)
    total = totals[np.abs(totals - budget).argmin()]
    while total:
        length_idx, size = items[backpointers[total]]
        selected[length_idx] += size
        total -= lengths[length_idx] * size
    return selected


def _binary_split(count: int) -> Iterator[int]:
    """Yield sizes that sum to ``count`` and whose subset sums cover every smaller count."""
    size = 1
    while count > 0:
        yield min(size, count)
        count, size = count - size, 2 * size
