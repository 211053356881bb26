"""NumPy helpers for ragged arrays stored in Arrow's flattened list layout."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def chunk_by_weight(weights: np.ndarray, limit: float) -> Iterator[slice]:
    """Return contiguous slices whose weight, excluding their last element, is below ``limit``."""
    chunk_ids = (np.cumsum(weights) - weights) // limit
    chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*chunk_starts, len(weights)]))


def build_list_array(
    parent_indices: np.ndarray, values: pa.Array, num_lists: int
) -> pa.ListArray:
    """Group ``values`` into ``num_lists`` lists. Values must be sorted by ``parent_indices``."""
    offsets = lengths_to_offsets(np.bincount(parent_indices, minlength=num_lists))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash in which every output bit depends on all input bits."""
    mixed = values.astype(np.uint64)
    # The shifts and multipliers come from the SplitMix64 finalizer.
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return (mixed ^ (mixed >> 31)).view(np.int64)
