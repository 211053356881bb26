"""b-bit MinHash sketches of word shingles (Li and König), with exact Jaccard verification."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

from tidemark.llm.arrays import (
    chunk_by_weight,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    mix64,
)
from tidemark.llm.batches import Columns
from tidemark.llm.words import NOT_SPACE, Words, rolling_hash, factorize_ngrams

SKETCH_SCHEMA = (
    "n_shingles bigint, digest binary, signature binary, bands array<bigint>"
)

# Batch sizes for permuting and looking up shingles.
PERMUTED_AT_ONCE, COMPARED_AT_ONCE = 512, 1 << 20


@dataclass(frozen=True)
class MinHash:
    """MinHash configuration and sketching for near-duplicate detection.

    Words are split on ASCII whitespace, with A to Z lower-cased. A text's shingles are its distinct
    runs of ``shingle_words`` words; a shorter text forms a single shingle. Two texts are near
    duplicates if the Jaccard similarity of their shingle sets is at least ``threshold``.

    The LSH bands and the estimate cutoff are derived from ``miss_chance``, which bounds the false
    negative rate of each for pairs exactly at the threshold. The rate is far lower above it.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 256
    bits: int = 2
    miss_chance: float = 5e-6
    seed: int = 0

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "need at least one word per shingle, and 0 < threshold <= 1"
            )
        if self.hashes < 64 or self.hashes % 64 or not 1 <= self.bits <= 8:
            raise ValueError("need a multiple of 64 hashes, and 1 to 8 bits of each")

    @cached_property
    def band_rows(self) -> int:
        """The most rows per LSH band that keep the false negative rate within ``miss_chance``."""
        miss_rates = {
            rows: (1 - self.threshold**rows) ** (self.hashes // rows)
            for rows in range(1, self.hashes + 1)
        }
        return max(
            (rows for rows, rate in miss_rates.items() if rate <= self.miss_chance),
            default=1,
        )

    @cached_property
    def cutoff(self) -> float:
        """The minimum estimated similarity for a pair to be verified exactly."""
        match_prob = Fraction(
            self.threshold + (1 - self.threshold) / 2**self.bits
        ).limit_denominator()
        binomial_pmf = (
            float(
                math.comb(self.hashes, n)
                * match_prob**n
                * (1 - match_prob) ** (self.hashes - n)
            )
            for n in range(self.hashes + 1)
        )
        return self._corrected(
            sum(tail <= self.miss_chance for tail in accumulate(binomial_pmf))
        )

    def sketch(self, texts: pa.Array) -> Columns:
        """Compute each shingle set's size, 128-bit digest, packed signature and LSH band keys."""
        words = Words.split(texts, NOT_SPACE)
        sequence, starts, counts = _shingles(words, words.hashes(), self.shingle_words)
        shingles = mix64(rolling_hash(sequence, self.shingle_words)[starts])
        multipliers = (
            np.random.default_rng(self.seed).integers(2**32, size=self.hashes) | 1
        )
        multipliers = multipliers.astype(np.uint32)

        minhashes = np.full((len(texts), self.hashes), 2**32 - 1, np.uint32)
        sizes, digests = [], []
        for row, (first, end) in zip(minhashes, pairwise(lengths_to_offsets(counts))):
            shingle_set = _sorted_distinct(shingles[first:end])
            sizes.append(len(shingle_set))
            digests.append(
                xxhash.xxh3_128_digest(shingle_set.tobytes())
                if len(shingle_set)
                else None
            )
            # Multiplying by an odd number permutes the odd numbers modulo 2**32.
            odd_hashes = shingle_set.astype(np.uint32) | 1
            for start in range(0, len(odd_hashes), PERMUTED_AT_ONCE):
                permuted = (
                    odd_hashes[start : start + PERMUTED_AT_ONCE, None] * multipliers
                )
                np.minimum(row, permuted.min(axis=0), out=row)

        # Rehash because the low bits of a product depend only on the low bits of its factors.
        minhashes = mix64(minhashes)
        packed = self._pack(minhashes)
        bands = self._bands(minhashes)
        return {
            "n_shingles": sizes,
            "digest": digests,
            "signature": packed,
            "bands": bands,
        }

    def unpack(self, signatures: pa.Array) -> np.ndarray:
        """Unpack signatures into 64-bit words, indexed by bit plane, word and row."""
        words = np.frombuffer(
            b"".join(signatures.to_numpy(zero_copy_only=False)), np.uint64
        )
        return words.reshape(len(signatures), self.bits, -1).transpose(1, 2, 0).copy()

    def estimate(
        self, unpacked: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Estimate the Jaccard similarity of row pairs by counting matching b-bit minhashes."""
        mismatches = np.bitwise_or.reduce(
            unpacked.take(left, 2) ^ unpacked.take(right, 2)
        )
        return self._corrected(
            self.hashes - np.bitwise_count(mismatches).sum(0, dtype=np.int32)
        )

    def _corrected(self, n_matches: np.ndarray | int) -> np.ndarray | float:
        """Convert a match count to a similarity, correcting for collisions in the low bits."""
        collision_prob = 1 / 2**self.bits
        return (n_matches / self.hashes - collision_prob) / (1 - collision_prob)

    def _pack(self, minhashes: np.ndarray) -> list[bytes]:
        bit_positions = np.arange(self.bits, dtype=np.uint8)[:, None]
        bit_planes = np.packbits(
            minhashes.astype(np.uint8)[:, None, :] >> bit_positions & 1, axis=2
        )
        return [row.tobytes() for row in bit_planes]

    def _bands(self, minhashes: np.ndarray) -> pa.Array:
        n_bands = self.hashes // self.band_rows
        keys = np.tile(np.arange(n_bands), (len(minhashes), 1))
        for row in range(self.band_rows):
            keys = mix64(keys ^ minhashes[:, row * n_bands : (row + 1) * n_bands])
        return pa.FixedSizeListArray.from_arrays(keys.ravel(), n_bands)


class ShingleSets:
    """Exact shingle sets for a batch of texts, compared by value rather than by hash.

    Each set is stored as a delta (symmetric difference) from the shingles found in most texts. Two
    sets differ exactly where their deltas do, so comparing near duplicates scales with their edits.
    """

    def __init__(self, texts: pa.Array, settings: MinHash):
        words = Words.split(texts, NOT_SPACE)
        sequence, starts, counts = _shingles(
            words, words.codes + 1, settings.shingle_words
        )
        shingles = factorize_ngrams(sequence, starts, settings.shingle_words)
        entries = _sorted_distinct(lengths_to_parent_indices(counts) << 32 | shingles)
        majority_shingles = np.flatnonzero(
            2 * np.bincount(entries % (1 << 32)) > len(texts)
        )
        baseline = (np.arange(len(texts))[:, None] << 32 | majority_shingles).ravel()
        deltas = np.setxor1d(entries, baseline, assume_unique=True)
        text_indices, shingles = np.divmod(deltas, 1 << 32)
        # Delta entries unique to one text are counted but never need to be looked up.
        is_shared = np.bincount(shingles)[shingles] > 1

        self._threshold = Fraction(settings.threshold).limit_denominator()
        self._sizes, self._deviating, self._shared = (
            np.bincount(indices, minlength=len(texts))
            for indices in (entries >> 32, text_indices, text_indices[is_shared])
        )
        self._offsets = lengths_to_offsets(self._shared)
        self._shingles = shingles[is_shared]
        self._entries = pd.Index(mix64(deltas[is_shared]))

    def similar(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each pair meets the Jaccard threshold, using exact integer arithmetic."""
        swap = self._shared[left] > self._shared[right]
        left, right = np.where(swap, right, left), np.where(swap, left, right)
        is_similar = self._suffices(self._shared[left], left, right)
        candidate_pairs = np.flatnonzero(is_similar)
        for chunk in chunk_by_weight(
            self._shared[left[candidate_pairs]], COMPARED_AT_ONCE
        ):
            pairs = candidate_pairs[chunk]
            n_common = self._common_deviations(left[pairs], right[pairs])
            is_similar[pairs] = self._suffices(n_common, left[pairs], right[pairs])
        return is_similar

    def _common_deviations(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        sizes = self._shared[left]
        lookup_keys = (
            np.repeat(right, sizes) << 32
            | self._shingles[concat_ranges(self._offsets[left], sizes)]
        )
        is_present = self._entries.get_indexer(mix64(lookup_keys)) >= 0
        return np.diff(lengths_to_offsets(is_present)[lengths_to_offsets(sizes)])

    def _suffices(
        self, n_common: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        symmetric_diff = self._deviating[left] + self._deviating[right] - 2 * n_common
        intersection = (self._sizes[left] + self._sizes[right] - symmetric_diff) // 2
        numerator, denominator = self._threshold.as_integer_ratio()
        return (intersection > 0) & (
            intersection * denominator >= (intersection + symmetric_diff) * numerator
        )


def _shingles(words: Words, values: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Return the zero-padded word values, shingle start offsets and shingle count per text."""
    sequence, _ = words.spaced(values, width - 1, 0)
    text_starts = words.offsets[:-1] + (width - 1) * np.arange(1, len(words.offsets))
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    return sequence, concat_ranges(text_starts, counts), counts


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), dtype=bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
