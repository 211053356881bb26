"""Vectorized word tokenization and n-gram encoding for batches of texts."""

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tidemark.llm.arrays import lengths_to_offsets, lengths_to_parent_indices

# Base of the polynomial rolling hash. Any large odd number works.
ROLLING_HASH_BASE = 0x2545F4914F6CDD1D


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


# Byte classes that define word characters. Each includes all non-ASCII characters.
NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
LETTERS = byte_class(rb"[A-Za-z\x80-\xFF]")
LETTERS_AND_DIGITS = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, flattened in text order.

    ``codes`` holds each word's index in ``distinct``, and ``offsets`` the index of each text's
    first word. ``extents`` holds each word's half-open byte range in ``data``, and ``origins``
    the starting byte offset of each text.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    data: np.ndarray
    extents: np.ndarray
    origins: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, byte_table: bytes) -> "Words":
        """Split into maximal runs of ``byte_table`` bytes, lowercasing ASCII. Nulls have no words."""
        data, text_offsets, word_mask, spans = _locate_words(
            pc.ascii_lower(texts), byte_table
        )
        words = strings_from_utf8(
            data[word_mask], lengths_to_offsets(spans[:, 1] - spans[:, 0])
        )
        encoded = words.dictionary_encode()
        offsets = np.searchsorted(spans.ravel(), text_offsets) // 2
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            offsets,
            data,
            spans,
            text_offsets,
        )

    @classmethod
    def split_any_script(cls, texts: pa.Array, byte_table: bytes) -> "Words":
        """Like ``split``, but lowercase Unicode too and keep only letters and marks beyond ASCII."""
        cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\p{L}\p{M}]+", " ")
        return cls.split(pc.utf8_lower(cleaned), byte_table)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return lengths_to_parent_indices(self.counts)

    def hashes(self) -> np.ndarray:
        return hash_strings(self.distinct)[self.codes]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word ``values`` for each text."""
        return np.bincount(self.owners, values, len(self.counts)).astype(np.float64)

    def spaced(
        self, values: np.ndarray, gap: int, fill_value: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad per-word ``values`` with ``gap`` fill values before, between and after the texts.

        Return the padded sequence and each word's position in it.
        """
        positions = np.arange(len(values)) + gap * (self.owners + 1)
        padded = np.full(
            len(values) + gap * len(self.offsets), fill_value, dtype=values.dtype
        )
        padded[positions] = values
        return padded, positions

    def characters_before(
        self, text_indices: np.ndarray, byte_offsets: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in ``data`` to character offsets within their texts."""
        continuations = np.flatnonzero(self.data >> 6 == 0b10)
        text_offsets = self.origins[text_indices]
        extra_bytes = np.searchsorted(continuations, byte_offsets) - np.searchsorted(
            continuations, text_offsets
        )
        return byte_offsets - text_offsets - extra_bytes


def count_words(texts: pa.Array, byte_table: bytes) -> np.ndarray:
    """Compute ``Words.split(...).counts`` without the cost of dictionary encoding."""
    _, text_offsets, _, spans = _locate_words(texts, byte_table)
    return np.diff(np.searchsorted(spans.ravel(), text_offsets)) // 2


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the byte offsets of an array of non-null texts."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def strings_from_utf8(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets. This is the inverse of ``utf8_bytes``."""
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64).view(np.int64)


def rolling_hash(
    values: np.ndarray, width: int, base: int = ROLLING_HASH_BASE
) -> np.ndarray:
    """Encode each sliding window of ``width`` values as digits in ``base``, modulo 2**64.

    With the default base and hashed input values, this is a polynomial hash of the window.
    """
    num_windows = max(len(values) - width + 1, 0)
    hashes = np.zeros(num_windows, np.int64)
    for offset in range(width):
        hashes *= base
        hashes += values[offset : offset + num_windows]
    return hashes


def factorize_ngrams(codes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Assign zero-based, collision-free ids to the n-grams of ``width`` codes at ``starts``."""
    base = int(codes.max(initial=0)) + 1
    ngram_ids = np.zeros(len(starts), np.int64)
    for offset in range(width):
        ngram_ids, _ = pd.factorize(ngram_ids * base + codes[starts + offset])
    return ngram_ids


def _locate_words(texts: pa.Array, byte_table: bytes) -> tuple[np.ndarray, ...]:
    """Return the space-terminated texts' bytes, text offsets, word byte mask and word spans."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", " "
    )
    data, text_offsets = utf8_bytes(terminated)
    word_mask = np.frombuffer(data.tobytes().translate(byte_table), dtype=bool)
    return (
        data,
        text_offsets,
        word_mask,
        np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2),
    )
