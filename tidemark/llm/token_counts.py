"""Count the tokens a unigram tokenizer would produce, without materializing them.

An Aho-Corasick automaton finds every vocabulary piece that occurs in a text. The Viterbi algorithm
then tracks just two numbers per position: the best score so far and its token count. No
backpointers or token id lists are stored.
"""

from collections.abc import Callable, Iterable, Mapping
from functools import cached_property
from heapq import merge
from itertools import pairwise
from math import inf, log
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tidemark.llm.arrays import lengths_to_parent_indices
from tidemark.llm.batches import Columns, map_text_columns
from tidemark.llm.words import strings_from_utf8, utf8_bytes

# Unigram tokenizers score an out-of-vocabulary character this far below the lowest piece score.
UNKNOWN_PENALTY = 10.0
# Limits of the per-task segment cache: maximum entries, and maximum segment length in characters.
REMEMBERED_STRETCHES = 400_000
REMEMBERED_LENGTH = 64

# (index of the piece's last character, (length, score, is_unknown))
Match = tuple[int, tuple[int, float, bool]]


class UnigramCounter:
    """Token counter that matches a unigram tokenizer with these piece scores, in double precision.

    Ties between paths go to the one whose last piece starts earlier. An out-of-vocabulary
    character may be emitted as unknown. With ``byte_fallback`` it counts as one token per byte;
    otherwise consecutive unknown characters count as a single token.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        byte_fallback: bool = False,
        normalize: Callable[[str], str] = str,
    ):
        if not scores or "" in scores:
            raise ValueError("a vocabulary needs pieces, and none of them may be empty")
        self.scores = dict(scores)
        self.byte_fallback = byte_fallback
        self.normalize = normalize
        self._unknown_score = min(self.scores.values()) - UNKNOWN_PENALTY
        self._characters = frozenset(piece for piece in self.scores if len(piece) == 1)
        self._remembered: dict[str, tuple[float, int]] = {}

    @classmethod
    def from_sentencepiece(cls, model_file: str) -> "UnigramCounter":
        """Load the pieces, scores and normalization from a SentencePiece model file.

        A BPE model's scores are integers that only rank its merges, so its pieces are assigned
        Zipf log-probabilities instead. The counts are then those of a unigram tokenizer with the
        same vocabulary, and only approximate the true BPE counts.
        """
        model = SentencePieceProcessor(model_file=str(model_file))
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        regular_ids = (
            id_ for id_ in ids if not any(check(id_) for check in special_checks)
        )
        scores = {model.id_to_piece(id_): model.get_score(id_) for id_ in regular_ids}
        if all(score.is_integer() for score in scores.values()):
            scores = {piece: _zipf_score(rank) for rank, piece in enumerate(scores)}
        return cls(
            scores, any(map(model.is_byte, ids)), lambda text: model.normalize(text)
        )

    def best_path(self, text: str) -> tuple[float, int]:
        """Return the score and token count of the best segmentation of a normalized text."""
        matches = self._automaton.iter(text)
        if not self._characters.issuperset(text):
            matches = self._with_unknowns(text, matches)
        best_scores = [0.0] + [-inf] * len(text)
        counts = [0] * (len(text) + 1)
        ends_unknown = [False] * len(best_scores)
        # Matches are ordered by end position, then longest first, so ties must keep the first match.
        for last_idx, (length, score, is_unknown) in matches:
            end = last_idx + 1
            start = end - length
            if (total := best_scores[start] + score) > best_scores[end]:
                added = (
                    self._unknown_tokens(text[last_idx], ends_unknown[start])
                    if is_unknown
                    else 1
                )
                best_scores[end], counts[end], ends_unknown[end] = (
                    total,
                    counts[start] + added,
                    is_unknown,
                )
        return best_scores[-1], counts[-1]

    def describe(self, texts: pa.Array) -> Columns:
        """Compute ``n_tokens`` and ``path_score`` for each text.

        Texts are split at boundaries that no piece can span. Each distinct segment is scored once.
        """
        normalized = [
            self.normalize(text) if text else "" for text in texts.to_pylist()
        ]
        data, text_offsets = utf8_bytes(pa.array(normalized, pa.large_string()))
        is_boundary = np.ones(len(data) + 1, dtype=bool)
        is_boundary[1:-1] = self._separable.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = strings_from_utf8(data, boundaries).dictionary_encode()

        distinct = segments.dictionary.to_numpy(zero_copy_only=False)
        paths = np.fromiter(
            map(self._recall, distinct), [("score", float), ("tokens", int)]
        )
        text_indices = lengths_to_parent_indices(
            np.diff(boundaries.searchsorted(text_offsets))
        )
        codes = segments.indices.to_numpy()
        return {
            "n_tokens": np.bincount(text_indices, paths["tokens"][codes], len(texts)),
            "path_score": np.bincount(text_indices, paths["score"][codes], len(texts)),
        }

    def _recall(self, segment: str) -> tuple[float, int]:
        path = self._remembered.get(segment)
        if path is None:
            path = self.best_path(segment)
            if len(segment) <= REMEMBERED_LENGTH:
                if len(self._remembered) >= REMEMBERED_STRETCHES:
                    self._remembered.clear()
                self._remembered[segment] = path
        return path

    def _with_unknowns(self, text: str, matches: Iterable[Match]) -> Iterable[Match]:
        unknown = (1, self._unknown_score, True)
        oov_matches = (
            (i, unknown) for i, char in enumerate(text) if char not in self._characters
        )
        return merge(matches, oov_matches, key=itemgetter(0))

    def _unknown_tokens(self, character: str, after_unknown: bool) -> int:
        return len(character.encode()) if self.byte_fallback else int(not after_unknown)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self.scores.items():
            automaton.add_word(piece, (len(piece), score, False))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _separable(self) -> np.ndarray:
        """Lookup table of whether two adjacent bytes always have a token boundary between them."""
        separable = np.ones((256, 256), dtype=bool)
        separable[:, 0x80:0xC0] = False
        for piece in self.scores:
            for pair in pairwise(piece.encode()):
                separable[pair] = False
        if not self.byte_fallback:
            in_vocab = np.array(
                [byte < 0x80 and chr(byte) in self._characters for byte in range(256)]
            )
            separable &= in_vocab[:, None] | in_vocab
        return separable


def count_tokens(
    docs: DataFrame, counter: UnigramCounter, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens`` and ``path_score``, the sum of the token scores.

    Both are 0 for null or empty text. Special tokens are not added, and their literal strings are
    treated as ordinary text. Duplicate rows are preserved and get identical results.
    """
    return map_text_columns(
        docs, text, "n_tokens bigint, path_score double", counter.describe
    )


def _zipf_score(rank: int) -> float:
    """Return a Zipf log-probability, rounded to 1/64 so sums and ties are exact even in float32."""
    return round(64 * log(0.1 / (rank + 1))) / 64
