"""Vectorized Viterbi segmentation of words into SentencePiece pieces, in NumPy.

Words of equal length are processed together, one character at a time. At each position, the hashes of the substrings
ending there are looked up in the sorted piece keys, and each word's best score and backpointer are recorded.

A unigram model scores a path by the sum of its piece scores. For a byte-pair encoding (BPE) model, the encoding is
the unique path on which every pair of adjacent pieces would also remain separate if encoded on its own, so the
search disallows all other transitions. In both cases the ids match those of the SentencePiece library.
"""

from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np

from assayer.llm.words import HASH_BASE

NO_PIECE = -1

_BITS_PER_CHARACTER = 21
_FILTER_BITS = 20


def _key(text: str) -> int:
    key = 0
    for character in text:
        key = (key + ord(character) + 1) * HASH_BASE % 2**64
    return key


class SortedHashIndex:
    """Vectorized lookup of 64-bit hashes in a sorted array. A bitmap filter on the leading bits skips most searches."""

    def __init__(self, values: Mapping[int, int]):
        self._keys = np.array(sorted(values), np.uint64)
        self._values = np.array([values[key] for key in sorted(values)], np.int32)
        self._filter = np.zeros(1 << _FILTER_BITS, bool)
        self._filter[self._keys >> (64 - _FILTER_BITS)] = True

    def probe(self, hashes: np.ndarray) -> np.ndarray:
        """Return the value for each hash, or `NO_PIECE` if it is not in the index."""
        flat = hashes.ravel()
        results = np.full(hashes.size, NO_PIECE, np.int32)
        candidates = np.flatnonzero(
            self._filter[(flat >> (64 - _FILTER_BITS)).view(np.int64)]
        )
        indices = np.minimum(
            np.searchsorted(self._keys, flat[candidates]), len(self._keys) - 1
        )
        results[candidates] = np.where(
            self._keys[indices] == flat[candidates], self._values[indices], NO_PIECE
        )
        return results.reshape(hashes.shape)


def _merge_history(
    piece: str, ids: Mapping[str, int], scores: list[float]
) -> Iterator[tuple[int, int, float]]:
    """Replay a piece's BPE merges, yielding the first and last symbol ids and the next merge score at each step."""
    symbols = list(piece)
    while True:
        merge_scores = [
            scores[ids.get(left + right, NO_PIECE)] for left, right in pairwise(symbols)
        ]
        best_score = max(merge_scores, default=-np.inf)
        yield ids.get(symbols[0], NO_PIECE), ids.get(symbols[-1], NO_PIECE), best_score
        if best_score == -np.inf:
            return
        index = merge_scores.index(best_score)
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]


class Lattice:
    """Lookup tables for Viterbi search, built from a vocabulary's `ids` by piece and `scores` by id."""

    def __init__(self, ids: Mapping[str, int], scores: list[float], byte_pair: bool):
        scores = [*scores, -np.inf]
        ids_by_key = {_key(piece): piece_id for piece, piece_id in ids.items()}
        self._pieces = SortedHashIndex(ids_by_key)
        self._longest = max(map(len, ids))
        self._byte_pair = byte_pair
        bigrams = {left + right for piece in ids for left, right in pairwise(piece)}
        self._inner_pairs = SortedHashIndex(dict.fromkeys(map(_key, bigrams), 0))
        self._scores = np.array(scores)
        self._keys = np.zeros(len(scores), np.uint64)
        self.lengths = np.ones(len(scores), np.int64)
        self._keys[list(ids_by_key.values())], self.lengths[list(ids.values())] = list(
            ids_by_key
        ), list(map(len, ids))
        self._shifts = np.uint64(HASH_BASE) ** self.lengths.astype(np.uint64)
        self._unknown_score = min(scores[:-1]) - 10
        if byte_pair:
            self._edges = np.full((2, len(scores) * self._longest), NO_PIECE)
            self._next_merge = np.full(len(scores) * self._longest, -np.inf)
            for piece, piece_id in ids.items():
                *edges, merge_scores = zip(
                    *_merge_history(piece, ids, scores), strict=True
                )
                steps = slice(
                    piece_id * self._longest,
                    piece_id * self._longest + len(merge_scores),
                )
                self._edges[:, steps], self._next_merge[steps] = edges, merge_scores
                if edges[0][-1] != piece_id:
                    self._scores[piece_id] = -np.inf

    def may_join(self, code_points: np.ndarray) -> np.ndarray:
        """Return whether each pair of adjacent characters occurs in any piece."""
        terms = (code_points + np.uint64(1)) * np.uint64(HASH_BASE)
        return (
            self._inner_pairs.probe(terms[:-1] * np.uint64(HASH_BASE) + terms[1:])
            != NO_PIECE
        )

    def _stay_apart(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return True for each pair whose boundary no BPE merge would cross, by replaying both pieces' merges."""
        pairs, inverse = np.unique(
            left_ids.astype(np.int64) * len(self._scores) + right_ids,
            return_inverse=True,
        )
        left, right = [
            piece_ids * self._longest
            for piece_ids in np.divmod(pairs, len(self._scores))
        ]
        is_separate = np.ones(len(pairs), bool)
        pending = np.arange(len(pairs))
        while len(pending):
            last = self._edges[1][left]
            first = self._edges[0][right]
            boundary_score = self._scores[
                self._pieces.probe(
                    self._keys[last] * self._shifts[first] + self._keys[first]
                )
            ]
            left_score = self._next_merge[left]
            right_score = self._next_merge[right]
            crosses = (boundary_score > left_score) & (boundary_score >= right_score)
            is_separate[pending[crosses]] = False
            active = ~crosses & (np.maximum(left_score, right_score) > -np.inf)
            left_first = left_score >= right_score
            pending = pending[active]
            left = (left + left_first)[active]
            right = (right + ~left_first)[active]
        return is_separate[inverse]

    def segment(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Segment a code point matrix, one word per row. Return a piece-end mask and ids (`NO_PIECE` if unknown)."""
        (num_words, length), rows = words.shape, np.arange(len(words))
        best_scores = np.zeros((length + 1, num_words))
        backpointers = np.full((length + 1, num_words), NO_PIECE, np.int32)
        hashes = np.zeros((0, num_words), np.uint64)
        for end in range(1, length + 1):
            hashes = np.concatenate([hashes, np.zeros((1, num_words), np.uint64)])[
                -self._longest :
            ]
            hashes += words[:, end - 1] + np.uint64(1)
            hashes *= np.uint64(HASH_BASE)
            starts = slice(end - len(hashes), end)
            piece_ids = self._pieces.probe(hashes)
            scores = self._scores[piece_ids]
            scores[-1, piece_ids[-1] == NO_PIECE] = self._unknown_score
            if self._byte_pair:
                transitions = np.flatnonzero(
                    (piece_ids != NO_PIECE) & (backpointers[starts] != NO_PIECE)
                )
                scores.ravel()[
                    transitions[
                        ~self._stay_apart(
                            backpointers[starts].take(transitions),
                            piece_ids.take(transitions),
                        )
                    ]
                ] = -np.inf
            scores += best_scores[starts]
            best_indices = scores.argmax(axis=0)
            best_scores[end], backpointers[end] = (
                scores[best_indices, rows],
                piece_ids[best_indices, rows],
            )

        is_piece_end = np.zeros((num_words, length), bool)
        positions = np.full(num_words, length)
        while len(rows):
            is_piece_end[rows, positions - 1] = True
            positions = positions - self.lengths[backpointers[positions, rows]]
            rows = rows[positions > 0]
            positions = positions[positions > 0]
        return is_piece_end, backpointers[1:].T
