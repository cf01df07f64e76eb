"""A word-level suffix automaton over a shard of passages that tracks the first document containing each substring."""

import pickle
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np

# An automaton of n words has fewer than 2n states of 16 bytes and 3n transitions of 12 bytes, excluding its vocabulary.
MAX_BYTES_PER_WORD = 68

_SEPARATOR = b""


def build_automaton(passages: Iterable[tuple[int, bytes]]) -> bytes:
    """Build an automaton incrementally from (document id, passage) pairs in id order, and serialize it."""
    symbols = {_SEPARATOR: 0}
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    first_doc_ids = [0]
    last = 0
    for doc_id, passage in sorted(passages):
        for word in (*passage.split(), _SEPARATOR):
            symbol = symbols.setdefault(word, len(symbols))
            state, last = last, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            lengths.append(lengths[state] + 1)
            first_doc_ids.append(doc_id)
            while (
                state >= 0
                and (target := transitions[state].setdefault(symbol, last)) == last
            ):
                state = suffix_links[state]
            if state < 0:
                continue
            if lengths[target] == lengths[state] + 1:
                suffix_links[last] = target
                continue
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            first_doc_ids.append(first_doc_ids[target])
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    sources = np.repeat(np.arange(len(transitions)), list(map(len, transitions)))
    keys = sources * len(symbols) + np.fromiter(
        chain.from_iterable(transitions), np.int64
    )
    targets = np.fromiter(chain.from_iterable(map(dict.values, transitions)), np.int32)
    states = [
        np.array(suffix_links, np.int32),
        np.array(lengths, np.int32),
        np.array(first_doc_ids, np.int64),
    ]
    return pickle.dumps((b" ".join(symbols), keys, targets, *states))


class SuffixAutomaton:
    """A deserialized suffix automaton for matching passages."""

    def __init__(self, serialized: bytes):
        words, *arrays = pickle.loads(serialized)
        keys, targets, self._links, self._lengths, self._owners = [
            array.tolist() for array in arrays
        ]
        self._symbols = {word: symbol for symbol, word in enumerate(words.split(b" "))}
        self._moves = dict(zip(keys, targets, strict=True))

    def matching_statistics(self, passage: bytes, doc_id: int) -> list[int]:
        """Return the length of the longest match ending at each word, against documents with a smaller id."""
        get_transition = self._moves.get
        suffix_links = self._links
        lengths = self._lengths
        first_doc_ids = self._owners
        match_lengths = []
        vocab_size = len(self._symbols)
        state = 0
        length = 0
        for symbol in map(self._symbols.get, passage.split()):
            while symbol is not None and state >= 0:
                target = get_transition(state * vocab_size + symbol)
                if target is not None and first_doc_ids[target] < doc_id:
                    state, length = target, length + 1
                    break
                state = suffix_links[state]
                length = lengths[state]
            else:
                state = length = 0
            match_lengths.append(length)
        return match_lengths

    def maximal_spans(
        self, passage: bytes, doc_id: int, min_words: int
    ) -> Iterator[tuple[int, int]]:
        """Merge overlapping or adjacent matches of at least `min_words` words into [start, end) spans."""
        lengths = np.array(self.matching_statistics(passage, doc_id), int)
        ends = np.flatnonzero(lengths >= min_words) + 1
        starts = ends - lengths[ends - 1]
        is_span_start = starts > np.append(-1, ends)[:-1]
        return zip(
            starts[is_span_start].tolist(),
            ends[np.roll(is_span_start, -1)].tolist(),
            strict=True,
        )
