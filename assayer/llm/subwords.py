"""Encode texts as subword token ids, caching results to avoid tokenizing the same word repeatedly."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from assayer.llm.words import Words, to_list_array, flatten_lists
from assayer.sources import storage

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
_WORDS_PER_BATCH = 10_000
_MAX_CACHE_BYTES = 24 << 20


def read_tokenizer_file(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file as bytes, resolving a bare file name against the `TOKENIZER_DIR` environment variable."""
    if "/" in path:
        return storage.read_bytes(spark, path)
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"Give the full path of {path}, or set {TOKENIZER_DIR_ENV_VAR}."
        )
    return Path(os.environ[TOKENIZER_DIR_ENV_VAR], path).read_bytes()


class WordEncoder:
    """Encodes texts word by word, caching each word's token ids until the cache reaches its size limit.

    `encode_words` maps a list of words to a flat array of token ids and each word's offset into that array.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
        end_id: int,
        known_words: pa.Array = pa.array([], pa.string()),
        known_ids: pa.Array = pa.array([], pa.list_(pa.int32())),
    ):
        self.encode_words = encode_words
        self.end_id = end_id
        self._words, self._ids = known_words, known_ids

    def _encode(self, words: pa.Array) -> pa.Array:
        ids, offsets = self.encode_words(words.to_numpy(zero_copy_only=False).tolist())
        return to_list_array(ids.astype(np.int32), offsets)

    def word_ids(self, words: pa.Array) -> pa.Array:
        """Return a list of token ids for each word. `words` must not contain duplicates."""
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        batches = [
            self._encode(misses.slice(i, _WORDS_PER_BATCH))
            for i in range(0, len(misses), _WORDS_PER_BATCH)
        ]
        ids = pa.concat_arrays([self._ids, *batches])
        if self._words.nbytes + self._ids.nbytes < _MAX_CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, misses]), ids
        return ids.take(cache_indices)

    def text_ids(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets, with `end_id` appended to each text."""
        ids, word_offsets = flatten_lists(
            self.word_ids(words.vocabulary).take(words.codes)
        )
        offsets = word_offsets[words.offsets]
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )
