"""Represent texts as flat NumPy arrays of words for use on executors. Words are delimited by ASCII whitespace."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from assayer.functions.draws import GOLDEN_GAMMA, mix64

CHUNK_BYTES = 8 << 20
# Base for all polynomial hashes. It is odd, so it has a multiplicative inverse modulo 2**64.
HASH_BASE = GOLDEN_GAMMA


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of `values`. `offsets` must cover `values` exactly, and empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment of `values`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from the raw bytes of each segment of `values`."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an Arrow list array into values and offsets, treating null lists as empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an Arrow string array into bytes and offsets, treating null strings as empty."""
    strings = strings.cast(pa.binary()).fill_null(b"")
    joined = pc.binary_join(to_list_array(strings, np.array([0, len(strings)])), b"")[0]
    return np.frombuffer(joined.as_buffer(), np.uint8), lengths_to_offsets(
        pc.binary_length(strings).to_numpy()
    )


def to_code_points(strings: Iterable[str]) -> np.ndarray:
    """Return the Unicode code points of the concatenated strings."""
    return np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices whose total size exceeds `limit` by at most one item."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def _text_slices(texts: pa.Array) -> Iterator[slice]:
    return chunk_slices(pc.binary_length(texts).fill_null(0).to_numpy(), CHUNK_BYTES)


def split_batches(
    batches: Iterable[pa.RecordBatch], text_col: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks of about `CHUNK_BYTES` of text to bound task memory usage."""
    return (
        batch[chunk] for batch in batches for chunk in _text_slices(batch[text_col])
    )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], text: Column, return_type: str
) -> Column:
    """Apply `func` to a text column in chunks, as an Arrow UDF."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in _text_slices(texts)])

    # Mark the UDF as nondeterministic so Spark does not duplicate the call in downstream filters.
    return arrow_udf(apply, return_type).asNondeterministic()(make_valid_utf8(text))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts: text i is `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> "Words":
        """Split texts into words, lowercasing ASCII letters if `lower` is set. Null texts have no words."""
        word_lists = pc.ascii_split_whitespace(
            pc.ascii_lower(texts) if lower else texts
        )
        words = word_lists.flatten()
        offsets = lengths_to_offsets(word_lists.value_lengths().fill_null(0).to_numpy())
        non_empty = pc.binary_length(words).to_numpy() > 0
        if not non_empty.all():
            words = words.filter(non_empty)
            offsets = lengths_to_offsets(non_empty)[offsets]
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy(), offsets
        )

    @classmethod
    def whole(cls, texts: pa.Array) -> "Words":
        """Encode each text as a single word, treating nulls as empty strings."""
        encoded = texts.cast(pa.string()).fill_null("").dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), np.arange(len(texts) + 1)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def run_hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Compute a 64-bit polynomial hash of each word span, at a cost independent of the span length."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        terms = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]
        terms *= _powers(HASH_BASE, len(terms))
        prefix_sums = np.zeros(len(terms) + 1, np.uint64)
        np.cumsum(terms, out=prefix_sums[1:])
        hashes = prefix_sums[starts + lengths] - prefix_sums[starts]
        hashes *= _powers(pow(HASH_BASE, -1, 1 << 64), len(terms))[starts]
        return mix64(hashes)
