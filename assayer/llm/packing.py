"""Best-fit packing of tokenized documents into training sequences, without splitting documents that fit in one.

Each task tokenizes and packs its own partition, and its nearly full sequences are final. Underfull sequences go
through a tree merge, where sequences from neighbouring tasks become the items of further best-fit rounds. Those
that exceed the tree's carry limit are hash-partitioned into merge groups that span all tasks. The merges shuffle
only lengths and placements; token ids are written once.
"""

import os
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    floor,
    lit,
    make_valid_utf8,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from assayer.llm.documents import select_id_and_text
from assayer.llm.sharing import broadcast_object
from assayer.llm.subwords import WordEncoder, read_tokenizer_file
from assayer.llm.words import (
    Words,
    to_binary_array,
    split_batches,
    lengths_to_offsets,
    concat_ranges,
)
from assayer.workspace import Store, materialize, output_folder, scratch_tables

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, item long, sequence_id long, offset long"
_STATE_FIELDS = "open boolean, underfull boolean"
_PLACEMENT_SCHEMA = (
    f"item long, length long, sequence_id long, offset long, {_STATE_FIELDS}"
)
_TASK_SHIFT = 36
_PACKING_BATCH_SIZE = 32 << 20
_PRETOKENIZATION_PROBE = "It's  one,\ntwo  3 4."


@dataclass(frozen=True)
class PackingStrategy:
    """Bin-packing strategy for filling sequences.

    A sequence is final when at most a `slack` fraction of its `capacity` is free. Each packing round passes its
    `carry` emptiest underfull sequences to the next tree level, which bounds the size of a merge of `fan_in` rounds.
    The rest are deferred to later merges of about `carry` times `fan_in` sequences from all tasks.
    """

    capacity: int = 4096
    slack: float = 0.005
    carry: int = 64
    fan_in: int = 16

    def __post_init__(self):
        if min(self.capacity, self.carry, self.fan_in - 1) < 1:
            raise ValueError(
                "capacity and carry must be at least 1, and fan_in at least 2."
            )

    def best_fit(self, lengths: np.ndarray) -> np.ndarray:
        """Return each item's zero-based bin index, assigned by best-fit decreasing."""
        bins = np.empty(len(lengths), np.int64)
        available_bins = []
        num_bins = 0
        for item in np.argsort(-lengths, kind="stable").tolist():
            length = int(lengths[item])
            index = bisect_left(available_bins, (length, 0))
            if index == len(available_bins):
                free_space = self.capacity
                bin_id = num_bins
                num_bins = num_bins + 1
            else:
                free_space, bin_id = available_bins.pop(index)
            bins[item] = bin_id
            if free_space > length:
                insort(available_bins, (free_space - length, bin_id))
        return bins

    def places(
        self, items: np.ndarray, lengths: np.ndarray, bins: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Assign contiguous offsets within each bin. A bin takes its first item's id; `open` bins move up the tree."""
        order = np.argsort(bins, kind="stable")
        bin_sizes = np.bincount(bins, lengths).astype(np.int64)
        offsets = np.empty_like(lengths)
        offsets[order] = (
            lengths_to_offsets(lengths[order])[:-1]
            - lengths_to_offsets(bin_sizes)[bins[order]]
        )
        sequence_ids = items[order][lengths_to_offsets(np.bincount(bins))[:-1]]
        emptiest = np.isin(bins, np.argsort(bin_sizes, kind="stable")[: self.carry])
        underfull = bin_sizes[bins] < self.capacity * (1 - self.slack)
        return {
            "sequence_id": sequence_ids[bins],
            "offset": offsets,
            "open": emptiest & underfull,
            "underfull": underfull,
        }

    def merge(self, placements: pa.Table) -> pa.Table:
        """Merge underfull sequences as whole items, or repack their pieces if that yields fewer sequences."""
        placements = placements.sort_by("item")
        items = placements["item"].to_numpy()
        lengths = placements["length"].to_numpy()
        _, sequence_indices = np.unique(
            placements["sequence_id"].to_numpy(), return_inverse=True
        )
        whole_sequence_bins = self.best_fit(np.bincount(sequence_indices, lengths))[
            sequence_indices
        ]
        bins = min(whole_sequence_bins, self.best_fit(lengths), key=np.max)
        return pa.table(
            {"item": items, "length": lengths, **self.places(items, lengths, bins)}
        )


@dataclass
class _ExecutorTokenizer:
    """A broadcastable tokenizer definition. Each worker loads it once and caches word encodings."""

    definition: str
    end_id: int

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Each task has a single core, so the library's thread pool would only add overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(encoded), np.int32), lengths_to_offsets(
            np.fromiter(map(len, encoded), int)
        )

    @cached_property
    def _encoder(self) -> WordEncoder:
        return WordEncoder(self._encode, self.end_id)

    def text_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all token ids and their offsets, encoding word by word if the tokenizer drops whitespace."""
        drops_whitespace = np.array_equal(
            self._encode([_PRETOKENIZATION_PROBE])[0],
            self._encode(_PRETOKENIZATION_PROBE.split())[0],
        )
        return self._encoder.text_ids(
            Words.of(texts) if drops_whitespace else Words.whole(texts)
        )


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.Table:
    counts = -(-np.diff(offsets) // capacity)
    doc_indices = np.repeat(np.arange(len(counts)), counts)
    piece_indices = concat_ranges(np.zeros_like(counts), counts)
    bounds = np.append(offsets[doc_indices] + piece_indices * capacity, len(ids))
    return pa.table(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": np.diff(bounds),
            "ids": to_binary_array(ids.astype("<u4"), bounds),
        }
    )


def _coalesce_tables(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    buffer = []
    for table in tables:
        buffer.append(table)
        if sum(buffered.nbytes for buffered in buffer) >= _PACKING_BATCH_SIZE:
            yield pa.concat_tables(buffer)
            buffer = []
    if buffer:
        yield pa.concat_tables(buffer)


def _merge_groups(
    placements: DataFrame, group_key: Column, packing: PackingStrategy, store: Store
) -> DataFrame:
    groups = placements.withColumn("group", group_key).groupBy("group")
    return store(
        groups.applyInArrow(lambda group: packing.merge(group), _PLACEMENT_SCHEMA)
    )


def _tree_merge(
    placements: DataFrame,
    leaf_id: Column,
    max_leaf_id: int,
    packing: PackingStrategy,
    store: Store,
) -> DataFrame:
    """Return piece placements after repacking the open sequences by best fit at each tree level."""
    closed_df = placements.filter(~col("open"))
    open_df = placements.filter("open")
    leaves_per_group = 1
    while leaves_per_group <= max(max_leaf_id, 1):
        leaves_per_group *= packing.fan_in
        merged = _merge_groups(
            open_df, floor(leaf_id / leaves_per_group), packing, store
        )
        closed_df = closed_df.union(merged.filter(~col("open")))
        open_df = merged.filter("open")
    return closed_df.union(open_df)


def _merge_underfull(
    candidates: DataFrame, packing: PackingStrategy, store: Store
) -> DataFrame:
    """Return the final placements of the pieces in underfull sequences.

    If the tree merge defers any sequences, all remaining underfull ones are partitioned by a salted hash into groups
    of bounded size, and the emptiest of each group go through another tree merge. This repeats until the sequence
    count stops decreasing.
    """
    partition_id = shiftright("item", _TASK_SHIFT)
    underfull = col("underfull")
    (max_partition_id,) = candidates.agg(F.max(partition_id)).first()
    placements = _tree_merge(
        candidates, partition_id, max_partition_id or 0, packing, store
    )
    previous_count = None
    count_exprs = count("*"), count_if(underfull), count_if(underfull & ~col("open"))
    while True:
        num_sequences, num_underfull, num_deferred = (
            placements.filter(col("offset") == 0).agg(*count_exprs).first()
        )
        if not num_deferred or num_sequences == previous_count:
            return placements
        num_groups = -(-num_underfull // (packing.carry * packing.fan_in))
        previous_count = num_sequences
        # The sequence count decreases on every pass, so using it as the salt gives a different grouping each time.
        group_key = pmod(xxhash64("sequence_id", lit(num_sequences)), lit(num_groups))
        merged = _merge_groups(placements.filter(underfull), group_key, packing, store)
        placements = store(
            placements.filter(~underfull).union(
                _tree_merge(merged, group_key, num_groups - 1, packing, store)
            )
        )


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    packing: PackingStrategy = PackingStrategy(),
    output: str | None = None,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and pack the texts into sequences by best fit.

    `tokenizer` is the path of a `tokenizers` file. Only texts longer than a sequence are split, into full-length
    pieces and a remainder. Returns one row per piece: `doc_id`, `piece` (zero-based), `start` within its text,
    `length`, `ids` (little-endian uint32), `sequence_id`, and `offset` within the sequence, which has no gaps.
    Token ids are written to `output`, which must not already exist, or to the shared folder by default.

    A null or empty text produces only `end_id`. Every row is packed, even if its id is null or duplicated. Pieces of
    equal length are placed in input order. Other columns are dropped. Empty input produces no pieces.
    """
    spark = docs.sparkSession
    broadcast_tokenizer = broadcast_object(
        spark,
        _ExecutorTokenizer(read_tokenizer_file(spark, tokenizer).decode(), end_id),
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_item_id = TaskContext.get().partitionId() << _TASK_SHIFT
        tokenized = (
            (chunk["doc_id"], *broadcast_tokenizer.value.text_ids(chunk["text"]))
            for chunk in split_batches(batches)
        )
        for pieces in _coalesce_tables(
            _pieces(*chunk, packing.capacity) for chunk in tokenized
        ):
            items = next_item_id + np.arange(len(pieces))
            lengths = pieces["length"].to_numpy()
            next_item_id += len(pieces)
            for name, values in {
                "item": items,
                **packing.places(items, lengths, packing.best_fit(lengths)),
            }.items():
                pieces = pieces.append_column(name, pa.array(values))
            yield from pieces.to_batches()

    texts = select_id_and_text(docs).withColumn("text", make_valid_utf8("text"))
    packed = texts.mapInArrow(pack_partition, f"{_PIECE_SCHEMA}, {_STATE_FIELDS}")
    path = output_folder(spark, output, "pieces")
    packed.write.parquet(path, compression="zstd")
    pieces = spark.read.schema(packed.schema).parquet(path)
    underfull_pieces = pieces.filter("underfull")
    with scratch_tables(spark) as store:
        candidates = underfull_pieces.select(
            "item", "length", "sequence_id", "offset", "open", "underfull"
        )
        placements = materialize(
            _merge_underfull(candidates, packing, store).select(
                "item", "sequence_id", "offset"
            )
        )
    repacked = underfull_pieces.drop("sequence_id", "offset").join(placements, "item")
    return (
        pieces.filter(~col("underfull"))
        .unionByName(repacked)
        .drop("item", "open", "underfull")
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per training sequence: its `ids`, and the `doc_ids` and `lengths` of its pieces in order."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("members")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            col("members.doc_id").alias("doc_ids"),
            col("members.length").alias("lengths"),
            aggregate("members.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )
