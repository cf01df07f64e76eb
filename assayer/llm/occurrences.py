"""Duplicate hash detection at the scale of one hash per word of a corpus.

Hashes are shuffled in compressed blocks at about nine bytes per hash, a third of the size of individual rows. Each
stage resolves duplicates locally and forwards only first occurrences for further comparison, so even a hash shared
by a third of all texts causes no skew. A stage partitions its hashes into at most `FAN_OUT` blocks, and larger
corpora use more stages, so blocks do not shrink and groups do not grow with corpus size.
"""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from assayer.llm.words import split_batches

FAN_OUT = 1024
GROUP_TEXT_BYTES = 6 << 20

_BLOCKS = "bucket long, lane long, settled boolean, records long, data binary"
_BLOCK_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "lane": pa.int64(),
        "settled": pa.bool_(),
        "records": pa.int64(),
        "data": pa.binary(),
    }
)
_REPEAT_COLUMNS = ("doc_id", "position", "first_id", "first_position")
_OCCURRENCE_TYPES = (np.uint64, np.int64, np.int32)
_REPEAT_TYPES = (np.int64, np.int32, np.int64, np.int32)

Columns = list[np.ndarray]


def _serialize_block(columns: Columns) -> dict:
    byte_planes = np.concatenate(
        [column.view(np.uint8).reshape(len(column), -1).T.ravel() for column in columns]
    )
    return {
        "records": len(columns[0]),
        "data": pa.compress(byte_planes, "zstd", asbytes=True),
    }


def _deserialize_blocks(blocks: pa.Table, settled: bool) -> Columns:
    """Decode a group's resolved duplicates if `settled`, else its unresolved occurrences (with delta-encoded hashes)."""
    dtypes = _REPEAT_TYPES if settled else _OCCURRENCE_TYPES
    byte_offsets = np.cumsum([0, *[np.dtype(dtype).itemsize for dtype in dtypes]])
    decoded_blocks = [[np.empty(0, dtype) for dtype in dtypes]]
    for block in blocks.filter(blocks["settled"].to_numpy() == settled).to_pylist():
        raw = pa.decompress(block["data"], block["records"] * byte_offsets[-1], "zstd")
        byte_planes = np.split(
            np.frombuffer(raw, np.uint8).reshape(byte_offsets[-1], -1),
            byte_offsets[1:-1],
        )
        first, *rest = [
            np.stack(planes, axis=1).view(dtype)[:, 0]
            for planes, dtype in zip(byte_planes, dtypes, strict=True)
        ]
        decoded_blocks.append([first if settled else np.cumsum(first), *rest])
    return [np.concatenate(column) for column in zip(*decoded_blocks, strict=True)]


def _equals_previous(values: np.ndarray) -> np.ndarray:
    return np.append(False, values[1:] == values[:-1])[: len(values)]


def _resolve_duplicates(
    hashes: np.ndarray, ids: np.ndarray, positions: np.ndarray
) -> tuple[Columns, Columns]:
    """Split into originals (each hash's smallest id, sorted by hash) and duplicates paired with a first occurrence."""
    order = np.argsort(hashes)
    hashes = hashes[order]
    same_hash = _equals_previous(hashes)
    non_unique = np.flatnonzero(same_hash | np.roll(same_hash, -1))
    indices = order[non_unique]
    same_hash = same_hash[non_unique]
    order[non_unique] = indices = indices[
        np.lexsort((positions[indices], ids[indices], hashes[non_unique]))
    ]
    first_indices = indices[~same_hash][np.cumsum(~same_hash) - 1]
    is_later_doc = ids[indices] > ids[first_indices]
    is_same_occurrence = (
        same_hash
        & _equals_previous(ids[indices])
        & _equals_previous(positions[indices])
    )
    to_drop = non_unique[is_later_doc | is_same_occurrence]
    originals = np.delete(order, to_drop)
    duplicates = indices[is_later_doc & ~is_same_occurrence]
    matched_originals = first_indices[is_later_doc & ~is_same_occurrence]
    return (
        [np.delete(hashes, to_drop), ids[originals], positions[originals]],
        [
            ids[duplicates],
            positions[duplicates],
            ids[matched_originals],
            positions[matched_originals],
        ],
    )


def _resolve_group_duplicates(blocks: pa.Table) -> tuple[Columns, Columns]:
    originals, duplicates = _resolve_duplicates(
        *_deserialize_blocks(blocks, settled=False)
    )
    return originals, [
        np.concatenate(pair)
        for pair in zip(
            duplicates, _deserialize_blocks(blocks, settled=True), strict=True
        )
    ]


def _partition_by_hash_range(
    originals: Columns, duplicates: Columns, buckets: int, lane: int
) -> pa.Table:
    """Partition sorted first occurrences into one block per hash range. Duplicates go to an arbitrary non-empty bucket."""
    hashes, ids, positions = originals
    bucket_ids = (hashes // np.uint64((2**64 - 2) // buckets + 1)).astype(np.int64)
    rows = []
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(bucket_ids, prepend=-1)), len(hashes)]
    ):
        columns = [
            np.diff(hashes[start:end], prepend=np.uint64(0)),
            ids[start:end],
            positions[start:end],
        ]
        rows.append(
            {
                "bucket": bucket_ids[start],
                "lane": lane,
                "settled": False,
                **_serialize_block(columns),
            }
        )
    if len(duplicates[0]):
        target_row = rows[int(duplicates[0].sum()) % len(rows)]
        rows.append({**target_row, "settled": True, **_serialize_block(duplicates)})
    return pa.Table.from_pylist(rows, _BLOCK_SCHEMA)


def find_duplicate_hashes(
    texts: DataFrame, hash_fn: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
) -> DataFrame:
    """Find every occurrence of a hash that also appears under a smaller id, paired with one such earlier occurrence.

    `hash_fn` maps a chunk of texts to their hashes and offsets. Returns `doc_id`, `position` (the index into the
    text's hashes), `first_id` and `first_position`. Rows with a null id are ignored.
    """
    texts = texts.filter(col("doc_id").isNotNull())
    (total_bytes,) = texts.agg(F.sum(octet_length("text"))).first()
    n_groups = (total_bytes or 0) // GROUP_TEXT_BYTES + 1
    n_stages = max(1, math.ceil(math.log(n_groups, FAN_OUT)))
    fan_out = math.ceil(n_groups ** (1 / n_stages))

    def run_first_stage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            hashes, offsets = hash_fn(chunk["text"])
            ids = chunk["doc_id"].to_numpy()
            counts = np.diff(offsets)
            positions = (
                np.arange(len(hashes)) - np.repeat(offsets[:-1], counts)
            ).astype(np.int32)
            lane = (int(hashes.sum()) + int(ids.sum())) % fan_out ** (n_stages - 1)
            yield from _partition_by_hash_range(
                *_resolve_duplicates(hashes, np.repeat(ids, counts), positions),
                fan_out,
                lane
            ).to_batches()

    def make_intermediate_stage(buckets: int) -> Callable[[pa.Table], pa.Table]:
        return lambda group: _partition_by_hash_range(
            *_resolve_group_duplicates(group),
            buckets,
            group["lane"][0].as_py() // fan_out
        )

    def run_final_stage(group: pa.Table) -> pa.Table:
        return pa.table(_resolve_group_duplicates(group)[1], names=_REPEAT_COLUMNS)

    blocks = texts.mapInArrow(run_first_stage, _BLOCKS)
    for stage in range(2, n_stages + 1):
        blocks = blocks.groupBy("bucket", "lane").applyInArrow(
            make_intermediate_stage(fan_out**stage), _BLOCKS
        )
    output_schema = "doc_id long, position int, first_id long, first_position int"
    return blocks.groupBy("bucket", "lane").applyInArrow(run_final_stage, output_schema)
