"""Write web pages as WARC archives, and read archives of any size in parallel.

A task that starts mid-file cannot distinguish a record from a payload that looks like one, so tasks first emit every
candidate record with the offset of its successor. The real records are those reachable from the start of the file.
Pointer jumping resolves that chain in a number of iterations that is logarithmic in the file's split count.
"""

import hashlib
import uuid
from base64 import b32encode
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    floor,
    length,
    lit,
    md5,
    regexp_replace,
    sequence,
    sha1,
    sha2,
    unhex,
    when,
)

from assayer.functions.batches import flat_map_rows
from assayer.llm.warc_records import BLANK_LINE, WarcReader, encode_record
from assayer.sources import storage
from assayer.workspace import Store, materialize, scratch_tables

PAGE_ID_FIELD = "WARC-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    + BLANK_LINE
)
_URI_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_ROWS_PER_BATCH = 256
_RECORD_SCHEMA = "offset long, record_type string, headers map<string, string>, http_header binary, payload binary"


def _record_id(page_id: Column, payload_hash: Column) -> Column:
    """Build a deterministic, name-based UUID, so a revisit record can reference its response without a lookup."""
    hex_digest = md5(concat_ws(" ", page_id, F.hex(payload_hash)))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _plan_records(pages: DataFrame, min_revisit_bytes: int, store: Store) -> DataFrame:
    """Assign record ids and deduplicate payloads: responses keep their payload, and revisits get `refers_to`."""
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select(col("page_id").cast("long"), "url", payload.alias("payload"))
    pages = pages.withColumns(
        {"size": length("payload"), "key": unhex(sha2("payload", 256))}
    )
    eligible_pages = pages.filter(col("size") >= min_revisit_bytes)
    payload_groups = eligible_pages.groupBy("key").agg(
        F.max("page_id").alias("response"), count("*").alias("copies")
    )
    joined = pages.join(store(payload_groups.filter(col("copies") > 1)), "key", "left")
    is_revisit = col("response").isNotNull() & ~col("page_id").eqNullSafe(
        col("response")
    )
    return joined.select(
        "page_id",
        "url",
        "size",
        _record_id(col("page_id"), col("key")).alias("record_id"),
        when(is_revisit, _record_id(col("response"), col("key"))).alias("refers_to"),
        unhex(sha1("payload")).alias("digest"),
        when(~is_revisit, col("payload")).alias("payload"),
    )


def _encode_page_record(page: dict, date: str, compress: bool) -> bytes:
    block = _HTTP_HEADER % page["size"] + (page["payload"] or b"")
    fields = {
        "WARC-Type": "revisit" if page["refers_to"] else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URI_SAFE_CHARACTERS),
        PAGE_ID_FIELD: page["page_id"],
        "WARC-Payload-Digest": "sha1:" + b32encode(page["digest"]).decode(),
        "WARC-Block-Digest": "sha1:" + b32encode(hashlib.sha1(block).digest()).decode(),
        "WARC-Refers-To": page["refers_to"],
        "WARC-Profile": page["refers_to"] and _REVISIT_PROFILE,
        "Content-Type": "application/http; msgtype=response",
    }
    return encode_record(fields, block, compress)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    compress: bool = True,
    date: datetime | None = None,
) -> int:
    """Write one WARC record per (`page_id`, `url`, `html`) row to `output_dir` and return the record count.

    The payload is the full UTF-8 encoded HTML, with null treated as empty. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the largest id is written as a response and the others as
    revisits of it. A null URL is written as about:blank. A null id is omitted from its record and ranks lowest.
    Duplicate rows produce duplicate records. Other columns are ignored, and empty input produces no archive files.

    `output_dir` must be new or empty. Each task writes one temporary file and renames it on completion,
    so a retried task overwrites its own output and never publishes a partial archive.
    """
    spark = pages.sparkSession
    if storage.list_folder(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty.")
    storage.write_bytes(spark, f"{output_dir}/_STARTED", b"")
    output_uri = storage.qualified_path(spark, output_dir)
    suffix = ".warc.gz" if compress else ".warc"
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        (fs, fs_path), record_count = storage.resolve_arrow_path(output_uri), 0
        temp_path = f"{fs_path}/.{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path, compression=None) as file:
            for batch in chain([first_batch], batches):
                for chunk in pa.table(batch).to_batches(_ROWS_PER_BATCH):
                    file.write(
                        b"".join(
                            _encode_page_record(page, timestamp, compress)
                            for page in chunk.to_pylist()
                        )
                    )
                record_count += len(batch)
        fs.move(
            temp_path, f"{fs_path}/pages-{TaskContext.get().partitionId():05d}{suffix}"
        )
        yield pa.record_batch({"records": [record_count]})

    with scratch_tables(spark) as store:
        counts = store(
            _plan_records(pages, min_revisit_bytes, store).mapInArrow(
                write_partition, "records long"
            )
        )
        (record_count,) = counts.agg(F.sum("records")).first()
    storage.write_bytes(spark, f"{output_dir}/_SUCCESS", b"")
    return record_count or 0


@contextmanager
def _open_archive(path: str) -> Iterator[WarcReader]:
    fs, fs_path = storage.resolve_arrow_path(path)
    with fs.open_input_file(fs_path) as file:
        yield WarcReader(file)


def _find_candidate_offsets(
    split_bytes: int, path: str, start: int
) -> Iterator[tuple[int, int]]:
    """Yield each candidate offset in a split with its `target`, where its successor chain ends or leaves the split."""
    with _open_archive(path) as archive:
        offsets = archive.magic_offsets(start, start + split_bytes)
        targets = {
            pos: record.successor
            for pos in offsets
            if (record := archive.record(pos, with_block=False))
        }
    for offset in reversed(targets):
        targets[offset] = targets.get(targets[offset], targets[offset])
    yield from targets.items()


def _resolve_split_offsets(
    candidates: DataFrame, file_starts: DataFrame, max_splits: int, store: Store
) -> DataFrame:
    """Find where each file's record chain enters each split, doubling the pointer jump distance per iteration."""
    join_keys = ["path", "offset"]
    entry_offsets = (
        candidates.select("path", "target")
        .union(file_starts)
        .toDF(*join_keys)
        .distinct()
    )
    jumps = candidates.join(entry_offsets, join_keys, "left_semi")
    reached = file_starts
    for _ in range((max_splits - 1).bit_length()):
        jumps = store(jumps)
        reached = store(
            reached.union(reached.join(jumps, join_keys).select("path", "target"))
        )
        two_hop_jumps = jumps.join(
            jumps.toDF("path", "target", "further"), ["path", "target"]
        )
        jumps = two_hop_jumps.select(*join_keys, col("further").alias("target"))
    return reached


def _read_split_records(split_bytes: int, path: str, offset: int) -> Iterator[tuple]:
    """Yield the records from a verified offset to the end of its split."""
    with _open_archive(path) as archive:
        end = min((offset // split_bytes + 1) * split_bytes, archive.size)
        while offset < end:
            if not (record := archive.record(offset)):
                yield offset, "damaged", None, None, None
                return
            http_header, payload = None, record.block
            if record.fields.get("content-type", "").startswith("application/http"):
                http_header, _, payload = payload.partition(BLANK_LINE)
            yield offset, record.fields.get(
                "warc-type"
            ), record.fields, http_header, payload
            offset = record.successor


def read_warc(spark: SparkSession, path: str, split_bytes: int = 16 << 20) -> DataFrame:
    """Read the WARC files at `path`, uncompressed or gzipped per record, in splits of `split_bytes`.

    Returns `path`, `offset`, `record_type`, `headers` keyed by lowercase name, `payload`, and, for HTTP records,
    `http_header`. Records embedded in payloads are never returned, and a record may span multiple splits. If a file
    is corrupt or truncated, one row of type "damaged" marks the first invalid offset and the rest of that file is
    skipped. Empty files and directories produce no rows.
    """
    with scratch_tables(spark) as store:
        files = spark.read.format("binaryFile").load(path).select("path", "length")
        num_splits = ceil(col("length") / split_bytes)
        total_bytes, max_splits = [
            value or 1
            for value in files.agg(F.sum("length"), F.max(num_splits)).first()
        ]
        num_partitions = max(
            total_bytes // split_bytes + 1, spark.sparkContext.defaultParallelism
        )
        splits = files.select(
            "path", explode(sequence(lit(0), col("length") - 1, lit(split_bytes)))
        )
        splits = splits.toDF("path", "start").repartition(num_partitions)
        scan_split = partial(_find_candidate_offsets, split_bytes)
        candidates = store(
            flat_map_rows(
                splits,
                ["path"],
                ["path", "start"],
                scan_split,
                "offset long, target long",
            )
        )
        entries = _resolve_split_offsets(
            candidates,
            files.select("path", lit(0).cast("long").alias("offset")),
            max_splits,
            store,
        )
        starts = entries.groupBy("path", floor(col("offset") / split_bytes)).agg(
            F.min("offset").alias("entry")
        )
        starts = materialize(starts.select("path", "entry").repartition(num_partitions))
    return flat_map_rows(
        starts,
        ["path"],
        ["path", "entry"],
        partial(_read_split_records, split_bytes),
        _RECORD_SCHEMA,
    )
