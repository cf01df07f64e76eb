"""Test WARC round trips, including records nested in payloads and input splits smaller than a record."""

import gzip
import zlib

import pytest
from pyspark.sql.functions import col, lit

from assayer.functions.batches import create_small_dataframe
from assayer.llm.jobs import page_archive_inventory
from assayer.llm.sql import PAGE_ARCHIVE_INVENTORY
from assayer.llm.warc import read_warc, write_warc
from tests.llm.corpus import generate_text
from tests.support import assert_same_rows, run_sql, table_to_tuples


def _make_record(block, record_type="resource"):
    return b"WARC/1.0\r\nWARC-Type: %s\r\ncontent-length: %d\r\n\r\n%s\r\n\r\n" % (
        record_type.encode(),
        len(block),
        block,
    )


def _uncompressed_gzip_member(record):
    """Wrap a record in an uncompressed gzip member so that any nested members appear verbatim."""
    return zlib.compress(record, 0, 31)


def _make_pages_df(spark, rows):
    df = create_small_dataframe(spark, rows, "page_id long, url string, html string")
    return df.withColumns(
        dict.fromkeys(["key", "size", "payload", "response"], lit("extra"))
    ).repartition(2)


# All pages and decoy records are synthetic test data.
DECOY_RECORDS = (_make_record(b"decoy", "decoy") * 40).decode()
PAGES = [
    *[(i, f"https://example.com/{i}", generate_text(i % 4, 300)) for i in range(12)],
    *[(20 + i, "https://example.com/short", "é" * 499 + "x") for i in range(2)],
    *[(30 + i, "https://example.com/just enough", "é" * 500) for i in range(2)],
    (40, None, None),
    (41, "https://example.com/\r\nContent-Length: 0\r\n\r\n", ""),
    (
        42,
        "https://example.com/decoys",
        "\r\n\r\n" + DECOY_RECORDS.removesuffix("\r\n\r\n"),
    ),
    (43, "https://example.com/long", generate_text("long", 300_000)),
]


@pytest.mark.parametrize(
    "wrap", [bytes, _uncompressed_gzip_member], ids=["plain", "gzip"]
)
def test_ignores_nested_records_regardless_of_split_size(spark, tmp_path, wrap):
    decoys = wrap(_make_record(b"decoy", "decoy")) * 30
    blocks = [b"", decoys, b"WARC/1.0\r\n", decoys.removesuffix(b"\r\n\r\n")]
    blocks += [*[b"x" * size for size in range(40)], decoys]
    records = [wrap(_make_record(block)) for block in blocks]
    (tmp_path / "a file.warc").write_bytes(b"".join(records))
    (tmp_path / "cut.warc").write_bytes(records[0] + records[1][:-9])
    (tmp_path / "empty.warc").write_bytes(b"")
    expected = [
        (len(b"".join(records[:index])), "resource", block)
        for index, block in enumerate(blocks)
    ]
    expected += [(0, "resource", b""), (len(records[0]), "damaged", None)]
    for split_bytes in (331, 1 << 20):
        records_df = read_warc(spark, str(tmp_path), split_bytes)
        assert_same_rows(
            records_df.select("offset", "record_type", "payload"), expected
        )


def test_inventory_matches_reference_sql(spark, many_slices, tmp_path):
    _make_pages_df(spark, PAGES).write.parquet(f"{tmp_path}/pages.parquet")
    expected = table_to_tuples(run_sql(tmp_path, PAGE_ARCHIVE_INVENTORY))
    assert sum(row[3] == "revisit" for row in expected) == 9
    assert_same_rows(
        page_archive_inventory(spark, str(tmp_path), f"{tmp_path}/out"), expected
    )
    warc_bytes = b"".join(
        gzip.decompress(path.read_bytes())
        for path in tmp_path.glob("out/archives/*.warc.gz")
    )
    assert (
        warc_bytes.count(b"WARC/1.1\r\n") == len(PAGES)
        and warc_bytes.count(generate_text(0, 300).encode()) == 1
    )


def test_writes_null_ids_and_duplicate_rows_across_multiple_files(spark, tmp_path):
    rows = [
        (1, "a", DECOY_RECORDS),
        (2, "b", DECOY_RECORDS),
        (2, "b", DECOY_RECORDS),
        (None, "c", DECOY_RECORDS),
        (None, "d", "own"),
    ]
    assert write_warc(
        _make_pages_df(spark, rows), str(tmp_path), compress=False
    ) == len(rows)
    records_df = read_warc(spark, str(tmp_path), split_bytes=1000)
    actual_df = records_df.select(
        col("headers")["warc-target-uri"], "record_type", col("payload").cast("string")
    )
    expected = [
        ("a", "revisit", ""),
        *[("b", "response", DECOY_RECORDS)] * 2,
        ("c", "revisit", ""),
        ("d", "response", "own"),
    ]
    assert_same_rows(actual_df, expected)
    assert len(list(tmp_path.glob("*.warc"))) > 1
    with pytest.raises(FileExistsError):
        write_warc(_make_pages_df(spark, rows), str(tmp_path))


def test_empty_input(spark, tmp_path):
    assert write_warc(_make_pages_df(spark, []), str(tmp_path)) == 0
    assert read_warc(spark, str(tmp_path)).isEmpty()
