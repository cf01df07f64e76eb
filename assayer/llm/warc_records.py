"""Encode WARC 1.1 records and read them from any file offset, uncompressed or with one gzip member per record."""

import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa

RECORD_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"

_VERSION_LINE = re.compile(rb"WARC/1\.\d\r\n")
_MAX_HEADER_BYTES = 1 << 20
_READ_BYTES = 1 << 20
_INFLATE_BYTES = 1 << 13
_GZIP_WBITS = 31


def encode_record(fields: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize one WARC record, omitting header fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    record = header.encode() + BLANK_LINE + block + BLANK_LINE
    return zlib.compress(record, 1, _GZIP_WBITS) if compress else record


def _parse_header(data: bytes) -> tuple[dict[str, str], int, int] | None:
    """Parse a leading WARC header into (fields by lowercase name, block start, block end), or None if invalid."""
    header_size = data.find(BLANK_LINE)
    if header_size < 0 or not _VERSION_LINE.match(data):
        return None
    lines = re.sub(
        r"\r\n[ \t]+", " ", data[:header_size].decode(errors="replace")
    ).split("\r\n")[1:]
    fields = {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not re.fullmatch(
        r"[0-9]{1,18}", content_length := fields.get("content-length", "")
    ):
        return None
    return (
        fields,
        header_size + len(BLANK_LINE),
        header_size + len(BLANK_LINE) + int(content_length),
    )


@dataclass(frozen=True)
class WarcRecord:
    """A well-formed WARC record. `successor` is the file offset immediately after it."""

    fields: dict[str, str]
    block: bytes
    successor: int


class WarcReader:
    """Random-access reader for an open WARC file that buffers one byte range at a time."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self.size = file.size()
        self._start = 0
        self._window = b""
        self.compressed = file.read(len(GZIP_MAGIC)) == GZIP_MAGIC

    def _bytes(self, offset: int, count: int) -> bytes:
        count = min(count, self.size - offset)
        if count <= 0:
            return b""
        if offset < self._start or offset + count > self._start + len(self._window):
            self._start, self._window = offset, self._file.read_at(
                max(count, _READ_BYTES), offset
            )
        return self._window[offset - self._start : offset - self._start + count]

    def magic_offsets(self, start: int, end: int) -> Iterator[int]:
        """Find candidate record offsets in [start, end) by their magic bytes, including matches inside payloads."""
        magic = GZIP_MAGIC if self.compressed else RECORD_MAGIC
        data = self._bytes(start, end - start + len(magic) - 1)
        return (start + match.start() for match in re.finditer(re.escape(magic), data))

    def _member(self, offset: int) -> tuple[bytes, int] | None:
        """Decompress the gzip member at `offset` and return its content and end offset.

        Returns None if the member is corrupt, is truncated, or does not start like a WARC record.
        """
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        while not decompressor.eof:
            data = self._bytes(offset, _INFLATE_BYTES)
            try:
                chunks.append(decompressor.decompress(data))
            except zlib.error:
                return None
            if not data or not RECORD_MAGIC.startswith(chunks[0][: len(RECORD_MAGIC)]):
                return None
            offset += len(data)
        return b"".join(chunks), offset - len(decompressor.unused_data)

    def record(self, offset: int, with_block: bool = True) -> WarcRecord | None:
        """Read the record at `offset`, or return None if its header, block length or terminator is invalid."""
        if self.compressed:
            content, next_offset = self._member(offset) or (b"", 0)
            if (header := _parse_header(content)) and content[
                header[2] :
            ] == BLANK_LINE:
                return WarcRecord(
                    header[0], content[header[1] : header[2]], next_offset
                )
        elif _VERSION_LINE.match(prefix := self._bytes(offset, _INFLATE_BYTES)):
            header = _parse_header(
                prefix
                if BLANK_LINE in prefix
                else self._bytes(offset, _MAX_HEADER_BYTES)
            )
            if (
                header
                and self._bytes(offset + header[2], len(BLANK_LINE)) == BLANK_LINE
            ):
                fields, start, end = header
                block = self._bytes(offset + start, end - start) if with_block else b""
                return WarcRecord(fields, block, offset + end + len(BLANK_LINE))
        return None
