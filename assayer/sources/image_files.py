"""Read image files into a DataFrame of decoded pixels.

Directories are read with Spark's image data source, which supports any format Java can read, including
JPEG. It cannot decode a binary column, so files packed into a table are decoded here. Only the two
lossless formats used in packed inputs are supported: 8-bit grayscale or RGB PNG, and 24-bit BMP.
"""

import struct
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, when

from assayer.functions.batches import flat_map_rows, create_small_dataframe
from assayer.operators.images import (
    IMAGE_COLUMNS,
    IMAGE_FIELDS,
    image_to_columns,
    is_valid_image,
)
from assayer.sources import storage
from assayer.sources.landing import is_packed, landed_files, relative_path
from assayer.sources.tables import repartition_small_scan
from assayer.workspace import materialize

_PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_PNG_CHANNELS = {0: 1, 2: 3}
_FROM_LEFT, _FROM_ABOVE = 1, 2
MAX_IMAGE_BYTES = 256 << 20


def read_landed_images(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Return `file_path`, `readable` and the image columns (null if unreadable) for each file under `folder`."""
    if is_packed(spark, source):
        files_df = repartition_small_scan(landed_files(spark, source, folder))
        images_df = flat_map_rows(
            files_df, ["file_path"], ["content"], _decode, IMAGE_FIELDS
        )
    else:
        images_df = _read_folder(spark, source, folder)
    validated_cols = [
        when(is_valid_image(), col(name)).alias(name) for name in IMAGE_COLUMNS
    ]
    return images_df.select(
        "file_path", is_valid_image().alias("readable"), *validated_cols
    )


def _list_files(path: str) -> Iterator[tuple[str, str, bool, int]]:
    """Yield `(path, name, is_folder, size)` for each non-hidden directory entry, without recursing."""
    filesystem, fs_path = storage.resolve_arrow_path(path)
    for entry in filesystem.get_file_info(FileSelector(fs_path)):
        if not entry.base_name.startswith(("_", ".")):
            yield f"{path}/{entry.base_name}", entry.base_name, not entry.is_file, entry.size


def _find_empty_files(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Return the `file_path` of zero-byte files, which Spark skips, using a distributed breadth-first listing."""
    dirs_df = create_small_dataframe(
        spark,
        [(folder, storage.qualified_path(spark, f"{source}/{folder}"))],
        "parent string, at string",
    )
    empty_file_dfs = []
    while not dirs_df.isEmpty():
        entry_schema = "path string, name string, is_folder boolean, size long"
        repartitioned_df = dirs_df.repartition(spark.sparkContext.defaultParallelism)
        entries_df = flat_map_rows(
            repartitioned_df, ["parent"], ["at"], _list_files, entry_schema
        ).filter("is_folder OR size = 0")
        entries_df = materialize(
            entries_df.withColumn("file_path", concat_ws("/", "parent", "name"))
        )
        empty_file_dfs.append(entries_df.filter("NOT is_folder").select("file_path"))
        dirs_df = (
            entries_df.filter("is_folder")
            .select("file_path", "path")
            .toDF("parent", "at")
        )
    return reduce(DataFrame.union, empty_file_dfs)


def _read_folder(spark: SparkSession, source: str, folder: str) -> DataFrame:
    raw_df = spark.read.load(f"{source}/{folder}", "image", recursiveFileLookup=True)
    path_col = relative_path(spark, source, col("_metadata.file_path"))
    images_df = raw_df.select(
        path_col, "image.height", "image.width", "image.nChannels", "image.data"
    ).toDF("file_path", *IMAGE_COLUMNS)
    return images_df.unionByName(
        _find_empty_files(spark, source, folder), allowMissingColumns=True
    )


def _decode(content: bytes | None) -> Iterator[tuple]:
    try:
        image = (
            _decode_png(content)
            if (content or b"").startswith(_PNG_SIGNATURE)
            else _decode_bmp(content or b"")
        )
        yield image_to_columns(image)
    except (ValueError, struct.error, zlib.error):
        yield (None,) * len(IMAGE_COLUMNS)


def _decode_bmp(content: bytes) -> np.ndarray:
    magic, pixel_offset, width, height, bit_depth, compression = struct.unpack_from(
        "<2s8xI4xii2xHI", content
    )
    if (magic, bit_depth, compression) != (b"BM", 24, 0) or width <= 0:
        raise ValueError("Not an uncompressed 24-bit BMP.")
    stride = (3 * width + 3) // 4 * 4
    scanlines = np.frombuffer(
        content[pixel_offset:][: abs(height) * stride], np.uint8
    ).reshape(abs(height), stride)
    return scanlines[:: -1 if height > 0 else 1, : 3 * width].reshape(
        abs(height), width, 3
    )


def _iter_png_chunks(content: bytes) -> Iterator[tuple[bytes, bytes]]:
    offset, chunk_type = len(_PNG_SIGNATURE), b""
    while chunk_type != b"IEND":
        size, chunk_type = struct.unpack_from(">I4s", content, offset)
        payload, checksum = struct.unpack_from(f">{size}sI", content, offset + 8)
        if zlib.crc32(chunk_type + payload) != checksum:
            raise ValueError("A PNG chunk is damaged.")
        yield chunk_type, payload
        offset += size + 12


def _decode_png(content: bytes) -> np.ndarray:
    chunks = list(_iter_png_chunks(content))
    width, height, bit_depth, color_type, interlaced = struct.unpack(
        ">iiBB2xB", chunks[0][1]
    )
    if (
        bit_depth != 8
        or color_type not in _PNG_CHANNELS
        or interlaced
        or min(width, height) <= 0
    ):
        raise ValueError("Not a plain 8-bit grey or RGB PNG.")
    stride = 1 + width * _PNG_CHANNELS[color_type]
    if height * stride > MAX_IMAGE_BYTES:
        raise ValueError("The image is too large to decode.")
    decompressor = zlib.decompressobj()
    data = decompressor.decompress(
        b"".join(payload for chunk_type, payload in chunks if chunk_type == b"IDAT"),
        height * stride + 1,
    )
    if not decompressor.eof:
        raise ValueError("The pixel data does not end where the header says.")
    scanlines = np.frombuffer(data, np.uint8).reshape(height, stride)
    return _unfilter(scanlines[:, 1:].reshape(height, width, -1), scanlines[:, :1])[
        :, :, ::-1
    ]


def _unfilter(residuals: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """Reverse PNG scanline filters row by row, or by diagonal if any row uses the Average or Paeth filter."""
    if filters.max() > _FROM_ABOVE:
        return _unfilter_diagonals(residuals, filters)
    image = residuals.copy()
    uses_sub_filter = filters[:, 0] == _FROM_LEFT
    image[uses_sub_filter] = image[uses_sub_filter].cumsum(axis=1, dtype=np.uint8)
    for y in np.flatnonzero(filters[1:, 0] == _FROM_ABOVE):
        image[y + 1] += image[y]
    return image


def _unfilter_diagonals(residuals: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """Reverse PNG scanline filters one anti-diagonal at a time.

    A pixel depends only on its neighbors above and to the left, so each anti-diagonal can be vectorized.
    """
    height, width, channels = residuals.shape
    image = np.zeros((height + 1, width + 1, channels), dtype=np.int16)
    for diagonal in range(height + width - 1):
        y = np.arange(max(0, diagonal - width + 1), min(height, diagonal + 1))
        x = diagonal - y
        left, above, upper_left = neighbors = np.array(
            [image[y + 1, x], image[y, x + 1], image[y, x]]
        )
        paeth = (
            np.abs(left + above - upper_left - neighbors)
            .argmin(axis=0)
            .choose(neighbors)
        )
        predicted = filters[y].choose([0, left, above, (left + above) // 2, paeth])
        image[y + 1, x + 1] = (residuals[y, x] + predicted) & 0xFF
    return image[1:, 1:].astype(np.uint8)
