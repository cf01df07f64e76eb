"""Smoothing filters for ordered series of any length.

A long series is split into blocks of bounded size that overlap by the number of neighbouring rows the filter
needs. Each block is filtered independently and its overlap rows are dropped, which gives the same values as
filtering the whole series. Rows are deduplicated on `order` within each series.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType

from assayer.functions.batches import (
    matrix_to_list_array,
    columns_to_matrix,
    map_sorted_groups,
)
from assayer.operators.ordering import split_by_group_size

BLOCK_ROWS = 16_384


def _sliding_weighted_sum(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.einsum(
        "rcw,w->rc", sliding_window_view(values, len(weights), axis=0), weights
    )


def savitzky_golay(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    columns: Sequence[str],
    window: int = 51,
    degree: int = 3,
) -> DataFrame:
    """Add `<column>_smoothed` by fitting a least-squares polynomial to the `window` rows around each row.

    Rows are treated as equally spaced. Rows near either end use the polynomial of the first or last full
    window. The result is null if the series is shorter than the window or a value in the window is missing.
    """
    if window % 2 == 0 or not 0 <= degree < window:
        raise ValueError(
            "The window must be odd and longer than the polynomial's degree."
        )
    half_width = window // 2
    basis = np.linalg.qr(np.vander(np.linspace(-1, 1, window), degree + 1))[0]
    projection = basis @ basis.T

    def smooth(values: np.ndarray) -> np.ndarray:
        if len(values) < window:
            return np.full_like(values, np.nan)
        head = projection[:half_width] @ values[:window]
        middle = _sliding_weighted_sum(values, projection[half_width])
        tail = projection[half_width + 1 :] @ values[-window:]
        return np.concatenate([head, middle, tail])

    return _filter_in_blocks(df, by, order, columns, window - 1, smooth)


def convolve(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    columns: Sequence[str],
    kernel: Sequence[float],
) -> DataFrame:
    """Add `<column>_smoothed`: the centred convolution with a kernel of odd length.

    Each series is zero-padded at both ends. The result is null if a value in the kernel window is missing.
    """
    if len(kernel) % 2 == 0:
        raise ValueError("The kernel must have an odd length.")
    half_width = len(kernel) // 2
    weights = np.array(kernel, dtype=float)[::-1]

    def smooth(values: np.ndarray) -> np.ndarray:
        return _sliding_weighted_sum(
            np.pad(values, ((half_width, half_width), (0, 0))), weights
        )

    return _filter_in_blocks(df, by, order, columns, half_width, smooth)


def _filter_in_blocks(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    columns: Sequence[str],
    reach: int,
    smooth: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Apply `smooth` to each block as a rows-by-columns matrix, with `reach` rows of overlap on each side."""
    block_size = max(BLOCK_ROWS, reach)
    # Spark's Python operators do not support dots in column names, so use positional aliases.
    aliases = {name: f"column_{index}" for index, name in enumerate(df.columns)}
    aliased_df = df.toDF(*aliases.values())
    series_keys = [aliases[name] for name in by]

    def smooth_batch(batch: pa.Table, split_indices: Sequence[int]) -> pa.Table:
        values = columns_to_matrix(batch[aliases[name]] for name in columns)
        output_mask = batch["own"].to_numpy()
        with np.errstate(invalid="ignore"):
            smoothed = np.concatenate(
                [smooth(block) for block in np.split(values, split_indices)]
            )
        return (
            batch.drop_columns(["block", "own"])
            .filter(output_mask)
            .append_column("smoothed", matrix_to_list_array(smoothed[output_mask]))
        )

    def smooth_blocks(blocks: DataFrame) -> DataFrame:
        schema = aliased_df.schema.toNullable().add("smoothed", ArrayType(DoubleType()))
        return map_sorted_groups(
            blocks, [*series_keys, "block"], aliases[order], smooth_batch, schema
        )

    short_series, long_series = split_by_group_size(
        aliased_df, series_keys, aliases[order], block_size
    )
    result = smooth_blocks(short_series.selectExpr("*", "0 AS block", "true AS own"))
    if long_series is not None:
        first_block = f"greatest(place - {reach}, 0) div {block_size}"
        last_block = f"least(place + {reach}, length - 1) div {block_size}"
        replicated = long_series.selectExpr(
            "*", f"explode(sequence({first_block}, {last_block})) AS block"
        )
        result = result.union(
            smooth_blocks(
                replicated.selectExpr(
                    *aliased_df.columns,
                    "block",
                    f"block = place div {block_size} AS own",
                )
            )
        )
    unpacked = result.selectExpr(
        *aliased_df.columns, *[f"smoothed[{index}]" for index in range(len(columns))]
    )
    return unpacked.toDF(*df.columns, *[f"{name}_smoothed" for name in columns])
