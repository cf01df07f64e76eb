"""Helpers for iterative training, where each pass aggregates the training data into a model-sized result."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from assayer.functions.batches import columns_to_matrix
from assayer.functions.columns import quote_identifier
from assayer.workspace import cached

ROWS_PER_TASK = 20_000
_MAX_COLLECTED_VALUES = 200_000


@contextmanager
def shared_out(
    frame: DataFrame, rows: int, rows_per_task: int = ROWS_PER_TASK
) -> Iterator[DataFrame]:
    """Yield an already cached `frame`, repartitioned if it has few partitions and enough `rows` to justify it."""
    target_partitions = min(
        rows // rows_per_task, frame.sparkSession.sparkContext.defaultParallelism
    )
    if target_partitions <= 1 or target_partitions <= frame.rdd.getNumPartitions():
        yield frame
    else:
        with cached(frame.repartition(target_partitions)) as repartitioned:
            yield repartitioned


@dataclass(frozen=True)
class Moments:
    """Row count, means and population covariance. Constant columns have exactly zero covariance."""

    count: int
    means: np.ndarray
    covariance: np.ndarray

    @property
    def deviations(self) -> np.ndarray:
        """The population standard deviation of each column."""
        return np.sqrt(np.diag(self.covariance))

    @property
    def scales(self) -> np.ndarray:
        """The standard deviations, with 1 for constant columns to avoid division by zero."""
        return np.where(self.deviations > 0, self.deviations, 1.0)

    @property
    def correlation(self) -> np.ndarray:
        """The correlation matrix, with zeros for constant columns."""
        return self.covariance / np.outer(self.scales, self.scales)


@dataclass(frozen=True)
class RowBlocks:
    """Numeric rows packed into one matrix per Arrow batch to avoid per-value conversion on each pass."""

    blocks: DataFrame
    width: int
    partitions: int

    def total(
        self, statistic: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]
    ) -> np.ndarray:
        """Sum `statistic` over all row blocks. It must return an array of the given `shape`."""
        width = self.width

        def sum_batch(batch: pa.RecordBatch) -> np.ndarray:
            return sum(
                statistic(np.frombuffer(block.as_py()).reshape(width, -1).T)
                for block in batch["block"]
            )

        return _sum_over_batches(self.blocks, sum_batch, shape, self.partitions)


def _sum_over_batches(
    frame: DataFrame,
    statistic: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
    partitions: float,
) -> np.ndarray:
    """Sum `statistic` per partition, then merge the sums on the driver if known to be small, or else in Spark."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(map(statistic, batches), np.zeros(shape))
        yield pa.RecordBatch.from_pydict(
            {"place": np.arange(sums.size), "value": sums.ravel()}
        )

    size = math.prod(shape)
    partial_sums = frame.mapInArrow(sum_partition, "place bigint, value double")
    if partitions * size > _MAX_COLLECTED_VALUES:
        partial_sums = partial_sums.groupBy("place").sum("value")
    indices, values = np.array(partial_sums.collect()).reshape(-1, 2).T
    return np.bincount(indices.astype(int), values, size).reshape(shape)


def _select_as_doubles(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    return frame.selectExpr(
        *[
            f"double({quote_identifier(name)}) AS column_{i}"
            for i, name in enumerate(columns)
        ]
    )


def _shifted_gram_matrix(pivot: np.ndarray, rows: np.ndarray) -> np.ndarray:
    design_matrix = np.column_stack([np.ones(len(rows)), rows - pivot])
    return design_matrix.T @ design_matrix


def _get_pivot_row(numeric_df: DataFrame) -> np.ndarray:
    """Return an arbitrary row to shift the data by, or zeros if there are no rows.

    Shifting keeps the sums of products numerically stable and makes them exactly 0 for constant columns.
    """
    return np.array(numeric_df.first() or [0] * len(numeric_df.columns), dtype=float)


def _moments_from_products(
    pivot: np.ndarray, gram: np.ndarray, columns: Sequence[str]
) -> Moments:
    if invalid := [
        name
        for name, sum_sq in zip(columns, np.diag(gram)[1:], strict=True)
        if not np.isfinite(sum_sq)
    ]:
        raise ValueError(
            f"Every value must be present and finite in: {', '.join(invalid)}."
        )
    count = int(gram[0, 0])
    shifted_means = gram[0, 1:] / max(count, 1)
    second_moments = gram[1:, 1:] / max(count, 1)
    return Moments(
        count,
        pivot + shifted_means,
        second_moments - np.outer(shifted_means, shifted_means),
    )


def compute_moments(frame: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the `Moments` of numeric columns in a single pass. The columns must have no missing values."""
    numeric_df = _select_as_doubles(frame, columns)
    pivot = _get_pivot_row(numeric_df)
    shape = (len(columns) + 1,) * 2

    def compute_gram(batch: pa.RecordBatch) -> np.ndarray:
        return _shifted_gram_matrix(pivot, columns_to_matrix(batch.columns))

    return _moments_from_products(
        pivot,
        _sum_over_batches(numeric_df, compute_gram, shape, partitions=math.inf),
        columns,
    )


@contextmanager
def row_blocks(
    frame: DataFrame, columns: Sequence[str]
) -> Iterator[tuple[RowBlocks, Moments]]:
    """Cache numeric columns with no missing values for repeated passes, and yield their `RowBlocks` and `Moments`."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict(
                {"block": [columns_to_matrix(batch.columns).T.tobytes()]}
            )

    numeric_df = _select_as_doubles(frame, columns)
    pivot = _get_pivot_row(numeric_df)
    shape = (len(columns) + 1,) * 2
    with cached(numeric_df.mapInArrow(pack_batches, "block binary")) as packed:
        blocks = RowBlocks(packed, len(columns), packed.rdd.getNumPartitions())
        moments = _moments_from_products(
            pivot,
            blocks.total(lambda block: _shifted_gram_matrix(pivot, block), shape),
            columns,
        )
        with shared_out(packed, moments.count) as repartitioned:
            yield RowBlocks(
                repartitioned, len(columns), repartitioned.rdd.getNumPartitions()
            ), moments
