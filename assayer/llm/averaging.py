"""Averaging the model weights that many tasks have trained side by side."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

_SLICE_SCHEMA = "slice long, task long, weight double, values binary"
_SLICE_SIZE = 1 << 11
_FAN_IN = 1024


def _compress_slice(values: np.ndarray) -> bytes:
    return pa.compress(values, "lz4", asbytes=True)


def _decompress_slice(data: bytes) -> np.ndarray:
    return np.frombuffer(
        pa.decompress(data, _SLICE_SIZE * np.float32().itemsize, "lz4"), np.float32
    )


def _average_slices(slices: pa.Table) -> pa.Table:
    slices = slices.sort_by("task")
    weights = slices["weight"].to_numpy()
    values = np.stack(
        [_decompress_slice(each) for each in slices["values"].to_pylist()]
    )
    mean = (weights / weights.sum()).astype(np.float32) @ values
    names = {name: slices[name].slice(0, 1) for name in ("slice", "task")}
    return pa.table(
        {**names, "weight": [weights.sum()], "values": [_compress_slice(mean)]}
    )


def train_and_average(
    rows: DataFrame,
    start: np.ndarray,
    train: Callable[[np.ndarray, Iterator[pa.RecordBatch]], float],
) -> np.ndarray:
    """Let every task train a copy of the float32 vector `start` on its rows, and return the weighted mean.

    `train` changes its copy in place and returns the weight, such as the number of examples. The copies are
    averaged slice by slice in a tree of two levels, so only the one mean is collected, however many tasks ran.
    Tasks send their compressed changes, in which a weight that they did not touch costs almost nothing.
    """
    shared = rows.sparkSession.sparkContext.broadcast(start)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value.copy()
        if weight := float(train(own, batches)):
            changes = np.pad(own - shared.value, (0, -len(own) % _SLICE_SIZE))
            values = [
                _compress_slice(part) for part in changes.reshape(-1, _SLICE_SIZE)
            ]
            tasks = [TaskContext.get().partitionId()] * len(values)
            weights = [weight] * len(values)
            yield pa.record_batch(
                {
                    "slice": np.arange(len(values)),
                    "task": tasks,
                    "weight": weights,
                    "values": values,
                }
            )

    slices = rows.mapInArrow(run, _SLICE_SCHEMA).withColumn(
        "group", floor(col("task") / _FAN_IN)
    )
    means = (
        slices.groupBy("slice", "group")
        .applyInArrow(_average_slices, _SLICE_SCHEMA)
        .groupBy("slice")
        .applyInArrow(_average_slices, _SLICE_SCHEMA)
    )
    parts = sorted(means.select("slice", "values").collect())
    shared.destroy()
    return (
        start
        + np.concatenate([_decompress_slice(values) for _, values in parts])[
            : len(start)
        ]
        if parts
        else start
    )
