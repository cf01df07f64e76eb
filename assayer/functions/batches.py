"""Helpers for moving data between Spark columns and NumPy using Arrow batches."""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import arrow_udf, from_json, lit, row_number
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assayer.functions.columns import columns_by_name

_BATCH_ROWS = 10_000
_BATCH_BYTES = 16 << 20


def columns_to_matrix(columns: Iterable[pa.Array]) -> np.ndarray:
    """Convert numeric Arrow columns to a float64 matrix of shape (rows, columns), with nulls as NaN."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], dtype=float
    ).T


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row, replacing NaN with null."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))


def apply_matrix_udf(
    func: Callable[[np.ndarray], np.ndarray], columns: Sequence[str], return_type: str
) -> Column:
    """Apply `func` to a matrix of `columns` in an Arrow UDF. It must return one scalar or vector per row."""

    def apply_batch(*arrays: pa.Array) -> pa.Array:
        result = func(columns_to_matrix(arrays))
        return matrix_to_list_array(result) if result.ndim == 2 else pa.array(result)

    # Mark the UDF nondeterministic so Spark doesn't duplicate it and its input expressions in downstream filters.
    return arrow_udf(apply_batch, return_type).asNondeterministic()(
        *columns_by_name(columns)
    )


def matrix_literal(
    matrix: Sequence[Sequence[float]], element_type: str = "double"
) -> Column:
    """Return a small matrix as a constant array-of-arrays column."""
    return from_json(
        lit(json.dumps(np.asarray(matrix).tolist())), f"array<array<{element_type}>>"
    )


def _to_record_batch(rows: Sequence[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    columns = [
        pa.array([row[index] for row in rows], field.type)
        for index, field in enumerate(schema)
    ]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small collection of driver-side rows, such as model coefficients or trials."""
    struct_type = StructType.fromDDL(schema)
    rows = list(rows)
    return spark.createDataFrame(
        pa.table(_to_record_batch(rows, to_arrow_schema(struct_type))) if rows else [],
        struct_type,
    )


def flat_map_rows(
    df: DataFrame,
    keep_cols: Sequence[str],
    input_cols: Sequence[str],
    func: Callable[..., Iterable[tuple]],
    result_ddl: str,
) -> DataFrame:
    """Call `func` on each row's `input_cols` and emit one row per yielded tuple, prefixed with `keep_cols`.

    Intended for rows that are expensive to process, such as an image or a block of frames. Output is flushed
    between input rows once it reaches a row or byte threshold, to limit batch size when the fan-out is high.
    """
    result_schema = StructType.fromDDL(result_ddl)
    arrow_schema = to_arrow_schema(result_schema)

    def build_output_batch(
        batch: pa.RecordBatch, source_indexes: list[int], rows: list[tuple]
    ) -> pa.RecordBatch:
        passthrough = batch.select(list(keep_cols)).take(source_indexes)
        results = _to_record_batch(rows, arrow_schema)
        return pa.RecordBatch.from_arrays(
            [*passthrough.columns, *results.columns], [*keep_cols, *arrow_schema.names]
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source_indexes, rows, num_bytes = [], [], 0
            for source_index, scalars in enumerate(
                zip(*[batch[name] for name in input_cols], strict=True)
            ):
                for row in func(*[scalar.as_py() for scalar in scalars]):
                    source_indexes.append(source_index)
                    rows.append(row)
                    num_bytes += sum(
                        len(value) for value in row if isinstance(value, bytes)
                    )
                if len(rows) >= _BATCH_ROWS or num_bytes >= _BATCH_BYTES:
                    yield build_output_batch(batch, source_indexes, rows)
                    source_indexes, rows, num_bytes = [], [], 0
            if rows:
                yield build_output_batch(batch, source_indexes, rows)

    input_df = df.select(*columns_by_name(dict.fromkeys([*keep_cols, *input_cols])))
    return input_df.mapInArrow(
        process_partition,
        StructType([*[input_df.schema[name] for name in keep_cols], *result_schema]),
    )


def map_sorted_groups(
    df: DataFrame,
    by: Sequence[str],
    order_col: str,
    func: Callable[[pa.Table, Sequence[int]], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Call `func` with Arrow tables of complete, sorted groups and the row offsets between those groups.

    Group size must be bounded. Passing many groups per call avoids the milliseconds of per-group overhead
    in `applyInArrow`.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_batches = []
        for batch in batches:
            table = pa.Table.from_batches([*pending_batches, batch])
            *group_starts, last_start = np.flatnonzero(table["_begins"])
            pending_batches = table.slice(last_start).to_batches()
            if group_starts:
                yield from func(
                    table.slice(0, last_start).drop_columns("_begins"), group_starts[1:]
                ).to_batches()
        if pending_batches:
            yield from func(
                pa.Table.from_batches(pending_batches).drop_columns("_begins"), []
            ).to_batches()

    is_group_start = row_number().over(Window.partitionBy(*by).orderBy(order_col)) == 1
    return (
        df.withColumn("_begins", is_group_start)
        .sortWithinPartitions(*by, order_col)
        .mapInArrow(process_partition, schema)
    )
