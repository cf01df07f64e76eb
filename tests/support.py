"""Test helpers for writing small tables and comparing rows."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assayer.sources.schemas import schema_ddl


def build_arrow_table(table_name, rows):
    """Build an Arrow table from dict rows using the table's declared schema. Missing columns are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(schema_ddl(table_name)))
    )


def write_source(source_dir, **tables):
    Path(source_dir).mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            build_arrow_table(table_name, rows), f"{source_dir}/{table_name}.parquet"
        )
    return str(source_dir)


def append_table_file(source_dir, table_name, rows):
    """Append rows to a table directory as a new Parquet file."""
    table_dir = Path(source_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        build_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet",
    )
    return str(source_dir)


def read_rows(source_dir, table_name):
    return pq.read_table(f"{source_dir}/{table_name}.parquet").to_pylist()


def stored(output_dir, table_name):
    """Read a job's output table as a list of dicts."""
    return pq.read_table(f"{output_dir}/{table_name}").to_pylist()


def run_sql(source_dir, sql):
    connection = duckdb.connect()
    for table_path in Path(source_dir).glob("*.parquet"):
        files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
    return connection.sql(sql).to_arrow_table()


def table_to_tuples(table):
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns], strict=True))


def _sort_key(value):
    if isinstance(value, list | tuple):
        return (1, tuple(map(_sort_key, value)))
    if value is None or value != value:
        return (0, value is None)
    return (1, round(value, 5) if isinstance(value, float) else value)


def _values_match(left, right, tolerance):
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right, strict=True)
        )
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance) or (
            left != left and right != right
        )
    return left == right


def assert_same_rows(df, expected, tolerance=1e-9):
    """Assert that the DataFrame contains exactly the expected rows, in any order, with a tolerance for floats."""
    actual = sorted(table_to_tuples(df), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row} differs from {expected_row}"
    assert len(actual) == len(expected)


def roc_auc(labels, scores):
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def simulate_executor_loss(spark):
    """Simulate executor loss by dropping all cached blocks and unregistering shuffle outputs."""
    spark_env = spark.sparkContext._jsc.sc().env()
    for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def with_executor_loss(spark, func):
    def wrapper(*args):
        simulate_executor_loss(spark)
        return func(*args)

    return wrapper
