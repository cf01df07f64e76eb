"""Table readers and writers. A source directory contains one `<table>.parquet` file or directory per table."""

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from assayer.sources import storage
from assayer.sources.schemas import TABLE_SCHEMAS
from assayer.workspace import run_concurrently

MULTI_LINE_SETTING = "spark.assayer.csv.multiLine"
_SMALL_SCAN_BYTES = 256 << 20


def table_path(source: str, table_name: str) -> str:
    """Return the table's Parquet path under the `source` directory."""
    return f"{source}/{table_name}.parquet"


def require_columns(
    frame: DataFrame, required_cols: Iterable[str], description: str
) -> None:
    """Raise `ValueError` listing any required columns that are missing from `frame`."""
    missing_cols = [name for name in required_cols if name not in frame.columns]
    if missing_cols:
        raise ValueError(
            f"{description} lacks the expected columns: {', '.join(missing_cols)}."
        )


def read_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read the columns declared in a table's schema, failing fast if any are missing.

    A flat table may also be supplied as `<table_name>.csv`. CSV headers are case-insensitive, and dots
    are normalized to underscores. Multiline fields are enabled by default, so each file is read by one
    task; set `spark.assayer.csv.multiLine` to false to make large files splittable.
    """
    path = table_path(source, table_name)
    csv_path = f"{source}/{table_name}.csv"
    column_types = TABLE_SCHEMAS[table_name]
    if not storage.exists(spark, path):
        if not storage.exists(spark, csv_path):
            raise FileNotFoundError(
                f"{source} holds neither {table_name}.parquet nor {table_name}.csv."
            )
        return _read_csv_table(spark, csv_path, column_types)
    df = spark.read.parquet(path)
    require_columns(df, column_types, path)
    return df.select(*column_types)


def _read_csv_table(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> DataFrame:
    raw_df = spark.read.csv(
        path,
        header=True,
        multiLine=spark.conf.get(MULTI_LINE_SETTING, "true"),
        escape='"',
    )
    raw_df = raw_df.toDF(
        *[re.sub(r"\W", "_", header.lower()) for header in raw_df.columns]
    )
    require_columns(raw_df, column_types, path)
    raw_df = raw_df.replace(
        "NA", None, [name for name, dtype in column_types.items() if dtype != "string"]
    )
    return raw_df.select(
        *[col(name).cast(dtype) for name, dtype in column_types.items()]
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan with fewer files than cores to parallelize expensive per-row work.

    Larger scans are returned unchanged.
    """
    spark, files = df.sparkSession, df.inputFiles()
    parallelism = spark.sparkContext.defaultParallelism
    is_small_scan = (
        len(files) < parallelism
        and sum(storage.get_size_and_mtime(spark, unquote(file))[0] for file in files)
        < _SMALL_SCAN_BYTES
    )
    return df.repartition(parallelism) if is_small_scan else df


def write_table(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at `path` and return the data read back from storage."""
    storage.require_safe_to_overwrite(frame.sparkSession, path)
    frame.write.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    return (
        frame.sparkSession.read.schema(frame.schema)
        .parquet(path)
        .to(frame.schema.toNullable())
    )


def write_tables(
    spark: SparkSession,
    output_dir: str,
    tables: Mapping[str, DataFrame | Callable[[], DataFrame]],
) -> dict[str, DataFrame]:
    """Write the tables concurrently to `<output_dir>/<name>` and return them read back from storage.

    If building a table triggers Spark jobs, pass it as a callable so those jobs also run concurrently.
    """

    def write(name: str) -> DataFrame:
        table = tables[name]
        return write_table(
            table if isinstance(table, DataFrame) else table(), f"{output_dir}/{name}"
        )

    return dict(
        zip(
            tables,
            run_concurrently(spark, [partial(write, name) for name in tables]),
            strict=True,
        )
    )
