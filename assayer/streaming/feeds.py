"""Read tables as streams and run streaming queries until all available data is processed."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.streaming import DataStreamWriter

from assayer.sources import storage
from assayer.sources.schemas import schema_ddl
from assayer.sources.tables import read_table, table_path

BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 20_000
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _split_into_feed_files(df: DataFrame, source_file: str, feed_dir: str) -> None:
    """Append a file's rows to `feed_dir` as smaller files, unless it is unchanged since it was last copied."""
    spark = df.sparkSession
    marker_path = "{}/_copied-{}-{}".format(
        feed_dir, *storage.get_size_and_mtime(spark, source_file)
    )
    if not storage.exists(spark, marker_path):
        rows_per_file = math.ceil(df.count() / BACKLOG_BATCHES)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            feed_dir, mode="append"
        )
        storage.write_bytes(spark, marker_path, b"")


def read_table_stream(
    spark: SparkSession,
    source: str,
    table_name: str,
    columns: Sequence[str],
    output_dir: str,
) -> DataFrame:
    """Stream `columns` from a table, processing its existing files in several micro-batches.

    A table stored as a directory is streamed in place, so later runs pick up new files. A single-file table
    cannot be streamed directly, so it is split into files under `output_dir`. It is split again whenever it
    changes, which redelivers its older rows. As with any input, consumers must handle duplicates.
    """
    df = read_table(spark, source, table_name).select(*columns)
    path = table_path(source, table_name)
    if not storage.is_folder(spark, path):
        _split_into_feed_files(df, path, path := f"{output_dir}/feed")
    file_count = storage.count_files(spark, path)
    files_per_batch = min(
        max(1, math.ceil(file_count / BACKLOG_BATCHES)), MAX_FILES_PER_BATCH
    )
    # By default, Spark ignores new files that are more than a week older than the newest file.
    reader = spark.readStream.schema(schema_ddl(table_name)).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.parquet(path).select(*columns)


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, regardless of how late its duplicates arrive.

    Streaming deduplication shuffles rows first, so a heavily duplicated key would skew a single task.
    To avoid this, each Arrow batch is deduplicated before the shuffle. Only key columns are sent to Python.
    """

    def is_first_occurrence(*key_arrays: pa.Array) -> pa.Array:
        key_names = list(map(str, range(len(key_arrays))))
        row_indices = np.arange(len(key_arrays[0]))
        grouped = pa.table([*key_arrays, row_indices], [*key_names, "row"]).group_by(
            key_names, use_threads=False
        )
        return pa.array(
            np.isin(row_indices, grouped.aggregate([("row", "min")])["row_min"])
        )

    return stream_df.filter(
        arrow_udf(is_first_occurrence, "boolean").asNondeterministic()(*keys)
    ).dropDuplicates(list(keys))


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, unless the session overrides it."""
    unset_keys = [
        key for key in _STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, output_dir: str
) -> None:
    """Process all available data, then stop. Later calls with the same `output_dir` resume from its checkpoint."""
    with _use_rocksdb_state_store(spark):
        query = (
            writer.option("checkpointLocation", f"{output_dir}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_to_table(
    stream_df: DataFrame,
    output_dir: str,
    table_name: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Append a stream exactly once to the Parquet table `<output_dir>/<table_name>` and return that table."""
    spark = stream_df.sparkSession
    path = f"{output_dir}/{table_name}"
    run_available_now(
        spark,
        stream_df.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", path),
        output_dir,
    )
    return spark.read.schema(stream_df.schema).parquet(path).select(stream_df.columns)
