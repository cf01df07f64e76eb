"""Utilities for storing intermediate results and running Spark actions concurrently."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from assayer.sources import storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_FREE_SHUFFLES_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Store = Callable[[DataFrame], DataFrame]


def _get_temp_folder() -> str:
    temp_folder = tempfile.mkdtemp(prefix="assayer-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    return temp_folder


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    A local session without that setting gets a temporary folder, which goes when Python exits. A cluster
    must name one.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        folder = _get_temp_folder()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def output_folder(spark: SparkSession, output: str | None, job: str) -> str:
    """Return `output` if provided, otherwise a unique path for `job` under the shared folder."""
    return output or f"{shared_folder(spark)}/{job}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to the shared folder so that it survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def as_table(frame: DataFrame, path: str | None = None) -> DataFrame:
    """Write `frame` to Parquet and read it back. Use instead of `materialize` for iterative self-joins.

    A checkpoint retains its plan's size estimate and constraints, which would double in length on each iteration.
    """
    spark = frame.sparkSession
    path = output_folder(spark, path, "step")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_FREE_SHUFFLES_SETTING)
    spark.conf.set(_FREE_SHUFFLES_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_FREE_SHUFFLES_SETTING, previous_value)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like `as_table` that writes temporary tables, which are deleted when the context exits.

    Each step's shuffle files are cleaned up as soon as its table is written, so shuffle disk usage is bounded by
    the largest step rather than the sum of all steps. Call `materialize` on any result needed after the context exits.
    """
    with storage.temporary_folder(spark, shared_folder(spark)) as folder:

        def store(frame: DataFrame) -> DataFrame:
            with _shuffle_cleanup(spark):
                return as_table(frame, f"{folder}/{uuid.uuid4().hex}")

        yield store


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache `frame` until the context exits. Lineage is preserved, so lost blocks are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]], at_once: int = 8
) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
