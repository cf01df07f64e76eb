"""Jobs that compute engine lifetimes and smoothed sensor traces from the readings table or raw logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    lit,
    regexp_extract,
)

from assayer.catalog import job
from assayer.operators.distributions import histogram
from assayer.operators.joins import salted_join
from assayer.operators.profiling import approx_describe
from assayer.operators.series import convolve, savitzky_golay
from assayer.sources.delimited import parse_number_lines
from assayer.sources.landing import landed_lines
from assayer.sources.quarantine import store_with_quarantine
from assayer.sources.schemas import ENGINE_SENSORS, ENGINE_SETTINGS, TABLE_SCHEMAS
from assayer.sources.tables import read_table, write_table
from assayer.streaming.feeds import deduplicate_stream, read_table_stream
from assayer.streaming.upserts import upsert_aggregates
from assayer.workspace import run_concurrently, output_folder

UNIT_KEYS = ["dataset", "unit_num"]
READING_KEYS = [*UNIT_KEYS, "time_cycles"]
WINDOW_SIZE = 51
BOX_KERNEL = (1 / WINDOW_SIZE,) * WINDOW_SIZE
_LOG_PATH_PATTERN = r"\Asensors/[^/]+/train_([^/]+)\.txt\z"


def _compute_lifetimes(readings: DataFrame) -> DataFrame:
    return readings.groupBy(UNIT_KEYS).agg(
        count_distinct("time_cycles").alias("life_cycles"), count("*").alias("readings")
    )


def _lifetime_histogram(lifetimes: DataFrame) -> DataFrame:
    return (
        histogram(lifetimes, {"life_cycles": 10}, by=["dataset"])
        .drop("column_name")
        .withColumnRenamed("n", "units")
    )


def _build_smoothed_traces(readings: DataFrame) -> DataFrame:
    columns = ["op_1", *ENGINE_SENSORS]
    smoothed = savitzky_golay(
        readings.select(*READING_KEYS, *columns),
        UNIT_KEYS,
        "time_cycles",
        columns,
        WINDOW_SIZE,
        degree=3,
    )
    stack_args = ", ".join(
        f"'{sensor}', {sensor}, {sensor}_smoothed" for sensor in ENGINE_SENSORS
    )
    return smoothed.selectExpr(
        *READING_KEYS,
        f"stack({len(ENGINE_SENSORS)}, {stack_args}) AS (sensor, raw, smoothed)",
        "op_1_smoothed",
    )


@job
def unit_lifetime_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Compute a 10-bin histogram of engine cycles to failure for each dataset."""
    return _lifetime_histogram(
        _compute_lifetimes(read_table(spark, source, "sensor_readings"))
    )


@job
def unit_lifetime_stream(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each engine's cycle count and last cycle, handling late and duplicate readings."""
    folder = output_folder(spark, output, "unit_lifetime_stream")
    readings = deduplicate_stream(
        read_table_stream(spark, source, "sensor_readings", READING_KEYS, folder),
        READING_KEYS,
    )

    def prepare_batch(batch: DataFrame) -> DataFrame:
        return batch.select(
            *UNIT_KEYS, lit(1).alias("cycles"), col("time_cycles").alias("last_cycle")
        )

    return upsert_aggregates(
        readings,
        f"{folder}/lifetimes",
        UNIT_KEYS,
        prepare_batch,
        cycles=F.sum,
        last_cycle=F.max,
    )


@job
def sensor_smoothed_traces(spark: SparkSession, source: str) -> DataFrame:
    """Return each engine's raw and smoothed (51-point cubic Savitzky-Golay) sensor traces, with smoothed `op_1`."""
    return _build_smoothed_traces(read_table(spark, source, "sensor_readings"))


@job
def sensor_moving_average(
    spark: SparkSession,
    source: str,
    column: str = "meas_2",
    kernel: Sequence[float] = BOX_KERNEL,
) -> DataFrame:
    """Convolve one sensor column per engine with an odd-length kernel (by default, a 51-point box kernel)."""
    readings = read_table(spark, source, "sensor_readings").select(
        *READING_KEYS, column
    )
    return convolve(
        readings, UNIT_KEYS, "time_cycles", [column], kernel
    ).withColumnRenamed(f"{column}_smoothed", "smoothed")


@job
def sensor_describe_approx(spark: SparkSession, source: str) -> DataFrame:
    """Compute the count, mean, range and approximate quartiles of each setting and sensor per dataset in one pass."""
    readings = read_table(spark, source, "sensor_readings")
    return approx_describe(readings, ENGINE_SETTINGS + ENGINE_SENSORS, ["dataset"])


@job
def sensor_log_study(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse raw logs (`sensors/<batch>/train_<dataset>.txt`) and join each reading to its engine's lifetime.

    Writes the readings partitioned by dataset, the quarantined lines, the lifetimes and their histogram,
    and the smoothed traces. Multiple readings for the same cycle are averaged before smoothing.
    """
    folder = output_folder(spark, output, "sensor_log_study")
    lines = landed_lines(spark, source, "sensors").filter(
        col("file_path").rlike(_LOG_PATH_PATTERN)
    )
    lines = lines.select(
        "file_path",
        regexp_extract("file_path", _LOG_PATH_PATTERN, 1).alias("dataset"),
        "line",
    )
    field_types = {
        name: dtype
        for name, dtype in TABLE_SCHEMAS["sensor_readings"].items()
        if name != "dataset"
    }
    readings = store_with_quarantine(
        parse_number_lines(lines, field_types), f"{folder}/readings", ["dataset"]
    )

    def write_lifetimes() -> DataFrame:
        stored_lifetimes = write_table(
            _compute_lifetimes(readings), f"{folder}/lifetimes"
        )
        write_table(
            _lifetime_histogram(stored_lifetimes), f"{folder}/lifetime_histogram"
        )
        return stored_lifetimes

    def write_traces() -> None:
        averaged = readings.groupBy(READING_KEYS).agg(
            *[avg(name).alias(name) for name in ("op_1", *ENGINE_SENSORS)]
        )
        write_table(_build_smoothed_traces(averaged), f"{folder}/traces")

    lifetimes, _ = run_concurrently(spark, [write_lifetimes, write_traces])
    return salted_join(readings, lifetimes, UNIT_KEYS, weight="readings").select(
        "file_path",
        *READING_KEYS,
        array(*ENGINE_SETTINGS).alias("settings"),
        array(*ENGINE_SENSORS).alias("measurements"),
        "life_cycles",
    )
