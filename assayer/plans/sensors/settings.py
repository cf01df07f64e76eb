"""Correlation analysis of engine sensors and operating settings."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    explode,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from assayer.catalog import job
from assayer.functions.columns import clip_to_range, nan_to_null
from assayer.operators.joins import broadcast_if_small
from assayer.operators.series import savitzky_golay
from assayer.plans.sensors.engines import READING_KEYS, UNIT_KEYS, WINDOW_SIZE
from assayer.sources.schemas import ENGINE_SENSORS, ENGINE_SETTINGS
from assayer.sources.tables import read_table, write_table
from assayer.workspace import (
    run_concurrently,
    materialize,
    output_folder,
    scratch_tables,
)

_COLUMNS = (*ENGINE_SETTINGS, *ENGINE_SENSORS)
_TRACE_SCHEMA = "struct<place: int, raw: double, smoothed: double>"
# Smoothing a constant series adds floating-point noise with a standard deviation below this threshold.
_MIN_SMOOTHED_STDDEV = 1e-7


def _pearson(x: Column, y: Column, min_stddev: float) -> list[Column]:
    """Return the count of non-null pairs and their Pearson correlation (null if either column is constant)."""
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    has_variance = [
        (F.min(value) < F.max(value)) & (stddev_pop(value) >= min_stddev)
        for value in (x, y)
    ]
    coefficient = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return [
        count(x),
        clip_to_range(
            nan_to_null(when(has_variance[0] & has_variance[1], coefficient)), -1.0, 1.0
        ),
    ]


def _compute_correlations(traces: DataFrame) -> DataFrame:
    def unpivot(names: tuple[str, ...]) -> Column:
        values = [
            struct(lit(_COLUMNS.index(name)), name, f"{name}_smoothed").cast(
                _TRACE_SCHEMA
            )
            for name in names
        ]
        return explode(array(*values))

    pairs = traces.withColumn("x", unpivot(ENGINE_SETTINGS)).select(
        "dataset", "x", unpivot(ENGINE_SENSORS).alias("y")
    )
    raw_aggs = _pearson(col("x.raw"), col("y.raw"), 0.0)
    smoothed_aggs = _pearson(col("x.smoothed"), col("y.smoothed"), _MIN_SMOOTHED_STDDEV)
    stats = pairs.groupBy("dataset", "x.place", "y.place").agg(
        *raw_aggs, *smoothed_aggs
    )
    stats = stats.toDF(
        "dataset",
        "setting",
        "sensor",
        "n",
        "correlation",
        "n_smoothed",
        "smoothed_correlation",
    )
    return stats.withColumns(
        {name: lit(list(_COLUMNS))[col(name)] for name in ("setting", "sensor")}
    )


def _write_normalised(traces: DataFrame, path: str) -> None:
    """Write raw and smoothed values as z-scores, using the raw column's mean and standard deviation per dataset."""
    scale_aggs = [
        array(avg(name), when(F.min(name) < F.max(name), stddev_pop(name))).alias(
            f"{name}_scale"
        )
        for name in _COLUMNS
    ]

    def normalise(name: str, suffix: str) -> Column:
        value = col(name + suffix)
        scale = col(f"{name}_scale")
        z_score = coalesce(try_divide(value - scale[0], scale[1]), lit(0.0))
        return when(value.isNotNull(), z_score).alias(name + suffix)

    joined = traces.join(
        broadcast_if_small(materialize(traces.groupBy("dataset").agg(*scale_aggs))),
        "dataset",
    )
    z_scores = [
        normalise(name, suffix) for suffix in ("", "_smoothed") for name in _COLUMNS
    ]
    write_table(joined.select(*READING_KEYS, *z_scores), path)


@job
def sensor_setting_study(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Correlate each sensor with each operating setting per dataset, for both raw and smoothed values.

    Also writes normalised traces of all settings and sensors so they can be plotted on a common scale.
    """
    readings = read_table(spark, source, "sensor_readings")
    readings = readings.select(
        *READING_KEYS, *[nan_to_null(col(name)).alias(name) for name in _COLUMNS]
    )
    path = f"{output_folder(spark, output, 'sensor_setting_study')}/normalised_traces"
    with scratch_tables(spark) as write_scratch:
        traces = write_scratch(
            savitzky_golay(
                readings, UNIT_KEYS, "time_cycles", _COLUMNS, WINDOW_SIZE, degree=3
            )
        )
        tasks = [
            partial(materialize, _compute_correlations(traces)),
            partial(_write_normalised, traces, path),
        ]
        return run_concurrently(spark, tasks)[0]
