"""Data profiling: missing values, summary statistics, value counts, group means and crosstabs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnan,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    stddev_samp,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, FloatType, StructField

from assayer.functions.columns import (
    columns_by_name,
    clip_to_range,
    named,
    nan_to_null,
    stack_columns,
)
from assayer.operators.joins import null_safe_join_key, with_group_aggregates
from assayer.operators.quantiles import QUARTILES, exact_quantiles, unpivot_numeric
from assayer.workspace import materialize

# 2**14 HyperLogLog registers give a standard error below 1%.
_SKETCH_BITS = 14
_SKETCHES_PER_MERGE = 1_000


def _nan_to_null(field: StructField) -> Column:
    """Return the field's column with NaN replaced by null."""
    value = named(field.name)
    return (
        when(~isnan(value), value)
        if isinstance(field.dataType, (DoubleType, FloatType))
        else value
    )


def _cast_to_strings(frame: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    return {name: _nan_to_null(frame.schema[name]).cast("string") for name in columns}


def profile_missing_values(frame: DataFrame) -> DataFrame:
    """Return each column's position, type, non-null count, and missing count and percentage. NaN counts as missing."""
    column_stats = [
        struct(
            lit(field.name).alias("column_name"),
            lit(index).alias("position"),
            lit(field.dataType.simpleString()).alias("data_type"),
            F.count(_nan_to_null(field)).alias("non_null"),
        )
        for index, field in enumerate(frame.schema)
    ]
    counts = frame.agg(
        array(*column_stats).alias("columns"), F.count("*").alias("rows")
    )
    missing = col("rows") - col("non_null")
    metrics = {
        "missing": missing,
        "missing_pct": try_divide(100.0 * missing, col("rows")),
    }
    return counts.select(inline("columns"), "rows").withColumns(metrics).drop("rows")


def require_no_missing_values(frame: DataFrame, columns: Sequence[str]) -> None:
    """Raise `ValueError` if any of `columns` has a missing value."""
    violations = (
        profile_missing_values(frame.select(*columns_by_name(columns)))
        .filter(col("missing") > 0)
        .collect()
    )
    if violations:
        counts = ", ".join(
            f"{row['column_name']} ({row['missing']})" for row in violations
        )
        raise ValueError(f"Values are missing in: {counts}.")


def _summary_stats(name: str) -> Column:
    value = nan_to_null(named(name))
    count = F.count(value)
    min_value = F.min(value)
    max_value = F.max(value)
    return struct(
        lit(name).alias("column_name"),
        count.alias("n"),
        (F.count("*") - count).alias("missing"),
        # Clip the mean: floating-point error from summing many equal values can push it outside [min, max].
        clip_to_range(avg(value), min_value, max_value).alias("mean"),
        stddev_samp(value).alias("std"),
        min_value.alias("minimum"),
        max_value.alias("maximum"),
    )


def describe(
    frame: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute count, missing count, mean, sample stddev, min, max and exact quartiles per group and numeric column."""
    keys = [*by, "column_name"]
    wide_stats = frame.groupBy(*columns_by_name(by)).agg(
        array(*map(_summary_stats, columns)).alias("_columns")
    )
    stats = wide_stats.select(*columns_by_name(by), inline("_columns"))
    join_key = null_safe_join_key(keys).alias("_group")
    quartiles = exact_quantiles(frame, columns, QUARTILES, by).select(
        join_key, *QUARTILES
    )
    summary = stats.select(join_key, "*").join(quartiles, "_group", "left")
    return summary.select(
        *columns_by_name(keys),
        "n",
        "missing",
        "mean",
        "std",
        "minimum",
        *QUARTILES,
        "maximum",
    )


def approx_describe(
    frame: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    sketch_size: int = 8192,
) -> DataFrame:
    """Compute exact count, mean, min and max plus approximate quartiles per group and numeric column, in one pass.

    With 99% confidence, a quartile's normalized rank error is below 3 / `sketch_size`.
    KLL sketches are merged in two stages, so that no task receives one from every input partition.
    """
    keys = columns_by_name([*by, "column_name"])
    partial_aggregates = (
        unpivot_numeric(frame, columns, by)
        .groupBy(*keys, floor(spark_partition_id() / _SKETCHES_PER_MERGE))
        .agg(
            F.count("value").alias("n"),
            F.sum("value").alias("total"),
            F.min("value").alias("minimum"),
            F.max("value").alias("maximum"),
            kll_sketch_agg_double("value", sketch_size).alias("sketch"),
        )
    )
    count = F.sum("n")
    min_value = F.min("minimum")
    max_value = F.max("maximum")
    sketch = when(count > 0, kll_merge_agg_double("sketch", sketch_size))
    return partial_aggregates.groupBy(*keys).agg(
        count.alias("n"),
        clip_to_range(try_divide(F.sum("total"), count), min_value, max_value).alias(
            "mean"
        ),
        min_value.alias("minimum"),
        *[
            kll_sketch_get_quantile_double(sketch, lit(rank)).alias(name)
            for name, rank in QUARTILES.items()
        ],
        max_value.alias("maximum"),
    )


def counts_with_shares(
    frame: DataFrame,
    keys: Sequence[str],
    by: Sequence[str] = (),
    name: str = "n",
    counted_in: str | None = None,
    **metrics: Column,
) -> DataFrame:
    """Count rows per combination of `keys`, with their `share` of the `by` group and any additional aggregates.

    For pre-aggregated input, `counted_in` names the column of row counts to sum.
    """
    row_count = F.sum(named(counted_in)) if counted_in else F.count("*")
    aggregates = [metric.alias(metric_name) for metric_name, metric in metrics.items()]
    counts = materialize(
        frame.groupBy(*columns_by_name([*by, *keys])).agg(
            row_count.alias(name), *aggregates
        )
    )
    share = (named(name) / col("_total")).alias("share")
    return with_group_aggregates(counts, by, _total=F.sum(named(name))).select(
        *columns_by_name([*by, *keys, name]), share, *metrics
    )


def value_counts(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count and share of each non-missing value per column, with values cast to strings.

    `distinct_values` is the column's cardinality, counting missing as one additional value.
    """
    values = frame.select(
        stack_columns(_cast_to_strings(frame, columns), "column_name", "value")
    )
    counts = materialize(
        values.groupBy("column_name", "value").agg(
            F.count("value").alias("occurrences")
        )
    )
    with_totals = with_group_aggregates(
        counts,
        ["column_name"],
        present=F.sum("occurrences"),
        distinct_values=F.count("*"),
    )
    share = try_divide("occurrences", "present").alias("share")
    return with_totals.filter("occurrences > 0").select(
        *counts.columns, share, "distinct_values"
    )


def group_means(
    frame: DataFrame, group_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute row counts and column means in one pass, grouping by each of `group_columns` separately."""
    groups = stack_columns(
        _cast_to_strings(frame, group_columns), "group_column", "group_value"
    )
    unpivoted = frame.select(groups, *columns_by_name(columns)).filter(
        col("group_value").isNotNull()
    )
    means = [avg(nan_to_null(named(name))).alias(f"mean_{name}") for name in columns]
    return unpivoted.groupBy("group_column", "group_value").agg(
        F.count("*").alias("n"), *means
    )


def crosstab(
    frame: DataFrame, columns: Sequence[str], outcome: str, levels: Mapping[str, object]
) -> DataFrame:
    """Cross-tabulate non-missing values of `columns` by `outcome`. `levels` maps count column names to outcome values."""
    values = stack_columns(_cast_to_strings(frame, columns), "column_name", "value")
    unpivoted = frame.filter(named(outcome).isin(*levels.values())).select(
        values, named(outcome).alias("outcome")
    )
    level_counts = [
        count_if(col("outcome") == level).alias(name) for name, level in levels.items()
    ]
    return (
        unpivoted.filter(col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(*level_counts)
    )


def distinct_count(value: Column) -> Column:
    """Return an aggregate expression for the exact distinct count, treating null as one value."""
    return count_distinct(value) + (count_if(value.isNull()) > 0).cast("int")


def estimate_distinct_counts(
    frame: DataFrame, period: str, columns: Mapping[str, str], total_label: str = "all"
) -> DataFrame:
    """Compute row counts and approximate distinct counts per `period`, plus a grand total row.

    `columns` maps output names to the columns to count; null counts as a value. The total row
    merges the per-period sketches, so the table is read once.
    """
    # Hash the values first, since HLL sketches skip nulls and empty strings.
    sketches = [
        hll_sketch_agg(xxhash64(named(column)), _SKETCH_BITS).alias(name)
        for name, column in columns.items()
    ]
    per_period = frame.groupBy(named(period)).agg(
        F.count("*").alias("n_rows"), *sketches
    )
    grand_total = per_period.agg(
        lit(total_label).alias(period),
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        *[hll_union_agg(named(name), True).alias(name) for name in columns],
    )
    return per_period.unionByName(grand_total).withColumns(
        {name: hll_sketch_estimate(named(name)) for name in columns}
    )
