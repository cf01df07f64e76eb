"""Exact quantiles for groups of any size, computed from value counts and a distributed running sum."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    greatest,
    isnotnull,
    least,
    when,
)

from assayer.functions.columns import columns_by_name, named, nan_to_null, stack_columns
from assayer.operators.joins import with_group_aggregates
from assayer.operators.ordering import group_total, with_window_columns, running_sum

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
_FENCE_TOLERANCE = 1e-9


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into `column_name` and a double `value`, replacing NaN with null."""
    values = stack_columns(
        {name: nan_to_null(named(name)) for name in columns}, "column_name", "value"
    )
    return df.select(*columns_by_name(by), values)


def count_numeric_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences (`weight`) of each non-missing `value` per group and numeric column."""
    non_null = unpivot_numeric(df, columns, by).filter(isnotnull("value"))
    return non_null.groupBy(*columns_by_name(by), "column_name", "value").agg(
        count("*").alias("weight")
    )


def _rank_values(df: DataFrame, columns: Sequence[str], by: Sequence[str]) -> DataFrame:
    weight = col("weight")
    window_funcs = {"reached": running_sum(weight), "n": group_total(weight)}
    return with_window_columns(
        count_numeric_values(df, columns, by),
        [*by, "column_name"],
        [col("value")],
        **window_funcs
    )


def _quantile(probability: float) -> Column:
    index = (col("n") - 1) * probability
    lower = F.min(when(col("reached") > floor(index), col("value")))
    upper = F.min(when(col("reached") > ceil(index), col("value")))
    return when(lower == upper, lower).otherwise(
        lower + (upper - lower) * F.max(index % 1)
    )


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute linearly interpolated quantiles, with one row per group and column that has non-missing values."""
    quantiles = [
        _quantile(probability).alias(name)
        for name, probability in probabilities.items()
    ]
    return (
        _rank_values(df, columns, by)
        .groupBy(*columns_by_name(by), "column_name")
        .agg(*quantiles)
    )


def box_stats(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    iqr_factor: float = 1.5,
) -> DataFrame:
    """Compute box plot statistics: quartiles, whiskers and the outlier count.

    Outliers lie more than `iqr_factor` interquartile ranges below Q1 or above Q3. The whiskers extend to
    the most extreme non-outlier values.
    """
    keys = [*by, "column_name"]
    quartiles = {
        name: _quantile(probability) for name, probability in QUARTILES.items()
    }
    values = with_group_aggregates(_rank_values(df, columns, by), keys, **quartiles)
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    fence_distance = greatest(
        q1 - iqr_factor * (q3 - q1) - value, value - (q3 + iqr_factor * (q3 - q1))
    )
    is_outlier = fence_distance > _FENCE_TOLERANCE
    return values.groupBy(*columns_by_name(keys), "n", *QUARTILES).agg(
        least(q1, F.min(when(~is_outlier, value))).alias("whisker_low"),
        greatest(q3, F.max(when(~is_outlier, value))).alias("whisker_high"),
        F.sum(when(is_outlier, col("weight")).otherwise(0)).alias("outliers"),
    )
