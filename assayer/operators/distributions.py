"""Aggregations for exploratory charts: histograms, pair plots, correlations and error bars."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    call_function,
    coalesce,
    col,
    covar_pop,
    explode,
    expr,
    floor,
    least,
    lit,
    percentile,
    posexplode,
    sequence,
    shiftrightunsigned,
    stddev_pop,
    to_json,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from assayer.functions.columns import (
    columns_by_name,
    clip_to_range,
    finite_or_null,
    named,
    nan_to_null,
    stack_columns,
)
from assayer.functions.draws import sample_poisson
from assayer.operators.joins import broadcast_if_small, null_safe_join_key
from assayer.operators.quantiles import count_numeric_values
from assayer.workspace import materialize

# Prevents floating-point error from pushing a value on a bin's lower edge into the previous bin.
_EDGE_TOLERANCE = 1e-9
_RESAMPLE_BATCH_SIZE = 128


def bin_index(
    value: Column, low: Column | float, high: Column | float, num_bins: Column | int
) -> Column:
    """Return the zero-based index of the equal-width bin containing `value`. The last bin includes `high`."""
    index = floor(num_bins * (value - low) / (high - low) + _EDGE_TOLERANCE)
    return when(value.isNotNull(), least(index, lit(num_bins) - 1)).cast("int")


def range_bins(df: DataFrame, columns: Sequence[str], num_bins: int) -> list[Column]:
    """Return a bin index expression for each column over its finite range. Constant columns map to the middle bin."""
    values = [finite_or_null(named(name)) for name in columns]
    ranges = df.agg(*[array(F.min(value), F.max(value)) for value in values]).first()
    return [
        (
            when(value.isNotNull(), num_bins // 2)
            if low == high
            else bin_index(value, low, high, num_bins)
        )
        for value, (low, high) in zip(values, ranges, strict=True)
    ]


def histogram(
    df: DataFrame, bins: Mapping[str, int], by: Sequence[str] = ()
) -> DataFrame:
    """Compute equal-width histograms over each column's finite range, including empty bins.

    `bins` maps each column to its number of bins. A zero-width range is padded by 0.5 on each side.
    Integer columns are binned using exact arithmetic.
    """
    values_df = df.select(
        *columns_by_name(by),
        stack_columns(
            {name: finite_or_null(named(name)) for name in bins}, "column_name", "value"
        ),
    )
    values_df = values_df.filter(col("value").isNotNull()).withColumn(
        "_group", null_safe_join_key([*by, "column_name"])
    )
    margin = when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    bin_count = coalesce(
        *[when(col("column_name") == name, count) for name, count in bins.items()]
    )
    ranges_df = materialize(
        values_df.groupBy(*columns_by_name(by), "column_name")
        .agg(
            (F.min("value") - margin).alias("low"),
            (F.max("value") + margin).alias("high"),
        )
        .select(
            null_safe_join_key([*by, "column_name"]).alias("_group"),
            "low",
            "high",
            bin_count.alias("bins"),
        )
    )
    low = col("low")
    high = col("high")
    num_bins = col("bins")
    index = col("bin")
    integer_columns = [
        name for name in bins if isinstance(df.schema[name].dataType, IntegralType)
    ]
    doubled_offsets = [
        (2 * (edge - low)).cast("decimal(24)") for edge in (col("value"), high)
    ]
    exact_bin = least(
        call_function("div", num_bins * doubled_offsets[0], doubled_offsets[1]),
        num_bins - 1,
    ).cast("int")
    bin_expr = when(
        col("_group.column_name").isin(integer_columns), exact_bin
    ).otherwise(bin_index(col("value"), low, high, num_bins))
    counts_df = (
        values_df.select("_group", "value")
        .join(broadcast_if_small(ranges_df), "_group")
        .groupBy("_group", bin_expr.alias("bin"))
        .count()
    )
    all_bins_df = ranges_df.withColumn("bin", explode(sequence(lit(0), num_bins - 1)))
    return all_bins_df.join(counts_df, ["_group", "bin"], "left").select(
        "_group.*",
        "bin",
        (low + index * (high - low) / num_bins).alias("lower_edge"),
        (low + (index + 1) * (high - low) / num_bins).alias("upper_edge"),
        coalesce("count", lit(0)).alias("n"),
    )


def _column_pairs(df: DataFrame, values: Sequence[Column], diagonal: bool) -> DataFrame:
    """Explode each row into non-null value pairs (`x`, `y`) for column indices `a` > `b`, or `a` >= `b` if `diagonal`."""
    pairs = [
        f"struct({a} AS a, {b} AS b)"
        for a in range(len(values))
        for b in range(a + diagonal)
    ]
    values_df = df.select(array(*values).alias("values"))
    pairs_df = values_df.select("values", expr(f"inline(array({', '.join(pairs)}))"))
    return pairs_df.selectExpr("a", "b", "values[a] AS x", "values[b] AS y").dropna()


def _pair_names(columns: Sequence[str]) -> list[Column]:
    names = lit(list(columns))
    return [names[col("a")].alias("column_a"), names[col("b")].alias("column_b")]


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column with every preceding column, using pairwise-complete rows.

    The correlation is null if either column is constant over those rows.
    """
    pairs_df = _column_pairs(
        df, [nan_to_null(named(name)) for name in columns], diagonal=False
    )
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    coefficient = when(
        both_vary, try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    )
    stats_df = pairs_df.groupBy("a", "b").agg(
        F.count("*").alias("n"), nan_to_null(coefficient).alias("correlation")
    )
    all_pairs_df = _column_pairs(
        df.sparkSession.range(1), [lit(0)] * len(columns), diagonal=False
    )
    return all_pairs_df.join(stats_df, ["a", "b"], "left").select(
        *_pair_names(columns),
        coalesce("n", lit(0)).alias("n"),
        clip_to_range(col("correlation"), -1.0, 1.0).alias("correlation"),
    )


def pair_density(
    df: DataFrame, columns: Sequence[str], num_bins: int = 20
) -> DataFrame:
    """Return non-empty 2D histogram cells (`num_bins` per axis) for each column against itself and preceding columns."""
    pairs_df = _column_pairs(df, range_bins(df, columns, num_bins), diagonal=True)
    counts_df = pairs_df.groupBy("a", "b", "x", "y").agg(F.count("*").alias("n"))
    return counts_df.select(
        *_pair_names(columns), col("x").alias("bin_a"), col("y").alias("bin_b"), "n"
    )


def mean_intervals(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    num_resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Compute the mean of each column per group, with a percentile bootstrap confidence interval.

    Uses the Poisson bootstrap: a value that occurs `weight` times is drawn Poisson(`weight`) times
    in each resample, so partitions are resampled independently and only partial sums are merged.
    """
    value, weight = col("value"), col("weight")
    group_key = null_safe_join_key([*by, "column_name"]).alias("_group")
    values_df = materialize(
        count_numeric_values(df, columns, by).select(group_key, value, weight)
    )
    tail_probability = (1 - confidence) / 2
    intervals_df = (
        _bootstrap_means(values_df, num_resamples, seed)
        .groupBy("_group")
        .agg(
            percentile("mean", [tail_probability, 1 - tail_probability]).alias(
                "interval"
            )
        )
    )
    stats_df = values_df.groupBy("_group").agg(
        F.sum(weight).alias("n"),
        (F.sum(value * weight) / F.sum(weight)).alias("mean"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    )
    estimates = {
        "mean": col("mean"),
        "ci_low": col("interval")[0],
        "ci_high": col("interval")[1],
    }
    clipped = [
        clip_to_range(estimate, col("low"), col("high")).alias(name)
        for name, estimate in estimates.items()
    ]
    return stats_df.join(intervals_df, "_group").select("_group.*", "n", *clipped)


def _bootstrap_means(values_df: DataFrame, num_resamples: int, seed: int) -> DataFrame:
    """Return one `mean` per group and resample. The mean of an empty resample is null."""

    def resample_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch["label"].dictionary_encode().indices.to_numpy()
            first_rows = np.unique(codes, return_index=True)[1]
            sizes, totals = np.zeros((2, len(first_rows), num_resamples))
            values, weights, seeds = [
                batch[name].to_numpy() for name in ("value", "weight", "seed")
            ]
            for rows in np.array_split(
                np.argsort(weights), len(batch) // _RESAMPLE_BATCH_SIZE + 1
            ):
                draw_counts = sample_poisson(seeds[rows], weights[rows], num_resamples)
                groups = np.unique(codes[rows])
                group_mask = (codes[rows] == groups[:, None]).astype(float)
                sizes[groups] += group_mask @ draw_counts
                totals[groups] += (group_mask * values[rows]) @ draw_counts
            sums = {"sizes": list(sizes), "totals": list(totals)}
            yield pa.RecordBatch.from_pydict(
                {"_group": batch["_group"].take(first_rows), **sums}
            )

    row_seed = shiftrightunsigned(xxhash64(lit(seed), "_group", "value"), 1)
    seeded_df = values_df.withColumns({"label": to_json("_group"), "seed": row_seed})
    group_type = values_df.schema["_group"].dataType.toNullable().toDDL()
    partial_sums_df = seeded_df.mapInArrow(
        resample_partition,
        f"_group struct<{group_type}>, sizes array<double>, totals array<double>",
    )
    return (
        partial_sums_df.select(
            "_group",
            posexplode(arrays_zip("sizes", "totals")).alias("resample", "sums"),
        )
        .groupBy("_group", "resample")
        .agg(try_divide(F.sum("sums.totals"), F.sum("sums.sizes")).alias("mean"))
    )
