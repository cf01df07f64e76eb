"""Exploratory analysis of wine measurements and their relationship to quality."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from assayer.catalog import job
from assayer.operators.distributions import correlations, mean_intervals, pair_density
from assayer.operators.profiling import counts_with_shares, describe
from assayer.operators.quantiles import box_stats
from assayer.sources.delimited import infer_columns, landed_csv
from assayer.sources.schemas import WINE_MEASUREMENTS
from assayer.sources.tables import read_table, write_tables
from assayer.workspace import output_folder

_CHARTED_MEANS = (
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "free_sulfur_dioxide",
    "alcohol",
    "sulphates",
)


def _rename_to_feature(stats: DataFrame) -> DataFrame:
    return stats.selectExpr("column_name AS feature", "*").drop("column_name")


@job
def wine_csv_info(spark: SparkSession, source: str) -> DataFrame:
    """Return the position, inferred type and non-null count of each column in the CSV files under `wines/`."""
    return infer_columns(landed_csv(spark, source, "wines"), index_columns=1)


@job
def wine_mean_intervals(spark: SparkSession, source: str, seed: int = 0) -> DataFrame:
    """Compute six measurement means per quality rating, with 95% bootstrap confidence intervals (1,000 resamples)."""
    rated_wines = read_table(spark, source, "wines").dropna(subset="quality")
    return _rename_to_feature(
        mean_intervals(rated_wines, _CHARTED_MEANS, ["quality"], seed=seed)
    )


@job
def wine_box_stats(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts for each measurement per quality rating."""
    rated_wines = read_table(spark, source, "wines").dropna(subset="quality")
    return _rename_to_feature(box_stats(rated_wines, WINE_MEASUREMENTS, ["quality"]))


@job
def wine_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Compute pairwise Pearson correlations across all measurements and quality."""
    return correlations(
        read_table(spark, source, "wines"), [*WINE_MEASUREMENTS, "quality"]
    )


@job
def wine_pair_density(spark: SparkSession, source: str, bins: int = 20) -> DataFrame:
    """Compute a 2D histogram for each pair of measurements, for use in a pair plot."""
    return pair_density(read_table(spark, source, "wines"), WINE_MEASUREMENTS, bins)


@job
def wine_explore_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the tables for the exploratory charts and return exact summary statistics for each column."""
    wines = read_table(spark, source, "wines")
    report = {
        "description": partial(describe, wines, [*WINE_MEASUREMENTS, "quality"]),
        "quality_counts": counts_with_shares(
            wines.dropna(subset="quality"), ["quality"]
        ),
        "mean_intervals": partial(wine_mean_intervals, spark, source),
        "correlations": partial(wine_correlations, spark, source),
        "pair_density": partial(wine_pair_density, spark, source),
        "box_stats": partial(wine_box_stats, spark, source),
    }
    return write_tables(
        spark, output_folder(spark, output, "wine_explore_report"), report
    )["description"]
