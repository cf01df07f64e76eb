"""Exploratory data analysis of the passenger manifest."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_substr

from assayer.catalog import job
from assayer.functions.text import extract_title
from assayer.operators.distributions import histogram
from assayer.operators.profiling import (
    crosstab,
    describe,
    group_means,
    profile_missing_values,
    value_counts,
)
from assayer.sources.tables import read_table

_NUMERIC_COLUMNS = ["survived", "pclass", "age", "sibsp", "parch", "fare"]
_TEXT_COLUMNS = ["sex", "cabin", "ticket", "embarked"]
_OUTCOMES = {"n_died": 0, "n_survived": 1}
# Title keywords by pattern. If two match at the same position, the first listed is used, so Mrs matches as Mr.
TITLE_PATTERNS = {
    "working": ("Mr", "Mrs", "Miss", "Mlle", "Ms"),
    "professional": ("Dr", "Rev"),
    "military": ("Col", "Major", "Capt"),
    "royalty": ("Master", "Sir", "Lady", "Mme", "Don", "Jonkheer", "the Countess"),
}


@job
def passenger_missing_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return the data type, non-null count and missing percentage of each column."""
    return profile_missing_values(read_table(spark, source, "passengers"))


@job
def passenger_describe(spark: SparkSession, source: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each numeric column."""
    return describe(read_table(spark, source, "passengers"), _NUMERIC_COLUMNS)


@job
def passenger_value_counts(spark: SparkSession, source: str) -> DataFrame:
    """Compute value counts and proportions for the categorical columns, including the class label."""
    return value_counts(
        read_table(spark, source, "passengers"), ["survived", "pclass", *_TEXT_COLUMNS]
    )


@job
def passenger_group_means(spark: SparkSession, source: str) -> DataFrame:
    """Compute the means of the numeric columns by outcome, sex, cabin, ticket and port."""
    return group_means(
        read_table(spark, source, "passengers"),
        ["survived", *_TEXT_COLUMNS],
        _NUMERIC_COLUMNS,
    )


@job
def passenger_crosstabs(spark: SparkSession, source: str) -> DataFrame:
    """Cross-tabulate survival against sex, cabin, ticket and port."""
    return crosstab(
        read_table(spark, source, "passengers"), _TEXT_COLUMNS, "survived", _OUTCOMES
    )


@job
def passenger_histograms(spark: SparkSession, source: str) -> DataFrame:
    """Compute equal-width histograms of the numeric columns. Fare uses more bins because it is long-tailed."""
    bins = {"pclass": 10, "age": 10, "sibsp": 10, "parch": 10, "fare": 50}
    return histogram(read_table(spark, source, "passengers"), bins)


@job
def title_pattern_survival(spark: SparkSession, source: str) -> DataFrame:
    """Compute survival counts and rates by each pattern's first keyword match in the passenger's title."""
    passengers = read_table(spark, source, "passengers").withColumn(
        "title", extract_title(col("full_name"))
    )
    matches = {
        pattern: regexp_substr("title", lit("|".join(map(re.escape, keywords))))
        for pattern, keywords in TITLE_PATTERNS.items()
    }
    counts = crosstab(
        passengers.withColumns(matches), list(matches), "survived", _OUTCOMES
    )
    return counts.selectExpr(
        "column_name AS pattern",
        "value AS matched",
        *_OUTCOMES,
        "n_survived / (n_died + n_survived) AS survival_rate"
    )
