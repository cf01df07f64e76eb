"""Feature preprocessing: imputation, category grouping, one-hot encoding and derived features."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    lit,
    pmod,
    sort_array,
    transform,
    when,
    xxhash64,
)

from assayer.functions.columns import categorize, named, nan_to_null, stack_columns
from assayer.functions.text import extract_title
from assayer.models.base import Learner, Step
from assayer.operators.joins import salted_join
from assayer.operators.ordering import with_window_columns, position
from assayer.operators.profiling import value_counts
from assayer.operators.quantiles import exact_quantiles
from assayer.workspace import run_concurrently

MAX_INDICATORS = 2_000
SHARED_INDICATORS = 256


@dataclass(eq=False)
class ImputerModel(Step):
    """Imputes missing values. Columns with a numeric fill value are cast to double and also have NaNs imputed."""

    values: Mapping[str, float | str | None]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: coalesce(
                    (
                        nan_to_null(named(name))
                        if isinstance(value, int | float)
                        else named(name)
                    ),
                    lit(value),
                )
                for name, value in self.values.items()
            }
        )


@dataclass(eq=False)
class Imputer(Learner):
    """Fits an `ImputerModel` using exact medians and modes. Mode ties resolve to the smallest value."""

    medians: Sequence[str] = ()
    modes: Sequence[str] = ()

    def _fit(self, df: DataFrame) -> ImputerModel:
        def compute_medians() -> dict:
            rows = (
                exact_quantiles(df, self.medians, {"median": 0.5}).collect()
                if self.medians
                else []
            )
            return dict.fromkeys(self.medians) | dict(rows)

        def compute_modes() -> dict:
            return {name: _compute_mode(df, name) for name in self.modes}

        fill_values = run_concurrently(
            df.sparkSession, [compute_medians, compute_modes]
        )
        return ImputerModel(fill_values[0] | fill_values[1])


def _compute_mode(df: DataFrame, column: str) -> object:
    counts_df = (
        df.select(named(column).alias("value")).dropna().groupBy("value").count()
    )
    mode_row = counts_df.orderBy(desc("count"), "value").first()
    return mode_row and mode_row["value"]


@dataclass(eq=False)
class TitleGrouper(Step):
    """Extracts `title` from a name column and writes its group to `output`, or `default` if no group matches."""

    name: str
    output: str
    groups: Mapping[str, Sequence[str]]
    default: str

    def _transform(self, df: DataFrame) -> DataFrame:
        with_title_df = df.withColumn("title", extract_title(named(self.name)))
        return with_title_df.withColumn(
            self.output, categorize(col("title"), self.groups, self.default)
        )


@dataclass(eq=False)
class OneHotEncoderModel(Step):
    """Adds 0/1 indicator columns. `levels` maps each output column to its input column and category value."""

    levels: Mapping[str, tuple[str, object]]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: named(column).eqNullSafe(level).cast("int")
                for name, (column, level) in self.levels.items()
            }
        )


@dataclass(eq=False)
class OneHotEncoder(Learner):
    """Fits a `OneHotEncoderModel` with a `<column>_<n>` indicator for each value of `columns`, in sorted order.

    Values that occur fewer than `min_count` times are not encoded.
    """

    columns: Sequence[str]
    drop_first: bool = False
    min_count: int = 1

    def _fit(self, df: DataFrame) -> OneHotEncoderModel:
        is_frequent = col("occurrences") >= self.min_count
        level_rows = (
            value_counts(df, self.columns)
            .filter(is_frequent)
            .limit(MAX_INDICATORS + 1)
            .collect()
        )
        if len(level_rows) > MAX_INDICATORS:
            raise ValueError(
                f"Over {MAX_INDICATORS} levels: use SparseOneHot or number_levels instead."
            )
        levels = {}
        for column in self.columns:
            values = sorted(
                row["value"] for row in level_rows if row["column_name"] == column
            )
            indexed_values = list(enumerate(values))[self.drop_first :]
            levels |= {
                f"{column}_{index}": (column, value) for index, value in indexed_values
            }
        return OneHotEncoderModel(levels)


def _level_names(columns: Sequence[str]) -> Column:
    return array_compact(
        array(
            *[concat(lit(f"{name}="), named(name).cast("string")) for name in columns]
        )
    )


@dataclass(eq=False)
class SparseOneHotEncoderModel(Step):
    """Adds the sparse vector `indicators`, with one slot per entry in `levels` (formatted as column=value).

    If `shared_slots` is nonzero, that many hash buckets are appended and all other values are hashed into them.
    """

    columns: Sequence[str]
    levels: Sequence[str]
    shared_slots: int = 0

    def _transform(self, df: DataFrame) -> DataFrame:
        def hash_if_unknown(level: Column) -> Column:
            bucket = pmod(xxhash64(level), lit(self.shared_slots)).cast("string")
            return when(level.isin(*self.levels), level).otherwise(bucket)

        names = _level_names(self.columns)
        vocabulary = [*self.levels, *map(str, range(self.shared_slots))]
        tokens = transform(names, hash_if_unknown) if self.shared_slots else names
        encoder = CountVectorizerModel.from_vocabulary(
            vocabulary or [""], "_levels", "indicators", binary=True
        )
        return encoder.transform(df.withColumn("_levels", tokens)).drop("_levels")


@dataclass(eq=False)
class SparseOneHotEncoder(Learner):
    """Fits a `SparseOneHotEncoderModel` on values seen at least `min_count` times, regardless of relative frequency.

    To bound the model size, only the `max_levels` most frequent values get a dedicated slot. If more qualify,
    all other values, including rare and unseen ones, are hashed into `shared_slots` additional buckets.
    """

    columns: Sequence[str]
    min_count: int = 1
    max_levels: int = MAX_INDICATORS
    shared_slots: int = SHARED_INDICATORS

    def _fit(self, df: DataFrame) -> SparseOneHotEncoderModel:
        counts_df = (
            df.select(explode(_level_names(self.columns)).alias("level"))
            .groupBy("level")
            .count()
        )
        frequent_df = counts_df.filter(col("count") >= self.min_count).orderBy(
            desc("count"), "level"
        )
        levels = [level for level, _ in frequent_df.take(self.max_levels + 1)]
        shared_slots = self.shared_slots if len(levels) > self.max_levels else 0
        return SparseOneHotEncoderModel(
            self.columns, sorted(levels[: self.max_levels]), shared_slots
        )


@dataclass(eq=False)
class SquaredFeatures(Step):
    """Adds `<column>_squared` for each column."""

    columns: Sequence[str]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {f"{name}_squared": named(name) * named(name) for name in self.columns}
        )


def with_feature_vector(
    df: DataFrame, features: Sequence[str], add_intercept: bool = False
) -> DataFrame:
    """Assemble the given columns into the MLlib vector `features`, optionally prepending a constant 1."""
    terms = {f"_term_{index}": named(name) for index, name in enumerate(features)}
    terms = {"_constant": lit(1.0), **terms} if add_intercept else terms
    assembler = VectorAssembler(inputCols=list(terms), outputCol="features")
    return assembler.transform(df.withColumns(terms)).drop(*terms)


def _unpivot_as_strings(
    df: DataFrame, columns: Sequence[str], *id_columns: str
) -> DataFrame:
    values = stack_columns(
        {name: named(name) for name in columns}, "column_name", "value"
    )
    return df.select(*map(named, id_columns), values).filter(col("value").isNotNull())


def number_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign a zero-based `level` index to each distinct value of the string columns, ordered by column, then value.

    The result stays in a DataFrame, so cardinality can be as high as the row count.
    """
    counts_df = (
        _unpivot_as_strings(df, columns)
        .groupBy("column_name", "value")
        .agg(count("*").alias("occurrences"))
    )
    order_by = [array_position(lit(list(columns)), col("column_name")), col("value")]
    return with_window_columns(counts_df, [], order_by, level=position())


def encode_levels(
    df: DataFrame, key: str, columns: Sequence[str], levels_df: DataFrame
) -> DataFrame:
    """One-hot encode each `key` as a sorted array of `active` level indices. Keys with no known value are omitted."""
    indexed_df = salted_join(
        _unpivot_as_strings(df, columns, key),
        levels_df,
        ["column_name", "value"],
        "occurrences",
    )
    return indexed_df.groupBy(named(key)).agg(
        sort_array(collect_list("level")).alias("active")
    )
