"""Media catalogue operators: unwrapping nested annotations, parsing file numbers and expanding preset folds."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, get, lit, regexp_extract, when

from assayer.functions.columns import named


def unwrap_arrays(df: DataFrame, depths: Mapping[str, int]) -> DataFrame:
    """Replace each column in `depths` with its first element at the given nesting depth. Empty arrays yield null."""

    def unwrap(value: Column, depth: int) -> Column:
        return unwrap(get(value, 0), depth - 1) if depth else value

    return df.withColumns(
        {name: unwrap(named(name), depth) for name, depth in depths.items()}
    )


def parse_file_number(file_name: Column) -> Column:
    """Parse the file name up to its first dot as a bigint, or return null if that part is not 1 to 18 digits."""
    return regexp_extract(file_name, r"\A([0-9]{1,18})(\.|\z)", 1).try_cast("bigint")


def with_preset_folds(
    df: DataFrame, split_column: str, folds: Sequence[int]
) -> DataFrame:
    """Replicate each row per `fold`, setting `role` to 'val' where `split_column` equals the fold, else 'train'."""
    role = when(named(split_column) == col("fold"), "val").otherwise("train")
    return df.withColumn("fold", explode(lit(list(folds)))).withColumn("role", role)
