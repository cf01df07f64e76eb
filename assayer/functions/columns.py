"""General column expressions: exact names, missing values, repeatable draws and UTC dates."""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    create_map,
    date_from_unix_date,
    exp,
    expr,
    floor,
    lit,
    nanvl,
    shiftrightunsigned,
    size,
    stack,
    try_element_at,
    unix_seconds,
    when,
    xxhash64,
)

_SECONDS_PER_DAY = 86_400


def quote_identifier(name: str) -> str:
    """`name` as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """The column called exactly `name`, even if that holds dots, spaces or brackets."""
    return col(quote_identifier(name))


def columns_by_name(names: Iterable[str]) -> list[Column]:
    """The columns called exactly `names`."""
    return [named(name) for name in names]


def all_of(conditions: Iterable[Column]) -> Column:
    """True where every condition holds."""
    return reduce(and_, conditions, lit(True))


def nan_to_null(value: Column) -> Column:
    """`value` as a double, with NaN turned into null."""
    return nanvl(value.cast("double"), lit(None))


def finite_or_null(value: Column) -> Column:
    """`value` as a double, with NaN and the infinities turned into null."""
    value = value.cast("double")
    return when(F.abs(value) < math.inf, value)


def is_complete_array(values: Column, length: int | None = None) -> Column:
    """Whether an array of numbers exists, holds no null or NaN and, if given, has `length` entries."""
    # A search that meets a null and no match answers null, so one search rules out both.
    complete = array_contains(values, lit(math.nan).cast("float")).eqNullSafe(False)
    return complete if length is None else complete & (size(values) == length)


def stack_columns(values: Mapping[str, Column], name: str, value: str) -> Column:
    """A generator of one row per entry of `values`: its key in `name` and its value in `value`."""
    cells = [cell for key, column in values.items() for cell in (lit(key), column)]
    return stack(lit(len(values)), *cells).alias(name, value)


def lookup(key: Column, table: Mapping) -> Column:
    """The value that a short Python mapping gives to `key`, or null."""
    if not table:
        return lit(None).cast("string")
    return try_element_at(
        create_map(*[lit(item) for pair in table.items() for item in pair]), key
    )


def categorize(
    value: Column, groups: Mapping[str, Sequence], default: str | None = None
) -> Column:
    """The name of the first group that lists `value`, else `default`."""
    matches = [when(value.isin(*members), group) for group, members in groups.items()]
    return coalesce(*matches, lit(default))


def band(value: Column, bands: Mapping[str, tuple[float, float]]) -> Column:
    """The name of the first closed range that holds `value`, else null."""
    return coalesce(
        *[when(value.between(low, high), name) for name, (low, high) in bands.items()]
    )


def weighted_sum(
    names: Sequence[str], weights: Sequence[float], constant: float = 0.0
) -> Column:
    """`constant` plus the named columns times their weights; null if one of them is missing."""
    # Carrying gaps as NaN spares a null test per term, which keeps the generated code small enough to compile.
    values = [f"coalesce({quote_identifier(name)}, double('NaN'))" for name in names]
    terms = [
        f"{value} * double('{weight}')"
        for value, weight in zip(values, weights, strict=True)
    ]
    return nan_to_null(expr(" + ".join([f"double('{constant}')", *terms])))


def sigmoid(value: Column) -> Column:
    """The probability that belongs to the log-odds `value`."""
    return 1 / (1 + exp(-value))


def clip_to_range(value: Column, low: Column | float, high: Column | float) -> Column:
    """`value` moved into the closed range from `low` to `high`. Null stays null."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def uniform(seed: int | str, *keys: Column) -> Column:
    """A draw from [0, 1) fixed by the seed and the keys, so retries and row order cannot change it."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(1 << 53)


def to_utc_date(instant: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )
