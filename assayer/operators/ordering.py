"""Ranking, running sums and top-k selection over groups of any size.

A standard window processes each group in one task. `with_window_columns` instead range-partitions the
rows, splitting a large group into slices, one per partition. Each slice is aggregated, a window over
those few partial aggregates supplies the values it needs from preceding and following slices, and
each slice then computes its results independently.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from assayer.functions.columns import columns_by_name, named
from assayer.operators.joins import broadcast_if_small, null_safe_join_key
from assayer.workspace import materialize

_GROUP = "_group"
_SLICE = "_slice"
_SERIAL = "_serial"
_SALT = "_salt"
_SALTS_PER_MERGE = 16
_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function evaluated in three phases.

    `summary` aggregates one slice of a group. `carry` uses the group's ordered summaries to compute the
    value that a slice needs from the others. `finish` combines that value with the slice's ordered rows.
    `windowed` indicates whether `finish` requires a window.
    """

    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec], Column]
    windowed: bool = True


def _sum_preceding(value: Column, window: WindowSpec) -> Column:
    return coalesce(F.sum(value).over(window.rowsBetween(_FIRST, -1)), lit(0))


def position() -> SlicedWindowFunction:
    """Compute the row's 0-based index within its group."""
    return SlicedWindowFunction(
        struct(count("*").alias("rows"), F.min(_SERIAL).alias("first")),
        lambda summary, slice_window: _sum_preceding(summary["rows"], slice_window)
        - summary["first"],
        lambda carry, _: carry + col(_SERIAL),
        windowed=False,
    )


def group_total(value: Column) -> SlicedWindowFunction:
    """Sum `value` over the row's entire group."""
    return SlicedWindowFunction(
        F.sum(value),
        lambda summary, slice_window: F.sum(summary).over(
            slice_window.rowsBetween(_FIRST, _LAST)
        ),
        lambda carry, _: carry,
        windowed=False,
    )


def running_sum(value: Column) -> SlicedWindowFunction:
    """Sum `value` up to and including the current row. `value` must not be null."""
    return SlicedWindowFunction(
        F.sum(value),
        _sum_preceding,
        lambda carry, row_window: carry
        + F.sum(value).over(row_window.rowsBetween(_FIRST, 0)),
    )


def lead_value(value: Column) -> SlicedWindowFunction:
    """Get the next row's `value`, or null for the group's last row. `value` must not be null."""
    return SlicedWindowFunction(
        min_by(value, _SERIAL),
        lambda summary, slice_window: lead(summary).over(slice_window),
        lambda carry, row_window: coalesce(lead(value).over(row_window), carry),
    )


def last_non_null(value: Column) -> SlicedWindowFunction:
    """Forward-fill `value` with the last non-null value up to and including the current row."""
    return SlicedWindowFunction(
        max_by(value, when(value.isNotNull(), col(_SERIAL))),
        lambda summary, slice_window: last(summary, True).over(
            slice_window.rowsBetween(_FIRST, -1)
        ),
        lambda carry, row_window: coalesce(
            last(value, True).over(row_window.rowsBetween(_FIRST, 0)), carry
        ),
    )


def with_window_columns(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    **window_funcs: SlicedWindowFunction,
) -> DataFrame:
    """Add one column per window function, evaluated over each `by` group sorted by `order`, which should have no ties."""
    sort_keys = [*columns_by_name(by), *order]
    helper_columns = {
        _GROUP: null_safe_join_key(by),
        _SLICE: spark_partition_id(),
        _SERIAL: monotonically_increasing_id(),
    }
    # Range boundaries are sampled, so materialize to ensure that both reads see the same slices.
    sliced = materialize(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(helper_columns)
    )

    slice_window = Window.partitionBy(_GROUP).orderBy(_SLICE)
    summaries = sliced.groupBy(_GROUP, _SLICE).agg(
        *[func.summary.alias(name) for name, func in window_funcs.items()]
    )
    carries = summaries.select(
        _GROUP,
        _SLICE,
        *[
            func.carry(col(name), slice_window).alias(f"_carried_{name}")
            for name, func in window_funcs.items()
        ],
    )
    if not any(func.windowed for func in window_funcs.values()):
        # When no row-level window is needed, a broadcast join avoids a second shuffle.
        carries = broadcast_if_small(materialize(carries))

    row_window = Window.partitionBy(_GROUP, _SLICE).orderBy(_SERIAL)
    results = [
        func.finish(col(f"_carried_{name}"), row_window).alias(name)
        for name, func in window_funcs.items()
    ]
    return sliced.join(carries, [_GROUP, _SLICE]).select(
        *columns_by_name(df.columns), *results
    )


def split_by_group_size(
    df: DataFrame, by: Sequence[str], order: str, max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Separate groups of at most `max_rows` rows from larger ones, then deduplicate on `by` and `order`.

    Small groups are returned partitioned by group, after one shuffle. Large groups, if any, are returned
    with each row's 0-based index (`place`) and group size (`length`), so they can be split into chunks.
    """
    group_key = null_safe_join_key(by).alias(_GROUP)
    dedup_keys = [*by, order]
    large_keys = materialize(
        df.groupBy(*columns_by_name(by))
        .count()
        .filter(col("count") > max_rows)
        .select(group_key)
    )
    small_groups, large_groups = df, None
    if not large_keys.isEmpty():
        keyed, large_keys = df.select("*", group_key), broadcast_if_small(large_keys)
        small_groups, large_group_rows = (
            keyed.join(large_keys, _GROUP, how).drop(_GROUP)
            for how in ("left_anti", "left_semi")
        )
        window_funcs = {"place": position(), "length": group_total(lit(1))}
        large_groups = with_window_columns(
            large_group_rows.dropDuplicates(dedup_keys),
            by,
            [named(order)],
            **window_funcs,
        )
    return (
        small_groups.repartition(*columns_by_name(by) or [lit(0)]).dropDuplicates(
            dedup_keys
        ),
        large_groups,
    )


def top_k(
    df: DataFrame, k: int, order: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` rows per group by `order`, with a 1-based `rank`. `order` should have no ties.

    Rows are pruned in parallel first, so the task that ranks a group receives at most `k` rows per partition.
    """
    if not by:
        # In a single sorted partition of at most `k` rows, the generated IDs are consecutive from 0.
        top_rows = df.orderBy(*order).limit(k).coalesce(1).sortWithinPartitions(*order)
        return top_rows.withColumn(
            "rank", monotonically_increasing_id().cast("int") + 1
        )
    conf = df.sparkSession.conf
    if k > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        # Spark only applies its map-side window group limit up to this threshold.
        num_salts = int(conf.get("spark.sql.shuffle.partitions"))
        while num_salts > 1:
            df = _filter_by_rank(
                df,
                k,
                order,
                [*columns_by_name(by), pmod(xxhash64("*"), lit(num_salts))],
            ).drop("rank")
            num_salts //= _SALTS_PER_MERGE
    return _filter_by_rank(df, k, order, columns_by_name(by))


def top_k_distinct(
    df: DataFrame, k: Column, order: Sequence[Column], by: Sequence[str], key: str
) -> DataFrame:
    """Like `top_k`, but with a per-group `k` and rows deduplicated on `key` within each group.

    Duplicates get the same salt, so deduplication and the first pruning pass share one shuffle.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_keys = [*columns_by_name(by), col(_SALT)]
    salted = df.withColumn(_SALT, pmod(xxhash64(named(key)), lit(num_salts)))
    candidates = salted.repartition(*partition_keys).dropDuplicates([*by, _SALT, key])
    while num_salts > 1:
        num_salts = max(num_salts // _SALTS_PER_MERGE, 1)
        candidates = (
            _filter_by_rank(candidates, k, order, partition_keys)
            .drop("rank")
            .withColumn(_SALT, col(_SALT) % num_salts)
        )
    return _filter_by_rank(candidates, k, order, partition_keys).drop(_SALT)


def _filter_by_rank(
    df: DataFrame,
    k: int | Column,
    order: Sequence[Column],
    partition_keys: Sequence[Column],
) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*partition_keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= k)
