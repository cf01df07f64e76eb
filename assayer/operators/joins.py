"""Joins that stay balanced when one key holds much of a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from assayer.functions.columns import columns_by_name, named
from assayer.workspace import materialize

BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 64 << 20
LEAST_ROWS_PER_SALT = 20_000
MOST_SALTS = 100_000


def null_safe_join_key(by: Sequence[str]) -> Column:
    """The `by` columns as one value to join on, in which null equals null."""
    return struct(*columns_by_name(by)) if by else lit(0)


def broadcast_if_small(frame: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark `frame` for broadcast if its measured size allows, else leave it to a shuffle join.

    Measuring runs a job, so pass a stored or materialized table.
    """
    width = octet_length(to_json(struct("*")))
    rows, size = (
        frame.select(width.alias("width"))
        .limit(max_rows + 1)
        .agg(count("*"), F.sum("width"))
        .first()
    )
    return (
        broadcast(frame)
        if rows <= max_rows and (size or 0) <= BROADCAST_BYTES
        else frame
    )


def broadcast_or_shuffle_hash(frame: DataFrame) -> DataFrame:
    """Like `broadcast_if_small`, but a larger table is hashed by partition, so the other side is never sorted."""
    marked = broadcast_if_small(frame)
    return frame.hint("shuffle_hash") if marked is frame else marked


def with_group_aggregates(
    frame: DataFrame, by: Sequence[str] = (), **totals: Column
) -> DataFrame:
    """Repeat aggregates of each group on its rows. This reads `frame` twice, but gathers no group in one task."""
    packed = struct(*[total.alias(name) for name, total in totals.items()]).alias(
        "_totals"
    )
    if by:
        per_group = (
            frame.groupBy(*columns_by_name(by))
            .agg(packed)
            .select(null_safe_join_key(by).alias("_group"), "_totals")
        )
        joined = frame.withColumn("_group", null_safe_join_key(by)).join(
            broadcast_if_small(materialize(per_group)), "_group"
        )
    else:
        joined = frame.withColumn("_totals", frame.agg(packed).scalar())
    return joined.select(*columns_by_name(frame.columns), "_totals.*")


def salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], weight: str | None = None
) -> DataFrame:
    """An inner join that cuts the rows of every heavy key into parts, on whichever side it is heavy.

    Each part of one side meets each part of the other in its own place. If `right` has one row per
    key and a column that tells how many left rows have it, name that as `weight` to save counting them.
    """
    on, one, zero = list(on), lit(1), lit(0)
    if weight:
        sizes = right.select(*columns_by_name(on), named(weight), one)
    else:
        sides = left.select(*columns_by_name(on), one.alias("_is_left")).union(
            right.select(*columns_by_name(on), zero)
        )
        sizes = sides.groupBy(*columns_by_name(on)).agg(
            F.sum("_is_left"), F.sum(1 - col("_is_left"))
        )
    larger = greatest("_left", "_right")
    heavy = materialize(
        sizes.toDF(*on, "_left", "_right").filter(larger > LEAST_ROWS_PER_SALT)
    )
    (heavy_rows,) = heavy.agg(F.sum(larger)).first()
    if not heavy_rows:
        return left.join(right, on)

    # At most MOST_SALTS keys can be heavier than this, which bounds the broadcast.
    rows_per_salt = max(LEAST_ROWS_PER_SALT, heavy_rows / MOST_SALTS)
    hot = broadcast(heavy.filter(larger > rows_per_salt))
    parts = {
        side: greatest(ceil(col(side) / rows_per_salt), one)
        for side in ("_left", "_right")
    }

    def salted(frame: DataFrame, own: str, other: str) -> DataFrame:
        own_salt = pmod(xxhash64(*columns_by_name(frame.columns)), parts[own]).alias(
            own
        )
        every_other_salt = explode(sequence(zero, parts[other] - 1)).alias(other)
        return frame.join(hot, on, "left").select(
            *columns_by_name(frame.columns), own_salt, every_other_salt
        )

    joined = salted(left, "_left", "_right").join(
        salted(right, "_right", "_left"), [*on, *parts]
    )
    return joined.drop(*parts)


def latest_per_key(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Each key's row with the greatest `order` values, nulls lowest. Rows combine before the shuffle."""
    rest = struct(*columns_by_name(name for name in frame.columns if name not in keys))
    latest = frame.groupBy(*columns_by_name(keys)).agg(
        max_by(rest, struct(*columns_by_name(order))).alias("_latest")
    )
    return latest.select(*columns_by_name(keys), "_latest.*").select(
        *columns_by_name(frame.columns)
    )
