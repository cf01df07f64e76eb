"""Streaming upserts into a keyed table."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame

from assayer.functions.columns import columns_by_name
from assayer.operators.joins import latest_per_key
from assayer.sources.keyed_table import KeyedTable
from assayer.streaming.feeds import run_available_now
from assayer.workspace import materialize

Transform = Callable[[DataFrame], DataFrame]


def upsert_stream(
    stream_df: DataFrame,
    table: KeyedTable,
    condense: Transform,
    revise: Callable[[DataFrame, KeyedTable], DataFrame],
) -> DataFrame:
    """Upsert each micro-batch into `table` and return its rows once all available data is processed.

    `condense` reduces a batch to a set of updates. `revise` takes those updates and the table state from
    before the batch, and returns the rows to upsert. The batch ID is used as the table version, so
    replaying a batch after a failure is idempotent.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            revise(materialize(condense(batch_df)), table.before(batch_id)),
            version=batch_id,
        )

    run_available_now(
        stream_df.sparkSession,
        stream_df.writeStream.foreachBatch(upsert_batch),
        table.path,
    )
    return table.read()


def _upsert_merged(
    stream_df: DataFrame,
    path: str,
    keys: Sequence[str],
    prepare: Transform,
    merge: Transform,
) -> DataFrame:
    """Incrementally merge each prepared batch into the table. `merge` must return one row per key."""
    spark = stream_df.sparkSession
    schema = merge(prepare(spark.createDataFrame([], stream_df.schema))).schema
    return upsert_stream(
        stream_df,
        KeyedTable(spark, path, schema, keys),
        condense=lambda batch_df: merge(prepare(batch_df)),
        revise=lambda updates_df, table: merge(
            updates_df.unionByName(table.look_up(updates_df))
        ),
    )


def upsert_latest(
    stream_df: DataFrame, path: str, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Upsert the latest row per key according to `order_by`. Late-arriving older rows never overwrite it."""
    return _upsert_merged(
        stream_df,
        path,
        keys,
        lambda batch_df: batch_df,
        lambda df: latest_per_key(df, keys, order_by),
    )


def upsert_aggregates(
    stream_df: DataFrame,
    path: str,
    keys: Sequence[str],
    prepare: Transform,
    **agg_funcs: Callable[[str], Column]
) -> DataFrame:
    """Maintain running aggregates per key.

    `prepare` transforms a batch into the key columns plus one column per aggregate. `agg_funcs` maps each
    aggregate column to a function, such as `sum` or `max`, that combines its new and stored values.
    """

    def aggregate_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*columns_by_name(keys)).agg(
            *[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
        )

    return _upsert_merged(stream_df, path, keys, prepare, aggregate_by_key)
