"""Helpers for preserving document columns through an operator and joining its results back to the documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_prepend,
    coalesce,
    col,
    flatten,
    lit,
    size,
    struct,
    xxhash64,
    zip_with,
)

from assayer.operators.joins import broadcast_or_shuffle_hash


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and `text` as a string."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def document_key() -> Column:
    """Return a null-safe join key that matches rows with the same id and text."""
    return struct(
        col("doc_id").cast("long").alias("id"), xxhash64("text").alias("version")
    ).alias("doc")


def nest_documents(docs: DataFrame) -> DataFrame:
    """Nest each row in a `row` struct alongside its join key `doc`, to avoid column name collisions."""
    return docs.select(document_key(), struct("*").alias("row"))


def join_document_results(
    docs: DataFrame, results: DataFrame, stored: bool = False
) -> DataFrame:
    """Nest the documents and left join them to `results`, which must have at most one row per `doc`.

    Uses a shuffle hash join, so the texts are shuffled once and never sorted. If the results are materialized
    (`stored`), their size can be measured, and small results are broadcast to avoid shuffling the texts.
    """
    return nest_documents(docs).join(
        broadcast_or_shuffle_hash(results) if stored else results.hint("shuffle_hash"),
        "doc",
        "left",
    )


def unnest_documents(df: DataFrame, **results: Column) -> DataFrame:
    """Expand the `row` struct into columns. `results` replace columns of the same name, or are appended."""
    names = df.schema["row"].dataType.names
    existing = {name.lower() for name in names}
    row_columns = [
        results.get(name.lower(), col("row")[name]).alias(name) for name in names
    ]
    return df.select(
        *row_columns,
        *[
            column.alias(name)
            for name, column in results.items()
            if name not in existing
        ]
    )


def remove_spans(items: Column, spans: Column) -> Column:
    """Remove the array elements covered by `spans`, which must be sorted, disjoint [`start`, `end`) ranges."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], size(items))
    return flatten(
        zip_with(
            starts, ends, lambda start, end: F.slice(items, start + 1, end - start)
        )
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of `spans`, or 0 if null."""
    total = aggregate(
        spans, lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return coalesce(total, lit(0)).cast("long")
