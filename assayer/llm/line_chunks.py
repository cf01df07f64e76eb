"""Line chunk deduplication with content-defined chunking, using only built-in DataFrame functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    flatten,
    get,
    greatest,
    inline_outer,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from assayer.llm.documents import (
    document_key,
    remove_spans,
    total_span_length,
    unnest_documents,
    join_document_results,
)
from assayer.workspace import Store, materialize, scratch_tables


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def split_line_chunks(
    docs: DataFrame, window_size: int = 2, divisor: int = 2, split_interval: int = 8
) -> DataFrame:
    """Split each text into line chunks, returning `doc`, `first_line` (zero-based) and `lines`.

    A line is marked if the rolling hash of the `window_size` line hashes ending at it is divisible by `divisor`.
    A chunk ends at a marked line that follows an unmarked one, except at the second-to-last line, so a multi-line
    text never yields a single-line chunk. Marks depend only on nearby lines, so inserting text does not affect
    content-defined boundaries further down.

    Repeated lines may never produce a boundary, so a split is also forced every `split_interval` lines after the last
    content-defined boundary, unless it would leave a single line. Chunks have at most `split_interval` + 1 lines.
    """
    hashes = col("hashes")
    marks = col("marks")
    boundaries = col("cuts")
    n_lines = size("lines")

    def is_marked(_: Column, line_index: Column) -> Column:
        window_hashes = [get(hashes, line_index - lag) for lag in range(window_size)]
        return pmod(xxhash64(*window_hashes), lit(divisor)) == 0

    def is_boundary(line_index: Column) -> Column:
        is_interior = (
            line_index.between(2, n_lines - 2)
            & get(marks, line_index - 1)
            & ~get(marks, line_index - 2)
        )
        return (line_index == 0) | (line_index == n_lines) | is_interior

    def add_forced_boundaries(start: Column, index: Column) -> Column:
        return sequence(
            start, greatest(start, get(boundaries, index + 1) - 2), lit(split_interval)
        )

    def build_chunk(start: Column, index: Column) -> Column:
        lines = F.slice("lines", start + 1, get(boundaries, index + 1) - start)
        return struct(start.alias("first_line"), lines.alias("lines"))

    # An outer generator is required; otherwise Spark infers a filter that evaluates all these expressions twice.
    return (
        docs.filter(col("text").isNotNull())
        .select(document_key(), _split_lines(col("text")).alias("lines"))
        .withColumn("hashes", transform("lines", lambda line: xxhash64(line)))
        .withColumn("marks", transform(hashes, is_marked))
        .withColumn("cuts", F.filter(sequence(lit(0), n_lines), is_boundary))
        .withColumn("cuts", flatten(transform(boundaries, add_forced_boundaries)))
        .select(
            "doc",
            inline_outer(
                transform(F.slice(boundaries, 1, size(boundaries) - 1), build_chunk)
            ),
        )
    )


def _find_duplicate_chunks(chunks: DataFrame, store: Store) -> DataFrame:
    """Find chunks that are byte-identical to an earlier chunk. Hashes only select the candidates to compare."""
    location = struct("doc", "first_line", size("lines").alias("n_lines")).alias(
        "place"
    )
    content = array_join("lines", "\n").cast("binary").alias("content")
    hashed = chunks.select(xxhash64("lines").alias("hash"), location, content)
    duplicate_hashes = store(
        hashed.groupBy("hash").count().filter(col("count") > 1).select("hash")
    )
    candidates = store(
        hashed.join(duplicate_hashes.hint("shuffle_hash"), "hash").drop("hash")
    )
    first_occurrences = candidates.groupBy("content").agg(F.min("place").alias("first"))
    return (
        candidates.join(store(first_occurrences), "content")
        .filter(col("place") != col("first"))
        .select("place.*")
    )


def remove_duplicate_chunks(
    docs: DataFrame, window_size: int = 2, divisor: int = 2, min_lines: int = 2
) -> DataFrame:
    """Remove line chunks that are byte-identical to an earlier chunk in the corpus.

    Chunks come from `split_line_chunks` and average four lines by default. Only chunks with at least `min_lines`
    non-blank lines can be removed. The occurrence with the smallest id and line number is kept, so duplicates within
    a document are also removed. A split is forced every 4 * max(`divisor`, `min_lines`) lines. Duplicate lines that
    share a chunk with new lines are kept, e.g. at the ends of a run of identical lines, or in a short block that is
    not enclosed by chunk boundaries. Returns every row with its other columns, the deduplicated `text`, `n_lines`
    (before removal) and `n_removed_lines`.

    A null text stays null and has zero lines; an empty text counts as one blank line; a text with all lines removed
    becomes empty. Long texts are not truncated. Rows with a null id are ignored and pass through unchanged. Rows with
    the same id and text count once and get the same result; different texts with the same id are ordered by ascending
    hash. Empty input gives an empty result.
    """
    if min(window_size, divisor - 1, min_lines) < 1:
        raise ValueError(
            "window and min_lines must be at least 1, and divisor at least 2."
        )
    n_non_blank = size(F.filter("lines", lambda line: trim(line, lit(" \t\r")) != ""))
    split_interval = 4 * max(divisor, min_lines)
    chunks = split_line_chunks(
        docs.filter(col("doc_id").isNotNull()), window_size, divisor, split_interval
    ).filter(n_non_blank >= min_lines)
    span = struct(
        col("first_line").alias("start"),
        (col("first_line") + col("n_lines")).alias("end"),
    )
    with scratch_tables(docs.sparkSession) as store:
        duplicate_spans = (
            _find_duplicate_chunks(chunks, store)
            .groupBy("doc")
            .agg(sort_array(collect_set(span)).alias("gaps"))
        )
        duplicate_spans = materialize(store(duplicate_spans))

    text, lines = col("row.text"), col("lines")
    remaining_lines = remove_spans(lines, col("gaps"))
    return unnest_documents(
        join_document_results(docs, duplicate_spans).withColumn(
            "lines", _split_lines(text)
        ),
        text=when(col("gaps").isNull(), text).otherwise(
            array_join(remaining_lines, "\n")
        ),
        n_lines=coalesce(array_size(lines), lit(0)).cast("long"),
        n_removed_lines=total_span_length(col("gaps")),
    )
