"""Remove passages duplicated from earlier documents by matching texts against suffix automata of the originals.

Matching every text against every shard's automaton would be quadratic in the corpus size. Instead, rolling window
hashes first identify candidate pairs of duplicate passages. The earlier passages form the reference shards, and
each later passage is matched only against its candidate shards. The automata compare the actual words, so a hash
collision never causes a removal.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    get,
    length,
    lit,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from assayer.functions.batches import flat_map_rows
from assayer.llm.automaton import MAX_BYTES_PER_WORD, SuffixAutomaton, build_automaton
from assayer.llm.documents import (
    document_key,
    remove_spans,
    total_span_length,
    select_id_and_text,
    unnest_documents,
    join_document_results,
)
from assayer.llm.occurrences import find_duplicate_hashes
from assayer.llm.words import Words, lengths_to_offsets, concat_ranges
from assayer.operators import joins
from assayer.workspace import Store, materialize, scratch_tables

STREAMED_BYTES = 4 << 20

_CELL_WORDS = 256
_CELLS_PER_REGION = 16
_WORD_WITH_SPACE = r"\s*+\S++\s*+"


def _hash_windows(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(texts)
    window_counts = np.maximum(words.counts - width + 1, 0)
    return words.run_hashes(
        concat_ranges(words.offsets[:-1], window_counts), width
    ), lengths_to_offsets(window_counts)


def _build_passage_requests(
    texts: DataFrame, min_words: int, shard_words: int, store: Store
) -> DataFrame:
    """Return the word ranges to extract per document, as sorted `stretches` of [is_reference, shard, start, end]."""
    duplicates = find_duplicate_hashes(
        texts, lambda chunk: _hash_windows(chunk, min_words)
    )
    cells = [
        floor(col("position") / _CELL_WORDS),
        floor(col("first_position") / _CELL_WORDS).alias("cell"),
    ]
    candidates = duplicates.groupBy("doc_id", "first_id", *cells).agg(
        F.min("position").alias("start"),
        (F.max("position") + min_words).alias("end"),
        F.min("first_position").alias("first_start"),
        (F.max("first_position") + min_words).alias("first_end"),
    )
    candidates = store(
        candidates.select(
            "doc_id", "start", "end", "first_id", "cell", "first_start", "first_end"
        )
    )
    bounds = [F.min("first_start").alias("start"), F.max("first_end").alias("end")]
    references = candidates.groupBy("first_id", "cell").agg(*bounds)
    (total_words,) = references.agg(F.sum(col("end") - col("start"))).first()
    region_hash = xxhash64("first_id", floor(col("cell") / _CELLS_PER_REGION))
    shard = pmod(region_hash, lit((total_words or 0) // shard_words + 1))

    def build_request(is_reference: int) -> Column:
        return array(lit(is_reference), shard, "start", "end").alias("stretch")

    requests = candidates.select("doc_id", build_request(0)).union(
        references.select("first_id", build_request(1))
    )
    return requests.groupBy("doc_id").agg(
        sort_array(collect_set("stretch")).alias("stretches")
    )


def _extract_passages(
    text: bytes | None, stretches: list[list[int]]
) -> Iterator[tuple]:
    """Yield the requested passages, merging overlapping or adjacent ranges with the same reference flag and shard."""
    words, merged = (text or b"").split(), []
    for is_reference, shard, start, end in stretches:
        if (
            merged
            and merged[-1][:2] == [is_reference, shard]
            and start <= merged[-1][3]
        ):
            merged[-1][3] = max(merged[-1][3], end)
        else:
            merged.append([is_reference, shard, start, end])
    for is_reference, shard, start, end in merged:
        yield bool(is_reference), shard, start, end - start, b" ".join(words[start:end])


def _build_automata(references: DataFrame) -> DataFrame:
    """Build one `automaton` per shard on the executors.

    The automata are broadcast if their worst-case size fits the broadcast threshold. Otherwise a sort-merge join
    sends each one only to the tasks that need it.
    """
    (max_bytes,) = references.agg(
        F.sum((col("n_words") + 1) * MAX_BYTES_PER_WORD + length("words"))
    ).first()
    shards = references.groupBy("shard").agg(
        collect_set(struct("doc.id", "words")).alias("passages")
    )
    automata = flat_map_rows(
        shards.select("shard", "passages.id", "passages.words"),
        ["shard"],
        ["id", "words"],
        lambda ids, passages: [(build_automaton(zip(ids, passages, strict=True)),)],
        "automaton binary",
    )
    return (
        broadcast(automata)
        if (max_bytes or 0) <= joins.BROADCAST_BYTES
        else automata.hint("merge")
    )


def _batch_passages(passages: DataFrame, store: Store) -> DataFrame:
    """Group each shard's passages into batches of about `STREAMED_BYTES`, salting skewed shards to spread the load."""
    batch_counts = passages.groupBy("shard").agg(
        ceil(F.sum(length("words")) / STREAMED_BYTES).alias("blocks")
    )
    skewed_shards = joins.broadcast_if_small(
        store(batch_counts.filter(col("blocks") > 1))
    )
    salt = pmod(xxhash64("doc", "start"), coalesce("blocks", lit(1)))
    members = collect_set(struct("doc.*", "start", "words")).alias("members")
    batches = (
        passages.join(skewed_shards, "shard", "left")
        .groupBy("shard", salt)
        .agg(members)
    )
    return batches.select(
        "shard", "members.id", "members.version", "members.start", "members.words"
    )


def _match_passages(
    min_words: int, serialized: bytes, *columns: list
) -> Iterator[tuple]:
    automaton = SuffixAutomaton(serialized)
    for doc_id, version, offset, passage in zip(*columns, strict=True):
        for start, end in automaton.maximal_spans(passage, doc_id, min_words):
            yield doc_id, version, offset + start, offset + end


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches into sorted `spans`.

    Sorting starts and ends independently is safe because it does not change the union of the intervals.
    """
    starts = col("starts")
    ends = col("ends")
    doc = struct("id", "version").alias("doc")
    grouped = matches.groupBy(doc).agg(collect_set(struct("start", "end")).alias("all"))
    bounds = grouped.select(
        "doc",
        sort_array("all.start").alias("starts"),
        sort_array("all.end").alias("ends"),
    )
    span_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
    )
    span_ends = F.filter(
        ends, lambda end, i: (i == size(ends) - 1) | (end < get(starts, i + 1))
    )
    spans = zip_with(
        span_starts,
        span_ends,
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    return bounds.select("doc", spans.alias("spans"))


def _find_duplicate_spans(
    texts: DataFrame, min_words: int, shard_words: int
) -> DataFrame:
    with scratch_tables(texts.sparkSession) as store:
        requests = texts.join(
            joins.broadcast_or_shuffle_hash(
                store(_build_passage_requests(texts, min_words, shard_words, store))
            ),
            "doc_id",
        )
        requests = requests.select(
            document_key(), col("text").cast("binary"), "stretches"
        )
        schema = (
            "is_reference boolean, shard long, start int, n_words long, words binary"
        )
        passages = store(
            flat_map_rows(
                requests, ["doc"], ["text", "stretches"], _extract_passages, schema
            )
        )
        batches = _batch_passages(passages.filter(~col("is_reference")), store)
        joined = batches.join(_build_automata(passages.filter("is_reference")), "shard")
        input_cols = ["automaton", "id", "version", "start", "words"]
        match_fn = partial(_match_passages, min_words)
        matches = flat_map_rows(
            joined,
            ["shard"],
            input_cols,
            match_fn,
            "id long, version long, start int, end int",
        )
        return materialize(store(_merge_spans(matches)))


def remove_duplicate_passages(
    docs: DataFrame, min_words: int = 50, shard_words: int = 30_000
) -> DataFrame:
    """Remove every passage of at least `min_words` words that also occurs in a document with a smaller id.

    Words are compared exactly, ignoring the whitespace between them, and always against the original input. Each
    word is removed with its trailing whitespace. `shard_words` is the mean size of a reference shard and does not
    affect the result. Returns every row with its other columns, the deduplicated `text`, the removed `spans` as
    zero-based word positions, and their total length `n_removed`.

    Null, empty and short texts are left unchanged, as are duplicates within a document. Long texts are not
    truncated. Rows with a null id are excluded from matching. Rows that share an id are not deduplicated against
    each other, and duplicate rows get the same result. Empty input returns an empty DataFrame.
    """
    if min(min_words, shard_words) < 1:
        raise ValueError("min_words and shard_words must be at least 1.")
    text, spans = col("row.text"), col("spans")
    joined = join_document_results(
        docs,
        _find_duplicate_spans(select_id_and_text(docs), min_words, shard_words),
        stored=True,
    )
    words = when(spans.isNotNull(), regexp_extract_all(text, lit(_WORD_WITH_SPACE), 0))
    # The explode prevents Spark from inlining the split into later filters, where it would run once per span.
    joined = joined.withColumn("words", explode(array(words)))
    return unnest_documents(
        joined,
        text=when(spans.isNull(), text).otherwise(
            array_join(remove_spans(col("words"), spans), "")
        ),
        spans=coalesce(spans, array()),
        n_removed=total_span_length(spans),
    )
