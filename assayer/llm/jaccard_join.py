"""An exact Jaccard self-join on word shingles, using prefix filters with multiple global orderings (Rong et al., 2013).

When all sets are sorted by the same shingle ordering, two sets with similarity t must share one of the first
n - ceil(t n) + 1 shingles of each, whatever the ordering. The rarest-first ordering generates candidate pairs, and
only those whose prefixes also overlap under every other ordering are verified.

Clusters of near-duplicates are not expanded into all pairs. Each text is first verified against a few leaders
(representative texts) of its prefix shingles. After that, only texts in different components can be candidates.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    log2,
    max_by,
    posexplode,
    row_number,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from assayer.functions.columns import all_of
from assayer.llm.components import connected_components
from assayer.llm.documents import select_id_and_text, unnest_documents
from assayer.llm.occurrences import find_duplicate_hashes
from assayer.llm.words import (
    Words,
    to_list_array,
    split_batches,
    lengths_to_offsets,
    concat_ranges,
)
from assayer.operators.joins import salted_join
from assayer.workspace import Store, materialize, scratch_tables

_LEADERS_PER_ROUND = 3
_CHEAP_PAIRS_PER_POSTING = 8


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, with offsets. A text under `width` words is one shingle."""
    words = Words.of(texts, lower=True)
    lengths = np.minimum(words.counts, width)
    counts = words.counts - lengths + (lengths > 0)
    hashes = words.run_hashes(
        concat_ranges(words.offsets[:-1], counts), np.repeat(lengths, counts)
    )
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_distinct = hashes != np.roll(hashes, 1)
    is_distinct[offsets[:-1][counts > 0]] = True
    return hashes[is_distinct], lengths_to_offsets(is_distinct)[offsets]


def _filter_odd_hashes(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    odd_indices = np.flatnonzero((hashes & 1).astype(bool))
    return hashes[odd_indices], np.searchsorted(odd_indices, offsets)


def _build_shingle_sets(
    texts: DataFrame, width: int, threshold: Fraction, store: Store
) -> DataFrame:
    """Return each row's set `size`, plus its `shingles` and `digest` if it could match another row.

    A set cannot match if the fraction of shingles unique to it exceeds 1 - t. Checking only odd hashes is enough to
    prune most texts, at half the cost. Texts that are not pruned remain candidates.
    """
    duplicates = find_duplicate_hashes(
        texts, lambda chunk: _filter_odd_hashes(*shingle_sets(chunk, width))
    )
    shared_counts = store(
        duplicates.select(explode(array("doc_id", "first_id")).alias("doc_id"))
        .groupBy("doc_id")
        .count()
    )

    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            hashes, offsets = shingle_sets(chunk["text"], width)
            sizes = np.diff(offsets)
            num_unshared = (
                np.diff(_filter_odd_hashes(hashes, offsets)[1])
                - chunk["count"].fill_null(0).to_numpy()
            )
            can_match = (sizes > 0) & (
                (sizes - num_unshared) * threshold.denominator
                >= sizes * threshold.numerator
            )
            bounds = zip(pairwise(offsets.tolist()), can_match, strict=True)
            digests = [
                xxhash.xxh3_128_digest(hashes[start:end]) if keep else None
                for (start, end), keep in bounds
            ]
            shingles = to_list_array(
                hashes[np.repeat(can_match, sizes)].view(np.int64),
                lengths_to_offsets(sizes * can_match),
            )
            columns = [chunk["doc_id"], sizes, pa.array(digests, pa.binary()), shingles]
            yield pa.record_batch(columns, names=["node", "size", "digest", "shingles"])

    with_counts = texts.join(shared_counts.hint("shuffle_hash"), "doc_id", "left")
    return store(
        with_counts.mapInArrow(
            shingle_partition,
            "node long, size long, digest binary, shingles array<long>",
        )
    )


def _sort_key(order: int) -> Column:
    """Return a shingle's sort key. Ordering 0 is rarest first, 1 is most frequent first, others independently random."""
    random_key = xxhash64("shingle", lit(order))
    if order > 1:
        return random_key
    frequency_bucket = floor(log2("count") * 3)
    return shiftleft(
        -frequency_bucket if order else frequency_bucket, 55
    ) + shiftrightunsigned(random_key, 9)


def _build_prefixes(
    sets: DataFrame, threshold: Fraction, orders: int, store: Store
) -> DataFrame:
    """Build each set's prefix under every ordering. Shingles unique to one set always sort first and are omitted."""
    shingles = sets.select(
        "node",
        F.hash("digest").alias("version"),
        "size",
        explode("shingles").alias("shingle"),
    )
    frequencies = store(shingles.groupBy("shingle").count().filter(col("count") > 1))
    keys = [
        collect_list(_sort_key(order)).alias(f"keys_{order}") for order in range(orders)
    ]
    keyed_sets = (
        shingles.join(frequencies.hint("shuffle_hash"), "shingle")
        .groupBy("node", "version", "size")
        .agg(*keys)
    )
    num_shared = F.size("keys_0").cast("long")
    length = (
        num_shared - ceil(col("size") * threshold.numerator / threshold.denominator) + 1
    ).cast("int")
    index_prefix, *filter_prefixes = [
        F.slice(sort_array(f"keys_{order}"), 1, length) for order in range(orders)
    ]
    prefixes = [index_prefix.alias("prefix"), array(*filter_prefixes).alias("filters")]
    return store(
        keyed_sets.filter(length > 0).select(
            "node", "size", num_shared.alias("shared"), *prefixes
        )
    )


def _build_postings(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Build an inverted index with one row per prefix shingle.

    `reach` is the maximum size of a set that could match if this were the first shared shingle.
    """
    size = col("size")
    remaining = col("shared") - col("position")
    max_match_size = (
        floor(
            remaining
            * (threshold.denominator + threshold.numerator)
            / threshold.numerator
        )
        - size
    )
    exploded = prefixes.select(
        "node", "size", "shared", posexplode("prefix").alias("position", "token")
    )
    return exploded.select("token", "node", "size", max_match_size.alias("reach"))


def _filter_active_postings(
    postings: DataFrame, components: DataFrame, store: Store
) -> DataFrame:
    """Keep postings that could still merge two components, adding their shingle's `leader` and `largest` component."""
    labelled = postings.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    leader_sort_key = struct(
        (-col("reach") / col("size")).alias("order"),
        "node",
        "size",
        "reach",
        "component",
    )
    component_stats = labelled.groupBy("token", "component").agg(
        count("*").alias("members"),
        F.min(leader_sort_key).alias("leader"),
        F.min("size"),
        F.max("reach"),
    )
    token_stats = component_stats.groupBy("token").agg(
        count("*").alias("components"),
        F.sum("members").alias("members"),
        F.max(struct("members", "component"))["component"].alias("largest"),
        F.min("leader").alias("leader"),
        F.min("min(size)").alias("least_size"),
        F.max("max(reach)").alias("most_reach"),
    )
    size_filter = (col("reach") >= col("least_size")) & (
        col("size") <= col("most_reach")
    )
    # Materialize the join so no aggregation follows it, which lets Spark split partitions skewed by common shingles.
    return store(
        labelled.join(store(token_stats.filter(col("components") > 1)), "token").filter(
            size_filter
        )
    )


def _is_candidate_pair(other: str) -> Column:
    size_filter = (col("size") <= col(f"{other}.reach")) & (
        col(f"{other}.size") <= col("reach")
    )
    return size_filter & (col("component") != col(f"{other}.component"))


def _leader_pairs(postings: DataFrame) -> DataFrame:
    """Pair each text with the most frequent leaders of its prefix shingles."""
    counts = (
        postings.filter(_is_candidate_pair("leader"))
        .groupBy("node", col("leader.node").alias("other"))
        .count()
    )
    rank = row_number().over(Window.partitionBy("node").orderBy(desc("count"), "other"))
    return (
        counts.withColumn("rank", rank)
        .filter(col("rank") <= _LEADERS_PER_ROUND)
        .select("node", "other")
    )


def _remaining_pairs(postings: DataFrame) -> DataFrame:
    """Return all cross-component candidate pairs. At least one side is outside its shingle's largest component."""
    fields = ["node", "size", "reach", "component"]
    probe_postings = postings.filter(col("component") != col("largest")).select(
        "token", *fields
    )
    joined = salted_join(
        probe_postings,
        postings.select("token", struct(*fields).alias("partner")),
        ["token"],
    )
    endpoints = [
        greatest("node", "partner.node").alias("node"),
        least("node", "partner.node").alias("other"),
    ]
    return joined.filter(_is_candidate_pair("partner")).select(*endpoints).distinct()


def _join_pair_values(pairs: DataFrame, lookup_df: DataFrame, column: str) -> DataFrame:
    """Join `column` from `lookup_df` to both sides of each pair: `mine` for `node` and `theirs` for `other`."""
    values = lookup_df.select("node", column)
    return pairs.join(values.toDF("other", "theirs"), "other").join(
        values.toDF("node", "mine"), "node"
    )


def _links(
    pairs: DataFrame,
    prefixes: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    orders: int,
) -> DataFrame:
    """Return the candidate pairs that pass all remaining prefix filters and meet the Jaccard threshold."""
    left, right = col("mine"), col("theirs")
    prefixes_overlap = all_of(
        arrays_overlap(left[order], right[order]) for order in range(orders - 1)
    )
    filtered = (
        _join_pair_values(pairs, prefixes, "filters")
        .filter(prefixes_overlap)
        .select("node", "other")
    )
    overlap = F.size(array_intersect(left, right)).cast("long")
    total_size = F.size(left).cast("long") + F.size(right)
    meets_threshold = (
        overlap * (threshold.denominator + threshold.numerator)
        >= total_size * threshold.numerator
    )
    return (
        _join_pair_values(filtered, sets, "shingles")
        .filter(meets_threshold)
        .select("node", "other")
    )


def _find_components(
    sets: DataFrame,
    duplicates: DataFrame,
    threshold: Fraction,
    orders: int,
    store: Store,
) -> DataFrame:
    """Find components by matching against leaders while that prunes enough pairs, then verifying the remainder."""
    prefixes = _build_prefixes(sets, threshold, orders, store)
    components = duplicates.limit(0).toDF("node", "component")
    postings = _filter_active_postings(
        _build_postings(prefixes, threshold), components, store
    )
    num_pairs = math.inf
    pair_estimate = F.sum(when(col("component") != col("largest"), col("members")))
    while True:
        edges = _links(_leader_pairs(postings), prefixes, sets, threshold, orders)
        components = connected_components(edges.union(components), store)
        postings = _filter_active_postings(
            postings.select("token", "node", "size", "reach"), components, store
        )
        prev_num_pairs, (num_postings, num_pairs) = (
            num_pairs,
            postings.agg(count("*"), coalesce(pair_estimate, lit(0))).first(),
        )
        if (
            num_pairs <= _CHEAP_PAIRS_PER_POSTING * num_postings
            or num_pairs > prev_num_pairs / 2
        ):
            break
    edges = components.union(duplicates)
    if num_pairs:
        edges = edges.union(
            _links(_remaining_pairs(postings), prefixes, sets, threshold, orders)
        )
    return connected_components(edges, store)


def similarity_classes(
    docs: DataFrame, width: int = 5, threshold: float = 0.75, orders: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the minimum id in its near-duplicate cluster.

    Clusters are connected components of matching texts. Two texts match if the Jaccard similarity of their sets of
    ASCII-lowercased `width`-word shingles is at least `threshold`. Shingles are compared by 64-bit hashes. `orders`
    only changes how many pairs are verified.

    Texts are never truncated. A text under `width` words is a single shingle; a null, empty or blank text has no
    shingles and no matches. A row with a null id has no matches and a null `component_id`. Rows that share an id
    count as one document with the matches of all its texts, and each gets an output row. Other columns are dropped.
    Empty input gives an empty result.
    """
    if not 0 < threshold <= 1 or width < 1 or orders < 2:
        raise ValueError(
            "threshold must lie in (0, 1], width must be at least 1, and orders at least 2."
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    with scratch_tables(docs.sparkSession) as store:
        shingled = _build_shingle_sets(
            select_id_and_text(docs), width, exact_threshold, store
        )
        candidates = shingled.dropna(subset=["node", "digest"])
        dedup_aggs = [
            F.min("node").alias("node"),
            first("size").alias("size"),
            first("shingles").alias("shingles"),
        ]
        sets = store(candidates.groupBy("digest").agg(*dedup_aggs))
        duplicates = candidates.join(
            sets.select("digest", col("node").alias("other")), "digest"
        ).select("node", "other")
        clusters = shingled.join(
            _find_components(sets, duplicates, exact_threshold, orders, store),
            "node",
            "left",
        )
        clusters = clusters.select("node", "size", coalesce("component", "node"))
        return materialize(clusters.toDF("doc_id", "n_shingles", "component_id"))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.75, orders: int = 3
) -> DataFrame:
    """Keep the document with the minimum id in each `similarity_classes` cluster, preserving all columns.

    Rows with a null id are always kept. Rows that share an id are deduplicated to the one whose text sorts last.
    """
    clusters = similarity_classes(docs, width, threshold, orders)
    canonical_ids = clusters.filter(col("doc_id") == col("component_id")).select(
        col("doc_id").alias("id")
    )
    nested = docs.select(
        col("doc_id").cast("long").alias("id"), struct("*").alias("row")
    )
    deduped = (
        nested.dropna(subset="id")
        .groupBy("id")
        .agg(max_by("row", struct("row.text")).alias("row"))
    )
    return unnest_documents(
        deduped.join(canonical_ids, "id", "left_semi").union(
            nested.filter(col("id").isNull())
        )
    )
