"""Approximate nearest neighbour search by cosine similarity with LSH forests (Bawa, Condie and Ganesan, 2005).

Rows are hash-partitioned into shards of bounded size, and each shard is indexed by its own forest. Queries are
replicated to every shard and processed in batches, and the per-shard top-k results are merged.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from assayer.llm.words import flatten_lists, concat_ranges

_HASH_BITS = 32
_ROW_BITS = 20
_HASH_BATCH_SIZE = 256
_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class ForestSettings:
    """LSH forest parameters. A query's prefix is shortened until it matches `per_tree` rows in half of the `trees`.

    More trees or more rows per tree increase both recall and cost. The defaults reach a recall of 0.9 on
    unstructured vectors, the worst case; clustered embeddings need far fewer trees.
    """

    trees: int = 256
    per_tree: int = 16
    shard_rows: int = 16_384
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.trees < 1 << (64 - _HASH_BITS - _ROW_BITS)
            and 0 < self.shard_rows <= 1 << (_ROW_BITS - 1)
        ):
            raise ValueError(
                "A forest has 1 to 4,095 trees, and shards of 1 to 524,288 rows."
            )


class LSHForest:
    """An LSH index that stores each tree as a sorted array of the rows' random-hyperplane hashes."""

    def __init__(self, vectors: np.ndarray, settings: ForestSettings):
        self._settings = settings
        self._size = len(vectors)
        shape = (vectors.shape[1], settings.trees * _HASH_BITS)
        self._planes = np.random.default_rng(settings.seed).standard_normal(
            shape, np.float32
        )
        keys = self._keys(vectors)
        keys |= np.arange(len(vectors), dtype=np.uint64)[:, None]
        self._sorted = keys.ravel()
        self._sorted.sort()

    def _keys(self, vectors: np.ndarray) -> np.ndarray:
        """Build a bit-packed key per vector and tree: tree index, then hash, then bits reserved for a row index."""
        keys = np.empty((len(vectors), self._settings.trees), np.uint64)
        for start in range(0, len(vectors), _HASH_BATCH_SIZE):
            batch = slice(start, start + _HASH_BATCH_SIZE)
            keys[batch] = np.packbits(
                vectors[batch].astype(np.float32) @ self._planes > 0, axis=1
            ).view(">u4")
        keys |= np.arange(self._settings.trees, dtype=np.uint64) << _HASH_BITS
        keys <<= _ROW_BITS
        return keys

    def _deepest(self, keys: np.ndarray) -> int:
        """Return the length of the query's longest prefix match in any tree. Only adjacent sorted keys need checking."""
        insertion_points = np.searchsorted(self._sorted, keys)
        differences = (
            self._sorted.take([insertion_points - 1, insertion_points], mode="clip")
            ^ keys
        )
        return max(
            _HASH_BITS
            + _ROW_BITS
            - max(int(differences.min()).bit_length(), _ROW_BITS),
            0,
        )

    def _ascend(self, keys: np.ndarray, least: int) -> np.ndarray:
        """Shorten the prefix in all trees simultaneously until enough rows match, and return their indices."""
        for depth in range(self._deepest(keys), 0, -1):
            suffix_mask = np.uint64((1 << (_HASH_BITS + _ROW_BITS - depth)) - 1)
            starts = np.searchsorted(self._sorted, keys & ~suffix_mask)
            counts = (
                np.searchsorted(self._sorted, keys | suffix_mask, side="right") - starts
            )
            # Require enough matches in half the trees so a cluster of duplicates in one tree cannot end the search.
            if 2 * np.count_nonzero(
                counts >= max(self._settings.per_tree, least)
            ) >= len(keys):
                is_candidate = np.zeros(self._size, bool)
                is_candidate[
                    self._sorted.take(concat_ranges(starts, counts)).view(np.int64)
                    & ((1 << _ROW_BITS) - 1)
                ] = True
                return np.flatnonzero(is_candidate)
        return np.arange(self._size)

    def candidates(self, queries: np.ndarray, least: int) -> Iterator[np.ndarray]:
        """Yield each query's sorted candidate row indices: a minimum of `least`, or all rows if there are fewer."""
        return (self._ascend(keys, least) for keys in self._keys(queries))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = col("embedding")
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    return vectors.filter(is_valid).select(
        col("vec_id").cast("long"), vector, size(vector).alias("dimensions")
    )


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield ((shard, dimensions), is_query, ids, vectors) for each run of equal keys in the sorted batches."""
    for batch in batches:
        keys = np.column_stack(
            [batch[name].to_numpy() for name in ("shard", "dimensions", "is_query")]
        )
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(keys, axis=0).any(axis=1)) + 1, len(keys)]
        ):
            vectors = (
                flatten_lists(batch["embedding"][start:end])[0]
                .reshape(end - start, -1)
                .astype(float)
            )
            # Scaling by a power of two preserves cosine similarity and prevents overflow when squaring.
            vectors = np.ldexp(
                vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
            )
            yield tuple(keys[start, :2]), keys[start, 2], batch["vec_id"][
                start:end
            ].to_numpy(), vectors


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` highest scores, highest first, breaking ties by lowest index."""
    threshold = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
    indices = np.flatnonzero(scores >= threshold)
    return indices[np.argsort(-scores[indices], kind="stable")[:k]]


def _search_shard(
    runs: Iterator[tuple], k: int, settings: ForestSettings
) -> Iterator[pa.RecordBatch]:
    """Index a shard's rows, then search the index for each query batch. The rows must precede the queries."""
    index_batches, forest = [], None
    for _, is_query, run_ids, run_vectors in runs:
        if not is_query:
            index_batches.append((run_ids, run_vectors))
        elif index_batches:
            if forest is None:
                ids, vectors = map(np.concatenate, zip(*index_batches, strict=True))
                forest = LSHForest(vectors, settings)
                norms = np.linalg.norm(vectors, axis=1)
                fetch_k = k + len(ids) - len(np.unique(ids))
            results = []
            for query_id, query, candidates in zip(
                run_ids, run_vectors, forest.candidates(run_vectors, k + 1), strict=True
            ):
                candidates = candidates[ids[candidates] != query_id]
                dot_products = np.einsum(
                    "ij,j->i", vectors.take(candidates, axis=0), query
                )
                scores = dot_products / (norms[candidates] * np.linalg.norm(query))
                ranked = _top_k_indices(scores, fetch_k)
                top_k = ranked[
                    np.sort(np.unique(ids[candidates[ranked]], return_index=True)[1])[
                        :k
                    ]
                ]
                results.append(
                    (
                        np.full(len(top_k), query_id),
                        ids[candidates[top_k]],
                        scores[top_k],
                    )
                )
            yield pa.record_batch(
                list(map(np.concatenate, zip(*results, strict=True))),
                ["query_id", "vec_id", "score"],
            )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return each query's `k` approximate nearest neighbours as `query_id`, `rank` (one-based), `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are dropped. Every valid row is indexed. The score is the
    exact cosine similarity in double precision, ties are broken by smallest id, and a query never matches its own id.

    Rows with a null id are ignored, as are vectors that are null, empty, zero or contain a null or non-finite value.
    Only vectors of the same dimension are compared. Duplicate ids count once, with their highest score. A query with
    fewer than `k` candidates returns all of them, and empty input gives an empty result.
    """
    valid_vectors = _filter_valid_vectors(vectors).distinct()
    n_shards = -(-max(vectors.count(), 1) // settings.shard_rows)
    shard_id = pmod(xxhash64("vec_id", "embedding"), lit(n_shards))
    all_shard_ids = sequence(lit(0), lit(n_shards - 1))
    index_rows = valid_vectors.withColumns(
        {"shard": shard_id.cast("int"), "is_query": lit(0)}
    )
    query_rows = (
        _filter_valid_vectors(queries)
        .withColumn("shard", explode(all_shard_ids))
        .withColumn("is_query", lit(1))
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, runs in groupby(_runs(batches), key=lambda run: run[0]):
            yield from _search_shard(runs, k, settings)

    partitioned = index_rows.union(query_rows).repartitionById(n_shards, "shard")
    matches = partitioned.sortWithinPartitions(
        "shard", "dimensions", "is_query", "vec_id"
    ).mapInArrow(search_partition, _NEIGHBOUR_SCHEMA)
    deduplicated = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return deduplicated.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def measure_recall(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    settings: ForestSettings = ForestSettings(),
) -> float:
    """Compute recall@k for the given settings, or return 1 if the queries have no true neighbours.

    The ground truth comes from a forest that ascends to its root, which amounts to a brute-force search.
    """
    exhaustive = ForestSettings(
        trees=1, per_tree=1 << _ROW_BITS, shard_rows=settings.shard_rows
    )
    retrieved = nearest_neighbours(vectors, queries, k, settings).select(
        "query_id", "vec_id", lit(1).alias("hit")
    )
    ground_truth = nearest_neighbours(vectors, queries, k, exhaustive).join(
        retrieved, ["query_id", "vec_id"], "left"
    )
    hits, total = ground_truth.agg(count("hit"), count("*")).first()
    return hits / total if total else 1.0
