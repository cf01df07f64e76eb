"""Text scoring with a causal self-attention model and an add-one smoothed unigram baseline.

Both models are fitted on the full training set. Word counts are exact. The attention model is trained with one
epoch of stochastic gradient descent: each task trains on its own partition and the weights are then averaged.

    vocabulary = build_vocabulary(training_docs, tokenizer)
    encoded = encode_texts(docs, vocabulary)
    weights = train_language_model(encoded.where(is_training), vocabulary)
    scores = score_texts(encoded, vocabulary, weights)
"""

import base64
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from assayer.llm.attention import ModelConfig, Network
from assayer.llm.averaging import train_and_average
from assayer.llm.documents import select_id_and_text
from assayer.llm.sharing import broadcast_object
from assayer.llm.subwords import WordEncoder, read_tokenizer_file
from assayer.llm.words import (
    Words,
    to_binary_array,
    to_list_array,
    split_batches,
    flatten_strings,
    segment_sums,
)
from assayer.workspace import Store, as_table

# Limits on the number and byte length of the most frequent words to collect and broadcast. Other words use a join.
COMMON_WORDS = 200_000
_COMMON_WORD_BYTES = 64

_WARM_UP_SHARE = 16
_FEWEST_WINDOWS = 16
_MOST_WINDOWS = 2048
_STEPS_PER_DOUBLING = 16


@dataclass
class _ExecutorModel:
    """Bounded-size state broadcast to executors: the tokenizer, the network, and the most frequent words."""

    rank_file: bytes
    network: Network | None = None
    common: pa.RecordBatch | None = None
    end_id: int | None = None

    @cached_property
    def encoder(self) -> WordEncoder:
        """An encoder that prefixes each word with a space. The end-of-text id is the tokenizer's maximum id plus one."""
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.rank_file.splitlines())
        }
        tokenizer = tiktoken.Encoding(
            "words", pat_str=" [^ ]+", mergeable_ranks=ranks, special_tokens={}
        )
        is_word_start = np.zeros(max(ranks.values()) + 1, bool)
        is_word_start[
            [rank for token, rank in ranks.items() if token.startswith(b" ")]
        ] = True

        def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
            ids = tokenizer.encode_to_numpy(" " + " ".join(words))
            return ids, np.append(np.flatnonzero(is_word_start[ids]), len(ids))

        precomputed = (
            () if self.common is None else (self.common["word"], self.common["ids"])
        )
        return WordEncoder(encode, len(is_word_start), *precomputed)

    @property
    def id_type(self) -> np.dtype:
        """The smallest dtype that can represent every token id."""
        return np.min_scalar_type(self.end_id)

    def windows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield each chunk of encoded rows with its context windows and per-text window offsets."""
        for chunk in split_batches(batches, "ids"):
            data, offsets = flatten_strings(chunk["ids"])
            ids = data.view(self.id_type)
            yield chunk, *self.network.design.windows(
                ids, offsets // ids.itemsize, self.end_id
            )


@dataclass(frozen=True)
class Vocabulary:
    """Training word counts and the broadcast executor model. The end-of-text marker counts as a word."""

    shared: Broadcast
    word_counts: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int


def _sanitize_texts(docs: DataFrame) -> DataFrame:
    return select_id_and_text(docs).withColumn("text", make_valid_utf8("text"))


def _count_words(texts: DataFrame) -> DataFrame:
    """Count the occurrences of each lowercased word. The empty string is the end-of-text marker."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            words = Words.of(chunk["text"], lower=True)
            distinct_words = pa.concat_arrays([words.vocabulary, pa.array([""])])
            yield pa.record_batch(
                {
                    "word": distinct_words,
                    "count": np.append(np.bincount(words.codes), len(chunk)),
                }
            )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "word string, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _count_subwords(tokenizer: bytes, word_counts: DataFrame, size: int) -> np.ndarray:
    """Compute the frequency of each of `size` token ids from the word counts. Only per-id totals are collected."""
    broadcast_model = broadcast_object(
        word_counts.sparkSession, _ExecutorModel(tokenizer)
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Use a task-local copy so the tokenizer is freed; otherwise the worker would cache it alongside the later one.
        model = replace(broadcast_model.value)
        totals = np.zeros(size, np.int64)
        for batch in batches:
            ids, offsets = model.encoder.encode_words(
                batch["word"].to_numpy(zero_copy_only=False).tolist()
            )
            np.add.at(
                totals, ids, np.repeat(batch["count"].to_numpy(), np.diff(offsets))
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    partial_counts = word_counts.filter(col("word") != "").mapInArrow(
        count_partition, "id long, count long"
    )
    token_counts = (
        partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    )
    return np.bincount(
        token_counts["id"].to_numpy(), token_counts["count"].to_numpy(), size
    )


def _build_executor_model(
    tokenizer: bytes, config: ModelConfig, word_counts: DataFrame, n_texts: int
) -> _ExecutorModel:
    """Pre-encode the most frequent words for all tasks and build the output tree from subword counts over all words."""
    short_words = word_counts.filter(
        octet_length("word").between(1, _COMMON_WORD_BYTES)
    )
    common_words = (
        short_words.orderBy(desc("count"), "word").limit(COMMON_WORDS).toArrow()
    )
    words = common_words["word"].combine_chunks().cast(pa.string())
    counts = common_words["count"].to_numpy()
    encoder = _ExecutorModel(tokenizer).encoder
    token_counts = _count_subwords(tokenizer, word_counts, encoder.end_id + 1) + 0.01
    token_counts[encoder.end_id] += n_texts
    common_words = pa.record_batch(
        {"word": words, "count": counts, "ids": encoder.word_ids(words)}
    )
    return _ExecutorModel(
        tokenizer, Network(config, token_counts), common_words, encoder.end_id
    )


def build_vocabulary(
    docs: DataFrame,
    tokenizer: str,
    config: ModelConfig = ModelConfig(),
    store: Store = as_table,
) -> Vocabulary:
    """Build a vocabulary by counting all ASCII-lowercased words. `tokenizer` is a `tiktoken` BPE rank file.

    Null texts are treated as empty, and rows are not deduplicated. The counts remain a table, persisted by `store`.
    """
    spark = docs.sparkSession
    word_counts = store(_count_words(_sanitize_texts(docs)))
    text_count = F.sum(when(col("word") == "", col("count")))
    totals = [
        total or 0
        for total in word_counts.agg(text_count, F.sum("count"), count("*")).first()
    ]
    model = _build_executor_model(
        read_tokenizer_file(spark, tokenizer), config, word_counts, n_texts=totals[0]
    )
    return Vocabulary(broadcast_object(spark, model), word_counts, *totals)


def _score_common_words(words: Words, common_words: pa.RecordBatch) -> dict:
    """Return each text's total and common word counts, common-word sum of log10(count + 1), and `rare` word list."""
    counts = (
        common_words["count"]
        .take(pc.index_in(words.vocabulary, common_words["word"]))
        .fill_null(0)
        .to_numpy()
    )
    rare_indices = np.flatnonzero((counts == 0).take(words.codes))
    rare_offsets = np.searchsorted(rare_indices, words.offsets)
    return {
        "n_words": words.counts,
        "n_common": words.counts - np.diff(rare_offsets),
        "common_logs": segment_sums(
            np.log10(counts + 1.0).take(words.codes), words.offsets
        ),
        "rare": to_list_array(
            words.vocabulary.take(words.codes[rare_indices]), rare_offsets
        ),
    }


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, store: Store = as_table
) -> DataFrame:
    """Split and tokenize each full text once for both training and scoring. `doc_id` is the only input column kept."""
    broadcast_model = vocabulary.shared

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            model = broadcast_model.value
            words = Words.of(chunk["text"], lower=True)
            ids, offsets = model.encoder.text_ids(words)
            columns = {
                "doc_id": chunk["doc_id"],
                "ids": to_binary_array(ids.astype(model.id_type), offsets),
            }
            yield pa.record_batch(columns | _score_common_words(words, model.common))

    schema = "doc_id long, ids binary, n_words long, n_common long, common_logs double, rare array<string>"
    return store(
        _sanitize_texts(docs)
        .mapInArrow(encode_partition, schema)
        .withColumn("row", monotonically_increasing_id())
    )


def train_language_model(
    encoded: DataFrame,
    vocabulary: Vocabulary,
    rate: float = 0.3,
    epochs: int = 1,
    seed: int = 0,
) -> np.ndarray:
    """Train the attention model on every token of the encoded texts and return its weights.

    Each epoch runs a warm-up round on 1/16 of the texts and a main round on the rest, because weight averaging works
    well when replicas start from the same trained state. With no input rows, the model uses subword counts alone.
    """
    broadcast_model = vocabulary.shared

    def train_partition(
        local_weights: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> int:
        model = broadcast_model.value
        rng = np.random.default_rng(seed)
        n_processed = 0
        for _, windows, _ in model.windows(batches):
            remaining = rng.permutation(len(windows))
            while len(remaining):
                batch_size = min(
                    max(n_processed // _STEPS_PER_DOUBLING, _FEWEST_WINDOWS),
                    _MOST_WINDOWS,
                )
                batch_indices = remaining[:batch_size]
                remaining = remaining[batch_size:]
                model.network.step(
                    local_weights, windows.take(batch_indices, axis=0), rate
                )
                n_processed += len(batch_indices)
        return n_processed

    weights = broadcast_model.value.network.initial(seed)
    is_warm_up = pmod(xxhash64("doc_id", lit(seed)), lit(_WARM_UP_SHARE)) == 0
    for round_filter in [is_warm_up, ~is_warm_up] * epochs:
        weights = train_and_average(
            encoded.filter(round_filter).select("ids"), weights, train_partition
        )
    return weights


def _score_rare_words(encoded: DataFrame, word_counts: DataFrame) -> DataFrame:
    words = encoded.select("row", explode("rare").alias("word")).join(
        word_counts.hint("shuffle_hash"), "word"
    )
    return words.groupBy("row").agg(
        count("*").alias("n_rare"), F.sum(log10(col("count") + 1)).alias("rare_logs")
    )


def score_texts(
    encoded: DataFrame, vocabulary: Vocabulary, weights: np.ndarray
) -> DataFrame:
    """Compute the log-likelihood of each encoded row's full ASCII-lowercased text, including the end-of-text marker.

    `score` is the attention model's log10 probability; each subword is scored once, using overlapping windows.
    `base_score` sums log10((count + 1) / (total + distinct + 1)) over the `n_tokens` tokens (words plus end marker),
    of which `n_known` occur in the training set. Null texts are treated as empty, so only the end marker is scored.
    Null and duplicate ids pass through, and identical texts get identical scores. Empty input gives an empty result.
    """
    broadcast_model = vocabulary.shared
    broadcast_weights = encoded.sparkSession.sparkContext.broadcast(weights)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, windows, offsets in broadcast_model.value.windows(batches):
            log_probs = broadcast_model.value.network.log_probabilities(
                broadcast_weights.value, windows
            )
            totals = np.add.reduceat(
                log_probs.ravel(), offsets[:-1] * log_probs.shape[1], dtype=float
            )
            yield chunk.drop_columns("ids").append_column(
                "score", pa.array(totals / math.log(10))
            )

    schema = "doc_id long, n_words long, n_common long, common_logs double, row long, score double"
    scored = encoded.drop("rare").mapInArrow(score_partition, schema)
    joined = scored.join(
        _score_rare_words(encoded, vocabulary.word_counts), "row", "left"
    )
    n_tokens = col("n_words") + 1
    n_known = col("n_common") + coalesce("n_rare", lit(0)) + int(vocabulary.n_texts > 0)
    log_count_sum = (
        col("common_logs")
        + coalesce("rare_logs", lit(0.0))
        + math.log10(vocabulary.n_texts + 1)
    )
    base_score = log_count_sum - n_tokens * math.log10(
        vocabulary.n_tokens + vocabulary.n_distinct + 1
    )
    result_columns = {
        "n_tokens": n_tokens,
        "n_known": n_known,
        "base_score": base_score,
    }
    return joined.withColumns(result_columns).select("doc_id", *result_columns, "score")
