"""A fastText-style text classifier using supervised subword embeddings (Joulin et al., 2016).

Each text is represented by the mean embedding of its hashed words and their character n-grams, and a softmax layer
classifies that mean. Tasks train by stochastic gradient descent (SGD) on shards of the examples, and their weights
are averaged after every epoch.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_valid_utf8, pmod, xxhash64

from assayer.functions.draws import mix64
from assayer.llm.averaging import train_and_average
from assayer.llm.documents import select_id_and_text
from assayer.llm.words import (
    HASH_BASE,
    Words,
    to_list_array,
    split_batches,
    to_code_points,
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    apply_text_udf,
)
from assayer.operators.joins import broadcast_if_small
from assayer.workspace import cached, materialize

_EXAMPLE_SCHEMA = "draw long, label int, buckets array<int>, shares array<float>"
_REPEATED_WORD_BUCKET = 0
_WORDS_PER_BATCH = 4096


@dataclass(frozen=True)
class NgramFeaturizer:
    """Hashes each word, and its character n-grams of length up to `longest_gram`, into feature buckets.

    Word boundaries count as characters. A bag of features cannot represent a word repeating the previous one, so
    the weight of such a repeat goes to a dedicated bucket instead.
    """

    buckets: int = 1 << 17
    longest_gram: int = 4

    def _in_parts(
        self, vocabulary: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply `of_vocabulary` in batches to keep its intermediate arrays small."""
        for start in range(0, len(vocabulary) + 1, _WORDS_PER_BATCH):
            yield self.of_vocabulary(vocabulary.slice(start, _WORDS_PER_BATCH))

    def of_vocabulary(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened feature buckets of all words, and each word's offset."""
        lengths = pc.utf8_length(vocabulary).to_numpy().astype(np.int64) + 2
        code_points = to_code_points(
            [" ", "  ".join(vocabulary.to_numpy(zero_copy_only=False)), " "]
        )[: lengths.sum()]
        positions = concat_ranges(np.zeros_like(lengths), lengths)
        remaining = np.repeat(lengths, lengths) - positions
        hashes = np.zeros(len(code_points), np.uint64)
        ngram_hashes = []
        for shift in range(self.longest_gram):
            hashes = (hashes + np.roll(code_points, -shift) + 1) * np.uint64(HASH_BASE)
            ngram_hashes.append((hashes >> 32).astype(np.uint32))
        word_hashes = segment_sums(
            mix64((positions.astype(np.uint64) << 32) + code_points),
            lengths_to_offsets(lengths),
        ).astype(np.uint32)
        is_valid = np.column_stack(
            [*[remaining > shift for shift in range(self.longest_gram)], positions == 0]
        )
        buckets = (
            np.column_stack([*ngram_hashes, np.repeat(word_hashes, lengths)])[is_valid]
            % (self.buckets - 1)
            + 1
        )
        counts = 1 + sum(
            np.maximum(lengths - shift, 0) for shift in range(self.longest_gram)
        )
        return buckets.astype(np.int32), lengths_to_offsets(counts)

    def bags(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct feature buckets and their relative frequencies."""
        words = Words.of(texts)
        chunks = [to_list_array(*chunk) for chunk in self._in_parts(words.vocabulary)]
        buckets, offsets = flatten_lists(pa.concat_arrays(chunks))
        sizes = np.diff(offsets)
        repeat_mask = _find_repeated_words(words)
        for start, end in pairwise(words.offsets.tolist()):
            codes = words.codes[start:end]
            is_repeat = repeat_mask[start:end]
            distinct, counts = np.unique(codes[~is_repeat], return_counts=True)
            text_buckets = np.append(
                buckets[concat_ranges(offsets[distinct], sizes[distinct])],
                _REPEATED_WORD_BUCKET,
            )
            bag, inverse = np.unique(text_buckets, return_inverse=True)
            totals = np.bincount(
                inverse,
                np.append(
                    np.repeat(counts, sizes[distinct]), sizes[codes[is_repeat]].sum()
                ),
            )
            yield bag.astype(np.int32), (totals / max(totals.sum(), 1)).astype(
                np.float32
            )

    def means(self, texts: pa.Array, table: np.ndarray) -> np.ndarray:
        """Return the mean of `table`'s rows over each text's features, or zeros for a text with no features."""
        words = Words.of(texts)
        columns = np.ascontiguousarray(table.T, float)
        repeat_mask = _find_repeated_words(words)
        sums = []
        chunks = [
            [
                np.diff(offsets),
                *[segment_sums(column.take(buckets), offsets) for column in columns],
            ]
            for buckets, offsets in self._in_parts(words.vocabulary)
        ]
        sizes, *word_sums = [
            np.concatenate(values).take(words.codes)
            for values in zip(*chunks, strict=True)
        ]
        for column, per_word in zip(columns, word_sums, strict=True):
            per_word[repeat_mask] = column[_REPEATED_WORD_BUCKET] * sizes[repeat_mask]
            sums.append(segment_sums(per_word, words.offsets))
        return (
            np.column_stack(sums)
            / np.maximum(segment_sums(sizes, words.offsets), 1)[:, None]
        )


def _find_repeated_words(words: Words) -> np.ndarray:
    repeat_mask = words.codes == np.roll(words.codes, 1)
    repeat_mask[words.offsets[:-1][words.counts > 0]] = False
    return repeat_mask


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most `max_examples` labelled documents are used, sampled by the hash of their ids.

    Each task gets about `shard_examples` examples. Small shards are repeated to reach `least_steps` steps per epoch.
    """

    classes: int = 2
    dimensions: int = 8
    max_examples: int = 20_000
    shard_examples: int = 2_000
    epochs: int = 3
    least_steps: int = 2_000
    rate: float = 0.2
    seed: int = 0

    def parts(self, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split a flat weight vector into views of the class biases, the output layer and the embeddings."""
        biases, output, embeddings = np.split(
            vector, [self.classes, self.classes * (1 + self.dimensions)]
        )
        return (
            biases,
            output.reshape(self.dimensions, -1),
            embeddings.reshape(-1, self.dimensions),
        )

    def initial(self, num_buckets: int) -> np.ndarray:
        """Return initial weights: a random output layer, and zero embeddings so unseen features add no signal."""
        vector = np.zeros(
            self.classes + (self.classes + num_buckets) * self.dimensions, np.float32
        )
        output = self.parts(vector)[1]
        output[:] = np.random.default_rng(self.seed).normal(
            0, self.dimensions**-0.5, output.shape
        )
        return vector

    def run_epoch(self, vector: np.ndarray, examples: list[tuple], epoch: int) -> None:
        """Update `vector` in place by SGD on (label, buckets, frequencies), decaying the learning rate to zero."""
        biases, output, embeddings = self.parts(vector)
        order = np.random.default_rng([self.seed, epoch]).permutation(
            max(len(examples), self.least_steps)
        )
        for step, index in enumerate(order % len(examples)):
            label, buckets, frequencies = examples[index]
            rows = embeddings.take(buckets, axis=0)
            hidden = frequencies @ rows
            error = _softmax(hidden @ output + biases)
            error[label] -= 1
            error *= self.rate * (1 - (epoch + step / len(order)) / self.epochs)
            # Divide by the squared norm of the frequencies so the update to the mean is independent of feature count.
            embeddings[buckets] = rows - np.outer(
                frequencies, output @ error / max(frequencies @ frequencies, 1e-9)
            )
            output -= np.outer(hidden, error) * self.rate
            biases -= error * self.rate


@dataclass(frozen=True)
class TextClassifier:
    """A trained model: the class `biases`, the `output` layer, and `embeddings` with one row per bucket."""

    features: NgramFeaturizer
    biases: np.ndarray
    output: np.ndarray
    embeddings: np.ndarray


def _build_examples(docs: DataFrame, featurizer: NgramFeaturizer) -> DataFrame:
    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            buckets, frequencies = zip(*featurizer.bags(chunk["text"]), strict=True)
            offsets = lengths_to_offsets(np.array(list(map(len, buckets))))
            list_arrays = [
                to_list_array(np.concatenate(values), offsets)
                for values in (buckets, frequencies)
            ]
            yield pa.record_batch(
                [chunk["draw"], chunk["label"], *list_arrays],
                names=["draw", "label", "buckets", "shares"],
            )

    return docs.withColumn("text", make_valid_utf8("text")).mapInArrow(
        featurize, _EXAMPLE_SCHEMA
    )


def _unpack_examples(batches: Iterator[pa.RecordBatch]) -> list[tuple]:
    """Return a shard's examples sorted by sampling hash, so the result does not depend on input order."""
    examples = {}
    for batch in batches:
        (buckets, offsets), (frequencies, _) = flatten_lists(
            batch["buckets"]
        ), flatten_lists(batch["shares"])
        columns = [
            batch["label"].to_pylist(),
            np.split(buckets, offsets[1:-1]),
            np.split(frequencies, offsets[1:-1]),
        ]
        examples.update(
            zip(batch["draw"].to_pylist(), zip(*columns, strict=True), strict=True)
        )
    return [examples[sample_hash] for sample_hash in sorted(examples)]


def _train_shard(
    training: TrainingConfig,
    epoch: int,
    vector: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> int:
    if examples := _unpack_examples(batches):
        training.run_epoch(vector, examples, epoch)
    return len(examples)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    featurizer: NgramFeaturizer = NgramFeaturizer(),
    training: TrainingConfig = TrainingConfig(),
) -> TextClassifier:
    """Train a classifier on the full texts of `docs`, joined to `labels` on `doc_id`.

    `label_col` holds zero-based class indices. Null, out-of-range and unmatched labels are ignored. Duplicate ids
    use the minimum label and the maximum text. With no examples, the model gives all classes equal probability.
    """
    texts = select_id_and_text(docs)
    vector = training.initial(featurizer.buckets)
    valid_labels = labels.select(
        col("doc_id").cast("long"), col(label_col).try_cast("int").alias("label")
    )
    valid_labels = valid_labels.filter(
        col("label").between(0, training.classes - 1)
    ).join(texts, "doc_id", "left_semi")
    deduped_labels = valid_labels.groupBy("doc_id").agg(F.min("label").alias("label"))
    deduped_labels = deduped_labels.withColumn(
        "draw", xxhash64("doc_id", lit(training.seed))
    )
    sample = materialize(deduped_labels.orderBy("draw").limit(training.max_examples))
    num_shards = max(math.ceil(sample.count() / training.shard_examples), 1)
    sampled_docs = (
        texts.join(broadcast_if_small(sample), "doc_id")
        .groupBy("draw", "label")
        .agg(F.max("text").alias("text"))
    )
    sharded = sampled_docs.repartitionById(
        num_shards, pmod("draw", lit(num_shards)).cast("int")
    )
    with cached(_build_examples(sharded, featurizer)) as examples:
        for epoch in range(training.epochs):
            vector = train_and_average(
                examples, vector, partial(_train_shard, training, epoch)
            )
    return TextClassifier(featurizer, *training.parts(vector))


def classify(docs: DataFrame, model: TextClassifier) -> DataFrame:
    """Add a `probabilities` column with one value per class, computed only from each row's full text.

    A null, empty or blank text has no features and gets the softmax of the class biases. Document ids are not used,
    so they may be null or duplicated. Empty input produces an empty result.
    """
    featurizer, biases = model.features, model.biases
    # Averaging commutes with the output layer, so tasks need only one logit per bucket and class.
    logits = docs.sparkSession.sparkContext.broadcast(model.embeddings @ model.output)

    def predict_probabilities(texts: pa.Array) -> pa.Array:
        probabilities = _softmax(featurizer.means(texts, logits.value) + biases)
        return to_list_array(
            probabilities.ravel(), np.arange(len(texts) + 1) * len(biases)
        )

    return docs.withColumn(
        "probabilities",
        apply_text_udf(predict_probabilities, col("text"), "array<double>"),
    )
