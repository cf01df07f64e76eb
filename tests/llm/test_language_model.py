"""Test the attention model numerically, and validate unigram and model scores with brute force and held-out text."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from assayer.llm import language_model
from assayer.llm.attention import ModelConfig, Network
from assayer.llm.jobs import SCORING_TOKENIZER, language_model_scores
from assayer.llm.language_model import (
    build_vocabulary,
    encode_texts,
    score_texts,
    train_language_model,
)
from assayer.llm.words import Words, lengths_to_offsets
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, words
from tests.support import assert_same_rows, read_rows

DESIGN = ModelConfig(width=4, stride=3, overlap=2, pair_bits=3)
VOCABULARY = 90
END = 89


@pytest.fixture(scope="module")
def network():
    return Network(DESIGN, 1 / np.arange(1, VOCABULARY + 1) ** 2)


@pytest.fixture(scope="module")
def vector(network):
    return np.random.default_rng(0).normal(0, 0.5, len(network.initial(0)))


def _windows(*sequences):
    return DESIGN.windows(
        np.concatenate(sequences),
        lengths_to_offsets(np.array(list(map(len, sequences)))),
        END,
    )


def test_overlapping_windows_include_each_token_once_as_target():
    windows, offsets = _windows([1, 2, 3, 4, END], [END])
    assert windows.tolist() == [
        [END, END, END, 1, 2, 3],
        [1, 2, 3, 4, END, -1],
        [END, END, END, END, -1, -1],
    ]
    assert offsets.tolist() == [0, 2, 3]


def test_next_token_distribution_is_normalised_and_causal(network, vector):
    windows = np.array(
        [[5, 6, 7, 8, token, (token * 7) % VOCABULARY] for token in range(VOCABULARY)]
    )
    log_probs = network.log_probabilities(vector, windows)
    assert np.exp(log_probs[:, 1]).sum() == pytest.approx(1)
    assert np.allclose(log_probs[:, 0], log_probs[0, 0])
    windows[:, 0] = 9
    assert not np.allclose(
        network.log_probabilities(vector, windows), log_probs
    ), "the overlap should be attended to"


def test_gradients_match_finite_differences(network, vector):
    windows, _ = _windows([1, 70, 3, 1, 1, 40, 88, END], [2, END])
    expected = np.zeros_like(vector)
    actual = np.zeros_like(vector)
    for i in range(len(vector) // 2):
        step = (np.arange(len(vector)) == i) * 1e-6
        lower, upper = (
            network.log_probabilities(params, windows).sum()
            for params in (vector - step, vector + step)
        )
        expected[i] = (lower - upper) / 2e-6
    for name, (rows, values) in network.gradients(vector, windows).items():
        network.parts(actual)[name][rows] = values
    assert np.allclose(actual, expected, atol=1e-6)


def test_step_matches_adagrad_update(network, vector):
    windows, _ = _windows([1, 70, 3, 1, 70, 3, END])
    weights, raw_accumulator = np.split(vector, 2)
    state = np.concatenate([weights, raw_accumulator**2 + 1])
    gradient = np.zeros_like(vector)
    for name, (rows, values) in network.gradients(state, windows).items():
        network.parts(gradient)[name][rows] = values
    gradient = gradient[: len(weights)]
    accumulator = raw_accumulator**2 + 1 + gradient**2
    network.step(state, windows, rate=0.3)
    assert np.allclose(
        state,
        np.concatenate([weights - 0.3 * gradient / np.sqrt(accumulator), accumulator]),
    )


def test_attention_learns_dependencies_beyond_last_two_tokens():
    network = Network(ModelConfig(), np.ones(VOCABULARY))
    cues = np.random.default_rng(0).integers(10, 14, 256)
    sequences = np.array([[cue, 1, 2, 3, cue, END] for cue in cues])
    windows, _ = network.design.windows(
        sequences.ravel(), lengths_to_offsets(np.full(len(sequences), 6)), END
    )
    weights = network.initial(0)
    for batch in np.split(windows, 16) * 20:
        network.step(weights, batch, rate=0.3)
    assert np.exp(network.log_probabilities(weights, windows)[:, 4]).min() > 0.8


def _scores(spark, train_rows, rows):
    vocabulary = build_vocabulary(documents(spark, train_rows), SCORING_TOKENIZER)
    weights = train_language_model(
        encode_texts(documents(spark, train_rows), vocabulary), vocabulary
    )
    return score_texts(
        encode_texts(documents(spark, rows), vocabulary), vocabulary, weights
    )


def _unigram_scores(train_rows, rows):
    counts = Counter(
        word for _, text in train_rows for word in [*words(text, lower=True), None]
    )
    denominator = counts.total() + len(counts) + 1
    for doc_id, text in rows:
        frequencies = np.array(
            [counts[word] for word in [*words(text, lower=True), None]]
        )
        yield doc_id, len(frequencies), np.count_nonzero(frequencies), float(
            np.log10((frequencies + 1) / denominator).sum()
        )


def test_unigram_scores_match_reference_for_common_rare_and_unknown_words(
    spark, many_slices, monkeypatch
):
    monkeypatch.setattr(language_model, "COMMON_WORDS", 20)
    rows = [(i, generate_text(i, 40).title()) for i in range(40)] + EDGE_CASE_ROWS
    scores_df = _scores(spark, rows[1::2], rows)
    assert_same_rows(
        scores_df.drop("score"), _unigram_scores(rows[1::2], rows), tolerance=1e-6
    )
    doc_scores = [(row.doc_id, row.score) for row in scores_df.collect()]
    assert all(-math.inf < score < 0 for _, score in doc_scores)
    assert (
        dict(doc_scores)[9001]
        == pytest.approx(dict(doc_scores)[9002])
        == pytest.approx(dict(doc_scores)[9003])
    )


def test_output_tree_counts_include_subwords_of_rare_and_long_words(
    spark, many_slices, monkeypatch
):
    monkeypatch.setattr(language_model, "COMMON_WORDS", 20)
    monkeypatch.setattr(language_model, "Network", lambda _, token_counts: token_counts)
    rows = [(i, generate_text(i, 40).title()) for i in range(40)] + EDGE_CASE_ROWS
    model = build_vocabulary(documents(spark, rows), SCORING_TOKENIZER).shared.value
    token_ids, _ = model.encoder.text_ids(
        Words.of(pa.array([text for _, text in rows]), lower=True)
    )
    np.testing.assert_allclose(model.network, np.bincount(token_ids) + 0.01)


def test_learned_word_order_generalises_to_held_out_texts(spark):
    cycle = "one two three four five six seven eight nine ten".split() * 30
    rows = [(i, " ".join(cycle[i % 10 :])) for i in range(200)]
    shuffled_words = random.Random(0).sample(cycle[:100], 100)
    scores_df = _scores(
        spark, rows, [(1, " ".join(cycle[:100])), (2, " ".join(shuffled_words))]
    )
    ordered, shuffled = scores_df.orderBy("doc_id").collect()
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert (
        ordered.score > ordered.base_score / 4 and shuffled.score < shuffled.base_score
    )


def test_handles_empty_training_and_scoring_inputs(spark):
    assert _scores(spark, [], []).isEmpty()
    assert_same_rows(
        _scores(spark, [], [(1, "a")]),
        [(1, 2, 0, 0.0, -2 * math.log10(50_257))],
        tolerance=1e-4,
    )


def test_job_excludes_held_out_documents_from_training(spark, small):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(small, "documents")]
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    n_train_tokens = sum(len(words(text)) + 1 for _, text in train_rows)
    expected = [
        (
            doc_id,
            doc_id not in dict(train_rows),
            n_tokens,
            n_known,
            n_train_tokens,
            score,
        )
        for doc_id, n_tokens, n_known, score in _unigram_scores(train_rows, rows)
    ]
    assert_same_rows(
        language_model_scores(spark, small).drop("score"), expected, tolerance=1e-6
    )
