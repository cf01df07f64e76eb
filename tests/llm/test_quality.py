"""Test the subword classifier's holdout accuracy and feature averaging parity between training and scoring."""

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from assayer.functions.batches import create_small_dataframe
from assayer.llm.jobs import quality_scores
from assayer.llm.quality import (
    NgramFeaturizer,
    TrainingConfig,
    classify,
    train_classifier,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
)
from tests.support import assert_same_rows, roc_auc, table_to_tuples


def _make_labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, kind int")


def test_scoring_averages_the_same_features_as_training():
    featurizer = NgramFeaturizer(buckets=1000)
    texts = pa.array([text for _, text in EDGE_CASE_ROWS] + ["so so so good", "good"])
    embeddings = np.random.default_rng(0).normal(size=(1000, 3))
    expected = [
        weights @ embeddings[buckets] for buckets, weights in featurizer.bags(texts)
    ]
    assert np.allclose(featurizer.means(texts, embeddings), expected, atol=1e-6)


def test_features_include_whole_word_and_character_ngrams():
    buckets, offsets = NgramFeaturizer(buckets=1 << 30, longest_gram=2).of_vocabulary(
        pa.array(["abé", "abc"])
    )
    assert offsets.tolist() == [0, 10, 20]
    assert len(set(buckets[:10]) & set(buckets[10:])) == len(
        [" ", "a", "b", " a", "ab"]
    )


def test_classifies_unseen_words_by_suffix(spark, many_slices):
    suffixes = ["ing", "ung", "ción"]
    rows = [
        (
            n,
            " ".join(
                f"{word}{n}{suffixes[n % 3]}" for word in generate_text(n, 12).split()
            ),
        )
        for n in range(400)
    ]
    labels = [(n, n % 3) for n in range(300)]
    labels += [
        (0, 0),
        (9001, 0),
        (9002, 0),
        (9007, None),
        (9008, 7),
        (None, 1),
        (5555, 1),
    ]
    docs_df = documents(spark, rows + EDGE_CASE_ROWS)
    config = TrainingConfig(classes=3, max_examples=250, shard_examples=100)
    scored_df = classify(
        docs_df,
        train_classifier(docs_df, _make_labels(spark, labels), "kind", training=config),
    )
    actual = table_to_tuples(scored_df.select("doc_id", "probabilities"))
    assert len(actual) == len(rows + EDGE_CASE_ROWS) and all(
        sum(probs) == pytest.approx(1) for _, probs in actual
    )
    assert all(np.argmax(dict(actual)[n]) == n % 3 for n in range(300, 400))
    assert dict(actual)[9001] == dict(actual)[9002] == dict(actual)[9003]
    assert_extra_columns_preserved(scored_df)


def test_empty_training_set_gives_uniform_probabilities(spark):
    model = train_classifier(documents(spark, []), _make_labels(spark, []), "kind")
    scored_df = classify(documents(spark, [(1, "text"), (2, None)]), model)
    assert_same_rows(scored_df.select("probabilities"), [([0.5, 0.5],)] * 2)
    assert classify(documents(spark, []), model).collect() == []


def test_job_predicts_holdout_labels_without_leakage(spark, medium, tmp_path):
    labels = pd.read_parquet(f"{medium}/labels.parquet")
    is_holdout = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1
    )
    labels.assign(
        quality=labels.quality.where(~is_holdout, 1 - labels.quality)
    ).to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium}/documents.parquet")
    holdout = quality_scores(spark, str(tmp_path)).toPandas().merge(labels[is_holdout])
    assert (
        holdout.held_out.all() and (holdout.predicted == (holdout.score >= 0.5)).all()
    )
    assert (holdout.predicted == holdout.quality).mean() > 0.97 and roc_auc(
        holdout.quality, holdout.score
    ) > 0.99
