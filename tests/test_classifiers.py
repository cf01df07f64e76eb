"""Test PCA, the wine classifiers, passenger feature vectors and model persistence."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from assayer.models.base import load_model, save_model
from assayer.models.preparation import SparseOneHotEncoder
from assayer.plans.passengers.features import FEATURES, passenger_features
from assayer.plans.wines import quality
from assayer.sources.schemas import WINE_MEASUREMENTS
from tests.plain_models import fit_softmax, softmax
from tests.support import assert_same_rows, stored, table_to_tuples, write_source


def _compute_wine_pca(source):
    wines = pd.read_parquet(f"{source}/wines.parquet").dropna(subset=WINE_MEASUREMENTS)
    values = wines[list(WINE_MEASUREMENTS)].to_numpy()
    scaled = (values - values.mean(axis=0)) / values.std(axis=0)
    _, singular_values, components = np.linalg.svd(scaled, full_matrices=False)
    components *= np.sign(
        [component[np.abs(component).argmax()] for component in components]
    )[:, None]
    bands = np.array(
        [str(1 + (q > 3) + (q > 6)) if 1 <= q <= 10 else None for q in wines.quality]
    )
    return (
        wines.wine_id.to_numpy(),
        bands,
        scaled @ components[:8].T,
        singular_values**2 / (singular_values**2).sum(),
    )


def test_pca_matches_numpy_svd(spark, source):
    wine_ids, _, projections, variance_ratios = _compute_wine_pca(source)
    assert_same_rows(
        quality.wine_pca_projection(spark, source),
        zip(wine_ids, projections.tolist(), strict=True),
        1e-8,
    )
    cutoff_index = np.argmax(variance_ratios.cumsum() >= 0.9)
    expected = [
        (i + 1, ratio, variance_ratios.cumsum()[i], i <= cutoff_index)
        for i, ratio in enumerate(variance_ratios)
    ]
    assert_same_rows(quality.wine_pca_variance(spark, source), expected)


def test_constant_features_have_no_principal_components(spark, tmp_path):
    wines = [
        {"wine_id": wine_id, **dict.fromkeys(WINE_MEASUREMENTS, 0.1)}
        for wine_id in range(3)
    ]
    source = write_source(tmp_path, wines=wines)
    assert quality.wine_pca_variance(spark, source).isEmpty()
    assert_same_rows(
        quality.wine_pca_projection(spark, source),
        [(wine_id, [0.0] * 8) for wine_id in range(3)],
    )


def _softmax_scores(x, known, bands):
    weights = fit_softmax(known, bands)
    return x @ weights[:, 1:].T + weights[:, 0]


def _naive_bayes_scores(x, known, bands):
    class_scores = []
    for band in np.unique(bands):
        class_samples = known[bands == band]
        variances = class_samples.var(axis=0) + 1e-9 * known.var(axis=0).max()
        deviance = np.log(variances) + (x - class_samples.mean(axis=0)) ** 2 / variances
        class_scores.append(math.log(len(class_samples)) - deviance.sum(axis=1) / 2)
    return np.column_stack(class_scores)


@pytest.mark.parametrize(
    ("job", "log_scores", "tolerance"),
    [
        (quality.wine_softmax, _softmax_scores, 1e-5),
        (quality.wine_naive_bayes, _naive_bayes_scores, 1e-8),
    ],
)
def test_class_probabilities_match_reference(spark, source, job, log_scores, tolerance):
    wine_ids, bands, x, _ = _compute_wine_pca(source)
    p = softmax(log_scores(x, x[pd.notna(bands)], bands[pd.notna(bands)]))
    expected = [
        (wine_id, band, *row, str(row.argmax() + 1))
        for wine_id, band, row in zip(wine_ids, bands, p, strict=True)
    ]
    assert_same_rows(job(spark, source), expected, tolerance)


def test_kernel_svm_accuracy_is_comparable_to_softmax(spark, medium):
    wine_ids, bands, x, _ = _compute_wine_pca(medium)
    result = (
        quality.wine_kernel_svm(spark, medium)
        .toPandas()
        .set_index("wine_id")
        .loc[wine_ids[pd.notna(bands)]]
    )
    x = x[pd.notna(bands)]
    bands = bands[pd.notna(bands)]
    is_holdout = result.held_out.to_numpy()
    assert is_holdout.sum() == math.ceil(len(x) / 4) and np.allclose(
        result.gamma, 1 / (8 * x[~is_holdout].var())
    )
    softmax_predictions = (_softmax_scores(x, x, bands).argmax(axis=1) + 1).astype(str)
    assert (result.prediction == bands)[is_holdout].mean() >= (
        softmax_predictions == bands
    )[is_holdout].mean() - 0.02


def test_single_row_input_gives_null_predictions(spark, tmp_path):
    source = write_source(
        tmp_path,
        wines=[{"wine_id": 1, **dict.fromkeys(WINE_MEASUREMENTS, 0.1), "quality": 5}],
    )
    assert [
        row.prediction for row in quality.wine_model_comparison(spark, source).collect()
    ] == [None] * 4


def test_all_wine_models_beat_majority_class_baseline(spark, medium, tmp_path):
    result = quality.wine_model_comparison(spark, medium, str(tmp_path)).toPandas()
    assert set(result.model_name) == {"logistic", "forest", "naive_bayes", "svm"}
    assert (result.groupby("wine_id").held_out.agg(["size", "nunique"]) == [4, 1]).all(
        axis=None
    )
    for _, holdout in result[result.held_out].groupby("model_name"):
        assert np.allclose(
            holdout.accuracy, (holdout.prediction == holdout.band).mean()
        )
        assert (
            holdout.accuracy.iloc[0] > holdout.band.value_counts(normalize=True).max()
        )
    assert all(
        stored(tmp_path, name)
        for name in ("band_counts", "component_variance", "confusion_matrix")
    )


def _make_three_class_df(spark):
    columns = [
        "id % 17 / 4 AS x",
        "hash(id) % 50 AS y",
        "int((id % 17 + pmod(hash(id, 1), 9)) / 9) AS label",
    ]
    return spark.range(900, numPartitions=1).selectExpr("id", *columns)


def test_categories_beyond_max_levels_share_overflow_buckets(spark, tmp_path):
    ticket_expr = (
        "CASE WHEN id < 20 THEN 'crew' WHEN id < 170 THEN string(id % 30) END AS ticket"
    )
    df = spark.range(200).selectExpr(ticket_expr)
    model = Pipeline(
        stages=[SparseOneHotEncoder(["ticket"], min_count=5, max_levels=1)]
    ).fit(df)
    save_model(spark, model, f"{tmp_path}/model")
    vectors = dict(load_model(spark, f"{tmp_path}/model").transform(df).collect())
    assert vectors == dict(model.transform(df).collect())
    assert (
        vectors.pop("crew").indices.tolist() == [0]
        and vectors.pop(None).numNonzeros() == 0
    )
    assert all(
        vector.values.tolist() == [1.0] and vector[0] == 0 and vector.size == 257
        for vector in vectors.values()
    )
    assert len({vector.indices[0] for vector in vectors.values()}) > 20


def test_written_vectors_preserve_feature_order(spark, small, tmp_path):
    feature_rows = passenger_features(
        spark, small, str(tmp_path), constant=True
    ).collect()
    vector_rows = spark.read.parquet(f"{tmp_path}/vectors").collect()
    vectors = {row.passenger_id: list(row.features.toArray()) for row in vector_rows}
    assert vectors == {
        row.passenger_id: [1.0, *[row[name] for name in FEATURES]]
        for row in feature_rows
    }
