"""Compare passenger survival logistic regressions, diagnostics and validation with NumPy references."""

import logging
import math

import numpy as np
import pandas as pd
import pytest
from assayer.plans.passengers.features import (
    FEATURES,
    passenger_holdout_split,
    passenger_stratified_folds,
)
from tests.plain_models import design, fit_logistic, labelled_table, sigmoid
from tests.support import assert_same_rows, table_to_tuples


def _compute_coefficient_stats(table, features):
    x = design(table, features)
    coefficients = fit_logistic(table, features)
    p = sigmoid(x @ coefficients)
    std_errors = np.sqrt(np.diag(np.linalg.inv((x.T * p * (1 - p)) @ x)))
    return [
        (coef, se, coef / se, math.erfc(abs(coef / se) / math.sqrt(2)))
        for coef, se in zip(coefficients, std_errors, strict=True)
    ]


@pytest.fixture(scope="module")
def fitted(medium):
    table = labelled_table(medium)
    x, y = design(table, FEATURES), table.survived
    p = sigmoid(x @ fit_logistic(table, FEATURES))
    pearson = (y - p) / np.sqrt(p * (1 - p))
    deviance = (2 * y - 1) * np.sqrt(-2 * np.log(np.where(y, p, 1 - p)))
    leverage = (np.linalg.qr(x * np.sqrt(p * (1 - p))[:, None])[0] ** 2).sum(axis=1)
    return table.assign(
        probability=p,
        log_odds=np.log(p / (1 - p)),
        pearson_residual=pearson,
        deviance_residual=deviance,
        deviance_z=(deviance - deviance.mean()) / deviance.std(ddof=0),
        leverage=leverage,
        cooks_d=pearson**2 * leverage / (13 * (1 - leverage) ** 2),
        std_resid=abs(pearson - pearson.mean()) / pearson.std(ddof=0),
    )


def _assert_columns_equal(result_df, expected, tolerance=1e-7):
    assert_same_rows(
        result_df, list(expected[result_df.columns].itertuples(index=False)), tolerance
    )


@pytest.fixture(scope="module")
def degenerate(spark):
    columns = [
        "id % 7 AS `a.1`",
        "id % 5 AS b",
        "id % 7 + id % 5 AS total",
        "0.1D AS fixed",
        "id % 3 AS free",
    ]
    return spark.range(210).selectExpr(
        *columns, "int(hash(id) > 0) AS noisy", "int(id % 7 > 3) AS separated"
    )


def test_holdout_split_and_stratified_folds(spark, source):
    table = labelled_table(source)
    splits = passenger_holdout_split(spark, source).toPandas()
    assert sorted(splits.passenger_id) == list(table.passenger_id)
    assert (splits.role == "test").sum() == math.ceil(len(table) / 5)
    folds_df = passenger_stratified_folds(spark, source)
    _assert_columns_equal(
        folds_df.drop("shuffled_fold"), table.assign(ordered_fold=table.fold)
    )
    assert (
        np.ptp(
            folds_df.toPandas().groupby(["survived", "shuffled_fold"]).size().unstack(),
            axis=1,
        ).max()
        <= 1
    )
