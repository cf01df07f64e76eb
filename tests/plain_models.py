"""Single-machine reference implementations used to validate the distributed models."""

import numpy as np

from assayer.plans.passengers.sql import PASSENGER_FEATURES
from tests.support import run_sql


def passenger_table(source):
    df = run_sql(source, PASSENGER_FEATURES).to_pandas().sort_values("passenger_id")
    return df.assign(fare_squared=df.fare**2)


def labelled_table(source):
    df = passenger_table(source).query("survived in (0, 1)").astype({"survived": int})
    ids_by_class = df.groupby("survived").passenger_id
    return df.assign(
        fold=10 * ids_by_class.cumcount() // ids_by_class.transform("size")
    )


def design(df, feature_cols):
    return np.column_stack([np.ones(len(df)), df[list(feature_cols)].to_numpy(float)])


def sigmoid(logits):
    return 1 / (1 + np.exp(-logits))


def fit_logistic(df, feature_cols, l2_penalty=0.0):
    """Fit logistic regression by iteratively reweighted least squares and return the weights, intercept first."""
    x = design(df, feature_cols)
    y = df.survived.to_numpy()
    ridge = np.sqrt(l2_penalty) * np.eye(x.shape[1])[1:]
    weights = np.zeros(x.shape[1])
    for _ in range(14):
        p = sigmoid(x @ weights)
        std = np.sqrt(p * (1 - p)).clip(1e-12)
        target = np.concatenate(
            [std * (x @ weights) + (y - p) / std, np.zeros(len(ridge))]
        )
        weights = np.linalg.lstsq(np.vstack([x * std[:, None], ridge]), target)[0]
    return weights


def fit_softmax(x, labels):
    """Fit softmax regression with C=1 by Newton's method and return the weights, intercept first."""
    x = np.column_stack([np.ones(len(x)), x])
    y = labels[:, None] == np.unique(labels)
    weights = np.zeros((y.shape[1], x.shape[1]))
    ridge = np.tile(np.arange(x.shape[1]) > 0, y.shape[1]).astype(float)
    for _ in range(20):
        p = softmax(x @ weights.T)
        jacobian = p[:, :, None] * (np.eye(y.shape[1]) - p[:, None, :])
        hessian = np.einsum("nab,ni,nj->aibj", jacobian, x, x).reshape(
            weights.size, -1
        ) + np.diag(ridge)
        gradient = ((p - y).T @ x).ravel() + ridge * weights.ravel()
        weights -= np.linalg.lstsq(hessian, gradient, rcond=1e-12)[0].reshape(
            weights.shape
        )
    return weights


def softmax(logits):
    scores = np.exp(logits - logits.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def compute_boosted_margins(x, y, params):
    """Return training margins from second-order gradient boosting with exact greedy splits."""

    def soft_threshold(g):
        return np.sign(g) * max(abs(g) - params.reg_alpha, 0)

    def score_node(mask):
        return soft_threshold(gradient[mask].sum()) ** 2 / (
            hessian[mask].sum() + params.reg_lambda
        )

    def grow_tree(mask, depth):
        best_gain = max(params.gamma, 1e-6)
        best_split = None
        for column in x.T if depth < params.max_depth else []:
            for threshold in np.unique(column[mask])[1:]:
                children = mask & (column < threshold), mask & (column >= threshold)
                gain = (
                    score_node(children[0]) + score_node(children[1]) - score_node(mask)
                )
                if (
                    gain > best_gain + 1e-9
                    and min(hessian[child].sum() for child in children)
                    >= params.min_child_weight
                ):
                    best_gain, best_split = gain, children
        if best_split:
            return grow_tree(best_split[0], depth + 1) + grow_tree(
                best_split[1], depth + 1
            )
        return (
            mask
            * -soft_threshold(gradient[mask].sum())
            / (hessian[mask].sum() + params.reg_lambda)
        )

    margins = np.zeros(len(y))
    for _ in range(params.trees):
        gradient, hessian = sigmoid(margins) - y, sigmoid(margins) * sigmoid(-margins)
        margins = margins + params.learning_rate * grow_tree(
            np.ones(len(y), dtype=bool), 0
        )
    return margins
