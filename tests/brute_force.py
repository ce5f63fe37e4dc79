"""Brute-force reference implementations for validating the library's optimized algorithms."""

import numpy as np


def pairwise_auc(targets, scores) -> float:
    targets = np.asarray(targets, bool)
    scores = np.asarray(scores)
    return float((np.sign(scores[targets][:, None] - scores[~targets]).mean() + 1) / 2)


def f1_score(targets, scores) -> float:
    targets = np.asarray(targets, bool)
    predictions = np.asarray(scores) >= 0.5
    return 2 * (targets & predictions).sum() / max(targets.sum() + predictions.sum(), 1)


def predict_probabilities(features, weights, intercept) -> np.ndarray:
    return np.exp(
        -np.logaddexp(
            0, -(np.asarray(features, float) @ np.asarray(weights) + intercept)
        )
    )


def logistic_objective(features, targets, weights, intercept, c=1.0) -> float:
    margins = (np.asarray(features, float) @ np.asarray(weights) + intercept) * (
        2 * np.asarray(targets) - 1
    )
    return c * np.logaddexp(0, -margins).sum() + np.square(weights).sum() / 2


def fit_reference_logistic(features, targets, c=1.0) -> tuple[np.ndarray, float]:
    """Return weights and intercept fitted in memory by damped iteratively reweighted least squares (IRLS)."""
    design = np.column_stack([np.asarray(features, float), np.ones(len(targets))])
    ridge = np.diag([1 / c] * (design.shape[1] - 1) + [1e-12])
    coefficients = np.zeros(design.shape[1])
    for _ in range(200):
        p = predict_probabilities(design, coefficients, 0)
        gradient = design.T @ (p - np.asarray(targets)) + ridge @ coefficients
        coefficients -= 0.25 * np.linalg.solve(
            design.T * (p * (1 - p)) @ design + ridge, gradient
        )
    return coefficients[:-1], coefficients[-1]


def assert_rank_within(values, estimate, quantile, error) -> None:
    values = np.asarray(values)
    assert values.min() - 1e-9 <= estimate <= values.max() + 1e-9
    assert (values < estimate - 1e-9).sum() <= (quantile + error) * len(values) + 1
    assert (values <= estimate + 1e-9).sum() >= (quantile - error) * len(values) - 1
