"""Numerical routines for L2-regularised logistic regression, used inside Spark tasks.

A coefficient vector holds the weights followed by the intercept. A design matrix has one row per
coefficient and one column per observation. The objective is the weighted log loss plus half the
sum of squared weights.
"""

import json
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# In-memory and distributed fits both converge when a step's predicted decrease is below this fraction of the objective.
TOLERANCE = 1e-10


def build_design_matrix(
    table: pa.RecordBatch | pa.Table, features: tuple[str, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the design matrix and the targets."""
    matrix = np.vstack(
        [*(table[name].to_numpy() for name in features), np.ones(table.num_rows)]
    )
    return matrix, table["target"].to_numpy()


def fit_in_memory(
    matrix: np.ndarray,
    targets: np.ndarray,
    row_weights: np.ndarray | float,
    max_iterations: int,
) -> tuple[np.ndarray, float, np.ndarray]:
    """Return the fitted coefficients, their objective, and the whitening matrix that maps the Hessian to the identity.

    An error code among unscaled levels creates a sharp bend in the loss, which a plain Newton step misses
    and which makes the Hessian ill-conditioned. Hence the exact line search and the QR factorisation.
    """
    ridge = _ridge_mask(len(matrix))
    trial, best_fit = np.zeros(len(matrix)), None
    for _ in range(max_iterations):
        margins = trial @ matrix
        losses, residuals, curvatures = (
            row_weights * terms for terms in _row_loss_terms(margins, targets)
        )
        objective = float(losses.sum() + ridge @ trial**2 / 2)
        if best_fit and objective >= best_fit[1]:
            break
        r_factor = np.linalg.qr(
            np.vstack([(matrix * np.sqrt(curvatures)).T, np.diag(ridge + 1e-9)]),
            mode="r",
        )
        whitening = np.linalg.inv(r_factor).T
        best_fit = trial, objective, whitening
        gradient = whitening @ (matrix @ residuals + ridge * trial)
        if gradient @ gradient / 2 <= TOLERANCE * objective:
            break
        trial = _line_search(
            matrix, targets, row_weights, trial, -whitening.T @ gradient
        )
    return best_fit


def loss_terms(
    matrix: np.ndarray,
    targets: np.ndarray,
    coefficients: np.ndarray,
    whitening: np.ndarray,
) -> np.ndarray:
    """Return the log loss and its whitened gradient and Hessian as one vector that can be summed across partitions."""
    losses, residuals, curvatures = _row_loss_terms(coefficients @ matrix, targets)
    whitened = whitening @ matrix
    return np.concatenate(
        [
            [losses.sum()],
            whitened @ residuals,
            (whitened * curvatures @ whitened.T).ravel(),
        ]
    )


class NewtonSearch:
    """A warm-started, damped Newton solver. Call ``advance`` with the ``loss_terms`` at ``trial`` until ``done``.

    ``objective`` is always the exact value at ``best``, with the loss weighted by ``c``.
    """

    def __init__(
        self, start: np.ndarray, whitening: np.ndarray, c: float, max_iterations: int
    ):
        self.trial = self.best = start
        self.whitening = whitening
        self.objective = np.inf
        self.done = False
        self._c = c
        self._iterations_left = max_iterations
        self._step = np.zeros(len(start))
        self._slope = 0.0

    def advance(self, terms: np.ndarray) -> None:
        size, whitening = len(self.trial), self.whitening
        ridge = _ridge_mask(size)
        (loss,), gradient, hessian = np.split(self._c * terms, [1, size + 1])
        objective = float(loss + ridge @ self.trial**2 / 2)
        gradient = gradient + whitening @ (ridge * self.trial)
        if objective < self.objective:
            self._step = np.linalg.lstsq(
                hessian.reshape(size, size) + whitening * ridge @ whitening.T, -gradient
            )[0]
            self.best, self.objective, self._slope = (
                self.trial,
                objective,
                gradient @ self._step,
            )
        elif np.isfinite(objective):
            # The step overshot a bend in the loss. Backtrack to where the tangents at its endpoints intersect.
            end_slope = gradient @ self._step
            damping = np.clip(
                (self.objective - objective + end_slope) / (end_slope - self._slope),
                1e-12,
                0.9,
            )
            self._step, self._slope = damping * self._step, damping * self._slope
        else:
            raise ValueError(
                "the logistic loss is not finite; check the features for extreme values"
            )
        self.trial = self.best + whitening.T @ self._step
        self._iterations_left -= 1
        self.done = (
            -self._slope / 2 <= TOLERANCE * self.objective or self._iterations_left <= 0
        )

    def to_json(self) -> str:
        """Serialize the full solver state so that it can be stored in a table between passes."""
        return json.dumps(vars(self), default=lambda value: value.tolist())

    @classmethod
    def from_json(cls, state: str) -> "NewtonSearch":
        search = cls.__new__(cls)
        for name, value in json.loads(state).items():
            setattr(search, name, np.array(value) if isinstance(value, list) else value)
        return search


def _ridge_mask(size: int) -> np.ndarray:
    """Return a mask of the penalised coefficients: all but the intercept."""
    return np.append(np.ones(size - 1), 0.0)


def _row_loss_terms(
    margins: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's loss and its first and second derivatives with respect to the margin."""
    pos_loss = np.logaddexp(0, -margins)
    neg_loss = np.logaddexp(0, margins)
    return (
        np.where(targets == 1, pos_loss, neg_loss),
        np.exp(-pos_loss) - targets,
        np.exp(-pos_loss - neg_loss),
    )


def _line_search(
    matrix: np.ndarray,
    targets: np.ndarray,
    row_weights: np.ndarray | float,
    start: np.ndarray,
    step: np.ndarray,
) -> np.ndarray:
    """Use bisection to find the point along ``step`` where the slope of the objective is close to zero."""
    margins = start @ matrix
    margin_deltas = step @ matrix
    penalised_step = _ridge_mask(len(step)) * step

    def compute_slope(step_size: float) -> float:
        residuals = (
            1 + np.tanh((margins + step_size * margin_deltas) / 2)
        ) / 2 - targets
        return row_weights * residuals @ margin_deltas + penalised_step @ (
            start + step_size * step
        )

    slope_tolerance, lower, upper, step_size = (
        abs(compute_slope(0)) / 100,
        0.0,
        np.inf,
        1.0,
    )
    for _ in range(100):
        slope = compute_slope(step_size)
        if abs(slope) <= slope_tolerance:
            break
        lower, upper = (step_size, upper) if slope < 0 else (lower, step_size)
        step_size = min(2 * step_size, (lower + upper) / 2)
    return start + step_size * step
