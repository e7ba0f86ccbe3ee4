"""Logistic and least-squares regression over a feature layout.

Models are stored as plain coefficients alongside their layout, so they are human-readable and
scoring is a single generated expression over the raw columns.

Logistic regression applies its L2 penalty on unscaled features. This is ill-conditioned for Spark
ML's quasi-Newton solver: it needs dozens of passes, and one feature of very small scale makes it
silently return a wrong model. Newton's method is scale-invariant and needs about seven passes.
Models with more terms than the Hessian's leading block solve for each step by conjugate gradients.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import get, lit

from shelfscore.errors import ConvergenceError, DataError
from shelfscore.functions.numbers import literal_array, logistic, total
from shelfscore.operators.derivatives import Derivatives, Loss, training_rows
from shelfscore.operators.encoding import CONSTANT_POSITION, FeatureLayout
from shelfscore.operators.weights import CLASSES, balanced_weights, require_both_classes

ClassWeight = Mapping[float, float] | str

BALANCED = "balanced"
UNWEIGHTED = dict.fromkeys(CLASSES, 1.0)

# A fit has converged when the predicted decrease in the objective is below this. The tolerance is
# absolute, so a rare category is fitted as precisely in a large table as in a small one.
_CONVERGENCE_TOLERANCE = 1e-9
_MAX_PASSES = 200
# A relative objective increase or a relative curvature below these is treated as rounding error.
_OBJECTIVE_TOLERANCE = 1e-10
_CURVATURE_TOLERANCE = 1e-13
# Relative conjugate gradient tolerances: loose if more Newton steps follow, otherwise near zero.
_ROUGH_STEP, _EXACT_STEP = 1e-4, 1e-18


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one coefficient per feature, on the original feature scale.

    ``objective`` is the value of the training objective at these coefficients.
    """

    layout: FeatureLayout
    coefficients: tuple[float, ...]
    intercept: float
    objective: float

    def response(self) -> Column:
        """Return the prediction of a linear model or the log odds of a logistic model.

        The result is null where a feature is missing and has no fill value.
        """
        terms = [lit(self.intercept)]
        for i in self.layout.single_positions:
            terms.append(self.layout.features[i].column() * self.coefficients[i])
        for positions, level in self.layout.families:
            level_coefficients = [0.0, *[self.coefficients[i] for i in positions]]
            terms.append(get(literal_array(level_coefficients, "array<double>"), level))
        return total(terms)

    def probability(self) -> Column:
        """Return the probability of class 1 under a logistic model."""
        return logistic(self.response())

    def terms(self) -> list[tuple[int, str, float]]:
        """Return each term's position, name and coefficient; the intercept has position -1."""
        features = zip(range(len(self.layout)), self.layout.names, self.coefficients)
        return [(CONSTANT_POSITION, "intercept", self.intercept), *features]

    def to_document(self) -> dict:
        """Serialise the model, including its levels and fill values, to a JSON-compatible dict."""
        return {
            "intercept": self.intercept,
            "coefficients": list(self.coefficients),
            "objective": self.objective,
            **self.layout.to_document(),
        }

    @classmethod
    def from_document(cls, document: Mapping) -> LinearModel:
        """Deserialise a model from the output of ``to_document``."""
        layout = FeatureLayout.from_document(document)
        coefficients = tuple(document["coefficients"])
        return cls(layout, coefficients, document["intercept"], document["objective"])


def fit_logistic(
    frame: DataFrame,
    layout: FeatureLayout,
    label: str,
    class_weight: ClassWeight = UNWEIGHTED,
    penalty: float = 1.0,
    max_passes: int = _MAX_PASSES,
) -> LinearModel:
    """Minimise the weighted sum of log losses plus ``penalty / 2`` times the squared coefficients.

    Labels must be 0 or 1. Features are not scaled, and the intercept is not penalised.
    ``class_weight`` is either a mapping from class to weight or ``BALANCED``.
    """
    with training_rows(frame, layout, label) as rows:
        n_positive = round(rows.n_rows * rows.mean_label)
        class_counts = dict(zip(CLASSES, (rows.n_rows - n_positive, n_positive)))
        require_both_classes(class_counts)
        weights = (
            balanced_weights(class_counts) if class_weight == BALANCED else class_weight
        )
        objective = partial(
            rows.derivatives, loss=_make_log_loss(weights), penalty=penalty
        )
        initial_params = np.zeros(1 + len(layout))
        initial_params[0] = math.log(
            weights[1] * class_counts[1] / (weights[0] * class_counts[0])
        )
        params, min_loss = _minimise(objective, initial_params, max_passes)
    return LinearModel(
        layout, tuple(params[1:].tolist()), rows.intercept(params), min_loss
    )


def fit_least_squares(
    frame: DataFrame, layout: FeatureLayout, label: str
) -> LinearModel:
    """Fit ordinary least squares, preferring small coefficients if the solution is not unique.

    One Newton step solves the normal equations, and one more pass computes the residuals.
    """

    def squared_loss(predicted: np.ndarray, labels: np.ndarray) -> tuple:
        residuals = predicted - labels
        return residuals**2, 2 * residuals, np.full_like(residuals, 2.0)

    with training_rows(frame, layout, label) as rows:
        if rows.n_rows == 0:
            raise DataError("there are no training rows")
        params = np.array([rows.mean_label, *[0.0] * len(layout)])
        params -= _newton_step(rows.derivatives(params, squared_loss), _EXACT_STEP)
        min_loss = rows.derivatives(params, squared_loss).value
    return LinearModel(
        layout, tuple(params[1:].tolist()), rows.intercept(params), min_loss
    )


def _make_log_loss(weights: Mapping[float, float]) -> Loss:
    def loss(logits: np.ndarray, labels: np.ndarray) -> tuple:
        weight = np.where(labels == 1, weights[1], weights[0])
        sign = 1 - 2 * labels
        losses = np.logaddexp(0, sign * logits)
        error_prob = -np.expm1(-losses)
        return (
            weight * losses,
            weight * sign * error_prob,
            weight * error_prob * np.exp(-losses),
        )

    return loss


def _minimise(
    objective: Callable[[np.ndarray], Derivatives], params: np.ndarray, max_passes: int
) -> tuple[np.ndarray, float]:
    """Run Newton's method with step halving; return the optimal parameters and objective value."""
    step, min_loss = np.zeros_like(params), math.inf
    for _ in range(max_passes):
        derivs = objective(params - step)
        if derivs.value > min_loss * (1 + _OBJECTIVE_TOLERANCE):
            step /= 2
            continue
        params = params - step
        min_loss = derivs.value
        step = _newton_step(derivs, _ROUGH_STEP)
        if derivs.gradient @ step / 2 <= _CONVERGENCE_TOLERANCE:
            return params, min_loss
    raise ConvergenceError(f"the logistic fit did not converge in {max_passes} passes")


def _newton_step(derivs: Derivatives, tolerance: float) -> np.ndarray:
    """Solve for the Newton step by preconditioned conjugate gradients.

    The preconditioner uses the Hessian's leading block and diagonal. If the block covers the whole
    Hessian, the first search direction is the solution and no further pass is needed.
    """
    precondition = _build_preconditioner(derivs)
    step = np.zeros_like(derivs.gradient)
    residual = derivs.gradient
    direction = precondition(residual)
    if len(derivs.leading) == len(step):
        return direction
    sq_norm = initial_sq_norm = residual @ direction
    for _ in range(_MAX_PASSES + len(step)):
        if sq_norm <= tolerance * initial_sq_norm:
            return step
        hessian_product = derivs.hessian_times(direction)
        if direction @ hessian_product <= _CURVATURE_TOLERANCE * (
            direction**2 @ derivs.diagonal
        ):
            return step
        step_size = sq_norm / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        z = precondition(residual)
        direction = z + residual @ z / sq_norm * direction
        sq_norm = residual @ z
    raise ConvergenceError("conjugate gradients did not find a Newton step")


def _build_preconditioner(derivs: Derivatives) -> Callable[[np.ndarray], np.ndarray]:
    """Invert the Hessian's scaled leading block and diagonal, ignoring singular directions."""
    scale = np.sqrt(np.where(derivs.diagonal > 0, derivs.diagonal, 1.0))
    scaled_block = derivs.block / np.outer(scale[derivs.leading], scale[derivs.leading])
    inverse = np.linalg.pinv(scaled_block, _CURVATURE_TOLERANCE, hermitian=True)

    def precondition(vector: np.ndarray) -> np.ndarray:
        solution = vector / scale
        solution[derivs.leading] = inverse @ solution[derivs.leading]
        return solution / scale

    return precondition
