"""Regression fits with no closed form in Spark aggregates. Inputs are monthly counts."""

import numpy as np

from isobeat.functions.statistics import MIN_SPAN

# Standardised measures are treated as collinear if the ratio of their smallest to their largest
# singular value is below this threshold.
_COLLINEARITY_TOLERANCE = 1e-10
_ANGLE_TOLERANCE = 1e-9

# A fit has converged when the next step's log-likelihood gain per incident is below this.
_CONVERGENCE_TOLERANCE = 1e-20
_MAX_NEWTON_STEPS = 200


def median_slope(x: np.ndarray, y: np.ndarray) -> tuple[int, float | None]:
    """Return the number of point pairs with distinct x, and their median (Theil-Sen) slope."""
    dx = np.subtract.outer(x, x)
    dy = np.subtract.outer(y, y)
    is_distinct = dx >= MIN_SPAN
    slopes = dy[is_distinct] / dx[is_distinct]
    return len(slopes), float(np.median(slopes)) if len(slopes) else None


def least_squares(y: np.ndarray, *measures: np.ndarray) -> tuple[float | None, ...]:
    """Fit ordinary least squares and return the intercept, a coefficient per measure and the RMSE.

    Constant measures are excluded and get None. If the fit is rank-deficient, all results are None.
    """
    x = np.column_stack(measures)
    is_varying = np.ptp(x, axis=0) >= MIN_SPAN
    centre = x[:, is_varying].mean(axis=0)
    scale = x[:, is_varying].std(axis=0)
    scaled_x = (x[:, is_varying] - centre) / scale
    centred_y = y - y.mean()
    solution, _, rank, _ = np.linalg.lstsq(
        scaled_x, centred_y, rcond=_COLLINEARITY_TOLERANCE
    )
    if rank < is_varying.sum():
        return (None,) * (len(measures) + 2)
    coefficients = np.full(len(measures), None)
    coefficients[is_varying] = solution / scale
    rmse = np.sqrt(np.mean((centred_y - scaled_x @ solution) ** 2))
    return float(y.mean() - centre @ (solution / scale)), *coefficients, float(rmse)


def poisson_effects(
    stratum: np.ndarray, count: np.ndarray, first: np.ndarray, second: np.ndarray
) -> tuple[float | None, float | None]:
    """Estimate the effects of two measures by Poisson regression with stratum fixed effects.

    Conditional on its total, a stratum's counts are multinomial and its intercept cancels. The
    resulting log-likelihood is concave in the two effects and is maximised with Newton's method.
    """
    _, stratum = np.unique(stratum, return_inverse=True)
    totals = np.bincount(stratum, count)
    x = np.column_stack([first, second])
    x = (
        x
        - (_sum_by_group(stratum, x * count[:, None]) / np.maximum(totals, 1)[:, None])[
            stratum
        ]
    )
    if not _surrounds_origin(x[totals[stratum] > 0]):
        return None, None

    def compute_loss_and_probs(effects: np.ndarray) -> tuple[float, np.ndarray]:
        logits = x @ effects
        max_logits = np.full(len(totals), -np.inf)
        np.maximum.at(max_logits, stratum, logits)
        weights = np.exp(logits - max_logits[stratum])
        weight_sums = np.bincount(stratum, weights)
        return (
            totals @ (max_logits + np.log(weight_sums)),
            weights / weight_sums[stratum],
        )

    effects = np.zeros(2)
    for _ in range(_MAX_NEWTON_STEPS):
        loss, probs = compute_loss_and_probs(effects)
        expected_x = _sum_by_group(stratum, x * probs[:, None])
        deviation = x - expected_x[stratum]
        hessian = deviation.T @ (deviation * (probs * totals[stratum])[:, None])
        step = -np.linalg.solve(hessian, totals @ expected_x)
        if step @ hessian @ step < _CONVERGENCE_TOLERANCE * totals.sum():
            return tuple((effects + step).tolist())
        while compute_loss_and_probs(effects + step)[0] > loss * (1 + 1e-12):
            step /= 2
        effects += step
    raise ArithmeticError("the Poisson fit did not converge")


def _sum_by_group(group: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return np.column_stack([np.bincount(group, column) for column in columns.T])


def _surrounds_origin(vectors: np.ndarray) -> bool:
    """Check that no half-plane contains all vectors; if one does, there is no unique MLE."""
    vectors = np.where(np.abs(vectors) < _ANGLE_TOLERANCE, 0, vectors)
    vectors = vectors[vectors.any(axis=1)]
    if len(vectors) == 0:
        return False
    angles = np.sort(np.arctan2(vectors[:, 1], vectors[:, 0]))
    return (
        np.diff(angles, append=angles[0] + 2 * np.pi).max() < np.pi - _ANGLE_TOLERANCE
    )
