"""Minimize the SVM objective with a few aggregations over the training data.

MLlib's ``LinearSVC`` applies a solver for smooth objectives to the non-smooth hinge loss, which
takes hundreds of passes and can stall more than 1% above the optimum. This solver uses a smoothed
hinge loss and gradually reduces the smoothing. Each pass aggregates the statistics for one Newton
step (following Chapelle, 2007), and convergence takes about ten passes.
"""

from __future__ import annotations

import logging
from functools import partial

import numpy as np

from tabrisk.models.passes import Solver

log = logging.getLogger("tabrisk")

# Line search: each pass evaluates the loss at these step sizes in case the full step overshoots.
_STEP_SIZES = np.append(0.5 ** np.arange(16), 0)

# Reduce the smoothing by this factor once a step's expected gain at the current level is small.
_SMOOTHING_REDUCTION_FACTOR = 4
_CONVERGENCE_THRESHOLD = 0.02

# Identical trials (as in the first pass) can differ by this relative error; it is not an overshoot.
_ROUNDING_ERROR = 1e-12


def hinge_solver(num_features: int, tolerance: float, max_passes: int) -> Solver:
    """Solve for ``num_features`` coefficients followed by the intercept.

    Minimizes half the squared L2 norm of the coefficients plus the cost-weighted sum of hinge
    losses, to a relative error of about ``tolerance`` in the objective.
    """
    penalty_mask = np.append(np.ones(num_features), 0)
    solution = np.zeros(num_features + 1)
    step = np.zeros(num_features + 1)
    smoothing, last_objective = 1.0, np.inf
    for _ in range(max_passes):
        trials = solution + np.outer(_STEP_SIZES, step)
        sums = yield partial(_block_sums, trials=trials, rounding=smoothing)
        (hinge_loss,), losses, loss_grad, next_loss_grad, hessian = np.split(
            sums, np.cumsum([1, len(trials), num_features + 1, num_features + 1])
        )
        penalties = trials**2 @ penalty_mask / 2
        trial_objectives = losses + penalties
        gains = trial_objectives[-1] - trial_objectives
        if gains[0] < gains.max() / 2 - _ROUNDING_ERROR * trial_objectives[-1]:
            step *= _STEP_SIZES[gains.argmax()]
            continue

        solution = trials[0]
        objective = hinge_loss + penalties[0]
        hessian = hessian.reshape(num_features + 1, -1) + np.diag(penalty_mask)
        gradient = penalty_mask * solution + loss_grad
        step = -np.linalg.solve(hessian, gradient)
        if (
            -gradient @ step / 2
            <= max(tolerance, _CONVERGENCE_THRESHOLD * smoothing**2) * objective
        ):
            if abs(last_objective - objective) <= tolerance * objective:
                return solution
            smoothing = smoothing / _SMOOTHING_REDUCTION_FACTOR
            last_objective = objective
            step = -np.linalg.solve(hessian, penalty_mask * solution + next_loss_grad)
    log.warning("the SVM had not converged after %d passes", max_passes)
    return solution


def _block_sums(
    signed: np.ndarray, costs: np.ndarray, trials: np.ndarray, rounding: float
) -> np.ndarray:
    """Compute a block's smoothed loss at every trial point. At the first, also compute the exact
    hinge loss, the gradients at the current and next smoothing levels, and the Hessian.

    ``rounding`` is the smoothing parameter: a row with margin violation ``u`` has a smoothed loss
    of ``(u + sqrt(u**2 + rounding**2)) / 2``.
    """
    trial_violations = 1 - trials @ signed.T
    roots = np.sqrt(trial_violations**2 + rounding**2)
    violations = trial_violations[0]
    hessian_factor = (
        signed * np.sqrt(costs * rounding**2 / (2 * roots[0] ** 3))[:, None]
    )
    return np.concatenate(
        [
            [np.maximum(violations, 0) @ costs],
            (trial_violations + roots) @ costs / 2,
            -(costs * (1 + violations / roots[0]) / 2) @ signed,
            -(
                costs
                * (
                    1
                    + violations
                    / np.hypot(violations, rounding / _SMOOTHING_REDUCTION_FACTOR)
                )
                / 2
            )
            @ signed,
            (hessian_factor.T @ hessian_factor).ravel(),
        ]
    )
