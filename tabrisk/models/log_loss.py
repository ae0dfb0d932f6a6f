"""Newton solver for logistic regression, taking one step per pass over the data.

MLlib needs tens to hundreds of passes per configuration. This solver needs about eight, and any
number of configurations can share them. With an L1 penalty it takes proximal Newton steps, which
minimise a quadratic approximation of the loss plus the exact penalty (Lee, Sun and Saunders, 2014).
"""

from __future__ import annotations

import logging
from functools import partial

import numpy as np

from tabrisk.models.passes import Solver

log = logging.getLogger("tabrisk")

# Relative increase of the Hessian's diagonal, which keeps steps finite for collinear features.
_DAMPING = 1e-12

_ROUNDING_ERROR = 1e-10
_CHANGES_PER_COEFFICIENT = 20


def log_loss_solver(
    num_features: int, use_l1: bool, tolerance: float, max_passes: int
) -> Solver:
    """Solve for ``num_features`` coefficients followed by the intercept.

    Minimises the cost-weighted sum of log-losses plus a penalty, to a relative ``tolerance``. The
    penalty is the coefficients' L1 norm if ``use_l1``, otherwise half their squared L2 norm.
    """
    penalty_mask = np.append(np.ones(num_features), 0)
    solution = np.zeros(num_features + 1)
    step = np.zeros(num_features + 1)
    objective = np.inf

    def penalty(at: np.ndarray) -> float:
        return (np.abs(at) if use_l1 else at**2 / 2) @ penalty_mask

    for _ in range(max_passes):
        candidate = solution + step
        (loss,), gradient, hessian = np.split(
            (yield partial(_block_sums, at=candidate)), [1, num_features + 2]
        )
        if loss + penalty(candidate) > objective * (1 + _ROUNDING_ERROR):
            step = step / 2
            continue

        solution = candidate
        objective = loss + penalty(candidate)
        hessian = hessian.reshape(num_features + 1, -1) * (
            1 + _DAMPING * np.eye(num_features + 1)
        )
        if use_l1:
            step = (
                _solve_lasso(
                    hessian, gradient - hessian @ solution, solution, penalty_mask
                )
                - solution
            )
        else:
            step = -np.linalg.solve(
                hessian + np.diag(penalty_mask), gradient + penalty_mask * solution
            )
        predicted_objective = (
            loss + (gradient + hessian @ step / 2) @ step + penalty(solution + step)
        )
        if objective - predicted_objective <= tolerance * objective:
            return solution + step
    log.warning("the logistic regression had not converged after %d passes", max_passes)
    return solution


def _block_sums(signed: np.ndarray, costs: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Return a block's loss, gradient and Hessian as one flat array."""
    margins = signed @ at
    odds = np.exp(-np.abs(margins))
    loss = (np.log1p(odds) + np.maximum(-margins, 0)) @ costs
    error_probs = np.where(margins > 0, odds, 1) / (1 + odds)
    scaled = signed * (np.sqrt(costs * odds) / (1 + odds))[:, None]
    return np.concatenate(
        [[loss], -(costs * error_probs) @ signed, (scaled.T @ scaled).ravel()]
    )


def _solve_lasso(
    hessian: np.ndarray,
    linear_term: np.ndarray,
    x0: np.ndarray,
    penalty_mask: np.ndarray,
) -> np.ndarray:
    """Return the x minimising x'(hessian x / 2 + linear_term) plus the masked L1 penalty.

    Uses an active-set method: with signs fixed, the problem is a linear system. A coefficient
    leaves the active set when it would change sign, and enters when its gradient exceeds the penalty.
    """
    x, signs = x0, np.sign(x0) * penalty_mask
    for _ in range(_CHANGES_PER_COEFFICIENT * len(x0)):
        active = (signs != 0) | (penalty_mask == 0)
        target = np.zeros(len(x0))
        target[active] = np.linalg.solve(
            hessian[np.ix_(active, active)], -(linear_term + signs)[active]
        )
        sign_flips = np.flatnonzero(target * signs < 0)
        if len(sign_flips):
            step_sizes = x[sign_flips] / (x - target)[sign_flips]
            x = x + step_sizes.min() * (target - x)
            leaving_index = sign_flips[step_sizes.argmin()]
            x[leaving_index] = signs[leaving_index] = 0
            continue
        x = target
        gradient = (hessian @ target + linear_term) * ~active
        entering_index = np.abs(gradient).argmax()
        if abs(gradient[entering_index]) <= 1 + _ROUNDING_ERROR:
            break
        signs[entering_index] = -np.sign(gradient[entering_index])
    return x
