"""Calibrate classifier margins into probabilities with Platt scaling (Platt, 1999)."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.missing import is_finite
from tabrisk.functions.scores import is_binary_label, sigmoid
from tabrisk.operators.examples import ClassCounts
from tabrisk.operators.joins import broadcast_if_small
from tabrisk.runtime.storage import checkpoint

# Newton's method converges quadratically: the remaining error is about the last step squared.
_STEP_TOLERANCE = 1e-5
_MAX_PASSES = 100
_RIDGE = 1e-12


class Sigmoid(NamedTuple):
    """The probability of class 1 is ``1 / (1 + exp(-(slope * margin + intercept)))``."""

    slope: float = 1.0
    intercept: float = 0.0


def fit_sigmoid(margins: DataFrame, counts: ClassCounts) -> Sigmoid:
    """Fit an unregularized sigmoid to the ``label`` and out-of-fold ``margin`` columns.

    Targets are smoothed away from 0 and 1 to keep the slope finite for separable classes.
    """
    pos_target = (counts.positives + 1) / (counts.positives + 2)
    neg_target = 1 / (counts.negatives + 2)
    train_df = margins.select(
        array_to_vector(F.array("margin")).alias("features"),
        F.when(F.col("label") == 1, pos_target).otherwise(neg_target).alias("label"),
    )
    regression = GeneralizedLinearRegression(family="binomial", maxIter=100, tol=1e-8)
    model = regression.fit(checkpoint(train_df))
    return Sigmoid(float(model.coefficients[0]), model.intercept)


def fit_sigmoids(out_of_fold: DataFrame) -> DataFrame:
    """Fit ``slope`` and ``intercept`` for each ``model`` with both classes and varying margins.

    Each pass computes the Newton steps for all models in a single aggregation. A step that
    increases a model's loss is halved and retried.
    """
    valid_df = out_of_fold.where(is_binary_label("label") & is_finite(F.col("margin")))
    valid_df = valid_df.select("model", "label", "margin")
    state_df = checkpoint(_init_solver_state(valid_df))
    num_models = state_df.count()
    for _ in range(_MAX_PASSES):
        not_converged = F.abs("slope_step") + F.abs("level_step") > _STEP_TOLERANCE
        if state_df.where(not_converged).isEmpty():
            break
        joined_df = valid_df.join(broadcast_if_small(state_df, num_models), "model")
        state_df = checkpoint(_newton_pass(joined_df, state_df.columns))
    slope = (F.col("slope") + F.col("slope_step")) / F.col("spread")
    intercept = F.col("level") + F.col("level_step") - slope * F.col("centre")
    fitted_df = state_df.select(
        "model", slope.alias("slope"), intercept.alias("intercept")
    )
    return broadcast_if_small(fitted_df, num_models)


def _init_solver_state(df: DataFrame) -> DataFrame:
    """Initialize each model's smoothed targets and a zero-slope sigmoid on standardized margins."""
    negatives, positives = (F.count_if(F.col("label") == label) for label in (0, 1))
    return (
        df.groupBy("model")
        .agg(
            (F.min("margin") < F.max("margin")).alias("varies"),
            F.least(negatives, positives).alias("smaller_class"),
            ((positives + 1) / (positives + 2)).alias("high"),
            (1 / (negatives + 2)).alias("low"),
            F.avg("margin").alias("centre"),
            F.stddev_pop("margin").alias("spread"),
            F.lit(math.inf).alias("loss"),
            *(F.lit(0.0).alias(name) for name in ("slope", "slope_step")),
            # Each pass evaluates level + level_step, so subtract 1 to start at the prior log-odds.
            (F.log((positives + 1) / (negatives + 1)) - 1).alias("level"),
            F.lit(1.0).alias("level_step"),
        )
        .where("varies and smaller_class > 0")
        .drop("varies", "smaller_class")
    )


def _newton_pass(df: DataFrame, state_cols: list[str]) -> DataFrame:
    """Accept each model's pending step and compute the next, or halve it if the loss increases."""
    slope, intercept = (
        F.col(name) + F.col(f"{name}_step") for name in ("slope", "level")
    )
    x = (F.col("margin") - F.col("centre")) / F.col("spread")
    log_odds = slope * x + intercept
    target = F.when(F.col("label") == 1, F.col("high")).otherwise(F.col("low"))
    error = sigmoid(log_odds) - target
    curvature = sigmoid(log_odds) * sigmoid(-log_odds)
    losses = (
        F.greatest(log_odds, F.lit(0))
        + F.log1p(F.exp(-F.abs(log_odds)))
        - target * log_odds
    )

    loss = F.sum(losses)
    grad_slope = F.sum(error * x)
    grad_intercept = F.sum(error)
    h11 = F.sum(curvature * x * x) + _RIDGE
    h12 = F.sum(curvature * x)
    h22 = F.sum(curvature) + _RIDGE
    hessian_det = h11 * h22 - h12 * h12
    branches = {
        "loss": (loss, F.col("loss")),
        "slope": (slope, F.col("slope")),
        "level": (intercept, F.col("level")),
        "slope_step": (
            (h12 * grad_intercept - h22 * grad_slope) / hessian_det,
            F.col("slope_step") / 2,
        ),
        "level_step": (
            (h12 * grad_slope - h11 * grad_intercept) / hessian_det,
            F.col("level_step") / 2,
        ),
    }
    accept_step = loss <= F.col("loss") * (1 + _RIDGE)
    updates = {
        name: F.when(accept_step, new).otherwise(old)
        for name, (new, old) in branches.items()
    }
    next_state = F.struct(
        *(updates.get(name, F.col(name)).alias(name) for name in state_cols)
    )
    return df.groupBy(*state_cols).agg(next_state.alias("next")).select("next.*")


def calibrate(margins: DataFrame, out_of_fold: DataFrame) -> DataFrame:
    """Keep finite margins and add per-model sigmoid parameters and ``calibrated`` probabilities."""
    log_odds = F.col("slope") * F.col("margin") + F.col("intercept")
    return (
        margins.where(is_finite(F.col("margin")))
        .join(fit_sigmoids(out_of_fold), "model")
        .withColumn("calibrated", sigmoid(log_odds))
    )
