"""Logistic regression and linear SVM.

Both minimise a regularisation penalty plus ``c`` times the weighted *sum* of the losses. The
intercept is not regularised.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.columns import with_pushdown_barrier, double_literal
from tabrisk.functions.draws import SEED
from tabrisk.functions.matrices import from_matrix, to_matrix
from tabrisk.functions.scores import apply_threshold, sigmoid
from tabrisk.models.calibration import Sigmoid, fit_sigmoid
from tabrisk.models.hinge import hinge_solver
from tabrisk.models.learner import Learner, TrainingSet
from tabrisk.models.log_loss import log_loss_solver
from tabrisk.models.nystrom import Nystrom
from tabrisk.models.passes import Problem, solve_batch
from tabrisk.operators.examples import ClassWeight, row_weight
from tabrisk.operators.splits import fold_column
from tabrisk.operators.stages import Stage, param
from tabrisk.runtime.concurrency import run_together

CALIBRATION_FOLDS = 5

# Predictions converge at the default tolerance; accurate coefficients need a tighter one.
FINE_TOLERANCE = 1e-8

# Above this many distinct regressions on the same data, fit them as a batch in shared passes.
_SEPARATE_FITS = 2

_L1_RATIO = {"l1": 1.0, "l2": 0.0}


def weighted_sum(
    terms: Sequence[str], weights: Sequence[float], intercept: float
) -> Column:
    """Return ``intercept`` plus the weighted sum of the SQL terms as one compiled expression."""

    def build_sum(operands: Sequence[str]) -> str:
        mid = len(operands) // 2
        return (
            f"({build_sum(operands[:mid])} + {build_sum(operands[mid:])})"
            if mid
            else operands[0]
        )

    products = [
        f"{double_literal(w)} * {term}" for term, w in zip(terms, weights, strict=True)
    ]
    return F.expr(build_sum([double_literal(intercept), *products]))


class MarginModel(Stage, Model):
    """A classifier whose probability is a sigmoid of its margin."""

    calibration = param("calibration", "slope and intercept of the sigmoid")

    def __init__(self, **values):
        super().__init__(**values)
        self._setDefault(calibration=list(Sigmoid()))

    def margin(self) -> Column:
        raise NotImplementedError

    def _transform(self, dataset: DataFrame) -> DataFrame:
        slope, intercept = self["calibration"]
        margin = F.col("margin")
        return dataset.withColumn(
            "margin", with_pushdown_barrier(self.margin())
        ).withColumns(
            {
                "probability": sigmoid(slope * margin + intercept),
                "prediction": apply_threshold(margin, 0),
            }
        )


class LinearModel(MarginModel):
    coefficients = param("coefficients", "the weight of each feature")
    intercept = param("intercept", "the margin at the origin")

    def margin(self) -> Column:
        terms = [f"features[{index}]" for index in range(len(self["coefficients"]))]
        return weighted_sum(terms, self["coefficients"], self["intercept"])


def _fit_batch(
    training: TrainingSet,
    problems: Sequence[Problem],
    fold: Column | None = None,
    mapping: Nystrom | None = None,
) -> list[LinearModel]:
    train_df = training.rows.withColumn("fold", F.lit(0) if fold is None else fold)
    with training.room_to_fit():
        solutions = solve_batch(train_df, problems, mapping and mapping.apply)
    weight_lists = (solution.tolist() for solution in solutions)
    return [
        LinearModel(coefficients=weights[:-1], intercept=weights[-1])
        for weights in weight_lists
    ]


def _deduplicate_fits(
    learners: Sequence[Learner], training: TrainingSet
) -> tuple[list, list[int]]:
    """Return one learner per distinct fit, and each input learner's index into that list."""
    fits = [learner.shared_fit(training.counts) for learner in learners]
    unique_fits = list(dict.fromkeys(fits))
    return unique_fits, [unique_fits.index(fit) for fit in fits]


@dataclass(frozen=True)
class Logistic(Learner):
    """Logistic regression penalised by half the squared L2 norm (l2) or by the L1 norm (l1)."""

    c: float = 1.0
    penalty: str = "l2"
    class_weight: ClassWeight = "balanced"
    max_iter: int = 2000
    tolerance: float = 1e-6

    def fit(self, training: TrainingSet) -> LinearModel:
        model = self.regression(_zero_constant_features(training))
        coefficients = model.coefficients.toArray().tolist()
        return LinearModel(coefficients=coefficients, intercept=model.intercept)

    def regression(self, training: TrainingSet) -> LogisticRegressionModel:
        """Fit and return the underlying MLlib model. Accepts dense or sparse vectors."""
        weights = self.weights(training.counts)
        estimator = LogisticRegression(
            # Rescale because MLlib's objective uses the mean loss rather than the sum.
            regParam=1 / (self.c * math.sumprod(weights, training.counts)),
            elasticNetParam=self._l1_share,
            maxIter=self.max_iter,
            tol=self.tolerance,
            standardization=False,
            weightCol="weight",
        )
        return training.fit(estimator, weights)

    @staticmethod
    def shares_passes(num_fits: int) -> bool:
        """Return whether to batch; each MLlib fit re-caches the data and scans it tens of times."""
        return num_fits > _SEPARATE_FITS

    @classmethod
    def trial_margins(
        cls, learners: Sequence[Self], training: TrainingSet, rows: DataFrame
    ) -> DataFrame:
        unique_learners, fit_indices = _deduplicate_fits(learners, training)
        if len(unique_learners) == 1:
            return super().trial_margins(learners, training, rows)
        models = _fit_batch(
            training, [learner._problem(training) for learner in unique_learners]
        )
        coefficients = np.column_stack([model["coefficients"] for model in models])
        intercepts = [model["intercept"] for model in models]

        @F.arrow_udf("array<double>")
        def compute_margins(features: pa.Array) -> pa.Array:
            return from_matrix(
                (to_matrix(features) @ coefficients + intercepts)[:, fit_indices]
            )

        return rows.withColumn("margins", compute_margins("features"))

    @property
    def _l1_share(self) -> float:
        if self.penalty not in _L1_RATIO:
            raise ValueError(f"unknown penalty {self.penalty!r}; choose l1 or l2")
        return _L1_RATIO[self.penalty]

    def _problem(self, training: TrainingSet) -> Problem:
        solver = log_loss_solver(
            training.width, self._l1_share == 1, self.tolerance, self.max_iter
        )
        return Problem(
            solver, [self.c * weight for weight in self.weights(training.counts)]
        )


def _zero_constant_features(training: TrainingSet) -> TrainingSet:
    """Zero out constant features, such as a rare indicator that no longer varies after cleaning.

    Their optimal coefficients are 0. MLlib divides each feature by its standard deviation, and if
    that is only floating-point noise, the solver stalls at its initial point.
    """
    mins, maxs = training.extremes
    if not mins[mins == maxs].any():
        return training
    non_constant = Vectors.dense(mins < maxs)
    mask = ElementwiseProduct(
        scalingVec=non_constant, inputCol="given", outputCol="features"
    )
    masked_df = mask.transform(training.vectors.withColumnRenamed("features", "given"))
    return replace(training, vectors=masked_df)


@dataclass(frozen=True)
class LinearSvm(Learner):
    """Linear SVM with hinge loss, penalised by half the squared L2 norm.

    If ``calibrated``, a sigmoid is fitted on out-of-fold margins. This requires five extra fits,
    which share passes over the data. If ``mapping`` is given, training uses the mapped features.
    """

    c: float = 1.0
    class_weight: ClassWeight = "balanced"
    calibrated: bool = True
    max_iter: int = 200
    tolerance: float = 1e-3
    seed: int = SEED

    def fit_margin(
        self, training: TrainingSet, mapping: Nystrom | None = None
    ) -> LinearModel:
        return _fit_batch(
            training, [self._problem(training, mapping)], mapping=mapping
        )[0]

    def fit(self, training: TrainingSet, mapping: Nystrom | None = None) -> LinearModel:
        if not self.calibrated:
            return self.fit_margin(training, mapping)
        fold = fold_column(
            training.vectors, "row_id", "label", CALIBRATION_FOLDS, self.seed
        )
        fold_ids = range(1, CALIBRATION_FOLDS + 1)
        subsets = run_together(
            training.spark, [partial(training.where, fold != n) for n in fold_ids]
        )
        problems = [self._problem(training, mapping)]
        problems += [
            self._problem(subset, mapping, fold_id)
            for fold_id, subset in zip(fold_ids, subsets)
        ]
        model, *fold_models = _fit_batch(training, problems, fold, mapping)

        def score_held_out_fold(fold_id: int, fold_model: LinearModel) -> DataFrame:
            if mapping:
                margin = (
                    mapping.weighted_sum(fold_model["coefficients"])
                    + fold_model["intercept"]
                )
            else:
                margin = fold_model.margin()
            return training.rows.where(fold == fold_id).select(
                "label", margin.alias("margin")
            )

        margins_df = reduce(
            DataFrame.union, map(score_held_out_fold, fold_ids, fold_models)
        )
        calibration = fit_sigmoid(margins_df, training.counts)
        return model.copy({model.calibration: list(calibration)})

    @staticmethod
    def shares_passes(num_fits: int) -> bool:
        return True

    @classmethod
    def trial_margins(
        cls, learners: Sequence[Self], training: TrainingSet, rows: DataFrame
    ) -> DataFrame:
        unique_learners, fit_indices = _deduplicate_fits(learners, training)
        models = _fit_batch(
            training, [learner._problem(training) for learner in unique_learners]
        )
        margins = {
            f"margin_{index}": with_pushdown_barrier(model.margin())
            for index, model in enumerate(models)
        }
        margin_array = F.array(*(f"margin_{index}" for index in fit_indices))
        return rows.withColumns(margins).withColumn("margins", margin_array)

    def _problem(
        self,
        training: TrainingSet,
        mapping: Nystrom | None = None,
        held_out: int | None = None,
    ) -> Problem:
        num_features = mapping.projection.shape[1] if mapping else training.width
        costs = [self.c * weight for weight in self.weights(training.counts)]
        return Problem(
            hinge_solver(num_features, self.tolerance, self.max_iter), costs, held_out
        )

    def objective(self, model: LinearModel, training: TrainingSet) -> float:
        """Evaluate the training objective at the model's coefficients."""
        hinge = F.greatest(1 - (2 * F.col("label") - 1) * model.margin(), F.lit(0.0))
        weighted_loss = row_weight(self.weights(training.counts)) * hinge
        loss = training.rows.agg(F.sum(weighted_loss)).first()[0]
        return (
            sum(weight * weight for weight in model["coefficients"]) / 2 + self.c * loss
        )
