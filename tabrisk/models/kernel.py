"""A kernel SVM that scales linearly with the number of rows.

An exact solution requires the full pairwise kernel matrix. The Nystrom approximation (Williams and
Seeger, 2001) instead represents each row by its kernel values against a fixed number of landmark
rows. A linear SVM is then fitted on *all* rows in that feature space.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.draws import SEED
from tabrisk.models.learner import Learner, TrainingSet
from tabrisk.models.linear import LinearSvm, MarginModel
from tabrisk.models.nystrom import Kernel, Nystrom
from tabrisk.operators.examples import ClassWeight
from tabrisk.operators.stages import param

KERNELS = ("rbf", "poly", "sigmoid", "linear")


class KernelModel(MarginModel):
    shape = param("shape", "the kernel's name, gamma and degree")
    landmarks = param("landmarks", "the features of each landmark row")
    coefficients = param("coefficients", "the weight of the kernel with each landmark")
    intercept = param("intercept", "the constant part of the margin")

    def margin(self) -> Column:
        weights = np.array(self["coefficients"])[:, None]
        weighted_map = Nystrom(
            Kernel(**self["shape"]), np.array(self["landmarks"]), weights
        )
        return weighted_map.description()[0] + self["intercept"]


@dataclass(frozen=True)
class KernelSvm(Learner):
    """A hinge-loss SVM using one of :data:`KERNELS`.

    ``gamma`` defaults to 1 / (number of features * variance of all training feature values).
    ``sampling`` sets how the ``landmarks`` are selected: "leverage" or "uniform".
    """

    c: float = 1.0
    kernel: str = "rbf"
    gamma: float | None = None
    degree: int = 3
    landmarks: int = 256
    class_weight: ClassWeight = "none"
    calibrated: bool = True
    seed: int = SEED
    sampling: str = "leverage"

    def fit_margin(self, training: TrainingSet) -> MarginModel:
        return replace(self, calibrated=False).fit(training)

    def fit(self, training: TrainingSet) -> MarginModel:
        if self.kernel not in KERNELS:
            raise ValueError(
                f"unknown kernel {self.kernel!r}; choose from {', '.join(KERNELS)}"
            )
        svm = LinearSvm(self.c, self.class_weight, self.calibrated, seed=self.seed)
        if self.kernel == "linear":
            return svm.fit(training)

        feature_map = self.mapping(training.rows, training.width)
        linear_model = svm.fit(training, feature_map)
        return KernelModel(
            shape=feature_map.kernel._asdict(),
            landmarks=feature_map.landmarks.tolist(),
            coefficients=(
                feature_map.projection @ linear_model["coefficients"]
            ).tolist(),
            intercept=linear_model["intercept"],
            calibration=linear_model["calibration"],
        )

    def mapping(self, examples: DataFrame, num_features: int) -> Nystrom:
        """Fit the Nystrom feature map that transforms these examples for the linear SVM."""
        gamma = self.gamma
        if gamma is None:
            feature_values = examples.select(F.explode("features").alias("cell"))
            variance = feature_values.agg(F.var_pop("cell")).first()[0]
            gamma = 1 / (num_features * variance) if variance else 1.0
        kernel = Kernel(self.kernel, gamma, self.degree)
        return Nystrom.fit(examples, kernel, self.landmarks, self.sampling, self.seed)
