"""Adapt any probabilistic ``pyspark.ml`` classifier for validation, tuning and comparison."""

from __future__ import annotations

from collections.abc import Hashable, Mapping
from dataclasses import dataclass, replace

from pyspark.ml import Model, PipelineModel, Transformer
from pyspark.ml.classification import ProbabilisticClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame

from tabrisk.functions.scores import apply_threshold
from tabrisk.models.learner import Learner, TrainingSet
from tabrisk.operators.examples import ClassCounts, ClassWeight
from tabrisk.operators.stages import Stage


class ToVector(Stage, Transformer):
    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("features", array_to_vector("features"))


class ToScores(Stage, Transformer):
    """Converts MLlib's output vectors to scalar margin, probability and prediction columns."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        probability = vector_to_array("probability")[1]
        return dataset.drop("rawPrediction").withColumns(
            {
                "margin": probability - 0.5,
                "probability": probability,
                "prediction": apply_threshold(probability, 0.5),
            }
        )


def build_scoring_pipeline(model: Model) -> PipelineModel:
    """Wrap a fitted MLlib classifier with feature vectorization and score extraction stages."""
    return PipelineModel([ToVector(), model, ToScores()])


@dataclass(frozen=True)
class SparkClassifier(Learner):
    """Wraps an estimator that uses MLlib's default column names. Grid keys are its param names."""

    estimator: ProbabilisticClassifier
    class_weight: ClassWeight = "none"

    def fit(self, training: TrainingSet) -> PipelineModel:
        estimator = self.estimator
        weights = self.weights(training.counts)
        if weights != (1, 1):
            estimator = estimator.copy({estimator.getParam("weightCol"): "weight"})
        return build_scoring_pipeline(training.fit(estimator.copy(), weights))

    def shared_fit(self, counts: ClassCounts) -> Hashable:
        return repr(replace(self, class_weight=self.weights(counts)).settings())

    def with_settings(self, settings: Mapping) -> SparkClassifier:
        overrides = dict(settings)
        class_weight = overrides.pop("class_weight", self.class_weight)
        params = {
            self.estimator.getParam(name): value for name, value in overrides.items()
        }
        return SparkClassifier(self.estimator.copy(params), class_weight)

    def settings(self) -> dict:
        estimator = self.estimator
        params = {
            p.name: estimator.getOrDefault(p)
            for p in estimator.params
            if estimator.isSet(p)
        }
        return {
            "learner": type(estimator).__name__,
            **params,
            "class_weight": self.class_weight,
        }
