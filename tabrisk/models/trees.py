"""Random forest and gradient-boosted tree learners, trained, saved and scored with MLlib.

Any prefix of an ensemble's trees is itself an ensemble. Candidates that differ only in their
number of trees therefore share the fit of the largest one and are scored with staged predictions.

Each training task aggregates and shuffles statistics for every node, and the driver holds all the
trees of a fit. Forests with very many nodes are therefore trained as concurrent groups of trees,
each using few tasks. Every group samples from the full training set.
"""

from __future__ import annotations

import math
import random
from abc import abstractmethod
from collections.abc import Hashable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import accumulate
from typing import Self

from pyspark import SparkContext
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.draws import SEED
from tabrisk.models.adapter import ToVector, build_scoring_pipeline
from tabrisk.models.learner import Learner, TrainingSet, get_min_tasks
from tabrisk.operators.examples import ClassCounts, ClassWeight
from tabrisk.runtime.concurrency import run_together
from tabrisk.runtime.scratch import Scratch, lasting_table

# The maximum depth that MLlib supports, used in place of unlimited depth.
UNLIMITED_DEPTH = 30

# Beyond this depth, caching each row's node ID is cheaper than sending the trees to the executors.
_SHALLOW_DEPTH = 7

# Approximate JVM object overhead in MLlib's cache for a binned row and for a row's boosting error.
_ROW_BYTES, _ERROR_BYTES = 100, 40

# Approximate limit on the worst-case leaf count of one fit. Most trees are far below their maximum.
_LEAVES_PER_GROUP = 1 << 22

# Each fit bins the rows again, which costs about as much as training one deep tree.
_MIN_TREES_PER_GROUP = 4

# Decimal sums are order-independent, so tied votes stay tied.
_VOTE_TYPE = "decimal(28, 15)"

_FEATURES_PER_SPLIT = {"sqrt": math.sqrt, "log2": math.log2, "all": float}


@dataclass(frozen=True)
class TreeEnsemble(Learner):
    """Base class for tree ensemble learners, where ``length`` is the number of trees."""

    @abstractmethod
    def estimator(self, num_features: int) -> Estimator:
        """Build the MLlib estimator with these hyperparameters for ``num_features`` features."""

    @abstractmethod
    def cached_bytes(self, num_features: int) -> int:
        """Estimate the bytes that MLlib caches per row during training."""

    @staticmethod
    @abstractmethod
    def first_trees(model: Model, num_trees: int) -> Model:
        """Return an MLlib model of the first ``num_trees`` trees, without copying them."""

    def fit(self, training: TrainingSet) -> PipelineModel:
        return build_scoring_pipeline(self.grow(training))

    def grow(self, training: TrainingSet) -> Model:
        num_features = training.width
        weights = self.weights(training.counts)
        return training.fit(
            self.estimator(num_features), weights, self.cached_bytes(num_features)
        )

    @classmethod
    def trial_margins(
        cls, learners: Sequence[Self], training: TrainingSet, df: DataFrame
    ) -> DataFrame:
        """Fit the largest ensemble and score every ensemble size in a single pass in the JVM."""
        model = max(learners, key=lambda learner: learner.length).grow(training)
        scored_df = ToVector().transform(df)
        for num_trees in {learner.length for learner in learners}:
            truncated = cls.first_trees(model, num_trees).setProbabilityCol(
                f"after_{num_trees}"
            )
            scored_df = (
                truncated.setRawPredictionCol("")
                .setPredictionCol("")
                .transform(scored_df)
            )
        margins = (
            vector_to_array(f"after_{learner.length}")[1] - 0.5 for learner in learners
        )
        return scored_df.withColumn("margins", F.array(*margins))


def _build_ensemble(model: Model, *args) -> Model:
    """Build a model of the same class in the JVM; PySpark has no constructor for fitted trees."""
    class_name = model._java_obj.getClass().getName()
    return _wrap_java_model(
        type(model), model._new_java_obj(class_name, model.uid, *args)
    )


def _merge_forests(forests: Sequence[RandomForestClassificationModel]) -> Model:
    """Merge several forests into one, without copying their trees."""
    first = forests[0]
    trees = [tree for forest in forests for tree in forest._java_obj.trees()]
    tree_class = getattr(SparkContext._jvm, trees[0].getClass().getName())
    return _build_ensemble(
        first,
        first._new_java_array(trees, tree_class),
        first.numFeatures,
        first.numClasses,
    )


def _wrap_java_model(model_class: type[Model], java_model) -> Model:
    """Wrap a fitted Java ensemble, deferring the per-tree wrappers until ``trees`` is accessed.

    A new PySpark wrapper scans all its attributes for params. That would wrap every tree, costing
    hundreds of JVM calls each and making the Python driver a bottleneck during tuning.
    """
    model = model_class.__new__(model_class)
    model.trees = None
    model.__init__(java_model)
    del model.trees
    return model


def _limit_tasks(training: TrainingSet) -> tuple[int, TrainingSet]:
    num_tasks = min(
        training.tasks, get_min_tasks(training.counts.total, training.width)
    )
    return num_tasks, training.in_tasks(num_tasks)


class _Forest(RandomForestClassifier):
    def _create_model(self, java_model) -> Model:
        return _wrap_java_model(RandomForestClassificationModel, java_model)


class _Booster(GBTClassifier):
    def _create_model(self, java_model) -> Model:
        return _wrap_java_model(GBTClassificationModel, java_model)


@dataclass(frozen=True)
class RandomForest(TreeEnsemble):
    """Random forest of Gini trees on bootstrap samples. A ``max_depth`` of None means unlimited.

    Nodes with fewer than ``min_split`` rows are not split. MLlib has no such parameter, so it is
    enforced by requiring half as many rows in each child; see :attr:`fitted_min_leaf`. The trees
    are independent, so truncating a larger forest is equivalent to training a smaller one with a
    different seed.
    """

    trees: int = 100
    max_depth: int | None = 6
    min_split: int = 2
    min_leaf: int = 1
    class_weight: ClassWeight = "balanced"
    max_features: str = "sqrt"
    seed: int = SEED

    @property
    def length(self) -> int:
        return self.trees

    @property
    def fitted_depth(self) -> int:
        return UNLIMITED_DEPTH if self.max_depth is None else self.max_depth

    @property
    def fitted_min_leaf(self) -> int:
        """The minimum leaf size that satisfies both ``min_leaf`` and ``min_split``."""
        return max(self.min_leaf, math.ceil(self.min_split / 2))

    def estimator(self, num_features: int) -> RandomForestClassifier:
        if self.max_features not in _FEATURES_PER_SPLIT:
            raise ValueError(f"unknown max_features {self.max_features!r}")
        return _Forest(
            numTrees=self.trees,
            maxDepth=self.fitted_depth,
            minInstancesPerNode=self.fitted_min_leaf,
            featureSubsetStrategy=str(
                max(1, int(_FEATURES_PER_SPLIT[self.max_features](num_features)))
            ),
            cacheNodeIds=self.fitted_depth > _SHALLOW_DEPTH,
            checkpointInterval=4,
            weightCol="weight",
            seed=self.seed,
        )

    def cached_bytes(self, num_features: int) -> int:
        """Count one bin per feature and, per tree, a sample count plus two node IDs if deep."""
        ints_per_tree = 3 if self.fitted_depth > _SHALLOW_DEPTH else 1
        return _ROW_BYTES + 4 * (num_features + ints_per_tree * self.trees)

    def shared_fit(self, counts: ClassCounts) -> Hashable:
        tree_params = self.fitted_depth, self.fitted_min_leaf, self.max_features
        return tree_params, self.weights(counts), self.seed

    def groups(self, training: TrainingSet) -> list[Self]:
        """Split this forest's trees into sub-forests that are each small enough for one fit.

        If a split is needed, create enough groups to match the parallelism of a single fit.
        """
        num_rows = training.counts.total
        min_groups = math.ceil(
            self.trees * min(2**self.fitted_depth, num_rows) / _LEAVES_PER_GROUP
        )
        parallel_fits = training.tasks // get_min_tasks(num_rows, training.width)
        num_groups = min(
            max(min_groups, parallel_fits), self.trees // _MIN_TREES_PER_GROUP
        )
        if min(min_groups, num_groups) <= 1:
            return [self]
        size, remainder = divmod(self.trees, num_groups)
        seeds = enumerate(random.Random(self.seed).sample(range(1 << 31), num_groups))
        return [
            replace(self, trees=size + (i < remainder), seed=seed) for i, seed in seeds
        ]

    def grow(self, training: TrainingSet) -> RandomForestClassificationModel:
        groups = self.groups(training)
        if len(groups) == 1:
            return super().grow(training)
        _, training = _limit_tasks(training)
        jobs = [partial(TreeEnsemble.grow, group, training) for group in groups]
        forest = _merge_forests(run_together(training.spark, jobs))
        # A saved forest only loads if its numTrees param matches its actual number of trees.
        return self.estimator(training.width)._copyValues(forest)

    @classmethod
    def trial_margins(
        cls, learners: Sequence[Self], training: TrainingSet, df: DataFrame
    ) -> DataFrame:
        """Score with each group of trees and then release it, so no process holds every tree."""
        groups = max(learners, key=lambda learner: learner.trees).groups(training)
        if len(groups) == 1:
            return super().trial_margins(learners, training, df)
        num_tasks, training = _limit_tasks(training)
        vote_cols = {learner.trees: f"votes_{learner.trees}" for learner in learners}

        def fit_and_score(group: Self, start: int, scratch: Scratch) -> DataFrame:
            model = TreeEnsemble.grow(group, training)
            trees_used = {
                size: min(max(size - start, 0), group.trees) for size in vote_cols
            }
            scored_df = ToVector().transform(df.coalesce(num_tasks))
            votes = {0: F.lit(0)}
            for num_trees in set(trees_used.values()) - {0}:
                truncated = cls.first_trees(model, num_trees).setRawPredictionCol(
                    f"after_{num_trees}"
                )
                scored_df = (
                    truncated.setProbabilityCol("")
                    .setPredictionCol("")
                    .transform(scored_df)
                )
                votes[num_trees] = vector_to_array(f"after_{num_trees}")[1]
            vote_exprs = (
                votes[trees_used[size]].cast(_VOTE_TYPE).alias(name)
                for size, name in vote_cols.items()
            )
            return scratch.table(
                scored_df.select("row_id", *vote_exprs), f"from-{start}"
            )

        with Scratch(training.spark, "votes") as scratch:
            starts = accumulate((group.trees for group in groups), initial=0)
            jobs = [
                partial(fit_and_score, group, start, scratch)
                for group, start in zip(groups, starts)
            ]
            votes_df = reduce(DataFrame.union, run_together(training.spark, jobs))
            sums = (
                F.sum(name).cast("double").alias(name) for name in vote_cols.values()
            )
            totals_df = lasting_table(votes_df.groupBy("row_id").agg(*sums), "votes")
        margins = (
            F.col(vote_cols[learner.trees]) / learner.trees - 0.5
            for learner in learners
        )
        return df.join(
            totals_df.select("row_id", F.array(*margins).alias("margins")), "row_id"
        )

    @staticmethod
    def first_trees(model: RandomForestClassificationModel, num_trees: int) -> Model:
        trees = model._java_obj.trees()[:num_trees]
        return _build_ensemble(model, trees, model.numFeatures, model.numClasses)


@dataclass(frozen=True)
class BoostedTrees(TreeEnsemble):
    """Gradient-boosted regression trees with log loss and row and feature subsampling.

    Each round depends only on earlier rounds, so truncating a longer fit gives the shorter fit.
    """

    rounds: int = 100
    max_depth: int = 6
    learning_rate: float = 0.1
    row_share: float = 1.0
    feature_share: float = 1.0
    positive_weight: float = 1
    seed: int = SEED

    @property
    def length(self) -> int:
        return self.rounds

    def weights(self, counts: ClassCounts) -> tuple[float, float]:
        return 1.0, float(self.positive_weight)

    def estimator(self, num_features: int) -> GBTClassifier:
        return _Booster(
            maxIter=self.rounds,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.feature_share)),
            checkpointInterval=4,
            weightCol="weight",
            seed=self.seed,
        )

    def cached_bytes(self, num_features: int) -> int:
        """Count one bin per feature, the current target and the errors of the last three rounds."""
        return _ROW_BYTES + 4 * num_features + 4 * _ERROR_BYTES

    def shared_fit(self, counts: ClassCounts) -> Hashable:
        return replace(self, rounds=0)

    @staticmethod
    def first_trees(model: GBTClassificationModel, num_trees: int) -> Model:
        java_model = model._java_obj
        return _build_ensemble(
            model, java_model.trees()[:num_trees], java_model.treeWeights()[:num_trees]
        )
