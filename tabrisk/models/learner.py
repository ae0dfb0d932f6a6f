"""Base class and training data structures shared by all learners."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, fields, replace
from typing import Self

import numpy as np
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.functions.draws import SEED
from tabrisk.operators.examples import (
    ClassCounts,
    class_weights,
    count_classes,
    row_weight,
)
from tabrisk.operators.resampling import NeighbourLookup, rebalance
from tabrisk.runtime.concurrency import DEFAULT_PARALLELISM, WeightedSemaphore, once
from tabrisk.runtime.scratch import Scratch, settled

# Number of partitions in a training set. MLlib seeds its sampling per partition, so setting this
# makes tree models reproducible across clusters.
FIT_TASKS_SETTING = "spark.tabrisk.fit.tasks"

# A fit makes hundreds of passes, so each task needs about this many rows to justify its overhead.
_MIN_ROWS_PER_TASK = 12_000

# Maximum number of feature values per training task (128 MB).
_VALUES_PER_TASK = 1 << 24

# Each fit caches its training data, so limit concurrent fits globally, across nested searches.
_RUNNING_FITS = WeightedSemaphore(DEFAULT_PARALLELISM)

# Approximate cache budget per core (512 MB) for concurrent fits. A fit that exceeds it runs alone.
_CACHED_VALUES_PER_CORE = 1 << 26

_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def get_min_tasks(rows: int, num_features: int) -> int:
    """Return the number of tasks needed to stay within the per-task size limit, at least two."""
    return max(2, math.ceil(rows * num_features / _VALUES_PER_TASK))


def get_fit_task_count(spark: SparkSession, rows: int, num_features: int) -> int:
    """Return the configured task count, or a default based on data size and available cores."""
    useful_tasks = min(
        math.ceil(rows / _MIN_ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    default_tasks = max(useful_tasks, get_min_tasks(rows, num_features))
    return int(spark.conf.get(FIT_TASKS_SETTING, str(default_tasks)))


def _laid_out(rows: DataFrame, tasks: int) -> DataFrame:
    return settled(rows.repartition(tasks, "row_id").sortWithinPartitions("row_id"))


def _get_feature_bounds(vectors: DataFrame) -> list[np.ndarray]:
    summary = Summarizer.metrics("min", "max").summary(F.col("features"))
    return [vector.toArray() for vector in vectors.select(summary).first()[0]]


@dataclass(frozen=True)
class TrainingSet:
    """Examples in shared storage, partitioned and sorted so that seeded fits are reproducible."""

    vectors: DataFrame
    counts: ClassCounts
    width: int

    def __post_init__(self) -> None:
        object.__setattr__(self, "_extremes_of", once(_get_feature_bounds))
        object.__setattr__(self, "_laid_out", once(_laid_out))

    @classmethod
    def of(
        cls,
        examples: DataFrame,
        sampler: str = "none",
        seed: int = SEED,
        counts: ClassCounts | None = None,
        known: NeighbourLookup | None = None,
    ) -> TrainingSet:
        """Resample and materialise the examples, reusing any precomputed counts or neighbours."""
        counts = counts or count_classes(examples)
        if not min(counts):
            raise ValueError(
                f"training needs both classes, but class {counts.minority} is empty"
            )
        feature_names = examples.schema["features"].metadata.get("names")
        num_features = len(feature_names or examples.first().features)
        with Scratch(examples.sparkSession, "resampling") as scratch:
            resampled = rebalance(
                examples, counts, sampler, seed, known=known, scratch=scratch
            )
            return cls.store(*resampled, num_features)

    @classmethod
    def store(
        cls, examples: DataFrame, counts: ClassCounts, num_features: int
    ) -> TrainingSet:
        vectors = (
            examples.repartition(
                get_fit_task_count(examples.sparkSession, counts.total, num_features),
                "row_id",
            )
            .sortWithinPartitions("row_id")
            .withColumn("features", array_to_vector("features"))
        )
        return cls(settled(vectors), counts, num_features)

    @property
    def spark(self) -> SparkSession:
        return self.vectors.sparkSession

    @property
    def tasks(self) -> int:
        return get_fit_task_count(self.spark, self.counts.total, self.width)

    @property
    def rows(self) -> DataFrame:
        """The examples, with feature vectors converted back to arrays."""
        return self.vectors.withColumn("features", vector_to_array("features"))

    @property
    def extremes(self) -> list[np.ndarray]:
        """Per-feature minimum and maximum, computed once and reused by all fits on this set."""
        return self._extremes_of(self.vectors)

    def in_tasks(self, tasks: int) -> TrainingSet:
        """Repartition into ``tasks`` partitions, materialised once for all fits on this set.

        Coalescing would make the partitions, and hence a fit's sampling, depend on data locality.
        """
        if tasks == self.tasks:
            return self
        return replace(self, vectors=self._laid_out(self.vectors, tasks))

    def room_to_fit(self, row_bytes: int | None = None) -> AbstractContextManager:
        """Reserve cache capacity for this set, blocking until concurrent fits leave enough free.

        Pass ``row_bytes``, the cached size per row, if the fit caches more than the features.
        """
        budget_bytes = (
            8 * _CACHED_VALUES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        return _RUNNING_FITS.taking(
            self.counts.total * (row_bytes or 8 * self.width) / budget_bytes
        )

    def where(self, condition: Column) -> TrainingSet:
        filtered_df = self.vectors.where(condition)
        return replace(self, vectors=filtered_df, counts=count_classes(filtered_df))

    def fit(
        self,
        estimator: Estimator,
        weights: tuple[float, float],
        row_bytes: int | None = None,
    ) -> Model:
        """Fit an MLlib estimator on the columns ``features``, ``label`` and ``weight``."""
        train_df = self.vectors.select(
            F.col("features").alias(
                "features", metadata={"ml_attr": {"num_attrs": self.width}}
            ),
            F.col("label")
            .cast("double")
            .alias("label", metadata=_BINARY_LABEL_METADATA),
            row_weight(weights).alias("weight"),
        )
        with self.room_to_fit(row_bytes):
            model = estimator.fit(train_df)
        if getattr(model, "hasSummary", False):
            # Drop the training summary: it references the session, which cannot be sent to executors.
            model._java_obj.setSummary(self.spark._jvm.scala.Option.empty())
        return model


@dataclass(frozen=True)
class Fold:
    """A fold's training set, plus all original rows tagged with their train/test ``side``."""

    number: int
    training: TrainingSet
    rows: DataFrame


@dataclass(frozen=True)
class Trial:
    """A single fit on one fold and the learners that share it, keyed by ``member`` index."""

    fold: Fold
    members: dict[int, Learner]

    @property
    def length(self) -> int:
        return max(learner.length for learner in self.members.values())

    def __call__(self) -> DataFrame:
        """Fit and return ``side``, ``label`` and ``margin`` per original row and ``member``."""
        member_ids = list(self.members)
        learners = list(self.members.values())
        scored_df = learners[0].trial_margins(
            learners, self.fold.training, self.fold.rows
        )
        member_margins = F.inline(F.arrays_zip(F.lit(member_ids), "margins")).alias(
            "member", "margin"
        )
        return scored_df.select("side", "label", member_margins)


@dataclass(frozen=True)
class Learner(ABC):
    """An immutable specification of a classifier and its hyperparameters."""

    @abstractmethod
    def fit(self, training: TrainingSet) -> Transformer:
        """Fit a transformer that adds ``margin``, ``probability`` and ``prediction`` columns.

        The probability increases with the margin, and the prediction is 1 for positive margins.
        """

    def fit_margin(self, training: TrainingSet) -> Transformer:
        """Fit a model for its ``margin`` only; cheaper when probabilities require extra fits."""
        return self.fit(training)

    @property
    def length(self) -> int:
        """The ensemble size. A fit can be reused by learners with a smaller size."""
        return 1

    def weights(self, counts: ClassCounts) -> tuple[float, float]:
        return class_weights(self.class_weight, counts)

    def shared_fit(self, counts: ClassCounts) -> Hashable:
        """Return a grouping key for learners that can share one fit in :meth:`trial_margins`."""
        return replace(self, class_weight=self.weights(counts))

    @staticmethod
    def trials(learners: Sequence[Learner], folds: Sequence[Fold]) -> list[Trial]:
        """Build independent trials covering every learner and fold, sharing fits where possible."""
        trials = []
        for fold in folds:
            fits_by_type = defaultdict(lambda: defaultdict(dict))
            for member_id, learner in enumerate(learners):
                fits_by_type[type(learner)][learner.shared_fit(fold.training.counts)][
                    member_id
                ] = learner
            for learner_cls, fits in fits_by_type.items():
                all_members = dict(
                    pair for members in fits.values() for pair in members.items()
                )
                groups = (
                    [all_members]
                    if learner_cls.shares_passes(len(fits))
                    else fits.values()
                )
                trials += [Trial(fold, members) for members in groups]
        return trials

    @staticmethod
    def shares_passes(num_fits: int) -> bool:
        """Return whether :meth:`trial_margins` runs ``num_fits`` distinct fits as one batch."""
        return False

    @classmethod
    def trial_margins(
        cls, learners: Sequence[Self], training: TrainingSet, rows: DataFrame
    ) -> DataFrame:
        """Add a ``margins`` array column to ``rows``, with one margin per learner."""
        scored_df = learners[0].fit_margin(training).transform(rows)
        return scored_df.withColumn("margins", F.array_repeat("margin", len(learners)))

    def with_settings(self, settings: Mapping) -> Self:
        field_names = [field.name for field in fields(self)]
        if unknown := sorted(set(settings) - set(field_names)):
            raise ValueError(
                f"{type(self).__name__} has no setting {unknown}; it has {field_names}"
            )
        return replace(self, **settings)

    def settings(self) -> dict:
        """Return the learner's class name and hyperparameters as a dict."""
        values = {field.name: getattr(self, field.name) for field in fields(self)}
        return {"learner": type(self).__name__, **values}
