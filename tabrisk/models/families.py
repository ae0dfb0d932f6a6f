"""Default training recipes and hyperparameter search spaces for the classifier families."""

from __future__ import annotations

from dataclasses import dataclass

from tabrisk.models.kernel import KernelSvm
from tabrisk.models.learner import Learner
from tabrisk.models.linear import LinearSvm, Logistic
from tabrisk.models.search import LogRange
from tabrisk.models.trees import BoostedTrees, RandomForest


@dataclass(frozen=True)
class Recipe:
    """A learner and its preprocessing settings."""

    learner: Learner
    sampler: str = "smote_enn"
    standardize: bool = True
    stratify: bool = True

    def settings(self) -> dict:
        steps = {
            name: getattr(self, name) for name in ("sampler", "standardize", "stratify")
        }
        return self.learner.settings() | steps


RECIPES = {
    "logistic": Recipe(Logistic()),
    "linear_svm": Recipe(LinearSvm(), sampler="smote"),
    "random_forest": Recipe(RandomForest()),
    "boosted_trees": Recipe(BoostedTrees()),
    "logistic_l1": Recipe(
        Logistic(penalty="l1", max_iter=1000), "smote", standardize=False
    ),
    "kernel_svm": Recipe(KernelSvm(), "smote", standardize=False, stratify=False),
}

# Families to compare and tune, in tie-breaking order.
FAMILIES = ("logistic", "linear_svm", "random_forest", "boosted_trees")
DEFAULT_LEARNERS = {family: RECIPES[family].learner for family in FAMILIES}

# Hyperparameter grids, keyed by search size and then by family.
GRIDS = {
    "small": {
        "logistic": {"c": [0.1, 1.0, 10.0]},
        "linear_svm": {"c": [0.1, 1.0, 10.0]},
        "random_forest": {
            "trees": [100, 200],
            "max_depth": [10, 15, None],
            "min_split": [2, 5],
        },
        "boosted_trees": {
            "rounds": [100, 200],
            "max_depth": [5, 7],
            "learning_rate": [0.05, 0.1],
            "positive_weight": [2, 3],
        },
    },
    "full": {
        "logistic": {
            "c": [0.001, 0.01, 0.1, 1.0, 10.0, 100.0],
            "class_weight": ["balanced", "none"],
        },
        "linear_svm": {
            "c": [0.01, 0.1, 1.0, 10.0],
            "class_weight": ["balanced", "none"],
        },
        "random_forest": {
            "trees": [50, 100, 200],
            "max_depth": [5, 10, 15, 20, None],
            "min_split": [2, 5, 10],
            "min_leaf": [1, 2, 4],
            "class_weight": ["balanced", "balanced_subsample", "none"],
            "max_features": ["sqrt", "log2"],
        },
        "boosted_trees": {
            "rounds": [50, 100, 200],
            "max_depth": [3, 5, 7, 10],
            "learning_rate": [0.01, 0.05, 0.1, 0.2],
            "row_share": [0.7, 0.8, 0.9, 1.0],
            "feature_share": [0.7, 0.8, 0.9, 1.0],
            "positive_weight": [1, 2, 3, 5],
        },
    },
}

# Random search samples C and the learning rate from continuous ranges spanning the full grids.
GRIDS["ranges"] = GRIDS["full"] | {
    "logistic": {"c": LogRange(0.001, 100.0), "penalty": ["l2", "l1"]},
    "linear_svm": {"c": LogRange(0.01, 10.0)},
    "boosted_trees": GRIDS["full"]["boosted_trees"]
    | {"learning_rate": LogRange(0.01, 0.2)},
}
