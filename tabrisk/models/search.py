"""Grid and random hyperparameter search, scored by cross-validated F1."""

from __future__ import annotations

import json
import math
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabrisk.functions.draws import SEED
from tabrisk.models.learner import Learner
from tabrisk.models.racing import Race
from tabrisk.models.trial_log import TrialLog
from tabrisk.models.validation import Fold, try_learners
from tabrisk.operators.leaderboards import ordered_mean
from tabrisk.runtime.storage import checkpoint

RANDOM_SEARCH_SAMPLES = 50

_PRIMITIVE_TYPES = (
    ({int}, pa.int32()),
    ({int, float}, pa.float64()),
    ({str}, pa.string()),
)


@dataclass(frozen=True)
class LogRange:
    """A log-uniform distribution between two positive bounds."""

    low: float
    high: float

    def __post_init__(self) -> None:
        if not 0 < self.low < self.high:
            raise ValueError(
                f"a range needs 0 < low < high, not {self.low} and {self.high}"
            )

    def draw(self, rng: random.Random) -> float:
        return self.low * (self.high / self.low) ** rng.random()


Grid = Mapping[str, Sequence | LogRange]


def generate_candidates(
    grid: Grid, num_samples: int | None = None, seed: int = SEED
) -> list[dict]:
    """Return all combinations in the grid, or a random sample of ``num_samples`` distinct ones.

    Combinations are sampled by index, so a large grid need not be enumerated. A grid containing a
    :class:`LogRange` is continuous and supports only random search.
    """
    rng = random.Random(seed)

    def sample_value(values: Sequence | LogRange):
        return values.draw(rng) if isinstance(values, LogRange) else rng.choice(values)

    if any(isinstance(values, LogRange) for values in grid.values()):
        if num_samples is None:
            raise ValueError("a grid with ranges can only be searched at random")
        return [
            {name: sample_value(values) for name, values in grid.items()}
            for _ in range(num_samples)
        ]
    indices = range(math.prod(map(len, grid.values())))
    if num_samples is not None and num_samples < len(indices):
        indices = rng.sample(indices, num_samples)
    return [_get_combination(grid, index) for index in indices]


def _get_combination(grid: Grid, index: int) -> dict:
    """Return the combination at a zero-based index, with the last parameter varying fastest."""
    value_indices = {}
    for name in reversed(list(grid)):
        index, value_indices[name] = divmod(index, len(grid[name]))
    return {name: values[value_indices[name]] for name, values in grid.items()}


@dataclass(frozen=True)
class SearchResult:
    """Search results. ``table`` holds each candidate's settings, fold scores, summary and rank."""

    table: DataFrame
    candidates: int
    best_settings: dict
    best_learner: Learner
    best_f1: float

    def top(self, count: int) -> DataFrame:
        return self.table.orderBy("place", "candidate").limit(count)


def search(
    folds: Sequence[Fold],
    learner: Learner,
    candidates: Sequence[dict],
    trial_log: TrialLog | None = None,
    race: Race | None = None,
) -> SearchResult:
    """Cross-validate ``learner`` with each candidate's settings, breaking ties by candidate order.

    Pass the ``trial_log`` for these folds to resume an interrupted search without repeating fits.
    With a ``race``, each candidate is scored only on the folds it completed, and ranks below all
    candidates that completed more.
    """
    if not candidates:
        raise ValueError("a search needs at least one candidate")
    learners = [learner.with_settings(settings) for settings in candidates]
    agg_exprs = []
    for split in ("test", "train"):
        in_split = F.col("side") == split
        fold_scores = F.array_sort(
            F.collect_list(F.when(in_split, F.struct("fold", "f1")))
        )
        agg_exprs += [
            fold_scores["f1"].alias(f"{split}_scores"),
            ordered_mean(F.when(in_split, F.col("f1"))).alias(f"mean_{split}_f1"),
            F.stddev_pop(F.when(in_split, F.col("f1"))).alias(f"std_{split}_f1"),
        ]
    if race:
        trials_df = race.run(folds, learners, trial_log)
    else:
        trials_df = try_learners(folds, learners, with_auc=False, trial_log=trial_log)
    scores_df = trials_df.groupBy((F.col("learner") + 1).alias("candidate")).agg(
        *agg_exprs
    )
    rank_window = Window.orderBy(F.size("test_scores").desc(), F.desc("mean_test_f1"))
    results_df = checkpoint(
        scores_df.sparkSession.createDataFrame(_settings_table(candidates))
        .join(scores_df, "candidate")
        .withColumn("place", F.rank().over(rank_window))
    )
    best = results_df.orderBy("place", "candidate").first()
    index = best.candidate - 1
    return SearchResult(
        results_df, len(learners), candidates[index], learners[index], best.mean_test_f1
    )


def _settings_table(candidates: Sequence[dict]) -> pa.Table:
    """Build a table of 1-based candidate IDs, JSON settings and a column per primitive setting."""
    columns = {
        "candidate": pa.array(range(1, len(candidates) + 1), pa.int32()),
        "params": pa.array([json.dumps(settings) for settings in candidates]),
    }
    for name in candidates[0]:
        values = [settings.get(name) for settings in candidates]
        value_types = {type(value) for value in values if value is not None}
        for python_types, arrow_type in _PRIMITIVE_TYPES:
            if value_types <= python_types:
                columns[name] = pa.array(values, arrow_type)
                break
    return pa.table(columns)
