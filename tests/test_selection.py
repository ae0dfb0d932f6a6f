from dataclasses import dataclass

import numpy as np
import pytest

from tabrisk.models.families import FAMILIES, GRIDS, RECIPES
from tabrisk.models.learner import Learner
from tabrisk.models.linear import LinearModel
from tabrisk.models.search import LogRange, generate_candidates, search

LABELS = np.repeat([1, 0], [30, 120])
SIGNAL = np.random.default_rng(8).normal(size=150) + 2 * LABELS
FITS = []


@dataclass(frozen=True)
class ThresholdLearner(Learner):
    """Stub learner that thresholds the first feature, so fold scores can be computed by hand."""

    at: float = 1.0
    class_weight: str = "none"

    def fit(self, training_set):
        FITS.append(self)
        return LinearModel(coefficients=[1.0], intercept=-self.at)


def members(fold, side):
    rows = fold.rows.where(f"side = '{side}'").collect()
    return [int(np.argmax(row.features[1:])) for row in rows]


@pytest.mark.parametrize(
    ("size", "expected"), [("small", [3, 3, 12, 16]), ("full", [12, 8, 810, 3072])]
)
def test_standard_grids_use_valid_hyperparameters(size, expected):
    candidates_by_family = {
        family: generate_candidates(GRIDS[size][family]) for family in FAMILIES
    }
    assert [len(candidates) for candidates in candidates_by_family.values()] == expected
    for family, candidates in candidates_by_family.items():
        learner = RECIPES[family].learner.with_settings(candidates[-1])
        assert candidates[-1].items() <= learner.settings().items()


def test_random_candidates_are_unique_and_reproducible():
    grid = GRIDS["full"]["random_forest"]
    candidates = generate_candidates(grid, 50)
    assert len({tuple(params.values()) for params in candidates}) == 50
    assert (
        candidates
        == generate_candidates(grid, 50)
        != generate_candidates(grid, 50, seed=1)
    )
    assert len(generate_candidates(GRIDS["full"]["logistic"], 50)) == 12


def test_samples_candidates_from_log_ranges_and_very_large_grids():
    assert len(generate_candidates(dict.fromkeys("abcdefghijkl", range(20)), 50)) == 50
    search_space = {"c": LogRange(0.01, 100), "penalty": ["l1", "l2"]}
    exponents = np.floor(
        np.log10([params["c"] for params in generate_candidates(search_space, 2000)])
    )
    assert np.unique(exponents, return_counts=True)[1] == pytest.approx(
        [500] * 4, rel=0.15
    )
    with pytest.raises(ValueError, match="only be searched at random"):
        generate_candidates(search_space)
