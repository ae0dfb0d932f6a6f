"""Train a single classifier: split, scale, resample, fit, save and evaluate."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.draws import SEED
from tabrisk.models.bundle import Bundle, fit_or_load
from tabrisk.models.families import Recipe
from tabrisk.models.learner import TrainingSet
from tabrisk.operators import metrics
from tabrisk.operators.examples import ClassCounts
from tabrisk.operators.leaderboards import compare_at_threshold
from tabrisk.operators.resampling import NeighbourLookup, ResamplingError
from tabrisk.operators.splits import TEST_FRACTION
from tabrisk.plans.cohort import Cohort
from tabrisk.runtime.outputs import Outputs
from tabrisk.runtime.storage import checkpoint


@dataclass(frozen=True)
class TrainingResult:
    """The saved bundle, all valid rows with their ``split`` and scores, and the test metrics."""

    bundle: Bundle
    scores: DataFrame
    test_metrics: DataFrame


def resample_training_set(
    examples: DataFrame,
    counts: ClassCounts,
    sampler: str,
    outputs: Outputs,
    seed: int = SEED,
    known: NeighbourLookup | None = None,
) -> TrainingSet:
    """Resample the training set and record the class counts before and after."""
    training_set = TrainingSet.of(examples, sampler, seed, counts, known)
    outputs.note(
        f"sampler_{sampler}",
        before=counts.described(),
        after=training_set.counts.described(),
    )
    return training_set


def resampled_if_possible(
    examples: DataFrame,
    counts: ClassCounts,
    sampler: str,
    outputs: Outputs,
    seed: int = SEED,
    known: NeighbourLookup | None = None,
) -> TrainingSet:
    """Call :func:`resample_training_set`, or skip resampling if the cohort has too few leavers."""
    try:
        return resample_training_set(examples, counts, sampler, outputs, seed, known)
    except ResamplingError as exc:
        original_counts = counts.described()
        outputs.note(
            f"sampler_{sampler}",
            before=original_counts,
            after=original_counts,
            skipped=str(exc),
        )
        return TrainingSet.of(examples, "none", seed, counts)


def fit_or_load_bundle(
    cohort: Cohort,
    recipe: Recipe,
    path: str,
    fit_stages: Callable[[], Sequence[Transformer]],
    reuse: bool = False,
) -> Bundle:
    """Fit and save a recipe's stages or, with ``reuse``, load those saved for the same recipe.

    The split settings must also match, otherwise training rows would leak into the test set.
    """
    settings = recipe.settings() | {"split": cohort.split_settings}
    return fit_or_load(
        cohort.rows.sparkSession, path, cohort.features, settings, fit_stages, reuse
    )


def fit_recipe(
    cohort: Cohort,
    recipe: Recipe,
    outputs: Outputs,
    reuse: bool = False,
    seed: int = SEED,
) -> Bundle:
    """Fit or reuse the recipe's bundle for the training split, saved in the ``model`` folder."""

    def fit_stages() -> list[Transformer]:
        preprocessing = cohort.fit_preparation(recipe.standardize)
        examples = cohort.examples(preprocessing)
        training_set = resample_training_set(
            examples, cohort.train_counts, recipe.sampler, outputs, seed
        )
        return [*preprocessing, recipe.learner.fit(training_set)]

    return fit_or_load_bundle(cohort, recipe, outputs.path("model"), fit_stages, reuse)


def score_test_rows(cohort: Cohort, bundles: Mapping[str, Bundle]) -> DataFrame:
    """Score the test rows with each bundle and union the results, tagged by name in ``model``."""
    scored_dfs = (
        bundle.score(cohort.test).withColumn("model", F.lit(name))
        for name, bundle in bundles.items()
    )
    return reduce(DataFrame.unionByName, scored_dfs)


def report_test_metrics(scores_df: DataFrame, outputs: Outputs) -> DataFrame:
    """Write the confusion matrix, AUC and classification report for the scored test rows."""
    metrics_df = checkpoint(metrics.evaluate(scores_df.where(F.col("split") == "test")))
    outputs.report(
        test_metrics=metrics_df, classification_report=metrics.class_report(metrics_df)
    )
    return metrics_df


def report_comparison(
    test_scores_df: DataFrame, model_names: Sequence[str], outputs: Outputs
) -> str:
    """Write metrics for each model's probability column and return the name with the best F1.

    Ties are broken by the order of ``model_names``.
    """
    unpivoted_df = test_scores_df.unpivot(
        "label", list(model_names), "model", "probability"
    )
    comparison_df = checkpoint(
        compare_at_threshold(unpivoted_df, precedence=model_names)
    )
    outputs.report(
        comparison=comparison_df.select("model", *metrics.KEY_METRICS, "best")
    )
    best = comparison_df.where("best").select("model", "f1").first()
    outputs.note("best", **best.asDict())
    return best.model


def train(
    table: DataFrame,
    recipe: Recipe,
    outputs: Outputs,
    reuse: bool = False,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> TrainingResult:
    """Train a recipe on a prepared table and evaluate it on a held-out test set."""
    cohort = Cohort.of(table, outputs).hold_out(
        outputs, test_fraction, recipe.stratify, seed
    )
    bundle = fit_recipe(cohort, recipe, outputs, reuse, seed)
    scores_df = bundle.score(cohort.rows)
    return TrainingResult(bundle, scores_df, report_test_metrics(scores_df, outputs))
