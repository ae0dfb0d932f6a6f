"""Tune a challenger on a new cohort and promote it only if it outperforms the active model.

The job is safe to restart at any point. Completed trials and a completed challenger are reused
rather than refitted, and the active model is switched atomically in a final step.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.columns import other_columns
from tabrisk.models.bundle import Bundle, ModelStore, check_features, with_probabilities
from tabrisk.operators.copies import table_digest
from tabrisk.plans.cohort import Cohort
from tabrisk.plans.training import report_comparison
from tabrisk.plans.tuning import Tuning, tune_cohort
from tabrisk.runtime.outputs import Outputs
from tabrisk.schema import LABEL, ROW_ID

LOGISTIC_GRID = Tuning.of("full", ["logistic"])


@dataclass(frozen=True)
class RefreshResult:
    """The compared model versions and each valid row's ``old``, ``new`` and ``current``
    probability. ``current`` comes from the active model, reloaded from the store after the run.
    """

    old_version: str
    new_version: str
    replaced: bool
    scores: DataFrame


def refresh_model(
    table: DataFrame,
    store: ModelStore,
    outputs: Outputs,
    imported_bundle: Bundle | None = None,
    tuning: Tuning = LOGISTIC_GRID,
) -> RefreshResult:
    """Tune a challenger on the training split and promote it if its test F1 is strictly higher.

    If ``imported_bundle`` is not yet in the store, it is registered and activated first. A
    challenger that is not promoted remains in the store as an inactive version.
    """
    feature_cols = other_columns(table, ROW_ID, LABEL)
    if imported_bundle and not store.find(**imported_bundle.settings):
        check_features(imported_bundle.features, feature_cols)
        store.use(store.add_bundle(imported_bundle), "handed over")
    active_manifest = store.manifest()
    check_features(active_manifest["features"], feature_cols)

    cohort = Cohort.of(table, outputs).hold_out(outputs, seed=tuning.seed)
    run_digest = table_digest(cohort.rows, **asdict(tuning))
    # If this run has already promoted its challenger, compare the same two versions again.
    is_rerun = active_manifest["settings"].get("refresh") == run_digest
    old_version = (
        active_manifest["settings"]["challenges"] if is_rerun else store.current()
    )
    lineage = {"refresh": run_digest, "challenges": old_version}
    new_version = store.find(**lineage) or store.add_bundle(
        _train_challenger(cohort, tuning, lineage, outputs)
    )

    bundles = {"old": store.load(old_version), "new": store.load(new_version)}
    best_model = report_comparison(
        with_probabilities(cohort.test, bundles), list(bundles), outputs
    )
    replaced = best_model == "new"
    if replaced:
        store.use(new_version, f"higher test F1 than {old_version}")
    outputs.note("refresh", old=old_version, new=new_version, replaced=replaced)

    scores_df = with_probabilities(cohort.rows, bundles | {"current": store.load()})
    output_cols = ROW_ID, F.col("label").alias(LABEL), "split", *bundles, "current"
    return RefreshResult(
        old_version, new_version, replaced, scores_df.select(*output_cols)
    )


def _train_challenger(
    cohort: Cohort, tuning: Tuning, lineage: dict, outputs: Outputs
) -> Bundle:
    """Tune each family and return the model with the best cross-validated F1 (first if tied)."""
    best = max(
        tune_cohort(cohort, tuning, outputs).values(),
        key=lambda result: result.search.best_f1,
    )
    return replace(best.bundle, settings=best.bundle.settings | lineage)
