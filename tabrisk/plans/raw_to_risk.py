"""Predict attrition from the raw tables with a single model bundle that accepts raw rows."""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import PipelineModel

from tabrisk.functions.draws import SEED
from tabrisk.models.bundle import Bundle
from tabrisk.models.families import RECIPES, Recipe
from tabrisk.operators import staff
from tabrisk.operators.copies import with_row_key
from tabrisk.operators.encoding import IndicatorEncoder
from tabrisk.plans.cohort import Cohort
from tabrisk.plans.preparation import join_tables, row_counts
from tabrisk.plans.training import (
    TrainingResult,
    report_test_metrics,
    resampled_if_possible,
)
from tabrisk.runtime.concurrency import run_together
from tabrisk.runtime.outputs import Outputs
from tabrisk.schema import HR_ROLES, LABEL, ROW_ID, SCALABLE_ROLES, Roles
from tabrisk.sources.hr import RawTables


def run_risk_pipeline(
    raw: RawTables,
    outputs: Outputs,
    recipe: Recipe = RECIPES["logistic"],
    roles: Roles = HR_ROLES,
    seed: int = SEED,
) -> TrainingResult:
    """Fit and save the encoder, scaler and classifier as a bundle; reload it to score all rows."""
    spark = outputs.spark
    features_df = staff.drop_excluded_columns(join_tables(raw, roles), roles)
    nominal_cols = roles.columns(features_df.schema, "nominal")
    numeric_cols = roles.columns(features_df.schema, *SCALABLE_ROLES)
    keyed_df = with_row_key(features_df.withColumnRenamed(roles.label, LABEL), ROW_ID)
    unsplit_cohort = Cohort.of(keyed_df, outputs, numeric_cols)
    cohort = unsplit_cohort.hold_out(outputs, stratify=recipe.stratify, seed=seed)

    def fit_and_save() -> None:
        encoder = IndicatorEncoder(inputCols=nominal_cols).fit(features_df)
        encoded_cohort = replace(
            cohort,
            rows=encoder.transform(cohort.rows),
            features=numeric_cols + encoder.output_columns,
        )
        preprocessing = encoded_cohort.fit_preparation(recipe.standardize)
        examples_df = encoded_cohort.examples(preprocessing)
        counts = cohort.train_counts
        training_set = resampled_if_possible(
            examples_df, counts, recipe.sampler, outputs, seed
        )
        pipeline_model = PipelineModel(
            [encoder, *preprocessing, recipe.learner.fit(training_set)]
        )
        Bundle(pipeline_model, nominal_cols + numeric_cols, recipe.settings()).save(
            spark, outputs.path("model")
        )

    def report_row_counts() -> None:
        valid_df = cohort.rows.drop(ROW_ID, "split")
        outputs.report(
            row_counts=row_counts(raw, roles, minimised=features_df, usable=valid_df)
        )

    run_together(spark, [fit_and_save, report_row_counts])
    bundle = Bundle.load(spark, outputs.path("model"))
    scores_df = bundle.score(cohort.rows)
    return TrainingResult(bundle, scores_df, report_test_metrics(scores_df, outputs))
