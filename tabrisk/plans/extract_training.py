"""Train, save and compare four classifiers from a folder of raw HR extracts in one run."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import partial
from itertools import pairwise

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabrisk.functions.columns import named, numeric_columns, quoted
from tabrisk.functions.draws import SEED
from tabrisk.functions.missing import all_finite, all_present
from tabrisk.functions.scores import encode_label
from tabrisk.models.bundle import Bundle
from tabrisk.models.families import Recipe
from tabrisk.models.stacking import side_by_side
from tabrisk.operators.encoding import IndicatorEncoder
from tabrisk.operators.resampling import make_class_neighbour_lookup
from tabrisk.plans.cohort import Cohort
from tabrisk.plans.comparison import COMPARED
from tabrisk.plans.ingestion import load_latest_records
from tabrisk.plans.training import report_comparison, resampled_if_possible
from tabrisk.runtime.concurrency import once, run_together
from tabrisk.runtime.outputs import Outputs
from tabrisk.runtime.storage import stage
from tabrisk.schema import (
    HR_RECORD_SCHEMA,
    HR_ROLES,
    LABEL,
    ROW_ID,
    SCALABLE_ROLES,
    Roles,
)
from tabrisk.sources.tables import create_local_df


def train_from_extracts(
    folder: str,
    outputs: Outputs,
    recipes: Mapping[str, Recipe] = COMPARED,
    schema: StructType = HR_RECORD_SCHEMA,
    roles: Roles = HR_ROLES,
    seed: int = SEED,
) -> DataFrame:
    """Train all recipes and return each employee's key, label, ``split`` and per-model probability.

    Only an employee's latest record is used, and only if it is complete and labelled. Sensitive and
    constant columns are excluded from the features. Each model is saved to ``<name>/model`` with
    the encoder and scaler so that it can score raw records.
    """
    spark = outputs.spark
    records_df = load_latest_records(spark, folder, outputs, schema, roles.key)
    nominal_cols = roles.columns(schema, "nominal")
    numeric_cols = roles.columns(schema, *SCALABLE_ROLES)
    employees_df = _build_training_table(records_df, schema, roles, outputs)
    cohort = Cohort.of(employees_df, outputs, numeric_cols).hold_out(outputs, seed=seed)

    encoder = IndicatorEncoder(inputCols=nominal_cols).fit(cohort.rows)
    feature_cols = numeric_cols + encoder.output_columns
    encoded_cohort = replace(
        cohort, rows=encoder.transform(cohort.rows), features=feature_cols
    )
    preprocessing = encoded_cohort.fit_preparation()
    examples_df = encoded_cohort.examples(preprocessing)
    neighbour_lookup = make_class_neighbour_lookup(examples_df, cohort.train_counts)
    get_training_set = once(
        partial(
            resampled_if_possible,
            examples_df,
            cohort.train_counts,
            known=neighbour_lookup,
        )
    )

    def fit_and_save(name: str, recipe: Recipe) -> Transformer:
        classifier = recipe.learner.fit(get_training_set(recipe.sampler, outputs, seed))
        pipeline_model = PipelineModel([encoder, *preprocessing, classifier])
        bundle = Bundle(pipeline_model, nominal_cols + numeric_cols, recipe.settings())
        bundle.save(spark, outputs.path(name, "model"))
        return classifier

    classifiers = run_together(
        spark, [partial(fit_and_save, *entry) for entry in recipes.items()]
    )
    scoring_stages = side_by_side(dict(zip(recipes, classifiers, strict=True)))
    predictions_df = PipelineModel([*preprocessing, *scoring_stages]).transform(
        encoded_cohort.rows
    )
    scores_df = stage(
        predictions_df.select(ROW_ID, "label", "split", *recipes), "scores"
    )
    report_comparison(scores_df.where(F.col("split") == "test"), list(recipes), outputs)
    return scores_df.withColumnsRenamed({ROW_ID: roles.key, "label": roles.label})


def _build_training_table(
    records_df: DataFrame, schema: StructType, roles: Roles, outputs: Outputs
) -> DataFrame:
    """Select complete, labelled records for training and report dropped rows in ``row_counts``."""
    label = encode_label(
        named(roles.label).cast("string"), roles.positive, roles.negative
    )
    has_key = named(roles.key).isNotNull()
    is_complete = all_present(schema) & all_finite(numeric_columns(records_df))
    is_trainable = is_complete & label.isNotNull()

    count_exprs = {
        "accepted_lines": F.sum("lines"),
        "lines_with_an_id": F.sum(F.when(has_key, F.col("lines"))),
        "employees": F.count_if(has_key),
        "complete": F.count_if(is_complete),
        "labelled": F.count_if(is_trainable),
    }
    row_counts = [count or 0 for count in records_df.agg(*count_exprs.values()).first()]
    dropped_counts = [0, *(before - after for before, after in pairwise(row_counts))]
    report_schema = "stage string, row_count long, lost long"
    outputs.report(
        row_counts=create_local_df(
            outputs.spark, zip(count_exprs, row_counts, dropped_counts), report_schema
        )
    )

    feature_cols = map(quoted, roles.columns(schema, "nominal", *SCALABLE_ROLES))
    key = named(roles.key).alias(ROW_ID)
    return records_df.where(is_trainable).select(key, *feature_cols, label.alias(LABEL))
