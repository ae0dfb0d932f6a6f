"""Evaluate saved classifiers by segment on an unseen labelled cohort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.columns import label_at, named, other_columns, require_columns
from tabrisk.functions.scores import apply_threshold
from tabrisk.models.bundle import check_features
from tabrisk.models.coefficients import TermTable
from tabrisk.operators.examples import is_valid_example
from tabrisk.operators.metrics import CONFUSION_CELLS, KEY_METRICS, evaluate
from tabrisk.runtime.outputs import Outputs
from tabrisk.runtime.storage import stage
from tabrisk.schema import LABEL, NOMINALS, ROW_ID


def build_segments(
    feature_cols: Sequence[str], nominal_cols: Sequence[str]
) -> dict[str, Column]:
    """Build predicates for all rows, each indicator, and each nominal column's reference level."""
    segments = {"all": F.lit(True)}
    for nominal_col in nominal_cols:
        level_predicates = {
            name: named(name) == 1
            for name in feature_cols
            if name.startswith(f"{nominal_col}_")
        }
        matches_any_level = F.array_contains(
            F.array(F.lit(False), *level_predicates.values()), True
        )
        segments |= {**level_predicates, f"{nominal_col}_other": ~matches_any_level}
    return segments


def reevaluate(
    table: DataFrame,
    terms: TermTable,
    outputs: Outputs,
    nominal_cols: Sequence[str] = NOMINALS,
) -> DataFrame:
    """Return the confusion matrix and metrics for each saved ``model`` and non-empty ``segment``.

    Models are not refitted. A positive margin predicts attrition. Invalid rows are counted.
    """
    require_columns(table.columns, [LABEL], "the labelled table")
    feature_cols = other_columns(table, ROW_ID, LABEL)
    check_features(terms.features, feature_cols)
    segments = build_segments(feature_cols, nominal_cols)
    scores_df = table.select(
        F.when(is_valid_example(feature_cols, LABEL), F.col(LABEL).cast("int")).alias(
            "label"
        ),
        F.array(*map(terms.margin, terms.models)).alias("margins"),
        F.array(*segments.values()).alias("memberships"),
    )
    scores_df = stage(scores_df, "margins")
    valid_count, invalid_count = scores_df.agg(
        F.count("label"), F.count_if(F.col("label").isNull())
    ).first()
    outputs.note("cohort", usable=valid_count, unusable=invalid_count)

    segment_scores_df = (
        scores_df.select(
            "label",
            "margins",
            F.posexplode("memberships").alias("segment", "is_member"),
        )
        .where("is_member")
        .select("label", "segment", F.posexplode("margins").alias("model", "margin"))
        .withColumn("prediction", apply_threshold(F.col("margin"), 0))
    )
    return evaluate(segment_scores_df, ["model", "segment"], "margin").select(
        label_at(terms.models, "model").alias("model"),
        label_at(list(segments), "segment").alias("segment"),
        *CONFUSION_CELLS,
        *KEY_METRICS,
    )
