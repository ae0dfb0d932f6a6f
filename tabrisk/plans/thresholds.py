"""Tune decision thresholds on out-of-fold predictions and evaluate them on a holdout set."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.operators.joins import broadcast_if_small
from tabrisk.operators.metrics import CONFUSION_CELLS, confusion_matrix
from tabrisk.operators.thresholds import (
    best_thresholds,
    filter_valid_scores,
    precision_recall_curve,
)
from tabrisk.runtime.outputs import Outputs
from tabrisk.runtime.storage import checkpoint

DEFAULT_THRESHOLD = 0.5


def tune_thresholds(
    out_of_fold_df: DataFrame, holdout_df: DataFrame, outputs: Outputs
) -> DataFrame:
    """Return the threshold with the best out-of-fold F1 per ``model``, with its holdout metrics.

    ``default_f1`` is the holdout F1 of predicting 1 for probabilities above 0.5. The full curves
    are exported as ``precision_recall``. Holdout rows never affect threshold selection.
    """
    curve_df = checkpoint(precision_recall_curve(out_of_fold_df, ["model"]))
    outputs.export("precision_recall", curve_df)
    thresholds_df = checkpoint(
        best_thresholds(curve_df, ["model"]).withColumnRenamed("model", "tuned")
    )
    join_condition = F.col("model").eqNullSafe(F.col("tuned"))
    probability = F.col("probability")
    joined_df = filter_valid_scores(holdout_df).join(
        broadcast_if_small(thresholds_df, thresholds_df.count()), join_condition
    )

    def compute_metrics(prediction: Column) -> DataFrame:
        return confusion_matrix(
            joined_df.withColumn("prediction", prediction.cast("int")), ["model"]
        )

    default_f1_df = compute_metrics(probability > DEFAULT_THRESHOLD).selectExpr(
        "model", "f1 as default_f1"
    )
    metric_cols = [*CONFUSION_CELLS, "precision", "recall", "f1", "default_f1"]
    return (
        thresholds_df.join(
            compute_metrics(probability >= F.col("threshold")), join_condition, "left"
        )
        .drop("model")
        .join(default_f1_df, join_condition, "left")
        .select(F.col("tuned").alias("model"), "threshold", "tuning_f1", *metric_cols)
        .fillna(0, metric_cols)
    )
