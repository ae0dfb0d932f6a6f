"""Decision threshold selection for binary classifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabrisk.functions.missing import is_finite
from tabrisk.functions.scores import is_binary_label
from tabrisk.operators.metrics import class_counts, class_scores
from tabrisk.operators.ordering import with_range_slices, exclusive_cumsum
from tabrisk.runtime.storage import checkpoint


def filter_valid_scores(scores_df: DataFrame) -> DataFrame:
    """Return the rows with a label of 0 or 1 and a finite probability."""
    return scores_df.where(is_binary_label("label") & is_finite(F.col("probability")))


def precision_recall_curve(
    scores_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute precision, recall and F1 with each distinct probability as inclusive ``threshold``.

    Rows are counted per probability, and cumulative sums run within range slices and then across
    them, so no group has to fit in a single task. Groups with no positive rows are omitted.
    """
    sort_order = [F.desc("threshold")]
    count_cols = ("positives", "negatives")
    by_threshold = filter_valid_scores(scores_df).groupBy(
        F.struct(*group_cols).alias("group"), F.col("probability").alias("threshold")
    )
    sliced_df = checkpoint(
        with_range_slices(by_threshold.agg(*class_counts()), ["group"], sort_order)
    )
    offsets_df = (
        sliced_df.groupBy("group", "slice")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .select(
            "group",
            "slice",
            *(
                exclusive_cumsum(name, ["group"], ["slice"]).alias(f"{name}_above")
                for name in count_cols
            ),
            F.sum("positives").over(Window.partitionBy("group")).alias("all_positives"),
        )
        .where("all_positives > 0")
    )
    true_positives, false_positives = (
        F.col(f"{name}_above")
        + exclusive_cumsum(name, ["group", "slice"], sort_order)
        + F.col(name)
        for name in count_cols
    )
    metrics = class_scores(
        true_positives, false_positives, F.col("all_positives") - true_positives
    )
    return sliced_df.join(offsets_df, ["group", "slice"]).select(
        "group.*",
        "threshold",
        *(metric.alias(name) for name, metric in metrics.items()),
    )


def best_thresholds(curve_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each group's best-F1 ``threshold`` (the largest if tied) and its ``tuning_f1``."""
    best = F.max(F.struct("f1", "threshold"))
    return curve_df.groupBy(*group_cols).agg(
        best["threshold"].alias("threshold"), best["f1"].alias("tuning_f1")
    )
