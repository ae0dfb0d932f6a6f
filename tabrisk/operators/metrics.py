"""Per-group classification metrics computed from ``label``, ``prediction`` and a score column.

No model is required, so these functions work on both new and logged predictions. Class 1 is the
positive class, and a ratio with a zero denominator is 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabrisk.functions.missing import is_finite
from tabrisk.functions.scores import is_binary_label, safe_divide
from tabrisk.operators.ordering import with_range_slices, exclusive_cumsum
from tabrisk.runtime.storage import checkpoint

# Maps each confusion matrix cell to its (actual, predicted) classes.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
METRICS = ("accuracy", "precision", "recall", "f1", "auc")

# Accuracy is excluded: attrition is so rare that a model that never predicts it still scores well.
KEY_METRICS = ("precision", "recall", "f1", "auc")

_PROBABILITY_BINS = 8192


def _cell_counts() -> list[Column]:
    return [
        F.count_if(
            (F.col("label") == actual) & (F.col("prediction") == predicted)
        ).alias(cell)
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]


def class_scores(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    """Return the precision, recall and F1 of one class."""
    return {
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
    }


def with_rates(confusion_df: DataFrame) -> DataFrame:
    """Add accuracy, and the precision, recall and F1 of class 1, to a confusion matrix."""
    tn, fp, fn, tp = map(F.col, CONFUSION_CELLS)
    return confusion_df.withColumns(
        {
            "accuracy": safe_divide(tp + tn, tn + fp + fn + tp),
            **class_scores(tp, fp, fn),
        }
    )


def confusion_matrix(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion matrix and its rates over rows with a binary label and prediction."""
    valid_df = scored_df.where(is_binary_label("label") & is_binary_label("prediction"))
    return with_rates(valid_df.groupBy(*group_cols).agg(*_cell_counts()))


def class_report(
    confusion_df: DataFrame,
    group_cols: Sequence[str] = (),
    class_names: tuple[str, str] = ("no_attrition", "attrition"),
) -> DataFrame:
    """Build a classification report from the output of :func:`confusion_matrix`.

    Each group has four rows: one per class, the macro average and the weighted average.
    """
    tn, fp, fn, tp = map(F.col, CONFUSION_CELLS)
    negatives, positives = tn + fp, fn + tp
    total = negatives + positives
    neg_scores = class_scores(tn, fn, fp)
    pos_scores = class_scores(tp, fp, fn)
    macro_avg = {name: (neg_scores[name] + pos_scores[name]) / 2 for name in neg_scores}
    weighted_avg = {
        name: safe_divide(
            neg_scores[name] * negatives + pos_scores[name] * positives, total
        )
        for name in neg_scores
    }
    entries = [
        F.struct(
            F.lit(entry).alias("entry"),
            *(score.alias(name) for name, score in scores.items()),
            support.alias("support"),
        )
        for entry, scores, support in [
            (class_names[0], neg_scores, negatives),
            (class_names[1], pos_scores, positives),
            ("macro_avg", macro_avg, total),
            ("weighted_avg", weighted_avg, total),
        ]
    ]
    return confusion_df.select(*group_cols, F.inline(F.array(*entries)), "accuracy")


def class_counts() -> list[Column]:
    """Return aggregate expressions that count ``positives`` and ``negatives``."""
    return [
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    ]


def _auc_from_counts(
    counts_df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Compute ROC AUC from class counts per distinct score, and sum the counts per group.

    ``wins`` is the Mann-Whitney U statistic: each positive contributes 1 per lower-scored negative
    and 0.5 per tied negative. It is summed within each score range slice, then across slices.
    """
    sums = [
        F.sum(name).alias(name)
        for name in counts_df.columns
        if name not in (*group_cols, *order_cols)
    ]
    positives = F.col("positives")
    negatives = F.col("negatives")
    slices_df = (
        with_range_slices(counts_df, group_cols, order_cols)
        .withColumn(
            "below", exclusive_cumsum("negatives", [*group_cols, "slice"], order_cols)
        )
        .groupBy(*group_cols, "slice")
        .agg(*sums, F.sum(positives * (F.col("below") + negatives / 2)).alias("wins"))
    )
    return (
        slices_df.withColumn(
            "below", exclusive_cumsum("negatives", group_cols, ["slice"]).cast("double")
        )
        .groupBy(*group_cols)
        .agg(*sums, F.sum(F.col("wins") + positives * F.col("below")).alias("wins"))
        .withColumn("auc", F.try_divide("wins", positives.cast("double") * negatives))
        .drop("wins")
    )


def roc_auc(
    scored_df: DataFrame, group_cols: Sequence[str] = (), score_col: str = "probability"
) -> DataFrame:
    """Compute the exact ``auc`` over labeled rows with finite scores; null if a class is absent."""
    valid_df = scored_df.where(is_binary_label("label") & is_finite(F.col(score_col)))
    return _auc_from_counts(
        valid_df.groupBy(*group_cols, score_col).agg(*class_counts()),
        group_cols,
        [score_col],
    )


def evaluate(
    scored_df: DataFrame, group_cols: Sequence[str] = (), score_col: str = "probability"
) -> DataFrame:
    """Compute the confusion matrix and all five metrics in a single scan.

    Only rows with a binary label, a binary prediction and a finite score are included.
    """
    valid_df = scored_df.where(
        is_binary_label("label")
        & is_binary_label("prediction")
        & is_finite(F.col(score_col))
    )
    counts_df = valid_df.groupBy(*group_cols, score_col).agg(
        *class_counts(), *_cell_counts()
    )
    return with_rates(_auc_from_counts(counts_df, group_cols, [score_col])).select(
        *group_cols, *CONFUSION_CELLS, *METRICS
    )


def estimated_roc_auc(
    scored_df: DataFrame, group_cols: Sequence[str] = (), tolerance: float = 0.001
) -> DataFrame:
    """Compute ``auc_estimate`` within ``tolerance`` of the exact AUC, for probabilities in [0, 1].

    Binning the probabilities bounds the number of rows each task shuffles per group. Pairs within a
    bin count as ties, so the error is at most the tolerance as long as no bin holds more than that
    fraction of both classes. Bins that do are ranked exactly if their probabilities differ.
    """
    probability = F.col("probability")
    binned_df = scored_df.where(
        is_binary_label("label") & probability.between(0, 1)
    ).withColumn("bin", F.floor(probability * _PROBABILITY_BINS))
    bin_keys = [*group_cols, "bin"]
    window = Window.partitionBy(*group_cols)
    min_class_fraction = F.least(
        *(
            safe_divide(F.col(name), F.sum(name).over(window))
            for name in ("positives", "negatives")
        )
    )
    bin_stats_df = checkpoint(
        binned_df.groupBy(*bin_keys)
        .agg(*class_counts(), (F.min(probability) < F.max(probability)).alias("mixed"))
        .withColumn("crowded", F.col("mixed") & (min_class_fraction > tolerance))
    )
    counts_df = bin_stats_df.where(~F.col("crowded")).select(
        *bin_keys, F.lit(0.0).alias("probability"), "positives", "negatives"
    )
    dense_bins_df = bin_stats_df.where("crowded").select(
        F.struct(*bin_keys).alias("crowded_bin")
    )
    if not dense_bins_df.isEmpty():
        dense_bin_rows_df = binned_df.join(
            dense_bins_df, F.struct(*bin_keys) == F.col("crowded_bin"), "left_semi"
        )
        counts_df = counts_df.unionByName(
            dense_bin_rows_df.groupBy(*bin_keys, probability).agg(*class_counts())
        )
    return _auc_from_counts(
        counts_df, group_cols, ["bin", "probability"]
    ).withColumnRenamed("auc", "auc_estimate")
