"""Model comparison on holdout data and across cross-validation folds.

Windows here run over metric tables, which have one row per model or fold regardless of data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabrisk.functions.scores import apply_threshold
from tabrisk.operators.metrics import METRICS, evaluate
from tabrisk.operators.ordering import QUARTILES
from tabrisk.operators.outliers import outside_fences, with_fences

# Overfitting thresholds, applied to the training score minus the test score.
MILD_GAP = 0.05
OVERFIT_GAP = 0.10


def rank_by(score: str, tiebreaker: Column | str = "model") -> Column:
    """Return the 1-based rank by descending score."""
    return F.row_number().over(Window.orderBy(F.desc(score), tiebreaker))


def compare_at_threshold(
    scored_df: DataFrame,
    threshold: float = 0.5,
    precedence: Sequence[str] | None = None,
) -> DataFrame:
    """Evaluate all models at the same probability threshold and flag the highest F1 as ``best``.

    Ties are broken by the order in ``precedence`` if given, otherwise by model name.
    """
    predictions_df = scored_df.withColumn(
        "prediction", apply_threshold(F.col("probability"), threshold)
    )
    tiebreaker = (
        F.array_position(F.lit(list(precedence)), F.col("model"))
        if precedence
        else "model"
    )
    return evaluate(predictions_df, ["model"]).withColumn(
        "best", rank_by("f1", tiebreaker) == 1
    )


def holdout_leaderboard(scored_df: DataFrame) -> DataFrame:
    """Evaluate each model on its own predicted classes and rank by descending F1."""
    return (
        evaluate(scored_df, ["model"])
        .withColumn("place", rank_by("f1"))
        .orderBy("place")
    )


def _value_for_side(side: str, value: Column | str) -> Column:
    return F.when(
        F.col("side") == side, F.col(value) if isinstance(value, str) else value
    )


def fold_summary(fold_metrics_df: DataFrame) -> DataFrame:
    """Return the mean and population standard deviation of train and test fold scores per model
    and metric, with an overfitting verdict based on the train-test ``gap``."""
    gap = F.col("gap")
    verdict = F.when(gap > OVERFIT_GAP, "overfit").when(gap > MILD_GAP, "mild")
    return (
        fold_metrics_df.unpivot(["model", "side"], list(METRICS), "metric", "score")
        .groupBy("model", "metric")
        .agg(
            *(
                agg_fn(_value_for_side(side, "score")).alias(f"{side}_{name}")
                for side in ("test", "train")
                for name, agg_fn in (("mean", F.avg), ("std", F.stddev_pop))
            )
        )
        .withColumn("gap", F.col("train_mean") - F.col("test_mean"))
        .withColumn("verdict", verdict.when(gap.isNotNull(), "ok"))
    )


def ordered_mean(score: Column) -> Column:
    """Average a small set of fold scores, summing in sorted order so equal scores tie exactly."""
    scores = F.array_sort(F.collect_list(score))
    return F.try_divide(
        F.aggregate(scores, F.lit(0.0), lambda acc, x: acc + x), F.count(score)
    )


def fold_leaderboard(fold_metrics_df: DataFrame) -> DataFrame:
    """Rank models by mean test F1 across folds.

    Includes each metric's mean and standard deviation, and an overfitting flag.
    """
    return (
        fold_metrics_df.groupBy("model")
        .agg(
            *(
                agg_fn(_value_for_side("test", metric)).alias(f"{metric}_{name}")
                for metric in METRICS
                for name, agg_fn in (("mean", ordered_mean), ("std", F.stddev_pop))
            ),
            (
                F.avg(_value_for_side("train", "f1"))
                - F.avg(_value_for_side("test", "f1"))
            ).alias("f1_gap"),
        )
        .where(F.col("f1_mean").isNotNull())
        .withColumn(
            "overfitting", F.coalesce(F.col("f1_gap") > OVERFIT_GAP, F.lit(False))
        )
        .withColumn("place", rank_by("f1_mean"))
        .orderBy("place")
    )


def format_leaderboard(leaderboard_df: DataFrame) -> DataFrame:
    """:func:`fold_leaderboard` with each metric as text, such as ``0.6000 (±0.0632)``."""

    def format_metric(metric: str) -> Column:
        mean = F.col(f"{metric}_mean")
        std = F.col(f"{metric}_std")
        return F.when(
            mean.isNotNull(), F.format_string("%.4f (±%.4f)", mean, std)
        ).alias(metric)

    return leaderboard_df.select(
        "place", "model", *map(format_metric, METRICS), "f1_mean", "overfitting"
    ).orderBy("place")


def fold_box_stats(fold_metrics_df: DataFrame) -> DataFrame:
    """Return each fold's test F1 with its model's box plot statistics and an outlier flag."""
    window = Window.partitionBy("model")
    stats_df = fold_metrics_df.where(F.col("side") == "test").select(
        "model",
        "fold",
        "f1",
        F.min("f1").over(window).alias("minimum"),
        *(
            F.percentile("f1", q).over(window).alias(name)
            for name, q in QUARTILES.items()
        ),
        F.max("f1").over(window).alias("maximum"),
    )
    return with_fences(stats_df).select(
        *stats_df.columns, outside_fences(F.col("f1")).alias("outlier")
    )
