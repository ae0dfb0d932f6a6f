"""Analyse hyperparameter search logs, which have one row per candidate with its per-fold scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabrisk.functions.missing import is_finite

# Searches over a pipeline prefix each parameter with the name of its step.
PARAMETER_PREFIX = "classifier__"

# Round means to this many decimals when ranking, so ties do not depend on summation order.
_TIE_DECIMALS = 9


def _has_all_fold_scores(scores: str, folds: int) -> Column:
    return (F.size(scores) == folds) & (F.size(F.filter(scores, is_finite)) == folds)


def _mean(scores: Column | str) -> Column:
    return F.aggregate(scores, F.lit(0.0), lambda acc, score: acc + score) / F.size(
        scores
    )


def top_candidates(log_df: DataFrame, top: int = 20, folds: int = 5) -> DataFrame:
    """Return each search's top candidates by mean test score, breaking ties by candidate ID.

    Candidates with a failed or missing fold are excluded. Each task keeps only the ``top`` rows per
    search before the shuffle, so a large search does not produce a skewed partition.
    """
    mean = F.col("mean_test_f1")
    rank_window = Window.partitionBy("search_id").orderBy(
        F.round(mean, _TIE_DECIMALS).desc(), "candidate_id"
    )
    squared_deviations = F.transform(
        "test_scores", lambda score: (score - mean) * (score - mean)
    )
    return (
        log_df.where(_has_all_fold_scores("test_scores", folds))
        .withColumn("mean_test_f1", _mean("test_scores"))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top)
        .select(
            "search_id",
            "place",
            "candidate_id",
            "model",
            "mean_test_f1",
            F.sqrt(_mean(squared_deviations)).alias("std_test_f1"),
            F.when(
                _has_all_fold_scores("train_scores", folds), _mean("train_scores")
            ).alias("mean_train_f1"),
            "params",
        )
    )


def winning_parameters(log_df: DataFrame, folds: int = 5) -> DataFrame:
    """Return one row per parameter of each search's best candidate."""
    return (
        top_candidates(log_df, top=1, folds=folds)
        .withColumn("chosen", F.explode(F.array_compact("params")))
        .select(
            "search_id",
            "candidate_id",
            "model",
            F.replace(F.col("chosen.param"), F.lit(PARAMETER_PREFIX)).alias(
                "parameter"
            ),
            F.col("chosen.setting").alias("setting"),
            F.col("mean_test_f1").alias("best_f1"),
        )
    )
