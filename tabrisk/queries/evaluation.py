"""Model evaluation queries over logged predictions and hyperparameter search results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.functions.columns import other_columns
from tabrisk.models.calibration import calibrate
from tabrisk.operators import leaderboards, metrics, search_logs
from tabrisk.plans.thresholds import tune_thresholds
from tabrisk.runtime.outputs import Outputs
from tabrisk.runtime.storage import checkpoint
from tabrisk.sources.tables import read_table

RUN_KEYS = ["model", "side", "fold"]


def _read_predictions(spark: SparkSession, data_dir: str, *splits: str) -> DataFrame:
    predictions = read_table(spark, data_dir, "model_scores")
    return predictions.where(F.col("side").isin(*splits)) if splits else predictions


def _compute_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.evaluate(
        _read_predictions(spark, data_dir, "train", "test"), RUN_KEYS
    )


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and derived metrics per model, split and fold."""
    return metrics.confusion_matrix(_read_predictions(spark, data_dir), RUN_KEYS)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's per-class and average precision, recall and F1 on the holdout set."""
    matrix = metrics.confusion_matrix(
        _read_predictions(spark, data_dir, "holdout"), ["model"]
    )
    return metrics.class_report(matrix, ["model"])


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per model, split and fold."""
    return metrics.roc_auc(_read_predictions(spark, data_dir), RUN_KEYS)


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the ROC AUC to within 0.001 without sorting the probabilities."""
    return metrics.estimated_roc_auc(_read_predictions(spark, data_dir), RUN_KEYS)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models on the holdout set at a probability threshold of 0.5 and flag the best."""
    comparison = leaderboards.compare_at_threshold(
        _read_predictions(spark, data_dir, "holdout")
    )
    scored_rows = sum(map(F.col, metrics.CONFUSION_CELLS)).alias("scored_rows")
    return comparison.select(
        "model", scored_rows, "f1", "precision", "recall", "auc", "best"
    )


def holdout_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank models by the holdout F1 of their predicted labels and save the report, best first."""
    ranked = leaderboards.holdout_leaderboard(
        _read_predictions(spark, data_dir, "holdout")
    )
    metric_cols = ("f1", "precision", "recall", "auc")
    leaderboard = checkpoint(
        ranked.select("model", "place", *metrics.CONFUSION_CELLS, *metric_cols)
    )
    Outputs(spark, output_dir).report(holdout_leaderboard=leaderboard)
    return leaderboard


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize train and test fold scores per model and metric, with an overfitting status."""
    return leaderboards.fold_summary(_compute_fold_metrics(spark, data_dir))


def cv_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank models by cross-validated F1 and save a formatted report."""
    leaderboard = checkpoint(
        leaderboards.fold_leaderboard(_compute_fold_metrics(spark, data_dir))
    )
    Outputs(spark, output_dir).report(
        cv_leaderboard=leaderboards.format_leaderboard(leaderboard)
    )
    return leaderboard.select(
        "model", "place", *other_columns(leaderboard, "model", "place", "f1_gap")
    )


def fold_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each model's F1 across test folds."""
    return leaderboards.fold_box_stats(
        metrics.confusion_matrix(_read_predictions(spark, data_dir, "test"), RUN_KEYS)
    )


def calibrate_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert holdout SVM margins to probabilities with a sigmoid fit on out-of-fold margins."""
    holdout, out_of_fold = (
        _read_predictions(spark, data_dir, split) for split in ("holdout", "test")
    )
    return calibrate(holdout, out_of_fold).select(
        "case_id", "model", "margin", "slope", "intercept", "calibrated"
    )


def tune_decision_threshold(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune each model's threshold on out-of-fold scores and compare it to 0.5 on holdout data."""
    holdout, out_of_fold = (
        _read_predictions(spark, data_dir, split) for split in ("holdout", "test")
    )
    return tune_thresholds(out_of_fold, holdout, Outputs(spark, output_dir))


def top_candidates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top 20 candidates per logged search and export them with their parameters."""
    top_df = checkpoint(
        search_logs.top_candidates(read_table(spark, data_dir, "search_results"))
    )
    Outputs(spark, output_dir).export("top_candidates", top_df)
    return top_df.drop("params")


def best_hyperparameters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export and return the best hyperparameters per logged search in long format."""
    search_results = read_table(spark, data_dir, "search_results")
    best_params = checkpoint(search_logs.winning_parameters(search_results))
    Outputs(spark, output_dir).export("best_hyperparameters", best_params)
    return best_params
