"""Validate queries with no SQL equivalent using brute-force results or holdout accuracy."""

import math

import numpy as np
import pandas as pd
import pytest
from tabrisk.queries import evaluation, features
from tabrisk.queries.evaluation_sql import ROC_AUC
from tabrisk.queries.sampling_sql import ASSEMBLE_FEATURES
from tests.support import data_folder, fit_logistic_newton, run_sql


def run_query(query, spark, scale="sf0.01") -> pd.DataFrame:
    return query(spark, data_folder(scale)).toArrow().to_pandas()


def load_standardized_data(scale):
    """Return standardized features, labels and balanced weights for valid rows, sorted by ID."""
    valid_pdf = (
        run_sql(ASSEMBLE_FEATURES, data_folder(scale)).sort_by("row_id").to_pandas()
    )
    raw = np.stack(valid_pdf.features)
    labels = valid_pdf.label.to_numpy()
    scaled = (raw - raw.mean(axis=0)) / np.where(
        raw.std(axis=0) > 0, raw.std(axis=0), 1
    )
    return scaled, labels, len(labels) / (2 * np.bincount(labels))[labels]


def get_term_names(scale):
    columns = pd.read_parquet(f"{data_folder(scale)}/prepared_data.parquet").columns
    return [*columns[1:-1], "intercept"]


def test_outlier_counts_are_exact_for_approximate_iqr_fences(spark):
    prepared_pdf = pd.read_parquet(f"{data_folder('sf0.01')}/prepared_data.parquet")
    for row in run_query(features.iqr_outliers_approx, spark).itertuples():
        values = prepared_pdf[row.feature]
        finite = values[np.isfinite(values)]
        assert finite.quantile(0.249) <= row.q1 <= finite.quantile(0.251)
        is_outlier = (values < row.lower_fence - 1e-9) | (
            values > row.upper_fence + 1e-9
        )
        assert (row.n, row.outliers) == (len(finite), is_outlier.sum())


def test_approximate_roc_auc_is_within_tolerance(spark):
    exact_pdf = run_sql(ROC_AUC, data_folder("sf0.01")).to_pandas()
    auc_pdf = run_query(evaluation.roc_auc_approx, spark).merge(exact_pdf)
    assert (
        len(auc_pdf) == len(exact_pdf)
        and (auc_pdf.auc_estimate - auc_pdf.auc).abs().max() <= 0.001
    )


def kth_nearest(points, k):
    """Return each row's distance to its k-th nearest neighbour and the indices of its k nearest.

    A row is not counted as its own neighbour.
    """
    squared_norms = (points**2).sum(axis=1)
    index_batches = []
    for batch in np.array_split(np.arange(len(points)), len(points) // 500 + 1):
        distances = (
            squared_norms[batch, None] + squared_norms - 2 * points[batch] @ points.T
        )
        distances[np.arange(len(batch)), batch] = np.inf
        index_batches.append(np.argpartition(distances, k - 1, axis=1)[:, :k])
    indices = np.concatenate(index_batches)
    return np.linalg.norm(points - points[indices[:, -1]], axis=1), indices


def load_minority_points(scale):
    valid_pdf = run_sql(ASSEMBLE_FEATURES, data_folder(scale)).to_pandas()
    minority_pdf = valid_pdf[valid_pdf.label == 1]
    return pd.DataFrame(np.stack(minority_pdf.features), minority_pdf.row_id)


def precision_at_five(pairs, points):
    kth_distances = pd.Series(kth_nearest(points.to_numpy(), 5)[0], points.index)
    deltas = (
        points.loc[pairs.row_id].to_numpy() - points.loc[pairs.neighbour_id].to_numpy()
    )
    return np.mean(np.linalg.norm(deltas, axis=1) <= kth_distances[pairs.row_id] + 1e-9)


def test_approximate_quartiles_and_distinct_counts_are_within_error_bounds(spark):
    prepared_pdf = pd.read_parquet(f"{data_folder('sf0.1')}/prepared_data.parquet")
    quartiles_pdf = run_query(features.describe_numeric_approx, spark, "sf0.1")
    stats_pdf = quartiles_pdf.merge(
        run_query(features.cardinality_approx, spark, "sf0.1"), on="feature"
    )
    assert sorted(stats_pdf.feature) == sorted(prepared_pdf.columns[1:-1])
    for row in stats_pdf.itertuples():
        non_null = prepared_pdf[row.feature].dropna()
        finite = non_null[np.isfinite(non_null)]
        num_distinct = (non_null + 0).nunique()
        assert (row.n, row.minimum, row.maximum) == (
            len(finite),
            finite.min(),
            finite.max(),
        )
        for level, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            low, high = finite.quantile(level + np.array([-1, 1]) * (0.001 + 1 / row.n))
            assert low <= estimate <= high
        assert row.present == len(non_null)
        assert abs(row.distinct_estimate - num_distinct) <= max(1, num_distinct / 20)
        assert row.kind == {0: "empty", 1: "constant", 2: "binary"}.get(
            num_distinct, "many"
        )


def test_calibrated_margins_match_platt_scaling(spark):
    scores = pd.read_parquet(f"{data_folder('sf0.01')}/model_scores.parquet")
    scores = scores[np.isfinite(scores.margin)]
    actual = run_query(evaluation.calibrate_margins, spark)
    assert len(actual) == (scores.side == "holdout").sum()
    for model, group in actual.groupby("model"):
        fit_pdf = scores[
            (scores.model == model)
            & (scores.side == "test")
            & scores.label.isin([0, 1])
        ]
        negatives, positives = np.bincount(fit_pdf.label.astype(int))
        targets = np.where(
            fit_pdf.label, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        slope, intercept = fit_logistic_newton(
            fit_pdf[["margin"]].to_numpy(), targets, 1, penalty=0
        )
        assert np.allclose(
            group.calibrated, 1 / (1 + np.exp(-slope * group.margin - intercept))
        )
