import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabrisk.operators import leaderboards, metrics, search_logs
from tests.support import assert_same_rows, brute_force_auc, to_sorted_rows


@pytest.fixture(scope="module")
def scored(spark):
    rows = [(1, p) for p in (0.9, 0.6, 0.5)] + [
        (0, p) for p in (0.6, 0.5, 0.3, 0.2, 0.1)
    ]
    rows = [(label, int(p > 0.5), p) for label, p in rows]
    rows += [(None, 1, 0.9), (-1, 0, 0.1), (1, None, None), (1, None, math.nan)]
    return spark.createDataFrame(rows, "label int, prediction int, probability double")


def test_metrics_match_known_values(scored):
    expected = [(4, 1, 1, 2, 0.75, 2 / 3, 2 / 3, 2 / 3, 13 / 15)]
    assert_same_rows(metrics.evaluate(scored), expected)


def test_class_report_matches_known_values(scored):
    assert_same_rows(
        metrics.class_report(metrics.confusion_matrix(scored)).select(
            "entry", "recall", "support"
        ),
        [
            ("no_attrition", 0.8, 5),
            ("attrition", 2 / 3, 3),
            ("macro_avg", (0.8 + 2 / 3) / 2, 8),
            ("weighted_avg", 0.75, 8),
        ],
    )


def test_missing_class_gives_zero_scores_and_null_auc(scored):
    result = metrics.evaluate(scored.where("label = 0 and prediction = 0")).first()
    assert (result.precision, result.recall, result.f1, result.auc) == (0, 0, 0, None)


@pytest.mark.parametrize("squeeze", [1, 1e-7])
def test_exact_and_estimated_auc_match_brute_force(spark, many_slices, squeeze):
    rng = np.random.default_rng(6)
    labels = rng.integers(0, 2, 3000)
    scores = np.round((rng.random(3000) + 0.4 * labels) / 1.4, 3) * squeeze
    scores[:1000] = 0.5 * squeeze
    groups = (np.arange(3000) % 10 == 0).astype(int)
    df = spark.createDataFrame(
        pa.table({"g": groups, "label": labels, "probability": scores})
    )
    expected = [
        brute_force_auc(labels[groups == g], scores[groups == g]) for g in (0, 1)
    ]
    exact_df = metrics.roc_auc(df, ["g"])
    estimated_df = metrics.estimated_roc_auc(df, ["g"])
    assert [row[-1] for row in to_sorted_rows(exact_df)] == pytest.approx(
        expected, abs=1e-12
    )
    assert [row[-1] for row in to_sorted_rows(estimated_df)] == pytest.approx(
        expected, abs=0.001
    )


def test_ties_are_broken_by_precedence_or_model_name(scored):
    tied_df = scored.withColumn("model", F.explode(F.lit(["a", "b"])))
    for precedence, expected_best in ((None, "a"), (["b", "a"], "b")):
        comparison_df = leaderboards.compare_at_threshold(
            tied_df, precedence=precedence
        )
        assert to_sorted_rows(comparison_df.where("best").select("model")) == [
            (expected_best,)
        ]


def test_fold_summaries_match_known_values(spark):
    test_scores = [0.5, 0.6, 0.7, 0.6, 0.6]
    rows = [
        ("m", fold, "test", *[f1] * 4, None) for fold, f1 in enumerate(test_scores, 1)
    ]
    rows += [("m", fold, "train", *[0.68] * 4, None) for fold in range(1, 6)]
    metrics_ddl = ", ".join(f"{name} double" for name in metrics.METRICS)
    folds_df = spark.createDataFrame(
        rows, f"model string, fold int, side string, {metrics_ddl}"
    )

    summary = {row.metric: row for row in leaderboards.fold_summary(folds_df).collect()}
    assert (summary["f1"].verdict, summary["auc"].verdict) == ("mild", None)
    top_row = leaderboards.format_leaderboard(
        leaderboards.fold_leaderboard(folds_df)
    ).first()
    assert (top_row.f1, top_row.auc, top_row.overfitting) == (
        "0.6000 (±0.0632)",
        None,
        False,
    )
    assert to_sorted_rows(
        leaderboards.fold_box_stats(folds_df).where("outlier").select("fold")
    ) == [(1,), (3,)]


def test_search_logs_skip_failed_candidates_and_break_ties_by_id(spark):
    params = [("classifier__C", "1"), None, (None, None)]
    log_df = spark.createDataFrame(
        [
            (1, 1, "m", [], None, [0.9, 0.9, 0.9, 0.9, math.nan]),
            (2, 1, "m", [], None, [0.9, 0.9, 0.9, 0.9, None]),
            (3, 1, "m", params, [1.0], [0.3, 0.2, 0.1, 0.0, 0.0]),
            (4, 1, "m", [], [1.0] * 5, [0.1, 0.2, 0.3, 0.0, 0.0]),
            (5, 2, "m", params, None, []),
            (6, 2, "m", params, None, None),
        ],
        "candidate_id long, search_id long, model string,"
        " params array<struct<param: string, setting: string>>,"
        " train_scores array<double>, test_scores array<double>",
    )
    top_df = search_logs.top_candidates(log_df).select(
        "place", "candidate_id", "mean_train_f1"
    )
    assert to_sorted_rows(top_df) == [(1, 3, None), (2, 4, 1.0)]
    assert_same_rows(
        search_logs.winning_parameters(log_df),
        [(1, 3, "m", "C", "1", 0.12), (1, 3, "m", None, None, 0.12)],
    )
