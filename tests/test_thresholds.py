from tabrisk.plans.thresholds import tune_thresholds
from tabrisk.sources.tables import create_local_df
from tests.support import assert_same_rows, read_csv_rows

PREDICTION_SCHEMA = "model string, label int, probability double"


def test_tuning_breaks_ties_by_highest_threshold_and_uses_holdout_only_for_evaluation(
    spark, outputs, many_slices
):
    tied_rows = [("tied", 1, 0.9), ("tied", 0, 0.7), ("tied", 0, 0.4), ("tied", 1, 0.4)]
    ignored_rows = [
        ("tied", -1, 0.95),
        ("tied", 1, float("nan")),
        ("stayers only", 0, 0.2),
    ]
    out_of_fold_df = create_local_df(
        spark, [*tied_rows, *ignored_rows, ("untested", 1, 0.3)], PREDICTION_SCHEMA
    )
    holdout_df = create_local_df(
        spark, [("tied", 1, 0.9), ("tied", 1, 0.6), ("tied", 0, 0.5)], PREDICTION_SCHEMA
    )
    expected = [
        ("tied", 0.9, 2 / 3, 1, 0, 1, 1, 1.0, 0.5, 2 / 3, 1.0),
        ("untested", 0.3, 1.0, 0, 0, 0, 0, 0.0, 0.0, 0.0, 0.0),
    ]
    assert_same_rows(tune_thresholds(out_of_fold_df, holdout_df, outputs), expected)
    pr_curve = [
        row
        for row in read_csv_rows(outputs.path("precision_recall"))
        if row["model"] == "tied"
    ]
    points = sorted(
        (row["threshold"], row["precision"], row["recall"]) for row in pr_curve
    )
    assert points == [
        ("0.4", "0.5", "1.0"),
        ("0.7", "0.5", "0.5"),
        ("0.9", "1.0", "0.5"),
    ]
