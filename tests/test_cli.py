"""End-to-end tests of the CLI jobs on synthetic tables with a custom schema."""

import json

import numpy as np
import pandas as pd
import pytest

from tabrisk.cli import main
from tabrisk.models.bundle import Bundle
from tests.support import read_csv_rows, note

STAFF_COUNT = 150


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    raw_dir = tmp_path_factory.mktemp("raw")
    rng = np.random.default_rng(9)
    ids = np.arange(STAFF_COUNT)
    has_left = np.arange(STAFF_COUNT) % 5 == 0
    days = pd.date_range("2015-01-05", periods=3)

    def make_sheet(base_hour):
        times = {
            str(day.date()): day
            + pd.to_timedelta(base_hour + rng.random(STAFF_COUNT), "h").round("s")
            for day in days
        }
        return {"": ids, **times}

    tables = {
        "general_data": {
            "StaffId": ids,
            "Left": np.where(has_left, "Yes", "No"),
            "Age": ["NA", *rng.integers(20, 60, STAFF_COUNT - 1)],
            "Unit": rng.choice(["R. & D.", "Sales", "sales"], STAFF_COUNT),
            "Pay": [*rng.normal(3000, 300, STAFF_COUNT - 1), 1e6],
        },
        "employee_survey_data": {
            "StaffId": ids,
            "Mood": rng.integers(1, 5, STAFF_COUNT),
        },
        "manager_survey_data": {
            "StaffId": ids,
            "Rating": rng.integers(3, 5, STAFF_COUNT),
        },
        "in_time": make_sheet(9),
        "out_time": make_sheet(17 + 2 * has_left),
    }
    for name, columns in tables.items():
        pd.DataFrame(columns).to_csv(raw_dir / f"{name}.csv", index=False)
    roles = {"key": "StaffId", "label": "Left", "sensitive": ["Age"], "constant": []}
    (raw_dir / "roles.json").write_text(
        json.dumps(roles | {"ordinal": ["Mood", "Rating"]})
    )
    return raw_dir


def run(*args):
    main([str(arg) for arg in args])


def test_prepare_report_train_and_score_end_to_end(raw, tmp_path):
    run("prepare", raw, tmp_path, "--roles", raw / "roles.json", "--cap-outliers")
    prepared_dir = tmp_path / "prepared_data"
    df = pd.DataFrame(read_csv_rows(prepared_dir))
    attendance_cols = ["avg_arrival_time", "std_arrival_time", "avg_work_hours"]
    assert list(df) == [
        "Mood",
        "Rating",
        "Pay",
        *attendance_cols,
        "Unit_Sales",
        "Unit_sales",
        "Left",
    ]
    assert len(df) == STAFF_COUNT - 1 and df.Pay.astype(float).max() < 4
    counts = {
        row["stage"]: row["row_count"] for row in read_csv_rows(tmp_path / "row_counts")
    }
    assert (counts["general_data"], counts["complete"]) == ("150", "149")

    run("report", prepared_dir, tmp_path, "--label", "Left")
    report = read_csv_rows(tmp_path / "data_report")
    assert {"section": "class", "item": "1", "amount": "29.0"} in report

    run("train", prepared_dir, tmp_path, "--label", "Left", "--settings", '{"c": 2}')
    assert float(read_csv_rows(tmp_path / "test_metrics")[0]["auc"]) == 1

    # Scoring input has an ID column, and its column order may differ from the training data.
    scoring_df = df.drop(columns="Left").iloc[:, ::-1]
    scoring_df.to_csv(tmp_path / "new.csv", index_label="record_id")
    run("score", tmp_path / "new.csv", tmp_path, "--model", tmp_path / "model")
    expected_at_risk = [
        row for row in read_csv_rows(tmp_path / "scores") if row["prediction"] == "1"
    ]
    assert note(tmp_path, "scoring") == {
        "scored": 149,
        "at_risk": len(expected_at_risk),
    }
    assert {row["probability"] for row in read_csv_rows(tmp_path / "at_risk")} == {
        row["probability"] for row in expected_at_risk
    }


def test_raw_risk_scores_employees_from_raw_tables(spark, raw, tmp_path):
    run("raw-risk", raw, tmp_path, "--roles", raw / "roles.json")
    scores = read_csv_rows(tmp_path / "scores")
    at_risk_ids = sorted(
        int(row["StaffId"]) for row in scores if row["prediction"] == "1"
    )
    assert len(scores) == STAFF_COUNT - 1 and at_risk_ids == list(
        range(5, STAFF_COUNT, 5)
    )
    assert not {"StaffId", "Age"} & set(Bundle.load(spark, tmp_path / "model").features)


def test_tune_with_racing_skips_later_folds_for_pruned_candidates(
    spark, planted_table, tmp_path
):
    input_path = tmp_path / "prepared.csv"
    planted_table.slice(4).to_pandas().to_csv(input_path, index=False)
    search_args = (
        "--models",
        "logistic",
        "--grid",
        "full",
        "--folds",
        2,
        "--sampler",
        "none",
    )
    run("tune", input_path, tmp_path, *search_args, "--race", 4)
    assert spark.read.json(str(tmp_path / "trials")).count() == (12 + 3) * 2
    assert float(read_csv_rows(tmp_path / "test_leaderboard")[0]["auc"]) > 0.85


def test_missing_column_exits_with_column_name_in_error(raw, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run("prepare", raw, tmp_path)
    assert "lacks required columns: employee_id" in capsys.readouterr().err
