"""Check physical plans for scalability problems that query results would not reveal."""

import pytest

from tabrisk.queries import attendance, evaluation, features, handover
from tests.support import data_folder


@pytest.fixture
def plan_of(spark, capsys):
    def explain_query(query) -> str:
        query(spark, data_folder("sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize(
    "query",
    [
        attendance.hours_by_attrition,
        features.quality_issues,
        features.duplicate_rows,
        evaluation.compare_models,
    ],
)
def test_no_cross_joins_or_row_at_a_time_python_udfs(plan_of, query):
    plan = plan_of(query)
    assert not any(
        node in plan for node in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )


@pytest.mark.parametrize("query", [handover.score_saved_model])
def test_scoring_does_not_shuffle(plan_of, query):
    assert "Exchange" not in plan_of(query)


def test_badge_table_is_not_broadcast(plan_of):
    assert "Broadcast" not in plan_of(attendance.daily_attendance)


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(evaluation.classification_report)
    assert "EqualTo(side,holdout)" in plan
    assert (
        "ReadSchema: struct<model:string,side:string,label:int,prediction:int>" in plan
    )
