import pytest

from tabrisk.models.families import Recipe
from tabrisk.models.linear import Logistic
from tabrisk.operators.neighbours import NeighbourSearch
from tabrisk.operators.resampling import SMOTE_NEIGHBOURS
from tabrisk.plans.extract_training import train_from_extracts
from tabrisk.schema import Roles

RECIPES = {sampler: Recipe(Logistic(), sampler) for sampler in ("smote", "smote_enn")}


@pytest.fixture
def searches(monkeypatch):
    """Record the neighbour count requested by each call to NeighbourSearch.nearest."""
    original_nearest = NeighbourSearch.nearest
    neighbour_counts = []

    def spy_nearest(search, examples, count, *args, **kwargs):
        neighbour_counts.append(count)
        return original_nearest(search, examples, count, *args, **kwargs)

    monkeypatch.setattr(NeighbourSearch, "nearest", spy_nearest)
    return neighbour_counts


def test_train_from_extracts_runs_minority_neighbour_search_once(
    planted, outputs, searches, tmp_path
):
    # Synthetic employee records.
    employees_df = planted.where("row_id > 4").selectExpr(
        "row_id as employee_id",
        "pay",
        "hours",
        "if(noise > 0, 'north', 'south') as site",
        "if(attrition = 1, 'Yes', 'No') as attrition",
    )
    extract_dir = str(tmp_path / "extracts")
    roles = Roles(sensitive=(), constant=(), ordinal=())
    employees_df.write.csv(extract_dir, header=True)
    scores_df = train_from_extracts(
        extract_dir, outputs, RECIPES, employees_df.schema, roles
    )
    assert scores_df.count() == 596 and searches.count(SMOTE_NEIGHBOURS) == 1
