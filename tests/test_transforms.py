import math

import pytest

from tabrisk.functions.columns import to_double_array
from tabrisk.operators import staff
from tabrisk.operators.encoding import IndicatorEncoder
from tabrisk.operators.examples import (
    ClassCounts,
    class_weights,
    feature_names,
    to_examples,
)
from tabrisk.operators.scaling import Standardizer
from tabrisk.schema import Roles
from tests.support import assert_same_rows, to_sorted_rows

NAN, INF = math.nan, math.inf


def test_standardizer_uses_population_stddev_of_finite_values(spark):
    rows = [(1, 0.1, None), (2, 0.1, NAN), (3, INF, None), (None, 0.1, None)]
    df = spark.createDataFrame(rows, "`a.b` long, k double, void double")
    z_score = math.sqrt(1.5)
    assert_same_rows(
        Standardizer(inputCols=df.columns).fit(df).transform(df),
        [
            (-z_score, 0.0, None),
            (0.0, 0.0, None),
            (z_score, None, None),
            (None, 0.0, None),
        ],
    )


def test_encoder_sorts_levels_by_code_point_and_drops_first(spark):
    df = spark.createDataFrame([("b",), ("B",), ("it's",), ("b ",), ("B",)], ["c"])
    encoder = IndicatorEncoder(inputCols=["c"]).fit(df)
    assert encoder.indicator_names == ["c_b", "c_b ", "c_it's"]
    assert_same_rows(
        encoder.transform(df).select(
            to_double_array(encoder.output_columns), encoder.active_names()
        ),
        [([1, 0, 0], ["c_b"]), ([0, 1, 0], ["c_b "]), ([0, 0, 1], ["c_it's"])]
        + [([0, 0, 0], [])] * 2,
    )


def test_single_level_column_produces_no_indicators(spark):
    df = spark.createDataFrame([(1, "only")], ["id", "c"])
    encoder = IndicatorEncoder(inputCols=["c"]).fit(df)
    encoded_df = encoder.transform(df).select(
        to_double_array(encoder.output_columns), encoder.active_names()
    )
    assert to_sorted_rows(encoded_df) == [([], [])]


@pytest.mark.parametrize("seen", [["a", "b"], ["a"]])
def test_unseen_level_error_names_column_and_level(spark, seen):
    train_df = spark.createDataFrame([(1, level) for level in seen], ["id", "c"])
    encoder = IndicatorEncoder(inputCols=["c"]).fit(train_df)
    with pytest.raises(Exception, match="c has the level 'z', not seen in fitting"):
        encoder.transform(spark.createDataFrame([(1, "z")], ["id", "c"])).collect()


def test_encoder_rejects_column_exceeding_max_levels(spark):
    with pytest.raises(ValueError, match="more than 10 levels"):
        IndicatorEncoder(inputCols=["id"], maxLevels=10).fit(spark.range(11))


def test_filtering_before_joins_matches_filtering_after(spark):
    staff_rows = [(1, "Yes", 30.0), (1, "yes", 31.0), (2, "No", NAN), (3, "No", 40.0)]
    staff_rows.append((None, "No", 50.0))
    staff_df = spark.createDataFrame(staff_rows, "id long, left string, age double")
    survey_dfs = [
        spark.createDataFrame(
            [(1, 4), (1, None), (2, 1), (None, 2)], "id long, mood long"
        )
    ]
    joined_df = staff.enrich(staff_df, survey_dfs, "id")
    complete_df = staff.enrich_complete_staff(staff_df, survey_dfs, "id")
    assert joined_df.count() == 7
    assert_same_rows(complete_df, staff.drop_incomplete(joined_df))

    roles = Roles("id", "left", sensitive=("age",), constant=(), ordinal=("mood",))
    assert_same_rows(
        staff.drop_excluded_columns(complete_df, roles), [(1, 4, 1), (1, 4, None)]
    )
    with pytest.raises(ValueError, match="lacks required columns: age"):
        staff.drop_excluded_columns(complete_df.drop("age"), roles)


def test_to_examples_drops_invalid_rows_and_preserves_feature_names(planted):
    examples_df = to_examples(planted, "row_id", "attrition")
    assert feature_names(examples_df) == ["pay", "hours", "noise", "flat"]
    assert sorted(row.row_id for row in examples_df.collect()) == list(range(5, 601))


def test_class_weights():
    assert class_weights("balanced", ClassCounts(80, 20)) == (0.625, 2.5)
    assert class_weights("balanced", ClassCounts(80, 80)) == class_weights(
        None, ClassCounts(1, 2)
    )
    assert class_weights({0: 1, 1: 3}, ClassCounts(80, 20)) == (1, 3)
    with pytest.raises(ValueError, match="unknown class weight"):
        class_weights("even", ClassCounts(1, 1))
