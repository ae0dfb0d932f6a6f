import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tabrisk.functions.missing import MISSING_TOKENS
from tabrisk.operators.encoding import IndicatorEncoder
from tabrisk.operators.sparse import BROADCAST_BYTES, LevelDictionary, with_vectors
from tabrisk.queries.staff import level_effects
from tabrisk.schema import HR_ORDINALS, MEASURES, NOMINALS
from tabrisk.sources.tables import create_local_df
from tests.support import data_folder, fit_logistic_newton, to_sorted_rows

SCHEMA = "id long, pay double, unit string, `site.name` string, same string"
COLUMNS = ["unit", "same", "site.name"]
ROWS = [(1, 2.5, "b", "y", "s"), (2, 0.0, "B", "x", "s"), (3, -1.0, "é", "z", "s")]


@pytest.fixture(scope="module")
def dictionary(spark):
    return LevelDictionary.fit(create_local_df(spark, ROWS, SCHEMA), COLUMNS)


@pytest.mark.parametrize("broadcast_bytes", [0, BROADCAST_BYTES])
def test_sparse_encoding_matches_dense_encoder(spark, dictionary, broadcast_bytes):
    df = create_local_df(spark, ROWS * 2, SCHEMA)
    dense_rows = IndicatorEncoder(inputCols=COLUMNS).fit(df).transform(df).collect()
    expected = [(*row[:2], np.flatnonzero(row[2:]).tolist()) for row in dense_rows]
    assert to_sorted_rows(
        dictionary.encode(df, broadcast_bytes=broadcast_bytes)
    ) == to_sorted_rows(expected)


def test_reloaded_dictionary_encodes_new_rows_as_sparse_vectors(
    spark, dictionary, tmp_path
):
    dictionary.save(tmp_path)
    reloaded = LevelDictionary.load(spark, tmp_path)
    new_df = create_local_df(spark, [ROWS[2], (4, 0.0, "new", "y", None)], SCHEMA)
    vectors = with_vectors(
        reloaded.assemble(new_df, ["pay"], ignore_unseen=True)
    ).collect()
    expected = {3: Vectors.sparse(5, {0: -1, 2: 1, 4: 1}), 4: Vectors.sparse(5, {3: 1})}
    assert dict(vectors) == expected
    with pytest.raises(
        Exception, match="unit has the level 'new', not seen in fitting"
    ):
        reloaded.encode(new_df.fillna("s")).collect()


def test_encodes_skewed_high_cardinality_column_above_broadcast_threshold(spark):
    manager_col = F.format_string("m%07d", F.greatest(F.col("id") - 500_000, F.lit(0)))
    df = spark.range(1_500_000).withColumn("manager", manager_col)
    dictionary = LevelDictionary.fit(df, ["manager"])
    assert (
        dictionary.width == 999_999
        and dictionary.sizes["manager"].bytes > BROADCAST_BYTES
    )
    expected = F.when(F.col("id") > 500_000, F.col("id") - 500_001)
    matches_expected = F.get("indicators", 0).eqNullSafe(expected)
    assert dictionary.encode(df).groupBy(matches_expected).count().collect() == [
        (True, 1_500_000)
    ]


def test_level_effects_match_dense_newton_solver(spark, tmp_path):
    data_dir = data_folder("sf0.01")
    numeric_cols = [*HR_ORDINALS, *MEASURES]
    staff_pdf = pd.read_parquet(f"{data_dir}/general_data.parquet")
    is_present = staff_pdf[list(NOMINALS)].notna() & ~staff_pdf[list(NOMINALS)].isin(
        MISSING_TOKENS
    )
    is_valid = is_present.all(axis=1) & np.isfinite(staff_pdf[numeric_cols]).all(axis=1)
    staff_pdf = staff_pdf[is_valid & staff_pdf.attrition.isin(["Yes", "No"])]
    indicators_pdf = pd.get_dummies(
        staff_pdf[list(NOMINALS)], drop_first=True, dtype=float
    )
    scaled_pdf = (staff_pdf[numeric_cols] - staff_pdf[numeric_cols].mean()) / staff_pdf[
        numeric_cols
    ].std(ddof=0)
    labels = (staff_pdf.attrition == "Yes").to_numpy(int)
    weights = len(labels) / (2 * np.bincount(labels))[labels]
    solution = fit_logistic_newton(
        np.hstack([indicators_pdf, scaled_pdf]), labels, weights, penalty=1
    )
    expected = dict(zip(indicators_pdf, solution))

    actual = level_effects(spark, data_dir, str(tmp_path)).collect()
    assert len(actual) == len(expected) + len(NOMINALS)
    for row in actual:
        coefficient = expected.get(f"{row.column_name}_{row.level}", 0)
        assert row.odds_ratio == pytest.approx(np.exp(coefficient), rel=0.01)
