import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabrisk.operators import copies, profile, quality, statistics
from tabrisk.operators.ordering import with_rank
from tests.support import assert_same_rows, to_sorted_rows

NAN, INF = math.nan, math.inf
COLUMNS = {
    "x": [1.0, 2.0, 3.0, 4.0, 5.0, 100.0],
    "k": [0.1] * 6,
    "flag": [0.0, -0.0, 0.0, 1.0, 1.0, 1.0],
    "gap": [1.0, None, 3.0, NAN, INF, 7.0],
    "void": [None, NAN, None, None, None, None],
}
FEATURES = list(COLUMNS)


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(pa.table(COLUMNS | {"label": [0, 0, 0, 0, 0, 1]}))


def collect_by_feature(df):
    return {row.feature: row for row in df.collect()}


def test_describe_uses_finite_values_only(table):
    stats = collect_by_feature(statistics.describe(table, FEATURES))
    assert (stats["x"].q1, stats["x"].median, stats["x"].q3) == (2.25, 3.5, 4.75)
    assert (stats["gap"].n, stats["gap"].missing, stats["gap"].maximum) == (3, 2, 7)
    assert stats["k"].std == 0
    assert (stats["void"].n, stats["void"].mean, stats["void"].median) == (
        0,
        None,
        None,
    )


def test_empty_table_profile_has_one_row_per_feature(table):
    empty_df = table.limit(0)
    assert [row.n for row in statistics.describe(empty_df, FEATURES).collect()] == [
        0
    ] * 5
    assert to_sorted_rows(profile.class_balance(empty_df, "label")) == [
        (0, 0, 0, None, None, None, False)
    ]
    assert quality.quality_issues(empty_df, FEATURES, "label").count() == 0


def test_quartiles_match_numpy_across_partitions_with_skewed_values(spark, many_slices):
    rng = np.random.default_rng(1)
    columns = {
        "smooth": rng.lognormal(size=5002),
        "hot": np.where(rng.random(5002) < 0.4, 0.25, rng.random(5002)),
    }
    df = spark.createDataFrame(pa.table(columns))
    exact = collect_by_feature(statistics.describe(df, list(columns)))
    approximate = collect_by_feature(
        statistics.describe(df, list(columns), approximate=True)
    )
    for name, values in columns.items():
        for quartile, level in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert exact[name][quartile] == pytest.approx(
                np.quantile(values, level), rel=1e-12
            )
            low, high = np.quantile(values, [level - 0.001, level + 0.001])
            assert low <= approximate[name][quartile] <= high


def test_ranks_are_consecutive_across_partitions(spark, many_slices):
    df = spark.range(1000).select((F.col("id") % 2).alias("group"), "id")
    ranked_df = with_rank(df, ["group"], [F.desc("id")])
    assert_same_rows(ranked_df, [(n % 2, n, 500 - n // 2) for n in range(1000)])


def test_exact_and_estimated_cardinality_agree_on_kinds(table):
    expected = [
        ("x", 6, "many"),
        ("k", 1, "constant"),
        ("flag", 2, "binary"),
        ("gap", 4, "many"),
        ("void", 0, "empty"),
    ]
    assert_same_rows(statistics.cardinality(table, FEATURES), expected)
    assert_same_rows(
        statistics.estimated_cardinality(table, FEATURES).drop("present"), expected
    )


def test_high_cardinality_estimate_is_within_tolerance(spark):
    df = spark.range(200_000).select((F.col("id") % 70_000 / 7).alias("x"))
    actual = statistics.estimated_cardinality(df, ["x"]).first()
    assert actual.present == 200_000
    assert actual.distinct_estimate == pytest.approx(70_000, rel=0.03)


def test_correlation_uses_complete_pairs_and_is_null_for_constants(table):
    actual = collect_by_feature(statistics.label_correlation(table, FEATURES, "label"))
    assert actual["x"].r == pytest.approx(0.999363, abs=1e-6)
    assert actual["gap"].r == pytest.approx(np.corrcoef([1, 3, 7], [0, 0, 1])[0, 1])
    assert [actual[name].place for name in ("x", "gap", "flag", "k", "void")] == [
        1,
        2,
        3,
        4,
        5,
    ]
    assert (actual["k"].r, actual["void"].pairs) == (None, 0)


def test_detects_data_quality_issues(table):
    assert_same_rows(
        quality.quality_issues(table.union(table.limit(2)), FEATURES, "label"),
        [
            ("constant", "k", 1.0),
            ("infinite", "gap", 1.0),
            ("duplicates", "table", 2.0),
            ("scale", "table", INF),
        ],
    )
    assert quality.quality_issues(table, ["x", "flag"], "label").count() == 0


def test_scale_ratio_is_null_when_all_features_are_constant(table):
    actual_df = quality.scale_disparity(statistics.moments(table, ["k", "void"]))
    assert to_sorted_rows(actual_df) == [("k", "k", 0.0, 0.0, None, False)]


def test_report_ranks_only_non_null_values(table):
    report = {
        (s, i): a for s, i, a in quality.data_report(table, FEATURES, "label").collect()
    }
    assert {item for section, item in report if section == "lowest"} == {
        "x",
        "flag",
        "gap",
    }
    assert (report["shape", "columns"], report["issue", "imbalance"]) == (6, 5)
    assert (report["mean", "void"], report["missing", "void"]) == (None, 6)
    assert ("issue", "duplicates") not in report


def test_duplicate_detection_treats_null_as_nan_and_respects_column_position(spark):
    rows = [
        (1, None, 0.0, "a"),
        (2, NAN, -0.0, "a"),
        (3, 0.0, None, "a"),
        (4, None, 0.0, None),
    ]
    df = spark.createDataFrame(rows, "id long, p double, q double, t string")
    assert to_sorted_rows(copies.find_duplicate_rows(df, ["p", "q", "t"], "id")) == [
        (2, 1, 2)
    ]


def test_large_duplicate_group_is_not_truncated(spark):
    df = spark.range(9000).withColumn(
        "x", F.when(F.col("id") % 3 == 1, -1).otherwise(F.col("id"))
    )
    expected = [(n, 1, 3000) for n in range(4, 9000, 3)]
    assert_same_rows(copies.find_duplicate_rows(df, ["x"], "id"), expected)


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark):
    df = spark.range(200_000).select(F.greatest(F.col("id"), F.lit(199_990)).alias("x"))
    first_df, second_df = (
        copies.with_row_key(input_df, "key") for input_df in (df, df.repartition(3))
    )
    assert first_df.select("key").distinct().count() == 200_000
    assert first_df.exceptAll(second_df).isEmpty()
