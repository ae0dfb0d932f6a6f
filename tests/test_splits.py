from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabrisk.operators import splits
from tests.support import to_sorted_rows


def make_labelled_df(spark, num_negatives, num_positives):
    return spark.range(num_negatives + num_positives).withColumn(
        "y", (F.col("id") < num_positives).cast("int")
    )


def sizes(df, split_col):
    return Counter(
        {
            (split, y): count
            for split, y, count in df.groupBy(split_col, "y").count().collect()
        }
    )


@pytest.mark.parametrize(
    ("classes", "held_out"),
    [
        ((80, 20), (16, 4)),
        ((9, 2), (2, 1)),
        ((1, 0), (1, 0)),
        ((60_001, 9_998), (12_000, 2_000)),
    ],
)
def test_stratified_split_has_exact_holdout_class_counts(spark, classes, held_out):
    counts = sizes(
        splits.with_split(make_labelled_df(spark, *classes), "id", "y"), "split"
    )
    assert (counts["test", 0], counts["test", 1]) == held_out
    assert counts.total() == sum(classes)


def test_multi_pass_search_finds_exact_fold_boundaries(spark, monkeypatch):
    monkeypatch.setattr(splits, "_BITS_PER_PASS", 3)
    monkeypatch.setattr(splits, "_LAST_PASS_ROWS", 20)
    counts = sizes(
        splits.with_folds(make_labelled_df(spark, 10_000, 5_000), "id", "y"), "fold"
    )
    assert counts == {
        (fold, y): (2000, 1000)[y] for fold in range(1, 6) for y in (0, 1)
    }


@pytest.mark.parametrize("classes", [(83, 19), (7, 3), (4, 4), (20_003, 1_004)])
def test_fold_sizes_differ_by_at_most_one(spark, classes):
    counts = sizes(
        splits.with_folds(make_labelled_df(spark, *classes), "id", "y"), "fold"
    )
    for labels in ([0], [1], [0, 1]):
        fold_sizes = [sum(counts[fold, y] for y in labels) for fold in range(1, 6)]
        assert max(fold_sizes) - min(fold_sizes) <= 1


def test_split_depends_on_seed_but_not_partitioning(spark):
    df = make_labelled_df(spark, 4000, 1000)
    split_df = splits.with_split(df, "id")
    assert to_sorted_rows(split_df) == to_sorted_rows(
        splits.with_split(df.repartition(5), "id")
    )
    assert to_sorted_rows(split_df) != to_sorted_rows(
        splits.with_split(df, "id", seed=1)
    )
    mean_id = split_df.where("split = 'test'").agg(F.avg("id")).first()[0]
    assert mean_id == pytest.approx(2500, abs=150)


def test_splits_accept_empty_input_and_reject_invalid_arguments(spark):
    df = make_labelled_df(spark, 5, 5)
    assert splits.with_split(df.limit(0), "id", "y").count() == 0
    with pytest.raises(ValueError, match="must be 0 or 1"):
        splits.with_split(df.withColumn("y", F.nullif("y", F.lit(1))), "id", "y")
    with pytest.raises(ValueError, match="at least 2 folds"):
        splits.with_folds(df, "id", "y", folds=1)


@settings(database=None)
@given(st.integers(1, 10**15), st.integers(1, 10**15), st.fractions(0, 1))
def test_allocations_sum_to_total_and_are_proportional_within_rounding(
    num_negatives, num_positives, fraction
):
    num_rows = num_negatives + num_positives
    total = int(fraction * num_rows)
    allocations = splits.allocate_proportionally(
        total, {0: num_negatives, 1: num_positives}
    )
    assert sum(allocations.values()) == total
    assert abs(allocations[1] * num_rows - total * num_positives) * 2 <= num_rows
