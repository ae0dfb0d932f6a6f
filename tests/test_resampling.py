from collections import Counter

import numpy as np
import pytest

from tabrisk.models.learner import TrainingSet
from tabrisk.operators import resampling
from tabrisk.operators.examples import ClassCounts
from tabrisk.operators.resampling import ResamplingError
from tabrisk.runtime import storage
from tests.support import brute_force_neighbours, make_examples_df, to_sorted_rows

COUNTS = ClassCounts(330, 50)
LABELS = np.repeat([1, 0], [50, 330])


@pytest.fixture(scope="module")
def points():
    points = np.random.default_rng(2).normal(size=(380, 3)) + LABELS[:, None]
    points[:10] = points[0]
    return points


@pytest.fixture(scope="module")
def examples(spark, points):
    return make_examples_df(spark, points, LABELS)


def test_smote_interpolates_between_minority_neighbours(examples, points):
    synthetic_rows = resampling.generate_synthetic_rows(examples, COUNTS).collect()
    nearest = brute_force_neighbours(points[:50], np.arange(50), 5)
    assert len(synthetic_rows) == len({row.row_id for row in synthetic_rows}) == 280
    for row in synthetic_rows:
        start = points[row.parent_id]
        end = points[row.neighbour_id]
        assert row.neighbour_id in [
            neighbour_id for _, neighbour_id in nearest[row.parent_id]
        ]
        assert row.label == 1 and 0 <= row.step < 1
        assert row.features == pytest.approx(start + row.step * (end - start))
    assert set(Counter(row.parent_id for row in synthetic_rows).values()) == {5, 6}
    assert len({(row.parent_id, row.neighbour_id) for row in synthetic_rows}) == 250
    assert np.mean([row.step for row in synthetic_rows]) == pytest.approx(0.5, abs=0.06)


def test_oversampling_is_independent_of_row_order_and_partitioning(examples):
    shuffled_df = examples.repartition(3).sortWithinPartitions("features")
    first_df, second_df = (
        resampling.oversample(df, COUNTS).rows for df in (examples, shuffled_df)
    )
    assert to_sorted_rows(first_df) == to_sorted_rows(second_df)


def test_smote_handles_either_minority_class_and_skips_balanced_data(spark, points):
    flipped_df = make_examples_df(spark, points, 1 - LABELS)
    synthetic_df = resampling.generate_synthetic_rows(flipped_df, ClassCounts(50, 330))
    assert to_sorted_rows(synthetic_df.groupBy("label").count()) == [(0, 280)]
    balanced_df = make_examples_df(spark, points[:100], LABELS[:100])
    assert (
        resampling.generate_synthetic_rows(balanced_df, ClassCounts(50, 50)).count()
        == 0
    )


def test_enn_removes_row_with_opposite_class_neighbours(spark):
    df = make_examples_df(spark, [0, 1, 2, 3, 6.5, 20, 21, 22, 23], [0] * 4 + [1] * 5)
    removed_df = resampling.with_neighbour_agreement(df).where("not kept")
    assert to_sorted_rows(removed_df.select("features", "agreeing")) == [([6.5], 0)]


def test_smote_enn_matches_brute_force(examples):
    flagged_df, counts = resampling.oversample_and_mark(examples, COUNTS)
    rows = flagged_df.collect()
    labels = {row.row_id: row.label for row in rows}
    nearest = brute_force_neighbours(
        np.array([row.features for row in rows]), np.array(list(labels)), 3
    )
    for row in rows:
        assert row.kept == all(
            labels[neighbour_id] == row.label for _, neighbour_id in nearest[row.row_id]
        )
    retained_counts = Counter(row.label for row in rows if row.kept)
    assert (len(rows), counts) == (660, (retained_counts[0], retained_counts[1]))


def test_oversampling_raises_with_too_few_minority_rows(spark):
    df = make_examples_df(spark, range(30), [1] * 5 + [0] * 25)
    with pytest.raises(
        ResamplingError, match="more than 5 minority rows, but there are 5"
    ):
        resampling.oversample(df, ClassCounts(25, 5))


def test_smote_enn_raises_when_a_class_would_be_empty(spark):
    alternating_df = make_examples_df(spark, range(20), [0, 1] * 10)
    with pytest.raises(ResamplingError, match="would remove every row"):
        resampling.rebalance(alternating_df, ClassCounts(10, 10), "smote_enn")


def test_smote_enn_materializes_features_only_once(examples, monkeypatch):
    materialize, columns = resampling.settled, []
    monkeypatch.setattr(
        resampling, "settled", lambda df: columns.extend(df.columns) or materialize(df)
    )
    resampled_df, counts = resampling.rebalance(examples, COUNTS, "smote_enn")
    assert resampled_df.count() == counts.total and columns.count("features") == 1


def test_training_set_cleans_up_intermediate_oversampled_data(
    spark, examples, monkeypatch
):
    expected = to_sorted_rows(resampling.rebalance(examples, COUNTS, "smote_enn").rows)
    checkpoint, columns = storage.checkpoint, []
    monkeypatch.setattr(
        storage, "checkpoint", lambda df: columns.extend(df.columns) or checkpoint(df)
    )
    assert to_sorted_rows(TrainingSet.of(examples, "smote_enn").rows) == expected
    remaining = storage.list_names(spark, storage.get_shared_folder(spark))
    assert columns.count("features") == 1 and not [
        name for name in remaining if name.startswith("resampling")
    ]
