import json
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.sql import functions as F

from tabrisk.models.adapter import SparkClassifier
from tabrisk.models.bundle import Bundle, ModelMismatchError
from tabrisk.models.families import RECIPES, Recipe
from tabrisk.models.learner import TrainingSet
from tabrisk.models.linear import Logistic
from tabrisk.models.trees import BoostedTrees
from tabrisk.plans.cohort import split_and_scale
from tabrisk.plans.training import train
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    note,
    to_sorted_rows,
)

USABLE, HELD_OUT = 596, 120
BASELINE_RECIPE = Recipe(Logistic(), sampler="none")


@pytest.mark.parametrize(
    "recipe",
    [
        RECIPES["logistic_l1"],
        RECIPES["random_forest"],
        replace(RECIPES["kernel_svm"], standardize=True),
        Recipe(BoostedTrees(rounds=10, max_depth=3)),
    ],
    ids=lambda recipe: type(recipe.learner).__name__,
)
def test_model_learns_signal_and_scores_match_after_reload(
    spark, planted, outputs, recipe
):
    result = train(planted, recipe, outputs)
    assert result.test_metrics.first().auc > 0.88
    assert read_csv_rows(outputs.path("classification_report"))[-1]["support"] == str(
        HELD_OUT
    )
    rescored_df = Bundle.load(spark, outputs.path("model")).score(
        planted.where("row_id > 4")
    )
    score_cols = ["row_id", "margin", "probability", "prediction"]
    assert_same_rows(rescored_df.select(score_cols), result.scores.select(score_cols))


def test_wrapped_spark_classifier_can_be_trained_and_saved(spark, planted, outputs):
    learner = SparkClassifier(NaiveBayes(), "balanced").with_settings(
        {"modelType": "gaussian"}
    )
    for reuse in (False, True):
        result = train(planted.drop("flat"), Recipe(learner, "none"), outputs, reuse)
        assert result.test_metrics.first().auc > 0.88


def test_holdout_rows_do_not_leak_into_training(planted, outputs):
    first_run = train(planted, RECIPES["logistic"], outputs)
    holdout_ids = [
        row.row_id for row in first_run.scores.where("split = 'test'").collect()
    ]
    perturbed_pay = F.when(F.col("row_id").isin(holdout_ids), -1e6).otherwise(
        F.col("pay")
    )
    second_run = train(
        planted.withColumn("pay", perturbed_pay).repartition(3),
        RECIPES["logistic"],
        outputs,
    )
    expected = first_run.bundle.classifier["coefficients"]
    assert second_run.bundle.classifier["coefficients"] == pytest.approx(
        expected, abs=1e-8
    )


def test_split_and_scale_uses_training_set_statistics(planted, outputs, tmp_path):
    rows = split_and_scale(planted, outputs).collect()
    train_features = np.array([row.features for row in rows if row.split == "train"])
    assert (len(rows), len(train_features)) == (USABLE, USABLE - HELD_OUT)
    assert train_features.mean(axis=0) == pytest.approx([0] * 4, abs=1e-12)
    assert train_features.std(axis=0) == pytest.approx([1, 1, 1, 0])
    assert note(tmp_path, "cohort")["unusable"] == 4


def test_saved_model_is_reused_only_if_features_and_settings_match(
    planted, outputs, monkeypatch
):
    first_run = train(planted, BASELINE_RECIPE, outputs, reuse=True)
    monkeypatch.setattr(TrainingSet, "fit", None)
    assert to_sorted_rows(
        train(planted, BASELINE_RECIPE, outputs, reuse=True).scores
    ) == to_sorted_rows(first_run.scores)
    with pytest.raises(ModelMismatchError, match=r"only in the model \['pay'\]"):
        train(
            planted.withColumnRenamed("pay", "wage"),
            BASELINE_RECIPE,
            outputs,
            reuse=True,
        )
    with pytest.raises(ModelMismatchError, match="was fitted with"):
        train(
            planted,
            replace(BASELINE_RECIPE, learner=Logistic(c=5)),
            outputs,
            reuse=True,
        )
