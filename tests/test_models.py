import re
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tabrisk.models import passes
from tabrisk.models.calibration import calibrate, fit_sigmoids
from tabrisk.models.families import GRIDS
from tabrisk.models.kernel import KernelSvm
from tabrisk.models.learner import FIT_TASKS_SETTING, Fold, Learner, TrainingSet
from tabrisk.models.linear import LinearSvm, Logistic
from tabrisk.models.nystrom import Kernel, Nystrom
from tabrisk.models.search import generate_candidates
from tabrisk.models.trees import BoostedTrees, RandomForest
from tabrisk.runtime.concurrency import WeightedSemaphore
from tests.support import make_examples_df, fit_logistic_newton, svm_lower_bound

RNG = np.random.default_rng(11)
FEATURES = np.column_stack([RNG.normal(size=(400, 4)) * [1, 3, 0.3, 1], np.zeros(400)])
LABELS = (FEATURES @ [2, -0.5, 0, 0, 0] + RNG.normal(size=400) > 1.8).astype(int)
WEIGHTS = 400 / (2 * np.bincount(LABELS))[LABELS]


@pytest.fixture(scope="module")
def training(spark):
    return TrainingSet.of(make_examples_df(spark, FEATURES, LABELS))


def collect_column(df, column):
    return np.array([row[0] for row in df.orderBy("row_id").select(column).collect()])


def with_unique_sides(df):
    """Set ``side`` to the zero-padded row ID so scores can be matched back to their rows."""
    return df.withColumn("side", F.format_string("%04d", "row_id"))


def test_l2_logistic_regression_matches_newton_solver(training):
    model = Logistic(c=0.5, tolerance=1e-10).fit(training)
    expected = fit_logistic_newton(FEATURES, LABELS, 0.5 * WEIGHTS, penalty=1)
    assert [*model["coefficients"], model["intercept"]] == pytest.approx(
        expected, abs=1e-5
    )


@pytest.mark.parametrize("penalty", ["l1", "l2"])
def test_nonzero_constant_feature_does_not_change_coefficients(
    spark, training, penalty
):
    shifted = TrainingSet.of(
        make_examples_df(spark, FEATURES - [0, 0, 0, 0, 0.0581238], LABELS)
    )
    learner = Logistic(penalty=penalty, tolerance=1e-10)
    expected = learner.fit(training)["coefficients"]
    repartitioned = replace(shifted, vectors=shifted.vectors.repartition(3))
    assert learner.fit(repartitioned)["coefficients"] == pytest.approx(
        expected, abs=1e-4
    )


def test_l1_logistic_regression_is_sparse_and_optimal(training):
    model = Logistic(c=0.05, penalty="l1", tolerance=1e-10).fit(training)
    coefficients = np.array(model["coefficients"])
    residuals = collect_column(model.transform(training.rows), "probability") - LABELS
    gradient = 0.05 * FEATURES.T @ (WEIGHTS * residuals)
    nonzero = coefficients != 0
    assert nonzero.tolist() == [True, True, False, False, False]
    assert gradient[nonzero] == pytest.approx(-np.sign(coefficients[nonzero]), abs=1e-4)
    assert (np.abs(gradient[~nonzero]) <= 1).all()


def test_svm_converges_and_probability_increases_with_margin(training):
    svm = LinearSvm()
    model = svm.fit(training)
    lower_bound = svm_lower_bound(FEATURES, LABELS, WEIGHTS)
    assert lower_bound <= svm.objective(model, training) <= 1.002 * lower_bound
    scored_df = model.transform(training.rows)
    margins = collect_column(scored_df, "margin")
    probabilities = collect_column(scored_df, "probability")
    assert (np.diff(probabilities[np.argsort(margins)]) > 0).all()
    assert (collect_column(scored_df, "prediction") == (margins > 0)).all()
    assert probabilities.mean() == pytest.approx(LABELS.mean(), abs=0.02)


def test_svm_is_independent_of_partition_count(training):
    repartitioned = replace(training, vectors=training.vectors.repartition(20))
    expected = LinearSvm().fit_margin(training)["coefficients"]
    assert LinearSvm().fit_margin(repartitioned)["coefficients"] == pytest.approx(
        expected, abs=1e-9
    )


def test_only_nonlinear_kernels_separate_concentric_circles(spark):
    angles = np.random.default_rng(1).uniform(0, 7, 400)
    labels = np.arange(400) % 2
    points = np.column_stack([np.cos(angles), np.sin(angles)]) * (1 + labels[:, None])
    df = make_examples_df(spark, points, labels)
    training = TrainingSet.of(df.where("row_id < 300"))
    test_df = df.where("row_id >= 300")

    def compute_accuracy(kernel):
        model = KernelSvm(kernel=kernel, degree=2, landmarks=40).fit_margin(training)
        return (
            collect_column(model.transform(test_df), "prediction") == labels[300:]
        ).mean()

    assert compute_accuracy("rbf") == compute_accuracy("poly") == 1
    assert compute_accuracy("linear") < 0.75


def test_leverage_sampling_approximates_kernel_better_than_uniform(spark):
    # One dense cluster, plus 20 outlying clusters of five rows each.
    rng = np.random.default_rng(2)
    points = rng.normal(0, 0.2, size=(1000, 4))
    points[:100] += rng.normal(0, 6, size=(20, 4)).repeat(5, axis=0)
    df = make_examples_df(spark, points, [0] * 1000)
    kernel = Kernel("rbf", 0.25)
    exact_kernel = np.exp(-0.25 * ((points[:, None] - points) ** 2).sum(axis=2))

    def compute_errors(mapping):
        return exact_kernel - mapping.apply(points) @ mapping.apply(points).T

    leverage, uniform = (
        Nystrom.fit(df, kernel, 40, method) for method in ("leverage", "uniform")
    )
    errors = compute_errors(leverage)
    assert np.linalg.norm(errors) < np.linalg.norm(compute_errors(uniform)) / 3
    rmse = np.sqrt((errors[np.triu_indices(1000, 1)] ** 2).mean())
    reported = leverage.errors(df, 1000).first()
    assert list(reported) == pytest.approx([np.trace(errors) / 1000, rmse, 499_500])
    repartitioned = Nystrom.fit(df.repartition(3), kernel, 40)
    assert np.array_equal(repartitioned.landmarks, leverage.landmarks)


@pytest.mark.parametrize("name", ["rbf", "poly", "sigmoid"])
def test_nystrom_is_exact_with_fewer_distinct_rows_than_landmarks(spark, name):
    points = np.tile(np.eye(3), (20, 1))
    kernel = Kernel(name, 0.5)
    mapping = Nystrom.fit(make_examples_df(spark, points, [0] * 60), kernel, 16)
    mapped = mapping.apply(points)
    assert mapped @ mapped.T == pytest.approx(kernel.between(points, points), abs=1e-9)


@pytest.mark.parametrize(
    ("learner", "native"),
    [
        (
            RandomForest(trees=8, max_depth=4, min_split=9),
            partial(
                RandomForestClassifier,
                numTrees=8,
                maxDepth=4,
                minInstancesPerNode=5,
                featureSubsetStrategy="2",
            ),
        ),
        (
            BoostedTrees(rounds=4, max_depth=2, positive_weight=3),
            partial(GBTClassifier, maxIter=4, maxDepth=2),
        ),
    ],
)
def test_tree_models_match_mllib_and_score_without_python_udfs(
    training, capsys, learner, native
):
    model = training.fit(
        native(weightCol="weight", seed=42), learner.weights(training.counts)
    )
    expected = collect_column(
        model.transform(training.vectors), vector_to_array("probability")[1]
    )
    scored_df = learner.fit(training).transform(training.rows)
    assert collect_column(scored_df, "probability") == pytest.approx(expected)
    scored_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def margins_by_member(learners, training):
    trials = Learner.trials(
        learners, [Fold(1, training, with_unique_sides(training.rows))]
    )
    scores = (
        pa.concat_tables(trial().toArrow() for trial in trials)
        .sort_by("side")
        .to_pandas()
    )
    return len(trials), [
        group.margin.to_numpy() for _, group in scores.groupby("member")
    ]


def test_staged_boosting_scores_match_individual_fits(training):
    params = {
        "max_depth": 2,
        "row_share": 0.8,
        "feature_share": 0.7,
        "positive_weight": 2,
    }
    learners = [BoostedTrees(rounds, **params) for rounds in (3, 7, 1)] + [
        BoostedTrees(2, 1)
    ]
    num_fits, margins = margins_by_member(learners, training)
    assert num_fits == 2
    for learner, actual in zip(learners, margins, strict=True):
        expected = collect_column(
            learner.fit(training).transform(training.rows), "margin"
        )
        assert actual == pytest.approx(expected, abs=1e-12)


def test_forests_with_equivalent_mllib_params_reuse_largest_forest(training):
    largest = RandomForest(5, None, min_split=5)
    learners = [replace(largest, trees=2), largest, RandomForest(3, 30, min_leaf=3)]
    num_fits, margins = margins_by_member(learners, training)
    probability = vector_to_array("probability")[1]
    forest = largest.grow(training)
    assert "trees" not in vars(forest) | vars(RandomForest.first_trees(forest, 2))
    trees = forest.trees
    votes = np.array(
        [
            collect_column(tree.transform(training.vectors), probability)
            for tree in trees
        ]
    )
    assert num_fits == 1
    for learner, actual in zip(learners, margins, strict=True):
        assert actual == pytest.approx(votes[: learner.trees].mean(axis=0) - 0.5)


def test_single_boosting_trial_scores_match_final_model(training):
    learner = BoostedTrees(rounds=4, max_depth=3)
    (trial,) = BoostedTrees.trials(
        [learner], [Fold(1, training, with_unique_sides(training.rows))]
    )
    expected = collect_column(learner.fit(training).transform(training.rows), "margin")
    assert trial().toArrow().sort_by("side")["margin"].to_numpy() == pytest.approx(
        expected
    )


def test_forest_trial_scores_match_final_models(training):
    param_sets = [(6, None, 2), (3, 2, 40), (5, 9, 40), (1, 1, 2)]
    learners = [RandomForest(*params) for params in param_sets]
    trials = RandomForest.trials(
        learners, [Fold(1, training, with_unique_sides(training.rows))]
    )
    scores = (
        pa.concat_tables(trial().toArrow() for trial in trials)
        .sort_by("side")
        .to_pandas()
    )
    for member, learner in enumerate(learners):
        expected = collect_column(
            learner.fit(training).transform(training.rows), "margin"
        )
        assert scores.margin[scores.member == member].to_numpy() == pytest.approx(
            expected
        )


@pytest.fixture
def grouped_fits(spark, monkeypatch):
    """Record each fit's (partitions, row count, model), using 2,000 leaves per group and 6 tasks."""
    original_fit, fits = TrainingSet.fit, []

    def record_fit(training, *args):
        model = original_fit(training, *args)
        vectors_df = training.vectors
        fits.append((vectors_df.rdd.getNumPartitions(), vectors_df.count(), model))
        return model

    monkeypatch.setattr(TrainingSet, "fit", record_fit)
    monkeypatch.setattr("tabrisk.models.trees._LEAVES_PER_GROUP", 2_000, raising=False)
    spark.conf.set(FIT_TASKS_SETTING, "6")
    yield fits
    spark.conf.unset(FIT_TASKS_SETTING)


def test_large_forest_candidates_are_fitted_in_groups_and_use_all_trees(
    spark, grouped_fits
):
    training = TrainingSet.of(make_examples_df(spark, FEATURES, LABELS))
    learners = [
        RandomForest(num_trees, None, min_split=9) for num_trees in (7, 13, 5, 2)
    ]
    _, margins = margins_by_member(learners, training)
    assert [fit[:2] for fit in grouped_fits] == [(2, 400)] * 3
    by_seed = {model.getSeed(): model for *_, model in grouped_fits}
    trees = [
        tree
        for group in learners[1].groups(training)
        for tree in by_seed[group.seed].trees
    ]
    probability = vector_to_array("probability")[1]
    votes = np.array(
        [
            collect_column(tree.transform(training.vectors), probability)
            for tree in trees
        ]
    )
    assert len(votes) == len(np.unique(votes, axis=0)) == 13
    for learner, actual in zip(learners, margins, strict=True):
        assert actual == pytest.approx(
            votes[: learner.trees].mean(axis=0) - 0.5, abs=1e-12
        )


def test_large_forest_reloads_as_one_model_matching_trial_scores(
    spark, grouped_fits, tmp_path
):
    training = TrainingSet.of(make_examples_df(spark, FEATURES, LABELS))
    learner = RandomForest(13, None, min_split=9)
    learner.fit(training).save(str(tmp_path / "forest"))
    assert [fit[:2] for fit in grouped_fits] == [(2, 400)] * 3
    loaded = PipelineModel.load(str(tmp_path / "forest"))
    assert (loaded.stages[1].getNumTrees, loaded.stages[1].getSeed()) == (
        13,
        learner.seed,
    )
    _, (expected,) = margins_by_member([learner], training)
    assert collect_column(loaded.transform(training.rows), "margin") == pytest.approx(
        expected, abs=1e-12
    )


def test_small_forest_is_fitted_once_using_all_tasks(spark, grouped_fits):
    training = TrainingSet.of(make_examples_df(spark, FEATURES, LABELS))
    margins_by_member([RandomForest(13, max_depth=3)], training)
    assert [(*fit, model.getSeed()) for *fit, model in grouped_fits] == [(6, 400, 42)]


def test_forest_scores_after_session_uses_observation(spark, training):
    spark.range(3).observe(Observation(), F.count("*").alias("rows")).collect()
    scored_df = (
        RandomForest(trees=2, max_depth=2).fit(training).transform(training.rows)
    )
    assert len(collect_column(scored_df, "probability")) == 400


def test_training_set_partition_count_follows_fit_tasks_setting(spark, training):
    assert training.vectors.rdd.getNumPartitions() == 2
    spark.conf.set(FIT_TASKS_SETTING, "5")
    try:
        assert TrainingSet.of(training.rows).vectors.rdd.getNumPartitions() == 5
    finally:
        spark.conf.unset(FIT_TASKS_SETTING)


def test_calibration_job_count_does_not_scale_with_model_count(spark):
    def count_jobs(num_models):
        columns = {
            "margin": np.tile(FEATURES[:, 0], num_models),
            "label": np.tile(LABELS, num_models),
        }
        columns["model"] = np.repeat(range(num_models), 400)
        scores_df = spark.createDataFrame(pa.table(columns))
        spark.sparkContext.setLocalProperty(
            "spark.jobGroup.id", f"calibrating {num_models}"
        )
        try:
            assert fit_sigmoids(scores_df).count() == num_models
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(
                f"calibrating {num_models}"
            )
        )

    assert 0 < count_jobs(60) <= count_jobs(2) + 2


def test_calibration_matches_newton_solver_and_skips_degenerate_models(spark):
    margins = FEATURES[:, 0]
    separable = margins + 20 * LABELS
    models = {"a": (margins, LABELS), "apart": (separable, LABELS)}
    degenerate_models = {
        "flat": (0 * margins, LABELS),
        "one_class": (margins, 0 * LABELS),
    }
    scores_df = spark.createDataFrame(
        pa.concat_tables(
            pa.table(
                {
                    "model": [name] * 401,
                    "margin": [*values, np.nan],
                    "label": [*labels, 1],
                }
            )
            for name, (values, labels) in (models | degenerate_models).items()
        )
    )
    actual = (
        calibrate(scores_df, scores_df)
        .groupBy("model", "slope", "intercept")
        .count()
        .collect()
    )
    negatives, positives = np.bincount(LABELS)
    targets = np.where(LABELS, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    assert {row.model for row in actual} == set(models)
    for name, slope, intercept, num_rows in actual:
        expected = fit_logistic_newton(
            models[name][0][:, None], targets, np.ones(400), penalty=0
        )
        assert [slope, intercept] == pytest.approx(
            expected, abs=1e-8
        ) and num_rows == 400


def test_training_requires_both_classes(spark):
    with pytest.raises(ValueError, match="class 1 is empty"):
        TrainingSet.of(make_examples_df(spark, range(5), [0] * 5))


def test_kernel_svm_matches_linear_svm_without_materializing_mapped_features(
    training, monkeypatch
):
    learner = KernelSvm(landmarks=24, class_weight="balanced")
    mapping = learner.mapping(training.rows, training.width)
    mapped_df = training.rows.withColumn("features", mapping.description())
    stored = TrainingSet.store(mapped_df, training.counts, mapping.projection.shape[1])
    expected = collect_column(
        LinearSvm().fit(stored).transform(stored.rows), "probability"
    )
    monkeypatch.delattr(TrainingSet, "store")
    actual = collect_column(
        learner.fit(training).transform(training.rows), "probability"
    )
    assert actual == pytest.approx(expected, abs=1e-8)


def test_batched_svm_candidates_match_individual_fits(training):
    learners = [
        LinearSvm(0.01),
        LinearSvm(10, "none"),
        LinearSvm(0.01),
        LinearSvm(1, (1, 3)),
    ]
    num_trials, margins = margins_by_member(learners, training)
    assert num_trials == 1
    for learner, actual in zip(learners, margins, strict=True):
        expected = collect_column(
            learner.fit_margin(training).transform(training.rows), "margin"
        )
        assert actual == pytest.approx(expected, abs=1e-12)


def test_batched_logistic_candidates_converge_to_optima(training):
    c_values = np.geomspace(0.001, 100, 7).tolist()
    learners = [Logistic(c, penalty) for penalty in ("l2", "l1") for c in c_values]
    num_trials, margins = margins_by_member(learners, training)
    assert num_trials == 1
    for c, actual in zip(c_values, margins):
        *coefficients, intercept = fit_logistic_newton(
            FEATURES, LABELS, c * WEIGHTS, penalty=1
        )
        assert actual == pytest.approx(FEATURES @ coefficients + intercept, abs=1e-4)
    for learner, actual in zip(learners[7::2], margins[7::2], strict=True):
        model = replace(learner, tolerance=1e-12).fit(training)
        expected = FEATURES @ model["coefficients"] + model["intercept"]
        assert actual == pytest.approx(expected, abs=1e-4)


def test_full_logistic_grid_converges_in_few_passes(spark, monkeypatch):
    labels = (
        FEATURES[:, 0] + np.random.default_rng(1).normal(size=400)
    ).argsort().argsort() // 200
    balanced = TrainingSet.of(make_examples_df(spark, FEATURES, labels))
    learners = [
        Logistic(**params) for params in generate_candidates(GRIDS["full"]["logistic"])
    ]
    original_totals, calls = passes._totals, []
    monkeypatch.setattr(
        passes, "_totals", lambda *args: calls.append(1) or original_totals(*args)
    )
    num_trials, margins = margins_by_member(learners, balanced)
    assert num_trials == 1 and 0 < len(calls) <= 10
    for learner, actual in zip(learners, margins, strict=True):
        *coefficients, intercept = fit_logistic_newton(
            FEATURES, labels, np.full(400, learner.c), penalty=1
        )
        assert actual == pytest.approx(FEATURES @ coefficients + intercept, abs=1e-4)


def test_feature_min_max_is_cached_per_training_set(training):
    assert training.extremes is training.extremes
    assert np.array_equal(
        training.extremes, [FEATURES.min(axis=0), FEATURES.max(axis=0)]
    )
    positives = training.where(F.col("label") == 1)
    assert np.array_equal(positives.extremes[0], FEATURES[LABELS == 1].min(axis=0))


def test_solver_pass_limits_arrow_batch_size(spark, monkeypatch):
    def measure_max_batch_bytes(batches, **kwargs):
        max_bytes = np.float64(max(batch.nbytes for batch in batches))
        yield pa.record_batch(
            {"problem": [0], "start": [0], "amounts": [max_bytes.tobytes()]}
        )

    def run_single_pass():
        return (yield None)

    monkeypatch.setattr(passes, "_sums", measure_max_batch_bytes)
    columns = "array_repeat(double(id), 40) as features", "0 as label", "0 as fold"
    df = spark.range(0, 60_000, 1, 1).selectExpr(*columns)
    ((max_bytes,),) = passes.solve_batch(
        df, [passes.Problem(run_single_pass(), [1, 1])]
    )
    assert max_bytes < 4e6


def test_fit_semaphore_weight_increases_with_model_size(training, monkeypatch):
    acquire, weights = WeightedSemaphore.taking, []
    monkeypatch.setattr(
        WeightedSemaphore,
        "taking",
        lambda *args: weights.append(args[1]) or acquire(*args),
    )
    for learner in (
        Logistic(),
        BoostedTrees(1, 1),
        RandomForest(50, 1),
        RandomForest(50, 8),
    ):
        learner.fit(training)
    assert len(weights) == 4 and (np.diff(weights) > 0).all()
