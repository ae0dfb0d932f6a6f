"""Tests that saved models and completed trials survive a crash at any point in a run."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tabrisk.cli import main
from tabrisk.models.bundle import Bundle, ModelStore
from tabrisk.models.linear import LinearModel
from tabrisk.operators.copies import table_digest
from tabrisk.plans.model_refresh import refresh_model
from tabrisk.runtime import storage, versions
from tests.support import read_csv_rows


class SimulatedCrash(BaseException):
    """Simulates abrupt process termination, bypassing cleanup in `except Exception` handlers."""


def make_linear_bundle(slope):
    pipeline_model = PipelineModel([LinearModel(coefficients=[slope], intercept=0.0)])
    return Bundle(pipeline_model, ["pay"], {"slope": slope})


def inject_crash(monkeypatch, func_name, path_fragment):
    original_func = getattr(storage, func_name)

    def crash_on_matching_path(spark, path, *args):
        if path_fragment in path:
            raise SimulatedCrash
        original_func(spark, path, *args)

    monkeypatch.setattr(storage, func_name, crash_on_matching_path)


def test_interrupted_save_keeps_previous_model_active(spark, tmp_path, monkeypatch):
    make_linear_bundle(1.0).save(spark, tmp_path)
    crash_points = [
        ("write_text", "manifest"),
        ("write_text", "_FINISHED"),
        ("move_marker", "in_use"),
    ]
    for crash_point in crash_points:
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            inject_crash(patch, *crash_point)
            make_linear_bundle(2.0).save(spark, tmp_path)
        assert Bundle.load(spark, tmp_path).classifier["coefficients"] == [1.0]
    make_linear_bundle(3.0).save(spark, tmp_path)
    store = ModelStore(spark, tmp_path)
    assert [
        store.manifest(version)["settings"]["slope"] for version in store.versions()
    ] == [1, 2, 3]
    assert store.current() == store.find(slope=3.0) and store.find(slope=4.0) is None
    incomplete_version = sorted(
        path.name for path in (tmp_path / "versions").iterdir()
    )[1]
    with pytest.raises(FileNotFoundError, match="no finished version"):
        store.use(incomplete_version)


def test_rollback_steps_through_earlier_versions(spark, tmp_path):
    store = ModelStore(spark, tmp_path / "model")
    for slope in (1.0, 2.0, 3.0):
        make_linear_bundle(slope).save(spark, store.folder)
    v1, v2, v3 = store.versions()
    assert store.roll_back() == v2
    main(["versions", store.folder, str(tmp_path), "--roll-back"])
    listed_versions = [
        (row["version"], row["in_use"])
        for row in read_csv_rows(tmp_path / "model_versions")
    ]
    assert listed_versions == [(v1, "true"), (v2, "false"), (v3, "false")]
    assert Bundle.load(spark, store.path(v3)).settings == {"slope": 3.0}
    with pytest.raises(ValueError, match="no earlier version"):
        store.roll_back()


def test_load_stage_returns_latest_saved_version(spark, tmp_path):
    for slope in (1.0, 2.0):
        versions.save_stage(spark, make_linear_bundle(slope).classifier, tmp_path)
    assert versions.load_stage(spark, tmp_path)["coefficients"] == [2.0]


def test_table_digest_depends_on_data_and_parameters_but_not_row_order(planted):
    perturbed_pay = F.when(F.col("row_id") == 9, F.col("pay") + 1e-9).otherwise(
        F.col("pay")
    )
    modified_dfs = [
        planted.withColumn("pay", perturbed_pay),
        planted.union(planted.limit(1)),
    ]
    digests = [
        table_digest(df, seed=1)
        for df in (planted, planted.repartition(7), *modified_dfs)
    ]
    assert digests[0] == digests[1]
    assert len({*digests, table_digest(planted, seed=2)}) == 4
