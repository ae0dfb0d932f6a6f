"""Shared test helpers: DuckDB cross-checks and brute-force reference implementations."""

from __future__ import annotations

import csv
import json
import math
import os
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tabrisk.functions.matrices import from_matrix


def data_folder(scale: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB, registering the referenced Parquet tables in `data_dir` as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"create view {path.stem} as select * from '{files}'"
                )
        return connection.sql(sql).to_arrow_table()


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, tuple(map(_sort_key, value))
    if value is None or value != value:
        return 0, value is None
    return 1, float(f"{value + 1 / 997:.7g}") if isinstance(value, float) else value


def _values_match(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def to_sorted_rows(table: DataFrame | pa.Table | list) -> list[tuple]:
    """Return the table's rows as a sorted list of tuples."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))
    return sorted(map(tuple, table), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9.

    Column names are also checked when `expected` is an Arrow table.
    """
    if isinstance(expected, pa.Table):
        assert list(actual.schema.names) == expected.schema.names
    left = to_sorted_rows(actual)
    right = to_sorted_rows(expected)
    assert len(left) == len(right), f"{len(left)} rows, expected {len(right)}"
    for actual_row, expected_row in zip(left, right):
        assert _values_match(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"


def read_csv_rows(folder: Path | str) -> list[dict]:
    """Read all CSV files in `folder` into dicts keyed by header, without using Spark."""
    records = []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def note(folder: Path, name: str) -> dict:
    return json.loads((folder / f"{name}.json").read_text())


def make_examples_df(spark: SparkSession, features, labels, ids=None) -> DataFrame:
    features = np.asarray(features, dtype=float).reshape(len(labels), -1)
    ids = np.arange(len(labels)) if ids is None else np.asarray(ids)
    columns = {
        "row_id": ids,
        "features": from_matrix(features),
        "label": np.int32(labels),
    }
    return spark.createDataFrame(pa.table(columns))


def brute_force_neighbours(features: np.ndarray, ids: np.ndarray, count: int) -> dict:
    """Map each ID to its `count` nearest neighbours as (distance, id) pairs."""
    neighbours = {}
    for row, row_id in zip(features, ids):
        distances = np.sqrt(((features - row) ** 2).sum(axis=1))
        order = np.lexsort((ids, distances))
        order = order[ids[order] != row_id][:count]
        neighbours[int(row_id)] = list(
            zip(distances[order].tolist(), ids[order].tolist())
        )
    return neighbours


def brute_force_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    differences = scores[labels == 1][:, None] - scores[labels == 0]
    return float(((differences > 0) + (differences == 0) / 2).mean())


def fit_logistic_newton(features, targets, weights, penalty: float) -> np.ndarray:
    """Fit weighted, L2-regularised logistic regression and return [*coefficients, intercept]."""
    design = np.column_stack([features, np.ones(len(features))])
    ridge = np.diag([penalty] * features.shape[1] + [0])
    coefficients = np.zeros(design.shape[1])
    for _ in range(50):
        probs = 1 / (1 + np.exp(-design @ coefficients))
        gradient = design.T @ (weights * (probs - targets)) + ridge @ coefficients
        hessian = (design.T * weights * probs * (1 - probs)) @ design + ridge
        coefficients -= np.linalg.solve(hessian, gradient)
    return coefficients


def svm_lower_bound(features, labels, weights) -> float:
    """Return a linear SVM dual objective value, which is a lower bound on the primal objective."""
    signs = 2 * labels - 1
    duals = np.zeros(len(labels))
    coefficients = np.zeros(features.shape[1])
    lower = np.minimum(signs * weights, 0)
    upper = np.maximum(signs * weights, 0)
    for _ in range(200_000):
        gradient = signs - features @ coefficients
        i = np.where(duals < upper, gradient, -np.inf).argmax()
        j = np.where(duals > lower, gradient, np.inf).argmin()
        if gradient[i] - gradient[j] < 1e-4:
            break
        direction = features[i] - features[j]
        unclipped_step = (gradient[i] - gradient[j]) / max(direction @ direction, 1e-12)
        step = min(unclipped_step, upper[i] - duals[i], duals[j] - lower[j])
        duals[[i, j]] += step, -step
        coefficients += step * direction
    return float(signs @ duals - coefficients @ coefficients / 2)


def list_shuffle_files(spark) -> set[str]:
    """Return the names of the shuffle data files on disk for a local Spark session."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = (Path(local_dir.getPath()) for local_dir in disk_manager.localDirs())
    return {
        file.name
        for local_dir in local_dirs
        for file in local_dir.glob("*/shuffle_*.data")
    }
