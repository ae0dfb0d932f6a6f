"""Batch training of linear models using shared passes over the data.

The data is cached once, regardless of the number of models. In each pass, tasks read it block by
block and accumulate partial sums for every model that has not yet converged.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabrisk.functions.distances import row_chunks
from tabrisk.functions.matrices import from_binary, to_matrix
from tabrisk.runtime.scratch import limit_arrow_batch_size

# Computes a solver's partial sums from a block's signed design matrix (features plus an intercept
# column, negated for class 0) and per-row costs.
BlockSums = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Yields an aggregation function per pass, receives the totals, and returns coefficients and intercept.
Solver = Generator[BlockSums, np.ndarray, np.ndarray]

# Transforms a block's input features into the features the models are trained on.
FeatureMap = Callable[[np.ndarray], np.ndarray]

_BLOCK_ROWS = 2_048

_SUMS_SCHEMA = "problem long, start long, amounts binary"
_VALUES_PER_ROW = 8_192

# Above this many partitions, merge partial sums with a shuffle before collecting to the driver.
_FETCHED_PARTITIONS = 16


class Problem(NamedTuple):
    """A model to fit: its solver, per-class costs and an optional ``held_out`` fold to exclude."""

    solver: Solver
    class_costs: Sequence[float]
    held_out: int | None = None


def solve_batch(
    rows: DataFrame, problems: Sequence[Problem], describe: FeatureMap | None = None
) -> list[np.ndarray]:
    """Solve each problem on a DataFrame with ``features``, ``label`` and ``fold`` columns.

    The feature map ``describe`` is reapplied in each pass to avoid caching wide mapped features.
    """
    with limit_arrow_batch_size(rows.sparkSession):
        return _solve(rows, problems, describe)


def _solve(
    rows: DataFrame, problems: Sequence[Problem], describe: FeatureMap | None
) -> list[np.ndarray]:
    blocks_df = rows.select("features", "label", "fold").mapInArrow(
        _pack_blocks, "rows long, matrix binary"
    )
    pending = {
        problem_id: next(problem.solver) for problem_id, problem in enumerate(problems)
    }
    solutions = {}
    blocks_df.persist()
    try:
        needs_shuffle = blocks_df.rdd.getNumPartitions() > _FETCHED_PARTITIONS
        while pending:
            requests = {
                problem_id: (sum_fn, *problems[problem_id][1:])
                for problem_id, sum_fn in pending.items()
            }
            sums_df = blocks_df.mapInArrow(
                partial(_sums, requests=requests, describe=describe), _SUMS_SCHEMA
            )
            for problem_id, totals in _totals(
                sums_df, list(pending), needs_shuffle
            ).items():
                try:
                    pending[problem_id] = problems[problem_id].solver.send(totals)
                except StopIteration as stop:
                    solutions[problem_id] = stop.value
                    del pending[problem_id]
    finally:
        blocks_df.unpersist()
    return [solutions[problem_id] for problem_id in range(len(problems))]


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialise each block to one row holding a binary matrix of folds, labels and features."""
    for batch in filter(len, batches):
        columns = (
            batch["fold"].to_numpy(),
            batch["label"].to_numpy(),
            to_matrix(batch["features"]),
        )
        matrix = np.column_stack(columns).astype(float, copy=False)
        for chunk in row_chunks(len(matrix), matrix.shape[1], _BLOCK_ROWS):
            block = matrix[chunk]
            yield pa.record_batch({"rows": [len(block)], "matrix": [block.tobytes()]})


def _sums(
    batches: Iterator[pa.RecordBatch],
    requests: dict[int, tuple],
    describe: FeatureMap | None,
) -> Iterator[pa.RecordBatch]:
    sums = {}
    for batch in batches:
        for num_rows, matrix_bytes in zip(batch["rows"], batch["matrix"]):
            matrix = np.frombuffer(matrix_bytes.as_py()).reshape(num_rows.as_py(), -1)
            folds = matrix[:, 0]
            labels = matrix[:, 1].astype(int)
            points = matrix[:, 2:]
            features = describe(points) if describe else points
            signed_features = np.column_stack([features, np.ones(len(features))])
            signed_features *= 2.0 * labels[:, None] - 1
            for problem_id, (sum_fn, class_costs, held_out) in requests.items():
                costs = np.take(class_costs, labels) * (
                    held_out is None or folds != held_out
                )
                sums[problem_id] = sums.get(problem_id, 0) + sum_fn(
                    signed_features, costs
                )
    for problem_id, values in sums.items():
        offsets = range(0, len(values), _VALUES_PER_ROW)
        chunks = [
            values[offset : offset + _VALUES_PER_ROW].tobytes() for offset in offsets
        ]
        yield pa.record_batch(
            {
                "problem": [problem_id] * len(offsets),
                "start": list(offsets),
                "amounts": chunks,
            }
        )


def _merge_partial_sums(pieces: pa.Table) -> pa.Table:
    total = from_binary(pieces["amounts"]).sum(axis=0)
    return pieces.select(["problem", "start"])[:1].append_column(
        "amounts", [[total.tobytes()]]
    )


def _totals(
    sums: DataFrame, numbers: list[int], shuffled: bool
) -> dict[int, np.ndarray]:
    if shuffled:
        sums = sums.groupBy("problem", "start").applyInArrow(
            _merge_partial_sums, _SUMS_SCHEMA
        )
    chunks = {problem_id: {} for problem_id in numbers}
    for problem_id, offset, chunk_bytes in sums.collect():
        chunks[problem_id][offset] = chunks[problem_id].get(offset, 0) + np.frombuffer(
            chunk_bytes
        )
    return {
        problem_id: np.concatenate([by_offset[offset] for offset in sorted(by_offset)])
        for problem_id, by_offset in chunks.items()
    }
