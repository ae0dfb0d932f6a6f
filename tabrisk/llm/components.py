"""Connected components for graphs of any size, using iterative star contraction."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.llm.arrays import merge_labels, mix64
from tabrisk.llm.groups import with_group_aggregates
from tabrisk.llm.scratch import Scratch

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, scratch: Scratch, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` in ``edges`` with its ``component``, the smallest reachable node ID.

    ``edges`` is a materialized table with long columns ``a`` and ``b``. Tasks contract batches of
    ``links_per_task`` edges into stars around randomly ranked roots. Each node then merges with its
    minimum-rank root, removing a constant fraction of nodes in expectation for any graph topology.
    """
    parent_tables = []
    for seed in itertools.count(1):
        num_tasks = math.ceil(edges.count() / links_per_task)
        if num_tasks <= 1:
            break
        stars = scratch.table(
            _contract_to_stars(edges.coalesce(num_tasks), links_per_task, seed), "stars"
        )
        min_rank_roots = stars.groupBy("node").agg(
            F.min_by("root", "rank").alias("parent")
        )
        parent_tables.append(scratch.table(min_rank_roots, "parents"))
        edges = scratch.table(_build_parent_edges(stars, parent_tables[-1]), "links")

    final_stars = _contract_to_stars(edges.coalesce(1), links_per_task, seed=None)
    labels = scratch.table(
        final_stars.select("node", F.col("root").alias("component")), "components"
    )
    for parents in reversed(parent_tables):
        parent_labels = labels.toDF("parent", "label")
        labeled_nodes = parents.join(parent_labels, "parent", "left").select(
            "node", F.coalesce("label", "parent").alias("label")
        )
        components = with_group_aggregates(
            labeled_nodes, "label", "node", component=F.min("node")
        )
        labels = scratch.table(components.select("node", "component"), "components")
    return labels


def _contract_to_stars(
    edges: DataFrame, batch_size: int, seed: int | None
) -> DataFrame:
    """Map nodes to their root within each edge batch. Without a seed, roots are the minimum IDs."""

    def contract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch(batches, batch_size):
            endpoints = np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
            nodes, endpoints = np.unique(endpoints, return_inverse=True)
            ranks = nodes if seed is None else mix64(mix64(nodes) + seed).view(np.int64)
            order = np.argsort(ranks)
            roots = order[
                merge_labels(np.arange(len(nodes)), *np.argsort(order)[endpoints])
            ]
            stars = {"node": nodes[order], "root": nodes[roots], "rank": ranks[roots]}
            yield pa.record_batch(stars)

    return edges.mapInArrow(contract, "node long, root long, rank long")


def _rebatch(batches: Iterable[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Yield tables of ``batch_size`` rows. The last table may be smaller."""
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        while len(table) > batch_size:
            yield table[:batch_size]
            table = table[batch_size:]
        buffered = table.to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _build_parent_edges(stars: DataFrame, parents: DataFrame) -> DataFrame:
    return (
        stars.join(parents.toDF("node", "a"), "node")
        .join(parents.toDF("root", "b"), "root")
        .where("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
