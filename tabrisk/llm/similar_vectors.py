"""Exact cosine similarity self-join and near-duplicate clustering for a table of vectors.

1. Identical vectors are deduplicated into a single point.
2. Points are recursively partitioned into cells around sampled pivots until every cell fits in a
   task. Cell pairs are refined level by level by joining on their parents, and pruned when their
   covering radii rule out a match.
3. A cover tree is built for each cell, and a task runs a dual-tree traversal for each remaining
   cell pair. Pairs are processed in waves, so the shuffle data on disk at any time scales with the
   row count.

Pruning depends on the data: vectors spread uniformly over many dimensions leave nearly all cell
pairs as candidates, as they would with any exact method. Memory per task is bounded regardless.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.matrices import from_matrix, to_matrix
from tabrisk.llm.arrays import (
    chunk_by_weight,
    merge_labels,
    mix64,
    segment_offsets,
    segment_ids,
    concat_ranges,
)
from tabrisk.llm.components import connected_components
from tabrisk.llm.cover_tree import (
    TOLERANCE,
    CoverTree,
    build_tree_layout,
    chord_distance,
    cosine_similarities,
    normalize_vectors,
    traverse_dual_tree,
)
from tabrisk.llm.groups import with_group_aggregates
from tabrisk.llm.scratch import Scratch, lasting_table
from tabrisk.llm.vectors import (
    pad_vectors,
    filter_finite_vectors,
    pack_matrix,
    deduplicate_vectors,
    unpack_matrix,
)
from tabrisk.operators.joins import broadcast_if_small
from tabrisk.sources.tables import create_local_df

_POINTS_SCHEMA = "vec_id long, copies long, embedding array<double>"
_CELLS_SCHEMA = "cell long, centre array<double>, radius double, size long"
_TREES_SCHEMA = (
    "cell long, ids array<long>, copies array<long>, first_level binary, vectors binary"
)
_PAIR_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class CosineSimilarityJoin:
    """Matches rows (``vec_id``, ``embedding``) whose cosine similarity is at least ``threshold``.

    A cell holds at most ``cell_points`` points and has at most ``fan_out`` subcells. Each wave
    shuffles a cell ``wave_copies`` times on average. None of these settings affects the result.

    Vectors that are null, empty or zero, or have a null or non-finite component, never match.
    Identical vectors always match, and shorter vectors are zero-padded. Rows with a null id are
    dropped, and the rest are deduplicated by id. Empty input returns no rows, and other columns
    are ignored.
    """

    threshold: float = 0.9
    cell_points: int = 8192
    fan_out: int = 64
    wave_copies: int = 16

    def classes(self, vectors: DataFrame) -> DataFrame:
        """Return each ``vec_id`` with its match count (``n_links``) and connected component.

        ``component_id`` is the smallest id in the component; ``kept`` is true for that vector.
        """
        vectors = deduplicate_vectors(vectors)
        with Scratch(vectors.sparkSession, "similar-vectors") as scratch:
            members = scratch.table(_with_canonical_ids(vectors), "members")
            schema = "vec_id long, close long, root long"
            match_stats = self._join(members, _aggregate_matches, schema, scratch)
            edges = (
                match_stats.where("root != vec_id")
                .select("root", "vec_id")
                .toDF("a", "b")
            )
            components = connected_components(edges, scratch).toDF(
                "vec_id", "component"
            )
            match_counts = match_stats.groupBy("vec_id").agg(
                F.sum("close").alias("close")
            )
            # Propagate each canonical vector's results to its exact duplicates.
            member_stats = with_group_aggregates(
                members.join(match_counts, "vec_id", "left").join(
                    components, "vec_id", "left"
                ),
                "original",
                "vec_id",
                n_links=F.max("close") - 1,
                smallest=F.min(F.coalesce("component", "vec_id")),
            )
            component_id = F.coalesce("smallest", "vec_id")
            clusters = vectors.join(member_stats, "vec_id", "left").select(
                "vec_id",
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                (component_id == F.col("vec_id")).alias("kept"),
            )
            return lasting_table(clusters, "classes")

    def pairs(self, vectors: DataFrame) -> DataFrame:
        """Return the matching pairs (``left_id`` < ``right_id``) with their ``cosine`` similarity.

        Identical vectors are represented by the one with the smallest id, which is also paired
        with each of its duplicates.
        """
        with Scratch(vectors.sparkSession, "similar-vectors") as scratch:
            members = scratch.table(
                _with_canonical_ids(deduplicate_vectors(vectors)), "members"
            )
            schema = "left_id long, right_id long, cosine double"
            duplicate_pairs = members.where("vec_id != original").select(
                "original", "vec_id", F.lit(1.0)
            )
            return lasting_table(
                self._join(members, _iter_similar_pairs, schema, scratch).union(
                    duplicate_pairs
                ),
                "pairs",
            )

    def _join(
        self, members: DataFrame, visitor: Callable, schema: str, scratch: Scratch
    ) -> DataFrame:
        """Apply ``visitor`` to every candidate cell pair, including each cell with itself."""
        threshold = self.threshold
        points = members.where("vec_id = original").drop("original")
        points, pairs = self._divide(points, scratch)
        trees = points.groupBy("cell").applyInArrow(
            lambda cell: _build_tree_row(cell, threshold), _TREES_SCHEMA
        )
        trees = scratch.table(trees, "trees")
        pair_cells = pairs.withColumn(
            "cell", F.explode(F.array_distinct(F.array("left", "right")))
        )
        num_waves = max(
            1,
            math.ceil(pair_cells.count() / (self.wave_copies * max(1, trees.count()))),
        )

        def visit_pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            cells = [
                _CellTree(row) for batch in batches for row in batch.to_struct_array()
            ]
            return visitor(cells[0], cells[-1], threshold)

        def build_wave(wave_idx: int) -> DataFrame:
            wave_cells = pair_cells.where(
                F.pmod(F.xxhash64("left", "right"), F.lit(num_waves)) == wave_idx
            )
            return (
                wave_cells.join(trees, "cell")
                .groupBy("left", "right")
                .applyInArrow(visit_pair, schema)
            )

        return scratch.in_waves(map(build_wave, range(num_waves)), "visits")

    def _divide(
        self, points: DataFrame, scratch: Scratch
    ) -> tuple[DataFrame, DataFrame]:
        """Assign each point a leaf ``cell`` and find candidate cell pairs (``left``, ``right``)."""
        spark = points.sparkSession
        cells = create_local_df(spark, [(0, None, 2.0, points.count())], _CELLS_SCHEMA)
        pairs = create_local_df(spark, [(0, 0)], "left long, right long")
        is_oversized = F.col("size") > self.cell_points
        for depth in itertools.count():
            oversized_cells = cells.where(is_oversized).select("cell", "size")
            if not (num_oversized := oversized_cells.count()):
                return points, pairs
            oversized_cells = broadcast_if_small(oversized_cells, num_oversized)
            assigned = scratch.table(
                self._route(points.join(oversized_cells, "cell"), depth), "routed"
            )
            subcells = assigned.groupBy("cell", "parent").agg(
                F.first("centre", ignorenulls=True).alias("centre"),
                F.max("distance").alias("radius"),
                F.count("*").alias("size"),
            )
            leaves = cells.where(~is_oversized).withColumn("parent", F.col("cell"))
            points = points.join(oversized_cells, "cell", "left_anti")
            points = points.union(assigned.select(*points.columns))
            cells = scratch.table(subcells.unionByName(leaves), "cells")
            pairs = scratch.table(
                _refine_cell_pairs(pairs, cells, chord_distance(self.threshold)),
                "pairs",
            )

    def _route(self, points: DataFrame, depth: int) -> DataFrame:
        """Assign each point in an oversized cell to its nearest pivot, in task-sized chunks."""
        num_chunks = F.ceil(F.col("size") / self.cell_points)
        sample_hash = F.xxhash64(F.lit(depth), "vec_id")
        slot = F.pmod(F.hash(sample_hash), F.least(2 * num_chunks, F.lit(self.fan_out)))
        pivots = (
            points.groupBy("cell", "size", slot.alias("slot"))
            .agg(F.min_by("embedding", sample_hash).alias("embedding"))
            .withColumn("part", F.explode(F.sequence(F.lit(0), num_chunks - 1)))
        )
        schema = f"{_POINTS_SCHEMA}, parent long, slot long, centre array<double>, distance double"
        return (
            points.withColumn("part", F.pmod(sample_hash, num_chunks))
            .unionByName(pivots, allowMissingColumns=True)
            .groupBy("cell", "part")
            .applyInArrow(_assign_nearest_pivots, schema)
            .withColumn("cell", F.xxhash64("parent", "slot"))
        )


def _with_canonical_ids(vectors: DataFrame) -> DataFrame:
    """Return finite, nonzero vectors with the smallest id and size of their duplicate group."""
    valid_vectors = filter_finite_vectors(vectors).where(
        F.exists("embedding", lambda x: x != 0)
    )
    padded, _ = pad_vectors(valid_vectors, "double")
    aggregates = {"original": F.min("vec_id"), "copies": F.count("*")}
    root_points = padded.withColumn("cell", F.lit(0).cast("long"))
    return with_group_aggregates(root_points, "embedding", "vec_id", **aggregates)


def _assign_nearest_pivots(rows: pa.Table) -> pa.Table:
    pivots = rows.filter(rows["slot"].is_valid())
    points = rows.filter(rows["slot"].is_null())
    slots = pivots["slot"].to_numpy()
    centres = normalize_vectors(to_matrix(pivots["embedding"]))
    cosine = normalize_vectors(to_matrix(points["embedding"])) @ centres.T
    # Break ties with negligible jitter to spread equidistant points across their nearest pivots.
    jitter = mix64(
        mix64(points["vec_id"].to_numpy())[:, None]
        + mix64(slots + rows["cell"][0].as_py())
    )
    nearest = (cosine + jitter * 2.0**-104).argmax(axis=1)
    is_first = np.zeros(len(points), bool)
    is_first[np.unique(nearest, return_index=True)[1]] = True
    columns = {
        **{name: points[name] for name in ("vec_id", "copies", "embedding")},
        "parent": points["cell"],
        "slot": slots[nearest],
        "centre": from_matrix(centres).take(pa.array(nearest, mask=~is_first)),
        "distance": chord_distance(cosine[np.arange(len(points)), nearest]),
    }
    return pa.table(columns)


def _refine_cell_pairs(
    pairs: DataFrame, cells: DataFrame, max_distance: float
) -> DataFrame:
    """Expand ``pairs`` into child cell pairs, pruning any whose covering radii rule out a match."""

    def select_children(side: str) -> DataFrame:
        child = F.struct("cell", "centre", "radius").alias(f"{side}_child")
        return cells.select(F.col("parent").alias(side), child)

    left = F.col("left_child")
    right = F.col("right_child")
    squared_diffs = F.zip_with(
        left["centre"], right["centre"], lambda x, y: (x - y) * (x - y)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return (
        pairs.join(select_children("left"), "left")
        .join(select_children("right"), "right")
        .where((F.col("left") != F.col("right")) | (left["cell"] <= right["cell"]))
        .where(
            distance - left["radius"] - right["radius"]
            <= float(max_distance) + TOLERANCE
        )
        .select(left["cell"].alias("left"), right["cell"].alias("right"))
    )


def _build_tree_row(points: pa.Table, threshold: float) -> pa.Table:
    """Build a cell's cover tree and serialize it as one ``_TREES_SCHEMA`` row."""
    vectors = to_matrix(points["embedding"])
    order, first_level = build_tree_layout(vectors, threshold)
    row = {
        "cell": points["cell"][:1],
        "ids": [points["vec_id"].to_numpy()[order]],
        "copies": [points["copies"].to_numpy()[order]],
        "first_level": [first_level.tobytes()],
        "vectors": [pack_matrix(vectors[order])],
    }
    return pa.table(row)


class _CellTree:
    """A ``_TREES_SCHEMA`` row deserialized for use within a task."""

    def __init__(self, row: pa.StructScalar):
        self.ids = row["ids"].values.to_numpy()
        self.copies = row["copies"].values.to_numpy()
        vectors = unpack_matrix(row["vectors"].as_py())
        self.tree = CoverTree(
            vectors, np.frombuffer(row["first_level"].as_py(), np.int8)
        )


def _aggregate_matches(
    left: _CellTree, right: _CellTree, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield each matched point's match count (``close``) and component ``root`` for a cell pair.

    Matching ranges are counted and merged in bulk, so a dense cluster is never expanded into pairs.
    Within a single cell, every pair appears in both orders and every point matches its own copies.
    """
    cells = [left] if left is right else [left, right]
    ids = np.concatenate([cell.ids for cell in cells])
    cumulative_copies = segment_offsets(np.concatenate([cell.copies for cell in cells]))
    match_counts, merge_deltas = np.zeros((2, len(ids) + 1), np.int64)
    labels = np.arange(len(ids))
    for matches in traverse_dual_tree(left.tree, right.tree, threshold):
        left_ranges = matches.left_start, matches.left_start + matches.left_size
        right_start = matches.right_start + len(ids) - len(right.ids)
        right_ranges = right_start, right_start + matches.right_size
        for (start, end), (other_start, other_end) in [
            (left_ranges, right_ranges),
            (right_ranges, left_ranges),
        ][: len(cells)]:
            other_counts = cumulative_copies[other_end] - cumulative_copies[other_start]
            _add_to_ranges(match_counts, start, end, other_counts)
            _add_to_ranges(merge_deltas, start + 1, end, 1)
        labels = merge_labels(labels, left_ranges[0], right_ranges[0])
    merge_idx = np.flatnonzero(merge_deltas.cumsum())
    labels = merge_labels(labels, merge_idx - 1, merge_idx)
    match_counts = match_counts.cumsum()[:-1]
    yield pa.record_batch(
        {"vec_id": ids, "close": match_counts, "root": ids[labels]}
    ).filter(match_counts > 0)


def _add_to_ranges(
    deltas: np.ndarray, start: np.ndarray, end: np.ndarray, amount
) -> None:
    """Add ``amount`` to each range by updating the difference array ``deltas`` in place."""
    np.add.at(deltas, start, amount)
    np.subtract.at(deltas, end, amount)


def _iter_similar_pairs(
    left: _CellTree, right: _CellTree, threshold: float
) -> Iterator[pa.RecordBatch]:
    for matches in traverse_dual_tree(left.tree, right.tree, threshold):
        left_points = concat_ranges(matches.left_start, matches.left_size)
        match_idx = segment_ids(matches.left_size)
        for chunk in chunk_by_weight(matches.right_size[match_idx], _PAIR_BATCH_SIZE):
            match_counts = matches.right_size[match_idx[chunk]]
            left_idx = np.repeat(left_points[chunk], match_counts)
            right_idx = concat_ranges(
                matches.right_start[match_idx[chunk]], match_counts
            )
            if left is right:
                left_idx, right_idx = (
                    left_idx[left_idx < right_idx],
                    right_idx[left_idx < right_idx],
                )
            ids = np.sort([left.ids[left_idx], right.ids[right_idx]], axis=0)
            cosine = cosine_similarities(left.tree, left_idx, right.tree, right_idx)
            yield pa.record_batch(
                {"left_id": ids[0], "right_id": ids[1], "cosine": cosine}
            )
