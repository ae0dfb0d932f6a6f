"""Second step of the exact neighbour search: cross-join row shards with slabs (groups of cells).

In high dimensions a row's search radius overlaps a large fraction of all cells, so shuffling it to
each would need disk space quadratic in the row count. Stored shards and slabs are read in pairs
instead, and only links within a row's current search radius are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.boxes import (
    build_kd_tree,
    assign_to_leaves,
    find_points_near_leaves,
)
from tabrisk.functions.distances import (
    groups,
    pair_distances,
    rank_within_runs,
    row_chunks,
    screening_threshold,
    screening_precision,
    squared_norms,
)
from tabrisk.operators.shards import (
    LINK_DTYPE,
    MESSAGE_SCHEMA,
    LinkQuota,
    Shards,
    decode_records,
    deliver,
    pack_messages,
    radii,
    make_records,
    unpack_messages,
)

_BOX_ROWS = 512

# Per-task limits on queries per matrix product and on buffered pairs awaiting exact distances.
_QUERIES_AT_ONCE, _PILED_PAIRS = 384, 1 << 16


def sweep_shards(
    shards: Shards, cell_to_slab: np.ndarray, quota: LinkQuota, labels: int
) -> Shards:
    """Find each row's nearest neighbours outside its own cell and merge them into the shards."""
    num_slabs = int(cell_to_slab.max()) + 1
    max_links = labels * quota.each(labels)
    # At worst every slab replaces all of a row's links. Size waves by those bytes, in visits.
    link_bytes = shards.size * max_links * LINK_DTYPE.itemsize
    scratch = shards.scratch
    pending = []
    pending_bytes = 0
    for wave in shards.waves(
        num_slabs * link_bytes / shards.layout.itemsize, num_slabs
    ):
        members = scratch.table(_pack_slab_members(shards, cell_to_slab, wave), "slabs")
        pairs = members.select("records").crossJoin(
            shards.table.hint("shuffle_replicate_nl")
        )
        search_pairs = partial(
            _search_slab_shard_pairs, layout=shards.layout, quota=quota, full=max_links
        )
        links = pairs.select("records", "address", "rows", "links").mapInArrow(
            search_pairs, MESSAGE_SCHEMA
        )
        pending.append(scratch.table(links, "links"))
        scratch.release(members)
        # Merging rewrites all rows, so defer it until pending links exceed a full set in size.
        pending_bytes += pending[-1].agg(F.sum(F.length("records"))).first()[0] or 0
        if pending_bytes > link_bytes or wave.stop == num_slabs:
            merge_waves = [range(shards.count)]
            pending_bytes = 0
            shards = shards.merged(
                merge_waves, lambda _: reduce(DataFrame.union, pending), quota
            )
            while pending:
                scratch.release(pending.pop())
    return shards


def _pack_slab_members(
    shards: Shards, cell_to_slab: np.ndarray, wave: range
) -> DataFrame:
    """Return one message per slab in the wave, containing all of its searched rows."""
    layout = shards.layout

    def route_to_slabs(
        rows: np.ndarray, links: np.ndarray | None = None
    ) -> list[pa.RecordBatch]:
        members = rows.compress(
            rows["searched"] & np.isin(cell_to_slab[rows["cell"]], wave)
        )
        return [pack_messages("member", members, cell_to_slab[members["cell"]])]

    def assemble_slab(messages: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            route_to_slabs(unpack_messages(messages, "member", layout))
        )

    return deliver(
        shards.without_links().scan(route_to_slabs, MESSAGE_SCHEMA),
        len(wave),
        assemble_slab,
        MESSAGE_SCHEMA,
    )


def _search_slab_shard_pairs(
    batches: Iterable[pa.RecordBatch], layout: np.dtype, quota: LinkQuota, full: int
) -> Iterator[pa.RecordBatch]:
    """Yield link messages for each (slab, shard) pair, caching one slab at a time."""
    cached_bytes, trees = None, []
    for batch in batches:
        for slab, address, *shard in zip(*batch.columns):
            if (slab_bytes := slab.as_py()) != cached_bytes:
                trees.clear()
                cached_bytes, members = slab_bytes, decode_records([slab], layout)
                by_label = groups(members["label"] * quota.per_label)
                trees += [Slab(members, indices) for _, indices in by_label]
            rows, links = decode_records(shard[:1], layout), decode_records(
                shard[1:], LINK_DTYPE
            )
            search_radii = radii(rows, links, full)
            new_links = np.concatenate(
                [tree.links(rows, search_radii, quota.count) for tree in trees]
            )
            if len(new_links):
                yield pack_messages(
                    "link", new_links, np.full(len(new_links), address.as_py())
                )


class Slab:
    """A k-d tree over the searched rows at ``indices``, reusable across any number of queries."""

    def __init__(self, members: np.ndarray, indices: np.ndarray):
        points = members["point"][indices]
        self.members = members
        self.cuts = build_kd_tree(points, _BOX_ROWS)
        self.extremes = points.min(axis=0), points.max(axis=0)
        self.origin = np.median(points[:: max(1, len(points) // _BOX_ROWS)], axis=0)
        self.largest = squared_norms(np.abs(self.extremes - self.origin).max(axis=0))
        self.boxes = [indices[leaf] for leaf in assign_to_leaves(self.cuts, points)]
        self._factors_by_precision = {}

    def links(
        self, rows: np.ndarray, search_radii: np.ndarray, count: int
    ) -> np.ndarray:
        """Find each row's ``count`` nearest members within its radius but outside its own cell.

        As in :func:`find_candidate_pairs`, a matrix product screens pairs before their exact
        distances are computed.
        """
        queries = rows["point"] - self.origin
        search_radii = search_radii.copy()
        norms = squared_norms(queries)
        num_features = queries.shape[1]
        precision = screening_precision(max(norms.max(), self.largest))
        queries = np.column_stack([queries, np.ones(len(queries))]).astype(precision)
        thresholds = screening_threshold(
            search_radii**2, norms, num_features, precision
        )
        best_links = np.empty(0, LINK_DTYPE)
        pairs = []
        num_buffered = 0
        queries_by_leaf = find_points_near_leaves(
            self.cuts, self.extremes, rows["point"], search_radii
        )
        for leaf, factors, leaf_queries in zip(
            self.boxes, self._factors(precision), queries_by_leaf, strict=True
        ):
            for chunk in row_chunks(len(leaf_queries), len(leaf), _QUERIES_AT_ONCE):
                row_idx = leaf_queries[chunk]
                scores = factors @ queries.take(row_idx, axis=0).T
                candidates = np.flatnonzero(scores.min(axis=0) <= thresholds[row_idx])
                if len(candidates):
                    member_idx, candidate_idx = np.nonzero(
                        scores[:, candidates] <= thresholds[row_idx[candidates]]
                    )
                    pairs.append((row_idx[candidates[candidate_idx]], leaf[member_idx]))
                    num_buffered += len(candidate_idx)
                if num_buffered > _PILED_PAIRS:
                    best_links = self._nearest(
                        best_links, pairs, rows, search_radii, count
                    )
                    pairs = []
                    num_buffered = 0
                    kth_links = best_links.compress(
                        rank_within_runs(best_links["own"]) == count - 1
                    )
                    search_radii[kth_links["own"]] = kth_links["distance"]
                    thresholds = screening_threshold(
                        search_radii**2, norms, num_features, precision
                    )
        best_links = (
            self._nearest(best_links, pairs, rows, search_radii, count)
            if pairs
            else best_links
        )
        best_links["own"] = rows["row_id"][best_links["own"]]
        return best_links

    def _factors(self, precision: np.dtype) -> list[np.ndarray]:
        """Return one matrix per leaf that maps ``[x, 1]`` to squared distances minus ``|x|^2``."""
        if precision not in self._factors_by_precision:
            centred_leaves = (
                self.members["point"][leaf] - self.origin for leaf in self.boxes
            )
            self._factors_by_precision[precision] = [
                np.column_stack([-2 * points, squared_norms(points)]).astype(precision)
                for points in centred_leaves
            ]
        return self._factors_by_precision[precision]

    def _nearest(
        self,
        best_links: np.ndarray,
        pairs: list,
        rows: np.ndarray,
        search_radii: np.ndarray,
        count: int,
    ) -> np.ndarray:
        """Merge candidate pairs into ``best_links``, keeping the ``count`` nearest per row.

        Here ``own`` is an index into ``rows``, not a row ID.
        """
        row_idx, member_idx = map(np.concatenate, zip(*pairs))
        distances = pair_distances(
            rows["point"], row_idx, self.members["point"], member_idx
        )
        fields = {
            name: self.members[name][member_idx] for name in ("row_id", "label", "cell")
        }
        links = make_records(
            LINK_DTYPE, len(row_idx), own=row_idx, distance=distances, **fields
        )
        links = links.compress(
            (distances <= search_radii[row_idx])
            & (links["cell"] != rows["cell"][row_idx])
        )
        return LinkQuota(count, False, count).nearest(
            np.concatenate([best_links, links])
        )
