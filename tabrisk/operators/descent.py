"""Refine approximate nearest neighbours until the recall on a sample reaches a target.

Based on NN-descent (Dong, Charikar and Li, 2011): rows that share a neighbour are likely to be
neighbours themselves. Each round shuffles every row to the cells of its current neighbours. There,
rows that share a neighbour are compared pairwise (a *local join*), and candidates that improve a
row's neighbour list are sent back to its shard. Neighbour lists and local join groups are bounded
in size, so the per-row cost of a round is independent of the table size.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabrisk.functions.distances import (
    find_candidate_pairs,
    distinct,
    groups,
    pair_distances,
    rank_within_runs,
    row_chunks,
    squared_norms,
)
from tabrisk.functions.draws import SEED, draw, hash_uniform
from tabrisk.functions.matrices import to_binary
from tabrisk.operators.shards import (
    LINK_DTYPE,
    MESSAGE_SCHEMA,
    COMPARISON_COUNT_DTYPE,
    Blocks,
    LinkQuota,
    Shards,
    deliver,
    route_to_source_shards,
    in_address_range,
    list_lengths,
    pack_messages,
    radii,
    make_records,
    unpack_messages,
)

log = logging.getLogger("tabrisk")

# Larger local join groups are split randomly, with a different split in each round.
_LOCAL_JOIN_ROWS = 64

# Cells that receive more query rows than this are split in the same way.
_VISITS_PER_TASK = 32_768

_LISTS_PER_BATCH = 2_048


class Round(NamedTuple):
    """The measured recall and the cumulative comparisons per row after a round."""

    recall: float
    comparisons: float


class Graph(NamedTuple):
    """The ``neighbours`` of each ``row_id``, and per-round metrics from the cell search onward."""

    neighbours: DataFrame
    rounds: list[Round]


@dataclass(frozen=True)
class NNDescent:
    """Run NN-descent until ``recall`` is reached, or stop with a warning after ``max_rounds``.

    Recall is measured on about ``audit_rows`` rows, whose exact neighbours come from one full scan.
    Rows keep ``degree`` neighbours during the search; more give a higher recall in fewer rounds.
    """

    recall: float = 0.97
    degree: int = 24
    audit_rows: int = 512
    max_rounds: int = 5

    def draws(self) -> Column:
        """Return a row's pseudorandom values: one for the cell search and one per later round."""
        rounds = range(1, self.max_rounds + 1)
        return F.array(
            draw("block", 0, "row_id"), *(draw("circle", n, "row_id") for n in rounds)
        )

    def refine(
        self, shards: Shards, num_cells: int, quota: LinkQuota, audit: RecallAudit
    ) -> tuple[Shards, list]:
        """Refine the neighbours found by the cell search; return the shards and round metrics."""
        initial, max_degree = audit.measure(shards)
        rounds = [initial]
        while rounds[-1].recall < self.recall and len(rounds) <= self.max_rounds:
            shards = _run_descent_round(
                shards, num_cells, max_degree, quota, len(rounds)
            )
            latest, max_degree = audit.measure(shards)
            rounds.append(latest)
        if rounds[-1].recall < self.recall:
            log.warning(
                "the neighbour search ends at a recall of %.3f", rounds[-1].recall
            )
        return shards, rounds


class RecallAudit:
    """Ground truth for recall: exact neighbour distances and cells for a bounded sample of rows."""

    def __init__(self, shards: Shards, rows: int, sample_size: int, count: int):
        self.count = count
        members_df = shards.without_links().scan(
            _extract_members, "row_id long, point binary"
        )
        sampled_df = members_df.where(
            hash_uniform("audit", SEED, "row_id") * rows < sample_size
        )
        sample = dict(sampled_df.orderBy("row_id").take(2 * sample_size))
        # Fetch one extra neighbour because each sampled row matches itself at distance 0.
        scan_fn = partial(_nearest_distances, sample=sample, count=count + 1)
        rank = F.row_number().over(
            Window.partitionBy("row_id").orderBy("distance", "cell")
        )
        nearest = (
            shards.without_links()
            .scan(scan_fn, "row_id long, distance double, cell int")
            .withColumn("place", rank)
            .where(F.col("place").between(2, count + 1))
            .toArrow()
            .sort_by("place")
        )
        ids, self.distances, self.cells, _ = (
            column.to_numpy() for column in nearest.columns
        )
        self.radii = dict(zip(ids.tolist(), self.distances.tolist()))
        self.ids = np.array(list(sample), np.int64)
        self.points = np.frombuffer(b"".join(sample.values()), shards.layout["point"])
        self.owners = np.searchsorted(self.ids, ids)

    def met(self, rows: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return a mask of the exact neighbours found if the sampled ``rows`` probe ``cells``."""
        return np.isin((self.owners << 32) + self.cells, (rows << 32) + cells)

    def radii_so_far(self, shards: Shards, full: int) -> np.ndarray:
        """Return each sampled row's current search radius; a complete list has ``full`` links."""
        ids = self.ids

        def get_sample_radii(
            rows: np.ndarray, links: np.ndarray
        ) -> Iterator[pa.RecordBatch]:
            mask = np.isin(rows["row_id"], ids)
            row_radii = radii(rows, links, full)
            yield pa.record_batch(
                {"row_id": rows["row_id"][mask], "radius": row_radii[mask]}
            )

        radius_by_id = dict(
            shards.scan(get_sample_radii, "row_id long, radius double").collect()
        )
        return np.array([radius_by_id[row_id] for row_id in ids.tolist()])

    def measure(self, shards: Shards) -> tuple[Round, int]:
        """Return the current recall and comparisons per row, and the maximum list length."""
        count, true_radii = self.count, self.radii

        def compute_stats(
            rows: np.ndarray, links: np.ndarray
        ) -> Iterator[pa.RecordBatch]:
            ranks = rank_within_runs(links["own"])
            top_k = links.compress(ranks < count)
            sampled = top_k.compress(np.isin(top_k["own"], list(true_radii)))
            is_hit = sampled["distance"] <= [
                true_radii[row_id] for row_id in sampled["own"].tolist()
            ]
            sums = is_hit.sum(), len(is_hit), rows["comparisons"].sum(), len(rows)
            yield pa.record_batch(
                [[int(stat)] for stat in (*sums, ranks.max(initial=0) + 1)], names
            )

        names = ["hits", "drawn", "comparisons", "size", "longest"]
        stats_df = shards.scan(
            compute_stats, ", ".join(f"{name} long" for name in names)
        )
        totals_df = stats_df.agg(*map(F.sum, names[:-1]), F.max("longest"))
        hits, num_sampled_links, comparisons, num_rows, max_degree = totals_df.first()
        return (
            Round(hits / max(num_sampled_links, 1), comparisons / num_rows),
            max_degree,
        )


def _extract_members(rows: np.ndarray, links: np.ndarray) -> Iterator[pa.RecordBatch]:
    ids = rows["row_id"][rows["searched"]]
    points = rows["point"][rows["searched"]]
    yield pa.record_batch({"row_id": ids, "point": to_binary(points)})


def _nearest_distances(
    shard: np.ndarray, links: np.ndarray, sample: dict[int, bytes], count: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ``count`` smallest distances from each sampled row to the members of a shard."""
    points = shard["point"][shard["searched"]]
    ids = np.array(list(sample), np.int64)
    if not len(ids) or not len(points):
        return
    queries = np.array([np.frombuffer(point) for point in sample.values()])
    cells = shard["cell"][shard["searched"]]
    for rows, candidates, distances in find_candidate_pairs(
        queries, points, count, np.full(len(ids), np.inf)
    ):
        order = np.lexsort((distances, rows))
        top_k = order[rank_within_runs(rows[order]) < count]
        fields = {"distance": distances[top_k], "cell": cells[candidates[top_k]]}
        yield pa.record_batch({"row_id": ids[rows[top_k]], **fields})


def _pad_neighbour_lists(
    rows: np.ndarray, links: np.ndarray, max_degree: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's neighbour IDs and their cells, padded with its own ID and cell -1."""
    neighbour_ids = rows["row_id"][:, None].repeat(max_degree + 1, axis=1)
    cells = np.full(neighbour_ids.shape, -1, np.int32)
    is_filled = np.arange(max_degree + 1) < list_lengths(rows, links)[:, None]
    neighbour_ids[is_filled], cells[is_filled] = links["row_id"], links["cell"]
    # Include each row in its own local join group so it is compared with its reverse neighbours.
    cells[:, -1] = rows["cell"]
    cells[~rows["searched"]] = -1
    return neighbour_ids, cells


def _distinct_row_cell_pairs(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, cell) pairs in the neighbour lists."""
    cells = np.sort(cells, axis=1)
    row_idx, col_idx = np.nonzero(np.diff(cells, axis=1, prepend=-1))
    return row_idx, cells[row_idx, col_idx]


def _run_descent_round(
    shards: Shards, num_cells: int, max_degree: int, quota: LinkQuota, round_num: int
) -> Shards:
    """Run the local joins of round ``round_num`` and merge the new neighbours into the shards."""
    cell_loads = shards.histogram(
        lambda *shard: [
            _distinct_row_cell_pairs(_pad_neighbour_lists(*shard, max_degree)[1])[1]
        ],
        num_cells,
    )
    sc = shards.table.sparkSession.sparkContext
    num_shards = shards.count
    blocks = sc.broadcast(Blocks(cell_loads, _VISITS_PER_TASK, shards.cores))
    query_dtype = np.dtype(
        [
            ("row_id", "i8"),
            ("label", "i4"),
            ("cell", "i4"),
            ("radius", "f8"),
            ("draw", "i8"),
        ]
        + [("point", shards.layout["point"]), ("listed", "i8", (max_degree + 1,))]
        + [("block", "i4"), ("is_here", "u1", (max_degree // 8 + 1,))],
        align=True,
    )

    def route_queries(
        rows: np.ndarray, links: np.ndarray, wave: range
    ) -> Iterator[pa.RecordBatch]:
        neighbour_ids, neighbour_cells = _pad_neighbour_lists(rows, links, max_degree)
        row_idx, cell = _distinct_row_cell_pairs(neighbour_cells)
        block = blocks.value.of(cell, rows["draws"][row_idx, round_num])
        address = blocks.value.address[block]
        in_wave = (wave.start <= address) & (address < wave.stop)
        row_idx = row_idx[in_wave]
        queries = make_records(
            query_dtype,
            len(row_idx),
            **{
                name: rows[name][row_idx]
                for name in ("row_id", "label", "cell", "point")
            },
            radius=radii(rows, links, quota.degree)[row_idx],
            draw=rows["draws"][row_idx, round_num],
            listed=neighbour_ids[row_idx],
            block=block[in_wave],
            is_here=np.packbits(
                neighbour_cells[row_idx] == cell[in_wave, None], axis=1
            ),
        )
        yield pack_messages("visit", queries, address[in_wave])

    def run_local_joins(messages: pa.Table) -> pa.Table:
        queries = unpack_messages(messages, "visit", query_dtype)
        block_indices = (
            idx[np.argsort(queries["row_id"][idx])]
            for _, idx in groups(queries["block"])
        )
        results = [
            _local_join(queries.take(idx), quota.degree) for idx in block_indices
        ]
        return route_to_source_shards(*map(np.concatenate, zip(*results)), num_shards)

    def find_candidates(wave: range) -> DataFrame:
        return deliver(
            shards.scan(partial(route_queries, wave=wave), MESSAGE_SCHEMA),
            len(wave),
            run_local_joins,
            MESSAGE_SCHEMA,
        )

    waves = shards.waves(cell_loads.sum(), blocks.value.addresses)
    candidates_df = shards.scratch.in_waves(map(find_candidates, waves), "offers")
    blocks.destroy()
    # A query's results are about half the size of the query record.
    waves = shards.waves(cell_loads.sum() // 2, shards.count)
    shards = shards.merged(
        waves, lambda wave: candidates_df.where(in_address_range(wave)), quota
    )
    shards.scratch.release(candidates_df)
    return shards


def _local_join(queries: np.ndarray, degree: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare query rows that share a neighbour in this cell; ``queries`` must be sorted by ID.
    Return links to new neighbours within each row's radius, and per-row comparison counts.
    """
    ids, labels, cells, row_radii, random_keys, points, neighbour_lists = (
        np.ascontiguousarray(queries[name])
        for name in ("row_id", "label", "cell", "radius", "draw", "point", "listed")
    )
    neighbour_ids = neighbour_lists.ravel()
    row_idx = np.arange(len(ids)).repeat(neighbour_lists.shape[1])
    in_cell = (
        np.unpackbits(
            queries["is_here"], axis=1, count=neighbour_lists.shape[1]
        ).ravel()
        > 0
    )

    # Encode each pair of rows as one integer so that pairs can be sorted and deduplicated.
    pairs = [np.empty(0, int)]
    comparisons = np.zeros(len(ids), np.int64)
    for join_groups in _local_join_groups(
        neighbour_ids[in_cell], row_idx[in_cell], random_keys
    ):
        for chunk in row_chunks(
            len(join_groups),
            join_groups.shape[1] * max(points.shape[1], _LOCAL_JOIN_ROWS),
        ):
            batch = join_groups[chunk]
            offsets = points[batch] - points[batch[:, :1]]
            norms = squared_norms(offsets)
            products = 2 * offsets @ offsets.transpose(0, 2, 1)
            sq_distances = norms[:, :, None] + norms[:, None, :] - products
            group, src, dst = np.nonzero(
                sq_distances < row_radii[batch][:, :, None] ** 2
            )
            pairs.append(batch[group, src] * len(ids) + batch[group, dst])
            np.add.at(comparisons, batch, batch.shape[1] - 1)
    rows, candidates = np.divmod(distinct(np.concatenate(pairs)), len(ids))
    is_new = np.empty(len(rows), bool)
    for chunk in row_chunks(len(rows), neighbour_lists.shape[1], _LISTS_PER_BATCH):
        is_new[chunk] = (
            neighbour_lists[rows[chunk]] != ids[candidates[chunk], None]
        ).all(axis=1)
    rows = rows[is_new]
    candidates = candidates[is_new]

    distances = pair_distances(points, rows, points, candidates)
    order = np.lexsort((distances, rows))
    order = order[rank_within_runs(rows[order]) < degree]
    candidates = candidates[order]
    fields = {
        "row_id": ids[candidates],
        "label": labels[candidates],
        "cell": cells[candidates],
    }
    links = make_records(
        LINK_DTYPE,
        len(order),
        own=ids[rows[order]],
        distance=distances[order],
        **fields,
    )
    return links, make_records(
        COMPARISON_COUNT_DTYPE, len(ids), own=ids, comparisons=comparisons
    )


def _local_join_groups(
    neighbour_ids: np.ndarray, row_idx: np.ndarray, random_keys: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield one matrix of row indices per group size, with one local join group per matrix row."""
    order = np.lexsort((random_keys[row_idx], neighbour_ids))
    row_idx = row_idx[order]
    ranks = rank_within_runs(neighbour_ids[order])
    sizes = np.diff(np.flatnonzero(ranks == 0), append=len(ranks))
    sizes = sizes.repeat(sizes)
    subgroup = ranks * -(-sizes // _LOCAL_JOIN_ROWS) // sizes
    starts = np.flatnonzero((ranks == 0) | (np.diff(subgroup, prepend=0) != 0))
    lengths = np.diff(starts, append=len(ranks))
    for length in np.unique(lengths[lengths > 1]):
        yield row_idx[starts[lengths == length, None] + np.arange(length)]
