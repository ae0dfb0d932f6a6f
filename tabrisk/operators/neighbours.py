"""k-nearest-neighbour self-join that never materializes all pairs of rows.

1. Among duplicate rows, only those with the smallest ids can be selected as neighbours. The rest
   are dropped from the candidates, so the cost of a large duplicate group is linear in its size.
2. The feature space is recursively partitioned into cells until each fits in a task: into boxes
   for exact search, and by k-means centres for approximate search. The splits or centres, one per
   cell, are broadcast, so rows are assigned to cells without a shuffle.
3. Exact search probes each row's own cell; :mod:`tabrisk.operators.sweep` then checks all other
   cells for closer rows. Approximate search probes a few of the row's nearest cells.
4. With a fixed number of probes, recall drops as the table grows, so approximate search estimates
   it on a sample. If it is below target, each row probes its own cell and then every cell whose
   boundary lies within a fraction of its search radius, calibrated on the sample.
   :mod:`tabrisk.operators.descent` is an alternative with fewer comparisons but far more shuffling.

A visit is one query row probing a cell, and a cell's members are its candidate neighbours. Each
task processes a few cells with a block of their queries and returns ``count`` neighbours per visit.
:mod:`tabrisk.operators.shards` keeps disk usage proportional to the row count.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabrisk.functions.boxes import BoxSplits
from tabrisk.functions.centres import Cells, Centres
from tabrisk.functions.distances import (
    find_candidate_pairs,
    groups,
    rank_within_runs,
    row_chunks,
    is_run_start,
)
from tabrisk.functions.draws import SEED, draw, hash_bucket, hash_uniform
from tabrisk.functions.matrices import from_binary, to_binary, to_matrix
from tabrisk.operators.descent import RecallAudit, NNDescent, Graph, Round
from tabrisk.operators.examples import EXAMPLE_COLUMNS
from tabrisk.operators.shards import (
    LINK_DTYPE,
    NEIGHBOURS_SCHEMA,
    MESSAGE_SCHEMA,
    COMPARISON_COUNT_DTYPE,
    Blocks,
    LinkQuota,
    Shards,
    deliver,
    route_to_source_shards,
    neighbour_lists,
    pack_messages,
    radii,
    make_records,
    task_rows,
    unpack_messages,
)
from tabrisk.operators.sweep import sweep_shards
from tabrisk.runtime.scratch import (
    Scratch,
    lasting_table,
    releasing_shuffles,
    limit_arrow_batch_size,
)

# Cell sizes are skewed, so a cell is split again only if it exceeds the target by this factor.
_CELL_SKEW_FACTOR = 3

# Maximum cells per region. A row is sent once per region, with a bitmask of the cells to probe.
_REGION_CELLS = 63

# Approximate number of cells that exact search reads together as one slab.
_SLAB_CELLS = 4

# Approximate maximum number of query rows per task. The same limit applies to members.
_MAX_BLOCK_ROWS = 65_536

# Per-task limits on query rows copied at a time and on links buffered before pruning.
_VISITORS_AT_ONCE, _PILED_LINKS = 8_192, 1 << 18

# Initial fraction of the radius to search, and its growth factor per iteration.
_FIRST_SHARE, _WIDENING = 0.1, 1.04

# A multi-wave search saturates the cluster, so running two concurrently would only use more disk.
_LARGE_SEARCH_LOCK = threading.Lock()

# Maps the centres, a batch of rows and their radii to the (row index, cell) pairs to probe.
CellSelector = Callable[[Cells, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class NeighbourSearch:
    """Configurable nearest-neighbour search for tables of any size.

    Cells hold about ``cell_rows`` rows. Approximate search compares each row with the members of
    its ``probes`` nearest cells, then runs ``descent`` as needed to reach the target recall. With
    ``widens``, it reaches that recall by probing more cells instead. A cell has at most ``fan_out``
    subcells, whose centres are fitted on ``sample_rows`` rows per subcell. No setting affects an
    ``exact`` result. Up to ``wave_visits`` cell visits run in a single wave, however small the
    table; the number of waves does not affect results.
    """

    exact: bool = False
    probes: int = 10
    cell_rows: int = 1024
    fan_out: int = 512
    sample_rows: int = 128
    descent: NNDescent = NNDescent()
    wave_visits: int = 2_000_000
    widens: bool = False

    def nearest(
        self,
        examples: DataFrame,
        count: int,
        rows: int | None = None,
        per_label: bool = False,
    ) -> DataFrame:
        """Return ``count`` ``neighbours`` (distance, row_id, label) per ``row_id``, nearest first.

        With ``per_label``, return that many for each label. Distances are Euclidean, with ties
        broken by the smaller id. A row is never its own neighbour, but its duplicates can be.
        ``examples`` is scanned several times; pass ``rows`` if the row count is known.
        """
        return self.graph(examples, count, rows, per_label).neighbours

    def graph(
        self,
        examples: DataFrame,
        count: int,
        rows: int | None = None,
        per_label: bool = False,
    ) -> Graph:
        """Return the :meth:`nearest` result, with per-round recall and cost if approximate."""
        with releasing_shuffles(examples.sparkSession), limit_arrow_batch_size(
            examples.sparkSession
        ):
            rows = examples.count() if rows is None else rows
            return self._graph(
                examples.select(*EXAMPLE_COLUMNS), count, rows, per_label
            )

    def _graph(
        self, points: DataFrame, count: int, rows: int, per_label: bool
    ) -> Graph:
        # Skip partitioning when every row would probe every cell anyway.
        limit = (1 if self.exact else self.probes) * self.cell_rows
        if rows <= limit:
            return Graph(
                _brute_force_neighbours(points, count, rows, per_label),
                [Round(1.0, float(rows))],
            )

        output_quota = LinkQuota(count, per_label, count)
        degree = count if self.exact or self.widens else max(self.descent.degree, count)
        quota = LinkQuota(count, per_label, degree)
        labels = points.select("label").distinct().count() if per_label else 1
        candidate_ids = _drop_excess_duplicates(points, count).select("row_id")
        points_with_draws = points.withColumn("draws", self.descent.draws())
        lock = (
            _LARGE_SEARCH_LOCK
            if rows * self.probes > self.wave_visits
            else nullcontext()
        )
        with lock, Scratch(points.sparkSession, "neighbours") as scratch:
            shards = Shards.of(
                points_with_draws, candidate_ids, rows, self.wave_visits, scratch
            )
            centres, cell_sizes = self._cells(shards, limit)
            shards, rounds = (
                shards.placed(lambda vectors: centres.value.homes(vectors)),
                [],
            )
            visit = partial(
                _search_shards,
                centres=centres,
                sizes=cell_sizes,
                quota=quota,
                labels=labels,
            )
            if self.exact:
                slabs = (cell_sizes.cumsum() - cell_sizes) // (
                    _SLAB_CELLS * self.cell_rows
                )
                shards = sweep_shards(
                    visit(shards, _select_own_cell), slabs, quota, labels
                )
            else:
                audit = RecallAudit(
                    shards, int(cell_sizes.sum()), self.descent.audit_rows, count
                )
                shards = self._approximated(
                    shards, visit, centres.value, audit, quota, labels
                )
                shards, rounds = self.descent.refine(
                    shards, len(cell_sizes), quota, audit
                )
            centres.destroy()
            return Graph(
                lasting_table(shards.neighbours(output_quota), "nearest"), rounds
            )

    def _approximated(
        self,
        shards: Shards,
        visit: Callable[..., Shards],
        centres: Centres,
        audit: RecallAudit,
        quota: LinkQuota,
        labels: int,
    ) -> Shards:
        """Probe each row's nearest cells, or as many as recall requires, and return the shards."""
        if self.widens and len(audit.owners):
            probed = _nearest(
                centres, {"point": audit.points}, None, self.probes, slice(None)
            )
            if audit.met(*probed).mean() < self.descent.recall:
                shards = visit(shards, _select_own_cell)
                search_radii = audit.radii_so_far(shards, labels * quota.each(labels))
                fraction, cells_per_row = _radius_fraction_for_recall(
                    self.descent.recall, centres, audit, search_radii
                )
                return visit(
                    shards,
                    partial(_select_cells_in_radius, share=fraction),
                    most_cells=_CELL_SKEW_FACTOR * cells_per_row,
                )
        # If one cell can fill a long neighbour list, probe it first to bound the remaining search.
        fills_list = quota.per_label and quota.each(labels) == quota.count
        for probe_ranks in [slice(1), slice(1, None)] if fills_list else [slice(None)]:
            shards = visit(
                shards, partial(_nearest, probes=self.probes, places=probe_ranks)
            )
        return shards

    def _cells(self, shards: Shards, limit: int) -> tuple[Broadcast, np.ndarray]:
        """Build task-sized :class:`Cells` and return their broadcast and member counts."""
        sc = shards.table.sparkSession.sparkContext
        kind = BoxSplits if self.exact else Centres
        centres = sc.broadcast(kind())
        cell_sizes = np.array([shards.size])
        previous_max = math.inf
        while limit < cell_sizes.max() < previous_max:
            refined_cells = kind(
                [*centres.value.levels, self._cut(shards, centres, cell_sizes, limit)]
            )
            centres.destroy()
            centres = sc.broadcast(refined_cells)
            previous_max = cell_sizes.max()
            cell_sizes = shards.histogram(
                partial(_assign_member_cells, centres=centres), len(refined_cells.names)
            )
            limit = _CELL_SKEW_FACTOR * self.cell_rows
        return centres, cell_sizes

    def _cut(
        self, shards: Shards, centres: Broadcast, sizes: np.ndarray, limit: int
    ) -> dict[int, np.ndarray]:
        """Fit a split matrix for each cell with more than ``limit`` members."""

        def select_oversized_cell_rows(
            rows: np.ndarray, links: np.ndarray
        ) -> Iterator[pa.RecordBatch]:
            row_cells = centres.value.homes(rows["point"])
            indices = np.flatnonzero(rows["searched"] & (sizes[row_cells] > limit))
            cell_fields = {
                "cell": centres.value.names[row_cells[indices]],
                "members": sizes[row_cells[indices]],
            }
            row_fields = {
                "row_id": rows["row_id"][indices],
                "point": to_binary(rows["point"][indices]),
            }
            yield pa.record_batch(row_fields | cell_fields)

        member_count = F.col("members")
        cell_rows = shards.size / math.ceil(shards.size / self.cell_rows)
        # If several levels are needed, use the same fan-out at each level.
        target_cells = F.greatest(F.round(member_count / cell_rows), F.lit(2))
        levels = F.ceil(F.log(float(self.fan_out), target_cells))
        num_subcells = F.least(
            F.ceil(target_cells ** (1 / levels)), F.lit(self.fan_out)
        )
        uniform_draw = hash_uniform("centres", SEED, "cell", "row_id")
        sample = (
            shards.scan(
                select_oversized_cell_rows,
                "row_id long, point binary, cell long, members long",
            )
            .where(uniform_draw * member_count < num_subcells * self.sample_rows)
            .withColumns({"parts": num_subcells.cast("int"), "draw": uniform_draw})
        )
        by_cell = sample.repartition(min(len(sizes), 4 * shards.cores), "cell").groupBy(
            "cell"
        )
        kind = type(centres.value)
        schema = "cell long, rows long, cut binary"
        fitted = by_cell.applyInArrow(
            lambda cell_sample: _fit(cell_sample, kind), schema
        ).collect()
        return {
            cell: np.frombuffer(split).reshape(num_rows, -1)
            for cell, num_rows, split in fitted
        }


# Exact search prunes few cells in high dimensions, so it performs best with a few large cells.
EXACT = NeighbourSearch(exact=True, cell_rows=16_384)
APPROXIMATE = NeighbourSearch(widens=True)


def explode_neighbours(neighbours: DataFrame) -> DataFrame:
    """Explode neighbour lists into one row per neighbour; ``place`` 1 is the nearest."""
    return neighbours.select(
        "row_id", F.posexplode("neighbours").alias("index", "found")
    ).select(
        "row_id",
        (F.col("index") + 1).alias("place"),
        F.col("found.row_id").alias("neighbour_id"),
        F.col("found.distance").alias("distance"),
    )


def _drop_excess_duplicates(points: DataFrame, count: int) -> DataFrame:
    # Spark applies this limit in each task before the shuffle as well as after it. Sorting by
    # a 128-bit hash is many times faster than sorting by the feature arrays.
    hashed = points.withColumns(
        {half: draw(half, 0, "features") for half in ("high", "low")}
    )
    duplicate_rank = F.row_number().over(
        Window.partitionBy("high", "low", "label").orderBy("row_id")
    )
    return (
        hashed.withColumn("copy", duplicate_rank)
        .where(F.col("copy") <= count + 1)
        .select(*points.columns)
    )


def _brute_force_neighbours(
    points: DataFrame, count: int, rows: int, per_label: bool
) -> DataFrame:
    """Find neighbours in a small table by comparing each block of rows with all candidates."""
    cores = points.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        1, math.ceil(2 * rows / task_rows(2 * rows, cores, _MAX_BLOCK_ROWS))
    )
    query_block = hash_bucket(num_blocks, "block", "row_id").alias("address")
    all_blocks = F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    queries_and_members = points.select(
        "*", F.lit(False).alias("searched"), query_block
    ).union(_drop_excess_duplicates(points, count).select("*", F.lit(True), all_blocks))

    def extract_fields(table: pa.Table) -> dict[str, np.ndarray]:
        row_fields = {name: table[name].to_numpy() for name in ("row_id", "label")}
        search_defaults = {
            "cell": np.zeros(len(table), int),
            "radius": np.full(len(table), np.inf),
        }
        return (
            row_fields
            | search_defaults
            | {"point": to_matrix(table["features"]) if len(table) else None}
        )

    def search(block: pa.Table) -> pa.Table:
        members = extract_fields(block.filter(block["searched"]))
        queries = extract_fields(block.filter(pc.invert(block["searched"])))
        query_idx, links = _search_cell(queries, members, count, per_label)
        links = links.take(np.lexsort((links["row_id"], links["distance"], query_idx)))
        neighbours = neighbour_lists(
            links, np.bincount(query_idx, minlength=len(queries["row_id"]))
        )
        return pa.table({"row_id": queries["row_id"], "neighbours": neighbours})

    return deliver(queries_and_members, num_blocks, search, NEIGHBOURS_SCHEMA)


def _fit(sample: pa.Table, kind: type[Cells]) -> pa.Table:
    split = kind.cut(
        from_binary(sample.sort_by("draw")["point"]), sample["parts"][0].as_py()
    )
    return pa.table(
        {"cell": sample["cell"][:1], "rows": [len(split)], "cut": [split.tobytes()]}
    )


def _assign_member_cells(
    rows: np.ndarray, links: np.ndarray, centres: Broadcast
) -> list[np.ndarray]:
    return [centres.value.homes(rows["point"])[rows["searched"]]]


def _select_own_cell(
    centres: Cells, rows: np.ndarray, reach: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.arange(len(rows)), rows["cell"].astype(int)


def _select_cells_in_radius(
    centres: Centres, rows: np.ndarray, reach: np.ndarray, share: float
) -> tuple[np.ndarray, np.ndarray]:
    row_idx, cell = centres.in_reach(rows["point"], reach * share, adding=True)
    is_other_cell = cell != rows["cell"][row_idx]
    return row_idx[is_other_cell], cell[is_other_cell]


def _radius_fraction_for_recall(
    recall: float, centres: Centres, audit: RecallAudit, reach: np.ndarray
) -> tuple[float, int]:
    """Return the fraction of the radii ``reach`` to search and the mean cells probed per row.

    Sample recall must exceed the target by two standard errors so the full table also meets it.
    """
    target_recall = min(
        recall + 2 * math.sqrt(recall * max(1 - recall, 0) / len(audit.owners)), 1
    )
    is_matched = audit.distances >= reach[audit.owners]
    fraction = _FIRST_SHARE
    while True:
        row_idx, cell = centres.in_reach(audit.points, reach * fraction, adding=True)
        # At one full radius per level, the search is exact.
        if (
            fraction >= len(centres.levels)
            or (is_matched | audit.met(row_idx, cell)).mean() >= target_recall
        ):
            return fraction, math.ceil(len(row_idx) / len(reach))
        fraction *= _WIDENING


def _nearest(
    centres: Centres, rows: np.ndarray, reach: np.ndarray, probes: int, places: slice
) -> tuple[np.ndarray, np.ndarray]:
    cells = centres.nearest(rows["point"], probes)[:, places]
    return np.nonzero(cells >= 0)[0], cells[cells >= 0]


def _search_shards(
    shards: Shards,
    choose: CellSelector,
    centres: Broadcast,
    sizes: np.ndarray,
    quota: LinkQuota,
    labels: int,
    most_cells: int = 1,
) -> Shards:
    """Search the cells selected for each row and merge the resulting links into the shards.

    ``sizes`` holds cell member counts. Selection runs in chunks sized for ``most_cells`` per row.
    """
    common_fields = [
        ("row_id", "i8"),
        ("point", shards.layout["point"]),
        ("block", "i4"),
    ]
    visit_dtype = np.dtype(
        [*common_fields, ("cells", "i8"), ("radius", "f8")], align=True
    )
    member_dtype = np.dtype(
        [*common_fields, ("cell", "i4"), ("label", "i4")], align=True
    )
    cells_per_region = min(
        _REGION_CELLS,
        _MAX_BLOCK_ROWS / sizes.mean(),
        len(sizes) / math.isqrt(shards.cores),
    )
    regions = centres.value.regions(max(1, round(cells_per_region)))
    num_shards = shards.count
    cell_bits = np.empty_like(regions)
    cell_bits[regions.argsort()] = 1 << rank_within_runs(np.sort(regions))

    def iter_region_visits(
        rows: np.ndarray, links: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield chunks of (region, row index, cell bitmask, search radius) arrays."""
        search_radii = radii(rows, links, labels * quota.each(labels))
        for chunk in row_chunks(len(rows), most_cells):
            row_idx, cell = choose(centres.value, rows[chunk], search_radii[chunk])
            visit_keys = regions[cell] * len(rows) + row_idx + chunk.start
            order = np.argsort(visit_keys)
            starts = np.flatnonzero(is_run_start(visit_keys[order]))
            cell_masks = np.bitwise_or.reduceat(cell_bits[cell[order]], starts)
            region, row_idx = np.divmod(visit_keys[order[starts]], len(rows))
            for batch in row_chunks(len(row_idx), rows["point"].shape[1]):
                yield region[batch], row_idx[batch], cell_masks[batch], search_radii[
                    row_idx[batch]
                ]

    region_sizes = np.bincount(regions, sizes)
    loads = shards.histogram(
        lambda *shard: (batch[0] for batch in iter_region_visits(*shard)),
        len(region_sizes),
    )
    waves = shards.waves(loads.sum(), shards.count)
    # Give every region a block, in case rounding routes a row differently from the counting pass.
    loads = np.maximum(loads / len(waves), 1)
    block_rows = task_rows(loads.sum(), shards.cores, _MAX_BLOCK_ROWS)
    sc = shards.table.sparkSession.sparkContext
    blocks = sc.broadcast(Blocks(loads, block_rows, shards.cores, region_sizes))

    def send_visits(rows: np.ndarray, links: np.ndarray) -> Iterator[pa.RecordBatch]:
        for region, row_idx, cell_masks, search_radii in iter_region_visits(
            rows, links
        ):
            block = blocks.value.of(region, rows["draws"][row_idx, 0])
            row_fields = {name: rows[name][row_idx] for name in ("row_id", "point")}
            payload = make_records(
                visit_dtype,
                len(row_idx),
                **row_fields,
                block=block,
                cells=cell_masks,
                radius=search_radii,
            )
            yield pack_messages("visit", payload, blocks.value.address[block])

    def send_members(rows: np.ndarray, links: np.ndarray) -> Iterator[pa.RecordBatch]:
        region = regions[rows["cell"]]
        replica_counts = blocks.value.counts[region] * rows["searched"]
        for replica in range(replica_counts.max()):
            row_idx = np.flatnonzero(replica_counts > replica)
            block = blocks.value.of(region[row_idx], replica)
            row_fields = {
                name: rows[name][row_idx]
                for name in ("row_id", "point", "cell", "label")
            }
            payload = make_records(
                member_dtype, len(row_idx), **row_fields, block=block
            )
            yield pack_messages("member", payload, blocks.value.address[block])

    def process_messages(messages: pa.Table) -> pa.Table:
        visits = unpack_messages(messages, "visit", visit_dtype)
        members = unpack_messages(messages, "member", member_dtype)
        return route_to_source_shards(
            *_search_blocks(visits, members, cell_bits, quota), num_shards
        )

    def search_wave(wave: range) -> DataFrame:
        members = shards.without_links().scan(send_members, MESSAGE_SCHEMA)
        messages = members.union(shards.scan(send_visits, MESSAGE_SCHEMA, wave))
        return deliver(
            messages, blocks.value.addresses, process_messages, MESSAGE_SCHEMA
        )

    merged = shards.merged(waves, search_wave, quota)
    blocks.destroy()
    return merged


def _search_blocks(
    visits: np.ndarray, members: np.ndarray, cell_bits: np.ndarray, quota: LinkQuota
) -> tuple[np.ndarray, np.ndarray]:
    """Return links to each visit's nearest members within its block, and the comparison counts.

    Superseded links are pruned as the buffer grows, so they are never shuffled back to the shards.
    """
    comparison_counts = make_records(
        COMPARISON_COUNT_DTYPE, len(visits), own=visits["row_id"]
    )
    link_batches = [np.empty(0, LINK_DTYPE)]
    visits_by_block = dict(groups(visits["block"]))
    for block, block_member_idx in groups(members["block"]):
        block_visit_idx = visits_by_block.get(block, np.empty(0, int))
        cell_masks = visits["cells"][block_visit_idx]
        for cell, cell_member_idx in groups(members["cell"][block_member_idx]):
            cell_visit_idx = block_visit_idx[cell_masks & cell_bits[cell] != 0]
            comparison_counts["comparisons"][cell_visit_idx] += len(cell_member_idx)
            for chunk in row_chunks(len(cell_visit_idx), 1, _VISITORS_AT_ONCE):
                search_inputs = visits.take(cell_visit_idx[chunk]), members.take(
                    block_member_idx[cell_member_idx]
                )
                link_batches.append(
                    _search_cell(*search_inputs, quota.count, quota.per_label)[1]
                )
            if sum(map(len, link_batches[1:])) > max(
                _PILED_LINKS, len(link_batches[0])
            ):
                link_batches = [quota.nearest(np.concatenate(link_batches))]
    return quota.nearest(np.concatenate(link_batches)), comparison_counts


def _search_cell(
    queries: np.ndarray | dict, members: np.ndarray | dict, count: int, per_label: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Find each query's nearest members within its radius; return (query index per link, links)."""
    query_ids = queries["row_id"].copy()
    search_radii = queries["radius"].copy()
    member_ids = members["row_id"].copy()
    labels = members["label"].copy()
    matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    if len(query_ids) and len(member_ids):
        query_points = queries["point"]
        member_points = members["point"]
        for _, group_idx in groups(labels * per_label):
            for query_idx, member_idx, distances in find_candidate_pairs(
                query_points, member_points[group_idx], count + 1, search_radii
            ):
                member_idx = group_idx[member_idx]
                order = np.lexsort((member_ids[member_idx], distances, query_idx))
                order = order[
                    member_ids[member_idx[order]] != query_ids[query_idx[order]]
                ]
                order = order[rank_within_runs(query_idx[order]) < count]
                matches.append((query_idx[order], member_idx[order], distances[order]))
    query_idx, member_idx, distances = map(np.concatenate, zip(*matches))
    fields = {
        "row_id": member_ids[member_idx],
        "label": labels[member_idx],
        "cell": members["cell"][member_idx],
    }
    return query_idx, make_records(
        LINK_DTYPE,
        len(query_idx),
        own=query_ids[query_idx],
        distance=distances,
        **fields,
    )
