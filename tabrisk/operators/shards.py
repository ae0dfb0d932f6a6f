"""Storage for the rows and links of a neighbour search, as a table of bounded-size shards.

A search sends each row to many cells; each such copy is a visit. Visits and the resulting links are
shuffled as messages: one Spark row batches the records that a task sends to one address. The
shuffle runs in waves of a few visits per row. Each wave is materialised before the next starts, so
only one wave's shuffle files are on disk at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.distances import groups, rank_within_runs, is_run_start
from tabrisk.functions.matrices import to_lists, to_matrix
from tabrisk.runtime.scratch import Scratch

MESSAGE_SCHEMA = "address int, kind string, records binary"
NEIGHBOURS_SCHEMA = (
    "row_id long, neighbours array<struct<distance: double, row_id: long, label: int>>"
)
_SHARD_SCHEMA = "address int, rows binary, links binary"

# A link from the query row ``own`` to its neighbour ``row_id``, which belongs to ``cell``.
LINK_DTYPE = np.dtype(
    [
        ("own", "i8"),
        ("distance", "f8"),
        ("row_id", "i8"),
        ("label", "i4"),
        ("cell", "i4"),
    ]
)
COMPARISON_COUNT_DTYPE = np.dtype([("own", "i8"), ("comparisons", "i8")])

_NO_LINKS = np.empty(0, LINK_DTYPE)

_SHARD_ROWS = 8_192
_WAVE_VISITS_PER_ROW = 2
_MIN_TASK_ROWS = 2_048

# Maps a shard's rows and links to output batches.
ShardStep = Callable[[np.ndarray, np.ndarray], Iterable[pa.RecordBatch]]


def make_records(layout: np.dtype, size: int, **fields) -> np.ndarray:
    records = np.zeros(size, layout)
    for name, values in fields.items():
        records[name] = values
    return records


def pack_messages(
    kind: str, records: np.ndarray, addresses: np.ndarray
) -> pa.RecordBatch:
    """Encode records as one :data:`MESSAGE_SCHEMA` row per distinct address."""
    payloads = {
        address: _encode_records(records.take(idx))
        for address, idx in groups(addresses)
    }
    return pa.record_batch(
        {
            "address": pa.array(list(payloads), pa.int32()),
            "kind": pa.repeat(kind, len(payloads)),
            "records": pa.array(list(payloads.values()), pa.binary()),
        }
    )


def unpack_messages(parcels: pa.Table, kind: str, layout: np.dtype) -> np.ndarray:
    """Decode and concatenate the records from all messages of the given kind."""
    messages = zip(parcels["kind"].to_pylist(), parcels["records"])
    return decode_records(
        [payload for msg_kind, payload in messages if msg_kind == kind], layout
    )


def deliver(parcels: DataFrame, tasks: int, step: Callable, schema: str) -> DataFrame:
    """Repartition messages by address and apply ``step`` to each address's group."""
    by_address = parcels.repartitionById(tasks, "address").groupBy("address")
    return by_address.applyInArrow(lambda messages: step(messages), schema)


def route_to_source_shards(
    links: np.ndarray, comparison_counts: np.ndarray, num_shards: int
) -> pa.Table:
    """Pack links and comparison counts into messages addressed to their query rows' shards."""
    by_kind = {"link": links, "tally": comparison_counts}
    return pa.Table.from_batches(
        [
            pack_messages(kind, records, _hash_to_shard(records["own"], num_shards))
            for kind, records in by_kind.items()
        ]
    )


def in_address_range(addresses: range) -> Column:
    return F.col("address").between(addresses.start, addresses.stop - 1)


def neighbour_lists(links: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Convert consecutive runs of links to the ``neighbours`` of :data:`NEIGHBOURS_SCHEMA`."""
    names = ["distance", "row_id", "label"]
    fields = [np.ascontiguousarray(links[name]) for name in names]
    return to_lists(pa.StructArray.from_arrays(fields, names), lengths)


def list_lengths(rows: np.ndarray, links: np.ndarray) -> np.ndarray:
    return np.bincount(
        np.searchsorted(rows["row_id"], links["own"]), minlength=len(rows)
    )


def radii(rows: np.ndarray, links: np.ndarray, full: int) -> np.ndarray:
    """Return each row's farthest link distance, or infinity if it has fewer than ``full`` links."""
    lengths = list_lengths(rows, links)
    max_distances = np.append(np.inf, links["distance"])[lengths.cumsum()]
    return np.where(lengths >= full, max_distances, np.inf)


class LinkQuota(NamedTuple):
    """A limit of ``degree`` links per row.

    With ``per_label``, the limit is divided between labels, each allowed at least ``count`` links.
    """

    count: int
    per_label: bool
    degree: int

    def each(self, labels: np.ndarray | int) -> np.ndarray:
        return np.maximum(self.count, -(-self.degree // labels))

    def nearest(self, links: np.ndarray) -> np.ndarray:
        """Deduplicate links and keep the nearest within the quota, sorted by row and distance."""
        links = links.take(
            np.lexsort((links["row_id"], links["distance"], links["own"]))
        )
        links = links.compress(
            is_run_start(links["own"]) | is_run_start(links["row_id"])
        )
        if not self.per_label:
            return links.compress(rank_within_runs(links["own"]) < self.degree)
        order = np.lexsort((links["label"], links["own"]))
        is_new_row = is_run_start(links["own"])
        is_new_label = is_new_row | is_run_start(links["label"][order])
        row_idx = is_new_row.cumsum() - 1
        within_quota = (
            rank_within_runs(is_new_label.cumsum())
            < self.each(np.bincount(row_idx[is_new_label]))[row_idx]
        )
        return links.take(np.sort(order[within_quota]))


class Blocks:
    """Splits each destination's visits into numbered blocks. Small blocks share an ``address``."""

    def __init__(
        self, visit_counts: np.ndarray, block_rows: int, cores: int, replicated_rows=0
    ):
        """``replicated_rows`` counts each destination's own rows, which all of its blocks hold."""
        self.counts = np.ceil(visit_counts / block_rows).astype(int)
        self.first = self.counts.cumsum() - self.counts
        loads = (visit_counts / np.maximum(self.counts, 1) + replicated_rows).repeat(
            self.counts
        )
        task_ids = (loads.cumsum() - loads) // task_rows(loads.sum(), cores, block_rows)
        self.address = is_run_start(task_ids).cumsum() - 1
        self.addresses = int(self.address.max(initial=0)) + 1

    def of(self, places: np.ndarray, draws: np.ndarray) -> np.ndarray:
        return self.first[places] + draws % self.counts[places]


def task_rows(num_visits: float, cores: int, max_rows: int) -> int:
    """Return the number of visits per task, sized to spread the work across all cores."""
    return math.ceil(min(max(num_visits / cores, _MIN_TASK_ROWS), max_rows))


@dataclass(frozen=True)
class Shards:
    """A ``table`` of ``count`` shards totalling ``size`` rows. Rows and links are sorted by ID."""

    table: DataFrame
    layout: np.dtype
    count: int
    size: int
    wave_visits: int
    scratch: Scratch

    @classmethod
    def of(
        cls,
        points: DataFrame,
        searched_ids: DataFrame,
        size: int,
        wave_visits: int,
        scratch: Scratch,
    ) -> Shards:
        """Shard and store examples that have a ``draws`` array, flagging the ``searched_ids``."""
        num_features, num_draws = points.select(
            F.size("features"), F.size("draws")
        ).first()
        layout = np.dtype(
            [("row_id", "i8"), ("label", "i4"), ("cell", "i4"), ("comparisons", "i8")]
            + [
                ("draws", "i8", (num_draws,)),
                ("point", "f8", (num_features,)),
                ("searched", "?"),
            ],
            align=True,
        )
        cores = points.sparkSession.sparkContext.defaultParallelism
        num_shards = max(cores, math.ceil(size / _SHARD_ROWS))

        def route_to_shards(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                ids = batch["row_id"].to_numpy().astype(np.int64)
                if batch.num_columns == 1:
                    yield pack_messages(
                        "searched", ids, _hash_to_shard(ids, num_shards)
                    )
                    continue
                arrays = {
                    "point": to_matrix(batch["features"]),
                    "draws": to_matrix(batch["draws"]),
                }
                rows = make_records(
                    layout, len(ids), row_id=ids, label=batch["label"], **arrays
                )
                yield pack_messages("row", rows, _hash_to_shard(ids, num_shards))

        def assemble_shard(parcels: pa.Table) -> pa.Table:
            rows = unpack_messages(parcels, "row", layout)
            rows = rows.take(np.argsort(rows["row_id"]))
            flagged_ids = unpack_messages(parcels, "searched", layout["row_id"])
            rows["searched"] = np.isin(rows["row_id"], flagged_ids)
            return _build_shard(parcels["address"][0].as_py(), rows, _NO_LINKS)

        messages = points.mapInArrow(route_to_shards, MESSAGE_SCHEMA).union(
            searched_ids.mapInArrow(route_to_shards, MESSAGE_SCHEMA)
        )
        table = scratch.table(
            deliver(messages, num_shards, assemble_shard, _SHARD_SCHEMA), "rows"
        )
        return cls(table, layout, num_shards, size, wave_visits, scratch)

    @property
    def cores(self) -> int:
        return self.table.sparkSession.sparkContext.defaultParallelism

    def waves(self, num_visits: int, num_addresses: int) -> list[range]:
        """Split the addresses into contiguous ranges, one per wave needed for ``num_visits``."""
        max_visits = max(self.wave_visits, _WAVE_VISITS_PER_ROW * self.size)
        num_waves = min(max(1, math.ceil(num_visits / max_visits)), num_addresses)
        return [
            range(*bounds)
            for bounds in pairwise(
                num_addresses * n // num_waves for n in range(num_waves + 1)
            )
        ]

    def scan(
        self, step: ShardStep, schema: str, addresses: range | None = None
    ) -> DataFrame:
        """Apply ``step`` to every shard, or only to those in ``addresses`` if given."""
        layout = self.layout

        def map_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, links in zip(batch["rows"], batch["links"]):
                    yield from step(
                        decode_records([rows], layout),
                        decode_records([links], LINK_DTYPE),
                    )

        table = (
            self.table
            if addresses is None
            else self.table.where(in_address_range(addresses))
        )
        return table.mapInArrow(map_shards, schema)

    def without_links(self) -> Shards:
        return replace(
            self,
            table=self.table.withColumn("links", F.lit(_encode_records(_NO_LINKS))),
        )

    def histogram(
        self, places: Callable[..., Iterable[np.ndarray]], size: int
    ) -> np.ndarray:
        """Count the indices that ``places(rows, links)`` yields for all shards in ``size`` bins."""

        def count_bins(rows: np.ndarray, links: np.ndarray) -> Iterator[pa.RecordBatch]:
            for indices in places(rows, links):
                bins, counts = np.unique(indices.astype(np.int64), return_counts=True)
                yield pa.record_batch({"place": bins, "times": counts})

        counts_df = (
            self.scan(count_bins, "place long, times long")
            .groupBy("place")
            .sum("times")
        )
        bins, counts = (column.to_numpy() for column in counts_df.toArrow().columns)
        return np.bincount(bins, counts, size).astype(int)

    def placed(self, assign_cells: Callable[[np.ndarray], np.ndarray]) -> Shards:
        """Assign each row to the ``cell`` of its point and release the old table."""
        num_shards = self.count

        def update_cells(rows: np.ndarray, links: np.ndarray) -> list[pa.RecordBatch]:
            rows = rows.copy()
            rows["cell"] = assign_cells(rows["point"])
            return _build_shard(
                _hash_to_shard(rows["row_id"], num_shards)[0], rows, links
            ).to_batches()

        return self._replaced_by([self.scan(update_cells, _SHARD_SCHEMA)])

    def merged(
        self,
        waves: list[range],
        get_messages: Callable[..., DataFrame],
        quota: LinkQuota,
    ) -> Shards:
        """Merge ``get_messages(wave)`` into each wave of shards and release the old table."""
        layout = self.layout

        def merge_shard(parcels: pa.Table) -> pa.Table:
            rows = unpack_messages(parcels, "row", layout).copy()
            comparison_counts = unpack_messages(
                parcels, "tally", COMPARISON_COUNT_DTYPE
            )
            row_idx = np.searchsorted(rows["row_id"], comparison_counts["own"])
            np.add.at(rows["comparisons"], row_idx, comparison_counts["comparisons"])
            links = quota.nearest(unpack_messages(parcels, "link", LINK_DTYPE))
            return _build_shard(parcels["address"][0].as_py(), rows, links)

        def merge_wave(wave: range) -> DataFrame:
            unpivot_expr = "stack(2, 'row', rows, 'link', links) as (kind, records)"
            existing = self.table.where(in_address_range(wave)).selectExpr(
                "address", unpivot_expr
            )
            return deliver(
                existing.union(get_messages(wave)),
                len(wave),
                merge_shard,
                _SHARD_SCHEMA,
            )

        return self._replaced_by(map(merge_wave, waves))

    def neighbours(self, quota: LinkQuota) -> DataFrame:
        """Return each row's nearest neighbours as a :data:`NEIGHBOURS_SCHEMA` DataFrame."""

        def list_neighbours(
            rows: np.ndarray, links: np.ndarray
        ) -> Iterator[pa.RecordBatch]:
            links = quota.nearest(links)
            lists = neighbour_lists(links, list_lengths(rows, links))
            yield pa.record_batch(
                {"row_id": rows["row_id"].copy(), "neighbours": lists}
            )

        return self.scan(list_neighbours, NEIGHBOURS_SCHEMA)

    def _replaced_by(self, waves: Iterable[DataFrame]) -> Shards:
        table = self.scratch.in_waves(waves, "rows")
        self.scratch.release(self.table)
        return replace(self, table=table)


def _encode_records(records: np.ndarray) -> bytes:
    """Serialise records as a count followed by their zstd-compressed 64-bit words.

    The words are stored by column, because similar adjacent values compress better.
    """
    columns = records.view(np.int64).reshape(-1, records.itemsize // 8).T
    return len(records).to_bytes(4) + pa.compress(
        columns.copy().tobytes(), "zstd", asbytes=True
    )


def decode_records(parcels: list[pa.BinaryScalar], layout: np.dtype) -> np.ndarray:
    buffers = [payload.as_buffer() for payload in parcels]
    offsets = np.cumsum(
        [0, *(int.from_bytes(buffer[:4].to_pybytes()) for buffer in buffers)]
    )
    words = np.empty((offsets[-1], layout.itemsize // 8), np.int64)
    for buffer, (start, stop) in zip(buffers, pairwise(offsets)):
        raw = pa.decompress(
            buffer[4:], (stop - start) * layout.itemsize, "zstd", asbytes=True
        )
        words[start:stop] = np.frombuffer(raw, np.int64).reshape(words.shape[1], -1).T
    return words.ravel().view(layout)


def _hash_to_shard(ids: np.ndarray, num_shards: int) -> np.ndarray:
    return ((ids * 0x2545F4914F6CDD1D) >> 32) % num_shards


def _build_shard(address: int, rows: np.ndarray, links: np.ndarray) -> pa.Table:
    payloads = {"rows": [_encode_records(rows)], "links": [_encode_records(links)]}
    return pa.table({"address": np.array([address], np.int32), **payloads})
