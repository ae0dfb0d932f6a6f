import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tabrisk.functions.boxes import (
    build_kd_tree,
    assign_to_leaves,
    find_points_near_leaves,
)
from tabrisk.functions.centres import Centres
from tabrisk.operators import neighbours, sweep
from tabrisk.operators.neighbours import (
    APPROXIMATE,
    EXACT,
    NeighbourSearch,
    _search_blocks,
)
from tabrisk.operators.shards import (
    LINK_DTYPE,
    COMPARISON_COUNT_DTYPE,
    LinkQuota,
    Shards,
    make_records,
    unpack_messages,
)
from tabrisk.runtime import scratch, storage
from tests.support import brute_force_neighbours, make_examples_df, list_shuffle_files


def search(spark, features, count, method=EXACT):
    ids = np.random.default_rng(0).permutation(len(features)) * 3 - 50
    rows = method.nearest(
        make_examples_df(spark, features, ids % 2, ids), count
    ).collect()
    assert all(n.label == n.row_id % 2 for row in rows for n in row.neighbours)
    pairs = {
        row.row_id: [(n.distance, n.row_id) for n in row.neighbours] for row in rows
    }
    return pairs, brute_force_neighbours(np.asarray(features, dtype=float), ids, count)


def make_edge_case_points(num_rows):
    """Generate points: one third duplicates, one third on a grid (tied distances), one outlier."""
    rng = np.random.default_rng(3)
    points = rng.normal(size=(num_rows, 6))
    points[::3] = points[0]
    points[1::3] = rng.integers(0, 3, size=points[1::3].shape)
    points[-1] = 1e9
    return points


def test_single_cell_matches_brute_force(spark):
    actual, expected = search(spark, make_edge_case_points(900), 5)
    assert actual == expected


def test_nested_cells_match_brute_force(spark):
    method = NeighbourSearch(exact=True, cell_rows=40, fan_out=5)
    actual, expected = search(spark, make_edge_case_points(1800), 5, method)
    assert actual == expected


@pytest.mark.parametrize(("offset", "scale"), [(1e6, 1e-4), (0, 1e-30), (0, 1e40)])
def test_candidate_filtering_is_robust_to_rounding_error(spark, offset, scale):
    points = np.random.default_rng(4).normal(size=(400, 4)) * scale
    points[::2] += offset
    actual, expected = search(spark, points, 3)
    assert (
        actual
        == expected
        == search(spark, points, 3, NeighbourSearch(True, cell_rows=80))[0]
    )


@pytest.mark.parametrize("rows", [1, 2, 5])
@pytest.mark.parametrize("method", [EXACT, APPROXIMATE])
def test_table_with_at_most_k_rows_returns_all_other_rows(spark, rows, method):
    actual, expected = search(spark, np.arange(rows).reshape(-1, 1), 5, method)
    assert actual == expected


def test_empty_table_has_no_neighbours(spark):
    assert (
        APPROXIMATE.nearest(make_examples_df(spark, [[0.0]], [0]).limit(0), 5).count()
        == 0
    )


@pytest.mark.parametrize(
    ("method", "recall"),
    [
        (NeighbourSearch(cell_rows=200), 0.955),
        (NeighbourSearch(probes=16, cell_rows=100, fan_out=6), 0.9),
    ],
)
def test_approximate_search_has_high_recall_and_is_deterministic(spark, method, recall):
    points = np.random.default_rng(5).normal(size=(3000, 20))
    actual, expected = search(spark, points, 5, method)
    hits = [
        pair in expected[row_id] for row_id, pairs in actual.items() for pair in pairs
    ]
    assert len(hits) == 3000 * 5
    assert recall < np.mean(hits) < 1
    assert search(spark, points, 5, method)[0] == actual


def compute_recall(neighbours_df, points, candidate_mask=None):
    """Return recall@5 for the first 400 rows, considering only neighbours in ``candidate_mask``."""
    candidate_mask = (
        np.ones(len(points), bool) if candidate_mask is None else candidate_mask
    )
    hits = 0
    for row_id, row_neighbours in neighbours_df.where("row_id < 400").collect():
        distances = np.sqrt(((points - points[row_id]) ** 2).sum(axis=1))
        distances[row_id], distances[~candidate_mask] = np.inf, np.inf
        top_k = [n for n in row_neighbours if candidate_mask[n.row_id]][:5]
        assert len({n.row_id for n in top_k}) == 5
        assert all(n.distance == distances[n.row_id] for n in top_k)
        hits += sum(n.distance <= np.partition(distances, 4)[4] for n in top_k)
    return hits / 2000


def test_nn_descent_reaches_target_recall_with_bounded_comparisons_per_row(spark):
    method = NeighbourSearch(probes=4, cell_rows=64)
    comparisons = []
    for num_rows in (2000, 20_000):
        points = np.random.default_rng(6).normal(size=(num_rows, 12))
        graph = method.graph(make_examples_df(spark, points, [0] * num_rows), 5)
        first, last = graph.rounds[0], graph.rounds[-1]
        assert first.recall < 0.9 and last.recall >= method.descent.recall
        assert compute_recall(graph.neighbours, points) == pytest.approx(
            last.recall, abs=0.02
        )
        comparisons.append(last.comparisons)
    assert comparisons[1] < 2 * comparisons[0] and comparisons[1] < 2500


def test_per_label_nn_descent_handles_duplicates_and_hub_point(spark):
    points = np.random.default_rng(7).normal(size=(3000, 20))
    labels = np.arange(3000) % 4
    points[2000:], points[1999] = points[2000], 0
    method = NeighbourSearch(probes=2, cell_rows=64)
    graph = method.graph(make_examples_df(spark, points, labels), 5, per_label=True)
    assert (
        len(graph.rounds) > 1
        and graph.neighbours.where("size(neighbours) = 20").count() == 3000
    )
    assert compute_recall(graph.neighbours, points, labels != 2) > 0.93


def test_per_label_neighbours_match_brute_force_on_label_subset(spark):
    points = make_edge_case_points(300)
    labels = np.arange(300) % 4
    rows = APPROXIMATE.nearest(
        make_examples_df(spark, points, labels), 3, per_label=True
    ).collect()
    expected = brute_force_neighbours(
        points[labels != 2], np.flatnonzero(labels != 2), 3
    )
    for row in (row for row in rows if row.row_id in expected):
        pairs = [(n.distance, n.row_id) for n in row.neighbours if n.label != 2]
        assert pairs[:3] == expected[row.row_id] and len(row.neighbours) == 12


def test_batched_search_preserves_results_and_cleans_up_temp_files(spark, monkeypatch):
    points = np.random.default_rng(8).normal(size=(1500, 12))
    writes = []
    method = NeighbourSearch(probes=5, cell_rows=32)
    method = replace(method, descent=replace(method.descent, max_rounds=1))
    original_write = scratch.write_table
    files_before = list_shuffle_files(spark)
    monkeypatch.setattr(
        scratch,
        "write_table",
        lambda *args: writes.append(args) or original_write(*args),
    )
    expected = search(spark, points, 5, method)[0]
    unbatched_write_count = len(writes)
    assert search(spark, points, 5, replace(method, wave_visits=1))[0] == expected
    assert len(writes) > 2 * unbatched_write_count + 2
    assert list_shuffle_files(spark) <= files_before
    remaining = storage.list_names(spark, storage.get_shared_folder(spark))
    assert not [name for name in remaining if name.startswith("neighbours-")]


def test_batched_exact_search_matches_brute_force(spark):
    method = NeighbourSearch(True, cell_rows=40, wave_visits=1)
    files_before = list_shuffle_files(spark)
    actual, expected = search(
        spark, np.random.default_rng(9).normal(size=(800, 20)), 3, method
    )
    assert actual == expected and list_shuffle_files(spark) <= files_before


def test_exact_search_does_not_shuffle_rows_per_candidate_cell(spark, monkeypatch):
    original_deliver = neighbours.deliver
    record_counts = []

    def spy_deliver(messages_df, *args):
        record_counts.extend(
            int.from_bytes(blob[:4])
            for blob in messages_df.toArrow()["records"].to_pylist()
        )
        return original_deliver(messages_df, *args)

    for module in (neighbours, sweep):
        monkeypatch.setattr(module, "deliver", spy_deliver)
    points = np.random.default_rng(16).normal(size=(600, 30))
    actual, expected = search(
        spark, points, 3, NeighbourSearch(True, cell_rows=10, wave_visits=1)
    )
    assert actual == expected and sum(record_counts) == 3 * len(points)


def test_exact_search_finds_labels_missing_from_query_cell(spark):
    points = make_edge_case_points(500)
    labels = (points[:, 0] > 0.5).astype(int) + (points[:, 1] > 1.5)
    df = make_examples_df(spark, points, labels)
    actual_df = NeighbourSearch(True, cell_rows=30).nearest(df, 3, per_label=True)
    assert dict(actual_df.collect()) == dict(
        EXACT.nearest(df, 3, per_label=True).collect()
    )


def test_slab_search_with_infinite_radius_uses_bounded_memory():
    points = np.random.default_rng(17).integers(0, 4, (3000, 6)).astype(float)
    ids = np.arange(3000)
    dtype = np.dtype(
        [("row_id", "i8"), ("label", "i4"), ("cell", "i4"), ("point", "f8", (6,))]
    )
    records = make_records(dtype, 3000, row_id=ids, cell=ids, point=points)
    slab = sweep.Slab(records, ids)
    query_args = (records, np.full(3000, np.inf), 3)
    actual = slab.links(*query_args)[["distance", "row_id"]].reshape(-1, 3).tolist()
    assert dict(enumerate(actual)) == brute_force_neighbours(points, ids, 3)
    assert measure_peak_bytes(slab.links, *query_args) < 60e6


def test_kd_tree_prunes_most_pairs_but_none_within_radius():
    points = np.random.default_rng(18).normal(size=(1500, 8)).round()
    tree = build_kd_tree(points, 16)
    bounds = (points.min(axis=0), points.max(axis=0))
    compared = np.zeros((1500, 1500), bool)
    leaf_queries = find_points_near_leaves(tree, bounds, points, np.ones(1500))
    for queries, members in zip(
        leaf_queries, assign_to_leaves(tree, points), strict=True
    ):
        compared[np.ix_(queries, members)] = True
    assert (
        compared[np.linalg.norm(points[:, None] - points, axis=2) <= 1].all()
        and compared.mean() < 0.1
    )


@pytest.mark.parametrize("per_label", [False, True])
def test_approximate_search_reaches_target_recall_in_one_round(spark, per_label):
    points = np.random.default_rng(10).normal(size=(4000, 16))
    labels = np.arange(4000) % 3
    points[3000:] = points[3000]
    method = replace(APPROXIMATE, probes=2, cell_rows=64, fan_out=8)
    graph = method.graph(
        make_examples_df(spark, points, labels), 5, per_label=per_label
    )
    (round_stats,) = graph.rounds
    assert (
        round_stats.recall >= method.descent.recall and round_stats.comparisons < 2000
    )
    assert (
        graph.neighbours.where(f"size(neighbours) = {15 if per_label else 5}").count()
        == 4000
    )
    assert (
        compute_recall(graph.neighbours, points, labels != 2 if per_label else None)
        > 0.96
    )


def test_search_does_not_widen_when_nearest_cells_suffice(spark):
    points = np.random.default_rng(11).normal(size=(2000, 8))
    method = NeighbourSearch(cell_rows=64)
    actual, exact = search(spark, points, 5, replace(method, widens=True))
    assert exact != actual == search(spark, points, 5, method)[0]


def test_multi_cell_query_returns_one_neighbour_list(spark, monkeypatch):
    original_merged, counts = Shards.merged, []

    def spy_merged(shards, batches, search_batch, quota):
        messages = search_batch(batches[0]).toArrow()
        counts.append(
            (
                len(unpack_messages(messages, "link", LINK_DTYPE)),
                len(unpack_messages(messages, "tally", COMPARISON_COUNT_DTYPE)),
            )
        )
        return original_merged(shards, batches, search_batch, quota)

    monkeypatch.setattr(Shards, "merged", spy_merged)
    points = np.random.default_rng(12).normal(size=(1000, 4))
    search(spark, points, 3, replace(APPROXIMATE, cell_rows=64))
    assert counts and all(
        0 < num_links <= 3 * num_queries for num_links, num_queries in counts
    )


def test_search_temporarily_limits_arrow_batch_size(spark, monkeypatch):
    def measure_max_batch_bytes():
        def get_batch_sizes(batches):
            return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

        wide_df = spark.range(0, 24, 1, 1).selectExpr(
            "repeat(string(id % 10), 1000000)"
        )
        return max(
            size
            for (size,) in wide_df.mapInArrow(get_batch_sizes, "size long").collect()
        )

    original_placed, sizes = Shards.placed, []
    monkeypatch.setattr(
        Shards,
        "placed",
        lambda *args: sizes.append(measure_max_batch_bytes()) or original_placed(*args),
    )
    search(spark, make_edge_case_points(200), 3, replace(EXACT, cell_rows=64))
    assert sizes[0] < 4e6 and measure_max_batch_bytes() > 2e7


def measure_peak_bytes(func, *args):
    tracemalloc.start()
    try:
        func(*args)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_cell_selection_uses_bounded_memory():
    points = np.random.default_rng(13).normal(size=(8192, 10))
    centres = Centres([{0: points[:512]}])
    assert measure_peak_bytes(centres.in_reach, points, np.full(8192, 0.1)) < 10e6
    assert measure_peak_bytes(centres.nearest, points, 3) < 10e6


def test_block_search_does_not_copy_full_query_array():
    points = np.random.default_rng(14).normal(size=(100_000, 40))
    common_fields = [("row_id", "i8"), ("point", "f8", (40,)), ("block", "i4")]
    query_dtype = np.dtype([*common_fields, ("cells", "i8"), ("radius", "f8")])
    member_dtype = np.dtype([*common_fields, ("cell", "i4"), ("label", "i4")])
    queries = make_records(
        query_dtype, 100_000, row_id=range(100_000), point=points, cells=1, radius=5
    )
    members = make_records(member_dtype, 200, row_id=range(200), point=points[:200])
    peak_bytes = measure_peak_bytes(
        _search_blocks, queries, members, np.array([1]), LinkQuota(5, False, 5)
    )
    assert peak_bytes < queries.nbytes / 2


def test_nearby_cells_share_a_region():
    points = np.random.default_rng(15).normal(size=(24, 3))
    cluster_ids = np.arange(24) % 3
    points[:, 2] += 100 * cluster_ids
    regions = Centres([{0: points}]).regions(8)
    assert len(set(zip(regions, cluster_ids))) == len(set(regions)) == 3
    regions_after_split = Centres([{0: points}, {1: points[:2]}]).regions(8)
    assert sorted(np.bincount(regions_after_split)) == [2, 7, 8, 8]
