"""Tests for message routing, duplicate hash detection, group aggregates and connected components."""

from __future__ import annotations

import random
import subprocess
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabrisk.llm.arrays import chunk_by_weight, mix64
from tabrisk.llm.components import connected_components
from tabrisk.llm.groups import deduplicate_by_key, with_group_aggregates
from tabrisk.llm.parcels import (
    MESSAGE_SCHEMA,
    Route,
    cogroup_by_destination,
    pack,
    receive,
    unpack,
)
from tabrisk.llm.scratch import Scratch, releasing_shuffles
from tabrisk.llm.sharing import broadcast_model
from tabrisk.llm.texts import split_words
from tabrisk.llm.ties import HashedItems, find_duplicate_hashes
from tabrisk.llm.vectors import pack_matrix, unpack_matrix
from tabrisk.runtime import storage
from tabrisk.sources.tables import create_local_df
from tests.llm.brute_force import smallest_reachable, words_of
from tests.support import to_sorted_rows


@given(st.lists(st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(0, 255))))
def test_pack_unpack_round_trip(rows):
    columns = [
        np.array([row[0] for row in rows], np.int64),
        np.uint8([row[1] for row in rows]),
    ]
    unpacked = unpack(pa.array([pack(columns), None, pack(columns)]))
    for column, actual in zip(columns, unpacked, strict=True):
        assert actual.dtype == column.dtype and actual.tolist() == column.tolist() * 2


@given(st.lists(st.integers(0, 50)), st.integers(1, 60))
def test_chunks_cover_all_items_within_the_limit(weights, limit):
    chunks = [
        weights[chunk_slice]
        for chunk_slice in chunk_by_weight(np.array(weights, int), limit)
    ]
    assert [weight for chunk in chunks for weight in chunk] == weights
    assert all(sum(chunk[:-1]) <= limit for chunk in chunks)


@given(st.lists(st.text(" \t\n\x0b\x1c\xa0aé"), min_size=1))
def test_splits_words_on_ascii_whitespace_only(texts):
    words = split_words(pa.array(texts))
    assert words.per_text.tolist() == [len(words_of(text)) for text in texts]
    assert words.distinct.take(words.codes).to_pylist() == words_of(" ".join(texts))


def test_multi_hop_routing_delivers_all_records_in_order(spark):
    route = Route(destinations=20, fan_out=3)
    values = np.arange(400)
    sent_batches = [
        route.send(origin, values * 7 % 20, [values]) for origin in range(5)
    ]
    assert all(len(batch) <= 3 for batch in sent_batches)

    def collect_values(destination, messages):
        origin, (received,) = receive(messages["parcel"])
        by_origin = received[np.argsort(origin, kind="stable")]
        return pa.record_batch({"destination": [destination], "got": [by_origin]})

    messages_df = route.deliver(
        spark.createDataFrame(pa.Table.from_batches(sent_batches), MESSAGE_SCHEMA)
    )
    actual = dict(
        cogroup_by_destination(
            [messages_df], collect_values, "destination long, got array<long>"
        ).collect()
    )
    assert actual == {
        dest: values[values * 7 % 20 == dest].tolist() * 5 for dest in range(20)
    }


def test_finds_duplicate_hashes_within_and_across_partitions(spark):
    rng = random.Random(1)
    rows = [(i // 10, i % 10, rng.choice([0, rng.randrange(900)])) for i in range(900)]
    df = create_local_df(spark, rows, "owner long, offset int, value long").repartition(
        3
    )

    def hash_items(batches):
        for batch in batches:
            owner, offset, value = (column.to_numpy() for column in batch.columns)
            yield HashedItems(owner, offset, mix64(value))

    duplicates_df = find_duplicate_hashes(df, hash_items, 3 << 20).select(
        "owner", F.explode("offsets")
    )
    counts = Counter(value for *_, value in rows)
    assert to_sorted_rows(duplicates_df) == [
        (owner, offset) for owner, offset, value in rows if counts[value] > 1
    ]


def test_group_aggregates_spread_skewed_key_across_partitions(spark, many_slices):
    df = spark.range(3000).withColumn("key", F.expr("if(id < 2000, -1, id div 2)"))
    totals_df = with_group_aggregates(
        df.hint("merge"), "key", "id", "n > 2", n=F.count("*")
    )
    partition_counts = (
        totals_df.groupBy(F.spark_partition_id(), "key", "n").count().collect()
    )
    assert {(row.key, row.n) for row in partition_counts} == {(-1, 2000)}
    assert sum(row["count"] for row in partition_counts) == 2000
    assert max(row["count"] for row in partition_counts) < 600


def test_broadcast_model_unpickles_without_package_installed(spark, tmp_path):
    broadcast = broadcast_model(spark, Route(destinations=7))
    script = f"import pickle; print(pickle.load(open({broadcast._path!r}, 'rb')).destinations)"
    assert (
        subprocess.check_output([sys.executable, "-I", "-c", script], cwd=tmp_path)
        == b"7\n"
    )


def test_deduplicate_by_key_keeps_one_row_per_id(spark):
    rows = [(1, "b"), (None, "x"), (1, "a"), (2, None), (1, "a")]
    df = create_local_df(spark, rows, "id long, row string")
    assert to_sorted_rows(deduplicate_by_key(df, "id")) == [(1, "a"), (2, None)]


def test_finds_connected_components_with_few_edges_per_task(spark):
    rng = random.Random(2)
    path_edges = [(node, node + 1) for node in range(-50, 100)]
    star_edges = [(1000, leaf) for leaf in range(200, 300)]
    random_edges = [
        (rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(90)
    ]
    edges = rng.sample(path_edges + star_edges + random_edges, 340)
    with Scratch(spark, "graph") as scratch:
        edges_df = scratch.table(
            create_local_df(spark, edges, "a long, b long"), "links"
        )
        components = dict(
            connected_components(edges_df, scratch, links_per_task=60).collect()
        )
    assert components == smallest_reachable(
        {node for edge in edges for node in edge}, edges
    )
    remaining_names = storage.list_names(spark, storage.get_shared_folder(spark))
    assert not [name for name in remaining_names if name.startswith("graph-")]


@given(
    st.lists(st.integers(-(2**63), 2**63 - 1)) | st.lists(st.floats(allow_nan=False))
)
def test_pack_matrix_is_lossless(values):
    matrix = np.array([values, values[::-1]])
    unpacked = unpack_matrix(pack_matrix(matrix))
    assert (unpacked.dtype, unpacked.shape) == (matrix.dtype, matrix.shape)
    assert unpacked.tobytes() == matrix.tobytes()


def test_pack_matrix_uses_narrowest_lossless_dtype():
    values = [-128, 128, 2**31, 0.5, float(np.float32(0.1)), 0.1]
    sizes = [len(pack_matrix(np.full((100, 10), value))) // 1000 for value in values]
    assert sizes == [1, 2, 8, 2, 4, 8]


def test_overlapping_shuffle_cleanup_contexts_restore_config(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    first = releasing_shuffles(spark)
    second = releasing_shuffles(spark)
    assert spark.conf.get(config_key) == "false"
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(config_key) == "true"
    assert spark.conf.get(config_key) == "false"


def test_deduplicate_by_key_logs_null_and_duplicate_id_counts(spark, caplog):
    rows = [(1, "a"), (1, "a"), (1, "b"), (2, "c"), (None, "d")]
    df = create_local_df(spark, rows, "doc_id long, count string")
    assert deduplicate_by_key(df.where("doc_id = 2"), "doc_id").count() == 1
    assert not caplog.messages
    assert to_sorted_rows(deduplicate_by_key(df, "doc_id")) == [(1, "a"), (2, "c")]
    assert caplog.messages == [
        "left out 1 rows without a doc_id, and 2 that repeat one"
    ]
