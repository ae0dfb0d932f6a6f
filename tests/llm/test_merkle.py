"""Test manifests against reference Merkle trees. All documents are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tabrisk.llm import merkle, queries
from tabrisk.llm.merkle import Manifest, build_manifest, compute_root_from_proof
from tests.llm.brute_force import merkle_proofs, tampering_report
from tests.llm.corpus import (
    documents,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_sorted_rows

# Cover single-leaf shards, full sibling groups and full groups plus one leaf, with enough shards
# for two tree levels above the shard roots.
SHARD_SIZES = {
    None: 1,
    "": 8,
    "B": 9,
    "a": 64,
    "é": 65,
    "\uffff": 2,
    "\U00010000": 1,
    "x": 3,
    "y": 1,
}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(41)
    languages = [lang for lang, size in SHARD_SIZES.items() for _ in range(size)]
    ids = rng.sample(range(-500, 500), len(languages))
    rows = [
        (doc_id, generate_text(rng, 3), lang, "web")
        for doc_id, lang in zip(ids, languages)
    ]
    edge_cases = [
        (600, None),
        (601, ""),
        (602, "É" * 300_000),
        (None, "Text"),
        (603, "A"),
        (603, "B"),
    ]
    rows += [(*row, "odd") for row in [*edge_cases, edge_cases[-1]]]
    return with_conflicting_columns(documents(spark, rows)).withColumn(
        "leaf", F.lit("my leaf")
    )


def test_tampering_checks_match_reference_on_edge_cases(
    spark, docs, tmp_path, many_slices
):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    actual_df = queries.tampering_checks(spark, str(tmp_path))
    expected = tampering_report(docs.collect())
    assert {row[-1] for row in expected} == {True, False} and not uses_python_udf(
        actual_df
    )
    assert_same_rows(actual_df, expected)
    plan = actual_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Cartesian", "NestedLoop", "Broadcast"))


def test_saved_manifest_generates_proofs_and_detects_changes(
    spark, docs, tmp_path, monkeypatch
):
    monkeypatch.setattr(merkle, "_COPIES_PER_TASK", 1)
    build_manifest(docs.repartition(5), arity=20, folder=f"{tmp_path}/manifest")
    manifest = Manifest.load(spark, f"{tmp_path}/manifest")
    proofs = (
        manifest.proofs().withColumn("root", compute_root_from_proof("leaf")).collect()
    )
    expected = [
        (row.doc_id, *proof_fields)
        for row, *proof_fields in merkle_proofs(docs.collect(), 20)
    ]
    assert (
        to_sorted_rows(proofs) == to_sorted_rows(expected)
        and manifest.root == expected[0][3]
    )
    sizes = {row.shard: row.documents for row in manifest.subroots().collect()}
    assert sizes == SHARD_SIZES | {"odd": 7}

    # Replace a null text with an empty string, delete one row, duplicate one and insert one.
    modified_df = docs.fillna({"text": ""}).where(~F.col("doc_id").eqNullSafe(601))
    duplicate_df = docs.where("doc_id = 602")
    modified_df = modified_df.union(duplicate_df).union(
        duplicate_df.withColumn("doc_id", F.lit(700))
    )
    changes = [(600, "altered"), (601, "removed"), (602, "added"), (700, "added")]
    assert to_sorted_rows(manifest.changes(modified_df)) == changes


def test_single_leaf_equals_root_and_empty_manifest_has_no_root(spark):
    (row,) = build_manifest(documents(spark, [(1, "text")])).proofs().collect()
    assert row.leaf == row.subroot == row.root and row.proof == []
    empty_manifest = build_manifest(documents(spark, []))
    assert empty_manifest.root is None and empty_manifest.proofs().isEmpty()
