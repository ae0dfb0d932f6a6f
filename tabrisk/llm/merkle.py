"""Build a Merkle manifest of a corpus: a root digest and an inclusion proof for each document.

Each shard has a Merkle tree whose leaves are its documents, and the shard roots are the leaves of a
top-level tree. Nodes store the interval of leaf ranks they cover instead of parent/child pointers:

- A leaf's ancestors are the nodes whose intervals contain its rank, found with one range join per
  level. Each node is replicated to every rank bucket it overlaps, so even a root causes no join
  skew, and all levels reuse a single shuffle of the leaves.
- The siblings on a leaf's path are the children inside an ancestor's interval but outside the
  interval of the ancestor one level down.

Digests are SHA-256 in lowercase hex. A node's digest hashes its children's concatenated hex digests.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.functions.columns import named
from tabrisk.llm.scratch import Scratch, write_table
from tabrisk.operators.copies import repeat_rows
from tabrisk.operators.joins import broadcast_if_small, never_broadcast
from tabrisk.operators.ordering import with_range_slices, exclusive_cumsum
from tabrisk.runtime import storage

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY = 8

_LEAVES_PER_BUCKET = 64

# Nodes that overlap more buckets than this are replicated by multiple tasks.
_COPIES_PER_TASK = 65_536

_SUMMARY_FILENAME = "manifest.json"
_PROOF_SCHEMA = "array<struct<before: array<string>, after: array<string>>>"


def leaf_digest(fields: Sequence[Column | str] = FIELDS) -> Column:
    """Hash a row, encoding each field as ``<byte length>:<text>``, or ``-`` if it is null."""

    def encode_field(field: Column | str) -> Column:
        text = (named(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(encode_field, fields)), 256)


def compute_root_from_proof(
    leaf: Column | str, proof: Column | str = "proof"
) -> Column:
    """Recompute the root from a leaf digest and its proof, without reading the manifest."""

    def hash_parent(digest: Column, step: Column) -> Column:
        return _combine_digests(
            F.concat(step["before"], F.array(digest), step["after"])
        )

    return F.aggregate(proof, leaf, hash_parent)


def proof_digest(proof: Column | str = "proof") -> Column:
    """Hash all sibling digests in a proof, level by level and from left to right."""
    return _combine_digests(
        F.flatten(
            F.transform(proof, lambda step: F.concat(step["before"], step["after"]))
        )
    )


@dataclass(frozen=True)
class _MerkleForest:
    """Stored Merkle trees: ``leaves`` (``tree``, ``rank``, ``leaf``) and a table per higher level."""

    spark: SparkSession
    folder: str
    arity: int
    depth: int

    @classmethod
    def grow(
        cls, rows: DataFrame, order: Sequence[str], arity: int, folder: str
    ) -> _MerkleForest:
        """Build a forest by ranking each ``tree``'s rows by ``order`` and hashing level by level."""
        leaves = _write_ranked(rows, order, storage.child(folder, "leaves"))
        max_rank = leaves.agg(F.max("rank")).first()[0] or 0
        depth = next(level for level in itertools.count() if arity**level > max_rank)
        forest = cls(rows.sparkSession, folder, arity, depth)
        for level in range(1, depth + 1):
            write_table(
                forest._runs_below(level), storage.child(folder, f"level-{level}")
            )
        return forest

    @property
    def leaves(self) -> DataFrame:
        return self.spark.read.parquet(storage.child(self.folder, "leaves"))

    def nodes(self, level: int) -> DataFrame:
        """Return a level's nodes with their ``tree``, ``digest`` and rank interval ``[lo, hi)``."""
        if level:
            return (
                self._runs(level)
                .where("not alone")
                .withColumn("digest", _combine_digests("children"))
            )
        return self.leaves.selectExpr(
            "tree", "rank as lo", "rank + 1 as hi", "leaf as digest"
        )

    def roots(self) -> DataFrame:
        """Return each ``tree`` with its leaf count as ``size`` and its root as ``digest``."""
        shallow_roots = [
            self._runs(level).where("alone").select("tree", "hi", F.col("children")[0])
            for level in range(1, self.depth + 1)
        ]
        full_depth_roots = self.nodes(self.depth).select(
            "tree", F.col("hi").alias("size"), "digest"
        )
        return reduce(DataFrame.union, shallow_roots, full_depth_roots)

    def proved(self) -> DataFrame:
        """Return the leaves with their ``bucket`` and inclusion ``proof``, which lists the sibling
        digests ``before`` and ``after`` the path at each level, bottom-up."""
        rank = F.col("rank")
        bucket = F.expr(f"rank div {_LEAVES_PER_BUCKET}")
        rows, steps, child_lo, child_hi = (
            self.leaves.withColumn("bucket", bucket),
            [],
            rank,
            rank + 1,
        )
        leaf_columns = rows.columns
        for level in range(1, self.depth + 1):
            name, leaves_per_child = f"ancestor_{level}", self.arity ** (level - 1)
            node = F.struct("tree", "bucket", "lo", "hi", "children").alias(name)
            nodes, ancestor = self.in_buckets(self.nodes(level), level).select(
                node
            ), F.col(name)
            same_bucket = (F.col("tree") == ancestor.tree) & (
                F.col("bucket") == ancestor.bucket
            )
            contains_rank = (ancestor.lo <= rank) & (rank < ancestor.hi)
            rows = rows.join(
                never_broadcast(nodes), same_bucket & contains_rank, "left"
            )

            num_before, num_after = (
                F.ceil(num_leaves / leaves_per_child).cast("int")
                for num_leaves in (child_lo - ancestor.lo, ancestor.hi - child_hi)
            )
            before = F.slice(ancestor.children, 1, num_before).alias("before")
            after = F.slice(ancestor.children, num_before + 2, num_after).alias("after")
            steps.append(F.when(ancestor.isNotNull(), F.struct(before, after)))
            child_lo, child_hi = ancestor.lo, ancestor.hi
        return rows.select(
            *leaf_columns,
            F.array_compact(F.array(*steps).cast(_PROOF_SCHEMA)).alias("proof"),
        )

    def in_buckets(self, nodes: DataFrame, level: int) -> DataFrame:
        """Replicate nodes at or below ``level`` to each ``bucket`` that their interval overlaps."""
        first_bucket, last_bucket = (
            F.expr(f"({bound}) div {_LEAVES_PER_BUCKET}") for bound in ("lo", "hi - 1")
        )
        if self.arity**level <= _LEAVES_PER_BUCKET * _COPIES_PER_TASK:
            return nodes.withColumn(
                "bucket", F.explode(F.sequence(first_bucket, last_bucket))
            )
        replicated = repeat_rows(
            nodes.withColumn("copies", last_bucket - first_bucket + 1),
            "copies",
            "bucket",
        )
        return replicated.withColumn("bucket", first_bucket + F.col("bucket"))

    def _runs(self, level: int) -> DataFrame:
        schema = "tree string, lo long, hi long, children array<string>, alone boolean"
        return self.spark.read.schema(schema).parquet(
            storage.child(self.folder, f"level-{level}")
        )

    def _runs_below(self, level: int) -> DataFrame:
        """Group the nodes at ``level - 1`` by parent. ``alone`` flags a group holding just the root."""
        children = F.sort_array(F.collect_list(F.struct("lo", "digest")))["digest"]
        return (
            self.nodes(level - 1)
            .groupBy("tree", F.expr(f"lo div {self.arity**level}").alias("run"))
            .agg(
                F.min("lo").alias("lo"),
                F.max("hi").alias("hi"),
                children.alias("children"),
            )
            .withColumn("alone", (F.col("run") == 0) & (F.size("children") == 1))
            .drop("run")
        )


@dataclass(frozen=True)
class Manifest:
    """A stored manifest. ``root`` is the Merkle root of the table, or None if the table is empty."""

    root: str | None
    fields: list[str]
    shards: _MerkleForest
    top: _MerkleForest

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Manifest:
        summary = json.loads(
            storage.read_text(spark, storage.child(folder, _SUMMARY_FILENAME))
        )
        forests = (
            _MerkleForest(
                spark,
                storage.child(folder, name),
                summary["arity"],
                summary["depths"][name],
            )
            for name in ("shards", "top")
        )
        return cls(summary["root"], summary["fields"], *forests)

    def subroots(self) -> DataFrame:
        """Return each ``shard`` with its number of ``documents`` and its ``subroot``."""
        shard = F.when(F.col("shard") != "", F.substr("shard", F.lit(2))).alias("shard")
        return self.top.leaves.select(shard, "size", "leaf").toDF(
            "shard", "documents", "subroot"
        )

    def proofs(self) -> DataFrame:
        """Return each row's ``doc_id``, ``leaf``, ``subroot``, ``root`` and full leaf-to-root
        ``proof``, plus the struct of ``attached`` columns, if any."""
        shard_proofs = self.top.proved().selectExpr(
            "shard as tree",
            "0L as lo",
            "size as hi",
            "leaf as subroot",
            "proof as above",
        )
        bucketed_proofs = never_broadcast(
            self.shards.in_buckets(shard_proofs, self.shards.depth)
        )
        proof_columns = {
            "root": F.lit(self.root).cast("string"),
            "proof": F.concat("proof", "above"),
        }
        joined = (
            self.shards.proved()
            .join(bucketed_proofs, ["tree", "bucket"])
            .withColumns(proof_columns)
        )
        attached = {"attached"} & set(joined.columns)
        return joined.select("doc_id", "leaf", "subroot", *proof_columns, *attached)

    def changes(self, docs: DataFrame) -> DataFrame:
        """Diff ``docs`` against the manifest, returning each changed ``doc_id`` and its ``change``:
        "added", "removed" or "altered". Adding or removing a duplicate row counts as a change.
        """
        stored = self.shards.leaves.select("doc_id", "leaf", F.lit(-1).alias("surplus"))
        current = docs.select("doc_id", leaf_digest(self.fields), F.lit(1))
        has_added = F.max("surplus") > 0
        has_removed = F.min("surplus") < 0
        change = (
            F.when(has_added & has_removed, "altered")
            .when(has_added, "added")
            .otherwise("removed")
        )
        return (
            stored.union(current)
            .groupBy("doc_id", "leaf")
            .agg(F.sum("surplus").alias("surplus"))
            .where("surplus != 0")
            .groupBy("doc_id")
            .agg(change.alias("change"))
        )


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    shard_by: str = "lang",
    arity: int = ARITY,
    folder: str | None = None,
    attached: Mapping[str, Column] | None = None,
) -> Manifest:
    """Hash the ``fields`` of every row into a manifest in a new ``folder``, or in shared storage.

    Leaves are sorted by ``doc_id`` within each shard. Each group of ``arity`` consecutive nodes,
    including a final partial group of any size, is hashed into a parent until one node remains.
    A single leaf is its own root. Shards are sorted in byte order. The ``attached`` columns should
    be small, and are stored with the leaves without being hashed.

    Null and empty fields hash differently. Null shards and null IDs sort first. Every row becomes
    a leaf, including duplicates, and ties on ID are broken by digest. Texts of any length are
    hashed once, in full, and never shuffled. An empty table has no root and no proofs. Other
    columns are ignored.
    """
    if arity < 2:
        raise ValueError(f"a node needs room for at least 2 children, not {arity}")
    spark = docs.sparkSession
    folder = folder or storage.new_scratch_path(spark, "manifest")
    # The prefix gives the null shard a non-null join key that sorts before the empty-string shard.
    tree = F.coalesce(F.concat(F.lit("="), named(shard_by).cast("string")), F.lit(""))
    columns = [tree.alias("tree"), "doc_id", leaf_digest(fields).alias("leaf")]
    if attached:
        columns.append(
            F.struct(*(col.alias(name) for name, col in attached.items())).alias(
                "attached"
            )
        )

    def build_forest(name: str, rows: DataFrame, *order: str) -> _MerkleForest:
        return _MerkleForest.grow(rows, order, arity, storage.child(folder, name))

    shards = build_forest("shards", docs.select(columns), "doc_id", "leaf")
    subroots = shards.roots().selectExpr(
        "'' as tree", "tree as shard", "size", "digest as leaf"
    )
    top = build_forest("top", subroots, "shard")
    summary = {
        "root": top.roots().agg(F.max("digest")).first()[0],
        "fields": list(fields),
        "arity": arity,
        "depths": {"shards": shards.depth, "top": top.depth},
    }
    storage.write_text(
        spark, storage.child(folder, _SUMMARY_FILENAME), json.dumps(summary)
    )
    return Manifest.load(spark, folder)


def _combine_digests(digests: Column | str) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def _write_ranked(rows: DataFrame, order: Sequence[str], path: str) -> DataFrame:
    """Write the rows with their zero-based ``rank`` within each ``tree``, using one range shuffle."""
    with Scratch(rows.sparkSession, "ranks") as scratch:
        # A unique tiebreaker lets range partitioning split a large group of identical rows.
        stored = scratch.table(
            rows.withColumn("number", F.monotonically_increasing_id()), "rows"
        )
        ordered = with_range_slices(stored, ["tree"], [*order, "number"])
        ordered = ordered.sortWithinPartitions("tree", *order)
        sliced = scratch.table(
            ordered.withColumn("number", F.monotonically_increasing_id()), "cut"
        )
        rank_offset = exclusive_cumsum("rows", ["tree"], ["slice"]) - F.col("first")
        offsets = scratch.table(
            sliced.groupBy("tree", "slice")
            .agg(F.count("*").alias("rows"), F.min("number").alias("first"))
            .select("tree", "slice", rank_offset.alias("offset")),
            "offsets",
        )
        joined = sliced.join(
            broadcast_if_small(offsets, offsets.count()), ["tree", "slice"]
        )
        rank = (F.col("offset") + F.col("number")).alias("rank")
        return write_table(joined.select(*rows.columns, rank), path)
