"""Cluster near-duplicate documents by the weighted Jaccard similarity of their shingles.

1. Compute a BagMinHash signature for each text and pick one representative of exact duplicates.
2. Bucket texts by signature band (LSH). Prune texts that share too few shingles even with all other
   candidates combined, which eliminates buckets caused by common boilerplate.
3. Compute the exact similarity of each text to the leader (smallest ID) of each of its buckets. This
   is linear in the size of a duplicate group and usually links all of its members.
4. If a bucket still contains multiple clusters, compare the texts outside its largest cluster
   against all the others, so that no link within a bucket is missed.

Exact comparisons run in tiles of bounded size, and each tile emits at most one edge per text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.draws import SEED
from tabrisk.functions.matrices import from_matrix
from tabrisk.llm.arrays import merge_labels, segment_ids, find_runs
from tabrisk.llm.bag_minhash import (
    compute_band_keys,
    build_shingle_bags,
    compute_signatures,
)
from tabrisk.llm.components import connected_components
from tabrisk.llm.groups import deduplicate_by_key, with_group_aggregates
from tabrisk.llm.scratch import Scratch, lasting_table
from tabrisk.llm.texts import (
    to_binary_array,
    to_byte_buffer,
    split_batches,
    sanitize_text,
    rebatch_by_key,
)
from tabrisk.llm.ties import HashedItems, find_duplicate_hashes
from tabrisk.operators.joins import broadcast_if_small

# Overhead added to each text's shingle count, so the number of texts per tile is bounded too.
_TEXT_WEIGHT = 1000
_SHINGLES_PER_PRODUCT = 4096


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Links texts whose bags of ``shingle_words``-word shingles meet the similarity ``threshold``.

    With ``bands`` bands of ``band_rows`` rows, a pair with similarity s shares no bucket with
    probability (1 - s ** band_rows) ** bands: by default, at most three in a million for s >= 0.8.
    A pair below the threshold is never linked. ``block_shingles`` bounds each half of a tile.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    block_shingles: int = 600_000
    seed: int = SEED

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id``, the smallest ID in its cluster as ``class_id``, and a ``kept`` flag.

        Case and whitespace differences are ignored. Each null, empty or whitespace-only text forms
        its own cluster. A text shorter than a shingle matches only texts with the same words, and
        long texts are compared in full. Rows with a null ID are dropped and the rest are
        deduplicated by ID. The threshold is inclusive. An empty table produces no rows, and other
        columns are ignored.
        """
        return self._classes(deduplicate_by_key(docs, "doc_id"))

    def drop_from(self, docs: DataFrame) -> DataFrame:
        """Drop near-duplicates, keeping the full row with the smallest ID in each cluster."""
        unique_docs = deduplicate_by_key(docs, "doc_id")
        duplicates = self._classes(unique_docs).where("not kept").select("doc_id")
        duplicates = broadcast_if_small(duplicates, duplicates.count())
        return unique_docs.join(
            duplicates, unique_docs["doc_id"] == duplicates["doc_id"], "left_anti"
        )

    def _classes(self, docs: DataFrame) -> DataFrame:
        texts = docs.select(F.col("doc_id").cast("long"), sanitize_text())
        with Scratch(docs.sparkSession, "near-duplicates") as scratch:
            sketches = scratch.table(self._sketches(texts), "sketches")
            members = scratch.table(_find_candidate_buckets(sketches), "members")
            candidates = texts.join(
                members.select("doc_id").distinct(), "doc_id", "left_semi"
            )
            bags = scratch.table(self._bags(candidates), "bags")
            members = scratch.table(self._with_enough_shared(members, bags), "members")

            edges = scratch.table(
                self._verified(_group_by_leader(members), bags), "links"
            )
            components = connected_components(edges, scratch)
            unresolved = scratch.table(
                _group_unresolved_buckets(members, components), "unsettled"
            )
            if not unresolved.isEmpty():
                extra_edges = scratch.table(self._verified(unresolved, bags), "links")
                components = connected_components(edges.union(extra_edges), scratch)
            return lasting_table(
                _propagate_to_exact_duplicates(sketches, components), "classes"
            )

    def _sketches(self, texts: DataFrame) -> DataFrame:
        shingle_words = self.shingle_words
        bands = self.bands
        seed = self.seed
        num_hashes = bands * self.band_rows

        def compute_sketches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                bags = build_shingle_bags(batch["text"], shingle_words)
                band_keys = from_matrix(
                    compute_band_keys(compute_signatures(bags, num_hashes, seed), bands)
                )
                columns = [batch["doc_id"], batch["digest"], bags.sizes, band_keys]
                yield pa.record_batch(columns, ["doc_id", "digest", "size", "buckets"])

        hashed_texts = texts.withColumn("digest", F.unhex(F.md5("text")))
        schema = "doc_id long, digest binary, size long, buckets array<long>"
        return hashed_texts.mapInArrow(compute_sketches, schema)

    def _bags(self, texts: DataFrame) -> DataFrame:
        shingle_words = self.shingle_words

        def extract_shingles(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                bags = build_shingle_bags(batch["text"], shingle_words)
                columns = [
                    batch["doc_id"],
                    bags.sizes,
                    to_binary_array(bags.as_sets(), bags.sizes),
                ]
                yield pa.record_batch(columns, ["doc_id", "size", "shingles"])

        return texts.mapInArrow(
            extract_shingles, "doc_id long, size long, shingles binary"
        )

    def _with_enough_shared(self, members: DataFrame, bags: DataFrame) -> DataFrame:
        """Keep members that could reach the threshold, and add their bucket's ``leader`` and size."""
        num_shingles = bags.agg(F.sum("size")).first()[0] or 0
        shared_counts = find_duplicate_hashes(
            bags, _iter_shingle_items, num_shingles
        ).select(F.col("owner").alias("doc_id"), F.size("offsets").alias("shared"))
        candidates = members.join(shared_counts, "doc_id")
        candidates = candidates.where(F.col("shared") / F.col("size") >= self.threshold)
        aggregates = {"leader": F.min("doc_id"), "texts": F.count("*")}
        return with_group_aggregates(
            candidates, "bucket", "doc_id", "texts > 1", **aggregates
        )

    def _verified(self, groups: DataFrame, bags: DataFrame) -> DataFrame:
        """Return edges connecting each similar pair in a ``group``, unless both are ``settled``."""
        threshold = self.threshold

        def verify_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_key(batches, "tile"):
                data, offsets = to_byte_buffer(batch["shingles"])
                doc_ids, roots = batch["doc_id"].to_numpy(), []
                for start, count in zip(*find_runs(batch["tile"].to_numpy())):
                    bounds = offsets[start : start + count + 1]
                    shingles = data[bounds[0] : bounds[-1]].view(np.uint64)
                    roots.append(
                        start
                        + _cluster_similar_sets(
                            shingles, np.diff(bounds) // 8, threshold
                        )
                    )
                edges = pa.record_batch(
                    {"a": doc_ids[np.concatenate(roots)], "b": doc_ids}
                )
                yield edges.filter(edges["a"].to_numpy() != doc_ids)

        return (
            _assign_tiles(groups, self.block_shingles)
            .join(bags.drop("size"), "doc_id")
            .repartition("tile")
            .sortWithinPartitions("tile", "doc_id")
            .mapInArrow(verify_tiles, "a long, b long")
            .distinct()
        )


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and ``size`` for distinct texts that share an LSH bucket."""
    banded = (
        sketches.where("size > 0")
        .groupBy("digest", "size", "buckets")
        .agg(F.min("doc_id").alias("doc_id"))
        .select(F.explode("buckets").alias("bucket"), "doc_id", "size")
    )
    candidates = with_group_aggregates(
        banded, "bucket", "doc_id", "texts > 1", texts=F.count("*")
    )
    return candidates.drop("texts")


def _iter_shingle_items(batches: Iterable[pa.RecordBatch]) -> Iterator[HashedItems]:
    for batch in split_batches(batches, "shingles"):
        data, offsets = to_byte_buffer(batch["shingles"])
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets) // 8)
        yield HashedItems(
            doc_ids, np.zeros(len(doc_ids), np.int32), data.view(np.uint64)
        )


def _group_by_leader(members: DataFrame) -> DataFrame:
    """Build one group per bucket leader, in which only pairs involving the leader need comparing."""
    grouped = members.select(
        F.col("leader").alias("group"), "doc_id", "size"
    ).distinct()
    return grouped.withColumn("settled", F.col("doc_id") != F.col("group"))


def _group_unresolved_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Group the buckets that still contain multiple clusters by their largest cluster."""
    labeled = (
        members.where("texts > 2")
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select(
            "bucket",
            "doc_id",
            "size",
            F.coalesce("component", "doc_id").alias("class_id"),
        )
    )
    cluster_sizes = labeled.groupBy("bucket", "class_id").count()
    largest_cluster = F.max_by("class_id", F.struct("count", F.bitwise_not("class_id")))
    unresolved = with_group_aggregates(
        cluster_sizes,
        "bucket",
        "class_id",
        "classes > 1",
        group=largest_cluster,
        classes=F.count("*"),
    )
    return (
        labeled.join(unresolved, ["bucket", "class_id"])
        .select(
            "group",
            "doc_id",
            "size",
            (F.col("class_id") == F.col("group")).alias("settled"),
        )
        .distinct()
    )


def _propagate_to_exact_duplicates(
    sketches: DataFrame, components: DataFrame
) -> DataFrame:
    """Assign each document a cluster, with exact duplicates inheriting their representative's."""
    labeled = sketches.join(components.toDF("doc_id", "component"), "doc_id", "left")
    min_id = F.min(F.coalesce("component", "doc_id"))
    class_id = F.when(F.col("size") > 0, F.col("smallest")).otherwise(F.col("doc_id"))
    return with_group_aggregates(labeled, "digest", "doc_id", smallest=min_id).select(
        "doc_id",
        class_id.alias("class_id"),
        (class_id == F.col("doc_id")).alias("kept"),
    )


def _assign_tiles(groups: DataFrame, block_shingles: int) -> DataFrame:
    """Assign documents to tiles so every pair in a group shares a ``tile``, unless both are settled.

    A group's unsettled (open) texts are hashed into its first blocks and its settled texts, of which
    there must be at least one, into the rest. A tile pairs an open block with any other block.
    """
    block_fraction = F.least(
        (F.col("size") + _TEXT_WEIGHT) / block_shingles, F.lit(1.0)
    )
    is_settled = F.col("settled")
    doc_hash = F.xxhash64("doc_id")
    with_block_counts = with_group_aggregates(
        groups,
        "group",
        "doc_id",
        open_blocks=F.ceil(F.sum(F.when(~is_settled, block_fraction))),
        settled_blocks=F.ceil(F.sum(F.when(is_settled, block_fraction))),
    )
    open_blocks = F.col("open_blocks")
    settled_blocks = F.col("settled_blocks")
    block = F.when(is_settled, open_blocks + F.pmod(doc_hash, settled_blocks))
    num_paired_blocks = F.when(is_settled, open_blocks).otherwise(
        open_blocks + settled_blocks
    )
    tile = F.xxhash64("group", F.least("block", "other"), F.greatest("block", "other"))
    return (
        with_block_counts.withColumn(
            "block", block.otherwise(F.pmod(doc_hash, open_blocks))
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_paired_blocks - 1)))
        .where("other != block")
        .select(tile.alias("tile"), "doc_id")
    )


def _cluster_similar_sets(
    elements: np.ndarray, sizes: np.ndarray, threshold: float
) -> np.ndarray:
    """Cluster concatenated sets by Jaccard similarity, labeling each with its cluster's first index."""
    order = np.argsort(elements)
    _, frequencies = find_runs(elements[order])
    row = segment_ids(sizes)[order[np.repeat(frequencies > 1, frequencies)]]
    chunk_ids, column = np.divmod(
        segment_ids(frequencies[frequencies > 1]), _SHINGLES_PER_PRODUCT
    )
    overlap = np.zeros((len(sizes), len(sizes)))
    for start, count in zip(*find_runs(chunk_ids)):
        chunk = slice(start, start + count)
        incidence = np.zeros((len(sizes), column[chunk][-1] + 1), np.float32)
        incidence[row[chunk], column[chunk]] = 1
        overlap += incidence @ incidence.T
    is_similar = overlap / (sizes[:, None] + sizes - overlap) >= threshold
    return merge_labels(np.arange(len(sizes)), *np.nonzero(np.triu(is_similar, 1)))
