"""Exact search for the vectors with the greatest inner products, by norm-bucketed retrieval.

Vectors are cut into bands of falling length and queries into blocks. The band of the longest
vectors gives every query a floor, its k-th best score there. Queries are then blocked anew by the
length that a vector needs to reach their floor, and a block meets only the bands that have it.

The further bands are searched in waves of a few, so the shuffle files that exist at any time grow
with the rows and not with the pairs. Each wave raises the floors for the next, and a query leaves
the search as soon as no vector that is left is long enough for it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tabrisk.functions.matrices import to_matrix
from tabrisk.llm.norm_buckets import TOLERANCE, TopKSearch, Vectors
from tabrisk.llm.scratch import Scratch, lasting_table
from tabrisk.llm.vectors import (
    pad_vectors,
    filter_finite_vectors,
    pack_matrix,
    deduplicate_vectors,
    unpack_matrix,
)

_PACKED_SCHEMA = (
    "part int, longest double, needed double, ids binary, vectors binary, floors binary"
)


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    exclude_own: bool = False,
    band_vectors: int = 16_384,
    block_queries: int = 1024,
    wave_bands: int = 8,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` vectors.

    Both inputs need ``vec_id`` and ``embedding`` columns. If both have integer embeddings, scores
    are exact longs that saturate on overflow; otherwise they are doubles. Ties are broken by
    ascending id. ``exclude_own`` skips the vector with the same id as the query. Each task holds
    about ``band_vectors`` vectors and ``block_queries`` queries, and ``wave_bands`` bands are
    searched at a time; these three settings do not affect the result.

    Null vectors and vectors with null or non-finite components are dropped. Shorter vectors are
    zero-padded, so an empty vector scores 0. If there are fewer than ``k`` vectors, all are
    returned. Rows with a null id are dropped and the rest are deduplicated by id. The result is
    empty if either input is empty. Other columns are ignored.
    """
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    ]
    score_type = (
        "long" if all(isinstance(t, IntegralType) for t in element_types) else "double"
    )
    tagged_dfs = [
        filter_finite_vectors(deduplicate_vectors(df)).withColumn(
            "is_query", F.lit(is_query)
        )
        for df, is_query in ((queries, True), (vectors, False))
    ]
    combined_df, _ = pad_vectors(tagged_dfs[0].union(tagged_dfs[1]), score_type)
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
    )

    def search_bands(blocks: DataFrame, bands: DataFrame, band_ids: range) -> DataFrame:
        tiles = _build_tiles(blocks, bands, band_ids).groupBy("block", "band")
        schema = f"query_id long, vec_id long, score {score_type}"
        return tiles.applyInArrow(
            lambda tile: _search_tile(tile, k, exclude_own), schema
        )

    with Scratch(vectors.sparkSession, "top-k") as scratch:
        combined_df = scratch.table(
            combined_df.withColumn("length", F.sqrt(squared_norm)), "rows"
        )
        combined_df = combined_df.withColumns(
            {"floor": F.lit(-math.inf), "needed": F.lit(-math.inf)}
        )
        queries, vectors = combined_df.where("is_query"), combined_df.where(
            "not is_query"
        )
        num_blocks = queries.count() // block_queries + 1
        banded_df = vectors.repartitionByRange(
            vectors.count() // band_vectors + 1, F.desc("length"), "vec_id"
        )
        bands = scratch.table(_pack_partitions(banded_df), "bands")
        last_band = bands.agg(F.max("part")).first()[0] or 0

        blocks = scratch.table(
            _pack_partitions(queries.repartition(num_blocks)), "blocks"
        )
        top_k_df = scratch.table(
            _rank_top_k(search_bands(blocks, bands, range(1)), k), "first"
        )
        for start_band in range(1, last_band + 1, wave_bands):
            wave = range(start_band, min(start_band + wave_bands, last_band + 1))
            max_norm = (
                bands.where(F.col("part") >= start_band)
                .agg(F.max("longest"))
                .first()[0]
            )
            active_queries = _with_score_thresholds(queries, top_k_df, k).where(
                _can_reach_threshold(F.lit(max_norm))
            )
            repartitioned_df = active_queries.repartitionByRange(
                num_blocks, "needed", "vec_id"
            )
            blocks = scratch.table(_pack_partitions(repartitioned_df), "blocks")
            if blocks.isEmpty():
                break
            hits = top_k_df.drop("rank").union(search_bands(blocks, bands, wave))
            top_k_df = scratch.table(_rank_top_k(hits, k), "found")
        return lasting_table(top_k_df, "top-k")


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` hits per query. Spark also applies the limit per task before shuffling."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _with_score_thresholds(
    queries: DataFrame, top_k_df: DataFrame, k: int
) -> DataFrame:
    """Set each query's k-th best score (``floor``) and the norm needed to reach it (``needed``)."""
    thresholds = top_k_df.where(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id"), "score"
    )
    return (
        queries.join(thresholds, "vec_id", "left")
        .withColumn("floor", F.coalesce(F.col("score").cast("double"), "floor"))
        .withColumn("needed", F.coalesce(F.try_divide("floor", "length"), "needed"))
    )


def _can_reach_threshold(norm: Column) -> Column:
    return norm * (1 + TOLERANCE) >= F.col("needed")


def _pack_partitions(df: DataFrame) -> DataFrame:
    """Serialize each partition into a single ``_PACKED_SCHEMA`` row."""

    def pack(partition: pa.Table) -> pa.Table:
        row = {
            "part": partition["part"][:1],
            "longest": [partition["length"].to_numpy().max()],
            "needed": [partition["needed"].to_numpy().min()],
            "ids": [partition["vec_id"].to_numpy().tobytes()],
            "vectors": [pack_matrix(to_matrix(partition["embedding"]))],
            "floors": [partition["floor"].to_numpy().tobytes()],
        }
        return pa.table(row)

    partitions = df.withColumn("part", F.spark_partition_id()).groupBy("part")
    return partitions.applyInArrow(pack, _PACKED_SCHEMA)


def _build_tiles(blocks: DataFrame, bands: DataFrame, band_ids: range) -> DataFrame:
    """Pair each block with the given bands that meet its norm bound, emitting one row per side."""
    bands = bands.where(F.col("part").between(band_ids[0], band_ids[-1]))
    band_id = F.explode(F.sequence(F.lit(band_ids[0]), F.lit(band_ids[-1])))
    pairs = (
        blocks.select(F.col("part").alias("block"), "needed", band_id.alias("band"))
        .join(bands.select(F.col("part").alias("band"), "longest"), "band")
        .where(_can_reach_threshold(F.col("longest")))
        .select("block", "band")
    )

    def join_to_pairs(packed_df: DataFrame, join_key: str) -> DataFrame:
        joined = pairs.join(packed_df.withColumnRenamed("part", join_key), join_key)
        return joined.withColumn("is_block", F.lit(join_key == "block"))

    return join_to_pairs(blocks, "block").unionByName(join_to_pairs(bands, "band"))


def _search_tile(tile: pa.Table, k: int, exclude_own: bool) -> pa.Table:
    def unpack_vectors(row: dict) -> Vectors:
        return Vectors(
            np.frombuffer(row["ids"], np.int64), unpack_matrix(row["vectors"])
        )

    band, block = tile.sort_by("is_block").to_pylist()
    search = TopKSearch(
        unpack_vectors(block), np.frombuffer(block["floors"]), k, exclude_own
    )
    search.scan(unpack_vectors(band))
    query_idx, vec_id, score = search.best
    return pa.table(
        {"query_id": search.queries.ids[query_idx], "vec_id": vec_id, "score": score}
    )
