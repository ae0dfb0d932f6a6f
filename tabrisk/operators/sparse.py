"""Sparse one-hot encoding for high-cardinality nominal columns, such as cost centres or managers.

:class:`~tabrisk.operators.encoding.IndicatorEncoder` creates a column per level and embeds the
levels in the query plan. This module joins to a lookup table of levels instead, and each row stores
only the indices of its active indicators. Both encoders assign the same indices.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tabrisk.functions.columns import to_double_array, quoted, require_columns
from tabrisk.functions.missing import all_finite, missing_as_null
from tabrisk.operators.joins import balanced_join
from tabrisk.operators.ordering import with_rank
from tabrisk.operators.profile import levels
from tabrisk.runtime import storage
from tabrisk.runtime.versions import VersionedFolder

BROADCAST_BYTES = 32 << 20

# Per-level overhead in a broadcast table, excluding the level's text.
_BYTES_PER_LEVEL = 64


class ColumnSize(NamedTuple):
    levels: int
    bytes: int


@dataclass(frozen=True)
class LevelDictionary:
    """A lookup ``table`` from ``column_name`` and ``level`` to ``row_count`` and ``indicator``.

    Indicators are indexed from 0, by column and then by the levels' code points. Each column's
    first level has no indicator. Only the per-column ``sizes`` are collected to the driver.
    """

    table: DataFrame
    sizes: dict[str, ColumnSize]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> LevelDictionary:
        """Learn the levels from non-missing values, aggregating before the distributed ranking."""
        require_columns(df.columns, columns, "the table to encode")
        if not columns:
            raise ValueError("the table to encode has no nominal columns")
        by_level = levels(df, columns).groupBy("column_name", "level")
        counts = storage.checkpoint(by_level.agg(F.count("*").alias("row_count")))
        estimated_bytes = F.sum(F.octet_length("level") + _BYTES_PER_LEVEL)
        summary = (
            counts.groupBy("column_name").agg(F.count("*"), estimated_bytes).collect()
        )
        sizes = dict.fromkeys(columns, ColumnSize(0, 0))
        sizes |= {name: ColumnSize(*size) for name, *size in summary}

        offsets = [0, *accumulate(max(size.levels - 1, 0) for size in sizes.values())]
        position = F.array_position(F.lit(list(columns)), F.col("column_name")) - 1
        rank = F.col("place")
        indicator = F.when(rank > 1, F.lit(offsets)[position] + rank - 2).cast("int")
        ranked = with_rank(counts, ["column_name"], ["level"])
        table = ranked.select(*counts.columns, indicator.alias("indicator"))
        return cls(storage.stage(table, "levels"), sizes)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LevelDictionary:
        folder = VersionedFolder(spark, path).path()
        sizes = json.loads(
            storage.read_text(spark, storage.child(folder, "sizes.json"))
        )
        table = spark.read.parquet(storage.child(folder, "levels"))
        return cls(table, {name: ColumnSize(*size) for name, size in sizes.items()})

    def save(self, path: str) -> None:
        spark = self.table.sparkSession

        def write(folder: str) -> None:
            self.table.write.parquet(storage.child(folder, "levels"))
            storage.write_text(
                spark, storage.child(folder, "sizes.json"), json.dumps(self.sizes)
            )

        versions = VersionedFolder(spark, path)
        versions.use(versions.add(write))

    @property
    def width(self) -> int:
        """The number of indicators."""
        return sum(max(size.levels - 1, 0) for size in self.sizes.values())

    def encode(
        self,
        df: DataFrame,
        ignore_unseen: bool = False,
        broadcast_bytes: int = BROADCAST_BYTES,
    ) -> DataFrame:
        """Replace the nominal columns with ``indicators``, the active indices in ascending order.

        A missing value or unseen level fails the job or, with ``ignore_unseen``, sets no indicator.
        A column's lookup table is broadcast if it fits in ``broadcast_bytes``; otherwise the join
        splits hot keys to handle skew.
        """
        require_columns(df.columns, self.sizes, "the table to encode")
        for name, size in self.sizes.items():
            lookup_df = self.table.where(F.col("column_name") == name).select(
                F.col("level").alias("_level"),
                F.coalesce("indicator", F.lit(-1)).alias("_code"),
            )
            keyed_df = df.withColumn(
                "_level", missing_as_null(df.schema[name]).cast("string")
            )
            if size.bytes <= broadcast_bytes:
                joined_df = keyed_df.join(F.broadcast(lookup_df), "_level", "left")
            else:
                joined_df = balanced_join(keyed_df, lookup_df, ["_level"], "left")
            format_args = F.lit(name), F.col("_level")
            error_msg = F.format_string(
                "%s has the level '%s', not seen in fitting", *format_args
            )
            code = F.coalesce(
                "_code", F.lit(-1) if ignore_unseen else F.raise_error(error_msg)
            )
            df = joined_df.withColumn(name, code).select(*map(quoted, df.columns))
        active_indices = F.array_remove(F.array(*map(quoted, self.sizes)), -1)
        return df.withColumn("indicators", active_indices).drop(*self.sizes)

    def assemble(
        self, df: DataFrame, numeric: Sequence[str] = (), **options
    ) -> DataFrame:
        """Replace the features with the ``size``, ``indices`` and ``values`` of a sparse vector.

        The ``numeric`` columns, which must be finite, come before the indicators of :meth:`encode`.
        """
        require_columns(df.columns, numeric, "the table to assemble")
        error = F.raise_error(
            f"a row to assemble lacks a finite number in {', '.join(numeric)}"
        )
        numeric_values = F.when(
            all_finite(numeric), to_double_array(numeric)
        ).otherwise(error)
        nonzero_indices = F.array_compact(
            F.transform("_numbers", lambda x, i: F.when(x != 0, i))
        )
        indicator_indices = F.transform(
            "indicators", lambda indicator: indicator + len(numeric)
        )
        ones = F.array_repeat(F.lit(1.0), F.size("indicators"))
        vector_columns = {
            "size": F.lit(len(numeric) + self.width),
            "indices": F.concat(nonzero_indices, indicator_indices),
            "values": F.concat(F.filter("_numbers", lambda x: x != 0), ones),
        }
        encoded = (
            self.encode(df, **options)
            .withColumn("_numbers", numeric_values)
            .drop(*numeric)
        )
        return encoded.withColumns(vector_columns).drop("_numbers", "indicators")


def with_vectors(df: DataFrame) -> DataFrame:
    """Replace ``size``, ``indices`` and ``values`` with ``features``, a sparse MLlib vector."""
    # Spark has no function or cast that builds a sparse vector, but from_json supports VectorUDT.
    vector_struct = F.struct(F.lit(0).alias("type"), "size", "indices", "values").alias(
        "vector"
    )
    schema = StructType([StructField("vector", VectorUDT())])
    vector = F.from_json(F.to_json(F.struct(vector_struct)), schema)["vector"]
    return df.withColumn("features", vector).drop("size", "indices", "values")
