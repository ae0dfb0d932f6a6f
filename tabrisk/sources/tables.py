"""Helpers for reading Parquet tables and creating small parameter DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabrisk.runtime.storage import child, get_size_bytes

_TINY_BYTES = 2 << 20
_LARGE_BYTES = 1 << 30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a folder."""
    return spark.read.parquet(child(data_dir, f"{name}.parquet"))


def is_columnar(df: DataFrame) -> bool:
    """Return whether the DataFrame is backed by files that support column pruning."""
    return all(name.endswith((".parquet", ".orc")) for name in df.inputFiles() or [""])


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition a mid-sized table to one partition per core if it has fewer files than cores.

    The shuffle only pays off before expensive per-row work. Tiny and large tables are unchanged.
    """
    spark, files = df.sparkSession, df.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    if len(files) >= num_cores:
        return df
    size_bytes = sum(get_size_bytes(spark, unquote(uri)) for uri in files)
    return df.repartition(num_cores) if _TINY_BYTES < size_bytes < _LARGE_BYTES else df


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a local relation for parameters or summary statistics. Reading it launches no tasks."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
