"""Intermediate tables materialized in shared storage between the steps of an operator.

A materialized table survives executor loss, so its upstream shuffle files are no longer needed.
They are cleaned up immediately, so an operator only needs the disk space of its largest step.
"""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tabrisk.runtime import storage

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# A row can be megabytes in size, so keep row groups small and check their size from the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 100,
}

_override_lock = threading.Lock()
_override_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_settings: dict[tuple[SparkSession, str], str] = {}


@contextmanager
def _override_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a setting that Spark only supports at session level.

    Overrides are reference counted and may overlap in any order, including across threads: the
    first to enter sets the value, and the last to exit restores the original.
    """
    key = spark, name
    with _override_lock:
        if not _override_ref_counts[key]:
            _original_settings[key] = spark.conf.get(name)
            spark.conf.set(name, value)
        _override_ref_counts[key] += 1
    try:
        yield
    finally:
        with _override_lock:
            _override_ref_counts[key] -= 1
            if not _override_ref_counts[key]:
                del _override_ref_counts[key]
                spark.conf.set(name, _original_settings.pop(key))


def releasing_shuffles(spark: SparkSession) -> AbstractContextManager:
    """Temporarily enable cleanup of each query's shuffle files as soon as the query ends."""
    return _override_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true")


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Cap Arrow batches at about 2 MB so Python worker memory does not grow with input size."""
    return _override_setting(spark, _BATCH_BYTES_SETTING, "2m")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and return that table."""
    with releasing_shuffles(df.sparkSession):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lasting_table(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as a table that is retained until the application exits."""
    return write_table(df, storage.new_scratch_path(df.sparkSession, purpose))


def settled(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``, preserving partitions and row order, and clean up its shuffle files."""
    with releasing_shuffles(df.sparkSession):
        return storage.checkpoint(df)


class Scratch:
    """A temporary folder for intermediate tables, deleted when its ``with`` block exits."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = storage.new_shared_path(spark, purpose)
        self._tables = 0
        self._paths: dict[DataFrame, list[str]] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        storage.remove_working_folder(self._spark, self._folder)

    def table(self, df: DataFrame, purpose: str) -> DataFrame:
        """Materialize ``df`` as a table in this folder."""
        path = self._new_path(purpose)
        table = write_table(df, path)
        self._paths[table] = [path]
        return table

    def in_waves(self, batches: Iterable[DataFrame], purpose: str) -> DataFrame:
        """Materialize and union one or more batches, cleaning up shuffle files after each one."""
        paths = []
        for batch_df in batches:
            paths.append(self._new_path(purpose))
            schema = write_table(batch_df, paths[-1]).schema
        table = self._spark.read.schema(schema).parquet(*paths)
        self._paths[table] = paths
        return table

    def release(self, table: DataFrame) -> None:
        """Delete a table created in this folder. It must not be read afterwards."""
        for path in self._paths.pop(table):
            storage.remove_working_folder(self._spark, path)

    def _new_path(self, purpose: str) -> str:
        self._tables += 1
        return storage.child(self._folder, f"{self._tables}-{purpose}")
