"""Idempotent upserts into a partitioned Parquet table: each named load is applied exactly once.

Parquet has no in-place updates, and rewriting a large table for every small load is too expensive.
Loads are therefore stored as deltas and merged on read. Once enough pending loads accumulate, they
are compacted into the affected partitions. Each load's marker then moves from ``received`` to
``folded``, so a batch never has to list the table's full history.

Overwriting partitions is not atomic, so compacted rows are first staged next to the table. If a run
fails while publishing them, the next run republishes the same rows. Assumes a single writer.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabrisk.functions.draws import hash_bucket
from tabrisk.operators.joins import broadcast_if_small
from tabrisk.runtime import storage
from tabrisk.sources.tables import create_local_df

BUCKET = "bucket"

# Bucket count for new tables. More buckets reduce write amplification for small loads. Large
# buckets are split across tasks on write, so a low count still works for any table size.
BUCKETS_SETTING = "spark.tabrisk.buckets"
DEFAULT_BUCKETS = 8

# Compact when pending loads reach this fraction of the table size, or this count.
FOLD_AT_SHARE = 0.125
COMPACTION_THRESHOLD = 64


def get_bucket_column(spark: SparkSession, folder: str, key: str) -> Column:
    """Hash-bucket a table with no natural partition column. The bucket count is fixed per table."""
    path = storage.child(folder, "buckets")
    if not storage.get_size_bytes(spark, path):
        is_new = not storage.exists(spark, storage.child(folder, "received"))
        configured_buckets = spark.conf.get(BUCKETS_SETTING, None) if is_new else None
        storage.write_text(spark, path, configured_buckets or str(DEFAULT_BUCKETS))
    return hash_bucket(int(storage.read_text(spark, path)), BUCKET, key)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table in ``folder``. ``merge`` reduces rows of its schema to one row per key,
    and must give the same result whether rows are merged all at once or incrementally.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    key: Sequence[str]
    partition: str
    merge: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        """Return one row per key as of the latest load, re-merging only keys in pending loads."""
        base_df = self._stored()
        pending_loads = self.waiting()
        if not pending_loads:
            return base_df
        changes_df = self.changes(*pending_loads)
        key_cols = list(self.key)
        partition_filter = self._touched_by(changes_df)
        changed_keys = broadcast_if_small(
            changes_df.select(*key_cols).distinct(), changes_df.count()
        )
        matched_df, unmatched_df = (
            base_df.where(partition_filter).join(changed_keys, key_cols, how)
            for how in ("left_semi", "left_anti")
        )
        merged_df = self.merge(changes_df.unionByName(matched_df)).select(
            *self.schema.names
        )
        return (
            base_df.where(~partition_filter).unionByName(unmatched_df).union(merged_df)
        )

    def before(self, load: str) -> DataFrame:
        """Read only the partitions affected by a pending load, excluding that load's changes."""
        other_loads = [name for name in self.waiting() if name != load]
        return self._merged(other_loads, self._touched_by(self.changes(load)))

    def changes(self, *loads: str) -> DataFrame:
        """Read the change records of the given loads."""
        return self._parquet(*(self._path("changes", load) for load in loads))

    def waiting(self) -> list[str]:
        """List the loads that have been ingested but not yet compacted."""
        if self._half_published():
            raise RuntimeError(
                f"{self.folder} is half written; let its job finish or restart it"
            )
        received = storage.list_names(self.spark, self._path("received"))
        return [load for load in received if not self._is("folded", load)]

    def loads(self) -> set[str]:
        """Return the names of all ingested loads, whether pending or compacted."""
        return {*self.waiting(), *storage.list_names(self.spark, self._path("folded"))}

    def has(self, load: str) -> bool:
        return self._is("received", load) or self._is("folded", load)

    def upsert(self, load: str, changes_df: DataFrame) -> None:
        self.receive(load, changes_df)
        self.fold_if_due()

    def receive(self, load: str, changes_df: DataFrame) -> None:
        """Ingest a load atomically, skipping it if a load with this name was already ingested."""
        self.recover()
        if not self.has(load):
            writer = changes_df.select(*self.schema.names).write.mode("overwrite")
            writer.parquet(self._path("changes", load))
            storage.write_text(self.spark, self._path("received", load), "")

    def fold_if_due(self) -> None:
        pending_loads = self.waiting()
        pending_bytes = sum(
            storage.get_size_bytes(self.spark, self._path("changes", name))
            for name in pending_loads
        )
        table_bytes = storage.get_size_bytes(self.spark, self._path("rows"))
        if (
            len(pending_loads) >= COMPACTION_THRESHOLD
            or pending_bytes >= FOLD_AT_SHARE * table_bytes
        ):
            self.fold()

    def fold(self) -> None:
        """Compact pending loads into ``<folder>/rows`` so that plain Parquet readers see them."""
        self.recover()
        if not (pending_loads := self.waiting()):
            return
        staging_path = self._path("pending", pending_loads[-1])
        merged_df = self._merged(
            pending_loads, self._touched_by(self.changes(*pending_loads))
        )
        merged_df.hint("rebalance", self.partition).write.mode("overwrite").parquet(
            staging_path
        )
        storage.write_text(
            self.spark, storage.child(staging_path, "_LOADS"), json.dumps(pending_loads)
        )
        storage.write_text(self.spark, storage.child(staging_path, "_READY"), "")
        self._publish(staging_path)
        storage.remove_working_folder(self.spark, staging_path)

    def recover(self) -> None:
        """Complete any compaction that a previous run only partially published."""
        for staging_path in self._half_published():
            self._publish(staging_path)

    def _half_published(self) -> list[str]:
        # A compaction is named after its last load, and moving that load's marker is its final write.
        return [
            self._path("pending", name)
            for name in storage.list_names(self.spark, self._path("pending"))
            if storage.exists(self.spark, self._path("pending", name, "_READY"))
            and not self._is("folded", name)
        ]

    def _publish(self, staging_path: str) -> None:
        writer = (
            self._parquet(staging_path)
            .write.mode("overwrite")
            .partitionBy(self.partition)
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(self._path("rows"))
        for load in json.loads(
            storage.read_text(self.spark, storage.child(staging_path, "_LOADS"))
        ):
            if not self._is("folded", load):
                received_marker = self._path("received", load)
                compacted_marker = self._path("folded", load)
                storage.move_marker(self.spark, received_marker, compacted_marker)

    def _is(self, state: str, load: str) -> bool:
        return storage.exists(self.spark, self._path(state, load))

    def _stored(self) -> DataFrame:
        if storage.exists(self.spark, self._path("rows")):
            return self._parquet(self._path("rows"))
        return create_local_df(self.spark, [], self.schema)

    def _merged(self, loads: Collection[str], predicate: Column) -> DataFrame:
        if not loads:
            return self._stored().where(predicate)
        combined_df = self._stored().union(self.changes(*loads)).where(predicate)
        return self.merge(combined_df).select(*self.schema.names)

    def _touched_by(self, rows: DataFrame) -> Column:
        partitions = [
            row[0] for row in rows.select(self.partition).distinct().collect()
        ]
        return F.col(self.partition).isin(partitions)

    def _parquet(self, *paths: str) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .parquet(*paths)
            .select(*self.schema.names)
        )

    def _path(self, *names: str) -> str:
        return storage.child(self.folder, *names)
