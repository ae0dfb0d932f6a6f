"""The output folder for the tables, reports and models of a job run."""

from __future__ import annotations

import json
import logging
import time
import uuid

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession

from tabrisk.runtime import storage, versions
from tabrisk.runtime.concurrency import run_together
from tabrisk.sources.csv import write_csv

log = logging.getLogger("tabrisk")

# Root for runs without an explicit output folder. Each gets a subfolder named by its start time.
OUTPUT_ROOT_SETTING = "spark.tabrisk.outputs"


def _new_run_folder(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_ROOT_SETTING, None) or storage.get_shared_folder(spark)
    start_time = time.strftime("%Y%m%dT%H%M%SZ", time.gmtime())
    return storage.child(root, f"run-{start_time}-{uuid.uuid4().hex[:8]}")


class Outputs:
    """Writes named outputs to a folder, by default a new one in the output root or shared storage."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder) if folder else _new_run_folder(spark)

    def path(self, *parts: str) -> str:
        return storage.child(self.folder, *parts)

    def below(self, name: str) -> Outputs:
        """Return an ``Outputs`` for the subfolder ``name``."""
        return Outputs(self.spark, self.path(name))

    def note(self, name: str, **metrics) -> None:
        """Log the given metrics and write them to ``<name>.json``."""
        payload = json.dumps(metrics, ensure_ascii=False)
        storage.write_text(self.spark, self.path(f"{name}.json"), payload + "\n")
        log.info("%s: %s", name, payload)

    def report(self, **tables: DataFrame) -> None:
        """Write each summary table to its own folder as one CSV with a header, keeping row order."""

        def make_writer(name: str, df: DataFrame):
            return lambda: write_csv(df.coalesce(1), self.path(name))

        run_together(self.spark, [make_writer(name, df) for name, df in tables.items()])
        log.info("wrote %s to %s", ", ".join(tables), self.folder)

    def export(self, name: str, df: DataFrame) -> None:
        """Write a DataFrame of any size as a folder of CSV files with headers."""
        write_csv(df, self.path(name))
        log.info("wrote %s to %s", name, self.folder)

    def store(self, name: str, df: DataFrame) -> None:
        """Write a DataFrame of any size as Parquet."""
        storage.require_safe_to_overwrite(self.spark, self.path(name))
        df.write.mode("overwrite").parquet(self.path(name))

    def save_stage(self, name: str, model: Transformer) -> None:
        """Save a fitted ``pyspark.ml`` stage for reuse. Load it with ``versions.load_stage``."""
        versions.save_stage(self.spark, model, self.path(name))

    def quarantine(self, name: str, rejected_df: DataFrame) -> None:
        """Write rejected rows, unchanged, to the quarantine folder as Parquet."""
        self.below("quarantine").store(name, rejected_df)
