"""Helpers for reading a landing folder as a stream and processing its micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tabrisk.runtime.storage import child


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a landing folder in arrival order."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(folder))


def start(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[str, DataFrame], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch's name and DataFrame.

    A replayed batch keeps its name. The checkpoint is stored in ``folder``, next to the output
    tables. The query stops after processing all available data, unless ``trigger_interval`` is
    set, in which case it keeps polling at that interval.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", child(folder, "checkpoint"))
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(f"batch-{batch_id:012d}", batch_df)
        )
        .trigger(**trigger)
        .start()
    )


def quarantine(folder: str, batch_name: str, invalid_df: DataFrame) -> None:
    """Write invalid rows to a per-batch quarantine partition, which is overwritten on replay."""
    invalid_df.write.mode("overwrite").parquet(
        child(folder, "quarantine", f"load={batch_name}")
    )
