"""Ingest a folder of raw HR extracts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabrisk.functions.columns import named, quoted
from tabrisk.runtime.concurrency import run_together
from tabrisk.runtime.outputs import Outputs
from tabrisk.runtime.storage import stage
from tabrisk.schema import EMPLOYEE_ID, HR_RECORD_SCHEMA
from tabrisk.sources import extracts


def load_extracts(
    spark: SparkSession,
    folder: str,
    outputs: Outputs,
    schema: StructType = HR_RECORD_SCHEMA,
) -> DataFrame:
    """Parse all extracts in a folder into typed records.

    Rejected lines are quarantined with their text and reason. Line counts are recorded by status.
    """
    return extracts.parse_records(
        _read_and_audit_lines(spark, folder, outputs, schema), schema
    )


def load_latest_records(
    spark: SparkSession,
    folder: str,
    outputs: Outputs,
    schema: StructType = HR_RECORD_SCHEMA,
    key_col: str = EMPLOYEE_ID,
) -> DataFrame:
    """Load records like :func:`load_extracts` and deduplicate to the latest one per key.

    Null keys form one group, and ``lines`` holds the record count per key. Files are ordered by
    path, so name them by delivery time.
    """
    lines_df = _read_and_audit_lines(spark, folder, outputs, schema)
    latest_record = F.max_by(F.struct(*map(quoted, schema.names)), "written").alias(
        "latest"
    )
    records_by_key = extracts.parse_records(lines_df, schema, "written").groupBy(
        named(key_col)
    )
    latest_df = records_by_key.agg(latest_record, F.count("*").alias("lines"))
    return stage(latest_df.select("latest.*", "lines"), "records")


def _read_and_audit_lines(
    spark: SparkSession, folder: str, outputs: Outputs, schema: StructType
) -> DataFrame:
    lines_df = extracts.validate_lines(extracts.read_lines(spark, folder), schema)
    rejected_df = lines_df.where(F.col("status") == extracts.REJECTED).select(
        "line_text", "reason"
    )
    counts_df = lines_df.agg(
        F.count("*").alias("read"),
        *(
            F.count_if(F.col("status") == status).alias(status)
            for status in (extracts.SKIPPED, extracts.REJECTED, extracts.ACCEPTED)
        ),
    )
    line_counts, _ = run_together(
        spark, [counts_df.first, partial(outputs.quarantine, "lines", rejected_df)]
    )
    outputs.note("lines", **line_counts.asDict())
    return lines_df
