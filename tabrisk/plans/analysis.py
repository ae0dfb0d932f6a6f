"""Profile a prepared table before model training."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabrisk.functions.columns import other_columns
from tabrisk.operators.quality import data_report
from tabrisk.runtime.outputs import Outputs
from tabrisk.runtime.storage import checkpoint, stage
from tabrisk.schema import LABEL, ROW_ID


def analyse(table: DataFrame, outputs: Outputs) -> DataFrame:
    """Write and return a report of shape, class balance, statistics, correlations and quality."""
    # Stage the input so the report's multiple passes do not each re-parse the source.
    staged_df = stage(table.drop(ROW_ID), "profiled")
    report_df = checkpoint(
        data_report(staged_df, other_columns(staged_df, LABEL), LABEL)
    )
    outputs.report(data_report=report_df)
    return report_df
