"""Maintain tables of each employee's latest HR record and latest attrition risk."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tabrisk.plans.scoring import SavedModel, is_scorable, with_risk
from tabrisk.runtime.storage import child
from tabrisk.schema import EMPLOYEE_ID, HR_RECORD_SCHEMA
from tabrisk.sources import extracts
from tabrisk.sources.keyed_table import BUCKET, KeyedTable, get_bucket_column
from tabrisk.streaming import runner

_RISK_SCHEMA = "employee_id long, record_id long, as_of timestamp_ntz, probability double, at_risk boolean"


class LatestRecordTable:
    """A table of each employee's latest record by ``version_cols``, regardless of arrival order."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        version_cols: Sequence[str],
    ):
        table_schema = StructType(list(schema)).add(BUCKET, "integer")
        folder = child(folder, "register")
        self._bucket = get_bucket_column(spark, folder, EMPLOYEE_ID)
        self.table = KeyedTable(
            spark, folder, table_schema, [EMPLOYEE_ID], BUCKET, self._latest
        )
        self.version = version_cols

    def read(self) -> DataFrame:
        return self.table.read().drop(BUCKET)

    def add(self, load: str, df: DataFrame) -> None:
        self.table.upsert(load, df.withColumn(BUCKET, self._bucket))

    def _latest(self, df: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct(*df.columns), F.struct(*self.version))
        return df.groupBy(EMPLOYEE_ID).agg(latest.alias("latest")).select("latest.*")


def get_hr_table(spark: SparkSession, folder: str) -> LatestRecordTable:
    return LatestRecordTable(
        spark,
        folder,
        StructType(list(HR_RECORD_SCHEMA)).add("line_id", "long"),
        ["line_id"],
    )


def get_risk_table(spark: SparkSession, folder: str) -> LatestRecordTable:
    return LatestRecordTable(
        spark, folder, StructType.fromDDL(_RISK_SCHEMA), ["as_of", "record_id"]
    )


def track_hr_records(
    lines: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Upsert numbered extract lines into the table returned by :func:`get_hr_table`.

    A later line replaces the employee's entire record. Malformed lines and lines without an
    employee id are quarantined with their raw text.
    """
    hr_table = get_hr_table(lines.sparkSession, folder)

    def process_batch(batch_name: str, batch_df: DataFrame) -> None:
        validated_df = extracts.validate_lines(batch_df, HR_RECORD_SCHEMA)
        records = extracts.parse_records(
            validated_df, HR_RECORD_SCHEMA, *batch_df.columns
        )
        has_id = F.col(EMPLOYEE_ID).isNotNull()
        malformed_df = validated_df.where(F.col("status") == extracts.REJECTED).select(
            *batch_df.columns, "reason"
        )
        missing_id_df = records.where(~has_id).select(
            *batch_df.columns, F.lit("no employee id")
        )
        runner.quarantine(folder, batch_name, malformed_df.union(missing_id_df))
        hr_table.add(batch_name, records.where(has_id))

    return runner.start(lines, folder, process_batch, every)


def track_risk(
    records: DataFrame, model: SavedModel, folder: str, every: str | None = None
) -> StreamingQuery:
    """Score incoming records and upsert them into the table returned by :func:`get_risk_table`.

    Records that cannot be scored are quarantined and do not update the table.
    """
    risk_table = get_risk_table(records.sparkSession, folder)
    # Fail before the stream starts if the model is incompatible with the records.
    scorable = is_scorable(records, model)

    def process_batch(batch_name: str, batch_df: DataFrame) -> None:
        runner.quarantine(folder, batch_name, batch_df.where(~scorable))
        risk_table.add(batch_name, with_risk(batch_df, model))

    return runner.start(records, folder, process_batch, every)
