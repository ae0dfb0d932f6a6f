"""Read job inputs from CSV files with headers. Paths ending in ``.parquet`` are read as Parquet."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tabrisk import schema
from tabrisk.functions.columns import named, quoted, require_columns
from tabrisk.operators.copies import with_row_key
from tabrisk.runtime.concurrency import run_together
from tabrisk.runtime.storage import child, stage
from tabrisk.sources.csv import (
    read_csv,
    read_csv_as_strings,
    try_cast_sql,
    cast_columns,
)
from tabrisk.sources.tables import read_table

STAFF_TABLE = "general_data"
SURVEY_TABLES = ("employee_survey_data", "manager_survey_data")
SHEET_TABLES = ("in_time", "out_time")

_SCHEMAS = dict(
    zip(
        (STAFF_TABLE, *SURVEY_TABLES),
        (
            schema.HR_RECORD_SCHEMA,
            schema.EMPLOYEE_SURVEY_SCHEMA,
            schema.MANAGER_SURVEY_SCHEMA,
        ),
    )
)


@dataclass(frozen=True)
class RawTables:
    """The raw input tables: HR records, survey responses and the two badge sheets."""

    staff: DataFrame
    surveys: dict[str, DataFrame]
    arrivals: DataFrame
    departures: DataFrame

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> RawTables:
        """Read ``<folder>/<table>.parquet`` for each of the five tables."""
        names = (STAFF_TABLE, *SURVEY_TABLES, *SHEET_TABLES)
        return cls._of(
            run_together(spark, [partial(read_table, spark, folder, n) for n in names])
        )

    @classmethod
    def from_csv(
        cls, spark: SparkSession, folder: str, infer_schema: bool = False
    ) -> RawTables:
        """Read ``<folder>/<table>.csv`` (a file or a folder) for each of the five tables.

        Each table is parsed once and staged as Parquet in shared storage, because joins and audits
        read it several times. Tables with non-standard columns require ``infer_schema``.
        """

        def stage_table(name: str) -> DataFrame:
            path = child(folder, f"{name}.csv")
            if name in SHEET_TABLES:
                return stage(read_sheet(spark, path), name)
            return stage(
                read_csv(spark, path, None if infer_schema else _SCHEMAS[name]), name
            )

        return cls._of(
            run_together(
                spark, [partial(stage_table, n) for n in (*_SCHEMAS, *SHEET_TABLES)]
            )
        )

    @classmethod
    def _of(cls, tables: list[DataFrame]) -> RawTables:
        staff, *surveys, arrivals, departures = tables
        return cls(
            staff, dict(zip(SURVEY_TABLES, surveys, strict=True)), arrivals, departures
        )


def read_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a badge sheet: a bigint id (any header, even blank), then one string column per date."""
    raw_df = read_csv_as_strings(spark, path)
    id_col, *date_cols = map(quoted, raw_df.columns)
    return raw_df.selectExpr(
        f"{try_cast_sql(id_col, LongType())} as {id_col}", *date_cols
    )


def read_prepared(
    spark: SparkSession, path: str, key: str = schema.ROW_ID, label: str = schema.LABEL
) -> DataFrame:
    """Read a training table, renaming its key and label columns to ``row_id`` and ``attrition``.

    All other columns are features of type double. The key column is generated if it is missing.
    """
    df = _read_features(spark, path, StructType([StructField(key, LongType())]))
    require_columns(df.columns, [label], f"the training table at {path}")
    # Tools that store nullable integer columns as floats write the labels as 0.0 and 1.0.
    df = df.withColumn(
        label, F.when(named(label) % 1 == 0, named(label).try_cast("long"))
    )
    if key not in df.columns:
        df = with_row_key(df, key)
    return df.withColumnsRenamed({key: schema.ROW_ID, label: schema.LABEL})


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read unlabelled records for scoring. All non-key columns are features."""
    return _read_features(spark, path, schema.RECORD_KEYS_SCHEMA)


def _read_features(spark: SparkSession, path: str, key_schema: StructType) -> DataFrame:
    if str(path).rstrip("/").endswith(".parquet"):
        return spark.read.parquet(str(path))
    raw_df = read_csv_as_strings(spark, path)
    return cast_columns(raw_df, key_schema, others=DoubleType())
