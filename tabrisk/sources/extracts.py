"""Parse raw CSV extracts from upstream systems that may contain malformed lines.

Each line is validated independently, so an unbalanced quote cannot corrupt subsequent lines and
files of any size remain splittable. All functions support both batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabrisk.functions.columns import quoted
from tabrisk.sources.csv import DIALECT, is_well_formed_line, try_cast_sql

ACCEPTED = "accepted"
SKIPPED = "skipped"
REJECTED = "rejected"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all files in ``folder``, returning one ``line_text`` row per line.

    ``written`` is a sort key that orders rows by file path and then by line position, regardless
    of how the files are split across tasks. It is only comparable within a single job.
    """
    position = (
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    lines = spark.read.text(str(folder), recursiveFileLookup=True)
    return lines.select(
        F.col("value").alias("line_text"), F.struct(*position).alias("written")
    )


def validate_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add a ``status`` column and a ``reason`` column that is populated for rejected lines.

    Empty lines and headers are skipped. Lines with malformed quoting or extra fields are rejected.
    """
    text = F.col("line_text")
    is_valid = is_well_formed_line(text, len(schema))
    has_valid_quotes = is_well_formed_line(text)
    status = (
        F.when((text == "") | text.startswith(schema.names[0]), SKIPPED)
        .when(is_valid, ACCEPTED)
        .otherwise(REJECTED)
    )
    reason = F.when(has_valid_quotes, "too many fields").otherwise("broken quoting")
    return lines.withColumn("status", status).withColumn(
        "reason", F.when(F.col("status") == REJECTED, reason)
    )


def split_fields(
    validated_df: DataFrame, schema: StructType, *keep_cols: str
) -> DataFrame:
    """Split accepted lines into string columns by position. Missing trailing fields are null."""
    string_schema = ", ".join(f"{quoted(name)} string" for name in schema.names)
    fields = F.from_csv("line_text", string_schema, DIALECT)
    # Use a generator so that downstream filters and projections do not each re-parse the line.
    return validated_df.where(F.col("status") == ACCEPTED).select(
        F.inline(F.array(fields)), *keep_cols
    )


def parse_records(
    validated_df: DataFrame, schema: StructType, *keep_cols: str
) -> DataFrame:
    """Parse accepted lines into ``schema``; missing-value tokens and invalid numbers become null."""
    casts = [
        f"{try_cast_sql(quoted(f.name), f.dataType, plain_numbers=True)} as {quoted(f.name)}"
        for f in schema
    ]
    return split_fields(validated_df, schema, *keep_cols).selectExpr(
        *casts, *map(quoted, keep_cols)
    )
