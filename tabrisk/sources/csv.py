"""Typed reads, schema inference and lossless writes for CSV files with headers."""

from __future__ import annotations

import csv
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    FractionalType,
    IntegralType,
    MapType,
    StructField,
    StructType,
)

from tabrisk.functions.columns import named, quoted, require_columns
from tabrisk.functions.missing import MISSING_TOKENS_SQL, missing_as_null
from tabrisk.runtime.storage import require_safe_to_overwrite
from tabrisk.sources.records import whole_records
from tabrisk.sources.tables import create_local_df

# Match plain numeric literals. Spark's casts also accept "1d", "0x1p3" and "inf".
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
_FLOAT_PATTERN = rf"{_DECIMAL_PATTERN}|\A *[+-]?(?i:inf|infinity) *\z"

# A single CSV field: either fully quoted or containing no quotes.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

# Quotes inside a quoted field are escaped by doubling, and whitespace is preserved.
DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_MAX_PREVIEW_CHARS = 40


def try_cast_sql(expr: str, data_type: DataType, plain_numbers: bool = False) -> str:
    """Build SQL that casts a string expression. Missing tokens and invalid values become null.

    Numbers must be numeric literals or infinity; ``plain_numbers`` also rejects infinity.
    """
    if plain_numbers and isinstance(data_type, (IntegralType, FractionalType)):
        pattern = (
            _INTEGER_PATTERN
            if isinstance(data_type, IntegralType)
            else _DECIMAL_PATTERN
        )
        is_valid = f"{expr} rlike r'{pattern}'"
    elif isinstance(data_type, FractionalType):
        is_valid = f"{expr} rlike r'{_FLOAT_PATTERN}'"
    else:
        is_valid = f"{expr} not in {MISSING_TOKENS_SQL}"
    return f"if({is_valid}, try_cast({expr} as {data_type.simpleString()}), null)"


class MalformedCsvError(ValueError):
    """Raised when a CSV table has records whose fields cannot be matched to its header."""


def is_well_formed_line(line: Column, max_fields: int | None = None) -> Column:
    """Check that a line is correctly quoted and has at most ``max_fields`` fields, if given."""
    quantifier = "*" if max_fields is None else f"{{0,{max_fields - 1}}}"
    return line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){quantifier}+\z")


def read_csv_as_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file with a header, or a folder of such files, with every column as a string.

    Extra fields and malformed quotes would shift values into other columns, so a quick validation
    pass raises on them first. Short lines are padded with nulls. Files are split across tasks even
    when quoted fields contain line breaks.
    """
    header = spark.read.options(**DIALECT).csv(str(path)).first()
    if header is None:
        raise ValueError(f"the CSV table at {path} has no header")
    names = _deduplicate_column_names(header)
    # If the first file's column names are unchanged, Spark validates other headers against them.
    options = {"header": True, "enforceSchema": names != list(header), **DIALECT}

    line = F.ltrim("value", F.lit(_BYTE_ORDER_MARK))
    within_limit = _count_commas(line) < len(names)
    is_valid = F.when(
        line.contains('"'), is_well_formed_line(line, len(names))
    ).otherwise(within_limit)
    invalid_lines_df = spark.read.text(str(path)).where(~is_valid)
    quote_count = F.regexp_count(line, F.lit('"'))
    num_invalid, num_unbalanced, example = invalid_lines_df.agg(
        F.count("*"),
        F.count_if(quote_count % 2 == 1),
        F.min(F.left(line, F.lit(_MAX_PREVIEW_CHARS))),
    ).first()
    if not num_invalid:
        return spark.read.options(**options).csv(str(path), _string_schema_ddl(names))
    raw_df = (
        _try_read_multiline(spark, path)
        if num_unbalanced and num_unbalanced % 2 == 0
        else None
    )
    if raw_df is None:
        raise MalformedCsvError(
            f"the CSV table at {path} has {num_invalid} lines with surplus fields or broken quotes,"
            f" such as: {example}"
        )
    return raw_df


def _try_read_multiline(spark: SparkSession, path: str) -> DataFrame | None:
    """Read CSV with line breaks in quoted fields, or return ``None`` if any record is malformed.

    A multiline record must have all its fields; otherwise two stray quotes could be mistaken for one.
    """
    is_header = F.col("is_header")
    stripped_header = F.when(is_header, F.ltrim("record", F.lit(_BYTE_ORDER_MARK)))
    records_df = whole_records(spark, path).withColumn(
        "record", F.coalesce(stripped_header, "record")
    )
    record = F.col("record")
    field_count = _count_commas(F.regexp_replace(record, '"[^"]*+"', "")) + 1
    normalized_header = F.when(is_header, F.lower(F.replace(record, F.lit('"'))))
    num_malformed, max_fields, min_multiline_fields, first_header, headers_match = (
        records_df.agg(
            F.count_if(~is_well_formed_line(record)),
            F.max(field_count),
            F.min(F.when(F.col("lines") > 1, field_count)),
            F.min(F.when(is_header, F.struct("file", "record"))),
            F.min(normalized_header) == F.max(normalized_header),
        ).first()
    )
    if num_malformed:
        return None
    if not headers_match:
        raise MalformedCsvError(
            f"in {path}, some header does not conform to that of {first_header.file}"
        )
    names = _deduplicate_column_names(next(csv.reader([first_header.record])))
    if {max_fields, min_multiline_fields or max_fields} != {len(names)}:
        return None
    parsed_record = F.from_csv(record, _string_schema_ddl(names), DIALECT)
    # A generator expression stops downstream filters and projections from re-parsing the record.
    return records_df.where(~is_header).select(F.inline(F.array(parsed_record)))


def _count_commas(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(",")))


def _string_schema_ddl(names: Sequence[str]) -> str:
    return ", ".join(f"{quoted(name)} string" for name in names)


def _deduplicate_column_names(header: Sequence[str | None]) -> list[str]:
    """Name blank columns by position and add a hash suffix to case-insensitive duplicates."""
    names = [name or f"_c{position}" for position, name in enumerate(header)]
    name_counts = Counter(name.lower() for name in names)
    return [
        (
            name
            if name_counts[name.lower()] == 1
            else f"{name}_{zlib.crc32(name.encode()):08x}"
        )
        for name in names
    ]


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    others: DataType | None = None,
) -> DataFrame:
    """Read CSV with a header into a typed DataFrame, converting missing tokens to null.

    Columns in ``schema`` are matched by name and must exist. Other columns are kept if ``others``
    specifies their type. If neither is given, the schema is inferred from all rows.
    """
    raw_df = read_csv_as_strings(spark, path)
    if schema is None and others is None:
        schema = infer_schema(raw_df)
    declared_schema = schema or StructType()
    require_columns(raw_df.columns, declared_schema.names, f"the CSV table at {path}")
    return cast_columns(raw_df, declared_schema, others)


def cast_columns(
    df: DataFrame, schema: StructType, others: DataType | None = None
) -> DataFrame:
    """Cast string columns: only those in ``schema``, or all in table order if ``others`` is set."""
    fields = list(schema)
    if others is not None:
        types = {field.name: field.dataType for field in schema}
        fields = [StructField(name, types.get(name, others)) for name in df.columns]
    return df.selectExpr(
        *(
            f"{try_cast_sql(quoted(f.name), f.dataType)} as {quoted(f.name)}"
            for f in fields
        )
    )


def profile_types(df: DataFrame) -> DataFrame:
    """Count the missing, integer, decimal and other text values in each string column.

    ``inferred_type`` is the narrowest of bigint, double and string that can represent all values.
    """
    type_code = F.expr(f"""case when text is null or text in {MISSING_TOKENS_SQL} then 0
                 when text rlike r'{_INTEGER_PATTERN}' and try_cast(text as bigint) is not null then 1
                 when text rlike r'{_DECIMAL_PATTERN}' then 2
                 else 3 end""")
    count_cols = ("missing", "integers", "decimals", "texts")
    counts_df = (
        df.select(
            F.posexplode(F.array(*map(quoted, df.columns))).alias("index", "text")
        )
        .select((F.col("index") + 1).alias("position"), type_code.alias("kind"))
        .groupBy("position")
        .agg(
            *(
                F.count_if(F.col("kind") == code).alias(name)
                for code, name in enumerate(count_cols)
            )
        )
    )
    columns_df = create_local_df(
        df.sparkSession, enumerate(df.columns, 1), "position int, column_name string"
    )
    inferred_type = (
        F.when(F.col("texts") > 0, "string")
        .when((F.col("integers") > 0) & (F.col("decimals") == 0), "bigint")
        .otherwise("double")
    )
    return (
        columns_df.join(counts_df, "position", "left")
        .fillna(0)
        .select(
            "column_name", "position", inferred_type.alias("inferred_type"), *count_cols
        )
    )


def infer_schema(df: DataFrame) -> StructType:
    """Infer types for string columns. Unlike in Spark, ``NA`` does not force a string type."""
    profiles = sorted(profile_types(df).collect(), key=lambda row: row.position)
    return StructType.fromDDL(
        ", ".join(f"{quoted(row.column_name)} {row.inferred_type}" for row in profiles)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with UTF-8 CSV files that round-trip losslessly through :func:`read_csv`.

    Each file has a header. Missing values are written as empty fields, and nested columns as JSON.
    """
    require_safe_to_overwrite(df.sparkSession, path)
    output_cols = [
        (
            F.to_json(named(field.name), {"ignoreNullFields": "false"})
            if isinstance(field.dataType, (ArrayType, MapType, StructType))
            else missing_as_null(field)
        )
        for field in df.schema
    ]
    with _case_sensitive_names(df):
        writer = df.select(output_cols).toDF(*df.columns).write.mode("overwrite")
        writer.options(header=True, **DIALECT).csv(str(path))


@contextmanager
def _case_sensitive_names(df: DataFrame) -> Iterator[None]:
    """Enable case sensitivity if names differ only in case, as one-hot columns of dirty data can."""
    if len({name.lower() for name in df.columns}) == len(df.columns):
        yield
        return
    conf = df.sparkSession.conf
    original_value = conf.get("spark.sql.caseSensitive")
    conf.set("spark.sql.caseSensitive", "true")
    try:
        yield
    finally:
        conf.set("spark.sql.caseSensitive", original_value)
