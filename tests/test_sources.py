import csv as plain_csv
import math
import random

import pytest
from pyspark.sql.types import DoubleType, StructType

from tabrisk.functions.missing import MISSING_TOKENS
from tabrisk.plans.ingestion import load_latest_records, load_extracts
from tabrisk.sources import csv, hr
from tests.support import assert_same_rows, read_csv_rows, note, to_sorted_rows

SCHEMA = "employee_id long, name string, pay double"


def test_csv_round_trip_preserves_edge_case_strings_and_numbers(spark, tmp_path):
    texts = [
        " a ",
        "a,b",
        'say "hi"',
        '"',
        '""',
        "two\nlines",
        "dos\r\nlines",
        "lone\rreturn",
    ]
    texts += [
        "back\\slash",
        '\\"',
        "#hash",
        "é",
        "é",
        " ",
        "\t",
        "NA ",
        "\n",
        "x" * 70_000,
    ]
    numbers = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, math.inf, -math.inf, 1e22]
    rows = [(2**63 - 1 - i, text, numbers[i % 6]) for i, text in enumerate(texts)]
    df = spark.createDataFrame([*rows, rows[0], (None, None, None)], SCHEMA)
    for _ in range(2):
        csv.write_csv(df, tmp_path / "out")
    reloaded_df = csv.read_csv(spark, tmp_path / "out", df.schema)
    assert to_sorted_rows(reloaded_df) == to_sorted_rows(df)


def test_missing_tokens_and_nan_round_trip_as_null(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, token, math.nan) for token in MISSING_TOKENS], SCHEMA
    )
    csv.write_csv(df, tmp_path / "out")
    reloaded_df = csv.read_csv(spark, tmp_path / "out", df.schema)
    assert to_sorted_rows(reloaded_df) == [(1, None, None)] * len(MISSING_TOKENS)


def test_write_csv_writes_header_for_empty_dataframe(spark, tmp_path):
    df = spark.createDataFrame([], SCHEMA)
    csv.write_csv(df, tmp_path / "out")
    assert csv.read_csv(spark, tmp_path / "out", df.schema).count() == 0


def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "payroll.csv").write_text("kept")
    for path in (tmp_path, tmp_path / "payroll.csv"):
        with pytest.raises(ValueError, match="it holds payroll.csv"):
            csv.write_csv(spark.range(1), path)
    assert (tmp_path / "payroll.csv").read_text() == "kept"


def test_write_csv_supports_nested_columns_and_case_sensitive_names(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, 2, {"c": None})], "a int, b int, m map<string, string>"
    )
    csv.write_csv(df.toDF("x_a", "x_A", "odd. name"), tmp_path / "out")
    assert read_csv_rows(tmp_path / "out") == [
        {"x_a": "1", "x_A": "2", "odd. name": '{"c":null}'}
    ]
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_schema_inference_ignores_missing_tokens(spark, tmp_path):
    (tmp_path / "t.csv").write_text(
        "a,b,c,d\r\n1,2.5,x,NA\r\nNA,99999999999999999999,3,\r\n"
    )
    df = csv.read_csv(spark, tmp_path / "t.csv")
    assert df.dtypes == [
        ("a", "bigint"),
        ("b", "double"),
        ("c", "string"),
        ("d", "double"),
    ]
    assert_same_rows(df, [(1, 2.5, "x", None), (None, 1e20, "3", None)])


def test_schema_columns_are_required_and_matched_by_name(spark, tmp_path):
    (tmp_path / "t.csv").write_text("pay,extra,employee_id\n1.5,2,7\n")
    schema = StructType.fromDDL("employee_id long, pay double")
    assert to_sorted_rows(csv.read_csv(spark, tmp_path / "t.csv", schema)) == [(7, 1.5)]
    all_columns_df = csv.read_csv(
        spark, tmp_path / "t.csv", schema, others=DoubleType()
    )
    assert to_sorted_rows(all_columns_df) == [(1.5, 2.0, 7)]
    with pytest.raises(ValueError, match="lacks required columns: name"):
        csv.read_csv(spark, tmp_path / "t.csv", StructType.fromDDL(SCHEMA))


def test_read_csv_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("pay,age\n1,2\n")
    (tmp_path / "b.csv").write_text("age,pay\n3,4\n")
    with pytest.raises(Exception, match="header does not conform"):
        csv.read_csv(spark, tmp_path, others=DoubleType()).collect()


# Synthetic, deliberately malformed lines.
@pytest.mark.parametrize(
    "lines",
    [
        ["2,1,5,0,1"],
        ['2,"open,0,1'],
        ['2,1,0,"1'],
        ['2,"a"b,0,1'],
        ['2,"a,0,1', '3,1,"b,1'],
    ],
)
def test_rejects_malformed_lines_that_would_misalign_columns(spark, tmp_path, lines):
    csv_lines = ["row_id,a,b,attrition", "1,1,1,0", *lines, "4,1,1,0"]
    (tmp_path / "t.csv").write_text("\n".join(csv_lines))
    with pytest.raises(
        csv.MalformedCsvError, match=f"{len(lines)} lines .* such as: {lines[0]}"
    ):
        hr.read_prepared(spark, tmp_path / "t.csv")


def test_numeric_parsing_accepts_only_decimal_numbers_and_infinity(spark, tmp_path):
    expected_by_cell = dict.fromkeys(["1d", "2f", "0x1p3", '"1,5"']) | {
        " 1e3": 1000.0,
        "-Inf": -math.inf,
    }
    lines = [f"{row_id},{cell},1" for row_id, cell in enumerate(expected_by_cell)]
    (tmp_path / "t.csv").write_text(
        "\n".join(['\ufeff"row_id",a,attrition', *lines, "9"])
    )
    expected = [
        (row_id, value, 1) for row_id, value in enumerate(expected_by_cell.values())
    ]
    assert to_sorted_rows(hr.read_prepared(spark, tmp_path / "t.csv")) == [
        *expected,
        (9, None, None),
    ]


def test_large_file_is_read_into_multiple_partitions(spark, tmp_path):
    (tmp_path / "t.csv").write_text(
        "employee_id,name\n" + f'7,"Doe, {"J" * 100}"\n' * 100_000
    )
    raw_df = csv.read_csv_as_strings(spark, tmp_path / "t.csv")
    assert raw_df.rdd.getNumPartitions() > 1 and raw_df.count() == 100_000


@pytest.fixture
def tiny_blocks(spark):
    """Lower maxPartitionBytes so that even a small file is read into many partitions."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_latest_record_is_selected_by_file_then_line_order(
    spark, tmp_path, outputs, tiny_blocks
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "1.csv").write_text(
        "".join(f"{i % 3},early,{i}\n" for i in range(600))
    )
    (tmp_path / "in" / "2.csv").write_text(
        "0,late,1\n0,later,NA\n1,a,1,surplus\n,nobody,2\n"
    )
    latest_df = load_latest_records(
        spark, tmp_path / "in", outputs, StructType.fromDDL(SCHEMA)
    )
    expected = [
        (0, "later", None, 202),
        (1, "early", 598.0, 200),
        (2, "early", 599.0, 200),
    ]
    assert to_sorted_rows(latest_df) == [(None, "nobody", 2.0, 1), *expected]


def test_extract_lines_are_parsed_skipped_or_quarantined(spark, tmp_path, outputs):
    # All lines are synthetic, including the malformed ones.
    accepted = {
        ' +29 ,"Doe, ""J""", 1e3 ': (29, 'Doe, "J"', 1000.0),
        '3.0, kept ,"12,5"': (None, " kept ", None),
        '4,"NA",inf': (4, None, None),
        "5": (5, None, None),
        "#6,x,.5": (None, "x", 0.5),
        "99999999999999999999,a\\,1d": (None, "a\\", None),
        '7,"""",5.': (7, '"', 5.0),
        ",,": (None, None, None),
        "  ": (None, None, None),
    }
    rejected = {
        '8,"open,1': "broken quoting",
        '9,"a"b,1': "broken quoting",
        "10,a,1,": "too many fields",
    }
    (tmp_path / "in").mkdir()
    lines = ["employee_id,name,pay", *rejected, "", *accepted]
    (tmp_path / "in" / "unit.csv").write_text("\n".join(lines) + "\n")

    records_df = load_extracts(
        spark, tmp_path / "in", outputs, StructType.fromDDL(SCHEMA)
    )
    assert_same_rows(records_df, list(accepted.values()))
    quarantined_df = spark.read.parquet(outputs.path("quarantine", "lines"))
    assert_same_rows(quarantined_df, list(rejected.items()))
    assert note(tmp_path, "lines") == {
        "read": 14,
        "skipped": 2,
        "rejected": 3,
        "accepted": 9,
    }


def test_read_prepared_generates_row_id_when_missing(spark, tmp_path):
    (tmp_path / "t.csv").write_text("x,Left\n1.5,1.0\n1.5,1.0\ninf,0\nNA,\n2,0.5\n")
    df = hr.read_prepared(spark, tmp_path / "t.csv", label="Left")
    assert df.dtypes == [("row_id", "bigint"), ("x", "double"), ("attrition", "bigint")]
    assert df.select("row_id").distinct().count() == 5
    expected = [(1.5, 1), (1.5, 1), (math.inf, 0), (None, None), (2.0, None)]
    assert_same_rows(df.drop("row_id"), expected)


def test_read_sheet_accepts_unnamed_id_column(spark, tmp_path):
    (tmp_path / "in.csv").write_text('"","2015-01-01"\n1,2015-01-01 09:00:00\n')
    assert to_sorted_rows(hr.read_sheet(spark, tmp_path / "in.csv")) == [
        (1, "2015-01-01 09:00:00")
    ]
