import math

import pytest
from pyspark.sql import functions as F

from tabrisk.functions.missing import missing_cells
from tabrisk.operators import attendance, join_audit, joins, profile, staff
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def tables(spark):
    """Build skewed tables with hot keys: 1 on the left, 2 on the right, 3 and null on both."""
    left = (
        [(1, "a")] * 30
        + [(2, "NA")]
        + [(3, "c")] * 12
        + [(None, "d")] * 20
        + [(4, "e")]
    )
    right = (
        [(1, 1.0)] + [(2, 2.0)] * 25 + [(3, math.nan), (3, 3.0)] * 7 + [(None, 0.0)] * 9
    )
    third = [(3, 1), (3, None), (4, 1), (5, 1)]
    return (
        spark.createDataFrame(left, "id long, name string"),
        spark.createDataFrame(right, "id long, pay double"),
        spark.createDataFrame(third, "id long, mood long"),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_balanced_join_matches_plain_join_on_hot_keys(tables, how):
    left_df, right_df, _ = tables
    result_df = joins.balanced_join(
        left_df, right_df, ["id"], how, fan_out=joins.TILE_ROWS // 2
    )
    assert_same_rows(result_df, left_df.join(right_df, "id", how))


def count_rows_per_partition(df):
    return [row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()]


def test_enrich_spreads_many_to_many_hot_key_across_partitions(spark):
    df = spark.range(3000).select(F.lit(1).alias("employee_id"))
    partition_sizes = count_rows_per_partition(staff.enrich(df, [df.limit(2000)]))
    assert (
        sum(partition_sizes) == 3000 * 2000
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def test_join_sheets_spreads_hot_key_across_partitions(spark):
    date_cols = {f"d2023_01_{day:02}": F.lit("NA") for day in range(1, 11)}
    sheet_df = (
        spark.range(1000).select(F.lit(1).alias("employee_id")).withColumns(date_cols)
    )
    partition_sizes = count_rows_per_partition(
        attendance.join_sheets(sheet_df, sheet_df)
    )
    assert (
        sum(partition_sizes) == 1000 * 1000 * 10
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def test_join_audit_matches_counts_from_actual_join(tables):
    joined_df = staff.enrich(tables[0], tables[1:], "id")
    tables_by_name = dict(zip("abc", tables))
    stages = tables_by_name | {
        "with_b": staff.enrich(tables[0], tables[1:2], "id"),
        "joined": joined_df,
        "complete": staff.drop_incomplete(joined_df),
    }

    def compute_stage_stats(name, df):
        counts = F.count("*"), F.lit(len(df.columns)), F.count_distinct("id")
        return name, *df.agg(*counts, F.sum(missing_cells(df.schema))).first()

    expected = [compute_stage_stats(*stage) for stage in stages.items()]
    assert_same_rows(
        join_audit.stage_sizes(tables_by_name, "id", each_join=True), expected
    )
    missing_df = profile.missing_counts(joined_df).select(
        "column_name", "missing_cells"
    )
    assert_same_rows(
        join_audit.count_joined_missing(tables, "id").drop("total_missing"), missing_df
    )
