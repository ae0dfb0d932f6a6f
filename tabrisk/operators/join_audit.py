"""Post-join row counts and missing value counts, computed without materializing the joins.

Duplicate keys multiply rows in a join, but these statistics only need each table's per-key counts.
Those are aggregated before the shuffle, so the audit is cheap even when the join would explode.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabrisk.functions.columns import label_at, named, other_columns, require_columns
from tabrisk.functions.missing import all_present, is_missing, missing_cells


def _count_per_key(tables: Sequence[DataFrame], join_key: str, build_aggs) -> DataFrame:
    """Return one row per key in any table, with ``rows_<i>`` and ``build_aggs(df, i)`` for table i.

    Null keys never match, so each table's null key gets a separate row.
    """
    merged_df = None
    for table_idx, df in enumerate(tables):
        require_columns(df.columns, [join_key], "a table to join")
        counts_df = df.groupBy(named(join_key).alias("key")).agg(
            F.count("*").alias(f"rows_{table_idx}"), *build_aggs(df, table_idx)
        )
        merged_df = (
            counts_df if merged_df is None else merged_df.join(counts_df, "key", "full")
        )
    return merged_df.fillna(0, other_columns(merged_df, "key"))


def _fan_out(num_tables: int, without: int | None = None) -> Column:
    """Return the row count per key after left-joining the first ``num_tables`` tables.

    If ``without`` is given, the table at that index is excluded from the product.
    """
    factors = [
        F.col("rows_0"),
        *(F.greatest(f"rows_{i}", F.lit(1)) for i in range(1, num_tables)),
    ]
    return math.prod((f for i, f in enumerate(factors) if i != without), start=F.lit(1))


def _missing_after_join(
    missing: Column, num_cols: int, table_idx: int, num_tables: int
) -> Column:
    """Scale a table's per-key ``missing`` count by the join fan-out.

    For an unmatched key, all ``num_cols`` columns from that table count as missing.
    """
    if table_idx:
        missing = F.when(F.col(f"rows_{table_idx}") == 0, num_cols).otherwise(missing)
    return missing * _fan_out(num_tables, without=table_idx)


def count_joined_missing(tables: Sequence[DataFrame], join_key: str) -> DataFrame:
    """Count missing values per column after left-joining the remaining tables to the first.

    Columns with no missing values are omitted.
    """
    columns = [
        (table_idx, field)
        for table_idx, df in enumerate(tables)
        for field in df.schema
        if not table_idx or field.name != join_key
    ]

    def build_aggs(_: DataFrame, table_idx: int) -> list[Column]:
        return [
            F.count_if(is_missing(field)).alias(f"gaps_{position}")
            for position, (source_idx, field) in enumerate(columns)
            if source_idx == table_idx
        ]

    missing_totals = [
        F.sum(_missing_after_join(F.col(f"gaps_{position}"), 1, table_idx, len(tables)))
        for position, (table_idx, _) in enumerate(columns)
    ]
    return (
        _count_per_key(tables, join_key, build_aggs)
        .agg(F.array(*missing_totals).alias("gaps"))
        .select(F.posexplode("gaps").alias("position", "missing_cells"))
        .where(F.col("missing_cells") > 0)
        .select(
            label_at([field.name for _, field in columns], "position").alias(
                "column_name"
            ),
            "missing_cells",
            F.sum("missing_cells").over(Window.partitionBy()).alias("total_missing"),
        )
    )


def stage_sizes(
    tables: Mapping[str, DataFrame], join_key: str, each_join: bool = False
) -> DataFrame:
    """Count rows, columns, employees and missing values at each join stage.

    The stages are each input table, their left join ("joined") and the joined rows with no missing
    values ("complete"). Set ``each_join`` to include the intermediate joins.
    """
    names, dfs = list(tables), list(tables.values())
    col_counts = [len(dfs[0].columns)] + [len(df.columns) - 1 for df in dfs[1:]]

    def build_aggs(df: DataFrame, table_idx: int) -> list[Column]:
        return [
            F.sum(missing_cells(df.schema)).alias(f"gaps_{table_idx}"),
            F.count_if(all_present(df.schema)).alias(f"complete_{table_idx}"),
        ]

    def summarize_stage(
        name: str, row_count: Column, num_cols: int, missing: Column
    ) -> Column:
        return F.struct(
            F.lit(name).alias("stage"),
            F.zeroifnull(F.sum(row_count)).alias("row_count"),
            F.lit(num_cols).alias("column_count"),
            F.count(F.when(row_count > 0, F.col("key"))).alias("employees"),
            F.zeroifnull(F.sum(missing)).alias("missing_cells"),
        )

    def summarize_join(name: str, num_tables: int) -> Column:
        missing = sum(
            _missing_after_join(F.col(f"gaps_{i}"), col_counts[i], i, num_tables)
            for i in range(num_tables)
        )
        return summarize_stage(
            name, _fan_out(num_tables), sum(col_counts[:num_tables]), missing
        )

    stages = [
        summarize_stage(
            name, F.col(f"rows_{i}"), len(dfs[i].columns), F.col(f"gaps_{i}")
        )
        for i, name in enumerate(names)
    ]
    if each_join:
        stages += [
            summarize_join(f"with_{names[i]}", i + 1) for i in range(1, len(names) - 1)
        ]
    if len(names) > 1:
        complete_count = math.prod(F.col(f"complete_{i}") for i in range(len(names)))
        stages.append(summarize_join("joined", len(names)))
        stages.append(
            summarize_stage("complete", complete_count, sum(col_counts), F.lit(0))
        )
    totals_df = _count_per_key(dfs, join_key, build_aggs).agg(
        F.array(*stages).alias("stages")
    )
    return totals_df.select(F.inline("stages"))
