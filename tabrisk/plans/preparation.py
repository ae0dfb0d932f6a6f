"""Build one numeric training table from the five raw tables, excluding sensitive columns."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame

from tabrisk.functions.columns import (
    to_double_array,
    named,
    other_columns,
    quoted,
    require_columns,
)
from tabrisk.operators import attendance, outliers, profile, staff, statistics
from tabrisk.operators.encoding import IndicatorEncoder, IndicatorEncoderModel
from tabrisk.operators.join_audit import stage_sizes
from tabrisk.operators.scaling import Standardizer
from tabrisk.runtime.concurrency import run_together
from tabrisk.runtime.outputs import Outputs
from tabrisk.runtime.storage import stage
from tabrisk.schema import EMPLOYEE_ID, HR_ROLES, SCALABLE_ROLES, Roles
from tabrisk.sources.hr import STAFF_TABLE, RawTables


@dataclass(frozen=True)
class PreparedDataset:
    """``table`` holds the key, the scaled columns, the numbered indicators and the label."""

    table: DataFrame
    encoder: IndicatorEncoderModel
    roles: Roles

    def for_export(self) -> DataFrame:
        """Drop the key and name each indicator after its column and level. The label stays last."""
        rename_map = dict(
            zip(self.encoder.output_columns, self.encoder.indicator_names, strict=True)
        )
        export_df = self.table.drop(self.roles.key)
        return export_df.toDF(
            *(rename_map.get(name, name) for name in export_df.columns)
        )

    def with_indicator_array(self) -> DataFrame:
        """Pack the indicators into one array column so the schema does not depend on the data."""
        indicator_cols = self.encoder.output_columns
        label_col = self.roles.label
        return self.table.select(
            *map(quoted, other_columns(self.table, *indicator_cols, label_col)),
            to_double_array(indicator_cols).alias("indicators"),
            named(label_col),
        )


def join_tables(
    raw: RawTables, roles: Roles = HR_ROLES, time_pattern: str | None = None
) -> DataFrame:
    """Join HR records with the surveys, drop incomplete rows and add badge features.

    Incomplete rows are dropped before the badge join, so employees without badge data are retained.
    """
    tables = [raw.staff, *raw.surveys.values()]
    available_cols = [name for table in tables for name in table.columns]
    require_columns(available_cols, roles.required, "the HR record with its surveys")

    def stage_complete_staff() -> DataFrame:
        return stage(
            staff.enrich_complete_staff(raw.staff, tables[1:], roles.key), "staff"
        )

    def stage_badge_features() -> DataFrame:
        features_df = attendance.sheet_features(
            raw.arrivals, raw.departures, time_pattern
        )
        return stage(features_df.withColumnRenamed(EMPLOYEE_ID, roles.key), "badges")

    staff_df, badges_df = run_together(
        raw.staff.sparkSession, [stage_complete_staff, stage_badge_features]
    )
    return stage(staff.enrich(staff_df, [badges_df], roles.key), "joined")


def row_counts(
    raw: RawTables, roles: Roles, **downstream_stages: DataFrame
) -> DataFrame:
    """Count rows before and after each join, once complete, and at the given downstream stages."""
    counts_df = stage_sizes(
        {STAFF_TABLE: raw.staff, **raw.surveys}, roles.key, each_join=True
    )
    for name, table in downstream_stages.items():
        counts_df = counts_df.union(stage_sizes({name: table}, roles.key))
    return counts_df


def prepare_dataset(
    raw: RawTables,
    outputs: Outputs,
    roles: Roles = HR_ROLES,
    cap_outliers: bool = False,
    time_pattern: str | None = None,
) -> PreparedDataset:
    """Join, clean, encode and standardize; export the table, fitted stages and audit reports."""
    joined = join_tables(raw, roles, time_pattern)
    prepared, *_ = run_together(
        outputs.spark,
        [
            partial(
                _encode_and_scale,
                staff.drop_excluded_columns(joined, roles),
                roles,
                cap_outliers,
                outputs,
            ),
            partial(_write_audit_reports, joined, roles, outputs),
            lambda: outputs.report(
                row_counts=row_counts(raw, roles, with_badges=joined)
            ),
        ],
    )
    return prepared


def _encode_and_scale(
    table: DataFrame, roles: Roles, cap_outliers: bool, outputs: Outputs
) -> PreparedDataset:
    numeric_cols = roles.columns(table.schema, *SCALABLE_ROLES)
    stages = [IndicatorEncoder(inputCols=roles.columns(table.schema, "nominal"))]
    if cap_outliers:
        stages.append(
            outliers.OutlierCapper(inputCols=roles.columns(table.schema, "continuous"))
        )
    pipeline_model = Pipeline(
        stages=[*stages, Standardizer(inputCols=numeric_cols)]
    ).fit(table)

    encoder = pipeline_model.stages[0]
    output_cols = [roles.key, *numeric_cols, *encoder.output_columns, roles.label]
    prepared = PreparedDataset(
        pipeline_model.transform(table).select(*map(quoted, output_cols)),
        encoder,
        roles,
    )
    scaling_audit_df = statistics.scaling_audit(prepared.table, numeric_cols)
    run_together(
        outputs.spark,
        [
            partial(outputs.export, "prepared_data", prepared.for_export()),
            partial(outputs.report, scaling_audit=scaling_audit_df),
            partial(outputs.save_stage, "preparation", pipeline_model),
        ],
    )
    return prepared


def _write_audit_reports(joined: DataFrame, roles: Roles, outputs: Outputs) -> None:
    """Write audit reports on the joined data before scaling and removal of sensitive columns."""
    numeric_cols = roles.columns(joined.schema, *SCALABLE_ROLES)
    reports = {
        "class_balance": profile.class_balance(
            staff.drop_excluded_columns(joined, roles), roles.label
        ),
        "statistics": statistics.moments(joined, numeric_cols),
        "outliers": outliers.outlier_report(joined, numeric_cols),
    }
    if group_cols := roles.columns(joined.schema, "sensitive", "constant", "nominal"):
        is_leaver = named(roles.label).cast("string") == roles.positive
        reports["attrition_by_level"] = profile.rate_by_level(
            joined, group_cols, is_leaver
        )
    outputs.report(**reports)
