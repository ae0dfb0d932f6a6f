"""Join HR records to their side tables, and drop incomplete rows and sensitive columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tabrisk.functions.columns import named, quoted, require_columns
from tabrisk.functions.missing import all_present
from tabrisk.functions.scores import encode_label
from tabrisk.operators.joins import balanced_join
from tabrisk.schema import EMPLOYEE_ID, HR_ROLES, Roles


def enrich(
    staff_df: DataFrame, side_tables: Sequence[DataFrame], key: str = EMPLOYEE_ID
) -> DataFrame:
    """Left-join the side tables. Duplicate join keys multiply rows, and null keys never match."""
    require_columns(staff_df.columns, [key], "the staff table")
    for side_df in side_tables:
        require_columns(side_df.columns, [key], "a side table")
        staff_df = balanced_join(staff_df, side_df, [key], "left")
    return staff_df


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null, NaN or missing-value token in any column."""
    return df.where(all_present(df.schema))


def enrich_complete_staff(
    staff_df: DataFrame, side_tables: Sequence[DataFrame], key: str = EMPLOYEE_ID
) -> DataFrame:
    """Return the complete rows of :func:`enrich`, filtering each table before the shuffle."""
    require_columns(staff_df.columns, [key], "the staff table")
    complete_df = drop_incomplete(staff_df)
    for side_df in side_tables:
        require_columns(side_df.columns, [key], "a side table")
        complete_df = balanced_join(complete_df, drop_incomplete(side_df), [key])
    return complete_df


def drop_excluded_columns(staff_df: DataFrame, roles: Roles = HR_ROLES) -> DataFrame:
    """Drop sensitive and constant columns, and put the label last, encoded as 1 or 0."""
    require_columns(staff_df.columns, roles.required, "the joined staff table")
    selected_columns = roles.columns(
        staff_df.schema, "key", "nominal", "ordinal", "continuous"
    )
    label = encode_label(
        named(roles.label).cast("string"), roles.positive, roles.negative
    )
    return staff_df.select(*map(quoted, selected_columns), label.alias(roles.label))
