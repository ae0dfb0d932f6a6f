"""Schemas of the HR tables and the modelling role of each column."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

EMPLOYEE_ID = "employee_id"
ROW_ID = "row_id"
LABEL = "attrition"

SENSITIVE_COLUMNS = ("age", "gender", "marital_status")
CONSTANT_COLUMNS = ("employee_count", "standard_hours", "over18")
NOMINALS = ("business_travel", "department", "education_field", "job_role")
HR_ORDINALS = ("education", "job_level", "stock_option_level")
EMPLOYEE_ANSWERS = ("environment_satisfaction", "job_satisfaction", "work_life_balance")
MANAGER_ANSWERS = ("job_involvement", "performance_rating")
ORDINALS = HR_ORDINALS + EMPLOYEE_ANSWERS + MANAGER_ANSWERS
MEASURES = (
    "commute_km",
    "monthly_pay",
    "prior_employers",
    "raise_pct",
    "career_years",
    "trainings",
    "tenure_years",
    "years_since_promotion",
    "years_with_manager",
    "overtime_hours",
    "team_size",
)
BADGE_FEATURES = ("avg_arrival_time", "std_arrival_time", "avg_work_hours")

# Key columns of an unlabelled record; all its other columns are features.
RECORD_COLUMNS = ("record_id", EMPLOYEE_ID, "as_of")


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


HR_RECORD_SCHEMA = StructType(
    _fields(LongType(), EMPLOYEE_ID)
    + _fields(StringType(), LABEL)
    + _fields(LongType(), "age")
    + _fields(StringType(), "gender", "marital_status")
    + _fields(LongType(), "employee_count", "standard_hours")
    + _fields(StringType(), "over18", *NOMINALS)
    + _fields(LongType(), *HR_ORDINALS)
    + _fields(DoubleType(), *MEASURES)
)
EMPLOYEE_SURVEY_SCHEMA = StructType(_fields(LongType(), EMPLOYEE_ID, *EMPLOYEE_ANSWERS))
MANAGER_SURVEY_SCHEMA = StructType(_fields(LongType(), EMPLOYEE_ID, *MANAGER_ANSWERS))
RECORD_KEYS_SCHEMA = StructType(
    _fields(LongType(), "record_id", EMPLOYEE_ID) + _fields(TimestampNTZType(), "as_of")
)
DOOR_SWIPE_SCHEMA = StructType(
    _fields(LongType(), "swipe_id", EMPLOYEE_ID)
    + _fields(DateType(), "work_date")
    + _fields(StringType(), "direction")
    + _fields(TimestampNTZType(), "swiped_at", "logged_at")
)
EXTRACT_LINE_SCHEMA = StructType(
    _fields(LongType(), "line_id") + _fields(StringType(), "file_name", "line_text")
)
LOGGED_PREDICTION_SCHEMA = StructType(
    _fields(LongType(), "case_id")
    + _fields(StringType(), "model", "side")
    + _fields(IntegerType(), "fold", "label", "prediction")
    + _fields(DoubleType(), "probability", "margin")
)


@dataclass(frozen=True)
class Roles:
    """Modelling roles of the raw columns: key, label, features and excluded columns.

    Columns without an explicit role are continuous if numeric and nominal otherwise.
    """

    key: str = EMPLOYEE_ID
    label: str = LABEL
    positive: str = "Yes"
    negative: str = "No"
    sensitive: tuple[str, ...] = SENSITIVE_COLUMNS
    constant: tuple[str, ...] = CONSTANT_COLUMNS
    ordinal: tuple[str, ...] = ORDINALS

    def of(self, field: StructField) -> str:
        """Return the role of a column."""
        columns_by_role = {
            "key": (self.key,),
            "label": (self.label,),
            "sensitive": self.sensitive,
            "constant": self.constant,
            "ordinal": self.ordinal,
        }
        for role, names in columns_by_role.items():
            if field.name in names:
                return role
        return "continuous" if isinstance(field.dataType, NumericType) else "nominal"

    def columns(self, schema: StructType, *roles: str) -> list[str]:
        """Return the columns with the given roles, grouped by role and then in schema order."""
        return [
            field.name for role in roles for field in schema if self.of(field) == role
        ]

    @property
    def required(self) -> tuple[str, ...]:
        """The columns with an explicit role, all of which must exist in the joined table."""
        return (self.key, self.label, *self.sensitive, *self.constant, *self.ordinal)


SCALABLE_ROLES = ("ordinal", "continuous")
HR_ROLES = Roles()
