"""One-hot encoding of categorical columns as 0/1 indicators."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasInputCols
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.columns import (
    label_at,
    named,
    other_columns,
    quoted,
    require_columns,
)
from tabrisk.operators.profile import distinct_levels
from tabrisk.operators.stages import Stage, param

MAX_LEVELS = 10_000


class IndicatorEncoder(Stage, Estimator, HasInputCols):
    """Learns the levels of ``inputCols``. Strings are matched exactly and sorted by code point.

    Fitting fails if the total number of levels exceeds ``maxLevels``. Levels become columns, and
    such high cardinality usually means an identifier or free text was treated as categorical.
    """

    maxLevels = param("maxLevels", "the most levels of all columns together")

    def __init__(self, **values):
        super().__init__(**values)
        self._setDefault(maxLevels=MAX_LEVELS)

    def _fit(self, dataset: DataFrame) -> IndicatorEncoderModel:
        columns = self.getInputCols()
        max_levels = self["maxLevels"]
        require_columns(dataset.columns, columns, "the table to encode")
        rows = distinct_levels(dataset, columns).take(max_levels + 1) if columns else []
        if len(rows) > max_levels:
            raise ValueError(
                f"{', '.join(columns)} have more than {max_levels} levels in all"
            )
        levels = [
            sorted(row.level for row in rows if row.column_name == name)
            for name in columns
        ]
        return IndicatorEncoderModel(inputCols=columns, levels=levels)


class IndicatorEncoderModel(Stage, Model, HasInputCols):
    """Replaces each categorical column with one-hot indicators, dropping the first level.

    Levels are case-sensitive but Spark column names are not, so :attr:`output_columns` are
    numbered and :attr:`indicator_names` provides their descriptive names.
    An unseen level fails the job instead of being silently encoded as the first level.
    """

    levels = param("levels", "the sorted levels of each column")

    @property
    def indicator_names(self) -> list[str]:
        """The name of each indicator, formatted as ``<column>_<level>``."""
        return [
            f"{name}_{level}"
            for name, levels in self._learned()
            for level in levels[1:]
        ]

    @property
    def output_columns(self) -> list[str]:
        return [f"indicator_{index}" for index in range(len(self.indicator_names))]

    def active_names(self) -> Column:
        """Return the names of the indicators set to 1 in each transformed row."""
        index_exprs = ", ".join(
            f"if({column} = 1, {index}, null)"
            for index, column in enumerate(self.output_columns)
        )
        active_indices = F.array_compact(
            F.expr(f"cast(array({index_exprs}) as array<int>)")
        )
        return F.transform(
            active_indices, lambda index: label_at(self.indicator_names, index)
        )

    def _learned(self) -> list[tuple[str, list[str]]]:
        return list(zip(self.getInputCols(), self["levels"], strict=True))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset.columns, self.getInputCols(), "the table to encode")
        indexed_df = dataset.withColumns(
            {name: _level_code(name, levels) for name, levels in self._learned()}
        )
        for name, levels in self._learned():
            if len(levels) < 2:
                # No indicator uses this column, so filter on it to stop Spark from pruning the
                # unseen-level check.
                indexed_df = indexed_df.where(named(name) == 0)
        exprs = [
            f"double({quoted(name)} = {code})"
            for name, levels in self._learned()
            for code in range(1, len(levels))
        ]
        return indexed_df.selectExpr(
            *map(quoted, other_columns(dataset, *self.getInputCols())),
            *(
                f"{expr} as {name}"
                for expr, name in zip(exprs, self.output_columns, strict=True)
            ),
        )


def _level_code(name: str, levels: list[str]) -> Column:
    value = named(name).cast("string")
    code = F.array_position(F.lit(levels).cast("array<string>"), value) - 1
    message = F.format_string(
        "%s has the level '%s', not seen in fitting", F.lit(name), value
    )
    return F.when(code >= 0, code).otherwise(F.raise_error(message))
