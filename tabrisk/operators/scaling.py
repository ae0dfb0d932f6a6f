"""Standardization of named columns.

MLlib's scaler works on vectors, divides by the sample standard deviation and cannot skip invalid
values. This scaler uses the population standard deviation of each column's finite values.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasInputCols
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.columns import double_literal, quoted, require_columns
from tabrisk.functions.missing import finite_sql, is_finite
from tabrisk.operators.cells import stable_stddev, unpivot_numeric
from tabrisk.operators.stages import Stage, param


class Standardizer(Stage, Estimator, HasInputCols):
    """Computes the mean and population standard deviation of ``inputCols`` in one pass."""

    def _fit(self, dataset: DataFrame) -> StandardizerModel:
        columns = self.getInputCols()
        require_columns(dataset.columns, columns, "the table to standardize")
        value = F.col("value")
        summary = (
            unpivot_numeric(dataset, columns)
            .where(is_finite(value))
            .groupBy("position")
            .agg(F.avg(value), F.min(value), stable_stddev(value, sample=False))
        )
        centers = [0.0] * len(columns)
        stddevs = [0.0] * len(columns)
        for position, mean, minimum, stddev in summary.collect():
            centers[position] = mean if stddev else minimum
            stddevs[position] = stddev
        return StandardizerModel(inputCols=columns, centers=centers, spreads=stddevs)


class StandardizerModel(Stage, Model, HasInputCols):
    """Scales each value to ``(x - center) / stddev`` and replaces non-finite values with null.

    A standard deviation of 0 is treated as 1, so a constant column becomes 0.
    """

    centers = param("centers", "the mean of each column")
    spreads = param("spreads", "the population deviation of each column")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        columns = self.getInputCols()
        require_columns(dataset.columns, columns, "the table to standardize")
        scaled_exprs = {
            name: f"if({finite_sql(name)}, ({quoted(name)} - {double_literal(center)})"
            f" / {double_literal(stddev or 1)}, null) as {quoted(name)}"
            for name, center, stddev in zip(
                columns, self["centers"], self["spreads"], strict=True
            )
        }
        return dataset.selectExpr(
            *(scaled_exprs.get(name, quoted(name)) for name in dataset.columns)
        )
