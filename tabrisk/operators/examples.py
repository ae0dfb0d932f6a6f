"""Training examples, the input format for samplers and learners.

An example has a unique bigint ``row_id``, ``features`` as an array of finite doubles, and a
``label`` of 0 or 1.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml import Transformer
from pyspark.ml.param.shared import HasInputCols
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.columns import (
    to_double_array,
    named,
    other_columns,
    quoted,
    require_columns,
)
from tabrisk.functions.missing import all_finite
from tabrisk.functions.scores import is_binary_label
from tabrisk.operators.stages import Stage

EXAMPLE_COLUMNS = ("row_id", "features", "label")

# "balanced", "none", or the weights of classes 0 and 1 as a pair or a mapping.
ClassWeight = str | Sequence[float] | Mapping[int, float] | None


class ClassCounts(NamedTuple):
    """Row counts per class, indexable by label."""

    negatives: int
    positives: int

    @property
    def total(self) -> int:
        return self.negatives + self.positives

    @property
    def minority(self) -> int:
        """The minority class label, or 1 on a tie."""
        return int(self.positives <= self.negatives)

    def described(self) -> dict[str, int]:
        return {"rows": self.total, **self._asdict()}


def count_classes(df: DataFrame, label: str = "label") -> ClassCounts:
    return ClassCounts(
        *df.agg(*(F.count_if(named(label) == value) for value in (0, 1))).first()
    )


def is_valid_example(feature_cols: Sequence[str], label: str) -> Column:
    """Return whether the row has a label of 0 or 1 and only finite features."""
    return F.coalesce(is_binary_label(named(label)), F.lit(False)) & all_finite(
        feature_cols
    )


def class_weights(
    class_weight: ClassWeight, counts: ClassCounts
) -> tuple[float, float]:
    """Return the row weight for each class. Balanced weights give each class half of the total."""
    if class_weight is None or class_weight == "none":
        return 1.0, 1.0
    if class_weight in ("balanced", "balanced_subsample"):
        return tuple(counts.total / (2 * count) if count else 1.0 for count in counts)
    if isinstance(class_weight, str):
        raise ValueError(f"unknown class weight {class_weight!r}")
    return float(class_weight[0]), float(class_weight[1])


def row_weight(weights: tuple[float, float], label: str = "label") -> Column:
    return F.when(named(label) == 1, weights[1]).otherwise(weights[0])


class FeatureAssembler(Stage, Transformer, HasInputCols):
    """Replaces ``inputCols`` with a ``features`` array and stores their names in its metadata."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        input_cols = self.getInputCols()
        require_columns(dataset.columns, input_cols, "the table to assemble")
        return dataset.select(
            *map(quoted, other_columns(dataset, *input_cols)),
            to_double_array(input_cols).alias(
                "features", metadata={"names": input_cols}
            ),
        )


def feature_names(examples_df: DataFrame) -> list[str]:
    """Return the feature names that :class:`FeatureAssembler` stored in the column metadata."""
    return list(examples_df.schema["features"].metadata["names"])


def to_examples(df: DataFrame, key: str, label: str) -> DataFrame:
    """Convert valid rows to examples, using all columns except the key and label as features."""
    require_columns(df.columns, [key, label], "the training table")
    feature_cols = other_columns(df, key, label)
    valid_df = df.where(is_valid_example(feature_cols, label))
    return (
        FeatureAssembler(inputCols=feature_cols)
        .transform(valid_df)
        .select(
            named(key).alias("row_id"),
            "features",
            named(label).cast("int").alias("label"),
        )
    )
