"""Estimate attrition effects by department, role or manager, controlling for other features."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.columns import named, quoted, require_columns
from tabrisk.functions.missing import all_finite, all_present
from tabrisk.functions.scores import encode_label
from tabrisk.models.learner import TrainingSet
from tabrisk.models.linear import FINE_TOLERANCE, Logistic
from tabrisk.operators.examples import count_classes
from tabrisk.operators.scaling import Standardizer
from tabrisk.operators.sparse import LevelDictionary, with_vectors
from tabrisk.runtime.concurrency import run_together
from tabrisk.runtime.outputs import Outputs
from tabrisk.runtime.storage import checkpoint, stage
from tabrisk.schema import HR_ROLES, SCALABLE_ROLES, Roles


def level_effects(
    staff_df: DataFrame,
    outputs: Outputs,
    roles: Roles = HR_ROLES,
    learner: Logistic = Logistic(tolerance=FINE_TOLERANCE),
) -> DataFrame:
    """Return the attrition ``coefficient`` and ``odds_ratio`` of each categorical level.

    Each column's first level is the reference. One regression is fitted on all complete, labelled
    rows, using sparse vectors of standardized numeric features and one-hot indicators. Row size
    therefore depends on the number of columns, not their cardinality, and the driver holds one
    coefficient per level. The level dictionary and the scaler are saved.
    """
    require_columns(staff_df.columns, [roles.label], "the staff table")
    nominal_cols = roles.columns(staff_df.schema, "nominal")
    numeric_cols = roles.columns(staff_df.schema, *SCALABLE_ROLES)
    label = encode_label(
        named(roles.label).cast("string"), roles.positive, roles.negative
    )
    is_complete = all_present(
        staff_df.schema[name] for name in nominal_cols
    ) & all_finite(numeric_cols)
    valid_df = staff_df.where(is_complete & label.isNotNull())
    staged_df = stage(
        valid_df.select(
            *map(quoted, nominal_cols + numeric_cols), label.alias("label")
        ),
        "staff",
    )

    dictionary, scaler, counts = run_together(
        outputs.spark,
        [
            partial(LevelDictionary.fit, staged_df, nominal_cols),
            partial(Standardizer(inputCols=numeric_cols).fit, staged_df),
            partial(count_classes, staged_df),
        ],
    )
    if not min(counts):
        raise ValueError(
            f"training needs both classes, but class {counts.minority} is empty"
        )
    dictionary.save(outputs.path("levels"))
    outputs.save_stage("scaler", scaler)

    vectors_df = checkpoint(
        with_vectors(dictionary.assemble(scaler.transform(staged_df), numeric_cols))
    )
    model = learner.regression(
        TrainingSet(vectors_df, counts, len(numeric_cols) + dictionary.width)
    )
    coefficients = model.coefficients.toArray()[len(numeric_cols) :]
    columns = {
        "indicator": np.arange(len(coefficients), dtype=np.int32),
        "coefficient": coefficients,
    }
    return (
        dictionary.table.join(
            outputs.spark.createDataFrame(pa.table(columns)), "indicator", "left"
        )
        .fillna({"coefficient": 0.0})
        .withColumn("odds_ratio", F.exp("coefficient"))
        .drop("indicator")
    )
