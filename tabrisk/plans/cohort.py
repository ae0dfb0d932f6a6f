"""Shared setup for training jobs: row validation, train/test split and feature scaling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.columns import other_columns, require_columns
from tabrisk.functions.draws import SEED
from tabrisk.operators.examples import (
    EXAMPLE_COLUMNS,
    ClassCounts,
    FeatureAssembler,
    count_classes,
    is_valid_example,
)
from tabrisk.operators.scaling import Standardizer
from tabrisk.operators.splits import TEST_FRACTION, with_split
from tabrisk.runtime.outputs import Outputs
from tabrisk.runtime.storage import checkpoint, stage
from tabrisk.schema import LABEL, ROW_ID
from tabrisk.sources.tables import repartition_to_cores


@dataclass(frozen=True)
class Cohort:
    """Valid rows with ``row_id``, ``label``, ``split`` and one column per feature."""

    rows: DataFrame
    features: list[str]
    train_counts: ClassCounts
    test_counts: ClassCounts = ClassCounts(0, 0)
    split_settings: dict | None = None

    @classmethod
    def of(
        cls, table: DataFrame, outputs: Outputs, features: Sequence[str] | None = None
    ) -> Cohort:
        """Build a cohort with all valid rows in the train split. Count and drop invalid rows."""
        require_columns(table.columns, [ROW_ID, LABEL], "the training table")
        features = list(features or other_columns(table, ROW_ID, LABEL))
        label = F.when(is_valid_example(features, LABEL), F.col(LABEL).cast("int"))
        staged_df = stage(
            repartition_to_cores(table).withColumn("label", label).drop(LABEL), "cohort"
        )
        counts_by_label = dict(staged_df.groupBy("label").count().collect())
        counts = ClassCounts(counts_by_label.get(0, 0), counts_by_label.get(1, 0))
        outputs.note(
            "cohort", usable=counts.described(), unusable=counts_by_label.get(None, 0)
        )
        valid_df = staged_df.where(F.col("label").isNotNull())
        return cls(valid_df.withColumn("split", F.lit("train")), features, counts)

    def hold_out(
        self,
        outputs: Outputs,
        share: float = TEST_FRACTION,
        stratify: bool = True,
        seed: int = SEED,
    ) -> Cohort:
        """Return a cohort with a fraction of the rows held out as the test set."""
        split_df = with_split(
            self.rows, ROW_ID, "label" if stratify else None, share, seed
        )
        test_counts = count_classes(split_df.where(F.col("split") == "test"))
        train_counts = ClassCounts(
            *(total - n_test for total, n_test in zip(self.train_counts, test_counts))
        )
        outputs.note(
            "split", train=train_counts.described(), test=test_counts.described()
        )
        return Cohort(
            split_df,
            self.features,
            train_counts,
            test_counts,
            {"test_share": share, "seed": seed},
        )

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("split") == "test")

    def fit_preparation(self, standardize: bool = True) -> list[Transformer]:
        """Return an optional scaler, fitted on training rows only, and the feature assembler."""
        scaling_stages = (
            [Standardizer(inputCols=self.features).fit(self.train)]
            if standardize
            else []
        )
        return [*scaling_stages, FeatureAssembler(inputCols=self.features)]

    def examples(self, preprocessing: Sequence[Transformer]) -> DataFrame:
        """Return training examples, checkpointed because resampling makes many passes over them."""
        prepared_df = PipelineModel(list(preprocessing)).transform(self.train)
        return checkpoint(prepared_df.select(*EXAMPLE_COLUMNS))


def split_and_scale(
    table: DataFrame,
    outputs: Outputs,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Return a stratified train/test split scaled with training statistics, and save the scaler."""
    cohort = Cohort.of(table, outputs).hold_out(outputs, test_fraction, seed=seed)
    scaler, assembler = cohort.fit_preparation()
    outputs.save_stage("scaler", scaler)
    return assembler.transform(scaler.transform(cohort.rows)).select(
        ROW_ID, F.col("label").alias(LABEL), "split", "features"
    )
