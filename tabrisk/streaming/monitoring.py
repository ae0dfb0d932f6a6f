"""Update model evaluation metrics as labelled predictions arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabrisk.operators.metrics import confusion_matrix
from tabrisk.runtime.storage import child, exists, list_names
from tabrisk.schema import LOGGED_PREDICTION_SCHEMA
from tabrisk.sources.tables import create_local_df
from tabrisk.streaming import runner


def _compute_holdout_metrics(predictions: DataFrame) -> DataFrame:
    return confusion_matrix(predictions.where(F.col("side") == "holdout"), ["model"])


def track_metrics(
    predictions: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Write each model's cumulative holdout confusion matrix and rates after every micro-batch.

    The state is only four counters per model, so it is kept in Spark's checkpointed aggregation.
    Each batch writes to a separate folder, so readers never see partial output.
    """

    def write_batch(batch_name: str, batch_df: DataFrame) -> None:
        writer = batch_df.repartition(1).write.mode("overwrite")
        if _is_batch_committed(batch_df.sparkSession, folder, batch_name):
            # A replayed batch must still be evaluated to update the state store.
            writer.format("noop").save()
        else:
            writer.parquet(child(folder, "metrics", batch_name))

    return runner.start(
        _compute_holdout_metrics(predictions), folder, write_batch, every, "complete"
    )


def read_latest_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the metrics of the latest committed batch, or an empty DataFrame if there is none."""
    for batch_name in reversed(list_names(spark, child(folder, "metrics"))):
        if _is_batch_committed(spark, folder, batch_name):
            return spark.read.parquet(child(folder, "metrics", batch_name))
    return _compute_holdout_metrics(
        create_local_df(spark, [], LOGGED_PREDICTION_SCHEMA)
    )


def _is_batch_committed(spark: SparkSession, folder: str, batch_name: str) -> bool:
    return exists(spark, child(folder, "metrics", batch_name, "_SUCCESS"))
