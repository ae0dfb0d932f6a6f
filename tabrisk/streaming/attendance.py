"""Compute daily attendance and badge features from the stream of door swipes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tabrisk.plans.attendance_store import DayStore, FeatureStore
from tabrisk.streaming import runner


def track_days(
    swipes: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that updates the :class:`DayStore` in ``folder``."""
    return runner.start(
        swipes, folder, DayStore(swipes.sparkSession, folder).add_swipes, every
    )


def track_features(
    swipes: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that updates the :class:`FeatureStore` in ``folder``."""
    return runner.start(
        swipes, folder, FeatureStore(swipes.sparkSession, folder).add_swipes, every
    )
