"""Column expressions for labels, margins and probabilities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def encode_label(label: Column, positive: str = "Yes", negative: str = "No") -> Column:
    """Encode exact matches of ``positive`` as 1 and ``negative`` as 0; anything else is null."""
    return F.when(label == positive, 1).when(label == negative, 0)


def is_binary_label(value: Column | str) -> Column:
    """Check whether a label or prediction is 0 or 1."""
    return (F.col(value) if isinstance(value, str) else value).isin(0, 1)


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def apply_threshold(score: Column, threshold: float) -> Column:
    """Return 1 if the score is strictly above the threshold, else 0. Null scores stay null."""
    return (score > threshold).cast("int")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
