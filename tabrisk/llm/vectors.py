"""Vectors on their way into tasks."""

from __future__ import annotations

import io
import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.llm.groups import deduplicate_by_key

_DOWNCAST_TYPES = {"i": (np.int8, np.int16, np.int32), "f": (np.float16, np.float32)}


def filter_finite_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` where the vector and all its components are there and finite."""
    finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    return vectors.select("vec_id", "embedding").where(finite)


def deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """One ``embedding`` for each ``vec_id``, which is a long."""
    return deduplicate_by_key(
        vectors.select(F.col("vec_id").cast("long"), "embedding"), "vec_id"
    )


def pad_vectors(vectors: DataFrame, element_type: str) -> tuple[DataFrame, int]:
    """The vectors filled up with zeros to the length of the longest, and their number."""
    count, longest = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    zeros = F.array_repeat(
        F.lit(0).cast(element_type), (longest or 1) - F.size("embedding")
    )
    filled = F.concat(F.col("embedding").cast(f"array<{element_type}>"), zeros)
    return vectors.withColumn("embedding", filled), count


def row_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The inner product of each row of one matrix with the same row of another."""
    return np.einsum("ij,ij->i", left, right)


def pack_matrix(matrix: np.ndarray) -> bytes:
    """A matrix of longs or doubles in the narrowest type that holds every value exactly."""
    with np.errstate(over="ignore"):
        narrower = (matrix.astype(kind) for kind in _DOWNCAST_TYPES[matrix.dtype.kind])
        exact = next(
            (values for values in narrower if np.array_equal(values, matrix)), matrix
        )
    packed = io.BytesIO()
    np.save(packed, exact)
    return packed.getvalue()


def unpack_matrix(packed: bytes) -> np.ndarray:
    """The longs or doubles that :func:`pack_matrix` was given."""
    values = np.load(io.BytesIO(packed))
    return values.astype(
        np.int64 if values.dtype.kind == "i" else np.float64, copy=False
    )
