"""Broadcast support for models whose classes are defined in this package."""

from __future__ import annotations

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size using cloudpickle.

    A plain broadcast would require executors to import the model's code.
    """
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))
