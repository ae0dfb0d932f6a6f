"""Base class for this package's ``pyspark.ml`` stages."""

from __future__ import annotations

from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable


def param(name: str, doc: str) -> Param:
    return Param(Params._dummy(), name, doc)


class Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """A stage with all state in JSON-serialisable params, so any pipeline can save and load it."""

    def __init__(self, **values):
        super().__init__()
        self._set(**values)

    def __getitem__(self, name: str):
        return self.getOrDefault(name)
