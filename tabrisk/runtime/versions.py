"""Versioned folders whose content is replaced atomically on any file system.

Saving a model takes many writes, and a job can fail partway through, so nothing is overwritten:

    versions/000002-9f3a61c0/    the output of one save; its completion marker is written last
    in_use/000003-07be52d4.json  a switch record; the last one by name sets the active version

Each switch record is a small file written atomically. Readers see either the old version or the
new one, and reads already in progress on the old version can still complete.
"""

from __future__ import annotations

import json
import re
import time
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.ml import Transformer
from pyspark.ml.util import DefaultParamsReader, MLWritable
from pyspark.sql import SparkSession

from tabrisk.runtime import storage

_VERSIONS = "versions"
_SWITCHES = "in_use"
_FINISHED = "_FINISHED"
_VERSION_NAME_PATTERN = re.compile(r"(\d+)-[0-9a-f]+(\.json)?")


class VersionSwitch(NamedTuple):
    """A change of the active version from ``replaced`` to ``version``, with a UTC timestamp."""

    version: str
    replaced: str | None
    reason: str
    at: str


class VersionedFolder:
    """Versions of an artifact, one of them active. If two switches race, only one takes effect."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, str(folder)

    def add(self, write_fn: Callable[[str], None]) -> str:
        """Write a new version with ``write_fn`` and return its name, without activating it."""
        version = self._next_name(_VERSIONS)
        path = storage.child(self.folder, _VERSIONS, version)
        try:
            write_fn(path)
        except Exception:
            storage.remove_working_folder(self.spark, path)
            raise
        storage.write_text(self.spark, storage.child(path, _FINISHED), "")
        return version

    def use(self, version: str, reason: str = "saved") -> None:
        """Activate a finished version. This is a no-op if it is already active."""
        if not self._is_finished(version):
            raise FileNotFoundError(f"{self.folder} has no finished version {version}")
        if version != (previous_version := self.current()):
            now = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())
            path = storage.child(
                self.folder, _SWITCHES, f"{self._next_name(_SWITCHES)}.json"
            )
            switch = VersionSwitch(version, previous_version, reason, now)
            storage.write_text_atomically(
                self.spark, path, json.dumps(switch._asdict())
            )

    def roll_back(self) -> str:
        """Reactivate the version that the active one originally replaced, and return its name."""
        history = self.history()
        activations = [
            switch for switch in history if switch.version == history[-1].version
        ]
        if not activations or activations[0].replaced is None:
            raise ValueError(f"{self.folder} has no earlier version to go back to")
        self.use(activations[0].replaced, "rolled back")
        return activations[0].replaced

    def current(self) -> str | None:
        """Return the active version, if any."""
        names = self._names(_SWITCHES)
        return self._switch(names[-1]).version if names else None

    def path(self, version: str | None = None) -> str:
        """Return the path of ``version``, falling back to the active version, then this folder."""
        version = version or self.current()
        return (
            storage.child(self.folder, _VERSIONS, version) if version else self.folder
        )

    def versions(self) -> list[str]:
        """List the finished versions, oldest first."""
        return [name for name in self._names(_VERSIONS) if self._is_finished(name)]

    def history(self) -> list[VersionSwitch]:
        return [self._switch(name) for name in self._names(_SWITCHES)]

    def _is_finished(self, version: str) -> bool:
        return storage.exists(self.spark, storage.child(self.path(version), _FINISHED))

    def _switch(self, name: str) -> VersionSwitch:
        path = storage.child(self.folder, _SWITCHES, name)
        return VersionSwitch(**json.loads(storage.read_text(self.spark, path)))

    def _names(self, subfolder: str) -> list[str]:
        names = storage.list_names(self.spark, storage.child(self.folder, subfolder))
        return sorted(
            filter(_VERSION_NAME_PATTERN.fullmatch, names), key=_parse_sequence_number
        )

    def _next_name(self, subfolder: str) -> str:
        last_sequence = max(
            map(_parse_sequence_number, self._names(subfolder)), default=0
        )
        return f"{last_sequence + 1:06d}-{uuid.uuid4().hex[:8]}"


def _parse_sequence_number(name: str) -> int:
    return int(_VERSION_NAME_PATTERN.fullmatch(name)[1])


def save_stage(spark: SparkSession, model: MLWritable, path: str) -> None:
    """Save a fitted stage or pipeline as a new version and activate it."""
    folder = VersionedFolder(spark, path)
    folder.use(folder.add(model.write().session(spark).save))


def load_stage(spark: SparkSession, path: str) -> Transformer:
    """Load the active version of a stage or pipeline saved by :func:`save_stage`."""
    return DefaultParamsReader.loadParamsInstance(
        VersionedFolder(spark, path).path(), spark
    )
