"""Model bundles: fitted preprocessing and scoring stages saved as one ``PipelineModel``."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.functions.columns import quoted, require_columns
from tabrisk.runtime import storage
from tabrisk.runtime.versions import VersionedFolder
from tabrisk.sources.tables import create_local_df

_MANIFEST = "manifest.json"


class ModelMismatchError(ValueError):
    """Raised when a saved model does not match the input features or the requested settings."""


def check_features(expected: Sequence[str], actual: Sequence[str]) -> None:
    """Raise ``ModelMismatchError`` if the model and table feature names differ, ignoring order."""
    missing = sorted(set(expected) - set(actual))
    extra = sorted(set(actual) - set(expected))
    if missing or extra:
        raise ModelMismatchError(
            "the model's terms and the table's features differ: "
            f"only in the model {missing}, only in the table {extra}"
        )


@dataclass(frozen=True)
class Bundle:
    """A fitted pipeline with its input feature columns and training settings."""

    pipeline: PipelineModel
    features: list[str]
    settings: dict

    @property
    def classifier(self) -> Transformer:
        return self.pipeline.stages[-1]

    def score(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with ``margin``, ``probability`` and ``prediction``."""
        require_columns(df.columns, self.features, "the table to score")
        return self.pipeline.transform(df).drop("features")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save and activate a new version at ``path``. On failure the previous one stays active."""
        store = ModelStore(spark, path)
        store.use(store.add_bundle(self))

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        return storage.exists(
            spark, storage.child(ModelStore(spark, path).path(), _MANIFEST)
        )

    @staticmethod
    def load(spark: SparkSession, path: str) -> Bundle:
        """Load the active model at ``path``, which may also be a single version's directory."""
        return ModelStore(spark, path).load()


class ModelStore(VersionedFolder):
    """Stores the bundles saved at one path, versioning the scaler and classifier together."""

    def add_bundle(self, bundle: Bundle) -> str:
        """Save a bundle as a new version without activating it."""

        def write(path: str) -> None:
            bundle.pipeline.write().session(self.spark).save(path)
            manifest = {"features": bundle.features, "settings": bundle.settings}
            text = json.dumps(manifest, indent=2)
            storage.write_text(self.spark, storage.child(path, _MANIFEST), text)

        return self.add(write)

    def manifest(self, version: str | None = None) -> dict:
        """Read a version's ``features`` and ``settings``, defaulting to the active version."""
        path = storage.child(self.path(version), _MANIFEST)
        if not storage.exists(self.spark, path):
            raise FileNotFoundError(f"there is no saved model at {self.folder}")
        return json.loads(storage.read_text(self.spark, path))

    def load(self, version: str | None = None) -> Bundle:
        version = version or self.current()
        manifest = self.manifest(version)
        return Bundle(
            PipelineModel.read().session(self.spark).load(self.path(version)),
            **manifest,
        )

    def find(self, **settings) -> str | None:
        """Return the latest completed version whose settings include the given ones, if any."""
        required = json.loads(json.dumps(settings)).items()
        newest_first = reversed(self.versions())
        matching = (
            v for v in newest_first if required <= self.manifest(v)["settings"].items()
        )
        return next(matching, None)

    def table(self) -> DataFrame:
        """Return one row per completed version, with the time and reason of its last activation."""
        current = self.current()
        activations = {entry.version: entry[2:] for entry in self.history()}
        rows = [
            (
                version,
                version == current,
                *activations.get(version, (None, None)),
                json.dumps(self.manifest(version)["settings"]),
            )
            for version in self.versions()
        ]
        schema = "version string, in_use boolean, reason string, used_from string, settings string"
        return create_local_df(self.spark, rows, schema)


def with_probabilities(df: DataFrame, bundles: Mapping[str, Bundle]) -> DataFrame:
    """Add a probability column named after each bundle, in a single pass over the data."""
    for name, bundle in bundles.items():
        input_df = df.select(F.struct("*").alias("_row"), *map(quoted, bundle.features))
        df = bundle.score(input_df).select("_row.*", F.col("probability").alias(name))
    return df


def fit_or_load(
    spark: SparkSession,
    path: str,
    features: Sequence[str],
    settings: dict,
    fit: Callable[[], Sequence[Transformer]],
    reuse: bool = False,
) -> Bundle:
    """Load the bundle at ``path`` if it exists and ``reuse`` is set; otherwise fit and save one.

    Reusing a bundle with different features or settings raises ``ModelMismatchError`` instead of
    silently using or replacing it.
    """
    settings = json.loads(json.dumps(settings))
    if reuse and Bundle.is_saved(spark, path):
        bundle = Bundle.load(spark, path)
        check_features(bundle.features, features)
        if bundle.settings != settings:
            raise ModelMismatchError(
                f"the model at {path} was fitted with {bundle.settings}, not {settings}"
            )
        return bundle
    bundle = Bundle(PipelineModel(list(fit())), list(features), settings)
    bundle.save(spark, path)
    return bundle
