"""Versioned storage for the currently served model bundle and its previous versions."""

from dataclasses import asdict

from pyspark.sql import SparkSession

from levelcast.models.bundle import CLASSIFIERS, ModelBundle, ModelMetadata
from levelcast.sources.commits import Commit, CommitLog
from levelcast.sources.files import SharedPath

MODEL_FILE = "model.json"
METADATA_FILE = "metadata.json"


class ModelStore:
    """A model store that atomically publishes each save as a new version once both files are written.

    Readers never see a model with another version's metadata, and an interrupted save has no effect.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._log = CommitLog(SharedPath(spark, path))

    def save(self, bundle: ModelBundle) -> None:
        version_folder = self._log.begin("model")
        model = {
            "classifier": bundle.classifier.name,
            "fit_settings": dict(bundle.fit_settings),
            "medians": list(bundle.medians),
            **bundle.classifier.to_document(),
        }
        (version_folder / MODEL_FILE).write_json(model, indent=None)
        (version_folder / METADATA_FILE).write_json(asdict(bundle.metadata))
        self._log.publish("model", version_folder, lambda commit, _: [commit])

    def versions(self) -> list[Commit]:
        return [
            version
            for index in range(self._log.entries())
            for version in self._log.in_force(index + 1)
        ]

    def latest(self, before: Commit | None = None) -> Commit:
        """Return the current version, or the version preceding ``before`` if given."""
        for version in self._log.in_force(before.number - 1 if before else None):
            return version
        raise FileNotFoundError(f"no saved model in {self._log.folder}")

    def load(self, version: Commit | None = None) -> ModelBundle:
        folder = self._log.folder / (version or self.latest()).subfolder
        model = (folder / MODEL_FILE).require("model").read_json()
        metadata = ModelMetadata.from_document(
            (folder / METADATA_FILE).require("model metadata").read_json()
        )
        classifier = CLASSIFIERS[model["classifier"]].from_document(model)
        return ModelBundle(
            classifier, model["medians"], metadata, model["fit_settings"]
        )
