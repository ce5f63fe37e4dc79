"""A fitted classifier bundled with the imputation values and metadata needed for scoring."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame

from levelcast.columns import FEATURES
from levelcast.functions.sql import double, quoted
from levelcast.models.forest import ForestModel
from levelcast.models.logistic import LogisticModel
from levelcast.settings import DatasetSettings

Classifier = LogisticModel | ForestModel

CLASSIFIERS: dict[str, type[Classifier]] = {
    model_cls.name: model_cls for model_cls in (LogisticModel, ForestModel)
}

# Default model name in predictions when the metadata does not specify one.
UNNAMED_MODEL = "phase1_model"

_RULE_MINUTES = {"min": 1, "h": 60}


@dataclass(frozen=True)
class ModelMetadata:
    """Training metadata for a model. Field names match the keys of its metadata document."""

    main_signal: str
    resample_rule: str
    prediction_horizon_steps: int
    prediction_horizon_minutes: int
    hazard_percentile: float
    hazard_threshold: float | None
    feature_columns: Sequence[str]
    best_model_name: str
    num_csv_files: int

    @classmethod
    def of_training(
        cls, name: str, settings: DatasetSettings, threshold: float | None, files: int
    ) -> "ModelMetadata":
        return cls(
            settings.signal,
            f"{settings.step_minutes}min",
            settings.horizon_steps,
            settings.horizon_minutes,
            settings.hazard_percentile,
            threshold,
            list(FEATURES),
            name,
            files,
        )

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> "ModelMetadata":
        """Parse a metadata document, using the default training settings for missing keys and ignoring unknown keys."""
        defaults = asdict(
            cls.of_training(UNNAMED_MODEL, DatasetSettings(), threshold=None, files=0)
        )
        return cls(
            **{key: document.get(key, default) for key, default in defaults.items()}
        )

    @property
    def step_minutes(self) -> int:
        match = re.fullmatch(r"(\d+)(min|h)", self.resample_rule)
        if not match:
            raise ValueError(f"cannot read the bin length from {self.resample_rule!r}")
        return int(match[1]) * _RULE_MINUTES[match[2]]

    @property
    def dataset_settings(self) -> DatasetSettings:
        """The dataset settings needed to reproduce the model's training features."""
        return DatasetSettings(
            self.main_signal,
            self.step_minutes,
            self.prediction_horizon_steps,
            self.hazard_percentile,
        )


@dataclass(frozen=True)
class ModelBundle:
    """A classifier with its medians for imputing null features, metadata and fit settings."""

    classifier: Classifier
    medians: Sequence[float]
    metadata: ModelMetadata
    fit_settings: Mapping[str, Any] = field(default_factory=dict)

    def score(
        self, features_df: DataFrame, output_col: str = "risk_score"
    ) -> DataFrame:
        """Add a hazard probability column. Features are selected by name, in the order the model expects."""
        feature_medians = zip(self.metadata.feature_columns, self.medians, strict=True)
        inputs = [
            f"coalesce(double({quoted(feature)}), {double(median)})"
            for feature, median in feature_medians
        ]
        return features_df.withColumn(output_col, self.classifier.probability(inputs))
