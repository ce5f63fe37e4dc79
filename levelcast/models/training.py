"""Train candidate models on a labelled dataset and evaluate them on its holdout splits."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import DataFrame

from levelcast.columns import FEATURES
from levelcast.models.bundle import Classifier, ModelBundle, ModelMetadata
from levelcast.models.forest import ForestFit, fit_forest
from levelcast.models.logistic import LogisticFit, fit_logistic
from levelcast.operators.labels import (
    HOLDOUT_SPLITS,
    LabelledDataset,
    feature_medians,
    impute_features,
)
from levelcast.operators.metrics import FULL_PRECISION, Ranking, evaluate
from levelcast.settings import ForestSettings, LogisticSettings

Candidate = LogisticSettings | ForestSettings

# Maps each reported metric name to its source column and its default for an empty split.
_METRICS = {
    "precision": ("precision", 0.0),
    "recall": ("recall", 0.0),
    "f1": ("f1_score", 0.0),
    "roc_auc": ("roc_auc", None),
}

RESULTS_SCHEMA = ", ".join(
    f"{split}_{metric} double" for split in HOLDOUT_SPLITS for metric in _METRICS
)


class OneClassError(ValueError):
    """Raised when the training set does not contain both hazard and non-hazard rows."""


@dataclass(frozen=True)
class Trainer:
    """Fits models on a training set that is validated, counted and imputed once for all fits."""

    dataset: LabelledDataset
    matrix: DataFrame
    rows: int
    medians: Sequence[float]

    @classmethod
    def of(cls, dataset: LabelledDataset) -> "Trainer":
        row_count, hazard_count = dataset.train.selectExpr(
            "count(*)", "count_if(target = 1)"
        ).first()
        if hazard_count in (0, row_count):
            raise OneClassError(
                f"training needs both classes, but {hazard_count} of {row_count} train rows are hazards"
            )
        medians = feature_medians(dataset.train)
        matrix = impute_features(dataset.train, medians).select(
            "station_id", "time", "target", *FEATURES
        )
        return cls(dataset, matrix, row_count, medians)

    def logistic(self, *settings: LogisticSettings) -> list[LogisticFit]:
        """Fit one logistic regression per entry in ``settings``, sharing passes over the data."""
        settings_by_id = dict(enumerate(settings))
        if not settings_by_id:
            return []
        return list(fit_logistic(self.matrix, settings_by_id).values())

    def forest(self, settings: ForestSettings = ForestSettings()) -> ForestFit:
        return fit_forest(self.matrix, self.rows, settings)

    def bundle(self, classifier: Classifier, settings: Candidate) -> ModelBundle:
        dataset = self.dataset
        metadata = ModelMetadata.of_training(
            classifier.name, dataset.settings, dataset.threshold, dataset.source_files
        )
        return ModelBundle(classifier, self.medians, metadata, asdict(settings))

    def fit(self, candidates: Sequence[Candidate]) -> list[ModelBundle]:
        """Return a fitted bundle per candidate. Forests that differ only in depth are trained once and truncated."""
        logistic_configs = [
            config for config in candidates if isinstance(config, LogisticSettings)
        ]
        models = {
            config: fit.model
            for config, fit in zip(
                logistic_configs, self.logistic(*logistic_configs), strict=True
            )
        }
        deepest_forests = {}
        for config in sorted(
            set(candidates) - set(logistic_configs),
            key=lambda forest: -forest.max_depth,
        ):
            cache_key = replace(config, max_depth=0)
            if cache_key not in deepest_forests:
                deepest_forests[cache_key] = self.forest(config).model
            models[config] = deepest_forests[cache_key].cut_at(config.max_depth)
        return [self.bundle(models[config], config) for config in candidates]


def evaluate_held_out(
    dataset: LabelledDataset,
    bundles: Sequence[ModelBundle],
    ranking: Ranking = FULL_PRECISION,
) -> list[dict[str, Any]]:
    """Compute each bundle's precision, recall, F1 and ROC AUC on the validation and test splits in one pass."""
    holdout_df = dataset.held_out
    score_cols = [f"score_{i}" for i in range(len(bundles))]
    for score_col, bundle in zip(score_cols, bundles, strict=True):
        holdout_df = bundle.score(holdout_df, score_col)
    scored = holdout_df.selectExpr(
        "split",
        "target",
        f"posexplode(array({', '.join(score_cols)})) AS (candidate, risk_score)",
    )
    metric_rows = evaluate(scored, ["candidate", "split"], ranking).collect()
    metrics_by_key = {(row.candidate, row.split): row.asDict() for row in metric_rows}
    return [
        {
            f"{split}_{metric}": metrics_by_key.get((candidate, split), {}).get(
                source_col, default
            )
            for split in HOLDOUT_SPLITS
            for metric, (source_col, default) in _METRICS.items()
        }
        for candidate in range(len(bundles))
    ]


def rank_results(results: Sequence[dict[str, Any]]) -> list[dict[str, Any]]:
    """Add ``place`` (rank by validation F1) and ``is_best`` to each result. Ties are broken by input order."""
    sorted_indices = sorted(range(len(results)), key=lambda i: -results[i]["valid_f1"])
    ranks = {i: rank for rank, i in enumerate(sorted_indices, 1)}
    return [
        {**result, "place": ranks[i], "is_best": ranks[i] == 1}
        for i, result in enumerate(results)
    ]
