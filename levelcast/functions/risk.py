"""Expressions that map levels to hazard labels, and scores to alarms and risk bands."""

from collections.abc import Sequence

from levelcast.functions.sql import double
from levelcast.settings import RiskBands

DECISION_CUTOFF = 0.5

# A threshold often equals a measured level, so the comparison must tolerate floating-point error.
TIE_TOLERANCE = 1e-9


def meets_threshold(level: str, threshold: str) -> str:
    """Check whether a level reaches the hazard threshold. The result is null if either input is null."""
    return f"({level} >= {threshold} - {double(TIE_TOLERANCE)})"


def hazard_label(level: str, threshold: str) -> str:
    return f"if({meets_threshold(level, threshold)}, 1, 0)"


def logistic(weights: Sequence[str], intercept: str, features: Sequence[str]) -> str:
    """Compute the probability predicted by a logistic regression model."""
    terms = [
        f"{weight} * {feature}"
        for weight, feature in zip(weights, features, strict=True)
    ]
    return f"1 / (1 + exp(-({' + '.join([intercept, *terms])})))"


def decision_label(score: str) -> str:
    """Return 1 (alarm) if the score reaches the decision cutoff, and 0 otherwise. NaN maps to 0."""
    return f"if({score} >= {double(DECISION_CUTOFF)} AND NOT isnan({score}), 1, 0)"


def risk_level(score: str, bands: RiskBands = RiskBands()) -> str:
    """Map a score to ``low``, ``medium`` or ``high``. NaN maps to ``high`` as a fail-safe."""
    return (
        f"CASE WHEN {score} < {double(bands.low_max)} THEN 'low' "
        f"WHEN {score} < {double(bands.medium_max)} THEN 'medium' ELSE 'high' END"
    )


def read_provenance(meta_json: str) -> str:
    """Parse ``station_id``, ``model_version`` and ``hazard_threshold`` as strings from prediction metadata.

    The struct is null unless the input is exactly one JSON object. Spark stops parsing after the
    first value, so the input is wrapped in a JSON array to make trailing content a parse error.
    """
    schema = "array<struct<station_id string, model_version string, hazard_threshold string>>"
    parsed = f"from_json(concat('[', {meta_json}, ']'), '{schema}', map('allowSingleQuotes', 'false'))"
    return f"transform(array({parsed}), objects -> if(size(objects) = 1, objects[0], NULL))[0]"
