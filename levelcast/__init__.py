"""Short-horizon hazard forecasting for water-level sensors, on Apache Spark."""

from levelcast.session import build_session
from levelcast.settings import (
    DatasetSettings,
    DriftSettings,
    ForestSettings,
    IngestSettings,
    LiveSettings,
    LogisticSettings,
    RiskBands,
)

__all__ = [
    "DatasetSettings",
    "DriftSettings",
    "ForestSettings",
    "IngestSettings",
    "LiveSettings",
    "LogisticSettings",
    "RiskBands",
    "build_session",
]
