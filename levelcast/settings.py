"""Job settings. The defaults describe a 30-minute forecast on a five-minute grid."""

from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta

from levelcast.columns import MEASURES

STEP_MINUTES = 5

# Case-insensitive substring of the sensor type name that identifies water level sensors.
LEVEL_SENSOR_PATTERN = "ultrasonic"


def _now() -> datetime:
    return datetime.now(UTC)


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class IngestSettings:
    """Settings for station file ingestion.

    ``strict`` raises an error if a file is rejected. ``time_formats`` are fallback Spark datetime
    patterns for non-ISO timestamps, interpreted as UTC.
    """

    strict: bool = False
    time_formats: tuple[str, ...] = ()


@dataclass(frozen=True)
class DatasetSettings:
    """Settings for building a labelled dataset from readings.

    ``train_end`` and ``valid_end`` are split boundaries, as cumulative fractions of the distinct timestamps.
    """

    signal: str = "level"
    step_minutes: int = STEP_MINUTES
    horizon_steps: int = 6
    hazard_percentile: float = 0.90
    train_end: float = 0.70
    valid_end: float = 0.85

    def __post_init__(self) -> None:
        _require(
            self.signal in MEASURES,
            f"signal must be one of {MEASURES}, not {self.signal!r}",
        )
        _require(
            self.step_minutes > 0 and 1440 % self.step_minutes == 0,
            "step_minutes must divide a day",
        )
        _require(self.horizon_steps > 0, "horizon_steps must be positive")
        _require(
            0 <= self.hazard_percentile <= 1,
            "hazard_percentile must lie between 0 and 1",
        )
        _require(
            0 < self.train_end <= self.valid_end < 1,
            "the splits must satisfy 0 < train_end <= valid_end < 1",
        )

    @property
    def horizon_minutes(self) -> int:
        return self.horizon_steps * self.step_minutes


@dataclass(frozen=True)
class LogisticSettings:
    """Hyperparameters for logistic regression, which minimises ``c * sum(log_loss) + 0.5 * ||weights||^2``."""

    c: float = 1.0
    max_iterations: int = 1000


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for a random forest using Gini impurity and bootstrap sampling.

    Each feature has up to ``max_bins`` quantile-based split candidates. ``max_rows`` caps the
    training set size using hash-based sampling; 0 means no limit.
    """

    trees: int = 300
    max_depth: int = 10
    min_leaf_rows: int = 5
    features_per_split: int = 4
    seed: int = 42
    max_bins: int = 32
    max_rows: int = 0


@dataclass(frozen=True)
class RiskBands:
    """Risk score thresholds: low below ``low_max``, medium below ``medium_max``, and high otherwise."""

    low_max: float = 0.35
    medium_max: float = 0.65

    def __post_init__(self) -> None:
        _require(self.low_max <= self.medium_max, "low_max must not exceed medium_max")


@dataclass(frozen=True)
class LiveSettings:
    """Settings for a live scoring run.

    ``type_pattern`` filters sensors by type. ``model_version``, ``phase`` and ``sensor_type`` are
    only used as prediction metadata.
    """

    clock: datetime = field(default_factory=_now)
    lookback_hours: int = 6
    duplicate_window_minutes: int = 5
    bands: RiskBands = RiskBands()
    type_pattern: str = LEVEL_SENSOR_PATTERN
    model_version: str = "phase1_v1"
    phase: str = "hardware_level_only"
    sensor_type: str = "Ultrasonic"
    save_preview: bool = True

    @property
    def lookback_start(self) -> datetime:
        return self.clock - timedelta(hours=self.lookback_hours)

    @property
    def duplicate_start(self) -> datetime:
        return self.clock - timedelta(minutes=self.duplicate_window_minutes)


@dataclass(frozen=True)
class DriftSettings:
    """Settings for drift detection. Drift is flagged when the live-to-training median ratio is out of bounds."""

    clock: datetime = field(default_factory=_now)
    lookback_hours: int = 24
    type_pattern: str = LEVEL_SENSOR_PATTERN
    min_ratio: float = 0.5
    max_ratio: float = 2.0

    @property
    def lookback_start(self) -> datetime:
        return self.clock - timedelta(hours=self.lookback_hours)
