"""Fixed vocabulary and default settings of the monitoring engine.

Everything here is a plain constant or a frozen dataclass, so that a job's
behaviour is fully described by its arguments.
"""

from __future__ import annotations

from dataclasses import dataclass

# Sensor columns of a wide reading, in their canonical order.  The order matters:
# alert numbering, feature positions and report layouts all follow it.
SENSORS: tuple[str, ...] = ("temperature", "humidity", "gas")

# Per-sensor derived feature suffixes, in model input order.  Feature position
# p is sensor SENSORS[p // 9] with suffix FEATURE_SUFFIXES[p % 9].
FEATURE_SUFFIXES: tuple[str, ...] = (
    "baseline_dev",
    "zscore",
    "mavg_short",
    "mavg_long",
    "roc",
    "roc_pct",
    "rstd_short",
    "trend_diff",
    "ewma",
)

FEATURE_NAMES: tuple[str, ...] = tuple(
    f"{sensor}_{suffix}" for sensor in SENSORS for suffix in FEATURE_SUFFIXES
)

# Canonical incident type names; anything else is reported as 'unknown'.
INCIDENT_TYPES: tuple[str, ...] = (
    "Gas Leak",
    "Overheat",
    "Maintenance",
    "System Test",
    "High CO2 Spike",
)
UNKNOWN_INCIDENT_TYPE = "unknown"

# Threshold profiles stored in the rules table.
PROFILES: tuple[str, ...] = ("batch", "live", "replay")

# Violation type labels.
MAX_EXCEEDED = "Maximum Exceeded"
MIN_EXCEEDED = "Minimum Exceeded"

# Alert vocabulary of the safety inbox.
ALERT_LOCATION = "Environment Monitor"
TREND_ALERT_TITLE = "Trend-Based Hazard Detected"
NO_DESCRIPTION = "No description available"
ALERT_NOT_FOUND = "Alert not found"
ALERT_SUCCESS = "success"
# Alert colour -> severity; unknown colours are Low.
COLOUR_SEVERITY = {"red": "High", "yellow": "Medium"}
# Severity -> display priority; unknown severities come last.
SEVERITY_PRIORITY = {"High": 1, "Medium": 2, "Low": 3}
OTHER_SEVERITY_PRIORITY = 4

# Message topic suffix -> sensor column.
TOPIC_SENSORS = {"temperature": "temperature", "humidity": "humidity", "air_quality": "gas"}

# Gas sensor converter: 10-bit counts over a 5000 mV reference, and the
# linear CO2 calibration above the 400 mV preheat floor.
ADC_STEPS = 1024
ADC_REFERENCE_MV = 5000.0
GAS_FLOOR_MV = 400.0
GAS_PPM_PER_MV = 50.0 / 16.0

# Time formats used in serving tables and exports.
LAST_UPDATED_FORMAT = "yyyy/MM/dd HH:mm:ss"
EXPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
EXPORT_HEADER = "TIME;CO2;TEMPERATURE;HUMIDITY"
DAY_HEADING_FORMAT = "EEEE, MMMM d, yyyy"
ALERT_CLOCK_FORMAT = "H:mm a"


@dataclass(frozen=True)
class FeatureConfig:
    """Window lengths of the derived features (rows, not time)."""

    baseline_rows: int = 50
    short_window: int = 30
    long_window: int = 30
    rstd_window: int = 30
    ewma_span: int = 30
    pct_scale: float = 1.0

    @property
    def alpha(self) -> float:
        return 2.0 / (self.ewma_span + 1.0)

    @property
    def lookback(self) -> int:
        """Rows before the current one that any bounded window can see."""
        return max(self.short_window, self.long_window, self.rstd_window, 2) - 1


@dataclass(frozen=True)
class RiskConfig:
    """Labelling and alerting settings of the incident-risk model."""

    risk_window_seconds: int = 3600
    pre_incident_gap_seconds: int = 1
    consecutive_positives: int = 3
    decision_threshold: float = 0.5


@dataclass(frozen=True)
class AlertConfig:
    """Inbox settings of the live alert feed."""

    cooldown_seconds: int = 60
    inbox_capacity: int = 100
    dashboard_size: int = 3
    id_prefix: str = "A"
    id_digits: int = 3


@dataclass(frozen=True)
class TrendConfig:
    """Daily trend fitting and labelling."""

    min_span_seconds: int = 36 * 3600
    min_days: int = 2
    direction_slope: float = 0.01
    notable_slope: float = 0.05
    notable_r2: float = 0.1
    #: Means whose spread is a smaller share of them differ by rounding only.
    constant_within: float = 1e-12


@dataclass(frozen=True)
class ChartConfig:
    max_points: int = 1000


DEFAULT_FEATURES = FeatureConfig()
DEFAULT_RISK = RiskConfig()
DEFAULT_ALERTS = AlertConfig()
DEFAULT_TRENDS = TrendConfig()
DEFAULT_CHART = ChartConfig()
