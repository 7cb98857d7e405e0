"""Thresholds for health checks and alarms."""

from dataclasses import dataclass


@dataclass(frozen=True)
class HealthThresholds:
    """Thresholds for raw table freshness and daily metric anomalies."""

    warn_after_hours: float = 24.0
    error_after_hours: float = 48.0
    max_deviation: float = 0.5
    lookback_days: int = 7

    def __post_init__(self) -> None:
        if self.warn_after_hours > self.error_after_hours:
            raise ValueError("the warning must not come later than the error")
        if self.max_deviation < 0 or self.lookback_days < 1:
            raise ValueError(
                "max_deviation must be at least 0 and lookback_days at least 1"
            )


@dataclass(frozen=True)
class AlarmThresholds:
    """Per-period thresholds above which an ingest consumer's metrics trigger an alarm."""

    errors: float = 0.0
    throttles: float = 0.0
    duration_p95_ms: float = 25_000.0
    period_seconds: int = 300


DEFAULT_HEALTH = HealthThresholds()
DEFAULT_ALARMS = AlarmThresholds()
