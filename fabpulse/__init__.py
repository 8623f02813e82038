"""Factory sensor telemetry on Spark: alerts, windowed KPIs, data quality and device analytics."""

from fabpulse.config import Limits, Settings

__all__ = ["Limits", "Settings"]
