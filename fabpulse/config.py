"""Settings and rule thresholds for the telemetry application."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

EARLIEST = "earliest"
LATEST = "latest"
FOLDER_PARTITIONS = 3


@dataclass(frozen=True)
class Limits:
    """Alert thresholds and the valid temperature range of a sensor."""

    hot_c: float = 85.0
    vibration_g: float = 0.5
    min_temperature_c: float = -50.0
    max_temperature_c: float = 150.0


DEFAULT_LIMITS = Limits()


@dataclass(frozen=True)
class Settings:
    """Application configuration. Outputs are written under ``output_root``, a directory or bucket.

    Events are read from ``source_topic`` and alerts are written to ``alert_topic`` on the Kafka
    cluster at ``bootstrap_servers``. Set ``source_folder`` or ``alert_folder`` to use a file-backed
    topic instead. ``history_path`` is a table of parsed events shared by all branches, so the topic
    is parsed only once. The README lists every setting with its environment variable.
    """

    output_root: str | None = None
    bootstrap_servers: str = "kafka:9092"
    source_topic: str = "sensor_events"
    alert_topic: str = "sensor_alerts"
    kafka_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    source_folder: str | None = None
    alert_folder: str | None = None
    folder_partitions: int = FOLDER_PARTITIONS
    curated_path: str | None = None
    history_path: str | None = None
    checkpoint_root: str | None = None
    starting_offsets: str = LATEST
    max_offsets_per_trigger: int | None = None
    window: str = "30 seconds"
    watermark: str = "30 seconds"
    trigger: str = "10 seconds"
    writers_per_hour: int | None = None
    debug_sinks: bool = False
    limits: Limits = DEFAULT_LIMITS

    def __post_init__(self) -> None:
        if self.starting_offsets not in (EARLIEST, LATEST):
            raise ValueError(
                f"starting_offsets must be {EARLIEST!r} or {LATEST!r}, "
                f"not {self.starting_offsets!r}"
            )
        for name in (
            "max_offsets_per_trigger",
            "writers_per_hour",
            "folder_partitions",
        ):
            value = getattr(self, name)
            if value is not None and value < 1:
                raise ValueError(f"{name} must be at least 1, not {value}")

    @classmethod
    def from_env(
        cls, environ: Mapping[str, str] = os.environ, **overrides: Any
    ) -> Settings:
        """Read the settings from environment variables; keyword arguments take precedence."""
        limits = {"limits": Limits(**_read_env_overrides(environ, _LIMIT_ENV_VARS))}
        return cls(
            **(_read_env_overrides(environ, _SETTING_ENV_VARS) | limits | overrides)
        )

    def output(self, name: str) -> str:
        """Return the path of the named output under ``output_root``."""
        if not self.output_root:
            raise ValueError(
                "output_root (S3_BUCKET_ROOT) must name a folder or bucket"
            )
        return f"{self.output_root.rstrip('/')}/{name}"

    @property
    def curated(self) -> str:
        """Path of the curated KPI table."""
        return self.curated_path or self.output("curated")

    @property
    def run_log(self) -> str:
        """Path of the progress and lineage logs."""
        return self.output("runs")

    def checkpoint(self, branch: str) -> str:
        """Return the checkpoint location for a branch. Branches never share a checkpoint."""
        return f"{(self.checkpoint_root or self.output('_chk')).rstrip('/')}/{branch}"


def _parse_bool(text: str) -> bool:
    return text.lower() in ("1", "true", "yes")


def _parse_json_object(text: str) -> dict[str, str]:
    if not isinstance(parsed := json.loads(text), dict):
        raise ValueError("a JSON object is expected")
    return parsed


_EnvVarMapping = Mapping[str, tuple[str, Callable[[str], Any]]]

# Environment variable -> (field name, value parser).
_SETTING_ENV_VARS: _EnvVarMapping = {
    "KAFKA_BOOTSTRAP_SERVERS": ("bootstrap_servers", str),
    "SOURCE_TOPIC": ("source_topic", str),
    "ALERT_TOPIC": ("alert_topic", str),
    "KAFKA_OPTIONS": ("kafka_options", _parse_json_object),
    "SOURCE_FOLDER": ("source_folder", str),
    "ALERT_FOLDER": ("alert_folder", str),
    "FOLDER_PARTITIONS": ("folder_partitions", int),
    "S3_BUCKET_ROOT": ("output_root", str),
    "CURATED_PATH": ("curated_path", str),
    "HISTORY_PATH": ("history_path", str),
    "CHECKPOINT_ROOT": ("checkpoint_root", str),
    "MAX_OFFSETS_PER_TRIGGER": ("max_offsets_per_trigger", int),
    "STARTING_OFFSETS": ("starting_offsets", str),
    "WINDOW": ("window", str),
    "WATERMARK": ("watermark", str),
    "TRIGGER": ("trigger", str),
    "WRITERS_PER_HOUR": ("writers_per_hour", int),
    "DEBUG_SINKS": ("debug_sinks", _parse_bool),
}
_LIMIT_ENV_VARS: _EnvVarMapping = {
    "HOT_LIMIT_C": ("hot_c", float),
    "VIBRATION_LIMIT_G": ("vibration_g", float),
    "MIN_TEMPERATURE_C": ("min_temperature_c", float),
    "MAX_TEMPERATURE_C": ("max_temperature_c", float),
}


def _read_env_overrides(
    environ: Mapping[str, str], env_vars: _EnvVarMapping
) -> dict[str, Any]:
    """Parse field overrides from the environment. Empty variables are treated as unset."""
    overrides = {}
    for env_var, (field_name, parse) in env_vars.items():
        if raw_value := environ.get(env_var):
            try:
                overrides[field_name] = parse(raw_value)
            except ValueError as error:
                raise ValueError(f"{env_var} is unreadable: {error}") from error
    return overrides
