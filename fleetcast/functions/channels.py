"""Channel naming rules for turbofan telemetry.

A reading carries 24 numeric channels: three operating settings followed by 21
sensors.  The settings count as channels everywhere (drift, rolling features,
model features), matching the telemetry convention that every column whose
name starts with ``s`` is a channel.  Lineage columns such as ``subset`` and
``split`` and derived columns such as ``sensor_delta_norm`` also start with
``s`` but are never channels.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operating settings, then sensors s01..s21: the canonical channel order.
SETTINGS: list[str] = ["setting_1", "setting_2", "setting_3"]
SENSORS: list[str] = [f"s{i:02d}" for i in range(1, 22)]
CHANNELS: list[str] = SETTINGS + SENSORS

# An engine is identified by subset, split and unit number together.
ENGINE: tuple[str, ...] = ("subset", "split", "unit")

# Text tokens that stand for a missing reading, exactly as they are written.
MISSING_MARKERS: tuple[str, ...] = ("NaN", "nan", "NA", "N/A", "NULL", "null", "None")

# Names that start with "s" but are lineage or derived columns, not channels.
NOT_CHANNELS: frozenset[str] = frozenset({"subset", "split", "sensor_delta_norm"})


def channel_columns(columns: Iterable[str], exclude: Iterable[str] = NOT_CHANNELS) -> list[str]:
    """Raw channel columns among ``columns``, in table order.

    A channel is a column named ``setting_<n>`` or ``s<nn>``; lineage and
    derived names listed in ``exclude`` never qualify.
    """
    skip = set(exclude)
    out = []
    for name in columns:
        if name in skip:
            continue
        if name.startswith("setting_") or (len(name) == 3 and name[0] == "s" and name[1:].isdigit()):
            out.append(name)
    return out


def nan_to_null(column: str | Column) -> Column:
    """NaN becomes NULL so that Spark aggregates skip it like any missing value."""
    c = F.col(column) if isinstance(column, str) else column
    return F.nanvl(c, F.lit(None).cast("double"))


def rolling_feature_names(window: int, channels: Sequence[str] = CHANNELS) -> list[str]:
    """``{c}_roll_mean_{w}`` and ``{c}_roll_std_{w}`` for each channel, interleaved."""
    names = []
    for c in channels:
        names.append(f"{c}_roll_mean_{window}")
        names.append(f"{c}_roll_std_{window}")
    return names


def model_feature_names(window: int, channels: Sequence[str] = CHANNELS) -> list[str]:
    """Default ridge features: the raw channels, then their rolling mean and std."""
    return list(channels) + rolling_feature_names(window, channels)
