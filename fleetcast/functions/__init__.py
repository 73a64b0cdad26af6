"""Column expressions shared by the operators."""

from fleetcast.functions.channels import (
    CHANNELS,
    ENGINE,
    MISSING_MARKERS,
    SENSORS,
    SETTINGS,
    channel_columns,
    model_feature_names,
    nan_to_null,
    rolling_feature_names,
)
from fleetcast.functions.maintenance import (
    BUCKET_LABELS,
    bucket_ordinal,
    clip_unit_interval,
    failure_probability,
    maintenance_bucket,
    maintenance_flag,
)

__all__ = [
    "BUCKET_LABELS",
    "CHANNELS",
    "ENGINE",
    "MISSING_MARKERS",
    "SENSORS",
    "SETTINGS",
    "bucket_ordinal",
    "channel_columns",
    "clip_unit_interval",
    "failure_probability",
    "maintenance_bucket",
    "maintenance_flag",
    "model_feature_names",
    "nan_to_null",
    "rolling_feature_names",
]
