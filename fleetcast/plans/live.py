"""Live health of engines that are still running, from the stored feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetcast.operators.live import drift_scale, live_scores
from fleetcast.sources.feed import curated_readings
from fleetcast.sources.modeltable import deployed_model_rows, to_model

LIVE_COLUMNS = [
    "subset", "split", "unit", "cycle", "pred_rul", "health_rul", "sensor_delta_norm", "health_sensor",
    "component_health_score",
]


def live_health_scores(spark: SparkSession, data_dir: str, model_id: int = 1001, split: str = "test") -> DataFrame:
    """Live health and predicted remaining life of every current reading of running engines."""
    model = to_model(deployed_model_rows(spark, data_dir, model_id))
    scale = drift_scale(curated_readings(spark, data_dir, split="train"))
    readings = curated_readings(spark, data_dir, split=split)
    return live_scores(readings, model, scale).select(*LIVE_COLUMNS)
