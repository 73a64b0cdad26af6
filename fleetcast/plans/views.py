"""Fleet view jobs: scorecards, heat maps and workload tables from the feed.

Each job builds the dashboard extract of the training fleet and reduces it.
The per-engine table, small next to the readings, is checkpointed where a job
needs fleet-wide scalars from it, so the readings are processed once and the
lineage is cut before the second pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetcast.operators import views as ops
from fleetcast.plans.extract import fleet_extract
from fleetcast.plans.readings import maintenance_buckets


def fleet_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per engine: mean health, failure probability and RUL, ranked by risk."""
    return ops.fleet_scorecard(fleet_extract(spark, data_dir))


def fleet_scorecard_top(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` highest-risk engines of the fleet scorecard."""
    return ops.fleet_scorecard_top(ops.fleet_scorecard(fleet_extract(spark, data_dir)), k)


def fleet_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each engine's mean health against the fleet's mean, min, max and spread."""
    per_engine = ops.engine_averages(fleet_extract(spark, data_dir)).checkpoint()
    return ops.fleet_overview(per_engine)


def health_risk_divergence(spark: SparkSession, data_dir: str, min_health: float | None = None,
                           min_risk: float | None = None) -> DataFrame:
    """Engines with mean health and mean risk both at or above the thresholds."""
    per_engine = ops.engine_averages(fleet_extract(spark, data_dir)).checkpoint()
    return ops.health_risk_divergence(per_engine, min_health=min_health, min_risk=min_risk)


def maintenance_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean health per engine and countdown bucket, with a display order."""
    return ops.maintenance_heatmap(fleet_extract(spark, data_dir))


def degradation_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health lost per engine from one countdown bucket to the next."""
    return ops.degradation_velocity(fleet_extract(spark, data_dir))


def maintenance_workload(spark: SparkSession, data_dir: str, at_cycle: int = 150) -> DataFrame:
    """Engines per countdown bucket at ``at_cycle``."""
    return ops.maintenance_workload(maintenance_buckets(spark, data_dir), at_cycle)


def bucket_occupancy_by_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engines per countdown bucket at every cycle."""
    return ops.bucket_occupancy_by_cycle(maintenance_buckets(spark, data_dir))


def fleet_health_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of health per subset and bucket."""
    return ops.fleet_health_quantiles(fleet_extract(spark, data_dir))
