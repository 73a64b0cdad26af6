"""Fleet view jobs against their SQL statements."""

from __future__ import annotations

import pytest

from fleetcast.plans import reference_sql, views

CASES = [
    ("fleet_scorecard", views.fleet_scorecard, ["subset", "unit"]),
    ("fleet_scorecard_top", views.fleet_scorecard_top, ["subset", "unit"]),
    ("fleet_overview", views.fleet_overview, ["subset", "unit"]),
    ("health_risk_divergence", views.health_risk_divergence, ["subset", "unit"]),
    ("maintenance_heatmap", views.maintenance_heatmap, ["subset", "unit"]),
    ("degradation_velocity", views.degradation_velocity, ["subset", "unit", "maintenance_bucket"]),
    ("maintenance_workload", views.maintenance_workload, ["maintenance_bucket"]),
    ("bucket_occupancy_by_cycle", views.bucket_occupancy_by_cycle, ["cycle", "maintenance_bucket"]),
    ("fleet_health_quantiles", views.fleet_health_quantiles, ["subset", "maintenance_bucket"]),
]


def test_top_k_validates(spark, sf_tiny):
    with pytest.raises(ValueError):
        views.fleet_scorecard_top(spark, sf_tiny, k=0)
