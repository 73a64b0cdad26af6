"""Per-reading jobs against their SQL statements on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from fleetcast.plans import readings
from fleetcast.plans import reference_sql

KEY = ["subset", "split", "unit", "cycle"]


def test_latest_readings_merge_later_arrivals_and_reruns_change_nothing(spark, sf_tiny, tmp_path):
    feed = spark.read.parquet(f"{sf_tiny}/cycle_readings.parquet")
    middle = feed.selectExpr("percentile_approx(ingested_at, 0.5)").first()[0]
    feed.where(feed.ingested_at <= middle).write.parquet(f"{tmp_path}/early/cycle_readings.parquet")
    table = f"{tmp_path}/table"
    first = readings.latest_feed_readings(spark, f"{tmp_path}/early", table).count()
    for _ in range(2):
        merged = readings.latest_feed_readings(spark, sf_tiny, table)
        expected = readings.latest_feed_readings(spark, sf_tiny)
        assert merged.count() == expected.count() > first
        assert merged.exceptAll(expected).count() == 0


def test_cycle_jobs_read_no_channels(spark, sf_tiny):
    plan = readings.early_life_baseline(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    assert "LessThanOrEqual(cycle,5)" in plan
    assert "s01" not in readings._train_cycles(spark, sf_tiny).columns
