"""Live health scores of running engines."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetcast.functions.channels import CHANNELS
from fleetcast.operators.ridge import RidgeModel
from fleetcast.plans.live import live_scores
from fleetcast.sources.modeltable import deployed_model_rows, to_model


def _engine(spark, cycles):
    """A made-up engine whose first sensor climbs by one each cycle."""
    values = {c: F.lit(1.0) for c in CHANNELS} | {"s01": F.col("cycle").cast("double")}
    rows = spark.range(1, cycles + 1).select(F.lit("FD001").alias("subset"), F.lit("test").alias("split"), F.lit(7).cast("long").alias("unit"), F.col("id").alias("cycle"))
    return rows.withColumns(values)


def test_scores_start_near_one_and_never_change_later(spark, sf_tiny):
    model: RidgeModel = to_model(deployed_model_rows(spark, sf_tiny, 1001))
    scale = spark.createDataFrame([("FD001", 20.0)], "subset string, _scale double")
    columns = ["cycle", "health_sensor", "health_rul", "sensor_delta_norm", "pred_rul"]
    short = live_scores(_engine(spark, 6), model, scale).select(columns).orderBy("cycle").collect()
    longer = live_scores(_engine(spark, 30), model, scale).select(columns).where("cycle <= 6").orderBy("cycle").collect()
    assert [tuple(round(x, 9) for x in r) for r in short] == [tuple(round(x, 9) for x in r) for r in longer]
    assert short[0]["health_sensor"] == 1.0
    assert [r["sensor_delta_norm"] for r in short] == [0.0, 0.5, 1.0, 1.5, 2.0, 3.0]
    assert abs(short[-1]["health_sensor"] - (1 - 3 / 20)) < 1e-9
