"""Remaining life from experience: what became of engines that once looked the same."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcast.functions.channels import ENGINE, SENSORS
from fleetcast.operators.health import add_life_metrics
from fleetcast.operators.histories import HISTORY, with_histories
from fleetcast.operators.nearest import nearest_series
from fleetcast.plans.conditions import normalized_readings
from fleetcast.session import fresh_output_dir


def similar_history_rul(spark: SparkSession, data_dir: str, matches: int = 10, out_dir: str | None = None) -> DataFrame:
    """Each running engine's nearest finished engines, and the remaining life they had then.

    An engine's history is the median of every sensor, standardised within its operating
    condition, over its latest 10 readings, the 10 before and the 10 before those.  The
    running engine's last history is compared with all histories of its subset's finished
    engines; each of these counts with its nearest one.  ``pred_rul`` is the median remaining
    life of the matches.  Engines with under 30 readings have no history.  The search is exact.
    """
    target = out_dir or fresh_output_dir(spark, "similar_history_rul")
    readings = add_life_metrics(normalized_readings(spark, data_dir, target), drift=False)
    found = with_histories(readings, SENSORS, ENGINE, carry=["rul"])
    found.where("split = 'train' or rul = 0").write.parquet(f"{target}/histories")
    stored = spark.read.parquet(f"{target}/histories")
    finished, running = stored.where("split = 'train'"), stored.where("split = 'test'")
    vectors = finished.select(F.col("subset").alias("group"), F.col("unit").alias("series"), F.col("cycle").alias("at"), F.col(HISTORY).alias("vector"))
    queries = running.select(F.col("subset").alias("group"), F.col("unit").alias("query"), F.col(HISTORY).alias("vector"))
    near = nearest_series(vectors, queries, matches, f"{target}/index")
    near = near.select(F.col("group").alias("subset"), F.col("query").alias("unit"), "match_rank", F.col("series").alias("match_unit"),
                       F.col("at").alias("match_cycle"), "distance")
    then = finished.select("subset", F.col("unit").alias("match_unit"), F.col("cycle").alias("match_cycle"), F.col("rul").alias("match_rul"))
    matched = near.join(then, ["subset", "match_unit", "match_cycle"]).join(running.select("subset", "unit", "cycle"), ["subset", "unit"])
    prediction = F.median("match_rul").over(Window.partitionBy("subset", "unit")).alias("pred_rul")
    return matched.select("subset", "unit", "cycle", "match_rank", "match_unit", "match_cycle", "distance", "match_rul", prediction)
