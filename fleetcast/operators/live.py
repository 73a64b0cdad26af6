"""Live health of engines that are still running.

The dashboard extract looks back from an engine's failure; a running engine
has no known last cycle.  Live scores use only what is known at each reading:

* remaining life is the deployed model's prediction (its rolling features
  look back only);
* life-fraction health is ``pred / (pred + cycles flown so far)``;
* sensor health compares the reading's drift from the early-life baseline
  with the drift at which finished engines of the subset were worn out, so a
  new engine starts near 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.functions.channels import CHANNELS, ENGINE
from fleetcast.functions.maintenance import clip_unit_interval
from fleetcast.operators.blocks import DEFAULT_BLOCK_CYCLES, attach_engine_stats, balanced_sum, with_blocks
from fleetcast.operators.health import DEFAULT_BASELINE_CYCLES, add_life_metrics, baseline_name, drop_blocks
from fleetcast.operators.ridge import RidgeModel, prediction
from fleetcast.operators.rolling import add_rolling_features


def drift_scale(finished: DataFrame) -> DataFrame:
    """Per subset, the drift at which an engine is worn out: the mean of finished engines' largest drifts."""
    per_engine = add_life_metrics(finished).groupBy(*ENGINE).agg(F.max("sensor_delta_norm").alias("_most"))
    return per_engine.groupBy("subset").agg(F.avg("_most").alias("_scale"))


def live_scores(readings: DataFrame, model: RidgeModel, scale: DataFrame, keys: Sequence[str] = ENGINE,
                baseline_cycles: int = DEFAULT_BASELINE_CYCLES,
                block_cycles: int = DEFAULT_BLOCK_CYCLES) -> DataFrame:
    """Causal health scores and predicted remaining life for every reading.

    ``scale`` has the worn-out drift ``_scale`` per ``subset``.
    """
    keys = list(keys)
    df = with_blocks(readings, "cycle", block_cycles)
    early = F.col("cycle") <= F.lit(baseline_cycles)
    stats = df.groupBy(*keys).agg(
        F.min("cycle").alias("_first_cycle"),
        *[F.avg(F.when(early, F.col(c))).alias(baseline_name(c)) for c in CHANNELS],
    )
    df = attach_engine_stats(df, stats.join(scale, "subset", "left"), keys)
    # During early life the baseline is the mean of the cycles flown until then.
    so_far = Window.partitionBy(*keys).orderBy("cycle").rowsBetween(Window.unboundedPreceding, 0)
    starting = df.where(early).withColumns({baseline_name(c): F.avg(c).over(so_far) for c in CHANNELS})
    df = starting.unionByName(df.where(~early))
    squares = [(F.col(c) - F.col(baseline_name(c))) * (F.col(c) - F.col(baseline_name(c))) for c in CHANNELS]
    df = df.withColumn("sensor_delta_norm", F.sqrt(balanced_sum(squares))).drop(*[baseline_name(c) for c in CHANNELS])
    feats = add_rolling_features(df, model.rolling_window, keys=keys, block_cycles=block_cycles)
    pred = prediction(model, feats)
    flown = (F.col("cycle") - F.col("_first_cycle")).cast("double")
    m = F.col("_scale")
    scored = feats.select(
        *[c for c in feats.columns],
        pred.alias("pred_rul"),
    ).withColumns(
        {
            "health_rul": clip_unit_interval(
                F.when(F.col("pred_rul") > F.lit(0.0), F.col("pred_rul") / (F.col("pred_rul") + flown)).otherwise(F.lit(0.0))
            ),
            "health_sensor": F.when(m > F.lit(0.0), clip_unit_interval(F.lit(1.0) - F.col("sensor_delta_norm") / m)).otherwise(
                F.lit(1.0)
            ),
        }
    )
    scored = scored.withColumn("component_health_score", (F.col("health_rul") + F.col("health_sensor")) / F.lit(2.0))
    return drop_blocks(scored)
