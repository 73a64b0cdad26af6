"""Remaining life, risk and health of every reading.

All per-engine quantities (last cycle, early-life baseline, largest drift) are
hindsight statistics over an engine's whole recorded life: they assume the
engine ran to failure and are meant for dashboards and training labels, not
forecasts.  They are computed as aggregates and joined back on
``(engine, block)`` (see :mod:`fleetcast.operators.blocks`), so a very long
engine never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.functions.channels import CHANNELS, ENGINE
from fleetcast.functions.maintenance import (
    clip_unit_interval,
    failure_probability,
    maintenance_bucket,
    maintenance_flag,
)
from fleetcast.operators.blocks import (
    BLOCK,
    DEFAULT_BLOCK_CYCLES,
    attach_engine_stats,
    balanced_sum,
    with_blocks,
)

DEFAULT_BASELINE_CYCLES = 5


def baseline_name(channel: str) -> str:
    return f"{channel}_baseline"


def early_life_baseline(df: DataFrame, keys: Sequence[str] = ENGINE, order: str = "cycle",
                        baseline_cycles: int = DEFAULT_BASELINE_CYCLES,
                        channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Per engine, the mean of every channel over cycles ``<= baseline_cycles``.

    Early life is chosen by cycle value, not by row count, so an engine first
    seen after that cycle has no baseline row.  Means skip NULL readings.
    """
    early = df.filter(F.col(order) <= F.lit(baseline_cycles))
    return early.groupBy(*keys).agg(*[F.avg(c).alias(baseline_name(c)) for c in channels])


def add_life_metrics(df: DataFrame, keys: Sequence[str] = ENGINE, order: str = "cycle",
                     baseline_cycles: int = DEFAULT_BASELINE_CYCLES,
                     channels: Sequence[str] = CHANNELS, drift: bool = True,
                     block_cycles: int = DEFAULT_BLOCK_CYCLES) -> DataFrame:
    """Add ``rul``, ``health_rul`` and (with ``drift``) ``sensor_delta_norm``.

    * ``rul`` = the engine's last cycle minus the row's cycle.
    * ``health_rul`` = ``rul`` over the engine's largest ``rul`` (1 at the first
      cycle, 0 at the last), 0.0 for a single-cycle engine, clipped to [0, 1].
    * ``sensor_delta_norm`` = Euclidean distance of the unscaled channels from
      the engine's early-life baseline; NULL when any term is NULL.

    One aggregate and one join serve all three.
    """
    keys = list(keys)
    df = with_blocks(df, order, block_cycles)
    cyc = F.col(order)
    aggs = [F.max(order).alias("_last_cycle"), F.min(order).alias("_first_cycle")]
    if drift:
        early = cyc <= F.lit(baseline_cycles)
        aggs += [F.avg(F.when(early, F.col(c))).alias(baseline_name(c)) for c in channels]
    stats = df.groupBy(*keys).agg(*aggs)
    out = attach_engine_stats(df, stats, keys)

    rul = (F.col("_last_cycle") - cyc).cast("long")
    longest = (F.col("_last_cycle") - F.col("_first_cycle")).cast("double")
    health_rul = clip_unit_interval(
        F.when(longest > F.lit(0.0), rul.cast("double") / longest).otherwise(F.lit(0.0))
    )
    new_cols = {"rul": rul, "health_rul": health_rul}
    if drift:
        squares = [
            (F.col(c) - F.col(baseline_name(c))) * (F.col(c) - F.col(baseline_name(c)))
            for c in channels
        ]
        new_cols["sensor_delta_norm"] = F.sqrt(balanced_sum(squares))
    out = out.withColumns(new_cols)
    drop = ["_last_cycle", "_first_cycle"] + ([baseline_name(c) for c in channels] if drift else [])
    return out.drop(*drop)


def add_health_sensor(df: DataFrame, keys: Sequence[str] = ENGINE, order: str = "cycle",
                      block_cycles: int = DEFAULT_BLOCK_CYCLES) -> DataFrame:
    """``health_sensor`` = 1 - drift / the engine's largest drift, clipped to [0, 1].

    When the largest drift is 0 or NULL (no baseline, or no complete reading)
    every row of the engine gets 1.0; otherwise a NULL drift stays NULL.
    """
    keys = list(keys)
    df = with_blocks(df, order, block_cycles)
    stats = df.groupBy(*keys).agg(F.max("sensor_delta_norm").alias("_max_drift"))
    out = attach_engine_stats(df, stats, keys)
    m = F.col("_max_drift")
    hs = F.when(m > F.lit(0.0), clip_unit_interval(F.lit(1.0) - F.col("sensor_delta_norm") / m)).otherwise(
        F.lit(1.0)
    )
    return out.withColumn("health_sensor", hs).drop("_max_drift")


def add_health_scores(df: DataFrame, keys: Sequence[str] = ENGINE, order: str = "cycle",
                      baseline_cycles: int = DEFAULT_BASELINE_CYCLES,
                      channels: Sequence[str] = CHANNELS,
                      block_cycles: int = DEFAULT_BLOCK_CYCLES) -> DataFrame:
    """Add rul, health_rul, sensor_delta_norm, health_sensor and component_health_score.

    ``component_health_score`` is the mean of life-fraction and sensor health,
    NULL when sensor health is NULL.
    """
    out = add_life_metrics(df, keys, order, baseline_cycles, channels, True, block_cycles)
    out = add_health_sensor(out, keys, order, block_cycles)
    return out.withColumn(
        "component_health_score", (F.col("health_rul") + F.col("health_sensor")) / F.lit(2.0)
    )


def add_risk_and_buckets(df: DataFrame, horizon: int = 30, scale: float = 10.0,
                         rul: str = "rul") -> DataFrame:
    """Add failure probability, due-in cycles, countdown bucket and due flag from ``rul``."""
    return df.withColumns(
        {
            f"failure_probability_{horizon}": failure_probability(rul, horizon, scale),
            "maintenance_due_in_cycles": F.col(rul).cast("long"),
            "maintenance_bucket": maintenance_bucket(rul),
            "maintenance_flag": maintenance_flag(rul),
        }
    )


def drop_blocks(df: DataFrame) -> DataFrame:
    return df.drop(BLOCK) if BLOCK in df.columns else df
