"""Wear without flight conditions: sensors standardised within each operating condition."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.functions.channels import ENGINE, SENSORS, SETTINGS
from fleetcast.operators.blocks import BLOCK, attach_engine_stats, by_engine_block
from fleetcast.operators.conditions import CONDITION, find_conditions, with_condition
from fleetcast.operators.gram import grouped_gram
from fleetcast.operators.health import DEFAULT_BASELINE_CYCLES, baseline_name, early_life_baseline
from fleetcast.operators.onset import change_points
from fleetcast.operators.scaling import zscore_apply, zscore_fit
from fleetcast.session import fresh_output_dir
from fleetcast.sources.catalog import condition_counts
from fleetcast.sources.feed import curated_readings
from fleetcast.sources.tables import bucketed_table

KEY = ["subset", "split", "unit", "cycle"]

# Directions with less than this share of the largest variance carry no scatter.
LEAST_VARIANCE = 1e-12


def normalized_readings(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Readings with ``condition`` and standardised sensors, laid out in blocks; stores the conditions.

    Statistics and scores pass over the readings several times, so each reading's condition is
    found once and stored with its sensors, in the blocks that later steps work in.
    """
    readings = curated_readings(spark, data_dir)
    conditions = find_conditions(readings, condition_counts(spark, data_dir))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = with_condition(readings, conditions).select(*KEY, BLOCK, CONDITION, *SENSORS)
    placed = bucketed_table(spark, by_engine_block(found, ENGINE, partitions=buckets), [*ENGINE, BLOCK], buckets, "placed_readings")
    group = ["subset", CONDITION]
    stats = zscore_fit(placed.where((F.col("split") == "train") & F.col(CONDITION).isNotNull()), SENSORS, group, "sensor")
    rows = [(s, k + 1, *m) for s, means in conditions.means.items() for k, m in enumerate(means)]
    means = spark.createDataFrame(rows, f"subset string, {CONDITION} int, " + ", ".join(f"{c} double" for c in SETTINGS))
    means.join(stats.drop("position"), group, "left").write.parquet(f"{target}/conditions")
    stored = spark.read.parquet(f"{target}/conditions").where("sensor is not null")
    return zscore_apply(placed, stored, SENSORS, group, "sensor")


def condition_normalized_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every current reading's operating condition, and its sensors standardised within it.

    The conditions are found from the settings, as many per subset as the catalogue says.
    Means and stds come from the training readings of the subset and condition.  A table
    ``conditions`` below ``out_dir`` keeps each condition's mean settings and its sensors'
    statistics.
    """
    target = out_dir or fresh_output_dir(spark, "condition_normalized_readings")
    return normalized_readings(spark, data_dir, target).select(*KEY, CONDITION, *SENSORS)


def scatter_axes(deltas: DataFrame) -> dict[str, np.ndarray]:
    """Per subset, axes whose squared projections sum to the squared Mahalanobis distance.

    The covariance of the rows' sensors is inverted on the directions that have variance.
    """
    complete = deltas.dropna(subset=SENSORS)
    grams = grouped_gram(complete, "subset", [F.lit(1.0), *[F.col(c) for c in SENSORS]])
    axes = {}
    for subset, gram in grams.items():
        n, sums = gram[0, 0], gram[0, 1:]
        values, vectors = np.linalg.eigh(gram[1:, 1:] / n - np.outer(sums, sums) / n**2)
        kept = values > max(LEAST_VARIANCE * values[-1], 0.0)
        axes[subset] = vectors[:, kept] / np.sqrt(values[kept])
    return axes


def _drift(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    readings = normalized_readings(spark, data_dir, f"{target}/normalized")
    start = early_life_baseline(readings, channels=SENSORS)
    started = attach_engine_stats(readings, start, ENGINE)
    healthy = started.where((F.col("split") == "train") & (F.col("cycle") <= DEFAULT_BASELINE_CYCLES))
    axes = scatter_axes(healthy.withColumns({c: F.col(c) - F.col(baseline_name(c)) for c in SENSORS}))

    @F.pandas_udf("double")
    def distance(subset: pd.Series, sensors: pd.DataFrame, start: pd.DataFrame) -> pd.Series:
        out, deltas = np.full(len(subset), np.nan), sensors.to_numpy(dtype=float) - start.to_numpy(dtype=float)
        for name in set(subset) & set(axes):
            own = (subset == name).to_numpy()
            projected = deltas[own] @ axes[name]
            out[own] = np.where(np.isnan(deltas[own]).any(axis=1), np.nan, np.sqrt((projected**2).sum(1)))
        return pd.Series(out)

    away = distance("subset", F.struct(*SENSORS), F.struct(*[baseline_name(c) for c in SENSORS]))
    return started.select(*KEY, F.nanvl(away, F.lit(None).cast("double")).alias("drift"))


def correlated_drift(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How far each reading is from its engine's healthy start, in units of healthy scatter.

    The distance (Mahalanobis) counts sensors that scatter widely, or move together, for less,
    so no single one dominates.  Scatter is that of the subset's training engines in their
    first cycles.  A reading or a start with a missing sensor has no distance.
    """
    return _drift(spark, data_dir, out_dir or fresh_output_dir(spark, "correlated_drift"))


def wear_onset(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cycle at which each engine's drift leaves its healthy level for good, if it does.

    ``p_value`` tells how likely a change as clear as this one would be without wear.
    """
    target = out_dir or fresh_output_dir(spark, "wear_onset")
    _drift(spark, data_dir, target).withColumn("drift", F.round("drift", 6)).write.parquet(f"{target}/drift")
    found = change_points(spark.read.parquet(f"{target}/drift"), ENGINE, "cycle", "drift")
    n, p = F.col("n").cast("double"), F.exp(-24 * F.col("deficit") ** 2 / (F.col("n").cast("double") ** 3 + F.col("n").cast("double") ** 2))
    return found.select(*ENGINE, F.col("n").alias("readings"), F.col("onset").alias("onset_cycle"), F.when(n > 0, p).otherwise(1.0).alias("p_value"))
