"""Fleet views over the dashboard extract, the tables behind the BI charts.

Every view reduces the extract to one row per engine (or per bucket) with
partial aggregation first, so the reading-level data is never shuffled whole.
Fleet-wide rankings use :func:`global_row_number`, which never funnels the
engines into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.functions.maintenance import BUCKET_LABELS, bucket_ordinal
from fleetcast.operators.blocks import global_row_number

EXTRACT_ENGINE: list[str] = ["subset", "unit"]

# Heat-map column for each countdown bucket, in bucket order.
HEATMAP_COLUMNS: dict[str, str] = {
    "0-10": "h_0_10",
    "11-20": "h_11_20",
    "21-30": "h_21_30",
    "31-50": "h_31_50",
    "51-100": "h_51_100",
    "100+": "h_100_plus",
}


def engine_averages(extract: DataFrame, keys: Sequence[str] = EXTRACT_ENGINE,
                    probability: str = "failure_probability_30") -> DataFrame:
    """Per engine: mean health, mean failure probability, mean RUL and row count."""
    return extract.groupBy(*keys).agg(
        F.avg("component_health_score").alias("avg_health"),
        F.avg(probability).alias("avg_failure_probability"),
        F.avg("rul").alias("avg_rul"),
        F.count(F.lit(1)).alias("cycles"),
    )


def fleet_scorecard(extract: DataFrame, keys: Sequence[str] = EXTRACT_ENGINE,
                    probability: str = "failure_probability_30") -> DataFrame:
    """Engines ranked by risk: ``risk_rank`` 1 is the highest mean failure probability.

    Probabilities are compared rounded to 9 decimals so float noise never
    decides the order; ties fall back to the engine keys.
    """
    keys = list(keys)
    per_engine = engine_averages(extract, keys, probability)
    order = [F.round("avg_failure_probability", 9).desc(), *[F.col(k) for k in keys]]
    ranked = global_row_number(per_engine, order, "risk_rank")
    return ranked.select(*keys, "avg_health", "avg_failure_probability", "avg_rul", "cycles", "risk_rank")


def fleet_scorecard_top(scorecard: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-risk engines of a scorecard."""
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    return scorecard.filter(F.col("risk_rank") <= F.lit(k))


def fleet_overview(per_engine: DataFrame, keys: Sequence[str] = EXTRACT_ENGINE) -> DataFrame:
    """Each engine's mean health against the fleet's mean, min, max and spread.

    ``per_engine`` is small (one row per engine); the fleet statistics are a
    single aggregate row added to every engine as literals.
    """
    stats = per_engine.agg(
        F.avg("avg_health").alias("fleet_mean"),
        F.min("avg_health").alias("fleet_min"),
        F.max("avg_health").alias("fleet_max"),
        F.stddev_pop("avg_health").alias("fleet_std"),
    ).first()
    lit = {name: F.lit(stats[name]).cast("double") for name in ("fleet_mean", "fleet_min", "fleet_max", "fleet_std")}
    return per_engine.select(
        *keys,
        "avg_health",
        *[lit[n].alias(n) for n in ("fleet_mean", "fleet_min", "fleet_max", "fleet_std")],
        (F.col("avg_health") - lit["fleet_mean"]).alias("deviation"),
    )


def health_risk_divergence(per_engine: DataFrame, keys: Sequence[str] = EXTRACT_ENGINE,
                           min_health: float | None = None,
                           min_risk: float | None = None) -> DataFrame:
    """Engines that look healthy yet carry high failure risk.

    Thresholds default to the mean over engines (each engine once) of mean
    health and of mean failure probability.
    """
    if min_health is None or min_risk is None:
        means = per_engine.agg(
            F.avg("avg_health").alias("h"), F.avg("avg_failure_probability").alias("r")
        ).first()
        min_health = means["h"] if min_health is None else min_health
        min_risk = means["r"] if min_risk is None else min_risk
    if min_health is None or min_risk is None:
        return per_engine.limit(0).select(*keys, "avg_health", "avg_failure_probability", "avg_rul")
    cond = (F.col("avg_health") >= F.lit(float(min_health))) & (
        F.col("avg_failure_probability") >= F.lit(float(min_risk))
    )
    return per_engine.filter(cond).select(*keys, "avg_health", "avg_failure_probability", "avg_rul")


def maintenance_heatmap(extract: DataFrame, keys: Sequence[str] = EXTRACT_ENGINE) -> DataFrame:
    """Mean health per engine and countdown bucket, engines in display order.

    Engines are ordered by mean life-fraction health (rounded to 6 decimals),
    then mean RUL (rounded likewise), then their keys.  Mean life-fraction
    health is about 0.5 for every engine, so the RUL tie-break does the work.
    """
    keys = list(keys)
    bucket = F.col("maintenance_bucket")
    per_engine = extract.groupBy(*keys).agg(
        F.round(F.avg("health_rul"), 6).alias("sort_key"),
        F.avg("rul").alias("avg_rul"),
        *[
            F.avg(F.when(bucket == F.lit(label), F.col("component_health_score"))).alias(name)
            for label, name in HEATMAP_COLUMNS.items()
        ],
    )
    order = [F.col("sort_key"), F.round("avg_rul", 6), *[F.col(k) for k in keys]]
    return global_row_number(per_engine, order, "display_order").select(
        *keys, "sort_key", "avg_rul", *HEATMAP_COLUMNS.values(), "display_order"
    )


def degradation_velocity(extract: DataFrame, keys: Sequence[str] = EXTRACT_ENGINE) -> DataFrame:
    """Health lost from each bucket to the engine's next higher bucket.

    The per-engine window spans at most six bucket rows, so it stays small
    however long the engine lives.
    """
    keys = list(keys)
    per_bucket = (
        extract.filter(F.col("maintenance_bucket").isNotNull())
        .groupBy(*keys, "maintenance_bucket")
        .agg(F.avg("component_health_score").alias("avg_health"))
        .withColumn("bucket_ordinal", bucket_ordinal("maintenance_bucket"))
    )
    w = Window.partitionBy(*keys).orderBy("bucket_ordinal")
    return per_bucket.select(
        *keys,
        "maintenance_bucket",
        "bucket_ordinal",
        "avg_health",
        (F.lead("avg_health").over(w) - F.col("avg_health")).alias("health_drop"),
    )


def maintenance_workload(extract: DataFrame, at_cycle: int = 150) -> DataFrame:
    """Engines per countdown bucket at one cycle; the NULL bucket is its own row.

    An extract has one row per engine and cycle, so rows count engines.
    """
    return (
        extract.filter(F.col("cycle") == F.lit(at_cycle))
        .groupBy("maintenance_bucket")
        .agg(F.count(F.lit(1)).alias("engines"))
        .select("maintenance_bucket", bucket_ordinal("maintenance_bucket").alias("bucket_ordinal"), "engines")
    )


def bucket_occupancy_by_cycle(extract: DataFrame) -> DataFrame:
    """Engines per countdown bucket at every cycle number."""
    return (
        extract.groupBy("cycle", "maintenance_bucket")
        .agg(F.count(F.lit(1)).alias("engines"))
        .select(
            "cycle",
            "maintenance_bucket",
            bucket_ordinal("maintenance_bucket").alias("bucket_ordinal"),
            "engines",
        )
    )


def fleet_health_quantiles(extract: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of health per subset and bucket.

    ``percentile_approx`` merges fixed-size sketches, so a bucket holding a
    large share of the fleet is summarised without gathering its rows; the
    rank error is at most ``rows / accuracy``.
    """
    score = F.col("component_health_score")
    q = F.percentile_approx(score, [0.5, 0.9], accuracy)
    return (
        extract.filter(F.col("maintenance_bucket").isNotNull())
        .groupBy("subset", "maintenance_bucket")
        .agg(F.count(score).alias("rows"), q.alias("_q"))
        .select(
            "subset",
            "maintenance_bucket",
            "rows",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
        )
    )


__all__ = [
    "BUCKET_LABELS",
    "HEATMAP_COLUMNS",
    "bucket_occupancy_by_cycle",
    "degradation_velocity",
    "engine_averages",
    "fleet_health_quantiles",
    "fleet_overview",
    "fleet_scorecard",
    "fleet_scorecard_top",
    "health_risk_divergence",
    "maintenance_heatmap",
    "maintenance_workload",
]
