"""Per-reading label and health jobs over the deduplicated fleet feed.

Each job reads the feed, keeps the latest arrival per engine and cycle, and
adds one family of columns.  Engines are ``(subset, split, unit)``: unit
numbers restart in every subset and split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.functions.channels import CHANNELS, ENGINE
from fleetcast.functions.maintenance import failure_probability as probability_expr
from fleetcast.operators.blocks import global_row_number
from fleetcast.operators.health import (
    DEFAULT_BASELINE_CYCLES,
    add_health_scores,
    add_health_sensor,
    add_life_metrics,
    add_risk_and_buckets,
    baseline_name,
    drop_blocks,
    early_life_baseline as baseline_op,
)
from fleetcast.session import fresh_output_dir
from fleetcast.sources.feed import ARRIVAL, curated_readings, latest_readings as latest_op, read_feed
from fleetcast.streaming.feed import FEED_SCHEMA
from fleetcast.streaming.jobs import readings_path
from fleetcast.streaming.store import BATCH, append_batch, last_batch, read_batches

KEY = ["subset", "split", "unit", "cycle"]


def _train_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return curated_readings(spark, data_dir, split="train")


def _train_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training readings without channels, for jobs that only need the cycles."""
    return curated_readings(spark, data_dir, split="train", channels=[])


def latest_feed_readings(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the feed (both splits) into a curated table: one current row per engine and cycle.

    The table lives in ``table_dir`` (a fresh folder by default).  Only rows that
    arrived after those it has are read; a newer arrival replaces the stored
    row, an older one never does, and a rerun without new arrivals changes nothing.
    """
    path = readings_path(table_dir or fresh_output_dir(spark, "latest_readings"))
    stored = read_batches(spark, path, FEED_SCHEMA)
    done = stored.agg(F.max(ARRIVAL)).first()[0]
    arrivals = read_feed(spark, data_dir)
    if done is not None:
        arrivals = arrivals.where(F.col(ARRIVAL) > F.lit(done))
    append_batch(latest_op(arrivals), path, last_batch(stored) + 1, FEED_SCHEMA)
    return latest_op(read_batches(spark, path, FEED_SCHEMA).drop(BATCH))


def rul_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remaining useful life of every training reading: last cycle minus this cycle."""
    out = add_life_metrics(_train_cycles(spark, data_dir), drift=False)
    return drop_blocks(out).select(*KEY, "rul")


def failure_probability(spark: SparkSession, data_dir: str, horizon: int = 30,
                        scale: float = 10.0) -> DataFrame:
    """Logistic failure probability within ``horizon`` cycles of every training reading."""
    prob = probability_expr("rul", horizon, scale)
    out = add_life_metrics(_train_cycles(spark, data_dir), drift=False)
    return drop_blocks(out).select(*KEY, "rul", prob.alias(f"failure_probability_{horizon}"))


def maintenance_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countdown bucket and due flag of every training reading."""
    out = add_risk_and_buckets(add_life_metrics(_train_cycles(spark, data_dir), drift=False))
    return drop_blocks(out).select(
        *KEY, "maintenance_due_in_cycles", "maintenance_bucket", "maintenance_flag"
    )


def health_rul(spark: SparkSession, data_dir: str) -> DataFrame:
    """Life-fraction health of every training reading."""
    out = add_life_metrics(_train_cycles(spark, data_dir), drift=False)
    return drop_blocks(out).select(*KEY, "rul", "health_rul")


def early_life_baseline(spark: SparkSession, data_dir: str,
                        baseline_cycles: int = DEFAULT_BASELINE_CYCLES) -> DataFrame:
    """Per training engine, the early-life mean of every channel."""
    early = read_feed(spark, data_dir, split="train").where(F.col("cycle") <= baseline_cycles)
    out = baseline_op(latest_op(early), ENGINE, "cycle", baseline_cycles)
    return out.select(*ENGINE, *[baseline_name(c) for c in CHANNELS])


def sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of every training reading's channels from its engine's baseline."""
    out = add_life_metrics(_train_readings(spark, data_dir), drift=True)
    return drop_blocks(out).select(*KEY, "sensor_delta_norm")


def health_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor health of every training reading."""
    out = add_health_sensor(add_life_metrics(_train_readings(spark, data_dir), drift=True))
    return drop_blocks(out).select(*KEY, "sensor_delta_norm", "health_sensor")


def health_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blended component health of every training reading, with its parts."""
    out = add_health_scores(_train_readings(spark, data_dir))
    return drop_blocks(out).select(
        *KEY, "rul", "health_rul", "sensor_delta_norm", "health_sensor", "component_health_score"
    )


def channel_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engine, cycle and exactly the 24 raw channels of every current reading."""
    return latest_op(read_feed(spark, data_dir)).select(*KEY, *CHANNELS)


def near_failure_at_cycle(spark: SparkSession, data_dir: str, at_cycle: int = 150) -> DataFrame:
    """Training engines at cycle ``at_cycle``, ranked by remaining life (shortest first).

    Remaining life is computed over each engine's whole life before the cycle
    filter; the filter itself only narrows the reading side of the join.
    """
    out = add_risk_and_buckets(add_life_metrics(_train_cycles(spark, data_dir), drift=False))
    at = drop_blocks(out).filter(F.col("cycle") == F.lit(at_cycle)).select(
        "subset", "unit", "cycle", "rul", "failure_probability_30", "maintenance_bucket",
        "maintenance_flag",
    )
    return global_row_number(at, [F.col("rul"), F.col("subset"), F.col("unit")], "urgency_rank")
