"""Feed quality jobs: engine counts, missing readings, constant channels, arrivals, replays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetcast.operators import quality as ops
from fleetcast.operators.health import drop_blocks
from fleetcast.sources.feed import FEED_TABLE, latest_blocked, read_feed
from fleetcast.sources.tables import read_table


def distinct_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct engines and engine-cycles per subset and split of the feed."""
    return ops.distinct_units(read_table(spark, data_dir, FEED_TABLE))


def approx_engine_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct engines per subset and split (about 1% relative error)."""
    return ops.approx_engine_count(read_table(spark, data_dir, FEED_TABLE))


def missing_reading_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of missing readings per subset, split and channel of the current readings."""
    readings = drop_blocks(latest_blocked(read_feed(spark, data_dir)))
    return ops.missing_reading_profile(readings).select(
        "subset", "split", "channel", "readings", "missing", "missing_share"
    )


def constant_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels that never vary within a subset's current training readings."""
    readings = drop_blocks(latest_blocked(read_feed(spark, data_dir, split="train")))
    return ops.constant_channels(readings)


def engine_life_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per engine: observed cycle range, gaps, baseline presence and feed rows."""
    return ops.engine_life_summary(read_table(spark, data_dir, FEED_TABLE))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per engine: cycles that arrived after a higher cycle, and the worst delay."""
    return ops.late_arrival_report(read_table(spark, data_dir, FEED_TABLE))


def feed_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subset and split: exact replays and corrected engine-cycles in the feed."""
    return ops.feed_duplicate_report(read_table(spark, data_dir, FEED_TABLE))
