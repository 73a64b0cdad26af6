"""Feed and sensor quality reports.

All reports are aggregates with keys that include the cycle (or whole rows)
at the first level, so a long engine is split across tasks before any
per-engine reduction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.functions.channels import CHANNELS, ENGINE
from fleetcast.operators.blocks import BLOCK, DEFAULT_BLOCK_CYCLES, attach_engine_stats, with_blocks
from fleetcast.operators.scaling import column_moments, position_names

CONSTANT_EPS = 1e-12


def distinct_units(feed: DataFrame, group: Sequence[str] = ("subset", "split")) -> DataFrame:
    """Per subset and split: distinct engines and distinct engine-cycles."""
    group = list(group)
    per_cycle = feed.select(*group, "unit", "cycle").distinct()
    return per_cycle.groupBy(*group).agg(
        F.count_distinct("unit").alias("engines"), F.count(F.lit(1)).alias("readings")
    )


def approx_engine_count(feed: DataFrame, group: Sequence[str] = ("subset", "split"),
                        rsd: float = 0.01) -> DataFrame:
    """Per subset and split: HyperLogLog++ estimate of the distinct engines."""
    group = list(group)
    return feed.groupBy(*group).agg(F.approx_count_distinct("unit", rsd).alias("engines"))


def missing_reading_profile(readings: DataFrame, group: Sequence[str] = ("subset", "split"),
                            channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Per group and channel: engine-cycles, missing readings and their share.

    ``readings`` must already hold NaN as NULL.
    """
    group = list(group)
    wide = readings.groupBy(*group).agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"_miss_{i}") for i, c in enumerate(channels)],
    )
    items = F.array(*[F.struct(F.lit(c).alias("channel"), F.col(f"_miss_{i}").alias("missing")) for i, c in enumerate(channels)])
    long = wide.select(*group, "readings", F.explode(items).alias("_m")).select(*group, "_m.channel", "readings", "_m.missing")
    return long.withColumn("missing_share", F.col("missing") / F.col("readings"))


def constant_channels(readings: DataFrame, group: Sequence[str] = ("subset",),
                      channels: Sequence[str] = CHANNELS, eps: float = CONSTANT_EPS) -> DataFrame:
    """Channels whose non-missing values have population std at most ``eps`` (or none at all)."""
    group = list(group)
    moments = column_moments(readings, [F.col(c) for c in channels], group)
    constant = (F.col("n") == 0) | (F.col("std") <= F.lit(eps))
    return moments.filter(constant).select(
        *group, position_names(channels).alias("channel"), F.col("mean").alias("value"), F.col("n").alias("present")
    )


def engine_life_summary(feed: DataFrame, keys: Sequence[str] = ENGINE, baseline_cycles: int = 5,
                        arrival: str = "ingested_at") -> DataFrame:
    """Per engine: cycle range, distinct cycles, gaps, baseline presence, feed rows, arrivals."""
    keys = list(keys)
    per_cycle = feed.groupBy(*keys, "cycle").agg(
        F.count(F.lit(1)).alias("_rows"), F.min(arrival).alias("_first"), F.max(arrival).alias("_last")
    )
    summary = per_cycle.groupBy(*keys).agg(
        F.min("cycle").alias("first_cycle"),
        F.max("cycle").alias("last_cycle"),
        F.count(F.lit(1)).alias("cycles"),
        F.sum("_rows").alias("feed_rows"),
        F.min("_first").alias("first_ingested_at"),
        F.max("_last").alias("last_ingested_at"),
    )
    return summary.select(
        *keys,
        "first_cycle",
        "last_cycle",
        "cycles",
        (F.col("last_cycle") - F.col("first_cycle") + F.lit(1) - F.col("cycles")).alias("missing_cycles"),
        (F.col("first_cycle") <= F.lit(baseline_cycles)).alias("has_baseline"),
        F.col("feed_rows").cast("long").alias("feed_rows"),
        "first_ingested_at",
        "last_ingested_at",
    )


def late_arrival_report(feed: DataFrame, keys: Sequence[str] = ENGINE, arrival: str = "ingested_at",
                        block_cycles: int = DEFAULT_BLOCK_CYCLES) -> DataFrame:
    """Per engine: cycles that reached the feed after a higher cycle, and the worst delay.

    A cycle's arrival is its earliest row.  It is late when a higher cycle
    arrived earlier; its delay is measured from the earliest arrival among
    the higher cycles.  That suffix minimum is taken within each
    ``(engine, block)`` and combined with the minimum of all later blocks,
    a table of one row per block.
    """
    keys = list(keys)
    first = with_blocks(
        feed.groupBy(*keys, "cycle").agg(F.min(arrival).alias("_arrival")), "cycle", block_cycles
    )
    in_block = Window.partitionBy(*keys, BLOCK).orderBy(F.col("cycle").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    first = first.withColumn("_later_here", F.min("_arrival").over(in_block))
    blocks = first.groupBy(*keys, BLOCK).agg(F.min("_arrival").alias("_block_min"))
    later_blocks = Window.partitionBy(*keys).orderBy(F.col(BLOCK).desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select(*keys, BLOCK, F.min("_block_min").over(later_blocks).alias("_later_blocks"))
    joined = first.join(carry, keys + [BLOCK], "left")
    later = F.least(F.col("_later_here"), F.col("_later_blocks"))
    delay = (F.unix_micros("_arrival") - F.unix_micros(later)).cast("double") / F.lit(1e6)
    late = later < F.col("_arrival")
    return joined.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("cycles"),
        F.count(F.when(late, 1)).alias("late_cycles"),
        F.max(F.when(late, delay)).alias("max_delay_seconds"),
    )


def feed_duplicate_report(feed: DataFrame, group: Sequence[str] = ("subset", "split"),
                          engine: Sequence[str] = ("unit",)) -> DataFrame:
    """Per group: feed rows, distinct rows, replays, engine-cycles and corrected engine-cycles.

    Rows of one engine and cycle that arrived at the same time are replays.
    """
    group, engine = list(group), list(engine)
    versions = feed.groupBy(*group, *engine, "cycle", "ingested_at").agg(F.count(F.lit(1)).alias("_copies"))
    per_cycle = versions.groupBy(*group, *engine, "cycle").agg(
        F.count(F.lit(1)).alias("_versions"), F.sum("_copies").alias("_rows")
    )
    out = per_cycle.groupBy(*group).agg(
        F.sum("_rows").cast("long").alias("feed_rows"),
        F.sum("_versions").cast("long").alias("distinct_rows"),
        F.count(F.lit(1)).alias("engine_cycles"),
        F.count(F.when(F.col("_versions") > 1, 1)).alias("corrected"),
    )
    return out.select(
        *group,
        "feed_rows",
        "distinct_rows",
        (F.col("feed_rows") - F.col("distinct_rows")).alias("replays"),
        "engine_cycles",
        "corrected",
    )


__all__ = [
    "approx_engine_count",
    "attach_engine_stats",
    "constant_channels",
    "distinct_units",
    "engine_life_summary",
    "feed_duplicate_report",
    "late_arrival_report",
    "missing_reading_profile",
]
