"""The fleet reading feed and its curated one-row-per-engine-and-cycle view.

The feed holds one row per reading as it arrived: exact replays of a row and
later corrections of an engine-cycle both occur, and rows arrive out of cycle
order.  ``latest_readings`` keeps, for every engine and cycle, the row that
arrived last, with NaN channels turned into NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcast.functions.channels import CHANNELS, ENGINE, nan_to_null
from fleetcast.operators.blocks import BLOCK, DEFAULT_BLOCK_CYCLES, by_engine_block, with_block_positions
from fleetcast.sources.tables import bucketed_table, read_table

FEED_TABLE = "cycle_readings"
ARRIVAL = "ingested_at"

# Column order of the curated readings table.
LATEST_COLUMNS: list[str] = ["unit", "cycle", *CHANNELS, "subset", "split", ARRIVAL]


def read_feed(spark: SparkSession, data_dir: str, split: str | None = None,
              subset: str | None = None) -> DataFrame:
    """Read the feed, NaN channels as NULL; split and subset filters reach the scan."""
    df = read_table(spark, data_dir, FEED_TABLE)
    if split is not None:
        df = df.filter(F.col("split") == split)
    if subset is not None:
        df = df.filter(F.col("subset") == subset)
    return normalize_feed(df)


def normalize_feed(df: DataFrame) -> DataFrame:
    """Channels as doubles with NaN turned into NULL; other columns unchanged."""
    return df.withColumns({c: nan_to_null(F.col(c).cast("double")) for c in CHANNELS if c in df.columns})


def latest_blocked(feed: DataFrame, keys: Sequence[str] = ENGINE, order: str = "cycle",
                   arrival: str = ARRIVAL, block_cycles: int = DEFAULT_BLOCK_CYCLES,
                   positions: bool = False, partitions: int | None = None) -> DataFrame:
    """Latest arrival per engine and cycle, partitioned by ``(engine, block)``.

    One shuffle places each ``(engine, block)`` in one partition; the choice of
    the latest row then needs no further exchange, and neither do later
    per-block windows or joins.  The result keeps the block column.  With
    ``positions`` it also carries each row's position within its block
    (see :func:`fleetcast.operators.blocks.with_block_positions`), which the
    rows' partitioning and sort order give for free.
    """
    keys = list(keys)
    laid_out = by_engine_block(feed, keys, order, block_cycles, partitions)
    newest_first = Window.partitionBy(*keys, BLOCK, order).orderBy(F.col(arrival).desc())
    latest = (
        laid_out.withColumn("_pick", F.row_number().over(newest_first))
        .filter(F.col("_pick") == 1)
        .drop("_pick")
    )
    return with_block_positions(latest, keys, [order]) if positions else latest


def latest_readings(feed: DataFrame, keys: Sequence[str] = ENGINE, order: str = "cycle",
                    arrival: str = ARRIVAL, block_cycles: int = DEFAULT_BLOCK_CYCLES) -> DataFrame:
    """One current row per engine and cycle: the row with the greatest arrival time.

    Values come from that row alone; a NULL in the latest row stays NULL.
    """
    out = latest_blocked(feed, keys, order, arrival, block_cycles).drop(BLOCK)
    cols = [c for c in LATEST_COLUMNS if c in out.columns]
    rest = [c for c in out.columns if c not in cols]
    return out.select(*cols, *rest)


def curated_readings(spark: SparkSession, data_dir: str, split: str | None = None,
                     subset: str | None = None, block_cycles: int = DEFAULT_BLOCK_CYCLES,
                     positions: bool = False, channels: Sequence[str] = CHANNELS,
                     buckets: int | None = None) -> DataFrame:
    """The latest readings, written once as a table bucketed by ``(engine, block)``.

    Jobs that pass over the readings several times (engine statistics, then
    per-row scores) read this table instead of repeating the deduplicating
    shuffle in every branch.  The table lives in the shared checkpoint folder,
    so it survives the loss of an executor.  Because it is bucketed on the
    layout the deduplication already produced (one bucket per shuffle
    partition, one file per bucket), per-engine aggregates, per-block windows
    and joins on ``(engine, block)`` read it without another exchange, and
    each reader scans only the columns it needs.  ``positions`` adds block
    positions for rolling windows (see :func:`latest_blocked`).  Only the named
    ``channels`` are read and stored.  ``buckets`` (by default the number of
    shuffle partitions) fixes the number of files and of later tasks: choose it
    so that a bucket fits an executor's memory.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    feed = read_feed(spark, data_dir, split=split, subset=subset).select(*ENGINE, "cycle", ARRIVAL, *channels)
    latest = latest_blocked(feed, block_cycles=block_cycles, positions=positions, partitions=buckets)
    return bucketed_table(spark, latest, [*ENGINE, BLOCK], buckets, "curated_readings")
