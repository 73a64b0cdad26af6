"""Skew-safe layout for per-engine work.

A single endurance engine can hold a large share of all readings, so no step
may route a whole engine through one task.  Readings are therefore laid out by
``(engine, block)`` where ``block = cycle div block_cycles``: every block holds
at most ``block_cycles`` readings, however long the engine lives.

Per-engine statistics are computed with partial (map-side) aggregation, which
never concentrates an engine's rows, and are joined back on ``(engine, block)``
so the join is as evenly spread as the blocks are.  When the readings are
already hash-partitioned by ``(engine, block)`` the join leaves them in place
and only the small statistics side moves; adaptive execution turns it into a
broadcast join when the statistics measure small at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.session import checkpoint_root

# Readings per block at most.  Large enough that ordinary engines (a few
# hundred cycles) fit in one block, small enough that a block is a few MB.
DEFAULT_BLOCK_CYCLES = 65_536

BLOCK = "_blk"

# Longest list of engines that is sent to every task: some 100 MB.
MAX_BROADCAST_ENGINES = 1_000_000


def block_of(cycle: str | Column, block_cycles: int = DEFAULT_BLOCK_CYCLES) -> Column:
    c = F.col(cycle) if isinstance(cycle, str) else cycle
    return F.floor(c / F.lit(block_cycles)).cast("long")


def with_blocks(df: DataFrame, order: str = "cycle", block_cycles: int = DEFAULT_BLOCK_CYCLES) -> DataFrame:
    """Add the block column unless present."""
    if BLOCK in df.columns:
        return df
    return df.withColumn(BLOCK, block_of(order, block_cycles))


# Row number of a reading within its block (1-based, in cycle order) and the
# number of readings after it in the block.
POSITION = "_pos"
REMAINING = "_rest"


def with_block_positions(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("cycle",)) -> DataFrame:
    """Add each row's position within its ``(keys, block)`` and the rows after it.

    On rows already hash-partitioned by ``(keys, block)`` and sorted by the
    order (as the deduplicated readings are), this adds no exchange and no
    sort.  The positions stay valid while whole engines are kept or dropped;
    filtering single readings makes them stale.
    """
    ordered = Window.partitionBy(*keys, BLOCK).orderBy(*order)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return df.withColumn(POSITION, F.row_number().over(ordered)).withColumn(
        REMAINING, F.count(F.lit(1)).over(whole) - F.col(POSITION)
    )


def drop_positions(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in (POSITION, REMAINING) if c in df.columns])


def by_engine_block(df: DataFrame, keys: Sequence[str], order: str = "cycle",
                    block_cycles: int = DEFAULT_BLOCK_CYCLES, partitions: int | None = None) -> DataFrame:
    """Hash-partition by ``(keys, block)`` so later per-block work needs no shuffle.

    With ``partitions`` the count is fixed (adaptive execution does not merge
    them), so the partitions line up one to one with buckets of that count.
    """
    df = with_blocks(df, order, block_cycles)
    return df.repartition(partitions, *keys, BLOCK) if partitions else df.repartition(*keys, BLOCK)


def attach_engine_stats(df: DataFrame, stats: DataFrame, keys: Sequence[str],
                        how: str = "left") -> DataFrame:
    """Join one-row-per-engine ``stats`` to every reading of that engine.

    ``df`` must carry the block column.  The statistics are first copied to
    each block the engine has (a table the size of the block list), then
    joined on ``(keys, block)``.
    """
    keys = list(keys)
    blocks = df.select(*keys, BLOCK).distinct()
    per_block = blocks.join(stats, keys, "inner")
    return df.join(per_block, keys + [BLOCK], how)


def only_engines(df: DataFrame, engines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of ``df`` whose ``keys`` are in ``engines``, a table with one row per engine.

    Every task gets the list of engines and drops the other rows where they lie.  Only a list
    too long for that is joined on ``(keys, block)``; ``df`` must carry the block column.
    """
    keys = list(keys)
    engines = engines.select(*keys)
    if engines.limit(MAX_BROADCAST_ENGINES + 1).count() > MAX_BROADCAST_ENGINES:
        return attach_engine_stats(df, engines, keys, "inner")
    return df.join(F.broadcast(engines), keys, "left_semi")


def global_row_number(df: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """Number rows 1..n in a total ``order`` without funnelling them into one task.

    Rows are range-partitioned on the order (Spark samples the bounds) and
    stored with their partition number, so that counting and numbering see the
    same partitions.  They are numbered within their partition and shifted by
    the row count of all earlier partitions.  The offsets table has one row per partition, so it is bounded
    by the partition count and is safe to broadcast.  ``order`` must be total
    (end with unique keys) for the numbering to be deterministic.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(*order_cols).withColumn("_part", F.spark_partition_id()).checkpoint()
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order_cols)))
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_part", "_offset", "_local")
    )


def order_statistics(df: DataFrame, keys: Sequence[str], value: str, ranks: Column) -> DataFrame:
    """Per group, the values at given places of its ascending order.

    ``ranks`` is an array of places from 1, computed from ``n``, the size of the group; a place
    beyond it has no row.  Returns ``(*keys, n, rank, value)``.  All groups are sorted together
    over all tasks, so a group may be of any size.
    """
    keys = list(keys)
    numbered = global_row_number(df.select(*keys, value), [*keys, value], "_row")
    groups = numbered.groupBy(*keys).agg(F.min("_row").alias("_start"), F.count(F.lit(1)).alias("n"))
    wanted = groups.withColumn("rank", F.explode(ranks)).where("rank between 1 and n")
    wanted = wanted.withColumn("_row", F.col("_start") + F.col("rank") - 1).drop("_start")
    return wanted.join(numbered.select("_row", value), "_row").drop("_row")


def group_median(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """``(*keys, n, name)``: the median of each group, the mean of the middle two for an even size."""
    middle = F.array(F.expr("(n + 1) div 2"), F.expr("n div 2 + 1"))
    return order_statistics(df, keys, value, middle).groupBy(*keys, "n").agg(F.avg(value).alias(name))


def balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum a long list of columns as a balanced tree to keep expression depth low."""
    terms = list(terms)
    if not terms:
        return F.lit(0.0)
    while len(terms) > 1:
        paired = [terms[i] + terms[i + 1] for i in range(0, len(terms) - 1, 2)]
        if len(terms) % 2:
            paired.append(terms[-1])
        terms = paired
    return terms[0]
