"""Change points: where a series leaves its early level for good."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.operators.blocks import BLOCK, DEFAULT_BLOCK_CYCLES, attach_engine_stats, block_of, global_row_number


def _deficits(rows: DataFrame, keys: list[str], order: str, value: str) -> DataFrame:
    """``(*keys, n, order, _deficit)``: twice the deficit before each row, for series that fit into one task."""
    whole = Window.partitionBy(*keys)
    # Twice the ranks, which are whole numbers.
    rank = 2 * F.rank().over(whole.orderBy(value)).cast("long") + F.count(F.lit(1)).over(Window.partitionBy(*keys, value)) - 1
    ranked = rows.withColumn("_rank", rank).withColumn("n", F.count(F.lit(1)).over(whole))
    ordered = whole.orderBy(order)
    ranks = F.coalesce(F.sum("_rank").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    t = F.row_number().over(ordered).cast("long") - 1
    return ranked.select(*keys, "n", order, (t * (F.col("n") + 1) - ranks).alias("_deficit"))


def _long_deficits(rows: DataFrame, keys: list[str], order: str, value: str, block_cycles: int) -> DataFrame:
    """As :func:`_deficits`, for series of any length.

    Ranks come from one sort of all rows over all tasks.  The sums along ``order`` run within
    blocks and are carried over between them.
    """
    placed = global_row_number(rows, [*keys, value, order], "_place").withColumn(BLOCK, block_of(order, block_cycles))
    ties = placed.groupBy(*keys, value).agg(F.min("_place").alias("_low"), F.max("_place").alias("_high"))
    sizes = placed.groupBy(*keys).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("n"))
    ranked = attach_engine_stats(placed.join(ties, [*keys, value]), sizes, keys)
    # Twice the ranks, which are whole numbers.
    ranked = ranked.withColumn("_rank", F.col("_low") + F.col("_high") - 2 * (F.col("_first") - 1))

    earlier = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    blocks = ranked.groupBy(*keys, BLOCK).agg(F.count(F.lit(1)).alias("_rows"), F.sum("_rank").alias("_ranks"))
    carried = blocks.select(*keys, BLOCK, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("_rows", "_ranks")])
    within = Window.partitionBy(*keys, BLOCK).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    summed = ranked.join(carried, [*keys, BLOCK])
    t = F.col("_rows_before") + F.count(F.lit(1)).over(within)
    ranks = F.col("_ranks_before") + F.coalesce(F.sum("_rank").over(within), F.lit(0))
    return summed.select(*keys, "n", order, (t * (F.col("n") + 1) - ranks).alias("_deficit"))


def change_points(series: DataFrame, keys: Sequence[str], order: str, value: str,
                  block_cycles: int = DEFAULT_BLOCK_CYCLES) -> DataFrame:
    """Per series, the place where low values give way to high ones (Pettitt's rank test).

    Values are ranked within their series, equal ones sharing the mean rank.  The change lies
    after the first t rows whose ranks fall most below the expected sum; ``deficit`` is that
    difference.  Returns ``(*keys, n, deficit, onset)``: ``n`` counts the rows with a value and
    ``onset`` is ``order`` at row t + 1.  ``order`` must not repeat within a series.

    Series that lie in one block are ranked and summed where one shuffle puts them.  Longer ones
    are sorted over all tasks, so a series may be of any length.
    """
    keys = list(keys)
    rows = series.where(F.col(value).isNotNull()).select(*keys, order, value)
    block = block_of(order, block_cycles)
    long = rows.groupBy(*keys).agg(F.min(block).alias("_from"), F.max(block).alias("_to")).where("_from < _to").select(*keys)
    if long.isEmpty():
        candidates = _deficits(rows, keys, order, value)
    else:
        short = _deficits(rows.join(long, keys, "left_anti"), keys, order, value)
        candidates = short.unionByName(_long_deficits(rows.join(long, keys, "left_semi"), keys, order, value, block_cycles))
    best = F.max(F.struct("_deficit", (-F.col(order)).alias("_order")))
    found = candidates.groupBy(*keys, "n").agg(best.alias("_best"))
    changed = F.col("_best._deficit") > 0
    out = found.select(
        *keys, "n", F.when(changed, F.col("_best._deficit") / 2).otherwise(0.0).alias("deficit"), F.when(changed, -F.col("_best._order")).alias("onset")
    )
    return series.select(*keys).distinct().join(out, keys, "left").fillna(0, ["n", "deficit"])
