"""Leak-free train/validation splits by whole engine.

The validation side takes exactly ``max(1, round(n * val_fraction))`` engines
(halves round to even).  Engines are ranked by a seeded hash of their keys,
so membership depends only on the seed and the set of engines, never on row
order, duplicates or partitioning; the ranking is distributed
(:func:`global_row_number`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.operators.blocks import BLOCK, attach_engine_stats, global_row_number, with_blocks

TRAIN_SIDE = "train"
VALIDATION_SIDE = "validation"


def holdout_size(n_engines: int, val_fraction: float) -> int:
    """``max(1, round(n * f))`` with halves rounded to even."""
    return max(1, round(n_engines * val_fraction))


def holdout_units(rows: DataFrame, keys: Sequence[str], val_fraction: float = 0.2,
                  seed: int = 0) -> DataFrame:
    """The engines (distinct ``keys``) chosen for validation."""
    if not 0.0 < val_fraction < 1.0:
        raise ValueError(f"val_fraction must be in (0, 1), got {val_fraction}")
    keys = list(keys)
    engines = rows.select(*keys).dropna().distinct()
    n = engines.count()
    k = holdout_size(n, val_fraction)
    order = [F.xxhash64(F.lit(seed), *[F.col(c) for c in keys]), *[F.col(c) for c in keys]]
    ranked = global_row_number(engines, order, "_pick")
    return ranked.filter(F.col("_pick") <= F.lit(k)).drop("_pick")


def split_by_unit(rows: DataFrame, holdout: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``(train, validation)``: rows of held-out engines go to validation, all others to train."""
    tagged = tag_sides(rows, holdout, keys)
    return tuple(tagged.where(F.col("side") == side).drop("side") for side in (TRAIN_SIDE, VALIDATION_SIDE))


def tag_sides(rows: DataFrame, holdout: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``side`` = 'validation' or 'train' to every row.

    The join runs on ``(engine, block)``, so no task gets a whole long-lived engine.
    """
    keys = list(keys)
    marked = holdout.select(*keys, F.lit(True).alias("_held"))
    joined = attach_engine_stats(with_blocks(rows), marked, keys)
    joined = joined if BLOCK in rows.columns else joined.drop(BLOCK)
    side = F.when(F.col("_held"), F.lit(VALIDATION_SIDE)).otherwise(F.lit(TRAIN_SIDE))
    return joined.withColumn("side", side).drop("_held")
