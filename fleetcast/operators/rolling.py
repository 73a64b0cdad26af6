"""Trailing rolling mean and population standard deviation per engine.

The frame of a row is itself and up to ``window - 1`` preceding rows of the
same engine, counted in rows (gaps in cycle numbers do not shrink it).  Means
skip NULL readings; the std is the population form and 0.0 when the frame has
fewer than two values.

Skew-safe evaluation
--------------------
A plain ``Window.partitionBy(engine)`` would send a very long engine through
one task.  Instead rows are laid out by ``(engine, block)`` (see
:mod:`fleetcast.operators.blocks`).  A row whose frame lies inside its block
(its position in the block is at least ``window``) is evaluated in its
block's lane.  Only the first ``window - 1`` rows of a block may reach into
earlier blocks; those rows and the last ``window - 1`` rows of every block
(the only rows such a frame can reach) are copied into one extra lane per
engine, where the window sees them in engine order.  That lane holds at most
``2 * (window - 1)`` rows per block.  Both lanes are evaluated by one window
after one exchange; each row keeps the answer of the lane that sees its
whole frame.

Spark sorts the rows of a lane and numbers them; the statistics come from
NumPy.  Tasks stream over the sorted rows and add up a batch's frames for all
channels together, one step per row of the frame.

Block positions are computed with one extra window pass unless the input
already carries them (the curated readings do, at no cost).

When the input is laid out by ``(engine, block)`` already (the bucketed
curated readings, or a plan that keeps their partitioning), the block lanes
are evaluated where the rows lie, with no exchange, and only the edge rows
move to their engine's lane.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.functions.channels import CHANNELS, ENGINE
from fleetcast.operators.blocks import (
    BLOCK,
    DEFAULT_BLOCK_CYCLES,
    POSITION,
    REMAINING,
    drop_positions,
    with_block_positions,
    with_blocks,
)
from fleetcast.operators.vectors import packed

LANE = "_lane"
PLACE = "_place"  #: a row's number within its lane, from 1


def frame_statistics(values: np.ndarray, known: np.ndarray, places: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Count, mean and population std of the known values in each row's frame.

    There is one column of ``values`` per row and ``window - 1`` more for the rows before the
    first.  A frame starts at place 1 at the earliest.  Values are taken in row order and the
    spread grows with each one, so equal values have a std of exactly 0.
    """
    count, total, centre, spread = np.zeros((4, len(values), len(places)))
    for back in range(window - 1, -1, -1):
        at = slice(window - 1 - back, window - 1 - back + len(places))
        used = known[:, at] & (places > back)
        x = np.where(used, values[:, at], 0.0)
        count += used
        total += x
        away = np.where(used, x - centre, 0.0)
        step = away / np.maximum(count, 1)
        centre += step
        spread += away * (away - step)
    size = np.maximum(count, 1)
    return count, total / size, np.sqrt(spread / size)


def _with_features(df: DataFrame, channels: Sequence[str], window: int, lane: Sequence[str], order: Sequence[str],
                   vector: str | None) -> DataFrame:
    """Append the rolling columns, or ``vector``; frames stay within the rows of equal ``lane`` columns."""
    channels = list(channels)
    kept = [c for c in df.columns if vector is None or c not in channels]
    placed = df.withColumn(PLACE, F.row_number().over(Window.partitionBy(*lane).orderBy(*order)))
    names = [f"{c}_roll_{kind}_{window}" for c in channels for kind in ("mean", "std")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = np.zeros((len(channels), window - 1))
        known = np.zeros(values.shape, dtype=bool)
        for batch in batches:
            new = [batch.column(c).cast(pa.float64()) for c in channels]
            values = np.hstack([values[:, 1 - window :], np.stack([c.to_numpy(zero_copy_only=False) for c in new])])
            known = np.hstack([known[:, 1 - window :], np.stack([c.is_valid().to_numpy(zero_copy_only=False) for c in new])])
            with np.errstate(invalid="ignore", over="ignore"):
                count, mean, std = frame_statistics(values, known, batch.column(PLACE).to_numpy(), window)
            if vector is None:
                found = [a for k in range(len(channels)) for a in (pa.array(mean[k], mask=count[k] == 0), pa.array(std[k]))]
            else:
                rolled = np.stack([mean, std], axis=1).reshape(-1, batch.num_rows)
                features = np.vstack([np.where(known, values, 0.0)[:, window - 1 :], rolled]).T
                features = np.where(np.isnan(features), 0.0, features)
                found = [packed(features)]
            yield pa.RecordBatch.from_arrays([*batch.select(kept).columns, *found], names=[*kept, *added])

    kind, added = ("double", names) if vector is None else ("binary", [vector])
    return placed.mapInArrow(scan, df.select(*kept, *[F.lit(None).cast(kind).alias(n) for n in added]).schema)


def add_rolling_features(df: DataFrame, window: int = 5, channels: Sequence[str] = CHANNELS,
                         keys: Sequence[str] = ENGINE, order: Sequence[str] = ("cycle",),
                         block_cycles: int = DEFAULT_BLOCK_CYCLES, laid_out: bool = False,
                         vector: str | None = None) -> DataFrame:
    """Append ``{c}_roll_mean_{w}`` and ``{c}_roll_std_{w}`` for every channel.

    With ``vector`` one packed column of that name (see :mod:`fleetcast.operators.vectors`) takes the place of the channels and of these
    columns.  It holds the values of :func:`fleetcast.functions.channels.model_feature_names`,
    in that order, missing ones as 0.0, and is much cheaper to move than dozens of columns.

    ``order`` must order each engine's rows totally (add tie-breakers such as
    ``source_file, line_no`` when cycles can repeat); blocks are cut on its
    first column.  Block positions already on ``df`` must follow ``order``.
    ``laid_out`` says that ``df`` carries block positions and is read from a
    table partitioned by ``(keys, block)``; ``df`` is then read twice (block
    lanes in place, edge rows to their engine), so it should be cheap to
    read, as a stored table is.
    """
    if window <= 1:
        raise ValueError(f"window must be > 1, got {window}")
    keys, order = list(keys), list(order)
    had_block = BLOCK in df.columns
    df = with_blocks(df, order[0], block_cycles)
    if POSITION not in df.columns or REMAINING not in df.columns:
        df = with_block_positions(df, keys, order)
    head = F.col(POSITION) < F.lit(window)
    edge = head | (F.col(REMAINING) < F.lit(window - 1))
    if laid_out:
        inner = _with_features(df, channels, window, [*keys, BLOCK], order, vector).filter(~head)
        fixed = _with_features(df.filter(edge), channels, window, keys, order, vector).filter(head)
        out = drop_positions(inner.unionByName(fixed))
        return out if had_block else out.drop(BLOCK)
    # The block's own lane for every row; a NULL lane (one per engine) for edge rows.
    lanes = F.when(edge, F.array(F.col(BLOCK), F.lit(None).cast("long"))).otherwise(F.array(F.col(BLOCK)))
    laned = df.withColumn(LANE, F.explode(lanes))
    out = _with_features(laned, channels, window, [*keys, LANE], order, vector).filter(F.col(LANE).isNull() == head)
    out = drop_positions(out.drop(LANE))
    return out if had_block else out.drop(BLOCK)
