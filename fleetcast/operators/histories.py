"""Sensor histories: what the last rows of a series looked like, as one vector per row."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.operators.blocks import BLOCK, POSITION, REMAINING, with_block_positions, with_blocks

HISTORY = "history"

# Rows of one series that a task handles in one stretch.
STRETCH = 65_536


def stretch_medians(rows: np.ndarray, ends: np.ndarray, span: int, spans: int) -> np.ndarray:
    """Per column, the medians of the ``spans`` stretches of ``span`` rows up to each of ``ends``.

    Missing values (NaN) don't count; a stretch without any other value gives 0.0.
    """
    ordered = np.sort(np.lib.stride_tricks.sliding_window_view(rows, span, axis=0), axis=2)  # NaN comes last
    known = (~np.isnan(ordered)).sum(2, keepdims=True)
    low = np.take_along_axis(ordered, np.maximum(known - 1, 0) // 2, axis=2)
    high = np.take_along_axis(ordered, np.minimum(known // 2, span - 1), axis=2)
    medians = np.where(known > 0, (low + high) / 2, 0.0)[:, :, 0]
    return np.hstack([medians[ends - span * k - span + 1] for k in range(spans)])


def with_histories(readings: DataFrame, columns: Sequence[str], keys: Sequence[str], order: str = "cycle",
                   carry: Sequence[str] = (), span: int = 10, spans: int = 3, stretch: int = STRETCH) -> DataFrame:
    """``(*keys, order, *carry, history)`` for every row with ``span * spans - 1`` earlier ones.

    ``history`` holds the medians of ``columns`` in the latest ``span`` rows, in those before
    them and so on.  ``order`` must not repeat within a series.  A series is cut into
    stretches by its row numbers, each one with the rows before it that its first histories
    need, so it may be of any length.  Tasks stream over sorted rows and keep only a few.
    """
    keys, columns, carry = list(keys), list(columns), list(carry)
    reach = span * spans - 1
    if stretch <= reach:
        raise ValueError(f"stretch must be over {reach}, got {stretch}")
    placed = with_block_positions(with_blocks(readings, order).drop(POSITION, REMAINING), keys, [order])
    earlier = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy(*keys, BLOCK).agg(F.count(F.lit(1)).alias("_rows"))
    before = blocks.select(*keys, BLOCK, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    placed = placed.join(before, [*keys, BLOCK]).withColumn("_place", F.col("_before") + F.col(POSITION) - 1)
    own = F.expr(f"_place div {int(stretch)}")
    needed_next = F.col("_place") % stretch >= stretch - reach
    laid = placed.withColumn("_stretch", F.explode(F.when(needed_next, F.array(own, own + 1)).otherwise(F.array(own))))
    # Rows of a stretch count from 0 without gaps, so whoever counts `reach` has all its rows right before it.
    first = F.greatest(F.col("_stretch") * stretch - reach, F.lit(0))
    kept = [*keys, order, *carry]
    values = [F.col(c).cast("double").alias(f"_v{k}") for k, c in enumerate(columns)]
    laid = laid.select("_stretch", (F.col("_place") - first).alias("_count"), *kept, *values)
    laid = laid.repartition(*keys, "_stretch").sortWithinPartitions(*keys, "_stretch", "_count").drop("_stretch")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = np.empty((0, len(columns)))
        for batch in batches:
            new = [batch.column(f"_v{k}").to_numpy(zero_copy_only=False) for k in range(len(columns))]
            rows = np.concatenate([tail, np.column_stack(new)])
            full = np.flatnonzero(batch.column("_count").to_numpy() >= reach)
            if len(full):
                found = stretch_medians(rows, full + len(tail), span, spans)
                offsets = np.arange(len(full) + 1, dtype=np.int32) * found.shape[1]
                history = pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.ravel()))
                chosen = batch.select(kept).take(pa.array(full))
                yield pa.RecordBatch.from_arrays([*chosen.columns, history], names=[*kept, HISTORY])
            tail = rows[-reach:]

    schema = laid.select(*kept, F.array(F.lit(0.0)).alias(HISTORY)).schema
    return laid.mapInArrow(scan, schema)
