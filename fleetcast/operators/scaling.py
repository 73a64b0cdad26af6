"""Z-score statistics: fitting, applying and the model's feature scaling.

Statistics are one aggregate pass (partial aggregation, no shuffle of the
rows) and produce a table with one row per group and column; applying them is
a join against that table, which holds one row per group (per subset here, a
catalogue-sized table).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetcast.operators.vectors import matrix
from fleetcast.session import checkpoint_root

EPS = 1e-12

# Largest statistics table (rows, one per group) that is broadcast to every task.
MAX_BROADCAST_GROUPS = 20_000


def fill_missing(column: str | Column, value: float = 0.0) -> Column:
    """Numeric value of ``column`` with unparseable, NaN and NULL replaced by ``value``."""
    c = F.col(column) if isinstance(column, str) else column
    as_double = c.try_cast("double")
    return F.coalesce(F.nanvl(as_double, F.lit(None).cast("double")), F.lit(value))


def _moments(x: np.ndarray) -> np.ndarray:
    """Count, mean, summed squared deviations and smallest value of each column; NaN is missing."""
    known, lowest = ~np.isnan(x), np.fmin.reduce(x, axis=0)
    count, start = known.sum(axis=0), np.where(np.isfinite(lowest), lowest, 0.0)
    above = np.where(known, x - start, 0.0)  # all 0 in a constant column, whose std is then exactly 0
    mean = above.sum(axis=0) / np.maximum(count, 1)
    return np.stack([count, start + mean, (np.where(known, above - mean, 0.0) ** 2).sum(axis=0), lowest])


def _joint(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The moments of the rows behind ``a`` and ``b`` together."""
    count = a[0] + b[0]
    away, share = np.where((a[0] > 0) & (b[0] > 0), b[1] - a[1], 0.0), b[0] / np.maximum(count, 1)
    return np.stack([count, np.where(a[0] > 0, a[1], b[1]) + away * share, a[2] + b[2] + away**2 * a[0] * share, np.fmin(a[3], b[3])])


def column_moments(df: DataFrame, values: Sequence[Column], group: Sequence[str] = (),
                   vector: str | None = None) -> DataFrame:
    """Mean, population std, count and smallest value of each value expression, per group, in long form.

    Returns ``(*group, position, mean, std, n, lowest)`` with ``position`` the index in
    ``values``, which follow those of the packed column ``vector``; missing values are skipped.  Every task takes the moments of its own rows in NumPy, and only
    one row per task, group and position is shuffled.  A group with no rows yields no rows.
    """
    group = list(group)
    columns = [F.array(*[v.cast("double") for v in values]).alias("_x"), *([F.col(vector)] if vector else [])]
    kinds = df.select(*group).schema
    schema = StructType([*kinds.fields, *StructType.fromDDL("position int, n long, mean double, squares double, lowest double").fields])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, np.ndarray] = {}
        types: list[pa.DataType] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.hstack([matrix(c) for c in reversed(batch.columns[len(group) :])])
            types = [c.type for c in batch.columns[: len(group)]]
            own = np.zeros(batch.num_rows, dtype=int)
            if group:
                own = batch.select(group).to_pandas().groupby(group, dropna=False, sort=False).ngroup().to_numpy()
            for k, first in zip(*np.unique(own, return_index=True), strict=True):
                key = tuple(batch.column(i)[int(first)].as_py() for i in range(len(group)))
                with np.errstate(invalid="ignore", over="ignore"):
                    new = _moments(rows if (own == k).all() else rows[own == k])
                    found[key] = _joint(found[key], new) if key in found else new
        for key, (count, mean, squares, lowest) in found.items():
            some = count == 0
            keys = [pa.array([v] * len(count), t) for v, t in zip(key, types, strict=True)]
            sums = [pa.array(np.arange(len(count), dtype=np.int32)), pa.array(count.astype(np.int64)), *[pa.array(v, mask=some) for v in (mean, squares, lowest)]]
            yield pa.RecordBatch.from_arrays([*keys, *sums], names=schema.names)

    def joint(a: Column, b: Column) -> Column:
        n, away = a["n"] + b["n"], b["mean"] - a["mean"]
        return F.struct(n.alias("n"), (a["mean"] + away * (b["n"] / n)).alias("mean"),
                        (a["squares"] + b["squares"] + away * away * a["n"] * (b["n"] / n)).alias("squares"))

    parts = df.select(*group, *columns).mapInArrow(scan, schema).groupBy(*group, "position").agg(
        F.array_sort(F.collect_list(F.when(F.col("n") > 0, F.struct("n", "mean", "squares")))).alias("_parts"), F.min("lowest").alias("lowest"))
    nothing = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("squares"))
    whole = parts.withColumn("_all", F.when(F.size("_parts") > 0, F.reduce("_parts", nothing, joint)))
    n = F.coalesce(F.col("_all.n"), F.lit(0).cast("long"))
    return whole.select(*group, "position", F.col("_all.mean").alias("mean"), F.sqrt(F.col("_all.squares") / F.col("_all.n")).alias("std"), n.alias("n"), "lowest")


def position_names(names: Sequence[str]) -> Column:
    """The name at ``position`` (0-based) of ``names``."""
    return F.element_at(F.array(*[F.lit(n) for n in names]), F.col("position") + F.lit(1))


def zscore_fit(df: DataFrame, columns: Sequence[str], group: Sequence[str] = (),
               name: str = "channel") -> DataFrame:
    """Mean and population std per group and column, skipping missing values.

    Returns ``(*group, position, <name>, mean, std)``; the raw std is kept, so
    a constant column has std 0 and an all-missing one NULL mean and std.
    """
    group = list(group)
    values = [F.nanvl(F.col(c).try_cast("double"), F.lit(None).cast("double")) for c in columns]
    moments = column_moments(df, values, group)
    return moments.select(*group, "position", position_names(columns).alias(name), "mean", "std")


def guarded(std: Column, eps: float = EPS) -> Column:
    """The divisor for a std: itself when ``|std| > eps``, else 1.0."""
    return F.when(F.abs(std) > F.lit(eps), std).otherwise(F.lit(1.0))


def zscore_apply(df: DataFrame, stats: DataFrame, columns: Sequence[str], group: Sequence[str] = (),
                 name: str = "channel", eps: float = EPS, require: bool = False) -> DataFrame:
    """Replace each column by ``(x - mean) / std``, dividing by 1.0 when ``|std| <= eps``.

    ``stats`` is long form ``(*group, <name>, mean, std)``.  It is pivoted to
    one row per group and joined on the group.  With ``require`` a missing
    statistic for a row's group and column raises an error when the rows are
    computed; without it that value becomes NULL.  NULL values stay NULL.
    """
    group = list(group)
    # The divisors are chosen here, once per group, which keeps the work per row small.
    pick = []
    for i, c in enumerate(columns):
        hit = F.col(name) == F.lit(c)
        mean, std = F.max(F.when(hit, F.col("mean"))), F.max(F.when(hit, F.col("std")))
        pick += [mean.alias(f"_m{i}"), guarded(std, eps).alias(f"_s{i}")]
        if require:
            pick.append((mean.isNotNull() & std.isNotNull()).alias(f"_h{i}"))
    if group:
        # One row per group value: materialised once, counted, and broadcast
        # only when that count is small; otherwise an ordinary shuffle join.
        checkpoint_root(stats.sparkSession)
        wide = stats.groupBy(*group).agg(*pick).checkpoint()
        small = wide.count() <= MAX_BROADCAST_GROUPS
        joined = df.join(F.broadcast(wide) if small else wide, group, "left")
    else:
        row = stats.agg(*pick).first()
        joined = df.withColumns({k: F.lit(row[k]) for k in row.asDict()})
    new = {}
    for i, c in enumerate(columns):
        value = (F.col(c) - F.col(f"_m{i}")) / F.col(f"_s{i}")
        if require:
            missing = ~F.coalesce(F.col(f"_h{i}"), F.lit(False))
            group_text = F.concat_ws("/", *[F.col(g).cast("string") for g in group]) if group else F.lit("")
            message = F.concat(F.lit(f"missing scaling statistic for {c} in "), group_text)
            value = F.when(missing, F.raise_error(message)).otherwise(value)
        new[c] = value
    helper = [f"_{k}{i}" for i in range(len(columns)) for k in ("m", "s", "h")]
    return joined.withColumns(new).drop(*helper)


def feature_stats(df: DataFrame, features: Sequence[str], eps: float = EPS) -> DataFrame:
    """Per model feature: mean and guarded population std of the zero-filled values.

    Filling happens first, so filled zeros shift both statistics.  A std of at
    most ``eps`` becomes 1.0.  Returns ``(position, feature, x_mean, x_std)``,
    one row per feature even when ``df`` is empty.
    """
    features = list(features)
    moments = column_moments(df, [fill_missing(f) for f in features])
    # One row per feature on both sides: a model-width table.
    positions = df.sparkSession.createDataFrame(list(enumerate(features)), "position int, feature string")
    return (
        positions.join(F.broadcast(moments), "position", "left")
        .select(
            F.col("position").cast("int").alias("position"),
            "feature",
            F.col("mean").alias("x_mean"),
            F.when(F.col("std") > F.lit(eps), F.col("std")).otherwise(F.lit(1.0)).alias("x_std"),
        )
        .orderBy("position")
    )
