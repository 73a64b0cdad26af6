"""Operating conditions: clusters of the three settings, found by distributed k-means.

The first centres lie as far apart as possible, which puts one into every group of
well-separated readings whatever the row order.  Lloyd steps then move the centres to
their readings' means until every reading's own mean is the nearest one, up to a
tolerance.  Settings repeat a lot, so equal ones are counted first.  Each step is one aggregate
over the different settings of all subsets; only centres, a few for each catalogued subset,
reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcast.functions.channels import SETTINGS
from fleetcast.operators.scaling import EPS

CONDITION = "condition"
TOLERANCE = 0.01  #: a reading's own mean may be farther away than the nearest one by this share

Point = tuple[float, ...]


@dataclass
class Conditions:
    """Per subset: the stds that settings are divided by, and each condition's centre and mean settings.

    A reading belongs to the condition with the nearest centre.  Centres are in divided
    settings, means in plain ones.
    """

    divisors: dict[str, Point]
    centres: dict[str, list[Point]]
    means: dict[str, list[Point]]


def _measured(divisors: dict[str, Point], centres: dict[str, list[Point]], own: str | None = None) -> Column:
    """For each reading ``(place, away, stray)``: its nearest centre, from 1, and how far that is.

    ``stray`` says whether the centre at place ``own`` is farther by more than the tolerance.
    Readings of subsets without centres, or without a setting, get NULL.  With no centres yet
    in a subset the place is NULL too, and the distance infinite.
    """
    points = {s: np.array(c, dtype=float).reshape(-1, len(SETTINGS)) for s, c in centres.items()}

    @F.pandas_udf("place int, away double, stray boolean")
    def measure(subset: pd.Series, settings: pd.DataFrame, own: pd.Series) -> pd.DataFrame:
        place, away, stray = np.zeros(len(subset)), np.full(len(subset), np.nan), np.zeros(len(subset), dtype=bool)
        x = settings.to_numpy(dtype=float)
        for name in set(subset) & set(points):
            rows = np.flatnonzero((subset == name).to_numpy() & ~np.isnan(x).any(axis=1))
            if not len(points[name]):
                away[rows] = np.inf
                continue
            a, b, c = ((x[rows] / np.array(divisors[name]))[:, None] - points[name]).transpose(2, 0, 1) ** 2
            distances = np.sqrt(a + b + c)
            place[rows], away[rows] = distances.argmin(1) + 1, distances.min(1)
            kept = np.maximum(own.to_numpy()[rows], 1).astype(int) - 1
            stray[rows] = distances[np.arange(len(rows)), kept] > (1 + TOLERANCE) * away[rows]
        return pd.DataFrame({"place": pd.Series(place).astype("Int32").mask(place == 0), "away": pd.Series(away), "stray": stray})

    return measure("subset", F.struct(*SETTINGS), F.col(own) if own else F.lit(1))


def find_conditions(readings: DataFrame, counts: dict[str, int]) -> Conditions:
    """Cluster the settings of each subset into ``counts[subset]`` conditions.

    There are fewer only if fewer settings differ.  Settings are compared in units of
    their population std in the subset.  Conditions are numbered by ascending mean settings.
    """
    known = readings.where(F.col("subset").isin(list(counts))).select("subset", *SETTINGS)
    stds = known.groupBy("subset").agg(*[F.stddev_pop(c).alias(c) for c in SETTINGS]).collect()
    divisors = {r["subset"]: tuple(r[c] if (r[c] or 0.0) > EPS else 1.0 for c in SETTINGS) for r in stds}
    points = known.dropna(subset=SETTINGS).groupBy("subset", *SETTINGS).agg(F.count(F.lit(1)).alias("_rows"))
    points = points.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _cluster(points, divisors, counts)
    finally:
        points.unpersist()


def _cluster(points: DataFrame, divisors: dict[str, Point], counts: dict[str, int]) -> Conditions:
    """The conditions of ``points``, which are different settings with their number of ``_rows``."""

    def fill(centres: dict[str, list[Point]]) -> None:
        """Add the farthest reading as a centre wherever there are too few."""
        short = {s for s in centres if len(centres[s]) < counts[s]}
        while short:
            away = points.where(F.col("subset").isin(list(short))).withColumn("_near", _measured(divisors, {s: centres[s] for s in short}))
            farthest = F.max(F.struct(F.col("_near.away").alias("away"), *SETTINGS)).alias("far")
            found = {r["subset"]: r["far"] for r in away.groupBy("subset").agg(farthest).collect()}
            short = {s for s in short if s in found and found[s]["away"] > 0}
            for s in short:
                centres[s].append(tuple(found[s][c] / d for c, d in zip(SETTINGS, divisors[s], strict=True)))
            short = {s for s in short if len(centres[s]) < counts[s]}

    centres: dict[str, list[Point]] = {s: [] for s in divisors}
    fill(centres)
    while True:
        own = points.select("subset", *SETTINGS, "_rows", _measured(divisors, centres)["place"].alias("_own"))
        found = own.groupBy("subset", "_own").agg(*[(F.sum(F.col(c) * F.col("_rows")) / F.sum("_rows")).alias(c) for c in SETTINGS]).collect()
        mean = {(r["subset"], r["_own"]): tuple(r[c] for c in SETTINGS) for r in found}
        # A centre that has lost all its readings makes place for the farthest one.
        whole = all((s, k + 1) in mean for s in centres for k in range(len(centres[s])))
        means = {s: [mean[s, k + 1] for k in range(len(centres[s])) if (s, k + 1) in mean] for s in centres}
        moved = {s: [tuple(v / d for v, d in zip(m, divisors[s], strict=True)) for m in means[s]] for s in means}
        if whole:
            if own.where(_measured(divisors, moved, "_own")["stray"]).isEmpty():
                break
        centres = moved
        fill(centres)
    order = {s: sorted(range(len(means[s])), key=means[s].__getitem__) for s in means}
    return Conditions(divisors, {s: [centres[s][k] for k in order[s]] for s in order}, {s: [means[s][k] for k in order[s]] for s in order})


def with_condition(readings: DataFrame, conditions: Conditions) -> DataFrame:
    """Add ``condition``, from 1; NULL without all settings or in a subset without conditions."""
    return readings.withColumn(CONDITION, _measured(conditions.divisors, conditions.centres)["place"])
