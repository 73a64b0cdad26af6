"""Exact search for the series whose vectors come nearest to a query.

Vectors are indexed by their place on the axis along which their group varies most.  Two
vectors are never closer than their places are, so once a query knows ``k`` near series from
its own stretch of the axis, it can leave out all stretches that lie farther away.  A task takes
a large stretch and the queries that reach it, compares them in tiles, as matrix products,
and returns only the nearest series of each query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.operators.gram import grouped_gram

# Vectors and queries of one task at most.
VECTOR_BLOCK = 65_536
QUERY_BLOCK = 65_536
# Vectors and queries that are compared at once, and pairs whose distance is measured at once.
VECTOR_TILE = 4_096
QUERY_TILE = 512
MEASURED = 65_536
# Stretches of a group's axis at most; their list is broadcast.
MAX_CELLS = 1_024

MATCH = "group string, query long, series long, at long, distance double"
FOUND = np.dtype([("query", np.int64), ("series", np.int64), ("at", np.int64), ("distance", np.float64)])


def main_axes(vectors: DataFrame, width: int) -> dict[str, tuple[int, np.ndarray]]:
    """Per ``group``, the number of vectors and the unit direction in which they vary most."""
    grams = grouped_gram(vectors, "group", [F.lit(1.0), *[F.col("vector")[k] for k in range(width)]])
    axes = {}
    for group, gram in grams.items():
        n, sums = gram[0, 0], gram[0, 1:]
        axes[group] = int(n), np.linalg.eigh(gram[1:, 1:] / n - np.outer(sums, sums) / n**2)[1][:, -1]
    return axes


def _place(axes: dict[str, tuple[int, np.ndarray]]) -> Column:
    """A vector's place on its group's axis."""

    @F.pandas_udf("double")
    def place(group: pd.Series, vector: pd.Series) -> pd.Series:
        out = np.zeros(len(group))
        for name in set(group):
            own = (group == name).to_numpy()
            out[own] = np.stack(vector[own].to_list()) @ axes[name][1]
        return pd.Series(out)

    return place("group", "vector")


def _cell(bounds: dict[str, np.ndarray]) -> Column:
    """The stretch of its group's axis that a place lies in, from 0."""

    @F.pandas_udf("int")
    def cell(group: pd.Series, place: pd.Series) -> pd.Series:
        out = np.zeros(len(group), dtype=np.int32)
        for name in set(group):
            own = (group == name).to_numpy()
            out[own] = np.searchsorted(bounds[name], place[own].to_numpy(), side="right")
        return pd.Series(out)

    return cell("group", "place")


def _best(found: np.ndarray, k: int) -> np.ndarray:
    """Of ``(query, series, at, distance)`` records, each query's ``k`` nearest series, in order."""
    found = found[np.lexsort((found["at"], found["distance"], found["series"], found["query"]))]
    found = found[np.r_[True, (np.diff(found["query"]) != 0) | (np.diff(found["series"]) != 0)]]
    found = found[np.lexsort((found["series"], found["distance"], found["query"]))]
    starts = np.flatnonzero(np.r_[True, np.diff(found["query"]) != 0])
    rank = np.arange(len(found)) - np.repeat(starts, np.diff(np.r_[starts, len(found)]))
    return found[rank < k]


def closest_rows(x: np.ndarray, series: np.ndarray, at: np.ndarray, place: np.ndarray,
                 q: np.ndarray, asked: np.ndarray, reach: np.ndarray, k: int) -> np.ndarray:
    """The nearest row of each of the ``k`` series nearest to every query, if not farther than ``reach``.

    ``place`` and ``asked`` are the places of the rows of ``x`` and ``q`` on their axis.  Tiles of
    both are compared from the nearest stretch outwards, and what a query has found so far
    rules out most rows.  Single precision picks the candidates, with room for its rounding
    errors; their distances are then measured in full.
    """
    centre = x.mean(0)
    kind = np.float32 if max(np.abs(x - centre).max(), np.abs(q - centre).max()) < 1e15 else np.float64
    rounding = 4 * (x.shape[1] + 4) * np.finfo(kind).eps
    order, tiles = np.argsort(place, kind="stable"), []
    for start in range(0, len(x), VECTOR_TILE):
        own = order[start : start + VECTOR_TILE]
        low, high = place[own[0]], place[own[-1]]
        own = own[np.argsort(series[own], kind="stable")]
        near = (x[own] - centre).astype(kind)
        tiles.append((low, high, own, np.flatnonzero(np.r_[True, np.diff(series[own]) != 0]), near, (near**2).sum(1)))
    out, order = [np.empty(0, FOUND)], np.argsort(asked, kind="stable")
    for start in range(0, len(q), QUERY_TILE):
        mine = order[start : start + QUERY_TILE]
        y, limit, best = (q[mine] - centre).astype(kind), reach[mine].copy(), np.empty(0, FOUND)
        middle = np.median(asked[mine])
        for low, high, own, starts, near, lengths in sorted(tiles, key=lambda t: max(t[0] - middle, middle - t[1])):
            gap = np.maximum(low - asked[mine], asked[mine] - high)
            live = np.flatnonzero(gap <= limit * (1 + 1e-6) + 1e-9)
            if not len(live):
                continue
            own_lengths = (y[live] ** 2).sum(1)
            squares = y[live] @ near.T
            squares *= -2
            squares += lengths
            squares += own_lengths[:, None]
            room = rounding * (lengths.max() + own_lengths)
            most = (limit[live] ** 2 + room)[:, None]
            if np.isinf(most).any():  # too few series are known yet: take the nearest rows of each
                least = np.minimum.reduceat(squares, starts, axis=1)
                if len(starts) >= k:
                    most = np.minimum(most, np.partition(least, k - 1, axis=1)[:, k - 1 : k] + 2 * room[:, None])
                most = np.minimum(most, np.repeat(least, np.diff(np.r_[starts, len(own)]), axis=1) + 2 * room[:, None])
            i, j = np.nonzero(squares <= most.astype(kind))
            for part in range(0, len(i), MEASURED):
                query, row = live[i[part : part + MEASURED]], own[j[part : part + MEASURED]]
                more = np.empty(len(row), FOUND)
                more["query"], more["series"], more["at"] = mine[query], series[row], at[row]
                more["distance"] = np.sqrt(((x[row] - q[mine[query]]) ** 2).sum(1))
                best = _best(np.concatenate([best, more]), k)
            if len(i):
                last = np.flatnonzero(np.r_[np.diff(best["query"]) != 0, True])
                full = last[np.diff(np.r_[-1, last]) == k]
                bound = np.full(len(q), np.inf)
                bound[best["query"][full]] = best["distance"][full]
                limit = np.minimum(limit, bound[mine])
        out.append(best)
    return np.concatenate(out)


def _closest(k: int):
    """A function that finds the ``k`` series nearest to each query among two blocks."""

    def compare(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found, names = np.empty(0, FOUND), queries["query"].to_numpy()
        if len(vectors) and len(queries):
            x, q = (t["vector"].combine_chunks().flatten().to_numpy().reshape(len(t), -1) for t in (vectors, queries))
            rows = [vectors[c].to_numpy() for c in ("series", "at", "place")]
            found = closest_rows(x, *rows, q, queries["place"].to_numpy(), queries["_reach"].to_numpy(), k)
        group = pa.array([vectors["group"][0].as_py()] * len(found) if len(found) else [], pa.string())
        columns = [group, *[pa.array(c) for c in (names[found["query"]], found["series"], found["at"], found["distance"])]]
        return pa.table(columns, names=["group", "query", "series", "at", "distance"])

    return compare


def _search(vectors: DataFrame, queries: DataFrame, cells: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest series of every query, within its ``_reach``, in each of the cells that its rows name."""
    asked = queries.groupBy("group", "cell").agg(F.ceil(F.count(F.lit(1)) / QUERY_BLOCK).cast("int").alias("_blocks"))
    sizes = F.broadcast(cells.select("group", "cell", "_parts").join(asked, ["group", "cell"]))
    part = F.pmod(F.xxhash64("series", "at"), F.col("_parts")).cast("int").alias("_part")
    block = F.pmod(F.xxhash64("query"), F.col("_blocks")).cast("int").alias("_block")
    every_block = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_block")
    every_part = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part")
    key = ["group", "cell", "_part", "_block"]
    left = vectors.join(sizes, ["group", "cell"]).select("group", "cell", part, every_block, "series", "at", "place", "vector")
    right = queries.join(sizes, ["group", "cell"]).select("group", "cell", every_part, block, "query", "place", "_reach", "vector")
    return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(_closest(k), MATCH)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` nearest series of all that were found."""
    # A series among the nearest k of all is among the nearest k of the block that holds its nearest vector.
    nearest = found.groupBy("group", "query", "series").agg(F.min(F.struct("distance", "at")).alias("_near"))
    by_distance = Window.partitionBy("group", "query").orderBy("_near.distance", "series")
    ranked = nearest.withColumn("match_rank", F.row_number().over(by_distance)).where(F.col("match_rank") <= k)
    return ranked.select("group", "query", "match_rank", "series", "_near.at", "_near.distance")


def nearest_series(vectors: DataFrame, queries: DataFrame, k: int, target: str) -> DataFrame:
    """The ``k`` series (all, if fewer) with a vector nearest to each query of the same group.

    ``vectors`` are ``(group, series, at, vector)`` and ``queries`` ``(group, query, vector)``,
    all vectors of one length and without missing values; there are few groups.  A series
    counts with its nearest vector.  Returns ``(group, query, match_rank, series, at,
    distance)``; equal distances go to the smaller series.  The index is stored below ``target``.
    """
    spark = vectors.sparkSession
    some = vectors.select(F.size("vector").alias("width")).first()
    axes = main_axes(vectors, some["width"]) if some else {}
    queries = queries.where(F.col("group").isin(list(axes)))
    placed = vectors.withColumn("place", _place(axes))
    counts = {g: min(MAX_CELLS, -(-n // VECTOR_BLOCK)) for g, (n, _) in axes.items()}
    shares = [i / max([1, *counts.values()]) for i in range(1, max([1, *counts.values()]))]
    bounds = {g: np.empty(0) for g in axes}
    if shares:
        for r in placed.groupBy("group").agg(F.percentile_approx("place", shares, 10_000).alias("cuts")).collect():  # one row per group
            step = len(shares) + 1
            wanted = sorted({max(1, round(i * step / counts[r["group"]])) for i in range(1, counts[r["group"]])})
            bounds[r["group"]] = np.array([r["cuts"][i - 1] for i in wanted])
    placed.withColumn("cell", _cell(bounds)).write.parquet(f"{target}/vectors")
    index = spark.read.parquet(f"{target}/vectors")
    parts = F.ceil(F.count(F.lit(1)) / VECTOR_BLOCK).cast("int").alias("_parts")
    index.groupBy("group", "cell").agg(F.min("place").alias("_low"), F.max("place").alias("_high"), parts).write.parquet(f"{target}/cells")
    cells = spark.read.parquet(f"{target}/cells")
    queries.withColumn("place", _place(axes)).withColumn("cell", _cell(bounds)).write.parquet(f"{target}/queries")
    asked = spark.read.parquet(f"{target}/queries")

    endless = F.lit(float("inf"))
    _search(index, asked.withColumn("_reach", endless), cells, k).write.parquet(f"{target}/home")
    at_home = spark.read.parquet(f"{target}/home")
    known = _ranked(at_home, k).where(F.col("match_rank") == k)
    reach = known.select("group", "query", (F.col("distance") * (1 + 1e-6) + 1e-9).alias("_reach"))
    bounded = asked.withColumnRenamed("cell", "_home").join(reach, ["group", "query"], "left").fillna(float("inf"), ["_reach"])
    near = (F.col("_low") <= F.col("place") + F.col("_reach")) & (F.col("_high") >= F.col("place") - F.col("_reach"))
    visits = bounded.join(F.broadcast(cells), "group").where(near & (F.col("cell") != F.col("_home")))
    visits.select("group", "query", "place", "_reach", "vector", "cell").write.parquet(f"{target}/visits")
    return _ranked(at_home.unionByName(_search(index, spark.read.parquet(f"{target}/visits"), cells, k)), k)
